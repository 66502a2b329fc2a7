"""Membership tables and reports built from the weekly snapshots.

Snapshot rows are cleaned once (bk_code trimmed and upper-cased, stock_code
trimmed).  Work keyed by sector alone only ever sees aggregated rows; member
rows are grouped by (sector, stock) or (sector, snapshot), which spreads a
sector holding most of the market over many keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions.columns import SECTOR_TYPE_LABELS, clean_code, strip
from sectorflow.operators.feeds import listed_securities
from sectorflow.operators.membership import (
    current_pairs, listed_members_of, member_rows, sector_snapshots)
from sectorflow.sources.raw import Tables
from sectorflow.sources.store import replace_table


def current_members(members: DataFrame) -> DataFrame:
    """One row per (sector, stock) of each sector's latest snapshot."""
    pairs = current_pairs(member_rows(members))
    return pairs.select("bk_code", "bk_name", "bk_type", "stock_code", "stock_name", "update_date")


def write_current_members(members: DataFrame, path: str) -> str:
    """Replace the stored current membership, one row per sector and stock, as a new committed version."""
    return replace_table(current_members(members), path)


def listed_members(members: DataFrame, listings: DataFrame) -> DataFrame:
    """Current members resolved to their listed securities (every matching exchange)."""
    return listed_members_of(members, listings)


def unlisted_members(members: DataFrame, listings: DataFrame) -> DataFrame:
    """Current members that match no listed security and so drop out of sector totals."""
    pairs = current_pairs(member_rows(members))
    return (pairs.join(listed_securities(listings).select("stock_code"), "stock_code", "left_anti")
            .select("bk_code", "stock_code", "stock_name"))


def dual_listed_codes(listings: DataFrame) -> DataFrame:
    """Six-digit codes matching more than one listed security (they join twice)."""
    return (listed_securities(listings).groupBy("stock_code")
            .agg(F.count_distinct("ts_code").cast("int").alias("n_listings"),
                 F.array_sort(F.collect_set("ts_code")).alias("ts_codes"))
            .where(F.col("n_listings") > 1))


def latest_update_date(members: DataFrame) -> dt.date | None:
    """The newest snapshot date in the table (one scalar)."""
    row = members.agg(F.max("update_date").alias("d")).first()
    return row["d"] if row else None


def sector_member_counts(members: DataFrame, snapshot: dt.date | None = None) -> DataFrame:
    """Member count of each sector in one snapshot (default the newest), smallest first."""
    snapshot = snapshot if snapshot is not None else latest_update_date(members)
    rows = member_rows(members).where(F.col("update_date") == F.lit(snapshot))
    return (rows.groupBy("bk_code")
            .agg(F.min("bk_name").alias("bk_name"), F.count_distinct("stock_code").alias("ct"))
            .orderBy("ct", "bk_code"))


def _dated_pairs(members: DataFrame) -> DataFrame:
    return (member_rows(members).where(F.col("update_date").isNotNull())
            .select("bk_code", "stock_code", "update_date").distinct())


def _snapshot_sequence(pairs: DataFrame) -> DataFrame:
    """Distinct snapshot dates with their order number and the previous date.

    One row per snapshot date of the whole table, so the unpartitioned
    window runs over a calendar-sized table only.
    """
    w = Window.orderBy("update_date")
    return (pairs.select("update_date").distinct()
            .withColumn("seq", F.row_number().over(w))
            .withColumn("prev_date", F.lag("update_date").over(w)))


def membership_weekly_changes(members: DataFrame) -> DataFrame:
    """Stocks that joined or left each sector between consecutive snapshot dates."""
    pairs = _dated_pairs(members)
    seq = _snapshot_sequence(pairs)
    nxt = seq.where(F.col("prev_date").isNotNull()).select(
        F.col("prev_date").alias("update_date"), F.col("update_date").alias("next_date"))
    shifted = (pairs.join(nxt, "update_date")
               .select("bk_code", "stock_code", F.col("next_date").alias("update_date")))
    later = pairs.join(seq.where(F.col("prev_date").isNotNull()).select("update_date"), "update_date")
    joined = (later.join(shifted, ["bk_code", "stock_code", "update_date"], "left_anti")
              .withColumn("change", F.lit("joined")))
    left = (shifted.join(pairs, ["bk_code", "stock_code", "update_date"], "left_anti")
            .withColumn("change", F.lit("left")))
    return (joined.unionByName(left)
            .select("bk_code", "stock_code", "update_date", "change"))


def membership_spells(members: DataFrame) -> DataFrame:
    """Runs of consecutive snapshot dates at which a stock is in a sector.

    Gaps and islands: a pair's snapshot order number minus its running count
    is constant along a run.  The window is keyed by (sector, stock), so a
    partition holds at most the number of snapshot dates.
    """
    pairs = _dated_pairs(members)
    seq = _snapshot_sequence(pairs).select("update_date", "seq")
    w = Window.partitionBy("bk_code", "stock_code").orderBy("seq")
    islands = (pairs.join(seq, "update_date")
               .withColumn("island", F.col("seq") - F.row_number().over(w)))
    return (islands.groupBy("bk_code", "stock_code", "island")
            .agg(F.min("update_date").alias("first_date"), F.max("update_date").alias("last_date"),
                 F.count(F.lit(1)).cast("int").alias("n_snapshots"))
            .select("bk_code", "stock_code", "first_date", "last_date", "n_snapshots"))


def sector_name_history(members: DataFrame) -> DataFrame:
    """The names each sector carried over the snapshots and when."""
    rows = (members.where(F.col("update_date").isNotNull() & F.col("bk_name").isNotNull())
            .select(clean_code("bk_code").alias("bk_code"), "bk_name", "update_date"))
    return (rows.groupBy("bk_code", "bk_name")
            .agg(F.min("update_date").alias("first_date"), F.max("update_date").alias("last_date"),
                 F.count_distinct("update_date").cast("int").alias("n_snapshots")))


def stock_name_history(members: DataFrame) -> DataFrame:
    """The (trimmed) names each stock carried over the snapshots and when."""
    rows = (members.where(F.col("update_date").isNotNull() & F.col("stock_name").isNotNull())
            .select(strip("stock_code").alias("stock_code"), strip("stock_name").alias("stock_name"),
                    "update_date"))
    return (rows.groupBy("stock_code", "stock_name")
            .agg(F.min("update_date").alias("first_date"), F.max("update_date").alias("last_date"),
                 F.count_distinct("update_date").cast("int").alias("n_snapshots")))


def stock_sector_count(members: DataFrame) -> DataFrame:
    """Per stock, how many current sectors of each type it belongs to."""
    rows = member_rows(members)
    snapshots = sector_snapshots(rows)
    pairs = current_pairs(rows, snapshots).select("bk_code", "stock_code")
    typed = pairs.join(snapshots.select("bk_code", "bk_type"), "bk_code")

    def n_of(kind: str):
        label = SECTOR_TYPE_LABELS[kind]
        return F.count(F.when(F.col("bk_type") == label, 1)).cast("int").alias(f"n_{kind}")

    return (typed.groupBy("stock_code")
            .agg(F.count(F.lit(1)).cast("int").alias("n_sectors"),
                 n_of("industry"), n_of("concept"), n_of("region")))


def _current_pair_keys(members: DataFrame) -> DataFrame:
    return current_pairs(member_rows(members)).select("bk_code", "stock_code")


def sector_overlap(members: DataFrame) -> DataFrame:
    """Shared members and Jaccard similarity of every pair of sectors sharing a stock.

    The self-join is keyed by stock, so a stock contributes one pair per two
    sectors that contain it: the fan-out is bounded by the number of sectors
    a stock belongs to, not by sector size.  Pair counts are combined
    map-side before the shuffle.
    """
    pairs = _current_pair_keys(members)
    sizes = pairs.groupBy("bk_code").agg(F.count(F.lit(1)).cast("int").alias("n"))
    a = pairs.select(F.col("bk_code").alias("bk_a"), "stock_code")
    b = pairs.select(F.col("bk_code").alias("bk_b"), "stock_code")
    shared = (a.join(b, "stock_code").where(F.col("bk_a") < F.col("bk_b"))
              .groupBy("bk_a", "bk_b").agg(F.count(F.lit(1)).cast("int").alias("shared")))
    out = (shared.join(sizes.select(F.col("bk_code").alias("bk_a"), F.col("n").alias("n_a")), "bk_a")
           .join(sizes.select(F.col("bk_code").alias("bk_b"), F.col("n").alias("n_b")), "bk_b"))
    return out.select("bk_a", "bk_b", "n_a", "n_b", "shared",
                      (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("jaccard"))


# MinHash settings for the overlap estimate: 1024 hash functions give a standard
# error of at most 0.016 on the Jaccard similarity; pairs are reported from an
# estimate of 0.125 up, halfway between the must-report (0.2) and the
# must-not-report (0.05) levels.
MINHASH_FUNCTIONS = 1024
ESTIMATE_THRESHOLD = 0.125


def sector_overlap_estimate(members: DataFrame, n_hashes: int = MINHASH_FUNCTIONS,
                            threshold: float = ESTIMATE_THRESHOLD) -> DataFrame:
    """Approximate Jaccard similarity of sector pairs from MinHash signatures.

    Each sector's signature is the minimum of each of ``n_hashes`` 64-bit
    hashes over its members, computed as an aggregate (combined map-side, so
    no sector's member list is ever gathered).  Two sectors agree on a
    signature slot with probability equal to their Jaccard similarity, so
    joining signatures on (slot, value) and counting agreements per pair
    gives the estimate; disjoint sectors never meet in the join.
    """
    pairs = _current_pair_keys(members)
    slots = pairs.select("bk_code", "stock_code",
                         F.explode(F.sequence(F.lit(0), F.lit(n_hashes - 1))).alias("slot"))
    signature = (slots.groupBy("bk_code", "slot")
                 .agg(F.min(F.xxhash64("stock_code", "slot")).alias("h")))
    a = signature.select(F.col("bk_code").alias("bk_a"), "slot", "h")
    b = signature.select(F.col("bk_code").alias("bk_b"), "slot", "h")
    agree = (a.join(b, ["slot", "h"]).where(F.col("bk_a") < F.col("bk_b"))
             .groupBy("bk_a", "bk_b").agg(F.count(F.lit(1)).alias("n_agree")))
    est = agree.select("bk_a", "bk_b", (F.col("n_agree") / F.lit(float(n_hashes))).alias("jaccard_est"))
    return est.where(F.col("jaccard_est") >= threshold)


def sector_name_conflicts(members: DataFrame) -> DataFrame:
    """(sector, snapshot) with more than one name, NULL counting as a name."""
    rows = (members.where(F.col("update_date").isNotNull())
            .select(clean_code("bk_code").alias("bk_code"), "update_date", "bk_name"))
    agg = (rows.groupBy("bk_code", "update_date")
           .agg(F.array_sort(F.collect_set("bk_name")).alias("names"),
                F.max(F.col("bk_name").isNull()).alias("has_null")))
    n_names = (F.size("names") + F.when(F.col("has_null"), 1).otherwise(0)).cast("int")
    return (agg.withColumn("n_names", n_names).where(F.col("n_names") > 1)
            .select("bk_code", "update_date", "n_names", "names", "has_null"))


# --- jobs --------------------------------------------------------------------------------

def current_members_job(spark: SparkSession, root: str) -> DataFrame:
    return current_members(Tables(spark, root).members)


def listed_members_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return listed_members(t.members, t.listings)


def unlisted_members_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unlisted_members(t.members, t.listings)


def dual_listed_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return dual_listed_codes(Tables(spark, root).listings)


def sector_member_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return sector_member_counts(Tables(spark, root).members)


def membership_weekly_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return membership_weekly_changes(Tables(spark, root).members)


def membership_spells_job(spark: SparkSession, root: str) -> DataFrame:
    return membership_spells(Tables(spark, root).members)


def sector_name_history_job(spark: SparkSession, root: str) -> DataFrame:
    return sector_name_history(Tables(spark, root).members)


def stock_name_history_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_name_history(Tables(spark, root).members)


def stock_sector_count_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_sector_count(Tables(spark, root).members)


def sector_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    return sector_overlap(Tables(spark, root).members)


def sector_overlap_estimate_job(spark: SparkSession, root: str) -> DataFrame:
    return sector_overlap_estimate(Tables(spark, root).members)


def sector_name_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return sector_name_conflicts(Tables(spark, root).members)
