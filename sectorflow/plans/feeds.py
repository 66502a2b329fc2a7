"""Conforming the landed feeds and reporting on their quality.

The clean tables keep one row per (security, day): the latest delivery,
chosen by an aggregate that Spark combines map-side.  Rule reports tag each
raw row with the rules it breaks and count per (rule, key) in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.functions.columns import (
    BK_CODE_PATTERN, STOCK_CODE_PATTERN, clean_code, is_ts_code, parse_day, strip)
from sectorflow.operators.feeds import (
    conform_caps, conform_index, conform_listings, conform_quotes)
from sectorflow.sources.raw import Tables
from sectorflow.sources.store import replace_table

KEY = ["ts_code", "trade_date"]
# Rows of a table whose keys one task of a rule report counts.
TASK_ROWS = 500_000


def caps_ingest(stock_caps: DataFrame) -> DataFrame:
    """Clean caps: one row per security and day, the latest delivery, with its delivery count."""
    return conform_caps(stock_caps)[0]


def quotes_ingest(stock_quotes: DataFrame) -> DataFrame:
    """Clean quotes: one row per security and day, the latest delivery, with its delivery count."""
    return conform_quotes(stock_quotes)[0]


def index_quotes_ingest(index_quotes: DataFrame) -> DataFrame:
    """Clean index rows: one per index and day."""
    return conform_index(index_quotes)[0]


def listings_ingest(listings: DataFrame) -> DataFrame:
    """Clean security list with stock code and exchange split out."""
    return conform_listings(listings)[0]


class DuplicateListing(ValueError):
    """Two listings rows clean to the same security code."""


def write_clean(clean: DataFrame, quarantine: DataFrame, path: str, quarantine_path: str) -> str:
    """Replace the clean table and its quarantine as new committed versions.

    Rerunning on the same input writes the same rows again, so the stored
    table is the same after any number of reruns.
    """
    replace_table(quarantine, quarantine_path)
    return replace_table(clean, path)


def write_index_quotes(index_quotes: DataFrame, path: str, quarantine_path: str) -> str:
    """Write the clean index table, one row per index and day, and its unreadable rows."""
    return write_clean(*conform_index(index_quotes), path, quarantine_path)


def write_listings(listings: DataFrame, path: str, quarantine_path: str) -> str:
    """Write the clean security list, failing if a cleaned ts_code occurs twice."""
    clean, bad = conform_listings(listings)
    dup = clean.groupBy("ts_code").count().where(F.col("count") > 1)
    if not dup.isEmpty():
        raise DuplicateListing(f"ts_code occurs twice after cleaning: "
                               f"{[r.ts_code for r in dup.limit(5).collect()]}")
    return write_clean(clean, bad, path, quarantine_path)


def _rule_report(tagged: DataFrame, group: list[str]) -> DataFrame:
    """Count raw rows per (rule, key); keyed rules only count when more than one row shares the key.

    Nearly every row has a key of its own, so counting where the rows are read would hold the keys of a whole file
    split in memory.  The rows are dealt out by key first, to more tasks the more rows there are; counting them for
    that reads no column.
    """
    tasks = tagged.count() // TASK_ROWS + 1
    exploded = tagged.select(F.explode("hits").alias("hit")).select("hit.*").repartition(tasks, "rule", *group)
    counts = exploded.groupBy("rule", *group).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where((F.col("rule") != "repeated_key") | (F.col("n_rows") > 1))


def _feed_violations(raw: DataFrame, value_rules: list[tuple[str, F.Column]]) -> DataFrame:
    ts = clean_code("ts_code")
    day = parse_day("trade_date")
    bad_code = (F.col("ts_code") != ts) | ~is_ts_code(ts)

    def hit(rule: str, cond, code=F.col("ts_code")):
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), code.alias("ts_code"),
                                     F.col("trade_date").alias("trade_date")))

    hits = [hit("bad_date", day.isNull()), hit("bad_code", bad_code)]
    hits += [hit(rule, cond) for rule, cond in value_rules]
    hits.append(hit("repeated_key", day.isNotNull(), ts))
    tagged = raw.select(F.filter(F.array(*hits), lambda h: h.isNotNull()).alias("hits"))
    return _rule_report(tagged, ["ts_code", "trade_date"])


def caps_violations(stock_caps: DataFrame) -> DataFrame:
    """Raw cap rows breaking date, code, value or key rules, counted per rule and key."""
    mv = F.col("total_mv")
    return _feed_violations(stock_caps, [("null_mv", mv.isNull()), ("non_positive_mv", mv <= 0)])


def quotes_violations(stock_quotes: DataFrame) -> DataFrame:
    """Raw quote rows breaking date, code, value or key rules, counted per rule and key."""
    close = F.col("close")
    return _feed_violations(stock_quotes, [
        ("null_close", close.isNull()), ("null_pct", F.col("pct_chg").isNull()),
        ("non_positive_close", close <= 0)])


def members_violations(members: DataFrame) -> DataFrame:
    """Membership rows breaking key, width and naming rules, counted per rule and key."""
    bk = clean_code("bk_code")
    stock = strip("stock_code")

    def hit(rule, cond, b=F.col("bk_code"), s=F.col("stock_code")):
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), b.alias("bk_code"),
                                     s.alias("stock_code"),
                                     F.col("update_date").alias("update_date")))

    long_name = (F.char_length("bk_name") > 10) | (F.char_length("stock_name") > 10)
    hits = [
        hit("bad_bk_code", (F.col("bk_code") != bk) | ~F.coalesce(bk.rlike(BK_CODE_PATTERN), F.lit(False))),
        hit("bad_stock_code", ~F.coalesce(F.col("stock_code").rlike(STOCK_CODE_PATTERN), F.lit(False))),
        hit("null_update_date", F.col("update_date").isNull()),
        hit("long_name", F.coalesce(long_name, F.lit(False))),
        hit("repeated_key", F.lit(True), bk, stock),
    ]
    tagged = members.select(F.filter(F.array(*hits), lambda h: h.isNotNull()).alias("hits"))
    row_rules = _rule_report(tagged, ["bk_code", "stock_code", "update_date"])
    names = (members.select(bk.alias("bk_code"), "update_date", "bk_name")
             .groupBy("bk_code", "update_date")
             .agg(F.count_distinct("bk_name").alias("n_distinct"),
                  F.max(F.col("bk_name").isNull()).alias("has_null"),
                  F.count(F.lit(1)).alias("n_rows"))
             .where(F.col("n_distinct") + F.when(F.col("has_null"), 1).otherwise(0) > 1)
             .select(F.lit("two_names").alias("rule"), "bk_code",
                     F.lit(None).cast("string").alias("stock_code"), "update_date", "n_rows"))
    return row_rules.unionByName(names)


def sector_series_violations(sector_series: DataFrame) -> DataFrame:
    """Stored series rows with unreadable dates, missing values or conflicting names."""
    bk = clean_code("bk_code")

    def hit(rule, cond, b=F.col("bk_code")):
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), b.alias("bk_code"),
                                     F.col("trade_date").alias("trade_date")))

    hits = [
        hit("bad_date", parse_day("trade_date").isNull()),
        hit("null_mv", F.col("total_mv").isNull()),
        hit("null_pct", F.col("pct_chg").isNull()),
        hit("null_name", F.col("bk_name").isNull()),
        hit("long_name", F.coalesce(F.char_length("bk_name") > 10, F.lit(False))),
        hit("repeated_key", F.lit(True), bk),
    ]
    tagged = sector_series.select(F.filter(F.array(*hits), lambda h: h.isNotNull()).alias("hits"))
    row_rules = _rule_report(tagged, ["bk_code", "trade_date"])
    names = (sector_series.groupBy("bk_code")
             .agg(F.count_distinct("bk_name").alias("n_distinct"),
                  F.max(F.col("bk_name").isNull()).alias("has_null"),
                  F.count(F.lit(1)).alias("n_rows"))
             .where(F.col("n_distinct") + F.when(F.col("has_null"), 1).otherwise(0) > 1)
             .select(F.lit("two_names").alias("rule"), "bk_code",
                     F.lit(None).cast("string").alias("trade_date"), "n_rows"))
    return row_rules.unionByName(names)


def utc_date(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(ts), F.current_timezone()))


def late_caps(stock_caps: DataFrame) -> DataFrame:
    """Per trading day: raw cap rows, rows that arrived after the day, and the longest delay."""
    rows = stock_caps.select(parse_day("trade_date").alias("trade_date"),
                             utc_date("ingested_at").alias("arrived"))
    rows = rows.where(F.col("trade_date").isNotNull())
    delay = F.datediff("arrived", "trade_date")
    return (rows.groupBy("trade_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(delay > 0, 1)).alias("n_late"),
                 F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("int").alias("max_delay_days")))


def cap_quote_gaps(stock_caps: DataFrame, stock_quotes: DataFrame) -> DataFrame:
    """Security-days with a cap row but no quote, or a quote but no cap."""
    def keys(df):
        return (df.select(clean_code("ts_code").alias("ts_code"), parse_day("trade_date").alias("trade_date"))
                .where(F.col("trade_date").isNotNull()).distinct())

    caps = keys(stock_caps).withColumn("c", F.lit(True))
    quotes = keys(stock_quotes).withColumn("q", F.lit(True))
    both = caps.join(quotes, KEY, "full_outer")
    return (both.where(F.col("c").isNull() | F.col("q").isNull())
            .select("ts_code", "trade_date",
                    F.when(F.col("q").isNull(), "caps_only").otherwise("quotes_only").alias("side")))


def caps_daily_coverage(stock_caps: DataFrame, listings: DataFrame) -> DataFrame:
    """Per trading day, the share of active listed securities that have a cap row.

    Each listing is expanded into the feed days it is active on (a table the
    size of the security-day grid, like the feed itself), then left-joined to
    the feed's keys; no join compares every listing with every day.
    """
    caps = (stock_caps.select(clean_code("ts_code").alias("ts_code"), parse_day("trade_date").alias("trade_date"))
            .where(F.col("trade_date").isNotNull()))
    days = caps.select("trade_date").distinct()
    span = days.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi")).first()
    if span is None or span["lo"] is None:
        return days.select("trade_date", F.lit(0).alias("n_active"), F.lit(0).alias("n_with_caps"),
                           F.lit(None).cast("double").alias("coverage"))
    lst = listings.select(clean_code("ts_code").alias("ts_code"), parse_day("list_date").alias("list_date"),
                          parse_day("delist_date").alias("delist_date"))
    lo = F.greatest(F.col("list_date"), F.lit(span["lo"]))
    hi = F.least(F.coalesce(F.date_sub("delist_date", 1), F.lit(span["hi"])), F.lit(span["hi"]))
    bounded = lst.where(F.col("list_date").isNotNull()).select("ts_code", lo.alias("lo"), hi.alias("hi"))
    active = (bounded.where(F.col("lo") <= F.col("hi"))
              .select("ts_code", F.explode(F.sequence("lo", "hi")).alias("trade_date"))
              .join(days, "trade_date", "left_semi"))
    with_caps = caps.distinct().withColumn("has", F.lit(1))
    per_day = (active.join(with_caps, KEY, "left")
               .groupBy("trade_date")
               .agg(F.count(F.lit(1)).cast("int").alias("n_active"),
                    F.count("has").cast("int").alias("n_with_caps")))
    return (days.join(per_day, "trade_date", "left")
            .select("trade_date", F.coalesce("n_active", F.lit(0)).alias("n_active"),
                    F.coalesce("n_with_caps", F.lit(0)).alias("n_with_caps"),
                    F.when(F.col("n_active") > 0, F.col("n_with_caps") / F.col("n_active"))
                    .alias("coverage")))


# --- jobs --------------------------------------------------------------------------------

def caps_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return caps_ingest(Tables(spark, root).stock_caps)


def quotes_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return quotes_ingest(Tables(spark, root).stock_quotes)


def index_quotes_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return index_quotes_ingest(Tables(spark, root).index_quotes)


def listings_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return listings_ingest(Tables(spark, root).listings)


def caps_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return caps_violations(Tables(spark, root).stock_caps)


def quotes_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return quotes_violations(Tables(spark, root).stock_quotes)


def members_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return members_violations(Tables(spark, root).members)


def sector_series_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return sector_series_violations(Tables(spark, root).sector_series)


def late_caps_job(spark: SparkSession, root: str) -> DataFrame:
    return late_caps(Tables(spark, root).stock_caps)


def cap_quote_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cap_quote_gaps(t.stock_caps, t.stock_quotes)


def caps_daily_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return caps_daily_coverage(t.stock_caps, t.listings)
