"""Mixing sources to target weights by hash thresholds.

Every document has a stable 60-bit hash.  Per source, a histogram of words over
hash buckets shows in which bucket the source's budget ends; only that bucket is
cut into finer buckets, until it holds one hash.  Documents below the resulting
threshold are taken: no sort, and the same choice in every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.llm.common import WHITE_SPACE, cut_lineage, read_table

LEVELS = 5
BITS = 12  # of the hash, per level


def sized(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size, hash) of every document; size counts words, null text has none."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(f"[^{WHITE_SPACE}]+"))
    return documents.select("doc_id", "source", words.cast("long").alias("size"),
                            F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - LEVELS * BITS).alias("hash"))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add each source's ``target`` to ``sources`` (source, source_size, weight).

    Targets share ``share`` times all sizes by weight.  No target exceeds
    ``most`` times its source's size; the excess is shared again by weight.
    """
    limit, level = F.col("source_size") * most, None
    while True:
        full = F.lit(False) if level is None else F.col("weight") * level >= limit
        row = sources.agg(F.sum("source_size").alias("total"), F.sum(F.when(full, F.col("source_size"))).alias("full"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        if not row["weights"]:
            break
        raised = (share * row["total"] - most * (row["full"] or 0)) / row["weights"]
        if level is not None and raised <= level:
            break
        level = raised
    target = limit if level is None else F.least(limit, F.col("weight") * level)
    return sources.withColumn("target", target.cast("double"))


def _thresholds(table: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold): documents of a source with a smaller hash come near its ``budget``."""
    state = budgets.select("source", "budget", F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        rest = (LEVELS - level) * BITS
        a, b = table.alias("a"), state.alias("b")
        inside = F.shiftright("a.hash", rest + BITS) == F.col("b.prefix")
        buckets = (a.join(b, F.col("a.source").eqNullSafe(F.col("b.source")) & inside)
                   .groupBy("b.source", "b.budget", F.shiftright("a.hash", rest).alias("prefix")).agg(F.sum("a.size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("prefix"))
        # The bucket in which the budget ends, or the last one if all fit.
        ends = F.struct((F.col("upto") <= F.col("budget")).alias("fits"),
                        F.when(F.col("upto") <= F.col("budget"), -F.col("prefix")).otherwise(F.col("prefix")).alias("order"),
                        "prefix", "words", (F.col("budget") - F.col("upto") + F.col("words")).alias("budget"))
        state = buckets.withColumn("upto", upto).groupBy("source").agg(F.min(ends).alias("e")).select("source", "e.prefix", "e.words", "e.budget")
    nearer = F.when((F.col("budget") > 0) & (F.col("budget") * 2 >= F.col("words")), 1).otherwise(0)
    return state.select("source", (F.col("prefix") + nearer).alias("threshold"))


def mix(documents: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often each document enters the mix: doc_id, source, size, source_size, target, copies.

    ``documents`` has doc_id, text and source; other columns are ignored.
    ``weights`` (source, weight) defaults to 5, 2, 1, repeating over the sources
    in order of their names, null last; sources that it lacks weigh nothing.  A
    null source is a source of its own.  Whole documents are taken, so a source
    misses its target by half of one document at most.
    """
    table = cut_lineage(sized(documents))
    sources = table.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:  # one row per source
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, (5, 2, 1))), place % 3 + 1))
    else:
        s, w = sources.alias("s"), weights.alias("w")
        sources = s.join(w, F.col("s.source").eqNullSafe(F.col("w.source")), "left").select("s.*", F.coalesce("w.weight", F.lit(0)).alias("weight"))
    targets = cut_lineage(source_targets(cut_lineage(sources), share, most)
                          .withColumn("rounds", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))))
    budgets = targets.select("source", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget"))
    t, cut = targets.alias("t"), _thresholds(table, budgets).alias("c")
    plan = cut_lineage(t.join(cut, F.col("t.source").eqNullSafe(F.col("c.source"))).select("t.*", "c.threshold"))
    d, p = table.alias("d"), plan.alias("p")
    return d.join(p, F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "d.doc_id", "d.source", "d.size", "p.source_size", "p.target",
        (F.col("p.rounds") + (F.col("d.hash") < F.col("p.threshold")).cast("long")).alias("copies"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with its source's size and target."""
    mixed = mix(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
