"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorflow.llm.common import cut_lineage


def _to_smallest(edges: DataFrame, keep: DataFrame) -> DataFrame:
    """Link the far end of each edge in ``keep`` to the smallest neighbour of its near end ``u``."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return keep.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``edges`` (a, b); component_id is the smallest id reachable.

    Alternates two steps until the edges are stars around the smallest ids: link
    all larger neighbours of an id to its smallest one, then all smaller ones.
    Both keep the edge count from growing, combine before they shuffle, and join
    on keys that adaptive execution can split.  An empty table gives no rows.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = cut_lineage(_to_smallest(both, both.where("v > u")).where("u <> v").distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("v"))
        edges = cut_lineage(_to_smallest(large, large).where("u <> v").union(smallest).distinct())
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first())
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        edges.select("v", "v").distinct())
