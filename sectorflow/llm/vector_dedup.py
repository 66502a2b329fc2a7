"""Near duplicates among embeddings: every pair of vectors of a label is compared.

Equal vectors collapse to one.  The rest of a label is cut into tiles, and each
tile meets itself and every other one in a task of its own, so no link depends
on where its ends lie.  A task multiplies the tiles block by block in single
precision; pairs near the threshold are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import cut_lineage, read_table, sorted_groups
from sectorflow.llm.components import connected_components

TILE_NUMBERS = 1 << 22  # components of all vectors in a tile
BLOCK = (512, 4096)  # rows and columns compared at once
MARGIN = 1e-5  # more than single precision can be wrong by


def _unit(column) -> np.ndarray:
    """Rows of a list column as vectors of length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def similar_pairs(x: np.ndarray, rows: range, columns: range, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (row, column) of similarity ``least`` or more, block by block; equal ranges give each pair once."""
    single = x.astype(np.float32)
    for i in range(rows.start, rows.stop, BLOCK[0]):
        for j in range(columns.start, columns.stop, BLOCK[1]):
            if rows == columns and j + BLOCK[1] <= i:
                continue
            similar = single[i:min(i + BLOCK[0], rows.stop)] @ single[j:min(j + BLOCK[1], columns.stop)].T
            a, b = np.nonzero(similar >= least - MARGIN)
            close = np.flatnonzero(similar[a, b] < least + MARGIN)
            a, b = a + i, b + j
            good = a < b if rows == columns else np.ones(len(a), bool)
            for at in range(0, len(close), BLOCK[1]):
                k = close[at:at + BLOCK[1]]
                good[k] &= np.einsum("nd,nd->n", x[a[k]], x[b[k]]) >= least
            yield a[good], b[good]


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the ends of all pairs a common root."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _compare(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in sorted_groups(batches, ["label", "first", "second"]):
            ids, copies = tiles.column("set_id").to_numpy(), tiles.column("copies").to_numpy()
            n, first = len(ids), tiles.column("first")[0].as_py()
            rows = columns = range(n)
            if first != tiles.column("second")[0].as_py():  # rows are sorted by tile
                cut = int(np.count_nonzero(tiles.column("tile").to_numpy() == first))
                rows, columns = range(cut), range(cut, n)
            links, root = np.zeros(n), np.arange(n)
            for a, b in similar_pairs(_unit(tiles.column("vector")), rows, columns, least):
                links += np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
                root = _join_roots(root, a, b)
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_pydict({"set_id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[root[linked]]})
    return compare


def near_vectors(vectors: DataFrame, least: float = 0.93, shard: int | None = None) -> DataFrame:
    """Links among vectors of equal label: vec_id, n_links, component_id.

    ``vectors`` has vec_id (unique, not null), embedding (arrays of one length)
    and label; other columns are ignored.  Two vectors link when their cosine is
    ``least`` or more.  component_id is the smallest vec_id reachable by links.
    Vectors that are null, zero, or hold null or non-finite components, and those
    without a label, link with nothing.  ``shard`` is about how many vectors a
    tile holds; by default it follows from their length.
    """
    sound = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) & F.exists("embedding", lambda v: v != 0)
    usable = vectors.where(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))
    sets = cut_lineage(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("set_id"), F.count("*").alias("copies")))
    size = F.lit(shard) if shard else F.greatest(F.lit(TILE_NUMBERS) / F.col("length"), F.lit(1))
    tiles = sets.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("length")).select("label", F.ceil(F.col("n") / size).alias("tiles"))
    keys = ["label", "first", "second"]
    met = (sets.join(tiles, "label").withColumn("tile", F.pmod(F.xxhash64("set_id"), "tiles"))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
           .select("label", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"), "tile", "set_id", "copies", "vector"))
    found = cut_lineage(met.repartition(*keys).sortWithinPartitions(*keys, "tile").mapInArrow(_compare(least), "set_id long, links long, root long"))
    groups = connected_components(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    per_set = (sets.join(counts, "set_id", "left").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "set_id").alias("component_id")))
    per_vector = usable.join(per_set, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return vectors.select("vec_id").join(per_vector, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all embeddings of a label, with the vector of each group that stays."""
    return near_vectors(read_table(spark, root, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
