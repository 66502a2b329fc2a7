"""Helpers shared by the corpus operations: lineage cuts, bounded Arrow slices and hashed words."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.session import ensure_checkpoint_dir

# White space that separates words: space and the controls from tab to carriage return.
WHITE_SPACE = "\\x20\\x09-\\x0D"
# Text handled at once; intermediate arrays take about forty times as much.
BLOCK_BYTES = 1 << 20
# The same where arrays hold several numbers for each character, so that a worker keeps little memory between tasks.
SMALL_BLOCK_BYTES = 1 << 18
# Most labelled texts that a classifier is fitted on.
SAMPLE_ROWS = 20_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the driver and all executors reach."""
    return spark.sparkContext.getCheckpointDir() or ensure_checkpoint_dir(spark)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, **options: str) -> DataFrame:
    """Like ``cut_lineage``, as a Parquet table, whose size the planner knows when it picks a join."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def fold(id_column: str, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str,
                   sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``sample_rows`` labelled texts, chosen by a hash of their id.

    The bound makes the labels small enough to broadcast, so no text is shuffled for the join.
    """
    chosen = (labels.where(F.col(label).isin(0, 1))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def text_slices(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``most`` bytes; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def batch_slices(batches: Iterable[pa.RecordBatch], column: str,
                 most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``most`` bytes of text each."""
    for batch in batches:
        start = 0
        for part in text_slices(batch.column(column), most):
            yield batch.slice(start, len(part))
            start += len(part)


@lru_cache(maxsize=1)
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """Random 64-bit value of each byte, equal for both cases of A-Z, and which bytes are white space."""
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    space = np.zeros(256, dtype=bool)
    space[[32, *range(9, 14)]] = True
    return values, space


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b, np.uint64)]))
                 for b in (base, pow(base, -1, 2**64)))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a finaliser of multiply and shift steps)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """Each value once, in order (much faster on integers than ``numpy.unique``)."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z in lower case, and the index of each text's first word.

    The second array has one entry more than there are texts, so the words of
    text ``i`` are ``hashes[first[i]:first[i + 1]]``.  Null counts as empty.
    """
    values, space = _byte_values()
    texts = pc.fill_null(texts, "")
    data = np.frombuffer("\n".join(texts.to_pylist()).encode(), np.uint8)
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    text_starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    hashes, starts, at = [], [], 0
    while at < len(data):
        stop = min(at + 2 * SMALL_BLOCK_BYTES, len(data))
        while stop < len(data) and not space[data[stop - 1]]:  # a block ends at white space
            gap = np.flatnonzero(space[data[at:stop]])
            stop = at + int(gap[-1]) + 1 if len(gap) else min(2 * stop - at, len(data))
        block = data[at:stop]
        inside = np.concatenate([[False], ~space[block], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[0::2], edges[1::2]
        power, inverse = _powers(max(2 * SMALL_BLOCK_BYTES, 1 << (len(block) - 1).bit_length()))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[block] * power[:len(block)])])
        hashes.append(mix((sums[last] - sums[first]) * inverse[first]))
        starts.append(first + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each run of rows that agree in ``keys``; the rows arrive sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        found = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        start = 0
        for i, key in enumerate(found):
            if key != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, key
        if start < len(found):
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
