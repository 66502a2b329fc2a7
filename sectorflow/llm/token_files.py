"""Token files: frequency-ranked ids in byte-aligned variable-length coding.

The most frequent ids get the smallest numbers, so most take one byte.  A block
holds whole documents: control bytes with the byte lengths of four numbers
each, and apart from them the numbers' bytes.  Reading is a table lookup of the
control bytes and one masked copy in numpy.

Blocks are rows of Parquet files, which Spark commits and reads on any file
system, in ascending order of doc_id within and across files:
``part, block, start`` (tokens before it in its part), ``doc_ids, lengths``
(tokens of each document), ``control, data``.  A ``ranks`` folder beside them
holds the ids in order of frequency.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import batch_slices, read_table, shared_folder, written
from sectorflow.llm.tokens import BLOCK_BYTES, default_tokenizer, word_tokenizer

BLOCK_TOKENS = 1 << 18
# Byte lengths of the four numbers that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
PLACES = np.arange(4, dtype=np.uint8)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, "<u4")
    padded[:len(numbers)] = numbers
    extra = (padded >= 1 << 8).astype(np.uint8) + (padded >= 1 << 16) + (padded >= 1 << 24)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 4)[PLACES <= extra[:, None]].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1, 1)
    out = np.zeros((len(lengths), 4), np.uint8)
    out[PLACES < lengths] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()[:n]


def token_ids(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, ids): ids of each whole text and ``end_id``; null text counts as empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        end = np.array([end_id], words.dtype).tobytes()
        for batch in batch_slices(batches, "text", BLOCK_BYTES):
            ids, width = [x + end for x in words.encode(batch.column("text").to_pylist())], words.dtype.itemsize
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n": pa.array([len(x) // width for x in ids], pa.int64()),
                "width": pa.array([width] * len(ids), pa.int32()),
                "ids": pa.array(ids, pa.binary())})
        words.forget()

    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(encode, "doc_id long, n long, width int, ids binary"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1, np.int64)
    for batch in batch_slices(batches, "ids"):
        ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), f"<u{batch.column('width')[0]}")
        more = np.bincount(ids, minlength=len(counts))
        more[:len(counts)] += counts
        counts = more
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"id": found, "n": counts[found]})


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``documents`` (doc_id, unique; text) into token files under ``path``.

    Documents are written whole, also empty ones, which hold ``end_id`` alone;
    an empty table gives files without blocks.
    """
    spark = documents.sparkSession
    tokens = written(token_ids(documents, tokenizer, end_id), compression="zstd")
    # One row for each id that occurs: never more than the vocabulary.
    counts = tokens.select("width", "ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    ranked = counts.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy()
    spark.createDataFrame([(ranked.astype("<u4").tobytes(),)], "ids binary").write.parquet(f"{path}/ranks")
    ranks = np.zeros(int(ranked.max(initial=0)) + 1, "<u4")
    ranks[ranked] = np.arange(len(ranked))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, start = TaskContext.get().partitionId(), 0, 0
        docs, lengths, held, size = [], [], [], 0

        def full() -> pa.RecordBatch:
            control, data = pack(ranks[np.frombuffer(b"".join(held), f"<u{width}")])
            return pa.RecordBatch.from_pydict({
                "part": [part], "block": [block], "start": [start], "doc_ids": [docs],
                "lengths": [lengths], "control": [control], "data": [data]})

        for batch in batches:
            for doc_id, n, width, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n", "width", "ids"))):
                docs.append(doc_id)
                lengths.append(n)
                held.append(ids)
                size += n
                if size >= BLOCK_TOKENS:
                    yield full()
                    block, start, docs, lengths, held, size = block + 1, start + size, [], [], [], 0
        if docs:
            yield full()

    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, "part long, block long, start long, doc_ids array<long>, lengths array<long>, control binary, data binary")
     .write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files: doc_id, start (tokens of all documents before it),
    n_tokens, ids (little-endian unsigned 32-bit integers)."""
    ranked = spark.read.parquet(f"{path}/ranks").first()["ids"]
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before, total = {}, 0
    for row in sizes.orderBy("part").collect():  # one row for each file
        before[row["part"]], total = total, total + row["n"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.frombuffer(ranked, "<u4")
        for batch in batches:
            for row in range(batch.num_rows):
                b = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                ends = np.cumsum(b["lengths"])
                found = ids[unpack(b["control"], b["data"], int(ends[-1]))].tobytes()
                starts = ends - b["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": b["doc_ids"], "start": before[b["part"]] + b["start"] + starts, "n_tokens": b["lengths"],
                    "ids": [found[4 * i:4 * j] for i, j in zip(starts, ends)]})

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into token files and list each document as read back."""
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4()}"
    write_token_files(read_table(spark, root, "documents"), path, default_tokenizer(), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
