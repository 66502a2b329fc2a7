"""Packing documents into fixed-length training sequences.

Documents are cut at the sequence length; what is left of them is packed over
the histogram of lengths: longest lengths first, each into the pack that is
shortest so far, for all documents of a length at once.  The result is a short
list of patterns (lengths that fill one sequence) with counts.  A piece finds
its pattern by its rank among the pieces of its length.  Every pack becomes one
sequence; what it lacks to the sequence length is left for padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.llm.common import batch_slices, cut_lineage, read_table
from sectorflow.llm.tokens import BLOCK_BYTES, default_tokenizer, word_tokenizer

SEQUENCE = 1024


def pack_lengths(histogram: dict[int, int], most: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths, longest first) with counts that together use up ``histogram`` (length to count)."""
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by total length
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            shortest = min((total for total, found in packs.items() if found), default=most)
            if shortest + length > most:  # no pack has room: new ones take as many of this length as fit
                fit = most // length
                for times, count in ((fit, left // fit), (left % fit, 1)):
                    if times and count:
                        packs[times * length].append(((length,) * times, count))
                break
            pattern, count = packs[shortest].pop()
            used = min(count, left)
            if used < count:
                packs[shortest].append((pattern, count - used))
            packs[shortest + length].append((pattern + (length,), used))
            left -= used
    return [(pattern, count) for total in sorted(packs, reverse=True) for pattern, count in packs[total]]


class Slots:
    """Where the pieces of each length go: by rank, to a pattern, its repetition and the place in it."""

    def __init__(self, patterns: list[tuple[tuple[int, ...], int]], most: int = SEQUENCE) -> None:
        self.most = most
        slots, sequence = defaultdict(list), 0
        for pattern, count in patterns:
            at = sequence * most
            for length in dict.fromkeys(pattern):  # equal lengths stand side by side
                times = pattern.count(length)
                slots[length].append((count * times, times, at))
                at += length * times
            sequence += count
        self.slots = {length: (np.cumsum([0] + [x[0] for x in found]), *np.array([x[1:] for x in found], np.int64).T)
                      for length, found in slots.items()}

    def positions(self, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """First token's position, counted over all sequences, padding included, laid end to end."""
        out = np.zeros(len(lengths), np.int64)
        order = np.argsort(lengths, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(group):
                length = int(lengths[group[0]])
                starts, times, base = self.slots[length]
                k = np.searchsorted(starts, ranks[group], "right") - 1
                repeat, place = np.divmod(ranks[group] - starts[k], times[k])
                out[group] = base[k] + repeat * self.most + place * length
        return out


def _pieces(documents: DataFrame, tokenizer: str, end_id: int, most: int) -> DataFrame:
    """Documents as ids cut at ``most``, each piece numbered among those of its length in its task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = word_tokenizer(tokenizer), TaskContext.get().partitionId(), defaultdict(int)
        width, end = words.dtype.itemsize, np.array([end_id], words.dtype).tobytes()
        for batch in batch_slices(batches, "text", BLOCK_BYTES):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text").to_pylist())):
                ids += end
                for at in range(0, len(ids), most * width):
                    piece = ids[at:at + most * width]
                    length = len(piece) // width
                    rows.append((doc_id, at // width, length, len(ids) // width, part, seen[length], width, piece))
                    seen[length] += 1
            names = ("doc_id", "start", "length", "doc_tokens", "part", "place", "width", "ids")
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))
        words.forget()

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, part long, place long, width long, ids binary")


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, most: int = SEQUENCE) -> DataFrame:
    """Pieces of all documents, placed in sequences of ``most`` tokens.

    ``documents`` has doc_id and text (null: empty); other columns are ignored.
    Each document's ids are followed by ``end_id``.  Returns doc_id, start (the
    document's tokens before the piece), length, doc_tokens, sequence_id, offset
    and ids (little-endian unsigned 32-bit integers).  Every id lies in one
    piece, documents are only cut at multiples of ``most``, and sequences have no gaps before their end.
    """
    pieces = cut_lineage(_pieces(documents, tokenizer, end_id, most))
    counts = cut_lineage(pieces.groupBy("length", "part").count())
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = Slots(pack_lengths(histogram, most), most)
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    ranked = pieces.join(counts.select("length", "part", before.alias("before")), ["length", "part"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
        for batch in batches:
            lengths, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            rows = []
            for at, doc_id, start, length, size, width, ids in zip(slots.positions(lengths, rank).tolist(), *(
                    batch.column(c).to_pylist() for c in ("doc_id", "start", "length", "doc_tokens", "width", "ids"))):
                rows.append((doc_id, start, length, size, *divmod(at, most), np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()))
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))

    return ranked.select("doc_id", "start", "length", "doc_tokens", "width", "ids", (F.col("before") + F.col("place")).alias("rank")).mapInArrow(
        place, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each document closed by id 0."""
    packed = pack_documents(read_table(spark, root, "documents"), default_tokenizer(), end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
