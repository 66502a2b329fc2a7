"""Exact deduplication by composable polynomial fingerprints.

A text's fingerprint is its polynomial hash over two prime fields, with its
length.  Hashes of consecutive pieces combine by shifting the first by the
length of the second, so a very long text is cut into pieces that separate
tasks hash.  Texts with equal fingerprints are then compared piece by piece, in
one sorted stream per group; large groups are compared in parts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import WHITE_SPACE, cut_lineage, read_table

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_664_525_317)
CHUNK = 1 << 15
# Characters from which a text is cut into pieces that different tasks hash.
LONG_TEXT = 4_000_000
# A group of n copies is compared in about sqrt(n) / SOLO parts, then part against part.
SOLO = 32

PIECE_TYPE = pa.struct([(n, pa.int64()) for n in ("bytes", "hash_a", "hash_b", "shift_a", "shift_b")])
PIECE_DDL = "bytes long, hash_a long, hash_b long, shift_a long, shift_b long"


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]+", " ")


@lru_cache(maxsize=1)
def _weights() -> np.ndarray:
    """Powers of both bases for the places of a chunk, highest first."""
    out = np.ones((2, CHUNK + 1), np.int64)
    for k, (base, prime) in enumerate(zip(BASES, PRIMES)):
        for i in range(1, CHUNK + 1):
            out[k, i] = out[k, i - 1] * base % prime
    return np.ascontiguousarray(out[:, ::-1])


def _hash(data: bytes) -> tuple[int, int, int, int, int]:
    """Bytes, both hashes, and both factors that shift what stands before."""
    weights, values = _weights(), np.frombuffer(data, np.uint8)
    h, shift = [0, 0], [1, 1]
    for at in range(0, len(values), CHUNK):
        chunk = values[at:at + CHUNK].astype(np.int64) + 1
        for k, prime in enumerate(PRIMES):
            moved = int(weights[k, CHUNK - len(chunk)])
            h[k] = (h[k] * moved + int(chunk @ weights[k, CHUNK + 1 - len(chunk):])) % prime
            shift[k] = shift[k] * moved % prime
    return len(values), *h, *shift


def piece_hash(text: Column) -> Column:
    """Polynomial hashes of a text with the factors needed to combine them."""

    def hashes(texts: pa.Array) -> pa.Array:
        found = np.array([_hash(t.encode()) for t in texts.to_pylist()], np.int64).reshape(-1, 5)
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], fields=list(PIECE_TYPE))

    return F.arrow_udf(hashes, PIECE_DDL)(text)


def fingerprints(texts: DataFrame, long_text: int = LONG_TEXT) -> DataFrame:
    """(doc_id, bytes, fingerprint) of every row of ``texts`` (doc_id, text without nulls)."""
    short = texts.where(F.length("text") <= long_text).select("doc_id", piece_hash(F.col("text")).alias("h"))
    pieces = (texts.where(F.length("text") > long_text)
              .select("doc_id", "text", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / long_text))).alias("piece"))
              .select("doc_id", "piece", F.substring("text", F.col("piece") * long_text + 1, F.lit(long_text)).alias("text"))
              .repartition("doc_id", "piece")
              .select("doc_id", "piece", piece_hash(F.col("text")).alias("h")))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("piece", "h"))), lambda p: p["h"])
    long = pieces.groupBy("doc_id").agg(ordered.alias("parts")).select(
        "doc_id", F.reduce(F.slice("parts", 2, F.size("parts")), F.element_at("parts", 1), lambda a, b: F.struct(
            (a["bytes"] + b["bytes"]).alias("bytes"),
            *[((a[f"hash_{k}"] * b[f"shift_{k}"] + b[f"hash_{k}"]) % p).alias(f"hash_{k}") for k, p in zip("ab", PRIMES)],
            *[(a[f"shift_{k}"] * b[f"shift_{k}"] % p).alias(f"shift_{k}") for k, p in zip("ab", PRIMES)])).alias("h"))
    return short.unionByName(long).select(
        "doc_id", F.col("h.bytes").alias("bytes"),
        (F.shiftleft("h.hash_a", 31) + F.col("h.hash_b")).alias("fingerprint"))


def _same(a: memoryview, b: memoryview, chunk: int = 1 << 20) -> bool:
    return len(a) == len(b) and all(a[i:i + chunk] == b[i:i + chunk] for i in range(0, len(a), chunk))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the first equal text of each row's group, from rows sorted by group and id."""
    group, firsts = None, []
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("bytes", "fingerprint", "part"))))
        ids, keep = batch.column("doc_id").to_pylist(), []
        for key, doc_id, text in zip(keys, ids, batch.column("text")):
            if key != group:
                group, firsts = key, []
            data = memoryview(text.as_buffer()).cast("B")
            first = next((i for i, other in firsts if _same(other, data)), None)
            if first is None:
                first = doc_id
                firsts.append((doc_id, memoryview(bytes(data))))
            keep.append(first)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "keep_id": pa.array(keep, pa.int64())})


def _classes(texts: DataFrame, members: DataFrame) -> DataFrame:
    """(doc_id, keep_id) of ``members`` (doc_id, bytes, fingerprint, part), compared within each part."""
    keys = ["bytes", "fingerprint", "part"]
    return (texts.join(members, "doc_id").repartition(*keys).sortWithinPartitions(*keys, "doc_id")
            .select("doc_id", "text", *keys).mapInArrow(_compare, "doc_id long, keep_id long"))


def exact_duplicates(documents: DataFrame, long_text: int = LONG_TEXT, solo: int = SOLO) -> DataFrame:
    """Class of equal texts of every document: doc_id, keep_id, group_size.

    ``documents`` has doc_id (unique, not null) and text; other columns are
    ignored.  Texts are equal when they agree after white space runs become one
    space; null counts as empty.  The smallest doc_id of a class stays.  Rows
    that repeat a doc_id count as one document if their texts agree.
    """
    texts = documents.select("doc_id", normalised(F.col("text")).alias("text"))
    hashed = cut_lineage(fingerprints(texts, long_text).distinct())
    keys = ["bytes", "fingerprint"]
    groups = hashed.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.sqrt("n") / solo)
    members = cut_lineage(hashed.join(groups, keys).select(
        "doc_id", *keys, parts.alias("parts"), F.pmod(F.xxhash64("doc_id"), parts).alias("part")))
    classes = cut_lineage(_classes(texts, members))
    # The first texts of the parts of a large group are compared once more, all in one part.
    firsts = classes.where("doc_id = keep_id").join(members.where("parts > 1"), "doc_id").select(
        "doc_id", *keys, F.lit(0).cast("long").alias("part"))
    moved = _classes(texts, firsts).select(F.col("doc_id").alias("keep_id"), F.col("keep_id").alias("first_id"))
    classes = cut_lineage(classes.join(moved, "keep_id", "left").select(
        "doc_id", F.coalesce("first_id", "keep_id").alias("keep_id")).distinct())
    sizes = classes.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    return hashed.select("doc_id").join(classes.join(sizes, "keep_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stays for its text, and a digest of the text."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    digests = documents.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return (exact_duplicates(documents).join(digests, "doc_id")
            .select("doc_id", "keep_id", "group_size", (F.col("keep_id") == F.col("doc_id")).alias("kept"), "text_sha256"))
