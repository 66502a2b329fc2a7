"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Character n-grams are hashed into buckets.  From labelled texts come, per
bucket, the share of toxic and of clean texts that hold it; the log of their
ratio scales the bucket's 0/1 feature in a logistic regression.  Buckets that
tell the classes apart least are left out, so most positions of a text cost a
table lookup only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import SAMPLE_ROWS, SMALL_BLOCK_BYTES, batch_slices, cut_lineage, distinct, fold, labelled_texts, read_table, text_slices

ORDERS = (4, 5, 6)
BUCKET_BITS = 20
# Most buckets the classifier keeps.
FEATURES = 16_384
# A kept bucket is at least e times as frequent in one class as in the other.
LEAST_RATIO = 1.0
FIT_PARTITIONS = 12
# Bucket counts are added up and sent to the driver in so many ranges.
RANGES = 16
# Text features that the fit handles at once.
BLOCK = 1 << 16


def _present(texts: pa.Array, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (index of a text, bucket it holds), each once; ``keep`` marks the buckets of interest."""
    lowered = [(t or "").lower() for t in texts.to_pylist()]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) for t in lowered])
    found = []
    for order in ORDERS:
        if len(codes) < order:
            continue
        h = codes[:len(codes) - order + 1].copy()
        for k in range(1, order):
            h *= np.uint32(0x01000193)
            h ^= codes[k:len(codes) - order + 1 + k]
        h *= np.uint32(0x9E3779B1)
        h >>= np.uint32(32 - BUCKET_BITS)
        at = np.arange(len(h)) if keep is None else np.flatnonzero(keep[h])
        text = np.searchsorted(ends, at, "right")
        whole = at + order <= ends[text]  # not across the end of a text
        found.append((text[whole].astype(np.int64) << BUCKET_BITS) | h[at[whole]])
    pairs = distinct(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the kept buckets and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; null and empty texts get the score of no features."""
        buckets, weights, intercept = self.buckets, self.weights, self.intercept

        def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = np.zeros(1 << BUCKET_BITS)
            table[buckets] = weights
            keep = table != 0
            for texts in columns:
                sums = [np.zeros(0)]
                for part in text_slices(texts, SMALL_BLOCK_BYTES):
                    rows, found = _present(part, keep)
                    sums.append(np.bincount(rows, table[found], len(part)))
                yield pa.array(1 / (1 + np.exp(-(intercept + np.concatenate(sums)))))

        return F.arrow_udf(scores, "double")(text)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class, and how many of them hold each bucket, as a row for each range of buckets."""
    counts, texts = np.zeros((2, 1 << BUCKET_BITS), np.int32), np.zeros(2, np.int64)
    for batch in batch_slices(batches, "text", SMALL_BLOCK_BYTES):
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        rows, buckets = _present(batch.column("text"))
        for label in (0, 1):
            counts[label] += np.bincount(buckets[labels[rows] == label], minlength=counts.shape[1]).astype(np.int32)
            texts[label] += (labels == label).sum()
    if texts.any():
        yield pa.RecordBatch.from_pydict({"range": np.arange(RANGES), "texts": [texts.tobytes()] * RANGES,
                                          "counts": [c.tobytes() for c in np.split(counts, RANGES, 1)]})


def _added(rows: pa.Table) -> pa.Table:
    """One row for all rows of a range."""
    texts, counts = (sum(np.frombuffer(x, kind) for x in rows.column(name).to_pylist())
                     for name, kind in (("texts", np.int64), ("counts", np.int32)))
    return pa.table({"range": rows.column("range")[:1].combine_chunks(), "texts": [texts.tobytes()], "counts": [counts.tobytes()]})


def fit(texts: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on ``texts`` (text, label 0 or 1), which hold ``sample_rows`` rows at most.

    Without rows of both classes the model is constant: the smoothed share of toxic rows.
    """
    texts = cut_lineage(texts.select("text", "label").limit(sample_rows).repartition(FIT_PARTITIONS))
    size = 1 << BUCKET_BITS
    schema = "range long, texts binary, counts binary"
    ranges = texts.mapInArrow(_class_counts, schema).groupBy("range").applyInArrow(_added, schema).toArrow().to_pylist()
    n = np.frombuffer(ranges[0]["texts"], np.int64) if ranges else np.zeros(2)
    if not n.all():
        share = (n[1] + 1) / (n.sum() + 2)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    ratio, telling = np.zeros((RANGES, size // RANGES)), np.zeros((RANGES, size // RANGES))
    for row in ranges:
        counts, k = np.frombuffer(row["counts"], np.int32).reshape(2, -1), row["range"]
        ratio[k] = np.log((counts[1] + 1) / (n[1] + 2)) - np.log((counts[0] + 1) / (n[0] + 2))
        telling[k] = np.abs(ratio[k]) * np.sqrt(counts.sum(0)) * ((counts.sum(0) >= 3) & (np.abs(ratio[k]) >= LEAST_RATIO))
    ratio, telling = ratio.ravel(), telling.ravel()
    buckets = np.sort(np.argsort(-telling, kind="stable")[:min(FEATURES, int((telling > 0).sum()))])
    keep = np.zeros(size, bool)
    keep[buckets] = True

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "text", SMALL_BLOCK_BYTES):
            rows, found = _present(batch.column("text"), keep)
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "label": batch.column("label"),
                "found": pa.ListArray.from_arrays(offsets, pa.array(np.searchsorted(buckets, found).astype(np.int32)))})

    table = texts.mapInArrow(features, "label int, found array<int>").toArrow().combine_chunks()
    found = table.column("found")
    rows = np.repeat(np.arange(len(table), dtype=np.int32), pc.list_value_length(found).to_numpy())
    at = pc.list_flatten(found).to_numpy()
    y = table.column("label").to_numpy().astype(float)
    weights, intercept = _logistic(rows, at, ratio[buckets], y)
    return ToxicityModel(buckets, weights * ratio[buckets], intercept)


def _logistic(rows: np.ndarray, at: np.ndarray, scale: np.ndarray, y: np.ndarray,
              penalty: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression with squared penalty on sparse scaled features, by accelerated gradient steps.

    Text ``rows[i]`` holds feature ``at[i]``.  Sums run over blocks of these pairs, so that nothing else is as long as they are.
    """
    blocks = [(rows[i:i + BLOCK], at[i:i + BLOCK]) for i in range(0, len(rows), BLOCK)]

    def by_text(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(y))
        for text, feature in blocks:
            np.add.at(sums, text, values[feature])
        return sums

    def by_feature(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(scale))
        for text, feature in blocks:
            np.add.at(sums, feature, scale[feature] * values[text])
        return sums

    norms = by_text(scale**2) + 1
    rate = 4 / norms.mean()
    w, b = np.zeros(len(scale)), float(np.log(y.mean() / (1 - y.mean())))
    seen, last = w.copy(), b
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for step in range(steps):
        momentum = step / (step + 3)
        ahead, bias = w + momentum * (w - seen), b + momentum * (b - last)
        p = 1 / (1 + np.exp(-np.clip(bias + by_text(scale * ahead), -500, 500)))
        error = balance * (p - y) / len(y)
        seen, last = w, b
        w = ahead - rate * (by_feature(error) + penalty * ahead)
        b = bias - rate * error.sum()
    return w, b


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(fold("doc_id", 5) != 0)
    model = fit(labelled_texts(documents, labels, "toxic"))
    scored = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
