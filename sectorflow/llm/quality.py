"""Text quality by a sparse ensemble of rules.

Small decision trees on text statistics propose rules: each path from a root is
a conjunction of bounds.  A logistic regression with an absolute-value penalty
weighs the rules and drops most of them.  What is left compiles into one Spark
column expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import fold, hashed_words, labelled_texts, read_table, text_slices

STATISTICS = ("words", "word_bytes", "upper", "digits", "marks", "other_bytes", "lines", "distinct", "most_frequent", "repeated")
TREES, DEPTH, THRESHOLDS = 40, 3, 24
PENALTY = 1e-3

# A rule holds bounds (statistic, is it an upper bound, value).
Rule = tuple[tuple[int, bool, float], ...]


def _classes() -> np.ndarray:
    """Class of each byte: lower case, upper case, digit, white space, line end, mark, beyond ASCII."""
    table = np.full(256, 5)
    table[97:123], table[65:91], table[48:58], table[128:] = 0, 1, 2, 6
    table[[32, 9, 11, 12, 13]], table[10] = 3, 4
    return table


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text: counts of words, bytes per word, and shares of bytes and words."""
    texts, classes = pc.fill_null(texts, ""), _classes()
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    n = len(texts)
    bytes_of = np.bincount(np.repeat(np.arange(n) * 7, lengths) + classes[data], minlength=7 * n).reshape(n, 7)
    hashes, first = hashed_words(texts)
    words = np.diff(first)
    same = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1])]) if len(hashes) else np.zeros(1)
    out = np.zeros((n, len(STATISTICS)))
    for i in np.flatnonzero(words):
        start, stop = first[i], first[i + 1]
        ordered = np.sort(hashes[start:stop])
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
        out[i, 7:] = len(edges) - 1, np.diff(edges).max(), same[stop - 1] - same[start]
    some, size = np.maximum(words, 1), np.maximum(lengths, 1)
    out[:, 0] = words
    out[:, 1] = (lengths - bytes_of[:, 3] - bytes_of[:, 4]) / some
    out[:, 2:7] = bytes_of[:, [1, 2, 5, 6, 4]] / size[:, None]
    out[:, 7:] /= some[:, None]
    return out


def text_statistics(text: Column) -> Column:
    """The STATISTICS of a text as a struct; null counts as empty."""

    def compute(texts: pa.Array) -> pa.Array:
        found = np.concatenate([np.zeros((0, len(STATISTICS))), *(statistics(part) for part in text_slices(texts))])
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], names=list(STATISTICS))

    return F.arrow_udf(compute, ", ".join(f"{s} double" for s in STATISTICS))(text)


def _holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.all([x[:, s] <= value if upper else x[:, s] > value for s, upper, value in rule], axis=0)


def tree_rules(x: np.ndarray, target: np.ndarray, bounds: list[np.ndarray], rng: np.random.Generator, rule: Rule = ()) -> list[Rule]:
    """All paths of a regression tree on a random half of the statistics at each split."""
    best = (1e-9, None)
    for s in rng.permutation(x.shape[1])[:(x.shape[1] + 1) // 2]:
        below = x[:, s, None] <= bounds[s]
        n, total = below.sum(0), target @ below
        inside = np.minimum(n, len(x) - n) >= 5
        gain = np.where(inside, total**2 / np.maximum(n, 1) + (target.sum() - total)**2 / np.maximum(len(x) - n, 1), 0) - target.sum()**2 / len(x)
        k = int(np.argmax(gain))
        if gain[k] > best[0]:
            best = (gain[k], (int(s), float(bounds[s][k])))
    if best[1] is None:
        return []
    s, value = best[1]
    found = []
    for upper, rows in ((True, x[:, s] <= value), (False, x[:, s] > value)):
        path = rule + ((s, upper, value),)
        found.append(path)
        if len(path) < DEPTH:
            found += tree_rules(x[rows], target[rows], bounds, rng, path)
    return found


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules over named statistics."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self, stats: Column) -> Column:
        """Probability of good quality as an expression over a statistics struct."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for s, upper, value in rule:
                holds &= stats[STATISTICS[s]] <= value if upper else stats[STATISTICS[s]] > value
            total += F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY, steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression with an absolute-value penalty, by accelerated proximal steps."""
    rate = 4 / (np.linalg.norm(x, 2)**2 / len(x) + 1)
    w, b = np.zeros(x.shape[1]), float(np.log(y.mean() / (1 - y.mean())))
    last_w, last_b = w, b
    for step in range(steps):
        momentum = step / (step + 3)
        ahead, bias = w + momentum * (w - last_w), b + momentum * (b - last_b)
        error = (1 / (1 + np.exp(-np.clip(x @ ahead + bias, -500, 500))) - y) / len(y)
        last_w, last_b = w, b
        w = ahead - rate * (x.T @ error)
        w, b = np.sign(w) * np.maximum(np.abs(w) - rate * penalty, 0), bias - rate * error.sum()
    return w, b


def fit(x: np.ndarray, y: np.ndarray, seed: int = 7) -> RuleEnsemble:
    """Fit on statistics ``x`` and labels ``y``; without both classes the score is their smoothed share."""
    share = (y.sum() + 1) / (len(y) + 2)
    if not 0 < y.sum() < len(y):
        return RuleEnsemble((), float(np.log(share / (1 - share))))
    rng, margin, found = np.random.default_rng(seed), np.zeros(len(y)), {}
    bounds = [np.unique(np.quantile(x[:, s], np.linspace(0.01, 0.99, THRESHOLDS))) for s in range(x.shape[1])]
    for _ in range(TREES):  # each tree explains what those before it leave
        left = y - 1 / (1 + np.exp(-margin))
        rows = rng.random(len(y)) < 0.5
        if not rows.any():
            continue
        for rule in tree_rules(x[rows], left[rows], bounds, rng):
            holds = found.setdefault(rule, _holds(rule, x))
            if holds.any():
                margin += 0.3 * holds * left[holds].mean()
    rules = [(rule, holds) for rule, holds in found.items() if 0 < holds.sum() < len(y)]
    if not rules:
        return RuleEnsemble((), float(np.log(share / (1 - share))))
    weights, intercept = lasso_logistic(np.array([h for _, h in rules], float).T, y)
    return RuleEnsemble(tuple((rule, float(w)) for (rule, _), w in zip(rules, weights) if w), float(intercept))


def fit_labelled(texts: DataFrame) -> RuleEnsemble:
    """Fit on ``texts`` (text, label 0 or 1), a bounded sample whose statistics fit on the driver."""
    table = texts.select(text_statistics(F.col("text")).alias("s"), "label").select("s.*", "label").toArrow()
    x = np.column_stack([table.column(s).to_numpy() for s in STATISTICS])
    order = np.lexsort([*x.T, table.column("label").to_numpy()])  # the same rules whatever order rows arrive in
    return fit(x[order], table.column("label").to_numpy()[order].astype(float))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out quarter."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(fold("doc_id", 4) != 2)
    model = fit_labelled(labelled_texts(documents, labels, "quality"))
    stats = documents.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), text_statistics(F.col("text")).alias("stats"))
    return (stats.select("doc_id", "held_out", model.score(F.col("stats")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
