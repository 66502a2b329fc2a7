"""Toxicity classifier on made-up texts: held-out rows, empty inputs and repeated rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from sectorflow.llm import toxicity

INSULTS = ("blorgface", "snarkwit", "grumblod")


def _texts(n, seed):
    """Made up for the test: nonsense words, and in every fourth text one invented insult."""
    rng = random.Random(seed)
    syllables = ["ta", "mi", "ro", "ne", "lu", "sha", "ko", "vi", "der", "on"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
        toxic = int(i % 4 == 0)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts_are_classified(spark):
    model = toxicity.fit(spark.createDataFrame(_texts(300, 1), "doc_id long, text string, label int"))
    unseen = spark.createDataFrame(_texts(200, 2), "doc_id long, text string, label int")
    wrong = unseen.where((model.score(F.col("text")) >= 0.5).cast("int") != F.col("label")).count()
    assert wrong <= 4


def test_odd_texts_have_a_score(spark):
    model = toxicity.fit(spark.createDataFrame(_texts(200, 3), "doc_id long, text string, label int"))
    rows = [(1, None), (2, ""), (3, "ab"), (4, "blorgface " * 200_000), (5, "é\U0001f600"), (5, "é\U0001f600")]
    got = {r[0]: r[1] for r in spark.createDataFrame(rows, "doc_id long, text string")
           .select("doc_id", model.score(F.col("text"))).collect()}
    assert got[1] == got[2] == got[3] < 0.5 < got[4]
    assert all(0 <= x <= 1 for x in got.values())


def test_without_labels_the_score_is_constant(spark):
    empty = spark.createDataFrame([], "text string, label int")
    assert toxicity.fit(empty).intercept == 0
    only_clean = spark.createDataFrame([("a b c", 0)] * 8, "text string, label int")
    assert toxicity.fit(only_clean).intercept < 0


def test_fit_takes_little_memory_beside_its_features():
    texts, features = 2_000, 1_000_000
    rng = np.random.default_rng(5)
    rows = np.sort(rng.integers(0, texts, features)).astype(np.int32)
    at = rng.integers(0, 500, features).astype(np.int32)
    y = (np.arange(texts) % 2).astype(float)
    tracemalloc.start()
    weights, _ = toxicity._logistic(rows, at, rng.normal(size=500), y, steps=3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.isfinite(weights).all() and weights.any()
    assert peak < 4 * features
