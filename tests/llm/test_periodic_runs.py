"""Runs of repeated words against a search that tries every period at every place."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from sectorflow.llm.periodic_runs import periodic_runs


def _plain_runs(words):
    stretches = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(6, 4 * period):
                stretches.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted((start, stop - start, period) for (start, stop), period in stretches.items())


def _texts():
    """Made up for the test: few different words, so that runs nest, touch and overlap."""
    rng, texts = random.Random(8), []
    for _ in range(400):
        words = []
        while len(words) < rng.choice([0, 5, 40, 150]):
            part = rng.choices(["a", "A", "b", "é", "x\x1fy"][:rng.randint(1, 5)], k=rng.randint(1, 12))
            words += (part * rng.randint(1, 8))[:rng.randint(1, 80)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return [*texts, *texts[:5], None, "", " ", "a a a a a", "a a a a a a", "one " * 20_000 + "end"]


def test_runs_equal_plain_search(make_documents):
    texts = _texts()
    documents = make_documents(list(enumerate(texts))).withColumns({"runs": F.lit("x"), "collapsed": F.lit(0)}).repartition(3)
    got = {r.doc_id: r for r in periodic_runs(documents).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = _plain_runs(words) if len(words) < 1000 else [(0, len(words) - 1, 1)]
        assert [tuple(r) for r in got[i].runs] == runs, text
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (got[i].strongest and tuple(got[i].strongest)) == best
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i].collapsed == b" ".join(w for k, w in enumerate(words) if k not in repeated).decode()


def test_no_rows(make_documents):
    assert periodic_runs(make_documents([]).repartition(2)).count() == 0
