"""Ranked lexical search against a plain version that scores every item with every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sectorflow.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _expected(items, documents, top):
    found = [(doc, Counter(_terms(text))) for doc, text in documents if _terms(text) and doc is not None]
    n_texts, n_terms = len(found), sum(sum(c.values()) for _, c in found)
    holding = Counter(t for _, c in found for t in c)
    texts = {}
    for item, text in items:
        if item is not None:
            texts[item] = texts.get(item, []) + _terms(text)
    rows = set()
    for item, words in texts.items():
        scores = []
        for doc, counts in found:
            length = 75 + 25 * sum(counts.values()) * n_texts // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * length)) for t in words if counts[t])
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return rows


@pytest.fixture(scope="module")
def corpus():
    """Made up for the test: ties, repeats, long terms, all kinds of parting characters, nulls and blanks."""
    rng = random.Random(11)
    words = ["Ab", "ab", "é", "É", "x1", "x_1", "q-r", "中文", "a\x7fb", "the", "the", "the", "zeta", "w" * 90]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(120)]
    documents = list(enumerate(texts + texts[:9] + [None, "", "--", "the " * 4000 + "zeta"])) + [(None, "zeta")]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 8)))) for i in range(12)]
    return items + [(3, "zeta zeta"), (50, None), (51, ""), (52, "absent"), (None, "the")], documents


@pytest.mark.parametrize("block_bytes, read_bytes, matches", [(4 << 20, 1 << 20, 1 << 21), (100, 50, 10)])
def test_ranks_equal_plain_scoring(spark, make_documents, corpus, monkeypatch, block_bytes, read_bytes, matches):
    monkeypatch.setattr(lexical_search, "MATCHES", matches)
    items, rows = corpus
    documents = make_documents(rows).withColumns({"n": F.lit("x"), "terms": F.lit(0)}).repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.search_documents(queries, documents, top=7, block_bytes=block_bytes).collect()
    assert {tuple(r) for r in got} == _expected(items, rows, 7) and len(got) == len({tuple(r) for r in got})
    monkeypatch.setattr(lexical_search, "READ_BYTES", read_bytes)
    for _, text in rows:
        data = (text or "").encode()
        assert [t.decode() for some in lexical_search.terms(data) for t in some] == _terms(text)


def test_empty_tables(spark, make_documents):
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search_documents(queries, make_documents([])).count() == 0
    assert lexical_search.search_documents(queries.limit(0), make_documents([(1, "a")])).count() == 0


def test_all_benchmark_items(spark, make_documents, tmp_path):
    rows = [(i, "common " * (i % 3) + "rare") for i in range(60)]
    items = [(1, "Rare"), (2, "common, rare")]
    make_documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = lexical_search.benchmark_matches(spark, str(tmp_path))
    assert {tuple(r) for r in got.collect()} == _expected(items, rows, 20)
