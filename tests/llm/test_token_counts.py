"""Token counts against the tokenizer libraries' own, whole text by whole text."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from sectorflow.llm import token_counts

# Made up for the test: several scripts, all kinds of white space, combining marks and names of special tokens.
PIECES = ["Hello", "world's", "naïve", "éa", "ΣΑΣ", "12345", "--", " x", "a\x1cb", "<|endoftext|>", "x<|startoftext|>Y",
          "<|ENDOFTEXT|>", "中文字符", "🙂🙂", "I'll", "́z", "<s>", "▁", "the", "cat", "sat"]


def _texts():
    rng = random.Random(3)
    spaces = [" ", " ", " ", " ", "  ", "\n", "\t ", "\r\n"]
    texts = ["".join(p for _ in range(rng.randint(1, 60)) for p in (rng.choice(PIECES), rng.choice(spaces))) for _ in range(80)]
    return [*texts, None, "", " ", "\n\n", "x" * 5000, " ".join(rng.choices(PIECES, k=30_000)), texts[0]]


def _library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        return path, SentencePieceProcessor(model_file=path).encode
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return path, lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(make_documents, name):
    texts = _texts()
    path, encode = _library(name)
    documents = make_documents(list(enumerate(texts))).withColumns({"n_tokens": F.lit("x"), "n_bytes": F.lit(0)})
    got = {r.doc_id: r for r in token_counts.count_tokens(documents, path, limit=40).collect()}
    for i, text in enumerate(texts):
        n = len(encode(text or ""))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 40), text[:80]


def test_all_documents(spark, make_documents, tmp_path):
    rows = [(4, "The cat"), (4, "The cat"), (None, "sat"), (9, None), (7, "cat " * 2049), (8, "cat " * 2048)]
    make_documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = token_counts.document_token_counts(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(4, 7, 2, False), (4, 7, 2, False), (None, 3, 1, False), (9, 0, 0, False), (7, 8196, 2049, True), (8, 8192, 2048, False)], key=str)
    assert token_counts.count_tokens(make_documents(rows).limit(0), _library("word_bpe_49k.json")[0]).count() == 0
