"""Fixtures of the corpus tests: rows that the tests make up."""

from __future__ import annotations

import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Turn (doc_id, text) or (doc_id, text, source) tuples into a documents table."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", None if r[1] is None else len(r[1])) for r in rows]
        return spark.createDataFrame(full, DOCUMENT_SCHEMA)

    return make
