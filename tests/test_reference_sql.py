"""Every job with reference SQL returns exactly the rows the SQL states (DuckDB over the same tables)."""

from __future__ import annotations

import os

import pytest
from oracle import compare

from sectorflow.plans import activity, attribution, chain_index, comovement, extract, feeds, market, membership, overlays
from sectorflow.plans import reference_sql, reference_sql_names, repair, returns

MODULES = [activity, attribution, chain_index, comovement, extract, feeds, market, membership, overlays, repair, returns]


def job(name):
    for module in MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_dir, name, sample):
    root = os.path.join(data_dir, sample)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), sample)
    assert compare(job(name)(spark, root), root, reference_sql(name)) == []
