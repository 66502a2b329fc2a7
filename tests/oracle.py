"""Run reference SQL in DuckDB over the landed tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["catalog_pages", "member_pages", "members", "listings", "stock_caps",
          "stock_quotes", "stock_turnover", "index_quotes", "sector_series"]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _close(a, b) -> bool:
    """Equal but for the last digits of doubles, whose sums and products depend on their order."""
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9))
               for x, y in zip(a, b))


def compare(spark_df, root: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and the reference SQL (empty when equal)."""
    cols, expected = duck_rows(root, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns {spark_df.columns} != {cols}")
    found = [tuple(r) for r in spark_df.collect()]
    got, want = norm_rows(found), norm_rows(expected)
    if got != want:
        order = [i for i, f in enumerate(spark_df.schema) if f.dataType.typeName() not in ("double", "float")]
        found, expected = (sorted(rows, key=lambda r: repr([_norm(r[i]) for i in order])) for rows in (found, expected))
        if len(found) == len(expected) and all(map(_close, found, expected)):
            return problems
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        problems.append(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                        f"extra {extra}; missing {missing}")
    return problems
