"""The sector jobs.  Each module exposes DataFrame-level functions and, for each
query, a ``*_job(spark, root)`` function that reads the landed tables under
``root`` and returns the result DataFrame."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns, over the landed tables as views."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
