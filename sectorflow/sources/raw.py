"""Declared schemas of the landed tables and a strict reader for them.

Every job reads its inputs through :func:`read_raw`, so a feed whose file lost
a column or changed a column's type fails the run before any work is done
instead of producing quietly wrong numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STRING = T.StringType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    # Stored catalog pages: menu pages (url ending /center/) and industry list pages.
    "catalog_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", STRING),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", STRING),
    ]),
    # One row per crawled page of a sector's member table.
    "member_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("bk_code", STRING),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", STRING),
    ]),
    # Weekly membership snapshots.
    "members": T.StructType([
        T.StructField("bk_code", STRING),
        T.StructField("bk_name", STRING),
        T.StructField("bk_type", STRING),
        T.StructField("stock_code", STRING),
        T.StructField("stock_name", STRING),
        T.StructField("update_date", T.DateType()),
    ]),
    # Security list; dates are yyyyMMdd text.
    "listings": T.StructType([
        T.StructField("ts_code", STRING),
        T.StructField("name", STRING),
        T.StructField("list_date", STRING),
        T.StructField("delist_date", STRING),
    ]),
    # Daily valuation feed as landed (total_mv in 10,000 yuan).
    "stock_caps": T.StructType([
        T.StructField("ts_code", STRING),
        T.StructField("trade_date", STRING),
        T.StructField("total_mv", T.DecimalType(20, 4)),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    # Daily price feed as landed.
    "stock_quotes": T.StructType([
        T.StructField("ts_code", STRING),
        T.StructField("trade_date", STRING),
        T.StructField("close", T.DecimalType(18, 4)),
        T.StructField("pct_chg", T.DecimalType(12, 4)),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    # Daily trading feed as landed (volume in lots of 100 shares, amount in 1,000 yuan).
    "stock_turnover": T.StructType([
        T.StructField("ts_code", STRING),
        T.StructField("trade_date", STRING),
        T.StructField("volume", T.DecimalType(20, 2)),
        T.StructField("amount", T.DecimalType(20, 3)),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    # Daily index feed.
    "index_quotes": T.StructType([
        T.StructField("ts_code", STRING),
        T.StructField("trade_date", STRING),
        T.StructField("close", T.DecimalType(18, 4)),
        T.StructField("pct_chg", T.DecimalType(12, 4)),
    ]),
    # Sector series stored by earlier runs (total_mv in 100 million yuan).
    "sector_series": T.StructType([
        T.StructField("bk_code", STRING),
        T.StructField("bk_name", STRING),
        T.StructField("trade_date", STRING),
        T.StructField("total_mv", T.FloatType()),
        T.StructField("pct_chg", T.FloatType()),
    ]),
}


class SchemaMismatch(ValueError):
    """A landed table lacks a declared column or carries it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail unless ``df`` carries every declared column of ``name`` with its type.

    Returns the declared columns, in declared order; extra columns are dropped.
    """
    declared = RAW_SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table from ``root`` and enforce its declared schema.

    A table that the jobs maintain as committed versions is read at its
    newest version.
    """
    from sectorflow.sources.store import current_location

    path = table_path(root, name)
    location = current_location(spark, path) or path
    return check_schema(spark.read.parquet(location), name)


class Tables:
    """Lazy access to the landed tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.root, name)
        return self._cache[name]
