"""Conforming the landed daily feeds: one row per key, the latest delivery wins.

Deduplication is an aggregation, not a window: ``max(struct(ingested_at, ...))``
picks the latest delivery (ties broken by the following struct fields, NULL
lowest) and Spark combines it map-side before the shuffle, so a key that is
delivered many times never gathers its raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorflow.functions.columns import clean_code, is_ts_code, parse_day, strip


def landed_since(raw: DataFrame, start: dt.date | None) -> DataFrame:
    """Feed rows of ``start`` or later, by the delivered text, so that the scan skips older data.

    Only eight-digit days are readable, and those sort as text; the caller still compares the parsed day.
    """
    return raw if start is None else raw.where(F.col("trade_date") >= start.isoformat().replace("-", ""))


def _keyed(raw: DataFrame, *values: str) -> DataFrame:
    return raw.select(
        clean_code("ts_code").alias("ts_code"),
        parse_day("trade_date").alias("trade_date"),
        *values,
    )


def latest_caps(stock_caps: DataFrame, start: dt.date | None = None) -> DataFrame:
    """Caps rows with a readable day, one per (ts_code, trade_date): the latest delivery.

    Codes are only cleaned here, not validated; callers that join on listed
    securities drop unknown codes through the join.
    """
    rows = _keyed(landed_since(stock_caps, start), "total_mv", "ingested_at").where(F.col("trade_date").isNotNull())
    return (rows.groupBy("ts_code", "trade_date")
            .agg(F.max(F.struct("ingested_at", "total_mv")).alias("w"),
                 F.count(F.lit(1)).cast("int").alias("n_deliveries"))
            .select("ts_code", "trade_date", "w.total_mv", "w.ingested_at", "n_deliveries"))


def latest_quotes(stock_quotes: DataFrame, start: dt.date | None = None) -> DataFrame:
    """Quote rows with a readable day, one per (ts_code, trade_date): the latest delivery."""
    rows = _keyed(landed_since(stock_quotes, start), "close", "pct_chg", "ingested_at").where(F.col("trade_date").isNotNull())
    return (rows.groupBy("ts_code", "trade_date")
            .agg(F.max(F.struct("ingested_at", "close", "pct_chg")).alias("w"),
                 F.count(F.lit(1)).cast("int").alias("n_deliveries"))
            .select("ts_code", "trade_date", "w.close", "w.pct_chg", "w.ingested_at", "n_deliveries"))


def latest_turnover(stock_turnover: DataFrame, start: dt.date | None = None) -> DataFrame:
    """Traded amounts with a readable day, one per (ts_code, trade_date): the latest delivery."""
    rows = _keyed(landed_since(stock_turnover, start), "amount", "ingested_at").where(F.col("trade_date").isNotNull())
    return (rows.groupBy("ts_code", "trade_date").agg(F.max(F.struct("ingested_at", "amount")).alias("w"))
            .select("ts_code", "trade_date", "w.amount"))


def first_and_latest_caps(stock_caps: DataFrame, lag: dt.timedelta, start: dt.date | None = None) -> DataFrame:
    """Each security day's cap as of ``lag`` after the day began (UTC) and as of now, from one aggregate.

    Returns ts_code, trade_date, total_mv, first_mv and in_first (whether any delivery had arrived by then).
    """
    rows = _keyed(landed_since(stock_caps, start), "total_mv", "ingested_at").where(F.col("trade_date").isNotNull())
    computed = F.unix_date("trade_date").cast("long") * 86_400_000_000 + lag // dt.timedelta(microseconds=1)
    delivery = F.struct("ingested_at", "total_mv")
    return (rows.groupBy("ts_code", "trade_date")
            .agg(F.max(delivery).alias("w"), F.max(F.when(F.unix_micros("ingested_at") < computed, delivery)).alias("f"))
            .select("ts_code", "trade_date", "w.total_mv", F.col("f.total_mv").alias("first_mv"), F.col("f").isNotNull().alias("in_first")))


def split_valid(raw: DataFrame, *values: str) -> tuple[DataFrame, DataFrame]:
    """Split a landed feed into readable rows and quarantined rows with a reason."""
    rows = raw.select(
        F.col("ts_code").alias("raw_ts_code"),
        F.col("trade_date").alias("raw_trade_date"),
        clean_code("ts_code").alias("ts_code"),
        parse_day("trade_date").alias("trade_date"),
        *values,
    )
    reason = (F.when(F.col("trade_date").isNull(), F.lit("bad_date"))
              .when(~is_ts_code("ts_code"), F.lit("bad_code")))
    tagged = rows.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason", "raw_ts_code", "raw_trade_date")
    bad = tagged.where(F.col("reason").isNotNull()).select(
        F.col("raw_ts_code").alias("ts_code"), F.col("raw_trade_date").alias("trade_date"),
        *values, "reason")
    return good, bad


def conform_caps(stock_caps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean caps table (one row per security and day) and the quarantined rows."""
    good, bad = split_valid(stock_caps, "total_mv", "ingested_at")
    clean = (good.groupBy("ts_code", "trade_date")
             .agg(F.max(F.struct("ingested_at", "total_mv")).alias("w"),
                  F.count(F.lit(1)).cast("int").alias("n_deliveries"))
             .select("ts_code", "trade_date", "w.total_mv", "w.ingested_at", "n_deliveries"))
    return clean, bad


def conform_quotes(stock_quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean quotes table (one row per security and day) and the quarantined rows."""
    good, bad = split_valid(stock_quotes, "close", "pct_chg", "ingested_at")
    clean = (good.groupBy("ts_code", "trade_date")
             .agg(F.max(F.struct("ingested_at", "close", "pct_chg")).alias("w"),
                  F.count(F.lit(1)).cast("int").alias("n_deliveries"))
             .select("ts_code", "trade_date", "w.close", "w.pct_chg", "w.ingested_at", "n_deliveries"))
    return clean, bad


def conform_index(index_quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per index and day (larger close, then larger pct_chg) and unreadable rows."""
    rows = index_quotes.select(
        F.col("ts_code").alias("raw_ts_code"), F.col("trade_date").alias("raw_trade_date"),
        clean_code("ts_code").alias("ts_code"), parse_day("trade_date").alias("trade_date"),
        "close", "pct_chg")
    clean = (rows.where(F.col("trade_date").isNotNull())
             .groupBy("ts_code", "trade_date")
             .agg(F.max(F.struct("close", "pct_chg")).alias("w"))
             .select("ts_code", "trade_date", "w.close", "w.pct_chg"))
    bad = rows.where(F.col("trade_date").isNull()).select(
        F.col("raw_ts_code").alias("ts_code"), F.col("raw_trade_date").alias("trade_date"),
        "close", "pct_chg", F.lit("bad_date").alias("reason"))
    return clean, bad


def index_series(index_quotes: DataFrame, index_code: str) -> DataFrame:
    """One index's daily rows (trade_date, close, pct_chg), exact repeats once.

    Codes are compared cleaned, which keeps padded or lower-case ones.
    """
    clean, _ = conform_index(index_quotes)
    return clean.where(F.col("ts_code") == index_code.strip().upper()).drop("ts_code")


def conform_listings(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Listed securities split into stock code and exchange, and rejected codes."""
    rows = listings.select(
        F.col("ts_code").alias("raw_ts_code"),
        clean_code("ts_code").alias("ts_code"),
        strip("name").alias("name"),
        parse_day("list_date").alias("list_date"),
        parse_day("delist_date").alias("delist_date"),
    )
    ok = is_ts_code("ts_code")
    clean = rows.where(ok).select(
        "ts_code",
        F.substring("ts_code", 1, 6).alias("stock_code"),
        F.substring("ts_code", 8, 2).alias("exchange"),
        "name", "list_date", "delist_date")
    bad = rows.where(~ok).select(F.col("raw_ts_code").alias("ts_code"), "name",
                                 F.lit("bad_code").alias("reason"))
    return clean, bad


def listed_securities(listings: DataFrame) -> DataFrame:
    """(ts_code, stock_code) of every listing: the code cleaned and its first six characters."""
    return listings.select(clean_code("ts_code").alias("ts_code")).select(
        "ts_code", F.substring("ts_code", 1, 6).alias("stock_code"))
