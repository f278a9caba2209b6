"""Build small landed tables inside a test: rows are dicts, missing columns are NULL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import TABLES
from ledgerlake.sources.tables import clean_doubles

AS_OF = dt.date(2026, 6, 30)
ISSUED = dt.datetime(2026, 6, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = TABLES[name]
    names = schema.fieldNames()
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, f"unknown columns for {name}: {unknown}"
    data = [tuple(r.get(c) for c in names) for r in rows]
    return clean_doubles(spark.createDataFrame(data, schema))


def requests(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Request rows; request_id counts from 1 and as_of / issued_at get defaults."""
    full = []
    for i, r in enumerate(rows, start=1):
        full.append({"request_id": i, "as_of": AS_OF, "issued_at": ISSUED, **r})
    return table(spark, "requests", full)


def bar(symbol: str, day: str, close: float | None, market: str = "a", feed: str = "primary",
        asset_class: str = "stock", adj_factor: float | None = None,
        landed: str = "2026-01-01T00:00:00", **prices) -> dict:
    d = dt.date.fromisoformat(day)
    return {"symbol": symbol, "market": market, "asset_class": asset_class, "trade_date": d,
            "open": prices.get("open", close), "high": prices.get("high", close),
            "low": prices.get("low", close), "close": close,
            "volume": prices.get("volume", 100.0), "adj_factor": adj_factor, "feed": feed,
            "landed_at": dt.datetime.fromisoformat(landed).replace(tzinfo=dt.timezone.utc)}
