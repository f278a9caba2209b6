"""Streaming aggregates over landed files: minute bars and the request log.

Each job declares its input schema, keeps per-key state in a checkpoint, and maintains a
change-log table (see ``changelog``). The ``*_updates`` functions build the streaming
aggregates; the others read the current result back as a batch DataFrame. No watermark is set:
a row for any past day, however late, must still be counted, so the state is exactly one row per
key. Bars and statements are merged into their curated tables instead (see ``bar_upsert``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import bad_date, utc_day
from ledgerlake.operators import curated
from ledgerlake.streaming.changelog import current_view, run_to_end

MINUTE_COLUMNS = ["symbol", "bar_time", "open", "high", "low", "close", "volume", "n_rows"]
DAILY_FROM_MINUTES = ["symbol", "trade_date", "open", "high", "low", "close", "volume",
                      "n_minutes"]
REQUEST_COUNT_COLUMNS = ["tool", "issue_day", "n_requests", "n_distinct_ids", "n_bad_dates"]


def minute_updates(stream: DataFrame) -> DataFrame:
    """Streaming minute bars collapsed per (symbol, bar_time)."""
    return curated.minute_bars(stream)


def minute_table(spark: SparkSession, sink: str) -> DataFrame:
    return current_view(spark, sink, curated.MINUTE_KEY, MINUTE_COLUMNS)


def daily_from_minutes(minutes: DataFrame) -> DataFrame:
    """Roll collapsed minute bars into one bar per symbol and wall-clock day."""
    d = minutes.withColumn("trade_date", F.to_date("bar_time"))
    out = d.groupBy("symbol", "trade_date").agg(
        F.min_by("open", "bar_time").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "bar_time").alias("close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n_minutes"))
    return out.select(*DAILY_FROM_MINUTES)


def request_updates(stream: DataFrame) -> DataFrame:
    """Streaming counts per (tool, UTC issue day, request_id)."""
    r = stream.select("tool", utc_day(F.col("issued_at")).alias("issue_day"), "request_id",
                      (bad_date(F.col("start_date")) | bad_date(F.col("end_date"))).alias("bad"))
    return r.groupBy("tool", "issue_day", "request_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("bad")).alias("n_bad"))


def request_counts(spark: SparkSession, sink: str) -> DataFrame:
    per_id = current_view(spark, sink, ["tool", "issue_day", "request_id"],
                          ["tool", "issue_day", "request_id", "n", "n_bad"])
    out = per_id.groupBy("tool", "issue_day").agg(
        F.sum("n").alias("n_requests"), F.count(F.lit(1)).alias("n_distinct_ids"),
        F.sum("n_bad").alias("n_bad_dates"))
    return out.select(*REQUEST_COUNT_COLUMNS)


def run(updates: DataFrame, sink: str, checkpoint: str) -> None:
    """Process all files available now into the change log at ``sink``."""
    run_to_end(updates, sink, checkpoint)
