"""Curated tables built from raw landings.

Landed tables repeat rows, re-land corrected bars and arrive out of order. These jobs keep
one current row per natural key with a stated tie rule and count the landings. Each is a
single grouped aggregation, so repeated landings of a hot key collapse map-side before the
shuffle and no key ever needs all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import bad_date, parse_ymd, micros_after_day_start, SECONDS_PER_DAY

BAR_KEY = ["symbol", "feed", "trade_date"]
# Tie rule of the current bar: latest landing, then greatest close, volume, open, high,
# low, adj_factor. NULL sorts below any value inside a struct, so max() puts nulls last.
BAR_ORDER = ["landed_at", "close", "volume", "open", "high", "low", "adj_factor"]
BAR_COLUMNS = ["symbol", "feed", "trade_date", "market", "asset_class", "open", "high", "low",
               "close", "volume", "adj_factor", "landed_at", "n_landings"]

MINUTE_KEY = ["symbol", "bar_time"]
MINUTE_ORDER = ["volume", "close", "open", "high", "low"]

STATEMENT_KEY = ["symbol", "report_type", "report_date", "item"]
STATEMENT_COLUMNS = STATEMENT_KEY + ["value", "announce_date", "n_versions"]


def bar_winner() -> Column:
    return F.max(F.struct(*[F.col(c) for c in BAR_ORDER], F.col("market"), F.col("asset_class")))


def late_flag(landed_at: Column, trade_date: Column) -> Column:
    """A landing more than one day after the UTC start of its trade date."""
    return micros_after_day_start(landed_at, trade_date) > SECONDS_PER_DAY * 1_000_000


def current_bars(daily_bars: DataFrame, with_late: bool = False) -> DataFrame:
    """One current bar per (symbol, feed, trade_date) with its number of landings."""
    aggs = [bar_winner().alias("w"), F.count(F.lit(1)).alias("n_landings")]
    if with_late:
        aggs.append(F.count_if(late_flag(F.col("landed_at"), F.col("trade_date"))).alias("n_late"))
    out = daily_bars.groupBy(*BAR_KEY).agg(*aggs)
    cols = [F.col(k) for k in BAR_KEY] + [F.col(f"w.{c}").alias(c) for c in
            ["market", "asset_class", "open", "high", "low", "close", "volume", "adj_factor",
             "landed_at"]] + [F.col("n_landings")]
    if with_late:
        cols.append(F.col("n_late"))
    return out.select(*cols)


def write_curated_bars(bars: DataFrame, path: str) -> None:
    """Store current bars partitioned by market and trade year, replacing earlier output.

    The folders are named by a copy of the market: a folder name can't tell an empty market
    from a missing one, the stored column can.

    Rows are range-partitioned on (market, trade_year, symbol) first: each task writes a
    contiguous slice into one or two folders, so a folder gets a few large files rather
    than one small file per task, and a large market-year is still split across tasks.
    """
    b = bars.withColumn("trade_year", F.year("trade_date")).withColumn(
        "market_folder", F.col("market"))
    (b.repartitionByRange("market", "trade_year", "symbol")
     .sortWithinPartitions("market", "trade_year", "symbol", "trade_date")
     .write.mode("overwrite").partitionBy("market_folder", "trade_year").parquet(path))


def minute_bars(cb_minute_bars: DataFrame) -> DataFrame:
    """One bar per (symbol, bar_time): greatest volume, then close, open, high, low."""
    out = cb_minute_bars.groupBy(*MINUTE_KEY).agg(
        F.max(F.struct(*[F.col(c) for c in MINUTE_ORDER])).alias("w"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return out.select("symbol", "bar_time", *[F.col(f"w.{c}").alias(c) for c in
                      ["open", "high", "low", "close", "volume"]], "n_rows")


def write_minute_bars(bars: DataFrame, path: str) -> None:
    """Store minute bars partitioned by trade day (the wall-clock date of bar_time), range
    partitioned on (day, symbol) so each task writes few day folders."""
    (bars.withColumn("trade_day", F.to_date("bar_time"))
     .repartitionByRange("trade_day", "symbol")
     .sortWithinPartitions("trade_day", "symbol", "bar_time")
     .write.mode("overwrite").partitionBy("trade_day").parquet(path))


def statement_winner() -> Column:
    return F.max(F.struct(F.col("announce_date"), F.col("value")))


def statements(fin_statements: DataFrame) -> DataFrame:
    """Latest announced value per report item; ties to the greatest value, nulls last."""
    out = fin_statements.groupBy(*STATEMENT_KEY).agg(
        statement_winner().alias("w"), F.count(F.lit(1)).alias("n_versions"))
    return out.select(*STATEMENT_KEY, F.col("w.value").alias("value"),
                      F.col("w.announce_date").alias("announce_date"), "n_versions")


def write_statements(df: DataFrame, path: str) -> None:
    """Store statements in one folder per report type, named by a copy of it, so an empty type
    stays apart from a missing one."""
    (df.withColumn("type_folder", F.col("report_type"))
     .sortWithinPartitions("report_type", "symbol", "report_date")
     .write.mode("overwrite").partitionBy("type_folder").parquet(path))


def bond_issues(raw: DataFrame) -> DataFrame:
    """Distinct issue rows with their number of copies; codes stay text."""
    cols = ["bond_code", "bond_name", "issuer", "issue_date", "rating"]
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))


def write_bond_issues(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def typed_requests(requests: DataFrame) -> DataFrame:
    """One typed row per request_id: parsed dates and flags for unreadable ones.

    Request ids are unique in a healthy log; should one repeat, the latest issued copy is
    kept (further ties by the greatest values), so the result is deterministic.
    """
    one = requests.groupBy("request_id").agg(F.max(F.struct(
        "issued_at", "tool", "start_date", "end_date", "as_of")).alias("w"))
    r = one.select("request_id", "w.*")
    return r.select(
        "request_id", "tool",
        parse_ymd(F.col("start_date")).alias("start"),
        parse_ymd(F.col("end_date")).alias("end"),
        bad_date(F.col("start_date")).alias("start_bad"),
        bad_date(F.col("end_date")).alias("end_bad"),
        "as_of", "issued_at",
    )


def write_typed_requests(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


# Price checks in the order they are applied; the first failure is the reason.
def quarantine_reason() -> Column:
    o, h, lo, c, v = (F.col(x) for x in ["open", "high", "low", "close", "volume"])
    return (
        F.when(c.isNull(), F.lit("null_close"))
        .when(o.isNull() | h.isNull() | lo.isNull(), F.lit("null_price"))
        .when((o < 0) | (h < 0) | (lo < 0) | (c < 0) | F.coalesce(v < 0, F.lit(False)),
              F.lit("negative"))
        .when(h < lo, F.lit("high_low"))
        .when((o > h) | (o < lo) | (c > h) | (c < lo), F.lit("outside_range"))
        .when(~F.coalesce(F.col("market").isin("a", "hk", "us"), F.lit(False)),
              F.lit("bad_market"))
    )


def with_quarantine_reason(daily_bars: DataFrame) -> DataFrame:
    return daily_bars.withColumn("reason", quarantine_reason())


def quarantined_bars(daily_bars: DataFrame) -> DataFrame:
    """Every landed row that fails a price check, with the first failed check."""
    return (with_quarantine_reason(daily_bars).where(F.col("reason").isNotNull())
            .select("symbol", "feed", "trade_date", "landed_at", "close", "reason"))


def split_and_write_bars(daily_bars: DataFrame, passing_path: str,
                         quarantine_path: str) -> dict[str, int]:
    """Write passing rows and quarantined rows to separate tables; return both counts.

    The reason is computed once per row; the counts come from the written tables, so
    they always describe what was stored.
    """
    spark = daily_bars.sparkSession
    checked = with_quarantine_reason(daily_bars)
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
        passing_path)
    (checked.where(F.col("reason").isNotNull())
     .select("symbol", "feed", "trade_date", "landed_at", "close", "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    passing = spark.read.parquet(passing_path).count()
    quarantined = spark.read.parquet(quarantine_path).count()
    return {"passing": passing, "quarantined": quarantined}
