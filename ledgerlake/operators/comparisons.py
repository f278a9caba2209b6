"""Comparisons across requests: one summary of all price histories, and how assets move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import round_half_even_2
from ledgerlake.operators import prices, series

HISTORY_TOOLS = ["stock_history", "asset_history"]
HISTORY_COLUMNS = ["request_id", "tool", "symbol", "feed", "trade_date", *prices.PRICES, "volume"]


def price_histories(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """The bars of every stock_history and asset_history request, as those jobs answer them."""
    stocks = prices.stock_history(requests, landed).withColumns(
        {"tool": F.lit("stock_history"), "feed": F.lit("primary")})
    assets = prices.asset_history(requests, landed).withColumn("tool", F.lit("asset_history"))
    return stocks.select(*HISTORY_COLUMNS).unionByName(assets.select(*HISTORY_COLUMNS))


def compare_price_histories(histories: DataFrame) -> DataFrame:
    """Each request's closes rebased to 100 on its first date, summarised in one row.

    Only the first and the last close enter the summary, so it is one grouped aggregate that is
    combined before the shuffle; no series is sorted. Requests without a close give no row.
    """
    s = histories.where(F.col("close").isNotNull()).groupBy("request_id", "tool", "symbol", "feed").agg(
        F.min("trade_date").alias("start_date"), F.max("trade_date").alias("end_date"),
        F.count(F.lit(1)).alias("trading_days"),
        F.min_by("close", "trade_date").alias("first"), F.max_by("close", "trade_date").alias("last"))
    value = F.try_divide("last", "first") * F.lit(series.BASE)
    return s.select("request_id", "tool", "symbol", "feed", "start_date", "end_date", "trading_days",
                    F.lit(series.BASE).alias("base"), round_half_even_2(value).alias("latest"),
                    round_half_even_2(value - F.lit(series.BASE)).alias("return_pct"))


def asset_correlations(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Correlation of daily returns for each pair of labels in a comparison batch.

    Returns run from one date that both labels have to the next, so a market that was closed in
    between doesn't shift them. Labels meet on (batch, date): a large batch is spread over its dates.
    """
    rebased = series.rebase_series(series.compare_series(requests, landed).where(
        F.col("label").isNotNull())).withColumn("batch", series.batch_of(F.col("label")))
    labels = rebased.select("batch", "label").distinct()
    pairs = labels.withColumnRenamed("label", "label_a").join(
        labels.withColumnRenamed("label", "label_b"), "batch").where("label_a < label_b")
    known = rebased.where(F.col("value").isNotNull())
    both = known.select("batch", "date", F.col("label").alias("label_a"), F.col("value").alias("a")).join(
        known.select("batch", "date", F.col("label").alias("label_b"), F.col("value").alias("b")),
        ["batch", "date"]).where("label_a < label_b")
    keys = ["batch", "label_a", "label_b"]
    before = Window.partitionBy(*keys).orderBy("date")
    change = lambda c: F.try_divide(F.col(c), F.lag(c).over(before)) - 1
    returns = both.select(*keys, change("a").alias("a"), change("b").alias("b")).where(
        "a is not null and b is not null")
    moved = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    found = returns.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(moved, F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")))
        .alias("correlation"))
    return pairs.join(found, keys, "left").select(
        *keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n_returns"), "correlation")
