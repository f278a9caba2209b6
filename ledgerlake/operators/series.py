"""Close series: cleaning, rebasing to 100, summaries and side-by-side alignment.

A series is (label, date, close). Each label has at most one row per date after cleaning,
so the windows here are bounded by the calendar, not by how many rows were landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import round_half_even_2
from ledgerlake.operators import prices
from ledgerlake.plans.grid import pairs_by_key
from ledgerlake.plans.ranking import global_row_number

BASE = 100.0
SUMMARY_COLUMNS = ["label", "start_date", "end_date", "trading_days", "base", "latest",
                   "return_pct"]


def clean_close_series(series: DataFrame, order_col: str | None = "order") -> DataFrame:
    """Drop missing closes first, then keep one row per (label, date).

    The kept row has the least ``order_col`` (earliest landing), ties to the least close;
    without an order column the least close wins.
    """
    s = series.where(F.col("close").isNotNull() & ~F.isnan("close"))
    key = [F.col(order_col), F.col("close")] if order_col else [F.col("close")]
    one = s.groupBy("label", "date").agg(F.min(F.struct(*key)).alias("w"))
    return one.select("label", "date", F.col("w.close").alias("close"))


def primary_close_series(daily_bars: DataFrame) -> DataFrame:
    """Every primary landing as a series row: label = symbol, order = landed_at."""
    return daily_bars.where(F.col("feed") == "primary").select(
        F.col("symbol").alias("label"), F.col("trade_date").alias("date"), "close",
        F.col("landed_at").alias("order"))


def rebase_series(clean: DataFrame) -> DataFrame:
    """value = close / (close on the label's first date) * 100; a zero base gives NULL."""
    w = Window.partitionBy("label").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    first = F.first("close").over(w)
    return clean.select("label", "date",
                        (F.try_divide(F.col("close"), first) * F.lit(BASE)).alias("value"))


def performance_summary(rebased: DataFrame) -> DataFrame:
    """Per label: first and last date, days, base, latest value and return in percent."""
    s = rebased.groupBy("label").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("trading_days"),
        F.max_by("value", "date").alias("last"))
    return s.select(
        "label", "start_date", "end_date", "trading_days", F.lit(BASE).alias("base"),
        round_half_even_2(F.col("last")).alias("latest"),
        round_half_even_2(F.col("last") - F.lit(BASE)).alias("return_pct"))


def align_series(rebased: DataFrame, labels: list[str] | DataFrame) -> DataFrame:
    """Long form of the listed labels side by side on the union of their dates.

    Every date any listed label has is crossed with every listed label; values are
    left-joined, never filled. ``labels`` is a list (exploded from a literal array) or a
    DataFrame with a ``label`` column, whose distinct labels are paired with the dates in
    a sliced join so that no single task builds the whole grid.
    """
    if isinstance(labels, DataFrame):
        wanted = labels.select("label").where(F.col("label").isNotNull()).distinct()
        chosen = rebased.join(wanted, on="label", how="left_semi")
        dates = chosen.select("date").distinct().withColumn("_all", F.lit(True))
        grid = pairs_by_key(wanted.withColumn("_all", F.lit(True)), dates, ["_all"]).drop("_all")
    else:
        chosen = rebased.where(F.col("label").isin(*labels))
        if not labels:
            return chosen.select("date", "label", "value")
        dates = chosen.select("date").distinct()
        grid = dates.select("date", F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))
    return (grid.join(chosen, on=["date", "label"], how="left")
            .select("date", "label", "value"))


def compare_series(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Pooled close series of every compare_assets label, read as stock histories.

    Invalid requests and requests without bars contribute nothing; several requests of
    one label pool their rows, and a date with several rows keeps the least close.
    """
    return compare_rows_series(prices.stock_history_rows(requests, landed, tool="compare_assets"))


def compare_rows_series(rows: DataFrame) -> DataFrame:
    """Cleaned close series of comparison rows (label, trade_date, close): the least close
    wins a date with several rows."""
    s = rows.select("label", F.col("trade_date").alias("date"), "close")
    return clean_close_series(s, order_col=None)


def compare_from_rows(rows: DataFrame) -> DataFrame:
    """The comparison summary from already fetched comparison rows."""
    return performance_summary(rebase_series(compare_rows_series(rows)))


def compare_assets(requests: DataFrame, landed: DataFrame) -> DataFrame:
    return performance_summary(rebase_series(compare_series(requests, landed)))


def batch_of(label):
    """The comparison batch: label text before its first ':' (whole label if none)."""
    return F.substring_index(label, ":", 1)


def compare_assets_aligned(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Rebased values of every batch's labels on the union of the batch's dates.

    The grid is the distinct labels of a batch paired with its distinct dates, an
    equi-join on the batch whose large side (dates) is sliced so that one big batch is
    spread over many tasks; values are then left-joined on (batch, date, label).
    """
    rebased = rebase_series(compare_series(requests, landed)).withColumn(
        "batch", batch_of(F.col("label")))
    labels = rebased.select("batch", "label").distinct()
    dates = rebased.select("batch", "date").distinct()
    grid = pairs_by_key(labels, dates, ["batch"])
    return (grid.join(rebased, on=["batch", "date", "label"], how="left")
            .select("batch", "date", "label", "value"))


def market_performance(current: DataFrame, start: str, end: str) -> DataFrame:
    """Every A-share stock's forward-adjusted return over [start, end], ranked.

    rank orders return_pct descending (nulls last), ties by symbol; it is computed as a
    distributed global row number, never in a single partition.
    """
    # Factors come from all of a symbol's bars; only then do bars of other classes go.
    bars = prices.with_factors(prices.a_share_bars(current)).where(
        (F.col("asset_class") == "stock")
        & F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    s = bars.select(F.col("symbol").alias("label"), F.col("trade_date").alias("date"),
                    prices.adjusted(F.col("close"), F.lit("qfq")).alias("close"))
    summary = performance_summary(rebase_series(clean_close_series(s, order_col=None)))
    ranked = global_row_number(
        summary, [F.col("return_pct").desc_nulls_last(), F.col("label").asc()], "rank")
    return ranked.select(F.col("label").alias("symbol"), "rank", "start_date", "end_date",
                         "trading_days", "latest", "return_pct")
