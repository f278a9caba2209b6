"""Health and usage reports over the landed tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import codes
from ledgerlake.functions.dates import utc_day
from ledgerlake.operators import prices, statements
from ledgerlake.operators.curated import current_bars, late_flag
from ledgerlake.plans import requests as rq

RETURN_QUANTILES = [0.01, 0.5, 0.99]
# Relative rank error of percentile_approx is 1 / accuracy; 1/10000 is far inside 1%.
QUANTILE_ACCURACY = 10000


def bar_coverage_report(daily_bars: DataFrame) -> DataFrame:
    """Per (symbol, feed): span, distinct bars, rows, missing closes, repeats, late rows.

    One pass: the per-day aggregate of the current bars also counts late landings, and
    a second aggregate rolls days up to the symbol.
    """
    days = current_bars(daily_bars, with_late=True)
    out = days.groupBy("symbol", "feed").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"), F.sum("n_landings").alias("n_rows"),
        F.count_if(F.col("close").isNull()).alias("n_null_close"),
        F.sum("n_late").alias("n_late"))
    return out.select("symbol", "feed", "first_date", "last_date", "n_bars", "n_rows",
                      "n_null_close", (F.col("n_rows") - F.col("n_bars")).alias("n_repeats"),
                      "n_late")


def late_landing_report(daily_bars: DataFrame) -> DataFrame:
    """Per market and UTC landing day: rows, late rows and the longest delay in days."""
    d = daily_bars.select("market", utc_day(F.col("landed_at")).alias("landed_day"),
                          late_flag(F.col("landed_at"), F.col("trade_date")).alias("late"),
                          "trade_date")
    return d.groupBy("market", "landed_day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("late").alias("n_late"),
        F.max(F.datediff("landed_day", "trade_date")).cast("int").alias("max_delay_days"))


def feed_discrepancy(landed: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Shared bars of both feeds whose closes differ by more than ``threshold``.

    Only landings of symbols that the alternate feed has are collapsed to current bars.
    """
    shared = landed.where(F.col("feed") == "alternate").select("symbol").distinct()
    current = current_bars(landed.join(shared, "symbol", "left_semi"))
    p = current.where((F.col("feed") == "primary") & F.col("close").isNotNull()).select(
        "symbol", "trade_date", F.col("close").alias("primary_close"))
    a = current.where((F.col("feed") == "alternate") & F.col("close").isNotNull()).select(
        "symbol", "trade_date", F.col("close").alias("alternate_close"))
    j = p.join(a, on=["symbol", "trade_date"])
    diff = F.abs(F.col("alternate_close") - F.col("primary_close"))
    rel = F.try_divide(diff, F.abs(F.col("primary_close")))
    zero = F.col("primary_close") == 0
    differs = F.when(zero, F.col("alternate_close") != 0).otherwise(rel > F.lit(threshold))
    return j.where(differs).select("symbol", "trade_date", "primary_close", "alternate_close",
                                   F.when(zero, F.lit(None).cast("double")).otherwise(rel)
                                   .alias("rel_diff"))


def daily_returns(current: DataFrame) -> DataFrame:
    """Close-to-close returns of primary stock bars against the previous bar's close."""
    s = current.where((F.col("feed") == "primary") & (F.col("asset_class") == "stock"))
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = F.lag("close").over(w)
    r = s.select("market", "trade_date", "close", prev.alias("prev"))
    ok = F.col("close").isNotNull() & F.col("prev").isNotNull() & (F.col("prev") != 0)
    return r.where(ok).select("market", F.year("trade_date").alias("year"),
                              (F.col("close") / F.col("prev") - 1).alias("r"))


def daily_return_quantiles(current: DataFrame) -> DataFrame:
    """Approximate 1%, 50% and 99% quantiles of daily returns per market and year."""
    agg = daily_returns(current).groupBy("market", "year").agg(
        F.percentile_approx("r", RETURN_QUANTILES, QUANTILE_ACCURACY).alias("vals"),
        F.count(F.lit(1)).alias("n_returns"))
    qs = F.array(*[F.lit(q) for q in RETURN_QUANTILES])
    return agg.select("market", "year", F.posexplode("vals").alias("i", "value"), "n_returns") \
        .select("market", "year", F.get(qs, F.col("i")).alias("q"), "value", "n_returns")


def requested_symbols(requests: DataFrame) -> DataFrame:
    """The cleaned symbol of every price request (stock, comparison and asset history)."""
    by_market = requests.where(F.col("tool").isin("stock_history", "compare_assets")
                               & F.col("market").isin(*rq.MARKETS)).select(
        codes.symbol_for_market(F.col("market"), F.col("ticker")).alias("symbol"))
    assets = rq.of_tool(requests, "asset_history").select(
        codes.us_symbol(F.col("ticker")).alias("symbol"))
    return by_market.unionByName(assets).where(F.col("symbol").isNotNull())


def top_requested_symbols(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols requested in more than ``share`` of all price requests, with their counts.

    Counts are exact (a hot symbol is combined map-side), which satisfies any error bound.
    """
    counts = requested_symbols(requests).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("est_count") > F.lit(share * total))


TRADING_DAYS_A_YEAR = 252


def year_figures(current: DataFrame) -> DataFrame:
    """Each A-share stock's last close and the return, volatility and greatest fall of its last year.

    Prices are adjusted to today's shares. The year is the 365 days up to the stock's own last bar.
    """
    bars = prices.with_factors(prices.a_share_bars(current)).where(
        (F.col("asset_class") == "stock") & F.col("close").isNotNull())
    whole = Window.partitionBy("symbol")
    year = bars.select("symbol", "trade_date", "close", prices.adjusted(F.col("close"), F.lit("qfq")).alias("price"),
                       F.max("trade_date").over(whole).alias("last_date")).where(
        F.col("trade_date") >= F.date_sub("last_date", 365))
    so_far = whole.orderBy("trade_date")
    year = year.withColumns({
        "ratio": F.try_divide("price", F.lag("price").over(so_far)),
        "fall": F.try_divide("price", F.max("price").over(
            so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))) - 1})
    change = F.try_divide(F.max_by("price", "trade_date"), F.min_by("price", "trade_date")) - 1
    return year.groupBy("symbol").agg(
        F.max("trade_date").alias("last_date"), F.max_by("close", "trade_date").alias("close"),
        (change * 100).alias("return_pct"),
        F.when(F.count("ratio") > 1, F.stddev_samp("ratio") * 100 * math.sqrt(TRADING_DAYS_A_YEAR)).alias("volatility_pct"),
        (F.min("fall") * 100).alias("max_drawdown_pct"))


def stock_factsheet(current: DataFrame, names: DataFrame, landed_statements: DataFrame, listing: DataFrame) -> DataFrame:
    """One line per A-share stock: name, last close, return and risk of a year, debt, convertibles."""
    facts = year_figures(current).withColumn("code", F.substring("symbol", 3, 2147483647))
    facts = facts.withColumn("reported_as", codes.underlying_symbol(F.col("code")))
    debt = statements.latest_debt(landed_statements, facts.select(F.col("reported_as").alias("symbol"))).select(
        F.col("symbol").alias("reported_as"), "report_date",
        F.try_divide("total_liabilities", "total_assets").alias("debt_ratio"))
    bonds = listing.groupBy(F.col("stock_code").alias("code")).agg(F.countDistinct("bond_code").alias("n_convertibles"))
    return (facts.join(names.select("code", "name"), "code", "left").join(debt, "reported_as", "left")
            .join(bonds, "code", "left")
            .select("symbol", "name", "last_date", "close", "return_pct", "volatility_pct", "max_drawdown_pct",
                    "report_date", "debt_ratio", F.coalesce("n_convertibles", F.lit(0)).cast("long").alias("n_convertibles")))
