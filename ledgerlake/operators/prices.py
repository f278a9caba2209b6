"""Price history jobs: adjustment, stock and asset histories, bond and CB bars.

Request-driven histories take the landed bars, cut them to the requested instruments,
collapse them to current bars (one per symbol, feed and day) and meet the requests in a
year-bucketed range join. Adjustment factors are carried forward with a window per
symbol; a symbol has at most one current bar per trading day, so a window partition is
bounded by the calendar no matter how often its bars were re-landed. Already collapsed
bars may be passed instead of landings: collapsing them again changes no price.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import codes
from ledgerlake.functions.dates import parse_ymd
from ledgerlake.operators import curated
from ledgerlake.plans import requests as rq
from ledgerlake.plans.broadcast import broadcast_if_small
from ledgerlake.plans.range_join import join_in_range

PRICES = ["open", "high", "low", "close"]
BAR_OUT = ["request_id", "symbol", "trade_date", "open", "high", "low", "close", "volume"]


def with_factors(bars: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Add ``factor`` f(d) and ``anchor`` to current bars of one market.

    f(d) is the last non-null adj_factor on or before d (1 if none); the anchor is the
    symbol's newest non-null factor over all dates (1 if none).
    """
    upto = Window.partitionBy(*keys).orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys).orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return bars.withColumns({
        "factor": F.coalesce(F.last("adj_factor", ignorenulls=True).over(upto), F.lit(1.0)),
        "anchor": F.coalesce(F.last("adj_factor", ignorenulls=True).over(whole), F.lit(1.0)),
    })


def adjusted(price: Column, mode: Column) -> Column:
    """hfq = price x f(d); qfq = price x (f(d) / anchor); none = price."""
    return (F.when(mode == "hfq", price * F.col("factor"))
            .when(mode == "qfq", price * (F.col("factor") / F.col("anchor")))
            .otherwise(price))


def a_share_bars(current: DataFrame) -> DataFrame:
    return current.where((F.col("feed") == "primary") & (F.col("market") == "a"))


def adjust_prices(current: DataFrame) -> DataFrame:
    """Forward- (qfq) and backward-adjusted (hfq) prices of every primary A-share bar."""
    b = with_factors(a_share_bars(current))
    qfq = {f"qfq_{p}": adjusted(F.col(p), F.lit("qfq")) for p in PRICES}
    hfq = {f"hfq_{p}": adjusted(F.col(p), F.lit("hfq")) for p in PRICES}
    return b.withColumns({**qfq, **hfq}).select(
        "symbol", "trade_date", "factor", "anchor", *qfq.keys(), *hfq.keys())


def requested_current(landed: DataFrame, req: DataFrame, keys: list[str],
                      bound_by: DataFrame | None = None) -> DataFrame:
    """Current bars of the requested instruments only.

    Landings are cut to the requested ``keys`` before they are collapsed; the keys are
    grouping keys of the collapse, so the cut removes whole groups and changes nothing
    else. The distinct requested keys (bounded by the number of instruments) are counted
    and broadcast when small, so the landed table is filtered where it lies instead of
    being shuffled against the requests; the collapse then runs over the requested
    instruments' landings alone. ``bound_by`` may name a DataFrame with at least one row
    per request row, to be counted instead of ``req`` (see ``broadcast_if_small``).
    """
    wanted = req.select(*keys).dropna().distinct()
    side, _ = broadcast_if_small(wanted, bound_by=bound_by)
    return curated.current_bars(landed.join(side, on=keys, how="left_semi"))


def current_in_ranges(landed: DataFrame, req: DataFrame, keys: list[str]) -> DataFrame:
    """Current bars of the requested instruments on days that some request asks for.

    For results that need no other day, as factors do. The trade date is a grouping key of the collapse
    too, so this cut also removes whole groups. What is shuffled then follows from what is asked, not
    from how long the instruments' histories are.
    """
    wanted = req.where(F.col("start") <= F.col("end")).select(*keys, "start", "end").dropna().distinct()
    side, _ = broadcast_if_small(wanted)
    asked = F.col("trade_date").between(side["start"], side["end"])
    for key in keys:
        asked = asked & (landed[key] == side[key])
    return curated.current_bars(landed.join(side, asked, "left_semi"))


def adjusted_history(req: DataFrame, landed: DataFrame,
                     bound_by: DataFrame | None = None) -> DataFrame:
    """Primary bars of prepared requests, A-shares adjusted by each request's mode.

    ``req`` carries request_id, market, symbol, start, end and mode (plus any other
    columns, which are kept). Factors are computed only for requested symbols.
    """
    primary = landed.where(F.col("feed") == "primary")
    bars = requested_current(primary, req, ["symbol"], bound_by).select(
        "market", "symbol", "trade_date", *PRICES, "volume", "adj_factor")
    bars = with_factors(bars, ("market", "symbol"))
    j = join_in_range(req, bars, ["market", "symbol"], "trade_date")
    is_a = F.col("market") == "a"
    adj = {p: F.when(is_a, adjusted(F.col(p), F.col("mode"))).otherwise(F.col(p))
           for p in PRICES}
    return j.withColumns(adj)


def stock_history_rows(requests: DataFrame, landed: DataFrame,
                       tool: str = "stock_history") -> DataFrame:
    """Bars of every valid request of ``tool``; A-shares adjusted by the request's mode."""
    req = rq.price_requests(requests, tool).select(
        "request_id", "market", "symbol", "start", "end", "mode", "label")
    return adjusted_history(req, landed)


def stock_history(requests: DataFrame, landed: DataFrame) -> DataFrame:
    return stock_history_rows(requests, landed).select(*BAR_OUT)


def resolve_periods(requests: DataFrame) -> DataFrame:
    return rq.resolved_periods(requests).select(
        "request_id", F.col("start").alias("start_date"), F.col("end").alias("end_date"),
        "source")


def asset_requests(requests: DataFrame) -> DataFrame:
    """Valid asset_history requests with their cleaned symbol, feed and dates."""
    return (rq.resolved_periods(requests).where(F.col("ticker").isNotNull())
            .withColumns({
                "symbol": codes.us_symbol(F.col("ticker")),
                "feed": F.when(F.coalesce(F.col("use_alternate"), F.lit(False)),
                               F.lit("alternate")).otherwise(F.lit("primary")),
            }).select("request_id", "symbol", "feed", "start", "end"))


def asset_history(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Raw bars of the chosen feed over an explicit range or a look-back period."""
    req = asset_requests(requests)
    bars = current_in_ranges(landed, req, ["feed", "symbol"]).select(
        "symbol", "feed", "trade_date", *PRICES, "volume")
    j = join_in_range(req, bars, ["feed", "symbol"], "trade_date")
    return j.select("request_id", "symbol", "feed", "trade_date", *PRICES, "volume")


def answered_bars(requests: DataFrame, landed: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """``(request_id, n_rows, width)`` of all requests that daily bars answer, and each tool's width.

    The tools differ in the bars they take and in what they do with prices, but not in how bars are
    found. So their requests are put together, landings are collapsed once, and joined once.
    """
    widths = {tool: len(BAR_OUT) - 1 for tool in ("stock_history", "compare_assets", "bond_daily", "cb_daily")}
    widths["asset_history"] = len(BAR_OUT)  # it names the feed too
    any_market = [F.lit("primary").alias("feed"), F.lit(None).cast("string").alias("asked_market")]
    tagged = [rq.price_requests(requests, tool).select(
        "request_id", "symbol", "start", "end", F.lit("primary").alias("feed"),
        F.col("market").alias("asked_market"), F.lit(widths[tool]).alias("width"))
        for tool in ("stock_history", "compare_assets")]
    tagged += [req.select("request_id", "symbol", "start", "end", *any_market, F.lit(widths[tool]).alias("width"))
               for tool, req in (("bond_daily", bond_requests(requests)), ("cb_daily", cb_daily_requests(requests)))]
    tagged.append(asset_requests(requests).withColumns(
        {"asked_market": F.lit(None).cast("string"), "width": F.lit(widths["asset_history"])}))
    asked = reduce(DataFrame.unionByName, tagged)
    bars = current_in_ranges(landed, asked, ["feed", "symbol"]).select("feed", "symbol", "market", "trade_date")
    found = join_in_range(asked, bars, ["feed", "symbol"], "trade_date").where(
        F.col("asked_market").isNull() | (F.col("asked_market") == F.col("market")))
    return found.groupBy("request_id").agg(F.count("*").alias("n_rows"), F.max("width").alias("width")), widths


QUOTE_FIELDS = ["Open", "High", "Low", "Close", "Volume"]


def quotes_wide(history: DataFrame) -> DataFrame:
    """Asset history cell by cell under two-level headers joined by a space.

    One row per request, date and header such as 'Close ABCD'; pivoting header per
    request and date gives the wide table the export shows.
    """
    cells = F.array(*[F.struct(F.concat(F.lit(f + " "), F.col("symbol")).alias("header"),
                               F.col(f.lower()).alias("value")) for f in QUOTE_FIELDS])
    return (history.select("request_id", "trade_date", F.inline(cells))
            .select("request_id", "trade_date", "header", "value"))


def quote_headers(symbol: str = "symbol") -> Column:
    """The five column names of a symbol's wide table, such as 'Close ABCD'."""
    return F.array(*[F.concat(F.lit(f + " "), F.col(symbol)) for f in QUOTE_FIELDS])


def quotes_by_date(history: DataFrame) -> DataFrame:
    """Asset history as rows of each request's wide table, with the names of its columns."""
    return history.select("request_id", "trade_date", quote_headers().alias("headers"),
                          F.array(*[F.col(f.lower()) for f in QUOTE_FIELDS]).alias("values"))


def quotes_wide_table(cells: DataFrame, request_id: int) -> DataFrame:
    """The wide table of one request: one row per date, one column per header."""
    one = cells.where(F.col("request_id") == request_id)
    return one.groupBy("trade_date").pivot("header").agg(F.first("value")).orderBy("trade_date")


def preview_rows(history: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each request by trade date, numbered from 1."""
    if n <= 0:
        return history.sparkSession.createDataFrame(
            [], "request_id bigint, pos int, trade_date date, close double")
    w = Window.partitionBy("request_id").orderBy("trade_date")
    return (history.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= F.lit(n))
            .select("request_id", "pos", "trade_date", "close"))


def _dated_symbol_requests(requests: DataFrame, tool: str, symbol: Column,
                           extra: Column | None = None) -> DataFrame:
    r = rq.with_dates(rq.of_tool(requests, tool)).withColumn("clean", symbol)
    cond = F.col("clean").isNotNull() & F.col("start").isNotNull() & F.col("end").isNotNull()
    if extra is not None:
        cond = cond & extra
    return r.where(cond).select("request_id", F.col("clean").alias("symbol"), "start", "end")


def primary_bars_in_range(req: DataFrame, landed: DataFrame) -> DataFrame:
    primary = landed.where(F.col("feed") == "primary")
    bars = current_in_ranges(primary, req, ["symbol"]).select(
        "symbol", "trade_date", *PRICES, "volume")
    return join_in_range(req, bars, ["symbol"], "trade_date").select(*BAR_OUT)


def bond_requests(requests: DataFrame) -> DataFrame:
    return _dated_symbol_requests(requests, "bond_daily", codes.bond_symbol(F.col("symbol")))


def bond_daily(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Daily bars of exchange-traded bonds (sh/sz symbols) in each request's range."""
    return primary_bars_in_range(bond_requests(requests), landed)


def cb_daily_requests(requests: DataFrame) -> DataFrame:
    daily = F.col("bar_period").isNull() | (F.col("bar_period") == "daily")
    return _dated_symbol_requests(requests, "cb_daily", codes.cb_symbol(F.col("symbol")), daily)


def cb_daily(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Daily bars of convertible bonds in each request's range."""
    return primary_bars_in_range(cb_daily_requests(requests), landed)


def cb_minute(requests: DataFrame, minutes: DataFrame, clip: bool = False) -> DataFrame:
    """All stored minute bars of each requested CB; dates must be given but are not applied
    unless ``clip`` is set.

    ``minutes`` may be landed or collapsed bars. Only those of requested bonds are collapsed.
    """
    r = rq.of_tool(requests, "cb_minute").withColumn("clean", codes.cb_symbol(F.col("symbol")))
    r = r.where((F.col("bar_period") == "min") & F.col("start_date").isNotNull()
                & F.col("end_date").isNotNull() & F.col("clean").isNotNull())
    r = r.select("request_id", F.col("clean").alias("symbol"),
                 parse_ymd(F.col("start_date")).alias("start"),
                 parse_ymd(F.col("end_date")).alias("end"))
    asked = minutes.join(r.select("symbol").distinct(), "symbol", "left_semi")
    m = curated.minute_bars(asked).select("symbol", "bar_time", *PRICES, "volume")
    if clip:
        m = m.withColumn("trade_day", F.to_date("bar_time"))
        j = join_in_range(r, m, ["symbol"], "trade_day").drop("trade_day")
    else:
        j = r.join(m, on="symbol", how="inner")
    return j.select("request_id", "symbol", "bar_time", *PRICES, "volume")


def filter_date_range(df: DataFrame, start: str, end: str, col: str = "bar_time") -> DataFrame:
    """Rows whose ``col`` truncated to its calendar day lies in [start, end].

    A timestamp column is compared as the half-open range [start 00:00, end + 1 day 00:00)
    of its own type, which is the same test and reaches the Parquet scan as a pushed
    filter; a date or text column is truncated to its day.
    """
    kind = df.schema[col].dataType.typeName()
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    if kind in ("timestamp", "timestamp_ntz"):
        cast = "timestamp_ntz" if kind == "timestamp_ntz" else "timestamp"
        lo = first.cast(cast)
        hi = F.date_add(last, 1).cast(cast)
        return df.where((F.col(col) >= lo) & (F.col(col) < hi))
    return df.where(F.to_date(F.col(col)).between(first, last))
