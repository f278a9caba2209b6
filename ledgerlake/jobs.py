"""Runnable jobs: each reads the landed tables below ``root`` and returns a DataFrame.

Every function takes ``(spark, root)`` where ``root`` is the folder holding one Parquet
file per landed table. Ingests, exports and streams write their tables before they return; other
results are lazy. Parameters of parameterised jobs have stated defaults and can be overridden.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import codes
from ledgerlake.operators import (audit, bonds, comparisons, convertibles, curated, exports, macro,
                                  names, papers, prices, reports, series, statements)
from ledgerlake.plans import requests as rq
from ledgerlake.plans.broadcast import broadcast_if_small
from ledgerlake.session import checkpoint_root, use_utc
from ledgerlake.sources import csv_files
from ledgerlake.sources.tables import read_stream, read_table
from ledgerlake.streaming import bar_upsert
from ledgerlake.streaming import jobs as stream_jobs

MINUTE_RANGE = ("2026-06-08", "2026-06-12")
PERFORMANCE_RANGE = ("2025-01-01", "2025-12-31")


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def _current(spark: SparkSession, root: str) -> DataFrame:
    """Every landed bar collapsed to the current bar of its symbol, feed and day."""
    return curated.current_bars(_bars(spark, root))


def _bars(spark: SparkSession, root: str) -> DataFrame:
    """The landed daily bars; request-driven jobs collapse only what they need."""
    return _read(spark, root, "daily_bars")


def _run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table written at ``path`` read back with the columns and types of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table (replacing earlier output) and return the stored
    table: the result is computed once, and later reads start from the written files."""
    df.write.mode("overwrite").parquet(path)
    return stored(df.sparkSession, path, df)


def _answer(spark: SparkSession, name: str, rows: DataFrame, output: str | None,
            order: list[str]) -> DataFrame:
    """Store a request-answering result, export it as CSV one folder per request, and
    return the stored rows. ``output`` receives ``rows/`` and ``csv/``."""
    target = output or _run_folder(spark, name)
    table = store(rows, f"{target}/rows")
    csv_files.write_csv(table, f"{target}/csv", order=order)
    return table


# Curated tables -------------------------------------------------------------------------

# Each ingest writes its curated table (to ``output``, or a fresh run folder) and returns
# the table as stored.

def daily_bar_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Current bars, stored partitioned by market and trade year."""
    bars = _current(spark, root).select(*curated.BAR_COLUMNS)
    target = output or _run_folder(spark, "daily_bar_ingest")
    curated.write_curated_bars(bars, target)
    return stored(spark, target, bars)


def minute_bar_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Collapsed minute bars, stored partitioned by trade day."""
    m = curated.minute_bars(_read(spark, root, "cb_minute_bars"))
    target = output or _run_folder(spark, "minute_bar_ingest")
    curated.write_minute_bars(m, target)
    return stored(spark, target, m)


def statement_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Latest statement values, stored partitioned by report type."""
    s = curated.statements(_read(spark, root, "fin_statements"))
    target = output or _run_folder(spark, "statement_ingest")
    curated.write_statements(s, target)
    return stored(spark, target, s)


def bond_issue_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Distinct bond issue rows with their copy counts."""
    b = curated.bond_issues(_read(spark, root, "bond_issues"))
    target = output or _run_folder(spark, "bond_issue_ingest")
    curated.write_bond_issues(b, target)
    return stored(spark, target, b)


def request_log_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The typed request log."""
    r = curated.typed_requests(_read(spark, root, "requests"))
    target = output or _run_folder(spark, "request_log_ingest")
    curated.write_typed_requests(r, target)
    return stored(spark, target, r)


def bar_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Split landed bars into passing and quarantined tables; return the quarantined rows.

    Both tables are written under ``output`` (``passing/``, ``quarantine/``) and counted.
    """
    raw = _read(spark, root, "daily_bars")
    target = output or _run_folder(spark, "bar_quarantine")
    curated.split_and_write_bars(raw, f"{target}/passing", f"{target}/quarantine")
    return stored(spark, f"{target}/quarantine", curated.quarantined_bars(raw))


# Prices -----------------------------------------------------------------------------------

def adjust_prices(spark: SparkSession, root: str) -> DataFrame:
    return prices.adjust_prices(_current(spark, root))


def _stock_rows(spark: SparkSession, root: str) -> DataFrame:
    return prices.stock_history(_read(spark, root, "requests"), _bars(spark, root))


def stock_history(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Bars of every stock_history request, stored and exported one CSV folder per request."""
    return _answer(spark, "stock_history", _stock_rows(spark, root), output, ["trade_date"])


def asset_history(spark: SparkSession, root: str) -> DataFrame:
    return prices.asset_history(_read(spark, root, "requests"), _bars(spark, root))


def resolve_periods(spark: SparkSession, root: str) -> DataFrame:
    return prices.resolve_periods(_read(spark, root, "requests"))


def quotes_wide(spark: SparkSession, root: str) -> DataFrame:
    return prices.quotes_wide(asset_history(spark, root))


def _wide_answer(spark: SparkSession, name: str, rows: DataFrame, headers: DataFrame, key: str,
                 output: str | None) -> DataFrame:
    """Store wide rows, export them with each request's own columns, and return the stored rows."""
    target = output or _run_folder(spark, name)
    table = store(rows, f"{target}/rows")
    csv_files.write_wide_csv(table, headers, f"{target}/csv", key)
    return table


def quotes_wide_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each asset_history request's quotes by date, exported with columns such as 'Close ABCD'."""
    asked = prices.asset_requests(_read(spark, root, "requests")).select(
        "request_id", prices.quote_headers().alias("headers"))
    return _wide_answer(spark, "quotes_wide_table", prices.quotes_by_date(asset_history(spark, root)), asked,
                        "trade_date", output)


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return prices.preview_rows(_stock_rows(spark, root), n)


def bond_daily(spark: SparkSession, root: str) -> DataFrame:
    return prices.bond_daily(_read(spark, root, "requests"), _bars(spark, root))


def cb_daily(spark: SparkSession, root: str) -> DataFrame:
    return prices.cb_daily(_read(spark, root, "requests"), _bars(spark, root))


def cb_minute(spark: SparkSession, root: str, clip: bool = False) -> DataFrame:
    return prices.cb_minute(_read(spark, root, "requests"), _read(spark, root, "cb_minute_bars"),
                            clip)


def filter_date_range(spark: SparkSession, root: str, start: str = MINUTE_RANGE[0],
                      end: str = MINUTE_RANGE[1]) -> DataFrame:
    return prices.filter_date_range(_read(spark, root, "cb_minute_bars"), start, end)


# Series and comparisons -----------------------------------------------------------------

def clean_close_series(spark: SparkSession, root: str) -> DataFrame:
    return series.clean_close_series(series.primary_close_series(_read(spark, root, "daily_bars")))


def rebase_series(spark: SparkSession, root: str) -> DataFrame:
    return series.rebase_series(clean_close_series(spark, root))


def performance_summary(spark: SparkSession, root: str) -> DataFrame:
    return series.performance_summary(rebase_series(spark, root))


def comparison_labels(spark: SparkSession, root: str) -> DataFrame:
    """Symbols named by valid compare_assets requests, as a ``label`` column."""
    r = rq.price_requests(_read(spark, root, "requests"), "compare_assets")
    return r.select(F.col("symbol").alias("label")).where(F.col("label").isNotNull()).distinct()


def align_series(spark: SparkSession, root: str, labels: list[str] | None = None) -> DataFrame:
    """Rebased primary close series of ``labels`` (default: every symbol a comparison
    request names) side by side on the union of their dates."""
    chosen = labels if labels is not None else comparison_labels(spark, root)
    return series.align_series(rebase_series(spark, root), chosen)


def compare_assets(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Rebased performance of every comparison label.

    The requests' bars are stored once (``rows/``); the summary (``summary/``, exported as
    ``csv/``) and the status of every comparison request (``status/``, skipped requests
    included) are both computed from them. Returns the stored summary.
    """
    req = _read(spark, root, "requests")
    target = output or _run_folder(spark, "compare_assets")
    rows = store(prices.stock_history_rows(req, _bars(spark, root), tool="compare_assets"),
                 f"{target}/rows")
    summary = store(series.compare_from_rows(rows), f"{target}/summary")
    csv_files.write_table_csv(summary, f"{target}/csv", order=["label"])
    status = audit.request_status(rq.of_tool(req, "compare_assets"),
                                  {"compare_assets": rows.select(*prices.BAR_OUT)})
    store(status, f"{target}/status")
    return summary


def compare_assets_aligned(spark: SparkSession, root: str) -> DataFrame:
    return series.compare_assets_aligned(_read(spark, root, "requests"), _bars(spark, root))


def compare_price_histories(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every stock_history and asset_history request's performance in one summary.

    Writes the fetched bars (``rows/``), the summary (``summary/``, exported as ``csv/``) and the
    status of every such request (``status/``), which tells why one was skipped.
    """
    req = _read(spark, root, "requests")
    target = output or _run_folder(spark, "compare_price_histories")
    rows = store(comparisons.price_histories(req, _bars(spark, root)), f"{target}/rows")
    summary = store(comparisons.compare_price_histories(rows), f"{target}/summary")
    csv_files.write_table_csv(summary, f"{target}/csv", order=["request_id"])
    answers = {tool: rows.where(F.col("tool") == tool).drop("tool") for tool in comparisons.HISTORY_TOOLS}
    answers["stock_history"] = answers["stock_history"].drop("feed")
    store(audit.request_status(req.where(F.col("tool").isin(*answers)), answers), f"{target}/status")
    return summary


def asset_correlations(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.asset_correlations(_read(spark, root, "requests"), _bars(spark, root))


def market_performance(spark: SparkSession, root: str, start: str = PERFORMANCE_RANGE[0],
                       end: str = PERFORMANCE_RANGE[1]) -> DataFrame:
    return series.market_performance(_current(spark, root), start, end)


# Code cleaning ----------------------------------------------------------------------------

def _codes(spark: SparkSession, root: str, col: str) -> DataFrame:
    return _read(spark, root, "requests").where(F.col(col).isNotNull())


def normalize_a_codes(spark: SparkSession, root: str) -> DataFrame:
    r = _codes(spark, root, "ticker")
    return r.select("request_id", "ticker", codes.a_share_symbol(F.col("ticker")).alias("symbol"))


def normalize_hk_codes(spark: SparkSession, root: str) -> DataFrame:
    r = _codes(spark, root, "ticker")
    return r.select("request_id", "ticker", codes.hk_symbol(F.col("ticker")).alias("symbol"))


def normalize_us_codes(spark: SparkSession, root: str) -> DataFrame:
    r = _codes(spark, root, "ticker")
    return r.select("request_id", "ticker", codes.us_symbol(F.col("ticker")).alias("symbol"))


def normalize_bond_codes(spark: SparkSession, root: str) -> DataFrame:
    r = _codes(spark, root, "bond_code")
    c = codes.bond_code(F.col("bond_code"))
    return r.select("request_id", "bond_code", c.alias("code"), c.isNotNull().alias("valid"))


def normalize_bond_symbols(spark: SparkSession, root: str) -> DataFrame:
    r = _codes(spark, root, "symbol")
    c = codes.bond_symbol(F.col("symbol"))
    return r.select("request_id", "symbol", c.alias("clean"), c.isNotNull().alias("valid"))


def normalize_cb_codes(spark: SparkSession, root: str) -> DataFrame:
    r = _codes(spark, root, "bond_code")
    return r.select("request_id", "bond_code", codes.cb_symbol(F.col("bond_code")).alias("symbol"),
                    codes.cb_error(F.col("bond_code")).alias("error"))


def normalize_report_codes(spark: SparkSession, root: str) -> DataFrame:
    r = _codes(spark, root, "stock_code")
    c = codes.report_symbol(F.col("stock_code"))
    return r.select("request_id", "stock_code", c.alias("symbol"), c.isNotNull().alias("valid"))


# Bonds ------------------------------------------------------------------------------------

def bond_by_code(spark: SparkSession, root: str) -> DataFrame:
    return bonds.bond_by_code(_read(spark, root, "requests"), _read(spark, root, "bond_issues"))


def latest_bond_by_issuer(spark: SparkSession, root: str) -> DataFrame:
    return bonds.latest_bond_by_issuer(_read(spark, root, "requests"),
                                       _read(spark, root, "bond_issues"))


def _lookup_rows(spark: SparkSession, root: str) -> DataFrame:
    return bonds.bond_issue_lookup(_read(spark, root, "requests"),
                                   _read(spark, root, "bond_issues"))


def bond_issue_lookup(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every bond_issue request answered with a status, stored and exported per request."""
    return _answer(spark, "bond_issue_lookup", _lookup_rows(spark, root), output, ["bond_code"])


# Convertible bonds and statements ----------------------------------------------------------

def cb_overview(spark: SparkSession, root: str) -> DataFrame:
    return convertibles.cb_overview(_read(spark, root, "requests"), _read(spark, root, "cb_listing"))


def cb_terms(spark: SparkSession, root: str) -> DataFrame:
    return convertibles.cb_terms(_read(spark, root, "cb_redemption"),
                                 _read(spark, root, "cb_summary"))


def cb_screen(spark: SparkSession, root: str) -> DataFrame:
    return convertibles.cb_screen(_read(spark, root, "requests"), _read(spark, root, "cb_listing"),
                                  _read(spark, root, "cb_redemption"),
                                  _read(spark, root, "cb_summary"))


def cb_underlying(spark: SparkSession, root: str) -> DataFrame:
    return convertibles.cb_underlying(_read(spark, root, "requests"),
                                      _read(spark, root, "cb_listing"))


def cb_vs_underlying(spark: SparkSession, root: str) -> DataFrame:
    return convertibles.cb_vs_underlying(_read(spark, root, "requests"), _bars(spark, root),
                                         _read(spark, root, "cb_listing"))


def cb_premium_history(spark: SparkSession, root: str) -> DataFrame:
    return convertibles.cb_premium_history(_bars(spark, root), _read(spark, root, "cb_listing"),
                                           _read(spark, root, "cb_redemption"))


def _statements(spark: SparkSession, root: str) -> DataFrame:
    return curated.statements(_read(spark, root, "fin_statements"))


def financial_statements(spark: SparkSession, root: str) -> DataFrame:
    return statements.financial_statements(_read(spark, root, "requests"),
                                           _read(spark, root, "fin_statements"))


def _finance_rows(spark: SparkSession, root: str) -> DataFrame:
    return statements.issuer_finance(_read(spark, root, "requests"),
                                     _read(spark, root, "cb_listing"),
                                     _read(spark, root, "fin_statements"))


def issuer_finance(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Statements or a notice for every issuer_finance request, stored and exported."""
    return _answer(spark, "issuer_finance", _finance_rows(spark, root), output,
                   ["report_date", "item"])


def finance_by_issuer(spark: SparkSession, root: str) -> DataFrame:
    return statements.finance_by_issuer(_read(spark, root, "requests"),
                                        _read(spark, root, "bond_issues"),
                                        _read(spark, root, "cb_listing"),
                                        _read(spark, root, "fin_statements"))


def issuer_credit_report(spark: SparkSession, root: str) -> DataFrame:
    return statements.issuer_credit_report(_read(spark, root, "bond_issues"), _read(spark, root, "cb_listing"),
                                           _read(spark, root, "fin_statements"))


def valuation_history(spark: SparkSession, root: str) -> DataFrame:
    return statements.valuation_history(_current(spark, root), _read(spark, root, "fin_statements"))


def statement_latest_report(spark: SparkSession, root: str) -> DataFrame:
    return statements.statement_latest_report(_statements(spark, root))


# Names ------------------------------------------------------------------------------------

def parse_suggest_payloads(spark: SparkSession, root: str) -> DataFrame:
    return names.parse_suggest_payloads(_read(spark, root, "suggest_payloads"))


def match_stock_names(spark: SparkSession, root: str) -> DataFrame:
    return names.match_stock_names(_read(spark, root, "requests"),
                                   _read(spark, root, "security_names"))


def resolve_stock_codes(spark: SparkSession, root: str) -> DataFrame:
    return names.resolve_stock_codes(_read(spark, root, "requests"),
                                     _read(spark, root, "suggest_payloads"),
                                     _read(spark, root, "security_names"))


def history_by_name(spark: SparkSession, root: str) -> DataFrame:
    return names.history_by_name(_read(spark, root, "requests"),
                                 _read(spark, root, "suggest_payloads"),
                                 _read(spark, root, "security_names"), _bars(spark, root))


# Macro and papers -------------------------------------------------------------------------

def indicator_series(spark: SparkSession, root: str) -> DataFrame:
    return macro.indicator_series(_read(spark, root, "requests"),
                                  _read(spark, root, "macro_indicators"))


def indicator_wide(spark: SparkSession, root: str) -> DataFrame:
    return macro.indicator_wide(_read(spark, root, "requests"),
                                _read(spark, root, "macro_indicators"))


def indicator_wide_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each macro request's values by country, exported with one column per requested year."""
    requests = _read(spark, root, "requests")
    asked = macro.macro_requests(requests).select("request_id", macro.year_headers().alias("headers"))
    rows = macro.indicators_by_country(requests, _read(spark, root, "macro_indicators"))
    return _wide_answer(spark, "indicator_wide_table", rows, asked, "country", output)


def flatten_papers(spark: SparkSession, root: str) -> DataFrame:
    return papers.flatten_papers(_read(spark, root, "papers"))


def paper_term_stats(spark: SparkSession, root: str) -> DataFrame:
    return papers.paper_term_stats(_read(spark, root, "papers"))


def paper_versions(spark: SparkSession, root: str) -> DataFrame:
    return papers.paper_versions(_read(spark, root, "papers"))


def search_papers_by_date(spark: SparkSession, root: str) -> DataFrame:
    return papers.search_papers_by_date(_read(spark, root, "requests"), _read(spark, root, "papers"))


def search_papers_by_relevance(spark: SparkSession, root: str) -> DataFrame:
    return papers.search_papers_by_relevance(_read(spark, root, "requests"),
                                             _read(spark, root, "papers"))


# Reports ----------------------------------------------------------------------------------

def bar_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.bar_coverage_report(_read(spark, root, "daily_bars"))


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_landing_report(_read(spark, root, "daily_bars"))


def feed_discrepancy(spark: SparkSession, root: str, threshold: float = 0.001) -> DataFrame:
    return reports.feed_discrepancy(_bars(spark, root), threshold)


def daily_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_return_quantiles(_current(spark, root))


def top_requested_symbols(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_requested_symbols(_read(spark, root, "requests"))


def stock_factsheet(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One line of key figures per A-share stock, stored and exported as CSV."""
    facts = reports.stock_factsheet(_current(spark, root), _read(spark, root, "security_names"),
                                    _read(spark, root, "fin_statements"), _read(spark, root, "cb_listing"))
    target = output or _run_folder(spark, "stock_factsheet")
    table = store(facts, f"{target}/rows")
    csv_files.write_table_csv(table, f"{target}/csv", order=["symbol"])
    return table


def yield_curve(spark: SparkSession, root: str) -> DataFrame:
    """Government yield-curve points in the date range of every bond history request."""
    asked = rq.with_dates(rq.of_tool(_read(spark, root, "requests"), "bond_daily")).where(
        "start is not null and end is not null").select("request_id", "start", "end")
    # Curve days are landed again and again as equal rows.
    return bonds.yield_curve(_read(spark, root, "yield_curves").distinct(), asked)


def request_status(spark: SparkSession, root: str) -> DataFrame:
    """Audit every logged request: ok, invalid or no_data, with its result's size."""
    req = _read(spark, root, "requests")
    finance = _finance_rows(spark, root)  # a notice is an answer of one row
    results = {
        "bond_issue": _lookup_rows(spark, root).where(F.col("status") == "ok"),
        "cb_overview": cb_overview(spark, root),
        "cb_minute": cb_minute(spark, root),
        "issuer_finance": finance,
        "indicator_series": indicator_series(spark, root),
        "paper_search": [search_papers_by_date(spark, root),
                         search_papers_by_relevance(spark, root)],
        "resolve_name": resolve_stock_codes(spark, root),
    }
    return audit.request_status(req, results, shared={"cb_terms": cb_terms(spark, root)},
                                counted=prices.answered_bars(req, _bars(spark, root)))


# Streams, incremental merges and files ----------------------------------------------------
# These jobs keep state or write tables; each run uses a fresh folder below the session's
# checkpoint folder and returns the resulting table.

def _stream_upsert(spark: SparkSession, root: str, name: str, source: str,
                   kind: bar_upsert.CuratedTable) -> DataFrame:
    use_utc(spark)
    run = _run_folder(spark, name)
    bar_upsert.upsert_stream(read_stream(spark, root, source), kind, f"{run}/table", f"{run}/state")
    return bar_upsert.current_table(spark, f"{run}/table", kind)


def bar_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The curated bar table, kept current from a stream of landed files."""
    return _stream_upsert(spark, root, "bar_stream_upsert", "daily_bars", bar_upsert.BARS)


def statement_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The curated statement table, kept current from a stream of landed files."""
    return _stream_upsert(spark, root, "statement_stream_upsert", "fin_statements", bar_upsert.STATEMENTS)


def minute_to_daily_stream(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    run = _run_folder(spark, "minute_to_daily_stream")
    stream = read_stream(spark, root, "cb_minute_bars")
    stream_jobs.run(stream_jobs.minute_updates(stream), f"{run}/table", f"{run}/state")
    return stream_jobs.daily_from_minutes(stream_jobs.minute_table(spark, f"{run}/table"))


def request_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    run = _run_folder(spark, "request_stream_counts")
    stream = read_stream(spark, root, "requests")
    stream_jobs.run(stream_jobs.request_updates(stream), f"{run}/table", f"{run}/state")
    return stream_jobs.request_counts(spark, f"{run}/table")


# Landing-time boundaries that cut the bar history into merge batches; None takes the rest.
UPSERT_BOUNDARIES: list[str | None] = ["2012-01-01T00:00:00", "2019-01-01T00:00:00", None]


def daily_bar_upsert(spark: SparkSession, root: str,
                     boundaries: list[str | None] | None = None,
                     table: str | None = None) -> DataFrame:
    """Merge daily_bars batch after batch into a versioned curated table and return it.

    With ``table`` given, merging resumes after that table's last committed boundary.
    """
    bars = _read(spark, root, "daily_bars")
    target = table or _run_folder(spark, "daily_bar_upsert")
    bar_upsert.upsert_batches(spark, bars, target, boundaries or UPSERT_BOUNDARIES)
    return bar_upsert.current_table(spark, target)


def write_csv(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Export stock histories as CSV, one folder per request, and read them back."""
    target = output or _run_folder(spark, "write_csv")
    csv_files.write_csv(_stock_rows(spark, root), target, order=["trade_date"])
    return csv_files.read_csv_text(spark, target, [c for c in prices.BAR_OUT if c != "request_id"])


def export_all_results(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Answer the whole request log, write each result as its own CSV, and list what was written.

    All rows are stored as lines once (``lines/``) and written together (``csv/``); the list is
    counted from the written files.
    """
    req = _read(spark, root, "requests")
    target = output or _run_folder(spark, "export_all_results")
    one, flat = exports.result_lines, papers.FLAT_COLUMNS
    found = search_papers_by_relevance(spark, root).select("request_id", "rank", "entry_id").join(
        flatten_papers(spark, root), "entry_id")
    # Every such request asks for the whole table of terms, which is as long as the list of bonds.
    terms, _ = broadcast_if_small(cb_terms(spark, root))
    lines = store(exports.all_lines([
        one("stock_history", _stock_rows(spark, root), order="trade_date"),
        one("asset_history", asset_history(spark, root), order="trade_date"),
        one("bond_daily", bond_daily(spark, root), order="trade_date"),
        one("cb_daily", cb_daily(spark, root), order="trade_date"),
        one("cb_minute", cb_minute(spark, root), order="bar_time"),
        one("cb_overview", cb_overview(spark, root), order="seq"),
        one("cb_terms", rq.of_tool(req, "cb_terms").select("request_id").join(terms)),
        one("bond_issue", _lookup_rows(spark, root).where("status = 'ok'").drop("status")),
        one("issuer_finance", _finance_rows(spark, root), order="report_date"),
        exports.indicator_lines(req, _read(spark, root, "macro_indicators")),
        one("paper_search", search_papers_by_date(spark, root), flat, "rank"),
        one("paper_search", found, flat, "rank"),
        one("resolve_name", resolve_stock_codes(spark, root), ["code", "name"], "rank"),
        exports.empty_name_results(req),
    ]), f"{target}/lines")
    csv_files.write_line_tables(lines, f"{target}/csv")
    width = lines.agg(F.max(F.size("head"))).first()[0] or 1
    sizes = csv_files.written_sizes(spark, f"{target}/csv", width)
    return sizes.join(req.select("request_id", "tool"), "request_id").select(
        "request_id", "tool", "n_rows", "n_columns")


def read_price_csv(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Read exported price files back as (label, date, close) series.

    Without ``folder``, stock histories are exported first (one folder per request) and
    the request id becomes the label.
    """
    if folder is None:
        folder = _run_folder(spark, "read_price_csv")
        csv_files.write_csv(_stock_rows(spark, root), folder, order=["trade_date"])
    return csv_files.read_price_csv(spark, folder)
