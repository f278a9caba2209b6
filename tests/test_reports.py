"""Estimates are checked against exact answers, the fact sheet against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators import curated, reports
from ledgerlake.sources.tables import read_table
from tests import build
from tests.build import bar, table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_return_quantiles_within_rank_bound(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = jobs.daily_return_quantiles(spark, root).collect()
    exact = defaultdict(list)
    for r in reports.daily_returns(jobs._current(spark, root)).collect():
        exact[(r["market"], r["year"])].append(r["r"])
    assert {(r["market"], r["year"]) for r in got} == set(exact)
    for r in got:
        vals = sorted(exact[(r["market"], r["year"])])
        n = len(vals)
        assert r["n_returns"] == n
        lo = sum(1 for v in vals if v < r["value"])
        hi = sum(1 for v in vals if v <= r["value"])
        target = r["q"] * n
        # Some rank the value can take lies within 1% of n of q x n.
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, lo, hi, n)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_top_requested_symbols_bounds(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    req = read_table(spark, root, "requests")
    exact = Counter(r["symbol"] for r in reports.requested_symbols(req).collect())
    total = sum(exact.values())
    got = {r["symbol"]: r["est_count"] for r in jobs.top_requested_symbols(spark, root).collect()}
    for sym, n in exact.items():
        if n > 0.01 * total:
            assert sym in got
    for sym, est in got.items():
        assert exact[sym] <= est <= exact[sym] + 0.001 * total


def test_feed_discrepancy_threshold(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    loose = jobs.feed_discrepancy(spark, root, threshold=0.0).count()
    strict = jobs.feed_discrepancy(spark, root, threshold=0.01).count()
    assert strict <= loose
    rows = jobs.feed_discrepancy(spark, root).collect()
    assert all(r["rel_diff"] is None or r["rel_diff"] > 0.001 for r in rows)


def test_bar_coverage_counts_add_up(spark, data_dir):
    root = f"{data_dir}/odd"
    rep = jobs.bar_coverage_report(spark, root)
    total = rep.agg(F.sum("n_rows")).first()[0]
    assert total == read_table(spark, root, "daily_bars").count()
    assert rep.where(F.col("n_repeats") < 0).count() == 0
    assert not math.isnan(float(total))


def test_a_fraction_of_a_second_past_one_day_is_late(spark):
    bars = build.table(spark, "daily_bars", [
        build.bar("a", "2025-05-06", 1.0, landed="2025-05-07T00:00:00"),
        build.bar("b", "2025-05-06", 1.0, landed="2025-05-07T00:00:00.500000")])
    late = bars.select("symbol", curated.late_flag(bars.landed_at, bars.trade_date).alias("late"))
    assert {r["symbol"]: r["late"] for r in late.collect()} == {"a": False, "b": True}


def test_fact_sheet_covers_the_stock_s_own_last_year(spark):
    bars = table(spark, "daily_bars", [
        bar("sh600001", "2024-01-02", 1000.0), bar("sh600001", "2025-06-02", 20.0, adj_factor=1.0),
        bar("sh600001", "2025-06-03", 11.0, adj_factor=2.0), bar("sh600001", "2025-06-04", 5.5),
        bar("sh600001", "2025-06-05", None), bar("sh110001", "2025-06-05", 100.0, asset_class="cb")])
    listing = table(spark, "cb_listing", [
        {"bond_code": c, "bond_name": "b", "stock_code": "600001", "seq": i} for i, c in enumerate(["113001", "113001", "113002"])])
    names = table(spark, "security_names", [{"code": "600001", "name": " N "}])
    (row,) = reports.stock_factsheet(curated.current_bars(bars), names, table(spark, "fin_statements", []), listing).collect()
    # In today's shares the closes are 10, 11 and 5.5.
    assert (row.symbol, row.name, row.last_date, row.close) == ("sh600001", " N ", dt.date(2025, 6, 4), 5.5)
    assert (row.return_pct, row.max_drawdown_pct) == (pytest.approx(-45), pytest.approx(-50))
    assert row.volatility_pct == pytest.approx((1.1 - 0.5) / 2 ** 0.5 * 100 * 252 ** 0.5)
    assert (row.report_date, row.debt_ratio, row.n_convertibles) == (None, None, 2)
