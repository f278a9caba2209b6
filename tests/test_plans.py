"""Plan shape: built-in expressions only, no cartesian products, pushed filters."""

from __future__ import annotations

import re

import pytest

from ledgerlake import jobs

# Jobs whose plans are checked; each runs over the sf0.01 tables.
CHECKED = ["_current", "_stock_rows", "asset_history", "adjust_prices",
           "compare_assets", "compare_assets_aligned", "align_series", "cb_overview",
           "cb_screen", "history_by_name", "resolve_stock_codes", "finance_by_issuer",
           "search_papers_by_relevance", "search_papers_by_date", "indicator_wide",
           "market_performance", "daily_return_quantiles", "request_status", "cb_vs_underlying"]


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_has_no_python_and_no_cartesian_product(spark, data_dir, name):
    plan = _executed_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert node not in plan, f"{name}: {node}"
    # A nested-loop join only where every listing row is the answer, broadcast by size.
    if "BroadcastNestedLoopJoin" in plan:
        assert name in ("cb_overview", "cb_screen", "request_status"), name
    # Windows are partitioned; the one unpartitioned window numbers per-partition counts.
    for m in re.finditer(r"Window \[(.*)\], \[\], \[", plan):
        assert "_pid" in m.group(0), f"{name}: unpartitioned window {m.group(0)[:200]}"


def test_date_bounds_reach_the_scan(spark, data_dir):
    df = jobs.filter_date_range(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = re.search(r"PushedFilters: \[([^\n]*)", plan).group(1)
    assert "GreaterThanOrEqual(bar_time" in pushed and "LessThan(bar_time" in pushed


def test_history_reads_only_primary_bars(spark, data_dir):
    plan = _executed_plan(jobs._stock_rows(spark, f"{data_dir}/sf0.01"))
    assert "EqualTo(feed,primary)" in plan
    # Landings are cut to the requested symbols before they are collapsed.
    assert re.search(r"LeftSemi", plan)
