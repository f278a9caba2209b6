"""The request audit agrees with what each tool actually returns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators import prices
from ledgerlake.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_matches_results(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    st = jobs.request_status(spark, root)
    rows = st.collect()
    assert len(rows) == jobs._read(spark, root, "requests").count()
    assert {r["status"] for r in rows} <= {"ok", "invalid", "no_data"}
    by_id = {r["request_id"]: r for r in rows}
    hist = prices.stock_history(jobs._read(spark, root, "requests"), jobs._bars(spark, root))
    counts = {r["request_id"]: r["count"] for r in hist.groupBy("request_id").count().collect()}
    for rid, r in by_id.items():
        if r["tool"] != "stock_history":
            continue
        assert r["n_rows"] == counts.get(rid, 0)
        assert (r["status"] == "ok") == (rid in counts)
        if r["status"] == "invalid":
            assert r["reason"] and r["n_rows"] == 0 and rid not in counts
    # No request marked invalid has rows in any tool's result.
    assert st.where((F.col("status") == "invalid") & (F.col("n_rows") > 0)).count() == 0


def test_shared_count_equals_each_tools_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    req, bars = read_table(spark, root, "requests"), read_table(spark, root, "daily_bars")
    counts, widths = prices.answered_bars(req, bars)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "FileScan" in line and "landed_at" in line]) == 1
    got = {r["request_id"]: (r["n_rows"], r["width"]) for r in counts.collect()}
    results = {"stock_history": prices.stock_history(req, bars), "bond_daily": prices.bond_daily(req, bars),
               "compare_assets": prices.stock_history_rows(req, bars, "compare_assets").select(*prices.BAR_OUT),
               "asset_history": prices.asset_history(req, bars), "cb_daily": prices.cb_daily(req, bars)}
    assert widths == {tool: len(df.columns) - 1 for tool, df in results.items()}
    want = {r["request_id"]: (r["count"], widths[tool]) for tool, df in results.items()
            for r in df.groupBy("request_id").count().collect()}
    assert got == want and want
