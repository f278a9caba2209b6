"""Close series: cleaning, rebasing, summaries and alignment."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from ledgerlake import jobs
from ledgerlake.operators import curated, series
from tests import build


def _series(spark, rows):
    return spark.createDataFrame(
        [(l, dt.date.fromisoformat(d), c, o) for l, d, c, o in rows],
        "label string, date date, close double, order long")


def test_clean_rebase_and_summary(spark):
    s = _series(spark, [
        ("A", "2024-01-02", None, 1), ("A", "2024-01-02", 10.0, 2), ("A", "2024-01-02", 9.0, 3),
        ("A", "2024-01-03", 10.1015, 1), ("A", "2024-01-04", float("nan"), 1),
        ("Z", "2024-01-02", 0.0, 1), ("Z", "2024-01-03", 5.0, 1),
    ])
    clean = series.clean_close_series(s)
    got = {(r["label"], str(r["date"])): r["close"] for r in clean.collect()}
    # Missing closes go first, then the earliest landing wins.
    assert got == {("A", "2024-01-02"): 10.0, ("A", "2024-01-03"): 10.1015,
                   ("Z", "2024-01-02"): 0.0, ("Z", "2024-01-03"): 5.0}
    rebased = series.rebase_series(clean)
    vals = {(r["label"], str(r["date"])): r["value"] for r in rebased.collect()}
    assert vals[("A", "2024-01-02")] == 100.0
    assert vals[("Z", "2024-01-03")] is None            # zero base
    summary = {r["label"]: r for r in series.performance_summary(rebased).collect()}
    a = summary["A"]
    assert (a["trading_days"], a["base"]) == (2, 100.0)
    # 10.1015 / 10 * 100 = 101.015 -> scaled, rounded half to even -> 101.01 or 101.02
    assert a["latest"] == pytest.approx(round(10.1015 / 10.0 * 100, 2))
    assert summary["Z"]["latest"] is None


def test_align_series_list_and_frame_agree(spark):
    r = spark.createDataFrame([
        ("A", dt.date(2024, 1, 2), 100.0), ("A", dt.date(2024, 1, 3), 101.0),
        ("B", dt.date(2024, 1, 3), 100.0), ("B", dt.date(2024, 1, 4), 99.0),
        ("C", dt.date(2024, 1, 5), 100.0),
    ], "label string, date date, value double")
    by_list = Counter(tuple(x) for x in series.align_series(r, ["A", "B", "Q"]).collect())
    frame = spark.createDataFrame([("A",), ("B",), ("Q",), ("A",), (None,)], "label string")
    by_frame = Counter(tuple(x) for x in series.align_series(r, frame).collect())
    assert by_list == by_frame
    assert len(by_list) == 3 * 3
    assert by_list[(dt.date(2024, 1, 4), "A", None)] == 1


def test_compare_assets_aligned_is_full_grid(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = jobs.compare_assets_aligned(spark, root).collect()
    rebased = series.rebase_series(series.compare_series(
        jobs._read(spark, root, "requests"), jobs._bars(spark, root))).collect()
    values = {(r["label"], r["date"]): r["value"] for r in rebased}
    batches = {}
    for r in rebased:
        b = r["label"].split(":", 1)[0]
        labels, dates = batches.setdefault(b, (set(), set()))
        labels.add(r["label"])
        dates.add(r["date"])
    exp = Counter((b, d, l, values.get((l, d))) for b, (ls, ds) in batches.items()
                  for d in ds for l in ls)
    assert Counter((r["batch"], r["date"], r["label"], r["value"]) for r in got) == exp
    assert len(got) > 0


def test_market_performance_ranks_are_dense_and_ordered(spark, data_dir):
    got = jobs.market_performance(spark, f"{data_dir}/sf0.1").orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    keys = [(-(r["return_pct"]) if r["return_pct"] is not None else float("inf"), r["symbol"])
            for r in got]
    assert keys == sorted(keys)


def test_market_performance_keeps_factors_of_other_bars(spark):
    # The bar between two stock bars was landed under another class, with the factor of a split.
    bars = build.table(spark, "daily_bars", [
        build.bar("sh600001", "2025-01-02", 10.0, adj_factor=1.0),
        build.bar("sh600001", "2025-01-03", 10.0, adj_factor=2.0, asset_class="bond"),
        build.bar("sh600001", "2025-01-06", 5.0)])
    row = series.market_performance(curated.current_bars(bars), "2025-01-01", "2025-12-31").first()
    assert (row["trading_days"], round(row["return_pct"], 6)) == (2, 0.0)
