"""Price histories and adjustment on bars built in the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import curated, prices
from ledgerlake.plans.range_join import join_in_range
from tests import build


@pytest.fixture()
def bars(spark):
    rows = [
        build.bar("sh600000", "2024-01-02", 10.0, adj_factor=1.0),
        build.bar("sh600000", "2024-01-03", 11.0),                      # factor carried
        build.bar("sh600000", "2024-01-04", 12.0, adj_factor=2.0),
        build.bar("sh600000", "2024-01-05", None, adj_factor=None),     # missing close
        # A re-landing with a corrected close wins by its later landing time.
        build.bar("sh600000", "2024-01-05", 13.0, landed="2026-02-01T00:00:00"),
        build.bar("sz000001", "2024-01-02", 5.0),                       # no factor at all
        build.bar("00700", "2024-01-02", 300.0, market="hk"),
        build.bar("AAPL", "2024-01-02", 190.0, market="us"),
        build.bar("AAPL", "2024-01-02", 190.5, market="us", feed="alternate"),
    ]
    # The same bar landed again and again (a hot symbol's repeated landings).
    rows += [build.bar("sh600000", "2024-01-02", 10.0, adj_factor=1.0)] * 50
    return curated.current_bars(build.table(spark, "daily_bars", rows))


def test_current_bars_collapse_landings(bars):
    got = {(r["symbol"], r["feed"], str(r["trade_date"])): (r["close"], r["n_landings"])
           for r in bars.collect()}
    assert got[("sh600000", "primary", "2024-01-02")] == (10.0, 51)
    assert got[("sh600000", "primary", "2024-01-05")] == (13.0, 2)


def test_adjust_prices(bars):
    got = {str(r["trade_date"]): r for r in prices.adjust_prices(bars).where(
        F.col("symbol") == "sh600000").collect()}
    # Newest factor is 2.0: qfq = price * f(d) / 2, hfq = price * f(d).
    assert got["2024-01-02"]["qfq_close"] == pytest.approx(5.0)
    assert got["2024-01-03"]["hfq_close"] == pytest.approx(11.0)
    assert got["2024-01-04"]["qfq_close"] == pytest.approx(12.0)
    assert got["2024-01-05"]["hfq_close"] == pytest.approx(26.0)
    none = prices.adjust_prices(bars).where(F.col("symbol") == "sz000001").first()
    assert none["factor"] == 1.0 and none["qfq_close"] == 5.0


def test_stock_history_validates_and_adjusts(spark, bars):
    req = build.requests(spark, [
        {"tool": "stock_history", "ticker": "600000.SH", "market": "a",
         "start_date": "2024-1-2", "end_date": "2024-01-04"},                    # 1: qfq
        {"tool": "stock_history", "ticker": "600000", "market": "a", "adjust": "none",
         "start_date": "2024-01-01", "end_date": "2024-12-31"},                  # 2: raw
        {"tool": "stock_history", "ticker": "700", "market": "hk", "adjust": "hfq",
         "start_date": "2024-01-01", "end_date": "2024-01-31"},                  # 3: hk raw
        {"tool": "stock_history", "ticker": "600000", "market": "A",
         "start_date": "2024-01-01", "end_date": "2024-12-31"},                  # 4: bad market
        {"tool": "stock_history", "ticker": "600000", "market": "a",
         "start_date": "20240101", "end_date": "2024-12-31"},                    # 5: bad date
        {"tool": "stock_history", "ticker": "600000", "market": "a", "adjust": "QFQ",
         "start_date": "2024-01-01", "end_date": "2024-12-31"},                  # 6: bad mode
        {"tool": "stock_history", "ticker": "600000", "market": "a",
         "start_date": "2024-12-31", "end_date": "2024-01-01"},                  # 7: reversed
        {"tool": "stock_history", "ticker": "aapl", "market": "us",
         "start_date": "2024-01-01", "end_date": "2024-01-02"},                  # 8: primary
    ])
    rows = prices.stock_history(req, bars).collect()
    by = {}
    for r in rows:
        by.setdefault(r["request_id"], []).append(r)
    assert sorted(by) == [1, 2, 3, 8]
    assert [r["close"] for r in sorted(by[1], key=lambda r: r["trade_date"])] == \
        pytest.approx([5.0, 5.5, 12.0])
    assert sorted(r["close"] for r in by[2]) == [10.0, 11.0, 12.0, 13.0]
    assert [r["close"] for r in by[3]] == [300.0]
    assert [(r["symbol"], r["close"]) for r in by[8]] == [("AAPL", 190.0)]


def test_range_join_matches_brute_force(spark):
    import datetime as dt
    import random

    rnd = random.Random(7)
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(0, 2000, 3)]
    rows = [(s, d) for s in ["a", "b"] for d in days]
    reqs = []
    for i in range(40):
        a, b = sorted(rnd.sample(days, 2))
        if i % 7 == 0:
            a, b = b, a
        reqs.append((i, rnd.choice(["a", "b", "c"]), a, b))
    reqs.append((99, "a", None, days[5]))
    r = spark.createDataFrame(reqs, "request_id int, k string, start date, end date")
    d = spark.createDataFrame(rows, "k string, day date")
    got = sorted((x["request_id"], x["day"]) for x in join_in_range(r, d, ["k"], "day").collect())
    exp = sorted((i, day) for i, k, a, b in reqs for kk, day in rows
                 if kk == k and a is not None and b is not None and a <= day <= b)
    assert got == exp


def test_cb_minute_ignores_dates_unless_clipped(spark):
    import datetime as dt

    minutes = build.table(spark, "cb_minute_bars", [
        {"symbol": "sh110000", "bar_time": dt.datetime(2026, 6, 1, 9, 30), "close": 1.0,
         "volume": 5.0},
        {"symbol": "sh110000", "bar_time": dt.datetime(2026, 6, 1, 9, 30), "close": 1.1,
         "volume": 0.0},
        {"symbol": "sh110000", "bar_time": dt.datetime(2026, 6, 9, 9, 30), "close": 2.0},
    ])
    req = build.requests(spark, [
        {"tool": "cb_minute", "symbol": "110000", "bar_period": "min",
         "start_date": "2026-06-08", "end_date": "2026-06-10"},
        {"tool": "cb_minute", "symbol": "110000", "bar_period": "min"},         # no dates
    ])
    m = curated.minute_bars(minutes)
    assert sorted(r["close"] for r in prices.cb_minute(req, m).collect()) == [1.0, 2.0]
    assert [r["close"] for r in prices.cb_minute(req, m, clip=True).collect()] == [2.0]


def test_quotes_wide_table_pivots_one_request(spark, bars):
    req = build.requests(spark, [
        {"tool": "asset_history", "ticker": "aapl", "start_date": "2024-01-01",
         "end_date": "2024-01-31"},
        {"tool": "asset_history", "ticker": "aapl", "use_alternate": True,
         "start_date": "2024-01-01", "end_date": "2024-01-31"},
    ])
    cells = prices.quotes_wide(prices.asset_history(req, bars))
    wide = prices.quotes_wide_table(cells, 2)
    assert wide.columns == ["trade_date", "Close AAPL", "High AAPL", "Low AAPL", "Open AAPL",
                            "Volume AAPL"]
    assert [r["Close AAPL"] for r in wide.collect()] == [190.5]


def test_only_days_that_requests_ask_for_are_collapsed(spark):
    days = [f"2024-01-{d:02d}" for d in range(1, 31)]
    landed = build.table(spark, "daily_bars", [build.bar(s, d, 1.0) for s in ("A", "B") for d in days] + [
        build.bar("A", "2024-01-05", 2.0, landed="2026-02-01T00:00:00")])
    asked = spark.sql("""select s symbol, to_date(a) start, to_date(b) end from values
        ('A', '2024-01-04', '2024-01-06'), ('A', '2024-01-05', '2024-01-07'), ('A', '2024-01-20', '2024-01-10'),
        ('B', null, '2024-01-03') t(s, a, b)""")
    found = prices.current_in_ranges(landed, asked, ["symbol"])
    assert sorted((r["symbol"], r["trade_date"].day, r["close"], r["n_landings"]) for r in found.collect()) == [
        ("A", 4, 1.0, 1), ("A", 5, 2.0, 2), ("A", 6, 1.0, 1), ("A", 7, 1.0, 1)]
