"""Comparisons across requests, conversion premiums and issuer profiles, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.operators import comparisons
from ledgerlake.operators.curated import current_bars
from tests.build import bar, requests, table


def test_histories_of_both_tools_share_one_summary(spark):
    asked = requests(spark, [
        {"tool": "stock_history", "market": "us", "ticker": "abcd", "start_date": "2026-01-01", "end_date": "2026-01-31"},
        {"tool": "asset_history", "ticker": "ABCD", "period": "1mo", "as_of": dt.date(2026, 1, 9), "use_alternate": True},
        {"tool": "stock_history", "market": "xx", "ticker": "ABCD", "start_date": "2026-01-01", "end_date": "2026-01-31"},
        {"tool": "asset_history", "ticker": "NONE", "period": "max"}])
    bars = table(spark, "daily_bars", [
        bar("ABCD", "2026-01-05", None, "us"), bar("ABCD", "2026-01-06", 50.0, "us"), bar("ABCD", "2026-01-07", 60.0, "us"),
        bar("ABCD", "2026-01-06", 0.0, "us", "alternate"), bar("ABCD", "2026-01-07", 5.0, "us", "alternate")])
    rows = comparisons.compare_price_histories(comparisons.price_histories(asked, bars)).orderBy("request_id").collect()
    first, last = dt.date(2026, 1, 6), dt.date(2026, 1, 7)
    assert [tuple(r) for r in rows] == [
        (1, "stock_history", "ABCD", "primary", first, last, 2, 100.0, 120.0, 20.0),
        (2, "asset_history", "ABCD", "alternate", first, last, 2, 100.0, None, None)]


def test_correlation_uses_returns_between_shared_days(spark):
    def ask(label, ticker):
        return {"tool": "compare_assets", "label": label, "market": "us", "ticker": ticker,
                "start_date": "2026-01-01", "end_date": "2026-01-31"}
    asked = requests(spark, [ask("x:a", "AAAA"), ask("x:b", "BBBB"), ask("x:c", "CCCC"), ask("y:d", "AAAA"), ask(None, "BBBB")])
    closes = {"AAAA": {5: 10.0, 6: 99.0, 7: 11.0, 8: 11.0, 9: 22.0}, "BBBB": {5: 1.0, 7: 0.9, 8: 0.9, 9: 0.0009},
              "CCCC": {12: 3.0}}
    bars = table(spark, "daily_bars", [bar(s, f"2026-01-{d:02}", c, "us") for s, days in closes.items() for d, c in days.items()])
    found = {(r.label_a, r.label_b): r for r in comparisons.asset_correlations(asked, bars).collect()}
    assert set(found) == {("x:a", "x:b"), ("x:a", "x:c"), ("x:b", "x:c")}
    # Returns of a: 10 %, 0, 100 %; of b: -10 %, 0, -99.9 %. The 99 on a day without b plays no part.
    assert found["x:a", "x:b"].n_returns == 3
    assert found["x:a", "x:b"].correlation == pytest.approx(-1, abs=1e-5)
    assert (found["x:a", "x:c"].n_returns, found["x:a", "x:c"].correlation) == (0, None)
