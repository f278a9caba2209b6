"""Code cleaning: golden cases, odd inputs and idempotence on well-formed codes."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions import codes


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_a_share_codes(spark):
    cases = {
        "600519": "sh600519", "600519.SH": "sh600519", "000001.sz": "sz000001",
        # The first digit decides, not the suffix.
        "000001.SH": "sz000001", "430047.bj": "bj430047", "830799": "bj830799",
        "900901": "sh900901", "510300": "sh510300", "300750.Sz": "sz300750",
        "ABC": "ABC", "": "", " 600519": " 600519", "600519.SH.SH": "sh600519.SH",
    }
    assert _apply(spark, codes.a_share_symbol, list(cases)) == list(cases.values())
    assert _apply(spark, codes.a_share_symbol, [None]) == [None]


def test_hk_codes(spark):
    cases = {"700": "00700", "00700.HK": "00700", "9988.hk": "09988", "123456": "123456",
             "1": "00001", "": "00000", "-1": "-0001"}
    assert _apply(spark, codes.hk_symbol, list(cases)) == list(cases.values())


def test_us_codes(spark):
    cases = {"aapl": "AAPL", "005930.ks": "005930.KS", "brk.b": "BRK.B", "ß": "SS"}
    assert _apply(spark, codes.us_symbol, list(cases)) == list(cases.values())


def test_bond_codes(spark):
    cases = {"019623.IB": "019623", "019623.ib": "019623", "sh019623": "sh019623",
             "SH019623": "sh019623", "019623.Ib": None, "2180495": "2180495",
             "bj123": "bj123", "abc": None, "": None, "019623.SZ": "019623"}
    assert _apply(spark, codes.bond_code, list(cases)) == list(cases.values())


def test_bond_symbols(spark):
    cases = {"sh019623": "sh019623", "SZ123": "sz123", "019623": None, "bj430": None,
             "sh019623.SH": None}
    assert _apply(spark, codes.bond_symbol, list(cases)) == list(cases.values())


def test_cb_codes_and_errors(spark):
    cases = {
        "113050": ("sh113050", None), "123001.SZ": ("sz123001", None),
        "sh113050": ("sh113050", None), "SZ123001": ("sz123001", None),
        "130001": (None, "unrecognized_prefix"), "11305": (None, "invalid_code"),
        "113050.Sh": (None, "invalid_code"), "": (None, "invalid_code"),
    }
    assert _apply(spark, codes.cb_symbol, list(cases)) == [v[0] for v in cases.values()]
    assert _apply(spark, codes.cb_error, list(cases)) == [v[1] for v in cases.values()]


def test_report_codes(spark):
    # Statements prefix six digits by the first digit only: 8xxxxx is sz here, bj elsewhere.
    cases = {"600519": "sh600519", "830799": "sz830799", "SH600519": "sh600519",
             "600519.SH": None, "12345": None, "sz000001": "sz000001"}
    assert _apply(spark, codes.report_symbol, list(cases)) == list(cases.values())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.from_regex(r"\A[0-9]{6}(\.(SH|SZ|sh|sz|bj|BJ))?\Z"), min_size=1, max_size=20))
def test_cleaning_is_idempotent(spark, raw):
    once = _apply(spark, codes.a_share_symbol, raw)
    twice = _apply(spark, codes.a_share_symbol, once)
    assert once == twice
    cb_once = _apply(spark, codes.cb_symbol, raw)
    assert _apply(spark, codes.cb_symbol, [c for c in cb_once]) == cb_once
