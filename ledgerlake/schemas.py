"""Declared schemas of the landed tables.

Codes are always text so leading zeros survive; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
DATE, TS, TS_NTZ = T.DateType(), T.TimestampType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OHLCV = [("open", D), ("high", D), ("low", D), ("close", D), ("volume", D)]

REQUESTS = _struct(
    ("request_id", L), ("tool", S), ("ticker", S), ("market", S), ("symbol", S),
    ("bond_code", S), ("stock_code", S), ("issuer", S), ("keyword", S), ("query", S),
    ("indicator", S), ("country", S), ("period", S), ("start_date", S), ("end_date", S),
    ("start_year", I), ("end_year", I), ("adjust", S), ("report_type", S), ("bar_period", S),
    ("sort_by", S), ("max_results", I), ("use_alternate", B), ("label", S), ("as_of", DATE),
    ("issued_at", TS),
)

DAILY_BARS = _struct(
    ("symbol", S), ("market", S), ("asset_class", S), ("trade_date", DATE), *OHLCV,
    ("adj_factor", D), ("feed", S), ("landed_at", TS),
)

CB_MINUTE_BARS = _struct(("symbol", S), ("bar_time", TS_NTZ), *OHLCV)

SECURITY_NAMES = _struct(("code", S), ("name", S))

SUGGEST_PAYLOADS = _struct(("keyword", S), ("payload", S), ("fetched_at", TS))

BOND_ISSUES = _struct(
    ("bond_code", S), ("bond_name", S), ("issuer", S), ("issue_date", DATE), ("rating", S)
)

CB_LISTING = _struct(
    ("bond_code", S), ("bond_name", S), ("stock_code", S), ("stock_name", S),
    ("premium_pct", D), ("rating", S), ("issue_size", D), ("seq", L),
)

CB_REDEMPTION = _struct(
    ("bond_code", S), ("bond_name", S), ("redeem_status", S), ("conversion_price", D),
    ("trigger_price", D),
)

CB_SUMMARY = _struct(("bond_code", S), ("bond_name", S), ("years_left", D), ("ytm_pct", D))

FIN_STATEMENTS = _struct(
    ("symbol", S), ("report_type", S), ("report_date", DATE), ("item", S), ("value", D),
    ("announce_date", DATE),
)

MACRO_INDICATORS = _struct(("indicator", S), ("country", S), ("year", I), ("value", D))

PAPERS = _struct(
    ("entry_id", S), ("title", S), ("authors", T.ArrayType(S)), ("published", TS),
    ("updated", TS), ("summary", S), ("pdf_url", S),
)

YIELD_CURVES = _struct(("curve", S), ("date", DATE), ("tenor_years", D), ("yield_pct", D))

TABLES: dict[str, T.StructType] = {
    "requests": REQUESTS,
    "daily_bars": DAILY_BARS,
    "cb_minute_bars": CB_MINUTE_BARS,
    "security_names": SECURITY_NAMES,
    "suggest_payloads": SUGGEST_PAYLOADS,
    "bond_issues": BOND_ISSUES,
    "cb_listing": CB_LISTING,
    "cb_redemption": CB_REDEMPTION,
    "cb_summary": CB_SUMMARY,
    "fin_statements": FIN_STATEMENTS,
    "macro_indicators": MACRO_INDICATORS,
    "papers": PAPERS,
    "yield_curves": YIELD_CURVES,
}
