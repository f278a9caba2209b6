"""Column expressions that clean security, bond and statement codes.

All patterns end with ``\\z`` (true end of text): Java's ``$`` would also match before a
final line break. Case-insensitive prefixes are spelled as ASCII classes so that no
locale or Unicode folding can widen them. Nothing here trims white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange suffixes removed before cleaning, one final occurrence only.
A_SUFFIX = r"\.([sS][hH]|[sS][zZ]|[bB][jJ])\z"
HK_SUFFIX = r"\.[hH][kK]\z"
BOND_SUFFIX = r"\.(IB|SH|SZ|ib|sh|sz)\z"
CB_SUFFIX = r"\.(SH|SZ|sh|sz)\z"

DIGITS = r"^[0-9]+\z"
SIX_DIGITS = r"^[0-9]{6}\z"
SH_SZ_DIGITS = r"^[sS][hHzZ][0-9]+\z"
SH_SZ_BJ_DIGITS = r"^([sS][hHzZ]|[bB][jJ])[0-9]+\z"

# First digit of an A-share code and the exchange it belongs to.
SHANGHAI_FIRST = ["6", "5", "9"]
SHENZHEN_FIRST = ["0", "1", "2", "3"]
BEIJING_FIRST = ["4", "8"]


def _strip(c: Column, pattern: str) -> Column:
    return F.regexp_replace(c, pattern, "")


def a_share_symbol(ticker: Column) -> Column:
    """'600519' -> 'sh600519'; the first digit, not the suffix, picks the exchange."""
    code = _strip(ticker, A_SUFFIX)
    first = F.substring(code, 1, 1)
    return (
        F.when(first.isin(*SHANGHAI_FIRST), F.concat(F.lit("sh"), code))
        .when(first.isin(*SHENZHEN_FIRST), F.concat(F.lit("sz"), code))
        .when(first.isin(*BEIJING_FIRST), F.concat(F.lit("bj"), code))
        .otherwise(code)
    )


def hk_symbol(ticker: Column) -> Column:
    """Drop '.hk' and zero-pad to five characters, sign first; longer codes stay whole."""
    code = _strip(ticker, HK_SUFFIX)
    sign = F.substring(code, 1, 1)
    return (
        F.when(F.length(code) >= 5, code)
        .when(sign.isin("+", "-"),
              F.concat(sign, F.lpad(F.substring(code, 2, 2147483647), 4, "0")))
        .otherwise(F.lpad(code, 5, "0"))
    )


def us_symbol(ticker: Column) -> Column:
    """Upper-case with full Unicode case mapping; suffixes such as '.ks' stay."""
    return F.upper(ticker)


def symbol_for_market(market: Column, ticker: Column) -> Column:
    """Clean a ticker by its market: 'a', 'hk' or 'us'; other markets give NULL."""
    return (
        F.when(market == "a", a_share_symbol(ticker))
        .when(market == "hk", hk_symbol(ticker))
        .when(market == "us", us_symbol(ticker))
    )


def bond_code(code: Column) -> Column:
    """Issue-lookup code: digits, or sh/sz/bj plus digits lower-cased; else NULL."""
    c = _strip(code, BOND_SUFFIX)
    return F.when(c.rlike(DIGITS), c).when(c.rlike(SH_SZ_BJ_DIGITS), F.lower(c))


def bond_symbol(symbol: Column) -> Column:
    """Exchange-traded bond symbol: only sh/sz plus digits, lower-cased; else NULL."""
    return F.when(symbol.rlike(SH_SZ_DIGITS), F.lower(symbol))


def cb_symbol(code: Column) -> Column:
    """Convertible-bond symbol: sh/sz plus digits, or six digits starting 11 / 12."""
    c = _strip(code, CB_SUFFIX)
    return (
        F.when(c.rlike(SH_SZ_DIGITS), F.lower(c))
        .when(c.rlike(SIX_DIGITS) & c.startswith("11"), F.concat(F.lit("sh"), c))
        .when(c.rlike(SIX_DIGITS) & c.startswith("12"), F.concat(F.lit("sz"), c))
    )


def cb_error(code: Column) -> Column:
    """Why a convertible-bond code fails: NULL, 'unrecognized_prefix' or 'invalid_code'."""
    c = _strip(code, CB_SUFFIX)
    return (
        F.when(c.rlike(SH_SZ_DIGITS), F.lit(None).cast("string"))
        .when(c.rlike(SIX_DIGITS) & (c.startswith("11") | c.startswith("12")),
              F.lit(None).cast("string"))
        .when(c.rlike(SIX_DIGITS), F.lit("unrecognized_prefix"))
        .otherwise(F.lit("invalid_code"))
    )


def report_symbol(code: Column) -> Column:
    """Statement symbol: lower-cased sh/sz plus digits, or six digits (6 -> sh, else sz)."""
    c = F.lower(code)
    return (
        F.when(c.rlike(r"^s[hz][0-9]+\z"), c)
        .when(c.rlike(SIX_DIGITS) & c.startswith("6"), F.concat(F.lit("sh"), c))
        .when(c.rlike(SIX_DIGITS), F.concat(F.lit("sz"), c))
    )


def underlying_symbol(stock_code: Column) -> Column:
    """Prefix a listing's six-digit stock code: 'sh' when it starts with 6, else 'sz'."""
    return F.when(stock_code.isNotNull(),
                  F.concat(F.when(stock_code.startswith("6"), F.lit("sh")).otherwise(F.lit("sz")),
                           stock_code))
