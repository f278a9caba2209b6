"""Select and validate requests of one tool from the request log.

A request is one row; its arguments are columns. Validation happens before any bars are
read, so an invalid request never reaches a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import codes
from ledgerlake.functions.dates import parse_ymd, period_days

MARKETS = ["a", "hk", "us"]
ADJUST_MODES = ["qfq", "hfq", "none"]
DEFAULT_ADJUST = "qfq"

# Statement types and their Chinese names; each pair means the English name.
REPORT_TYPES = {
    "balance_sheet": "balance_sheet", "资产负债表": "balance_sheet",
    "income": "income", "利润表": "income",
    "cash_flow": "cash_flow", "现金流量表": "cash_flow",
}
DEFAULT_REPORT_TYPE = "balance_sheet"


def of_tool(requests: DataFrame, tool: str) -> DataFrame:
    return requests.where(F.col("tool") == tool)


def with_dates(requests: DataFrame) -> DataFrame:
    return requests.withColumns({"start": parse_ymd(F.col("start_date")),
                                 "end": parse_ymd(F.col("end_date"))})


def price_requests(requests: DataFrame, tool: str = "stock_history") -> DataFrame:
    """Valid stock-history style requests with cleaned symbol, range and adjust mode.

    Valid: market exactly 'a', 'hk' or 'us'; a ticker; both dates readable; adjust NULL
    (meaning qfq) or one of qfq, hfq, none.
    """
    r = with_dates(of_tool(requests, tool))
    valid = (F.col("market").isin(*MARKETS) & F.col("ticker").isNotNull()
             & F.col("start").isNotNull() & F.col("end").isNotNull()
             & (F.col("adjust").isNull() | F.col("adjust").isin(*ADJUST_MODES)))
    return r.where(valid).withColumns({
        "symbol": codes.symbol_for_market(F.col("market"), F.col("ticker")),
        "mode": F.coalesce(F.col("adjust"), F.lit(DEFAULT_ADJUST)),
    })


def resolved_periods(requests: DataFrame) -> DataFrame:
    """Each asset_history request with its date range and where the range came from.

    Two readable dates win, even when start is after end; otherwise the range is the
    look-back period ending at ``as_of``. A lone readable date is ignored.
    """
    r = with_dates(of_tool(requests, "asset_history"))
    explicit = F.col("start").isNotNull() & F.col("end").isNotNull()
    return r.withColumns({
        "source": F.when(explicit, F.lit("explicit")).otherwise(F.lit("period")),
        "start": F.when(explicit, F.col("start")).otherwise(
            F.date_sub(F.col("as_of"), period_days(F.col("period")))),
        "end": F.when(explicit, F.col("end")).otherwise(F.col("as_of")),
    })


def report_type_of(col_name: str = "report_type"):
    """Map a requested statement type to its English name; NULL means balance sheet."""
    lookup = F.create_map(*[x for k, v in REPORT_TYPES.items() for x in (F.lit(k), F.lit(v))])
    c = F.col(col_name)
    return F.when(c.isNull(), F.lit(DEFAULT_REPORT_TYPE)).otherwise(F.try_element_at(lookup, c))
