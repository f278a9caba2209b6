"""Broadcast a join side only after its size has been measured.

A broadcast copies the whole side to every executor, so it is only safe for data whose
size does not grow with the landed tables. Instead of trusting estimates, the side's rows
are counted (a cheap aggregate over the already-pruned input) and it is broadcast only
within a stated bound; above it the plain DataFrame is returned and Spark plans a
shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension-like side may have and still be copied to every executor.
DEFAULT_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS,
                       bound_by: DataFrame | None = None) -> tuple[DataFrame, bool]:
    """``(side, broadcast)``: the side hinted for broadcast when it has at most ``max_rows``.

    ``bound_by``, when given, is a cheaper DataFrame that has at least as many rows as
    ``df`` by construction (for example the requests ``df`` was derived from, one row
    each); counting it proves the bound without running ``df``'s own plan twice.
    """
    n = (bound_by if bound_by is not None else df).count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False
