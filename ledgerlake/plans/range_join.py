"""Join requests to a dated table on equal keys and an inclusive date range.

Both sides are bucketed by calendar year: each request is repeated once per year its
range touches, and rows meet on (keys, year) before the exact range test. A symbol with
decades of history is thereby spread over many join partitions instead of one, and the
join stays an equi-join that Spark can plan as broadcast or sort-merge by measured size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.broadcast import broadcast_if_small

BUCKET = "_year"
#: Days in the blocks of ``join_by_blocks``; each size is a multiple of the one before.
BLOCK_DAYS = [1, 8, 64, 512]


def join_in_range(requests: DataFrame, rows: DataFrame, keys: list[str], date_col: str,
                  start: str = "start", end: str = "end") -> DataFrame:
    """Rows whose keys equal the request's and whose ``date_col`` lies in [start, end].

    ``requests`` carries ``keys``, ``start`` and ``end`` (dates); ranges with start after
    end, or a NULL bound, match nothing.
    """
    r = (requests.where(F.col(start) <= F.col(end))
         .withColumn(BUCKET, F.explode(F.sequence(F.year(start), F.year(end)))))
    d = rows.withColumn(BUCKET, F.year(F.col(date_col)))
    joined = r.join(d, on=[*keys, BUCKET], how="inner")
    return joined.where(F.col(date_col).between(F.col(start), F.col(end))).drop(BUCKET)


def _numbers(first: Column, end: Column) -> Column:
    """The whole numbers from ``first`` up to but not including ``end``."""
    return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _block(days: int, n: Column) -> Column:
    return F.struct(F.lit(days).alias("days"), n.alias("block"))


def _blocks_of(days: int) -> Callable[[Column], Column]:
    return lambda n: _block(days, n)


def covering_blocks(start: Column, end: Column) -> Column:
    """``(days, block)`` of the fewest aligned blocks that make up the days from ``start`` to ``end``.

    Block n of a size holds the days n * size to (n + 1) * size - 1, counted from 1970-01-01.
    """
    low, high = F.unix_date(start), F.unix_date(end) + 1
    out = []
    for i, days in enumerate(BLOCK_DAYS):
        first, last = F.ceil(low / days), F.floor(high / days)
        blocks = _numbers(first, last)
        if i + 1 < len(BLOCK_DAYS):  # leave out what larger blocks cover
            wide = BLOCK_DAYS[i + 1]
            inner, outer = F.ceil(low / wide) * (wide // days), F.floor(high / wide) * (wide // days)
            blocks = F.when(inner < outer, F.concat(_numbers(first, inner), _numbers(outer, last))).otherwise(blocks)
        out.append(F.transform(blocks, _blocks_of(days)))
    return F.concat(*out)


def join_by_blocks(requests: DataFrame, rows: DataFrame, date_col: str,
                   start: str = "start", end: str = "end") -> DataFrame:
    """Rows whose ``date_col`` lies in a request's [start, end], with no other key in common.

    A range is cut into few blocks of 1 to 512 days, and a row stands once in a block of each size.
    They meet by equal blocks, and every pair that meets is a result. ``rows`` are usually few, one
    calendar's worth. They are then copied to the requests, which stay where they are.
    """
    cut = requests.where(F.col(start) <= F.col(end)).withColumn(
        "_block", F.explode(covering_blocks(F.col(start), F.col(end))))
    day = F.unix_date(date_col)
    dated = rows.where(F.col(date_col).isNotNull()).withColumn("_block", F.explode(F.array(*[
        _block(days, F.floor(day / days)) for days in BLOCK_DAYS])))
    side, _ = broadcast_if_small(dated)
    return cut.join(side, "_block").drop("_block")
