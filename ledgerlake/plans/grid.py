"""Every pair of rows that share a key, with a hot key spread over many tasks.

Some results are by definition a grid per key: every date of a comparison batch crossed
with every label of that batch. A plain equi-join puts all pairs of one key into one task,
so one large batch would run alone. Here the right side is split into ``salts`` slices by
a hash of its own columns and the left side is copied once per slice; each (key, slice)
pair meets in its own task, and the union of the slices is exactly the grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_slice"


def pairs_by_key(left: DataFrame, right: DataFrame, keys: list[str], salts: int = 16) -> DataFrame:
    """All (left row, right row) pairs with equal ``keys``; the work of a key is split in
    ``salts`` parts. ``left`` should be the side with fewer rows per key."""
    if salts <= 1:
        return left.join(right, on=keys, how="inner")
    others = [c for c in right.columns if c not in keys]
    slice_of = F.pmod(F.xxhash64(*[F.col(c) for c in others]), F.lit(salts)).cast("int") \
        if others else F.lit(0)
    r = right.withColumn(SALT, slice_of)
    l = left.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return l.join(r, on=[*keys, SALT], how="inner").drop(SALT)
