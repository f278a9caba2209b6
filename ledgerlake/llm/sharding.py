"""Shards of bounded size by extendible hashing.

A directory maps prefixes of a row's hash to shards. It starts with one shard for all rows; only a
shard over the byte limit is split, on the next bit of the hash. The directory is made from sums
of bytes per prefix, so only totals reach the driver, one for each of a few prefixes per shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import saved

#: Bits that one pass over the sizes looks ahead.
_AHEAD = 8
BITS = 62


def row_hash(keys: list[str]) -> F.Column:
    """62 bits: the first 31 from the key columns, the others from the row's place in its input,
    which divide a key that is over the limit by itself."""
    place = F.xxhash64(F.monotonically_increasing_id())
    first = F.shiftrightunsigned(F.xxhash64(*keys), 33)
    return F.shiftleft(first, 31).bitwiseOR(F.shiftrightunsigned(place, 33))


def split_directory(sizes: DataFrame, max_bytes: int) -> list[tuple[int, int]]:
    """``(first hash, bits)`` of every shard, ascending, for ``sizes(hash, n_bytes)``.

    A shard is over the limit only if it holds a single row that is, or rows with equal hashes.
    """
    shards, large, depth = [], [0], 0
    while large:
        to = min(BITS, depth + _AHEAD)
        prefix = F.shiftright("hash", BITS - to)
        rows = sizes if not depth else sizes.join(
            F.broadcast(sizes.sparkSession.createDataFrame([(x,) for x in large], "p long")),
            F.shiftright("hash", BITS - depth) == F.col("p"), "left_semi")
        totals = {r[0]: (r[1], r[2]) for r in rows.groupBy(prefix.alias("prefix"))
                  .agg(F.sum("n_bytes"), F.count("*")).collect()}
        todo, large = [(p, depth) for p in large], []
        while todo:
            p, bits = todo.pop()
            span = range(p << (to - bits), (p + 1) << (to - bits))
            held = [totals[x] for x in span if x in totals]
            if sum(b for b, _ in held) <= max_bytes or sum(n for _, n in held) <= 1 or bits == BITS:
                shards.append((p << (BITS - bits), bits))
            elif bits == to:
                large.append(p)
            else:
                todo += [(2 * p, bits + 1), (2 * p + 1, bits + 1)]
        depth = to
    return sorted(shards)


def write_shards(docs: DataFrame, path: str, keys: list[str], max_bytes: int,
                 size: str = "text") -> DataFrame:
    """Write ``docs`` to the new folder ``path``, a subfolder ``shard_id=<n>`` for each shard, and
    return the directory ``(shard_id, bits)``.

    Rows of one shard share the first ``bits`` bits of their hash and hold up to ``max_bytes``
    bytes in column ``size``; a single longer row has a shard of its own. Null texts count as no
    bytes, null keys as one key. A column named shard_id is replaced.
    """
    hashed = docs.withColumn("shard_id", row_hash(keys))
    sizes = saved(hashed.select(F.col("shard_id").alias("hash"),
                                F.coalesce(F.octet_length(size), F.lit(0)).cast("long")
                                .alias("n_bytes")), "sizes")
    directory = split_directory(sizes, max_bytes)
    begins = docs.sparkSession.sparkContext.broadcast(np.array([x for x, _ in directory], np.int64))

    @F.pandas_udf("int")
    def shard_of(hashes: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(begins.value, hashes.to_numpy(), "right") - 1)

    (hashed.withColumn("shard_id", shard_of("shard_id"))
     .repartitionById(len(directory), F.col("shard_id"))
     .write.partitionBy("shard_id").parquet(path))
    return docs.sparkSession.createDataFrame(
        [(i, bits) for i, (_, bits) in enumerate(directory)], "shard_id int, bits int")
