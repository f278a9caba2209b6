"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are dealt into shards of bounded size, queries into blocks. Each shard orders its vectors
so that similar ones are neighbours and cuts them into short ranges. For a range, the largest
score a query can reach is the sum over the terms (here: signed components) of the query's weight
times the range's largest value. A query reads the ranges in descending order of that bound,
scores the vectors of each through its forward index, and stops when the bound falls below its
k-th score. The best k of every shard are then merged by a Spark sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import saved

SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
RANGE_VECTORS = 64


def quantised(table: DataFrame, vector: str, scale: int) -> DataFrame:
    """``(vec_id, vector)`` with every component x as ``floor(scale * x)``. Vectors that are
    null or hold a null or non-finite component are left out, and so are rows without an id."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))


def _packed(vectors: DataFrame, n: int, size: int) -> DataFrame:
    """Runs of about ``size`` vectors as one row each: ``(part, ids, dims, matrix)``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(part: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
            t = pa.Table.from_batches(held).combine_chunks()
            lists = t.column("vector").combine_chunks()
            sizes = lists.value_lengths().to_numpy()
            matrix = np.zeros((len(sizes), max(sizes.max(), 1)), np.int64)
            matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
            return pa.record_batch(
                [pa.array([part], pa.int64()), pa.array([t.column("vec_id").to_numpy().tobytes()]),
                 pa.array([matrix.shape[1]], pa.int32()), pa.array([matrix.tobytes()])],
                names=["part", "ids", "dims", "matrix"])

        now, held = None, []
        for batch in batches:
            parts = batch.column("part").to_numpy()
            cuts = np.flatnonzero(parts[1:] != parts[:-1]) + 1
            for a, b in zip([0, *cuts], [*cuts, len(parts)]):
                if a == b:
                    continue
                if held and parts[a] != now:
                    yield row(now, held)
                    held = []
                now = int(parts[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield row(now, held)

    parts = max(1, -(-n // size))
    return saved(vectors.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
                 .repartition("part").sortWithinPartitions("part")
                 .mapInArrow(pack, "part long, ids binary, dims int, matrix binary"), "vectors")


def similar_order(matrix: np.ndarray) -> np.ndarray:
    """An order in which runs of ``RANGE_VECTORS`` rows are alike: halves are split at the
    median of the component that varies most, again and again."""
    done, todo = [], [np.arange(len(matrix))]
    while todo:
        rows = todo.pop()
        if len(rows) <= RANGE_VECTORS:
            done.append(rows)
            continue
        part = matrix[rows]
        rows = rows[np.argsort(part[:, part.var(0).argmax()], kind="stable")]
        half = -(-len(rows) // (2 * RANGE_VECTORS)) * RANGE_VECTORS
        todo += [rows[half:], rows[:half]]
    return np.concatenate(done)


def search_shard(ids: np.ndarray, matrix: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's best ``k`` of one shard: ``(query, ids, scores)``, ties to smaller ids."""
    width = max(matrix.shape[1], queries.shape[1])
    matrix, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (matrix, queries))
    largest = [float(np.abs(x.astype(float)).max()) for x in (matrix, queries)]
    if largest[0] * largest[1] * width < 2**53:  # sums are exact in floating point, and faster
        matrix, queries = matrix.astype(float), queries.astype(float)
    order = similar_order(matrix)
    ids, matrix = ids[order], matrix[order]
    begins = np.arange(0, len(ids), RANGE_VECTORS)
    bounds = (np.maximum(queries, 0) @ np.maximum.reduceat(matrix, begins).T
              + np.minimum(queries, 0) @ np.minimum.reduceat(matrix, begins).T)
    for query, vector, bound in zip(query_ids, queries, bounds):
        ranges = np.argsort(-bound, kind="stable")
        best, found, at, step = matrix[:0, 0], ids[:0], 0, 4
        while at < len(ranges) and (len(best) < k or bound[ranges[at]] >= best[-1]):
            rows = (begins[ranges[at:at + step], None] + np.arange(RANGE_VECTORS)).ravel()
            rows = rows[rows < len(ids)]
            rows = rows[ids[rows] != query]
            best = np.concatenate([best, matrix[rows] @ vector])
            found = np.concatenate([found, ids[rows]])
            keep = np.lexsort((found, -best))[:k]
            best, found = best[keep], found[keep]
            at, step = at + step, step * 2
        yield int(query), found, best.astype(np.int64)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest integer inner products of each
    query with all vectors but those of its own id, fewer if there are fewer.

    Both tables have ``(vec_id long, vector array<long>)``. Shorter vectors count as padded with
    zeros. Repeated rows are each found; a query id that repeats is searched once.
    """
    vectors, queries = saved(vectors, "rows"), saved(queries.dropDuplicates(["vec_id"]), "queries")
    shards, asked = vectors.count(), queries.count()
    parts = max(1, -(-shards // SHARD_VECTORS))
    # Each block of queries visits every shard: rows here are blocks, not vectors. The visits hold
    # all queries once per shard, far more than their files suggest, so they must not be broadcast.
    visits = (_packed(queries, asked, QUERY_BLOCK)
              .select(F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"),
                      F.col("ids").alias("query_ids"), F.col("dims").alias("query_dims"),
                      F.col("matrix").alias("queries"))
              .hint("merge").join(_packed(vectors, shards, SHARD_VECTORS), "part"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lambda row, data, dims: np.frombuffer(row[data], np.int64).reshape(-1, row[dims])
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at].as_py() for c in batch.schema.names}
                got = list(search_shard(
                    np.frombuffer(row["ids"], np.int64), read(row, "matrix", "dims"),
                    np.frombuffer(row["query_ids"], np.int64), read(row, "queries", "query_dims"), k))
                yield pa.record_batch(
                    [pa.array(np.repeat([q for q, _, _ in got], [len(f) for _, f, _ in got])),
                     pa.array(np.concatenate([f for _, f, _ in got])),
                     pa.array(np.concatenate([s for _, _, s in got]))],
                    names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (visits.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
