"""Best-fit-decreasing packing of token pieces into sequences of a fixed size.

Best-fit decreasing treats pieces of one length alike. So the packing is planned on the count of
pieces of each length, a table with at most one row per possible length: lengths descend, a
segment tree over the remaining capacities finds the tightest open sequence, and runs of
sequences that look alike are filled together. Spark then gives each piece its place by its rank
among the pieces of its length. The plan equals piece-by-piece best-fit decreasing over the whole
corpus, and no task or driver holds the pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import saved
from ledgerlake.llm.tokens import encoded

#: Pieces of one length that are ranked in one sort.
RANKED_TOGETHER = 200_000


class CapacityTree:
    """Counts of open sequences by remaining capacity, summed in a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)

    def add(self, capacity: int, n: int) -> None:
        at = capacity + self.leaves
        while at:
            self.open[at] += n
            at //= 2

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of at least ``length``, or None."""
        at = length + self.leaves
        while not self.open[at]:
            while at & 1:
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.leaves


def plan_best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows ``(length, rank, sequence, per_sequence, offset)`` sorted by length and rank: from
    that rank on, pieces of that length go ``per_sequence`` to a sequence, each sequence filled
    from ``offset``."""
    tree = CapacityTree(capacity)
    runs: dict[int, list[tuple[int, int]]] = {}
    places, opened = [], 0

    def keep(room: int, first: int, n: int) -> None:
        if n and room:
            runs.setdefault(room, []).append((first, n))
            tree.add(room, n)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                n = -(-left // (capacity // length))
                keep(capacity, opened, n)
                opened, room = opened + n, capacity
            first, n = runs[room].pop()
            tree.add(room, -n)
            each = min(room // length, left)
            used = min(n, left // each)
            places.append((length, rank, first, each, capacity - room))
            keep(room - each * length, first, used)
            keep(room, first + used, n - used)
            rank, left = rank + used * each, left - used * each
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` for each row, by its ``length``.

    Lengths must lie between 1 and ``capacity``. Sequences are gapless from offset 0; their ids
    run from 0. Equal lengths are told apart by the order of ``doc_id`` and ``piece``.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(plan_best_fit(counts, capacity))
    parts = max(1, -(-max(counts.values(), default=1) // RANKED_TOGETHER))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = (dealt.groupBy("length", "part").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("part"))
                          - F.col("count")).drop("count"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("rank", F.row_number().over(within) - 1)
              .join(before, ["length", "part"])
              .withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = plan.value
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "rank"))
            # Ranks stay below 2**45: a length takes 18 bits.
            at = np.searchsorted((table[:, 0] << 45) + table[:, 1], (length << 45) + rank,
                                 "right") - 1
            _, begin, first, each, offset = table[at].T
            batch = batch.drop_columns(["rank"])
            yield batch.append_column("sequence_id", pa.array(first + (rank - begin) // each)) \
                .append_column("offset", pa.array(offset + (rank - begin) % each * length))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema
                       if f.name != "rank")
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Each text's token ids with ``end_id`` at the end, cut only where they exceed
    ``capacity``: ``(doc_id, piece, start, length, ids_crc32)``.

    ``tokenizer`` is a tokenizer file's content. Null texts count as empty; rows without a
    doc_id keep a null one. The checksum is over the ids as little-endian 32-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in encoded(batches, tokenizer, end_id):
            rows = [(row, k, a, min(capacity, len(ids) - a),
                     zlib.crc32(ids[a:a + capacity].astype("<u4").tobytes()))
                    for row, ids in enumerate(texts)
                    for k, a in enumerate(range(0, len(ids), capacity))]
            row, *rest = zip(*rows)
            yield pa.record_batch(
                [chunk.rows.column("doc_id").take(pa.array(row)), pa.array(rest[0], pa.int32()),
                 *(pa.array(x, pa.int64()) for x in rest[1:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int = 1,
                     capacity: int = 4096) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    return pack(saved(token_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)
