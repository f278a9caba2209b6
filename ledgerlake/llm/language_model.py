"""Stupid-backoff scores of whole documents under n-gram counts of their own corpus.

An n-gram that occurs often enough scores ``log(count / count of its first n - 1 words)``; any other
falls back to its last n - 1 words at a factor of 0.4. That sum is the same as adding, over every
n-gram of every order, what its presence in the count table changes. So each order is one join:

1. n-grams are counted, and the rare ones dropped from the table.
2. A weight is joined from the shorter n-grams' values.
3. Documents' n-grams and the table meet in buckets of the n-grams' hashes. Weights are summed per
   document and bucket, then per document.

Tables and exploded n-grams travel as arrays, one per bucket and run of documents. The few n-grams
that make up more than a ten-thousandth of the corpus are broadcast instead, so none of them can
fill a bucket.

If no n-gram is dropped, nothing falls back, and each count that divides one word's score multiplies
the score before it. What stays of a document is the product of its longest n-grams' counts over
those of the n - 1 words that two of them share. So no weights are joined, and no table is stored:
all occurrences of an n-gram meet in its bucket, are counted there, and the bucket answers with each
document's sum. Documents travel in runs of about a million words. An n-gram that is common in a run
is sent once with its number of occurrences, so none can fill a bucket; the run keeps a list of the
documents that wait for its count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.byte_text import Chunk, chunks, list_column, mix, signed, word_hashes
from ledgerlake.llm.storage import discard, saved

BACKOFF = math.log(0.4)
FREQUENT_SHARE = 1e-4
_COUNTED_TOGETHER = 2_000_000
_BUCKET_BYTES = 8 << 20
_MEETING = "bucket int, kind int, home long, docs array<long>, sizes array<int>, " \
           "grams array<long>, amounts array<double>"
_RUN_WORDS = 1_000_000
_COMMON_IN_RUN = 100
#: What the two arrays of a row hold: n-grams and their documents, n-grams and how often they occur,
#: documents and their number of n-grams, documents and the common n-grams they wait for, or
#: documents (common n-grams after them) and sums of logarithms.
_SINGLE, _COMMON, _DOCS, _WAITING, _SUMS = range(5)
_ROWS = "bucket int, kind int, run long, start long, left binary, right binary"


def joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """An n-gram's hash from those of its first and its last n - 1 words."""
    return mix(context * np.uint64(3) + mix(suffix))


def grams(chunk: Chunk, order: int) -> tuple[np.ndarray, ...]:
    """``(row, gram, context, suffix)`` of every n-gram: its hash and those of all but its last
    and all but its first word. Words are context and suffix of themselves."""
    words, begins = word_hashes(chunk)
    row = np.repeat(np.arange(len(chunk)), np.diff(begins))
    gram = context = suffix = words
    for _ in range(order - 1):
        inside = row[1:] == row[:-1]
        context, suffix = gram[:-1][inside], gram[1:][inside]
        row, gram = row[:-1][inside], joined(context, suffix)
    return row, gram, context, suffix


def _counts(docs: DataFrame, order: int, least: int, shift: int) -> DataFrame:
    """``(gram, context, suffix, n)`` of n-grams that occur at least ``least`` times."""
    names = ["bucket", "contexts", "suffixes", "amounts"]
    columns = ["gram", "context", "suffix", "n"]

    def added(parts: list[tuple]) -> tuple[np.ndarray, ...]:
        *found, n = (np.concatenate(x) for x in zip(*parts))
        found = [x.view(np.uint64) for x in found]
        gram = joined(*found) if order > 1 else found[-1]
        gram, first, place = np.unique(gram, return_index=True, return_inverse=True)
        return gram, *(x[first] for x in found), np.bincount(place, n).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def emit() -> Iterator[pa.RecordBatch]:
            gram, *others, n = added(held)
            by, buckets, begins = _bucketed(gram, shift)
            for b, a, to in zip(buckets, begins, [*begins[1:], len(gram)]):
                yield pa.record_batch(
                    [pa.array([b], pa.int32()),
                     *(list_column([signed(x[by[a:to]])], pa.int64()) for x in others),
                     list_column([n[by[a:to]]], pa.int32())], names=names)

        for chunk in chunks(batches):
            _, _, *found = grams(chunk, order)
            held.append((*found, np.ones(len(found[0]), np.int64)))
            size += len(found[0])
            if size >= _COUNTED_TOGETHER:
                yield from emit()
                held, size = [], 0
        if size:
            yield from emit()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []

        def emit() -> Iterator[pa.RecordBatch]:
            *found, n = added(parts)
            found = [x[n >= least].view(np.int64) for x in (*found, n)]
            for at in range(0, len(found[0]), 100_000):
                yield pa.record_batch([pa.array(x[at:at + 100_000]) for x in found],
                                      names=columns)

        for batch in batches:
            for i in range(batch.num_rows):
                if (bucket := batch.column("bucket")[i].as_py()) != now:
                    if parts:
                        yield from emit()
                    now, parts = bucket, []
                parts.append(tuple(batch.column(c)[i].values.to_numpy() for c in names[1:]))
        if parts:
            yield from emit()

    return saved(docs.select("text").mapInArrow(
        count, "bucket int, contexts array<long>, suffixes array<long>, amounts array<int>")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(add, ", ".join(f"{c} long" for c in columns)), "counts")


def _bucketed(names: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of hashes by bucket, the buckets in it and where each begins."""
    # Numpy sorts integers of 16 bits much faster than longer ones.
    kind = np.uint16 if shift >= 48 else np.int32
    bucket = (names >> np.uint64(shift)).astype(kind) if shift < 64 else np.zeros(len(names), kind)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    begins = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else order
    return order, bucket[begins].astype(np.int32), begins


def _scored(row: np.ndarray, n: np.ndarray, length: int, order: int) -> np.ndarray:
    """Which n-grams' counts enter their document's score if none is dropped: the longest, whole
    texts, and those that two of the longest share."""
    if length == order:
        return np.ones(len(row), bool)
    alone = n[row] == 1
    if length < order - 1:
        return alone
    return alone | (np.diff(row, prepend=-1) == 0) & (np.diff(row, append=-1) == 0)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of ``_ROWS``, their arrays as bytes."""
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), kinds)],
                           names=["bucket", "kind", "run", "start", "left", "right"])


def _grouped(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[int, Iterator[list]]]:
    """Consecutive rows of ``_ROWS`` that have one value of a column."""
    return groupby(([c[i].as_py() for c in batch.columns] for batch in batches
                    for i in range(batch.num_rows)), itemgetter(column))


def _numbers(data: bytes, n: int) -> np.ndarray:
    """``n`` unsigned integers of whatever width they were stored in."""
    return np.frombuffer(data, f"u{len(data) // n}") if n else np.zeros(0, np.uint8)


def _log_counts(docs: DataFrame, length: int, order: int, shift: int) -> DataFrame:
    """``(doc_id, n, amount)`` for each row of ``docs``: the number of its n-grams of one length, and
    what the logarithms of their counts add to its score if no n-gram is dropped."""

    def send(held: list[tuple], run: int) -> pa.RecordBatch:
        ids, n, row, gram, scored = (np.concatenate(x) for x in zip(*held))
        row += np.repeat(np.cumsum([0, *(len(x[0]) for x in held[:-1])]), [len(x[2]) for x in held])
        names, times = np.unique(gram, return_counts=True)
        names, asked = names[times >= _COMMON_IN_RUN], np.flatnonzero(scored)
        common = np.zeros(len(asked), bool)
        if len(names):
            found = gram[asked]
            common = names[np.minimum(np.searchsorted(names, found), len(names) - 1)] == found
        single, waiting = asked[~common], asked[common]
        others = np.ones(len(gram), bool)
        others[single] = False
        names, times = np.unique(gram[others], return_counts=True)
        which = np.searchsorted(names, gram[waiting])
        # Nobody waits for the count of an n-gram with a negative number of occurrences.
        times[np.bincount(which, minlength=len(names)) == 0] *= -1

        # What only passes through is dealt out by task, apart from the buckets of n-grams.
        home = -1 - run % (1 << 31)
        out = [(home, _DOCS, run, 0, ids.tobytes(), n.tobytes()),
               (home, _WAITING, run, 0, row[waiting].astype(np.int32).tobytes(),
                (which + len(ids)).astype(np.int32).tobytes())]
        _, buckets, begins = _bucketed(names, shift)
        for b, a, to in zip(buckets, begins, [*begins[1:], len(names)]):
            out.append((b, _COMMON, run, len(ids) + a, names[a:to].tobytes(), times[a:to].tobytes()))
        by, buckets, begins = _bucketed(gram[single], shift)
        gram, row = gram[single[by]], row[single[by]].astype(np.min_scalar_type(len(ids)))
        for b, a, to in zip(buckets, begins, [*begins[1:], len(gram)]):
            out.append((b, _SINGLE, run, 0, gram[a:to].tobytes(), row[a:to].tobytes()))
        return _rows(out)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held, size = TaskContext.get().partitionId(), [], 0
        for chunk in chunks(batches):
            row, gram, *_ = grams(chunk, length)
            n = np.bincount(row, minlength=len(chunk))
            held.append((chunk.ids(), n, row, gram, _scored(row, n, length, order)))
            size += len(gram) + len(chunk)
            if size >= _RUN_WORDS:
                yield send(held, run)
                run, held, size = run + (1 << 32), [], 0
        if held:
            yield send(held, run)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _grouped(batches, 0):
            held = []
            for row in rows:
                if row[1] in (_DOCS, _WAITING):
                    yield _rows([row])
                else:
                    held.append((*row[1:4], np.frombuffer(row[4], np.uint64), row[5]))
            if not held:
                continue
            gram = np.concatenate([x[3] for x in held])
            times = np.concatenate([np.frombuffer(x[4], np.int64).astype(np.int32) if x[0] == _COMMON
                                    else np.ones(len(x[3]), np.int32) for x in held])
            by = np.argsort(gram)
            gram = gram[by]
            first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
            total = np.add.reduceat(np.abs(times[by]), first, dtype=np.int64)
            value = np.empty(len(gram))
            value[by] = np.repeat(np.log(total), np.diff(first, append=len(gram)))
            out, at = [], 0
            for kind, run, start, found, right in held:
                amount, at = value[at:at + len(found)], at + len(found)
                if kind == _COMMON:
                    place = np.flatnonzero(np.frombuffer(right, np.int64) > 0)
                    amount, place = amount[place], place + start
                else:
                    place = _numbers(right, len(found))
                    new = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
                    amount, place = np.add.reduceat(amount, new), place[new]
                known = amount > 0
                if known.any():
                    out.append((bucket, _SUMS, run, 0, place[known].tobytes(), amount[known].tobytes()))
            if out:
                yield _rows(out)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _grouped(batches, 2):
            places, amounts = [np.zeros(0, np.int64)], [np.zeros(0)]
            for _, kind, _, _, left, right in rows:
                if kind == _SUMS:
                    amounts.append(np.frombuffer(right))
                    places.append(_numbers(left, len(amounts[-1])).astype(np.int64))
                elif kind == _DOCS:
                    ids, n = np.frombuffer(left, np.int64), np.frombuffer(right, np.int64)
                else:
                    waiting, which = np.frombuffer(left, np.int32), np.frombuffer(right, np.int32)
            value = np.bincount(np.concatenate(places), np.concatenate(amounts),
                                max(len(ids), which.max(initial=0) + 1))
            amount = value[:len(ids)] + np.bincount(waiting, value[which], len(ids))
            if length == order - 1:
                amount = np.where(n == 1, amount, -amount)
            yield pa.record_batch([pa.array(ids), pa.array(n), pa.array(amount, pa.float64())],
                                  names=["doc_id", "n", "amount"])

    return (docs.mapInArrow(explode, _ROWS)
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, _ROWS)
            .repartition("run").sortWithinPartitions("run")
            .mapInArrow(gather, "doc_id long, n long, amount double"))


def _sums(docs: DataFrame, order: int, weights: DataFrame, total: int, shift: int) -> DataFrame:
    """``(doc_id, n, amount)``: the number of each document's n-grams and their summed weight."""
    often = weights.where(F.col("n") >= max(100.0, total * FREQUENT_SHARE)).select("gram", "weight").toArrow()
    names, at = np.unique(often.column("gram").to_numpy().astype(np.int64).view(np.uint64),
                          return_index=True)
    frequent = docs.sparkSession.sparkContext.broadcast(
        (names, often.column("weight").to_numpy()[at]))

    def row(bucket, kind, home=0, docs=(), sizes=(), grams=(), amounts=()) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array([bucket], pa.int32()), pa.array([kind], pa.int32()),
             pa.array([home], pa.int64()), *(list_column([np.asarray(x)], t) for x, t in (
                 (docs, pa.int64()), (sizes, pa.int32()), (grams, pa.int64()),
                 (amounts, pa.float64())))],
            names=["bucket", "kind", "home", "docs", "sizes", "grams", "amounts"])

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram = batch.column("gram").to_numpy().view(np.uint64)
            weight = batch.column("weight").to_numpy()
            by, buckets, begins = _bucketed(gram, shift)
            for b, a, to in zip(buckets, begins, [*begins[1:], len(gram)]):
                yield row(b, 0, grams=signed(gram[by[a:to]]), amounts=weight[by[a:to]])

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, value = frequent.value
        for chunk in chunks(batches):
            doc, gram, *_ = grams(chunk, order)
            ids = chunk.ids()
            home, some = int(ids[0]), np.zeros(len(ids))
            n = np.bincount(doc, minlength=len(ids))
            if len(known) and len(gram):
                place = np.minimum(np.searchsorted(known, gram), len(known) - 1)
                hit = known[place] == gram
                some = np.bincount(doc[hit], value[place[hit]], len(ids))
                doc, gram = doc[~hit], gram[~hit]
            yield row(home % (1 << (64 - shift)), 2, home, ids, n, amounts=some)
            by, buckets, begins = _bucketed(gram, shift)
            doc, gram = doc[by], gram[by]
            for b, a, to in zip(buckets, begins, [*begins[1:], len(gram)]):
                new = np.flatnonzero(np.diff(doc[a:to], prepend=-1))
                yield row(b, 1, home, ids[doc[a:to][new]], np.diff(np.append(new, to - a)),
                          signed(gram[a:to]))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, names, value = None, [], np.zeros(0, np.int64), np.zeros(0)
        for batch in batches:
            for i in range(batch.num_rows):
                bucket, kind = batch.column("bucket")[i].as_py(), batch.column("kind")[i].as_py()
                docs, sizes, gram, amount = (batch.column(c)[i].values.to_numpy()
                                             for c in ("docs", "sizes", "grams", "amounts"))
                if bucket != now:
                    now, parts, names, value = bucket, [], names[:0], value[:0]
                if kind == 0:
                    parts.append((gram, amount))
                    continue
                if kind == 1:
                    if parts:
                        names, value = (np.concatenate(x) for x in zip(*parts))
                        by, parts = np.argsort(names), []
                        names, value = names[by], value[by]
                    if not len(names):
                        continue
                    place = np.minimum(np.searchsorted(names, gram), len(names) - 1)
                    each = np.where(names[place] == gram, value[place], 0)
                    amount = np.add.reduceat(each, np.cumsum(sizes) - sizes)
                    sizes = np.zeros(len(docs), np.int32)
                yield pa.record_batch([batch.column("home")[i:i + 1], *(
                    list_column([x], t) for x, t in (
                        (docs, pa.int64()), (sizes, pa.int32()), (amount, pa.float64())))],
                    names=["home", "docs", "sizes", "amounts"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []

        def emit() -> pa.RecordBatch:
            docs, n, amount = (np.concatenate(x) for x in zip(*parts))
            docs, place = np.unique(docs, return_inverse=True)
            return pa.record_batch(
                [pa.array(docs), pa.array(np.bincount(place, n).astype(np.int64)),
                 pa.array(np.bincount(place, amount))], names=["doc_id", "n", "amount"])

        for batch in batches:
            for i in range(batch.num_rows):
                if (home := batch.column("home")[i].as_py()) != now:
                    if parts:
                        yield emit()
                    now, parts = home, []
                parts.append(tuple(batch.column(c)[i].values.to_numpy()
                                   for c in ("docs", "sizes", "amounts")))
        if parts:
            yield emit()

    return (weights.select("gram", "weight").mapInArrow(table, _MEETING)
            .unionByName(docs.mapInArrow(explode, _MEETING))
            .repartition("bucket").sortWithinPartitions("bucket", "kind")
            .mapInArrow(meet, "home long, docs array<long>, sizes array<int>, amounts array<double>")
            .repartition("home").sortWithinPartitions("home")
            .mapInArrow(gather, "doc_id long, n long, amount double"))


def backoff_scores(docs: DataFrame, order: int = 2, least: int = 2) -> DataFrame:
    """``(doc_id, n_words, log_score, mean_log_score)`` for each document of ``docs(doc_id, text)``.

    Words are runs of non-space characters with A-Z lower-cased. Every document counts towards the
    tables. N-grams of two words or more must occur ``least`` times to be in them. Null and blank
    texts have no words, score 0 and a null mean. Rows without a doc_id are left out; rows that
    repeat a doc_id are scored as one document.
    """
    docs = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shift = 64 - (size // _BUCKET_BYTES).bit_length()
    words, shorter, parts = 0, None, None
    for length in range(1, order + 1):
        if least <= 1:
            found = saved(_log_counts(docs, length, order, shift), "sums")
            if length == 1:
                words = found.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
                # Each word is divided by the number of all words, or only a text's first one.
                times = F.col("n") if order == 1 else (F.col("n") > 0).cast("int")
                found = found.withColumn("amount", F.col("amount") - times * math.log(max(words, 1)))
            else:
                found = found.withColumn("n", F.lit(0).cast("long"))
            parts = found if parts is None else parts.unionByName(found)
            continue
        table = counts = _counts(docs, length, least if length > 1 else 1, shift)
        if shorter is None:
            words = table.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
            table = table.withColumn("value", F.log(F.col("n") / max(words, 1))).withColumn(
                "weight", F.col("value"))
        else:
            context = shorter.select(F.col("gram").alias("context"), F.col("n").alias("before"))
            suffix = shorter.select(F.col("gram").alias("suffix"), F.col("value").alias("other"))
            table = (table.join(context, "context").join(suffix, "suffix")
                     .withColumn("value", F.log(F.col("n") / F.col("before")))
                     .withColumn("weight", F.col("value") - BACKOFF - F.col("other")))
        shorter = saved(table.select("gram", "n", "value", "weight"), "weights")
        discard(counts)
        found = saved(_sums(docs, length, shorter, words, shift), "sums")
        # A word falls back once for each word of context it has, unless a longer n-gram is known.
        steps = F.col("n") * (BACKOFF if length > 1 else 0.0)
        found = found.select("doc_id", F.when(F.lit(length == 1), F.col("n")).otherwise(0).alias("n"),
                             (F.col("amount") + steps).alias("amount"))
        parts = found if parts is None else parts.unionByName(found)
    return parts.groupBy("doc_id").agg(
        F.sum("n").alias("n_words"), F.sum("amount").alias("log_score")).withColumn(
        "mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
