"""Removes phrases that stand at more than one place, found with sharded Aho-Corasick automata.

Any 35 words hold a least-hashed string of 10 words, their *anchor*, the same wherever they occur.
The windows an anchor is least in make up its *surroundings*, 60 words at most.

1. Every document gives its anchors and a hash of each one's surroundings. Only anchors that occur
   at two places or more go on, and equal surroundings go on as one, with their number.
2. Spark confirms what recurs: surroundings that an anchor always has, or the windows of 35 words
   that its different surroundings share. Each is kept as a phrase from one of its places.
3. The phrases are dealt to shards by anchor. A task compiles one shard's automaton at a time, over
   words, and streams the surroundings of all documents' anchors through it.
4. What it locates is removed wherever the same surroundings stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.byte_text import Powers, chunks, list_column, mix, signed, span_hashes, word_spans
from ledgerlake.llm.repeats import merged
from ledgerlake.llm.storage import saved

WINDOW, ANCHOR = 35, 10
#: Surroundings that one automaton's phrases come from, and that one task streams, on average.
SHARD_TEXTS = 5000
#: Words hashed at a time; a place among them and their margin fits the low bits.
_SLICE, _PLACE_BITS = 1 << 20, np.uint64(21)


def _sums(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = Powers.of(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return total, down


def surroundings(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(anchor, near, start, size)`` of every anchor's surroundings: two hashes and a range of
    ``words``. The text of word i ends at ``ends[i]``."""
    parts = [(words[:0], words[:0], ends[:0], ends[:0])]
    for low in range(0, len(words) - WINDOW + 1, _SLICE):
        part = words[low:low + _SLICE + WINDOW - 1]
        total, down = _sums(part)
        grams = mix((total[ANCHOR:] - total[:-ANCHOR]) * down[:len(part) - ANCHOR + 1])
        # The place in the low bits makes the leftmost of equal strings the least.
        least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        least = np.lib.stride_tricks.sliding_window_view(least, WINDOW - ANCHOR + 1).min(1)
        start = np.flatnonzero(np.arange(len(least)) + low + WINDOW <= ends[low:low + len(least)])
        at = (least[start] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1]) | (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(at))) + WINDOW - 1
        start, at = start[first], at[first]
        near = mix((total[start + size] - total[start]) * down[start] + size.astype(np.uint64))
        parts.append((grams[at], near, start + low, size))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        starts, ends, rows = word_spans(chunk)
        begins = np.searchsorted(rows, np.arange(len(chunk) + 1))
        anchor, near, start, size = surroundings(span_hashes(chunk.data, starts, ends), begins[rows + 1])
        row = rows[start]
        yield pa.record_batch(
            [pa.array(signed(anchor)), pa.array(signed(near)), pa.array(chunk.ids("id")[row]),
             pa.array(chunk.ids("body")[row]), pa.array((start - begins[row]) * 64 + size)],
            names=["anchor", "near", "id", "body", "place"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of listed places, from texts with lists of them."""
    for chunk in chunks(batches):
        starts, ends, rows = word_spans(chunk)
        begins = np.searchsorted(rows, np.arange(len(chunk)))
        lists = chunk.rows.column("found")
        found = lists.flatten()
        n = lists.value_lengths().to_numpy()
        place = found.field("place").to_numpy()
        first = np.repeat(begins, n) + (place >> 6)
        low, high = starts[first], ends[first + (place & 63) - 1]
        data = chunk.data.tobytes()
        texts = [data[a:b] for a, b in zip(low.tolist(), high.tolist())]
        for at in range(0, len(texts), 20_000):
            part = slice(at, at + 20_000)
            yield pa.record_batch([*(found.field(c)[part] for c in ("anchor", "near", "n", "varied")),
                                   pa.array(texts[part], pa.string())],
                                  names=["anchor", "near", "n", "varied", "text"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        starts, ends, rows = word_spans(chunk)
        total, down = _sums(span_hashes(chunk.data, starts, ends))
        at = np.flatnonzero(rows[WINDOW - 1:] == rows[:len(rows) - WINDOW + 1])
        row = rows[at]
        yield pa.record_batch(
            [pa.array(signed(mix((total[at + WINDOW] - total[at]) * down[at]))),
             pa.array(chunk.ids("near")[row]), pa.array(chunk.ids("n")[row]),
             pa.array((at - np.searchsorted(rows, row)).astype(np.int32))],
            names=["window", "near", "n", "offset"])


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where phrases stand in texts, from rows sorted by shard, those that give phrases first."""
    names = ["shard", "part", "offsets", "own", "near", "text"]
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in names)))
    out: list[tuple[int, int, int]] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*out) if out else [[]] * 3
        return pa.record_batch([pa.array(x, pa.int64()) for x in columns], names=["near", "low", "high"])

    for _, shard in groupby(rows, lambda row: row[:2]):
        phrases = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
        codes: dict[bytes, int] = {}

        def search(near: int, words: tuple[int, ...]) -> None:
            # Two phrases in 60 words overlap, so all that are found make one range.
            found = [(end + 1 - size, end + 1) for end, size in phrases.iter(words)]
            if found:
                out.append((near, min(a for a, _ in found), max(b for _, b in found)))

        held = []
        for _, _, offsets, own, near, text in shard:
            words = text.encode().split()
            if offsets is not None:
                coded = tuple([codes.setdefault(w, len(codes) + 1) for w in words])
                for at in offsets:
                    phrases.add_word(coded if at < 0 else coded[at:at + WINDOW])
                if own:
                    held.append((near, coded))
            elif len(phrases):
                if phrases.kind != ahocorasick.AHOCORASICK:
                    phrases.make_automaton()
                search(near, tuple([codes.get(w, 0) for w in words]))
                if len(out) >= 50_000:
                    yield batch()
                    out.clear()
        if held and phrases.kind != ahocorasick.AHOCORASICK:
            phrases.make_automaton()
        for near, words in held:
            search(near, words)
        if len(out) >= 50_000:
            yield batch()
            out.clear()
    yield batch()


def _phrases(texts: DataFrame) -> DataFrame:
    """``texts`` with ``offsets`` of the phrases each one gives: -1 for all of it, null for none."""
    same, varied = texts.where("not varied"), texts.where("varied")
    recurring = (varied.mapInArrow(_windows, "window long, near long, n long, offset int")
                 .groupBy("window").agg(F.sum("n").alias("n"), F.min(F.struct("near", "offset")).alias("at"))
                 .where("n > 1").groupBy("at.near").agg(F.collect_list("at.offset").alias("offsets")))
    return same.withColumn("offsets", F.array(F.lit(-1))).unionByName(
        varied.join(recurring, "near", "left"))


def _sharded(texts: DataFrame) -> DataFrame:
    """Texts dealt to shards by anchor. A shard with many texts is dealt to several tasks, and
    each of them gets all its phrases."""
    shards = max(1, texts.count() // SHARD_TEXTS)
    rows = texts.withColumn("shard", F.pmod("anchor", F.lit(shards)))
    # One row per shard with more texts than usual: at most one for each SHARD_TEXTS * 4 texts.
    large = (rows.groupBy("shard").count().where(F.col("count") > 4 * SHARD_TEXTS)
             .select("shard", F.ceil(F.col("count") / SHARD_TEXTS).alias("parts")))
    rows = _phrases(rows).join(F.broadcast(large), "shard", "left")
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod("near", parts)
    rows = rows.withColumn("home", own).withColumn("part", F.explode(
        F.when(F.col("offsets").isNotNull(), F.sequence(F.lit(0).cast("long"), parts - 1))
        .otherwise(F.array(own))))
    return rows.select("shard", "part", "offsets", (F.col("part") == F.col("home")).alias("own"), "near", "text") \
        .repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("offsets").isNull())


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """``(id, body, start, end)``: ranges of words of ``docs(id, body, text)`` covered by 35 words
    that stand at another place too. ``id`` and ``body`` together name a text."""
    places = saved(docs.mapInArrow(_places, "anchor long, near long, id long, body long, place long"), "anchors")
    again = places.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("near") != F.max("near")).alias("varied")).where("n > 1")
    shared = saved(places.join(again.drop("n"), "anchor"), "shared")
    lists = (shared.groupBy("anchor", "near", "varied")
             .agg(F.count("*").alias("n"), F.min(F.struct("id", "body", "place")).alias("at"))
             .groupBy("at.id", "at.body")
             .agg(F.collect_list(F.struct("anchor", "near", "n", "varied", "at.place")).alias("found")))
    texts = saved(docs.join(lists, ["id", "body"]).mapInArrow(
        _cut_out, "anchor long, near long, n long, varied boolean, text string"), "surroundings")
    found = saved(_sharded(texts).mapInArrow(_locate, "near long, low long, high long"), "located")
    found = found.groupBy("near").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    start = F.shiftright("place", 6)
    return shared.join(found, "near").select(
        "id", "body", (start + F.col("low")).alias("start"), (start + F.col("high")).alias("end"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        sizes, removed, kept = [], [], []
        for i, found in enumerate(chunk.rows.column("found")):
            words = chunk.data[chunk.offsets[i]:chunk.offsets[i + 1]].tobytes().split()
            sizes.append(len(words))
            gone = np.zeros((0, 2), np.int64)
            if found.is_valid:
                gone = merged(*(found.values.field(c).to_numpy() for c in ("start", "end")))
                edges = [0, *gone.ravel().tolist(), len(words)]
                words = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
            removed.append(gone.ravel())
            kept.append(b" ".join(words))
        yield pa.record_batch(
            [chunk.rows.column("doc_id"), pa.array(sizes, pa.int64()), list_column(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "removed", "kept"])


def without_repeated_phrases(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, removed, kept)`` for every row of ``docs(doc_id, text)``.

    Each word covered by 35 consecutive words that also stand anywhere else is removed: in another
    document or in the same one, earlier or later, so no copy stays. ``removed`` lists start and
    end, in turns, of the removed ranges of words, counted from 0; ``kept`` joins the other words by
    single spaces. Words are parted by ASCII white space and compared as they are.

    Null, empty and blank texts have no words. Repeated rows are documents of their own, so their
    texts count as repeated; a null doc_id stays null. Extra columns are ignored, and an empty table
    gives an empty one. Texts of any length are read whole.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    named = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-1 << 63)).alias("id"),
                        F.xxhash64("text").alias("body"))
    lists = repeated_phrases(named.drop("doc_id")).groupBy("id", "body").agg(
        F.collect_list(F.struct("start", "end")).alias("found"))
    return named.join(lists, ["id", "body"], "left").mapInArrow(
        _remove, "doc_id long, n_words long, removed array<long>, kept string")
