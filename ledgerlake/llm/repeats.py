"""Long passages that several documents share, from suffix arrays over the places they can be.

Any 50 bytes hold a least-hashed 20-byte string, the same wherever they occur. Its neighbourhood,
all windows of 50 bytes that it is least in, is the only text that can repeat with it:

1. Spark sorts these anchors by hash and keeps the ones that two or more documents have.
2. The neighbourhoods of the kept anchors are cut out of the texts and sorted by anchor.
3. Tasks build an enhanced suffix array over runs of neighbourhoods. A stack scan of its common
   prefixes gives the tree of intervals; an interval whose occurrences differ in the byte before
   them is a maximal repeat, reported with all its occurrences. Anchors with too much different text
   around them for one array have their windows of 50 bytes compared as rows of a table.
4. In each maximal repeat, every occurrence outside the smallest document is removed.

Documents with equal texts take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.byte_text import (BYTE_VALUES, CHUNK_BYTES, Chunk, Powers, chunks, list_column,
                                      mix, signed)
from ledgerlake.llm.storage import saved

LENGTH, ANCHOR = 50, 20
#: Longest neighbourhood: windows on both sides of an anchor.
REACH = 2 * LENGTH - ANCHOR
#: Bytes of neighbourhoods in one suffix array. Those of one anchor stay together, or aren't put in one.
ARRAY_BYTES = 1 << 20
#: Enough for a place in a chunk and its margin.
_PLACE_BITS = np.uint64(22)


def anchors(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(row, hash, start, size)`` of every anchor's neighbourhood within its own text."""
    parts = []
    for low in range(0, max(1, len(chunk.data) - LENGTH + 1), CHUNK_BYTES):
        data = chunk.data[low:low + CHUNK_BYTES + LENGTH - 1]
        if len(data) < LENGTH:
            continue
        up, down = Powers.of(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[:-1], out=total[1:])
        hashes = mix((total[ANCHOR:] - total[:-ANCHOR]) * down[:len(data) - ANCHOR + 1])
        # The place in the low bits makes the leftmost of equal strings the least.
        least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        width, to = 1, LENGTH - ANCHOR + 1
        while width < to:
            step = min(width, to - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        starts = np.arange(len(least)) + low
        row = np.searchsorted(chunk.offsets, starts, "right") - 1
        inside = starts + LENGTH <= chunk.offsets[row + 1]
        starts, row = starts[inside], row[inside]
        at = (least[inside] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        new = np.flatnonzero(np.concatenate(
            [[True], (at[1:] != at[:-1]) | (row[1:] != row[:-1])])) if len(at) else at
        size = np.diff(np.append(new, len(at))) + LENGTH - 1
        parts.append((row[new], hashes[at[new]], starts[new] - chunk.offsets[row[new]], size))
    if not parts:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        row, hashes, start, size = anchors(chunk)
        yield pa.record_batch([pa.array(signed(hashes)), pa.array(chunk.ids()[row]),
                               pa.array(start * 128 + size)], names=["anchor", "doc_id", "place"])


def _in_two_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor and doc_id, those of anchors that two documents have. Only the
    rows of an anchor's first document wait for a second one."""
    names = ["anchor", "doc_id", "place"]
    held = [np.zeros(0, np.int64)] * 3
    known = None  # the last anchor, if two documents of it were seen
    for batch in batches:
        anchor, doc, place = (np.concatenate([h, batch.column(c).to_numpy()])
                              for h, c in zip(held, names))
        if not len(anchor):
            continue
        begins = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        shared = np.minimum.reduceat(doc, begins) != np.maximum.reduceat(doc, begins)
        shared[0] |= known is not None and anchor[0] == known
        keep = np.repeat(shared, np.diff(np.append(begins, len(anchor))))
        yield pa.record_batch([pa.array(x[keep]) for x in (anchor, doc, place)], names=names)
        known = anchor[-1] if shared[-1] else None
        wait = len(anchor) if shared[-1] else begins[-1]
        held = [x[wait:] for x in (anchor, doc, place)]


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The neighbourhoods' bytes, from texts with lists of their anchors and places."""
    for chunk in chunks(batches):
        lists = [chunk.rows.column(c) for c in ("anchors", "places")]
        anchor, place = (x.flatten().to_numpy() for x in lists)
        n = lists[0].value_lengths().to_numpy()
        start, size = place >> 7, place & 127
        ends = np.concatenate([[0], np.cumsum(size)])
        begin = np.repeat(chunk.offsets[:-1], n) + start
        flat = chunk.data[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        near = pa.Array.from_buffers(pa.binary(), len(size), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])
        for at in range(0, len(size), 100_000):
            part = slice(at, at + 100_000)
            yield pa.record_batch(
                [pa.array(anchor[part]), near[part], pa.array(np.repeat(chunk.ids(), n)[part]),
                 pa.array(start[part])], names=["anchor", "near", "doc_id", "start"])


def common_intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(depth, first, last)`` of the interval tree of a suffix array, children first.
    ``prefixes[i]`` is the common prefix of suffixes i and i + 1."""
    stack = [(0, 0)]
    for i, depth in enumerate([*prefixes, 0]):
        first = i
        while stack[-1][0] > depth:
            deep, first = stack.pop()
            yield deep, first, i
        if stack[-1][0] < depth:
            stack.append((depth, first))


def maximal_repeats(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, texts, starts)`` of every string of 50 bytes or more that occurs at two places
    or more and can't be extended to either side at all of them."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    flat = np.frombuffer(b"".join(texts) + bytes(REACH), np.uint8)
    n = np.maximum(sizes - LENGTH + 1, 0)
    of = np.repeat(np.arange(len(texts)), n)
    start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = (ends - sizes)[of] + start
    rows = np.lib.stride_tricks.sliding_window_view(flat, REACH)[at]
    rest = sizes[of] - start
    rows[np.arange(REACH) >= rest[:, None]] = 0
    order = np.argsort(rows.view(f"S{REACH}").ravel(), kind="stable")
    rows, rest, of, start = rows[order], rest[order], of[order], start[order]
    before = np.where(start > 0, flat[at[order] - 1].astype(np.int64), -1 - of)
    differ = rows[1:] != rows[:-1]
    prefix = np.where(differ.any(1), differ.argmax(1), REACH) if len(rows) > 1 else rest[:0]
    prefix = np.minimum(prefix, np.minimum(rest[1:], rest[:-1]))
    # Runs of suffixes that share 50 bytes are subtrees; most extend to the left as a whole.
    begins = np.flatnonzero(np.concatenate([[True], prefix < LENGTH])) if len(rows) else rest[:0]
    if not len(begins):
        return
    to = np.append(begins[1:], len(rows))
    diverse = np.minimum.reduceat(before, begins) != np.maximum.reduceat(before, begins)
    for a, b in zip(begins[diverse].tolist(), to[diverse].tolist()):
        for depth, i, j in common_intervals(prefix[a:b - 1].tolist()):
            span = slice(a + i, a + j + 1)
            if len(set(before[span].tolist())) > 1:
                yield depth, of[span], start[span]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed ranges, from neighbourhoods sorted by anchor, bytes and document.

    A neighbourhood equal to a smaller document's is removed whole, at once. So only different
    neighbourhoods are held, however many documents share a passage. If an anchor has more of them
    than an array takes, they are returned with their bytes in ``near``, to be compared elsewhere.
    """
    names = ["doc_id", "start", "end", "near"]
    texts: list[bytes] = []
    docs: list[int] = []
    starts: list[int] = []
    size, now, first = 0, None, (None, None, None)
    begin, own = 0, 0  # where the anchor's neighbourhoods begin in the lists, and their bytes

    def searched() -> pa.RecordBatch:
        doc, at = np.array(docs), np.array(starts)
        found = [np.zeros((0, 3), np.int64)]
        for length, of, start in maximal_repeats(texts):
            late = doc[of] > doc[of].min()
            begin = at[of[late]] + start[late]
            found.append(np.stack([doc[of[late]], begin, begin + length], 1))
        found = np.concatenate(found)
        return pa.record_batch([*(pa.array(x) for x in found.T), pa.nulls(len(found), pa.binary())],
                               names=names)

    for batch in batches:
        whole = []
        for anchor, near, doc, start in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if (anchor, near) == first[:2]:
                if doc > first[2]:
                    whole.append((doc, start, start + len(near), None))
                    continue
            else:
                if anchor != now:
                    if size > ARRAY_BYTES:
                        yield searched()
                        texts, docs, starts, size = [], [], [], 0
                    begin, own = len(texts), 0
                now, first = anchor, (anchor, near, doc)
            own += len(near)
            if own > ARRAY_BYTES:
                whole += [(d, s, s + len(t), t) for d, s, t in zip(
                    [*docs[begin:], doc], [*starts[begin:], start], [*texts[begin:], near])]
                size -= sum(map(len, texts[begin:]))
                del texts[begin:], docs[begin:], starts[begin:]
                continue
            texts.append(near)
            docs.append(doc)
            starts.append(start)
            size += len(near)
        if whole:
            *places, near = zip(*whole)
            yield pa.record_batch([*(pa.array(x, pa.int64()) for x in places),
                                   pa.array(near, pa.binary())], names=names)
    if texts:
        yield searched()


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of 50 bytes in the neighbourhoods that ``_search`` returned."""
    for batch in batches:
        rows = [(near[k:k + LENGTH], doc, start + k)
                for doc, start, near in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "near")))
                for k in range(len(near) - LENGTH + 1)]
        if rows:
            yield pa.record_batch([pa.array(x) for x in zip(*rows)], names=["near", "doc_id", "start"])


def merged(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ranges as the fewest ``(start, end)`` rows; those that touch become one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]])) if len(starts) else starts
    return np.stack([starts[new], ends[np.append(new[1:], len(ends)) - 1] if len(new) else ends], 1)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, end)``, ranges of bytes of ``docs(doc_id, text)`` that also stand in a
    document with a smaller id, in strings of 50 bytes or more. Ranges may overlap. ``docs``
    should hold each text once."""
    rows = "anchor long, doc_id long, place long"
    shared = saved(docs.mapInArrow(_anchor_rows, rows)
                   .repartition("anchor").sortWithinPartitions("anchor", "doc_id")
                   .mapInArrow(_in_two_documents, rows), "anchors")
    lists = shared.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place")).alias("x"))
    found = saved(docs.join(lists.select("doc_id", F.col("x.anchor").alias("anchors"),
                                         F.col("x.place").alias("places")), "doc_id")
                  .mapInArrow(_cut_out, "anchor long, near binary, doc_id long, start long")
                  .repartition("anchor").sortWithinPartitions("anchor", "near", "doc_id")
                  .mapInArrow(_search, "doc_id long, start long, end long, near binary"), "ranges")
    ranges, left = found.where("near is null").drop("near"), found.where("near is not null")
    if left.isEmpty():
        return ranges
    windows = left.mapInArrow(_windows, "near binary, doc_id long, start long")
    least = windows.groupBy("near").agg(F.min("doc_id").alias("least"))
    return ranges.unionByName(windows.join(least, "near").where("doc_id > least").select(
        "doc_id", "start", (F.col("start") + LENGTH).alias("end")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for every row of ``docs(doc_id, text)``.

    ``removed`` lists start and end, in turns, of the maximal ranges of UTF-8 bytes covered by
    50-byte strings that also start in a document with a smaller doc_id; ``kept`` joins the other
    bytes. Null texts count as empty; rows without a doc_id are left out. A doc_id is expected to name one text.
    """
    docs = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    same = saved(docs.select("doc_id", F.sha2("text", 256).alias("same")), "texts")
    least = same.groupBy("same").agg(F.min("doc_id").alias("least"))
    single = docs.join(least.select(F.col("least").alias("doc_id")), "doc_id", "left_semi")
    lists = repeated_ranges(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("x"))
    marks = (same.join(least, "same").where("least < doc_id").select("doc_id").distinct()
             .select("doc_id", F.lit(True).alias("copy"), F.array().cast("array<long>").alias("starts"),
                     F.array().cast("array<long>").alias("ends"))
             .unionByName(lists.select("doc_id", F.lit(False).alias("copy"),
                                       F.col("x.start").alias("starts"), F.col("x.end").alias("ends"))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            out, kept = [], []
            copies, starts, ends = (chunk.rows.column(c) for c in ("copy", "starts", "ends"))
            for i, (a, b) in enumerate(zip(chunk.offsets[:-1], chunk.offsets[1:])):
                if copies[i].as_py():
                    gone = np.array([[0, b - a]] if b - a >= LENGTH else [], np.int64).reshape(-1, 2)
                elif starts[i].is_valid:
                    gone = merged(*(x[i].values.to_numpy() for x in (starts, ends)))
                else:
                    gone = np.zeros((0, 2), np.int64)
                out.append(gone)
                edges = np.concatenate([[0], gone.ravel(), [b - a]]) + a
                kept.append(b"".join(chunk.data[s:e].tobytes()
                                     for s, e in edges.reshape(-1, 2).tolist()))
            pairs = list_column([g.ravel() for g in out], pa.int64())
            yield pa.record_batch([chunk.rows.column("doc_id"), pa.array(np.diff(chunk.offsets)),
                                   pairs, pa.array(kept, pa.binary())],
                                  names=["doc_id", "n_bytes", "removed", "kept"])

    return docs.join(marks, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<long>, kept binary")
