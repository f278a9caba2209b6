"""Stretches of text that repeat a few words over and over, from suffix arrays of words.

A *run* is a stretch of words with a smallest period q that holds two periods or more and that no
neighbouring word extends. Texts don't interact, so this needs no shuffle:

1. Prefix doubling sorts the suffixes of all texts of a chunk at once. The ranks of every doubling
   are kept: two places have equal ranks at level k when the same 2**k words follow them.
2. A stack scan over the common prefixes gives each interval of the enhanced suffix array and the
   place where it splits. Each suffix i of the smaller side is tested: if i + depth or i - depth
   lies in the other side, the two make a square that no longer repeats to the right.
3. Squares are rotated to the left as far as their words allow. That gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.byte_text import BYTE_VALUES, chunks, mix, span_hashes, word_spans

#: Words in the shortest run.
LEAST_WORDS = 12
#: Suffixes tested at a time.
_BLOCK = 1 << 20


def sorted_suffixes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``words``, and the ranks of each doubling with -1 after them.

    ``ends[i]`` is where the text of word i ends; equal words of different texts must differ.
    """
    n = len(words)
    suffixes = np.argsort(words, kind="stable")
    slots, keys = np.arange(n), words[suffixes]
    rank = np.full(n + 1, -1, np.int64)
    levels: list[np.ndarray] = []
    while True:
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(keys)))
        rank[suffixes[slots]] = np.repeat(slots[first], sizes)
        levels.append(rank.astype(np.int32))
        slots = slots[np.repeat(sizes > 1, sizes)]
        if not len(slots):
            return suffixes, levels
        at = suffixes[slots]
        after = at + (1 << (len(levels) - 1))
        inside = after < ends[at]
        keys = rank[at] * (n + 1) + np.where(inside, rank[np.where(inside, after, n)] + 1, 0)
        order = np.argsort(keys, kind="stable")
        suffixes[slots], keys = at[order], keys[order]


def common_prefixes(suffixes: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many words each suffix shares with the one before it in the suffix array."""
    common = np.zeros(len(suffixes), np.int64)
    a, b = suffixes[:-1], suffixes[1:]
    at, equal = np.arange(len(a)), []
    for rank in levels:
        at = at[rank[a[at]] == rank[b[at]]]
        equal.append(at)
    for k in reversed(range(len(levels))):
        at = equal[k]
        have = common[at + 1]
        same = levels[k][a[at] + have] == levels[k][b[at] + have]
        common[at[same] + 1] += 1 << k
    return common


def splits(common: list[int]) -> np.ndarray:
    """``(depth, first, middle, end)`` of every split of an interval in two, as columns.

    Suffixes ``first`` to ``middle - 1`` and ``middle`` to ``end - 1`` share ``depth`` words, and
    no more across the middle. An interval with many children is split several times.
    """
    out, stack = [], []
    for i, depth in enumerate([*common, 0]):
        first = i - 1
        while stack and stack[-1][0] > depth:
            deep, first, middle = stack.pop()
            out.append((deep, first, middle, i))
        if depth:
            stack.append((depth, first, i))
    return np.array(out, np.int64).reshape(-1, 4).T


def squares(suffixes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square whose next word does not go on with the period."""
    n = len(suffixes)
    place = np.empty(n, np.int64)
    place[suffixes] = np.arange(n)
    depth, first, middle, end = splits(common.tolist())
    left = middle - first <= end - middle
    low, size = np.where(left, first, middle), np.where(left, middle - first, end - middle)
    other, limit = np.where(left, middle, first), np.where(left, end, middle)
    total = np.cumsum(size)
    found = [np.zeros((2, 0), np.int64)]
    at = 0
    while at < len(size):
        to = max(at + 1, int(np.searchsorted(total, total[at] - size[at] + _BLOCK, "right")))
        s = size[at:to]
        of = np.repeat(np.arange(at, to), s)
        i = suffixes[low[of] + np.arange(len(of)) - np.repeat(np.cumsum(s) - s, s)]
        d = depth[of]
        for partner in (i + d, i - d):
            slot = place[np.clip(partner, 0, n - 1)]
            hit = (partner >= 0) & (partner < n) & (slot >= other[of]) & (slot < limit[of])
            found.append(np.stack([np.minimum(i, partner)[hit], d[hit]]))
        at = to
    start, period = np.concatenate(found, 1)
    return start, period


def runs(words: np.ndarray, begins: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """``start, end, period`` of every run of ``least`` words or more, as columns in that order.

    ``words`` are hashes; text r is ``words[begins[r]:begins[r + 1]]`` and no run crosses texts.
    """
    row = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    own = mix(words + mix(row.astype(np.uint64) + np.uint64(1)))
    if len(words) < least:
        return np.zeros((3, 0), np.int64)
    suffixes, levels = sorted_suffixes(own, begins[row + 1])
    common = common_prefixes(suffixes, levels)
    # A run's first suffix shares all but one period with the next one: half the least length.
    deep = np.zeros(len(begins) - 1, bool)
    deep[row[suffixes[common >= least - least // 2]]] = True
    common[~deep[row[suffixes]]] = 0
    start, period = squares(suffixes, common)
    end = start + 2 * period
    for k in reversed(range(len(levels))):
        before = start - (1 << k)
        at = np.maximum(before, 0)
        same = (before >= 0) & (levels[k][at] == levels[k][at + period])
        start = np.where(same, before, start)
    keep = end - start >= least
    start, end, period = start[keep], end[keep], period[keep]
    # A square of several periods rotates to the same run as one of a single period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return np.stack([start[new], end[new], period[new]])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        starts, ends, rows = word_spans(chunk)
        begins = np.searchsorted(rows, np.arange(len(chunk) + 1))
        start, end, period = runs(span_hashes(chunk.data, starts, ends, BYTE_VALUES), begins)
        again = np.zeros(len(starts) + 1, np.int64)
        np.add.at(again, start + period, 1)
        np.add.at(again, end, -1)
        stay = np.cumsum(again[:-1]) == 0
        row = rows[start] if len(start) else start
        texts = []
        for r, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
            words = chunk.data[chunk.offsets[r]:chunk.offsets[r + 1]].tobytes().split()
            kept = stay[a:b]
            texts.append(b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)]))
        found = pa.StructArray.from_arrays(
            [pa.array(x) for x in (start - begins[row], end - start, period)], ["start", "length", "period"])
        cuts = np.searchsorted(row, np.arange(len(chunk) + 1)).astype(np.int32)
        yield pa.record_batch(
            [chunk.rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts), found),
             pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs(doc_id, text)``.

    ``runs`` lists ``(start, length, period)``, counted in words from 0, of each run of 12 words or
    more, by start and then period. ``collapsed`` is the text without the words that only repeat a
    run's first period, joined by single spaces. Words are parted by ASCII white space.

    Null, empty and blank texts have no runs and an empty ``collapsed``. Repeated rows each get
    their own result, a null doc_id stays null, other columns are ignored, and an empty table gives
    an empty one. A text is never cut; a task's memory grows with its longest text.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(_collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
