"""Benchmark passages inside documents, by the q-gram lemma and banded alignment.

A passage of m characters with k edits keeps at least ``m - q + 1 - k * q`` of its q-grams, on
diagonals (position in the document less position in the passage) at most k apart. Shared q-grams
are counted in overlapping bands of diagonals; only regions that reach that number are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.byte_text import Powers, chunks

Q = 12
#: Edits allowed for each character of a passage.
EDIT_SHARE = 0.05
#: Characters of benchmark text that are searched in one pass over the documents.
BLOCK_CHARS = 4_000_000
_FILTER_BITS = 22
_FOLD = {i: i + 32 for i in range(65, 91)} | {i: 32 for i in range(9, 14)}


def folded(text: str) -> str:
    """A-Z in lower case and ASCII white space as blanks; every character keeps its place."""
    return text.translate(_FOLD)


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(x: np.ndarray) -> np.ndarray:
    """A hash of the q characters from each position that has as many."""
    if len(x) < Q:
        return np.zeros(0, np.uint64)
    up, down = Powers.of(len(x) + 1)
    total = np.zeros(len(x) + 1, np.uint64)
    spread = (x.astype(np.uint64) + np.uint64(77)) * np.uint64(0x9E3779B97F4A7C15)
    np.cumsum((spread ^ (spread >> np.uint64(29))) * up[:-1], out=total[1:])
    return (total[Q:] - total[:-Q]) * down[:len(x) - Q + 1] * np.uint64(0xD6E8FEB86659FD93)


def edit_budget(length: int) -> int:
    """Edits a passage may have; few enough that some q-gram must stay."""
    return max(0, min(int(length * EDIT_SHARE), (length - Q) // Q))


def align(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """``(start, end, edits)`` of the whole passage's best place in the region, or None if it
    takes over ``budget`` edits."""
    def ends(a: np.ndarray, b: np.ndarray, free: bool) -> np.ndarray:
        steps = np.arange(len(b) + 1)
        row = np.zeros(len(b) + 1, np.int64) if free else steps
        for i, c in enumerate(a):
            new = np.concatenate([[i + 1], np.minimum(row[:-1] + (b != c), row[1:] + 1)])
            row = np.minimum.accumulate(new - steps) + steps
        return row

    last = ends(passage, region, True)
    end = int(last.argmin())
    if last[end] > budget:
        return None
    # From the end back: the shortest start that needs as few edits.
    back = ends(passage[::-1], region[:end][::-1], False)
    return end - int(back.argmin()), end, int(last[end])


class PassageIndex:
    """The q-grams of a block of passages, with the passage and position of each."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.texts = [folded(t) for _, t in items]
        self.codes = [codes(t) for t in self.texts]
        self.short = [k for k, x in enumerate(self.codes) if 0 < len(x) < Q]
        grams = [gram_hashes(x) for x in self.codes]
        self.sizes = np.array([len(x) for x in self.codes], np.int64)
        self.budgets = np.array([edit_budget(n) for n in self.sizes], np.int64)
        hashes = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(grams)), np.array([len(g) for g in grams], np.int64))[order]
        self.at = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def regions(self, text: np.ndarray) -> np.ndarray:
        """Distinct ``(item, first diagonal)`` of the bands with enough shared q-grams."""
        grams = gram_hashes(text)
        at = np.flatnonzero(self.seen[grams >> np.uint64(64 - _FILTER_BITS)])
        first, last = (np.searchsorted(self.hashes, grams[at], side) for side in ("left", "right"))
        n = last - first
        hit = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum()) \
            if len(n) else np.zeros(0, np.int64)
        item, diagonal = self.item[hit], np.repeat(at, n) - self.at[hit]
        step = self.budgets[item] + 1
        band = diagonal // step
        bands, counts = np.unique(np.stack([np.tile(item, 2), np.concatenate([band, band - 1])]),
                                  axis=1, return_counts=True)
        m, k = self.sizes[bands[0]], self.budgets[bands[0]]
        enough = counts >= m - Q + 1 - k * Q
        return np.stack([bands[0], bands[1] * (k + 1)])[:, enough].T

    def matches(self, text: str) -> set[tuple[int, int, int, int]]:
        """``(item, start, end, edits)`` of every passage found in a folded text."""
        found, x = set(), codes(text)
        for k in self.short:
            at = text.find(self.texts[k])
            while at >= 0:
                found.add((k, at, at + len(self.texts[k]), 0))
                at = text.find(self.texts[k], at + 1)
        for k, diagonal in self.regions(x).tolist():
            m, budget = int(self.sizes[k]), int(self.budgets[k])
            low = max(0, diagonal - budget)
            region = slice(low, max(low, diagonal + 2 * (budget + 1) + m + budget))
            at = text.find(self.texts[k], region.start, region.stop)
            if at >= 0:
                found.add((k, at, at + m, 0))
            elif place := align(self.codes[k], x[region], budget):
                found.add((k, low + place[0], low + place[1], place[2]))
        return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The passages in blocks of bounded size, as they arrive at the driver."""
    block, size = [], 0
    for item, text in benchmark.where("item_id is not null and trim(text) <> ''").select(
            F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, start, end, edits)`` for each passage of ``benchmark(item_id, text)``
    found whole in ``docs(doc_id, text)`` with at most one edit in twenty characters.

    Case (A-Z) and the kind of white space don't count. Positions are characters, end exclusive.
    Passages under 12 characters match exactly. Null and blank passages match nothing, null texts
    hold nothing; a document without an id is reported with a null one.
    """
    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = index.value
            for chunk in chunks(batches):
                texts = [folded(t) for t in chunk.rows.column("text").to_pylist()]
                rows = [(i, *m) for i, t in enumerate(texts) for m in sorted(passages.matches(t))]
                if rows:
                    row, item, *rest = zip(*rows)
                    yield pa.record_batch(
                        [chunk.rows.column("doc_id").take(pa.array(row)),
                         pa.array([passages.ids[k] for k in item], pa.int64()),
                         *(pa.array(x, pa.int64()) for x in rest)],
                        names=["doc_id", "item_id", "start", "end", "edits"])
        return run

    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = None
    for block in _blocks(benchmark):  # one pass over the documents each
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex(block))
        found = texts.mapInArrow(
            search(index), "doc_id long, item_id long, start long, end long, edits long")
        out = found if out is None else out.unionByName(found)
    return out


def _holds_none_of(index):
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([t is None or not index.value.matches(folded(t))
                         for t in texts.to_pylist()], pa.bool_())

    return clean


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no passage, as ``benchmark_matches`` finds them.
    Rows with null texts stay."""
    for block in _blocks(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex(block))

        docs = docs.where(_holds_none_of(index)("text"))
    return docs
