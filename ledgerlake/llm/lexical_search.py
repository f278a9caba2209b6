"""The documents that match each item's words best, by a search over two trees.

1. One pass counts the items' terms in every document. Only these counts are written.
2. Their totals give each term its weight, and each document its length factor.
3. Tasks build a tree over their documents: groups of four, and groups of those. A node holds the
   greatest value any of its documents has per term. Items form bundles that hold the greatest
   weight per term. The product of two nodes bounds every score between them. If it is below the
   weakest k-th score of the bundle's items, the whole batch of pairs is skipped; what is left is
   split into smaller nodes, and scored exactly at the bottom.
4. Spark ranks each task's best k per item.

All numbers are integers below 2**53, so products of float matrices are exact as long as an item
has less than 300,000 different terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.byte_text import FOLDED_VALUES, Chunk, chunks, list_column, signed, span_hashes, word_spans
from ledgerlake.llm.storage import saved

#: ASCII bytes other than digits and letters.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Documents in a leaf, leaves in a node, and items in a bundle.
FAN = 4
#: Terms of all items searched in one pass over the documents.
BLOCK_TERMS = 1 << 20
#: Cells of the largest matrix in a task.
_CELLS = 1 << 22


def term_hashes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, A-Z lower-cased, and its row."""
    starts, ends, rows = word_spans(chunk, MARKS)
    return span_hashes(chunk.data, starts, ends, FOLDED_VALUES), rows


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        hashes, rows = term_hashes(chunk)
        cuts = np.searchsorted(rows, np.arange(len(chunk) + 1))
        terms = [signed(np.unique(hashes[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.record_batch([chunk.rows.column("item_id"), list_column(terms, pa.int64())],
                              names=["item_id", "terms"])


def item_blocks(items: DataFrame) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Items with terms, and these terms' hashes, in blocks of up to ``BLOCK_TERMS`` terms."""
    texts = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.collect_set("text"), " ").alias("text"))
    ids: list[int] = []
    terms: list[np.ndarray] = []
    size = 0
    for row in texts.mapInArrow(_item_terms, "item_id long, terms array<long>").toLocalIterator():
        if size and size + len(row.terms) > BLOCK_TERMS:
            yield ids, terms
            ids, terms, size = [], [], 0
        if row.terms:
            ids.append(row.item_id)
            terms.append(np.array(row.terms, np.int64).view(np.uint64))
            size += len(row.terms)
    if ids:
        yield ids, terms


def counted_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``(doc_id, n, terms, counts)`` of each document with terms: how many it has, and how often
    those of the sorted ``vocabulary`` occur, as places in it."""
    short = np.zeros(1 << 20, bool)
    mask = np.uint64(len(short) - 1)
    short[(vocabulary & mask).astype(np.int64)] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            hashes, rows = term_hashes(chunk)
            n = np.bincount(rows, minlength=len(chunk))
            maybe = short[(hashes & mask).astype(np.int64)]
            hashes, rows = hashes[maybe], rows[maybe]
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            hit = vocabulary[at] == hashes
            key, counts = np.unique(rows[hit] * len(vocabulary) + at[hit], return_counts=True)
            row, term = np.divmod(key, len(vocabulary))
            cuts = pa.array(np.searchsorted(row, np.arange(len(chunk) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (term, counts)]
            yield pa.record_batch([chunk.rows.column("doc_id"), pa.array(n), *lists],
                                  names=["doc_id", "n", "terms", "counts"]).filter(pa.array(n > 0))

    return docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


@dataclass
class Bundle:
    """Some items, the terms they have between them, and their weights per term and item."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def most(self) -> np.ndarray:
        return self.weights.max(1)


def bundled(terms: list[np.ndarray], weights: np.ndarray) -> list[Bundle]:
    """Bundles of items given as places of their terms. Items with the same heaviest term adjoin."""
    order = np.argsort([t[weights[t].argmax()] for t in terms], kind="stable")
    out = []
    for at in range(0, len(order), FAN):
        items = order[at:at + FAN]
        own = np.unique(np.concatenate([terms[i] for i in items]))
        table = np.zeros((len(own), len(items)))
        for column, i in enumerate(items):
            table[np.searchsorted(own, terms[i]), column] = weights[terms[i]]
        out.append(Bundle(items, own, table))
    return out


class Best:
    """The k best documents of every item so far; equal scores go to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.item = self.doc = self.score = np.zeros(0, np.int64)
        #: What a document must score at least to get in.
        self.least = np.ones(items)

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        item, doc, score = (np.concatenate(x) for x in (
            (self.item, item), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        stay = rank < self.k
        self.item, self.doc, self.score = item[stay], doc[stay], score[stay]
        full = rank == self.k - 1
        self.least[item[full]] = score[full]


def search_pairs(bundle: Bundle, values: np.ndarray, docs: np.ndarray, best: Best) -> int:
    """Add the scores between a bundle's items and documents that can be among the best.

    ``values`` has a row per document, padded to whole leaves, and a column per term of the bundle.
    Returns how many scores were computed.
    """
    leaves = values.reshape(-1, FAN, values.shape[1]).max(1)
    tops = np.maximum.reduceat(leaves, np.arange(0, len(leaves), FAN))
    least = best.least[bundle.items]
    # Node against bundle, leaf against bundle, leaf against item, document against item.
    node = np.flatnonzero(tops @ bundle.most >= least.min())
    leaf = (node[:, None] * FAN + np.arange(FAN)).ravel()
    leaf = leaf[leaf < len(leaves)]
    leaf = leaf[leaves[leaf] @ bundle.most >= least.min()]
    leaf = leaf[(leaves[leaf] @ bundle.weights >= least).any(1)]
    rows = (leaf[:, None] * FAN + np.arange(FAN)).ravel()
    rows = rows[rows < len(docs)]
    scores = values[rows] @ bundle.weights
    row, column = np.nonzero(scores >= least)
    best.add(bundle.items[column], docs[rows[row]], scores[row, column].astype(np.int64))
    return scores.size


def best_in_task(counted: DataFrame, ids: list[int], terms: list[np.ndarray], weights: np.ndarray,
                 documents: int, total: int, k: int) -> DataFrame:
    """``(item_id, doc_id, score)``: the k best documents of every task for each item."""
    bundles = bundled(terms, weights)
    names = np.array(ids, np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(ids), k)
        for batch in batches:
            doc, n = (batch.column(c).to_numpy() for c in ("doc_id", "n"))
            sizes = batch.column("terms").value_lengths().to_numpy().astype(np.int64)
            term, count = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            # Documents with many heavy terms come first: they raise the k-th scores early, and the
            # nodes after them have low bounds.
            row = np.repeat(np.arange(len(doc)), sizes)
            order = np.argsort(-np.bincount(row, weights[term], len(doc)), kind="stable")
            place = np.empty(len(doc), np.int64)
            place[order] = np.arange(len(doc))
            row, doc = place[row], doc[order]
            m = 50 + 50 * n[order] * documents // total
            value = 1_000_000_000 * count // (1000 * count + 20 * m[row])
            by_term = np.lexsort((row, term))
            row, term, value = row[by_term], term[by_term], value[by_term]
            for bundle in bundles:
                first, last = (np.searchsorted(term, bundle.terms, side) for side in ("left", "right"))
                size = last - first
                at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                column = np.repeat(np.arange(len(size)), size)
                step = max(FAN, _CELLS // len(bundle.terms) // FAN * FAN)
                for low in range(0, len(doc), step):
                    here = doc[low:low + step]
                    inside = (row[at] >= low) & (row[at] < low + step) if len(doc) > step else slice(None)
                    table = np.zeros((-(-len(here) // FAN) * FAN, len(bundle.terms)))
                    table[row[at[inside]] - low, column[inside]] = value[at[inside]]
                    search_pairs(bundle, table, here, best)
        yield pa.record_batch([pa.array(names[best.item]), pa.array(best.doc), pa.array(best.score)],
                              names=["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the k documents of ``docs(doc_id, text)`` that score
    highest for each item of ``items(item_id, text)``, if they score above 0.

    Terms are runs of ASCII letters, digits and other characters than ASCII; A-Z are lower-cased. A
    term counts by its frequency in the document, dampened by the document's length, and by how few
    documents have it. Equal scores go to the smaller doc_id.

    Rows without an id and texts without terms take no part. Repeated rows of ``docs`` are documents of
    their own. Rows of ``items`` with the same id are one item with the terms of all. Extra columns are
    ignored. Without documents or items the result is empty.
    """
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for ids, hashes in item_blocks(items):
        vocabulary = np.unique(np.concatenate(hashes))
        counted = saved(counted_terms(docs, vocabulary), "terms")
        documents, total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents:
            break
        held = np.zeros(len(vocabulary), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                            for n in held.tolist()], np.float64)
        terms = [np.searchsorted(vocabulary, h) for h in hashes]
        found = found.unionByName(saved(
            best_in_task(counted, ids, terms, weights, documents, total, k), "best"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
