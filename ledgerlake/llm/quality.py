"""Document quality from random-indexing word vectors and a small neural network.

A word's vector sums the fixed random index vectors of the words around it, so words used alike
have like vectors. Words and their neighbours are counted over all documents; a word too rare for
the table of vectors has its own index vector instead. A document is the mean of its words' vectors, beside the mean of random vectors
for the words' shapes (capitals, punctuation, repetition). Two dense layers turn that into a
logit, and a temperature fitted on rows kept from training makes its sigmoid a probability.

Only the network and the temperature are fitted on a sample: up to ``Settings.sample_docs`` labelled documents, chosen by a hash of
their ids. Scores cover every document and its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.byte_text import (FOLDED_VALUES, Chunk, chunks, mix, signed, span_hashes,
                                      word_spans)

_LETTERS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"0123456789", b".,;:?!'\"()", range(65, 91), range(97, 123),
                                range(128, 256)), 1):
    _LETTERS[list(_bytes)] = _kind


#: Words whose vectors are summed in one row.
_BLOCK = 64


@dataclass(frozen=True)
class Settings:
    sample_docs: int = 20_000
    vocabulary: int = 8192
    word_dims: int = 64
    shape_dims: int = 32
    hidden: int = 32
    epochs: int = 40
    seed: int = 7


@dataclass(frozen=True)
class QualityModel:
    """Everything a score needs, about three megabytes with the default settings."""

    words: np.ndarray
    word_vectors: np.ndarray
    shape_vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _entries(hashes: np.ndarray, dims: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Place and sign of each of the four entries of the hashes' index vectors."""
    for k in range(4):
        x = mix(hashes + np.uint64(k + 1))
        yield (x % np.uint64(dims)).astype(np.int64), np.where(x >> np.uint64(63), 1, -1)


def index_vectors(hashes: np.ndarray, dims: int) -> np.ndarray:
    """Sparse random vectors that depend on the hash alone: four entries of 1 or -1."""
    out = np.zeros((len(hashes), dims), np.float32)
    for at, sign in _entries(hashes, dims):
        np.add.at(out, (np.arange(len(hashes)), at), sign)
    return out


def _words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, shape (below 1024) and row of every word."""
    starts, ends, rows = word_spans(chunk)
    hashes = span_hashes(chunk.data, starts, ends, FOLDED_VALUES)
    second, size = chunk.data[np.minimum(starts + 1, ends - 1)], ends - starts
    same = np.zeros(len(hashes), np.int64)
    same[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    shape = (_LETTERS[chunk.data[ends - 1]] + 8 * _LETTERS[second] + 64 * same
             + 128 * np.minimum(size // 3, 7))
    return hashes, shape, rows


def _places(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each hash's place in the sorted ``words``, or ``len(words)`` if it isn't there."""
    at = np.searchsorted(words, hashes)
    found = words[np.minimum(at, len(words) - 1)] == hashes if len(words) else np.zeros(0, bool)
    return np.where(found, at, len(words)) if len(words) else np.zeros(len(hashes), np.int64)


def _features(chunk: Chunk, words: np.ndarray, vectors: np.ndarray,
              shapes: np.ndarray) -> np.ndarray:
    """One row per document; zeros for a text without words."""
    hashes, shape, rows = _words(chunk)
    out = np.zeros((len(chunk), vectors.shape[1] + shapes.shape[1]))
    if len(rows):
        begins = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        n = np.diff(np.append(begins, len(rows)))[:, None]
        place, dims = _places(hashes, words), vectors.shape[1]
        total = np.add.reduceat(vectors[place], begins).astype(np.float64)
        rare = place == len(words)
        to = np.repeat(np.arange(len(begins)) * dims, n[:, 0])[rare]
        for at, sign in _entries(hashes[rare], dims):  # four entries of a half have unit length
            total += np.bincount(to + at, sign / 2, total.size).reshape(total.shape)
        out[rows[begins]] = np.concatenate(
            [total / n, np.add.reduceat(shapes[shape], begins) / n], 1)
    return out


def _vocabulary(docs: DataFrame, size: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words, n = np.unique(_words(chunk)[0], return_counts=True)
            yield pa.record_batch([pa.array(signed(words)), pa.array(n)], names=["word", "n"])

    rows = (docs.select("text").mapInArrow(count, "word long, n long").groupBy("word")
            .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size).toArrow())
    return np.sort(rows.column("word").to_numpy().astype(np.int64).view(np.uint64))


def _word_vectors(docs: DataFrame, words: np.ndarray, dims: int) -> np.ndarray:
    """Sums of the index vectors of all words up to two places away, to unit length. The last
    row, for words outside ``words``, is zero."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(words) + 1) * dims)
        for chunk in chunks(batches):
            hashes, _, rows = _words(chunk)
            place, entries = _places(hashes, words) * dims, list(_entries(hashes, dims))
            for gap in (1, 2):
                left = np.flatnonzero(rows[gap:] == rows[:-gap])
                for to, of in ((left, left + gap), (left + gap, left)):
                    for at, sign in entries:
                        total += np.bincount(place[to] + at[of], sign[of], len(total))
        for block in range(0, len(words), _BLOCK):
            part = total[block * dims:min(block + _BLOCK, len(words)) * dims].astype(np.int64)
            if part.any():
                yield pa.record_batch([pa.array([block]), pa.array([part.tobytes()])],
                                      names=["block", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(*(batch.column(c).to_pylist() for c in ("block", "sums"))):
                total[block] = total.get(block, 0) + np.frombuffer(part, np.int64)
        if total:
            yield pa.record_batch([pa.array(total), pa.array([x.tobytes() for x in total.values()])],
                                  names=["block", "sums"])

    schema = "block long, sums binary"
    total = np.zeros((len(words) + 1, dims), np.float32)
    for block, part in (docs.select("text").mapInArrow(add, schema).repartition("block")
                        .mapInArrow(merge, schema).collect()):
        part = np.frombuffer(part, np.int64).reshape(-1, dims)
        total[block:block + len(part)] = part
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6)


def _train(x: np.ndarray, y: np.ndarray, settings: Settings) -> tuple[tuple, float]:
    """Two layers by Adam on four fifths of the rows, the temperature on the others."""
    r = np.random.default_rng(settings.seed)
    order = r.permutation(len(x))
    kept, rows = order[:len(x) // 5], order[len(x) // 5:]
    layers = [r.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], settings.hidden)),
              np.zeros(settings.hidden), r.normal(0, 0.1, settings.hidden), np.zeros(1)]
    first, second, step = [0 * w for w in layers], [0 * w for w in layers], 0
    for _ in range(settings.epochs):
        r.shuffle(rows)
        for at in range(0, len(rows), 256):
            b = rows[at:at + 256]
            h = np.maximum(x[b] @ layers[0] + layers[1], 0)
            d = (1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -30, 30))) - y[b]) / len(b)
            dh = np.outer(d, layers[2]) * (h > 0)
            step += 1
            for i, g in enumerate((x[b].T @ dh, dh.sum(0), h.T @ d, d.sum(keepdims=True))):
                g = g + 1e-4 * layers[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                layers[i] = layers[i] - 0.003 * (first[i] / (1 - 0.9 ** step)) / (
                    (second[i] / (1 - 0.999 ** step)) ** 0.5 + 1e-8)
    z = np.maximum(x[kept] @ layers[0] + layers[1], 0) @ layers[2] + layers[3]
    loss = lambda t: np.logaddexp(0, np.where(y[kept] > 0, -z, z) / t).mean()
    return tuple(layers), float(min(np.geomspace(0.5, 10, 60), key=loss)) if len(kept) else 1.0


def fit_quality(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> QualityModel:
    """Fit on ``docs(doc_id, text)`` that ``labels(doc_id, quality)`` marks 0 or 1.

    Null labels, ids and texts aren't learnt from. Without any labels every score is 0.5.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)")
              .groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.sample_docs))
    docs = docs.where("text is not null").select("doc_id", "text")
    sample = docs.join(F.broadcast(chosen), "doc_id")
    words = _vocabulary(docs, settings.vocabulary)
    vectors = _word_vectors(docs, words, settings.word_dims)
    shapes = index_vectors(np.arange(1024, dtype=np.uint64) * np.uint64(977), settings.shape_dims)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            x = _features(chunk, words, vectors, shapes)
            yield pa.record_batch([chunk.rows.column("doc_id"), chunk.rows.column("quality"),
                                   pa.array([row.tobytes() for row in x])],
                                  names=["doc_id", "quality", "x"])

    rows = (sample.mapInArrow(measure, "doc_id long, quality double, x binary")
            .orderBy("doc_id").toArrow())
    dims = settings.word_dims + settings.shape_dims
    x = np.frombuffer(b"".join(rows.column("x").to_pylist())).reshape(-1, dims)
    if not len(x):
        zero = np.zeros((dims, 1)), np.zeros(1), np.zeros(1), np.zeros(1)
        return QualityModel(words, vectors, shapes, np.zeros(dims), np.ones(dims), zero, 1.0)
    mean, scale = x.mean(0), x.std(0) + 1e-3
    layers, temperature = _train((x - mean) / scale, rows.column("quality").to_numpy(), settings)
    return QualityModel(words, vectors, shapes, mean, scale, layers, temperature)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``: how likely label 1 is, from 0 to 1. Null texts score as empty
    ones. A column named score is replaced."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = held.value
        for chunk in chunks(batches, "_whole_text"):
            x = _features(chunk, m.words, m.word_vectors, m.shape_vectors)
            yield chunk.rows.drop_columns(["_whole_text"]).append_column(
                "score", pa.array(m.scores(x).astype(np.float64)))

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.withColumn("_whole_text", F.coalesce("text", F.lit(""))).mapInArrow(
        score, schema + "score double")
