"""Texts of an Arrow batch as flat byte arrays, and vectorised word hashes over them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer (splitmix64's finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
#: The same with A-Z valued as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


#: What a Python worker keeps from one task to the next, by name.
KEPT: dict[str, object] = {}


@dataclass
class Chunk:
    """Consecutive rows of a batch. Row i's text is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def ids(self, name: str = "doc_id") -> np.ndarray:
        return self.rows.column(name).to_numpy(zero_copy_only=False)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES, keep: str = "") -> Iterator[Chunk]:
    """Cut batches into runs of rows of about ``limit`` bytes of text, so that arrays
    derived from them stay small. A longer text is a chunk of its own, never cut.

    Workers outlive their tasks. So what an earlier task left in ``KEPT`` is dropped first, but for
    ``keep``, and unused memory is given back at the end."""
    for name in KEPT.keys() - {keep}:
        del KEPT[name]
    for batch in batches:
        texts = batch.column(column)
        if not len(texts):
            continue
        _, ends, raw = texts.buffers()
        ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield Chunk(batch.slice(at, to - at), data[ends[at]:ends[to]],
                        (ends[at:to + 1] - ends[at]).astype(np.int64))
            at = to
    pa.default_memory_pool().release_unused()


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                row = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
                row[0] = 1
                setattr(cls, name, np.multiply.accumulate(row))
        return cls.up[:n], cls.down[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, equal for equal bytes anywhere."""
    up, down = Powers.of(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]
               + (ends - starts).astype(np.uint64))


def word_spans(chunk: Chunk, apart: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes that ``apart`` doesn't mark, spaces unless given;
    words never cross rows."""
    inside = ~apart[chunk.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[chunk.offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(chunk.offsets, starts, "right") - 1


def word_hashes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word with A-Z lower-cased, and where each row's words begin."""
    starts, ends, rows = word_spans(chunk)
    return (span_hashes(chunk.data, starts, ends, FOLDED_VALUES),
            np.searchsorted(rows, np.arange(len(chunk) + 1)))


def shingle_sets(chunk: Chunk, width: int) -> list[np.ndarray]:
    """Each row's sorted distinct hashes of ``width`` consecutive words. A row with fewer
    words has its whole sequence as one shingle, a row without words an empty set."""
    words, begins = word_hashes(chunk)
    total = np.zeros(len(words), np.uint64)
    for j in range(min(width, len(words))):
        total[:len(words) - j] += mix(words[j:] + np.uint64(j * 2 + 1))
    total = mix(total)
    out = []
    for a, b in zip(begins[:-1], begins[1:]):
        if b - a >= width:
            out.append(np.unique(total[a:b - width + 1]))
        elif b > a:
            whole = sum(int(x) * (2 * j + 3) for j, x in enumerate(words[a:b])) + int(b - a)
            out.append(mix(np.array([whole % (1 << 64)], np.uint64)))
        else:
            out.append(total[:0])
    return out


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed longs Spark stores."""
    return x.view(np.int64)


def list_column(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One Arrow list per array."""
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, kind))
