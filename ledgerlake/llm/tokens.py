"""Token ids of whole texts with a given tokenizer file, word by word through a cache."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlake.llm.byte_text import BYTE_VALUES, FOLDED_VALUES, KEPT, SPACES, Chunk, chunks, span_hashes

_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_MARKS = np.isin(np.arange(256), list(b".,;:!?*#$%&|"))
#: UTF-8 of white space beyond ASCII, as numbers of three bytes; those of two bytes end in 0.
_WIDE_SPACES = np.array([int.from_bytes(chr(c).encode().ljust(3, b"\0")) for c in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])
#: Distinct pieces whose ids a Python worker keeps.
CACHED_WORDS = 300_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name``, from ``folder`` or the one ``TOKENIZER_DIR`` names. Its
    content is sent to the tasks, so executors need no copy of the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def pieces(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's pieces begin and end. Together they make up all of it.

    A piece begins at a space before anything but white space, and at a mark after an ASCII letter.
    Tokenizers that split texts into words never merge across these places.
    """
    data = np.concatenate([chunk.data, np.zeros(3, np.uint8)])
    at = np.flatnonzero(chunk.data == 32)
    follow = data[at + 1]
    part = ~SPACES[follow]
    far = np.flatnonzero(follow > 127)
    code = [data[at[far] + k].astype(np.int64) for k in (1, 2, 3)]
    wide = (code[0] << 16) + (code[1] << 8) + np.where(code[0] == 0xC2, 0, code[2])
    part[far] &= ~np.isin(wide, _WIDE_SPACES)
    new = np.zeros(len(chunk.data) + 1, bool)
    new[at[part]] = True
    new[1:-1] |= _LETTERS[chunk.data[:-1]] & _MARKS[chunk.data[1:]]
    new[chunk.offsets] = True
    starts = np.flatnonzero(new[:-1])
    return starts, np.append(starts[1:], len(chunk.data))[:len(starts)]


class WordTokenizer:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    For tokenizers that have a special token and split texts into words before they merge. Each
    distinct piece of text is encoded once and its ids are copied from then on; pieces are told apart
    by 64-bit hashes. Texts in which the name of a special token occurs are encoded whole, since such a
    name also splits the white space beside it.
    """

    def __init__(self, json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.inner = Tokenizer.from_str(json)
        special = {t.content: i for i, t in self.inner.get_added_tokens_decoder().items()}
        self.names = [name.encode() for name in special]
        self.between = next(iter(special.items()))
        self.values = FOLDED_VALUES if '"Lowercase"' in json else BYTE_VALUES
        #: Sorted hashes of known pieces, where each one's ids lie, and how many chunks had it.
        self.known = np.zeros(0, np.uint64)
        self.begins = self.sizes = self.uses = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _forget_rare(self) -> None:
        """Keep the pieces that at least two chunks had, if they fill half the cache at most."""
        stay = self.uses > 1
        if stay.sum() > CACHED_WORDS // 2:
            stay[:] = False
        self.ids = self._copied(np.flatnonzero(stay))
        self.known, self.sizes = self.known[stay], self.sizes[stay]
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.uses = np.ones(len(self.known), np.int64)

    def _copied(self, at: np.ndarray) -> np.ndarray:
        """The ids of the known pieces at these places, one after another."""
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.begins[at] - ends + sizes, sizes) + np.arange(sizes.sum())]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        # A special token between the words keeps them apart and marks where each one's ids end.
        name, mark = self.between
        parts, sizes = [self.ids], []
        for low in range(0, len(words), 20_000):
            text = name.join(words[low:low + 20_000]) + name
            ids = np.array(self.inner.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(ids == mark)
            sizes.append(np.diff(ends, prepend=-1) - 1)
            parts.append(np.delete(ids, ends))
        size = np.concatenate(sizes)
        begin = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate(parts)
        place = np.searchsorted(self.known, hashes)
        self.known, self.begins, self.sizes, self.uses = (np.insert(old, place, new) for old, new in (
            (self.known, hashes), (self.begins, begin), (self.sizes, size), (self.uses, 0)))

    def encode_chunk(self, chunk: Chunk) -> list[np.ndarray]:
        """The ids of each row's text."""
        if len(self.known) > CACHED_WORDS:
            self._forget_rare()
        starts, ends = pieces(chunk)
        distinct, first, piece = np.unique(
            span_hashes(chunk.data, starts, ends, self.values), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        text = chunk.data.tobytes()
        if len(new):
            self._learn(distinct[new], [text[a:b].decode() for a, b in zip(
                starts[first[new]].tolist(), ends[first[new]].tolist())])
        place = np.searchsorted(self.known, distinct)
        self.uses[place] += 1
        at = place[piece]
        flat = self._copied(at)
        total = np.concatenate([[0], np.cumsum(self.sizes[at])])
        out = np.split(flat, total[np.searchsorted(starts, chunk.offsets[1:-1])])
        if any(name in text for name in self.names):
            for i, (a, b) in enumerate(zip(chunk.offsets[:-1], chunk.offsets[1:])):
                if any(name in text[a:b] for name in self.names):
                    out[i] = np.array(self.inner.encode(text[a:b].decode(), add_special_tokens=False).ids, np.uint32)
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        rows = pa.record_batch([pa.array(texts, pa.string())], names=["text"])
        return [ids for chunk in chunks(iter([rows])) for ids in self.encode_chunk(chunk)]


def encoded(batches: Iterator[pa.RecordBatch], json: str,
            end_id: int) -> Iterator[tuple[Chunk, list[np.ndarray]]]:
    """Runs of rows with each text's ids and ``end_id`` after them. Tasks of one tokenizer that run in
    the same worker share it and the pieces it knows."""
    known, tokenizer = KEPT.get("tokenizer", (None, None))
    if known != json:
        tokenizer = WordTokenizer(json)
        KEPT["tokenizer"] = json, tokenizer
    end = np.array([end_id], np.uint32)
    for chunk in chunks(batches, keep="tokenizer"):
        yield chunk, [np.concatenate([x, end]) for x in tokenizer.encode_chunk(chunk)]
