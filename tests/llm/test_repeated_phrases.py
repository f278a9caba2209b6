"""Removed phrases against a count of every window."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from ledgerlake.llm import queries, repeated_phrases
from ledgerlake.llm.repeated_phrases import without_repeated_phrases


def plain_removal(texts):
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    for w in words:
        gone = {k for i in range(len(w) - 34) if count[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        yield len(w), gone, b" ".join(x for i, x in enumerate(w) if i not in gone).decode()


@pytest.fixture()
def texts(prose):
    r, shared = random.Random(5), prose(90, 1).split()
    out = [None, "", " \n", "x", "É　ß 中文 " * 40, "a " * 34, "b " * 35, "c " * 36, "a b " * 3000, prose(34, 7), prose(34, 7)]
    for k in range(150):
        a = r.randrange(60)
        middle = shared[a:a + r.randrange(20, 90)]
        if k % 5 == 0 and len(middle) > 40:
            middle[r.randrange(len(middle))] = "edited"
        out.append(r.choice([" ", "\n "]).join([prose(r.randrange(40), 100 + k), *middle, prose(20, 300 + k)]))
    # One ten-word phrase amid different words, and exact copies.
    out += [f"{prose(30, 500 + k)} {' '.join(shared[:12])} {prose(30, 700 + k)}" for k in range(60)]
    return out + [prose(400, 9)] * 4 + [out[-1]]


@pytest.mark.parametrize("per_shard", [5000, 3])
def test_removal_equals_a_count_of_every_window(make_docs, texts, monkeypatch, per_shard):
    monkeypatch.setattr(repeated_phrases, "SHARD_TEXTS", per_shard)
    got = {x["doc_id"]: x for x in without_repeated_phrases(make_docs(texts)).collect()}
    assert len(got) == len(texts)
    for i, (n, gone, kept) in enumerate(plain_removal(texts)):
        at = got[i]["removed"]
        assert {k for a, b in zip(at[::2], at[1::2]) for k in range(a, b)} == gone
        assert (got[i]["n_words"], got[i]["kept"]) == (n, kept)


def test_repeated_and_empty_rows(spark, prose):
    long = prose(50, 1)
    rows = [(1, long), (1, long), (2, prose(50, 2)), (2, prose(50, 3)), (None, prose(50, 4)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = without_repeated_phrases(docs)
    assert sorted((r["doc_id"] or 0, r["n_words"], r["kept"]) for r in got.collect()) == sorted(
        (i or 0, len((t or "").split()), "" if i == 1 else t or "") for i, t in rows)
    assert without_repeated_phrases(docs.limit(0)).count() == 0


def test_registered_removal(make_docs, texts, scratch):
    make_docs(texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    got = queries.phrase_removal(make_docs(texts).sparkSession, scratch)
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert sorted(map(tuple, got.collect())) == [
        (i, n, len(gone), hashlib.sha256(kept.encode()).hexdigest())
        for i, (n, gone, kept) in enumerate(plain_removal(texts))]
