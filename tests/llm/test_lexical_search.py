"""The two-tree search against scores of every pair."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlake.llm import lexical_search, queries
from ledgerlake.llm.lexical_search import ranked_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def plain_ranks(docs, items, k):
    found = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, n = sum(sum(c.values()) for _, c in found), len(found)
    df = Counter(t for _, c in found for t in c)
    for item, text in items:
        scores = []
        for doc, c in found:
            m = 50 + 50 * sum(c.values()) * n // total
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                    * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if s > 0:
                scores.append((-s, doc))
        for rank, (s, doc) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, doc, -s


@pytest.fixture()
def texts(prose):
    odd = [None, "", " -.!", "W1 w2", "w1 W2", "É ß　中文 🙂", "w1,w2;w3" * 400]
    return odd + [prose(5 + k % 60, k // 2, words=30 + 40 * (k % 5)) for k in range(500)]


def test_ranks_equal_all_scores(spark, make_docs, texts, monkeypatch):
    items = [(i, t) for i, t in enumerate(texts[3:60])] + [(90, None), (91, "nowhere")]
    table = spark.createDataFrame(items + items[:3] + [(None, "w1")], "item_id long, text string")
    docs = make_docs(texts)
    want = sorted(plain_ranks(enumerate(texts), items, 7))
    assert sorted(map(tuple, ranked_documents(docs, table, 7).collect())) == want
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 300)  # several passes over the documents
    assert sorted(map(tuple, ranked_documents(docs, table, 7).collect())) == want
    assert ranked_documents(docs.limit(0), table, 7).count() == 0
    assert ranked_documents(docs, table.limit(0), 7).count() == 0


def test_registered_ranks(spark, make_docs, texts, scratch):
    items = list(enumerate(texts[5:30]))
    make_docs(texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    got = queries.benchmark_search(spark, scratch)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_ranks(enumerate(texts), items, 50))


def test_bounds_skip_documents_that_cannot_enter():
    r = np.random.default_rng(1)
    bundle = lexical_search.Bundle(np.arange(2), np.arange(4), r.integers(1, 9, (4, 2)).astype(float))
    values = np.zeros((1024, 4))
    values[:32] = r.integers(50, 99, (32, 4))
    values[32:] = r.integers(0, 9, (992, 4))
    best = lexical_search.Best(2, 3)
    lexical_search.search_pairs(bundle, values, np.arange(1024), best)
    assert lexical_search.search_pairs(bundle, values, np.arange(1024) + 2000, best) <= 64
