"""Runs of repeated words against a search of every period."""

from __future__ import annotations

import random

from ledgerlake.llm.periodic_runs import collapsed_runs


def plain_runs(w):
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_runs_equal_a_search_of_every_period(make_docs):
    r = random.Random(3)
    texts = [None, "", " \n\t", "x", "x", "É　ß " * 12, "a " * 11, "a " * 5000 + "b", "A a " * 9]
    for _ in range(400):
        w = [r.choice("abcde"[:r.choice([1, 2, 2, 3, 5])]) for _ in range(r.randrange(80))]
        a, p = r.randrange(len(w) + 1), r.randrange(1, 20)
        texts.append(" ".join(w[:a] + w[a:a + p] * r.randrange(5)) + r.choice(["", "\v\f"]))
    docs = make_docs(texts)
    got = {x["doc_id"]: x for x in collapsed_runs(docs.union(docs.limit(9))).collect()}
    assert len(got) == len(texts) and collapsed_runs(docs).count() == len(texts)
    for i, text in enumerate(texts):
        w = (text or "").encode().split()
        found = plain_runs(w) if i != 7 else [(0, 5000, 1)]
        assert list(map(tuple, got[i]["runs"])) == found
        gone = {k for s, size, q in found for k in range(s + q, s + size)}
        assert got[i]["collapsed"].encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)
    assert collapsed_runs(docs.limit(0)).count() == 0
