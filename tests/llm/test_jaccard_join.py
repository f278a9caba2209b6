from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import jaccard_join
from ledgerlake.llm.jaccard_join import jaccard_groups


def brute_force(texts: dict, width: int, percent: int) -> dict:
    """All pairs compared as Python sets, then the least reachable id."""
    sets = {}
    for i, t in texts.items():
        fold = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", fold)
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    least = {i: i for i in texts}
    ids = sorted(texts)
    pairs = [(a, b) for a in ids for b in ids if a < b and sets[a] & sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while True:
        before = dict(least)
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return {i: (len(sets[i]), least[i]) for i in ids}


def edited(text: str, n: int, seed: int) -> str:
    r = random.Random(seed)
    words = text.split(" ")
    for _ in range(n):
        words[r.randrange(len(words))] = f"edit{r.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_brute_force(make_docs, prose):
    texts = [None, "", " \t\n", "One two", "one\x0btwo", "one two three", "é\xa0ß x", "É\xa0ß x"]
    for seed in range(12):
        base = prose(40 + 25 * seed, seed)
        texts += [base] + [edited(base, k % 5, 100 * seed + k) for k in range(8)]
    passage = prose(60, 999)
    texts += [f"{passage} {prose(15 + k, 500 + k)}" for k in range(30)]
    texts += [prose(3000, 7), edited(prose(3000, 7), 40, 1), "a " * 500, "a " * 700]
    for width, percent in ((4, 85), (5, 80)):
        got = {r[0]: (r[1], r[2]) for r in
               jaccard_groups(make_docs(texts), width, percent).collect()}
        assert got == brute_force(dict(enumerate(texts)), width, percent)


def test_trees_find_every_pair_that_links():
    r = np.random.default_rng(1)
    sets = [set(r.integers(0, 10**6, 50).tolist()) for _ in range(5)]
    sets = [set(list(s)[k:]) | set(r.integers(0, 10**6, k).tolist())
            for s in sets for k in range(0, 30)]
    sets.sort(key=len)
    bits = np.zeros((len(sets), 128), np.uint8)
    for i, s in enumerate(sets):
        mask = np.zeros(1024, bool)
        mask[[x % 1024 for x in s]] = True
        bits[i] = np.packbits(mask)
    size = np.array([len(s) for s in sets])
    found = {(min(a, b), max(a, b)) for i, j in
             jaccard_join.tree_pairs(size, bits.view(np.uint64), np.arange(len(sets)), 80)
             for a, b in zip(i.tolist(), j.tolist())}
    linked = {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets))
              if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert linked <= found
    assert len(found) < len(sets) ** 2 / 8


def test_pages_of_a_shared_shingle_lose_no_pair(make_docs, prose, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PAGE", 4)
    base = prose(60, 3)
    texts = [edited(base, k % 9, k) for k in range(40)]
    got = {r[0]: (r[1], r[2]) for r in jaccard_groups(make_docs(texts), 4, 85).collect()}
    assert got == brute_force(dict(enumerate(texts)), 4, 85)


def test_near_copies_are_put_out_once_each_not_in_pairs():
    r = np.random.default_rng(4)
    base = r.integers(0, 2**63, 200).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[k % 25:], r.integers(0, 2**63, k % 25).astype(np.uint64)]))
            for k in range(120)]
    bits = []
    for one in sets:
        mask = np.zeros(512, bool)
        mask[one & np.uint64(511)] = True
        bits.append(np.packbits(mask).tobytes())
    ids = np.arange(120)
    rows = pa.record_batch([pa.array(x) for x in (ids * 0, ids, [len(x) for x in sets], ids, ids * 0, ids * 0, bits)],
                           names=["shingle", "doc_id", "n_shingles", "component", "low", "high", "bits"])
    found = pa.Table.from_batches(jaccard_join._search(85)(iter([rows])))
    assert found.num_rows <= 120
    least = {i: i for i in range(120)}
    for a, b in zip(*(jaccard_join.joining_links(ids, sets, 85).column(c).to_pylist() for c in (0, 1))):
        assert 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))
        assert least[a] != least[b]
        old, new = least[a], least[b]
        least = {i: new if x == old else x for i, x in least.items()}
    apart = [(a, b) for a in range(120) for b in range(a) if least[a] != least[b]]
    assert not [1 for a, b in apart
                if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))]


def test_only_asked_texts_are_moved(make_docs):
    docs = make_docs([f"text {i}" for i in range(5000)])
    kept = {r[0] for r in jaccard_join.texts_of(docs, docs.where("doc_id % 50 = 0")).select("doc_id").collect()}
    assert set(range(0, 5000, 50)) <= kept and len(kept) < 200


def test_texts_are_compared_only_where_bitmaps_allow_a_link(make_docs, prose, monkeypatch):
    compared = []

    def noted(docs, pairs, *how):
        compared.extend((r.lead, r.doc_id) for r in pairs.collect())
        return verified(docs, pairs, *how)

    verified = jaccard_join.verified
    monkeypatch.setattr(jaccard_join, "verified", noted)
    passage, base = prose(40, 1), prose(250, 2)
    texts = [f"{passage} {prose(200, 10 + k)}" for k in range(6)] + [base, edited(base, 2, 3)]
    got = {r[0]: (r[1], r[2]) for r in jaccard_groups(make_docs(texts), 4, 85).collect()}
    assert got == brute_force(dict(enumerate(texts)), 4, 85)
    assert compared == [(6, 7)]


def test_bitmaps_rule_out_no_link():
    r = np.random.default_rng(5)
    ruled_out = 0
    for n in (1, 3, 31, 33, 60, 64, 65, 300):
        for cut in range(0, n, max(1, n // 20)):
            a = np.unique(r.integers(0, 2**63, n))
            b = np.unique(np.concatenate([a[cut:], r.integers(0, 2**63, cut // 2)]))
            bits = []
            for one in (a, b):
                mask = np.zeros(max(64, 1 << (2 * len(one) - 1).bit_length()), bool)
                mask[one & (len(mask) - 1)] = True
                bits.append(np.packbits(mask).tobytes())
            linked = 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))
            fit = jaccard_join.may_link(len(a), bits[0], len(b), bits[1], 85)
            assert fit == jaccard_join.may_link(len(b), bits[1], len(a), bits[0], 85)
            assert fit or not linked
            ruled_out += not fit
    assert ruled_out


def test_repeated_rows_missing_ids_and_empty_tables(make_docs):
    docs = make_docs(["a b c d e", "a b c d e", "x"])
    rows = jaccard_groups(docs.unionByName(docs)).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 0)] * 2 + [(1, 1, 0)] * 2 + [(2, 1, 2)] * 2
    no_id = docs.selectExpr("cast(null as long) doc_id", "text")
    assert jaccard_groups(no_id).count() == 0
    assert jaccard_groups(docs.limit(0)).count() == 0


def test_shares_that_could_lose_links_are_refused(make_docs):
    with pytest.raises(ValueError, match="percent"):
        jaccard_groups(make_docs(["a b c"]), percent=40)
