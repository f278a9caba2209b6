"""Each operator against a plain computation on rows the tests build, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import language_model, packing, personal_data, queries, repeats
from ledgerlake.llm.byte_text import chunks, word_hashes
from ledgerlake.llm.decontamination import benchmark_matches, without_benchmark
from ledgerlake.llm.language_model import backoff_scores
from ledgerlake.llm.quality import Settings, fit_quality, index_vectors, score_quality
from ledgerlake.llm.sharding import write_shards
from ledgerlake.llm.token_files import read_token_files, token_index, write_token_files
from ledgerlake.llm.tokens import WordTokenizer, tokenizer_json
from ledgerlake.llm.top_k import exact_top_k, quantised

ODD = [None, "", " \n", "x", "x", "É ß　中文 🙂"]


def test_top_k_equals_all_products(spark):
    r = np.random.default_rng(2)
    rows = [(i, r.normal(0, 0.2, 8).tolist()) for i in range(300)] + [(7, [0.5] * 8)] * 3
    odd = [(400, None), (401, [None] * 8), (402, [math.nan] * 8), (None, [1.0] * 8)]
    table = quantised(spark.createDataFrame(rows + odd, "vec_id long, v array<double>"), "v", 64)
    got = Counter(map(tuple, exact_top_k(table, table.where("vec_id % 20 = 0"), 5).collect()))
    whole = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v in rows]
    want = Counter()
    for q, x in whole:
        if q % 20 == 0:
            best = sorted((-int(x @ y), i) for i, y in whole if i != q)[:5]
            want.update((q, k, i, -s) for k, (s, i) in enumerate(best, 1))
    assert got == want
    assert exact_top_k(table.limit(0), table.limit(0), 5).count() == 0


def test_top_k_never_broadcasts_the_queries_of_all_shards(spark):
    table = quantised(spark.createDataFrame([(i, [i / 9]) for i in range(9)], "vec_id long, v array<double>"), "v", 64)
    plan = exact_top_k(table, table, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_backoff_scores(make_docs, prose):
    texts = ODD + [prose(200, k, words=40) for k in range(6)]
    got = {r[0]: (r[1], r[2]) for r in backoff_scores(make_docs(texts)).collect()}
    words = [(t or "").encode().lower().split() for t in texts]
    one = Counter(w for x in words for w in x)
    two = Counter(p for x in words for p in zip(x, x[1:]))
    for i, x in enumerate(words):
        total = sum(math.log(two[a, b] / one[a]) if two[a, b] > 1 else
                    math.log(0.4 * one[b] / one.total()) for a, b in zip(x, x[1:]))
        total += math.log(one[x[0]] / one.total()) if x else 0
        assert got[i][0] == len(x) and got[i][1] == pytest.approx(total)
    assert backoff_scores(make_docs(["a"]).limit(0)).count() == 0


def test_registered_scores_count_every_trigram(spark, make_docs, prose, scratch):
    texts = ODD + ["a b", "a b c", *(prose(200, k, words=40) for k in range(6))]
    make_docs(texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    found = {3: queries.language_model_scores(spark, scratch)}
    found |= {n: backoff_scores(make_docs(texts), n, 1) for n in (1, 2, 4)}
    words = [(t or "").encode().lower().split() for t in texts]
    count = Counter(tuple(x[a:a + n]) for x in words for n in (1, 2, 3, 4) for a in range(len(x) - n + 1))
    count[()] = sum(map(len, words))
    for n, scores in found.items():
        got = {r["doc_id"]: (r["n_words"], r["log_score"]) for r in scores.collect()}
        for i, x in enumerate(words):
            ends = [tuple(x[max(0, k - n + 1):k + 1]) for k in range(len(x))]
            want = sum(math.log(count[g] / count[g[:-1]]) for g in ends)
            assert got[i] == (len(x), pytest.approx(want))


def test_scores_of_common_words_read_each_text_once_per_length(spark, monkeypatch, prose):
    monkeypatch.setattr(language_model, "_BUCKET_BYTES", 500)
    texts = [*ODD, "so it is " * 150, "so it", *(f"so it is {prose(60, k % 9, words=20)} so" for k in range(240))]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.repartition(3).mapInArrow(counted, docs.schema)
    got = {x["doc_id"]: x["log_score"] for x in backoff_scores(docs, 3, 1).collect()}
    assert read.value <= (1 + 3) * len(texts)  # once for the size, then once per length
    words = [(t or "").encode().lower().split() for t in texts]
    count = Counter(tuple(x[a:a + n]) for x in words for n in (1, 2, 3) for a in range(len(x) - n + 1))
    count[()] = sum(map(len, words))
    want = Counter()
    for i, x in enumerate(words):
        ends = [tuple(x[max(0, k - 2):k + 1]) for k in range(len(x))]
        want[i // 2] += sum(math.log(count[g] / count[g[:-1]]) for g in ends)
    assert got == pytest.approx(dict(want))


def test_repeated_passages(make_docs, prose):
    shared, r = prose(40, 1), random.Random(4)
    texts = ODD + [f"{prose(r.randrange(30), 10 + k)} {shared[r.randrange(40):]} é {prose(20, 50 + k)}"
                   for k in range(40)] + ["ab" * 300, "ba" * 40, shared, shared]
    got = {x["doc_id"]: x for x in repeats.without_repeats(make_docs(texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen |= set(windows)
        assert bytes(got[i]["kept"]) == bytes(b for k, b in enumerate(data) if k not in gone)
    assert repeats.without_repeats(make_docs(["a"]).limit(0)).count() == 0


def test_phrase_with_different_text_around_it(make_docs, monkeypatch):
    r, phrase = random.Random(3), "a phrase of fewer than fifty bytes, everywhere"
    texts = [f"{r.getrandbits(160):040x}{phrase}{r.getrandbits(4):x}{r.getrandbits(4):x}"
             f"{r.getrandbits(12):03x}{r.getrandbits(160):040x}" for _ in range(30_000)]
    held = []
    search = repeats.maximal_repeats
    monkeypatch.setattr(repeats, "maximal_repeats", lambda t: held.append(sum(map(len, t))) or search(t))
    near = sorted(t[10:90].encode() for t in texts)
    rows = pa.record_batch([pa.array([1] * len(near)), pa.array(near), pa.array(range(len(near))),
                            pa.array([10] * len(near))], names=["anchor", "near", "doc_id", "start"])
    assert sum(b.num_rows for b in repeats._search(iter([rows]))) == len(near)
    assert max(held, default=0) <= 2 * repeats.ARRAY_BYTES
    got = {x["doc_id"]: bytes(x["kept"]) for x in repeats.without_repeats(make_docs(texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        windows = [text[k:k + 50].encode() for k in range(len(text) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        assert got[i] == bytes(b for k, b in enumerate(text.encode()) if k not in gone)


def test_quality_on_held_out_documents(spark, make_docs, prose):
    texts = [prose(60, k) if k % 2 else prose(20, k).upper() + " $$$" * 20 for k in range(400)] + ODD
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    docs = make_docs(texts)
    model = fit_quality(docs, labels, Settings(epochs=10))
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, model).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] > 0.5) == i % 2 for i in range(300, 400)]) > 0.95
    empty = fit_quality(docs, labels.limit(0))
    assert {r["score"] for r in score_quality(docs, empty).collect()} == {0.5}


def test_every_word_of_the_corpus_has_a_vector(spark, make_docs, prose):
    texts = [prose(60, k, words=20) for k in range(40)] + ["common beside neighbour"] * 500 + ["zebra", "cobra"]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    docs = make_docs(texts)
    model = fit_quality(docs, labels, Settings(vocabulary=23, epochs=2))
    chunk = next(chunks(iter([pa.record_batch([pa.array(["common beside neighbour"])], names=["text"])])))
    common, *near = word_hashes(chunk)[0]
    want = index_vectors(np.array(near), 64).sum(0)
    assert model.word_vectors[:-1][model.words == common][0] == pytest.approx(want / np.linalg.norm(want))
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, model).collect()}
    assert scores[540] != scores[541]


def test_benchmark_passages_with_edits(spark, make_docs, prose):
    item = prose(40, 1)
    near = item.replace("w1", "W1", 1)[:100] + "?" + item[101:]
    far = " ".join(w if k % 4 else "other" for k, w in enumerate(item.split()))
    texts = ODD + [f"{prose(30, 2)}\t{x} {prose(30, 3)}" for x in (item, near, far)] + ["say tiny one"]
    bench = spark.createDataFrame([(1, item), (2, "tiny"), (3, ""), (4, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in benchmark_matches(make_docs(texts), bench).collect()}
    assert set(found) == {(6, 1), (7, 1), (9, 2)}
    assert texts[6][found[6, 1]["start"]:found[6, 1]["end"]] == item
    assert found[7, 1]["edits"] == 1
    clean = {r[0] for r in without_benchmark(make_docs(texts), bench).select("doc_id").collect()}
    assert clean == set(range(10)) - {6, 7, 9}
    assert benchmark_matches(make_docs(texts), bench.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_as_whole_texts_do(name):
    r = random.Random(1)
    signs = "ab cdE  \n\t..,'s!|É́Σİ1²中　  <|endoftext|>-#\x1c\x85"
    texts = ["".join(r.choice(signs) for _ in range(r.randrange(50))) for _ in range(5000)]
    texts += ["x<|endoftext|>  y", "", "it's we'll  go."]
    ours = WordTokenizer(tokenizer_json(name))
    whole = ours.inner.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in ours.encode(texts)] == [e.ids for e in whole]


def test_packing_is_best_fit_decreasing(make_docs, prose, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 3)
    texts = ODD * 3 + [prose(random.Random(k).randrange(60), k) for k in range(150)]
    rows = packing.packed_sequences(make_docs(texts), tokenizer_json("word_bpe_49k.json"), 1, 64).collect()
    held, free = {}, []
    for r in rows:
        held.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for x in held.values():
        ends = [0, *np.cumsum([n for _, n in sorted(x)])]
        assert [a for a, _ in sorted(x)] == ends[:-1] and ends[-1] <= 64
    for n in sorted((r["length"] for r in rows), reverse=True):
        fit = min((f for f in free if f >= n), default=None)
        free.remove(fit) if fit is not None else None
        free.append((64 if fit is None else fit) - n)
    assert len(held) == len(free)
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))


def test_token_files_round_trip(spark, make_docs, prose, scratch):
    texts, path = ODD + [prose(50, k) for k in range(30)], os.path.join(scratch, "ids")
    json = tokenizer_json("byte_bpe_50k.json")
    write_token_files(make_docs(texts), path, json, 2)
    rows = {r["doc_id"]: r["ids"] for r in read_token_files(spark, path).collect()}
    plain = Tokenizer.from_str(json)
    start = 0
    index = {r["doc_id"]: tuple(r)[1:] for r in token_index(spark, path).collect()}
    for i, t in enumerate(texts):
        assert rows[i] == plain.encode(t or "", add_special_tokens=False).ids + [2]
        assert index[i] == (start, len(rows[i]), zlib.crc32(np.array(rows[i], "<u4").tobytes()))
        start += len(rows[i])


def test_registered_shards_of_no_documents(make_docs, scratch):
    docs = make_docs(["x"])
    docs.limit(0).write.parquet(os.path.join(scratch, "documents.parquet"))
    docs.sparkSession.sparkContext.setCheckpointDir(scratch)
    assert queries.document_shards(docs.sparkSession, scratch).count() == 0


def test_shards_fit_and_keep_every_row(spark, make_docs, prose, scratch):
    texts, path = ODD + [prose(20 + k, k) for k in range(200)], os.path.join(scratch, "shards")
    docs = make_docs(texts)
    hot = docs.unionByName(docs.where("doc_id = 50").crossJoin(spark.range(100)).drop("id"))
    write_shards(hot, path, ["doc_id"], 4000)
    rows = spark.read.parquet(path).selectExpr("doc_id", "shard_id", "coalesce(octet_length(text), 0) n")
    sizes = Counter()
    for r in (got := rows.collect()):
        sizes[r["shard_id"]] += r["n"]
    assert Counter(r["doc_id"] for r in got) == Counter({i: 1 for i in range(len(texts))}) + Counter({50: 100})
    assert max(sizes.values()) <= 4000


def test_contexts_of_known_data_find_unknown_identifiers(make_docs):
    # Made-up addresses and member codes in the same context.
    texts = [f"page {k} account holder user{k}@mail.example.com since then" for k in range(40)]
    texts += ["the account holder QX-77-4410 since then", "version 12.50.1 of it", *ODD]
    docs = make_docs(texts)
    patterns = personal_data.learn_patterns(docs)
    rows = {r["doc_id"]: r for r in personal_data.personal_spans(docs, patterns).collect()}
    assert rows[0]["n_email"] == 1 and rows[0]["spans"] == "email:22:44"
    assert rows[40]["spans"] == "identifier:19:29" and rows[40]["base"] == ""
    assert all(rows[i]["spans"] == "" for i in range(41, len(texts)))
    masked = {r["doc_id"]: r["text"] for r in personal_data.redacted(docs, patterns).collect()}
    assert masked[40] == "the account holder <identifier> since then" and masked[42] is None
    assert personal_data.learn_patterns(docs.limit(0)) == []


def test_patterns_stay_in_larger_corpora_and_can_be_joined(spark, make_docs, monkeypatch):
    # Made-up addresses and a member code; the many seeds elsewhere must not cost it its pattern.
    texts = [f"account holder user{k}@mail.example.com since then" for k in range(5)]
    texts += ["account holder QX-77-4410 since then", *ODD]
    many = " ".join(f"u{k}@x.example" for k in range(600_000))
    docs = make_docs(texts + [many[a:a + 100_000] for a in range(0, len(many), 100_000)])
    patterns = personal_data.learn_patterns(docs)
    assert "account holder _" in patterns
    monkeypatch.setattr(personal_data, "MOST_HELD", 0)
    table, docs = personal_data.learn_patterns(docs), make_docs(texts)
    assert sorted(r[0] for r in table.collect()) == patterns
    for found in (personal_data.personal_spans, personal_data.redacted):
        assert sorted(map(str, found(docs, table).collect())) == sorted(
            map(str, found(docs, patterns).collect()))
    masked = {r["doc_id"]: r["text"] for r in personal_data.redacted(docs, table).collect()}
    assert masked[5] == "account holder <identifier> since then"


def test_known_forms():
    text = "a@b.c 1.2.3.4 999.1.1.1 or 4111 1111 1111 1111 +1 (269) 555-2186 +12 x@y"
    assert personal_data.known_spans(text) == [
        (0, 5, "email"), (6, 13, "ip"), (27, 46, "card"), (47, 64, "phone")]
    assert personal_data.known_spans("1" * 200_000) == []


def test_generated_keys_and_what_they_lead_to_are_found(spark, make_docs):
    # Made-up keys and customer codes; nothing here belongs to anyone.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(12)]
    codes = [f"KD-{7000 + 13 * i}" for i in range(8)]
    texts = [f'w{i}x said token = "{k}" then v{i}y' for i, k in enumerate(keys)]
    # The codes stand beside keys first, and then where only a pattern learnt from them can tell.
    texts += [f'a{i}b token = "{c}" c{i}d' for i, c in enumerate(codes[:3])]
    texts += [f"our client number {c} wrote" for c in codes[:3] + keys[:4] + codes[3:4]]
    texts += [f"the sum {keys[0][::-1]} of one file", None, "", "token = 12"]
    docs = make_docs(texts)
    patterns = personal_data.learn_patterns(docs)
    assert {"token = _", "client number _"} <= set(patterns)
    rows = {r["doc_id"]: r for r in personal_data.personal_spans(docs, patterns).collect()}
    marked = [i for i in range(len(texts)) if "identifier" in rows[i]["spans"]]
    assert marked == list(range(len(texts) - 4))
    assert all(rows[i]["base"] == "" for i in marked)
