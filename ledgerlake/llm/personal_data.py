"""Personal data in texts: known forms, and identifiers that stand in the same contexts.

Addresses, numbers and phones of known form are seeds, and so are long random strings, the form of
keys and passwords. The words around them are lexical patterns. Every other identifier-like token in
such a context is a possible instance, and Spark scores the graph of patterns and instances in
rounds: a pattern by the share of its instances that are believed, an instance by its most reliable
pattern. What one round believes counts as a seed in the next, so found identifiers lead to further
patterns. Patterns that stay reliable then mark identifiers of forms no rule knows. A random string
on its own, such as a checksum in prose, is not reported; a pattern must mark it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.byte_text import chunks
from ledgerlake.llm.storage import saved

KINDS = ("email", "ip", "card", "phone")
#: Patterns need this many different believed instances, however large the corpus is.
LEAST_SEEDS = 5
#: More patterns than this are joined to the texts' contexts, not sent to every worker.
MOST_HELD = 500_000
CONFIDENCE = 0.8
ROUNDS = 3

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number starts where no digit stands before it: from inside a run nothing more would match,
# and long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NAME = re.compile(r"(\w{1,20})\s{0,3}[:=]{1,2}\s{0,3}[\"']?$")
_LETTER = re.compile(r"[^\W\d_]")
_SIGNS_ALONE = re.compile(r"(?<!\S)[^\w\s=]+(?!\S)")
_RANDOM = re.compile(r"(?=.*[A-Za-z])(?:[A-Za-z_-]*[0-9]){4}[A-Za-z0-9_-]*")
_TOKEN = re.compile(r"[^\s\"'=:;,<>()\[\]]*[0-9][^\s\"'=:;,<>()\[\]]*")

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """Whether the digits' weighted sum ends in 0, as card numbers' does."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < at and (m := _EMAIL.match(text, start)):
            yield m.span()
            done = m.end()
        else:
            done = at + 1
        at = text.find("@", max(done, at + 1))


def known_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of every e-mail address, IP address, card and phone number, each
    kind leftmost without overlaps, sorted by start and kind."""
    out = [(a, b, "email") for a, b in _emails(text)]
    out += [(*m.span(), "ip") for m in _IP.finditer(text)
            if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((*m.span(), "card"))
    out += [(*m.span(), "phone") for m in _PHONE.finditer(text)
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def contexts(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a span: two words before it, two after it, one on each side, and
    the name it is assigned to, as in ``key = "..."``. Digits count as 0 and a word is cut at 20
    characters. Nothing is made of missing words, words of signs or digits alone."""
    clean = lambda words: [re.sub(r"[0-9]", "0", w.lower()) for w in words]
    before = clean(w[-20:] for w in text[max(0, start - 60):start].split()[-2:])
    after = clean(w[:20] for w in text[end:end + 60].split()[:2])
    out = [f"{' '.join(before)} _"] if len(before) == 2 else []
    out += [f"_ {' '.join(after)}"] if len(after) == 2 else []
    out += [f"{before[-1]} _ {after[0]}"] if before and after else []
    if name := _NAME.search(text, max(0, start - 30), start):
        out += [f"{clean([name[1]])[0]} = _"]
    return [p for p in out if _LETTER.search(p) and not _SIGNS_ALONE.search(p)]


def looks_random(token: str) -> bool:
    """Whether a token has the form of a generated key: 20 letters and digits or more, at least four
    of them digits, and at least ten different ones."""
    return len(token) >= 20 and len(set(token)) >= 10 and _RANDOM.fullmatch(token) is not None


def unknown_tokens(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Tokens of 6 characters or more with two digits or more outside the known spans."""
    at = 0
    for m in _TOKEN.finditer(text):
        a, b = m.span()
        while at < len(known) and known[at][1] <= a:
            at += 1
        if b - a >= 6 and sum(c.isdigit() for c in m[0]) > 1 and not any(
                s < b and e > a for s, e, _ in known[at:at + 8]):
            yield a, b


def _reliable(graph: DataFrame) -> DataFrame:
    """``(pattern, trust)`` of the patterns whose instances are believed often enough."""
    return (graph.groupBy("pattern")
            .agg(F.avg("belief").alias("trust"), F.count_if(F.col("belief") >= CONFIDENCE).alias("believed"))
            .where((F.col("trust") >= CONFIDENCE) & (F.col("believed") >= LEAST_SEEDS))
            .select("pattern", "trust"))


def learn_patterns(docs: DataFrame) -> list[str] | DataFrame:
    """Patterns whose instances are personal data, by rounds over the pattern-instance graph. More
    than ``MOST_HELD`` of them stay a table with the column ``pattern``."""
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows = set()
            for text in chunk.rows.column("text").to_pylist():
                known = known_spans(text)
                for (a, b, *_), seed in [*((s, True) for s in known),
                                         *((s, looks_random(text[slice(*s)]))
                                           for s in unknown_tokens(text, known))]:
                    rows |= {(p, text[a:b], seed) for p in contexts(text, a, b)}
            if rows:
                yield pa.record_batch([pa.array(x) for x in zip(*rows)],
                                      names=["pattern", "instance", "seed"])

    graph = (docs.where(F.col("text").rlike("[0-9@]")).select("text")
             .mapInArrow(edges, "pattern string, instance string, seed boolean")
             .groupBy("pattern", F.xxhash64("instance").alias("instance"))
             .agg(F.max("seed").alias("seed")))
    graph = saved(graph, "patterns")
    # A pattern with too few instances can never be chosen.
    able = graph.groupBy("pattern").count().where(F.col("count") >= LEAST_SEEDS)
    graph = saved(graph.join(able.select("pattern"), "pattern", "left_semi")
                  .withColumn("belief", F.col("seed").cast("double")), "patterns")
    for _ in range(ROUNDS):
        belief = graph.join(_reliable(graph), "pattern").groupBy("instance").agg(F.max("trust").alias("found"))
        graph = saved(graph.join(belief, "instance", "left").withColumn(
            "belief", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("found", F.lit(0.0)))).drop("found"),
            "patterns")
    good = _reliable(graph)
    good = saved(good.select("pattern"), "patterns")
    return good if good.count() > MOST_HELD else sorted(r[0] for r in good.collect())


def _with_patterns(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """``docs`` with ``_patterns``, those of the table ``patterns`` that stand around unknown tokens
    of ``text``. Equal texts are looked up once."""
    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows = [(key, p) for key, text in zip(chunk.rows.column("_key").to_pylist(),
                                                  chunk.rows.column("text").to_pylist())
                    for p in {p for a, b in unknown_tokens(text, known_spans(text))
                              for p in contexts(text, a, b)}]
            if rows:
                yield pa.record_batch([pa.array(x) for x in zip(*rows)], names=["_key", "pattern"])

    docs = docs.withColumn("_key", F.sha2("text", 256))
    found = (docs.where(F.col("text").rlike("[0-9]")).select("_key", "text")
             .mapInArrow(around, "_key string, pattern string")
             .join(patterns, "pattern", "left_semi")
             .groupBy("_key").agg(F.collect_set("pattern").alias("_patterns")))
    return docs.join(found, "_key", "left").drop("_key")


def all_spans(text: str, patterns: frozenset[str]) -> tuple[list[Span], list[Span]]:
    """Spans of known form, and those spans with the identifiers that a pattern marks."""
    known = known_spans(text)
    if not patterns:
        return known, known
    more = [(a, b, "identifier") for a, b in unknown_tokens(text, known)
            if not patterns.isdisjoint(contexts(text, a, b))]
    return known, sorted(known + more, key=lambda s: (s[0], (*KINDS, "identifier").index(s[2])))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def personal_spans(docs: DataFrame, patterns: list[str] | DataFrame) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base, spans)`` for each row of
    ``docs(doc_id, text)``. ``base`` lists the spans of known form and ``spans`` all of them, as
    ``kind:start:end`` joined with commas; positions are characters, end exclusive. Null texts
    count as empty, null ids stay null."""
    joined = isinstance(patterns, DataFrame)
    held = docs.sparkSession.sparkContext.broadcast(frozenset([] if joined else patterns))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            texts = chunk.rows.column("text").to_pylist()
            own = chunk.rows.column("_patterns").to_pylist() if joined else [held.value] * len(texts)
            found = [all_spans(t, frozenset(p or ())) for t, p in zip(texts, own)]
            yield pa.record_batch(
                [chunk.rows.column("doc_id"),
                 *(pa.array([sum(s[2] == kind for s in base) for base, _ in found], pa.int64())
                   for kind in KINDS),
                 *(pa.array([_written(f[i]) for f in found], pa.string()) for i in (0, 1))],
                names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base", "spans"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return (_with_patterns(docs, patterns) if joined else docs).mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
              "base string, spans string")


def redacted(docs: DataFrame, patterns: list[str] | DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as ``<email>``.
    Overlapping spans are replaced together under the first one's kind. Null texts stay null."""
    joined = isinstance(patterns, DataFrame)
    held = docs.sparkSession.sparkContext.broadcast(frozenset([] if joined else patterns))

    def mask(text: str, own: frozenset[str]) -> str:
        out, at = [], 0
        for a, b, kind in all_spans(text, own)[1]:
            if a >= at:
                out += [text[at:a], f"<{kind}>"]
            at = max(at, b)
        return "".join(out) + text[at:] if out else text

    @F.arrow_udf("string")
    def masked(texts: pa.Array, patterns: pa.Array) -> pa.Array:
        return pa.array([t and mask(t, frozenset(p or ()) if joined else held.value)
                         for t, p in zip(texts.to_pylist(), patterns.to_pylist())], pa.string())

    found = _with_patterns(docs, patterns) if joined else docs.withColumn(
        "_patterns", F.lit(None).cast("array<string>"))
    return found.withColumn("text", F.when(F.col("text").rlike("[0-9@]"), masked("text", "_patterns"))
                            .otherwise(F.col("text"))).drop("_patterns")
