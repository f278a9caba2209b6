"""Exact Jaccard self-join of documents on word shingles, through signature trees.

Two documents link when ``100 * |A & B| >= percent * |A | B|`` over their shingle sets.

1. Documents with equal sets form one class and are represented by the least doc_id.
2. Two linked sets share one of their first ``n - ceil(percent * n / 100) + 1`` shingles in
   any common order. Representatives therefore meet on those shingles only. Shingles that many
   documents hold come last in the order, so a passage that a large part of the corpus repeats
   doesn't bring its documents together.
3. Each representative is compared with the document it meets most often among those of a size
   that allows a link; this joins large groups of near copies in linear work. Texts move only
   for pairs whose token bitmaps allow a link too.
4. Where a shingle still holds documents of different groups, signature trees search it. Of
   shingles that the same documents hold, such as those of a shared passage, one is enough. Leaves
   are documents, nodes hold the OR of their token bitmaps and their range of set sizes, and a
   dual traversal drops node pairs whose largest possible overlap is too small, or whose
   documents are all in one group already. Documents that are left are put in clusters, so that
   each moves once however many others it may link with. A cluster's sets are compared exactly, and
   only links that join two groups are put out.

No link between different sets is lost, and no group's pairs are all written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.byte_text import chunks, list_column, mix, shingle_sets, signed
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.storage import saved

#: Shingles in more than this share of all documents come last in the common order.
COMMON_SHARE = 0.0005
_BLOCK_DOCS, _BLOCK_SHINGLES = 4096, 4_000_000
#: Largest number of one shingle's documents that one task searches at a time.
PAGE = 4096
_FANOUT = 8


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Sorted hashes of the shingles that over ``COMMON_SHARE`` of all documents hold.

    Every document is counted. A task forwards a count only if it reaches half that share of
    its block of documents, so at most ``2 * mean set size / COMMON_SHARE`` rows result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        sizes = 0

        def emit() -> pa.RecordBatch:
            shingles, n = np.unique(np.concatenate(held), return_counts=True)
            often = n >= max(2, len(held) * COMMON_SHARE / 2)
            return pa.record_batch([pa.array(signed(shingles[often])), pa.array(n[often])],
                                   names=["shingle", "n"])

        for chunk in chunks(batches):
            for one in shingle_sets(chunk, width):
                held.append(one)
                sizes += len(one)
                if len(held) >= _BLOCK_DOCS or sizes >= _BLOCK_SHINGLES:
                    yield emit()
                    held, sizes = [], 0
        if held:
            yield emit()

    least = max(8.0, docs.count() * COMMON_SHARE)
    rows = (docs.select("text").mapInArrow(count, "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .select("shingle").toArrow())
    return np.sort(rows.column("shingle").to_numpy().astype(np.int64).view(np.uint64))


def sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit id of the set, its prefix and its token bitmap."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, width))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = common.value
        for chunk in chunks(batches):
            sets = shingle_sets(chunk, width)
            prefixes, bits = [], []
            for one in sets:
                n = len(one)
                at = np.minimum(np.searchsorted(last, one), max(len(last) - 1, 0))
                late = last[at] == one if len(last) else np.zeros(n, bool)
                keep = n + (percent * n) // -100 + 1 if n else 0
                prefixes.append(np.concatenate([one[~late], one[late]])[:keep])
                mask = np.zeros(max(64, 1 << (2 * n - 1).bit_length()) if n else 64, bool)
                mask[one & np.uint64(len(mask) - 1)] = True
                bits.append(np.packbits(mask).tobytes())
            yield pa.record_batch([
                chunk.rows.column("doc_id"),
                pa.array([len(one) for one in sets], pa.int64()),
                pa.array(signed(np.array([one.sum(dtype=np.uint64) for one in sets]))),
                pa.array(signed(np.array([mix(~one).sum(dtype=np.uint64) for one in sets]))),
                list_column([signed(p) for p in prefixes], pa.int64()),
                pa.array(bits, pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "prefix", "bits"])

    return saved(docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, prefix array<long>, "
                "bits binary"), "sketches")


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (shingle, doc_id): each document after a shingle's first, with that
    first one. Only one row is carried from batch to batch, however many share a shingle."""
    key = lead = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, docs = (batch.column(i).to_numpy() for i in (0, 1))
        new = np.concatenate([[key is None or keys[0] != key], keys[1:] != keys[:-1]])
        begin = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
        leads = np.where(begin < 0, lead if lead is not None else 0, docs[begin])
        yield pa.record_batch([pa.array(x[~new]) for x in (keys, leads, docs)],
                              names=["shingle", "lead", "doc_id"])
        key, lead = keys[-1], leads[-1]


def texts_of(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` without nearly all rows that ``asked`` doesn't name.

    A join would move every text to find the few it needs. The asked ids are therefore first put into
    a table of bits, two bytes an id, that every task can hold. It lets no asked text go.
    """
    words = max(1024, asked.count() // 4)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * words))
    rows = (asked.select(F.floor(place / 64).alias("word"), (place % 64).cast("int").alias("bit"))
            .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow())
    table = np.zeros(words, np.int64)
    table[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    held = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def named(at: pd.Series) -> pd.Series:
        at = at.to_numpy()
        return pd.Series((held.value[at // 64] >> (at % 64)) & 1 == 1)

    return docs.select("doc_id", "text").where(named(place))


def may_link(n: int, a: bytes, m: int, b: bytes, percent: int) -> bool:
    """Whether two sets of ``n`` and ``m`` shingles with token bitmaps ``a`` and ``b`` can link.

    Shared shingles have shared bits, and no more of them than the set with fewer has beyond one a bit."""
    if len(a) < len(b):
        n, a, m, b = m, b, n, a
    x, y, width = int.from_bytes(a), int.from_bytes(b), 8 * len(b)
    folded = 0
    while x:
        folded |= x & ((1 << width) - 1)
        x >>= width
    most = min(n, m, (folded & y).bit_count() + min(n - folded.bit_count(), m - y.bit_count()))
    return (100 + percent) * most >= percent * (n + m)


def possible(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(lead, doc_id)`` that may link by ``marks(doc_id, n_shingles, bits)``, one row a document."""
    @F.pandas_udf("boolean")
    def fit(n: pd.Series, a: pd.Series, m: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([may_link(*row, percent) for row in zip(n.tolist(), a, m.tolist(), b)], dtype=bool)

    return (pairs.join(marks, "doc_id").join(marks.toDF("lead", "lead_size", "lead_bits"), "lead")
            .where(fit("n_shingles", "bits", "lead_size", "lead_bits")).select("lead", "doc_id"))


def verified(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs(lead, doc_id)`` whose whole texts link.

    Texts meet sorted by lead, which is parsed once. A lead with many partners is spread over
    several tasks, each with its own copy of the lead's text. What is asked for is written first:
    Spark then knows its size, and moves the other documents' texts only if it is large.
    """
    pairs = saved(pairs, "pairs")
    leads = pairs.groupBy("lead").agg(F.ceil(F.count("*") / 1000).cast("int").alias("parts"))
    members = pairs.join(leads, "lead").select(
        "lead", F.expr("pmod(hash(doc_id), parts)").alias("part"), "doc_id", F.lit(1).alias("member"))
    asked = saved(members.unionByName(leads.select(
        "lead", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"),
        F.col("lead").alias("doc_id"), F.lit(0).alias("member"))), "asked")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.zeros(0, np.uint64)
        for chunk in chunks(batches):
            members, keep = chunk.ids("member"), []
            for i, one in enumerate(shingle_sets(chunk, width)):
                if not members[i]:
                    first = one
                    continue
                both = len(np.intersect1d(first, one, assume_unique=True))
                if both and 100 * both >= percent * (len(first) + len(one) - both):
                    keep.append(i)
            yield chunk.rows.select(["lead", "doc_id"]).take(pa.array(keep, pa.int64()))

    return saved(asked.join(texts_of(docs, asked), "doc_id")
                 .select("lead", "part", "member", "doc_id", "text")
                 .repartition("lead", "part").sortWithinPartitions("lead", "part", "member")
                 .mapInArrow(compare, "lead long, doc_id long"), "links")


def _levels(size: np.ndarray, bits: np.ndarray, group: np.ndarray) -> list[dict]:
    """The tree, leaves first: size range, most tokens beyond one a bit, OR of the bitmaps and
    range of groups of each node."""
    spare = size - np.bitwise_count(bits).sum(1).astype(np.int64)
    level = {"lo": size, "hi": size, "spare": spare, "bits": bits, "g0": group, "g1": group}
    out = [level]
    while len(out[-1]["lo"]) > _FANOUT:
        at = np.arange(0, len(out[-1]["lo"]), _FANOUT)
        how = {"lo": np.minimum, "hi": np.maximum, "spare": np.maximum, "bits": np.bitwise_or,
               "g0": np.minimum, "g1": np.maximum}
        out.append({k: f.reduceat(out[-1][k], at) for k, f in how.items()})
    return out


def tree_pairs(size: np.ndarray, bits: np.ndarray, group: np.ndarray,
               percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of documents in different groups whose bitmaps and sizes allow a link.
    Rows must be sorted by size."""
    levels = _levels(size, bits, group)
    n = len(levels[-1]["lo"])
    stack = [(len(levels) - 1, *np.triu_indices(n))]
    step = np.arange(_FANOUT)
    while stack:
        depth, i, j = stack.pop()
        cut = max(1, (1 << 22) // (bits.shape[1] * 8))
        if len(i) > cut:
            stack += [(depth, i[a:a + cut], j[a:a + cut]) for a in range(0, len(i), cut)]
            continue
        x = levels[depth]
        shared = np.bitwise_count(x["bits"][i] & x["bits"][j]).sum(1).astype(np.int64)
        most = np.minimum(np.minimum(x["hi"][i], x["hi"][j]),
                          shared + np.minimum(x["spare"][i], x["spare"][j]))
        fit = (100 + percent) * most >= percent * (x["lo"][i] + x["lo"][j])
        fit &= (x["g0"][i] != x["g1"][j]) | (x["g1"][i] != x["g0"][j])
        i, j = i[fit], j[fit]
        if not depth:
            yield i[i != j], j[i != j]
        elif len(i):
            a = (i[:, None, None] * _FANOUT + step[:, None]).repeat(_FANOUT, 2).ravel()
            b = (j[:, None, None] * _FANOUT + step).repeat(_FANOUT, 1).ravel()
            ok = (a <= b) & (b < len(levels[depth - 1]["lo"]))
            stack.append((depth - 1, a[ok], b[ok]))


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label``, each row's least row of its component, once rows ``a`` are joined to rows ``b``."""
    a, b = label[a], label[b]
    while (a != b).any():
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label = label[label]
        a, b = label[a], label[b]
    return label


def _search(percent: int):
    """Search each run of rows with equal (shingle, cell), as sorted, with signature trees.

    Gives ``(cluster, doc_id)`` for the documents that may link with one of another group. Clusters
    of the same documents have the same number, whatever shingle they were found by."""
    def of_group(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, size, group = (rows.column(c).to_numpy() for c in
                            ("doc_id", "n_shingles", "component"))
        raw = rows.column("bits").to_pylist()
        length = np.array([len(x) for x in raw])
        label, met = np.arange(len(ids)), np.zeros(len(ids), bool)
        for width in np.unique(length):
            # Linked sets differ too little in size for bitmaps over twice as long.
            near = np.flatnonzero((length == width) | (length == 2 * width))
            near = near[np.argsort(size[near], kind="stable")]
            if len(near) < 2:
                continue
            flat = [np.frombuffer(raw[k], np.uint64) for k in near]
            flat = [x if len(x) * 8 == width else x[:len(x) // 2] | x[len(x) // 2:] for x in flat]
            for i, j in tree_pairs(size[near], np.stack(flat), group[near], percent):
                met[near[i]] = met[near[j]] = True
                label = _joined(label, near[i], near[j])
        if met.any():
            total = np.zeros(len(ids), np.uint64)
            np.add.at(total, label[met], mix(ids[met].astype(np.uint64)))
            yield pa.record_batch([pa.array(signed(total[label[met]])), pa.array(ids[met])],
                                  names=["cluster", "doc_id"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        now = None
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([batch.column(c).to_numpy() for c in ("shingle", "low", "high")], 1)
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(key)]):
                if held and tuple(key[a]) != now:
                    yield from of_group(pa.Table.from_batches(held))
                    held = []
                now = tuple(key[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield from of_group(pa.Table.from_batches(held))

    return search


def joining_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> pa.RecordBatch:
    """Links ``(lead, doc_id)`` that connect all of ``sets`` that links connect, fewer than there are sets."""
    size = np.array([len(x) for x in sets])
    at = np.concatenate([[0], np.cumsum(size)])
    values, token = np.unique(np.concatenate(sets), return_inverse=True)
    seen, label = np.zeros(len(values), bool), np.arange(len(sets))
    leads, docs = [], []
    for i in range(len(sets) - 1):
        if (label[i + 1:] == label[i]).all():
            continue
        mine = token[at[i]:at[i + 1]]
        seen[mine] = True
        both = np.add.reduceat(seen[token[at[i + 1]:]], at[i + 1:-1] - at[i + 1], dtype=np.int64)
        seen[mine] = False
        linked = i + 1 + np.flatnonzero((100 + percent) * both >= percent * (size[i] + size[i + 1:]))
        others, first = np.unique(label[linked], return_index=True)
        new = others != label[i]
        leads += [ids[i]] * int(new.sum())
        docs += ids[linked[first[new]]].tolist()
        label[np.isin(label, others)] = label[i]
    return pa.record_batch([pa.array(leads, pa.int64()), pa.array(docs, pa.int64())], names=["lead", "doc_id"])


def links_in_clusters(docs: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join the documents of each of ``clusters(cluster, doc_id)``, by their whole texts."""
    asked = saved(clusters.distinct(), "clusters")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, now = [], [], None
        for chunk in chunks(batches):
            for cluster, doc, one in zip(chunk.ids("cluster"), chunk.ids(), shingle_sets(chunk, width)):
                if cluster != now and sets:
                    yield joining_links(np.array(ids), sets, percent)
                    ids, sets = [], []
                now = cluster
                if len(one):
                    ids.append(doc)
                    sets.append(one)
        if sets:
            yield joining_links(np.array(ids), sets, percent)

    return saved(asked.join(texts_of(docs, asked), "doc_id").select("cluster", "doc_id", "text")
                 .repartition("cluster").sortWithinPartitions("cluster")
                 .mapInArrow(compare, "lead long, doc_id long"), "links")


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text, ...)``.

    ``component_id`` is the least doc_id that links reach, the document's own if there is none.
    Null and blank texts have an empty set and no links. Repeated rows give repeated results;
    ``doc_id`` is expected to name one text. Rows without a doc_id are left out. ``percent`` must be
    50 or more: below that, linked sets may differ too much in size for the trees to compare them.
    """
    if not 50 <= percent <= 100:
        raise ValueError(f"percent must be from 50 to 100, not {percent}")
    docs = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    marks = sketches(docs, width, percent)
    same = ["set_a", "set_b", "n_shingles"]
    classes = marks.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    leaders = marks.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    shared = saved(leaders.select(F.explode("prefix").alias("shingle"), "doc_id")
                   .repartition("shingle").sortWithinPartitions("shingle", "doc_id")
                   .mapInArrow(_meetings, "shingle long, lead long, doc_id long")
                   .where("lead <> doc_id"), "meetings")
    sizes = leaders.select("doc_id", "n_shingles").dropDuplicates(["doc_id"])
    closest = (shared.groupBy("doc_id", "lead").count().join(sizes, "doc_id")
               .join(sizes.toDF("lead", "lead_size"), "lead")
               .where(f"100 * least(n_shingles, lead_size) >= {percent} * greatest(n_shingles, lead_size)")
               .groupBy("doc_id")
               .agg(F.max_by("lead", F.struct("count", -F.col("lead"))).alias("lead")))
    bitmaps = leaders.select("doc_id", "n_shingles", "bits").dropDuplicates(["doc_id"])
    links = verified(docs, possible(closest, bitmaps, percent), width, percent)
    groups = connected_components(links.select(F.col("lead").alias("a"), F.col("doc_id").alias("b")))

    of = lambda node: groups.select(F.col("node").alias(node), F.col("component").alias(f"{node}_in"))
    open_ = (shared.join(of("doc_id"), "doc_id", "left").join(of("lead"), "lead", "left")
             .groupBy("shingle", "lead")
             .agg(F.count("*").alias("n"),
                  F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("holders"),
                  F.expr("bool_or(coalesce(doc_id_in, doc_id) <> coalesce(lead_in, lead))").alias("open"))
             .where("open").groupBy("lead", "n", "holders").agg(F.min("shingle").alias("shingle")))
    rows = shared.join(open_.select("shingle"), "shingle", "left_semi").select("shingle", "doc_id")
    rows = rows.unionByName(open_.select("shingle", F.col("lead").alias("doc_id"))).join(
        sizes, "doc_id")
    rows = rows.join(of("doc_id"), "doc_id", "left").select(
        "shingle", "doc_id", "n_shingles", F.coalesce("doc_id_in", "doc_id").alias("component"))
    # A group stays in the search only where another one has sets of sizes that allow a link.
    order = Window.partitionBy("shingle").orderBy("lo", "component")
    near = (rows.groupBy("shingle", "component")
            .agg(F.min("n_shingles").alias("lo"), F.max("n_shingles").alias("hi"))
            .withColumn("below", F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("above", F.lead("lo").over(order))
            .where(f"100 * below >= {percent} * lo or 100 * hi >= {percent} * above"))
    rows = saved(rows.join(near.select("shingle", "component"), ["shingle", "component"], "left_semi"),
                 "open")
    pages = rows.groupBy("shingle").agg(F.ceil(F.count("*") / PAGE).cast("int").alias("pages"))
    cells = (rows.join(pages, "shingle")
             .withColumn("page", F.expr("pmod(hash(doc_id), pages)"))
             .withColumn("other", F.explode(F.expr("sequence(0, pages - 1)")))
             .select("shingle", "doc_id", "n_shingles", "component",
                     F.least("page", "other").alias("low"), F.greatest("page", "other").alias("high"))
             .join(bitmaps.select("doc_id", "bits"), "doc_id"))
    found = (cells.repartition("shingle", "low", "high")
             .sortWithinPartitions("shingle", "low", "high")
             .mapInArrow(_search(percent), "cluster long, doc_id long"))
    more = links_in_clusters(docs, found, width, percent)
    groups = connected_components(
        groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        .unionByName(more.select(F.col("lead").alias("a"), F.col("doc_id").alias("b"))))

    return (marks.select("doc_id", *same).join(classes, same, "left")
            .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "class_id", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the least doc_id of every group, once. Rows without a doc_id stay."""
    groups = jaccard_groups(docs, width, percent)
    stay = groups.where("doc_id = component_id").select("doc_id")
    return (docs.join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")))
