"""Each operator applied to the whole tables of one folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import benchmark_matches
from ledgerlake.llm.jaccard_join import jaccard_groups
from ledgerlake.llm.language_model import backoff_scores
from ledgerlake.llm.lexical_search import ranked_documents
from ledgerlake.llm.packing import packed_sequences
from ledgerlake.llm.periodic_runs import collapsed_runs
from ledgerlake.llm.personal_data import learn_patterns, personal_spans
from ledgerlake.llm.quality import fit_quality, score_quality
from ledgerlake.llm.repeated_phrases import without_repeated_phrases
from ledgerlake.llm.repeats import without_repeats
from ledgerlake.llm.sharding import write_shards
from ledgerlake.llm.storage import shared_path
from ledgerlake.llm.token_files import token_index, write_token_files
from ledgerlake.llm.tokens import tokenizer_json
from ledgerlake.llm.top_k import exact_top_k, quantised

SHARD_BYTES = 64 << 20


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles overlap by 85 % or more."""
    return jaccard_groups(_table(spark, root, "documents"), width=4, percent=85)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    return packed_sequences(_table(spark, root, "documents"), tokenizer_json("word_bpe_49k.json"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's token ids lie in the ORC files written for all documents."""
    path = shared_path(spark, "tokens")
    write_token_files(_table(spark, root, "documents"), path, tokenizer_json("byte_bpe_50k.json"), 2)
    return token_index(spark, path)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches among all embeddings for each twentieth of them."""
    vectors = quantised(_table(spark, root, "embeddings"), "embedding", 64)
    return exact_top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents written in shards of up to 64 MiB of text; the shard of each document."""
    path = shared_path(spark, "shards")
    docs = _table(spark, root, "documents")
    directory = write_shards(docs, path, ["doc_id"], SHARD_BYTES)
    rows = spark.read.schema(docs.drop("shard_id").schema.add("shard_id", "integer")).parquet(path).select(
        "doc_id", "shard_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    totals = rows.groupBy("shard_id").agg(F.sum("n_bytes").alias("shard_bytes"))
    return rows.join(F.broadcast(totals.join(directory, "shard_id")), "shard_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, from labels outside the held-out quarter of documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, root, "labels").where(~held_out)
    docs = _table(spark, root, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, labels)).drop("text")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def leaked_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage that a document holds, and where."""
    return benchmark_matches(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and all positions."""
    docs = _table(spark, root, "documents")
    spans = personal_spans(docs, learn_patterns(docs))
    return spans.withColumn("base_sha256", F.sha2("base", 256)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans",
        F.regexp_count("spans", F.lit("identifier:")).cast("long").alias("n_identifier"))


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that smaller doc_ids also have."""
    return without_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        (F.size("removed") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How expected each document's words are under the trigram counts of all documents."""
    return backoff_scores(_table(spark, root, "documents"), order=3, least=1)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best."""
    return ranked_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), 50)


def phrase_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without phrases of 35 words that stand anywhere else too."""
    found = without_repeated_phrases(_table(spark, root, "documents"))
    signed = F.transform("removed", lambda at, i: F.when(i % 2 == 0, -at).otherwise(at))
    return found.select("doc_id", "n_words", F.aggregate(signed, F.lit(0).cast("long"), lambda a, b: a + b)
                        .alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How often each document repeats itself in place, its longest run, and digests of all runs
    and of the text that is left when each run's first period stays."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = collapsed_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.size")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("1000 * -longest.size div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
