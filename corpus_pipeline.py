"""From raw documents to packed training sequences, one written table per stage.

Each stage takes what the one before kept and returns the columns of ``documents``; the last one
returns the place of every token piece in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import without_benchmark
from ledgerlake.llm.jaccard_join import one_of_each_group
from ledgerlake.llm.packing import packed_sequences
from ledgerlake.llm.personal_data import learn_patterns, redacted
from ledgerlake.llm.quality import fit_quality, score_quality
from ledgerlake.llm.storage import saved
from ledgerlake.llm.tokens import tokenizer_json

#: Documents less likely than this to be good are rejected.
LEAST_QUALITY = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that the quality classifier, fitted on the labelled ones, scores low."""
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return one_of_each_group(docs, width=5, percent=80).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    masked = redacted(docs, learn_patterns(docs))
    kind = docs.schema["n_chars"].dataType
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), F.col("n_chars")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack all tokens into sequences of 4096."""
    return packed_sequences(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents`` of the folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name)
    return docs
