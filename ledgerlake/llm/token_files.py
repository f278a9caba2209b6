"""Token ids in ORC files that can be read by stripe and searched by document.

Files hold documents in ascending doc_id order, ranges of ids apart. ORC stores the ids with
integer run-length encoding, keeps minima and maxima per stripe and row group, and a Bloom filter
on doc_id. A reader of one document opens the stripes that can hold it, and scans of the whole
table are split by stripe.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.byte_text import list_column
from ledgerlake.llm.storage import saved
from ledgerlake.llm.tokens import encoded

ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.row.index.stride": "1000", "orc.stripe.size": str(16 << 20),
               "compression": "lz4"}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write ``(file_no, doc_id, ids)`` of every text to the new folder ``path``.

    ``tokenizer`` is a tokenizer file's content; ``end_id`` follows each document's ids. Null
    texts count as empty. Texts are sorted before they are encoded, so the longer ids never
    move between executors. Rows with a null doc_id come first.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids in encoded(batches, tokenizer, end_id):
            yield pa.record_batch(
                [chunk.rows.column("file_no"), chunk.rows.column("doc_id"),
                 list_column([x.astype(np.int32) for x in ids], pa.int32())],
                names=["file_no", "doc_id", "ids"])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                 F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select(F.spark_partition_id().alias("file_no"), "doc_id", "text")
     .mapInArrow(encode, "file_no int, doc_id long, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_no, doc_id, ids)`` as written; filters on doc_id reach the files' indexes."""
    return spark.read.schema("file_no int, doc_id long, ids array<int>").orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` read back from the files: the number of ids
    before each document, its own number and their checksum as little-endian 32-bit integers."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat = ids.flatten().to_numpy().astype("<u4")
            sizes = ids.value_lengths().to_numpy()
            ends = np.cumsum(sizes, dtype=np.int64)
            yield pa.record_batch(
                [batch.column("file_no"), batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array([zlib.crc32(flat[b - n:b].tobytes()) for b, n in zip(ends, sizes)],
                          pa.int64())],
                names=["file_no", "doc_id", "n_tokens", "ids_crc32"])

    rows = saved(read_token_files(spark, path).mapInArrow(
        measure, "file_no int, doc_id long, n_tokens long, ids_crc32 long"), "index")
    # One row per file: its order is the order of the ids in it.
    files = (rows.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
             .withColumn("before", F.sum("n").over(Window.orderBy("file_no")) - F.col("n")))
    order = Window.partitionBy("file_no").orderBy("doc_id", "ids_crc32").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("end", F.sum("n_tokens").over(order))
            .join(F.broadcast(files), "file_no")
            .select("doc_id", (F.col("before") + F.col("end") - F.col("n_tokens")).alias("start"),
                    "n_tokens", "ids_crc32"))
