"""Keyed stream state delivered to a change-log table, and its current view.

A streaming aggregation keeps one state row per key (checkpointed by Spark). In update
mode each micro-batch emits the keys it touched with their full, current state; the sink
writes them to the folder ``batch_id=<n>`` of the change log, replacing that folder if the
batch is replayed after a restart. Replays therefore never double count, and an unfinished
write leaves only hidden temporary files. The current table is, per key, the row of the
highest batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def start_changelog(updates: DataFrame, sink: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Start writing a streaming aggregate's updated rows to the change log at ``sink``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{BATCH}={batch_id}"))

    writer = (updates.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_view(spark: SparkSession, sink: str, keys: list[str],
                 columns: list[str]) -> DataFrame:
    """Per key, the latest state written to the change log."""
    log = spark.read.parquet(sink)
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)


def run_to_end(updates: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    q = start_changelog(updates, sink, checkpoint, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
