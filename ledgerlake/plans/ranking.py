"""A global row number computed without moving every row into one task.

Rows are range-partitioned on the sort order and stored once (lineage cut in the shared
checkpoint folder, so both passes see the same partitions). Each partition then numbers its
rows locally; a table with one count per partition gives each partition its offset. Only
that small table is broadcast: it has one row per partition, a size the job controls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1 + the row's position under ``order`` (which must be a total order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_parts = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                    .withColumns({"_pid": F.spark_partition_id(),
                                  "_mid": F.monotonically_increasing_id()}))
    stored = sorted_parts.checkpoint(eager=True)
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_off"))
    out = stored.join(F.broadcast(offsets), on="_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("int")) \
        .drop("_pid", "_mid", "_m0", "_off")
