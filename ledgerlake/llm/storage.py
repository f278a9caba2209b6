"""Intermediate tables in the shared folder the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import checkpoint_root

#: Tables this process has written with ``saved``.
_written: set[str] = set()
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within this block, a finished query's shuffle files go at once, not with the driver's next
    garbage collection, so an operator of many steps needs the disk of its largest one."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: later steps start from the files, also
    after an executor is lost, and nothing is computed twice."""
    path = shared_path(df.sparkSession, name)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    _written.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Remove the files of a table that ``saved`` returned, once nothing will read it again."""
    hadoop = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs
    for path in {hadoop.Path(f).getParent() for f in table.inputFiles()}:
        mine = [p for p in _written if hadoop.Path(p).toUri().getPath() == path.toUri().getPath()]
        for p in mine:
            path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            _written.remove(p)
