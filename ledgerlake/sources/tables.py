"""Scan landed tables with their declared schema.

Each landed table is one Parquet file (or folder) named after the table below a root path.
Doubles are read with NaN turned into NULL, so every later job sees one kind of missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_doubles(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column, keeping names and order."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: nan_to_null(F.col(c)) for c in doubles})


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Load a landed table with its declared schema; NaN becomes NULL.

    ``fmt`` may be ``parquet``, ``csv`` or ``json``; for CSV the header names must be the
    canonical column names. Codes stay text because the schema says so, never inferred.
    """
    schema = TABLES[name]
    path = table_path(root, name) if fmt == "parquet" else root
    reader = spark.read.schema(schema).options(**options)
    df = reader.format(fmt).load(path)
    return clean_doubles(df.select(*schema.fieldNames()))


def _is_folder(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(where) and fs.getFileStatus(where).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of appended files with its declared schema.

    The table is the folder ``<name>.parquet`` below ``root``, which receives part files, or a
    single file of that name. Other tables below ``root`` are never read.
    """
    schema = TABLES[name]
    reader = spark.readStream.schema(schema).format("parquet")
    path = table_path(root, name)
    if not _is_folder(spark, path):
        reader, path = reader.option("pathGlobFilter", f"{name}.parquet"), root.rstrip("/")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return clean_doubles(reader.load(path).select(*schema.fieldNames()))
