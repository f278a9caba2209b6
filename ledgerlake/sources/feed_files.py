"""Feed files as they are delivered: CSV or JSON lines under the feeds' own headers.

A feed names its columns in Chinese, and two deliveries of one feed may order them differently. Each
CSV file is therefore read by its own header. One pass over the lines finds every file's first line
and whether a value of it spans lines. Files that agree in both are read together by Spark's CSV
reader, so there are as many reads as there are layouts, however many files were delivered.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import TABLES
from ledgerlake.sources.csv_files import BOM, READ_OPTIONS
from ledgerlake.sources.tables import clean_doubles

#: The feeds' headers and the columns they stand for.
FEED_HEADERS = {
    "债券代码": "bond_code", "债券简称": "bond_name", "正股代码": "stock_code",
    "正股简称": "stock_name", "发行日期": "issue_date", "代码": "code", "名称": "name",
}


def _layouts(spark: SparkSession, path: str) -> DataFrame:
    """``(header, spans, files)``: the files under ``path`` by first line, and by whether a quoted
    value of theirs spans lines."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
             .option("lineSep", "\n").text(path)
             .select("value", F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("at")))
    odd = (F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))) % 2 == 1
    first = F.min_by(F.when(F.col("block") == 0, F.col("value")), F.when(F.col("block") == 0, F.col("at")))
    files = lines.groupBy("file").agg(first.alias("header"), F.max(odd).alias("spans"))
    header = F.regexp_replace("header", f"^{BOM}|\\r$", "")
    return files.groupBy(header.alias("header"), "spans").agg(F.collect_list("file").alias("files"))


def read_feed_csv(spark: SparkSession, path: str, schema: T.StructType,
                  headers: dict[str, str] | None = None) -> DataFrame:
    """All CSV files under ``path`` as one table with the columns of ``schema``.

    A file's columns are found by name: a column of ``schema``, or a header that ``headers`` (the
    feeds' own unless given) maps to one. Order and unknown columns don't matter; a column that a
    file lacks is null. Text is kept as it is, line breaks in quoted values included, but an empty
    field is null. A file with such line breaks is read by one task, any other is split.
    """
    headers = FEED_HEADERS if headers is None else headers
    empty = spark.createDataFrame([], schema)
    parts = []
    for header, spans, files in _layouts(spark, path).collect():
        columns, seen = [], set()
        for i, name in enumerate(next(csv.reader([header or ""]), [])):
            known = name if name in schema.fieldNames() else headers.get(name)
            if known in schema.fieldNames() and known not in seen:
                seen.add(known)
                columns.append(schema[known])
            else:
                columns.append(T.StructField(f"_unknown{i}", T.StringType()))
        if not seen:
            raise ValueError(f"no known column in the header of {files[0]}: {header}")
        rows = spark.read.schema(T.StructType(columns)).options(**READ_OPTIONS).option("multiLine", spans).csv(files)
        parts.append(rows.select(*[F.col(f.name) if f.name in seen else F.lit(None).cast(f.dataType).alias(f.name)
                                   for f in schema]))
    return clean_doubles(reduce(DataFrame.unionByName, parts, empty))


def read_feed_json(spark: SparkSession, path: str, schema: T.StructType,
                   headers: dict[str, str] | None = None) -> DataFrame:
    """All JSON-lines files under ``path`` as one table with the columns of ``schema``, whether a
    record names them as ``schema`` or as ``headers`` does."""
    headers = FEED_HEADERS if headers is None else headers
    names = {f.name: [f.name, *(h for h, c in headers.items() if c == f.name)] for f in schema}
    fields = T.StructType([T.StructField(n, f.dataType) for f in schema for n in names[f.name]])
    rows = spark.read.schema(fields).option("recursiveFileLookup", "true").json(path)
    return clean_doubles(rows.select(*[F.coalesce(*[F.col(f"`{n}`") for n in ns]).alias(c) for c, ns in names.items()]))


READERS = {"csv": read_feed_csv, "json": read_feed_json}


def land_feed(spark: SparkSession, path: str, table: str, fmt: str, target: str) -> DataFrame:
    """Write the feed files under ``path`` as the landed table ``table`` below ``target`` and return
    it as stored, with its declared types."""
    rows = READERS[fmt](spark, path, TABLES[table])
    stored = f"{target.rstrip('/')}/{table}.parquet"
    rows.write.mode("overwrite").parquet(stored)
    return spark.read.schema(TABLES[table]).parquet(stored)
