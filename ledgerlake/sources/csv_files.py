"""CSV exchange: export results one folder per request, and read price files back.

Exports start every file with a UTF-8 byte-order mark (the first column's header carries
U+FEFF, which the writer emits as the BOM bytes), quote by doubling, keep white space and
write empty strings as empty. Rows are range-partitioned on the request and its order
columns, so one very large request is written by several tasks into its own folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.plans.broadcast import broadcast_if_small

BOM = "﻿"
WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "encoding": "UTF-8",
}
# Reading mirrors the writer: doubled quotes, white space kept. Empty fields (NULL and the
# empty string are both written empty) read back as NULL.
READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# Headers that name a close column, compared case-insensitively for 'close'.
CLOSE_NAMES = ["close", "收盘"]


def write_csv(df: DataFrame, path: str, by: str = "request_id",
              order: list[str] | None = None) -> None:
    """Write ``df`` as CSV under ``path``, one ``by=<value>`` folder per request.

    Earlier output under ``path`` is replaced. Every file starts with a BOM and a header.
    """
    cols = [c for c in df.columns if c != by]
    first = cols[0]
    keys = [by, *(order or [])]
    out = df.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    out = out.select(by, F.col(first).alias(BOM + first), *cols[1:])
    out.write.mode("overwrite").partitionBy(by).options(**WRITE_OPTIONS).csv(path)


def write_table_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """Write a whole table as CSV under ``path`` (no per-request folders), sorted by
    ``order``; every part file starts with a BOM and a header. Replaces earlier output."""
    cols = df.columns
    out = df.repartitionByRange(*[F.col(k) for k in order]).sortWithinPartitions(*order)
    out = out.select(F.col(cols[0]).alias(BOM + cols[0]), *cols[1:])
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def csv_field(text: Column) -> Column:
    """One value as it stands in a CSV line: NULL is empty, quotes are doubled where needed."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\\r\\n]'), quoted).otherwise(F.coalesce(text, F.lit("")))


def write_wide_csv(rows: DataFrame, headers: DataFrame, path: str, key: str, by: str = "request_id") -> None:
    """Write tables whose columns differ as CSV under ``path``, one ``by=<value>`` folder each.

    ``headers`` has ``by`` and ``headers``, the names of each table's value columns. ``rows`` has
    ``by``, ``key`` and ``values`` in the same order; ``key`` is the first column of every table.
    A table without rows gets a file with its header alone. Earlier output under ``path`` is
    replaced. A table is one file, sorted by ``key``; different tables are written in parallel.
    """
    def line(first: Column, rest: str) -> Column:
        fields = F.transform(rest, lambda v: csv_field(v.cast("string")))
        return F.array_join(F.concat(F.array(first), fields), ",").alias("line")

    head = headers.select(by, F.lit(None).cast(rows.schema[key].dataType).alias(key), F.lit(0).alias("part"),
                          line(F.lit(BOM + key), "headers"))
    body = rows.select(by, key, F.lit(1).alias("part"),
                       line(csv_field(F.col(key).cast("string")), "values"))
    (head.unionByName(body).repartition(by).sortWithinPartitions(by, "part", key).select(by, "line")
     .write.mode("overwrite").partitionBy(by).option("lineSep", "\n").format("text")
     .save(path))


def csv_text(value: Column, kind: T.DataType) -> Column:
    """A column's values as text in the formats of ``write_csv``."""
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        zone = "xxx" if isinstance(kind, T.TimestampType) else ""
        return F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" + zone)
    return value.cast("string")


def write_line_tables(lines: DataFrame, path: str, by: str = "request_id") -> None:
    """Write tables of any columns as CSV under ``path``, one ``by=<value>`` folder each.

    ``lines`` has ``by``, ``head`` (the table's column names), ``place`` (text to sort by) and
    ``fields`` (texts; NULL for no row, so that a table may have its header alone). It is read
    twice and should be stored. Earlier output under ``path`` is replaced. A table is one file that
    starts with a byte-order mark.
    """
    joined = lambda fields: F.array_join(F.transform(fields, csv_field), ",")
    heads = lines.groupBy(by).agg(F.first("head").alias("head")).select(
        by, F.lit(0).alias("part"), F.lit(None).cast("string").alias("place"),
        F.concat(F.lit(BOM), joined("head")).alias("line"))
    body = lines.where(F.col("fields").isNotNull()).select(by, F.lit(1).alias("part"), "place",
                                                           joined("fields").alias("line"))
    (heads.unionByName(body).repartition(by).sortWithinPartitions(by, "part", "place", "line").select(by, "line")
     .write.mode("overwrite").partitionBy(by).option("lineSep", "\n").format("text").save(path))


def written_sizes(spark: SparkSession, path: str, width: int, by: str = "request_id") -> DataFrame:
    """``(by, n_rows, n_columns)`` of each table that ``write_line_tables`` wrote, read back from its
    file. ``width`` is the widest table's number of columns. Values may span lines."""
    names = [f"c{i}" for i in range(width)]
    schema = T.StructType([*(T.StructField(c, T.StringType()) for c in names), T.StructField(by, T.LongType())])
    rows = spark.read.schema(schema).options(**(READ_OPTIONS | {"header": "false", "multiLine": "true"})).csv(path)
    # The header is the one row of a table that fills all its columns for certain.
    filled = F.array_max(F.array(F.lit(0), *[F.when(F.col(c).isNotNull(), i + 1) for i, c in enumerate(names)]))
    return rows.groupBy(by).agg((F.count(F.lit(1)) - 1).alias("n_rows"), F.max(filled).alias("n_columns"))


def read_csv_text(spark: SparkSession, path: str, columns: list[str],
                  by: str = "request_id") -> DataFrame:
    """Read an export back with every value as text and the request id from its folder."""
    # The folder column is declared too, so an export without any request folder (no
    # rows) still reads back as an empty table with the same columns.
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, by]])
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return df.withColumn(by, F.col(by).cast("bigint")).select(by, *columns)


def _names(line: Column, width: int) -> Column:
    """The fields of a CSV line as an array of ``width`` strings (NULL past the end)."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(line, schema, {"quote": '"', "escape": '"'})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def _first_index(names: Column, test) -> Column:
    """Zero-based position of the first name passing ``test``, else NULL."""
    hits = F.filter(F.transform(names, lambda x, i: F.struct(x.alias("n"), i.alias("i"))),
                    lambda s: F.coalesce(test(s["n"]), F.lit(False)))
    return F.get(hits, 0)["i"]


def header_columns(names: Column) -> tuple[Column, Column]:
    """Positions of the date column (first whose lower-cased name contains 'date') and of
    the close column (first named 'close' in any case or '收盘'; else a sole column
    named 'Close <ticker>')."""
    date_idx = _first_index(names, lambda n: F.lower(n).contains("date"))
    exact = _first_index(names, lambda n: (F.lower(n) == "close") | n.isin(*CLOSE_NAMES[1:]))
    flat = F.filter(names, lambda n: F.coalesce(n.startswith("Close "), F.lit(False)))
    sole = F.when(F.size(flat) == 1, _first_index(names, lambda n: n.startswith("Close ")))
    return date_idx, F.coalesce(exact, sole)


def _decoded(text: Column) -> Column:
    """Percent escapes resolved; a plus sign stays one."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def read_price_csv(spark: SparkSession, path: str, label_from: str = "folder") -> DataFrame:
    """Read exported price files with differing headers as (label, date, close).

    Every file under ``path`` is read once as lines. A file's header is its first line:
    the least scan position among the lines of the split that starts at offset 0, found
    by a grouped ``min_by`` that is combined map-side to one row per file. Headers give
    each file the positions of its date and close columns, the other lines are parsed
    with ``from_csv`` and pick those positions. The label is the value of the file's
    ``key=value`` folder (or the file name without extension when ``label_from='file'``).
    A file without a date or close column raises ``ValueError``. Values spanning lines
    are not supported (price exports have none).
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
           .text(path)
           .select(F.col("value"), F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("pos")))
    heads = (raw.where(F.col("block") == 0).groupBy("file")
             .agg(F.min_by(F.struct("pos", "value"), "pos").alias("h"))
             .select("file", F.col("h.pos").alias("head_pos"),
                     F.regexp_replace(F.col("h.value"), "^" + BOM, "").alias("header")))
    width_row = heads.agg(F.max(F.size(F.split("header", ",", -1)))).first()
    width = int(width_row[0]) if width_row and width_row[0] else 0
    if width == 0:
        return spark.createDataFrame([], "label string, date date, close double")
    names = _names(F.col("header"), width)
    date_idx, close_idx = header_columns(names)
    files = heads.select("file", "head_pos", date_idx.alias("date_idx"),
                         close_idx.alias("close_idx"), "header")
    bad = files.where(F.col("date_idx").isNull() | F.col("close_idx").isNull()).select(
        "file", "header", F.col("date_idx").isNull().alias("no_date")).first()
    if bad is not None:
        missing = "date" if bad["no_date"] else "close"
        raise ValueError(f"price file lacks a {missing} column: {bad['file']} ({bad['header']})")
    side, _ = broadcast_if_small(files.drop("header"))
    body = raw.join(side, on="file").where(
        ~((F.col("block") == 0) & (F.col("pos") == F.col("head_pos"))) & (F.col("value") != ""))
    fields = _names(F.col("value"), width)
    date_text = F.get(fields, F.col("date_idx"))
    label = (F.regexp_extract("file", r"/[^/=]+=([^/]*)/[^/]*\z", 1) if label_from == "folder"
             else F.regexp_extract("file", r"([^/]*?)(\.[^./]*)?\z", 1))
    # The file path is URL-encoded; a folder's value was escaped once more when it was written.
    label = _decoded(_decoded(label)) if label_from == "folder" else _decoded(label)
    return body.select(
        label.alias("label"),
        F.coalesce(F.try_to_date(date_text, "yyyy-M-d"),
                   F.to_date(F.try_to_timestamp(date_text))).alias("date"),
        F.get(fields, F.col("close_idx")).try_cast("double").alias("close"))
