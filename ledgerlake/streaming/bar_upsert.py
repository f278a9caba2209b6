"""Merge landed batches, or a stream's micro-batches, into a versioned curated table.

Each merge takes the landings whose ``landed_at`` lies in (last boundary, new boundary], folds
them into the stored bars of the trade years they touch, and writes those years to a new version
folder. A small commit record then names the version that holds each year (renamed into place,
which is atomic on HDFS and local file systems). Only committed years are ever read, so a merge
that stopped half way leaves nothing visible, and a committed boundary is never merged again.

Folding is the curated tie rule applied to the stored bar and the batch's landings
together: max over (landed_at, close, volume, open, high, low, adj_factor) is associative,
and landings add up, so any sequence of boundaries ends at the same table as one full run.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import curated

COMMITS = "_commits"
STORED = ("symbol string, feed string, trade_date date, market string, asset_class string, "
          "open double, high double, low double, close double, volume double, "
          "adj_factor double, landed_at timestamp, n_landings long")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


@dataclass(frozen=True)
class Commit:
    """One committed state: its number, the latest landing merged and each year's version."""

    version: int = 0
    boundary: str | None = None
    years: dict[str, int] = field(default_factory=dict)


def last_commit(spark: SparkSession, table: str) -> Commit:
    """The newest commit; an empty one for a new table."""
    fs, _, jvm = _fs(spark, table)
    d = jvm.org.apache.hadoop.fs.Path(f"{table}/{COMMITS}")
    names = [st.getPath() for st in fs.listStatus(d)] if fs.exists(d) else []
    names = [p for p in names if p.getName().endswith(".json")]
    if not names:
        return Commit()
    stream = fs.open(max(names, key=lambda p: p.getName()))
    try:
        return Commit(**json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def _commit(spark: SparkSession, table: str, commit: Commit) -> None:
    fs, _, jvm = _fs(spark, table)
    Path = jvm.org.apache.hadoop.fs.Path
    tmp = Path(f"{table}/{COMMITS}/.{commit.version:010d}.json.tmp")
    final = Path(f"{table}/{COMMITS}/{commit.version:010d}.json")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(json.dumps(asdict(commit)).encode()))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not commit version {commit.version} of {table}")


@dataclass(frozen=True)
class CuratedTable:
    """What a versioned table holds: its columns, the date whose year it is stored by, and how
    stored rows and new landings become one table."""

    schema: str
    date: str
    merge: Callable[[DataFrame, DataFrame], DataFrame]

    @property
    def year(self) -> Column:
        return F.coalesce(F.year(self.date), F.lit(0))


def read_years(spark: SparkSession, table: str, years: dict[str, int], schema: str = STORED) -> DataFrame:
    """The stored rows of the given years, each from the version that holds it."""
    paths = [f"{table}/v={v}/trade_year={y}" for y, v in sorted(years.items())]
    reader = spark.read.schema(schema)
    return reader.parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge(stored: DataFrame, landings: DataFrame) -> DataFrame:
    """The curated table after folding ``landings`` into ``stored``."""
    fresh = curated.current_bars(landings)
    both = stored.select(*curated.BAR_COLUMNS).unionByName(fresh.select(*curated.BAR_COLUMNS))
    out = both.groupBy(*curated.BAR_KEY).agg(
        curated.bar_winner().alias("w"), F.sum("n_landings").alias("n_landings"))
    return out.select(*curated.BAR_KEY, *[F.col(f"w.{c}").alias(c) for c in
                      ["market", "asset_class", "open", "high", "low", "close", "volume",
                       "adj_factor", "landed_at"]], "n_landings")


def merge_statements(stored: DataFrame, landings: DataFrame) -> DataFrame:
    """The statement table after folding ``landings`` into ``stored``."""
    both = stored.unionByName(curated.statements(landings).select(*curated.STATEMENT_COLUMNS))
    out = both.groupBy(*curated.STATEMENT_KEY).agg(
        curated.statement_winner().alias("w"), F.sum("n_versions").alias("n_versions"))
    return out.select(*curated.STATEMENT_KEY, "w.value", "w.announce_date", "n_versions")


BARS = CuratedTable(STORED, "trade_date", merge)
STATEMENTS = CuratedTable(
    "symbol string, report_type string, report_date date, item string, value double, announce_date date, "
    "n_versions long", "report_date", merge_statements)


def fold(kind: CuratedTable, table: str, done: Commit, rows: DataFrame, years: set[str], boundary: str) -> Commit:
    """Write the given years anew with ``rows`` merged into them, and commit ``boundary``."""
    spark, version = rows.sparkSession, done.version + 1
    if years:
        stored = read_years(spark, table, {y: v for y, v in done.years.items() if y in years}, kind.schema)
        (kind.merge(stored, rows).withColumn("trade_year", kind.year)
         .repartitionByRange("trade_year", "symbol")
         .write.mode("overwrite").partitionBy("trade_year").parquet(f"{table}/v={version}"))
    done = Commit(version, boundary, done.years | dict.fromkeys(years, version))
    _commit(spark, table, done)
    return done


def upsert_stream(stream: DataFrame, kind: CuratedTable, table: str, checkpoint: str) -> None:
    """Merge everything that a stream of landings holds now into the curated table, then stop.

    Each micro-batch is one commit that names its number. A batch that is replayed after a stop is
    skipped if it was committed, so no landing is lost or counted twice. Nothing but the table keeps
    state: a landing for any past day finds its row there.
    """
    def upsert(batch: DataFrame, number: int) -> None:
        done = last_commit(batch.sparkSession, table)
        if done.boundary is not None and number <= int(done.boundary):
            return
        years = {str(r[0]) for r in batch.select(kind.year).distinct().collect()}
        fold(kind, table, done, batch, years, str(number))

    query = (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _as_ts(boundary: str) -> datetime:
    return datetime.fromisoformat(boundary)


def upsert_batches(spark: SparkSession, daily_bars: DataFrame, table: str,
                   boundaries: list[str | None]) -> Commit:
    """Merge the batches cut by ``boundaries`` (ISO instants, None = all that has landed).

    Boundaries at or before the last committed one are skipped, so rerunning after a stop
    resumes where the last commit left off. An open batch commits its latest landing, so bars
    that land afterwards are merged by the next run. Returns the last commit.
    """
    done = last_commit(spark, table)
    for b in boundaries:
        if done.boundary and b and _as_ts(b) <= _as_ts(done.boundary):
            continue
        rows = daily_bars
        if done.boundary:
            rows = rows.where(F.col("landed_at") > F.to_timestamp(F.lit(done.boundary)))
        if b:
            rows = rows.where(F.col("landed_at") <= F.to_timestamp(F.lit(b)))
        latest, touched = rows.agg(
            F.date_format(F.max("landed_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
            F.collect_set(BARS.year)).first()
        if not touched and not b:
            continue
        done = fold(BARS, table, done, rows, {str(y) for y in touched}, b or latest)
    return done


def current_table(spark: SparkSession, table: str, kind: CuratedTable = BARS) -> DataFrame:
    """The table as of the last commit; empty before any row was merged."""
    return read_years(spark, table, last_commit(spark, table).years, kind.schema)
