"""Streams and merges: a stop and restart gives the same table as one batch run."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from ledgerlake.operators import curated
from ledgerlake.sources.tables import read_stream, read_table
from ledgerlake.streaming import bar_upsert
from ledgerlake.streaming import jobs as stream_jobs
from tests import build

CUT = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)


def _split(src: str, name: str, col: str, cut, folder: str) -> list[str]:
    """Two landed files of one table: rows before ``cut`` and the rest."""
    t = pq.read_table(src)
    early = pc.less(t[col], cut)
    paths = [os.path.join(folder, f"{name}_1.parquet"), os.path.join(folder, f"{name}_2.parquet")]
    pq.write_table(t.filter(early), paths[0])
    pq.write_table(t.filter(pc.invert(early)), paths[1])
    return paths


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_bar_stream_restart_does_not_double_count(spark, data_dir, scratch):
    src = f"{data_dir}/odd/daily_bars.parquet"
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing", "daily_bars.parquet")
    os.makedirs(staged)
    os.makedirs(landing)
    root = os.path.dirname(landing)
    # A neighbour whose name begins alike holds other columns and must not be read.
    pq.write_table(pa.table({"other": [1]}), os.path.join(root, "daily_bars_old.parquet"))
    first, second = _split(src, "daily_bars", "landed_at", CUT, staged)
    table, state = os.path.join(scratch, "table"), os.path.join(scratch, "state")

    def run():
        stream = read_stream(spark, root, "daily_bars", max_files_per_trigger=1)
        bar_upsert.upsert_stream(stream, bar_upsert.BARS, table, state)

    os.rename(first, os.path.join(landing, os.path.basename(first)))
    run()
    os.rename(second, os.path.join(landing, os.path.basename(second)))
    run()
    run()                                      # finds nothing new
    # A stop after the table's commit, before the stream's own: the last batch comes again.
    last = max(os.path.basename(p) for p in glob.glob(f"{state}/commits/[0-9]*"))
    os.remove(f"{state}/commits/{last}")
    os.remove(f"{state}/commits/.{last}.crc")
    run()
    got = bar_upsert.current_table(spark, table)
    exp = curated.current_bars(read_table(spark, f"{data_dir}/odd", "daily_bars")).select(
        *curated.BAR_COLUMNS)
    assert _rows(got) == _rows(exp)


def test_statement_stream_equals_the_ingest(spark, data_dir, scratch):
    landing = os.path.join(scratch, "landing", "fin_statements.parquet")
    os.makedirs(landing)
    table, state = os.path.join(scratch, "table"), os.path.join(scratch, "state")
    for f in _split(f"{data_dir}/odd/fin_statements.parquet", "fin_statements", "announce_date",
                    dt.date(2022, 1, 1), scratch):
        os.rename(f, os.path.join(landing, os.path.basename(f)))
        bar_upsert.upsert_stream(read_stream(spark, os.path.dirname(landing), "fin_statements"),
                                 bar_upsert.STATEMENTS, table, state)
    exp = curated.statements(read_table(spark, f"{data_dir}/odd", "fin_statements"))
    assert _rows(bar_upsert.current_table(spark, table, bar_upsert.STATEMENTS)) == _rows(
        exp.select(*curated.STATEMENT_COLUMNS))


def test_minute_stream_restart(spark, data_dir, scratch):
    src = f"{data_dir}/odd/cb_minute_bars.parquet"
    landing = os.path.join(scratch, "landing", "cb_minute_bars.parquet")
    os.makedirs(landing)
    first, second = _split(src, "cb_minute_bars", "symbol", "sh11", scratch)
    table, state = os.path.join(scratch, "table"), os.path.join(scratch, "state")
    for f in (first, second):
        os.rename(f, os.path.join(landing, os.path.basename(f)))
        stream_jobs.run(stream_jobs.minute_updates(read_stream(
            spark, os.path.dirname(landing), "cb_minute_bars")),
                        table, state)
    got = stream_jobs.daily_from_minutes(stream_jobs.minute_table(spark, table))
    exp = stream_jobs.daily_from_minutes(curated.minute_bars(
        read_table(spark, f"{data_dir}/odd", "cb_minute_bars")))
    assert _rows(got) == _rows(exp)


def test_bar_upsert_resumes_after_stop(spark, data_dir, scratch):
    bars = read_table(spark, f"{data_dir}/odd", "daily_bars")
    table = os.path.join(scratch, "curated")
    # A run that stopped after its first two batches, then a rerun of the whole plan.
    bar_upsert.upsert_batches(spark, bars, table, ["2010-01-01T00:00:00", "2016-01-01T00:00:00"])
    done = bar_upsert.upsert_batches(
        spark, bars, table, ["2010-01-01T00:00:00", "2016-01-01T00:00:00", "2021-06-01T00:00:00",
                             None])
    got = bar_upsert.current_table(spark, table)
    exp = curated.current_bars(bars).select(*curated.BAR_COLUMNS)
    assert _rows(got) == _rows(exp)
    # Nothing is merged twice when the finished plan runs again.
    assert bar_upsert.upsert_batches(spark, bars, table, [None]) == done


def test_bar_upsert_merges_what_lands_after_a_finished_run(spark, scratch):
    table = os.path.join(scratch, "curated")
    empty = ["2001-01-01T00:00:00"]
    bars = [build.bar("sh600000", "2024-03-01", 1.0, landed="2024-03-02T00:00:00"),
            build.bar("sh600000", "2025-03-03", 2.0, landed="2025-03-04T00:00:00")]
    now = lambda: build.table(spark, "daily_bars", bars)
    bar_upsert.upsert_batches(spark, now(), table, [*empty, None])
    # A late correction of the old year, a bar without a market, and batches without any rows.
    bars += [build.bar("sh600000", "2024-03-01", 9.0, landed="2025-03-04T00:00:00.000001"),
             build.bar("sh600001", "2024-03-01", 5.0, market="", landed="2025-03-05T00:00:00")]
    done = bar_upsert.upsert_batches(spark, now(), table, [*empty, None, "2025-06-01T00:00:00"])
    assert _rows(bar_upsert.current_table(spark, table)) == _rows(
        curated.current_bars(now()).select(*curated.BAR_COLUMNS))
    assert done.years == {"2024": 3, "2025": 2}   # only the touched year was written again
    assert done.boundary == "2025-06-01T00:00:00"
