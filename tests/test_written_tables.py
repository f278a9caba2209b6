"""Jobs that must store what they compute leave the stated tables behind."""

from __future__ import annotations

import glob
import os

from ledgerlake import jobs
from ledgerlake.operators import curated
from tests import build


def _dirs(path, pattern):
    return sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, pattern)))


def test_curated_tables_are_partitioned(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    bars = os.path.join(scratch, "bars")
    n = jobs.daily_bar_ingest(spark, root, output=bars).count()
    assert n > 0 and {"market_folder=a", "market_folder=hk", "market_folder=us"} <= set(_dirs(bars, "market_folder=*"))
    assert _dirs(bars, "market_folder=a/trade_year=*")
    stmts = os.path.join(scratch, "stmts")
    jobs.statement_ingest(spark, root, output=stmts)
    assert set(_dirs(stmts, "type_folder=*")) == {"type_folder=balance_sheet",
                                                  "type_folder=cash_flow", "type_folder=income"}
    minutes = os.path.join(scratch, "minutes")
    jobs.minute_bar_ingest(spark, root, output=minutes)
    assert _dirs(minutes, "trade_day=2026-06-*")


def test_quarantine_splits_every_row(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    out = os.path.join(scratch, "q")
    bad = jobs.bar_quarantine(spark, root, output=out).count()
    passing = spark.read.parquet(f"{out}/passing").count()
    assert bad + passing == jobs._bars(spark, root).count()


def test_answers_are_exported_per_request(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.1"
    out = os.path.join(scratch, "hist")
    rows = jobs.stock_history(spark, root, output=out)
    ids = {r["request_id"] for r in rows.select("request_id").distinct().collect()}
    assert _dirs(f"{out}/csv", "request_id=*") == sorted(f"request_id={i}" for i in ids)
    cmp_out = os.path.join(scratch, "cmp")
    summary = jobs.compare_assets(spark, root, output=cmp_out)
    status = spark.read.parquet(f"{cmp_out}/status")
    assert status.count() == jobs._read(spark, root, "requests").where(
        "tool = 'compare_assets'").count()
    assert summary.count() > 0 and glob.glob(f"{cmp_out}/csv/*.csv")


def test_an_empty_market_is_stored_as_it_is(spark, scratch):
    bars = build.table(spark, "daily_bars", [
        build.bar("sh600000", "2025-05-06", 1.0, market=""),
        build.bar("sh600001", "2025-05-06", 1.0, market=None)])
    curated.write_curated_bars(curated.current_bars(bars), scratch)
    got = {r["symbol"]: r["market"] for r in spark.read.parquet(scratch).collect()}
    assert got == {"sh600000": "", "sh600001": None}
