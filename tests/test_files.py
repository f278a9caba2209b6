"""CSV export and import: exact round trip, byte-order mark, quoting, differing headers."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import re

import pytest

from ledgerlake import jobs
from ledgerlake.sources import csv_files


def test_write_csv_round_trip(spark, scratch):
    rows = [(1, "sh600000", dt.date(2024, 1, 2), 10.5, None, "a,b"),
            (1, "sh600000", dt.date(2024, 1, 3), 1e7, 2.0, ' "q" '),
            (2, "00700", dt.date(2024, 1, 2), 0.1, 3.0, ""),
            (3, "x", dt.date(2024, 1, 2), -1.0, 4.0, "  lead and trail  ")]
    df = spark.createDataFrame(rows, "request_id bigint, symbol string, trade_date date, "
                                     "close double, volume double, note string")
    out = os.path.join(scratch, "export")
    csv_files.write_csv(df, out, order=["trade_date"])
    csv_files.write_csv(df, out, order=["trade_date"])          # replaces, never appends
    back = csv_files.read_csv_text(spark, out, ["symbol", "trade_date", "close", "volume",
                                                "note"])
    got = sorted(tuple(r) for r in back.collect())
    assert len(got) == len(rows)
    assert (1, "sh600000", "2024-01-03", "1.0E7", "2.0", ' "q" ') in got
    # An empty string is written empty, like NULL, and reads back as NULL.
    assert (2, "00700", "2024-01-02", "0.1", "3.0", None) in got
    assert (3, "x", "2024-01-02", "-1.0", "4.0", "  lead and trail  ") in got
    assert (1, "sh600000", "2024-01-02", "10.5", None, "a,b") in got
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "request_id=*")))
    assert folders == ["request_id=1", "request_id=2", "request_id=3"]
    for f in glob.glob(os.path.join(out, "request_id=*", "*.csv")):
        with open(f, "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"


def test_write_csv_of_nothing_reads_back_empty(spark, scratch):
    df = spark.createDataFrame([], "request_id bigint, symbol string, close double")
    out = os.path.join(scratch, "empty")
    csv_files.write_csv(df, out)
    assert csv_files.read_csv_text(spark, out, ["symbol", "close"]).count() == 0


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_price_csv_differing_headers(spark, scratch):
    root = os.path.join(scratch, "prices")
    _write(f"{root}/label=AAA/part-0.csv", "﻿Date,Open,Close\n2024-01-02,1,2\n2024-1-3,1,3\n")
    _write(f"{root}/label=BBB/part-0.csv", "日期,trade_date,收盘,x\nq,2024-01-02,5.5,\n")
    _write(f"{root}/label=CCC/part-0.csv", "date,Close 000660.KS,Open 000660.KS\n"
                                           "2024-01-02,7,6\n")
    got = sorted(tuple(r) for r in csv_files.read_price_csv(spark, root).collect())
    assert got == [("AAA", dt.date(2024, 1, 2), 2.0), ("AAA", dt.date(2024, 1, 3), 3.0),
                   ("BBB", dt.date(2024, 1, 2), 5.5), ("CCC", dt.date(2024, 1, 2), 7.0)]


def test_read_price_csv_rejects_file_without_close(spark, scratch):
    root = os.path.join(scratch, "bad")
    _write(f"{root}/label=AAA/part-0.csv", "date,open\n2024-01-02,1\n")
    with pytest.raises(ValueError, match="close"):
        csv_files.read_price_csv(spark, root)


def test_read_price_csv_with_files_split_across_tasks(spark, scratch):
    root = os.path.join(scratch, "split")
    lines = "".join(f"2024-01-{d:02d},{d}.5\n" for d in range(1, 29))
    _write(f"{root}/label=AAA/part-0.csv", "Date,Close\n" + lines)
    _write(f"{root}/label=BBB/part-0.csv", "close,trade_date\n7.0,2024-02-01\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = csv_files.read_price_csv(spark, root)
        assert got.rdd.getNumPartitions() > 2
        rows = sorted(tuple(r) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert rows == sorted([("AAA", dt.date(2024, 1, d), d + 0.5) for d in range(1, 29)]
                          + [("BBB", dt.date(2024, 2, 1), 7.0)])


def test_labels_keep_signs_and_escapes(spark, scratch):
    rows = spark.createDataFrame([("A+B", "2025-01-02", 1.0), ("C:D", "2025-01-02", 2.0),
                                  ("5%41", "2025-01-02", 3.0)], "label string, date string, close double")
    rows.write.mode("overwrite").partitionBy("label").option("header", True).csv(scratch)
    got = {r["label"]: r["close"] for r in csv_files.read_price_csv(spark, scratch).collect()}
    assert got == {"A+B": 1.0, "C:D": 2.0, "5%41": 3.0}


def test_wide_tables_have_their_own_columns(spark, scratch):
    headers = spark.createDataFrame([(1, ["Open A", 'Close "A", x']), (2, ["YR2020"]), (3, ["empty"])],
                                    "request_id bigint, headers array<string>")
    rows = spark.createDataFrame(
        [(1, "2024-01-03", [1.5, None]), (1, "2024-01-02", [1e7, 2.0]), (2, "a,b", [None])],
        "request_id bigint, country string, values array<double>")
    csv_files.write_wide_csv(rows, headers, scratch, "country")
    csv_files.write_wide_csv(rows, headers, scratch, "country")          # replaces, never appends
    got = {}
    for f in glob.glob(f"{scratch}/request_id=*/part-*"):
        with open(f, encoding="utf-8", newline="") as fh:
            got.setdefault(os.path.basename(os.path.dirname(f)), []).append(fh.read())
    assert got == {
        "request_id=1": ['﻿country,Open A,"Close ""A"", x"\n2024-01-02,1.0E7,2.0\n2024-01-03,1.5,\n'],
        "request_id=2": ['﻿country,YR2020\n"a,b",\n'], "request_id=3": ["﻿country,empty\n"]}


@pytest.mark.parametrize("job,key", [("quotes_wide_table", "trade_date"), ("indicator_wide_table", "country")])
def test_exported_wide_tables_hold_the_returned_rows(spark, data_dir, scratch, job, key):
    rows = getattr(jobs, job)(spark, f"{data_dir}/odd", scratch).collect()
    want = {(r["request_id"], str(r[key])): dict(zip(r["headers"], r["values"])) for r in rows}
    got, folders = {}, glob.glob(f"{scratch}/csv/request_id=*/part-*")
    for f in folders:
        request = int(re.search("request_id=([0-9]+)", f)[1])
        with open(f, encoding="utf-8-sig", newline="") as fh:
            for line in csv.DictReader(fh):
                name = line.pop(key)
                got[request, name] = {h: float(v) if v else None for h, v in line.items()}
    assert got == want and len(want) == len(rows)
    assert len(folders) >= len({r["request_id"] for r in rows})
