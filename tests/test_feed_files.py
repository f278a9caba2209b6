"""Feed files under their own headers; the rows are made up for the tests."""

from __future__ import annotations

import math
import os

import pytest

from ledgerlake.schemas import TABLES
from ledgerlake.sources import feed_files

LISTING = TABLES["cb_listing"]


def _file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_each_csv_file_is_read_by_its_own_header(spark, scratch):
    _file(scratch, "a+b c.csv", "﻿债券代码,债券简称,seq,premium_pct\r\n012345, 甲 ,1,NaN\r\n")
    _file(scratch, "b.csv", 'seq,备注,正股简称,债券代码\n2,x,"a,\r\n\n""b""",000001\n3,,,000002\n')
    _file(f"{scratch}/later", "c.csv", 'seq,备注,正股简称,债券代码\n4,x,丙,000003\n')
    _file(scratch, "empty.csv", "bond_code,seq\n")
    got = {r["seq"]: r for r in feed_files.read_feed_csv(spark, scratch, LISTING).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert (got[1]["bond_code"], got[1]["bond_name"], got[1]["premium_pct"]) == ("012345", " 甲 ", None)
    assert (got[2]["bond_code"], got[2]["stock_name"]) == ("000001", 'a,\r\n\n"b"')
    assert (got[3]["stock_name"], got[4]["stock_name"], got[4]["rating"]) == (None, "丙", None)


def test_csv_without_a_known_column_is_refused(spark, scratch):
    _file(scratch, "a.csv", "x,y\n1,2\n")
    with pytest.raises(ValueError, match="no known column"):
        feed_files.read_feed_csv(spark, scratch, LISTING)


def test_json_records_may_use_either_name(spark, scratch):
    _file(scratch, "a.json", '{"债券代码": "012345", "seq": 1, "正股简称": ""}\n'
                             '{"seq": 2, "bond_code": "000001", "premium_pct": 1.5}\n')
    got = {r["seq"]: r for r in feed_files.read_feed_json(spark, scratch, LISTING).collect()}
    assert (got[1]["bond_code"], got[1]["stock_name"]) == ("012345", "")
    assert (got[2]["bond_code"], got[2]["premium_pct"]) == ("000001", 1.5)


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_landed_feed_equals_its_rows(spark, scratch, fmt):
    rows = [("012345", "甲\r\n乙", "000001", 'a "b", c', 1.5, "AA+", math.nan, 1),
            ("000001", " x\t", None, "\\", None, None, 2.0, 2)]
    names = {c: h for h, c in feed_files.FEED_HEADERS.items()}
    out = spark.createDataFrame(rows, LISTING)
    out = out.toDF(*[names.get(c, c) for c in out.columns])
    writer = out.write.option("header", True).option("escape", '"').option("quoteAll", True)
    for option in ("ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace"):
        writer = writer.option(option, False)
    getattr(writer, fmt)(f"{scratch}/feed")
    landed = feed_files.land_feed(spark, f"{scratch}/feed", "cb_listing", fmt, f"{scratch}/landed")
    want = [tuple(None if x != x else x for x in r) for r in rows]
    assert sorted(map(tuple, landed.collect()), key=lambda r: r[-1]) == want
    assert landed.schema == LISTING
