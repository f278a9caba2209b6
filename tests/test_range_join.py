"""Ranges joined by blocks of days, against a comparison of every pair."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerlake.plans import range_join


def test_join_by_blocks_equals_a_plain_range_join(spark):
    r = random.Random(4)
    day = lambda: dt.date(1969, 1, 1) + dt.timedelta(r.choice([r.randrange(900), r.randrange(21000)]))
    ranges = [(i, day(), day()) for i in range(400)] + [(400, None, day()), (401, day(), None)]
    ranges += [(402 + i, d, d) for i, d in enumerate(day() for _ in range(20))]
    points = [(day(), float(i)) for i in range(800)] + [(None, -1.0)]
    asked = spark.createDataFrame(ranges, "request_id long, start date, end date")
    rows = spark.createDataFrame(points, "date date, value double")
    got = [(x["request_id"], x["date"], x["value"]) for x in range_join.join_by_blocks(asked, rows, "date").collect()]
    want = [(i, d, v) for i, a, b in ranges if a and b for d, v in points if d and a <= d <= b]
    assert sorted(got) == sorted(want) and len(want) > 1000


def test_a_long_range_meets_few_blocks(spark):
    whole = spark.createDataFrame([(dt.date(2005, 1, 3), dt.date(2026, 6, 30))], "a date, b date").select(
        F.explode(range_join.covering_blocks(F.col("a"), F.col("b"))).alias("x")).select("x.*").collect()
    assert sum(x["days"] for x in whole) == (dt.date(2026, 7, 1) - dt.date(2005, 1, 3)).days
    assert len(whole) < 15 + 3 * 14
