"""Properties: results do not depend on partitioning, and a batch equals its requests."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.operators import curated, prices
from ledgerlake.sources.tables import read_table


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_current_bars_ignore_partitioning(spark, data_dir, parts):
    raw = read_table(spark, f"{data_dir}/odd", "daily_bars")
    base = _rows(curated.current_bars(raw))
    shuffled = raw.repartition(parts, F.rand(seed=parts))
    assert _rows(curated.current_bars(shuffled)) == base


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=4, unique=True))
def test_batch_equals_union_of_single_requests(spark, data_dir, picks):
    root = f"{data_dir}/sf0.1"
    req = read_table(spark, root, "requests").where(F.col("tool") == "stock_history")
    ids = [r["request_id"] for r in req.select("request_id").orderBy("request_id").collect()]
    chosen = sorted({ids[p % len(ids)] for p in picks})
    bars = read_table(spark, root, "daily_bars")
    batch = prices.stock_history(req.where(F.col("request_id").isin(*chosen)), bars)
    single = Counter()
    for i in chosen:
        single += _rows(prices.stock_history(req.where(F.col("request_id") == i), bars))
    assert _rows(batch) == single
    assert sum(single.values()) == batch.count()
