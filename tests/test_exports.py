"""One run exports every request's result; what it lists is what the files hold."""

from __future__ import annotations

import csv
from pathlib import Path

from pyspark.sql import functions as F

from ledgerlake import jobs


def test_every_answered_request_is_exported(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    listed = jobs.export_all_results(spark, root, scratch)
    # Macro results are audited as one row per value, and exported as one per country.
    other = F.col("tool").isin("indicator_series", "compare_assets")
    sizes = lambda df: sorted(map(tuple, df.where(~other).select("request_id", "tool", "n_rows").collect()))
    assert sizes(listed) == sizes(jobs.request_status(spark, root).where("status = 'ok'"))
    wide = {r.request_id: r.n_rows for r in jobs.indicator_wide(spark, root).groupBy("request_id").agg(
        F.countDistinct("country").alias("n_rows")).collect()}
    assert {r.request_id: r.n_rows for r in listed.where("tool = 'indicator_series'").collect()} == wide
