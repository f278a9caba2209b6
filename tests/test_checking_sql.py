"""Each job that has checking SQL beside its code must return the same rows as DuckDB.

The SQL states the job's result independently, over the same landed tables registered as
views; rows are compared as multisets with doubles to nine significant digits.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from ledgerlake import jobs
from tests.rows import diff, duck, multiset

SQL_FILES = sorted((Path(__file__).parent.parent / "ledgerlake").rglob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_checking_sql(spark, data_dir, sql_file, scale):
    root = f"{data_dir}/{scale}"
    job = getattr(jobs, sql_file.stem)
    df = job(spark, root)
    got = multiset(df.collect())
    cols, expected_rows = duck(root, sql_file.read_text())
    assert df.columns == cols
    expected = multiset(expected_rows)
    assert got == expected, diff(got, expected)
