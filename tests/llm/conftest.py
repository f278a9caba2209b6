"""Rows the tests build themselves."""

from __future__ import annotations

import random

import pytest


@pytest.fixture()
def make_docs(spark):
    """Documents from texts, with an extra column named like an operator's own columns."""
    def make(texts, start=0):
        rows = [(start + i, t, "en", f"s{i % 3}", len(t or ""), i) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, n long")
    return make


@pytest.fixture()
def prose():
    """Invented words in random order; the same seed gives the same text."""
    def make(n, seed, words=400):
        r = random.Random(seed)
        return " ".join(f"w{r.randrange(words)}" for _ in range(n))
    return make
