"""Distances between sources: against the plain SQL statement, and in block products of many sources."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from cumulus.llm import divergence

DOCS = "text string, lang string, source string, value string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["Oak", "élan", "oak", "ash", "bay", "fir", "yew", "elm"]
    out = [(" ".join(rng.choices(words, range(1, 9), k=rng.randint(0, 12))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), "clash")
           for _ in range(700)]
    return out + [(None, "en", "empty", None), ("12 34", "en", "digits", None), ("rare words", "xx", "a", None), ("", "xx", "b", None),
                  ("oak " * 30_000, "en", "long", None)] + [("oak-ash", "en", "copies", None)] * 60


def test_equals_the_statement(spark, rows):
    got = divergence.source_divergence(spark.createDataFrame(rows, DOCS)).collect()
    with duckdb.connect() as db:
        db.execute("CREATE TABLE documents (text VARCHAR, lang VARCHAR, source VARCHAR, value VARCHAR)")
        db.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", rows)
        want = db.execute(divergence.STATEMENT).fetchall()
    assert sorted(map(tuple, got)) == sorted(want)
    assert ("xx", "a", "pair", "b", 0, 1) in want


def test_products_over_many_sources():
    rng = np.random.default_rng(2)
    counts = rng.poisson(rng.exponential(3, (150, 1)), (150, 70)).astype(np.int64)
    counts[0] *= 10**9
    totals = counts.sum(0)
    price = np.array([[1 + 10**9 * (int(c) + 5) // (int(n) + 5 * 150) for c, n in zip(row, totals)] for row in counts])
    want = np.abs(price[:, :, None] - price[:, None, :]).sum(0)
    assert (divergence.distances(counts, totals, 150) == want).all()


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).collect() == []
