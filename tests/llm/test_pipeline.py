"""Pipeline stages on documents with repeated and missing ids and columns named like the stages' own.

All texts are made up for the test.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from cumulus.llm.near_text import drop_near_duplicates

EXTRA = ["good", "n_words", "size", "sources", "row_number", "quality_score", "n_hit", "items", "contaminated", "copies", "quotas", "n_chars", "shard"]
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu") for b in ("ru", "sa", "ten", "x")]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = [" ".join(rng.choices(WORDS, k=60)).capitalize() + "." for _ in range(60)]
    texts += texts[:5] + [None, ""]
    ids = [None if k % 11 == 0 else k // 2 for k in range(len(texts))]
    return [(i, t, "en", "abc"[k % 3], *(f"{name} {k}" for name in EXTRA)) for k, (i, t) in enumerate(zip(ids, texts))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in EXTRA))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("b1", " ".join(WORDS))], "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_return_rows_unchanged(spark, docs, rows, folder, name, stage):
    out = stage(spark, docs, folder)
    last = name == corpus_pipeline.STAGES[-1][0]
    same = [c for c in docs.columns if not (last and c == "shard")]
    assert sorted(out.columns) == sorted([*same, "shard", "slot"] if last else same)
    got = Counter(map(tuple, out.select(*same).collect()))
    given = {row[:len(docs.columns)] if not last else row[:-1] for row in rows}
    assert set(got) <= given
    if name in ("benchmark decontamination", "sharding"):
        assert set(got) == given and set(got.values()) == {1}


def test_one_row_of_each_text_stays(spark):
    long = " ".join(WORDS)
    near = long + " end"
    rows = [(1, long, "a"), (1, "another text " + long[::-1], "b"), (1, long, "c"), (2, near, "d"), (None, long, "e"), (None, "only here", "f"), (3, None, "g"), (4, None, "h")]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, name string")).collect()
    assert sum(r.text in (long, near) for r in left) == 1
    assert {r.name for r in left if r.text not in (long, near)} == {"b", "f", "g", "h"}
