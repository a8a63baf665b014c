"""Periodic runs against a plain search, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from cumulus.llm.periodic import find_runs, periodic_runs, run_digests


def plain_runs(words, least):
    """{(start, end): smallest period} by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, 2 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return found


@pytest.mark.parametrize("least", [2, 7, 12])
def test_runs_equal_a_plain_search(least):
    rng = random.Random(least)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(0, 6)):
            n, kinds = rng.choice([0, 1, 5, 12, 13, 40, 120]), rng.choice([1, 2, 3, 50])
            words = [rng.randrange(kinds) for _ in range(n)]
            if n and rng.random() < 0.6:
                begin, period = rng.randrange(n), rng.randint(1, 1 + n // 3)
                words[begin:] = [words[begin + k % period] if begin + k % period < n else 7 for k in range(n - begin)]
            texts.append(words)
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        got = find_runs(np.array([w for t in texts for w in t], np.int64), first, least)
        want = [(k, first[k] + a, b - a, q) for k, t in enumerate(texts) for (a, b), q in plain_runs(t, least).items()]
        assert sorted(zip(*(x.tolist() for x in got))) == sorted(want)


def test_runs_of_odd_rows(spark):
    texts = ["la " * 40, "a b c " * 4 + "d", "x " + "a b " * 6 + "c c c", None, "", " \n\t", "one", "é\x0bé " * 7, "A a " * 6, "same", "same",
             "w " * 3000 + "end"]
    rows = [(None if k == 5 else k // 2, t, "clash") for k, t in enumerate(texts)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    want = []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = sorted((a, q, b - a) for (a, b), q in plain_runs(words, 12).items())
        gone = {k for a, q, n in runs for k in range(a + q, a + n)}
        want.append((doc_id, len(words), [(a, n, q) for a, q, n in runs], " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    line = run_digests(found).where("doc_id = 0").orderBy("n_runs", "length").collect()[0]
    assert line[:6] == (0, 1, 0, 12, 3, 4000)
    assert line.runs_sha256 == hashlib.sha256(b"0,12,3\n").hexdigest()
    assert line.collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    nothing = run_digests(found).where("doc_id = 3").first()
    assert nothing[1:6] in [(0, None, None, None, None), (1, 0, 14, 1, 14000)]


def test_no_documents(spark):
    assert run_digests(periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
