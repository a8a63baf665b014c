"""Corpus operators against brute-force versions on small, partly odd rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm import (contamination, language, licences, mixing, near_text, near_vectors, quality,
                         repeats, sharding, toxicity)

DOCS = "doc_id long, text string, lang string, source string, size string"
WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi") for b in ("ru", "sa", "te") for c in ("n", "x", "", "q")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Copies, near copies, shared passages, periodic, very long, short, empty and null texts."""
    rng = random.Random(5)
    base = [prose(rng, rng.randint(20, 90)) for _ in range(40)]
    texts = base + base[:6] * 3
    for t in base[6:14]:
        words = t.split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [f"{prose(rng, 12)} {base[20][40:160]} {prose(rng, 12)}" for _ in range(6)]
    texts += ["the " * 80, "the " * 81, "", None, "!!", "one", "one", "Äé ß", prose(rng, 4000)]
    return [(i, t, None if i % 9 == 0 else "xx", [None, "a", "b", "c"][i % 4], "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, DOCS)


@pytest.mark.parametrize("length", [24, 60])
def test_repeated_strings(docs, corpus, length):
    data = {i: (t or "").encode() for i, t, *_ in corpus}
    uses = Counter(b[p:p + length] for b in data.values() for p in range(len(b) - length + 1))
    want = {}
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - length + 1):
            if uses[b[p:p + length]] > 1:
                gone[p:p + length] = True
        if gone.any():
            kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
            want[i] = (gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum(), hashlib.sha256(kept).hexdigest(), kept)
    got = {r.doc_id: (r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in repeats.without_repeats(docs, length).collect()}
    assert got == want


def test_repeated_strings_under_unusual_ids(spark):
    """Rows without doc_id, or with one that other rows have too, are texts of their own."""
    rng = random.Random(7)
    a, b, c = (prose(rng, 40) for _ in range(3))
    rows = [(1, a), (1, a), (1, b), (None, c + b[:90]), (None, c), (None, None), (2, prose(rng, 40))]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 60).collect()
    want = [(1, b""), (1, b""), (1, b[90:].encode()), (None, b""), (None, b"")]
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in got) == sorted((i or 0, kept) for i, kept in want)


def test_a_text_in_pieces_is_cut_alike(spark, monkeypatch):
    rng = random.Random(1)
    shared = prose(rng, 60)
    text = prose(rng, 900) + shared + prose(rng, 900)
    df = spark.createDataFrame([(1, text), (2, shared)], "doc_id long, text string")
    whole = repeats.without_repeats(df, 100).select("doc_id", "kept_sha256").orderBy("doc_id").collect()
    batches = [r for r in repeats._pieces(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]), 100)]
    assert len(batches) == 1 and [r.doc_id for r in whole] == [1, 2]
    monkeypatch.setattr(repeats, "PIECE", 1000)
    data = np.frombuffer(text.encode(), np.uint8)
    pieces = list(repeats._pieces(data, np.array([0, len(data)]), 100))
    starts = [s + p for s, piece, _ in pieces for p in range(len(piece) - 99)]
    assert len(pieces) > 3 and starts == list(range(len(data) - 99))


def test_near_duplicates(docs, corpus):
    sets = {}
    for i, t, *_ in corpus:
        w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {i: {j for j in sets if j != i and sets[i] & sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    group = {i: i for i in sets}
    for _ in sets:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in sets}
    got = {r.doc_id: (r.n_links, r.group_id) for r in near_text.near_duplicates(docs).collect()}
    assert got == {i: (len(links[i]), group[i]) for i in sets}
    kept = near_text.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in sets if group[i] == i}


def test_hot_group_meets_in_blocks(spark):
    """300 near copies cut into parts of 40 still find every link once."""
    from cumulus.llm.graph import each_block, linked_members, paired_blocks
    def all_linked(rows):
        part = rows["part"].to_numpy()
        linked = ~np.eye(len(rows), dtype=bool)
        if rows["lo"].iloc[0] != rows["hi"].iloc[0]:
            linked &= part[:, None] != part[None, :]
        return linked_members(rows["id"].to_numpy(), np.ones(len(rows)), linked)
    members = spark.range(300).select(F.lit(7).cast("long").alias("grp"), "id")
    found = paired_blocks(members, members.select("id"), 40).mapInPandas(each_block(all_linked), "a long, b long, n long")
    assert {r.n for r in found.groupBy("a").agg(F.sum("n").alias("n")).collect()} == {299}


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:10] + rng.normal(size=(10, 16)) * 0.02, base[:5], base[:3] * 2])
    rows = [(i, [float(a) for a in v]) for i, v in enumerate(x)]
    rows += [(90, None), (91, [0.0] * 16), (92, [None] + [1.0] * 15), (93, [float("nan")] * 16), (94, [1.0])]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    alike = u @ u.T >= 0.95
    n = alike.sum(axis=1) - 1
    assert sum(got[i].n_links for i in range(len(x))) >= 0.9 * n.sum() and all(got[i].n_links <= n[i] for i in range(len(x)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(90, 95))


def test_near_vectors_in_a_dense_group(spark):
    """A third of the vectors lie close together; their links are found like those of lone pairs."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 64))
    x[:500] = x[0] + rng.normal(size=(500, 64)) * 0.2
    x[500:600] = x[600:700] + rng.normal(size=(100, 64)) * 0.2
    rows = [(i, [float(a) for a in v]) for i, v in enumerate(x)]
    got = {r.vec_id: r.n_links for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    n = (u @ u.T >= 0.95).sum(axis=1) - 1
    for part in (range(500), range(500, 1500)):
        assert 0.95 * n[part].sum() <= sum(got[i] for i in part) <= n[part].sum()


@pytest.mark.parametrize("common", [0.26, 0.67, 0.8, 0.97])
def test_near_vectors_with_a_common_direction(spark, common):
    """Links are found whatever part of their direction all vectors share."""
    rng = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    x = unit(common**0.5 * unit(rng.normal(size=64)) + (1 - common)**0.5 * unit(rng.normal(size=(1000, 64))))
    x[500:] = unit(x[:500] + 0.3 * unit(rng.normal(size=(500, 64))))
    rows = [(i, [float(a) for a in v]) for i, v in enumerate(x)]
    got = {r.vec_id: r.n_links for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    n = (x @ x.T >= 0.95).sum(axis=1) - 1
    assert n.sum() >= 900 and 0.95 * n.sum() <= sum(got.values()) <= n.sum()


def test_shards_are_even_and_reproducible(docs, corpus):
    for n in (1, 2, 3, 97, 1000):
        assert sorted(sharding.permuted(np.arange(n), n, 4)) == list(range(n))
    rows = sharding.sharded(docs, 7).collect()
    assert sorted((r.shard, r.slot) for r in rows) == sorted((p % 7, p // 7) for p in range(len(corpus)))
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in sharding.sharded(docs.repartition(5), 7).collect()}


def test_contamination(spark, docs, corpus):
    items = [("a", corpus[3][1]), ("b", "one"), ("b", corpus[4][1][:90]), (None, corpus[5][1]), ("c", None), ("d", "?")]
    find = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    windows = defaultdict(set)
    for name, t in items:
        w = find(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k:k + 13])].add(name)
    want = {}
    for i, t, *_ in corpus:
        w, hit, names = find(t), set(), set()
        for p in windows:
            for k in range(len(w) - len(p) + 1):
                if tuple(w[k:k + len(p)]) == p:
                    hit |= set(range(k, k + len(p)))
                    names |= windows[p]
        want[i] = (len(w), len(hit), sorted(names - {None}), 0 < len(hit) and 20 * len(hit) >= len(w))
    table = spark.createDataFrame(items, "item_id string, text string")
    for block in (contamination.BLOCK_WORDS, 20):
        got = contamination.marked(docs, table, block_words=block).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == want


def test_mix_reaches_its_targets(spark, docs, corpus):
    assert mixing.quotas({"a": 100, "b": 100, None: 100}) == pytest.approx({"a": 200, "b": 250 / 3, None: 500 / 3})
    flow = mixing.min_cost_flow({("a",): 10, ("a", "b"): 10}, {"a": 15, "b": 8})
    assert flow[("a",), "a"] + flow[("a", "b"), "a"] == 15 and flow[("a", "b"), "b"] == 8
    rows = mixing.mixed(docs.withColumn("sources", F.array("source"))).collect()
    assert len(rows) == len(corpus) and all(0 <= r.copies <= 2 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].quotas[0].target) < 90  # less than one document
    assert mixing.with_copies(docs).columns == docs.columns


def test_mix_fills_the_gap_before_a_very_long_document(spark):
    rows = [(i, "w " * (20 + i % 7), ["a"]) for i in range(600)] + [(900, "w " * 9000, ["a"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>")
    for seed in range(4):
        out = mixing.mixed(docs, share=0.4, seed=seed).collect()
        assert out[0].quotas[0].target - 27 < sum(r.size * r.copies for r in out) <= out[0].quotas[0].target + 1


def test_mix_counts_repeated_rows_together(spark):
    rows = [(i, " ".join(["w"] * (20 + i % 7)), "a") for i in range(60)] + [(100 + k, "w w w", "a") for k in range(5) for _ in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("sources", F.array("source"))
    for seed in range(3):
        out = mixing.mixed(docs, seed=seed).collect()
        assert out[0].quotas[0].target - 120 < sum(r.size * r.copies for r in out) <= out[0].quotas[0].target + 1
        assert all(len({r.copies for r in out if r.doc_id == k}) == 1 for k in range(100, 105))


def test_language(spark):
    rng = random.Random(3)
    letters = {"one": "abcde", "two": "vwxyz", "three": "äöüßn"}
    rows = [(i, "".join(rng.choice(a + " ") for _ in range(60)), lang) for i in range(120) for lang, a in letters.items()]
    df = spark.createDataFrame(rows + [(900, None, None), (901, "12 !", "one"), (902, "", None)], "doc_id long, text string, lang string")
    learned = language.fit(df.where("doc_id % 2 = 0"))
    out = language.predicted(df.withColumn("score", F.lit("clash")), *learned).where("doc_id % 2 = 1 or doc_id >= 900").collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 900 else r.lang) and 0 <= r.score <= 1 for r in out)
    assert {r.lang_pred for r in language.predicted(df, *language.fit(df.limit(0))).collect()} == {"und"}


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 40) + (" nasty vile nasty" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(902, None)], "doc_id long, toxic int")
    out = {r.doc_id: r for r in toxicity.scored(docs, labels, F.col("doc_id") % 5 != 0).collect()}
    assert all(out[i].predicted == t for i, _, t in rows if i % 5 == 0) and 0 <= out[900].score <= 1 and len(out) == 802


def test_toxicity_follows_plain_kneser_ney_models(spark):
    """Ratios equal those of models computed word by word, whether evidence is looked up or joined."""
    rng = random.Random(14)
    toxic = lambda: " ".join(rng.choice(["vile nasty", "nasty", *WORDS[:6]]) for _ in range(30))
    rows = [(i, toxic() if i % 5 == 0 else prose(rng, 60), int(i % 5 == 0)) for i in range(60)]
    count, uses, after = Counter(), Counter(), Counter()
    for _, text, k in rows:
        for pair in zip([None, *text.split()], text.split()):
            count[k, pair] += 1
    distinct = {pair for _, pair in count}
    for (k, (v, w)), n in count.items():
        uses[k, w] += n
        after[k, v] += n
    before = Counter(w for _, w in distinct)
    total = [sum(n for (j, _), n in uses.items() if j == k) for k in (0, 1)]
    freed = [sum(min(n, 0.75) for (j, _), n in uses.items() if j == k) / total[k] for k in (0, 1)]
    norm = sum(before.values()) + 0.5 * len(before) + 0.5

    def likelihood(k, v, w):
        word = max(uses[k, w] - 0.75, 0) / total[k] + freed[k] * (before[w] + 0.5) / norm
        spent = [sum(min(n, 0.75) for (j, (a, _)), n in count.items() if (j, a) == (c, v)) for c in (0, 1)]
        left = max((spent[c] + toxicity.STRENGTH) / (after[c, v] + toxicity.STRENGTH) for c in (0, 1))
        return word if left == 1 else left * word + (1 - left) * max(count[k, (v, w)] - 0.75, 0) / (after[k, v] - spent[k])

    asked = [(100, toxic()), (101, prose(rng, 30) + " nasty vile unheard"), (101, "vile nasty"), (None, "nasty"), (102, None), (103, "unheard of")]
    want = []
    for i, text in asked:
        words = (text or "").split()
        share = toxicity.SHARE
        logs = [np.log(1 - share + share * likelihood(1, v, w) / likelihood(0, v, w)) for v, w in zip([None, *words], words)]
        want.append((i or 0, sum(logs) / max(1, len(words))))
    pairs = toxicity.pair_counts(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert pairs.count() == len(distinct)
    after = pairs.groupBy("prior").agg(F.max("n1").alias("most"), F.count("*").alias("n"))
    words = pairs.groupBy("word").agg(F.min("n0").alias("least"), F.count("*").alias("n"))
    plain = sorted(pairs.join(after.drop("n"), "prior").join(words.drop("n"), "word").collect())
    assert all(sorted(toxicity._with_both(pairs, after, words, n).select("word", "prior", "n0", "n1", "most", "least").collect()) == plain for n in (0, 4, 99))
    known, unknown = toxicity.evidence(pairs)
    docs = spark.createDataFrame(asked, "doc_id long, text string")
    assert sum(x for _, x in want) > 1
    for looked_up in (0, 3, 1 << 16):
        got = sorted((r.doc_id or 0, r.ratio) for r in toxicity.likelihood_ratios(docs, known, unknown, looked_up).collect())
        assert [i for i, _ in got] == [i for i, _ in sorted(want)]
        assert [x for _, x in got] == pytest.approx([x for _, x in sorted(want)], abs=1e-9)


def test_pairs_seen_once_tell_toxic_texts(spark):
    """Both texts hold the same words equally often; only their pairs, each seen once, differ."""
    rows = [(1, "one two three four", 1), (2, "four three two one", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    ratios = {r.doc_id: r.ratio for r in toxicity.likelihood_ratios(docs, *toxicity.evidence(toxicity.pair_counts(docs))).collect()}
    assert ratios[1] > 0 > ratios[2]


def test_toxicity_by_parts_of_the_evidence(spark, monkeypatch):
    """Ratios do not depend on how evidence is dealt, also for rows that come twice."""
    rng = random.Random(15)
    labelled = spark.createDataFrame([(i, prose(rng, 60), i % 2) for i in range(20)], "doc_id long, text string, toxic int")
    docs = labelled.union(labelled.limit(5)).select("doc_id", "text")
    known, unknown = toxicity.evidence(toxicity.pair_counts(labelled))
    ratios = lambda: sorted((r.doc_id, r.ratio) for r in toxicity.likelihood_ratios(docs, known, unknown, 9).collect())
    whole = ratios()
    monkeypatch.setattr(toxicity, "FEW", 0)
    parts = ratios()
    assert len(whole) == 25 and [i for i, _ in parts] == [i for i, _ in whole]
    assert [x for _, x in parts] == pytest.approx([x for _, x in whole], abs=1e-12)


def test_toxicity_stores_no_words_of_the_texts(spark, scratch):
    """What scoring leaves on disk grows with the number of texts, not with their words."""
    rng = random.Random(16)
    folders = [scratch, (spark.sparkContext.getCheckpointDir() or scratch).removeprefix("file:")]
    stored = lambda: sum(p.stat().st_size for p in {p for f in folders for p in Path(f).rglob("*")} if p.is_file())
    labelled = spark.createDataFrame([(i, prose(rng, 3000), i % 2) for i in range(60)], "doc_id long, text string, toxic int")
    known, unknown = toxicity.evidence(toxicity.pair_counts(labelled))
    before = stored()
    assert toxicity.likelihood_ratios(labelled, known, unknown, 0).count() == 60
    assert stored() - before < 60 * 3000


def test_quality_without_labels(spark):
    rng = random.Random(6)
    good = [" ".join(prose(rng, 8).capitalize() + "." for _ in range(5)) for _ in range(200)]
    bad = [" ".join(w + rng.choice(["***", "&&&"]) for w in g.split()) for g in good[:40]] + [(g.split()[0] + " ") * 40 for g in good[:40]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)] + [(900, None), (901, "")], "doc_id long, text string")
    out = {r.doc_id: r.good for r in quality.assessed(df, quality.fit(df)).collect()}
    assert all(out[i] for i in range(200)) and not any(out[i] for i in range(200, 280)) and len(out) == 282
    assert quality.assessed(df.limit(0), quality.fit(df.limit(0))).count() == 0


def test_licences(spark):
    known = licences.known_licences(spark)
    text = {r.licence: r.text for r in known.collect()}
    rows = [(1, "Copyright (c) 2020 Some Name\n" + text["MIT"].upper().replace(",", " ;")), (2, text["MIT"] + " more"),
            (3, "Words.\nreleased under the MIT licence!\n"), (4, None), (5, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.licence for r in licences.licensed(df, known).collect()} == {1: "MIT", 2: None, 3: None, 4: None, 5: None}
    assert [(r.doc_id, r.notices) for r in licences.notices(df, known).collect()] == [(3, ["MIT.notice"])]


def test_licences_in_their_common_forms(spark):
    known = licences.known_licences(spark)
    text = {p.stem: p.read_text(encoding="utf-8") for p in licences.TEXTS.glob("*.txt") if ".notice" not in p.name}
    body = text["MIT"].split("\n", 1)[1]
    forms = [("MIT", body), ("MIT", "The MIT License (MIT)\n\nCopyright (c) Some Name\n" + body),
             ("MIT", "MIT License\n\nCopyright Some Name\nAll rights reserved.\n" + body), (None, "Some words\n" + body),
             ("MIT", "MIT License\n\n" + "Copyright (c) 2020 Some Name\n" * 25 + body), ("MIT", "Copyright (c) 2020 Some Name\n" * 25 + text["MIT"]),
             ("MIT", "\n" * 50000 + text["MIT"]), (None, "1 " * 50000)]
    forms += [("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Some Name\nAll rights reserved.\n\n" + text["BSD-3-Clause"])]
    forms += list(text.items())
    forms += [(name, re.sub(r"\s+", "\n", text[name])) for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "Zlib")]
    forms += [(name, textwrap.fill(text[name], width)) for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "Zlib") for width in range(40, 90, 7)]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(forms)], "doc_id long, text string")
    assert {r.doc_id: r.licence for r in licences.licensed(docs, known).collect()} == {i: name for i, (name, _) in enumerate(forms)}
    lines = "This project is licensed under the terms of the MIT license.\nSPDX-License-Identifier: MPL-2.0\nunder the MIT sun"
    docs = spark.createDataFrame([(1, lines)], "doc_id long, text string")
    assert [r.notices for r in licences.notices(docs, known).collect()] == [["MIT.notice", "MPL-2.0.notice"]]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert repeats.without_repeats(none).count() == near_text.near_duplicates(none).count() == sharding.sharded(none).count() == 0
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    assert toxicity.scored(none, labels).count() == 0 and toxicity.scored(docs, labels.limit(0)).count() == docs.count()
    assert mixing.mixed(none.withColumn("sources", F.array("source"))).count() == 0
