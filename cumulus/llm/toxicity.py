"""Toxicity scores from two Kneser-Ney bigram models, one of toxic and one of ordinary texts.

A text's score compares its log-likelihoods per word: as an ordinary text, and as one that takes a small share of its
words from the toxic model. Word pairs back off to the words of their class, and these to one distribution shared by both
classes: after how many different words a word occurs. After one word, both classes back off with one weight, so that
pairs never seen say as much as their second word alone.

All words and pairs of the labelled texts are counted, in tables that grow with them. What tells toxic from
ordinary texts (evidence) is joined with the texts that hold it. Two tables of fixed size only save work: the most frequent
evidence is looked up while texts are read, and a bit map (sieve) drops most words that are none.

Texts are read once for each of a few parts of the evidence, so that only one part of it, and of the words that
may be in it, is shuffled at a time. That takes more reading but far less disk.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.graph import cut
from cumulus.llm.language import held_out
from cumulus.llm.words import ODD, SLICE_BYTES, hashed_words, text_slices, word_bytes
from cumulus.session import shared_dir, shuffles_removed
from cumulus.sources.tables import read_table

DISCOUNT = 0.75
# So many more occurrences of a word are added, spread as its class's words are. Pairs after rare words
# then say little more than their second word; every pair that was seen says something.
STRENGTH = 1e5
# Toxic texts consist of ordinary words for the most part: this share of theirs comes from the toxic model.
SHARE = 0.01
LOOKED_UP = 1 << 18
SIEVE_BITS = 26
# Evidence is dealt into 2 ** PART_BITS parts by the highest bits of its keys; the sieve uses the lowest.
# Less evidence than FEW is used as one part.
PART_BITS = 3
FEW = 1 << 20
COUNTED_BYTES = 8 << 20  # of text, whose pairs are counted together before they are shuffled
PAIR_KEY = "shiftleft(prior, 21) ^ shiftrightunsigned(prior, 43) ^ word"


def _words(column, limit: int = SLICE_BYTES):
    """Per stretch of rows: hash of every word and of the one before it (a constant at a row's start), and each
    row's first word."""
    table = word_bytes()
    for begin, end, data, offsets in text_slices(column, limit):
        words, first = hashed_words(data, offsets, table)
        prior = np.concatenate([np.zeros(min(1, len(words)), np.uint64), words[:-1]])
        prior[first[:-1][first[:-1] < len(words)]] = ODD
        yield begin, end, words, prior, first


def _pair_keys(prior: np.ndarray, words: np.ndarray) -> np.ndarray:
    """``PAIR_KEY`` of every word."""
    return (prior << np.uint64(21)) ^ (prior >> np.uint64(43)) ^ words


def sieve(keys: DataFrame) -> np.ndarray:
    """Bit map of the low bits of ``key``. Its size is fixed: with very many keys it lets more others pass."""
    cells = (keys.select(F.col("key").bitwiseAND((1 << SIEVE_BITS) - 1).alias("at"))
             .groupBy(F.expr("shiftright(at, 6)").alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toArrow())
    out = np.zeros(1 << SIEVE_BITS - 6, np.int64)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return out.view(np.uint64)


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64((1 << SIEVE_BITS) - 1)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _stored(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """``df`` written to the shared folder, in less space than a checkpoint takes."""
    path = f"{shared_dir(df.sparkSession)}/{name}/{uuid4().hex}"
    df.write.option("compression", "zstd").partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of labelled documents. A sieve of their ids keeps most other texts out of the shuffle."""
    key = F.xxhash64("doc_id").alias("key")
    shared = docs.sparkSession.sparkContext.broadcast(sieve(labels.select(key)))

    def run(batches):
        for batch in batches:
            fits = _passes(shared.value, batch.column("key").to_numpy(zero_copy_only=False).view(np.uint64))
            yield batch.select(["doc_id", "text"]).filter(pa.array(fits))

    some = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", key).mapInArrow(run, "doc_id long, text string")
    return some.join(labels.hint("merge"), "doc_id").select("text", "toxic")  # labels grow with the corpus: never sent whole


def _counted(batches):
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for begin, end, words, prior, first in _words(batch.column("text"), COUNTED_BYTES):
            kind = np.repeat(toxic[begin:end], np.diff(first))
            _, at, which = np.unique(_pair_keys(prior, words), return_index=True, return_inverse=True)
            n = [np.bincount(which[kind == k], minlength=len(at)) for k in (0, 1)]
            order = np.argsort(prior[at], kind="stable")  # compresses better in the shuffle
            yield pa.RecordBatch.from_arrays([pa.array(x[order]) for x in (prior[at].view(np.int64), words[at].view(np.int64), *n)],
                                             ["prior", "word", "n0", "n1"])


def pair_counts(labelled: DataFrame) -> DataFrame:
    """How often every word follows every other in ordinary (``n0``) and toxic (``n1``) texts of ``labelled``
    (``text``, ``toxic`` 0 or 1), stored in the shared folder in an order in which they compress well."""
    counted = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(_counted, "prior long, word long, n0 long, n1 long")
    return _stored(counted.groupBy("prior", "word").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
                   .sortWithinPartitions("prior", "word"), "word_pairs")


def _told(toxic: Column, ordinary: Column) -> Column:
    """Log-likelihood ratio of a word in a text with a share of toxic words, against an ordinary text."""
    return F.log1p(SHARE * (toxic / ordinary - 1))


def _frequent(counted: DataFrame, limit: int) -> Column:
    """Which rows have the largest ``n``: as many as fit in ``limit`` without parting equal ones."""
    sizes = counted.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    fits = sizes["n"][sizes["count"].cumsum() <= limit]
    return F.col("n") >= (int(fits.min()) if len(fits) else np.iinfo(np.int64).max)


def _with_both(pairs: DataFrame, after: DataFrame, words: DataFrame, looked_up: int = LOOKED_UP) -> DataFrame:
    """``pairs`` joined with ``after`` by their first word and with ``words`` by their second. Only pairs with a word that is
    not among the ``looked_up`` most frequent ones are shuffled."""
    first, second = after.where(_frequent(after, looked_up)).drop("n"), words.where(_frequent(words, looked_up)).drop("n")
    rest = (pairs.join(F.broadcast(first.select("prior", F.lit(1).alias("has_first"))), "prior", "left")
            .join(F.broadcast(second.select("word", F.lit(1).alias("has_second"))), "word", "left")
            .where("has_first is null or has_second is null").drop("has_first", "has_second")
            .join(after.drop("n").hint("merge"), "prior").join(words.drop("n").hint("merge"), "word"))
    return pairs.join(F.broadcast(first), "prior").join(F.broadcast(second), "word").unionByName(rest)


def evidence(pairs: DataFrame) -> tuple[DataFrame, float]:
    """What the two models tell of words and pairs: (``key``, ``value``, ``n``, ``part``), and the value of unknown words.

    A word is worth its log-likelihood ratio, less that of unknown words. A pair's value is what it adds to that of its
    second word. Only keys worth exactly nothing are left out, such as pairs after a word that one class never has.
    """
    words = cut(pairs.groupBy("word").agg(F.sum("n0").alias("w0"), F.sum("n1").alias("w1"), F.count("*").alias("before")))
    row = words.agg(*[F.coalesce(x, F.lit(0)).cast("double") for x in (
        F.sum("w0"), F.sum("w1"), F.sum(F.least("w0", F.lit(DISCOUNT))), F.sum(F.least("w1", F.lit(DISCOUNT))),
        F.sum(F.col("before") + 0.5))]).first()
    total, freed = [max(1.0, n) for n in row[:2]], [cut_off / n if n else 1.0 for n, cut_off in zip(row[:2], row[2:4])]
    shared = (F.col("before") + 0.5) / (row[4] + 0.5)
    unknown = float(np.log1p(SHARE * (freed[1] / freed[0] - 1)))
    words = words.select("word", *[(F.greatest(F.col(f"w{k}") - DISCOUNT, F.lit(0.0)) / total[k] + freed[k] * shared).alias(f"p{k}") for k in (0, 1)],
                         (F.col("w0") + F.col("w1")).alias("n"))
    after = cut(pairs.groupBy("prior").agg(*[F.sum(f"n{k}").alias(f"c{k}") for k in (0, 1)],
                                           *[F.sum(F.least(f"n{k}", F.lit(DISCOUNT))).alias(f"m{k}") for k in (0, 1)]))
    left = F.greatest(*[(F.col(f"m{k}") + STRENGTH) / (F.col(f"c{k}") + STRENGTH) for k in (0, 1)])
    after = after.select("prior", left.alias("left"), *[(F.col(f"c{k}") - F.col(f"m{k}")).alias(f"kept{k}") for k in (0, 1)],
                         (F.col("c0") + F.col("c1")).alias("n"))
    seen = _with_both(pairs, after, words).where("left < 1")
    both = [(1 - F.col("left")) * F.greatest(F.col(f"n{k}") - DISCOUNT, F.lit(0.0)) / F.col(f"kept{k}") + F.col("left") * F.col(f"p{k}") for k in (1, 0)]
    alone = _told(F.col("p1"), F.col("p0"))
    found = (words.select(F.col("word").alias("key"), (alone - unknown).alias("value"), "n")
             .union(seen.select(F.expr(PAIR_KEY), _told(*both) - alone, F.col("n0") + F.col("n1"))))
    part = F.shiftrightunsigned("key", 64 - PART_BITS).cast("int").alias("part")
    return _stored(found.where("value <> 0").select("*", part), "word_evidence", "part"), unknown


def _totals(docs: DataFrame, known: DataFrame, parts: range, looked_up: int) -> DataFrame:
    """(``row``, ``total``, ``words``): what the evidence of some parts adds up to in every text, and the text's length."""
    known = known.where(F.col("part").isin(*parts))
    frequent = _frequent(known, looked_up)
    top = known.where(frequent).select("key", "value").toArrow().sort_by("key")
    shared = docs.sparkSession.sparkContext.broadcast((sieve(known), top["key"].to_numpy(), top["value"].to_numpy()))

    def run(batches):
        bits, often, value = shared.value
        for batch in batches:
            for begin, end, words, prior, first in _words(batch.column("text")):
                text = np.repeat(np.arange(end - begin), np.diff(first))
                keys = np.concatenate([words, _pair_keys(prior, words)])
                part = keys >> np.uint64(64 - PART_BITS)
                some = np.flatnonzero((part >= parts.start) & (part < parts.stop))
                some = some[_passes(bits, keys[some])]
                keys, text = keys[some].view(np.int64), text[some % max(1, len(words))]
                at = np.searchsorted(often, keys)
                here = np.append(often, 0)[at] == keys
                here &= at < len(often)
                total = np.bincount(text[here], value[at[here]], end - begin).astype(np.float64)
                # One row holds what was looked up in a text, under a key that spreads these rows; the others are still to be joined.
                row = batch.column("row")[begin:end].to_numpy()
                rest = len(keys) - np.count_nonzero(here)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([row, row[text[~here]]])), pa.array(np.concatenate([row, keys[~here]])),
                     pa.concat_arrays([pa.array(total), pa.nulls(rest, pa.float64())]),
                     pa.concat_arrays([pa.array(np.diff(first)), pa.nulls(rest, pa.int64())])], ["row", "key", "found", "words"])

    asked = docs.select("row", "text").mapInArrow(run, "row long, key long, found double, words long")
    told = asked.join(known.where(~frequent).select("key", "value").hint("merge"), "key", "left")
    # Rows that are equal in id and text share one total.
    out = _stored(told.groupBy("row").agg((F.sum(F.coalesce("found", "value")) / F.count("found")).alias("total"),
                                          F.max("words").alias("words")), "text_evidence")
    shared.destroy()
    return out


def likelihood_ratios(docs: DataFrame, known: DataFrame, unknown: float = 0.0, looked_up: int = LOOKED_UP) -> DataFrame:
    """(``doc_id``, ``ratio``) for every row of ``docs``: log-likelihood ratio, partly toxic against ordinary, as a mean
    per word; 0 for texts without words. ``known`` and ``unknown`` are those of :func:`evidence`; the most frequent
    keys of each part, up to ``looked_up``, are not joined but sent to all tasks."""
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    step = 1 if known.count() >= FEW else 1 << PART_BITS
    found = [_totals(docs, known, range(part, part + step), looked_up) for part in range(0, 1 << PART_BITS, step)]
    totals = reduce(DataFrame.union, found).groupBy("row").agg(F.sum("total").alias("total"), F.max("words").alias("words"))
    ratio = (F.col("total") + unknown * F.col("words")) / F.greatest("words", F.lit(1))
    return docs.select("row", "doc_id").join(totals.hint("merge"), "row").select("doc_id", ratio.alias("ratio"))


def _logistic(ratio: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic regression by Newton steps."""
    if not len(ratio) or not (n[toxic == 1].sum() and n[toxic == 0].sum()):
        return 1.0, 0.0
    x = np.column_stack([ratio, np.ones(len(ratio))])
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-6]), x.T @ (n * (toxic - p)) - [1e-3 * w[0], 0])
        w += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-6:
            break
    return (float(w[0]), float(w[1])) if w[0] > 0 else (1.0, 0.0)


def scored(docs: DataFrame, labels: DataFrame, learn=None) -> DataFrame:
    """(``doc_id``, ``score`` from 0 to 1, ``predicted`` 0 or 1) for every row of ``docs``.

    Models learn from the labelled documents for which ``learn`` (a column of doc_id) holds. A
    quarter of them, by a hash, is kept for turning ratios into probabilities; all others are counted. Null texts are
    empty; a text without words has ratio 0. Labels that are null count as missing.
    """
    learn = F.lit(True) if learn is None else learn
    quarter = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    known = (labels.where(learn & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
             .select(F.col("doc_id").cast("long").alias("doc_id"), "toxic"))
    with shuffles_removed(docs.sparkSession):
        pairs = pair_counts(_with_labels(docs, known.where(~quarter)))
        ratios = cut(likelihood_ratios(docs, *evidence(pairs)))
        strength = F.asinh(1000 * F.col("ratio"))
        bins = (ratios.join(known.where(quarter), "doc_id")
                .groupBy(F.round(strength, 2).alias("ratio"), "toxic").count().toPandas())
    slope, shift = _logistic(*(bins[c].to_numpy(np.float64) for c in ("ratio", "toxic", "count")))
    score = 1 / (1 + F.exp(-(strength * slope + shift)))
    return ratios.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside the held-out fold (checksum
    of doc_id modulo 5 equal to 0)."""
    out = scored(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out(5, 0))
    return out.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")
