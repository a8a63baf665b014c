"""Text quality without labelled examples.

Simple heuristics vote on each text: good, bad, or nothing. Expectation maximisation over the
vote patterns of the whole corpus estimates how accurate each heuristic is, which gives
every pattern a probability of being good. Those labels train a linear scorer on hashed token
shapes, which then decides for every text, also where the heuristics are silent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.words import hash_spans, per_row, spans, text_slices, token_bytes
from cumulus.sources.tables import read_table

SHAPE_BITS = 11
HEURISTICS = ("symbols", "capitals", "repeats", "plain", "sentences")


def _described(column):
    """Per stretch of rows: votes (1 good, -1 bad, 0 none), and the share of each hashed shape
    among a text's tokens. A shape is a token with its letters and digits folded to one each
    and runs collapsed; a token that repeats the one before has shapes of its own."""
    kinds = np.arange(256, dtype=np.uint8)
    kinds[0x30:0x3A] = ord("0")
    kinds[0x41:0x5B] = ord("A")
    kinds[0x61:0x7B] = ord("a")
    kinds[0x80:] = ord("a")
    kinds[[0, 0x20, *range(0x09, 0x0E)]] = 0
    symbol = np.isin(np.arange(256), [ord(c) for c in "#$%&*+/<=>@\\^_`{|}~"])
    for begin, end, data, offsets in text_slices(column, 1 << 20, 512):
        _, starts, lengths, first = spans(data, offsets, token_bytes())
        token = hash_spans(data, starts, lengths)
        again = np.zeros(len(token), bool)
        again[1:] = token[1:] == token[:-1]
        again[first[:-1][first[:-1] < len(token)]] = False
        kind = kinds[data]
        new = np.ones(len(kind), bool)
        new[1:] = kind[1:] != kind[:-1]
        new[starts] = True
        before = np.concatenate([[0], np.cumsum(new)])
        shape = hash_spans(kind[new], before[starts], before[starts + lengths] - before[starts])
        cell = ((shape >> np.uint64(65 - SHAPE_BITS)).astype(np.int64) << 1) + again

        n = np.maximum(1, np.diff(first))
        count = lambda x: per_row(np.add, x.astype(np.int64), first, 0) / n
        byte = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[offsets])
        last = data[starts + lengths - 1] if len(starts) else np.zeros(0, np.uint8)
        letters = np.maximum(1, byte((kind == ord("a")) | (kind == ord("A"))))
        symbols = byte(symbol[data]) / np.maximum(1, np.diff(offsets))
        capitals = byte(kind == ord("A")) / letters
        plain = np.isin(shape, _plain_shapes()) & ~again
        ends = np.isin(last, [ord(c) for c in ".!?"])
        long = np.diff(first) >= 5
        vote = lambda good, bad: np.where(~long, 0, np.where(bad, -1, np.where(good, 1, 0)))
        votes = np.stack([
            vote(False, symbols > 0.03), vote(False, (capitals > 0.25) & (letters > 20)),
            vote(False, count(again) > 0.15), vote(count(plain) > 0.9, count(plain) < 0.7),
            vote((count(ends) > 0.02) & (count(ends) < 0.5) & (count(plain) > 0.8), count(ends) > 0.7)], axis=1)
        row = np.repeat(np.arange(end - begin), np.diff(first))
        share = np.bincount((row << SHAPE_BITS) + cell, (1 / n)[row], (end - begin) << SHAPE_BITS).astype(np.float32)
        yield begin, end, votes.astype(np.int8), np.sqrt(share, out=share).reshape(-1, 1 << SHAPE_BITS)


def _plain_shapes() -> np.ndarray:
    """Hashes of the shapes of words in running text: letters, maybe one capital before and one
    punctuation mark after them."""
    shapes = [h + tail for h in ("a", "A", "Aa", "0") for tail in ("", ".", ",", ";", ":", "?", "!")]
    data = np.frombuffer("".join(shapes).encode(), np.uint8)
    lengths = np.array([len(s) for s in shapes])
    return hash_spans(data, np.cumsum(lengths) - lengths, lengths)


def label_model(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Probability that a text with each vote pattern is good.

    Expectation maximisation with the class share and one accuracy for each heuristic as
    parameters, starting from an accuracy of 0.8; a heuristic is never taken for worse than a guess.
    """
    good = np.full(patterns.shape[1], 0.8)
    prior = 0.7
    for _ in range(steps):
        odds = np.log(prior / (1 - prior)) + patterns @ np.log(good / (1 - good))
        p = 1 / (1 + np.exp(-odds))
        right = np.where(patterns > 0, p[:, None], np.where(patterns < 0, 1 - p[:, None], 0)) * counts[:, None]
        cast = (patterns != 0) * counts[:, None]
        good = np.clip((right.sum(axis=0) + 8) / (cast.sum(axis=0) + 10), 0.5, 0.99)
        prior = np.clip((p @ counts + 7) / (counts.sum() + 10), 0.05, 0.95)
    return p


def _voted(batches):
    for batch in batches:
        for _, _, votes, _ in _described(batch.column("text")):
            patterns, n = np.unique(votes, axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in patterns], pa.binary()), pa.array(n)], ["votes", "n"])


def _sampled(batches):
    for batch in batches:
        for _, _, votes, share in _described(batch.column("text")):
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in votes], pa.binary()),
                                              pa.array([x.astype(np.float16).tobytes() for x in share], pa.binary())], ["votes", "shares"])


def fit(docs: DataFrame, rows: int = 6000) -> np.ndarray:
    """Weights of the scorer (the last one is the intercept). Accuracies come from all texts;
    the scorer is trained on about ``rows`` of them, drawn by a hash of the text."""
    texts = docs.select("text").where("text is not null")
    votes = texts.mapInArrow(_voted, "votes binary, n long").groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").toPandas()
    weights = np.zeros((1 << SHAPE_BITS) + 1)
    if not len(votes):
        return weights
    good = label_model(np.frombuffer(b"".join(votes["votes"]), np.int8).reshape(len(votes), -1), votes["n"].to_numpy(np.float64))
    chance = min(1.0, rows / votes["n"].sum())
    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(chance * (1 << 30)))
    sample = drawn.mapInArrow(_sampled, "votes binary, shares binary").toPandas().sort_values(["votes", "shares"])
    if not len(sample):
        return weights
    target = sample["votes"].map(dict(zip(votes["votes"], good))).to_numpy(np.float64)
    x = np.frombuffer(b"".join(sample["shares"]), np.float16).reshape(len(sample), -1).astype(np.float32)
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    speed = np.zeros_like(weights)
    for _ in range(400):
        p = 1 / (1 + np.exp(-(x @ (weights + 0.9 * speed).astype(np.float32))))
        speed = 0.9 * speed + 2.0 * ((target - p).astype(np.float32) @ x / len(x) - 1e-5 * weights)
        weights = weights + speed
    return weights


def assessed(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) and ``good`` (a score of at least 0.5).

    Null texts and texts without a token score by the intercept alone, as typical texts do.
    Columns of those names are replaced, others pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    out = docs.drop("quality_score", "good").withColumn("quality_score", F.lit(0.0))

    def run(batches):
        w = shared.value
        for batch in batches:
            for begin, end, _, share in _described(batch.column("text")):
                part = batch.slice(begin, end - begin)
                columns = {n: part.column(n) for n in part.schema.names}
                columns["quality_score"] = pa.array((1 / (1 + np.exp(-(share @ w[:-1] + w[-1])))).astype(np.float64))
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return out.mapInArrow(run, out.schema).withColumn("good", F.col("quality_score") >= 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document and whether a filter keeps it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return assessed(docs, fit(docs)).select("doc_id", F.col("quality_score").alias("score"), F.col("good").alias("kept"))
