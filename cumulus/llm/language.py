"""Language identification with a string kernel.

Two texts are as alike as the sets of byte n-grams (one to three bytes) that occur in
them: the blended-spectrum presence kernel, normalised by the sizes of the sets. A sample
of the labelled texts serves as Nystrom landmarks, and a ridge regression for each
language against the rest is solved in the landmarks' kernel space. A batch of texts is
scored by matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.words import text_slices
from cumulus.sources.tables import read_table

GRAM_BITS = 14
ROWS = 128


def presence(column):
    """Per stretch of rows: (first row, end row, matrix with 1 where an n-gram's cell occurs)."""
    fold = np.arange(256, dtype=np.uint32)
    fold[0x41:0x5B] += 32
    fold[:0x41] = 0x20  # digits, spaces and punctuation say nothing of the language
    for begin, end, data, offsets in text_slices(column):
        b = fold[data]
        two = b[:-1] | b[1:] << np.uint32(8)
        three = two[:-1] | b[2:] << np.uint32(16)
        cells = [(x * np.uint32(2654435761) + np.uint32(k * 40503)) >> np.uint32(32 - GRAM_BITS)
                 for k, x in enumerate((b, two, three))]
        for low in range(0, end - begin, ROWS):
            high = min(low + ROWS, end - begin)
            has = np.zeros((high - low, 1 << GRAM_BITS), np.float32)
            for r in range(low, high):
                for k, x in enumerate(cells):
                    has[r - low, x[offsets[r]:max(offsets[r], offsets[r + 1] - k)]] = 1
            yield begin + low, begin + high, has


def _packed(batches):
    for batch in batches:
        for begin, end, has in presence(batch.column("text")):
            bits = np.packbits(has > 0, axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("lang")[begin:end], pa.array([r.tobytes() for r in bits], pa.binary())],
                                             ["lang", "grams"])


def fit(labelled: DataFrame, rows: int = 2400, landmarks: int = 320, ridge: float = 1e-3):
    """Fit on about ``rows`` texts of ``labelled`` (``text``, ``lang``), as many of each language, with
    ``landmarks`` of them as landmarks: (languages, weights of the n-gram cells).

    The sample is drawn by hashes of the texts; only their n-gram bits reach the driver.
    Rows whose text or lang is null are not used. Without any row there are no languages.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], np.zeros((1 << GRAM_BITS, 0), np.float32)
    each = rows / len(counts)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
    sample = labelled.where(drawn).mapInArrow(_packed, "lang string, grams binary").toPandas()
    sample = sample.sort_values(["grams", "lang"], ignore_index=True)
    languages = sorted(sample["lang"].unique())
    if not languages:
        return [], np.zeros((1 << GRAM_BITS, 0), np.float32)
    x = np.unpackbits(np.frombuffer(b"".join(sample["grams"]), np.uint8).reshape(len(sample), -1), axis=1).astype(np.float32)
    x /= np.sqrt(np.maximum(1, x.sum(axis=1, keepdims=True)))
    y = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    marks = x[np.random.default_rng(3).permutation(len(x))[:landmarks]]
    inner = (marks @ marks.T).astype(np.float64)
    kernel = (x @ marks.T).astype(np.float64)
    balance = (1 / np.maximum(1, (y > 0).sum(axis=0)))[np.argmax(y, axis=1)][:, None]
    solved = np.linalg.solve(kernel.T @ (kernel * balance) + ridge * inner + 1e-8 * np.eye(len(marks)), kernel.T @ (y * balance))
    return languages, (marks.T @ solved).astype(np.float32)


def predicted(docs: DataFrame, languages: list, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1, the share of the best language).

    Texts that are null or have no letter are ``und`` with score 0, and so is everything if
    no language was learned. Columns of those names are replaced, others pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast((languages, weights))
    out = docs.drop("lang_pred", "score").withColumn("lang_pred", F.lit(None).cast("string")).withColumn("score", F.lit(0.0))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def run(batches):
        languages, weights = shared.value
        names = np.array([*languages, "und"], object)
        for batch in batches:
            for begin, end, has in presence(batch.column("text")):
                near = (has @ weights) / np.sqrt(np.maximum(1, has.sum(axis=1, keepdims=True)))
                odds = np.exp(4 * (near - near.max(axis=1, keepdims=True, initial=-9))).astype(np.float64)
                known = batch.column("_lettered")[begin:end].to_numpy(zero_copy_only=False) & (len(languages) > 0)
                best = np.where(known, odds.argmax(axis=1) if languages else 0, len(languages))
                score = np.where(known, odds.max(axis=1, initial=0) / np.maximum(odds.sum(axis=1), 1e-300), 0.0)
                part = batch.slice(begin, end - begin)
                columns = {n: part.column(n) for n in part.schema.names}
                columns |= {"lang_pred": pa.array(names[best], pa.string()), "score": pa.array(np.minimum(score, 1.0))}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    out = out.withColumn("_lettered", lettered)
    return out.mapInArrow(run, out.schema).drop("_lettered")


def held_out(folds: int, fold: int):
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold
    (checksum of doc_id modulo 4 equal to 2)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out(4, 2).alias("held_out"))
    languages, weights = fit(docs.where("not held_out"))
    return predicted(docs.drop("lang"), languages, weights).select("doc_id", "held_out", "lang_pred", "score")
