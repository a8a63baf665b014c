"""How differently the sources of a language use its words.

Every source gives every common term of the language a smoothed share of its words, and two sources are
as far apart as the sum of the differences. A share depends only on how often the term occurs there, its
count level. So the terms are turned into indicator columns, one for each source and level, and
the product of these columns with each other counts the terms of every pair of levels: a joint table for
each pair of sources, whose cells are then priced. Products are taken block by block and hold whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.llm.graph import cut
from cumulus.llm.words import hash_spans, spans, text_slices
from cumulus.sources.tables import read_table

LEAST_DOCS = 30
TOP = 50
UNIT = 1_000_000_000
BLOCK_TERMS = 64
BLOCK_SOURCES = 32
SLICE = 8 << 20
STATEMENT = Path(__file__).with_suffix(".sql").read_text()


def _table() -> np.ndarray:
    """Byte table: letters (A-Z lower-cased) and non-ASCII characters form terms."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    table[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0
    return table


def _codes(values) -> tuple[np.ndarray, pa.Array]:
    found = pa.array(values).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def _first(codes: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` codes occurs first."""
    at = np.empty(n, np.int64)
    at[codes[::-1]] = np.arange(len(codes))[::-1]
    return at


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often, and in how many texts, each group of a slice of texts has each term."""
    table = _table()
    for batch in batches:
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
        (langs, _), (sources, names) = _codes(batch.column("lang")), _codes(batch.column("source"))
        group, _ = _codes(langs.astype(np.int64) * len(names) + sources)
        for low, high, data, offsets in text_slices(batch.column("text"), SLICE, 1 << 16):
            mapped, starts, lengths, first = spans(data, offsets, table)
            if not len(starts):
                continue
            text = np.repeat(np.arange(low, high), np.diff(first))
            term, terms = _codes(hash_spans(mapped, starts, lengths))
            cell, cells = _codes(group[text].astype(np.int64) * len(terms) + term)
            once, pairs = _codes(text * len(terms) + term)
            at = _first(cell, len(cells))
            start, length = starts[at], lengths[at]
            ends = np.concatenate([[0], np.cumsum(length)])
            letters = mapped[np.arange(ends[-1]) + np.repeat(start - ends[:-1], length)]
            owner = groups.take(pa.array(text[at]))
            yield pa.RecordBatch.from_arrays([
                owner.field("lang"), owner.field("source"),
                pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(letters)).cast(pa.string()),
                pa.array(np.bincount(cell, minlength=len(at))),
                pa.array(np.bincount(cell[_first(once, len(pairs))], minlength=len(at)))], ["lang", "source", "term", "uses", "docs"])


def _price(uses: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (uses + 5) / (total + 5 * terms)), in two steps that stay within 64 bits."""
    whole = total + 5 * terms
    high, rest = np.divmod((uses + 5) * 10_000, whole)
    return 1 + high * 100_000 + rest * 100_000 // whole


def _indicators(counts: np.ndarray, totals: np.ndarray, terms: int):
    """(terms x levels 0/1 matrix, price of each level, first level of each source)."""
    levels = [np.unique(column, return_inverse=True) for column in counts.T]
    first = np.concatenate([[0], np.cumsum([len(found) for found, _ in levels])])
    hot = np.zeros((len(counts), first[-1]), np.float32)
    for begin, (_, at) in zip(first, levels):
        hot[np.arange(len(counts)), begin + at] = 1
    price = np.concatenate([_price(found, total, terms) for (found, _), total in zip(levels, totals)])
    return hot, price, first[:-1]


def distances(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """Summed price differences of every pair of sources over some terms (``counts``: terms x sources)."""
    out = np.zeros((len(totals),) * 2, np.int64)
    counts = counts[np.argsort(counts.sum(1), kind="stable")]  # terms of like frequency share their levels
    for low in range(0, len(counts), BLOCK_TERMS):
        block = counts[low:low + BLOCK_TERMS]
        parts = [(s, *_indicators(block[:, s:s + BLOCK_SOURCES], totals[s:s + BLOCK_SOURCES], terms))
                 for s in range(0, len(totals), BLOCK_SOURCES)]
        for k, (a, hot_a, price_a, first_a) in enumerate(parts):
            for b, hot_b, price_b, first_b in parts[k:]:
                joint = (hot_a.T @ hot_b).astype(np.int64)  # at most BLOCK_TERMS in a cell: exact in 32-bit floats
                cost = joint * np.abs(price_a[:, None] - price_b)
                cost = np.add.reduceat(np.add.reduceat(cost, first_a, axis=0), first_b, axis=1)
                out[a:a + len(first_a), b:b + len(first_b)] += cost
                if a != b:
                    out[b:b + len(first_b), a:a + len(first_a)] += cost.T
    return out


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, langs = _codes(batch.column("lang"))
        for k, name in enumerate(langs):
            rows = batch.take(pa.array(np.flatnonzero(lang == k)))
            groups = rows.column("groups")[0].values
            names, totals = groups.field("source"), groups.field("total").to_numpy()
            uses = rows.column("uses")
            counts = np.zeros((rows.num_rows, len(names)), np.int64)
            source = pc.index_in(uses.flatten().field("source"), value_set=names).to_numpy()
            counts[pc.list_parent_indices(uses).to_numpy(), source] = uses.flatten().field("uses").to_numpy()
            value = distances(counts, totals, rows.column("kept")[0].as_py())
            one, other = np.divmod(np.arange(value.size), len(names))
            yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * value.size, pa.string()), names.take(pa.array(one)), names.take(pa.array(other)),
                                              pa.array(value.ravel())], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP) -> DataFrame:
    """(``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``) for every source of every language.

    Part ``pair`` ranks the other sources of the language by their distance, in billionths of all words; part
    ``term`` the ``top`` terms that the source uses more than the language as a whole does. Equal values
    rank by ``item``. Terms are runs of letters and non-ASCII characters, A-Z lower-cased; a
    language keeps those in at least ``least_docs`` of its texts.

    Null ``text``, ``lang`` and ``source`` count as empty ones, repeated rows as texts of their own. A source
    without any kept term still has its pairs; an empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = (docs.mapInArrow(_count, "lang string, source string, term string, uses long, docs long")
               .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))
    terms = cut(counted.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "uses")).alias("uses"), F.sum("docs").alias("docs"),
                                                    F.sum("uses").alias("lang_uses")).where(F.col("docs") >= least_docs).drop("docs"))
    each = terms.select("lang", "term", "lang_uses", F.inline("uses"))
    totals = each.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_uses").alias("lang_total"))
    zero = F.lit(0).cast("long")
    groups = cut(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
                 .select("lang", "source", *(F.coalesce(c, zero).alias(c) for c in ("total", "kept", "lang_total"))))

    # The list of a language's sources goes to as many places as the shuffle has, and its terms are dealt over them.
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    listed = groups.groupBy("lang").agg(F.collect_list(F.struct("source", "total")).alias("groups"), F.max("kept").alias("kept"))
    listed = listed.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    dealt = terms.withColumn("deal", F.pmod(F.xxhash64("term"), F.lit(spread)).cast("int")).join(listed, ["lang", "deal"])
    far = (dealt.select("lang", "uses", "groups", "kept").mapInArrow(_compare, "lang string, source string, item string, value long")
           .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(far, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", zero).alias("value"))

    price = "1 + cast({0} as decimal(10,0)) * ({1} + 5) div ({2} + 5 * kept)"
    more = F.expr(price.format(UNIT, "uses", "total")) - F.expr(price.format(UNIT, "lang_uses", "lang_total"))
    typical = (each.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value"))
               .where("value > 0"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .unionByName(pairs.withColumn("rank", F.row_number().over(order))))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of every language in the documents, and each source's typical terms."""
    return source_divergence(read_table(spark, folder, "documents"))
