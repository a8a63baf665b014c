"""Licence texts among documents, by a lookup of canonical digests.

Texts are brought to one form (case, punctuation, copyright lines, spelling variants) and
hashed; the digest is then joined with those of known licences. Everything runs as column
expressions and one hash join.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.sources.tables import read_table

TEXTS = Path(__file__).parent / "licence_texts"

# Spellings that licence matching treats as equal: (variant, canonical form).
SPELLINGS = (
    ("licence", "license"), ("licenced", "licensed"), ("organisation", "organization"),
    ("favour", "favor"), ("fulfil", "fulfill"),
    ("non commercial", "noncommercial"), ("sub license", "sublicense"), ("per cent", "percent"),
    ("https", "http"), ("copyright holder", "copyright owner"), ("copyright holders", "copyright owners"),
)

# One-line notices: each beginning with each name of a licence.
BEGINNINGS = tuple(f"{work}{verb} under {terms}" for work in ("", "This work is ", "This project is ", "This software is ", "This code is ")
                   for verb in ("licensed", "released", "distributed", "available") for terms in ("", "the terms of "))
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3", "GPL-3.0"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1", "LGPL-2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3", "LGPL-3.0"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "ISC": ("ISC License",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
}

# Words that follow "copyright" inside licences; a line that goes on with another states who holds it.
INSIDE = (r"(?:holders?|notices?|owners?|ownership|lines?|laws?|disclaimers?|interests?|permissions?|licen[cs]es?|treaty|treaties"
          r"|statements?|patents?|doctrines|the|those|on|like|if|are|is|also|and|or|in|to|as)\b")
TITLE = r"(?:mit|expat|x11|isc|zlib|libpng|0?bsd|zero|two|three|[0-3]|clause|new|modified|revised|simplified|apache|gnu|lesser|library|general|mozilla|public)"
DROPPED = (rf"\A(?:[^\p{{L}}\n]*+(?:(?:copyright\b|©)[^\n]*+)?\n)*+[^\p{{L}}\p{{N}}]*+(?:the )?(?:{TITLE}[ \"/-]+){{1,8}}licen[cs]e(?:[ \"/(-]+{TITLE}){{0,8}}"
           r"[^\p{L}\p{N}\n]*\n(?=\s*\S)"
           r"|(?m:^[^\p{L}\n]*(?:(?:copyright\b|\(c\)|©)[^\n]*\d{4}[^\n]*"
           rf"|(?:copyright\b|©)[^\p{{L}}\n]*+(?!{INSIDE})\p{{L}}[^\n]*|all rights reserved[^\p{{L}}\n]*)$)")


def canonical(text: Column) -> Column:
    """Canonical form of a licence text: its title and lines that only state a copyright or reserve
    all rights go, case folds, punctuation becomes one space, and equivalent spellings agree."""
    out = F.regexp_replace(F.lower(text), DROPPED, " ")
    out = F.concat(F.lit(" "), F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, form in SPELLINGS:
        out = F.replace(out, F.lit(f" {variant} "), F.lit(f" {form} "))
    return F.trim(out)


def known_licences(spark: SparkSession) -> DataFrame:
    """The packaged licence texts and notices (``licence``, ``text``): one file each, named by
    SPDX identifier, a notice's name ending in ``.notice``; and notices in other common wordings."""
    rows = [(p.stem, p.read_text(encoding="utf-8")) for p in sorted(TEXTS.glob("*.txt"))]
    for licence, names in NAMES.items():
        wordings = [f"{begin}{the}{name}" for begin in BEGINNINGS for the in ("", "the ", "a ") for name in names]
        rows += [(f"{licence}.notice", w) for w in (*wordings, f"SPDX-License-Identifier: {licence}")]
    return spark.createDataFrame(rows, "licence string, text string")


def _digest(text: Column) -> Column:
    form = canonical(text)
    return F.when(form != "", F.unhex(F.sha2(form.cast("binary"), 256)))


def _digests(known: DataFrame) -> DataFrame:
    return (known.select(_digest(F.col("text")).alias("_digest"), F.col("licence").alias("_licence"))
            .where("_digest is not null").groupBy("_digest").agg(F.min("_licence").alias("_licence")))


def licensed(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` with ``digest`` (of the whole canonical text) and ``licence`` (the known licence
    that the entire text is, else null).

    ``known`` has ``licence`` and ``text``; if two of its texts agree, the first name counts. Null texts
    and texts without letter or digit have a null digest and match nothing. Columns of the
    names added are replaced, others pass.
    """
    out = docs.drop("licence", "digest").withColumn("_digest", _digest(F.col("text")))
    return out.join(_digests(known), "_digest", "left").withColumnsRenamed({"_digest": "digest", "_licence": "licence"})


def _first_word(text: Column) -> Column:
    return F.regexp_extract(F.lower(text), r"[\p{L}\p{N}]+", 0)


def _beginnings(known: DataFrame) -> DataFrame:
    """First words (``_begin``) that a line equal to a known text can have, in any spelling."""
    first = known.select(_first_word(canonical(F.col("text"))).alias("_begin"))
    spelled = F.array(F.col("_begin"), *[F.when(F.col("_begin") == form.split()[0], F.lit(variant.split()[0])) for variant, form in SPELLINGS])
    return first.select(F.explode(spelled).alias("_begin")).where("_begin <> ''").distinct()


def notices(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(``doc_id``, ``notices``): for documents in which an entire line is a known text, the sorted
    names of those texts. Rows that repeat a doc_id are taken together; rows without one are
    left out. Only lines that begin like a known text are brought to canonical form."""
    lines = docs.where("doc_id is not null").select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.withColumn("_begin", _first_word(F.col("line"))).join(_beginnings(known), "_begin", "left_semi")
    return (lines.select("doc_id", _digest(F.col("line")).alias("_digest")).join(_digests(known), "_digest")
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("_licence")).alias("notices")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licence that its whole text is, and the licence notices among its
    lines."""
    docs, known = read_table(spark, folder, "documents").select("doc_id", "text"), known_licences(spark)
    return (licensed(docs, known).join(notices(docs, known), "doc_id", "left")
            .select("doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
                    F.lower(F.hex("digest")).alias("digest")))
