"""Operators for preparing text corpora: repeated passages, near duplicates, language,
quality, toxicity, licences, benchmark passages, source mixing and sharding.

Each module holds one operator over DataFrames and one job ``(spark, folder) -> DataFrame``
that applies it to the tables of a folder.
"""
