"""Prepare a document corpus for training: clean it in four steps and pack it into sequences.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with the columns it was given; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factsheets.llm import decontamination, language_id, line_dedup, near_dedup, packing
from factsheets.session import materialize
from factsheets.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a recognisable language."""
    return language_id.drop_unidentified(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats."""
    cleaned = line_dedup.drop_boilerplate(docs, with_counts=False)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not contain benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identified),
    ("boilerplate", without_boilerplate),
    ("near duplicates", distinct),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
