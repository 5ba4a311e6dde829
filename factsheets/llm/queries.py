"""Corpus jobs over a folder of Parquet tables: ``(spark, tables_dir) -> DataFrame``.

Tables: ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factsheets.llm import (
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    pseudonyms,
    suffix_dedup,
    token_files,
    warc,
)
from factsheets.session import new_run_dir
from factsheets.sources.tables import read_table

PSEUDONYM_KEY = "spark.factsheets.pseudonymKey"


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by linked pseudonyms: ``doc_id, text, n_replaced``.

    The secret key comes from the setting ``spark.factsheets.pseudonymKey``;
    without it a public default is used, which protects nobody.
    """
    key = spark.conf.get(PSEUDONYM_KEY, "public default key")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, key)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines their source repeats: ``doc_id, text, n_lines, n_dropped``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate(docs).drop("source")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, with a digest of the items' ids."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.benchmark_overlap(docs, items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and say, per page, what the archives hold of it."""
    folder = new_run_dir(spark, "web-archives")
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    number = lambda name: F.regexp_extract(name, r"(-?\d+)", 1)
    records = warc.read_archives(spark, folder, with_payload=False).where("kind = 'record'")
    return records.join(archives.select("file"), "file", "left_semi").select(
        number("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("warc_type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), number("refers_to").cast("long")).alias("refers_to"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document earlier ones already have, and a digest of what remains."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_passages(docs, with_text=False).drop("kept")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document: ``doc_id, n_shingles, component_id, kept``."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors of every 50th one, among all vectors: ``query_id, rank, vec_id, score``."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def _held_out(parts: int) -> str:
    return f"crc32(cast(doc_id AS string)) % {parts} = 0"


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them: ``doc_id, held_out, lang_pred, score``."""
    docs = read_table(spark, tables_dir, "documents")
    network = language_id.train_on(docs.where(f"NOT {_held_out(5)}"))
    found = language_id.identify_languages(docs, network)
    return found.select("doc_id", F.expr(_held_out(5)).alias("held_out"), "lang_pred", "score")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and say, per document, what the files hold: ``doc_id, start, n_tokens, ids_crc32``."""
    folder = new_run_dir(spark, "token-files")
    files = token_files.store_documents(read_table(spark, tables_dir, "documents"), folder)
    return token_files.read_token_files(spark, folder, files, with_ids=False).drop("ids")
