"""Readers for the Parquet tables a factsheet job receives.

Each table is one Parquet file or folder ``<tables_dir>/<name>.parquet``.
The readers return lazy DataFrames; Catalyst prunes the columns a job does
not use and pushes its filters into the scan, so reading the whole table
here costs nothing up front.

Tables:

* ``decoded_sheets`` - one decoded factsheet per row (may be delivered twice).
* ``fund_pages`` - captured literature pages of fund web sites.
* ``http_captures`` - recorded HTTP responses to document links.
* ``funds`` - fund catalogue and per-fund configuration.
* ``code_book`` - name vocabulary and registry order.
* ``loaded_series`` - observations loaded by earlier runs.
* ``run_ledger`` - per-document progress of earlier extraction runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "decoded_sheets",
    "fund_pages",
    "http_captures",
    "funds",
    "code_book",
    "loaded_series",
    "run_ledger",
)

# The shape of a decoded factsheet: pages in reading order, each with its
# text and ruled tables given as rows of nullable text cells.
PAGES_TYPE = "array<struct<text:string,tables:array<array<array<string>>>>>"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir``, with the files that it has now."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def decoded_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "decoded_sheets")


def fund_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fund_pages")


def http_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "http_captures")


def funds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "funds")


def code_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary, with repeated rows removed."""
    return read_table(spark, tables_dir, "code_book").distinct()


def loaded_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loaded_series")


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_ledger")
