"""Document-level steps: page text, date, month and acceptance status.

A factsheet is accepted when it could be decoded and its text holds a date
that reads as a real calendar day; its month is then the factsheet's period.
The first date-shaped text wins, even when it is a launch date.

All per-document columns are computed row by row, so they run map-side on
every delivered copy.  Copies of one document are identical, which lets
``dedupe_status`` collapse them with a hash aggregation whose partial phase
removes copies before the shuffle, however many copies one document has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factsheets.functions import text as T

OK = "ok"
DECODE_ERROR = "decode_error"
NO_DATE = "no_date"
INVALID_DATE = "invalid_date"
STATUSES = (OK, DECODE_ERROR, NO_DATE, INVALID_DATE)


def page_texts(pages: str = "pages") -> Column:
    """The page texts of a document as an array, null for an unreadable one.

    Selecting the ``text`` field alone lets the Parquet reader skip the
    tables of every page.
    """
    return F.col(f"{pages}.text")


def document_text(pages: str = "pages") -> Column:
    """Page texts joined in page order with nothing between them.

    A null page text counts as empty; an empty page list gives ``''``.
    """
    return F.array_join(page_texts(pages), "", "")


def with_status(sheets: DataFrame) -> DataFrame:
    """Add ``status``, ``date_text`` and ``period`` to every decoded row.

    ``decode_error`` when the decoder reported an error or gave no pages;
    otherwise ``no_date`` without a date-shaped text, ``invalid_date`` when
    that text is no real date, and ``ok`` with its ``YYYY-MM`` period.
    """
    unreadable = F.col("error").isNotNull() | page_texts().isNull()
    date_text = T.first_date(document_text())
    period = T.to_period(date_text)
    return (
        sheets.withColumn("date_text", F.when(~unreadable, date_text))
        .withColumn("period", F.when(~unreadable, period))
        .withColumn(
            "status",
            F.when(unreadable, F.lit(DECODE_ERROR))
            .when(F.col("date_text").isNull(), F.lit(NO_DATE))
            .when(F.col("period").isNull(), F.lit(INVALID_DATE))
            .otherwise(F.lit(OK)),
        )
    )


def dedupe_status(sheets: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per document with its status and the number of delivered copies.

    Expects the output of :func:`with_status`.  Grouping on every kept
    column is a plain hash aggregation; its map-side phase removes copies
    before anything is shuffled.
    """
    keys = ["doc_id", "fund_code", "error", "status", "date_text", "period", *extra]
    return sheets.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_copies"))


def document_status(sheets: DataFrame) -> DataFrame:
    """Status of every distinct document: ``doc_id, fund_code, status, date_text, period``."""
    return dedupe_status(with_status(sheets)).select("doc_id", "fund_code", "status", "date_text", "period")


def dedupe_sheets(sheets: DataFrame) -> DataFrame:
    """One row per distinct document without its pages, with ``n_copies``."""
    return (
        sheets.groupBy("doc_id", "fund_code", "error", "decoded_at")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .select("doc_id", "fund_code", "error", "decoded_at", "n_copies")
    )


def document_texts(sheets: DataFrame) -> DataFrame:
    """``doc_id, text`` for every distinct readable document."""
    return (
        sheets.where(page_texts().isNotNull())
        .select("doc_id", document_text().alias("text"))
        .distinct()
    )


def first_dates(sheets: DataFrame) -> DataFrame:
    """``doc_id, date_text``: the first date-shaped text of every readable document."""
    return (
        sheets.where(page_texts().isNotNull())
        .select("doc_id", T.first_date(document_text()).alias("date_text"))
        .distinct()
    )


def periods(sheets: DataFrame) -> DataFrame:
    """``doc_id, date_text, period`` for every document with a date-shaped text."""
    return (
        first_dates(sheets)
        .where(F.col("date_text").isNotNull())
        .select("doc_id", "date_text", T.to_period(F.col("date_text")).alias("period"))
    )
