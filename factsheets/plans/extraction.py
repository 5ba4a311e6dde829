"""The extraction job: decoded factsheets in, coded monthly observations out.

Plan shape, for a corpus of any size:

1. One narrow pass over the decoded rows computes each copy's status and
   period from the page texts, drops rejected documents and unknown funds
   (a broadcast join with the small fund catalogue), and reads the valid
   rows of the classified tables.  Nothing is shuffled and each row's pages
   are read once.
2. The small rows are partitioned by document once, so a task holds those of
   one part of the documents only.  An aggregation on each row's document,
   name and position then removes the rows of repeated copies.
3. Per-name, per-code and per-document aggregations follow on the small
   extracted rows.  Names map to codes through broadcast joins with the
   code book.

``observations`` is the canonical long table; wide tables are views of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsheets.functions.text import may_be_misread
from factsheets.operators import codes, tables
from factsheets.operators.documents import OK, dedupe_status, with_status
from factsheets.plans import registry as R
from factsheets.session import materialize as write_once

DOC_KEYS = ("doc_id", "fund_code", "series_prefix", "period")


def document_rows(sheets: DataFrame, funds: DataFrame | None = None, only_ok: bool = True) -> DataFrame:
    """Decoded rows (every copy) with ``status``, ``date_text`` and ``period``.

    With ``funds``, rows of unknown funds are dropped and ``series_prefix``
    is added; with ``only_ok``, rejected documents are dropped.
    """
    rows = sheets
    if funds is not None:
        prefixes = funds.select("fund_code", "series_prefix")
        rows = rows.join(prefixes, "fund_code", "inner")
    rows = with_status(rows)
    return rows.where(F.col("status") == OK) if only_ok else rows


def accepted_rows(sheets: DataFrame, funds: DataFrame) -> DataFrame:
    """Decoded rows (every copy) with status ok and a fund in ``funds``."""
    return document_rows(sheets, funds, only_ok=True)


def accepted_documents(sheets: DataFrame, funds: DataFrame) -> DataFrame:
    """One row per accepted document: ``doc_id, fund_code, series_prefix, period``."""
    return dedupe_status(accepted_rows(sheets, funds), extra=("series_prefix",)).select(*DOC_KEYS)


def names(rows: DataFrame, keep: tuple[str, ...] = ("doc_id",), with_documents: bool = False) -> DataFrame:
    """Last valid row per document, kind and name (see ``last_value_per_name``).

    With ``with_documents`` each document adds one row of kind ``document``.
    """
    return tables.last_value_per_name(tables.valid_rows(rows, keep, with_documents), keep)


def mapped_names(rows: DataFrame, code_book: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Country and currency names of ``rows`` with ``code``, ``in_map``, ``registered``."""
    found = names(rows, keep).where(F.col("kind").isin(*codes.EXPOSURE_KINDS))
    return codes.map_names(found, code_book)


@dataclass
class Extraction:
    """The shared intermediate results of one extraction.

    ``names``: last valid row per document, kind and name.
    ``mapped``: the country and currency names with their codes.
    ``observations``: the long table, one row per document and series, with
    ``series`` (the code without prefix) and ``series_code``.
    ``documents``: the accepted documents (``keep`` columns), when asked
    for; they come from the same pass over the pages.
    ``observed``: the observations and, when documents were asked for, one
    row per accepted document with a null ``series``.
    """

    names: DataFrame
    mapped: DataFrame
    observations: DataFrame
    documents: DataFrame | None = None
    observed: DataFrame | None = None


def extract_rows(
    rows: DataFrame,
    code_book: DataFrame,
    keep: tuple[str, ...] = DOC_KEYS,
    materialize: bool = False,
    with_documents: bool = False,
) -> Extraction:
    """Run the extraction over decoded ``rows`` already filtered to accepted ones.

    Statistics labels and country and currency names go through one
    pipeline: code-book codes (fallback codes for unknown countries and
    currencies, none for unknown labels), then one winner per document and
    code - the name whose first valid row comes latest - and its series.
    ``keep`` are per-document columns carried to every result; they must
    include ``doc_id`` and ``series_prefix``.

    With ``with_documents`` (implied by ``materialize``) each document adds
    one marker row that travels through the same pipeline: ``observed``
    then holds the observations plus one row per accepted document with a
    null ``series``, so wide views list every accepted document - those
    without any observation included - from the same single pass over the
    pages, with no second scan and no join back to a document list.  With
    ``materialize`` the per-name rows are also written once and read back,
    for callers that run several actions over the results.
    """
    with_documents = with_documents or materialize
    found = names(rows, keep, with_documents=with_documents)
    return from_names(write_once(found, "names") if materialize else found, code_book, keep, with_documents)


def from_names(found: DataFrame, code_book: DataFrame, keep: tuple[str, ...] = DOC_KEYS, with_documents: bool = False) -> Extraction:
    """The rest of :func:`extract_rows` from the last valid row of every name on."""
    coded = codes.map_codes(found, code_book)
    winners = codes.resolve_code_collisions(coded, keep)
    is_marker = F.col("kind") == tables.DOCUMENT
    value = F.struct(R.value_section(F.col("kind")).alias("section"), F.col("value").alias("v"))
    bench = F.struct(R.bench_section(F.col("kind")).alias("section"), F.col("bench").alias("v"))
    stat = F.struct(F.lit(R.STAT_SECTION).alias("section"), F.col("value").alias("v"))
    marker = F.struct(F.lit(None).cast("string").alias("section"), F.lit(None).cast("double").alias("v"))
    measures = (
        F.when(F.col("kind") == "stat", F.array(stat))
        .when(is_marker, F.array(marker))
        .otherwise(F.array(value, bench))
    )
    series = F.when(F.col("section").isNotNull(), R.series_suffix(F.col("section"), F.col("code")))
    observed = (
        winners.select(*keep, "code", F.inline(measures))
        .select(*keep, series.alias("series"), F.col("v").alias("value"))
        .withColumn(
            "series_code", F.when(F.col("series").isNotNull(), R.series_code(F.col("series_prefix"), F.col("series")))
        )
    )
    observations = observed.where(F.col("series").isNotNull()) if with_documents else observed
    documents = found.where(is_marker).select(*keep) if with_documents else None
    found = found.where(F.col("kind") != tables.DOCUMENT) if with_documents else found
    mapped = coded.where(F.col("kind").isin(*codes.EXPOSURE_KINDS))
    return Extraction(
        names=found, mapped=mapped, observations=observations, documents=documents, observed=observed
    )


def extract(
    sheets: DataFrame,
    funds: DataFrame,
    code_book: DataFrame,
    keep: tuple[str, ...] = DOC_KEYS,
    materialize: bool = False,
    with_documents: bool = False,
) -> Extraction:
    """Run the extraction over the accepted documents of known funds in ``sheets``."""
    return extract_rows(accepted_rows(sheets, funds), code_book, keep, materialize, with_documents)


def compact_documents(sheets: DataFrame) -> DataFrame:
    """Every delivered copy without its pages: ``doc_id, fund_code, status, period, rows``.

    ``rows`` holds the valid table rows of accepted documents (see
    ``row_list``).  Jobs that must shuffle whole documents, to tell copies or
    finished documents apart, move these instead of the pages.
    """
    rows = F.when(F.col("status") == OK, tables.row_list())
    return with_status(sheets).select("doc_id", "fund_code", "status", "period", rows.alias("rows"))


def observations_of(compact: DataFrame, funds: DataFrame, code_book: DataFrame) -> DataFrame:
    """:func:`long_observations` of compact documents."""
    accepted = compact.where(F.col("status") == OK).join(funds.select("fund_code", "series_prefix"), "fund_code")
    found = tables.last_value_per_name(accepted.select(*DOC_KEYS, F.inline("rows")), DOC_KEYS)
    return from_names(found, code_book).observations.select(*LONG_COLUMNS)


def trace_observations(sheets: DataFrame, funds: DataFrame, code_book: DataFrame) -> DataFrame:
    """Every observation with the table cell it was read from.

    ``doc_id, series_code, value, name, page_no, table_no, row_no,
    source_text, doubtful``: one row per row of :func:`long_observations`.
    ``name`` is the label or name that gave the value, the position is that of
    its last valid row, ``source_text`` the printed number, and ``doubtful``
    says whether reading it may have lost a sign or a decimal comma.  The
    texts travel through the same aggregations as the values, so no cell is
    looked up again.
    """
    valid = tables.valid_rows(accepted_rows(sheets, funds), DOC_KEYS, with_source=True)
    found = tables.last_value_per_name(valid, DOC_KEYS, with_source=True)
    carried = ["name", "value", "bench", "page_no", "table_no", "row_no", *tables.SOURCES]
    best = F.max_by(F.struct(*carried), "first_pos").alias("best")
    winners = codes.map_codes(found, code_book).groupBy(*DOC_KEYS, "kind", "code").agg(best).select("*", "best.*")
    is_stat = F.col("kind") == "stat"
    section = F.when(is_stat, F.lit(R.STAT_SECTION)).otherwise(R.value_section(F.col("kind")))
    value = F.struct(section.alias("section"), F.col("value").alias("v"), F.col("value_source").alias("source_text"))
    bench = F.struct(R.bench_section(F.col("kind")).alias("section"), F.col("bench").alias("v"), F.col("bench_source").alias("source_text"))
    read = winners.select("*", F.inline(F.when(is_stat, F.array(value)).otherwise(F.array(value, bench))))
    return read.select(
        "doc_id",
        R.series_code(F.col("series_prefix"), R.series_suffix(F.col("section"), F.col("code"))).alias("series_code"),
        F.col("v").alias("value"),
        "name",
        "page_no",
        "table_no",
        "row_no",
        "source_text",
        may_be_misread(F.col("source_text")).alias("doubtful"),
    )


LONG_COLUMNS = ("doc_id", "fund_code", "period", "series_code", "value")


def long_observations(sheets: DataFrame, funds: DataFrame, code_book: DataFrame) -> DataFrame:
    """Every coded observation of every accepted factsheet.

    ``doc_id, fund_code, period, series_code, value``; one row per document
    and series, values never null.
    """
    return extract(sheets, funds, code_book).observations.select(*LONG_COLUMNS)


def new_measures_report(new: DataFrame) -> DataFrame:
    """Analyst report of new names with their proposed series and values.

    ``new`` is the output of ``detect_new_measures`` carrying
    ``series_prefix``.  Not de-duplicated across documents.
    """
    value_section = R.value_section(F.col("kind"))
    bench_section = R.bench_section(F.col("kind"))
    return new.select(
        "doc_id",
        "kind",
        "name",
        "code",
        R.series_code(F.col("series_prefix"), R.series_suffix(value_section, F.col("code"))).alias("value_series"),
        R.description(value_section, F.col("name")).alias("value_description"),
        R.series_code(F.col("series_prefix"), R.series_suffix(bench_section, F.col("code"))).alias("bench_series"),
        R.description(bench_section, F.col("name")).alias("bench_description"),
        "value",
        "bench",
    )


def unpivot_measures(found: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each country or currency as two measure rows.

    ``measure`` is ``DUR`` (country duration) or ``FUND`` (currency fund
    weight) with the name's value, then ``BENCH`` with its benchmark figure.
    """
    first = F.when(F.col("kind") == "country", F.lit("DUR")).otherwise(F.lit("FUND"))
    pairs = F.array(
        F.struct(first.alias("measure"), F.col("value").alias("v")),
        F.struct(F.lit("BENCH").alias("measure"), F.col("bench").alias("v")),
    )
    return found.where(F.col("kind").isin(*codes.EXPOSURE_KINDS)).select(
        *keep, "kind", "name", F.inline(pairs)
    ).withColumnRenamed("v", "value")
