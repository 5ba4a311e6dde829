"""Table-level steps: flatten, classify and read the three kinds of table.

A decoded factsheet carries ruled tables on its pages.  Three kinds matter:

* ``portfolio_stats`` - label and value rows (yield to maturity, durations),
* ``country_duration`` - country, duration and relative-to-benchmark rows,
* ``fx_weights`` - currency, fund weight and relative-to-benchmark rows.

A table's kind is read from the lower-cased text of its first three rows.
Every step here is a narrow transformation (``posexplode`` and column
expressions), so it runs map-side on each delivered copy; only
:func:`last_value_per_name` aggregates.

Positions.  A row's place in reading order is ``(page_no, table_no,
row_no)``.  Aggregations compare the number of the table within its document
and the row's number, packed into one ``long``, so that ``max_by``/``min``
stay fixed-width hash aggregations.  An array has fewer than 2**31 elements,
so every position fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factsheets.functions import text as T

PORTFOLIO_STATS = "portfolio_stats"
COUNTRY_DURATION = "country_duration"
FX_WEIGHTS = "fx_weights"

# Table kind -> kind of the names it holds, as used by the code book.
NAME_KIND = {PORTFOLIO_STATS: "stat", COUNTRY_DURATION: "country", FX_WEIGHTS: "currency"}

_ROW_BITS = 31


def kind_of_head(head: Column) -> Column:
    """Kind of a table from the lower-cased text of its first three rows.

    The first matching rule wins: ``portfolio_stats`` if the head mentions
    "yield to maturity", or both "yield" and "modified duration";
    ``country_duration`` if it mentions "country" and "duration";
    ``fx_weights`` if "currency" and "fund"; otherwise null.
    """
    return (
        F.when(
            head.contains("yield to maturity") | (head.contains("yield") & head.contains("modified duration")),
            F.lit(PORTFOLIO_STATS),
        )
        .when(head.contains("country") & head.contains("duration"), F.lit(COUNTRY_DURATION))
        .when(head.contains("currency") & head.contains("fund"), F.lit(FX_WEIGHTS))
    )


def table_kind(table: Column) -> Column:
    """Kind of a table (see :func:`kind_of_head`), computing its head text once."""
    return F.transform(F.array(T.table_head(table)), kind_of_head)[0]


def explode_tables(sheets: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per table: ``keep`` columns, ``page_no``, ``table_no``, ``table``.

    Only the ``tables`` field of the pages is read.  Unreadable documents
    (null pages) give nothing.
    """
    pages = sheets.select(*keep, F.posexplode(F.col("pages.tables")).alias("page_no", "tables"))
    return pages.select(*keep, "page_no", F.posexplode("tables").alias("table_no", "table"))


def explode_rows(tables: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per table row: ``keep``, ``page_no``, ``table_no``, ``row_no``, ``cells``.

    Tables without rows give nothing; a row with no cells keeps its empty
    array and null or ragged cells are kept as they are.
    """
    return tables.select(*keep, "page_no", "table_no", F.posexplode("table").alias("row_no", "cells"))


def classify_tables(tables: DataFrame) -> DataFrame:
    """Add ``table_kind`` to the output of :func:`explode_tables`, for tables with rows."""
    return tables.where(F.size("table") > 0).withColumn("table_kind", table_kind(F.col("table")))


# Kind given to the one marker row that every document contributes when
# its documents are wanted alongside its table rows.
DOCUMENT = "document"


def classified_tables(
    sheets: DataFrame, keep: tuple[str, ...] = ("doc_id",), with_documents: bool = False
) -> DataFrame:
    """Tables of a known kind: ``keep``, ``table_place``, ``page_no``, ``table_no``, ``table``, ``table_kind``.

    ``table_place`` numbers the tables of a document in reading order.
    One generator splits a document into its tables, numbered by page and
    place on the page, and computes each table's kind, so the filter on the
    kind cannot be rewritten into a second evaluation of the classifier.
    With ``with_documents`` every document also yields one marker row
    (``table_kind`` = ``document``, positions -1), so that later steps can
    list the documents from the same pass over the pages.
    """
    tables = F.flatten(
        F.transform(
            F.col("pages.tables"),
            lambda page, p: F.transform(
                page,
                lambda t, i: F.struct(
                    p.alias("page_no"), i.alias("table_no"), t.alias("table"), table_kind(t).alias("table_kind")
                ),
            ),
        )
    )
    if with_documents:
        marker = F.struct(
            F.lit(-1).alias("page_no"),
            F.lit(-1).alias("table_no"),
            F.lit(None).cast("array<array<string>>").alias("table"),
            F.lit(DOCUMENT).alias("table_kind"),
        )
        tables = F.concat(F.array(marker), F.coalesce(tables, F.array().cast(tables_type())))
    placed = sheets.select(*keep, F.posexplode(tables).alias("table_place", "_t"))
    return placed.select(*keep, "table_place", "_t.*").where(F.col("table_kind").isNotNull())


def tables_type() -> str:
    """Type of the array of located tables built by :func:`classified_tables`."""
    return "array<struct<page_no:int,table_no:int,table:array<array<string>>,table_kind:string>>"


def classified_rows(sheets: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Rows of the tables of a known kind, with ``table_kind``."""
    return explode_rows(classified_tables(sheets, keep), (*keep, "table_kind"))


def _cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


def stat_rows(rows: DataFrame) -> DataFrame:
    """Label and value rows of portfolio-statistics tables.

    Every row, the first included, whose cells 0 and 1 are non-empty text.
    ``label`` is the cleaned cell 0 and ``value`` the number in cell 1.
    Empty labels, labels containing "as at" in any case and rows without a
    number are dropped; later cells are ignored.
    """
    c0, c1 = _cell(0), _cell(1)
    label = T.clean_label(c0)
    value = T.clean_number(c1)
    return (
        rows.where((F.col("table_kind") == PORTFOLIO_STATS) & (c0 != "") & (c1 != ""))
        .withColumn("label", label)
        .withColumn("value", value)
        .where((F.col("label") != "") & ~F.lower(F.col("label")).contains("as at") & F.col("value").isNotNull())
    )


def exposure_rows(rows: DataFrame, table_kind_name: str) -> DataFrame:
    """Name, value and benchmark rows of country-duration or FX tables.

    Rows after row 0 with at least two cells.  Name and value share cell 0
    (``Brazil 0.75``) and are split at its last space; the benchmark figure
    is cell 1.  A row is valid when the name is non-empty and both numbers
    are present; zero is a value.  Later cells are ignored, so a row whose
    name and value sit in separate cells has no value and is dropped.
    """
    c0, c1 = _cell(0), _cell(1)
    return (
        rows.where((F.col("table_kind") == table_kind_name) & (F.col("row_no") > 0) & (F.size("cells") >= 2))
        .withColumn("name", T.split_name(c0))
        .withColumn("value", T.split_value(c0))
        .withColumn("bench", T.clean_number(c1))
        .where(
            F.col("name").isNotNull()
            & (F.col("name") != "")
            & F.col("value").isNotNull()
            & F.col("bench").isNotNull()
        )
    )


def _read_row(is_stat: Column, cells: Column, row_no: Column, with_source: bool) -> Column:
    """One table row read as ``struct<row_no, name, value, bench>`` (fields null when unusable).

    ``with_source`` adds ``value_source`` and ``bench_source``, the texts the
    numbers were read from.
    """
    c0, c1 = F.get(cells, 0), F.get(cells, 1)
    stat_ok = is_stat & (c0 != "") & (c1 != "")
    exposure_ok = ~is_stat & (row_no > 0) & (F.size(cells) >= 2)
    fields = [
        row_no.alias("row_no"),
        F.when(stat_ok, T.clean_label(c0)).when(exposure_ok, T.split_name(c0)).alias("name"),
        F.when(stat_ok, T.clean_number(c1)).when(exposure_ok, T.split_value(c0)).alias("value"),
        F.when(exposure_ok, T.clean_number(c1)).alias("bench"),
    ]
    if with_source:
        fields += [F.when(is_stat, c1).otherwise(T.split_value_text(c0)).alias("value_source"), F.when(~is_stat, c1).alias("bench_source")]
    return F.struct(*fields)


def _is_valid(is_stat: Column, r: Column) -> Column:
    name, value = r["name"], r["value"]
    stat = is_stat & (name != "") & ~F.lower(name).contains("as at") & value.isNotNull()
    exposure = ~is_stat & (name != "") & value.isNotNull() & r["bench"].isNotNull()
    return F.coalesce(stat | exposure, F.lit(False))


SOURCES = ("value_source", "bench_source")


def name_kind() -> Column:
    """Kind of the names that a table of ``table_kind`` holds; any other kind stays as it is."""
    kind = F.col("table_kind")
    for table, names in NAME_KIND.items():
        kind = F.when(F.col("table_kind") == table, names).otherwise(kind)
    return kind


def other_readings(tables: DataFrame) -> DataFrame:
    """The names that each classified table gives when read as a kind it was not given.

    One row per valid row: the table's place and ``table_kind``, ``read_as``,
    the ``kind`` of the names, ``n_rows`` valid in all, ``valid_no`` and ``name``.
    """

    def names(is_stat: Column) -> Column:
        read = F.transform("table", lambda cells, i: _read_row(is_stat, cells, i, False))
        return F.transform(F.filter(read, lambda r: _is_valid(is_stat, r)), lambda r: r["name"])

    def readings(exposures: Column) -> Column:
        found = {PORTFOLIO_STATS: names(F.lit(True)), COUNTRY_DURATION: exposures, FX_WEIGHTS: exposures}
        return F.array(*(F.struct(F.lit(t).alias("read_as"), F.lit(NAME_KIND[t]).alias("kind"), n.alias("names")) for t, n in found.items()))

    # Countries and currencies are read alike; the one-element list makes that happen once.
    both = F.flatten(F.transform(F.array(names(F.lit(False))), readings))
    place = ["doc_id", "page_no", "table_no", "table_kind"]
    other = tables.select(*place, F.inline(both)).where(~F.col("read_as").eqNullSafe(F.col("table_kind")))
    return other.select(*place, "read_as", "kind", F.size("names").cast("long").alias("n_rows"), F.posexplode("names").alias("valid_no", "name"))


def valid_rows(
    sheets: DataFrame, keep: tuple[str, ...] = ("doc_id",), with_documents: bool = False, with_source: bool = False
) -> DataFrame:
    """Every valid row of the three table kinds, as ``kind, name, value, bench`` with its position.

    ``kind`` is ``stat`` (name = cleaned label, bench null), ``country``
    (value = duration) or ``currency`` (value = fund weight).  Each table's
    rows are read and filtered inside the generator that splits the table
    into rows, so every cell is parsed exactly once and only valid rows are
    emitted.  With ``with_documents`` each document adds one row of kind
    ``document`` (see :func:`classified_tables`); ``with_source`` adds the
    texts that the numbers were read from.
    """
    tables = classified_tables(sheets, keep, with_documents)
    is_stat = F.col("table_kind") == PORTFOLIO_STATS
    read = F.transform("table", lambda cells, i: _read_row(is_stat, cells, i, with_source))
    valid = F.filter(read, lambda r: _is_valid(is_stat, r))
    if with_documents:
        empty = [("name", "string"), ("value", "double"), ("bench", "double"), *((c, "string") for c in SOURCES if with_source)]
        marker = F.array(F.struct(F.lit(-1).alias("row_no"), *(F.lit(None).cast(t).alias(c) for c, t in empty)))
        valid = F.when(F.col("table_kind") == DOCUMENT, marker).otherwise(valid)
    return tables.select(*keep, name_kind().alias("kind"), "table_place", "page_no", "table_no", F.inline(valid))


def row_list() -> Column:
    """All valid rows of a document as one array, for steps that must move whole documents.

    ``inline`` of it gives the columns of :func:`valid_rows`.  The pages stay behind.
    """
    tables = F.flatten(
        F.transform(
            F.col("pages.tables"),
            lambda page, p: F.transform(
                page, lambda t, i: F.struct(p.alias("page_no"), i.alias("table_no"), t.alias("table"), table_kind(t).alias("table_kind"))
            ),
        )
    )

    def rows_of(t: Column, place: Column) -> Column:
        is_stat = t["table_kind"] == PORTFOLIO_STATS
        kind = F.when(is_stat, "stat").when(t["table_kind"] == COUNTRY_DURATION, "country").otherwise("currency")
        read = F.transform(t["table"], lambda cells, i: _read_row(is_stat, cells, i, False))
        where = [kind.alias("kind"), place.alias("table_place"), t["page_no"].alias("page_no"), t["table_no"].alias("table_no")]
        rows = F.transform(F.filter(read, lambda r: _is_valid(is_stat, r)), lambda r: F.struct(*where, *(r[c].alias(c) for c in ("row_no", "name", "value", "bench"))))
        return F.when(t["table_kind"].isNotNull(), rows).otherwise(F.slice(rows, 1, 0))

    return F.flatten(F.transform(tables, rows_of))


def _position() -> Column:
    """A row's place within its document as one sortable ``long``."""
    return F.shiftleft(F.col("table_place").cast("long"), _ROW_BITS) + F.col("row_no")


def by_document(rows: DataFrame) -> DataFrame:
    """``rows`` partitioned by ``doc_id`` into ``spark.sql.shuffle.partitions`` parts.

    Aggregations of a document's rows then hold one part at a time.  Without
    this, they would hold all rows of a file split, or of the many small parts
    that Spark puts together, and take memory in proportion.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")


def last_value_per_name(valid: DataFrame, keep: tuple[str, ...] = ("doc_id",), with_source: bool = False) -> DataFrame:
    """Within each document, the last valid row of every kind and name wins.

    Returns ``keep`` (which must identify the document), ``kind``, ``name``,
    ``value``, ``bench``, ``n_rows`` and the position of the name's first
    valid row, as ``first_page_no, first_table_no, first_row_no`` and as one
    sortable number, ``first_pos``.  ``with_source`` adds the position of the
    last valid row (``page_no, table_no, row_no``) and its source texts.

    The rows are hash-partitioned by document once, which serves every
    aggregation keyed by document (copies, names, code collisions, new
    measures, wide rows) without another exchange.  Copies of a document give
    identical rows; an aggregation on the row's document, name and position
    removes them.  One document's rows are bounded by the size of one factsheet.
    """
    # Copies agree on every value, so any copy's value will do; keeping the
    # values out of the grouping key also keeps a negative zero as printed.
    carried = ["value", "bench", "page_no", "table_no", "row_no", *(SOURCES if with_source else ())]
    rows = (
        by_document(valid)
        .groupBy(*keep, "kind", "name", _position().alias("pos"))
        .agg(*(F.first(c).alias(c) for c in carried))
    )
    last = [F.max_by(c, "pos").alias(c) for c in (carried if with_source else ("value", "bench"))]
    first = [F.min_by(c, "pos").alias(f"first_{c}") for c in ("page_no", "table_no", "row_no")]
    return rows.groupBy(*keep, "kind", "name").agg(*last, F.count(F.lit(1)).alias("n_rows"), *first, F.min("pos").alias("first_pos"))
