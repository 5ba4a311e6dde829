"""Wide and ordered views of the long observations.

The long table (``doc_id, series_code, value``) is canonical.  These views
lay it out the way analysts read monthly series: one row per accepted
factsheet, its period, and one column per registered series, sorted by
period.  Two factsheets of the same month keep separate rows.

Wide columns are named by the series code without the fund prefix
(``PORTSTST.YIELD.M``, ``COUNTRY.DUR.BRA.M``), so funds with different
prefixes share one table; ``series_prefix`` completes the code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsheets.functions.text import plain_number_text
from factsheets.operators.ordering import row_number


def sort_by_period(documents: DataFrame) -> DataFrame:
    """Accepted factsheets with ``row_no``: rank by period, then document id.

    Text compares by code point.  The ranking never gathers all rows in one
    task (see :func:`factsheets.operators.ordering.row_number`).
    """
    return row_number(documents.select("doc_id", "fund_code", "period"), ["period", "doc_id"])


def align_to_registry(observed: DataFrame, registry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every accepted factsheet against every series of its fund's registry.

    ``doc_id, ordinal, series_code, value``, value null where the factsheet
    has no observation; observations outside the registry are not shown.
    Each document's observations are gathered into a map (no shuffle: the
    rows arrive partitioned by document), and the small registry (funds x
    registered series) is broadcast and joined on the fund.
    """
    docs = per_document(observed, keys)
    reg = registry.select("fund_code", "ordinal", "series_code", "series")
    return docs.join(reg, "fund_code").select(
        "doc_id", "ordinal", "series_code", F.col("_values")[F.col("series")].alias("value")
    )


def per_document(observed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per document (``keys``) with its observations as a map, ``_values``.

    ``observed`` holds observations (``series``, ``value``) and one row per
    document with a null ``series``, so documents without any observation
    keep their row.  A document's observations are bounded by the size of
    one factsheet, and the rows arrive partitioned by document, so this
    aggregation needs no shuffle of its own.
    """
    entries = F.filter(F.collect_list(F.struct("series", "value")), lambda e: e["series"].isNotNull())
    return observed.groupBy(*keys).agg(F.map_from_entries(entries).alias("_values"))


def wide(documents: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One row per document with a column per series in ``columns``.

    ``documents`` is the output of :func:`per_document`; ``columns`` are the
    series names (codes without prefix) in output order.  All values are
    looked up by one expression: with one for each column, the generated
    method gets too long for the JVM to compile, and runs many times slower.
    """
    names = F.array(*(F.lit(c) for c in columns)).cast("array<string>")
    cells = F.transform(names, lambda c: F.col("_values")[c])
    found = documents.select(*keys, cells.alias("_cells"))
    return found.select(*keys, *[F.get("_cells", F.lit(i)).alias(c) for i, c in enumerate(columns)])


def sorted_wide(values: DataFrame, documents: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """:func:`wide` with ``row_no`` by period and document id, sorted by it.

    ``values`` is the output of :func:`per_document`.  The rows are numbered on
    ``documents`` alone, a narrow table, and laid out after they are sorted:
    sorting reads its input twice.
    """
    ranks = sort_by_period(documents).select("doc_id", "row_no")
    return wide(values.join(ranks, "doc_id").orderBy("row_no"), columns, ["row_no", *keys])


def two_header_lines(
    table: DataFrame,
    registry: DataFrame,
    columns: Sequence[str],
    numbered: bool = False,
) -> DataFrame:
    """Each fund's wide table as text lines: codes, descriptions, then data.

    ``table`` is a sorted wide table (``fund_code, row_no, period`` and the
    series ``columns``); ``registry`` gives each fund's ``series``,
    ``series_code`` and ``description``.  Line 1 is ``Time Period`` and the
    fund's series codes, line 2 a null cell and the descriptions, then one
    line per factsheet in ``row_no`` order: the period and each value as
    plain decimal text, nulls kept (one formatting expression, applied to
    the array of values).  ``line_no`` counts from 1 per fund.
    With ``numbered``, ``row_no`` already counts within each fund.
    """
    reg = registry.where(F.col("series").isin(*columns))
    header = reg.groupBy("fund_code").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "series_code", "description"))).alias("_h")
    )
    funds_with_rows = table.select("fund_code").distinct()
    header = header.join(funds_with_rows, "fund_code")
    codes = header.select(
        "fund_code",
        F.lit(1).alias("line_no"),
        F.concat(F.array(F.lit("Time Period")), F.col("_h.series_code")).alias("cells"),
    )
    descriptions = header.select(
        "fund_code",
        F.lit(2).alias("line_no"),
        F.concat(F.array(F.lit(None).cast("string")), F.col("_h.description")).alias("cells"),
    )
    ranked = table.withColumn("_line", F.col("row_no")) if numbered else row_number(
        table, ["row_no"], group=["fund_code"], name="_line"
    )
    data = ranked.select(
        "fund_code",
        (F.col("_line") + 2).alias("line_no"),
        F.concat(
            F.array(F.col("period")),
            F.transform(F.array(*[F.col(f"`{c}`") for c in columns]), plain_number_text),
        ).alias("cells"),
    )
    return codes.unionByName(descriptions).unionByName(data).select(
        "fund_code", F.col("line_no").cast("int").alias("line_no"), "cells"
    )


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Append wide results of separate runs by column name.

    Columns missing from a batch are filled with null and duplicates are
    kept; the union is a narrow concatenation, no shuffle.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
