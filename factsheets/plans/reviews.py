"""Reviews of the extracted series: their history, and what the factsheets were misread for.

Each review starts from the observations or the table rows, never from whole
documents, and gathers per document or per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factsheets.functions import text as T
from factsheets.operators import codes, tables
from factsheets.operators.documents import INVALID_DATE, OK, document_text
from factsheets.plans import extraction as X

SERIES_KEY = ("fund_code", "period", "series_code")


def series_vintages(sheets: DataFrame, funds: DataFrame, code_book: DataFrame) -> DataFrame:
    """Which value stood for each fund, month and series at any past moment.

    ``fund_code, period, series_code, valid_from, valid_to, value``: one row per
    stretch of time with the same value; ``valid_to`` is null while it stands.
    A document counts from its ``decoded_at`` on, and of those that count the
    greatest ``doc_id`` gives the value.  Documents decoded at one moment are
    reduced to one before the rows of a series are put in order.
    """
    observations = X.extract(sheets, funds, code_book, (*X.DOC_KEYS, "decoded_at")).observations
    moments = observations.groupBy(*SERIES_KEY, "decoded_at").agg(F.max(F.struct("doc_id", "value")).alias("latest"))
    in_time = Window.partitionBy(*SERIES_KEY).orderBy("decoded_at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = moments.select(*SERIES_KEY, "decoded_at", F.max("latest").over(so_far)["value"].alias("value"))
    before = standing.withColumn("before", F.lag("value").over(in_time))
    changes = before.where(~F.col("value").eqNullSafe(F.col("before")))
    return changes.select(
        *SERIES_KEY, F.col("decoded_at").alias("valid_from"), F.lead("decoded_at").over(in_time).alias("valid_to"), "value"
    )


def position_changes(observations: DataFrame) -> DataFrame:
    """How each fund's active positions differ from those of the month before.

    ``fund_code, kind, period, code, previous_period, previous_active, active,
    change`` over the relative-to-benchmark values.  The month before is the
    latest earlier one in which the fund has any position of the kind.
    ``change`` is ``entered``, ``left``, ``raised`` or ``cut``; equal positions
    give no row.  ``observations`` must carry ``series``, the code without prefix.

    Every position is laid beside the next month's by giving it that month's
    name, so one aggregation compares the two.
    """
    active = observations.where(F.col("series").startswith("COUNTRY.BENCH.") | F.col("series").startswith("FX.BENCH."))
    kind = F.when(F.col("series").startswith("COUNTRY."), "country").otherwise("currency").alias("kind")
    code = F.regexp_extract("series", r"(?s)\A\w+\.BENCH\.(.*)\.M\z", 1).alias("code")
    held = active.groupBy("fund_code", kind, "period", code).agg(F.max_by("value", "doc_id").alias("value"))
    months = held.select("fund_code", "kind", "period").distinct()
    in_time = Window.partitionBy("fund_code", "kind").orderBy("period")
    months = months.withColumns({"earlier": F.lag("period").over(in_time), "later": F.lead("period").over(in_time)})

    def side(period: str, previous: str, before: F.Column, now: F.Column) -> F.Column:
        return F.struct(F.col(period).alias("month"), F.col(previous).alias("previous_period"), before.alias("before"), now.alias("now"))

    nothing = F.lit(None).cast("double")
    sides = F.array(side("period", "earlier", nothing, F.col("value")), side("later", "period", F.col("value"), nothing))
    laid = held.join(months, ["fund_code", "kind", "period"]).select("fund_code", "kind", "code", F.inline(sides))
    both = laid.where(F.col("month").isNotNull() & F.col("previous_period").isNotNull())
    met = both.groupBy("fund_code", "kind", F.col("month").alias("period"), "code", "previous_period").agg(
        F.max("before").alias("previous_active"), F.max("now").alias("active")
    )
    change = (
        F.when(F.col("previous_active").isNull(), "entered")
        .when(F.col("active").isNull(), "left")
        .when(F.col("active") > F.col("previous_active"), "raised")
        .when(F.col("active") < F.col("previous_active"), "cut")
    )
    return met.withColumn("change", change).where(F.col("change").isNotNull())


def correct_misread_numbers(traced: DataFrame) -> DataFrame:
    """Observations whose printed number differs from the value read, with the right value.

    ``doc_id, series_code, source_text, value, corrected_value`` for the output
    of ``trace_observations``.  ``corrected_value`` is null where the text is no
    number that can be told for sure, so a person must look.
    """
    doubtful = traced.where("doubtful").withColumn("corrected_value", T.printed_number(F.col("source_text")))
    wrong = F.col("corrected_value").isNull() | (F.col("corrected_value") != F.col("value"))
    return doubtful.where(wrong).select("doc_id", "series_code", "source_text", "value", "corrected_value")


def refile_observations(sheets: DataFrame, funds: DataFrame, code_book: DataFrame) -> DataFrame:
    """Observations that belong to the month printed after "as at" but are filed elsewhere.

    ``doc_id, series_code, old_period, period, value``.  A factsheet's month
    comes from the first date in its text, which may be a launch date, or no
    real date, in which case the whole document was lost (``old_period`` null).
    """
    rows = X.document_rows(sheets, funds, only_ok=False).where(F.col("status").isin(OK, INVALID_DATE))
    stated = rows.withColumns({"old_period": F.col("period"), "period": T.to_period(T.stated_date(document_text()))})
    misfiled = stated.where(F.col("period").isNotNull() & ~F.col("period").eqNullSafe(F.col("old_period")))
    found = X.extract_rows(misfiled, code_book, ("doc_id", "series_prefix", "old_period", "period"))
    return found.observations.select("doc_id", "series_code", "old_period", "period", "value")


def audit_table_rows(sheets: DataFrame, funds: DataFrame, code_book: DataFrame) -> DataFrame:
    """What became of every row of the recognised tables: ``doc_id, page_no, table_no, row_no, table_kind, fate``.

    ``used`` rows reached the series.  The others were lost, for the first
    reason that applies: ``header``, ``short`` (under two cells), ``no_name``,
    ``separate_cells`` (name, value and benchmark in cells of their own),
    ``no_value``, ``no_benchmark``, ``unknown_label``, ``superseded`` (a later
    row has the same name) or ``overwritten`` (another name has the same code).
    """
    rows = tables.classified_rows(X.accepted_rows(sheets, funds))
    is_stat = F.col("table_kind") == tables.PORTFOLIO_STATS
    first, second, third = (F.get("cells", F.lit(i)) for i in range(3))
    read = rows.withColumns(
        {
            "name": F.when(is_stat, T.clean_label(first)).otherwise(T.split_name(first)),
            "value": F.when(is_stat, T.clean_number(second)).otherwise(T.split_value(first)),
            "bench": T.clean_number(second),
        }
    )
    no_value, no_bench = F.col("value").isNull(), F.col("bench").isNull()
    unusable = (
        F.when(F.when(is_stat, F.lower("name").contains("as at")).otherwise(F.col("row_no") == 0), "header")
        .when(F.coalesce(F.size("cells"), F.lit(0)) < 2, "short")
        .when(F.coalesce("name", F.lit("")) == "", "no_name")
        .when(~is_stat & no_value & ~no_bench & T.clean_number(third).isNotNull(), "separate_cells")
        .when(no_value, "no_value")
        .when(~is_stat & no_bench, "no_benchmark")
    )
    place = ["doc_id", "page_no", "table_no", "row_no"]
    judged = read.select(*place, "table_kind", tables.name_kind().alias("kind"), "name", unusable.alias("unusable"))
    # Repeated copies of a document go first; then one exchange serves all steps within a document.
    mapped = codes.map_names(judged.distinct().repartition("doc_id"), code_book)
    lost = F.coalesce("unusable", F.when((F.col("kind") == "stat") & ~F.col("in_map"), "unknown_label"))
    at = F.when(F.col("lost").isNull(), F.struct("page_no", "table_no", "row_no"))
    by_name, by_code = (Window.partitionBy("doc_id", "kind", c) for c in ("name", "code"))
    placed = mapped.withColumn("lost", lost).withColumn("at", at)
    placed = placed.withColumns({"first": F.min("at").over(by_name), "last": F.max("at").over(by_name)})
    # A name's first row counts for its code; rows that are lost do not take part.
    winner = F.max(F.when(F.col("lost").isNull(), F.col("first"))).over(by_code)
    fate = (
        F.when(F.col("lost").isNotNull(), F.col("lost"))
        .when(F.col("at") < F.col("last"), "superseded")
        .when(F.col("first") < F.col("winner"), "overwritten")
        .otherwise("used")
    )
    return placed.withColumn("winner", winner).select(*place, "table_kind", fate.alias("fate"))


def missed_tables(sheets: DataFrame, code_book: DataFrame) -> DataFrame:
    """Tables that list known names of a kind which the classification did not give them.

    ``doc_id, page_no, table_no, read_as, table_kind, n_rows, n_known``: the rows
    valid when the table is read as ``read_as``, and those of them whose name
    is in the code book.  Names meet the code book before anything is shuffled.
    """
    known = code_book.select("kind", "name").distinct()
    key = ["doc_id", "page_no", "table_no", "read_as", "table_kind", "n_rows"]
    found = tables.other_readings(tables.classify_tables(tables.explode_tables(sheets))).join(known, ["kind", "name"])
    # Counting different rows leaves repeated copies of a document out.
    return found.groupBy(*key).agg(F.countDistinct("valid_no").alias("n_known"))
