"""Monitoring and review reports over the extraction results.

Every report aggregates the already-reduced extraction outputs (documents,
names, observations), never the raw pages, and relies on aggregations with
map-side partial phases, so a fund or month holding a large share of the
corpus is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factsheets.operators.documents import OK
from factsheets.operators.tables import by_document


def series_coverage_by_fund(observed: DataFrame) -> DataFrame:
    """Per fund and series: documents reporting it and their share of the fund's accepted documents.

    ``observed`` holds the observations plus one row per accepted document
    with a null ``series_code`` (see ``extract_rows``), so one aggregation
    counts both; the fund totals are spread by a window over that small
    result.
    """
    counts = observed.groupBy("fund_code", "series_code").agg(F.count(F.lit(1)).alias("n_documents"))
    docs = F.sum(F.when(F.col("series_code").isNull(), F.col("n_documents"))).over(Window.partitionBy("fund_code"))
    return (
        counts.withColumn("_docs", docs)
        .where(F.col("series_code").isNotNull())
        .select("fund_code", "series_code", "n_documents", (F.col("n_documents") / F.col("_docs")).alias("share"))
    )


def one_value_per_month(observations: DataFrame) -> DataFrame:
    """One value per fund, month and series: ``fund_code, period, series_code, doc_id, value, n_values``.

    Of several documents the one with the greatest id counts, for each series
    on its own; ``n_values`` is the number of different values they give.
    Equal values are gathered first, so a month with very many documents
    leaves a few rows before the second step.
    """
    key = ["fund_code", "period", "series_code"]
    number = F.col("value") + F.lit(0.0)  # a negative zero is no value of its own
    values = observations.groupBy(*key, number.alias("number")).agg(F.max("doc_id").alias("doc_id"), F.max_by("value", "doc_id").alias("value"))
    last = values.groupBy(*key).agg(F.max(F.struct("doc_id", "value")).alias("last"), F.count(F.lit(1)).alias("n_values"))
    return last.select(*key, "last.doc_id", "last.value", "n_values")


def consensus_positions(observations: DataFrame) -> DataFrame:
    """How the funds stand to each country and currency, month by month.

    ``period, kind, code, n_funds, n_overweight, n_underweight,
    median_active`` over the relative-to-benchmark values; each fund counts
    once a month (see :func:`one_value_per_month`), and only if it reports
    the code.  ``observations`` must carry ``series``, the code without prefix.
    """
    active = observations.where(F.col("series").startswith("COUNTRY.BENCH.") | F.col("series").startswith("FX.BENCH."))
    per_fund = active.groupBy("fund_code", "period", "series").agg(F.max_by("value", "doc_id").alias("value"))
    kind = F.when(F.col("series").startswith("COUNTRY."), "country").otherwise("currency")
    # The code stands between the second point and the closing ".M" and may hold points itself.
    code = F.regexp_extract("series", r"(?s)\A\w+\.BENCH\.(.*)\.M\z", 1)
    return per_fund.groupBy("period", kind.alias("kind"), code.alias("code")).agg(
        F.count(F.lit(1)).alias("n_funds"),
        F.count_if(F.col("value") > 0).alias("n_overweight"),
        F.count_if(F.col("value") < 0).alias("n_underweight"),
        F.median("value").alias("median_active"),
    )


def latest_value_per_series(observations: DataFrame) -> DataFrame:
    """Per fund and series, the observation of the greatest period (then document id)."""
    latest = observations.groupBy("fund_code", "series_code").agg(
        F.max(F.struct("period", "doc_id", "value")).alias("_l")
    )
    return latest.select("fund_code", "series_code", "_l.period", "_l.doc_id", "_l.value")


def _month_start(period) -> F.Column:
    return F.to_date(F.concat(period, F.lit("-01")))


def period_gaps_by_fund(documents: DataFrame) -> DataFrame:
    """Months strictly between a fund's first and last accepted month without an accepted factsheet."""
    months = documents.select("fund_code", "period").distinct()
    bounds = months.groupBy("fund_code").agg(F.min("period").alias("_lo"), F.max("period").alias("_hi"))
    calendar = bounds.select(
        "fund_code",
        F.explode(
            F.sequence(_month_start(F.col("_lo")), _month_start(F.col("_hi")), F.expr("INTERVAL 1 MONTH"))
        ).alias("_m"),
        "_lo",
        "_hi",
    ).select("fund_code", F.date_format("_m", "yyyy-MM").alias("period"), "_lo", "_hi")
    inside = calendar.where((F.col("period") > F.col("_lo")) & (F.col("period") < F.col("_hi")))
    return inside.join(months, ["fund_code", "period"], "left_anti").select("fund_code", "period")


def approx_distinct_unmapped_names(mapped: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per period and kind, the estimated number of distinct unmapped names.

    HyperLogLog++ with a relative standard deviation of ``rsd``: a fixed
    sketch per group, whatever the number of names.
    """
    unmapped = mapped.where(~F.col("in_map"))
    return unmapped.groupBy("period", "kind").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("estimate")
    )


def approx_series_quantiles(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per series (code without fund prefix): count, approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error
    is at most ``n / accuracy``.
    """
    q = observations.groupBy(F.col("series")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("series", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def new_measures_by_period(report: DataFrame, status: DataFrame) -> DataFrame:
    """Per period and kind: report rows, distinct names and distinct documents."""
    dated = report.join(status.select("doc_id", "period"), "doc_id")
    return dated.groupBy("period", "kind").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.countDistinct("name").alias("n_names"),
        F.countDistinct("doc_id").alias("n_documents"),
    )


def table_kind_counts(classified: DataFrame) -> DataFrame:
    """Tables and documents per classified kind, ``unclassified`` for none."""
    kinds = classified.select(
        "doc_id", F.coalesce(F.col("table_kind"), F.lit("unclassified")).alias("table_kind")
    )
    return kinds.groupBy("table_kind").agg(
        F.count(F.lit(1)).alias("n_tables"),
        F.countDistinct("doc_id").alias("n_documents"),
    )


def stale_loaded_values(loaded: DataFrame, current: DataFrame, documents_ok: DataFrame) -> DataFrame:
    """Differences between loaded observations and a fresh extraction.

    Restricted to documents accepted now that were loaded before; a full
    outer join on ``(doc_id, series_code)`` gives ``changed``, ``added``
    and ``removed`` rows, equal pairs none.
    """
    old = by_document(loaded.select("doc_id", "series_code", F.col("value").alias("loaded_value"))).distinct()
    scope = documents_ok.select("doc_id").distinct().join(loaded.select("doc_id").distinct(), "doc_id")
    old = old.join(scope, "doc_id", "left_semi")
    new = current.select("doc_id", "series_code", F.col("value").alias("current_value")).join(
        scope, "doc_id", "left_semi"
    )
    flagged = (
        old.withColumn("_in_old", F.lit(True))
        .join(new.withColumn("_in_new", F.lit(True)), ["doc_id", "series_code"], "full_outer")
        .fillna(False, subset=["_in_old", "_in_new"])
    )
    change = (
        F.when(~F.col("_in_new"), F.lit("removed"))
        .when(~F.col("_in_old"), F.lit("added"))
        .when(~F.col("loaded_value").eqNullSafe(F.col("current_value")), F.lit("changed"))
    )
    return flagged.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "doc_id", "series_code", "change", "loaded_value", "current_value"
    )


def duplicate_period_documents(documents: DataFrame) -> DataFrame:
    """Fund months covered by more than one accepted factsheet, with their ids.

    The fund months are counted first (a hash aggregation); ids are gathered
    only for the months with two or more documents, not for every month.
    """
    docs = documents.select("fund_code", "period", "doc_id")
    counts = docs.groupBy("fund_code", "period").agg(F.count(F.lit(1)).alias("n_documents"))
    repeated = counts.where(F.col("n_documents") >= 2)
    ids = (
        docs.join(repeated.select("fund_code", "period"), ["fund_code", "period"], "left_semi")
        .groupBy("fund_code", "period")
        .agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids"))
    )
    return repeated.join(ids, ["fund_code", "period"]).select("fund_code", "period", "n_documents", "doc_ids")


def rejected_documents(status: DataFrame, funds: DataFrame) -> DataFrame:
    """Documents that cannot be used, with the reason; unknown funds first."""
    known = funds.select("fund_code").distinct().withColumn("_known", F.lit(True))
    flagged = status.join(known, "fund_code", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_fund")).when(F.col("status") != OK, F.col("status"))
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "doc_id",
            "fund_code",
            "reason",
            F.when(F.col("reason") == "decode_error", F.col("error")).alias("error"),
            "n_copies",
        )
    )


def unmapped_name_frequency(mapped: DataFrame) -> DataFrame:
    """How often each name missing from the code book appears, for vocabulary upkeep.

    ``mapped`` carries each document's ``period``.  Per kind and name: its
    fallback code, the documents with it and their first and last period.
    """
    return (
        mapped.where(~F.col("in_map"))
        .groupBy("kind", "name", "code")
        .agg(
            F.count(F.lit(1)).alias("n_documents"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )


def gate(spark: SparkSession, counts: dict[str, DataFrame]) -> DataFrame:
    """``check, n, passed`` for named single-column count frames."""
    rows = None
    for check, df in counts.items():
        row = df.select(F.lit(check).alias("check"), F.col(df.columns[0]).cast("long").alias("n"))
        rows = row if rows is None else rows.unionByName(row)
    return rows.withColumn("passed", F.col("n") > 0)


class EmptyStageError(RuntimeError):
    """A stage of a job has no data, so nothing is written."""


def enforce(checks: DataFrame) -> None:
    """Raise :class:`EmptyStageError` when any check failed (a few rows are collected)."""
    failed = [r["check"] for r in checks.collect() if not r["passed"]]
    if failed:
        raise EmptyStageError("no data at: " + ", ".join(failed))


def count_of(df: DataFrame, name: str = "n") -> DataFrame:
    """A one-row frame with the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))
