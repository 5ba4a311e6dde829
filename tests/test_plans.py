"""Physical plans: one pass over the pages, no Python in the extraction, broadcast dimensions."""

import re

import pytest
from table_files import data_dir

from factsheets import queries as Q


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def scans_of(plan, table):
    return len(re.findall(rf"Location: \w+ \[[^\]]*{table}\.parquet\]", plan))


@pytest.mark.parametrize("name", ["long_observations_plan", "align_to_registry", "series_coverage_by_fund"])
def test_extraction_reads_the_pages_once_without_python(spark, capsys, name):
    folder = data_dir("sf0.001")
    if name == "long_observations_plan":
        from factsheets.plans import extraction as X
        from factsheets.sources import tables as S

        df = X.long_observations(S.decoded_sheets(spark, folder), S.funds(spark, folder), S.code_book(spark, folder))
    else:
        df = getattr(Q, name)(spark, folder)
    plan = plan_of(df, capsys)
    assert scans_of(plan, "decoded_sheets") == 1
    assert "EvalPython" not in plan
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_card_texts_are_cleaned_once(spark, capsys):
    plan = plan_of(Q.filter_cards(spark, data_dir("sf0.001")), capsys)
    assert plan.count("ArrowEvalPython (") == 1
    assert scans_of(plan, "fund_pages") == 1


def test_latest_capture_leaves_payloads_out(spark, capsys):
    plan = plan_of(Q.attach_responses(spark, data_dir("sf0.001")), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    capture_schemas = [s for s in schemas if "capture_id" in s]
    assert capture_schemas and all("content:binary" not in s for s in capture_schemas)


@pytest.mark.parametrize("name", ["clean_number", "latest_value_per_series"])
def test_rows_are_aggregated_by_document_only(spark, capsys, name):
    plan = plan_of(getattr(Q, name)(spark, data_dir("sf0.001")), capsys)
    # Nothing is aggregated before the rows are dealt out by document, so no task holds all rows of a file split.
    # The details list operators in the order in which rows pass them.
    details = plan[plan.index("\n(1) ") :]
    assert "Aggregate" not in details[: details.index("REPARTITION_BY_NUM")]
    assert re.search(r"hashpartitioning\(doc_id#\d+, \d+\), REPARTITION_BY_NUM", details)


@pytest.mark.parametrize("name", ["upsert_loaded_series", "stale_loaded_values"])
def test_loaded_rows_are_dealt_out_before_copies_are_removed(spark, capsys, monkeypatch, name):
    monkeypatch.setattr("factsheets.plans.jobs.publish_table", lambda table, place: table)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        plan = plan_of(getattr(Q, name)(spark, data_dir("sf0.001")), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    details = plan[plan.index("\n(1) ") :]  # the loaded rows come first
    assert "loaded_series" in details[: details.index("Exchange")]
    assert "Aggregate" not in details[: details.index("REPARTITION_BY_NUM")]


def test_wide_rows_are_laid_out_after_sorting(spark, capsys):
    plan = plan_of(Q.monthly_series_fixed_columns(spark, data_dir("sf0.001")), capsys)
    details = plan[plan.index("\n(1) ") :]
    # Sorting reads its input twice, so the columns are made from the sorted rows.
    assert details.index("PORTSTST.YIELD.M#") > details.index("rangepartitioning(row_no")
