"""Whole-job behaviour: restarted streams, resumed runs and the empty-stage gate."""

import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from table_files import data_dir
from pyspark.sql import functions as F

from factsheets.plans import extraction as X
from factsheets.plans import jobs as J
from factsheets.plans.reports import EmptyStageError
from factsheets.sources import tables as S
from factsheets.streaming import extract as STR


def _obs_key(rows):
    return sorted((r["doc_id"], r["series_code"], r["value"]) for r in rows)


@pytest.fixture(scope="module")
def small(spark):
    folder = data_dir("sf0.001")
    return folder, S.decoded_sheets(spark, folder), S.funds(spark, folder), S.code_book(spark, folder)


def test_restarted_stream_neither_loses_nor_repeats(spark, small, tmp_path):
    folder, sheets, funds, book = small
    table = pq.read_table(os.path.join(folder, "decoded_sheets.parquet"))
    source = tmp_path / "incoming"
    source.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), source / "part-0.parquet")
    out = str(tmp_path / "run")
    first = STR.stream_observations(spark, str(source), funds, book, out).collect()
    # more deliveries arrive: the rest, and a second copy of the first part
    pq.write_table(table.slice(half), source / "part-1.parquet")
    pq.write_table(table.slice(0, half), source / "part-2.parquet")
    second = STR.stream_observations(spark, str(source), funds, book, out).collect()
    assert len(first) <= len(second)
    assert _obs_key(second) == _obs_key(X.long_observations(sheets, funds, book).collect())


def test_stream_status_counts_count_each_document_once(spark, small, tmp_path):
    folder, sheets, _, _ = small
    table = pq.read_table(os.path.join(folder, "decoded_sheets.parquet"))
    source = tmp_path / "incoming"
    source.mkdir()
    pq.write_table(table, source / "part-0.parquet")
    out = str(tmp_path / "run")
    STR.stream_status_counts(spark, str(source), out)
    pq.write_table(table, source / "part-1.parquet")
    got = {(r["fund_code"], r["status"]): r["n_documents"] for r in STR.stream_status_counts(spark, str(source), out).collect()}
    from factsheets.operators.documents import document_status

    want = {}
    for r in document_status(sheets).collect():
        want[(r["fund_code"], r["status"])] = want.get((r["fund_code"], r["status"]), 0) + 1
    assert got == want


def test_second_resume_processes_nothing(spark, small, tmp_path):
    folder, sheets, funds, book = small
    ledger = S.run_ledger(spark, folder)
    ledger_dir = str(tmp_path / "ledger")
    first = J.resume(spark, sheets, ledger, funds, book, ledger_dir, str(tmp_path / "out1")).collect()
    finished = {r["doc_id"] for r in ledger.where(F.col("status") != "started").collect()}
    pending = sheets.where(~F.col("doc_id").isin(*finished)) if finished else sheets
    assert _obs_key(first) == _obs_key(X.long_observations(pending, funds, book).collect())
    second = J.resume(spark, sheets, ledger, funds, book, ledger_dir, str(tmp_path / "out2")).collect()
    assert second == []
    log = spark.read.parquet(ledger_dir)
    n_pending = pending.select("doc_id").distinct().count()
    assert log.where(F.col("status") == "started").count() == n_pending
    assert log.where(F.col("status") != "started").count() == n_pending


def test_gate_stops_before_writing(spark, small, tmp_path):
    folder, _, funds, _ = small
    # a listing page without any download card, made up for the test
    pages = spark.createDataFrame(
        [(1, "HAEMLCB00", "https://www.example.test/list", "<ul><li>Annual report</li></ul>")],
        "page_id long, fund_code string, url string, html string",
    )
    captures = S.http_captures(spark, folder)
    out = tmp_path / f"collect-{uuid.uuid4().hex}"
    with pytest.raises(EmptyStageError, match="cards"):
        J.collect_documents(spark, pages, captures, funds, str(out))
    assert not out.exists()


def test_require_non_empty_counts(spark, small):
    folder = small[0]
    rows = {r["check"]: (r["n"], r["passed"]) for r in J.require_non_empty(spark, folder).collect()}
    assert set(rows) == {"cards", "matching_cards", "documents", "usable_documents"}
    assert all(passed for _, passed in rows.values())
    assert rows["documents"][0] == pa.compute.count_distinct(
        pq.read_table(os.path.join(folder, "decoded_sheets.parquet")).column("doc_id")
    ).as_py()
