"""Tables that change within a session, and input that must harm only itself."""

import json

from pyspark.sql import Row
from factsheets.plans import jobs as J
from factsheets.sources import tables as S
from factsheets.sources.decode import decode_documents
from pyspark.sql import functions as F
from table_files import data_dir


def test_new_files_and_new_series_are_seen(spark, tmp_path):
    book = S.code_book(spark, data_dir("sf0.001"))
    book.write.parquet(f"{tmp_path}/code_book.parquet")
    before = J._template_columns(S.code_book(spark, str(tmp_path)))
    added = [Row(kind="country", name="Newland", code="NWL", ordinal=999)]
    spark.createDataFrame(added, "kind string, name string, code string, ordinal int").write.mode("append").parquet(f"{tmp_path}/code_book.parquet")
    after = J._template_columns(S.code_book(spark, str(tmp_path)))
    assert set(after) - set(before) and any("NWL" in c for c in after)


def test_invalid_text_voids_only_its_document(spark):
    # Made up for the test: a lone surrogate is valid JSON but no valid text.
    bad = b'{"pages":[{"text":"\\ud800","tables":[]}]}'
    good = json.dumps({"pages": [{"text": "fine", "tables": []}]}).encode()
    rows = spark.createDataFrame([("a", bytearray(bad)), ("b", bytearray(good))], "doc_id string, content binary").coalesce(1)
    got = {r["doc_id"]: r for r in decode_documents(rows).collect()}
    assert got["a"]["pages"] is None and got["a"]["error"]
    assert got["b"]["error"] is None and got["b"]["pages"][0]["text"] == "fine"


def test_accepted_documents_of_unknown_funds_are_refreshed(spark, tmp_path):
    folder = data_dir("sf0.001")
    sheets, funds, book = S.decoded_sheets(spark, folder), S.funds(spark, folder), S.code_book(spark, folder)
    ok = sheets.where("doc_id = '{}'".format(J.D.document_status(sheets).where("status = 'ok'").first()["doc_id"])).withColumn("fund_code", F.lit("NOFUND"))
    old = ok.select("doc_id", "fund_code", F.lit("2020-01").alias("period"), F.lit("X").alias("series_code"), F.lit(1.0).alias("value"), F.current_timestamp().alias("loaded_at"))
    other = old.withColumn("doc_id", F.lit("archive/x"))
    got = J.upsert_loaded_series(old.unionByName(other), ok, funds, book, f"{tmp_path}/out").collect()
    assert [r["doc_id"] for r in got] == ["archive/x"]
