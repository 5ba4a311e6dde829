"""Decoder, payload files and folder listings on hand-made payloads (all made up for the test)."""

import json

from factsheets.sources import decode as DEC
from factsheets.sources import files as FS

GOOD = json.dumps({"pages": [{"text": "AS AT 31 Jan 2025", "tables": [[["Country Duration", None], ["Peru 1.0", "0.5"]]]}]})

PAYLOADS = [
    (1, GOOD.encode()),
    (2, b""),
    (3, b"%PDF-1.7 truncated"),
    (4, b"\xff\xfe not utf-8"),
    (5, json.dumps([1, 2]).encode()),
    (6, json.dumps({"pages": [{"text": 5, "tables": []}]}).encode()),
    (7, json.dumps({"pages": [{"text": "x", "tables": [[["a", 3]]]}]}).encode()),
    (8, None),
    (9, json.dumps({"pages": []}).encode()),
]


def test_a_bad_payload_voids_only_itself(spark):
    docs = spark.createDataFrame(PAYLOADS, "doc_id long, content binary")
    got = {r["doc_id"]: (r["pages"], r["error"]) for r in DEC.decode_documents(docs).collect()}
    assert set(got) == {p[0] for p in PAYLOADS}
    readable = {k for k, (pages, error) in got.items() if error is None}
    assert readable == {1, 9}
    assert all(pages is None and error for k, (pages, error) in got.items() if k not in readable)
    page = got[1][0][0]
    assert page["text"] == "AS AT 31 Jan 2025"
    assert [list(r) for r in page["tables"][0]] == [["Country Duration", None], ["Peru 1.0", "0.5"]]
    assert got[9][0] == []


def test_decoder_keeps_extra_columns(spark):
    docs = spark.createDataFrame([("a", "F1", GOOD.encode())], "doc_id string, fund_code string, content binary")
    row = DEC.decode_documents(docs, keep=("fund_code",)).collect()[0]
    assert (row["doc_id"], row["fund_code"], row["error"]) == ("a", "F1", None)


def test_stored_files_round_trip_and_rewrite_the_same(spark, tmp_path):
    files = spark.createDataFrame(
        [("F1/a one.pdf", b"abc"), ("F1/b.pdf", b"x" * 128), ("F2/c.pdf", b"\x00\x01")],
        "file_name string, content binary",
    )
    folder = str(tmp_path / "store")
    for _ in range(2):  # a retried write gives the same files
        written = {r["file_name"]: r["length"] for r in FS.store_files(files, folder).collect()}
        assert written == {"F1/a one.pdf": 3, "F1/b.pdf": 128, "F2/c.pdf": 2}
    back = {r["file_name"]: bytes(r["content"]) for r in FS.read_files(spark, folder, recursive=True).collect()}
    assert back == {"F1/a one.pdf": b"abc", "F1/b.pdf": b"x" * 128, "F2/c.pdf": b"\x00\x01"}
    sizes = {r["file_name"]: r["size_kb"] for r in FS.document_inventory(spark, folder).collect()}
    assert sizes["F1/b.pdf"] == 0.12  # 0.125 rounds half to even
    top = {r["file_name"] for r in FS.scan_documents(spark, folder + "/F1").collect()}
    assert top == {"a one.pdf", "b.pdf"}
    single = {r["file_name"] for r in FS.scan_documents(spark, folder + "/F2/c.pdf").collect()}
    assert single == {"c.pdf"}
