"""The extraction queries against a plain-Python model, on whole test tables.

Runs on the smallest generated tables and on the odd copy (nulls, repeated
rows and repeated keys).
"""

import math

import brute
import pytest
from table_files import data_dir, rows_of

from factsheets import queries as Q

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def case(request):
    folder = data_dir(request.param)
    sheets = rows_of(folder, "decoded_sheets")
    book = brute.Book(rows_of(folder, "code_book"))
    funds = {r["fund_code"]: r for r in rows_of(folder, "funds")}
    docs = brute.distinct_docs(sheets)
    return folder, docs, book, funds


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=1e-12)
    return a == b


def test_document_status(spark, case):
    folder, docs, _, _ = case
    got = {r["doc_id"]: (r["status"], r["date_text"], r["period"]) for r in Q.document_status(spark, folder).collect()}
    want = {d: brute.status_of(doc) for d, doc in docs.items()}
    assert got == want


def test_last_value_per_name(spark, case):
    folder, docs, _, _ = case
    got = {
        (r["doc_id"], r["kind"], r["name"]): (
            r["value"],
            r["bench"],
            r["n_rows"],
            (r["first_page_no"], r["first_table_no"], r["first_row_no"]),
        )
        for r in Q.last_value_per_name(spark, folder).collect()
    }
    want = {}
    for d, doc in docs.items():
        for (kind, name), v in brute.last_values(doc).items():
            want[(d, kind, name)] = v
    assert got.keys() == want.keys()
    for k in want:
        assert all(same(a, b) for a, b in zip(got[k], want[k])), k


def test_long_observations(spark, case):
    folder, docs, book, funds = case
    got = {(r["doc_id"], r["series_code"]): (r["fund_code"], r["period"], r["value"]) for r in Q.long_observations(spark, folder).collect()}
    want = {}
    for d, doc in docs.items():
        status, _, period = brute.status_of(doc)
        if status != "ok" or doc["fund_code"] not in funds:
            continue
        for code, value in brute.observations(doc, book, funds[doc["fund_code"]]["series_prefix"]).items():
            want[(d, code)] = (doc["fund_code"], period, value)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and same(got[k][2], want[k][2]), k


def test_resolve_code_collisions(spark, case):
    folder, docs, book, _ = case
    got = {
        (r["doc_id"], r["kind"], r["code"]): (r["name"], r["value"], r["bench"], r["n_names"])
        for r in Q.resolve_code_collisions(spark, folder).collect()
    }
    want = {}
    for d, doc in docs.items():
        for (kind, code), (name, value, bench, n, _) in brute.collisions(doc, book).items():
            want[(d, kind, code)] = (name, value, bench, n)
    assert got == want


def test_code_collision_audit(spark, case):
    folder, docs, book, _ = case
    got = {(r["doc_id"], r["kind"], r["code"]): (r["winner"], list(r["names"])) for r in Q.code_collision_audit(spark, folder).collect()}
    want = {}
    for d, doc in docs.items():
        for (kind, code), (name, _, _, n, names) in brute.collisions(doc, book).items():
            if n > 1:
                want[(d, kind, code)] = (name, names)
    assert got == want


def test_detect_new_measures(spark, case):
    folder, docs, book, _ = case
    got = {(r["doc_id"], r["kind"], r["name"]): (r["code"], r["in_map"]) for r in Q.detect_new_measures(spark, folder).collect()}
    want = {}
    for d, doc in docs.items():
        if brute.status_of(doc)[0] != "ok":
            continue
        for kind, name, code, in_map, _, _ in brute.new_measures(doc, book):
            want[(d, kind, name)] = (code, in_map)
    assert got == want


def test_map_countries_and_currencies(spark, case):
    folder, docs, book, _ = case
    for kind, query in (("country", Q.map_countries), ("currency", Q.map_currencies)):
        got = {(r["doc_id"], r["name"]): (r["code"], r["in_map"], r["registered"]) for r in query(spark, folder).collect()}
        want = {}
        for d, doc in docs.items():
            for (k, name) in brute.last_values(doc):
                if k == kind:
                    want[(d, name)] = book.map(kind, name)
        assert got == want


def test_series_registry(spark, case):
    folder, _, book, funds = case
    got = {}
    for r in Q.series_registry(spark, folder).collect():
        got.setdefault(r["fund_code"], []).append((r["ordinal"], r["series_code"], r["description"]))
    want = {f: brute.registry(book, fund["series_prefix"]) for f, fund in funds.items()}
    assert {f: sorted(v) for f, v in got.items()} == want


def test_extend_registry(spark, case):
    folder, docs, book, funds = case
    got = {}
    for r in Q.extend_registry(spark, folder).collect():
        got.setdefault(r["fund_code"], []).append((r["ordinal"], r["series_code"], r["description"]))
    for f, fund in funds.items():
        prefix = fund["series_prefix"]
        base = brute.registry(book, prefix)
        sightings = {}
        for d, doc in sorted(docs.items()):
            if doc["fund_code"] != f or brute.status_of(doc)[0] != "ok":
                continue
            for (kind, name), (_, _, _, first) in brute.last_values(doc).items():
                if kind == "stat":
                    continue
                code = book.map(kind, name)[0]
                if (kind, code) in book.registered_code:
                    continue
                key = (d, kind, first)
                if (kind, code) not in sightings or key < sightings[(kind, code)][0]:
                    sightings[(kind, code)] = (key, name)
        extra = []
        for (kind, code), (_, name) in sorted(sightings.items(), key=lambda kv: kv[1][0]):
            if kind == "country":
                lead = "Overweight And underweight countries by duration: "
                extra.append((f"{prefix}.COUNTRY.DUR.{code}.M", f"{lead}Duration: {name}"))
                extra.append((f"{prefix}.COUNTRY.BENCH.{code}.M", f"{lead}Relative to benchmark: {name}"))
            else:
                lead = "Overweights & underweights by FX: "
                extra.append((f"{prefix}.FX.FUND.{code}.M", f"{lead}Fund: {name}"))
                extra.append((f"{prefix}.FX.BENCH.{code}.M", f"{lead}Relative to benchmark: {name}"))
        want = base + [(len(base) + i + 1, c, t) for i, (c, t) in enumerate(extra)]
        assert sorted(got.get(f, [])) == want, f


def test_new_measures_report(spark, case):
    folder, docs, book, funds = case
    got = {(r["doc_id"], r["kind"], r["name"]): (r["value_series"], r["bench_series"], r["value"], r["bench"]) for r in Q.new_measures_report(spark, folder).collect()}
    want = {}
    for d, doc in docs.items():
        if brute.status_of(doc)[0] != "ok" or doc["fund_code"] not in funds:
            continue
        prefix = funds[doc["fund_code"]]["series_prefix"]
        for kind, name, code, _, value, bench in brute.new_measures(doc, book):
            a, b = ("COUNTRY.DUR", "COUNTRY.BENCH") if kind == "country" else ("FX.FUND", "FX.BENCH")
            want[(d, kind, name)] = (f"{prefix}.{a}.{code}.M", f"{prefix}.{b}.{code}.M", value, bench)
    assert got == want


def test_align_to_registry(spark, case):
    folder, docs, book, funds = case
    rows = Q.align_to_registry(spark, folder).collect()
    got = {(r["doc_id"], r["ordinal"]): (r["series_code"], r["value"]) for r in rows}
    want = {}
    for d, doc in docs.items():
        if brute.status_of(doc)[0] != "ok" or doc["fund_code"] not in funds:
            continue
        prefix = funds[doc["fund_code"]]["series_prefix"]
        obs = brute.observations(doc, book, prefix)
        for ordinal, code, _ in brute.registry(book, prefix):
            want[(d, ordinal)] = (code, obs.get(code))
    assert len(rows) == len(got)
    assert got == want


def test_sort_by_period(spark, case):
    folder, docs, _, _ = case
    got = sorted((r["row_no"], r["period"], r["doc_id"]) for r in Q.sort_by_period(spark, folder).collect())
    ok = sorted((brute.status_of(doc)[2], d) for d, doc in docs.items() if brute.status_of(doc)[0] == "ok")
    assert got == [(i + 1, p, d) for i, (p, d) in enumerate(ok)]


def test_extract_tables_counts(spark, case):
    folder, docs, _, _ = case
    n_rows = sum(len(t) for doc in docs.values() for p in (doc["pages"] or []) for t in (p["tables"] or []))
    assert Q.explode_tables(spark, folder).count() == n_rows
    kinds = {}
    for d, doc in docs.items():
        for p in doc["pages"] or []:
            for t in p["tables"] or []:
                if t:
                    k = brute.table_kind(t) or "unclassified"
                    kinds[k] = kinds.get(k, 0) + 1
    got = {r["table_kind"]: r["n_tables"] for r in Q.table_kind_counts(spark, folder).collect()}
    assert got == kinds
