"""Traced, published and compared observations and suggested names against a plain-Python model."""

import re
import statistics

import brute
import pytest
from table_files import data_dir, rows_of

from factsheets import queries as Q
from factsheets.operators import codes as C
from factsheets.plans import jobs as J
from factsheets.plans.reports import EmptyStageError
from factsheets.sources import tables as S
from factsheets.sources.published import publish, publish_table, read_published

SAFE = re.compile(r"[+-]?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?", re.A)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_dir(request.param)
    funds = {r["fund_code"]: r for r in rows_of(folder, "funds")}
    docs = brute.distinct_docs(rows_of(folder, "decoded_sheets"))
    book = brute.Book(rows_of(folder, "code_book"))
    accepted = {d: (doc, brute.status_of(doc)[2]) for d, doc in docs.items() if brute.status_of(doc)[0] == "ok" and doc["fund_code"] in funds}
    return folder, funds, docs, book, accepted


def traced(doc, book, prefix):
    """{series_code: (value, name, position, source text)} of one document."""
    last, first = {}, {}
    for kind, name, value, bench, (p, t, r) in brute.valid_rows(doc):
        cells = doc["pages"][p]["tables"][t][r]
        last[kind, name] = (value, bench, (p, t, r), cells)
        first.setdefault((kind, name), (p, t, r))
    out = {}
    for kind, name in sorted(last, key=first.get):  # the name that came last wins its code
        value, bench, pos, cells = last[kind, name]
        if kind == "stat":
            if (kind, name) in book.code:
                out[f"{prefix}.PORTSTST.{book.code[kind, name]}.M"] = (value, name, pos, cells[1])
            continue
        code = book.map(kind, name)[0]
        a, b = ("COUNTRY.DUR", "COUNTRY.BENCH") if kind == "country" else ("FX.FUND", "FX.BENCH")
        out[f"{prefix}.{a}.{code}.M"] = (value, name, pos, brute.strip(cells[0]).rsplit(" ", 1)[1])
        out[f"{prefix}.{b}.{code}.M"] = (bench, name, pos, cells[1])
    return out


def test_observations_are_traced_to_their_cells(spark, case):
    folder, funds, _, book, accepted = case
    got = {
        (r["doc_id"], r["series_code"]): (r["value"], r["name"], (r["page_no"], r["table_no"], r["row_no"]), r["source_text"], r["doubtful"])
        for r in Q.trace_observations(spark, folder).collect()
    }
    want = {}
    for d, (doc, _) in accepted.items():
        for series, (value, name, pos, text) in traced(doc, book, funds[doc["fund_code"]]["series_prefix"]).items():
            want[d, series] = (value, name, pos, text, not SAFE.fullmatch(brute.strip(text.replace("%", "").replace("¹", ""))))
            assert brute.clean_number(text) == value
    assert got == want


def test_consensus_of_the_funds(spark, case):
    folder, funds, _, book, accepted = case
    values = {}
    for d, (doc, period) in sorted(accepted.items()):
        prefix = funds[doc["fund_code"]]["series_prefix"]
        for series, value in brute.observations(doc, book, prefix).items():
            section, code = series.removeprefix(prefix + ".").removesuffix(".M").split(".BENCH.") if ".BENCH." in series else (None, None)
            if section:
                values.setdefault((period, "country" if section == "COUNTRY" else "currency", code), {})[doc["fund_code"]] = value
    want = {k: (len(v), sum(x > 0 for x in v.values()), sum(x < 0 for x in v.values()), statistics.median(v.values())) for k, v in values.items()}
    got = {(r["period"], r["kind"], r["code"]): tuple(r)[3:] for r in Q.consensus_positions(spark, folder).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def suggestions(names, book):
    plain = lambda s: " ".join(s.lower().split())
    out = set()
    for kind, name in names:
        if (kind, name) not in book.code:
            scored = [(distance(plain(name), plain(r["name"])), r["name"], r["code"]) for r in book.rows if r["kind"] == kind]
            out |= {(kind, name, n, c, d) for d, n, c in scored if d == min(scored)[0]}
    return out


def test_closest_known_names(spark, case):
    folder, _, docs, book, _ = case
    names = {key for doc in docs.values() if brute.status_of(doc)[0] == "ok" for key in brute.last_values(doc) if key[0] != "stat"}
    assert {tuple(r) for r in Q.suggest_name_matches(spark, folder).collect()} == suggestions(names, book)


def test_closest_names_with_ties_and_odd_spelling(spark):
    rows = [("country", n, n[:3], None) for n in ("Chad", "Chat", "Côte d'Ivoire", "New  Land", "A")] + [("currency", "Chap", "CHP", 1)]
    book = spark.createDataFrame(rows, "kind string, name string, code string, ordinal int")
    names = [("country", n) for n in ("Chaz", "CHAD", "new land ", "", "Cote dIvoire", "Z" * 80, "Chad", "zzzz", "İx")] + [("currency", "Chaz")]
    got = C.suggest_name_matches(spark.createDataFrame(names * 3, "kind string, name string"), book).collect()
    model = brute.Book([dict(zip(("kind", "name", "code", "ordinal"), r)) for r in rows])
    assert sorted(map(tuple, got)) == sorted(suggestions(set(names), model))


def test_publishing_replaces_the_whole_result_or_nothing(spark, case, tmp_path):
    folder, funds, _, book, accepted = case
    place = f"{tmp_path}/series"
    tables = [read(spark, folder) for read in (S.decoded_sheets, S.funds, S.code_book)]
    publish_table(S.loaded_series(spark, folder).distinct(), place)
    before = read_published(spark, place).count()
    with pytest.raises(EmptyStageError):
        J.publish_series(tables[0].where("error IS NOT NULL"), *tables[1:], place)

    def broken(out):
        tables[1].write.parquet(f"{out}/half")
        raise RuntimeError("made up for the test")

    with pytest.raises(RuntimeError):
        publish(spark, place, broken)
    assert read_published(spark, place).count() == before and len(list((tmp_path / "series/versions").iterdir())) == 1
    values = {}
    for d, (doc, period) in sorted(accepted.items()):
        for series, value in brute.observations(doc, book, funds[doc["fund_code"]]["series_prefix"]).items():
            values.setdefault((doc["fund_code"], period, series), []).append((d, value))
    want = {(*k, *v[-1], len({x for _, x in v})) for k, v in values.items()}
    for _ in range(2):
        J.publish_series(*tables, place)
        assert {tuple(r) for r in read_published(spark, place).collect()} == want
