"""The reviews of the series and of the table rows against a plain-Python model."""

import datetime as dt
import re

import brute
import pytest
from pyspark.sql import functions as F
from table_files import data_dir, rows_of

from factsheets import queries as Q
from factsheets.functions import text as T
from factsheets.plans import reviews as RV
from factsheets.sources import tables as S

KINDS = {"portfolio_stats": "stat", "country_duration": "country", "fx_weights": "currency"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_dir(request.param)
    funds = {r["fund_code"]: r for r in rows_of(folder, "funds")}
    docs = brute.distinct_docs(rows_of(folder, "decoded_sheets"))
    return folder, funds, docs, brute.Book(rows_of(folder, "code_book"))


def accepted(funds, docs):
    for d, doc in sorted(docs.items()):
        status, _, period = brute.status_of(doc)
        if status == "ok" and doc["fund_code"] in funds:
            yield d, doc, period, funds[doc["fund_code"]]["series_prefix"]


def stretches(documents):
    """[(from, to, value)] of one series, from its (moment, doc_id, value)s."""
    out = []
    for now in sorted({m for m, _, _ in documents}):
        value = max((d, v) for m, d, v in documents if m <= now)[1]
        if not out or out[-1][2] != value:
            if out:
                out[-1][1] = now
            out.append([now, None, value])
    return [tuple(x) for x in out]


def test_history_of_all_series(spark, case):
    folder, funds, docs, book = case
    found = {}
    for d, doc, period, prefix in accepted(funds, docs):
        moment = doc["decoded_at"].astimezone(dt.timezone.utc).timestamp()
        for series, value in brute.observations(doc, book, prefix).items():
            found.setdefault((doc["fund_code"], period, series), []).append((moment, d, value))
    want = {(*key, *stretch) for key, documents in found.items() for stretch in stretches(documents)}
    seconds = lambda c: F.unix_micros(c) / 1e6
    rows = Q.series_vintages(spark, folder).select("fund_code", "period", "series_code", seconds("valid_from"), seconds("valid_to"), "value")
    got = rows.collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_position_changes(spark, case):
    folder, funds, docs, book = case
    months = {}
    for _, doc, period, prefix in accepted(funds, docs):
        for series, value in brute.observations(doc, book, prefix).items():
            section, middle, code = series.removeprefix(prefix + ".").removesuffix(".M").partition(".BENCH.")
            if middle:
                kind = "country" if section == "COUNTRY" else "currency"
                months.setdefault((doc["fund_code"], kind), {}).setdefault(period, {})[code] = value
    want = set()
    for key, held in months.items():
        for before, now in zip(sorted(held), sorted(held)[1:]):
            for code in held[before].keys() | held[now].keys():
                a, b = held[before].get(code), held[now].get(code)
                if a != b:
                    change = "entered" if a is None else "left" if b is None else "raised" if b > a else "cut"
                    want.add((*key, now, code, before, a, b, change))
    columns = ["fund_code", "kind", "period", "code", "previous_period", "previous_active", "active", "change"]
    got = Q.position_changes(spark, folder).select(columns).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def printed(text):
    """The number that a cell prints, or None."""
    text = brute.strip(text.replace("%", "").replace("¹", ""))
    found = re.fullmatch(r"([+\-−]?)([0-9.,]+)|\(([0-9.,]+)\)", text)
    if not found:
        return None
    number = found[2] or found[3]
    if re.fullmatch(r"(\d+|\d{1,3}(,\d{3})+)(\.\d+)?", number):
        number = number.replace(",", "")
    elif re.fullmatch(r"\d+,\d+", number):
        number = number.replace(",", ".")
    else:
        return None
    return float(number) * (-1 if found[3] or found[1] in ("-", "−") and found[1] else 1)


def test_printed_numbers(spark):
    # These cells are made up for the test.
    texts = {
        "3,75": 3.75, "(0.42)": -0.42, "−0.42": -0.42, "Africa\n1.2": None, "−1,234.5": -1234.5, "1,234": 1234.0, " 5.2¹% ": 5.2, "+7": 7.0,
        "(-1)": None, "- 1": None, "1.": None, ".5": None, "": None, "1,2,3": None, "12,34.5": None, "(3,5)": -3.5, "1\n": 1.0, "()": None, "-": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string").select("text", T.printed_number(F.col("text"))).collect()
    assert {t: v for t, v in rows} == texts | {None: None}
    assert all(printed(t) == v for t, v in texts.items())


def test_misread_numbers(spark, case):
    folder = case[0]
    want = set()
    for r in Q.trace_observations(spark, folder).where("doubtful").collect():
        right = printed(r["source_text"])
        if right != r["value"]:
            want.add((r["doc_id"], r["series_code"], r["source_text"], r["value"], right))
    got = Q.correct_misread_numbers(spark, folder).select("doc_id", "series_code", "source_text", "value", "corrected_value").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_observations_move_to_the_stated_month(spark, case):
    folder, funds, docs, book = case
    want = {}
    for d, doc in docs.items():
        status, _, period = brute.status_of(doc)
        if status not in ("ok", "invalid_date") or doc["fund_code"] not in funds:
            continue
        stated = re.search(r"as at\s*(\d{1,2}\s\w{3}\s\d{4})", "".join(p["text"] or "" for p in doc["pages"]), re.I)
        month = stated and brute.to_period(stated[1])
        if month and month != period:
            for series, value in brute.observations(doc, book, funds[doc["fund_code"]]["series_prefix"]).items():
                want[d, series] = (period, month, value)
    got = Q.refile_observations(spark, folder).collect()
    assert {(r["doc_id"], r["series_code"]): (r["old_period"], r["period"], r["value"]) for r in got} == want
    assert len(got) == len(want)


def fates(doc, book):
    """{(page, table, row): (table kind, fate)} of one document."""
    valid = {pos: (kind, name) for kind, name, _, _, pos in brute.valid_rows(doc)}
    last, first = {}, {}
    for pos in sorted(valid):
        last[valid[pos]] = pos
        first.setdefault(valid[pos], pos)
    winner = {}
    for key in sorted(first, key=first.get):
        if key[0] != "stat" or key in book.code:
            winner[key[0], book.map(*key)[0]] = key
    out = {}
    for p, page in enumerate(doc["pages"]):
        for t, table in enumerate(page["tables"] or []):
            kind = brute.table_kind(table) if table else None
            for r, cells in enumerate(table if kind else []):
                cells = cells or []
                c = [*cells, None, None, None]
                stat = kind == "portfolio_stats"
                name = (brute.clean_label(c[0]) if c[0] else None) if stat else brute.split_name_value(c[0])[0]
                number = brute.clean_number(c[1]) if stat else brute.split_name_value(c[0])[1]
                key = valid.get((p, t, r))
                if "as at" in (name or "").lower() if stat else r == 0:
                    fate = "header"
                elif len(cells) < 2:
                    fate = "short"
                elif not name:
                    fate = "no_name"
                elif not stat and number is None and None not in (brute.clean_number(c[1]), brute.clean_number(c[2])):
                    fate = "separate_cells"
                elif number is None:
                    fate = "no_value"
                elif not stat and brute.clean_number(c[1]) is None:
                    fate = "no_benchmark"
                elif stat and key not in book.code:
                    fate = "unknown_label"
                elif last[key] != (p, t, r):
                    fate = "superseded"
                else:
                    fate = "used" if winner[key[0], book.map(*key)[0]] == key else "overwritten"
                out[p, t, r] = (kind, fate)
    return out


def test_fate_of_every_table_row(spark, case):
    folder, funds, docs, book = case
    want = {(d, *pos): found for d, doc, _, _ in accepted(funds, docs) for pos, found in fates(doc, book).items()}
    rows = Q.audit_table_rows(spark, folder).collect()
    got = {(r["doc_id"], r["page_no"], r["table_no"], r["row_no"]): (r["table_kind"], r["fate"]) for r in rows}
    assert got == want and len(rows) == len(want)
    used = sum(1 if kind == "portfolio_stats" else 2 for kind, fate in want.values() if fate == "used")
    assert used == Q.long_observations(spark, folder).count()


def read_as(table, kind):
    """Names of the valid rows of a table read as another kind."""
    original, brute.table_kind = brute.table_kind, lambda _: kind
    try:
        return [name for _, name, _, _, _ in brute.valid_rows({"pages": [{"tables": [table]}]})]
    finally:
        brute.table_kind = original


def test_missed_tables(spark, case):
    folder, _, docs, book = case
    want = {}
    for d, doc in docs.items():
        for p, page in enumerate(doc["pages"] or []):
            for t, table in enumerate(page["tables"] or []):
                given = brute.table_kind(table) if table else None
                for kind in KINDS.keys() - {given} if table else ():
                    names = read_as(table, kind)
                    known = sum((KINDS[kind], n) in book.code for n in names)
                    if known:
                        want[d, p, t, kind] = (given, len(names), known)
    rows = Q.missed_tables(spark, folder).collect()
    got = {(r["doc_id"], r["page_no"], r["table_no"], r["read_as"]): (r["table_kind"], r["n_rows"], r["n_known"]) for r in rows}
    assert got == want and len(rows) == len(want) > 0


def test_reviews_of_empty_tables(spark, case):
    tables = [read(spark, case[0]) for read in (S.decoded_sheets, S.funds, S.code_book)]
    nothing = [t.limit(0) for t in tables]
    for review in (RV.series_vintages, RV.refile_observations, RV.audit_table_rows):
        assert review(*nothing).count() == 0
    assert RV.missed_tables(nothing[0], tables[2]).count() == 0
