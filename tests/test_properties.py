"""Properties of the extraction: round trips, invariances and sketch accuracy."""

import math
import random
from decimal import Decimal

import brute
import pytest
from table_files import data_dir, rows_of
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from factsheets import queries as Q
from factsheets.plans import extraction as X
from factsheets.sources import tables as S
from factsheets.sources.tables import PAGES_TYPE

BOOK = [
    ("stat", "Yield to maturity", "YIELD", 1), ("stat", "Modified duration", "MODDUR", 2),
    ("country", "Brazil", "BRA", 1), ("country", "Czech Republic", "CZE", 2), ("country", "South Africa", "ZAF", 3),
    ("country", "Peru", "PER", 4), ("currency", "US Dollar", "USD", 1), ("currency", "Turkish Lira", "TRY", 2),
    ("currency", "Polish Zloty", "PLN", 3),
]
COUNTRIES = [n for k, n, _, _ in BOOK if k == "country"]
CURRENCIES = [n for k, n, _, _ in BOOK if k == "currency"]
CODE = {(k, n): c for k, n, c, _ in BOOK}

amounts = st.decimals(min_value=Decimal("-99.99"), max_value=Decimal("99.99"), places=2)


@st.composite
def factsheet(draw, doc_no):
    """A made-up factsheet: random values rendered the way factsheets print them."""
    stats = {"Yield to maturity": draw(amounts), "Modified duration": draw(amounts)}
    countries = draw(st.lists(st.sampled_from(COUNTRIES), min_size=1, max_size=4, unique=True))
    currencies = draw(st.lists(st.sampled_from(CURRENCIES), min_size=1, max_size=3, unique=True))
    cvals = {n: (draw(amounts), draw(amounts)) for n in countries}
    fvals = {n: (draw(amounts), draw(amounts)) for n in currencies}
    stat_table = [["As at 31 Jan", "2025"]] + [[f"{k} (%)¹", f"{v}%"] for k, v in stats.items()]
    country_table = [["Country Duration", "Relative to benchmark"]] + [
        [f"{n.replace(' ', chr(10), 1) if draw(st.booleans()) else n} {a}", str(b)] for n, (a, b) in cvals.items()
    ]
    fx_table = [["Currency Fund (%)", "Relative to benchmark"]] + [[f"{n} {a}", str(b)] for n, (a, b) in fvals.items()]
    noise = [["Sector", "Weight"], ["Government", "90.1"]]
    tables = [stat_table, country_table, fx_table, noise]
    order = draw(st.permutations(range(len(tables))))
    split = draw(st.integers(min_value=0, max_value=len(tables)))
    arranged = [tables[i] for i in order]
    pages = [
        {"text": "Monthly factsheet\nAS AT 31 Jan 2025\n", "tables": arranged[:split]},
        {"text": "Commentary", "tables": arranged[split:]},
    ]
    want = {f"P.PORTSTST.{c}.M": float(stats[n]) for n, c in (("Yield to maturity", "YIELD"), ("Modified duration", "MODDUR"))}
    for n, (a, b) in cvals.items():
        want[f"P.COUNTRY.DUR.{CODE[('country', n)]}.M"] = float(a)
        want[f"P.COUNTRY.BENCH.{CODE[('country', n)]}.M"] = float(b)
    for n, (a, b) in fvals.items():
        want[f"P.FX.FUND.{CODE[('currency', n)]}.M"] = float(a)
        want[f"P.FX.BENCH.{CODE[('currency', n)]}.M"] = float(b)
    return (f"doc{doc_no}.pdf", pages), want


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=st.tuples(*[factsheet(i) for i in range(12)]))
def test_rendered_values_come_back(spark, docs):
    rows = [(doc_id, "F", pages, None) for (doc_id, pages), _ in docs]
    sheets = spark.createDataFrame(rows, f"doc_id string, fund_code string, pages {PAGES_TYPE}, error string")
    funds = spark.createDataFrame([("F", "P")], "fund_code string, series_prefix string")
    book = spark.createDataFrame(BOOK, "kind string, name string, code string, ordinal int")
    got = {(r["doc_id"], r["series_code"]): r["value"] for r in X.long_observations(sheets, funds, book).collect()}
    want = {(doc_id, code): v for (doc_id, _), values in docs for code, v in values.items()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], abs_tol=1e-9) for k in want)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_partitioning_does_not_change_results(spark, dataset):
    folder = data_dir(dataset)
    sheets, funds, book = S.decoded_sheets(spark, folder), S.funds(spark, folder), S.code_book(spark, folder)
    one = X.long_observations(sheets.repartition(1), funds, book).collect()
    many = X.long_observations(sheets.repartition(13, "fund_code"), funds, book).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_accepted_plus_quarantined_is_everything(spark, dataset):
    folder = data_dir(dataset)
    accepted = {r["doc_id"] for r in X.accepted_documents(S.decoded_sheets(spark, folder), S.funds(spark, folder)).collect()}
    rejected = {r["doc_id"] for r in Q.rejected_documents(spark, folder).collect()}
    everything = {r["doc_id"] for r in rows_of(folder, "decoded_sheets")}
    assert accepted.isdisjoint(rejected)
    assert accepted | rejected == everything


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_approx_series_quantiles_within_tolerance(spark, dataset):
    folder = data_dir(dataset)
    values = {}
    for r in Q.long_observations(spark, folder).collect():
        series = r["series_code"].split(".", 2)[2]
        values.setdefault(series, []).append(r["value"])
    got = {r["series"]: r for r in Q.approx_series_quantiles(spark, folder).collect()}
    assert got.keys() == values.keys()
    for series, vals in values.items():
        vals.sort()
        n = len(vals)
        tol = max(1, math.floor(0.01 * n))
        assert got[series]["n"] == n
        for q, field in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            allowed = {vals[r - 1] for r in range(max(1, target - tol), min(n, target + tol) + 1)}
            assert got[series][field] in allowed, (series, field)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_approx_distinct_unmapped_names_within_five_percent(spark, dataset):
    folder = data_dir(dataset)
    docs = brute.distinct_docs(rows_of(folder, "decoded_sheets"))
    book = brute.Book(rows_of(folder, "code_book"))
    exact = {}
    for doc in docs.values():
        status, _, period = brute.status_of(doc)
        if status != "ok":
            continue
        for kind, name in brute.last_values(doc):
            if kind != "stat" and (kind, name) not in book.code:
                exact.setdefault((period, kind), set()).add(name)
    got = {(r["period"], r["kind"]): r["estimate"] for r in Q.approx_distinct_unmapped_names(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_first_series_columns_never_move(spark):
    folder = data_dir("sf0.001")
    sheets, funds, book = S.decoded_sheets(spark, folder), S.funds(spark, folder), S.code_book(spark, folder)
    rng = random.Random(7)
    years = [r[0] for r in sheets.select(F.year("decoded_at")).distinct().collect()]
    subset = sheets.where(F.year("decoded_at").isin(*rng.sample(years, max(1, len(years) // 2))))
    from factsheets.plans import jobs as J

    full = J.monthly_series(sheets, funds, book).columns
    part = J.monthly_series(subset, funds, book).columns
    fixed = 5 + 80
    assert full[:fixed] == part[:fixed]
