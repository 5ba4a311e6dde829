"""A hand-made batch of six factsheets through the whole extraction.

The documents, fund and vocabulary are made up for the test.  They cover a
wrapped name, a footnoted label, repeated names, a name whose value sits in
its own cell, a code shared by two names, mapped-only and unknown names,
an undated, a corrupt and a wrongly dated document, and a repeated copy.
"""

import datetime as dt

import pytest

from factsheets.operators import codes as C
from factsheets.operators import documents as D
from factsheets.plans import extraction as X
from factsheets.plans import jobs as J
from factsheets.plans import registry as R
from factsheets.sources.published import published_path
from factsheets.sources.tables import PAGES_TYPE

PREFIX = "TST.FUND01"


def page(text, *tables):
    return {"text": text, "tables": list(tables)}


DOCS = [
    ("a.pdf", None, [
        page(
            "Monthly factsheet\nAS AT 28 Feb 2025\n",
            [["Currency Fund (%)", "Relative to benchmark"], ["Turkish Lira 4.10", "3.05"], ["US Dollar 0.00", "-1.20"]],
            [["As at 28 Feb", "2025"], ["Yield to maturity (%)¹", "7.45"], ["Modified duration 1", "5.60"],
             ["Time to maturity", "8.10"], ["Spread duration", "-"], ["Average coupon", "6.10"]],
        ),
        page(
            "Launch date 15 Nov 2006",
            [["Country Duration", "Relative to benchmark"], ["Brazil 0.75", "0.30"], ["Czech\nRepublic 0.61", "-0.12"],
             ["Brazil 0.80", "0.35"], ["Brazil 0.99", "n/a"], ["Peru", "0.40", "0.10"], ["Chile 0.20"], [None, "1"]],
            [["Sector", "Weight"], ["Government", "91.0"]],
            [],
        ),
    ]),
    ("b.pdf", None, [
        page(
            "AS AT 31 JAN 2025",
            [["Currency Fund (%)", "Relative to benchmark"], ["Chilean Peso 1.50", "-0.25"]],
            [["Country Duration", "Relative to benchmark"], ["Hungary 0.20", "0.05"], ["India 0.50", "0.10"],
             ["Indochina 0.90", "0.20"], ["India 0.55", "0.15"], ["South Korea 0.30", "0.25"],
             ["South Sudan 0.10", "-0.10"]],
        )
    ]),
    ("c.pdf", None, [page("Interim note, 14 Feb 2025")]),
    ("d.pdf", None, [page("AS AT 31 March 2025", [["Yield to maturity", "7.00"]])]),
    ("e.pdf", "truncated file", None),
    ("f.pdf", None, [page("Top 10 and 2024 review. AS AT 30 Apr 2025")]),
]

BOOK = [
    ("stat", "Yield to maturity", "YIELD", 1), ("stat", "Modified duration", "MODDUR", 2),
    ("stat", "Time to maturity", "TIMEMAT", 3), ("stat", "Spread duration", "SPREADDUR", 4),
    ("country", "Czech Republic", "CZE", 1), ("country", "Brazil", "BRA", 2), ("country", "India", "IND", 3),
    ("country", "Peru", "PER", 4), ("country", "Chile", "CHL", 5), ("country", "Hungary", "HUN", None),
    ("currency", "Turkish Lira", "TRY", 1), ("currency", "US Dollar", "USD", 2), ("currency", "Chilean Peso", "CLP", None),
]


@pytest.fixture(scope="module")
def inputs(spark):
    at = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)
    rows = [(d, "FUND01", p, e, at) for d, e, p in DOCS]
    rows.append(rows[0])  # a repeated delivery of a.pdf
    sheets = spark.createDataFrame(
        rows, f"doc_id string, fund_code string, pages {PAGES_TYPE}, error string, decoded_at timestamp"
    )
    funds = spark.createDataFrame([("FUND01", PREFIX)], "fund_code string, series_prefix string")
    book = spark.createDataFrame(BOOK, "kind string, name string, code string, ordinal int")
    return sheets, funds, book


def test_status(inputs):
    sheets, _, _ = inputs
    got = {r["doc_id"]: (r["status"], r["period"]) for r in D.document_status(sheets).collect()}
    assert got == {
        "a.pdf": ("ok", "2025-02"), "b.pdf": ("ok", "2025-01"), "c.pdf": ("ok", "2025-02"),
        "d.pdf": ("no_date", None), "e.pdf": ("decode_error", None), "f.pdf": ("invalid_date", None),
    }


def test_observations(inputs):
    sheets, funds, book = inputs
    got = {(r["doc_id"], r["series_code"]): r["value"] for r in X.long_observations(sheets, funds, book).collect()}
    p = PREFIX
    assert got == {
        ("a.pdf", f"{p}.PORTSTST.YIELD.M"): 7.45, ("a.pdf", f"{p}.PORTSTST.MODDUR.M"): 5.6,
        ("a.pdf", f"{p}.PORTSTST.TIMEMAT.M"): 8.1,
        ("a.pdf", f"{p}.COUNTRY.DUR.CZE.M"): 0.61, ("a.pdf", f"{p}.COUNTRY.BENCH.CZE.M"): -0.12,
        ("a.pdf", f"{p}.COUNTRY.DUR.BRA.M"): 0.8, ("a.pdf", f"{p}.COUNTRY.BENCH.BRA.M"): 0.35,
        ("a.pdf", f"{p}.FX.FUND.TRY.M"): 4.1, ("a.pdf", f"{p}.FX.BENCH.TRY.M"): 3.05,
        ("a.pdf", f"{p}.FX.FUND.USD.M"): 0.0, ("a.pdf", f"{p}.FX.BENCH.USD.M"): -1.2,
        ("b.pdf", f"{p}.COUNTRY.DUR.IND.M"): 0.9, ("b.pdf", f"{p}.COUNTRY.BENCH.IND.M"): 0.2,
        ("b.pdf", f"{p}.COUNTRY.DUR.HUN.M"): 0.2, ("b.pdf", f"{p}.COUNTRY.BENCH.HUN.M"): 0.05,
        ("b.pdf", f"{p}.COUNTRY.DUR.SOU.M"): 0.1, ("b.pdf", f"{p}.COUNTRY.BENCH.SOU.M"): -0.1,
        ("b.pdf", f"{p}.FX.FUND.CLP.M"): 1.5, ("b.pdf", f"{p}.FX.BENCH.CLP.M"): -0.25,
    }


def test_new_measures(inputs):
    sheets, funds, book = inputs
    keep = ("doc_id", "series_prefix")
    mapped = X.mapped_names(X.accepted_rows(sheets, funds), book, keep)
    report = X.new_measures_report(C.detect_new_measures(mapped, book, keep)).collect()
    got = {(r["doc_id"], r["name"]): (r["code"], r["value"], r["bench"], r["value_series"]) for r in report}
    assert got == {
        ("b.pdf", "Hungary"): ("HUN", 0.2, 0.05, f"{PREFIX}.COUNTRY.DUR.HUN.M"),
        ("b.pdf", "South Korea"): ("SOU", 0.3, 0.25, f"{PREFIX}.COUNTRY.DUR.SOU.M"),
        ("b.pdf", "Chilean Peso"): ("CLP", 1.5, -0.25, f"{PREFIX}.FX.FUND.CLP.M"),
    }


def test_extended_registry(inputs):
    sheets, funds, book = inputs
    mapped = X.mapped_names(X.accepted_rows(sheets, funds), book, ("doc_id", "fund_code"))
    reg = sorted((r["ordinal"], r["series_code"], r["description"]) for r in R.extend_registry(funds, book, mapped).collect())
    assert len(reg) == 18 + 6
    assert reg[0] == (1, f"{PREFIX}.PORTSTST.YIELD.M", "Portfolio stats: Yield to maturity")
    assert [c for _, c, _ in reg[18:]] == [
        f"{PREFIX}.COUNTRY.DUR.HUN.M", f"{PREFIX}.COUNTRY.BENCH.HUN.M",
        f"{PREFIX}.COUNTRY.DUR.SOU.M", f"{PREFIX}.COUNTRY.BENCH.SOU.M",
        f"{PREFIX}.FX.FUND.CLP.M", f"{PREFIX}.FX.BENCH.CLP.M",
    ]
    assert reg[20][2] == "Overweight And underweight countries by duration: Duration: South Korea"


def test_monthly_series(inputs):
    sheets, funds, book = inputs
    rows = J.monthly_series(sheets, funds, book).collect()
    assert [(r["row_no"], r["doc_id"], r["period"]) for r in rows] == [
        (1, "b.pdf", "2025-01"), (2, "a.pdf", "2025-02"), (3, "c.pdf", "2025-02")
    ]
    columns = list(rows[0].asDict())
    assert columns[5:9] == ["PORTSTST.YIELD.M", "PORTSTST.MODDUR.M", "PORTSTST.TIMEMAT.M", "PORTSTST.SPREADDUR.M"]
    assert columns[-6:] == ["COUNTRY.DUR.HUN.M", "COUNTRY.BENCH.HUN.M", "COUNTRY.DUR.SOU.M", "COUNTRY.BENCH.SOU.M",
                            "FX.FUND.CLP.M", "FX.BENCH.CLP.M"]
    values = [sum(v is not None for k, v in r.asDict().items() if "." in k) for r in rows]
    assert values == [8, 11, 0]
    fixed = J.monthly_series(sheets, funds, book, extend=False).columns
    assert len(fixed) == 5 + 18


def test_two_header_table(inputs):
    sheets, funds, book = inputs
    lines = sorted((r["line_no"], r["cells"]) for r in J.two_header_table(sheets, funds, book).collect())
    assert [n for n, _ in lines] == [1, 2, 3, 4, 5]
    assert lines[0][1][:2] == ["Time Period", f"{PREFIX}.PORTSTST.YIELD.M"]
    assert lines[1][1][:2] == [None, "Portfolio stats: Yield to maturity"]
    assert lines[3][1][:4] == ["2025-02", "7.45", "5.6", "8.1"]
    assert lines[4][1] == ["2025-02"] + [None] * 18


def test_write_report(spark, inputs, tmp_path):
    sheets, funds, book = inputs
    out = str(tmp_path / "report")
    rows = {r["output"]: r["n_rows"] for r in J.write_report(spark, sheets, funds, book, out).collect()}
    assert rows == {"data": 3, "new_measures": 3, "data_text": 5}
    text = [r["value"] for r in spark.read.text(f"{published_path(spark, out)}/data_text/fund_code=FUND01").collect()]
    assert text[0].startswith("Time Period,TST.FUND01.PORTSTST.YIELD.M,")
    assert text[1].startswith(",Portfolio stats: Yield to maturity,")
    assert text[2].startswith("2025-01,")
    assert text[4] == "2025-02" + "," * 18


def test_extend_modes(inputs):
    sheets, funds, book = inputs
    unmapped = J.monthly_series(sheets, funds, book, extend="unmapped").columns
    assert unmapped[5 + 18:] == ["COUNTRY.DUR.SOU.M", "COUNTRY.BENCH.SOU.M"]
    assert J.monthly_series(sheets, funds, book, extend="none").columns == J.monthly_series(
        sheets, funds, book, extend=False
    ).columns
    with pytest.raises(ValueError):
        J.monthly_series(sheets, funds, book, extend="some")
