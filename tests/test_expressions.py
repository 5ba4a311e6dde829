"""Column expressions on hand-written cells, odd ones included (all made up for the test)."""

import pytest
from pyspark.sql import functions as F

from factsheets.functions import text as T
from factsheets.operators.tables import table_kind

MINUS = "−"

VECTORS = {
    "clean_number": (
        T.clean_number,
        [
            ("6.85%", 6.85), ("1,234.5", 1234.5), ("+0.4", 0.4), ("-0.42", -0.42), (MINUS + "0.42", 0.42),
            ("(0.42)", 0.42), ("3,75", 375.0), ("1e5", 15.0), ("5.", 5.0), ("-.5", -0.5), ("0.00", 0.0),
            ("5.2¹", 5.2), ("5.2 1", 5.21), ("1.2.3", None), ("1-2", None), ("-", None), (".", None),
            ("N/A", None), ("", None), (None, None),
        ],
    ),
    "split_name": (
        T.split_name,
        [
            ("Brazil 3.75", "Brazil"), ("Czech\nRepublic 0.61", "Czech Republic"), (" Peru  0.3\n", "Peru"),
            ("Brazil", "Brazil"), ("Brazil\n3.75", "Brazil 3.75"), ("South Africa", "South"),
            ("South Africa\n1.2", "South"), ("Brazil 3.75 %", "Brazil 3.75"), (" ", ""), ("", None), (None, None),
            ("Ukraine  -0.16", "Ukraine"),
        ],
    ),
    "split_value": (
        T.split_value,
        [
            ("Brazil 3.75", 3.75), ("Czech\nRepublic 0.61", 0.61), (" Peru  0.3\n", 0.3), ("Brazil", None),
            ("Brazil\n3.75", None), ("South Africa", None), ("South Africa\n1.2", 1.2), ("Brazil 3.75 %", None),
            (" ", None), ("", None), (None, None),
        ],
    ),
    "clean_label": (
        T.clean_label,
        [
            ("Yield to maturity (%)¹", "Yield to maturity"), ("Modified duration 1", "Modified duration"),
            (" Spread duration\n", "Spread duration"), ("Top 10", "Top0"), ("Time to\nmaturity", "Time to\nmaturity"),
            ("Top 10 issuers (%)", "Top0 issuers"),
        ],
    ),
    "first_date": (
        T.first_date,
        [
            ("AS AT 31 Jan 2025", "31 Jan 2025"), ("Launched 15 Nov 2006. AS AT 31 Jan 2025", "15 Nov 2006"),
            ("Top 10 and 2024 review, 31 Jan 2025", "10 and 2024"), ("131 Jan 20256", "31 Jan 2025"),
            ("31\nJan 2025", "31\nJan 2025"), ("31 January 2025", None), ("30 Sept 2025", None),
            ("AS AT 30 JUN 2024", "30 JUN 2024"), ("no date here", None),
        ],
    ),
    "to_period": (
        T.to_period,
        [
            ("31 Jan 2025", "2025-01"), ("1 FEB 2025", "2025-02"), ("01 feb 2025", "2025-02"),
            ("31\nJan 2025", "2025-01"), ("29 Feb 2024", "2024-02"), ("31 Feb 2025", None), ("10 and 2024", None),
            ("30 JUN 2024", "2024-06"),
        ],
    ),
    "fallback_code": (
        T.fallback_code,
        [
            ("South Korea", "SOU"), ("El Salvador", "ELS"), ("Indochina", "IND"), ("Euro", "EUR"), ("UK", "UK"),
            ("U.A.E.", "U.A"), ("Côte d'Ivoire", "CÔT"),
        ],
    ),
    "link_from_attribute": (
        T.link_from_attribute,
        [
            ('<iframe src="//cdn.example.test/a.pdf?x=1">', "https://cdn.example.test/a.pdf?x=1"),
            ("<A HREF='https://example.test/B.PDF'>", "https://example.test/B.PDF"),
            ('<object data="/c.pdf?a=1&amp;b=2">', "/c.pdf?a=1&amp;b=2"), ("<a href=d.pdf>", None),
            ('<a href="/x.html">x</a><embed src="/y.pdf">', "/y.pdf"),
        ],
    ),
    "link_from_json": (
        T.link_from_json,
        [
            ('{"url" : "https://example.test/a.pdf?x=1\\u0026y=2"}', "https://example.test/a.pdf?x=1&y=2"),
            ('{"url": "https://example.test/a.html"}', None),
            ('{"URL":"https://example.test/b.PDF"}', "https://example.test/b.PDF"),
        ],
    ),
    "document_id": (
        T.document_id,
        [("https://example.test/document/ab12.msdoc?x=1", "ab12"), ("https://example.test/document/AB12.msdoc", None)],
    ),
    "plain_number_text": (
        T.plain_number_text,
        [(7.45, "7.45"), (0.0, "0.0"), (-1.2, "-1.2"), (1234.5, "1234.5"), (0.0001, "0.0001"),
         (12345678.9, "12345678.9"), (1e21, "1000000000000000000000.0"), (-0.00025, "-0.00025"), (None, None)],
    ),
}


@pytest.mark.parametrize("name", sorted(VECTORS))
def test_vectors(spark, name):
    fn, cases = VECTORS[name]
    kind = "double" if isinstance(cases[0][0], float) else "string"
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], f"i int, x {kind}")
    got = dict(df.select("i", fn(F.col("x")).alias("y")).collect())
    assert [got[i] for i in range(len(cases))] == [c[1] for c in cases]


def test_safe_filename(spark):
    cases = [
        ("Fund factsheet", "31/01/2025", "Fund_factsheet_31-01-2025.pdf"),
        ("Fund factsheet A/B", "N/A", "Fund_factsheet_A-B_N-A.pdf"),
        ("Fund factsheet", "31 Jan 2025", "Fund_factsheet_31 Jan 2025.pdf"),
    ]
    df = spark.createDataFrame([c[:2] for c in cases], "name string, date string")
    got = [r[0] for r in df.select(T.safe_filename(F.col("name"), F.col("date"))).collect()]
    assert got == [c[2] for c in cases]


def test_link_from_template(spark):
    df = spark.createDataFrame(
        [("https://w.test/document/a3.msdoc", "https://dl.test/{id}/x"), ("https://w.test/viewer/5", "https://dl.test/{id}/x")],
        "url string, t string",
    )
    got = [r[0] for r in df.select(T.link_from_template(F.col("url"), F.col("t"))).collect()]
    assert got == ["https://dl.test/a3/x", None]


def test_table_kind(spark):
    cases = [
        ([["Yield to maturity (%)", "7.4"]], "portfolio_stats"),
        ([["Running yield", "6"], ["Modified duration", "5"]], "portfolio_stats"),
        ([["Country", "Yield", "Modified duration"]], "portfolio_stats"),
        ([["Country", "Modified duration"]], "country_duration"),
        ([["Coun"], ["try duration"]], "country_duration"),
        ([["Currency", None, "", "Fund (%)"]], "fx_weights"),
        ([["a"], ["b"], ["c"], ["Country Duration"]], None),
        ([["Sector", "Weight"]], None),
        ([], None),
        ([None, ["Country Duration"]], "country_duration"),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, t array<array<string>>")
    got = dict(df.select("i", table_kind(F.col("t"))).collect())
    assert [got[i] for i in range(len(cases))] == [c[1] for c in cases]
