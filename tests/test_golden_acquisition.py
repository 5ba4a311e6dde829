"""A hand-made listing page and captures through the acquisition steps.

The page, links, fund and responses are made up for the test.  Ten cards
cover a direct document, viewer pages resolved by attribute, by JSON value
and by template, a failing and a missing second response, an unresolvable
viewer, a missing capture, a 404 whose final URL ends in .pdf, a title in
the wrong case and a card without a link; the markup mixes attribute
order, extra classes, entities and a nested list.
"""

import datetime as dt
import json

import pytest

from factsheets.operators import acquisition as A
from factsheets.plans import jobs as J

HOST = "https://www.fund.test"
TEMPLATE = "https://dl.fund.test/api/{id}/download"


def card(name, date, link, extra=""):
    date_html = "" if date is None else f'<span class="file-info__count">{date}</span>'
    link_open = "" if link is None else f'<a href="{link}" target="_blank" class="download-card__link js-track">'
    link_close = "" if link is None else "</a>"
    return (
        f'<li class="download-card featured">{link_open}<h3 class="download-card__file-name">{name}</h3>'
        f"{date_html}{extra}{link_close}</li>"
    )


CARDS = [
    card("Fund factsheet", "31/01/2025", "/document/a0.msdoc"),
    card("Fund factsheet", "28/02/2025", "/document/a1.msdoc", '<ul class="file-info"><li>EN</li><li>PDF</li></ul>'),
    card("Fund factsheet", None, "/document/a2.msdoc"),
    card("Fund factsheet EUR &amp; USD", "31/03/2025", "/document/a3.msdoc"),
    card("Fund factsheet", "30/04/2025", "/document/a4.msdoc"),
    card("Fund factsheet", "31/05/2025", "/viewer/5"),
    card("Fund factsheet", "30/06/2025", "/document/a6.msdoc"),
    card("Fund factsheet", "31/01/2025", "/document/a7.msdoc"),
    card("Fund Factsheet", "31/07/2025", "/document/a8.msdoc"),
    card("Fund factsheet", "31/08/2025", None),
]
PAGE = (
    '<html><body><nav><ul><li><a href="/x">Funds</a></li></ul></nav><ul class="download-list">'
    + "".join(CARDS)
    + "</ul></body></html>"
)


def payload(month):
    return json.dumps({"pages": [{"text": f"AS AT 28 {month} 2025", "tables": []}]}).encode()


def capture(cid, url, final_url=None, status=200, ctype="text/html", body=None, content=None, hour=12):
    at = dt.datetime(2025, 9, 1, hour, 0, tzinfo=dt.timezone.utc)
    return (cid, url, final_url or url, status, ctype, body, content, at)


CAPTURES = [
    capture(1, f"{HOST}/document/a0.msdoc", ctype="application/pdf", content=payload("Jan")),
    capture(2, f"{HOST}/document/a1.msdoc", body="<iframe src='//cdn.fund.test/a1.pdf?v=1'></iframe>"
            '<script>{"url": "https://cdn.fund.test/other.pdf"}</script>'),
    capture(3, "https://cdn.fund.test/a1.pdf?v=1", ctype="application/pdf", content=payload("Feb")),
    capture(4, f"{HOST}/document/a2.msdoc", body='<script>{"url" : "https://cdn.fund.test/a2.pdf?x=1\\u0026y=2"}</script>'),
    capture(5, "https://cdn.fund.test/a2.pdf?x=1&y=2", status=200, ctype="application/pdf", content=payload("Mar")),
    capture(6, f"{HOST}/document/a3.msdoc", body="<p>viewer without link</p>"),
    capture(7, "https://dl.fund.test/api/a3/download", ctype="application/pdf", content=payload("Apr")),
    capture(8, f"{HOST}/document/a4.msdoc", body="<p>viewer without link</p>"),
    capture(9, "https://dl.fund.test/api/a4/download", status=404, ctype="text/html", body="gone"),
    capture(10, f"{HOST}/viewer/5", body="<p>viewer without link</p>"),
    capture(11, f"{HOST}/document/a7.msdoc", final_url="https://cdn.fund.test/a7.pdf", status=404, ctype=None,
            content=b"%PDF-1.4 truncated"),
    # an earlier failed capture of the same link, superseded by the later one above
    capture(12, f"{HOST}/document/a7.msdoc", status=503, ctype="text/html", body="busy", hour=11),
]


@pytest.fixture(scope="module")
def inputs(spark):
    pages = spark.createDataFrame(
        [(100, "FUND01", f"{HOST}/en/funds/one/literature", PAGE)], "page_id long, fund_code string, url string, html string"
    )
    funds = spark.createDataFrame(
        [("FUND01", "TST.FUND01", "Fund factsheet", TEMPLATE)],
        "fund_code string, series_prefix string, card_title string, link_template string",
    )
    caps = spark.createDataFrame(
        CAPTURES,
        "capture_id long, url string, final_url string, status int, content_type string, body string, "
        "content binary, fetched_at timestamp",
    )
    return pages, funds, caps


def test_cards(inputs):
    pages, funds, _ = inputs
    cards = {r["card_pos"]: (r["doc_name"], r["doc_date"], r["doc_url"]) for r in A.extract_cards(pages).collect()}
    assert sorted(cards) == [0, 1, 2, 3, 4, 5, 6, 7, 8]
    assert cards[2] == ("Fund factsheet", "N/A", f"{HOST}/document/a2.msdoc")
    assert cards[3][0] == "Fund factsheet EUR & USD"
    assert cards[1][2] == f"{HOST}/document/a1.msdoc"
    matching = {r["card_pos"] for r in A.filter_cards(A.extract_cards(pages), funds).collect()}
    assert matching == {0, 1, 2, 3, 4, 5, 6, 7}


def test_outcomes_and_files(spark, inputs, tmp_path):
    pages, funds, caps = inputs
    attached = A.attach_responses(A.filter_cards(A.extract_cards(pages), funds), A.latest_captures(caps))
    got = {r["card_pos"]: (r["outcome"], r["resolved_url"]) for r in A.download_outcomes(attached).collect()}
    assert got == {
        0: ("ok", None),
        1: ("ok", "https://cdn.fund.test/a1.pdf?v=1"),
        2: ("ok", "https://cdn.fund.test/a2.pdf?x=1&y=2"),
        3: ("ok", "https://dl.fund.test/api/a3/download"),
        4: ("http_error", "https://dl.fund.test/api/a4/download"),
        5: ("unresolved", None),
        6: ("no_response", None),
        7: ("ok", None),
    }
    run = J.collect_documents(spark, pages, caps, funds, str(tmp_path / "run"))
    files = {r["file_name"]: (r["card_pos"], bytes(r["content"])) for r in run.files.collect()}
    assert files == {
        "FUND01/Fund_factsheet_31-01-2025.pdf": (7, b"%PDF-1.4 truncated"),
        "FUND01/Fund_factsheet_28-02-2025.pdf": (1, payload("Feb")),
        "FUND01/Fund_factsheet_N-A.pdf": (2, payload("Mar")),
        "FUND01/Fund_factsheet_EUR_&_USD_31-03-2025.pdf": (3, payload("Apr")),
    }
    stored = sorted(p.relative_to(tmp_path / "run" / "files").as_posix() for p in (tmp_path / "run" / "files").rglob("*.pdf"))
    assert stored == sorted(files)
    summary = run.summary.collect()[0].asDict()
    assert summary == {"cards_found": 10, "cards_matched": 8, "cards_downloaded": 5, "files_stored": 4}
