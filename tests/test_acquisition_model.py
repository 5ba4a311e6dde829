"""The acquisition queries against a plain-Python model, on whole test tables."""

import brute_pages as B
import pytest
from table_files import data_dir, rows_of

from factsheets import queries as Q

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def case(request):
    folder = data_dir(request.param)
    pages = rows_of(folder, "fund_pages")
    captures = rows_of(folder, "http_captures")
    funds = {r["fund_code"]: r for r in rows_of(folder, "funds")}
    cards = {}
    for p in pages:
        for pos, name, date, url in B.cards_of(p["url"], p["html"]):
            cards[(p["page_id"], pos)] = (p["fund_code"], name, date, url)
    matching = {
        k: v for k, v in cards.items() if v[0] in funds and funds[v[0]]["card_title"] in v[1]
    }
    return folder, pages, captures, funds, cards, matching


def test_extract_cards(spark, case):
    folder, _, _, _, cards, _ = case
    got = {(r["page_id"], r["card_pos"]): (r["doc_name"], r["doc_date"], r["doc_url"]) for r in Q.extract_cards(spark, folder).collect()}
    assert got == {k: v[1:] for k, v in cards.items()}


def test_filter_cards(spark, case):
    folder, _, _, _, _, matching = case
    got = {(r["page_id"], r["card_pos"]): (r["fund_code"], r["doc_name"], r["doc_date"], r["doc_url"]) for r in Q.filter_cards(spark, folder).collect()}
    assert got == matching


def test_route_and_latest_capture(spark, case):
    folder, _, captures, _, _, _ = case
    got = {r["capture_id"]: r["route"] for r in Q.route_responses(spark, folder).collect()}
    assert got == {c["capture_id"]: B.route(c) for c in captures}
    latest = B.latest(captures)
    got = {r["url"]: (r["capture_id"], r["n_captures"]) for r in Q.latest_capture_per_url(spark, folder).collect()}
    counts = {}
    for c in captures:
        counts[c["url"]] = counts.get(c["url"], 0) + 1
    assert got == {u: (c["capture_id"], counts[u]) for u, c in latest.items()}


def test_links(spark, case):
    folder, _, captures, _, _, _ = case
    bodies = {c["capture_id"]: c["body"] for c in captures if c["body"] is not None}
    got = {r["capture_id"]: r["link"] for r in Q.link_from_attribute(spark, folder).collect()}
    assert got == {k: B.link_from_attribute(b) for k, b in bodies.items()}
    got = {r["capture_id"]: r["link"] for r in Q.link_from_json(spark, folder).collect()}
    assert got == {k: B.link_from_json(b) for k, b in bodies.items()}


def test_download_outcomes(spark, case):
    folder, _, captures, funds, _, matching = case
    by_url = B.latest(captures)
    got = {(r["page_id"], r["card_pos"]): (r["outcome"], r["resolved_url"], r["content"]) for r in Q.download_outcomes(spark, folder).collect()}
    want = {}
    for k, (fund, _, _, url) in matching.items():
        outcome, link, content = B.outcome(url, funds[fund]["link_template"], by_url)
        want[k] = (outcome, link, None if content is None else bytes(content))
    got = {k: (o, link, None if c is None else bytes(c)) for k, (o, link, c) in got.items()}
    assert got == want


def test_retry_downloads(spark, case):
    folder, _, captures, funds, _, matching = case
    by_url, want, readable = B.latest(captures), {}, 0
    for fund, _, _, url in matching.values():
        outcome, link, content = B.outcome(url, funds[fund]["link_template"], by_url)
        if outcome == "ok" and B.json_pages(content or b"") is not None:
            readable += 1
            continue
        key = (fund, url if link is None else link, "unreadable" if outcome == "ok" else outcome)
        want[key] = want.get(key, 0) + 1
    got = {(r["fund_code"], r["url"], r["reason"]): r["n_cards"] for r in Q.retry_downloads(spark, folder).collect()}
    assert got == want and sum(got.values()) + readable == len(matching)


def test_resolve_link(spark, case):
    folder, _, captures, funds, _, matching = case
    by_url, want = B.latest(captures), {}
    for key, (fund, _, _, url) in matching.items():
        if url in by_url and B.route(by_url[url]) == "viewer":
            want[key] = B.outcome(url, funds[fund]["link_template"], by_url)[1]
    rows = Q.resolve_link(spark, folder).collect()
    assert {(r["page_id"], r["card_pos"]): r["link"] for r in rows} == want
    assert all((r["link"] is None) == (r["source"] is None) for r in rows)


def test_run_summary(spark, case):
    import brute

    folder, pages, captures, funds, _, matching = case
    by_url, book = B.latest(captures), brute.Book(rows_of(folder, "code_book"))
    ok = [(f, n, d) for f, n, d, url in matching.values() if B.outcome(url, funds[f]["link_template"], by_url)[0] == "ok"]
    docs = brute.distinct_docs(rows_of(folder, "decoded_sheets")).values()
    good = [d for d in docs if brute.status_of(d)[0] == "ok"]
    known = [d for d in good if d["fund_code"] in funds]
    assert Q.run_summary(spark, folder).first().asDict() == {
        "cards_found": sum(B.n_card_elements(p["html"]) for p in pages),
        "cards_matched": len(matching),
        "cards_downloaded": len(ok),
        "files_stored": len({(f, B.safe_filename(n, d)) for f, n, d in ok}),
        "documents_found": len(docs),
        "documents_ok": len(good),
        "observations": sum(len(brute.observations(d, book, "")) for d in known),
        "new_measures": sum(len(brute.new_measures(d, book)) for d in known),
    }


def test_collect_and_store_documents(spark, case):
    folder, _, captures, funds, _, matching = case
    by_url = B.latest(captures)
    files = {}
    for (page_id, pos), (fund, name, date, url) in sorted(matching.items()):
        outcome, _, content = B.outcome(url, funds[fund]["link_template"], by_url)
        if outcome == "ok":
            files[f"{fund}/{B.safe_filename(name, date)}"] = ((page_id, pos), content)
    got = {r["file_name"]: ((r["page_id"], r["card_pos"]), r["content"]) for r in Q.collect_documents(spark, folder).collect()}
    assert {k: (v[0], bytes(v[1] or b"")) for k, v in got.items()} == {k: (v[0], bytes(v[1] or b"")) for k, v in files.items()}
    stored = {r["file_name"]: bytes(r["content"]) for r in Q.store_documents(spark, folder).collect()}
    assert stored == {k: bytes(v[1]) for k, v in files.items() if v[1]}
    sizes = {r["file_name"]: r["size_kb"] for r in Q.document_inventory(spark, folder).collect()}
    assert sizes == {k: round(len(v) / 1024, 2) for k, v in stored.items()}


def test_decode_documents(spark, case):
    folder, _, captures, _, _, _ = case
    got = {r["doc_id"]: (r["pages"] is None, r["error"] is None) for r in Q.decode_documents(spark, folder).collect()}
    want = {}
    for c in captures:
        if c["content"] is None:
            continue
        ok = B.json_pages(c["content"]) is not None
        want[c["capture_id"]] = (not ok, ok)
    assert got == want


def test_refresh_from_pages(spark, case):
    import brute

    folder, _, captures, funds, _, matching = case
    by_url = B.latest(captures)
    files = {}
    for (page_id, pos), (fund, name, date, url) in sorted(matching.items()):
        outcome, _, content = B.outcome(url, funds[fund]["link_template"], by_url)
        if outcome == "ok":
            files[f"{fund}/{B.safe_filename(name, date)}"] = (fund, content)
    book = brute.Book(rows_of(folder, "code_book"))
    want = {}
    for file_name, (fund, content) in files.items():
        pages = B.json_pages(content or b"")
        doc = {"doc_id": file_name, "fund_code": fund, "pages": pages, "error": None if pages is not None else "x"}
        status, _, period = brute.status_of(doc)
        if status != "ok":
            continue
        for code, value in brute.observations(doc, book, funds[fund]["series_prefix"]).items():
            want[(file_name, code)] = (period, value)
    got = {(r["doc_id"], r["series_code"]): (r["period"], r["value"]) for r in Q.refresh_from_pages(spark, folder).collect()}
    assert got == want


def test_follow_cards(spark, case):
    import brute

    folder, _, captures, funds, _, matching = case
    by_url, book = B.latest(captures), brute.Book(rows_of(folder, "code_book"))
    want, files = {}, {}
    for key, (fund, name, date, url) in sorted(matching.items()):
        outcome, _, content = B.outcome(url, funds[fund]["link_template"], by_url)
        want[key] = (outcome, None, None, 0)
        if outcome == "ok":
            files.setdefault(f"{fund}/{B.safe_filename(name, date)}", []).append((key, fund, content))
    for file_name, cards in files.items():
        last, fund, stored = cards[-1]
        for key, _, content in cards[:-1]:
            want[key] = ("repeated" if content == stored else "overwritten", file_name, None, 0)
        pages = B.json_pages(stored or b"")
        doc = {"fund_code": fund, "pages": pages, "error": None if pages is not None else "unreadable"}
        status, _, period = brute.status_of(doc)
        n = len(brute.observations(doc, book, "")) if status == "ok" else 0
        want[last] = (status, file_name, period, n)
    rows = Q.follow_cards(spark, folder).collect()
    got = {(r["page_id"], r["card_pos"]): (r["stage"], r["file_name"], r["period"], r["n_observations"]) for r in rows}
    assert got == want and len(rows) == len(want)
