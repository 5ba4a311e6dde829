"""Wide monthly tables and the published report against a plain-Python model."""

import brute
from table_files import data_dir, rows_of

from factsheets import queries as Q


def test_monthly_tables_and_report(spark):
    folder = data_dir("odd")
    funds = {r["fund_code"]: r for r in rows_of(folder, "funds")}
    book = brute.Book(rows_of(folder, "code_book"))
    docs = {d: doc for d, doc in brute.distinct_docs(rows_of(folder, "decoded_sheets")).items() if doc["fund_code"] in funds and brute.status_of(doc)[0] == "ok"}
    values = {d: brute.observations(doc, book, "p") for d, doc in docs.items()}
    order = sorted((brute.status_of(doc)[2], d) for d, doc in docs.items())
    registered = [series.removeprefix("p.") for _, series, _ in brute.registry(book, "p")]
    for query, new in ((Q.monthly_series_fixed_columns, False), (Q.monthly_series, True)):
        table = query(spark, folder)
        rows = table.collect()
        assert [(r["row_no"], r["period"], r["doc_id"]) for r in rows] == [(i, p, d) for i, (p, d) in enumerate(order, 1)]
        columns = table.columns[5:]
        assert columns[: len(registered)] == registered and (len(columns) > len(registered)) == new
        for r in rows:
            found = {f"p.{c}": r[c] for c in columns if r[c] is not None}
            # Only countries and currencies add series; a statistic must be registered.
            shown = lambda series: series in registered or (new and not series.startswith("PORTSTST."))
            assert found == {s: v for s, v in values[r["doc_id"]].items() if shown(s.removeprefix("p."))}
    written = {r["output"]: r["n_rows"] for r in Q.write_report(spark, folder).collect()}
    reported = sum(len(brute.new_measures(doc, book)) for doc in docs.values())
    assert written == {"data": len(docs), "new_measures": reported, "data_text": len(docs) + 2 * len({d["fund_code"] for d in docs.values()})}
