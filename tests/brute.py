"""A plain-Python model of the extraction rules, for checking the Spark jobs.

It walks every document with ordinary loops and dicts, one at a time, the
way the rules are written down, and shares no code with the library.
"""

from __future__ import annotations

import re
from datetime import datetime

WS_EDGE = re.compile(r"^\s+|\s+$")
DATE = re.compile(r"\d{1,2}\s\w{3}\s\d{4}")
NUMBER = re.compile(r"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)")
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def strip(s):
    return WS_EDGE.sub("", s)


def clean_number(x):
    if x is None:
        return None
    kept = "".join(c for c in x if c in "0123456789.-")
    if not NUMBER.fullmatch(kept):
        return None
    return float(kept)


def split_name_value(cell):
    if cell is None or cell == "":
        return None, None
    s = strip(cell)
    if " " in s:
        left, right = s.rsplit(" ", 1)
        return strip(left.replace("\n", " ")), clean_number(right)
    return s.replace("\n", " "), None


def clean_label(x):
    return strip(x.replace(" (%)", "").replace("¹", "").replace(" 1", ""))


def first_date(text):
    m = DATE.search(text)
    return m.group(0) if m else None


def to_period(date_text):
    parts = re.sub(r"\s", " ", date_text).split(" ")
    if len(parts) != 3:
        return None
    day, mon, year = parts
    if not (day.isascii() and day.isdigit() and year.isascii() and year.isdigit() and len(year) == 4):
        return None
    if mon.lower() not in MONTHS:
        return None
    try:
        d = datetime(int(year), MONTHS.index(mon.lower()) + 1, int(day))
    except ValueError:
        return None
    return d.strftime("%Y-%m")


def fallback_code(name):
    return name.replace(" ", "")[:3].upper()


def table_kind(table):
    head = "".join(" ".join(c for c in (row or []) if c not in (None, "")) for row in table[:3]).lower()
    if "yield to maturity" in head or ("yield" in head and "modified duration" in head):
        return "portfolio_stats"
    if "country" in head and "duration" in head:
        return "country_duration"
    if "currency" in head and "fund" in head:
        return "fx_weights"
    return None


def status_of(doc):
    """(status, date_text, period) of a decoded row (a dict)."""
    if doc["error"] is not None or doc["pages"] is None:
        return "decode_error", None, None
    text = "".join((p["text"] or "") for p in doc["pages"])
    dt = first_date(text)
    if dt is None:
        return "no_date", None, None
    period = to_period(dt)
    if period is None:
        return "invalid_date", dt, None
    return "ok", dt, period


def valid_rows(doc):
    """Valid rows in reading order: (kind, name, value, bench, (page, table, row))."""
    out = []
    for p, page in enumerate(doc["pages"] or []):
        for t, table in enumerate(page["tables"] or []):
            if not table:
                continue
            kind = table_kind(table)
            for r, cells in enumerate(table):
                cells = cells if cells is not None else []
                c0 = cells[0] if len(cells) > 0 else None
                c1 = cells[1] if len(cells) > 1 else None
                if kind == "portfolio_stats":
                    if c0 in (None, "") or c1 in (None, ""):
                        continue
                    label, value = clean_label(c0), clean_number(c1)
                    if label == "" or "as at" in label.lower() or value is None:
                        continue
                    out.append(("stat", label, value, None, (p, t, r)))
                elif kind in ("country_duration", "fx_weights"):
                    if r == 0 or len(cells) < 2:
                        continue
                    name, value = split_name_value(c0)
                    bench = clean_number(c1)
                    if not name or value is None or bench is None:
                        continue
                    out.append(("country" if kind == "country_duration" else "currency", name, value, bench, (p, t, r)))
    return out


def last_values(doc):
    """{(kind, name): (value, bench, n_rows, first_pos)}."""
    found = {}
    for kind, name, value, bench, pos in valid_rows(doc):
        if (kind, name) in found:
            _, _, n, first = found[(kind, name)]
            found[(kind, name)] = (value, bench, n + 1, first)
        else:
            found[(kind, name)] = (value, bench, 1, pos)
    return found


class Book:
    def __init__(self, rows):
        self.code = {(r["kind"], r["name"]): r["code"] for r in rows}
        self.registered_name = {(r["kind"], r["name"]) for r in rows if r["ordinal"] is not None}
        self.registered_code = {(r["kind"], r["code"]) for r in rows if r["ordinal"] is not None}
        self.rows = rows

    def map(self, kind, name):
        """(code, in_map, registered)."""
        if (kind, name) in self.code:
            return self.code[(kind, name)], True, (kind, name) in self.registered_name
        return fallback_code(name), False, False


def collisions(doc, book):
    """{(kind, code): (winner, value, bench, n_names, names)}."""
    groups = {}
    for (kind, name), (value, bench, _, first) in last_values(doc).items():
        if kind == "stat":
            continue
        code = book.map(kind, name)[0]
        groups.setdefault((kind, code), []).append((first, name, value, bench))
    out = {}
    for key, items in groups.items():
        first, name, value, bench = max(items)
        out[key] = (name, value, bench, len(items), sorted(i[1] for i in items))
    return out


def observations(doc, book, prefix):
    """{series_code: value} of an accepted document."""
    obs = {}
    stat_codes = {r["name"]: r["code"] for r in book.rows if r["kind"] == "stat"}
    for (kind, name), (value, _, _, _) in last_values(doc).items():
        if kind == "stat" and name in stat_codes:
            obs[f"{prefix}.PORTSTST.{stat_codes[name]}.M"] = value
    for (kind, code), (_, value, bench, _, _) in collisions(doc, book).items():
        first, second = ("COUNTRY.DUR", "COUNTRY.BENCH") if kind == "country" else ("FX.FUND", "FX.BENCH")
        obs[f"{prefix}.{first}.{code}.M"] = value
        obs[f"{prefix}.{second}.{code}.M"] = bench
    return obs


def new_measures(doc, book):
    """[(kind, name, code, in_map, value, bench)] reported for review."""
    names = []
    for (kind, name), (value, bench, _, first) in last_values(doc).items():
        if kind == "stat":
            continue
        code, in_map, _ = book.map(kind, name)
        if (kind, code) in book.registered_code:
            continue
        names.append((kind, name, code, in_map, value, bench, first))
    out = []
    for kind, name, code, in_map, value, bench, first in names:
        earlier = [f for k, n, c, m, _, _, f in names if k == kind and c == code and not m]
        if earlier and first > min(earlier):
            continue
        out.append((kind, name, code, in_map, value, bench))
    return out


def registry(book, prefix):
    """[(ordinal, series_code, description)] of a fund."""
    rows = []

    def reg(kind):
        return sorted((r for r in book.rows if r["kind"] == kind and r["ordinal"] is not None), key=lambda r: r["ordinal"])

    for r in reg("stat"):
        rows.append((f"{prefix}.PORTSTST.{r['code']}.M", f"Portfolio stats: {r['name']}"))
    lead = "Overweight And underweight countries by duration: "
    for r in reg("country"):
        rows.append((f"{prefix}.COUNTRY.DUR.{r['code']}.M", f"{lead}Duration: {r['name']}"))
    for r in reg("country"):
        rows.append((f"{prefix}.COUNTRY.BENCH.{r['code']}.M", f"{lead}Relative to benchmark: {r['name']}"))
    lead = "Overweights & underweights by FX: "
    for r in reg("currency"):
        rows.append((f"{prefix}.FX.FUND.{r['code']}.M", f"{lead}Fund: {r['name']}"))
    for r in reg("currency"):
        rows.append((f"{prefix}.FX.BENCH.{r['code']}.M", f"{lead}Relative to benchmark: {r['name']}"))
    return [(i + 1, code, desc) for i, (code, desc) in enumerate(rows)]


def distinct_docs(sheet_rows):
    """One dict per doc_id (copies are identical)."""
    docs = {}
    for r in sheet_rows:
        docs.setdefault(r["doc_id"], r)
    return docs
