"""A plain-Python model of card reading and download outcomes, for tests.

Cards are read with the standard library's HTML parser, element by
element, independently of the regular expressions the library uses.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser
from urllib.parse import urljoin


class _Cards(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cards = []
        self.stack = []  # open elements: (tag, classes)
        self.card_depth = None
        self.capture = None  # (field, depth)

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        classes = (attrs.get("class") or "").split()
        self.stack.append(tag)
        depth = len(self.stack)
        if tag == "li" and "download-card" in classes and self.card_depth is None:
            self.card_depth = depth
            self.cards.append({"name": None, "date": None, "href": None, "has_link": False})
            return
        if self.card_depth is None:
            return
        card = self.cards[-1]
        if tag == "h3" and "download-card__file-name" in classes and card["name"] is None and self.capture is None:
            card["name"] = ""
            self.capture = ("name", depth)
        elif tag == "span" and "file-info__count" in classes and card["date"] is None and self.capture is None:
            card["date"] = ""
            self.capture = ("date", depth)
        elif tag == "a" and "download-card__link" in classes and not card["has_link"]:
            card["has_link"] = True
            card["href"] = attrs.get("href") or ""

    def handle_endtag(self, tag):
        if tag not in self.stack:
            return
        while self.stack:
            top = self.stack.pop()
            depth = len(self.stack) + 1
            if self.capture and self.capture[1] == depth:
                self.capture = None
            if self.card_depth == depth:
                self.card_depth = None
            if top == tag:
                break

    def handle_data(self, data):
        if self.capture:
            self.cards[-1][self.capture[0]] += data


def cards_of(page_url, html):
    """[(card_pos, name, date, url)] of the cards with a name and a link."""
    p = _Cards()
    p.feed(html)
    out = []
    for pos, c in enumerate(p.cards):
        if c["name"] is None or not c["has_link"]:
            continue
        name = " ".join(c["name"].split())
        date = "N/A" if c["date"] is None else " ".join(c["date"].split())
        out.append((pos, name, date, urljoin(page_url, c["href"].strip())))
    return out


def n_card_elements(html):
    p = _Cards()
    p.feed(html)
    return len(p.cards)


def route(cap):
    is_pdf = "application/pdf" in (cap["content_type"] or "") or cap["final_url"].endswith(".pdf")
    return "direct" if is_pdf else "viewer"


def latest(captures):
    """{url: capture} with the greatest (fetched_at, capture_id)."""
    best = {}
    for c in captures:
        key = (c["fetched_at"], c["capture_id"])
        if c["url"] not in best or key > (best[c["url"]]["fetched_at"], best[c["url"]]["capture_id"]):
            best[c["url"]] = c
    return best


def link_from_attribute(body):
    for m in re.finditer(r"(?:src|href|data)=[\"']([^\"']*)[\"']", body, re.I):
        if ".pdf" in m.group(1).lower():
            v = m.group(1)
            return "https:" + v if v.startswith("//") else v
    return None


def link_from_json(body):
    for m in re.finditer(r'"url"\s*:\s*"([^"]*)"', body, re.I):
        if ".pdf" in m.group(1).lower():
            return m.group(1).replace("\\u0026", "&")
    return None


def link_from_template(url, template):
    m = re.search(r"/document/([0-9a-f]+)\.msdoc", url)
    return template.replace("{id}", m.group(1)) if m else None


def outcome(card_url, template, by_url):
    """(outcome, resolved_url, content)."""
    first = by_url.get(card_url)
    if first is None:
        return "no_response", None, None
    if route(first) == "direct":
        return "ok", None, first["content"]
    body = first["body"] or ""
    link = link_from_attribute(body) or link_from_json(body) or link_from_template(card_url, template)
    if first["body"] is None:
        link = link_from_template(card_url, template)
    if link is None:
        return "unresolved", None, None
    second = by_url.get(link)
    if second is None:
        return "no_response", link, None
    if second["status"] == 200:
        return "ok", link, second["content"]
    return "http_error", link, None


def safe_filename(name, date):
    return name.replace("/", "-").replace(" ", "_") + "_" + date.replace("/", "-") + ".pdf"


def json_pages(payload):
    """The stand-in decoder's verdict: pages or None."""
    try:
        doc = json.loads(bytes(payload).decode("utf-8"))
    except Exception:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("pages"), list):
        return None
    for page in doc["pages"]:
        if not isinstance(page, dict) or not isinstance(page.get("text"), str) or not isinstance(page.get("tables"), list):
            return None
        for t in page["tables"]:
            if not isinstance(t, list) or any(not isinstance(r, list) for r in t):
                return None
            if any(c is not None and not isinstance(c, str) for r in t for c in r):
                return None
    return doc["pages"]
