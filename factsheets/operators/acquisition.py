"""Acquisition steps: from stored listing pages and captured HTTP responses
to the factsheet payloads an extraction reads.

A card's link answers either with the document itself or with a viewer
page.  A viewer page names the document in a quoted ``src``/``href``/
``data`` attribute, in an embedded JSON ``"url"`` value, or nowhere; then
the fund's download-link template builds the link from the card's document
id.  That second link has its own capture.

Captures are looked up by URL with equi-joins; the response that counts
for a URL is its latest capture, chosen by one aggregation whose partial
phase runs map-side, so a URL captured very often is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsheets.functions import html as H
from factsheets.functions import text as T

DIRECT = "direct"
VIEWER = "viewer"

OUTCOME_OK = "ok"
UNRESOLVED = "unresolved"
HTTP_ERROR = "http_error"
NO_RESPONSE = "no_response"


def card_elements(pages: DataFrame) -> DataFrame:
    """Every card element of every page: ``page_id, fund_code, card_pos, doc_name, doc_date, doc_url``.

    ``card_pos`` counts all card elements of the page from 0.  The link is
    resolved against the page URL; a card without a date element has ``N/A``,
    one without a name or link element a null there.
    """
    cards = pages.select("page_id", "fund_code", F.posexplode(H.page_cards(F.col("url"), F.col("html"))).alias("card_pos", "card"))
    return cards.select("page_id", "fund_code", "card_pos", "card.*")


def extract_cards(pages: DataFrame) -> DataFrame:
    """The cards with a name and a link element (see :func:`card_elements`)."""
    return card_elements(pages).where(F.col("doc_name").isNotNull() & F.col("doc_url").isNotNull())


def filter_cards(cards: DataFrame, funds: DataFrame) -> DataFrame:
    """Cards of known funds whose name contains the fund's card title, case-sensitively."""
    titles = funds.select("fund_code", "card_title", "link_template")
    return cards.join(titles, "fund_code").where(F.col("doc_name").contains(F.col("card_title")))


def route(content_type: str = "content_type", final_url: str = "final_url"):
    """``direct`` when the response is the document itself, else ``viewer``.

    Direct means the content type contains ``application/pdf`` or the final
    URL ends in ``.pdf``, both case-sensitive; a missing type counts as
    empty.  The status does not matter.
    """
    is_pdf = F.coalesce(F.col(content_type), F.lit("")).contains("application/pdf") | F.col(final_url).endswith(
        ".pdf"
    )
    return F.when(is_pdf, F.lit(DIRECT)).otherwise(F.lit(VIEWER))


def latest_captures(captures: DataFrame) -> DataFrame:
    """The capture that counts per URL: the latest, ties to the greatest id.

    ``url, capture_id, status, fetched_at, route, page_link, page_source,
    n_captures``.  ``page_link`` is the document link that the response's body
    names and ``page_source`` where it stands (``attribute`` or ``json``).  The
    links are read before the aggregation, so neither bodies nor payloads are
    shuffled.
    """
    attribute, json_link = T.link_from_attribute(F.col("body")), T.link_from_json(F.col("body"))
    source = F.when(attribute.isNotNull(), F.lit("attribute")).when(json_link.isNotNull(), F.lit("json"))
    fields = ["capture_id", "status", "fetched_at", "route", "page_link", "page_source"]
    seen = captures.withColumns({"route": route(), "page_link": F.coalesce(attribute, json_link), "page_source": source})
    latest = seen.groupBy("url").agg(
        F.max_by(F.struct(*fields), F.struct("fetched_at", "capture_id")).alias("_c"),
        F.count(F.lit(1)).alias("n_captures"),
    )
    return latest.select("url", *[F.col(f"_c.{f}").alias(f) for f in fields], "n_captures")


def _look_up(cards: DataFrame, key: str, found: DataFrame, found_key: str) -> DataFrame:
    """Left join of cards with ``found``, where cards without a key spread over all partitions.

    A null key meets nothing.  Left as it is, all such cards would be sent to
    one task; a second key, taken from the card, deals them out.
    """
    spread = F.when(F.col(key).isNull(), F.xxhash64("page_id", "card_pos")).otherwise(F.lit(0))
    missing = F.lit("").cast(cards.schema[key].dataType) if cards.schema[key].dataType.simpleString() == "string" else F.lit(0)
    dealt = cards.withColumns({"_key": F.coalesce(F.col(key), missing), "_spread": F.when(F.col(key).isNull() & (spread == 0), 1).otherwise(spread)})
    answers = found.withColumns({"_key": F.col(found_key), "_spread": F.lit(0).cast("long")})
    return dealt.join(answers, ["_key", "_spread"], "left").drop("_key", "_spread")


def attach_responses(matching: DataFrame, latest: DataFrame) -> DataFrame:
    """Pair each matching card with its first and, for a viewer, second response.

    Adds ``first_*`` and ``second_*`` response columns, ``route``,
    ``resolved_url`` and ``link_source``.  The document link behind a viewer
    page comes from an attribute, else a JSON value, else the fund's template.
    Both lookups are left equi-joins on the URL; a link that very many pages
    list is split by Spark's skew handling.
    """
    first = latest.select(*[F.col(c).alias(f"first_{c}") for c in latest.columns])
    second = latest.select(*[F.col(c).alias(f"second_{c}") for c in ("url", "capture_id", "status")])
    met = _look_up(matching, "doc_url", first, "first_url")
    templated = T.link_from_template(F.col("doc_url"), F.col("link_template"))
    source = F.coalesce(F.col("first_page_source"), F.when(templated.isNotNull(), F.lit("template")))
    is_viewer = F.col("first_route") == VIEWER
    routed = met.withColumns(
        {
            "route": F.col("first_route"),
            "resolved_url": F.when(is_viewer, F.coalesce(F.col("first_page_link"), templated)),
            "link_source": F.when(is_viewer, source),
        }
    )
    return _look_up(routed, "resolved_url", second, "second_url")


def download_outcomes(attached: DataFrame) -> DataFrame:
    """Outcome per matching card, and the capture whose payload it downloads.

    ``no_response`` without a capture of the card link; a direct response
    is ``ok`` with its content whatever its status; for a viewer page an
    unresolved link is ``unresolved``, an uncaptured one ``no_response``,
    status 200 ``ok`` with its content and any other status ``http_error``.
    ``payload_capture_id`` names the capture to take the content from (see
    :func:`with_content`).
    """
    outcome = (
        F.when(F.col("first_capture_id").isNull(), F.lit(NO_RESPONSE))
        .when(F.col("route") == DIRECT, F.lit(OUTCOME_OK))
        .when(F.col("resolved_url").isNull(), F.lit(UNRESOLVED))
        .when(F.col("second_capture_id").isNull(), F.lit(NO_RESPONSE))
        .when(F.col("second_status") == 200, F.lit(OUTCOME_OK))
        .otherwise(F.lit(HTTP_ERROR))
    )
    payload_id = F.when(F.col("route") == DIRECT, F.col("first_capture_id")).otherwise(F.col("second_capture_id"))
    return attached.withColumn("outcome", outcome).withColumn(
        "payload_capture_id", F.when(F.col("outcome") == OUTCOME_OK, payload_id)
    )


def with_content(rows: DataFrame, captures: DataFrame) -> DataFrame:
    """Add ``content``: the payload of the capture that ``payload_capture_id`` names, null without one.

    The only step that moves payloads; choose the rows that need one first.
    """
    payloads = captures.select(F.col("capture_id").alias("_capture"), "content")
    return _look_up(rows, "payload_capture_id", payloads, "_capture").drop("_capture")


def with_file_name(outcomes: DataFrame) -> DataFrame:
    """Add ``file_name``: ``<fund_code>/<safe file name of title and date>``."""
    return outcomes.withColumn(
        "file_name",
        F.concat_ws("/", F.col("fund_code"), T.safe_filename(F.col("doc_name"), F.col("doc_date"))),
    )


def last_write_wins(cards: DataFrame) -> DataFrame:
    """One row per ``file_name``: the card with the greatest ``(page_id, card_pos)``.

    ``file_name, fund_code, page_id, card_pos, doc_url, payload_capture_id``;
    the payload itself is joined to the winners afterwards.
    """
    fields = ["fund_code", "page_id", "card_pos", "doc_url", "payload_capture_id"]
    best = cards.groupBy("file_name").agg(F.max_by(F.struct(*fields), F.struct("page_id", "card_pos")).alias("_w"))
    return best.select("file_name", *[F.col(f"_w.{f}").alias(f) for f in fields])


UNREADABLE = "unreadable"


def retry_downloads(outcomes: DataFrame, readable: DataFrame) -> DataFrame:
    """URLs to request again, as no readable factsheet came from them: ``fund_code, url, reason, n_cards``.

    ``readable`` holds the ``capture_id`` of every payload that can be decoded.
    ``reason`` is the card's outcome, or ``unreadable`` where the download
    worked but its payload is no document.  The URL is the request that failed:
    the resolved link if there is one, else the card's own.
    """
    good = readable.select(F.col("capture_id").alias("_good"))
    judged = _look_up(outcomes, "payload_capture_id", good, "_good")
    reason = F.when(F.col("outcome") != OUTCOME_OK, F.col("outcome")).when(F.col("_good").isNull(), F.lit(UNREADABLE))
    failed = judged.select("fund_code", F.coalesce("resolved_url", "doc_url").alias("url"), reason.alias("reason")).where(F.col("reason").isNotNull())
    return failed.groupBy("fund_code", "url", "reason").agg(F.count(F.lit(1)).alias("n_cards"))
