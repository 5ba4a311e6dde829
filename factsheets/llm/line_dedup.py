"""Site-relative line de-duplication: drop lines that a site repeats on many of its pages.

A menu entry or a legal notice is frequent on its own site but may be rare in
the whole corpus, so frequencies are taken per site: the pages of a site that
contain a line, divided by all pages of that site.  Exact copies of a page
count once, in both numbers: a page delivered a thousand times must not turn
its own text into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factsheets.session import materialize

MAX_RATIO = 0.05
MIN_PAGES = 2  # a line on one page is not repeated, whatever its share of a small site


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(
    pages: DataFrame, site: str = "source", text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """The repeated lines of each site: ``site, lines`` (hashes of trimmed lines).

    A line is listed when it stands on more than ``max_ratio`` of the site's
    distinct pages and on at least ``min_pages`` of them; without the second
    rule every line of a site of a few pages would count as repeated.  A site's list
    holds at most (mean lines per page) / ``max_ratio`` entries.  Blank lines,
    pages without text and pages without a site are not counted.
    """
    keys = F.array_distinct(F.transform(F.filter(_lines(F.col(text)), lambda x: F.trim(x) != ""), _key))
    distinct = (
        pages.where(F.col(site).isNotNull() & F.col(text).isNotNull())
        .select(F.col(site).alias("site"), F.sha2(F.col(text), 256).alias("page"), keys.alias("keys"))
        .groupBy("site", "page")
        .agg(F.first("keys").alias("keys"))
    )
    totals = distinct.groupBy("site").agg(F.count("*").alias("n_pages"))
    counts = distinct.select("site", F.explode("keys").alias("key")).groupBy("site", "key").agg(F.count("*").alias("n"))
    frequent = counts.where(F.col("n") >= min_pages).join(totals, "site").where(F.col("n") > max_ratio * F.col("n_pages"))
    return frequent.groupBy("site").agg(F.collect_set("key").alias("lines"))


def drop_boilerplate(
    pages: DataFrame, site: str = "source", text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES, with_counts: bool = True
) -> DataFrame:
    """``pages`` with the repeated lines of their site removed from ``text``.

    Adds ``n_lines`` and ``n_dropped`` (replacing columns of that name) unless
    ``with_counts`` is false.  Null text stays null with zero lines; pages
    without a site stay as they are.  A page that consists of repeated lines
    only is left with an empty text.  The order of the kept lines does not
    change; equal rows give equal results.
    """
    found = materialize(boilerplate_lines(pages, site, text, max_ratio, min_pages), "boilerplate")
    found = found.select(F.col("site").alias("__site"), F.col("lines").alias("__boilerplate"))
    joined = pages.join(found, F.col(site) == F.col("__site"), "left")
    lines = joined.withColumn("__lines", _lines(F.col(text)))
    kept = F.when(F.col("__boilerplate").isNull(), F.col("__lines")).otherwise(
        F.filter("__lines", lambda x: ~F.array_contains(F.col("__boilerplate"), _key(x)))
    )
    result = lines.withColumn("__kept", kept)
    columns = {text: F.array_join("__kept", "\n")}
    if with_counts:
        columns["n_lines"] = F.coalesce(F.size("__lines"), F.lit(0)).cast("long")
        columns["n_dropped"] = F.coalesce(F.size("__lines") - F.size("__kept"), F.lit(0)).cast("long")
    return result.withColumns(columns).drop("__site", "__boilerplate", "__lines", "__kept")
