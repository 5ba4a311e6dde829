"""Series registries: which coded series a fund's monthly table has, in order.

Every fund shares one registry shape built from the registered code-book
rows; only the fund's two-segment ``series_prefix`` differs.  In order:

1. statistics: ``<prefix>.PORTSTST.<code>.M``,
2. registered countries: ``<prefix>.COUNTRY.DUR.<code>.M``,
3. the same countries: ``<prefix>.COUNTRY.BENCH.<code>.M``,
4. registered currencies: ``<prefix>.FX.FUND.<code>.M``,
5. the same currencies: ``<prefix>.FX.BENCH.<code>.M``.

Factsheets name countries and currencies the code book does not register;
:func:`extend_registry` appends their series per fund in order of first
sighting, so that no value is lost when the wide table is laid out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Leading texts of the series descriptions, per section of the registry.
STAT_DESCRIPTION = "Portfolio stats: "
COUNTRY_DESCRIPTION = "Overweight And underweight countries by duration: "
FX_DESCRIPTION = "Overweights & underweights by FX: "

# (kind, section of the series code, description text after the leading
# text) for every measure of a name, in registry order.
SECTIONS = (
    ("stat", "PORTSTST", STAT_DESCRIPTION),
    ("country", "COUNTRY.DUR", COUNTRY_DESCRIPTION + "Duration: "),
    ("country", "COUNTRY.BENCH", COUNTRY_DESCRIPTION + "Relative to benchmark: "),
    ("currency", "FX.FUND", FX_DESCRIPTION + "Fund: "),
    ("currency", "FX.BENCH", FX_DESCRIPTION + "Relative to benchmark: "),
)

# Section of the statistics series, and of the value and benchmark series
# of a country or currency.
STAT_SECTION = "PORTSTST"
VALUE_SECTION = {"country": "COUNTRY.DUR", "currency": "FX.FUND"}
BENCH_SECTION = {"country": "COUNTRY.BENCH", "currency": "FX.BENCH"}
DESCRIPTION = {section: text for _, section, text in SECTIONS}


def series_suffix(section: Column | str, code: Column) -> Column:
    """Series code without the fund prefix: ``<section>.<code>.M``."""
    section = F.lit(section) if isinstance(section, str) else section
    return F.concat_ws(".", section, code, F.lit("M"))


def series_code(prefix: Column, suffix: Column) -> Column:
    """Full series code: the fund's prefix, a point and the suffix."""
    return F.concat_ws(".", prefix, suffix)


def _section_value(mapping: dict[str, str], kind: Column) -> Column:
    out = None
    for k, v in mapping.items():
        out = F.when(kind == k, F.lit(v)) if out is None else out.when(kind == k, F.lit(v))
    return out


def value_section(kind: Column) -> Column:
    """``COUNTRY.DUR`` or ``FX.FUND`` for a name's kind."""
    return _section_value(VALUE_SECTION, kind)


def bench_section(kind: Column) -> Column:
    """``COUNTRY.BENCH`` or ``FX.BENCH`` for a name's kind."""
    return _section_value(BENCH_SECTION, kind)


def description(section: Column, name: Column) -> Column:
    """Series description: the section's leading text and the name."""
    return F.concat(_section_value(DESCRIPTION, section), name)


def registry_template(code_book: DataFrame) -> DataFrame:
    """The registry shared by all funds: ``ordinal, series, description``.

    ``series`` is the code without the fund prefix.  The code book is a
    small fixed vocabulary, so numbering it in one window is cheap.
    """
    parts = []
    for section_no, (kind, section, text) in enumerate(SECTIONS):
        parts.append(
            code_book.where((F.col("kind") == kind) & F.col("ordinal").isNotNull()).select(
                F.lit(section_no).alias("section_no"),
                F.col("ordinal").alias("book_ordinal"),
                F.col("code"),
                series_suffix(section, F.col("code")).alias("series"),
                F.concat(F.lit(text), F.col("name")).alias("description"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    order = Window.orderBy("section_no", "book_ordinal", "code")
    return rows.select(
        F.row_number().over(order).cast("int").alias("ordinal"),
        "series",
        "description",
    )


def _template_column(code_book: DataFrame) -> Column:
    """The template as one array value, computed once as a scalar subquery."""
    template = registry_template(code_book)
    return template.select(
        F.array_sort(F.collect_list(F.struct("ordinal", "series", "description")))
    ).scalar()


def series_registry(funds: DataFrame, code_book: DataFrame) -> DataFrame:
    """Every fund's registered series: ``fund_code, ordinal, series_code, description``."""
    per_fund = funds.select("fund_code", "series_prefix", F.inline(_template_column(code_book)))
    return per_fund.select(
        "fund_code",
        "ordinal",
        series_code(F.col("series_prefix"), F.col("series")).alias("series_code"),
        "description",
        "series",
        "series_prefix",
    )


def registry_size(code_book: DataFrame) -> Column:
    """Number of registered series of every fund, as a scalar subquery."""
    return registry_template(code_book).select(F.count(F.lit(1))).scalar()


def new_codes(mapped: DataFrame, code_book: DataFrame, keep: tuple[str, ...] = ("fund_code",)) -> DataFrame:
    """Unregistered ``kind, code`` pairs per ``keep`` group with their first sighting.

    ``mapped`` holds the per-document names of :func:`map_names`, with
    ``doc_id`` and ``first_pos``; mapped-only and unmapped names both count.
    The first sighting is the least ``(doc_id, kind, first position)``; its
    name names the new series.
    """
    from factsheets.operators.codes import unregistered

    new = unregistered(mapped, code_book)
    first = new.groupBy(*keep, "kind", "code").agg(
        F.min(F.struct("doc_id", "kind", "first_pos", "name")).alias("first"),
    )
    return first.select(
        *keep,
        "kind",
        "code",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.first_pos").alias("first_pos"),
        F.col("first.name").alias("name"),
    )


def extend_registry(funds: DataFrame, code_book: DataFrame, mapped: DataFrame) -> DataFrame:
    """Each fund's registry followed by the series of its new codes.

    ``mapped`` holds the names of the fund's accepted factsheets (see
    :func:`new_codes`).  New codes are ordered by first sighting; each adds
    its value series, then its benchmark series, with ordinals continuing
    after the registry and descriptions naming the first-sighting name.
    The window numbers only the few new codes of one fund.
    """
    registry = series_registry(funds, code_book)
    new = new_codes(mapped, code_book)
    prefixes = funds.select("fund_code", "series_prefix")
    order = Window.partitionBy("fund_code").orderBy("first_doc_id", "kind", "first_pos")
    ranked = new.withColumn("rank", F.row_number().over(order)).join(prefixes, "fund_code")
    base = registry_size(code_book)
    measures = F.array(
        F.struct(F.lit(1).alias("k"), value_section(F.col("kind")).alias("section")),
        F.struct(F.lit(2).alias("k"), bench_section(F.col("kind")).alias("section")),
    )
    extra = ranked.select("fund_code", "series_prefix", "name", "code", "rank", F.inline(measures)).select(
        "fund_code",
        (base + 2 * (F.col("rank") - 1) + F.col("k")).cast("int").alias("ordinal"),
        series_code(F.col("series_prefix"), series_suffix(F.col("section"), F.col("code"))).alias("series_code"),
        description(F.col("section"), F.col("name")).alias("description"),
    )
    return registry.select("fund_code", "ordinal", "series_code", "description").unionByName(extra)


def registry_growth_by_month(code_book: DataFrame, mapped: DataFrame) -> DataFrame:
    """Per fund and month, how many new codes first appear and the registry size.

    ``mapped`` must carry ``fund_code`` and ``decoded_at``.  A new code is
    dated by the least ``decoded_at`` of the fund's accepted factsheets that
    contain it; the month is that instant's UTC month.
    """
    from factsheets.operators.codes import unregistered

    new = unregistered(mapped, code_book)
    dated = new.groupBy("fund_code", "kind", "code").agg(F.min("decoded_at").alias("first_seen"))
    day = F.floor(F.unix_micros(F.col("first_seen")) / F.lit(86_400_000_000)).cast("int")
    month = F.date_format(F.date_from_unix_date(day), "yyyy-MM")
    per_month = dated.groupBy("fund_code", month.alias("month")).agg(F.count(F.lit(1)).alias("n_new"))
    running = Window.partitionBy("fund_code").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select(
        "fund_code",
        "month",
        "n_new",
        (registry_size(code_book) + 2 * F.sum("n_new").over(running)).cast("long").alias("registry_size"),
    )
