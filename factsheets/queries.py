"""Ready-to-run jobs over a folder of factsheet tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; the
folder holds the Parquet tables described in ``factsheets.sources.tables``.
Jobs that must persist something (the long table, reports, stored files,
ledgers) write below the shared folder named by ``spark.checkpoint.dir``
(see ``factsheets.session``) in a new folder per run, and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factsheets.functions import text as T
from factsheets.operators import acquisition as A
from factsheets.operators import codes as C
from factsheets.operators import documents as D
from factsheets.operators import tables as TB
from factsheets.plans import extraction as X
from factsheets.plans import jobs as J
from factsheets.plans import registry as R
from factsheets.plans import reports as RP
from factsheets.plans import reviews as RV
from factsheets.plans import series as SR
from factsheets.session import new_run_dir, published_place
from factsheets.sources import decode as DEC
from factsheets.sources import files as FS
from factsheets.sources.published import publish_table
from factsheets.sources import tables as S
from factsheets.streaming import extract as STR

POSITION = ("doc_id", "page_no", "table_no", "row_no")


# ---------------------------------------------------------------- documents


def dedupe_decoded_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded factsheets without re-delivered copies, written and read back."""
    out = new_run_dir(spark, "dedupe_decoded_sheets")
    D.dedupe_sheets(S.decoded_sheets(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def document_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each factsheet: ok with its month, or the reason."""
    return D.document_status(S.decoded_sheets(spark, tables_dir))


def document_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable factsheet's page texts joined in page order."""
    return D.document_texts(S.decoded_sheets(spark, tables_dir))


def first_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first date-shaped text of each readable factsheet."""
    return D.first_dates(S.decoded_sheets(spark, tables_dir))


def to_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month of each found date text, null when it is no real date."""
    return D.periods(S.decoded_sheets(spark, tables_dir))


def rejected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of unusable factsheets with the reason, written and read back."""
    sheets = S.decoded_sheets(spark, tables_dir)
    status = D.dedupe_status(D.with_status(sheets))
    out = new_run_dir(spark, "rejected_documents")
    RP.rejected_documents(status, S.funds(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def sort_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted factsheets ranked by month, then document id."""
    status = D.document_status(S.decoded_sheets(spark, tables_dir)).where(F.col("status") == D.OK)
    return SR.sort_by_period(status)


def duplicate_period_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund months covered by more than one accepted factsheet."""
    status = D.document_status(S.decoded_sheets(spark, tables_dir)).where(F.col("status") == D.OK)
    return RP.duplicate_period_documents(status)


def period_gaps_by_fund(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing from each known fund's factsheets between its first and last month."""
    docs = X.accepted_documents(S.decoded_sheets(spark, tables_dir), S.funds(spark, tables_dir))
    return RP.period_gaps_by_fund(docs)


# ------------------------------------------------------------------- tables


def _all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.decoded_sheets(spark, tables_dir)


def explode_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of every table in reading order, copies removed."""
    tables = TB.explode_tables(_all_rows(spark, tables_dir))
    return TB.explode_rows(tables).select(*POSITION, "cells").distinct()


def classify_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kind of every table with rows."""
    tables = TB.classify_tables(TB.explode_tables(_all_rows(spark, tables_dir)))
    return tables.select("doc_id", "page_no", "table_no", "table_kind").distinct()


def table_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables and documents per classified kind."""
    tables = TB.classify_tables(TB.explode_tables(_all_rows(spark, tables_dir)))
    return RP.table_kind_counts(tables.select("doc_id", "page_no", "table_no", "table_kind").distinct())


def clean_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table cell read as a number the lossy way."""
    rows = TB.explode_rows(TB.explode_tables(_all_rows(spark, tables_dir)))
    cells = TB.by_document(rows.select(*POSITION, F.posexplode("cells").alias("cell_no", "cell"))).distinct()
    return cells.withColumn("cell_no", F.col("cell_no").cast("int")).withColumn("value", T.clean_number(F.col("cell")))


def clean_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics labels without unit and footnote marks."""
    rows = TB.classified_rows(_all_rows(spark, tables_dir))
    cell = F.get(F.col("cells"), 0)
    out = rows.where((F.col("table_kind") == TB.PORTFOLIO_STATS) & cell.isNotNull())
    return out.select(*POSITION, cell.alias("cell")).distinct().withColumn("label", T.clean_label(F.col("cell")))


def split_name_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined name-and-value cells of country and FX tables, split."""
    rows = TB.classified_rows(_all_rows(spark, tables_dir))
    cell = F.get(F.col("cells"), 0)
    out = rows.where(
        F.col("table_kind").isin(TB.COUNTRY_DURATION, TB.FX_WEIGHTS) & (F.col("row_no") > 0) & (F.size("cells") >= 1)
    )
    return (
        out.select(*POSITION, cell.alias("cell"))
        .distinct()
        .withColumn("name", T.split_name(F.col("cell")))
        .withColumn("value", T.split_value(F.col("cell")))
    )


def extract_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and value rows of portfolio-statistics tables."""
    rows = TB.stat_rows(TB.classified_rows(_all_rows(spark, tables_dir)))
    return rows.select(*POSITION, "label", "value").distinct()


def extract_country_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country, duration and relative-to-benchmark rows."""
    rows = TB.exposure_rows(TB.classified_rows(_all_rows(spark, tables_dir)), TB.COUNTRY_DURATION)
    return rows.select(*POSITION, "name", F.col("value").alias("duration"), "bench").distinct()


def extract_fx_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency, fund weight and relative-to-benchmark rows."""
    rows = TB.exposure_rows(TB.classified_rows(_all_rows(spark, tables_dir)), TB.FX_WEIGHTS)
    return rows.select(*POSITION, "name", F.col("value").alias("fund_weight"), "bench").distinct()


_NAME_COLUMNS = (
    "doc_id",
    "kind",
    "name",
    "value",
    "bench",
    "n_rows",
    "first_page_no",
    "first_table_no",
    "first_row_no",
)


def last_value_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each factsheet, the last valid row of every label or name."""
    return X.names(_all_rows(spark, tables_dir)).select(*_NAME_COLUMNS)


def unpivot_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country or currency value pair as two measure rows."""
    return X.unpivot_measures(X.names(_all_rows(spark, tables_dir)))


def fallback_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-character fallback code of every country and currency name found."""
    found = X.names(_all_rows(spark, tables_dir)).where(F.col("kind").isin(*C.EXPOSURE_KINDS))
    return found.select("kind", "name").distinct().withColumn("code", T.fallback_code(F.col("name")))


# -------------------------------------------------------------------- codes


def _mapped_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.mapped_names(_all_rows(spark, tables_dir), S.code_book(spark, tables_dir))


def map_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country name found, with its code and whether it is known."""
    mapped = _mapped_all(spark, tables_dir).where(F.col("kind") == "country")
    return mapped.select("doc_id", "name", "code", "in_map", "registered")


def map_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every currency name found, with its code and whether it is known."""
    mapped = _mapped_all(spark, tables_dir).where(F.col("kind") == "currency")
    return mapped.select("doc_id", "name", "code", "in_map", "registered")


def resolve_code_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per factsheet, kind and code, the name that wins the code and its values."""
    winners = C.resolve_code_collisions(_mapped_all(spark, tables_dir))
    return winners.select("doc_id", "kind", "code", "name", "value", "bench", "n_names")


def code_collision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes shared by several names of one factsheet, with winner and overwritten names."""
    winners = C.resolve_code_collisions(_mapped_all(spark, tables_dir))
    return winners.where(F.col("n_names") > 1).select(
        "doc_id", "kind", "code", F.col("name").alias("winner"), "names", "n_names"
    )


def unmapped_name_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each name missing from the code book appears across accepted factsheets."""
    book = S.code_book(spark, tables_dir)
    mapped = X.mapped_names(_ok_rows(spark, tables_dir, False), book, keep=("doc_id", "period"))
    return RP.unmapped_name_frequency(mapped)


def _ok_rows(spark: SparkSession, tables_dir: str, with_funds: bool) -> DataFrame:
    funds = S.funds(spark, tables_dir) if with_funds else None
    return X.document_rows(S.decoded_sheets(spark, tables_dir), funds, only_ok=True)


def detect_new_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of accepted factsheets whose series are not registered."""
    book = S.code_book(spark, tables_dir)
    mapped = X.mapped_names(_ok_rows(spark, tables_dir, False), book)
    return C.detect_new_measures(mapped, book).select("doc_id", "kind", "name", "code", "in_map")


def approx_distinct_unmapped_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct unmapped names per month and kind."""
    book = S.code_book(spark, tables_dir)
    mapped = X.mapped_names(_ok_rows(spark, tables_dir, False), book, keep=("doc_id", "period"))
    return RP.approx_distinct_unmapped_names(mapped)


# ------------------------------------------------------------ observations


def _extraction(spark: SparkSession, tables_dir: str) -> X.Extraction:
    return X.extract(
        S.decoded_sheets(spark, tables_dir), S.funds(spark, tables_dir), S.code_book(spark, tables_dir)
    )


def long_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coded observation of every accepted factsheet, written and read back."""
    out = new_run_dir(spark, "long_observations")
    J.write_long(_extraction(spark, tables_dir).observations.select(*X.LONG_COLUMNS), out)
    return spark.read.parquet(out)


def map_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics labels of accepted factsheets mapped onto statistic series."""
    book = S.code_book(spark, tables_dir)
    found = X.names(_ok_rows(spark, tables_dir, True), ("doc_id", "series_prefix"))
    stats = C.map_stats(found.where(F.col("kind") == "stat"), book)
    return stats.select(
        "doc_id",
        "stat_code",
        R.series_code(F.col("series_prefix"), R.series_suffix("PORTSTST", F.col("stat_code"))).alias("series_code"),
        "value",
    )


def new_measures_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New countries and currencies per factsheet for review, published and read back."""
    book = S.code_book(spark, tables_dir)
    keep = ("doc_id", "series_prefix")
    mapped = X.mapped_names(_ok_rows(spark, tables_dir, True), book, keep)
    report = X.new_measures_report(C.detect_new_measures(mapped, book, keep))
    return publish_table(report, published_place(spark, "new_measures"))


def new_measures_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of new-measure reports per month and kind."""
    book = S.code_book(spark, tables_dir)
    keep = ("doc_id", "series_prefix", "period")
    mapped = X.mapped_names(_ok_rows(spark, tables_dir, True), book, keep)
    new = C.detect_new_measures(mapped, book, keep)
    return new.groupBy("period", "kind").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.countDistinct("name").alias("n_names"),
        F.countDistinct("doc_id").alias("n_documents"),
    )


def series_coverage_by_fund(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fund and series, how many accepted factsheets report it."""
    sheets, funds = S.decoded_sheets(spark, tables_dir), S.funds(spark, tables_dir)
    ext = X.extract(sheets, funds, S.code_book(spark, tables_dir), with_documents=True)
    return RP.series_coverage_by_fund(ext.observed)


def latest_value_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent value of every series of every fund."""
    return RP.latest_value_per_series(_extraction(spark, tables_dir).observations)


def approx_series_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of every series across funds and months."""
    return RP.approx_series_quantiles(_extraction(spark, tables_dir).observations)


def stale_loaded_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier loaded observations that a fresh extraction changes, adds or removes."""
    sheets = S.decoded_sheets(spark, tables_dir)
    ok = D.document_status(sheets).where(F.col("status") == D.OK)
    current = _extraction(spark, tables_dir).observations
    return RP.stale_loaded_values(S.loaded_series(spark, tables_dir), current, ok)


def trace_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation with its table cell, and whether its printed number may have been misread."""
    return X.trace_observations(S.decoded_sheets(spark, tables_dir), S.funds(spark, tables_dir), S.code_book(spark, tables_dir))


def _extracted_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return S.decoded_sheets(spark, tables_dir), S.funds(spark, tables_dir), S.code_book(spark, tables_dir)


def correct_misread_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations whose sign or decimal comma was lost, with the number printed."""
    return RV.correct_misread_numbers(trace_observations(spark, tables_dir))


def refile_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations to move to the month printed after "as at"."""
    return RV.refile_observations(*_extracted_tables(spark, tables_dir))


def series_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revision history of all series, written and read back."""
    out = new_run_dir(spark, "series_vintages")
    RV.series_vintages(*_extracted_tables(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries and currencies that entered or left each fund, and positions that rose or fell."""
    return RV.position_changes(_extraction(spark, tables_dir).observations)


def audit_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rows of the recognised tables reached the series, and why the others did not."""
    return RV.audit_table_rows(*_extracted_tables(spark, tables_dir))


def missed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables that list known names although they were classified otherwise or not at all."""
    return RV.missed_tables(S.decoded_sheets(spark, tables_dir), S.code_book(spark, tables_dir))


def consensus_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many funds are over- or underweight each country and currency, month by month, and by how much."""
    return RP.consensus_positions(_extraction(spark, tables_dir).observations)


def suggest_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each country or currency name missing from the code book, the known names closest in spelling."""
    names = TB.valid_rows(_ok_rows(spark, tables_dir, False)).where(F.col("kind").isin(*C.EXPOSURE_KINDS))
    return C.suggest_name_matches(names, S.code_book(spark, tables_dir))


# ----------------------------------------------------------------- registry


def series_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fund's registered series codes and descriptions, in registry order."""
    reg = R.series_registry(S.funds(spark, tables_dir), S.code_book(spark, tables_dir))
    return reg.select("fund_code", "ordinal", "series_code", "description")


def _fund_mapped(spark: SparkSession, tables_dir: str, keep=("doc_id", "fund_code")) -> DataFrame:
    return X.mapped_names(_ok_rows(spark, tables_dir, True), S.code_book(spark, tables_dir), keep)


def extend_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fund's registry extended by the new codes of its factsheets."""
    return R.extend_registry(S.funds(spark, tables_dir), S.code_book(spark, tables_dir), _fund_mapped(spark, tables_dir))


def registry_growth_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each fund's registry grows as factsheets arrive, month by month."""
    mapped = _fund_mapped(spark, tables_dir, ("doc_id", "fund_code", "decoded_at"))
    return R.registry_growth_by_month(S.code_book(spark, tables_dir), mapped)


def align_to_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted factsheet against every registered series of its fund."""
    sheets, funds, book = S.decoded_sheets(spark, tables_dir), S.funds(spark, tables_dir), S.code_book(spark, tables_dir)
    ext = X.extract(sheets, funds, book, with_documents=True)
    return SR.align_to_registry(ext.observed, R.series_registry(funds, book), X.DOC_KEYS)


# --------------------------------------------------------------- wide views


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: one row per accepted factsheet with a column per series, sorted by period.

    Columns: ``row_no, doc_id, fund_code, series_prefix, period``, then the
    registered series (codes without fund prefix) in registry order, then
    the series of new codes in order of first sighting across the corpus.
    """
    return J.monthly_series(
        S.decoded_sheets(spark, tables_dir), S.funds(spark, tables_dir), S.code_book(spark, tables_dir)
    )


def monthly_series_fixed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly table with only the registered series as columns."""
    return J.monthly_series(
        S.decoded_sheets(spark, tables_dir), S.funds(spark, tables_dir), S.code_book(spark, tables_dir), extend=False
    )


def two_header_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fund's monthly table as text lines: codes, descriptions, then data."""
    return J.two_header_table(
        S.decoded_sheets(spark, tables_dir), S.funds(spark, tables_dir), S.code_book(spark, tables_dir)
    )


def write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the data and new-measures outputs of a run; report what was written."""
    return J.write_report(
        spark,
        S.decoded_sheets(spark, tables_dir),
        S.funds(spark, tables_dir),
        S.code_book(spark, tables_dir),
        published_place(spark, "report"),
    )


# -------------------------------------------------------------- acquisition


def extract_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download cards of the stored listing pages: name, date text and absolute link."""
    cards = A.extract_cards(S.fund_pages(spark, tables_dir))
    return cards.select("page_id", "card_pos", "doc_name", "doc_date", "doc_url")


def _matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.filter_cards(A.extract_cards(S.fund_pages(spark, tables_dir)), S.funds(spark, tables_dir))


def filter_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards whose title contains the fund's factsheet title."""
    return _matching(spark, tables_dir).select("page_id", "card_pos", "fund_code", "doc_name", "doc_date", "doc_url")


def safe_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file name of each matching card."""
    return _matching(spark, tables_dir).select(
        "page_id", "card_pos", T.safe_filename(F.col("doc_name"), F.col("doc_date")).alias("file_name")
    )


def link_from_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download links built from each matching card's document id and the fund's template."""
    return _matching(spark, tables_dir).select(
        "page_id", "card_pos", T.link_from_template(F.col("doc_url"), F.col("link_template")).alias("link")
    )


def route_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each captured response is the document itself or a viewer page."""
    return S.http_captures(spark, tables_dir).select("capture_id", A.route().alias("route"))


def latest_capture_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capture that counts for each URL, with the number of captures."""
    latest = A.latest_captures(S.http_captures(spark, tables_dir))
    return latest.select("url", "capture_id", "status", "fetched_at", "n_captures")


def link_from_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document link of each captured page body found in a quoted attribute."""
    caps = S.http_captures(spark, tables_dir).where(F.col("body").isNotNull())
    return caps.select("capture_id", T.link_from_attribute(F.col("body")).alias("link"))


def link_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document link of each captured page body found in a JSON "url" value."""
    caps = S.http_captures(spark, tables_dir).where(F.col("body").isNotNull())
    return caps.select("capture_id", T.link_from_json(F.col("body")).alias("link"))


def _attached(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = A.latest_captures(S.http_captures(spark, tables_dir))
    return A.attach_responses(_matching(spark, tables_dir), latest)


def attach_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matching card with its first and, for a viewer page, second response."""
    return _attached(spark, tables_dir).select(
        "page_id", "card_pos", "first_capture_id", "route", "resolved_url", "second_capture_id"
    )


def resolve_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document link behind each viewer page answering a matching card."""
    viewers = _attached(spark, tables_dir).where(F.col("route") == A.VIEWER)
    return viewers.select("page_id", "card_pos", F.col("resolved_url").alias("link"), F.col("link_source").alias("source"))


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.download_outcomes(_attached(spark, tables_dir))


def download_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and payload of each matching card."""
    outcomes = A.with_content(_outcomes(spark, tables_dir), S.http_captures(spark, tables_dir))
    return outcomes.select("page_id", "card_pos", "outcome", "resolved_url", "content")


def retry_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document URLs to request again, because no readable factsheet came from them."""
    return J.retry_downloads(S.fund_pages(spark, tables_dir), S.http_captures(spark, tables_dir), S.funds(spark, tables_dir))


def follow_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every listed factsheet stopped on its way from the web page to the series."""
    return J.follow_cards(
        S.fund_pages(spark, tables_dir), S.http_captures(spark, tables_dir), S.funds(spark, tables_dir), S.code_book(spark, tables_dir)
    )


def collect_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquisition run: the factsheet files collected from pages and captures."""
    run = J.collect_documents(
        spark,
        S.fund_pages(spark, tables_dir),
        S.http_captures(spark, tables_dir),
        S.funds(spark, tables_dir),
        new_run_dir(spark, "collect_documents"),
    )
    return run.files


def store_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloaded payloads stored as named files, read back from the folder."""
    folder = new_run_dir(spark, "store_documents")
    J.store_documents(_outcomes(spark, tables_dir), S.http_captures(spark, tables_dir), folder)
    return FS.read_files(spark, folder, recursive=True).select("file_name", "length", "content")


def document_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored factsheet files with their size in kilobytes."""
    folder = new_run_dir(spark, "document_inventory")
    J.store_documents(_outcomes(spark, tables_dir), S.http_captures(spark, tables_dir), folder)
    return FS.document_inventory(spark, folder)


def decode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured payloads decoded into pages; a bad payload voids only itself."""
    caps = S.http_captures(spark, tables_dir).where(F.col("content").isNotNull())
    docs = caps.select(F.col("capture_id").alias("doc_id"), "content")
    return DEC.decode_documents(docs, DEC.json_pages)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a run saw, from cards found to new measures, as one row."""
    return J.run_summary(spark, tables_dir)


def require_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality gate: does each stage have data?"""
    return J.require_non_empty(spark, tables_dir)


def refresh_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole refresh: collect, decode and extract long observations in one run."""
    return J.refresh_from_pages(
        spark,
        S.fund_pages(spark, tables_dir),
        S.http_captures(spark, tables_dir),
        S.funds(spark, tables_dir),
        S.code_book(spark, tables_dir),
        new_run_dir(spark, "refresh_from_pages"),
    )


def resume_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract only the factsheets that no earlier run finished."""
    return J.resume_extraction(
        spark,
        S.decoded_sheets(spark, tables_dir),
        S.run_ledger(spark, tables_dir),
        S.funds(spark, tables_dir),
        S.code_book(spark, tables_dir),
        new_run_dir(spark, "resume_extraction"),
    )


def upsert_loaded_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``loaded_series`` with the current extraction merged in, published and read back."""
    return J.upsert_loaded_series(
        S.loaded_series(spark, tables_dir),
        S.decoded_sheets(spark, tables_dir),
        S.funds(spark, tables_dir),
        S.code_book(spark, tables_dir),
        published_place(spark, "loaded_series"),
    )


# ---------------------------------------------------------------- streaming


def stream_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long observations from decoded factsheets read as a stream."""
    return STR.stream_observations(
        spark,
        f"{tables_dir.rstrip('/')}/decoded_sheets.parquet",
        S.funds(spark, tables_dir),
        S.code_book(spark, tables_dir),
        new_run_dir(spark, "stream_observations"),
    )


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factsheets per fund and status, counted over a stream."""
    return STR.stream_status_counts(
        spark,
        f"{tables_dir.rstrip('/')}/decoded_sheets.parquet",
        new_run_dir(spark, "stream_status_counts"),
    )


# ------------------------------------------------------------ reference SQL
#
# DuckDB statements of what some of the queries above return, over the raw
# tables registered as views under their own names.  They restate the rules
# in plain SQL, independently of the Spark plans, and the tests compare the
# two.  ``REFERENCE_SQL`` maps query names to them.

ROUTE_RESPONSES_SQL = """
SELECT capture_id,
       CASE WHEN contains(coalesce(content_type, ''), 'application/pdf') OR ends_with(final_url, '.pdf')
            THEN 'direct' ELSE 'viewer' END AS route
FROM http_captures
"""

LATEST_CAPTURE_PER_URL_SQL = """
SELECT url,
       arg_max(capture_id, (fetched_at, capture_id)) AS capture_id,
       arg_max(status, (fetched_at, capture_id)) AS status,
       max(fetched_at) AS fetched_at,
       count(*) AS n_captures
FROM http_captures
GROUP BY url
"""

LINK_FROM_ATTRIBUTE_SQL = """
SELECT capture_id,
       regexp_replace(nullif(regexp_extract(body, '(?i)(?:src|href|data)=["'']([^"'']*\\.pdf[^"'']*)["'']', 1), ''),
                      '^//', 'https://') AS link
FROM http_captures
WHERE body IS NOT NULL
"""

LINK_FROM_JSON_SQL = """
SELECT capture_id,
       replace(nullif(regexp_extract(body, '(?i)"url"\\s*:\\s*"([^"]*\\.pdf[^"]*)"', 1), ''), '\\u0026', '&') AS link
FROM http_captures
WHERE body IS NOT NULL
"""

DEDUPE_DECODED_SHEETS_SQL = """
SELECT doc_id, any_value(fund_code) AS fund_code, any_value(error) AS error, any_value(decoded_at) AS decoded_at,
       count(*) AS n_copies
FROM decoded_sheets
GROUP BY doc_id
"""

DOCUMENT_TEXT_SQL = """
SELECT DISTINCT doc_id, array_to_string(list_transform(pages, lambda p: coalesce(p.text, '')), '') AS text
FROM decoded_sheets
WHERE pages IS NOT NULL
"""

_TABLES_CTE = """
WITH d AS (SELECT DISTINCT ON (doc_id) doc_id, pages FROM decoded_sheets WHERE pages IS NOT NULL),
pg AS (SELECT doc_id, unnest(pages) AS page, generate_subscripts(pages, 1) - 1 AS page_no FROM d),
tb AS (SELECT doc_id, page_no, unnest(page.tables) AS tbl, generate_subscripts(page.tables, 1) - 1 AS table_no
       FROM pg WHERE page.tables IS NOT NULL AND len(page.tables) > 0)
"""

EXPLODE_TABLES_SQL = _TABLES_CTE + """,
rw AS (SELECT doc_id, page_no, table_no, unnest(tbl) AS cells, generate_subscripts(tbl, 1) - 1 AS row_no
       FROM tb WHERE tbl IS NOT NULL AND len(tbl) > 0)
SELECT doc_id, CAST(page_no AS INT) AS page_no, CAST(table_no AS INT) AS table_no, CAST(row_no AS INT) AS row_no, cells
FROM rw
"""

_HEAD = """lower(array_to_string(list_transform(tbl[1:3],
              lambda r: coalesce(array_to_string(list_filter(r, lambda c: c IS NOT NULL AND c <> ''), ' '), '')), ''))"""

CLASSIFY_TABLES_SQL = _TABLES_CTE + f""",
hd AS (SELECT doc_id, page_no, table_no, {_HEAD} AS head FROM tb WHERE tbl IS NOT NULL AND len(tbl) > 0)
SELECT doc_id, CAST(page_no AS INT) AS page_no, CAST(table_no AS INT) AS table_no,
       CASE WHEN contains(head, 'yield to maturity') OR (contains(head, 'yield') AND contains(head, 'modified duration'))
                 THEN 'portfolio_stats'
            WHEN contains(head, 'country') AND contains(head, 'duration') THEN 'country_duration'
            WHEN contains(head, 'currency') AND contains(head, 'fund') THEN 'fx_weights' END AS table_kind
FROM hd
"""

TABLE_KIND_COUNTS_SQL = f"""
WITH c AS ({CLASSIFY_TABLES_SQL})
SELECT coalesce(table_kind, 'unclassified') AS table_kind, count(*) AS n_tables, count(DISTINCT doc_id) AS n_documents
FROM c GROUP BY 1
"""

CLEAN_NUMBER_SQL = """
WITH e AS ({explode}),
c AS (SELECT doc_id, page_no, table_no, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1) - 1 AS cell_no
      FROM e WHERE len(cells) > 0),
k AS (SELECT *, regexp_replace(cell, '[^0-9.\\-]', '', 'g') AS kept FROM c)
SELECT doc_id, page_no, table_no, row_no, CAST(cell_no AS INT) AS cell_no, cell,
       CASE WHEN regexp_full_match(kept, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(kept AS DOUBLE) END AS value
FROM k
""".replace("{explode}", EXPLODE_TABLES_SQL)

SERIES_REGISTRY_SQL = """
WITH book AS (SELECT DISTINCT kind, name, code, ordinal FROM code_book WHERE ordinal IS NOT NULL),
sections AS (
  SELECT * FROM (VALUES
    (0, 'stat', 'PORTSTST', 'Portfolio stats: '),
    (1, 'country', 'COUNTRY.DUR', 'Overweight And underweight countries by duration: Duration: '),
    (2, 'country', 'COUNTRY.BENCH', 'Overweight And underweight countries by duration: Relative to benchmark: '),
    (3, 'currency', 'FX.FUND', 'Overweights & underweights by FX: Fund: '),
    (4, 'currency', 'FX.BENCH', 'Overweights & underweights by FX: Relative to benchmark: ')
  ) AS s(section_no, kind, section, lead)
),
template AS (
  SELECT CAST(row_number() OVER (ORDER BY section_no, ordinal, code) AS INT) AS ordinal,
         section || '.' || code || '.M' AS series, lead || name AS description
  FROM book JOIN sections USING (kind)
)
SELECT f.fund_code, t.ordinal, f.series_prefix || '.' || t.series AS series_code, t.description
FROM funds f CROSS JOIN template t
"""

REFERENCE_SQL = {
    "route_responses": ROUTE_RESPONSES_SQL,
    "latest_capture_per_url": LATEST_CAPTURE_PER_URL_SQL,
    "link_from_attribute": LINK_FROM_ATTRIBUTE_SQL,
    "link_from_json": LINK_FROM_JSON_SQL,
    "dedupe_decoded_sheets": DEDUPE_DECODED_SHEETS_SQL,
    "document_text": DOCUMENT_TEXT_SQL,
    "explode_tables": EXPLODE_TABLES_SQL,
    "classify_tables": CLASSIFY_TABLES_SQL,
    "table_kind_counts": TABLE_KIND_COUNTS_SQL,
    "clean_number": CLEAN_NUMBER_SQL,
    "series_registry": SERIES_REGISTRY_SQL,
}

# White space in the Unicode sense, as RE2 spells it.
_WS = "[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]"
_DATE_RE = "\\p{Nd}{1,2}" + _WS + "[\\p{L}\\p{Nl}\\p{Mn}\\p{Mc}\\p{Me}\\p{Nd}\\p{Pc}]{3}" + _WS + "\\p{Nd}{4}"


def _strip(x):
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(x):
    k = f"regexp_replace({x}, '[^0-9.\\-]', '', 'g')"
    return f"(CASE WHEN regexp_full_match({k}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({k} AS DOUBLE) END)"


_STATUS_CTE = f"""
sd AS (SELECT DISTINCT ON (doc_id) doc_id, fund_code, error, pages FROM decoded_sheets),
s0 AS (SELECT doc_id, fund_code, error, pages,
              CASE WHEN error IS NULL AND pages IS NOT NULL
                   THEN array_to_string(list_transform(pages, lambda p: coalesce(p.text, '')), '') END AS text
       FROM sd),
s1 AS (SELECT *, nullif(regexp_extract(text, '{_DATE_RE}'), '') AS dt FROM s0),
s2 AS (SELECT *, strftime(try_strptime(regexp_replace(dt, '{_WS}', ' ', 'g'), '%d %b %Y'), '%Y-%m') AS pr FROM s1),
status AS (
  SELECT doc_id, fund_code, error, pages,
         CASE WHEN text IS NULL THEN 'decode_error' WHEN dt IS NULL THEN 'no_date'
              WHEN pr IS NULL THEN 'invalid_date' ELSE 'ok' END AS status,
         dt AS date_text, CASE WHEN text IS NOT NULL AND dt IS NOT NULL THEN pr END AS period
  FROM s2)
"""

DOCUMENT_STATUS_SQL = f"""
WITH {_STATUS_CTE}
SELECT doc_id, fund_code, status, date_text, period FROM status
"""

_ROWS_CTE = f"""
xp AS (SELECT doc_id, unnest(pages) AS page, generate_subscripts(pages, 1) - 1 AS page_no FROM status WHERE pages IS NOT NULL),
xt AS (SELECT doc_id, page_no, unnest(page.tables) AS tbl, generate_subscripts(page.tables, 1) - 1 AS table_no
       FROM xp WHERE page.tables IS NOT NULL AND len(page.tables) > 0),
xh AS (SELECT doc_id, page_no, table_no, tbl, {_HEAD} AS head FROM xt WHERE tbl IS NOT NULL AND len(tbl) > 0),
xk AS (SELECT doc_id, page_no, table_no, tbl,
              CASE WHEN contains(head, 'yield to maturity') OR (contains(head, 'yield') AND contains(head, 'modified duration')) THEN 'stat'
                   WHEN contains(head, 'country') AND contains(head, 'duration') THEN 'country'
                   WHEN contains(head, 'currency') AND contains(head, 'fund') THEN 'currency' END AS kind
       FROM xh),
xr AS (SELECT doc_id, page_no, table_no, kind, unnest(tbl) AS cells, generate_subscripts(tbl, 1) - 1 AS row_no
       FROM xk WHERE kind IS NOT NULL),
xc AS (SELECT doc_id, page_no, table_no, row_no, kind, cells[1] AS c0, cells[2] AS c1, coalesce(len(cells), 0) AS n,
              {_strip('cells[1]')} AS s0 FROM xr),
xv AS (
  SELECT doc_id, page_no, table_no, row_no, kind,
         CASE WHEN kind = 'stat' THEN {_strip("replace(replace(replace(c0, ' (%)', ''), '¹', ''), ' 1', '')")}
              WHEN c0 IS NULL OR c0 = '' THEN NULL
              WHEN contains(s0, ' ') THEN {_strip("replace(regexp_replace(s0, ' [^ ]*$', ''), chr(10), ' ')")}
              ELSE replace(s0, chr(10), ' ') END AS name,
         CASE WHEN kind = 'stat' THEN {_number('c1')}
              WHEN c0 IS NOT NULL AND c0 <> '' AND contains(s0, ' ') THEN {_number("regexp_extract(s0, ' ([^ ]*)$', 1)")} END AS value,
         CASE WHEN kind <> 'stat' THEN {_number('c1')} END AS bench,
         c0, c1, n
  FROM xc),
valid AS (
  SELECT doc_id, page_no, table_no, row_no, kind, name, value, bench,
         page_no * 1000000000000 + table_no * 1000000 + row_no AS pos
  FROM xv
  WHERE (kind = 'stat' AND c0 IS NOT NULL AND c0 <> '' AND c1 IS NOT NULL AND c1 <> '' AND name <> ''
         AND NOT contains(lower(name), 'as at') AND value IS NOT NULL)
     OR (kind <> 'stat' AND row_no > 0 AND n >= 2 AND name IS NOT NULL AND name <> '' AND value IS NOT NULL
         AND bench IS NOT NULL)),
lv AS (
  SELECT doc_id, kind, name, arg_max(value, pos) AS value, arg_max(bench, pos) AS bench, count(*) AS n_rows,
         min(pos) AS first_pos
  FROM valid GROUP BY doc_id, kind, name)
"""

LAST_VALUE_PER_NAME_SQL = f"""
WITH {_STATUS_CTE}, {_ROWS_CTE}
SELECT doc_id, kind, name, value, bench, n_rows,
       CAST(first_pos // 1000000000000 AS INT) AS first_page_no,
       CAST((first_pos // 1000000) % 1000000 AS INT) AS first_table_no,
       CAST(first_pos % 1000000 AS INT) AS first_row_no
FROM lv
"""

_CODES_CTE = """
book AS (SELECT DISTINCT kind, name, code, ordinal FROM code_book),
mapped AS (
  SELECT lv.*, coalesce(b.code, upper(left(replace(lv.name, ' ', ''), 3))) AS code, b.code IS NOT NULL AS in_map,
         coalesce(b.ordinal IS NOT NULL, false) AS registered
  FROM lv LEFT JOIN book b ON b.kind = lv.kind AND b.name = lv.name
  WHERE lv.kind IN ('country', 'currency')),
winners AS (
  SELECT doc_id, kind, code, arg_max(name, first_pos) AS name, arg_max(value, first_pos) AS value,
         arg_max(bench, first_pos) AS bench, count(*) AS n_names, list_sort(list(name)) AS names
  FROM mapped GROUP BY doc_id, kind, code)
"""

MAP_COUNTRIES_SQL = f"""
WITH {_STATUS_CTE}, {_ROWS_CTE}, {_CODES_CTE}
SELECT doc_id, name, code, in_map, registered FROM mapped WHERE kind = 'country'
"""

MAP_CURRENCIES_SQL = f"""
WITH {_STATUS_CTE}, {_ROWS_CTE}, {_CODES_CTE}
SELECT doc_id, name, code, in_map, registered FROM mapped WHERE kind = 'currency'
"""

RESOLVE_CODE_COLLISIONS_SQL = f"""
WITH {_STATUS_CTE}, {_ROWS_CTE}, {_CODES_CTE}
SELECT doc_id, kind, code, name, value, bench, n_names FROM winners
"""

LONG_OBSERVATIONS_SQL = f"""
WITH {_STATUS_CTE}, {_ROWS_CTE}, {_CODES_CTE},
docs AS (SELECT s.doc_id, s.fund_code, s.period, f.series_prefix FROM status s JOIN funds f USING (fund_code)
         WHERE s.status = 'ok'),
obs AS (
  SELECT lv.doc_id, 'PORTSTST.' || b.code || '.M' AS series, lv.value
  FROM lv JOIN book b ON b.kind = 'stat' AND b.name = lv.name WHERE lv.kind = 'stat'
  UNION ALL
  SELECT doc_id, CASE kind WHEN 'country' THEN 'COUNTRY.DUR.' ELSE 'FX.FUND.' END || code || '.M', value FROM winners
  UNION ALL
  SELECT doc_id, CASE kind WHEN 'country' THEN 'COUNTRY.BENCH.' ELSE 'FX.BENCH.' END || code || '.M', bench FROM winners)
SELECT d.doc_id, d.fund_code, d.period, d.series_prefix || '.' || o.series AS series_code, o.value
FROM docs d JOIN obs o USING (doc_id)
"""

REFERENCE_SQL.update({
    "document_status": DOCUMENT_STATUS_SQL,
    "last_value_per_name": LAST_VALUE_PER_NAME_SQL,
    "map_countries": MAP_COUNTRIES_SQL,
    "map_currencies": MAP_CURRENCIES_SQL,
    "resolve_code_collisions": RESOLVE_CODE_COLLISIONS_SQL,
    "long_observations": LONG_OBSERVATIONS_SQL,
})

_BASE = f"WITH {_STATUS_CTE}, {_ROWS_CTE}, {_CODES_CTE}"


FIRST_DATE_SQL = f"""
WITH {_STATUS_CTE}
SELECT doc_id, date_text FROM status WHERE pages IS NOT NULL
"""

TO_PERIOD_SQL = f"""
WITH {_STATUS_CTE}
SELECT doc_id, date_text, strftime(try_strptime(regexp_replace(date_text, '{_WS}', ' ', 'g'), '%d %b %Y'), '%Y-%m') AS period
FROM status WHERE pages IS NOT NULL AND date_text IS NOT NULL
"""

EXTRACT_STATS_SQL = f"""{_BASE}
SELECT doc_id, CAST(page_no AS INT) AS page_no, CAST(table_no AS INT) AS table_no, CAST(row_no AS INT) AS row_no,
       name AS label, value
FROM valid WHERE kind = 'stat'
"""

EXTRACT_COUNTRY_DURATION_SQL = f"""{_BASE}
SELECT doc_id, CAST(page_no AS INT) AS page_no, CAST(table_no AS INT) AS table_no, CAST(row_no AS INT) AS row_no,
       name, value AS duration, bench
FROM valid WHERE kind = 'country'
"""

EXTRACT_FX_WEIGHTS_SQL = f"""{_BASE}
SELECT doc_id, CAST(page_no AS INT) AS page_no, CAST(table_no AS INT) AS table_no, CAST(row_no AS INT) AS row_no,
       name, value AS fund_weight, bench
FROM valid WHERE kind = 'currency'
"""

SPLIT_NAME_VALUE_SQL = f"""{_BASE}
SELECT doc_id, CAST(page_no AS INT) AS page_no, CAST(table_no AS INT) AS table_no, CAST(row_no AS INT) AS row_no,
       c0 AS cell,
       CASE WHEN c0 IS NULL OR c0 = '' THEN NULL
            WHEN contains(s0, ' ') THEN {_strip("replace(regexp_replace(s0, ' [^ ]*$', ''), chr(10), ' ')")}
            ELSE replace(s0, chr(10), ' ') END AS name,
       CASE WHEN c0 IS NOT NULL AND c0 <> '' AND contains(s0, ' ') THEN {_number("regexp_extract(s0, ' ([^ ]*)$', 1)")} END AS value
FROM xc WHERE kind IN ('country', 'currency') AND row_no > 0 AND n >= 1
"""

CLEAN_LABEL_SQL = f"""{_BASE}
SELECT doc_id, CAST(page_no AS INT) AS page_no, CAST(table_no AS INT) AS table_no, CAST(row_no AS INT) AS row_no,
       c0 AS cell, {_strip("replace(replace(replace(c0, ' (%)', ''), '¹', ''), ' 1', '')")} AS label
FROM xc WHERE kind = 'stat' AND c0 IS NOT NULL
"""

FALLBACK_CODE_SQL = f"""{_BASE}
SELECT DISTINCT kind, name, upper(left(replace(name, ' ', ''), 3)) AS code FROM lv WHERE kind IN ('country', 'currency')
"""

CODE_COLLISION_AUDIT_SQL = f"""{_BASE}
SELECT doc_id, kind, code, name AS winner, names, n_names FROM winners WHERE n_names > 1
"""

_OK_DOCS = """
okdocs AS (SELECT s.doc_id, s.fund_code, s.period, f.series_prefix FROM status s JOIN funds f USING (fund_code)
           WHERE s.status = 'ok')"""

MAP_STATS_SQL = f"""{_BASE}, {_OK_DOCS}
SELECT lv.doc_id, b.code AS stat_code, d.series_prefix || '.PORTSTST.' || b.code || '.M' AS series_code, lv.value
FROM lv JOIN book b ON b.kind = 'stat' AND b.name = lv.name JOIN okdocs d USING (doc_id)
WHERE lv.kind = 'stat'
"""

_NEW = """
regcodes AS (SELECT DISTINCT kind, code FROM book WHERE ordinal IS NOT NULL),
unreg AS (SELECT m.* FROM mapped m ANTI JOIN regcodes r USING (kind, code)),
firstun AS (SELECT doc_id, kind, code, min(first_pos) FILTER (WHERE NOT in_map) AS fu FROM unreg GROUP BY ALL),
newm AS (SELECT u.* FROM unreg u JOIN firstun f USING (doc_id, kind, code) WHERE f.fu IS NULL OR u.first_pos <= f.fu)"""

DETECT_NEW_MEASURES_SQL = f"""{_BASE}, {_NEW}
SELECT n.doc_id, n.kind, n.name, n.code, n.in_map FROM newm n JOIN status s USING (doc_id) WHERE s.status = 'ok'
"""

NEW_MEASURES_REPORT_SQL = f"""{_BASE}, {_NEW}, {_OK_DOCS}
SELECT n.doc_id, n.kind, n.name, n.code,
       d.series_prefix || CASE n.kind WHEN 'country' THEN '.COUNTRY.DUR.' ELSE '.FX.FUND.' END || n.code || '.M' AS value_series,
       CASE n.kind WHEN 'country' THEN 'Overweight And underweight countries by duration: Duration: '
                   ELSE 'Overweights & underweights by FX: Fund: ' END || n.name AS value_description,
       d.series_prefix || CASE n.kind WHEN 'country' THEN '.COUNTRY.BENCH.' ELSE '.FX.BENCH.' END || n.code || '.M' AS bench_series,
       CASE n.kind WHEN 'country' THEN 'Overweight And underweight countries by duration: Relative to benchmark: '
                   ELSE 'Overweights & underweights by FX: Relative to benchmark: ' END || n.name AS bench_description,
       n.value, n.bench
FROM newm n JOIN okdocs d USING (doc_id)
"""

NEW_MEASURES_BY_PERIOD_SQL = f"""{_BASE}, {_NEW}, {_OK_DOCS}
SELECT d.period, n.kind, count(*) AS n_reports, count(DISTINCT n.name) AS n_names, count(DISTINCT n.doc_id) AS n_documents
FROM newm n JOIN okdocs d USING (doc_id) GROUP BY ALL
"""

SORT_BY_PERIOD_SQL = f"""WITH {_STATUS_CTE}
SELECT doc_id, fund_code, period, CAST(row_number() OVER (ORDER BY period, doc_id) AS INT) AS row_no
FROM status WHERE status = 'ok'
"""

DUPLICATE_PERIOD_DOCUMENTS_SQL = f"""WITH {_STATUS_CTE}
SELECT fund_code, period, count(*) AS n_documents, list_sort(list(doc_id)) AS doc_ids
FROM status WHERE status = 'ok' GROUP BY ALL HAVING count(*) >= 2
"""

PERIOD_GAPS_BY_FUND_SQL = f"""WITH {_STATUS_CTE}, {_OK_DOCS},
months AS (SELECT DISTINCT fund_code, period FROM okdocs),
bounds AS (SELECT fund_code, min(period) AS lo, max(period) AS hi FROM months GROUP BY fund_code),
cal AS (SELECT fund_code, strftime(unnest(generate_series(strptime(lo || '-01', '%Y-%m-%d'), strptime(hi || '-01', '%Y-%m-%d'), INTERVAL 1 MONTH)), '%Y-%m') AS period, lo, hi FROM bounds)
SELECT c.fund_code, c.period FROM cal c ANTI JOIN months m USING (fund_code, period)
WHERE c.period > c.lo AND c.period < c.hi
"""

_OBS = f"""{_BASE}, {_OK_DOCS},
obs0 AS (
  SELECT lv.doc_id, 'PORTSTST.' || b.code || '.M' AS series, lv.value
  FROM lv JOIN book b ON b.kind = 'stat' AND b.name = lv.name WHERE lv.kind = 'stat'
  UNION ALL
  SELECT doc_id, CASE kind WHEN 'country' THEN 'COUNTRY.DUR.' ELSE 'FX.FUND.' END || code || '.M', value FROM winners
  UNION ALL
  SELECT doc_id, CASE kind WHEN 'country' THEN 'COUNTRY.BENCH.' ELSE 'FX.BENCH.' END || code || '.M', bench FROM winners),
obs AS (SELECT d.doc_id, d.fund_code, d.period, o.series, d.series_prefix || '.' || o.series AS series_code, o.value
        FROM okdocs d JOIN obs0 o USING (doc_id))"""

SERIES_COVERAGE_BY_FUND_SQL = f"""{_OBS},
nd AS (SELECT fund_code, count(*) AS docs FROM okdocs GROUP BY fund_code)
SELECT fund_code, series_code, count(*) AS n_documents, count(*) / any_value(nd.docs) AS share
FROM obs JOIN nd USING (fund_code) GROUP BY fund_code, series_code
"""

LATEST_VALUE_PER_SERIES_SQL = f"""{_OBS}
SELECT fund_code, series_code, arg_max(period, (period, doc_id)) AS period, arg_max(doc_id, (period, doc_id)) AS doc_id,
       arg_max(value, (period, doc_id)) AS value
FROM obs GROUP BY fund_code, series_code
"""

UNPIVOT_MEASURES_SQL = f"""{_BASE}
SELECT doc_id, kind, name, CASE kind WHEN 'country' THEN 'DUR' ELSE 'FUND' END AS measure, value FROM lv WHERE kind IN ('country','currency')
UNION ALL
SELECT doc_id, kind, name, 'BENCH', bench FROM lv WHERE kind IN ('country','currency')
"""

REJECTED_DOCUMENTS_SQL = f"""WITH {_STATUS_CTE},
copies AS (SELECT doc_id, count(*) AS n_copies FROM decoded_sheets GROUP BY doc_id)
SELECT s.doc_id, s.fund_code,
       CASE WHEN f.fund_code IS NULL THEN 'unknown_fund' ELSE s.status END AS reason,
       CASE WHEN f.fund_code IS NOT NULL AND s.status = 'decode_error' THEN s.error END AS error,
       c.n_copies
FROM status s LEFT JOIN funds f USING (fund_code) JOIN copies c USING (doc_id)
WHERE f.fund_code IS NULL OR s.status <> 'ok'
"""

REFERENCE_SQL.update({
    "first_date": FIRST_DATE_SQL,
    "to_period": TO_PERIOD_SQL,
    "extract_stats": EXTRACT_STATS_SQL,
    "extract_country_duration": EXTRACT_COUNTRY_DURATION_SQL,
    "extract_fx_weights": EXTRACT_FX_WEIGHTS_SQL,
    "split_name_value": SPLIT_NAME_VALUE_SQL,
    "clean_label": CLEAN_LABEL_SQL,
    "fallback_code": FALLBACK_CODE_SQL,
    "code_collision_audit": CODE_COLLISION_AUDIT_SQL,
    "map_stats": MAP_STATS_SQL,
    "detect_new_measures": DETECT_NEW_MEASURES_SQL,
    "new_measures_report": NEW_MEASURES_REPORT_SQL,
    "new_measures_by_period": NEW_MEASURES_BY_PERIOD_SQL,
    "sort_by_period": SORT_BY_PERIOD_SQL,
    "duplicate_period_documents": DUPLICATE_PERIOD_DOCUMENTS_SQL,
    "period_gaps_by_fund": PERIOD_GAPS_BY_FUND_SQL,
    "series_coverage_by_fund": SERIES_COVERAGE_BY_FUND_SQL,
    "latest_value_per_series": LATEST_VALUE_PER_SERIES_SQL,
    "unpivot_measures": UNPIVOT_MEASURES_SQL,
    "rejected_documents": REJECTED_DOCUMENTS_SQL,
})


ALIGN_TO_REGISTRY_SQL = f"""{_OBS},
registry AS ({SERIES_REGISTRY_SQL})
SELECT d.doc_id, r.ordinal, r.series_code, o.value
FROM okdocs d JOIN registry r USING (fund_code)
LEFT JOIN obs o ON o.doc_id = d.doc_id AND o.series_code = r.series_code
"""

STALE_LOADED_VALUES_SQL = f"""{_OBS},
old AS (SELECT DISTINCT doc_id, series_code, value AS loaded_value FROM loaded_series),
scope AS (SELECT DISTINCT doc_id FROM old WHERE doc_id IN (SELECT doc_id FROM status WHERE status = 'ok')),
o2 AS (SELECT * FROM old WHERE doc_id IN (SELECT doc_id FROM scope)),
n2 AS (SELECT doc_id, series_code, value AS current_value FROM obs WHERE doc_id IN (SELECT doc_id FROM scope)),
cmp AS (
  SELECT coalesce(o2.doc_id, n2.doc_id) AS doc_id, coalesce(o2.series_code, n2.series_code) AS series_code,
         CASE WHEN n2.doc_id IS NULL THEN 'removed' WHEN o2.doc_id IS NULL THEN 'added'
              WHEN o2.loaded_value IS DISTINCT FROM n2.current_value THEN 'changed' END AS change,
         o2.loaded_value, n2.current_value
  FROM o2 FULL JOIN n2 ON o2.doc_id = n2.doc_id AND o2.series_code = n2.series_code)
SELECT * FROM cmp WHERE change IS NOT NULL
"""

_NEW_CODES = f"""
okf AS (SELECT s.doc_id, s.fund_code FROM status s JOIN funds f USING (fund_code) WHERE s.status = 'ok'),
regc AS (SELECT DISTINCT kind, code FROM book WHERE ordinal IS NOT NULL),
cand AS (SELECT o.fund_code, m.doc_id, m.kind, m.code, m.first_pos, m.name
         FROM mapped m JOIN okf o USING (doc_id) ANTI JOIN regc USING (kind, code)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fund_code, kind, code ORDER BY doc_id, first_pos) AS rk
                          FROM cand) WHERE rk = 1),
regsize AS (SELECT count(*) FILTER (WHERE kind = 'stat') + 2 * count(*) FILTER (WHERE kind <> 'stat') AS n
            FROM (SELECT DISTINCT kind, name, code, ordinal FROM code_book WHERE ordinal IS NOT NULL))"""

EXTEND_REGISTRY_SQL = f"""{_BASE}, {_NEW_CODES},
registry AS ({SERIES_REGISTRY_SQL}),
ordered AS (SELECT f.*, row_number() OVER (PARTITION BY fund_code ORDER BY doc_id, kind, first_pos) AS nr FROM firsts f),
extra AS (
  SELECT o.fund_code, CAST((SELECT n FROM regsize) + 2 * (o.nr - 1) + 1 AS INT) AS ordinal,
         fd.series_prefix || CASE o.kind WHEN 'country' THEN '.COUNTRY.DUR.' ELSE '.FX.FUND.' END || o.code || '.M' AS series_code,
         CASE o.kind WHEN 'country' THEN 'Overweight And underweight countries by duration: Duration: '
                     ELSE 'Overweights & underweights by FX: Fund: ' END || o.name AS description
  FROM ordered o JOIN funds fd USING (fund_code)
  UNION ALL
  SELECT o.fund_code, CAST((SELECT n FROM regsize) + 2 * (o.nr - 1) + 2 AS INT),
         fd.series_prefix || CASE o.kind WHEN 'country' THEN '.COUNTRY.BENCH.' ELSE '.FX.BENCH.' END || o.code || '.M',
         CASE o.kind WHEN 'country' THEN 'Overweight And underweight countries by duration: Relative to benchmark: '
                     ELSE 'Overweights & underweights by FX: Relative to benchmark: ' END || o.name
  FROM ordered o JOIN funds fd USING (fund_code))
SELECT fund_code, ordinal, series_code, description FROM registry
UNION ALL
SELECT * FROM extra
"""

REGISTRY_GROWTH_BY_MONTH_SQL = f"""{_BASE}, {_NEW_CODES},
arrived AS (SELECT doc_id, min(decoded_at) AS decoded_at FROM decoded_sheets GROUP BY doc_id),
dated AS (SELECT c.fund_code, c.kind, c.code, min(a.decoded_at) AS first_seen FROM cand c JOIN arrived a USING (doc_id) GROUP BY ALL),
per_month AS (SELECT fund_code, strftime(timezone('UTC', first_seen), '%Y-%m') AS month, count(*) AS n_new FROM dated GROUP BY ALL)
SELECT fund_code, month, n_new,
       CAST((SELECT n FROM regsize) + 2 * sum(n_new) OVER (PARTITION BY fund_code ORDER BY month) AS BIGINT) AS registry_size
FROM per_month
"""

STREAM_OBSERVATIONS_SQL = LONG_OBSERVATIONS_SQL

STREAM_STATUS_COUNTS_SQL = f"""WITH {_STATUS_CTE}
SELECT fund_code, status, count(*) AS n_documents FROM status GROUP BY ALL
"""

RESUME_EXTRACTION_SQL = f"""{_OBS},
finished AS (SELECT DISTINCT doc_id FROM run_ledger WHERE status <> 'started')
SELECT doc_id, fund_code, period, series_code, value FROM obs WHERE doc_id NOT IN (SELECT doc_id FROM finished)
"""

REFERENCE_SQL.update({
    "align_to_registry": ALIGN_TO_REGISTRY_SQL,
    "stale_loaded_values": STALE_LOADED_VALUES_SQL,
    "extend_registry": EXTEND_REGISTRY_SQL,
    "registry_growth_by_month": REGISTRY_GROWTH_BY_MONTH_SQL,
    "stream_observations": STREAM_OBSERVATIONS_SQL,
    "stream_status_counts": STREAM_STATUS_COUNTS_SQL,
    "resume_extraction": RESUME_EXTRACTION_SQL,
})

UNMAPPED_NAME_FREQUENCY_SQL = f"""{_BASE}
SELECT m.kind, m.name, m.code, count(*) AS n_documents, min(s.period) AS first_period, max(s.period) AS last_period
FROM mapped m JOIN status s USING (doc_id)
WHERE s.status = 'ok' AND NOT m.in_map
GROUP BY ALL
"""

REFERENCE_SQL["unmapped_name_frequency"] = UNMAPPED_NAME_FREQUENCY_SQL


TWO_HEADER_TABLE_SQL = f"""{_OBS},
registry AS ({SERIES_REGISTRY_SQL}),
ranked AS (SELECT doc_id, fund_code, period,
                  row_number() OVER (PARTITION BY fund_code ORDER BY period, doc_id) AS rn FROM okdocs),
vals AS (SELECT r.doc_id, r.fund_code, r.period, r.rn, g.ordinal, o.value
         FROM ranked r JOIN registry g USING (fund_code)
         LEFT JOIN obs o ON o.doc_id = r.doc_id AND o.series_code = g.series_code),
used AS (SELECT DISTINCT fund_code FROM okdocs)
SELECT fund_code, 1 AS line_no, list_prepend('Time Period', list(series_code ORDER BY ordinal)) AS cells
FROM registry JOIN used USING (fund_code) GROUP BY fund_code
UNION ALL
SELECT fund_code, 2, list_prepend(CAST(NULL AS VARCHAR), list(description ORDER BY ordinal))
FROM registry JOIN used USING (fund_code) GROUP BY fund_code
UNION ALL
SELECT fund_code, CAST(rn + 2 AS INT), list_prepend(period, list(CAST(value AS VARCHAR) ORDER BY ordinal))
FROM vals GROUP BY fund_code, rn, period
"""

REFERENCE_SQL["two_header_table"] = TWO_HEADER_TABLE_SQL


# The exact values; the sketches return them at small sizes and stay within
# their error bounds otherwise.
APPROX_DISTINCT_UNMAPPED_NAMES_SQL = f"""{_BASE}
SELECT s.period, m.kind, CAST(count(DISTINCT m.name) AS DOUBLE) AS estimate
FROM mapped m JOIN status s USING (doc_id)
WHERE s.status = 'ok' AND NOT m.in_map
GROUP BY ALL
"""

APPROX_SERIES_QUANTILES_SQL = f"""{_OBS},
g AS (SELECT series, count(*) AS n, list_sort(list(value)) AS v FROM obs GROUP BY series)
SELECT series, n, v[CAST(ceil(0.5 * n) AS BIGINT)] AS p50, v[CAST(ceil(0.9 * n) AS BIGINT)] AS p90 FROM g
"""

REFERENCE_SQL["approx_distinct_unmapped_names"] = APPROX_DISTINCT_UNMAPPED_NAMES_SQL
REFERENCE_SQL["approx_series_quantiles"] = APPROX_SERIES_QUANTILES_SQL
