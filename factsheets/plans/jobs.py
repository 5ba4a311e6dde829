"""Whole jobs: extraction runs, acquisition runs and their bookkeeping.

A job writes each intermediate that several later steps read (decoded
documents, card outcomes, collected files) once to its run folder and reads
it back, which both avoids recomputing it and cuts the lineage, so a lost
executor only repeats the current stage.  Every output goes to a folder
that must not exist yet: a new run supersedes earlier output by writing
its own folder, and nothing a caller points at is ever deleted.  File
payloads are written by exactly one task per name (see
``factsheets.sources.files``).

Data-quality gates collect a handful of counts and raise before any output
of the job is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from factsheets.operators import acquisition as A
from factsheets.operators import codes as C
from factsheets.operators import documents as D
from factsheets.operators.tables import DOCUMENT, by_document
from factsheets.plans import extraction as X
from factsheets.plans import registry as R
from factsheets.plans import reports as RP
from factsheets.operators.ordering import row_number
from factsheets.plans import series as SR
from factsheets.sources import decode as DEC
from factsheets.sources import files as FS
from factsheets.session import materialize
from factsheets.sources.files import path_exists
from factsheets.sources.published import publish, publish_table, read_published
from factsheets.sources import tables as S


def write_new(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to the new folder ``path`` (an error if it exists)."""
    df.write.mode("errorifexists").parquet(path)


def write_long(observations: DataFrame, path: str) -> None:
    """Write the long observations table as Parquet to the new folder ``path``."""
    observations.write.mode("errorifexists").parquet(path)


# ------------------------------------------------------------ wide tables


def _template_columns(code_book: DataFrame) -> list[str]:
    """Registered series names (codes without prefix) in registry order.

    Only the series names of the vocabulary reach the Spark driver, to name
    the wide columns.
    """
    return [r["series"] for r in R.registry_template(code_book).orderBy("ordinal").collect()]


EXTEND_MODES = ("all", "unmapped", "none")


def _extension_columns(mapped: DataFrame, code_book: DataFrame, extend: str = "all") -> list[str]:
    """Series names of the new codes across the corpus, by first sighting.

    ``extend`` says which names may add series: ``all`` (unregistered codes
    of mapped-only and unmapped names), ``unmapped`` (only names missing
    from the code book) or ``none``.  Only the distinct new codes reach the
    Spark driver; their number is bounded by the vocabulary of names, not
    by the number of documents.
    """
    if extend not in EXTEND_MODES:
        raise ValueError(f"extend must be one of {EXTEND_MODES}")
    if extend == "none":
        return []
    if extend == "unmapped":
        mapped = mapped.where(~F.col("in_map"))
    new = R.new_codes(mapped, code_book, keep=()).orderBy("first_doc_id", "kind", "first_pos").collect()
    cols = []
    for r in new:
        cols.append(f"{R.VALUE_SECTION[r['kind']]}.{r['code']}.M")
        cols.append(f"{R.BENCH_SECTION[r['kind']]}.{r['code']}.M")
    return list(dict.fromkeys(cols))


def wide_table(ext: X.Extraction, code_book: DataFrame, extend: bool | str = True, values: DataFrame | None = None) -> DataFrame:
    """The sorted wide table of an extraction made ``with_documents`` (see :func:`monthly_series`).

    ``values`` may give its observations as already gathered by ``per_document``.
    """
    mode = {True: "all", False: "none"}.get(extend, extend)
    columns = _template_columns(code_book)
    columns += [c for c in _extension_columns(ext.mapped, code_book, mode) if c not in columns]
    if values is None:
        values = SR.per_document(ext.observed, X.DOC_KEYS)
    table = SR.sorted_wide(values, ext.documents, columns, X.DOC_KEYS)
    return table.select("row_no", "doc_id", "fund_code", "series_prefix", "period", *[f"`{c}`" for c in columns])


def monthly_series(
    sheets: DataFrame, funds: DataFrame, code_book: DataFrame, extend: bool | str = True
) -> DataFrame:
    """One row per accepted factsheet with a column per series, sorted by period.

    ``row_no, doc_id, fund_code, series_prefix, period``, then the
    registered series, then the series of new codes: ``extend`` is ``all``
    (or ``True``: codes of mapped-only and unmapped names), ``unmapped``
    (only names missing from the code book) or ``none`` (or ``False``: the
    registered series only).  Values of names left out stay in the long
    table.
    The pages are read once: the per-name rows are written and read back,
    then serve both the list of new codes and the table.
    """
    ext = X.extract(sheets, funds, code_book, materialize=True)
    return wide_table(ext, code_book, extend)


def monthly_series_by_batch(
    sheets: DataFrame, funds: DataFrame, code_book: DataFrame, batch: str
) -> dict:
    """The wide table each batch of factsheets would give as a run of its own.

    ``sheets`` carries a per-document ``batch`` column.  Per batch: rows
    numbered from 1 by period, the registered series and the series of the
    codes new in that batch, by first sighting within it.  All batches share
    one extraction and one numbering, written once in a folder per batch, so
    each batch reads its own files only.
    """
    keep = (*X.DOC_KEYS, batch)
    ext = X.extract(sheets, funds, code_book, keep=keep, materialize=True)
    ranked = row_number(SR.per_document(ext.observed, keep), ["period", "doc_id"], group=[batch])
    template = _template_columns(code_book)
    new = R.new_codes(ext.mapped, code_book, keep=(batch,)).orderBy(batch, "first_doc_id", "kind", "first_pos")
    extra: dict = {}
    for r in new.collect():
        cols = extra.setdefault(r[batch], [])
        for section in (R.VALUE_SECTION[r["kind"]], R.BENCH_SECTION[r["kind"]]):
            cols.append(f"{section}.{r['code']}.M")
    all_columns = list(dict.fromkeys(template + [c for cols in extra.values() for c in cols]))
    table = materialize(SR.wide(ranked, all_columns, ["row_no", *keep]), "batches", partition_by=(batch,))
    out = {}
    for b in sorted(r[0] for r in table.select(batch).distinct().collect()):
        columns = template + [c for c in dict.fromkeys(extra.get(b, [])) if c not in template]
        out[b] = (
            table.where(F.col(batch) == b)
            .select("row_no", "doc_id", "fund_code", "series_prefix", "period", *[f"`{c}`" for c in columns])
            .orderBy("row_no")
        )
    return out


def header_lines(ext: X.Extraction, funds: DataFrame, code_book: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """Each fund's fixed-column table as text lines (see ``two_header_lines``).

    ``ext`` must be made ``with_documents``; ``values`` is as in :func:`wide_table`.
    Lines are numbered within the fund directly, by period and document id.
    """
    columns = _template_columns(code_book)
    if values is None:
        values = SR.per_document(ext.observed, X.DOC_KEYS)
    ranked = row_number(values, ["period", "doc_id"], group=["fund_code"])
    table = SR.wide(ranked, columns, ["row_no", *X.DOC_KEYS])
    return SR.two_header_lines(table, R.series_registry(funds, code_book), columns, numbered=True)


def two_header_table(sheets: DataFrame, funds: DataFrame, code_book: DataFrame) -> DataFrame:
    """Each fund's fixed-column monthly table as text lines: codes, descriptions, data."""
    ext = X.extract(sheets, funds, code_book, with_documents=True)
    return header_lines(ext, funds, code_book)


def _csv_field(cell):
    """A cell as a CSV field: quoted when it holds a comma, quote or line break; empty for null."""
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike('[",\r\n]'), quoted).otherwise(F.coalesce(cell, F.lit("")))


def csv_lines(lines: DataFrame) -> DataFrame:
    """``fund_code, line_no, line``: the cells of each layout line as one CSV line."""
    return lines.select("fund_code", "line_no", F.array_join(F.transform("cells", _csv_field), ",").alias("line"))


def write_report(spark: SparkSession, sheets: DataFrame, funds: DataFrame, code_book: DataFrame, place: str) -> DataFrame:
    """Publish an extraction run's outputs together at ``place``, replacing the earlier ones.

    ``data``: the monthly table of the registered series (Parquet);
    ``data_text``: its two-header layout as CSV text per fund (series codes,
    descriptions, then one line per factsheet by period), in one or more files
    whose order is that of the lines; ``new_measures``: the new-measures
    report.  Stops before writing any output when there is no document or no
    usable document.  Returns ``output, n_rows`` per output.
    """
    ext = X.extract(sheets, funds, code_book, materialize=True)
    RP.enforce(
        RP.gate(
            spark,
            {
                "documents": RP.count_of(sheets.select("doc_id").distinct()),
                "usable_documents": RP.count_of(ext.documents),
            },
        )
    )

    def write(out: str) -> None:
        values = materialize(SR.per_document(ext.observed, X.DOC_KEYS), "values")  # both tables show them
        write_new(wide_table(ext, code_book, "none", values), f"{out}/data")
        write_new(X.new_measures_report(C.detect_new_measures(ext.mapped, code_book, X.DOC_KEYS)), f"{out}/new_measures")
        # Ranges of lines rather than whole funds, so a large fund takes several tasks.
        # Finding the ranges reads the lines once more, so they are made before.
        lines = materialize(csv_lines(header_lines(ext, funds, code_book, values)), "lines")
        (
            lines.repartitionByRange("fund_code", "line_no")
            .sortWithinPartitions("fund_code", "line_no")
            .select("fund_code", "line")
            .write.partitionBy("fund_code")
            .text(f"{out}/data_text")
        )

    out = publish(spark, place, write)
    result = None
    for name, reader in (("data", "parquet"), ("new_measures", "parquet"), ("data_text", "text")):
        row = spark.read.format(reader).load(f"{out}/{name}").select(F.lit(name).alias("output"), F.count(F.lit(1)).alias("n_rows"))
        result = row if result is None else result.unionByName(row)
    return result


def publish_series(sheets: DataFrame, funds: DataFrame, code_book: DataFrame, place: str) -> DataFrame:
    """Publish one value per fund, month and series at ``place``, replacing all earlier output.

    Returns the rows that readers find there afterwards (see
    ``one_value_per_month``).  Without any usable document, or if the run
    fails, the earlier output stays.
    """
    usable = D.with_status(sheets).where(F.col("status") == D.OK)
    if usable.isEmpty():
        raise RP.EmptyStageError("no data at: usable_documents")
    return publish_table(RP.one_value_per_month(X.long_observations(sheets, funds, code_book)), place)


# -------------------------------------------------------------- acquisition


@dataclass
class CollectRun:
    """Results of one acquisition run, each read back from what was written."""

    files: DataFrame
    outcomes: DataFrame
    summary: DataFrame


def outcomes_of(cards: DataFrame, captures: DataFrame, funds: DataFrame) -> DataFrame:
    """The outcome of every matching card, with the capture that holds its payload."""
    named = cards.where(F.col("doc_name").isNotNull() & F.col("doc_url").isNotNull())
    return A.download_outcomes(A.attach_responses(A.filter_cards(named, funds), A.latest_captures(captures)))


def _followed_cards(pages: DataFrame, captures: DataFrame, funds: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Outcomes of the matching cards, the winner of every file name, and one row of counts.

    Pages and captures are read once each; the counts come from what was written.
    """
    cards = materialize(A.card_elements(pages), "cards")
    columns = ["page_id", "card_pos", "fund_code", "doc_name", "doc_date", "doc_url", "outcome", "resolved_url", "payload_capture_id"]
    outcomes = materialize(outcomes_of(cards, captures, funds).select(columns), "outcomes")
    ok = F.col("outcome") == A.OUTCOME_OK
    winners = materialize(A.last_write_wins(A.with_file_name(outcomes.where(ok))), "winners")
    counts = cards.sparkSession.range(1).select(
        RP.count_of(cards).scalar().alias("cards_found"),
        RP.count_of(outcomes).scalar().alias("cards_matched"),
        outcomes.select(F.count_if(ok)).scalar().alias("cards_downloaded"),
        RP.count_of(winners).scalar().alias("files_stored"),
    )
    return outcomes, winners, counts


def collect_documents(
    spark: SparkSession, pages: DataFrame, captures: DataFrame, funds: DataFrame, out: str
) -> CollectRun:
    """Cards to named factsheet files; the last write per file name wins.

    Fails when no card, or no card matching the fund's title, is found.
    Writes the outcome of every matching card (``<out>/outcomes``), the
    collected files (``<out>/collected`` as a table and ``<out>/files`` as
    payload files) and the run counts (``<out>/summary``).  Winners are
    chosen by their ids; only they get their payload, in one join.
    """
    outcomes, winners, counts = _followed_cards(pages, captures, funds)
    counts = counts.first().asDict()
    missing = [name for name, count in (("cards", "cards_found"), ("matching_cards", "cards_matched")) if not counts[count]]
    if missing:
        raise RP.EmptyStageError("no data at: " + ", ".join(missing))
    write_new(outcomes, f"{out}/outcomes")
    write_new(A.with_content(winners, captures).drop("payload_capture_id"), f"{out}/collected")
    files = spark.read.parquet(f"{out}/collected")
    write_new(FS.store_files(files, f"{out}/files"), f"{out}/stored")
    write_new(spark.createDataFrame([counts], "cards_found long, cards_matched long, cards_downloaded long, files_stored long"), f"{out}/summary")
    return CollectRun(files=files, outcomes=outcomes, summary=spark.read.parquet(f"{out}/summary"))


def store_documents(outcomes: DataFrame, captures: DataFrame, folder: str) -> None:
    """Store the non-empty payloads of ok cards under ``<fund_code>/<file name>``.

    Where several cards share a name, the greatest ``(page_id, card_pos)``
    wins; each file has one writer, so reruns overwrite with the same bytes.
    """
    filled = captures.where(F.length("content") > 0).select(F.col("capture_id").alias("payload_capture_id"))
    ok = outcomes.where(F.col("outcome") == A.OUTCOME_OK).join(filled, "payload_capture_id", "left_semi")
    files = A.with_content(A.last_write_wins(A.with_file_name(ok)), captures)
    FS.store_files(files, folder).write.format("noop").mode("overwrite").save()


def retry_downloads(pages: DataFrame, captures: DataFrame, funds: DataFrame, decoder: DEC.Decoder = DEC.json_pages) -> DataFrame:
    """URLs that must be requested again (see ``factsheets.operators.acquisition.retry_downloads``).

    Each payload is decoded where it is read; only the ids of readable ones move on.
    """
    decoded = DEC.decode_documents(captures.where(F.col("content").isNotNull()), decoder, id_col="capture_id")
    readable = decoded.where(F.col("error").isNull()).select("capture_id")
    return A.retry_downloads(outcomes_of(A.card_elements(pages), captures, funds), readable)


def follow_cards(
    pages: DataFrame, captures: DataFrame, funds: DataFrame, code_book: DataFrame, decoder: DEC.Decoder = DEC.json_pages
) -> DataFrame:
    """Where every matching card stopped on its way to the series.

    ``page_id, card_pos, stage, file_name, period, n_observations``.  ``stage``
    is the download's outcome unless that worked; ``repeated`` or
    ``overwritten`` if another card's file took the name, with the same bytes
    or others; else the status of the stored document.  Payloads are compared
    by digest, and only stored ones are moved and decoded.
    """
    outcomes, winners, _ = _followed_cards(pages, captures, funds)
    files = A.with_content(winners, captures).select(F.col("file_name").alias("doc_id"), "fund_code", "content")
    sheets = materialize(DEC.decode_documents(files, decoder, keep=("fund_code",)), "decoded")
    counts = X.long_observations(sheets, funds, code_book).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    stored = D.document_status(sheets).join(counts, "doc_id", "left").select(F.col("doc_id").alias("file_name"), "status", "period", "n")

    digests = captures.select("capture_id", F.sha2("content", 256).alias("content"))
    won = A.with_content(winners, digests).select(
        "file_name", F.col("page_id").alias("_page"), F.col("card_pos").alias("_card"), F.col("content").alias("_digest")
    )
    ok = F.col("outcome") == A.OUTCOME_OK
    named = A.with_content(A.with_file_name(outcomes.where(ok)), digests).join(won.join(stored, "file_name"), "file_name")
    is_winner = (F.col("page_id") == F.col("_page")) & (F.col("card_pos") == F.col("_card"))
    same = F.when(F.col("content").eqNullSafe(F.col("_digest")), "repeated").otherwise("overwritten")
    followed = named.select(
        "page_id",
        "card_pos",
        F.when(is_winner, F.col("status")).otherwise(same).alias("stage"),
        "file_name",
        F.when(is_winner & (F.col("status") == D.OK), F.col("period")).alias("period"),
        F.when(is_winner, F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("n_observations"),
    )
    nothing = F.lit(None).cast("string")
    stopped = outcomes.where(~ok).select(
        "page_id", "card_pos", F.col("outcome").alias("stage"), nothing.alias("file_name"), nothing.alias("period"), F.lit(0).cast("long").alias("n_observations")
    )
    return followed.unionByName(stopped)


def refresh_from_pages(
    spark: SparkSession,
    pages: DataFrame,
    captures: DataFrame,
    funds: DataFrame,
    code_book: DataFrame,
    out: str,
    decoder: DEC.Decoder = DEC.json_pages,
) -> DataFrame:
    """Collect, decode and extract as one run; returns the long observations written.

    Fails before writing any output when no card, no matching card, no
    stored file or no accepted document exists.  Writes
    ``<out>/long_observations`` and ``<out>/new_measures``.
    """
    run = collect_documents(spark, pages, captures, funds, f"{out}/collect")
    RP.enforce(RP.gate(spark, {"stored_files": RP.count_of(run.files)}))
    docs = run.files.select(F.col("file_name").alias("doc_id"), "fund_code", "content")
    write_new(DEC.decode_documents(docs, decoder, keep=("fund_code",)), f"{out}/decoded")
    sheets = spark.read.parquet(f"{out}/decoded")
    keep = X.DOC_KEYS
    ext = X.extract(sheets, funds, code_book, keep, materialize=True)
    RP.enforce(RP.gate(spark, {"usable_documents": RP.count_of(ext.documents)}))
    write_long(ext.observations.select(*X.LONG_COLUMNS), f"{out}/long_observations")
    report = X.new_measures_report(C.detect_new_measures(ext.mapped, code_book, keep))
    write_new(report, f"{out}/new_measures")
    return spark.read.parquet(f"{out}/long_observations")


# ------------------------------------------------------------ bookkeeping


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts: cards found, matched and downloaded, files stored,
    documents found and accepted, observations and new measures.

    Every table is read once; documents are counted while the extracted names
    are written, the rest on what was written.
    """
    funds, book = S.funds(spark, tables_dir), S.code_book(spark, tables_dir)
    _, _, cards = _followed_cards(S.fund_pages(spark, tables_dir), S.http_captures(spark, tables_dir), funds)
    # Rejected documents take part without their pages, so that they are counted in the same pass.
    rows = D.with_status(S.decoded_sheets(spark, tables_dir)).join(funds.select("fund_code", "series_prefix"), "fund_code", "left")
    usable = (F.col("status") == D.OK) & F.col("series_prefix").isNotNull()
    keep = (*X.DOC_KEYS, "status")
    found = X.names(rows.withColumn("pages", F.when(usable, F.col("pages"))), keep, with_documents=True)
    seen, document = Observation("documents"), F.col("kind") == DOCUMENT
    found = materialize(
        found.observe(seen, F.count_if(document).alias("found"), F.count_if(document & (F.col("status") == D.OK)).alias("ok")), "names"
    )
    ext = X.from_names(found.where(usable), book, keep, with_documents=True)
    documents = seen.get
    return cards.select(
        "*",
        F.lit(documents["found"]).cast("long").alias("documents_found"),
        F.lit(documents["ok"]).cast("long").alias("documents_ok"),
        RP.count_of(ext.observations).scalar().alias("observations"),
        RP.count_of(C.detect_new_measures(ext.mapped, book, keep)).scalar().alias("new_measures"),
    )


def require_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``check, n, passed`` for cards, matching cards, documents and usable documents; each table is read once."""
    cards = A.card_elements(S.fund_pages(spark, tables_dir)).join(S.funds(spark, tables_dir), "fund_code", "left")
    matches = F.col("doc_url").isNotNull() & F.col("doc_name").contains(F.col("card_title"))
    status = D.document_status(S.decoded_sheets(spark, tables_dir))
    counted = (
        cards.agg(F.count(F.lit(1)).alias("cards"), F.count_if(matches).alias("matching_cards")),
        status.agg(F.count(F.lit(1)).alias("documents"), F.count_if(F.col("status") == D.OK).alias("usable_documents")),
    )
    checks = [row.select(F.inline(F.array(*(F.struct(F.lit(c).alias("check"), F.col(c).alias("n")) for c in row.columns)))) for row in counted]
    return checks[0].unionByName(checks[1]).withColumn("passed", F.col("n") > 0)


STARTED = "started"


def resume(
    spark: SparkSession,
    sheets: DataFrame,
    ledger: DataFrame,
    funds: DataFrame,
    code_book: DataFrame,
    ledger_dir: str,
    out: str,
) -> DataFrame:
    """Extract only the documents that no run has finished, and log the run.

    A document is finished when the ledger - ``ledger`` plus the rows this
    function appended to ``ledger_dir`` before - has a row for it whose
    status is not ``started``.  Appends one ``started`` row per unfinished
    document before extracting and one final status row after; returns the
    long observations of the unfinished documents, written to ``out``.
    """
    history = ledger.select("run_id", "doc_id", "status", "logged_at")
    if path_exists(spark, ledger_dir):
        history = history.unionByName(spark.read.parquet(ledger_dir).select(*history.columns))
    finished = history.where(F.col("status") != STARTED).select("doc_id").distinct()
    pending = materialize(sheets.select("doc_id").distinct().join(finished, "doc_id", "left_anti"), "pending")
    run_id = (history.agg(F.max("run_id")).collect()[0][0] or 0) + 1
    started = pending.select(
        F.lit(run_id).cast("long").alias("run_id"), "doc_id", F.lit(STARTED).alias("status"),
        F.current_timestamp().alias("logged_at"),
    )
    started.write.mode("append").parquet(ledger_dir)
    # Only the rows read from a document are matched with the pending ones, not its pages.
    todo = materialize(X.compact_documents(sheets).join(pending, "doc_id"), "pending-documents")
    write_long(X.observations_of(todo, funds, code_book), out)
    status = todo.select("doc_id", "status").distinct()
    final = status.select(
        F.lit(run_id).cast("long").alias("run_id"), "doc_id", "status", F.current_timestamp().alias("logged_at")
    )
    final.write.mode("append").parquet(ledger_dir)
    return spark.read.parquet(out)


def resume_extraction(
    spark: SparkSession,
    sheets: DataFrame,
    ledger: DataFrame,
    funds: DataFrame,
    code_book: DataFrame,
    out: str,
) -> DataFrame:
    """:func:`resume` with a new ledger folder below ``out``."""
    return resume(spark, sheets, ledger, funds, code_book, f"{out}/ledger", f"{out}/long_observations")


def upsert_loaded_series(
    loaded: DataFrame, sheets: DataFrame, funds: DataFrame, code_book: DataFrame, place: str
) -> DataFrame:
    """Merge the current extraction into earlier loaded observations and publish the result at ``place``.

    Documents accepted now, also those of unknown funds, replace all their earlier rows; every other
    earlier row stays (repeated rows once).  New rows get the current time
    as ``loaded_at``.  Readers of ``place`` see the old table until the new one is complete.
    """
    current = X.long_observations(sheets, funds, code_book)
    extracted = D.document_status(sheets).where("status = 'ok'").select("doc_id").distinct()
    kept = by_document(loaded).distinct().join(extracted, "doc_id", "left_anti")
    fresh = current.withColumn("loaded_at", F.current_timestamp())
    return publish_table(kept.unionByName(fresh.select(*kept.columns)), place)
