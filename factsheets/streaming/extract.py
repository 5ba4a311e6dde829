"""Streaming extraction over decoded factsheets that keep arriving.

Decoded rows are read as an append-only file stream.  A document arrives
whole in one row, so everything the extraction aggregates lies inside one
row: each micro-batch can run the batch plan on its own rows.  What spans
micro-batches is only the question "was this document seen before?",
answered by a streaming ``dropDuplicates`` on ``doc_id`` whose state lives
in the checkpoint.  Each row is read first, so what is shuffled to find
repeated documents is the few extracted rows, not the pages.  No watermark drops anything: a document decoded years
after its month, or out of order, counts like any other.

Both jobs checkpoint to their run folder.  ``stream_observations`` writes
each micro-batch into a folder named by its batch id, so a batch replayed
after a failure replaces its own earlier, partial output instead of
repeating it; ``stream_status_counts`` keeps the running counts as
streaming aggregation state and rewrites its complete result each batch.
Only those folders, which the stream itself creates, are ever replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factsheets.operators import documents as D
from factsheets.sources.files import path_exists
from factsheets.plans import extraction as X


def _is_file(path: str) -> bool:
    import pyarrow.fs as pafs

    fs, inner = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    return fs.get_file_info(inner).type == pafs.FileType.File


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Decoded factsheets at ``path`` as a stream, with the table's own schema.

    ``path`` is a folder that files are added to, or a single Parquet file
    (then its folder is watched for that file name).  A micro-batch takes
    at most ``max_files_per_trigger`` new files, which bounds its size when
    a large backlog is processed.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_observations(
    spark: SparkSession, path: str, funds: DataFrame, code_book: DataFrame, out: str
) -> DataFrame:
    """Long observations of a stream of decoded factsheets; returns the output read back.

    Processes everything available, then stops.  A rerun with the same
    ``out`` resumes from its checkpoint.
    """
    first_sightings = X.compact_documents(read_stream(spark, path)).dropDuplicates(["doc_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        obs = X.observations_of(batch, funds, code_book)
        obs.write.mode("overwrite").parquet(f"{out}/data/batch_id={batch_id}")

    query = (
        first_sightings.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return _read_batches(spark, f"{out}/data", X.LONG_COLUMNS)


def _read_batches(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    if path_exists(spark, folder):
        return spark.read.parquet(folder).select(*columns)
    else:  # no file has arrived yet
        schema = "doc_id string, fund_code string, period string, series_code string, value double"
        return spark.createDataFrame([], schema).select(*columns)


def stream_status_counts(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Distinct factsheets per fund and status over a stream; returns the final counts."""
    status = D.with_status(read_stream(spark, path)).select("doc_id", "fund_code", "status")
    counts = (
        status.dropDuplicates(["doc_id"])
        .groupBy("fund_code", "status")
        .agg(F.count(F.lit(1)).alias("n_documents"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(f"{out}/counts").select("fund_code", "status", "n_documents")
