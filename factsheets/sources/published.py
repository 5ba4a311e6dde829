"""Published results: a fixed place where readers always find one whole result.

A place is a folder.  Every run writes its result into a new version folder
below ``versions``.  Only when that is complete does a small pointer file with
the next number appear below ``pointers``; it names the version, and readers
follow the pointer with the greatest number.  So a reader sees the old result
or the new one, never a mixture, and a run that fails changes nothing.

Pointer files are written under a hidden name and renamed to a name that must
not exist yet.  Of two runs that publish at once, the later one gets the next
number.  Earlier versions stay, for readers that have begun on them and for
going back; removing them is up to whoever keeps the place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _pointers(spark: SparkSession, place: str) -> list[int]:
    fs, folder = _file_system(spark, f"{place}/pointers")
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(int(name) for name in names if name.isdigit())


def published_path(spark: SparkSession, place: str) -> str | None:
    """The folder of the result that readers of ``place`` find now; None if nothing was published."""
    numbers = _pointers(spark, place)
    if not numbers:
        return None
    fs, pointer = _file_system(spark, f"{place}/pointers/{numbers[-1]:020d}")
    stream = fs.open(pointer)
    try:
        version = bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
    return f"{place}/versions/{version}"


def publish(spark: SparkSession, place: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder and make it the published result; returns that folder.

    If ``write`` fails, what it wrote is removed, readers keep the earlier
    result and the error is passed on.
    """
    version = uuid.uuid4().hex
    fs, folder = _file_system(spark, f"{place}/versions/{version}")
    try:
        write(f"{place}/versions/{version}")
    except BaseException:
        fs.delete(folder, True)
        raise
    _, hidden = _file_system(spark, f"{place}/pointers/.{version}")
    stream = fs.create(hidden, False)
    stream.write(bytearray(version.encode()))
    stream.close()
    while True:
        number = (_pointers(spark, place) or [0])[-1] + 1
        _, pointer = _file_system(spark, f"{place}/pointers/{number:020d}")
        if not fs.exists(pointer) and fs.rename(hidden, pointer):
            return f"{place}/versions/{version}"


def publish_table(df: DataFrame, place: str) -> DataFrame:
    """Publish one table and read it back from the place."""
    spark = df.sparkSession
    publish(spark, place, df.write.parquet)
    return read_published(spark, place)


def read_published(spark: SparkSession, place: str, table: str = "") -> DataFrame:
    """The published table, or the one named ``table`` of a result with several."""
    path = published_path(spark, place)
    if path is None:
        raise FileNotFoundError(f"nothing is published at {place}")
    return spark.read.parquet(f"{path}/{table}".rstrip("/"))
