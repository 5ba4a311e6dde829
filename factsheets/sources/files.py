"""Document files: store payloads as files, list and read a folder of them.

Spark has no writer for raw binary files, so :func:`store_files` writes
them from the tasks themselves through ``pyarrow.fs``, which reaches local
or shared mounts, HDFS and object stores alike.  The rows are first reduced
to one per file name, so every file has exactly one writer and a retried
task rewrites the same bytes: a lost executor cannot leave a mixed result.

Reading uses Spark's ``binaryFile`` source.  Note that it skips files whose
names start with ``_`` or ``.``, as Hadoop input formats do.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark resolves it.

    A path without a scheme belongs to the cluster's default file system, not
    to the machine that happens to run the code.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``; a store that cannot be read is an error."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def open_folder(folder: str, create: bool = False) -> tuple[pafs.FileSystem, str]:
    """The file system of a qualified folder and the folder's path there.

    Spark's ``s3a`` and ``s3n`` are S3 under another name, and ``dbfs`` is
    mounted at ``/dbfs`` on every machine.
    """
    scheme, _, rest = folder.partition(":")
    if scheme in ("s3a", "s3n"):
        fs, root = pafs.FileSystem.from_uri(f"s3:{rest}")
    elif scheme == "dbfs":
        fs, root = pafs.LocalFileSystem(), "/dbfs/" + rest.lstrip("/")
    elif scheme == "file":
        fs, root = pafs.LocalFileSystem(), "/" + unquote(rest).lstrip("/")
    else:
        fs, root = pafs.FileSystem.from_uri(folder)
    if create:
        fs.create_dir(root, recursive=True)
    return fs, root.rstrip("/")


def _write_batches(folder: str, name_col: str, content_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        for batch in batches:
            names = batch.column(name_col).to_pylist()
            payloads = batch.column(content_col).to_pylist()
            sizes = []
            for name, payload in zip(names, payloads):
                data = bytes(payload or b"")
                path = f"{root}/{name}"
                fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with fs.open_output_stream(path) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, type=pa.string()), pa.array(sizes, type=pa.int64())],
                names=[name_col, "length"],
            )

    return run


def store_files(files: DataFrame, folder: str, name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """Write each row's ``content`` to ``<folder>/<file_name>``, overwriting.

    ``files`` must hold one row per file name.  Returns a lazy frame of
    ``file_name, length``; the files are written when it is evaluated.
    """
    folder = shared_path(files.sparkSession, folder)
    return files.select(name_col, content_col).mapInArrow(
        _write_batches(folder, name_col, content_col), f"{name_col} string, length long"
    )


def read_files(spark: SparkSession, folder: str, glob: str = "*", recursive: bool = False) -> DataFrame:
    """Files below ``folder``: ``path, file_name, length, content``.

    ``file_name`` is the path relative to ``folder``.  Without
    ``recursive`` only the folder itself is listed, not its subfolders.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(folder)
    root = folder.rstrip("/") + "/"
    relative = F.regexp_extract(F.col("path"), r"^.*?" + _escape(root.split("://", 1)[-1].lstrip("/")) + r"(.*)$", 1)
    return df.select("path", relative.alias("file_name"), F.col("length"), F.col("content"))


def _escape(text: str) -> str:
    import re

    return re.escape(text)


def list_files(spark: SparkSession, folder: str, glob: str = "*", recursive: bool = False) -> DataFrame:
    """Like :func:`read_files` without the bytes: ``path, file_name, length``.

    The ``content`` column is never selected, so no file is read.
    """
    return read_files(spark, folder, glob, recursive).select("path", "file_name", "length")


def scan_documents(spark: SparkSession, path: str) -> DataFrame:
    """The ``*.pdf`` files of one folder, not its subfolders, or one ``.pdf`` file.

    ``file_name`` (base name), ``length``, ``content``.  Empty files are
    not listed by Spark's binary file source.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.pdf").load(path)
    return files.select(F.substring_index(F.col("path"), "/", -1).alias("file_name"), "length", "content")


def document_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Stored files with their size in kilobytes to two decimals (halves to even)."""
    files = list_files(spark, folder, recursive=True)
    return files.select("file_name", F.bround(F.col("length") / F.lit(1024.0), 2).alias("size_kb"))
