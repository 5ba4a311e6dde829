"""Where the test tables are, and their rows."""

import os

import pyarrow.parquet as pq


def data_dir(name: str) -> str:
    """A test table folder below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def rows_of(folder: str, table: str) -> list[dict]:
    """All rows of a test table as Python dicts."""
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
