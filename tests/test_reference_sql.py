"""Queries against their reference SQL, run by DuckDB over the same tables."""

import collections
import datetime as dt

import duckdb
import pytest
from table_files import data_dir

from factsheets import queries as Q
from factsheets.sources.tables import TABLES

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def tables(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(Q.REFERENCE_SQL))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    want_rows = con.execute(Q.REFERENCE_SQL[name]).fetchall()
    columns = [c[0] for c in con.description]
    got_rows = getattr(Q, name)(spark, folder).select(*columns).collect()
    got = collections.Counter(tuple(_norm(x) for x in r) for r in got_rows)
    want = collections.Counter(tuple(_norm(x) for x in r) for r in want_rows)
    assert got == want
