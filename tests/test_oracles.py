"""Each query with a DuckDB statement of its result against that statement."""

import datetime
import math
import os

import duckdb
import pytest

from rankframe.plans import standard
from rankframe.plans.oracles import ORACLE_SQL

TABLES = ["judgments", "judged_lines", "candidate_lines", "ranking_lines", "model_files"]


def _norm(v):
    if isinstance(v, float):
        return round(v + 0.0, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(tables):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, tables, con, name):
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    df = getattr(standard, name)(spark, tables)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
