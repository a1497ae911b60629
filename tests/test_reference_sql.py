"""Every query with reference SQL returns the same rows in Spark and in DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from moodlens.plans.reference_sql import all_queries
from tests.compare import assert_same_rows
from tests.registry import query

SQL = all_queries()


def _duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return _duck(small_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return _duck(odd_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_small(spark, small_dir, duck_small, name):
    expected = duck_small.sql(SQL[name]).fetchall()
    actual = [tuple(r) for r in query(name)(spark, small_dir).collect()]
    assert_same_rows(actual, expected, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    expected = duck_odd.sql(SQL[name]).fetchall()
    actual = [tuple(r) for r in query(name)(spark, odd_dir).collect()]
    assert_same_rows(actual, expected, name)
