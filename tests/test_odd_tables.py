"""The batch jobs on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

import test_change_log_jobs
import test_stored_tick_jobs
from conftest import TABLES, assert_same_rows, data_root, to_pandas

ODD = data_root() / "odd"
CASES = test_stored_tick_jobs.CASES + test_change_log_jobs.CASES

pytestmark = pytest.mark.skipif(not ODD.exists(), reason="no odd tables next to the scale folders")


@pytest.fixture(scope="module")
def odd_duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{ODD}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_result_statement(spark, odd_duck, job, sql):
    assert_same_rows(to_pandas(job(spark, str(ODD))), odd_duck.execute(sql).df())
