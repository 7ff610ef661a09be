"""Tests comparing each built-in query with its SQL equivalent."""

from __future__ import annotations

import re

import pytest

from candleworks.plans.catalog import discover_queries
from candleworks.plans.common import load_equivalent_sql
from tests.support import assert_matches_sql, physical_plan, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_equivalent_sql(query)
]
# These queries repeatedly write a file for each of the sample's 730 days; the dirty-table tests cover them.
SLOW_ON_SAMPLE = {
    "daily_refresh",
    "daily_refresh_restart",
    "raw_append",
    "raw_compaction",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_dirty_tables(spark, dirty_dir, small_slices, name):
    sql = load_equivalent_sql(QUERIES[name])
    assert run_sql(dirty_dir, sql).num_rows > 0
    result_df = QUERIES[name](spark, dirty_dir)
    assert_matches_sql(result_df, dirty_dir, sql)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name not in SLOW_ON_SAMPLE]
)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), sample_dir, load_equivalent_sql(QUERIES[name])
    )
