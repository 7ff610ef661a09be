"""Tests for data quality checks, with a passing and a failing configuration for each check type."""

from __future__ import annotations

import datetime as dt

import pytest

from candleworks.quality import (
    aggregates,
    comparisons,
    distributions,
    rules,
    sequences,
    suite,
)
from tests.support import assert_rows_equal, make_dataframe

D = dt.date
RECENCY_ARGS = {"column": "day", "datepart": "day", "interval": 1}
MOVING_WINDOW_ARGS = {
    "date_column": "day",
    "column": "b",
    "trend_periods": 2,
    "take_logs": False,
    "take_diffs": False,
}

# Each case is (check type, passing arguments, overrides that make it fail, expected failure count).
CASES = [
    ("not_null", {"column": "id"}, {"column": "a"}, 1),
    ("is_null", {"column": "void"}, {"column": "a"}, 3),
    ("is_positive", {"column": "a", "where": "id > 1"}, {"where": "id > 0"}, 1),
    (
        "between",
        {"column": "a", "min_value": -1, "max_value": 5},
        {"strictly": True},
        2,
    ),
    ("in_set", {"column": "a", "values": [-1, 0, 5]}, {"values": [0, None]}, 2),
    ("not_in_set", {"column": "a", "values": [7]}, {"values": [0]}, 1),
    ("not_empty_string", {"column": "word", "trim": False}, {"trim": True}, 1),
    ("length_between", {"column": "word", "max_value": 3}, {"min_value": 2}, 1),
    ("length_equals", {"column": "team", "value": 1}, {"value": 2}, 3),
    (
        "matches_regex",
        {"column": "word", "patterns": ["^c", " "], "flags": "i"},
        {"require": "all"},
        3,
    ),
    (
        "avoids_regex",
        {"column": "word", "patterns": ["a", "z"], "require": "any"},
        {"require": "all"},
        2,
    ),
    (
        "matches_like",
        {"column": "word", "patterns": ["_at", " "]},
        {"patterns": "c%"},
        2,
    ),
    (
        "avoids_like",
        {"column": "word", "patterns": "at"},
        {"patterns": ["%at", "z"]},
        2,
    ),
    (
        "pair_greater",
        {"column": "b", "than": "id", "or_equal": True},
        {"or_equal": False},
        1,
    ),
    ("pair_equal", {"column": "a", "to": "void"}, {"to": "id"}, 3),
    (
        "combination_in_set",
        {"columns": ["team", "a"], "values": [["x", -1], ["x", 0]]},
        {"values": [["x", 0]]},
        1,
    ),
    (
        "unique_within_record",
        {"columns": ["id", "b", "void"], "ignore_missing": "any"},
        {"ignore_missing": "all"},
        1,
    ),
    ("expression_is_true", {"expression": "a < b"}, {"expression": "a > b"}, 3),
    ("at_least_one", {"column": "a"}, {"group_by": ["team"]}, 1),
    ("not_constant", {"column": "void", "group_by": ["team"]}, {"column": "a"}, 1),
    (
        "not_null_proportion",
        {"column": "a", "at_least": 0.75},
        {"at_least": 0, "at_most": 0.7},
        1,
    ),
    ("row_count", {"equals": 4}, {"group_by": ["team"], "equals": 1}, 1),
    ("distinct_count", {"column": "team", "min_value": 2}, {"strictly": True}, 1),
    ("unique_proportion", {"column": "a", "equals": 1}, {"column": "team"}, 1),
    (
        "statistic",
        {"column": "id", "kind": "mean", "max_value": 2.5},
        {"kind": "sum"},
        1,
    ),
    ("multicolumn_sum", {"columns": ["id", "a"], "equals": 14}, {"equals": 0}, 1),
    (
        "recency",
        {**RECENCY_ARGS, "as_of": "2024-02-01", "where": "id > 9"},
        {"where": "id > 0"},
        1,
    ),
    ("freshness", {**RECENCY_ARGS, "as_of": "2024-01-06"}, {"where": "id > 9"}, 1),
    (
        "aggregate_between",
        {"column": "max(b) - min(b)", "max_value": 89},
        {"max_value": 88},
        1,
    ),
    ("aggregate_is_true", {"expression": "sum(a) > 0"}, {"group_by": ["team"]}, 1),
    (
        "unique_combination",
        {"columns": ["team", "void"], "ignore_missing": "any"},
        {"ignore_missing": "all"},
        1,
    ),
    ("not_accepted_values", {"column": "team", "values": ["X"]}, {"values": ["x"]}, 1),
    (
        "distinct_in_set",
        {"column": "team", "values": ["x", "y", "z"]},
        {"values": []},
        2,
    ),
    (
        "distinct_contain_set",
        {"column": "team", "values": ["x"]},
        {"values": ["x", "z", "z"]},
        1,
    ),
    (
        "distinct_equal_set",
        {"column": "team", "values": ["x", "y"]},
        {"values": ["x", "z"]},
        2,
    ),
    ("most_common_in_set", {"column": "team", "values": ["x"]}, {"top_n": 2}, 1),
    ("consistent_casing", {"column": "team"}, {"column": "word"}, 1),
    ("relationships", {"column": "team", "other": "t"}, {"other_where": "id > 2"}, 2),
    (
        "equal_rowcount",
        {"other": "t", "where": "id < 3", "other_where": "id > 2"},
        {"group_by": ["team"]},
        4,
    ),
    ("fewer_rows_than", {"other": "t", "where": "id > 1"}, {"group_by": ["team"]}, 2),
    (
        "table_equality",
        {"other": "t", "columns": ["team"], "where": "id > 1"},
        {"columns": None},
        2,
    ),
    ("cardinality_equality", {"column": "team", "other": "t"}, {"where": "id > 1"}, 2),
    (
        "equal_expression",
        {"expression": "sum(id)", "other": "t", "factor": 2, "tolerance": 10},
        {"tolerance": 9},
        1,
    ),
    ("sequential_values", {"column": "id"}, {"column": "day", "datepart": "day"}, 1),
    (
        "exclusive_ranges",
        {"lower": "id", "upper": "b", "allow_empty": True},
        {"gaps": "required"},
        2,
    ),
    ("monotonic", {"column": "b", "order_by": ["day"]}, {"direction": "decreasing"}, 3),
    ("date_gaps", {"column": "day", "interval": 2}, {"interval": 1}, 1),
    ("quantile", {"column": "b", "max_value": 3.5}, {"quantile": 0.9}, 1),
    ("sigma_outliers", {"column": "b"}, {"threshold": 1}, 1),
    (
        "moving_anomalies",
        {**MOVING_WINDOW_ARGS, "as_of": "2024-01-05"},
        {"as_of": "2024-01-06"},
        1,
    ),
    ("has_columns", {"columns": ["ID"]}, {"columns": ["id", "x", "y"]}, 2),
    ("lacks_columns", {"columns": ["x"]}, {"columns": ["A"]}, 1),
    (
        "columns_match",
        {"columns": ["team", "id", "a", "b", "word", "day", "void"]},
        {"ordered": True},
        2,
    ),
    ("column_count", {"min_value": 7}, {"max_value": 6}, 1),
    ("same_column_count", {"other": "t"}, {"other": "narrow"}, 1),
    (
        "column_type",
        {"column": "day", "types": ["timestamp", "date"]},
        {"column": "id"},
        1,
    ),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        (1, "x", -1, 1, "Cat", D(2024, 1, 1), None),
        (2, "x", 0, 3, "cat", D(2024, 1, 2), None),
        (3, "y", None, 4, " ", D(2024, 1, 3), None),
        (4, None, 5, 90, None, D(2024, 1, 5), None),
    ]
    df = make_dataframe(
        spark,
        "id int, team string, a int, b int, word string, day date, void int",
        rows,
    )
    return {"t": df, "narrow": df.select("id")}


def test_cases_cover_all_check_types():
    check_types = [
        *suite.ROW_RULES,
        *suite.GROUP_RULES,
        *suite.TABLE_CHECKS,
        *suite.STRUCTURE_CHECKS,
    ]
    assert [case[0] for case in CASES] == check_types


@pytest.mark.parametrize(
    ("kind", "arguments", "changes", "failures"), CASES, ids=[case[0] for case in CASES]
)
def test_configured_check_reports_expected_failures(
    tables, kind, arguments, changes, failures
):
    passing_check = {"check": kind, "name": "passing", **arguments}
    report_df = suite.build_suite_report(
        tables, {"t": [passing_check, {**passing_check, "name": "failing", **changes}]}
    )
    assert_rows_equal(
        report_df.select("check_name", "failures", "passed"),
        [("passing", 0, True), ("failing", failures, False)],
    )


def test_failing_suite_writes_full_report(spark, tables, tmp_path):
    checks = [{"check": "not_null", "column": name} for name in ("a", "id")]
    result = suite.run_suite(
        tables, {"t": checks}, suite.report_table(spark, str(tmp_path))
    )
    assert (result.passed, result.failures) == (False, 1)
    report_df = suite.report_table(spark, str(tmp_path)).read()
    assert_rows_equal(
        report_df,
        [
            ("t", "not_null", "a", 1, "error", False),
            ("t", "not_null", "id", 0, "pass", True),
        ],
    )


def test_run_check_returns_failing_rows_and_failure_count(tables):
    ids_df = tables["narrow"]
    result = suite.run_check(
        "table_equality", ids_df.where("id < 4"), ids_df.where("id > 2")
    )
    assert_rows_equal(
        result.rows, [("a_minus_b", 1), ("a_minus_b", 2), ("b_minus_a", 4)]
    )
    assert result.failures == 4


def test_percent_tolerance_flags_difference_from_zero_and_missing_group(spark):
    left_df = make_dataframe(
        spark, "key string, n int", [("zero", 0), ("negative", -100), ("close", -100)]
    )
    right_df = make_dataframe(
        spark,
        "name string, n int",
        [("zero", 1), ("negative", 100), ("close", -101), (None, 1)],
    )
    mismatches_df = comparisons.unequal_aggregates(
        left_df,
        right_df,
        ["key"],
        ["name"],
        expression="sum(n)",
        tolerance_percent=0.01,
    )
    assert_rows_equal(mismatches_df.select("key"), zip(["zero", "negative", None]))


def test_date_gaps_within_given_bounds(spark):
    rows = [
        ("a", D(2023, 1, 1)),
        ("a", D(2024, 2, 10)),
        ("a", D(2024, 4, 1)),
        ("b", D(2024, 3, 5)),
        ("c", None),
    ]
    df = make_dataframe(spark, "key string, day date", rows)
    bounds = {"datepart": "month", "start": "2024-01-01", "end": "2024-04-01"}
    missing_months = {"a": (1, 3), "b": (1, 2), "c": (1, 2, 3)}
    gaps_df = sequences.date_gaps(df, "day", group_by=["key"], **bounds)
    assert_rows_equal(
        gaps_df,
        [
            (key, D(2024, month, 1))
            for key, months in missing_months.items()
            for month in months
        ],
    )
    empty_input_gaps_df = sequences.date_gaps(
        df.limit(0), "day", expected="month(period_start) <> 2", **bounds
    )
    assert_rows_equal(empty_input_gaps_df, zip([D(2024, 1, 1), D(2024, 3, 1)]))


def test_sigma_clipping_has_no_iteration_limit_and_keeps_values_at_threshold(spark):
    series = {
        "nested": [1] * 40 + [4**power for power in range(1, 26)],
        "on the limit": [1000] * 17 + [997, 1003],
        "single": [7, None],
    }
    df = make_dataframe(
        spark,
        "key string, n long",
        [(key, n) for key, values in series.items() for n in values],
    )
    expected = [("nested", 4**power, 26 - power) for power in range(1, 26)]
    assert_rows_equal(
        distributions.find_outliers_iteratively(df, "n", ["key"]), expected
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda df: rules.between("a"),
        lambda df: rules.matches_like("word", "%", require="most"),
        lambda df: aggregates.row_count(),
        lambda df: aggregates.statistic("a", "mode", equals=1),
        lambda df: sequences.Trend("a", "sideways"),
        lambda df: sequences.range_conflicts(df, "a", "b", gaps="sometimes"),
        lambda df: suite.build_suite_report(
            {"t": df}, {"t": [{"check": "no_such_check"}]}
        ),
    ],
)
def test_invalid_check_config_raises_value_error(tables, build):
    with pytest.raises(ValueError):
        build(tables["t"])
