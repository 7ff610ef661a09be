"""Run declarative data quality check suites and persist the results as a single report.

A suite config is plain data, so it can be stored as JSON. It maps each table to its checks::

    {"landing": [
        {"check": "not_null", "column": "close", "error_if": ">10"},
        {"check": "between", "column": "close", "min_value": 0, "where": "volume > 0"},
        {"check": "row_count", "min_value": 30, "group_by": ["symbol"], "name": "long_enough"},
        {"check": "relationships", "column": "symbol", "other": "listings"}
    ]}

``check`` is a key in one of the four registries below, and the remaining entries are passed to that
function as arguments. Every check also accepts a ``name`` and a ``where`` filter. ``other`` names a
second table and ``other_where`` filters it. Any failure is an error by default; override this with
``severity``, ``warn_if`` and ``error_if`` (see ``thresholds.status``).
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.functions.core import record
from candleworks.functions.numbers import zero_if_null
from candleworks.operators.columns import union_all
from candleworks.quality import (
    aggregates,
    comparisons,
    distributions,
    rules,
    sequences,
    structure,
    thresholds,
    values,
)
from candleworks.scratch import materialize
from candleworks.sources.tables import Table

log = logging.getLogger(__name__)

Check = Mapping[str, Any]
SuiteConfig = Mapping[str, Sequence[Check]]

REPORT_SCHEMA = schemas.struct(
    model=schemas.STRING,
    check_name=schemas.STRING,
    column_name=schemas.STRING,
    failures=schemas.LONG,
    status=schemas.STRING,
    passed=schemas.BOOLEAN,
)

# Row rules count failing rows. All row rules for a table run in a single scan.
ROW_RULES = {
    "not_null": rules.not_null,
    "is_null": rules.is_null,
    "is_positive": rules.is_positive,
    "between": rules.between,
    "in_set": rules.in_set,
    "not_in_set": rules.not_in_set,
    "not_empty_string": rules.not_empty_string,
    "length_between": rules.length_between,
    "length_equals": rules.length_equals,
    "matches_regex": rules.matches_regex,
    "avoids_regex": rules.avoids_regex,
    "matches_like": rules.matches_like,
    "avoids_like": rules.avoids_like,
    "pair_greater": rules.pair_greater,
    "pair_equal": rules.pair_equal,
    "combination_in_set": rules.combination_in_set,
    "unique_within_record": rules.unique_within_record,
    "expression_is_true": rules.expression_is_true,
}

# Group rules count failing groups. Rules with the same ``group_by`` and ``where`` share one aggregation.
GROUP_RULES = {
    "at_least_one": aggregates.at_least_one,
    "not_constant": aggregates.not_constant,
    "not_null_proportion": aggregates.not_null_proportion,
    "row_count": aggregates.row_count,
    "distinct_count": aggregates.distinct_count,
    "unique_proportion": aggregates.unique_proportion,
    "statistic": aggregates.statistic,
    "multicolumn_sum": aggregates.multicolumn_sum,
    "recency": aggregates.recency,
    "freshness": aggregates.freshness,
    "aggregate_between": rules.between,
    "aggregate_is_true": rules.expression_is_true,
}

# Table checks count each returned row as a failure, unless overridden in ``FAILURE_FORMULAS``.
TABLE_CHECKS = {
    "unique_combination": values.repeated_keys,
    "not_accepted_values": values.forbidden_values,
    "distinct_in_set": values.unexpected_values,
    "distinct_contain_set": values.absent_values,
    "distinct_equal_set": values.set_differences,
    "most_common_in_set": values.unexpected_leaders,
    "consistent_casing": values.inconsistent_casing,
    "relationships": comparisons.orphans,
    "equal_rowcount": comparisons.row_count_differences,
    "fewer_rows_than": comparisons.row_count_excess,
    "table_equality": comparisons.differing_rows,
    "cardinality_equality": comparisons.differing_frequencies,
    "equal_expression": comparisons.unequal_aggregates,
    "sequential_values": sequences.sequence_breaks,
    "exclusive_ranges": sequences.range_conflicts,
    "monotonic": sequences.monotonic_breaks,
    "date_gaps": sequences.date_gaps,
    "quantile": distributions.quantile_outside,
    "sigma_outliers": distributions.sigma_outliers,
    "moving_anomalies": distributions.moving_anomalies,
}
FAILURE_FORMULAS = {
    "equal_rowcount": "sum(diff_count)",
    "fewer_rows_than": "sum(row_count_delta)",
    # The sum of both diff counts plus their absolute difference, which equals twice the larger count.
    "table_equality": "2 * greatest(count_if(which_diff = 'a_minus_b'), count_if(which_diff = 'b_minus_a'))",
}

# Structure checks count schema violations.
STRUCTURE_CHECKS = {
    "has_columns": structure.has_columns,
    "lacks_columns": structure.lacks_columns,
    "columns_match": structure.columns_match,
    "column_count": structure.column_count,
    "same_column_count": structure.same_column_count,
    "column_type": structure.column_type,
}

_COMMON_CHECK_KEYS = (
    "check",
    "name",
    "where",
    "other",
    "other_where",
    *thresholds.THRESHOLD_KEYS,
)


@dataclass(frozen=True)
class Outcome:
    """Persisted result rows and failure count of a completed check or suite."""

    rows: DataFrame
    failures: int

    @property
    def passed(self) -> bool:
        """Whether the run had no failures."""
        return self.failures == 0


def report_table(spark: SparkSession, path: str) -> Table:
    """Return the table holding a suite's latest report. Previous reports are kept as older table versions."""
    return Table(spark, path, REPORT_SCHEMA)


def run_suite(
    tables: Mapping[str, DataFrame], suite_config: SuiteConfig, results_table: Table
) -> Outcome:
    """Run all checks and persist the report. The result's failure count is the number of checks with error status."""
    results_table.replace(build_suite_report(tables, suite_config).repartition(1))
    report_df = results_table.read()
    result = Outcome(report_df, report_df.where(~F.col("passed")).count())
    _log_status(f"Suite on {', '.join(suite_config)}", result)
    return result


def run_grouped_checks(
    df: DataFrame, group_by: Sequence[str], checks: Sequence[Check], path: str
) -> Outcome:
    """Evaluate row and group rules per group in a single aggregation and write the report to ``path``.

    The report has one row per group and check. ``group_passed`` is true if none of the group's checks
    has error status. The result's failure count is the number of report rows with error status.
    """
    if unsupported := [
        check["check"] for check in checks if not _is_single_scan_check(check)
    ]:
        raise ValueError(
            f"Only row rules and plain group rules can grade groups, not {unsupported}"
        )
    agg_df = df.groupBy(*group_by).agg(
        _build_report_array(
            [(check, _single_scan_failure_count(check)) for check in checks]
        )
    )
    group_passed = ~F.array_contains("lines.status", thresholds.ERROR)
    results_df = agg_df.select(
        *group_by, F.inline("lines"), group_passed.alias("group_passed")
    )
    results_table = Table(df.sparkSession, path, results_df.schema)
    results_table.replace(results_df)
    report_df = results_table.read()
    result = Outcome(
        report_df, report_df.where(F.col("status") == thresholds.ERROR).count()
    )
    _log_status(f"Grading by {', '.join(group_by)}", result)
    return result


def run_check(check_type: str, *tables: DataFrame, **kwargs: Any) -> Outcome:
    """Run a check from ``TABLE_CHECKS`` and return its materialized rows and failure count."""
    failures_df = materialize(TABLE_CHECKS[check_type](*tables, **kwargs))
    result = Outcome(
        failures_df, failures_df.agg(_failure_count(check_type)).first()[0]
    )
    _log_status(f"Check {check_type}", result)
    return result


def build_suite_report(
    tables: Mapping[str, DataFrame], suite_config: SuiteConfig
) -> DataFrame:
    """Build a report with one row per configured check and the columns of ``REPORT_SCHEMA``."""
    report_dfs = [
        counts_df.withColumn("model", F.lit(model))
        for model, checks in suite_config.items()
        for counts_df in _count_failures(tables, model, checks)
    ]
    return (
        union_all(report_dfs)
        .withColumn("passed", F.col("status") != thresholds.ERROR)
        .select(REPORT_SCHEMA.names)
    )


def _count_failures(
    tables: Mapping[str, DataFrame], model: str, checks: Sequence[Check]
) -> Iterator[DataFrame]:
    df = tables[model]
    single_scan_counts = []
    group_checks = defaultdict(list)
    for check in checks:
        check_type = check["check"]
        if _is_single_scan_check(check):
            single_scan_counts.append((check, _single_scan_failure_count(check)))
        elif check_type in GROUP_RULES:
            group_checks[tuple(check.get("group_by", ())), check.get("where")].append(
                check
            )
        elif check_type in TABLE_CHECKS:
            failures_df = TABLE_CHECKS[check_type](
                *_resolve_inputs(tables, df, check), **_extract_arguments(check)
            )
            yield _aggregate_failure_counts(
                failures_df, [(check, _failure_count(check_type))]
            )
        elif check_type in STRUCTURE_CHECKS:
            violations = STRUCTURE_CHECKS[check_type](
                *_resolve_inputs(tables, df, check), **_extract_arguments(check)
            )
            yield _aggregate_failure_counts(
                df.limit(0), [(check, F.lit(len(violations)))]
            )
        else:
            raise ValueError(f"Unknown check {check_type!r} on {model}")
    if single_scan_counts:
        yield _aggregate_failure_counts(df, single_scan_counts)
    for (group_by, where), batched_checks in group_checks.items():
        yield _count_failing_groups(_apply_filter(df, where), group_by, batched_checks)


def _is_single_scan_check(check: Check) -> bool:
    return check["check"] in ROW_RULES or (
        check["check"] in GROUP_RULES and not check.keys() & {"group_by", "where"}
    )


def _single_scan_failure_count(check: Check) -> Column:
    if check["check"] in ROW_RULES:
        return F.count_if(_build_row_rule(check).broken)
    return F.when(_build_group_rule(check).broken, 1).otherwise(0)


def _build_row_rule(check: Check) -> rules.Rule:
    rule = ROW_RULES[check["check"]](**_extract_arguments(check))
    return rule.where(check["where"]) if "where" in check else rule


def _build_group_rule(check: Check) -> rules.Rule:
    return GROUP_RULES[check["check"]](**_extract_arguments(check, "group_by"))


def _count_failing_groups(
    df: DataFrame, group_by: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    failure_flags = [
        _build_group_rule(check).broken.alias(f"_broken_{i}")
        for i, check in enumerate(checks)
    ]
    groups_df = df.groupBy(*group_by).agg(*failure_flags)
    return _aggregate_failure_counts(
        groups_df,
        [(check, F.count_if(f"_broken_{i}")) for i, check in enumerate(checks)],
    )


def _aggregate_failure_counts(
    df: DataFrame, failure_counts: Sequence[tuple[Check, Column]]
) -> DataFrame:
    return df.agg(_build_report_array(failure_counts)).select(F.inline("lines"))


def _build_report_array(failure_counts: Sequence[tuple[Check, Column]]) -> Column:
    report_structs = [
        record(
            check_name=check.get("name", check["check"]),
            column_name=F.lit(check.get("column")).cast("string"),
            failures=count.cast("long"),
            status=thresholds.status(
                count,
                **{
                    key: check[key] for key in thresholds.THRESHOLD_KEYS if key in check
                },
            ),
        )
        for check, count in failure_counts
    ]
    return F.array(*report_structs).alias("lines")


def _failure_count(check_type: str) -> Column:
    return zero_if_null(FAILURE_FORMULAS.get(check_type, "count(*)"))


def _resolve_inputs(
    tables: Mapping[str, DataFrame], df: DataFrame, check: Check
) -> list[DataFrame]:
    other_dfs = (
        [_apply_filter(tables[check["other"]], check.get("other_where"))]
        if "other" in check
        else []
    )
    return [_apply_filter(df, check.get("where")), *other_dfs]


def _extract_arguments(check: Check, *excluded_keys: str) -> dict[str, Any]:
    return {
        key: value
        for key, value in check.items()
        if key not in (*_COMMON_CHECK_KEYS, *excluded_keys)
    }


def _apply_filter(df: DataFrame, condition: str | None) -> DataFrame:
    return df if condition is None else df.where(condition)


def _log_status(label: str, result: Outcome) -> None:
    if result.passed:
        log.info("%s passed", label)
    else:
        log.warning("%s failed: %d failures", label, result.failures)
