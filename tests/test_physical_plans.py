"""Tests for physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest

from candleworks.analytics.visuals import Slicer
from candleworks.jobs import models, versions
from candleworks.plans.catalog import discover_queries
from candleworks.plans.common import read_candles
from candleworks.quality.suite import build_suite_report
from candleworks.sources.inputs import read_input
from tests.support import physical_plan

QUERIES = discover_queries()


def count_shuffles(plan):
    return len(re.findall(r"(?<![A-Za-z])Exchange ", plan))


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("is_positive", 1, 0),
        ("regex_match", 1, 0),
        ("date_attributes", 1, 0),
        ("at_least_one", 1, 1),
        ("top_symbols", 1, 1),
        ("dashboard_slice", 1, 1),
        ("approx_frequent_values", 1, 2),
        ("cardinality_equality", 2, 1),
        ("year_over_year", 1, 2),
        ("trend_signals", 1, 2),
        ("price_movements", 1, 2),
        ("moving_anomalies", 1, 2),
        ("sigma_clipping", 1, 2),
        ("period_candles", 1, 2),
    ],
)
def test_scan_and_shuffle_counts(spark, dirty_dir, name, scans, shuffles):
    plan = physical_plan(QUERIES[name](spark, dirty_dir))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (scans, shuffles)


def test_column_pruning_filter_and_partial_deduplication_precede_shuffle(
    spark, dirty_dir
):
    plan = physical_plan(
        Slicer(symbols=["S1USDT"]).apply(read_candles(spark, dirty_dir, "close"))
    )
    before_shuffle = plan.partition("Exchange ")[2]
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "S1USDT" in before_shuffle.partition("FileScan")[2]
    assert "volume" not in plan


def test_version_history_uses_one_shuffle_and_one_sort_for_small_groups(
    spark, dirty_dir
):
    plan = physical_plan(
        versions.build_version_history(
            models.build_staging(read_input(spark, dirty_dir, "raw_ohlcv"))
        )
    )
    small_groups_plan = plan.partition("Scan ExistingRDD")[0]
    assert (count_shuffles(small_groups_plan), small_groups_plan.count("Sort [")) == (
        1,
        1,
    )


def test_payload_is_parsed_and_validated_once(spark, dirty_dir):
    assert (
        physical_plan(QUERIES["ticker_ingest"](spark, dirty_dir)).count("from_json")
        == 1
    )
    assert (
        len(
            re.findall(
                r"RLIKE\(payload#\d+, \\A",
                physical_plan(QUERIES["kline_ingest"](spark, dirty_dir)),
            )
        )
        == 1
    )


def test_suite_row_rules_share_one_scan(spark, dirty_dir):
    tables = {"landing": read_input(spark, dirty_dir, "landing_ohlcv")}
    assert (
        physical_plan(
            build_suite_report(tables, {"landing": models.NOT_NULL_TESTS})
        ).count("FileScan")
        == 1
    )


def test_dashboard_filter_prunes_fact_table_year_partitions(spark, dirty_dir, tmp_path):
    fact = models.fact_table(spark, str(tmp_path))
    models.merge_fact(
        fact, models.build_staging(read_input(spark, dirty_dir, "raw_ohlcv"))
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*event_year",
        physical_plan(Slicer(years=[2024]).apply(fact.read())),
    )
