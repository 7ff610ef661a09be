"""Tests for sketches and random values, which have no exact SQL equivalent, against exact statistics."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from candleworks.operators import sketches
from candleworks.plans.transforms import enrichment, summaries
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql


@pytest.fixture(params=["dirty_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def landed(data_dir):
    table = run_sql(
        data_dir, "SELECT symbol, event_date, quote_asset_volume FROM landing_ohlcv"
    )
    return list(zip(*table.to_pydict().values()))


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    volumes_by_month = defaultdict(list)
    for _, day, volume in landed(data_dir):
        if day is not None and volume is not None:
            volumes_by_month[day.replace(day=1)].append(volume)
    estimates = collect_sorted_rows(summaries.approx_percentiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (month, p) for month in sorted(volumes_by_month) for p in (5, 50, 95, 99)
    ]
    for month, percentile, n, estimate in estimates:
        volumes = sorted(volumes_by_month[month])
        q = percentile / 100
        assert n == len(volumes)
        assert volumes[max(math.floor((q - 0.001) * n), 1) - 1] <= estimate
        assert estimate <= volumes[min(math.ceil((q + 0.001) * n), n) - 1]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    keys_by_scope = defaultdict(list)
    for symbol, day, _ in landed(data_dir):
        if symbol is not None and day is not None:
            keys_by_scope["month", day.replace(day=1)].append((symbol, day))
            keys_by_scope["all", None].append((symbol, day))
    estimates = collect_sorted_rows(summaries.approx_distinct_counts(spark, data_dir))
    assert len(estimates) == len(keys_by_scope)
    for scope, month, row_count, symbol_count, candle_count in estimates:
        keys = keys_by_scope[scope, month]
        assert row_count == len(keys)
        assert symbol_count == pytest.approx(
            len({symbol for symbol, _ in keys}), rel=0.05, abs=2
        )
        assert candle_count == pytest.approx(len(set(keys)), rel=0.05, abs=2)


def test_approx_frequent_values_finds_all_heavy_hitters_within_error_bound(
    spark, data_dir
):
    rows = landed(data_dir)
    column_values = (
        pair for row in rows for pair in zip(("symbol", "event_date"), row)
    )
    exact_counts = Counter(
        (column, str(value)) for column, value in column_values if value is not None
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            summaries.approx_frequent_values(spark, data_dir)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.008 * len(rows)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(rows)


def test_sketches_remain_accurate_after_two_level_merge(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_FAN_IN", 4)
    # Cardinality far exceeds sketch capacity, and the filter leaves some partitions empty.
    value_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 200 = 1 THEN -2 WHEN id % 10 <> 5 THEN id END AS x"
    df = (
        spark.range(400_000, numPartitions=20)
        .where("id < 300000")
        .selectExpr("0 AS key", value_expr)
    )
    ((_, frequent_value, count),) = collect_sorted_rows(
        sketches.estimate_frequent_values(df, ["x"], share=0.01)
    )
    assert frequent_value == "-1" and abs(count - 3000) <= 300
    estimates_df = sketches.estimate_distinct(df, {"n": ["x"]}, ["key"])
    assert [row.n for row in estimates_df.collect()] == pytest.approx(
        [265_503] * 2, rel=0.03
    )


def test_measure_transforms(spark, data_dir):
    transformed = enrichment.measure_transforms(spark, data_dir).toArrow()
    reference_sql = """
        SELECT listing_id, round(office.area_ft2 * 0.092903, 2), ln(if(office.area_ft2 > 0, office.area_ft2, NULL))
        FROM pair_listings
    """
    assert_rows_equal(
        transformed.drop_columns("draw"),
        collect_sorted_rows(run_sql(data_dir, reference_sql)),
    )
    samples = sorted(transformed["draw"].to_pylist())
    assert 0 <= samples[0] and samples[-1] < 1
    # Uniform samples exceed this Kolmogorov-Smirnov bound about once in thirty million runs.
    assert max(
        abs(sample - rank / len(samples)) for rank, sample in enumerate(samples)
    ) < 3 / math.sqrt(len(samples))
