"""Tests comparing DataFrame operators with brute-force results on small, skewed datasets."""

from __future__ import annotations

import datetime as dt
import itertools
import operator
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from candleworks.operators import columns, joins, quantiles, ranking, reshape, series
from candleworks.operators.intervals import resolve_intervals_by_day
from candleworks.operators.ordering import BUCKET_COLUMN, RangeBucketedOrder
from candleworks.operators.smoothing import with_exponential_averages
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows

D = dt.date
NAN = float("nan")


def generate_skewed_keys(rng, count):
    return [
        rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]) for _ in range(count)
    ]


@pytest.mark.parametrize("rows_per_slice", [1, 5, 10**6])
def test_lag_and_lead_are_independent_of_bucket_size(spark, rows_per_slice):
    rng = random.Random(0)
    rows = [(key, n) for n, key in enumerate(generate_skewed_keys(rng, 400))]
    expected = []
    for key in {key for key, _ in rows}:
        padded = [None, *(n for row_key, n in rows if row_key == key), None]
        expected += [
            (key, n, before, after)
            for before, n, after in zip(padded, padded[1:], padded[2:])
        ]

    df = make_dataframe(spark, "key string, n int", rng.sample(rows, len(rows)))
    order = RangeBucketedOrder(df, ["key"], ["n"], rows_per_slice)
    assert_rows_equal(
        order.with_next(order.with_previous(df, {"before": "n"}), {"after": "n"}),
        expected,
    )


def test_hot_key_is_split_into_small_buckets(spark):
    df = spark.range(100_000).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "exp(id / 1000) AS value"
    )
    bucketed_df = RangeBucketedOrder(
        df, ["key"], ["value"], rows_per_slice=200
    ).with_slice(df)
    assert (
        bucketed_df.groupBy(BUCKET_COLUMN).count().agg(F.max("count")).first()[0] < 2000
    )


def test_exact_quantiles_match_numpy(spark, small_slices):
    rng = random.Random(1)
    rows = [
        (key, rng.choice([None, 3.0, rng.gauss(0, 9), rng.gauss(0, 9)]))
        for key in generate_skewed_keys(rng, 1500)
    ]
    probabilities = {
        "least": 0,
        "low": 0.1,
        "median": 0.5,
        "high": 0.999,
        "greatest": 1,
    }

    def compute_stats(values):
        non_null = [value for value in values if value is not None]
        return (
            (len(non_null), *np.quantile(non_null, list(probabilities.values())))
            if non_null
            else None
        )

    df = make_dataframe(spark, "key string, x double", [*rows, ("void", None)])
    stats_by_key = {
        key: compute_stats(x for row_key, x in rows if row_key == key)
        for key, _ in rows
    }
    expected = [(key, *stats) for key, stats in stats_by_key.items() if stats]
    assert_rows_equal(
        quantiles.exact_quantiles(df, "x", probabilities, ["key"]), expected
    )
    assert_rows_equal(
        quantiles.small_group_quantiles(df, "x", probabilities, ["key"]), expected
    )
    assert_rows_equal(
        quantiles.exact_quantiles(df, "x", probabilities),
        [compute_stats(x for _, x in rows)],
    )


def test_quantiles_are_added_to_every_row(spark):
    rows = [(None, 1.0), (None, 2.0), ("a", None), ("b", NAN)]
    df = make_dataframe(spark, "key string, x double", rows)
    grouped_df = quantiles.with_quantiles(df, "x", {"median": 0.5}, ["key"])
    assert_rows_equal(
        grouped_df,
        [(None, 1.0, 1.5), (None, 2.0, 1.5), ("a", None, None), ("b", NAN, NAN)],
    )
    assert_rows_equal(
        quantiles.with_quantiles(df, "x", {"median": 0.5}),
        [(*row, 2.0) for row in rows],
    )


def test_histogram_bucket_boundaries(spark):
    df = make_dataframe(
        spark, "x double", [(x,) for x in (None, -0.1, 0.0, 4.9, 5.0, 10.0, NAN)]
    )
    counts_df = quantiles.histogram(df, "x", 0, 10, 2).select("bucket", "row_count")
    assert_rows_equal(counts_df, [(None, 1), (0, 1), (1, 2), (2, 1), (3, 2)])


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_THRESHOLD_BYTES, 0])
def test_lookup_join_result_is_independent_of_join_strategy(
    spark, monkeypatch, how, broadcast_bytes
):
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.5)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    keys = generate_skewed_keys(random.Random(2), 300)
    lookup = {None: 0, "hot": 1, **{f"k{n}": n for n in range(20, 60)}}
    expected = {
        "left": [(key, lookup.get(key)) for key in keys],
        "inner": [(key, lookup[key]) for key in keys if key in lookup],
        "semi": [(key,) for key in keys if key in lookup],
        "anti": [(key,) for key in keys if key not in lookup],
    }
    df = make_dataframe(spark, "key string", zip(keys))
    lookup_df = make_dataframe(spark, "key string, n int", lookup.items())
    assert_rows_equal(
        joins.lookup_join(df, lookup_df, ["key"], how, broadcast_bytes), expected[how]
    )


def test_deduplicate_keeps_rows_with_nulls(spark):
    rows = [(None, 1, "old"), (None, 2, None), ("a", None, "only"), ("a", None, "only")]
    df = make_dataframe(spark, "key string, version int, note string", rows)
    assert_rows_equal(
        ranking.deduplicate(df, ["key"], [F.desc("version")]), [rows[1], rows[2]]
    )


def test_column_values_are_sorted_by_descending_frequency(spark):
    df = make_dataframe(spark, "x string", zip(["b", None, "a", "c", "c"]))
    assert [row.x for row in ranking.column_values(df, "x").collect()] == [
        "c",
        "a",
        "b",
        None,
    ]
    assert_rows_equal(
        ranking.column_values(df, "x", limit=1, order_by=["x"]), [(None, 1, 1)]
    )


def test_projections_handle_special_characters_in_column_names(spark):
    df = make_dataframe(spark, "`a.b` string, `C d` string, n int", [("", " ", 0)])
    assert columns.select_except(df, ["c D", "absent"], "x_", "_y").columns == [
        "x_a.b_y",
        "x_n_y",
    ]
    assert_rows_equal(columns.blank_to_null(df), [(None, " ", 0)])
    assert_rows_equal(columns.blank_to_null(df, ["c d"]), [("", " ", 0)])


def test_union_aligns_columns_by_name(spark):
    tables = {
        "first": make_dataframe(spark, "id int, number string", [(1, "pi")]),
        "second": make_dataframe(
            spark, "colour string, NUMBER int, id int", [("red", 7, 2), ("blue", 8, 3)]
        ),
    }
    union_df = columns.union_tables(tables, where="id < 3")
    assert union_df.columns == ["source_relation", "id", "number", "colour"]
    assert_rows_equal(union_df, [("first", 1, "pi", None), ("second", 2, "7", "red")])
    ids_df = columns.union_tables(
        tables, include=["ID"], types={"Id": "string"}, source_column=None
    )
    assert_rows_equal(ids_df, zip("123"))
    with pytest.raises(ValueError, match="not both"):
        columns.union_tables(tables, include=["id"], exclude=["colour"])


def test_pivot_options(spark):
    df = make_dataframe(
        spark,
        "size string, colour string, n int",
        [("S", "it's red", 1), ("S", "2 - tone", 5)],
    )
    counts_df = reshape.pivot(df, ["size"], "colour", ["it's red", "2 - tone", "Blue"])
    assert counts_df.columns == ["size", "its_red", "_2_tone", "blue"]
    assert_rows_equal(counts_df, [("S", 1, 1, 0)])
    options = {
        "then_value": F.col("size"),
        "else_value": None,
        "aggregate": F.count_distinct,
        "slug": False,
    }
    above_threshold_df = reshape.pivot(
        df, [], "n", [0, 9], compare=operator.gt, prefix="> ", **options
    )
    assert (above_threshold_df.columns, collect_sorted_rows(above_threshold_df)) == (
        ["> 0", "> 9"],
        [(1, 0)],
    )


def test_unpivot_keeps_nulls_and_casts(spark):
    df = make_dataframe(
        spark, "id int, flag boolean, note string, secret int", [(1, True, None, 9)]
    )
    assert_rows_equal(
        reshape.unpivot(df, ["id"], ["SECRET"]),
        [(1, "flag", "true"), (1, "note", None)],
    )


def test_number_series(spark):
    assert_rows_equal(series.number_series(spark, 3), zip([1, 2, 3]))
    with pytest.raises(ValueError):
        series.number_series(spark, 0)


def test_repeat_rows_index_is_contiguous_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(series, "CHUNK_ROWS", 4)
    counts = [None, -1, 0, 1, 4, 5, 13]
    repeated_df = series.repeat_rows(
        make_dataframe(spark, "n int", zip(counts)), F.col("n"), "i"
    )
    assert_rows_equal(repeated_df, [(n, i) for n in counts for i in range(n or 0)])


def test_date_spines_exclude_end_bound(spark):
    months_df = series.date_spine(spark, "2024-01-31", "2024-04-01", "month")
    assert months_df.columns == ["date_month"]
    assert_rows_equal(months_df, zip([D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31)]))
    hours_df = series.date_spine(spark, D(2025, 3, 9), D(2025, 3, 10), "hour")
    assert_rows_equal(
        hours_df, [(dt.datetime(2025, 3, 9, hour),) for hour in range(24)]
    )
    assert_rows_equal(series.date_spine(spark, "2024-01-02", "2024-01-01"), [])
    assert_rows_equal(
        series.recent_spine(spark, 1, as_of="2024-03-01 09:00"),
        zip([D(2024, 2, 29), D(2024, 3, 1)]),
    )


def test_overlapping_intervals_resolve_to_max_value(spark):
    rng = random.Random(3)
    days = [D(1969, 11, 1) + dt.timedelta(n) for n in range(150)]
    intervals = [
        (key, rng.choice(days), rng.choice([*days, None]), n)
        for n, key in enumerate(generate_skewed_keys(rng, 200))
    ]
    daily_max = {
        (key, day): n
        for key, start, end, n in intervals
        for day in days
        if end and start <= day < end
    }
    df = make_dataframe(spark, "key string, a date, b date, n int", intervals)
    resolved_df = resolve_intervals_by_day(
        df, ["key"], F.col("a"), F.col("b"), F.col("n")
    )
    assert_rows_equal(resolved_df, [(*key, n) for key, n in daily_max.items()])


def test_exponential_averages_match_recursive_formula_on_long_series(spark):
    rng = random.Random(4)
    # The very large first value still affects the average thousands of rows later.
    values = {
        "long": [1e150, *(rng.uniform(1, 2) for _ in range(6000))],
        "single": [5.0],
    }
    spans = {"fast": 2, "slow": 26, "slowest": 500}

    def compute_ema(xs, span):
        return itertools.accumulate(xs, lambda ema, x: ema + 2 / (span + 1) * (x - ema))

    expected = [
        (key, step, *row)
        for key, xs in values.items()
        for step, row in enumerate(
            zip(xs, *[compute_ema(xs, span) for span in spans.values()])
        )
    ]
    df = make_dataframe(
        spark, "key string, step int, x double", [row[:3] for row in expected]
    )
    assert_rows_equal(
        with_exponential_averages(df, ["key"], "step", "x", spans), expected
    )
