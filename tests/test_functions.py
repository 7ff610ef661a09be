"""Tests for column expressions against hand-computed values and the standard library."""

from __future__ import annotations

import calendar
import datetime as dt
import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from candleworks.functions import dates, numbers, text, times
from candleworks.functions.fiscal import FiscalCalendar
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows

D, T = dt.date, dt.datetime


def evaluate_columns(spark, schema, row, *columns):
    # Repartition to prevent constant folding, so that Spark runs the generated code.
    df = make_dataframe(spark, schema, [row]).repartition(1)
    return collect_sorted_rows(
        df.select([column.alias(f"c{i}") for i, column in enumerate(columns)])
    )[0]


def test_safe_arithmetic(spark):
    assert evaluate_columns(
        spark,
        "a int, none int, zero int",
        (6, None, 0),
        numbers.safe_add("a", "none", "a"),
        numbers.safe_subtract("none", "a"),
        numbers.safe_divide("a", "zero"),
        numbers.safe_divide("a", "none"),
        numbers.safe_divide("a", "a - 2"),
        numbers.natural_log("zero"),
        numbers.square_feet_to_square_metres("-100d"),
    ) == (12, -6, None, None, 1.5, None, -9.29)


def test_stable_sum_is_independent_of_row_order(spark):
    rng = random.Random(0)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 10) for _ in range(500)]
    groups = {key: rng.sample(values, len(values)) for key in range(20)}
    groups |= {-1: [1e-30, None], -2: [None], -3: [math.inf, 0.5], -4: [math.nan, 0.5]}
    df = make_dataframe(
        spark, "key int, x double", [(key, x) for key, xs in groups.items() for x in xs]
    )
    sums = dict(collect_sorted_rows(df.groupBy("key").agg(numbers.stable_sum("x"))))
    assert {sums[key] for key in range(20)} == {math.fsum(values)}
    assert [sums[-1], sums[-2], sums[-3]] == [1e-30, None, math.inf] and math.isnan(
        sums[-4]
    )


def test_floor_divide_is_exact_for_large_and_negative_numbers(spark):
    large_value = 2**62 + 1
    quotients = [numbers.floor_divide(F.col(name), 7) for name in "ab"]
    assert evaluate_columns(spark, "a long, b long", (large_value, -1), *quotients) == (
        large_value // 7,
        -1,
    )


@pytest.mark.parametrize(
    ("points", "degrees"),
    [
        ((5.0, 7.0, 5.0, 7.0), 0),
        ((0.0, 179.5, 0.0, -179.5), 1),
        ((12.3, 10.0, -12.3, -170.0), 180),
    ],
)
def test_great_circle_distance(spark, points, degrees):
    distances = [
        numbers.great_circle_distance(*"abcd", unit=unit) for unit in ("mi", "km")
    ]
    miles, kilometres = evaluate_columns(
        spark, "a double, b double, c double, d double", points, *distances
    )
    assert miles == pytest.approx(3961 * math.radians(degrees), abs=0, rel=1e-7)
    assert kilometres == pytest.approx(miles * 1.60934)


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    keys = [text.surrogate_key("a", column) for column in ("day", "none", "empty")]
    schema = "a string, day date, none string, empty string"
    row = ("é", D(2024, 2, 9), None, "")
    date_key, null_key, empty_key, legacy_key = evaluate_columns(
        spark, schema, row, *keys, text.surrogate_key("a", "none", null_text="")
    )
    assert date_key == hashlib.md5("é-2024-02-09".encode()).hexdigest()
    assert null_key != empty_key == legacy_key


# All URLs are synthetic.
@pytest.mark.parametrize(
    ("url", "parts"),
    [
        (
            "https://a.example:81/x/y?utm_source=feed&b=1",
            ("a.example:81", "x/y", "feed"),
        ),
        ("a.example/x#top", ("a.example", "x#top", None)),
        ("http://a.example?source=", ("a.example", "", None)),
        ("a.example", ("a.example", "a.example", None)),
        ("android-app://com.example", ("com.example", "/com.example", None)),
        (None, (None, None, None)),
    ],
)
def test_url_parts(spark, url, parts):
    columns = text.url_host("u"), text.url_path("u"), text.url_parameter("u", "source")
    assert evaluate_columns(spark, "u string", (url,), *columns) == parts


@pytest.mark.parametrize(("position", "occurrence"), [(1, 1), (1, 3), (4, 2), (99, 1)])
def test_regex_position_matches_python_re(spark, position, occurrence):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aAb1😀\n", k=rng.randint(0, 30))) for _ in range(200)
    ] + ["x" * 200_000 + "ab"]

    def get_expected_position(value):
        starts = [
            match.start() + position
            for match in re.finditer("a[ab1]+", value[position - 1 :], re.I)
        ]
        return starts[occurrence - 1] if len(starts) >= occurrence else 0

    df = make_dataframe(spark, "t string", [(value,) for value in [*texts, None]])
    actual_df = df.withColumn(
        "at", text.regex_position("t", "a[ab1]+", position, occurrence, flags="i")
    )
    assert_rows_equal(
        actual_df,
        [(None, None), *((value, get_expected_position(value)) for value in texts)],
    )


def test_dollar_anchor_matches_only_end_of_string_by_default(spark):
    cases = [("a$", ""), ("a$", "m"), (r"\$a", ""), ("[$]a", ""), ("a.$", "s")]
    columns = [text.regex_contains("t", pattern, flags) for pattern, flags in cases]
    assert evaluate_columns(spark, "t string", ("$a\n",), *columns) == (
        False,
        True,
        True,
        True,
        True,
    )


def test_epoch_conversions_ignore_session_timezone_dst_gap(spark):
    dst_gap_time = T(2025, 3, 9, 2, 30, 0, 500_000)
    assert evaluate_columns(
        spark,
        "t timestamp_ntz, early timestamp_ntz",
        (dst_gap_time, T(1969, 12, 31, 23, 59, 59, 500_000)),
        times.to_epoch("t"),
        times.to_epoch("early"),
        times.from_epoch(times.to_epoch("t", "microsecond"), "microsecond"),
        times.truncate_to_period("t", "hour"),
        times.convert_timezone("t", "Asia/Tokyo"),
        times.convert_timezone("t", "UTC", source="Asia/Tokyo").cast("date"),
    ) == (
        1741487400,
        -1,
        dst_gap_time,
        T(2025, 3, 9, 2),
        dst_gap_time.replace(hour=11),
        D(2025, 3, 8),
    )


def test_noon_rounds_to_next_midnight(spark):
    row = (T(2024, 2, 28, 11, 59, 59), T(2024, 2, 28, 12))
    rounded = evaluate_columns(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        row,
        *map(times.nearest_midnight, "ab"),
    )
    assert rounded == (T(2024, 2, 28), T(2024, 2, 29))


def test_period_boundary_counts_and_truncation(spark):
    # The last second of a year that ends on a Sunday, and the first second of the next year.
    schema = "a timestamp_ntz, b timestamp_ntz"
    row = (T(1967, 12, 31, 23, 59, 59), T(1968, 1, 1))
    boundary_counts = evaluate_columns(
        spark,
        schema,
        row,
        *[times.periods_between("a", "b", part) for part in times.DATEPARTS],
    )
    assert set(boundary_counts) == {1}
    period_starts = evaluate_columns(
        spark,
        schema,
        row,
        *[times.truncate_to_period("a", part) for part in ("week", "quarter", "year")],
    )
    assert period_starts == (D(1967, 12, 25), D(1967, 10, 1), D(1967, 1, 1))


def test_now_and_today(spark):
    start_time = T.now(dt.UTC).replace(tzinfo=None)
    as_of = times.today("America/Los_Angeles", "2025-03-11T05:00+02:00")
    now, today, tomorrow = evaluate_columns(
        spark, "x int", (0,), times.now(), as_of, dates.days_away(1)
    )
    assert dt.timedelta(0) <= now - start_time < dt.timedelta(minutes=5)
    assert (today, tomorrow) == (D(2025, 3, 10), now.date() + dt.timedelta(1))


def test_calendar_fields_for_sunday_and_null_date(spark):
    cases = {
        "Sunday": dates.day_name("d"),
        "Mar": dates.month_name("d", short=True),
        1: dates.day_of_week("d"),
        7: dates.day_of_week("d", iso=True),
        D(2024, 4, 6): dates.week_end("d"),
        D(2024, 3, 25): dates.week_start("d", iso=True),
        D(2024, 3, 18): dates.weeks_ago(1, "d"),
        D(2024, 2, 1): dates.months_ago(1, "d"),
        "April": dates.month_name(dates.months_away(1, "d")),
        4: FiscalCalendar().period("d"),
    }
    assert evaluate_columns(
        spark, "d date", (D(2024, 3, 31),), *cases.values()
    ) == tuple(cases)
    assert set(evaluate_columns(spark, "d date", (None,), *cases.values())) == {None}


@pytest.mark.parametrize(("month", "start_day"), [(12, 1), (1, 1), (2, 2), (6, 7)])
def test_fiscal_calendar_matches_reference_implementation(spark, month, start_day):
    def get_fiscal_year_end(year):
        month_end = D(year, month, calendar.monthrange(year, month)[1])
        candidates = (month_end + dt.timedelta(offset) for offset in range(-3, 4))
        return next(
            day for day in candidates if (day.isoweekday() + 1) % 7 + 1 == start_day
        )

    expected = []
    for year in range(2015, 2031):
        year_start = get_fiscal_year_end(year - 1) + dt.timedelta(1)
        year_end = get_fiscal_year_end(year)
        weeks = [
            (period, week + 1)
            for period, num_weeks in enumerate([4, 5, 4] * 4, 1)
            for week in range(num_weeks)
        ] + [(12, 5)]
        for day_offset in range((year_end - year_start).days + 1):
            expected.append(
                (
                    year_start + dt.timedelta(day_offset),
                    year,
                    year_start,
                    year_end,
                    day_offset // 7 + 1,
                    *weeks[day_offset // 7],
                )
            )
    assert any(row[4] == 53 for row in expected)

    fiscal_calendar = FiscalCalendar(month, start_day, shift_year=0)
    fields = (
        "year_number",
        "year_start",
        "year_end",
        "week_of_year",
        "period",
        "week_of_period",
    )
    dates_df = make_dataframe(spark, "d date", [row[:1] for row in expected])
    assert_rows_equal(
        dates_df.withColumns(
            {name: getattr(fiscal_calendar, name)("d") for name in fields}
        ),
        expected,
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: numbers.great_circle_distance(*"abcd", unit="m"),
        lambda: text.surrogate_key(),
        lambda: text.regex_position("t", "a", occurrence=0),
        lambda: text.regex_contains("t", "a", flags="x"),
        lambda: times.from_epoch("t", "day"),
        lambda: times.period_number("t", "fortnight"),
        lambda: FiscalCalendar(year_end_month=13),
    ],
)
def test_invalid_arguments_raise_value_error(spark, build):
    with pytest.raises(ValueError):
        build()
