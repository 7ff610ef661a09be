"""Test reports against hand-computed results, covering ties, boundaries, leap days, week 53, null keys and empty tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.analytics import audits, history, leaders, listings, visuals
from candleworks.functions.fiscal import FiscalCalendar
from candleworks.operators import calendars, reshape
from candleworks.plans.transforms.shaping import pivot_discovered_values
from candleworks.quality import suite
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)

day = dt.date.fromisoformat


def candles(spark, measures, *rows):
    """Build a history DataFrame from (symbol, ISO date, *measures) tuples, leaving all other columns null."""
    columns = ["symbol", "event_date", *measures.split()]
    return make_dataframe(
        spark,
        schemas.HISTORY_SCHEMA,
        [
            dict(zip(columns, (symbol, day(date), *values)))
            for symbol, date, *values in rows
        ],
    )


def test_gap_filling_forward_fills_close(spark):
    rows = [
        ("A", "2024-02-26", None, 1),
        ("A", "2024-02-28", 5, 2),
        ("A", "2024-03-01", None, None),
    ]
    assert_rows_equal(
        history.gap_filled_prices(
            candles(spark, "close volume", *rows, ("B", "2024-03-02", 7, 3))
        ),
        [
            ("A", day("2024-02-26"), True, None, None, 1.0),
            ("A", day("2024-02-27"), False, None, None, 0.0),
            ("A", day("2024-02-28"), True, 5.0, 0, 2.0),
            ("A", day("2024-02-29"), False, 5.0, 1, 0.0),
            ("A", day("2024-03-01"), True, 5.0, 2, None),
            ("B", day("2024-03-02"), True, 7.0, 0, 3.0),
        ],
    )


def test_period_candles_split_at_week_month_and_fiscal_week_53_boundaries(spark):
    # The fiscal year 2023 has 53 weeks: its last period runs from 31 December to Saturday, 3 February.
    rows = [
        ("A", "2024-01-31", 1, 9, 1, 2),
        ("A", "2024-02-03", 2, 4, 0, 3),
        ("A", "2024-02-04", 3, 5, 2, 4),
    ]
    rollup_df = history.period_candles(
        candles(
            spark, "open high low close", *rows, ("A", "2024-02-05", 4, 6, 3, None)
        ),
        FiscalCalendar(year_end_month=1),
    )
    assert_rows_equal(
        rollup_df.select(
            "grain", "period_start", "days", "open", "high", "low", "close"
        ),
        [
            ("week", day("2024-01-29"), 3, 1.0, 9.0, 0.0, 4.0),
            ("week", day("2024-02-05"), 1, 4.0, 6.0, 3.0, None),
            ("month", day("2024-01-01"), 1, 1.0, 9.0, 1.0, 2.0),
            ("month", day("2024-02-01"), 3, 2.0, 6.0, 0.0, None),
            ("fiscal_period", day("2023-12-31"), 2, 1.0, 9.0, 0.0, 3.0),
            ("fiscal_period", day("2024-02-04"), 2, 3.0, 6.0, 2.0, None),
        ],
    )


def test_year_over_year_maps_leap_day_to_february_28(spark):
    volumes = {
        "2023-02-28": 1,
        "2023-03-01": 0,
        "2023-03-02": 4,
        "2024-02-28": 7,
        "2024-02-29": 8,
        "2024-03-01": 9,
    }
    yoy_df = history.year_over_year(
        candles(spark, "quote_asset_volume", *(("A", *row) for row in volumes.items()))
    )
    assert_rows_equal(
        yoy_df.where("year(event_date) = 2024").drop("symbol", "quote_asset_volume"),
        [
            (day("2024-02-28"), 1.0, 0.0, None),
            (day("2024-02-29"), 1.0, 4.0, 2.0),
            (day("2024-03-01"), 0.0, None, None),
        ],
    )


def test_price_movements_skip_invalid_closes_and_use_30_day_window(spark):
    closes = {
        "01-01": 10,
        "01-02": 20,
        "01-03": 10,
        "01-04": 999,
        "01-05": 5,
        "01-06": 0,
        "01-31": 40,
        "02-01": 10,
    }
    rows = [("A", f"2024-{date}", 40, close) for date, close in closes.items()]
    assert_rows_equal(
        history.price_movements(candles(spark, "high close", *rows)).drop("symbol"),
        [
            (day("2024-01-01"), None, None, 10.0, 0.0),
            (day("2024-01-02"), 1.0, None, 20.0, 0.0),
            (day("2024-01-03"), -0.5, 1.5 / 2**0.5, 20.0, -0.5),
            (day("2024-01-05"), None, 1.5 / 2**0.5, 20.0, -0.75),
            (day("2024-01-31"), None, 1.5 / 2**0.5, 40.0, 0.0),
            (day("2024-02-01"), -0.75, 0.25 / 2**0.5, 40.0, -0.75),
        ],
    )


def test_monthly_dominance_breaks_ties_by_symbol_and_compares_only_to_previous_month(
    spark,
):
    monthly_volumes = {
        "01": {"A": 4, "B": 4, "C": 2, "D": None},
        "02": {"C": 6, "D": 2},
        "04": {"C": 0},
    }
    rows = [
        (symbol, f"2024-{month}-15", volume)
        for month in monthly_volumes
        for symbol, volume in monthly_volumes[month].items()
    ]
    assert_rows_equal(
        leaders.monthly_dominance(candles(spark, "quote_asset_volume", *rows), n=2),
        [
            (day("2024-01-01"), "A", 1, 4.0, 0.4, None),
            (day("2024-01-01"), "B", 2, 4.0, 0.4, None),
            (day("2024-02-01"), "C", 1, 6.0, 0.75, 3),
            (day("2024-02-01"), "D", 2, 2.0, 0.25, None),
            (day("2024-04-01"), "C", 1, 0.0, None, None),
        ],
    )


def test_monthly_top_500_matches_full_sort(spark, small_slices):
    rng = random.Random(0)
    monthly_volumes = {
        month: {
            f"S{n}": rng.randrange(-5, 90) for n in range(700) if rng.random() < 0.9
        }
        for month in (1, 2)
    }
    ranks = {
        month: {
            symbol: rank
            for rank, symbol in enumerate(
                sorted(volumes, key=lambda s: (-volumes[s], s)), start=1
            )
        }
        for month, volumes in {0: {}, **monthly_volumes}.items()
    }
    rows = [
        (symbol, f"2024-0{month}-09", volume)
        for month in monthly_volumes
        for symbol, volume in monthly_volumes[month].items()
    ]
    dominance_df = leaders.monthly_dominance(
        candles(spark, "quote_asset_volume", *rows), n=500
    )
    assert_rows_equal(
        dominance_df.select(
            F.month("month_start"), "symbol", "place", "previous_place"
        ),
        [
            (m, s, rank, ranks[m - 1].get(s))
            for m in monthly_volumes
            for s, rank in ranks[m].items()
            if rank <= 500
        ],
    )


def test_top_n_streak_ends_when_pair_is_outranked_or_missing(spark):
    daily_volumes = {
        "02-27": (5, 5),
        "02-28": (5, 4),
        "02-29": (5, 6),
        "03-01": (None, 1),
        "03-03": (0, 1),
    }
    rows = [
        (s, f"2024-{date}", volume)
        for date in daily_volumes
        for s, volume in zip(("AUSDT", "BUSDT"), daily_volumes[date])
    ]
    assert_rows_equal(
        leaders.find_top_n_streaks(
            candles(spark, "quote_asset_volume", *rows, ("USDTX", "2024-02-27", 99)),
            n=1,
        ),
        [
            ("AUSDT", day("2024-02-27"), day("2024-02-28"), 2, 1),
            ("BUSDT", day("2024-02-29"), day("2024-03-01"), 2, 1),
            ("BUSDT", day("2024-03-03"), day("2024-03-03"), 1, 1),
        ],
    )


def test_activity_uses_latest_effective_listing_with_exclusive_end_date(spark):
    periods = [
        (1, "TRADING", 2, 6),
        (2, "PAUSED", 3, 5),
        (3, "HALTED", 3, 4),
        (4, "INVERTED", 7, 1),
    ]
    listings_df = make_dataframe(
        spark,
        "listing_id long, status string, valid_from date, valid_to date, symbol string",
        [
            (listing_id, status, dt.date(2024, 1, start), dt.date(2024, 1, end), "A")
            for listing_id, status, start, end in periods
        ],
    )
    candles_df = candles(
        spark, "number_of_trades", *(("A", f"2024-01-0{n}", n) for n in range(1, 7))
    )
    assert_rows_equal(
        listings.aggregate_activity_by_listing(candles_df, listings_df).drop("symbol"),
        [
            (None, None, 2, 1 + 6),
            (1, "TRADING", 2, 2 + 5),
            (3, "HALTED", 1, 3),
            (2, "PAUSED", 1, 4),
        ],
    )


def test_email_domain_check_requires_exact_match(spark):
    # The email addresses are synthetic test data.
    expected = [
        ("a@ok.example", "@ok.example", True),
        ("a@OK.example", "@OK.example", False),
    ]
    expected += [
        ("a@b@ok.example", "@ok.example", True),
        ("no sign", None, False),
        (None, None, False),
    ]
    emails_df = make_dataframe(
        spark, "contact_email string", [row[:1] for row in expected]
    )
    domains_df = make_dataframe(
        spark, schemas.VALID_DOMAINS_SCHEMA, zip(["@ok.example", "@ok.example", None])
    )
    checked_df = listings.with_domain_check(emails_df, domains_df)
    assert_rows_equal(
        checked_df.select("contact_email", "mail_domain", "is_valid"), expected
    )


def test_feed_reconciliation_applies_one_percent_tolerance(spark):
    def make_hourly_updates(symbol, num_hours, total_trades):
        trade_counts = [total_trades] + [0] * (num_hours - 1)
        start = dt.datetime(2024, 2, 29)
        return [
            {
                "symbol": symbol,
                "open_time": start + dt.timedelta(hours=hour),
                "number_of_trades": n,
                "event_ms": 2,
            }
            for hour, n in enumerate(trade_counts)
        ]

    updates = [
        *make_hourly_updates("A", 24, 101),
        *make_hourly_updates("B", 24, 102),
        *make_hourly_updates("C", 23, 100),
        *make_hourly_updates("D", 24, 1),
        *make_hourly_updates(None, 1, 1),
    ]
    updates.append(updates[0] | {"number_of_trades": 500, "event_ms": 1})
    daily_df = candles(
        spark, "number_of_trades", *((symbol, "2024-02-29", 100) for symbol in "ABCE")
    )
    reconciled_df = audits.reconcile_feed(
        make_dataframe(spark, schemas.HOURLY_UPDATES_SCHEMA, updates), daily_df
    ).select("symbol", "verdict")
    assert_rows_equal(
        reconciled_df, zip("ABCD", ["ok", "mismatch", "incomplete", "no_daily"])
    )


def test_drift_counts_changed_measures_and_ignores_unchanged_refetches(spark):
    audited_df = candles(
        spark,
        "close volume batch_id",
        *((symbol, "2024-01-01", 1, 1, 5) for symbol in "ABC"),
    )
    appended_values = {
        "A": (1, 1, 6),
        "B": (2, None, 6),
        "C": (9, 9, 4),
        "D": (3, 3, 6),
    }
    appended_df = candles(
        spark,
        "close volume batch_id",
        *((s, "2024-01-01", *row) for s, row in appended_values.items()),
    )
    drift_df = audits.drift(audited_df, appended_df)
    assert_rows_equal(
        drift_df.select(
            "symbol",
            "change_kind",
            "changed_measures",
            "audit_close",
            "current_close",
            "current_volume",
        ),
        [("B", "restated", 2, 1.0, 2.0, None), ("D", "added", None, None, 3.0, 3.0)],
    )


def test_top_tokens_and_trade_count_trend_ignore_nulls(spark):
    rows = [
        ("b", "2024-01-01", 3, 2),
        ("B", "2024-01-01", 5, None),
        ("B", "2024-01-02", -2, None),
    ]
    candles_df = candles(
        spark,
        "volume number_of_trades",
        *rows,
        ("C", "2024-01-01", None, 5),
        ("D", "2024-01-01", 1, 0),
    )
    assert_rows_equal(
        visuals.top_tokens(candles_df, n=2), [("B", 1, 3.0, 2), ("b", 2, 3.0, 1)]
    )
    assert visuals.top_tokens(candles_df).count() == 3
    assert_rows_equal(
        visuals.trade_count_trend(candles_df),
        [(day("2024-01-01"), 7, 3), (day("2024-01-02"), None, 0)],
    )


def test_date_dimension_handles_week_53_and_leap_day(spark):
    expected = {
        "date_day": ("2021-01-03", "2024-02-29"),
        "day_of_week": ("1", "5"),
        "day_of_week_iso": ("7", "4"),
        "week_start_date": ("2021-01-03", "2024-02-25"),
        "iso_week_start_date": ("2020-12-28", "2024-02-26"),
        "iso_week_of_year": ("53", "9"),
        "prior_year_date_day": ("2020-01-03", "2023-02-28"),
        "prior_year_over_year_date_day": ("2020-01-05", "2023-03-02"),
        "prior_year_month_end_date": ("2020-01-31", "2023-02-28"),
        "month_end_date": ("2021-01-31", "2024-02-29"),
        "quarter_end_date": ("2021-03-31", "2024-03-31"),
    }
    dimension_df = calendars.build_date_dimension(
        make_dataframe(spark, "date_day date", zip(map(day, expected["date_day"])))
    )
    assert_rows_equal(
        dimension_df.select([F.col(name).cast("string") for name in expected]),
        zip(*expected.values()),
    )


def test_relative_periods_have_inclusive_start_and_exclusive_end(spark):
    boundary_dates = [
        "2024-01-31",
        "2024-02-01",
        "2024-02-29",
        "2024-03-01",
        "2024-03-30",
    ]
    dates_df = make_dataframe(spark, "d date", zip(map(day, boundary_dates)))
    periods = {"last_month": ("month", -1), "yesterday": ("day", -1)}
    tagged_df = calendars.tag_relative_periods(
        dates_df, "d", periods, F.lit(day("2024-03-31"))
    )
    assert_rows_equal(
        tagged_df,
        [
            (day("2024-02-01"), "last_month", day("2024-02-01"), 2, "Feb"),
            (day("2024-02-29"), "last_month", day("2024-02-01"), 2, "Feb"),
            (day("2024-03-30"), "yesterday", day("2024-03-30"), 3, "Mar"),
        ],
    )


@pytest.mark.parametrize(
    "report",
    [
        history.gap_filled_prices,
        history.year_over_year,
        history.price_movements,
        leaders.monthly_dominance,
    ],
)
def test_report_returns_no_rows_for_empty_input(spark, report):
    assert_rows_equal(report(candles(spark, "close")), [])


def test_pivot_creates_unique_column_per_distinct_value(spark):
    values = ["b", "b", "B", " b", "", None, "null", "b_2"]
    df = make_dataframe(
        spark,
        "status_b string, status string",
        [*(("A", value) for value in values), (None, None)],
    )
    pivoted_df, value_by_column = reshape.pivot_on_all_values(
        df, ["status_b"], "status", prefix="status_"
    )
    assert list(value_by_column.values()) == ["b", None, "", " b", "B", "b_2", "null"]
    assert len({name.lower() for name in pivoted_df.columns}) == 8
    assert_rows_equal(
        pivoted_df, [("A", 2, 1, 1, 1, 1, 1, 1), (None, 0, 1, 0, 0, 0, 0, 0)]
    )
    assert_rows_equal(
        reshape.pivot_on_all_values(df.limit(0), ["status_b"], "status")[0], []
    )
    with pytest.raises(ValueError, match="more than 6 values"):
        reshape.pivot_on_all_values(df, [], "status", max_columns=6)


def test_pivot_discovered_values_counts_every_listing(spark, dirty_dir):
    counts_df = pivot_discovered_values(spark, dirty_dir)
    expected_counts = run_sql(
        dirty_dir, "SELECT symbol, status, count(*) FROM pair_listings GROUP BY ALL"
    )
    assert counts_df.columns == ["symbol", "place", "status", "column_name", "listings"]
    assert_rows_equal(
        counts_df.where("listings > 0").select("symbol", "status", "listings"),
        collect_sorted_rows(expected_counts),
    )


def test_grouped_checks_assign_status_at_threshold_boundaries(spark, tmp_path):
    df = make_dataframe(
        spark,
        "batch int, n int",
        [(batch, n) for batch in range(4) for n in [1] + [None] * batch],
    )
    not_null_check = {"check": "not_null", "column": "n"}
    checks = [
        {**not_null_check, "name": "tolerant", "warn_if": ">1", "error_if": ">= 3"},
        {**not_null_check, "name": "advisory", "severity": "warn"},
    ]
    result = suite.run_grouped_checks(df, ["batch"], checks, str(tmp_path))
    statuses = {
        "tolerant": ["pass", "pass", "warn", "error"],
        "advisory": ["pass", "warn", "warn", "warn"],
    }
    assert result.failures == 1
    assert_rows_equal(
        result.rows.drop("column_name"),
        [
            (batch, name, batch, status, batch < 3)
            for name in statuses
            for batch, status in enumerate(statuses[name])
        ],
    )
    for invalid_config in (
        {"severity": "fatal"},
        {"warn_if": "many"},
        {"error_if": "=>1"},
        {"check": "unique_combination"},
    ):
        with pytest.raises(ValueError):
            suite.run_grouped_checks(
                df, ["batch"], [not_null_check | invalid_config], str(tmp_path)
            )
