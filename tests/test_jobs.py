"""Tests for batch job guarantees: idempotent reruns, safe restarts and failure recovery."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from candleworks import schemas
from candleworks.analytics.visuals import Slicer
from candleworks.jobs import ingest, load, models
from candleworks.jobs.dashboard import read_dashboard, refresh_dashboard
from candleworks.jobs.publish import AuditedFact, AuditFailed
from candleworks.jobs.refresh import Warehouse, refresh
from candleworks.sources.files import HadoopFileSystem
from tests.dirty_tables import make_payload_candle
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows

DEC = dt.date(2023, 12, 31)
JAN = dt.date(2024, 1, 31)
FEB = dt.date(2024, 2, 1)
CLOSE_COLUMNS = ("symbol", "event_date", "close")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def make_responses(spark, *batch_ids):
    """Build synthetic ticker and candle API responses.

    Each batch has two trading pairs with two candles each, plus one malformed payload.
    The close price of each candle equals the batch ID.
    """
    ticker_payload = json.dumps(
        [
            {"symbol": "AUSDT", "quoteVolume": "9"},
            {"symbol": "BUSDT", "quoteVolume": "10"},
        ]
    )
    ticker_rows, candle_rows = [], []
    for batch_id in batch_ids:
        common_fields = {
            "batch_id": batch_id,
            "fetched_at": dt.datetime(2024, 2, batch_id),
            "http_status": 200,
        }
        candle_payload = json.dumps(
            [make_payload_candle(day, batch_id) for day in (JAN, FEB)]
        )
        ticker_rows.append(
            {**common_fields, "response_id": batch_id, "payload": ticker_payload}
        )
        for i, (symbol, payload) in enumerate(
            [
                ("AUSDT", candle_payload),
                ("BUSDT", candle_payload),
                ("BUSDT", candle_payload[:-1]),
            ]
        ):
            candle_rows.append(
                {
                    **common_fields,
                    "response_id": 10 * batch_id + i,
                    "symbol": symbol,
                    "payload": payload,
                }
            )
    return make_dataframe(
        spark, schemas.TICKER_RESPONSES_SCHEMA, ticker_rows
    ), make_dataframe(spark, schemas.CANDLE_RESPONSES_SCHEMA, candle_rows)


def landed(spark, *rows):
    """Build a landing DataFrame from ``(symbol, event_date, close, batch_id)`` tuples, with other measures set to 1."""
    default_measures = dict.fromkeys(schemas.MEASURES, 1)
    return make_dataframe(
        spark,
        schemas.HISTORY_SCHEMA,
        [
            default_measures | dict(zip((*CLOSE_COLUMNS, "batch_id"), row))
            for row in rows
        ],
    )


def test_ingest_is_idempotent_and_pins_first_batch(spark, warehouse):
    def run_ingest(*batch_ids):
        return ingest.ingest_market(
            *make_responses(spark, *batch_ids),
            warehouse.raw,
            warehouse.quarantine,
            pairs=1,
        )

    assert run_ingest() == 0 and warehouse.raw.snapshot().version == 0
    assert [run_ingest(1), run_ingest(1, 2), run_ingest(1, 2)] == [2, 2, 0]
    assert_rows_equal(
        warehouse.raw.read(ingest.AUDIT_PIN).select(*CLOSE_COLUMNS),
        [("BUSDT", JAN, 1.0), ("BUSDT", FEB, 1.0)],
    )
    assert warehouse.raw.read().count() == 4
    assert all("/event_date=" in folder for folder in warehouse.raw.snapshot().folders)
    quarantined_df = warehouse.quarantine.read().selectExpr(
        "response_id", "verdict", "payload IS NOT NULL"
    )
    assert_rows_equal(
        quarantined_df, [(12, "bad_payload", True), (22, "bad_payload", True)]
    )


def test_export_overwrites_previous_export(spark, warehouse, tmp_path):
    export = ingest.export_table(spark, f"{tmp_path}/new/export")
    row_counts = [
        ingest.export_candles(
            *make_responses(spark, *batch_ids), export, warehouse.quarantine
        )
        for batch_ids in ([1, 2], [2])
    ]
    assert row_counts == [8, 4]
    assert_rows_equal(export.read().groupBy("close").count(), [(2.0, 4)])
    assert warehouse.quarantine.read().count() == 2
    csv_df = spark.read.csv(f"{tmp_path}/new/export/current", header=True)
    assert (csv_df.count(), csv_df.columns) == (4, ingest.EXPORT_SCHEMA.names)
    csv_path = next(Path(export.folder).glob("*.csv"))
    assert csv_path.read_text().splitlines()[0] == ",".join(ingest.EXPORT_SCHEMA.names)


def test_load_skips_partially_loaded_batch(spark, warehouse):
    source_df = landed(
        spark, ("A", JAN, 1, 1), ("A", FEB, 1, 1), ("A", FEB, 2, 2), ("A", FEB, 2, 2)
    )
    warehouse.landing.append(source_df.limit(1))
    assert [load.load_batches(source_df, warehouse.landing) for _ in range(2)] == [2, 0]


def test_load_into_catalog_appends_only_new_batches(spark):
    source_df = landed(spark, ("A", JAN, 1, 1), ("A", FEB, 2, 2), ("A", FEB, 2, 2))
    input_dfs = (source_df.where("batch_id = 1"), source_df, source_df)
    assert [load.load_into_catalog(df, "landed_candles") for df in input_dfs] == [
        1,
        2,
        0,
    ]
    assert_rows_equal(spark.table("landed_candles"), collect_sorted_rows(source_df))


def test_load_derives_event_date_from_open_time_and_rejects_missing_columns(spark):
    source_df = landed(spark, ("A", JAN, 1, 1)).drop("event_date")
    with_open_time_df = source_df.selectExpr(
        "*", "TIMESTAMP_NTZ '2024-02-01 00:30:00' AS open_time"
    )
    conformed_df = load.to_landing_columns(with_open_time_df)
    assert (conformed_df.columns, conformed_df.first().event_date) == (
        schemas.HISTORY_SCHEMA.names,
        FEB,
    )
    with pytest.raises(ValueError, match="event_date is missing"):
        load.to_landing_columns(source_df)


@pytest.mark.parametrize(("force", "close"), [(False, 5.0), (True, 3.0)])
def test_merge_overwrites_newer_version_only_when_forced(
    spark, warehouse, force, close
):
    fact = warehouse.fact
    models.merge_fact(
        fact, models.build_staging(landed(spark, ("A", DEC, 5, 5), (None, None, 5, 5)))
    )
    updates_df = models.build_staging(
        landed(spark, (None, None, 3, 3), (None, None, 9, 2), ("A", FEB, 3, 3))
    )
    for _ in range(2):
        assert models.merge_fact(fact, updates_df, force) == 2
        assert_rows_equal(
            fact.read().select(*CLOSE_COLUMNS),
            [("A", DEC, 5.0), ("A", FEB, 3.0), (None, None, close)],
        )


def test_merge_action_labels_rows_as_kept_replaced_or_inserted(spark, warehouse):
    fact = warehouse.fact
    models.merge_fact(
        fact,
        models.build_staging(
            landed(spark, ("A", JAN, 1, 1), ("A", FEB, 1, 1), (None, None, 1, 1))
        ),
    )
    initial_version = fact.snapshot().version
    models.merge_fact(
        fact,
        models.build_staging(
            landed(spark, ("A", FEB, 1, 1), ("B", FEB, 1, 1), (None, None, 2, 0))
        ),
        True,
    )
    assert_rows_equal(
        fact.read().select(
            "symbol", "event_date", models.merge_action(initial_version)
        ),
        [
            ("A", JAN, "kept"),
            ("A", FEB, "replaced"),
            ("B", FEB, "inserted"),
            (None, None, "replaced"),
        ],
    )


def test_single_symbol_backfill_rewrites_small_fraction_of_fact_table(spark, tmp_path):
    def make_staging_df(symbol_ids, batch_id):
        days = [FEB - dt.timedelta(offset) for offset in range(730)]
        return models.build_staging(
            landed(
                spark,
                *(
                    (f"S{symbol_id}", day, batch_id, batch_id)
                    for symbol_id in symbol_ids
                    for day in days
                ),
            )
        )

    initial_df = make_staging_df(range(64), 1)
    backfill_df = make_staging_df([7], 2)
    in_order_fact, out_of_order_fact = (
        models.fact_table(spark, f"{tmp_path}/{name}")
        for name in ("in_order", "reverse")
    )
    initial_row_count = models.merge_fact(in_order_fact, initial_df)
    # The bucket count is fixed by the first write, so buckets=3 is ignored.
    assert (
        730
        <= models.merge_fact(
            models.fact_table(spark, in_order_fact.path, buckets=3), backfill_df
        )
        <= initial_row_count / 8
    )
    for updates_df in (backfill_df, initial_df):
        models.merge_fact(out_of_order_fact, updates_df)
    expected = collect_sorted_rows(
        initial_df.where("symbol != 'S7'").union(backfill_df)
    )
    for fact in (in_order_fact, out_of_order_fact):
        assert (
            collect_sorted_rows(fact.read().select(schemas.STAGING_SCHEMA.names))
            == expected
        )


def test_ingest_quarantines_json_injection_and_uses_previous_ticker(spark, warehouse):
    tickers_df, candles_df = make_responses(spark, 1)
    injection_payload = '[],"entries":[{"symbol":"AUSDT","quoteVolume":"99"}]'
    injection_df = make_dataframe(
        spark,
        tickers_df.schema,
        [
            {
                "response_id": 9,
                "batch_id": 1,
                "http_status": 200,
                "payload": injection_payload,
            }
        ],
    )
    ingest.ingest_market(
        tickers_df.union(injection_df),
        candles_df,
        warehouse.raw,
        warehouse.quarantine,
        pairs=1,
    )
    assert_rows_equal(warehouse.raw.read().select("symbol").distinct(), [("BUSDT",)])
    assert_rows_equal(
        warehouse.quarantine.read().where("feed = 'ticker'").select("payload"),
        [(injection_payload,)],
    )


def test_daily_quality_checks_support_failure_thresholds(spark, warehouse):
    warehouse.landing.append(landed(spark, ("A", JAN, None, 1)))
    strict_checks = {"fact": [{"check": "not_null", "column": "close"}]}
    lenient_checks = {"fact": [{**strict_checks["fact"][0], "error_if": ">1"}]}
    assert [
        refresh(warehouse, *make_responses(spark), tests=checks)["test"]
        for checks in (strict_checks, lenient_checks)
    ] == [1, 0]
    assert_rows_equal(
        warehouse.test_results.read().select("failures", "status", "passed"),
        [(1, "warn", True)],
    )


def test_refresh_recovers_from_failure_at_every_commit(spark, warehouse, monkeypatch):
    original_write_note = HadoopFileSystem.write_note
    failed_commit_points = set()

    def fail_on_first_attempt(fs, name, content):
        commit_point = (fs.root, name.rstrip("0123456789"))
        if commit_point not in failed_commit_points:
            failed_commit_points.add(commit_point)
            raise KeyboardInterrupt
        original_write_note(fs, name, content)

    monkeypatch.setattr(HadoopFileSystem, "write_note", fail_on_first_attempt)
    # One failure per commit point: six tables, the audit pin and four step checkpoints.
    for _ in range(11):
        with pytest.raises(KeyboardInterrupt):
            refresh(warehouse, *make_responses(spark, 1, 2), run_id="today")
    assert refresh(warehouse, *make_responses(spark, 1, 2), run_id="today")["test"] == 0

    tables = (
        warehouse.quarantine,
        warehouse.raw,
        warehouse.landing,
        warehouse.staging,
        warehouse.test_results,
    )
    assert [table.read().count() for table in tables] == [2, 8, 8, 8, 22]
    assert_rows_equal(warehouse.fact.read().groupBy("close").count(), [(2.0, 4)])
    assert warehouse.raw.read(ingest.AUDIT_PIN).count() == 8

    monkeypatch.undo()
    assert refresh(warehouse, *make_responses(spark, 1, 2)) == {
        "ingest": 0,
        "load": 0,
        "build": 0,
        "test": 0,
    }


def test_failed_step_is_retried_once_and_blocks_downstream_steps(
    warehouse, monkeypatch
):
    mock_ingest = Mock(side_effect=[OSError, 7])
    mock_load = Mock(side_effect=OSError)
    mock_build = Mock()
    monkeypatch.setattr(ingest, "ingest_market", mock_ingest)
    monkeypatch.setattr(load, "load_from_raw", mock_load)
    monkeypatch.setattr(models, "build_models", mock_build)
    with pytest.raises(OSError):
        refresh(warehouse, None, None, run_id="today")
    assert refresh(warehouse, None, None, run_id="today", last_step="ingest") == {
        "ingest": 7
    }
    assert (mock_ingest.call_count, mock_load.call_count, mock_build.call_count) == (
        2,
        2,
        0,
    )


def test_failed_audit_leaves_published_table_unchanged(spark, tmp_path):
    fact = AuditedFact(spark, str(tmp_path))
    assert (
        fact.publish(
            landed(spark, ("A", JAN, 1, 1), ("A", JAN, -2, 2), (None, JAN, 1, 1))
        )
        == 1
    )
    assert_rows_equal(
        fact.faulty_rows.read().select("reason"), zip(["negative_close", "null_symbol"])
    )
    with pytest.raises(AuditFailed):
        fact.publish(
            landed(spark, ("A", JAN, 3, 3)),
            tests=({"check": "row_count", "min_value": 2},),
        )
    assert_rows_equal(fact.published.read().select(*CLOSE_COLUMNS), [("A", JAN, 1.0)])


def test_dashboard_refresh_overwrites_previous_output(spark, warehouse, tmp_path):
    landing_df = landed(
        spark, ("A", JAN, 1, 1), ("A", FEB, 2, 1), ("B", FEB, 4, 1), (None, FEB, 9, 1)
    )
    models.merge_fact(warehouse.fact, models.build_staging(landing_df))
    expected_by_filter = {
        Slicer(start=JAN, end=JAN): (JAN, 1, 1.0, 1.0),
        Slicer(months=(2,)): (FEB, 2, 2.0, 3.0),
    }
    for dashboard_filter, expected in expected_by_filter.items():
        tables = refresh_dashboard(
            warehouse.fact.read(), f"{tmp_path}/dashboard", dashboard_filter
        )
        assert_rows_equal(tables["volume_vs_price"], [expected])
    assert_rows_equal(
        tables["market_share"], [("A", 1, 1.0, 0.5, 0.5), ("B", 2, 1.0, 0.5, 0.5)]
    )


def test_dashboard_refresh_is_atomic_when_interrupted_at_any_write(
    spark, tmp_path, monkeypatch
):
    def collect_dashboard():
        return {
            name: collect_sorted_rows(df)
            for name, df in read_dashboard(spark, str(tmp_path)).items()
        }

    def interrupt_after(write_fn, remaining_writes):
        def wrapper(*args, **kwargs):
            if next(remaining_writes, None) is None:
                raise KeyboardInterrupt
            write_fn(*args, **kwargs)

        return wrapper

    old_df = landed(spark, ("A", JAN, 1, 1))
    new_df = landed(spark, ("B", FEB, 2, 2))
    refresh_dashboard(old_df, str(tmp_path))
    initial_state = collect_dashboard()
    # Interrupt each of the four table writes and the commit in turn.
    for allowed_writes in range(5):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            remaining_writes = iter(range(allowed_writes))
            patch.setattr(
                DataFrameWriter,
                "parquet",
                interrupt_after(DataFrameWriter.parquet, remaining_writes),
            )
            patch.setattr(
                HadoopFileSystem,
                "write_note",
                interrupt_after(HadoopFileSystem.write_note, remaining_writes),
            )
            refresh_dashboard(new_df, str(tmp_path))
        assert collect_dashboard() == initial_state
    refresh_dashboard(new_df, str(tmp_path))
    assert len(initial_state) == 4 and all(
        rows != initial_state[name] for name, rows in collect_dashboard().items()
    )
