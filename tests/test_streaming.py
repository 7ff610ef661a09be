"""Test streaming jobs with late and duplicate rows and a simulated crash after each commit."""

from __future__ import annotations

import datetime as dt
import json
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candleworks import schemas
from candleworks.jobs import load, models
from candleworks.sources.tables import Table
from candleworks.streaming.base import DeduplicationStore
from candleworks.streaming.monitoring import FeedSessions, QualityMonitor
from candleworks.streaming.prices import DailyCandles, LatestPrices
from candleworks.streaming.warehouse import CandleIngest, FactUpsert, WarehouseRefresh
from tests.dirty_tables import epoch_ms, make_payload_candle
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_dataframe,
    physical_plan,
)

DAY = dt.date(2025, 3, 9)
MAX_RESTARTS = 5


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that runs a job on two batches, crashing and restarting it after each commit in the second."""
    original_commit = Table.commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("planned stop")

    def run_job(job_type, first_batch, second_batch):
        def write_input_file(filename, rows):
            pq.write_table(
                make_arrow_table(job_type.source_schema, rows), source_dir / filename
            )

        source_dir = tmp_path / "inbox"
        job_dir = str(tmp_path / "job")
        source_dir.mkdir()
        write_input_file("first.parquet", first_batch)
        job_type(spark, job_dir).catch_up(str(source_dir))
        write_input_file("second.parquet", second_batch)
        monkeypatch.setattr(Table, "commit", commit_and_crash)
        for restarts in range(MAX_RESTARTS + 1):
            job = job_type(spark, job_dir)
            try:
                job.catch_up(str(source_dir))
            except StreamingQueryException as exc:
                assert "planned stop" in str(exc)
            else:
                assert restarts > 0
                return job
        raise AssertionError("The job keeps repeating a write")

    return run_job


def at(minutes):
    return dt.datetime(2025, 3, 9) + dt.timedelta(minutes=minutes)


def update(update_id, minute, close=1.0, **overrides):
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    timestamps = {
        "open_time": at(minute // 60 * 60),
        "event_ms": epoch_ms(at(minute)),
        "received_at": at(minute),
    }
    return {
        "update_id": update_id,
        "symbol": "A",
        "volume": 2.0,
        **prices,
        **timestamps,
        **overrides,
    }


def make_response(response_id, status=200):
    # The payload is synthetic test data. All responses share the same batch_id.
    payload = json.dumps([make_payload_candle(DAY, response_id)] * 2)
    metadata = {
        "batch_id": 1,
        "symbol": "A",
        "fetched_at": at(0),
        "http_status": status,
    }
    return {"response_id": response_id, "payload": payload, **metadata}


def test_candle_ingest_processes_each_response_exactly_once(deliver):
    first_batch = [make_response(1), make_response(1), make_response(2, 503)]
    job = deliver(
        CandleIngest,
        first_batch,
        [*first_batch, make_response(3), make_response(4, None)],
    )
    assert_rows_equal(
        job.table.read().select("response_id", "event_date", "close"),
        [(1, DAY, 1.0), (3, DAY, 3.0)] * 2,
    )
    assert_rows_equal(
        job.quarantine.read().select("response_id", "verdict"),
        [(2, "http_error"), (4, "http_error")],
    )
    assert (
        list(job.table.snapshot().progress.values()) == ["1"]
        and "None" not in job.table.snapshot().progress
    )


def test_warehouse_refresh_processes_split_batch_exactly_once(deliver):
    warehouse = deliver(
        WarehouseRefresh,
        [make_response(1)],
        [make_response(1), make_response(2), make_response(3, 503)],
    ).warehouse
    for table in (warehouse.raw, warehouse.landing):
        assert_rows_equal(table.read().select("close"), zip([1.0, 1.0, 2.0, 2.0]))
    assert_rows_equal(warehouse.fact.read().select("close"), [(2.0,)])
    assert warehouse.raw.read("audit_branch").count() == 2


def test_warehouse_supports_interleaved_streaming_and_batch_writes(spark, tmp_path):
    ingest_job = CandleIngest(spark, str(tmp_path))
    upsert_job = FactUpsert(spark, str(tmp_path))
    warehouse = ingest_job.warehouse
    loaded_counts = []
    for i in (1, 2):
        ingest_job.absorb(
            make_dataframe(spark, schemas.CANDLE_RESPONSES_SCHEMA, [make_response(i)]),
            f"ingest/{i}",
        )
        warehouse.raw.compact()
        loaded_counts += [
            load.load_from_raw(warehouse.raw, warehouse.landing) for _ in range(2)
        ]
        upsert_job.absorb(
            make_dataframe(
                spark, schemas.STAGING_SCHEMA, [{"symbol": f"B{i}", "close": 9.0}]
            ),
            f"upsert/{i}",
        )
        models.build_models(warehouse.landing, warehouse.staging, warehouse.fact)
    assert loaded_counts == [2, 0, 2, 0]
    assert_rows_equal(
        warehouse.staging.read().select("close"), zip([1.0, 1.0, 2.0, 2.0])
    )
    assert_rows_equal(
        warehouse.fact.read().select("symbol", "close"),
        [("A", 2.0), ("B1", 9.0), ("B2", 9.0)],
    )


def test_load_scans_new_rows_once_without_reading_landing_table(
    spark, tmp_path, monkeypatch
):
    ingest_job = CandleIngest(spark, str(tmp_path))
    raw = ingest_job.warehouse.raw
    landing = ingest_job.warehouse.landing
    for method in ("draft", "read_folders"):
        monkeypatch.setattr(landing, method, Mock(wraps=getattr(landing, method)))
    raw.append(
        make_dataframe(
            spark,
            schemas.HISTORY_SCHEMA,
            [{"symbol": "A", "event_date": DAY, "batch_id": 7}],
        )
    )
    assert load.load_from_raw(raw, landing) == 1
    ingest_job.absorb(
        make_dataframe(spark, schemas.CANDLE_RESPONSES_SCHEMA, [make_response(1)]),
        "ingest/1",
    )
    assert [load.load_from_raw(raw, landing) for _ in range(2)] == [2, 0]
    assert [
        physical_plan(call.args[0]).count("FileScan")
        for call in landing.draft.call_args_list
    ] == [1, 1]
    landing.read_folders.assert_not_called()
    assert_rows_equal(landing.batches(), [(7, None, 1), (1, None, 2)])


@pytest.mark.parametrize("compacted", [False, True])
def test_load_of_batch_and_streamed_rows_preserves_null_batch_ids_and_duplicates(
    spark, tmp_path, compacted
):
    def make_history(*batch_ids):
        return make_dataframe(
            spark,
            schemas.HISTORY_SCHEMA,
            [
                {"symbol": "A", "event_date": DAY, "batch_id": batch_id}
                for batch_id in batch_ids
            ],
        )

    ingest_job = CandleIngest(spark, str(tmp_path))
    raw = ingest_job.warehouse.raw
    landing = ingest_job.warehouse.landing
    assert load.load_from_raw(raw, landing) == 0
    raw.append(make_history(None, None, 1))
    assert load.load_from_raw(raw, landing) == 3
    raw.append(make_history(None, 1, 2, 2))
    ingest_job.absorb(
        make_dataframe(spark, schemas.CANDLE_RESPONSES_SCHEMA, [make_response(1)]),
        "ingest/1",
    )
    if compacted:
        raw.compact()
    assert [load.load_from_raw(raw, landing) for _ in range(2)] == [4, 0]
    assert_rows_equal(
        landing.read().groupBy("batch_id").count(), [(None, 2), (1, 3), (2, 2)]
    )
    assert_rows_equal(landing.batches().select("batch_id"), zip([None, 1, 1, 2]))


def test_deduplication_store_collects_days_and_hours_in_single_pass(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def make_instrumented_df(*rows):
        rdd = spark.sparkContext.parallelize(rows, 1).map(
            lambda row: rows_read.add(1) or row
        )
        return spark.createDataFrame(rdd, "id long, time timestamp_ntz")

    store = DeduplicationStore(spark, str(tmp_path), "id", "time")
    first_batch = [(1, at(150)), (2, None)]
    messages_df = store.look_up(make_instrumented_df(*first_batch))
    assert rows_read.value == 0
    store.record(messages_df, "feed/0")
    rows_read.value = 0
    messages_df = store.look_up(
        make_instrumented_df(*first_batch, (2, None), (3, at(1500)))
    )
    assert rows_read.value == 4
    assert_rows_equal(
        messages_df.select("id", "copies", "is_new"),
        [(1, 1, False), (2, 2, False), (3, 1, True)],
    )
    assert_rows_equal(store.look_up(make_instrumented_df()), [])


@pytest.mark.parametrize(
    ("job_type", "state"), [(FeedSessions, "table"), (DailyCandles, "hours")]
)
def test_single_message_rewrites_only_affected_partition(
    spark, tmp_path, job_type, state
):
    job = job_type(spark, str(tmp_path))
    table = getattr(job, state)
    initial_updates = [
        update(2 * n + day, 600 + 1440 * day, symbol=f"S{n}")
        for n in range(64)
        for day in (0, 1)
    ]
    job.absorb(
        job.prepare(make_dataframe(spark, job.source_schema, initial_updates)), "feed/0"
    )
    initial_snapshot = table.snapshot()
    job.absorb(
        job.prepare(
            make_dataframe(spark, job.source_schema, [update(999, 2050, symbol="S7")])
        ),
        "feed/1",
    )
    assert len(set(table.snapshot().folders) - set(initial_snapshot.folders)) == 1
    assert table.read_between(initial_snapshot, table.snapshot()).count() <= 8
    assert table.read().count() == 128


def test_late_update_merges_sessions_ending_on_other_days(deliver):
    first_batch = [
        update(1, -10),
        *(update(2 + step, 170 + 90 * step) for step in range(20)),
    ]
    assert_rows_equal(
        deliver(FeedSessions, first_batch, [update(99, 80)]).table.read(),
        [("A", at(-10), at(1880), 22)],
    )


def test_late_row_does_not_overwrite_newer_fact(deliver):
    def make_row(symbol, batch_id):
        return {"symbol": symbol, "event_date": DAY, "batch_id": batch_id}

    job = deliver(
        FactUpsert,
        [make_row("A", 5), make_row(None, 5)],
        [make_row("A", 4), make_row(None, 6), make_row("B", 1)],
    )
    assert_rows_equal(
        job.table.read().select("symbol", "batch_id"), [("A", 5), (None, 6), ("B", 1)]
    )


def test_late_update_affects_high_and_low_but_not_latest_price(deliver):
    first_batch = [update(1, 30, 5.0), update(2, 0, 7.0, symbol="B")]
    job = deliver(
        LatestPrices,
        first_batch,
        [update(3, 10, 9.0), update(4, 50, None), update(5, 50, symbol=None)],
    )
    assert_rows_equal(
        job.table.read().drop("event_ms"),
        [("A", 1, 5.0, 9.0, 5.0), ("B", 2, 7.0, 7.0, 7.0)],
    )


def test_daily_candles_use_latest_revision_per_hour(deliver):
    first_batch = [
        update(1, 10, 9.0),
        update(2, 70, 4.0, is_final=True),
        update(3, 0, symbol="B"),
    ]
    job = deliver(
        DailyCandles,
        first_batch,
        [update(4, 10, 3.0), update(5, 65, 99.0), first_batch[0]],
    )
    daily_df = job.table.read().select(
        "symbol",
        "event_date",
        "hours",
        "final_hours",
        "open",
        "high",
        "close",
        "volume",
    )
    assert_rows_equal(
        daily_df,
        [("A", DAY, 2, 1, 3.0, 4.0, 4.0, 4.0), ("B", DAY, 1, 0, 1.0, 1.0, 1.0, 2.0)],
    )


def test_quality_monitor_includes_duplicates_only_in_row_count(deliver):
    first_batch = [update(1, 120, volume=-1.0), update(2, 120, received_at=at(130))]
    late_update = update(3, 0, symbol=None, high=0.0, received_at=at(179))
    job = deliver(
        QualityMonitor,
        first_batch,
        [first_batch[0], late_update, late_update, update(4, 0, event_ms=None)],
    )
    assert_rows_equal(
        job.table.read(), [(at(120), 5, 3, 1, 1, 1, 1), (at(0), 1, 1, 0, 0, 0, 0)]
    )


def test_late_update_merges_two_sessions(deliver):
    first_batch = [update(1, 0), update(2, 180), update(3, 271)]
    job = deliver(
        FeedSessions,
        first_batch,
        [update(4, 90), first_batch[0], update(5, 90, event_ms=None)],
    )
    assert_rows_equal(
        job.table.read(), [("A", at(0), at(180), 3), ("A", at(271), at(271), 1)]
    )
