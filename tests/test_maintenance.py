"""Tests for compaction, repair and version history."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.jobs import batches, ingest, models, versions
from candleworks.jobs.refresh import Warehouse
from candleworks.jobs.repair import repair_warehouse
from candleworks.operators import ordering
from candleworks.plans.warehouse import history
from candleworks.sources.tables import CompactionResult, Table
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows
from tests.test_jobs import CLOSE_COLUMNS, DEC, FEB, JAN, landed, make_responses

VERSION_COLUMNS = ("version_number", "close", "from_batch_id", "to_batch_id")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a helper that runs a job and interrupts it just before it commits to the given table."""
    original_commit = Table.commit

    def run_until_commit(job, table):
        def interrupt_commit(self, *args, **kwargs):
            if self.path == table.path:
                raise KeyboardInterrupt
            original_commit(self, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Table, "commit", interrupt_commit)
            job()

    return run_until_commit


def test_compaction_preserves_rows_batches_and_pinned_snapshot(
    spark, warehouse, stop_before_commit
):
    raw = warehouse.raw
    batch_dfs = [
        landed(spark, ("A", JAN, n, n), ("A", JAN, n, n), ("A", day, n, n))
        for n, day in enumerate((DEC, FEB))
    ]
    for batch_df in batch_dfs:
        raw.append(batch_df)
        raw.pin(ingest.AUDIT_PIN)
    rows_before = [
        collect_sorted_rows(raw.read(pin)) for pin in (None, ingest.AUDIT_PIN)
    ]
    stop_before_commit(raw.compact, raw)
    assert [raw.compact(), raw.compact()] == [
        CompactionResult(4, 3),
        CompactionResult(3, 3),
    ]
    assert [
        collect_sorted_rows(raw.read(pin)) for pin in (None, ingest.AUDIT_PIN)
    ] == rows_before
    assert raw.append(raw.without_stored_batches(batch_dfs[0].union(batch_dfs[1]))) == 0


def test_daily_appends_do_not_rescan_history(spark, monkeypatch):
    rows = [
        ("A", JAN, *[None] * len(schemas.MEASURES), day, dt.datetime(2024, 2, day))
        for day in (1, 2, 3)
    ]
    rows_read = spark.sparkContext.accumulator(0)
    source_rdd = spark.sparkContext.parallelize(rows, 1).map(
        lambda row: rows_read.add(1) or row
    )
    monkeypatch.setattr(
        history,
        "read_input",
        lambda *_: spark.createDataFrame(source_rdd, schemas.HISTORY_SCHEMA),
    )
    assert_rows_equal(
        history.raw_compaction(spark, "unused").groupBy("state").count(),
        [("audit_branch", 1), ("current", 3)],
    )
    # Expect three scans: one to list the batches, one to partition the rows by day, and one to replay all rows.
    assert rows_read.value == 3 * len(rows)


def test_split_by_day_preserves_nulls_duplicates_and_multi_day_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(batches, "DAYS_PER_SCAN", 2)
    loads = [
        (3, "B", FEB, 2),
        (1, " a", dt.date(1, 1, 1), 1),
        (2, None, None, None),
        *[(2, "A", JAN, 1)] * 2,
    ]
    rows = [
        (
            symbol,
            date,
            *[None] * len(schemas.MEASURES),
            batch_id,
            dt.datetime(2024, 2, day, 23, 59),
        )
        for day, symbol, date, batch_id in loads
    ]
    load_date = F.col("loaded_at").cast("date")
    daily_splits = batches.split_by_day(
        make_dataframe(spark, schemas.HISTORY_SCHEMA, rows), load_date
    )
    expected = [(rows[1:2], [1]), (rows[2:], [None, 1]), (rows[:1], [2])]
    for (day_df, batches_df), (expected_rows, expected_batch_ids) in zip(
        daily_splits, expected, strict=True
    ):
        assert_rows_equal(day_df, expected_rows)
        assert_rows_equal(batches_df.select("batch_id"), zip(expected_batch_ids))
    assert list(batches.split_by_day(landed(spark), load_date)) == []


def test_single_day_read_lists_only_matching_partition_directories(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(ingest, "MAX_WRITES_PER_PARTITION", 3)
    for batch_id in range(1, 5):
        ingest.ingest_market(
            *make_responses(spark, batch_id), warehouse.raw, warehouse.quarantine
        )
    read_paths = []
    original_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda self, *paths: read_paths.extend(paths) or original_parquet(self, *paths),
    )
    assert_rows_equal(
        warehouse.raw.read_range(JAN, JAN).groupBy("event_date").count(), [(JAN, 8)]
    )
    assert len(read_paths) == 2 and all(
        path.endswith("event_date=2024-01-31") for path in read_paths
    )


def test_repair_recovers_from_interruptions_and_corrects_fact_table(
    spark, warehouse, stop_before_commit
):
    valid_row = ("A", JAN, 1, 1)
    duplicated_row = ("B", JAN, 2, 2)
    missing_row = ("D", JAN, 4, 4)
    warehouse.raw.append(
        landed(
            spark, valid_row, duplicated_row, ("C", JAN, 3, 3), missing_row, missing_row
        )
    )
    warehouse.landing.append(landed(spark, valid_row, (None, None, 5, 5)))
    unaffected_folders = warehouse.landing.snapshot().folders
    warehouse.landing.append(
        landed(
            spark, duplicated_row, duplicated_row, ("C", JAN, 30, 3), (" c", JAN, 3, 3)
        )
    )
    models.merge_landed(warehouse.landing, warehouse.fact)

    stop_before_commit(lambda: repair_warehouse(warehouse), warehouse.landing)
    assert warehouse.landing.read().count() == 6
    stop_before_commit(lambda: repair_warehouse(warehouse), warehouse.fact)
    repair_warehouse(warehouse)
    repaired_rows = [
        valid_row,
        duplicated_row,
        ("C", JAN, 3, 3),
        missing_row,
        (None, None, 5, 5),
    ]
    assert_rows_equal(
        warehouse.landing.read(),
        collect_sorted_rows(landed(spark, *repaired_rows, missing_row)),
    )
    assert_rows_equal(
        warehouse.fact.read().select(*CLOSE_COLUMNS),
        collect_sorted_rows(landed(spark, *repaired_rows).select(*CLOSE_COLUMNS)),
    )
    assert set(unaffected_folders) < set(warehouse.landing.snapshot().folders)

    tables = warehouse.raw, warehouse.landing, warehouse.fact
    snapshots_before = [table.snapshot() for table in tables]
    assert_rows_equal(
        repair_warehouse(warehouse).groupBy("action").count(),
        [("kept", 4), ("no_source", 1)],
    )
    assert [table.snapshot() for table in tables] == snapshots_before


def test_repair_matches_rows_one_to_one(spark, warehouse):
    row = ("A", JAN, 1, 1)
    null_row = ("A", FEB, None, 1)
    warehouse.raw.append(landed(spark, row, row, row, null_row, ("A", JAN, 1, 2)))
    warehouse.landing.append(landed(spark, row, null_row, null_row, ("A", JAN, 1, 3)))
    assert_rows_equal(
        repair_warehouse(warehouse),
        [(1, "replaced", 2, 1), (2, "loaded", 1, 0), (3, "no_source", 0, 1)],
    )


def test_late_arriving_batch_splits_existing_version(spark, tmp_path):
    table = versions.versions_table(spark, str(tmp_path))
    initial_df = landed(spark, ("A", JAN, 5, 1), ("A", JAN, 5, 3), ("A", JAN, 2, 3))
    late_df = landed(spark, ("A", JAN, None, 2))
    next_day_df = landed(spark, ("A", JAN, 5, 4), ("A", JAN, 6, 5))
    versions.update_versions(table, initial_df, initial_df)
    assert_rows_equal(table.read().select(*VERSION_COLUMNS), [(1, 5.0, 1, None)])
    for _ in range(2):
        versions.update_versions(table, late_df, initial_df.union(late_df))
        assert_rows_equal(
            table.read().select(*VERSION_COLUMNS),
            [(1, 5.0, 1, 2), (2, None, 2, 3), (3, 5.0, 3, None)],
        )
    # In-order batches are applied without reading the history.
    versions.update_versions(table, next_day_df, history=None)
    assert_rows_equal(
        table.read().where("version_number > 2").select(*VERSION_COLUMNS),
        [(3, 5.0, 3, 5), (4, 6.0, 5, None)],
    )


def test_versions_are_independent_of_arrival_order(
    spark, warehouse, tmp_path, small_slices
):
    rng = random.Random(0)
    rows = [
        tuple(map(rng.choice, ("AAAB", [DEC, JAN], [1, 2, None], range(60))))
        for _ in range(200)
    ]
    table = versions.versions_table(spark, f"{tmp_path}/versions")
    for chunk in (rows[:100], rows[100:]):
        warehouse.raw.append(landed(spark, *chunk))
        versions.sync_versions_from_raw(warehouse.raw, table)
    assert_rows_equal(
        table.read(),
        collect_sorted_rows(
            versions.build_version_history(
                landed(spark, *rows).select(schemas.STAGING_SCHEMA.names)
            )
        ),
    )


@pytest.mark.parametrize("copies", [1, 20])
def test_small_and_large_groups_handle_nulls_and_duplicates_consistently(
    spark, small_slices, copies
):
    rows = [
        ("A", JAN, 1, None),
        ("A", JAN, 1, 2),
        (None, JAN, 1, 1),
        (None, JAN, 2, 2),
        ("B", None, 1, 1),
    ]
    rows += [
        ("C", JAN, 1, None),
        ("C", JAN, None, 1),
        ("C", JAN, None, 2),
        ("C", JAN, 1, 2),
        ("C", JAN, 1, 3),
    ]
    versions_df = versions.build_version_history(
        models.build_staging(landed(spark, *rows * copies))
    )
    assert_rows_equal(
        versions_df.select("symbol", *VERSION_COLUMNS, "seen_batch_id"),
        [
            ("A", 1, 1.0, None, None, None),
            (None, 1, 1.0, 1, 2, None),
            (None, 2, 2.0, 2, None, None),
            ("B", 1, 1.0, 1, None, None),
            ("C", 1, 1.0, None, 1, None),
            ("C", 2, None, 1, 2, None),
            ("C", 3, 1.0, 2, None, 3),
        ],
    )


def test_empty_input_produces_no_versions(spark):
    assert_rows_equal(
        versions.build_version_history(models.build_staging(landed(spark))), []
    )


def test_keys_with_many_batches_or_duplicates_are_classified_as_large_groups(
    spark, small_slices
):
    rows = [
        *(("A", JAN, 1, batch_id) for batch_id in range(30)),
        *[(None, JAN, 1, 1)] * 30,
        *[("A", FEB, 1, 1)] * 2,
    ]
    small_groups_df, large_groups_df = ordering.split_by_group_size(
        landed(spark, *rows), schemas.CANDLE_KEY
    )
    assert_rows_equal(
        small_groups_df.groupBy(*schemas.CANDLE_KEY).count(), [("A", FEB, 2)]
    )
    assert_rows_equal(
        large_groups_df.groupBy(*schemas.CANDLE_KEY).count(),
        [("A", JAN, 30), (None, JAN, 30)],
    )
