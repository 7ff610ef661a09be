"""End-to-end tests for the CLI commands, chained as a scheduler would run them."""

from __future__ import annotations

import json
import shutil

import pytest

from candleworks.cli import main
from candleworks.jobs import batches, models
from candleworks.streaming.base import DeduplicationStore
from tests.test_jobs import DEC, FEB, JAN, landed


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0, **options):
        flags = [
            arg
            for name, value in options.items()
            for arg in (f"--{name.replace('_', '-')}", str(value))
        ]
        assert main([*args, *flags], spark) == status
        return json.loads(capsys.readouterr().out)

    return run_command


def test_daily_pipeline_step_by_step(run, dirty_dir, tmp_path):
    raw_path = tmp_path / "raw"
    ingest_options = {"input": dirty_dir, "quarantine": tmp_path / "quarantine"}
    assert run("validate", **ingest_options)["bad_payload"] > 0
    raw_row_count = run("ingest", table=raw_path, pairs=20, **ingest_options)[
        "rows_appended"
    ]
    assert (
        run("export", output=tmp_path / "csv", pairs=20, **ingest_options)["rows_saved"]
        == raw_row_count
        > 0
    )
    assert run("load", source=raw_path, table=tmp_path / "landing") == {
        "rows_loaded": raw_row_count
    }
    fact_row_count = run("build", warehouse=tmp_path)["fact_rows_written"]

    failed_checks = run("test", warehouse=tmp_path, status=1)["failed"]
    assert {check["column_name"] for check in failed_checks} == {"close"}
    assert (
        0
        < run("publish", warehouse=tmp_path, output=tmp_path / "audited")[
            "rows_published"
        ]
        <= fact_row_count
    )
    assert (
        run("dashboard", warehouse=tmp_path, output=tmp_path / "dashboard", year=2025)[
            "market_share"
        ]
        == 10
    )
    assert run("drift", table=raw_path, output=tmp_path / "drift") == {
        "candles_changed": 0
    }

    rerun_summary = run(
        "refresh",
        input=dirty_dir,
        warehouse=tmp_path,
        pairs=20,
        retry_delay=0,
        status=1,
    )
    assert rerun_summary["rows_written"] == {"ingest": 0, "load": 0, "build": 0}
    assert run("unused", table=tmp_path / "staging") == {
        "unused_folders": [f"{tmp_path}/staging/version=1"]
    }


@pytest.mark.parametrize("grain", ["day", "month"])
def test_unused_never_lists_current_or_pinned_raw_data(spark, run, tmp_path, grain):
    raw = batches.raw_table(spark, str(tmp_path), grain)
    for batch_id, day in enumerate((JAN, DEC, FEB)):
        raw.append(landed(spark, ("A", JAN, 1, batch_id), ("A", day, 1, batch_id)))
        raw.pin("audit_branch")
    assert run("unused", table=tmp_path) == {"unused_folders": []}

    january_partition = {
        "day": "event_date=2024-01-31",
        "month": "event_month=2024-01-01",
    }[grain]
    expected_unused = {
        "unused_folders": [
            f"{tmp_path}/version={version}/{january_partition}" for version in (2, 3)
        ]
    }
    assert run("compact", table=tmp_path) == {
        "files_before": 5,
        "files_after": 3,
        **expected_unused,
    }
    assert run("unused", table=tmp_path) == expected_unused


def test_unused_lists_only_superseded_partitions_of_fact_and_dedup_tables(
    spark, run, tmp_path
):
    fact = models.fact_table(spark, f"{tmp_path}/fact")
    dedup_store = DeduplicationStore(spark, f"{tmp_path}/ledger", "id", "time")
    for batch_id, days in enumerate([(DEC, JAN), (JAN,), (FEB,)]):
        batch_df = landed(spark, *(("A", day, 1, batch_id) for day in days))
        models.merge_fact(fact, models.build_staging(batch_df))
        dedup_store.record(
            batch_df.selectExpr(
                "batch_id AS id", "event_date::TIMESTAMP_NTZ AS time", "true AS is_new"
            ),
            None,
        )
    assert run("unused", table=tmp_path / "ledger") == {"unused_folders": []}
    unused_folders = run("unused", table=fact.path)["unused_folders"]
    assert len(unused_folders) == 2 and all(
        "event_year=2024-01-01/symbol_bucket=" in path for path in unused_folders
    )
    assert not any(
        f"{fact.path}/{active_folder}/".startswith(f"{path}/")
        for active_folder in fact.snapshot().folders
        for path in unused_folders
    )


def test_maintenance_and_audit_commands(spark, run, tmp_path):
    raw = batches.raw_table(spark, f"{tmp_path}/raw")
    raw.append(landed(spark, ("A", JAN, 1, 1), ("A", JAN, None, 2)))
    assert run("repair", warehouse=tmp_path) == {"batches": {"loaded": 2}}
    assert [
        run("versions", table=raw.path, output=tmp_path / "versions")["rows_written"]
        for _ in range(2)
    ] == [2, 0]

    checks_path = tmp_path / "checks.json"
    checks_path.write_text('[{"check": "not_null", "column": "close"}]')
    assert run(
        "grade",
        table=raw.path,
        checks=checks_path,
        output=tmp_path / "grades",
        status=1,
    ) == {"failed_checks": 1}
    checks_path.write_text(
        '{"fact": [{"check": "not_null", "column": "close", "severity": "warn"}]}'
    )
    run("build", warehouse=tmp_path)
    assert [
        check["failures"]
        for check in run("test", warehouse=tmp_path, tests=checks_path)["warned"]
    ] == [1]


def test_check_runs_suite_file_against_seed_table(run, tmp_path):
    (tmp_path / "seed.csv").write_text("code\n1\n2\n")
    (tmp_path / "suite.json").write_text(
        '{"codes": [{"check": "unique_combination", "columns": ["code"]}]}'
    )
    assert run(
        "seed",
        source=tmp_path / "seed.csv",
        table=tmp_path / "codes",
        schema="code int",
    ) == {"rows_loaded": 2}
    summary = run(
        "check",
        suite=tmp_path / "suite.json",
        tables=f"codes={tmp_path}/codes",
        output=tmp_path / "report",
    )
    assert summary == {"failed_checks": 0, "failed": []}


def test_nonexistent_warehouse_raises_lookup_error(run, tmp_path):
    with pytest.raises(LookupError, match="never been written"):
        run("test", warehouse=tmp_path / "mistyped")


def test_query_and_stream_commands(run, dirty_dir, tmp_path):
    assert run(
        "query", "market_share", input=dirty_dir, output=tmp_path / "shares"
    ) == {"rows": 10}
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{dirty_dir}/hourly_updates.parquet", tmp_path / "inbox")
    assert (
        run(
            "stream",
            "latest-prices",
            source=tmp_path / "inbox",
            output=tmp_path / "prices",
        )["version"]
        == 1
    )
