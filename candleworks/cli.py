"""The command line. Each command prints a JSON summary, and exits with 1 if a check failed."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from candleworks.analytics.audits import drift
from candleworks.analytics.visuals import Slicer
from candleworks.jobs import batches, ingest, load, models, refresh, versions
from candleworks.jobs.dashboard import refresh_dashboard
from candleworks.jobs.publish import AuditedFact, AuditFailed
from candleworks.jobs.quarantine import quarantine_table, validate_responses
from candleworks.jobs.repair import repair_warehouse
from candleworks.plans.catalog import discover_queries
from candleworks.quality.suite import (
    SuiteConfig,
    Outcome,
    run_grouped_checks,
    report_table,
    run_suite,
)
from candleworks.schemas import SYMBOL_BUCKETS
from candleworks.session import build_session
from candleworks.sources.csv_files import load_seed
from candleworks.sources.inputs import read_responses
from candleworks.sources.tables import Table, read_path
from candleworks.streaming.base import MAX_FILES_PER_TRIGGER
from candleworks.streaming.monitoring import FeedSessions, QualityMonitor
from candleworks.streaming.prices import STATE_PARTITIONS, DailyCandles, LatestPrices
from candleworks.streaming.warehouse import CandleIngest, FactUpsert, WarehouseRefresh

Arguments = argparse.Namespace

STREAM_JOBS = {
    "candle-ingest": CandleIngest,
    "fact-upsert": FactUpsert,
    "warehouse-refresh": WarehouseRefresh,
    "latest-prices": LatestPrices,
    "daily-candles": DailyCandles,
    "quality-monitor": QualityMonitor,
    "feed-sessions": FeedSessions,
}
PATH_OPTIONS = {
    "input": "folder with the input tables",
    "warehouse": "folder with the warehouse's tables",
    "table": "location of the table",
    "quarantine": "location of the table of rejected responses",
    "source": "location of the data to load",
    "output": "where to write",
}
RETRY_DELAY_SECONDS = 300


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candleworks").setLevel(logging.INFO)
    summary = arguments.run(spark or build_session(), arguments)
    print(json.dumps(summary, default=str))
    return 1 if summary.get("failed_checks") else 0


def _ingest(spark: SparkSession, args: Arguments) -> dict:
    """Append the candles of each new batch's top pairs to a raw table."""
    tables = batches.raw_table(spark, args.table, args.raw_grain), quarantine_table(
        spark, args.quarantine
    )
    return {
        "rows_appended": ingest.ingest_market(
            *read_responses(spark, args.input), *tables, args.pairs
        )
    }


def _export(spark: SparkSession, args: Arguments) -> dict:
    """Export the candles of each batch's top pairs as CSV."""
    export = ingest.export_table(spark, args.output)
    quarantine = quarantine_table(spark, args.quarantine)
    saved = ingest.export_candles(
        *read_responses(spark, args.input), export, quarantine, args.pairs
    )
    return {"rows_saved": saved, "folder": export.folder}


def _validate(spark: SparkSession, args: Arguments) -> dict:
    """Classify all landed responses and quarantine the rejected ones."""
    verdicts = validate_responses(
        *read_responses(spark, args.input), quarantine_table(spark, args.quarantine)
    )
    return dict(sorted(verdicts.groupBy("verdict").count().collect()))


def _load(spark: SparkSession, args: Arguments) -> dict:
    """Load the batches that a landing table lacks from a raw table or Parquet data."""
    if args.in_catalog:
        return {
            "rows_loaded": load.load_into_catalog(
                read_path(spark, args.source), args.table
            )
        }
    raw = batches.raw_table(spark, args.source)
    landing = batches.landing_table(spark, args.table)
    if raw.snapshot().layout == raw.partition_by:
        return {"rows_loaded": load.load_from_raw(raw, landing)}
    return {"rows_loaded": load.load_batches(read_path(spark, args.source), landing)}


def _seed(spark: SparkSession, args: Arguments) -> dict:
    """Replace a lookup table with a CSV file."""
    return {
        "rows_loaded": load_seed(
            args.source, Table(spark, args.table, StructType.fromDDL(args.schema))
        )
    }


def _build(spark: SparkSession, args: Arguments) -> dict:
    """Rebuild the staging table and merge new loads into the fact table."""
    warehouse = refresh.Warehouse(spark, args.warehouse, buckets=args.buckets)
    written = models.build_models(
        warehouse.landing.existing(), warehouse.staging, warehouse.fact
    )
    return {"fact_rows_written": written}


def _test(spark: SparkSession, args: Arguments) -> dict:
    """Run the tests on the staging and fact tables."""
    warehouse = refresh.Warehouse(spark, args.warehouse)
    return _summarize_checks(
        models.check_models(
            warehouse.staging, warehouse.fact, warehouse.test_results, args.tests
        )
    )


def _refresh(spark: SparkSession, args: Arguments) -> dict:
    """Run the daily job: ingest, load, build and test."""
    results = refresh.refresh(
        refresh.Warehouse(spark, args.warehouse, args.raw_grain, args.buckets),
        *read_responses(spark, args.input),
        run_id=args.run_id,
        pairs=args.pairs,
        last_step=args.last_step,
        retry_delay=args.retry_delay,
        tests=args.tests,
    )
    return {"failed_checks": results.pop("test", 0), "rows_written": results}


def _repair(spark: SparkSession, args: Arguments) -> dict:
    """Reload the batches whose warehouse copy differs from the raw table, and correct the fact table."""
    warehouse = refresh.Warehouse(spark, args.warehouse)
    warehouse.raw.existing()
    return {
        "batches": dict(
            sorted(repair_warehouse(warehouse).groupBy("action").count().collect())
        )
    }


def _compact(spark: SparkSession, args: Arguments) -> dict:
    """Store each date of a raw table together, and list the folders that are then unused."""
    raw = batches.raw_table(spark, args.table).existing()
    return {**dataclasses.asdict(raw.compact()), "unused_folders": raw.unused_folders()}


def _versions(spark: SparkSession, args: Arguments) -> dict:
    """Bring the history of all candle versions up to date with a raw table."""
    raw = batches.raw_table(spark, args.table).existing()
    return {
        "rows_written": versions.sync_versions_from_raw(
            raw, versions.versions_table(spark, args.output, args.buckets)
        )
    }


def _publish(spark: SparkSession, args: Arguments) -> dict:
    """Publish each candle's latest sound version, if the candidate passes its tests."""
    landed = refresh.Warehouse(spark, args.warehouse).landing.existing().read()
    try:
        return {"rows_published": AuditedFact(spark, args.output).publish(landed)}
    except AuditFailed as failure:
        return _summarize_checks(failure.audit)


def _drift(spark: SparkSession, args: Arguments) -> dict:
    """Store the candles of a raw table that were added or restated since its audit pin."""
    raw = batches.raw_table(spark, args.table)
    changes = drift(
        raw.read(ingest.AUDIT_PIN),
        raw.read_between(raw.pinned(ingest.AUDIT_PIN), raw.snapshot()),
    )
    return {
        "candles_changed": Table(spark, args.output, changes.schema).replace(changes)
    }


def _dashboard(spark: SparkSession, args: Arguments) -> dict:
    """Store the data of the four dashboard visuals."""
    slicer = Slicer(args.year, args.month, args.symbol, args.start, args.end)
    candles = refresh.Warehouse(spark, args.warehouse).fact.existing().read()
    stored = refresh_dashboard(candles, args.output, slicer)
    return {name: rows.count() for name, rows in stored.items()}


def _check(spark: SparkSession, args: Arguments) -> dict:
    """Run the suite of checks that a JSON file declares."""
    locations = (entry.split("=", 1) for entry in args.tables)
    tables = {name: read_path(spark, path) for name, path in locations}
    return _summarize_checks(
        run_suite(tables, args.suite, report_table(spark, args.output))
    )


def _grade(spark: SparkSession, args: Arguments) -> dict:
    """Run the list of checks that a JSON file declares on each batch, or other group, of a table."""
    return {
        "failed_checks": run_grouped_checks(
            read_path(spark, args.table), args.by, args.checks, args.output
        ).failures
    }


def _stream(spark: SparkSession, args: Arguments) -> dict:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    kind = STREAM_JOBS[args.job]
    sizes = {"buckets": args.buckets, "state_partitions": args.state_partitions}
    job = kind(
        spark,
        args.output,
        **{
            name: sizes[name]
            for name in sizes.keys() & inspect.signature(kind).parameters
        },
    )
    job.start(
        job.read_inbox(args.source, args.files_per_increment), args.every
    ).awaitTermination()
    return {"table": job.table.path, "version": job.table.snapshot().version}


def _query(spark: SparkSession, args: Arguments) -> dict:
    """Run a ready-made query and write its result to a new Parquet folder."""
    discover_queries()[args.name](spark, args.input).write.parquet(args.output)
    return {"rows": spark.read.parquet(args.output).count()}


def _unused(spark: SparkSession, args: Arguments) -> dict:
    """List the folders of a table that a retention policy may remove."""
    return {
        "unused_folders": Table(spark, args.table, StructType())
        .existing()
        .unused_folders()
    }


def _summarize_checks(outcome: Outcome) -> dict:
    found = [row.asDict() for row in outcome.rows.drop("passed").collect()]
    failed, warned = (
        [check for check in found if check["status"] == status]
        for status in ("error", "warn")
    )
    return {
        "failed_checks": outcome.failures,
        "failed": failed,
        **({"warned": warned} if warned else {}),
    }


def _json_file(path: str) -> SuiteConfig:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _location(text: str) -> str:
    return text.rstrip("/")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candleworks", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *paths: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for path in paths:
            options.add_argument(
                f"--{path}", required=True, type=_location, help=PATH_OPTIONS[path]
            )
        return options

    command(_validate, "input", "quarantine")
    ingesting = command(_ingest, "input", "table", "quarantine")
    exporting = command(_export, "input", "output", "quarantine")
    loading = command(_load, "source", "table")
    loading.add_argument(
        "--in-catalog", action="store_true", help="--table names a catalog table"
    )
    building = command(_build, "warehouse")
    testing = command(_test, "warehouse")

    daily = command(_refresh, "input", "warehouse")
    daily.add_argument(
        "--run-id", help="give the same id again to resume a stopped run"
    )
    daily.add_argument("--last-step", choices=refresh.STEPS, default=refresh.STEPS[-1])
    daily.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, help="in seconds"
    )
    for options in (ingesting, exporting, daily):
        options.add_argument(
            "--pairs",
            type=int,
            default=ingest.DEFAULT_PAIRS,
            help="pairs to take per batch",
        )
    for options in (ingesting, daily):
        options.add_argument(
            "--raw-grain",
            choices=batches.RAW_LAYOUTS,
            default="day",
            help="of a new raw table",
        )
    for options in (testing, daily):
        options.add_argument(
            "--tests",
            type=_json_file,
            default=models.MODEL_TESTS,
            help="JSON file with a suite",
        )
    command(_drift, "table", "output")
    command(_repair, "warehouse")
    command(_compact, "table")

    dashboard = command(_dashboard, "warehouse", "output")
    for slicer, kind in (("--year", int), ("--month", int), ("--symbol", str)):
        dashboard.add_argument(slicer, type=kind, nargs="+", default=())
    for bound in ("--start", "--end"):
        dashboard.add_argument(
            bound, type=dt.date.fromisoformat, help="ISO date, included"
        )

    check = command(_check, "output")
    check.add_argument(
        "--suite", type=_json_file, required=True, help="JSON file with the declaration"
    )
    check.add_argument("--tables", nargs="+", required=True, metavar="NAME=LOCATION")

    grade = command(_grade, "table", "output")
    grade.add_argument(
        "--checks",
        type=_json_file,
        required=True,
        help="JSON file with a list of checks",
    )
    grade.add_argument("--by", nargs="+", default=["batch_id"], metavar="COLUMN")

    stream = command(_stream, "source", "output")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    stream.add_argument(
        "--files-per-increment", type=int, default=MAX_FILES_PER_TRIGGER
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        default=STATE_PARTITIONS,
        help="of a new price board",
    )
    for options in (building, daily, stream, command(_versions, "table", "output")):
        options.add_argument(
            "--buckets",
            type=int,
            default=SYMBOL_BUCKETS,
            help="symbol buckets of new tables",
        )

    query = command(_query, "input", "output")
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:26}{run.__doc__.splitlines()[0]}"
        for name, run in discover_queries().items()
    )

    command(_seed, "source", "table").add_argument(
        "--schema", required=True, help="such as 'name string'"
    )
    command(_publish, "warehouse", "output")
    command(_unused, "table")
    return parser
