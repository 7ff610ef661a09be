"""Daily refresh job: run the ingest, load, build and test steps on the tables in a warehouse directory."""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.jobs import batches, ingest, load, models
from candleworks.jobs.quarantine import quarantine_table
from candleworks.operators.joins import lookup_join
from candleworks.quality.suite import SuiteConfig, report_table
from candleworks.schemas import SYMBOL_BUCKETS
from candleworks.scratch import materialize, new_scratch_path
from candleworks.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

STEPS = ("ingest", "load", "build", "test")


class Warehouse:
    """Tables used by the daily refresh. All state is persisted under ``root``; this object is stateless."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_grain: str = "day",
        buckets: int = SYMBOL_BUCKETS,
    ):
        self.raw = batches.raw_table(spark, f"{root}/raw", raw_grain)
        self.quarantine = quarantine_table(spark, f"{root}/quarantine")
        self.landing = batches.landing_table(spark, f"{root}/landing")
        self.staging = models.staging_table(spark, f"{root}/staging")
        self.fact = models.fact_table(spark, f"{root}/fact", buckets)
        self.test_results = report_table(spark, f"{root}/test_results")
        self.progress = HadoopFileSystem(spark, f"{root}/runs")


def refresh(
    warehouse: Warehouse,
    tickers: DataFrame,
    candles: DataFrame,
    run_id: str | None = None,
    pairs: int = ingest.DEFAULT_PAIRS,
    last_step: str = STEPS[-1],
    retry_delay: float = 0,
    tests: SuiteConfig = models.MODEL_TESTS,
) -> dict[str, int]:
    """Run the pipeline steps in order, up to and including ``last_step``.

    Returns the number of rows written by each step. The ``test`` entry is the number of ``tests``
    with errors; test failures do not roll back the tables. A step that raises is retried once after
    ``retry_delay`` seconds. Completed steps are checkpointed, so reusing a ``run_id`` resumes an
    interrupted run. Starting a new run is also safe, because every step skips work already committed.
    """
    run_id = run_id or uuid.uuid4().hex
    test_tables = warehouse.staging, warehouse.fact, warehouse.test_results
    actions = {
        "ingest": lambda: ingest.ingest_market(
            tickers, candles, warehouse.raw, warehouse.quarantine, pairs
        ),
        "load": lambda: load.load_from_raw(warehouse.raw, warehouse.landing),
        "build": lambda: models.build_models(
            warehouse.landing, warehouse.staging, warehouse.fact
        ),
        "test": lambda: models.check_models(*test_tables, tests).failures,
    }
    results = {}
    for step in STEPS[: STEPS.index(last_step) + 1]:
        checkpoint = warehouse.progress.read_note(f"{run_id}/{step}")
        if checkpoint is None:
            checkpoint = {"result": _with_one_retry(step, actions[step], retry_delay)}
            warehouse.progress.write_note(f"{run_id}/{step}", checkpoint)
        results[step] = checkpoint["result"]
    return results


def split_responses_by_day(
    tickers: DataFrame, candles: DataFrame
) -> Iterator[tuple[dt.date, DataFrame, DataFrame]]:
    """Yield the tickers and candles for each run date, oldest first, scanning the backlog only once."""
    run_dates_df = materialize(ingest.get_run_dates(tickers))

    def partition_by_run_date(responses_df: DataFrame) -> DataFrame:
        scratch_path = new_scratch_path(responses_df.sparkSession, "backlog")
        dated_df = lookup_join(responses_df, run_dates_df, ["batch_id"], "inner")
        dated_df.write.partitionBy("run_date").parquet(scratch_path)
        return responses_df.sparkSession.read.schema(dated_df.schema).parquet(
            scratch_path
        )

    partitioned_dfs = partition_by_run_date(tickers), partition_by_run_date(candles)
    for (run_date,) in sorted(run_dates_df.select("run_date").distinct().collect()):
        yield run_date, *(
            df.where(F.col("run_date") == run_date).drop("run_date")
            for df in partitioned_dfs
        )


def _with_one_retry(step: str, action: Callable[[], int], delay: float) -> int:
    try:
        return action()
    except Exception:
        log.exception("Step %s failed; trying once more in %s seconds", step, delay)
    time.sleep(delay)
    return action()
