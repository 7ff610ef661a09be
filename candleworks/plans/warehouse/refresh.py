"""End-to-end plans for the daily warehouse refresh."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.jobs.models import FACT_COLUMNS, merge_landed
from candleworks.jobs.refresh import Warehouse, refresh, split_responses_by_day
from candleworks.jobs.repair import repair_warehouse
from candleworks.scratch import new_scratch_path
from candleworks.sources.inputs import read_input, read_responses

RUN_REPORT_SCHEMA = "run_date date, rows_ingested bigint, raw_rows bigint, landing_rows bigint, fact_rows bigint"


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a warehouse with existing raw and landing data, refresh it once and return the fact table."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.raw.append(read_input(spark, data_dir, "raw_ohlcv"))
    warehouse.landing.append(read_input(spark, data_dir, "landing_ohlcv"))
    refresh(warehouse, *read_responses(spark, data_dir))
    return warehouse.fact.read().select(*FACT_COLUMNS)


def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new warehouse day by day and report the table row counts after each run.

    To test recovery, the last run stops after its raw append and resumes from persisted state only.
    """
    open_warehouse = partial(
        Warehouse, spark, new_scratch_path(spark, "warehouse"), raw_grain="month"
    )
    daily_responses = list(split_responses_by_day(*read_responses(spark, data_dir)))
    report_rows = []
    for run_date, tickers_df, candles_df in daily_responses:
        if run_date == daily_responses[-1][0]:
            refresh(
                open_warehouse(),
                tickers_df,
                candles_df,
                run_id=str(run_date),
                last_step="ingest",
            )
        warehouse = open_warehouse()
        results = refresh(warehouse, tickers_df, candles_df, run_id=str(run_date))
        row_counts = [
            table.read().count()
            for table in (warehouse.raw, warehouse.landing, warehouse.fact)
        ]
        report_rows.append((run_date, results["ingest"], *row_counts))
    return spark.createDataFrame(report_rows, RUN_REPORT_SCHEMA)


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the warehouse and report the findings, actions and resulting row counts for each batch."""
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), raw_grain="month"
    )
    warehouse.raw.append(read_input(spark, data_dir, "raw_ohlcv"))
    warehouse.landing.append(read_input(spark, data_dir, "landing_ohlcv"))
    merge_landed(warehouse.landing, warehouse.fact)
    report_df = repair_warehouse(warehouse)
    for count_column, table in (
        ("landing_rows", warehouse.landing),
        ("fact_rows", warehouse.fact),
    ):
        counts_df = (
            table.read().groupBy("batch_id").agg(F.count("*").alias(count_column))
        )
        report_df = report_df.join(counts_df, "batch_id", "left").fillna(
            {count_column: 0}
        )
    return report_df
