"""Plans that load the landing table and build its downstream models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.times import timestamp_literal
from candleworks.jobs import models
from candleworks.jobs.batches import landing_table
from candleworks.jobs.load import load_batches
from candleworks.jobs.publish import AuditedFact
from candleworks.jobs.refresh import Warehouse
from candleworks.scratch import new_scratch_path
from candleworks.sources.inputs import read_input


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load missing raw batches into the landing table and return its rows."""
    landing = landing_table(spark, new_scratch_path(spark, "landing"))
    landing.append(read_input(spark, data_dir, "landing_ohlcv"))
    load_batches(read_input(spark, data_dir, "raw_ohlcv"), landing)
    return landing.read()


def staging_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging table from the landing table and return its rows."""
    staging = models.staging_table(spark, new_scratch_path(spark, "staging"))
    staging.replace(models.build_staging(read_input(spark, data_dir, "landing_ohlcv")))
    return staging.read()


def fact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build of the fact table and return one candle per symbol and date."""
    fact = models.fact_table(spark, new_scratch_path(spark, "fact"))
    models.merge_fact(
        fact, models.build_staging(read_input(spark, data_dir, "landing_ohlcv"))
    )
    return fact.read().select(*models.FACT_COLUMNS)


def fact_upsert(
    spark: SparkSession, data_dir: str, incremental_start: str = "2025-03-06"
) -> DataFrame:
    """Build the fact table, upsert the later loads and return each row with its ``merge_action``."""
    landing_df = read_input(spark, data_dir, "landing_ohlcv")
    is_incremental = F.col("loaded_at") >= timestamp_literal(incremental_start)
    fact = models.fact_table(spark, new_scratch_path(spark, "fact"))
    models.merge_fact(fact, models.build_staging(landing_df.where(~is_incremental)))
    initial_version = fact.snapshot().version
    models.merge_fact(
        fact, models.build_staging(landing_df.where(is_incremental)), force=True
    )
    return fact.read().select(
        *models.FACT_COLUMNS, models.merge_action(initial_version).alias("merge_action")
    )


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging and fact tables and return the results of their not-null tests."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "models"))
    warehouse.staging.replace(
        models.build_staging(read_input(spark, data_dir, "landing_ohlcv"))
    )
    models.merge_fact(warehouse.fact, warehouse.staging.read())
    result = models.check_models(
        warehouse.staging, warehouse.fact, warehouse.test_results
    )
    return result.rows.drop("check_name", "status")


def audited_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest valid version of each candle and return the published rows."""
    fact = AuditedFact(spark, new_scratch_path(spark, "publish"))
    fact.publish(read_input(spark, data_dir, "landing_ohlcv"))
    return fact.published.read()
