"""Repair job: reconcile every batch in the warehouse with the raw table.

The daily load skips any batch that already has rows in the landing table. This job compares the
tables row by row, so it also detects partially loaded, duplicated or corrupted batches.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.jobs import load, models
from candleworks.jobs.refresh import Warehouse
from candleworks.scratch import materialize

log = logging.getLogger(__name__)


def repair_warehouse(warehouse: Warehouse) -> DataFrame:
    """Reload mismatched batches, correct the fact table and return the pre-repair ``compare_batches`` report.

    The raw table is never modified. The landing table is updated in a single commit, which also signals
    a full rebuild to the next build, whether run by this job or the daily refresh. The job is therefore
    safe to rerun after a failure at any point.
    """
    raw_snapshot = warehouse.raw.snapshot()
    landing = warehouse.landing
    source_df = load.to_landing_columns(
        warehouse.raw.read_folders(raw_snapshot.folders)
    )
    report_df = materialize(compare_batches(source_df, landing.read()))
    action_counts = dict(report_df.groupBy("action").count().collect())
    if action_counts.keys() & {"loaded", "replaced"}:
        tokens = [f"{load.RAW_WRITER}/{raw_snapshot.version}"]
        if "replaced" in action_counts:
            tokens.append(f"{models.REPAIR_WRITER}/{landing.snapshot().version + 1}")
        mismatched_batches_df = report_df.where(
            F.col("action").isin("loaded", "replaced")
        ).select("batch_id")
        landing.replace_batches(mismatched_batches_df, source_df, tokens)
    models.merge_landed(landing, warehouse.fact)
    log.info("Batches of %s by action: %s", landing.path, action_counts)
    return report_df


def compare_batches(raw_df: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Count each batch's missing and surplus landing rows relative to raw, and determine its repair ``action``.

    Rows are matched one to one, so duplicates count. The action is 'no_source' if the batch exists only
    in landing, 'loaded' if it exists only in raw, 'kept' if both sides match, and 'replaced' otherwise.
    """
    union_df = raw_df.withColumn("_is_raw", F.lit(True)).unionByName(
        landing_df.withColumn("_is_raw", F.lit(False))
    )
    row_counts_df = union_df.groupBy(*schemas.HISTORY_SCHEMA.names).agg(
        F.count_if("_is_raw").alias("_raw"),
        F.count_if(~F.col("_is_raw")).alias("_landed"),
    )
    count_diff = F.col("_raw") - F.col("_landed")
    missing, surplus = (
        F.sum(F.greatest(diff, F.lit(0))) for diff in (count_diff, -count_diff)
    )
    action = (
        F.when(F.sum("_raw") == 0, "no_source")
        .when(F.sum("_landed") == 0, "loaded")
        .when(missing + surplus == 0, "kept")
        .otherwise("replaced")
    )
    return row_counts_df.groupBy("batch_id").agg(
        action.alias("action"),
        missing.alias("missing_rows"),
        surplus.alias("surplus_rows"),
    )
