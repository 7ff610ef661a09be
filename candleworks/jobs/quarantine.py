"""Validate landed responses and quarantine those that cannot be ingested."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.operators.columns import union_all
from candleworks.scratch import materialize
from candleworks.sources import payloads
from candleworks.sources.tables import Table

log = logging.getLogger(__name__)


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected responses from both feeds, with their full payloads and verdicts."""
    return Table(spark, path, schemas.REJECTED_RESPONSES_SCHEMA)


def quarantine_rejected(quarantine: Table, *classified: DataFrame) -> int:
    """Append rejected responses that are not yet quarantined. Inputs must be classified and deduplicated."""
    rejected = [
        responses.where(~payloads.is_accepted()).select(quarantine.schema.names)
        for responses in classified
    ]
    row_count = quarantine.append(
        union_all(rejected).join(quarantine.read(), ["feed", "response_id"], "anti")
    )
    log.info("Set aside %d responses in %s", row_count, quarantine.path)
    return row_count


def validate_responses(
    tickers: DataFrame, candles: DataFrame, quarantine: Table
) -> DataFrame:
    """Classify every response and quarantine the rejected ones.

    Returns one row per feed and response, with its ``copies``, ``verdict`` and ``elements``.
    """
    detail_columns = ["batch_id", "http_status", "verdict", "elements"]
    rejected_payload = F.when(~payloads.is_accepted(), F.col("payload")).alias(
        "payload"
    )
    classified = union_all(
        [
            responses.select("feed", "response_id", *detail_columns, rejected_payload)
            for responses in (
                payloads.classify_tickers(tickers),
                payloads.classify_candles(candles),
            )
        ]
    )
    validation_results = materialize(
        classified.groupBy(*classified.columns).agg(F.count("*").alias("copies"))
    )
    quarantine_rejected(quarantine, validation_results)
    return validation_results.select(
        "feed", "response_id", "batch_id", "copies", "verdict", "elements"
    )
