"""Ingest and export the daily candles of each batch's most traded pairs.

Collectors poll repeatedly, so responses are deduplicated to the latest accepted ticker per batch
and the latest accepted candle response per batch and pair.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.functions import times
from candleworks.functions.core import record
from candleworks.jobs.batches import MAX_WRITES_PER_PARTITION, HistoryTable
from candleworks.jobs.quarantine import quarantine_rejected
from candleworks.operators.candles import with_event_date
from candleworks.operators.joins import lookup_join
from candleworks.operators.ranking import deduplicate
from candleworks.scratch import materialize
from candleworks.sources import payloads
from candleworks.sources.csv_files import CsvExport
from candleworks.sources.tables import Table

log = logging.getLogger(__name__)

AUDIT_PIN = "audit_branch"
DEFAULT_PAIRS = 50
QUOTE_ASSET = "USDT"
EXPORT_SCHEMA = schemas.struct(**schemas.PAYLOAD_CANDLE_TYPES, symbol=schemas.STRING)


def ingest_market(
    tickers: DataFrame,
    candles: DataFrame,
    raw: HistoryTable,
    quarantine: Table,
    pairs: int = DEFAULT_PAIRS,
) -> int:
    """Append the selected candles of all new batches to the raw table and return the appended row count.

    The first non-empty snapshot is pinned for audits.
    """
    tickers, candles = map(raw.without_stored_batches, (tickers, candles))
    responses = select_responses(tickers, candles, quarantine, pairs)
    row_count = append_responses(
        raw, responses.select("symbol", "batch_id", "payload", "elements")
    )
    log.info("Appended %d rows to %s", row_count, raw.path)
    return row_count


def append_responses(
    raw: HistoryTable, responses: DataFrame, token: str | None = None
) -> int:
    """Parse and append candles from accepted responses, keeping response columns in the raw schema.

    Partitions that span too many writes are compacted, which limits the number of folders that
    readers have to list.
    """
    candles = payloads.parse_candles(
        responses, *(name for name in responses.columns if name in raw.schema.names)
    )
    rows = with_event_date(candles).withColumn("loaded_at", times.now())
    row_count = raw.append(rows, token, batches=responses.where("elements > 0"))
    if raw.snapshot().version:
        raw.pin(AUDIT_PIN)
    raw.gather(MAX_WRITES_PER_PARTITION)
    return row_count


def export_table(spark: SparkSession, path: str) -> CsvExport:
    """Return the CSV export, which holds each candle's twelve payload fields and its symbol."""
    return CsvExport(spark, path, EXPORT_SCHEMA)


def export_candles(
    tickers: DataFrame,
    candles: DataFrame,
    export: CsvExport,
    quarantine: Table,
    pairs: int = DEFAULT_PAIRS,
) -> int:
    """Overwrite the export with the selected candles of all batches and return the row count."""
    row_count = export.replace(
        payloads.parse_candles(
            select_responses(tickers, candles, quarantine, pairs), "symbol"
        )
    )
    log.info("Saved %d rows to %s", row_count, export.folder)
    return row_count


def select_responses(
    tickers: DataFrame, candles: DataFrame, quarantine: Table, pairs: int
) -> DataFrame:
    """Return the latest accepted candle response per batch and top pair, and quarantine rejected responses."""
    keys = ["batch_id", "symbol"]
    tickers = materialize(_deduplicate_tickers(tickers))
    symbols = F.explode(
        F.array_distinct(_rank_top_pairs(pairs)["entry"]["symbol"])
    ).alias("symbol")
    top_pairs = tickers.select("batch_id", symbols, F.lit(True).alias("_wanted"))
    # Drop accepted payloads for other pairs before any payload is shuffled or materialized.
    flagged = lookup_join(payloads.classify_candles(candles), top_pairs, keys)
    candles = materialize(
        _deduplicate_responses(
            flagged.where(F.col("_wanted") | ~payloads.is_accepted()), *keys
        )
    )
    quarantine_rejected(quarantine, tickers, candles)
    return candles.where(payloads.is_accepted())


def get_top_pairs(tickers: DataFrame, pairs: int = DEFAULT_PAIRS) -> DataFrame:
    """Return each batch's most traded USDT pairs, with their rank (``place``) and ``quote_volume``."""
    ranked = _deduplicate_tickers(tickers).select(
        "batch_id", F.posexplode(_rank_top_pairs(pairs)).alias("_index", "_leader")
    )
    return ranked.select(
        "batch_id", (F.col("_index") + 1).alias("place"), "_leader.entry.*"
    )


def get_run_dates(tickers: DataFrame) -> DataFrame:
    """Return each usable ``batch_id`` with its ``run_date``, the fetch date of its latest accepted ticker."""
    latest_tickers = _deduplicate_tickers(tickers).where(payloads.is_accepted())
    return latest_tickers.select(
        "batch_id", F.col("fetched_at").cast("date").alias("run_date")
    )


def _deduplicate_responses(classified: DataFrame, *keys: str) -> DataFrame:
    """Keep the latest accepted response per key and one copy of every rejected response."""
    rejected_id = F.when(~payloads.is_accepted(), F.col("response_id"))
    return deduplicate(classified, [*keys, rejected_id], [F.desc("response_id")])


def _deduplicate_tickers(tickers: DataFrame) -> DataFrame:
    # Accepted tickers are already parsed, so drop their much larger raw payloads before the shuffle.
    rejected_payload = F.when(~payloads.is_accepted(), F.col("payload"))
    return _deduplicate_responses(
        payloads.classify_tickers(tickers).withColumn("payload", rejected_payload),
        "batch_id",
    )


def _rank_top_pairs(pairs: int) -> Column:
    """Return the top USDT pairs by quote volume within each ticker's array. Ties keep their payload order."""
    if pairs < 1:
        raise ValueError(f"The number of pairs must be positive, not {pairs}")
    quote_asset_pairs = F.filter(
        "entries", lambda entry: entry.symbol.endswith(QUOTE_ASSET)
    )
    sortable = F.transform(
        quote_asset_pairs,
        lambda entry, i: record(rank=-entry.quote_volume, position=i, entry=entry),
    )
    return F.slice(F.sort_array(sortable), 1, pairs)
