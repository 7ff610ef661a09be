"""Version history (SCD Type 2) of each daily candle, kept as an audit trail.

A *delivery* is a candle's record in a single batch. With deliveries ordered by batch, a new version
starts whenever any measure differs from the previous delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.functions.core import all_of
from candleworks.operators.columns import union_all
from candleworks.operators.joins import lookup_join
from candleworks.operators.ordering import RangeBucketedOrder, split_by_group_size
from candleworks.operators.ranking import deduplicate
from candleworks.scratch import materialize
from candleworks.sources.tables import Table

# On a candle's current version, ``seen_batch_id`` is the latest batch that contained the candle.
VERSIONS_SCHEMA = schemas.struct(
    symbol=schemas.STRING,
    event_date=schemas.DATE,
    version_number=schemas.INT,
    **schemas.MEASURE_TYPES,
    from_batch_id=schemas.LONG,
    to_batch_id=schemas.LONG,
    seen_batch_id=schemas.LONG,
)
_KEY_COLUMNS = list(schemas.CANDLE_KEY)


def versions_table(
    spark: SparkSession, path: str, buckets: int = schemas.SYMBOL_BUCKETS
) -> Table:
    """Return the versions table: one row per candle version, partitioned like the fact table."""
    partitions = {"event_year": schemas.EVENT_YEAR, **schemas.symbol_bucket(buckets)}
    return Table(
        spark,
        path,
        VERSIONS_SCHEMA,
        partitions,
        sort_by=(*_KEY_COLUMNS, "version_number"),
        required=_KEY_COLUMNS,
    )


def update_versions(
    versions: Table,
    incoming_df: DataFrame,
    history: DataFrame,
    token: str | None = None,
) -> int:
    """Merge incoming raw rows, closing superseded versions and inserting new ones.

    Returns the number of rows rewritten. In-order batches need only the stored versions. ``history``
    (all raw rows to date) is read only for candles with a late-arriving batch. The result therefore
    always matches a full rebuild, and the update is idempotent.
    """
    incoming_df = incoming_df.select(schemas.STAGING_SCHEMA.names)

    def merge_versions(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        current_df = existing_df.where("to_batch_id IS NULL")
        redelivered_df = current_df.where("seen_batch_id > from_batch_id")
        delivery_dfs = [
            existing_df.select(
                *schemas.CANDLE_COLUMNS, F.col("from_batch_id").alias("batch_id")
            ),
            redelivered_df.select(
                *schemas.CANDLE_COLUMNS, F.col("seen_batch_id").alias("batch_id")
            ),
        ]
        min_batch_df = new_df.groupBy(*_KEY_COLUMNS).agg(
            F.min("batch_id").alias("batch_id")
        )
        late_keys_df = materialize(
            min_batch_df.join(current_df, _KEY_COLUMNS)
            .where("batch_id <= seen_batch_id")
            .select(*_KEY_COLUMNS)
        )
        if not late_keys_df.isEmpty():
            delivery_dfs.append(
                lookup_join(
                    history.select(schemas.STAGING_SCHEMA.names),
                    late_keys_df,
                    _KEY_COLUMNS,
                    "semi",
                )
            )
        return build_version_history(union_all([new_df, *delivery_dfs]))

    return versions.merge(incoming_df, merge_versions, token)


def sync_versions_from_raw(raw: Table, versions: Table) -> int:
    """Run ``update_versions`` on the rows added to the raw table since the last sync."""
    latest_snapshot = raw.snapshot()
    synced_snapshot = raw.snapshot(int(versions.snapshot().progress.get("raw", 0)))
    history = raw.read_folders(latest_snapshot.folders)
    return update_versions(
        versions,
        raw.read_between(synced_snapshot, latest_snapshot),
        history,
        f"raw/{latest_snapshot.version}",
    )


def build_version_history(raw_df: DataFrame) -> DataFrame:
    """Build the version history (``VERSIONS_SCHEMA``) from raw rows.

    Most candles have few rows and need only a single shuffle on the candle key. Skewed keys (candles
    that appear in every batch or are heavily duplicated) are spread across many tasks.
    """
    small_groups_df, large_groups_df = split_by_group_size(
        materialize(raw_df), _KEY_COLUMNS
    )
    return union_all(
        [
            _build_versions(
                small_groups_df.repartition(*_KEY_COLUMNS), small_groups=True
            ),
            _build_versions(large_groups_df, small_groups=False),
        ]
    )


def _build_versions(raw_df: DataFrame, small_groups: bool) -> DataFrame:
    def prepare_batch_order(df: DataFrame) -> tuple[DataFrame, RangeBucketedOrder]:
        # Materialize large groups because range bucketing scans the input more than once.
        df = df if small_groups else materialize(df)
        return df, RangeBucketedOrder(
            df, _KEY_COLUMNS, ["batch_id"], small_groups=small_groups, unique_keys=True
        )

    measures = F.struct(*schemas.MEASURES)
    measures_desc = [F.desc(name) for name in schemas.MEASURES]
    deliveries_df, order = prepare_batch_order(
        deduplicate(raw_df, schemas.VERSION_KEY, measures_desc)
    )
    lagged_df = order.with_previous(deliveries_df, {"_before": measures})
    if small_groups:
        lagged_df = lagged_df.withColumn(
            "_seen", F.max("batch_id").over(Window.partitionBy(*_KEY_COLUMNS))
        )
    else:
        # Safe to broadcast: the number of skewed keys is bounded regardless of table size.
        last_seen_df = deliveries_df.groupBy(*_KEY_COLUMNS).agg(
            F.max("batch_id").alias("_seen")
        )
        lagged_df = lagged_df.join(F.broadcast(last_seen_df), _KEY_COLUMNS, "left")
    changes_df, order = prepare_batch_order(
        lagged_df.where(~measures.eqNullSafe(F.col("_before"))).drop("_before")
    )
    numbered_df = order.with_next(
        order.with_position(changes_df, "version_number"), {"to_batch_id": "batch_id"}
    )

    is_current = F.isnull("to_batch_id") & all_of(
        F.isnotnull(name) for name in schemas.VERSION_KEY
    )
    versions_df = numbered_df.withColumn(
        "seen_batch_id", F.when(is_current, F.col("_seen"))
    )
    return versions_df.withColumnRenamed("batch_id", "from_batch_id").select(
        VERSIONS_SCHEMA.names
    )
