"""The staging and fact models, and their data quality tests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.operators.candles import VERSION_ORDER
from candleworks.quality.suite import SuiteConfig, Outcome, run_suite
from candleworks.sources.tables import Table, empty_dataframe

# ``created_in`` and ``updated_in`` are the table versions that inserted the key and wrote its current values.
FACT_SCHEMA = schemas.struct(
    **schemas.CANDLE_TYPES,
    batch_id=schemas.LONG,
    row_num=schemas.INT,
    created_in=schemas.INT,
    updated_in=schemas.INT,
    event_year=schemas.DATE,
)
FACT_COLUMNS = (*schemas.CANDLE_COLUMNS, "row_num")

NOT_NULL_TESTS = [
    {"check": "not_null", "column": name} for name in schemas.CANDLE_COLUMNS
]
MODEL_TESTS = {"staging": NOT_NULL_TESTS, "fact": NOT_NULL_TESTS}

# Progress keys: the fact table records the last landing version it merged, and the landing table
# records the first version from which a repair has deleted rows.
LANDING_WRITER = "landing"
REPAIR_WRITER = "repair"


def staging_table(spark: SparkSession, path: str) -> Table:
    """Return the staging table, which holds uncleaned landing rows with the columns the models use."""
    return Table(spark, path, schemas.STAGING_SCHEMA)


def fact_table(
    spark: SparkSession, path: str, buckets: int = schemas.SYMBOL_BUCKETS
) -> Table:
    """Return the fact table: one candle per symbol and date, partitioned by year and symbol bucket.

    A fetch covers two years of one symbol, so it affects only three partitions. Sorting within each
    partition lets readers skip other months and symbols. An existing table keeps the number of
    ``buckets`` it was created with.
    """
    partition_spec = {
        "event_year": schemas.EVENT_YEAR,
        **schemas.symbol_bucket(buckets),
    }
    return Table(
        spark,
        path,
        FACT_SCHEMA,
        partition_spec,
        sort_by=(schemas.EVENT_MONTH, *schemas.CANDLE_KEY),
    )


def build_staging(landing_rows: DataFrame) -> DataFrame:
    """Select the staging model's columns from the landing rows."""
    return landing_rows.select(schemas.STAGING_SCHEMA.names)


def merge_fact(
    fact: Table, staged: DataFrame, force: bool = False, token: str | None = None
) -> int:
    """Upsert staged rows into the fact table by symbol and date, and return the number of rows rewritten.

    Each key keeps its latest version, so the merge is idempotent and independent of arrival order.
    With ``force``, the latest incoming version replaces the stored one even if that is newer.
    Key matching is null-safe. Only the affected partitions are rewritten.
    """
    return fact.merge(
        staged,
        partial(
            _merge_latest_versions,
            merge_number=fact.snapshot().version + 1,
            force=force,
        ),
        token,
    )


def merge_action(since_version: int) -> Column:
    """Classify each fact row as 'inserted', 'replaced' or 'kept' since the given table version."""
    return (
        F.when(F.col("created_in") > since_version, "inserted")
        .when(F.col("updated_in") > since_version, "replaced")
        .otherwise("kept")
    )


def merge_landed(landing: Table, fact: Table) -> int:
    """Merge landing rows added since the last merge and return the number of fact rows rewritten.

    If a repair has deleted landing rows since then, the fact table is fully rebuilt instead.
    """
    landing_snapshot = landing.snapshot()
    fact_snapshot = fact.snapshot()
    merged_version = int(fact_snapshot.progress.get(LANDING_WRITER, 0))
    token = f"{LANDING_WRITER}/{landing_snapshot.version}"
    if int(landing_snapshot.progress.get(REPAIR_WRITER, 0)) > merged_version:
        staged = build_staging(landing.read_folders(landing_snapshot.folders))
        return fact.replace(
            _merge_latest_versions(
                empty_dataframe(fact.spark, FACT_SCHEMA),
                staged,
                fact_snapshot.version + 1,
            ),
            token,
        )
    return merge_fact(
        fact,
        build_staging(
            landing.read_between(landing.snapshot(merged_version), landing_snapshot)
        ),
        token=token,
    )


def build_models(landing: Table, staging: Table, fact: Table) -> int:
    """Rebuild staging, update the fact table and return the number of fact rows rewritten."""
    staging.replace(build_staging(landing.read()))
    return merge_landed(landing, fact)


def check_models(
    staging: Table, fact: Table, results: Table, tests: SuiteConfig = MODEL_TESTS
) -> Outcome:
    """Run the tests declared for 'staging' and 'fact' on the stored models, and store the report."""
    return run_suite(
        {"staging": staging.existing().read(), "fact": fact.existing().read()},
        tests,
        results,
    )


def _merge_latest_versions(
    stored: DataFrame, staged: DataFrame, merge_number: int, force: bool = False
) -> DataFrame:
    """Deduplicate the staged rows and merge them with the stored rows in a single aggregation."""
    precedence = (
        ("updated_in", *VERSION_ORDER) if force else (*VERSION_ORDER, "updated_in")
    )
    incoming_rows = staged.withColumns(
        dict.fromkeys(("created_in", "updated_in"), F.lit(merge_number))
    )
    latest_rows = (
        stored.drop("row_num", "event_year")
        .unionByName(incoming_rows)
        .groupBy(*schemas.CANDLE_KEY)
        .agg(
            F.max(F.struct(*precedence)).alias("winner"),
            F.min("created_in").alias("created_in"),
        )
    )
    return latest_rows.select(
        *schemas.CANDLE_KEY, "winner.*", "created_in", F.lit(1).alias("row_num")
    )
