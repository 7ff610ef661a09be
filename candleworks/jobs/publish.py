"""Write-audit-publish: make a fact table visible to readers only after it passes its tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.jobs.models import NOT_NULL_TESTS
from candleworks.operators.candles import get_current_candles
from candleworks.quality import rules
from candleworks.quality.suite import Check, Outcome, report_table, run_suite
from candleworks.sources.tables import Table

QUARANTINED_ROWS_SCHEMA = schemas.struct(**schemas.HISTORY_TYPES, reason=schemas.STRING)
CANDIDATE_TESTS = (
    *NOT_NULL_TESTS,
    {"check": "unique_combination", "columns": schemas.CANDLE_KEY},
)


class AuditFailed(RuntimeError):
    """Raised when the candidate fails a test. The published table is left unchanged."""

    def __init__(self, audit: Outcome):
        super().__init__(f"The candidate failed {audit.failures} tests")
        self.audit = audit


class AuditedFact:
    """The published table, its quarantine table and its latest test report, stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.published = Table(spark, f"{root}/published", schemas.STAGING_SCHEMA)
        self.faulty_rows = Table(spark, f"{root}/faulty_rows", QUARANTINED_ROWS_SCHEMA)
        self.audit_results = report_table(spark, f"{root}/audit_results")

    def publish(
        self, landing_rows: DataFrame, tests: tuple[Check, ...] = CANDIDATE_TESTS
    ) -> int:
        """Publish the latest valid version of each candle and return the number of candles.

        Invalid rows are quarantined with the first rule they violate, so a candle whose latest version
        is invalid falls back to an older valid one.
        """
        classified = landing_rows.withColumn(
            "reason", rules.first_violation(candle_validity_rules())
        )
        self.faulty_rows.replace(classified.where(F.col("reason").isNotNull()))
        valid_rows = classified.where(F.col("reason").isNull())
        candidate = self.published.draft(
            get_current_candles(valid_rows, *schemas.MEASURES, "batch_id")
        )

        candidate_rows = self.published.read_folders(candidate.folders)
        audit = run_suite(
            {"candidate": candidate_rows}, {"candidate": tests}, self.audit_results
        )
        if not audit.passed:
            raise AuditFailed(audit)
        self.published.commit(candidate)
        return candidate.row_count


def candle_validity_rules() -> list[rules.Rule]:
    """Return the candle validation rules: no null fields, no negative measures and ``high >= low``."""
    return [
        *[
            rules.not_null(name).named(f"null_{name}")
            for name in schemas.CANDLE_COLUMNS
        ],
        *[
            rules.is_positive(name).named(f"negative_{name}")
            for name in schemas.MEASURES
        ],
        rules.pair_greater("high", "low", or_equal=True).named("high_below_low"),
    ]
