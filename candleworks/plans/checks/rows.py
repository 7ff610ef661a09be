"""Row-level data quality checks for the landing and listings tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.quality import rules
from candleworks.schemas import MEASURES, VERSION_KEY
from candleworks.sources.inputs import read_input

KNOWN_STATUSES = ("TRADING", "PAUSED", "HALTED", "AUCTION")
OPEN_ENDED = "valid_to = DATE '2099-12-31'"


def not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null keys and measures in the landing table."""
    checks = [rules.not_null(name) for name in ("symbol", "event_date", *MEASURES)]
    violations = rules.find_violations(
        read_input(spark, data_dir, "landing_ohlcv"), checks, VERSION_KEY
    )
    return violations.select(*VERSION_KEY, "column_name")


def is_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative measures in the landing table."""
    return _find_measure_violations(spark, data_dir, map(rules.is_positive, MEASURES))


def accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range close prices, trade counts and quote volumes in the landing table."""
    checks = [
        rules.between("close", 0, 100_000, strictly=True),
        rules.between("number_of_trades", 1, 1_000_000),
        rules.between("quote_asset_volume", max_value=2_000_000_000),
    ]
    return _find_measure_violations(spark, data_dir, checks)


def expression_is_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with positive volume whose open or close is outside the low-high range."""
    rule = rules.expression_is_true(
        "low <= open AND open <= high AND low <= close AND close <= high"
    )
    violations = read_input(spark, data_dir, "landing_ohlcv").where(
        rule.where("volume > 0").broken
    )
    return violations.select(*VERSION_KEY, "open", "high", "low", "close")


def not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with a blank display name or contact email, or an empty website."""
    checks = [
        rules.not_empty_string("display_name"),
        rules.not_empty_string("contact_email"),
        rules.not_empty_string("website", trim=False),
    ]
    violations = rules.find_violations(
        read_input(spark, data_dir, "pair_listings"), checks, ["listing_id"]
    )
    return violations.select("listing_id", "column_name")


def value_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that violate nullability, set membership or range constraints."""
    return _find_listing_violations(
        spark,
        data_dir,
        not_null=rules.not_null("symbol"),
        is_null=rules.is_null("website").where("status = 'TEST'"),
        in_set=rules.in_set("status", KNOWN_STATUSES),
        not_in_set=rules.not_in_set("base_asset", ["USDT", ""]),
        between=rules.between("office.area_ft2", 1, 50_000),
    ).drop("observed")


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose display name, symbol or quote asset has an invalid length."""
    return _find_listing_violations(
        spark,
        data_dir,
        name_between=rules.length_between("display_name", 3, 40),
        symbol_between=rules.length_between("symbol", 4, 16, strictly=True),
        quote_equal=rules.length_equals("quote_asset", 4),
    ).select(
        "listing_id", "check_name", F.col("observed").cast("int").alias("text_length")
    )


def regex_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with strings that fail a required regex or match a forbidden one."""
    return _find_listing_violations(
        spark,
        data_dir,
        match=rules.matches_regex("symbol", "^[A-Z0-9]+$"),
        not_match=rules.avoids_regex("notes", "REF-[0-9]{5}", flags="i"),
        match_any=rules.matches_regex("website", ["^https?://", "^android-app://"]),
        match_all=rules.matches_regex(
            "contact_email", ["^[a-z]", "@[a-z]+[.][a-z]+$"], require="all"
        ),
        match_none=rules.avoids_regex("display_name", ["[^ -~]", "[A-Z]{5}"]),
    ).drop("observed")


def like_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with strings that fail a required LIKE pattern or match a forbidden one."""
    return _find_listing_violations(
        spark,
        data_dir,
        match=rules.matches_like("contact_email", "_%@_%"),
        not_match=rules.avoids_like("contact_email", "noreply%"),
        match_any=rules.matches_like("symbol", ["%USDT", "%ZORVEK", "%QELT"]),
        match_all=rules.matches_like(
            "website", ["https://%", "%.example%"], require="all"
        ),
        match_none=rules.avoids_like("notes", ["%REF %", "ref-%"]),
    ).drop("observed")


def column_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that violate cross-column constraints."""
    allowed_open_ended_pairs = [
        ("USDT", "TRADING"),
        ("USDT", "PAUSED"),
        ("ZORVEK", "TRADING"),
    ]
    return _find_listing_violations(
        spark,
        data_dir,
        greater=rules.pair_greater("valid_to", "valid_from"),
        equal=rules.pair_equal("symbol", "concat(base_asset, quote_asset)"),
        in_set=rules.combination_in_set(
            ["quote_asset", "status"], allowed_open_ended_pairs
        ).where(OPEN_ENDED),
    ).drop("observed")


def _find_measure_violations(
    spark: SparkSession, data_dir: str, checks: Iterable[rules.Rule]
) -> DataFrame:
    violations = rules.find_violations(
        read_input(spark, data_dir, "landing_ohlcv"), checks, VERSION_KEY, "double"
    )
    return violations.select(
        *VERSION_KEY, "column_name", F.col("observed").alias("value")
    )


def _find_listing_violations(
    spark: SparkSession, data_dir: str, **checks: rules.Rule
) -> DataFrame:
    named_rules = [rule.named(name) for name, rule in checks.items()]
    return rules.find_violations(
        read_input(spark, data_dir, "pair_listings"), named_rules, ["listing_id"]
    ).drop("column_name")
