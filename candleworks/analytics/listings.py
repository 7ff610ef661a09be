"""Trading activity per listing, and validation of listing contacts against accepted email domains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.text import mail_domain
from candleworks.operators.intervals import resolve_intervals_by_day
from candleworks.operators.joins import lookup_join
from candleworks.scratch import materialize


def aggregate_activity_by_listing(candles: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate ``candles`` and ``total_trades`` by symbol and the listing in effect on each candle's date.

    If listings overlap, the latest ``valid_from`` takes precedence, then the highest id. Candles
    with no matching listing are reported under a null ``listing_id``.
    """
    candles = materialize(candles.select("symbol", "event_date", "number_of_trades"))
    trading_ranges = candles.groupBy("symbol").agg(
        F.min("event_date").alias("_from"),
        F.date_add(F.max("event_date"), 1).alias("_until"),
    )
    valid_listings = listings.where(F.col("valid_from") < F.col("valid_to"))
    # Clip open-ended listings to the symbol's trading date range.
    daily_listings = resolve_intervals_by_day(
        lookup_join(valid_listings, trading_ranges, ["symbol"], "inner"),
        ["symbol"],
        start=F.greatest("valid_from", "_from"),
        end=F.least("valid_to", "_until"),
        entry=F.struct("valid_from", "listing_id", "status"),
    ).select(
        "symbol", F.col("day").alias("event_date"), "entry.listing_id", "entry.status"
    )
    # Force a sort-merge join: Spark sizes the daily rows from the few source intervals and might broadcast them.
    return (
        candles.join(daily_listings.hint("merge"), ["symbol", "event_date"], "left")
        .groupBy("symbol", "listing_id", "status")
        .agg(
            F.count("*").alias("candles"),
            F.sum("number_of_trades").alias("total_trades"),
        )
    )


def with_domain_check(listings: DataFrame, domains: DataFrame) -> DataFrame:
    """Add each contact email's ``mail_domain`` and an ``is_valid`` flag for exact matches in ``domains``."""
    allowlist = (
        domains.select(F.col("valid_domain").alias("mail_domain")).dropna().distinct()
    )
    with_domain = listings.withColumn("mail_domain", mail_domain("contact_email"))
    joined = lookup_join(
        with_domain, allowlist.withColumn("is_valid", F.lit(True)), ["mail_domain"]
    )
    return joined.fillna({"is_valid": False})
