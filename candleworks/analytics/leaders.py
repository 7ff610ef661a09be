"""Symbol rankings by traded value and top-N streaks. Ties are broken by symbol in ascending order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.dates import month_start
from candleworks.functions.numbers import stable_sum
from candleworks.operators.joins import lookup_join
from candleworks.operators.ordering import RangeBucketedOrder
from candleworks.operators.ranking import top_n_per_group
from candleworks.scratch import materialize


def monthly_dominance(candles: DataFrame, n: int = 10) -> DataFrame:
    """Return each month's top ``n`` symbols by traded value, with their ``share`` of the monthly total.

    ``previous_place`` is the symbol's overall rank in the previous month, even if outside the top ``n``.
    """
    volume = F.col("quote_volume")
    monthly = candles.groupBy(month_start("event_date").alias("month_start"), "symbol")
    totals = materialize(
        monthly.agg(stable_sum("quote_asset_volume").alias("quote_volume")).where(
            volume.isNotNull()
        )
    )

    # Rank all symbols in range buckets to avoid sorting a whole month in one task. NaN ranks highest.
    ranked = RangeBucketedOrder(
        totals, ["month_start"], [~F.isnan(volume), -volume, "symbol"]
    ).with_position(totals, "place")
    window = Window.partitionBy("symbol").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(window), 1) == F.col(
        "month_start"
    )
    top_symbols = (
        ranked.withColumn("place", F.col("place").cast("int"))
        .withColumn(
            "previous_place", F.when(is_consecutive, F.lag("place").over(window))
        )
        .where(F.col("place") <= n)
    )
    market_totals = totals.groupBy("month_start").agg(F.sum(volume).alias("market"))
    return (
        lookup_join(top_symbols, market_totals, ["month_start"])
        .withColumn("share", F.try_divide(volume, "market"))
        .select(
            "month_start", "symbol", "place", "quote_volume", "share", "previous_place"
        )
    )


def find_top_n_streaks(
    candles: DataFrame, n: int = 50, quote_asset: str = "USDT"
) -> DataFrame:
    """Return each streak of consecutive days on which a pair ranked in the top ``n`` by traded value."""
    volume = F.col("quote_asset_volume")
    candidates = candles.where(
        F.col("symbol").endswith(quote_asset) & volume.isNotNull()
    )
    top_symbols = top_n_per_group(
        candidates, ["event_date"], [volume.desc(), "symbol"], n
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("symbol").orderBy("event_date"))
    return (
        top_symbols.withColumn("_spell", F.unix_date("event_date") - row_number)
        .groupBy("symbol", "_spell")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.min("place").alias("best_place"),
        )
        .drop("_spell")
    )
