"""K-means clustering of symbols by traded value, volatility and trade size."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.core import all_of, record
from candleworks.functions.numbers import is_finite, zero_if_null
from candleworks.scratch import materialize

FEATURES = ("log_turnover", "log_range", "log_trade_value")
# Minimum fraction of symbols that must be nearest to the mean of their own segment.
CONVERGENCE_FRACTION = 0.995
# Iteration limit for the MLlib k-means run that provides the initial centroids.
WARM_UP_ITERATIONS = 20
INIT_STEPS = 5
# A smaller standard deviation is rounding noise on a constant feature.
MIN_DEVIATION = 1e-12


def build_symbol_profiles(candles: DataFrame) -> DataFrame:
    """Compute each symbol's mean log traded value, log daily range and log value per trade."""
    valid_candles = candles.where(
        all_of(
            F.col(m) > 0
            for m in ("high", "low", "quote_asset_volume", "number_of_trades")
        )
    )
    traded_value = F.col("quote_asset_volume")
    metrics = (
        traded_value,
        F.col("high") / F.col("low"),
        traded_value / F.col("number_of_trades"),
    )
    means = [
        F.avg(F.ln(metric)).alias(name)
        for name, metric in zip(FEATURES, metrics, strict=True)
    ]
    return valid_candles.groupBy("symbol").agg(*means)


def segment_symbols(
    candles: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each symbol profile a zero-based ``segment`` using k-means on the standardized features.

    Fitting continues until every segment is non-empty (given enough distinct profiles) and at least
    ``CONVERGENCE_FRACTION`` of the symbols are nearest to their own segment's mean.
    """
    profiles = materialize(build_symbol_profiles(candles))
    finite_features = [F.when(is_finite(name), F.col(name)) for name in FEATURES]
    stats = profiles.agg(
        *[
            F.struct(F.avg(feature), F.stddev_samp(feature))
            for feature in finite_features
        ]
    ).first()
    standardized = [
        zero_if_null((feature - mean) / stddev)
        for feature, (mean, stddev) in zip(finite_features, stats, strict=True)
        if (stddev or 0) > MIN_DEVIATION
    ]
    if not standardized:
        return profiles.withColumn("segment", F.lit(0))
    points = profiles.withColumn("_point", F.array(*standardized))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=WARM_UP_ITERATIONS, initSteps=INIT_STEPS
    )
    model = kmeans.fit(points.select(array_to_vector("_point").alias("features")))
    centroids = _refine_centroids(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_segments
    )
    return points.withColumn("segment", _nearest_centroid(centroids)["segment"]).drop(
        "_point"
    )


def _refine_centroids(
    points: DataFrame, centroids: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Run Lloyd's algorithm to convergence, reseeding empty segments with the farthest point.

    Each iteration lowers the sum of squared distances, so the loop terminates.
    """
    mean_point = F.array(
        *(F.avg(F.col("_point")[axis]) for axis in range(len(centroids[0])))
    )
    target_count = points.select("_point").distinct().limit(num_segments).count()
    seen_centroids = []
    while centroids not in seen_centroids:
        seen_centroids.append(centroids)
        assignment = _nearest_centroid(centroids)["segment"]
        means = [
            centroid
            for _, centroid in sorted(
                points.groupBy(assignment).agg(mean_point).collect()
            )
        ]
        if len(means) < target_count:
            means.append(
                points.agg(
                    F.max_by("_point", _nearest_centroid(means)["distance"])
                ).first()[0]
            )
        elif (
            points.agg(
                F.avg((assignment == _nearest_centroid(means)["segment"]).cast("int"))
            ).first()[0]
            >= CONVERGENCE_FRACTION
        ):
            return centroids
        centroids = means
    raise RuntimeError(
        f"The profiles are too close together to settle into {num_segments} segments"
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the nearest centroid's squared ``distance`` and index (``segment``). Ties go to the lowest index."""

    def build_candidate(index: int, centroid: list[float]) -> Column:
        distance = sum(
            (F.col("_point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )
        return record(distance=distance, segment=index)

    return F.array_min(
        F.array(
            *(
                build_candidate(*indexed_centroid)
                for indexed_centroid in enumerate(centroids)
            )
        )
    )
