"""Cluster items by pricing pattern: stable, stepped or volatile.

Each item is a feature vector in the unit square. MLlib's k-means is run with several seeds, because a single
initialization often converges to a poor local optimum, and the model with the lowest training cost is selected.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.concurrency import run_concurrently
from pricetrail.distributed.scratch import materialize
from pricetrail.functions.literals import typed_literal
from pricetrail.operators.history import get_price_changes
from pricetrail.operators.price_levels import count_lines_by_price
from pricetrail.operators.selection import filter_complete_sales

_FEATURE_COLUMNS = ("change_share", "top_share")
_NUM_RESTARTS = 12


def build_pricing_profiles(lines: DataFrame, min_lines: int = 20) -> DataFrame:
    """Return the shares of lines with a price change and at the modal price, for items with at least `min_lines`."""
    sales = filter_complete_sales(lines)
    total_lines = F.col("lines")
    change_counts = (
        get_price_changes(sales)
        .groupBy("item")
        .agg(F.count("previous_price").alias("changes"))
    )
    return (
        count_lines_by_price(sales, "item")
        .groupBy("item")
        .agg(F.sum("line_count").alias("lines"), F.max("line_count").alias("at_top"))
        .filter(total_lines >= min_lines)
        .join(change_counts, "item")
        .select(
            "item",
            (F.col("changes") / total_lines).alias("change_share"),
            (F.col("at_top") / total_lines).alias("top_share"),
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add `cluster_no` to the output of `build_pricing_profiles`, numbered from 0 by ascending price change rate."""
    profiles = materialize(profiles)
    centroids = sorted(_fit_centroids(profiles, num_clusters))
    distances = F.transform(
        typed_literal(centroids, "array<array<double>>"),
        lambda centroid: F.hypot(
            centroid[0] - F.col(_FEATURE_COLUMNS[0]),
            centroid[1] - F.col(_FEATURE_COLUMNS[1]),
        ),
    )
    return profiles.withColumn(
        "cluster_no",
        F.array_position(distances, F.array_min(distances)).cast("int") - 1,
    )


def _fit_centroids(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means to distinct points weighted by count. With at most `num_clusters` points, each is a centroid."""
    points = materialize(
        profiles.groupBy(*_FEATURE_COLUMNS)
        .count()
        .withColumn("features", array_to_vector(F.array(*_FEATURE_COLUMNS)))
    )
    if len(first_points := points.take(num_clusters + 1)) <= num_clusters:
        return [point.features.tolist() for point in first_points]
    estimators = (
        KMeans(k=num_clusters, seed=seed, weightCol="count", initSteps=4, maxIter=50)
        for seed in range(_NUM_RESTARTS)
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    return [
        centroid.tolist()
        for centroid in min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    ]
