"""K-means clustering of hourly bars into four trading regimes by range, absolute return and taker-buy share."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.functions.measures import bar_return, buy_share
from wickmill.schemas import SERIES_TIME_KEY
from wickmill.scratch import materialize

NUM_REGIMES = 4
_FEATURE_COLUMNS = ("width", "move", "buying")


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return an array of a point's squared distances to the centroids."""
    distance_exprs = (
        " + ".join(
            f"({feature} - {coord!r}D) * ({feature} - {coord!r}D)"
            for feature, coord in zip(_FEATURE_COLUMNS, centroid)
        )
        for centroid in centroids.tolist()
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _standardize(points_df: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit standard deviation. Constant features are set to 0."""
    stats = points_df.agg(
        *(
            F.array(
                F.avg(feature),
                F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)),
            )
            for feature in _FEATURE_COLUMNS
        )
    ).first()
    return points_df.withColumns(
        {
            feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(_FEATURE_COLUMNS, stats)
        }
    )


def _summarize_clusters(
    points_df: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[list[int], np.ndarray, float]:
    """Compute the non-empty cluster IDs, their centroids and the fraction of reassigned points in one pass."""
    rows = (
        points_df.withColumn("cluster", cluster)
        .groupBy("cluster")
        .agg(
            F.array(*map(F.avg, _FEATURE_COLUMNS)).alias("centre"),
            F.count("*").alias("points"),
            F.count_if(F.col("cluster") != previous_cluster).alias("moved"),
        )
        .collect()
    )
    rows.sort()
    reassigned_fraction = sum(row.moved for row in rows) / max(
        1, sum(row.points for row in rows)
    )
    return (
        [row.cluster for row in rows],
        np.array([row.centre for row in rows]),
        reassigned_fraction,
    )


def _reseed_empty_clusters(points_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Add the point farthest from all centroids until there are ``NUM_REGIMES``, or every point is a centroid."""
    while len(centroids) < NUM_REGIMES:
        squared_distance, *point = points_df.agg(
            F.max(
                F.struct(F.array_min(_squared_distances(centroids)), *_FEATURE_COLUMNS)
            )
        ).first()[0]
        if squared_distance < 1e-20:
            break
        centroids = np.vstack([centroids, point])
    return centroids


def cluster_regimes(hourly_df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return each traded bar's ``regime``, numbered by ascending mean range, and its ``distance`` to the centroid.

    Lloyd's algorithm is initialized from the quadrants of range and taker-buy share, which makes it deterministic.
    It stops once the fraction of bars that would be reassigned is at most ``tolerance``. Only the centroids and
    summary statistics are collected to the driver.
    """
    features = dict(
        zip(
            _FEATURE_COLUMNS, (F.col("ln_hi_lo_mean"), F.abs(bar_return()), buy_share())
        )
    )
    points_df = _standardize(
        materialize(
            hourly_df.filter(F.col("volume") > 0)
            .withColumns(features)
            .select(*SERIES_TIME_KEY, *features)
        )
    )
    cluster = 2 * (F.col("width") > 0).cast("int") + (F.col("buying") > 0).cast("int")
    cluster_ids, centroids, _ = _summarize_clusters(points_df, cluster, cluster)
    if not cluster_ids:
        return points_df.select(
            *SERIES_TIME_KEY, F.lit(0).alias("regime"), F.lit(0.0).alias("distance")
        )
    while True:
        centroid_index = (F.array_position(F.lit(cluster_ids), cluster) - 1).cast("int")
        seeds = _reseed_empty_clusters(points_df, centroids)
        next_cluster_ids, next_centroids, reassigned_fraction = _summarize_clusters(
            points_df, _nearest_centroid(seeds), centroid_index
        )
        if reassigned_fraction <= tolerance and len(seeds) == len(centroids):
            break
        cluster = _nearest_centroid(seeds)
        cluster_ids = next_cluster_ids
        centroids = next_centroids
    regime_ids = np.argsort(np.argsort(centroids[:, 0], kind="stable")).tolist()
    return points_df.select(
        *SERIES_TIME_KEY,
        F.get(F.lit(regime_ids), centroid_index).alias("regime"),
        F.sqrt(F.get(_squared_distances(centroids), centroid_index)).alias("distance"),
    )
