"""Multivariate anomaly detection for minute bars, using four features and a baseline per series.

A series' baseline is the mean and covariance of its features. Both are estimated on values clipped to
outlier fences, so that the anomalies themselves cannot inflate the baseline. The score is the
Mahalanobis distance of the unclipped values: it is high for extreme values, and also for unusual
combinations of ordinary values, such as a wide range on low volume.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.functions.numeric import finite_or_null, log_ratio
from wickmill.operators.joins import lookup_join
from wickmill.schemas import SERIES_KEY, SERIES_TIME_KEY
from wickmill.scratch import materialize

FEATURES = ("price_move", "price_range", "volume", "taker_share")

# The 99.99th percentiles of the chi-squared distribution with one to four degrees of freedom.
_ANOMALY_THRESHOLDS = [15.137, 18.421, 21.108, 23.513]

# Lower bound on the eigenvalues of the standardized features' covariance matrix.
_MIN_VARIANCE = 0.05

# Standard deviation assumed for a constant feature, so that any change in it scores high.
_MIN_STDDEV = 1e-6


def _log_return(price_col: str, base_col: str) -> Column:
    """Return the log ratio of two prices. A non-positive price is treated as a crash (-1) so that it scores high."""
    return F.when(F.least(price_col, base_col) <= 0, -1.0).otherwise(
        log_ratio(price_col, base_col)
    )


def _build_features(minutes_df: DataFrame) -> DataFrame:
    """Compute the features, the ``is_idle`` flag and ``pattern``, a bitmask of the non-null features.

    Root and log transforms reduce the skew of range and volume. They preserve the sign, so invalid values stand out.
    """
    feature_exprs = (
        _log_return("cl", "op"),
        F.cbrt(_log_return("hi", "lo")),
        F.asinh("volume"),
        F.when(F.col("volume") > 0, finite_or_null("try_divide(buy_volume, volume)")),
    )
    is_idle = F.expr(
        "volume = 0 AND buy_volume = 0 AND cl > 0 AND cl = op AND cl = hi AND cl = lo"
    )
    is_idle = is_idle.eqNullSafe(True).alias("is_idle")
    features_df = minutes_df.select(
        *SERIES_TIME_KEY,
        is_idle,
        *(expr.alias(name) for name, expr in zip(FEATURES, feature_exprs)),
    )
    return features_df.withColumn(
        "pattern",
        sum(F.isnotnull(name).cast("int") * 2**i for i, name in enumerate(FEATURES)),
    )


def _clip_outliers(features_df: DataFrame) -> DataFrame:
    """Clip each feature to two interquartile ranges beyond its series' quartiles, unless the quartiles are equal."""
    quartiles_df = features_df.groupBy(*SERIES_KEY).agg(
        *(
            F.percentile_approx(name, [0.25, 0.75], 1000).alias(f"{name}_quartiles")
            for name in FEATURES
        )
    )
    clipped_cols = {}
    for name in FEATURES:
        q1 = F.get(f"{name}_quartiles", 0)
        q3 = F.get(f"{name}_quartiles", 1)
        clipped = F.least(F.greatest(name, q1 - 2 * (q3 - q1)), q3 + 2 * (q3 - q1))
        clipped_cols[name] = F.when(F.isnull(name) | (q1 == q3), F.col(name)).otherwise(
            clipped
        )
    return lookup_join(features_df, quartiles_df, SERIES_KEY).withColumns(clipped_cols)


def _precision_matrix(covariances: np.ndarray, pattern: int) -> np.ndarray:
    """Return the flattened inverse covariance of the features set in the ``pattern`` bitmask, with zeros elsewhere."""
    num_features = len(FEATURES)
    present_indices = np.ix_(
        *[[index for index in range(num_features) if pattern >> index & 1]] * 2
    )
    covariance = covariances.reshape(num_features, num_features)[present_indices]
    stddevs = np.maximum(np.sqrt(covariance.diagonal()), _MIN_STDDEV)
    scale = np.outer(stddevs, stddevs)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / scale)
    precision = np.zeros((num_features, num_features))
    precision[present_indices] = (
        (eigenvectors / np.maximum(eigenvalues, _MIN_VARIANCE)) @ eigenvectors.T / scale
    )
    return precision.ravel()


def _fit_baselines(features_df: DataFrame) -> DataFrame:
    """Estimate the ``means`` and ``precision`` matrix for each series and observed pattern of non-null features."""

    @F.pandas_udf("array<double>")
    def precision_udf(covariances: pd.Series, patterns: pd.Series) -> pd.Series:
        return pd.Series(map(_precision_matrix, covariances, patterns), dtype=object)

    covariance_exprs = (
        f"coalesce(covar_pop({min(a, b)}, {max(a, b)}), 0D)"
        for a in FEATURES
        for b in FEATURES
    )
    return (
        _clip_outliers(features_df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.array(*map(F.avg, FEATURES)).alias("means"),
            F.expr(f"array({', '.join(covariance_exprs)})").alias("covariances"),
            F.expr("bit_or(shiftleft(1, pattern))").alias("patterns"),
        )
        .withColumn(
            "pattern", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(FEATURES) - 1)))
        )
        .where(F.bit_get("patterns", "pattern") == 1)
        .select(
            *SERIES_KEY,
            "pattern",
            "means",
            precision_udf("covariances", "pattern").alias("precision"),
        )
    )


def _feature_contributions() -> Column:
    """Return an array of each feature's contribution to the squared Mahalanobis distance."""
    num_features = len(FEATURES)
    terms = (
        f"{feature} * ("
        + " + ".join(
            f"get(precision, {i * num_features + j}) * {other}"
            for j, other in enumerate(FEATURES)
        )
        + ")"
        for i, feature in enumerate(FEATURES)
    )
    return F.expr(f"array({', '.join(terms)})")


def score_minutes(minutes_df: DataFrame) -> DataFrame:
    """Return each minute's ``anomaly_score``, its top contributor (``leading_feature``) and an ``is_unusual`` flag.

    A minute is scored on its non-null features, counted in ``features_used``. It is flagged as unusual if a
    normal minute has at most a 1 in 10,000 chance of reaching its score, or if all of its features are null.
    A minute with no trades or price movement scores high in an active series but is not a data quality issue, so it
    is labeled ``is_idle`` instead. Real returns have heavier tails than a Gaussian, so expect a higher flag rate.
    """
    features_df = materialize(_build_features(minutes_df))
    centered_cols = {
        name: F.coalesce(F.col(name) - F.get("means", i), F.lit(0.0))
        for i, name in enumerate(FEATURES)
    }
    contributions = F.col("parts")
    features_used = F.bit_count("pattern")
    squared_distance = F.greatest(
        sum(F.get(contributions, index) for index in range(len(FEATURES))), F.lit(0.0)
    )
    leading_feature = F.get(
        F.lit(list(FEATURES)),
        (F.array_position(contributions, F.array_max(contributions)) - 1).cast("int"),
    )
    return (
        lookup_join(features_df, _fit_baselines(features_df), [*SERIES_KEY, "pattern"])
        .withColumns(centered_cols)
        .withColumn("parts", _feature_contributions())
        .select(
            *SERIES_TIME_KEY,
            F.sqrt(squared_distance).alias("anomaly_score"),
            F.when(squared_distance > 0, leading_feature).alias("leading_feature"),
            features_used.alias("features_used"),
            "is_idle",
            (
                ~F.col("is_idle")
                & (
                    squared_distance
                    >= F.get(F.lit([0.0, *_ANOMALY_THRESHOLDS]), features_used)
                )
            ).alias("is_unusual"),
        )
    )
