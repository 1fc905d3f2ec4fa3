"""Next-hour forecasts from hourly bars. Every model is trained on earlier bars and scored on later bars only."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.analytics.returns import with_next_hour
from wickmill.functions.epochs import floor_div
from wickmill.functions.measures import bar_return, buy_share
from wickmill.functions.numeric import finite_or_null
from wickmill.operators.joins import lookup_join
from wickmill.operators.ordered import trailing_frame, value_at, with_range_aggregates
from wickmill.schemas import DAY, HOUR, SERIES_KEY, SERIES_TIME_KEY
from wickmill.scratch import materialize

# Log-odds are clipped to this bound so that no probability is exactly 0 or 1.
_MAX_LOG_ODDS = 20.0


def split_by_time(
    examples_df: DataFrame, training_percent: int = 80
) -> tuple[DataFrame, DataFrame] | None:
    """Split the examples into train and test sets at ``training_percent`` of their time range.

    Return None if there are fewer than two distinct timestamps, which would leave the training set empty.
    """
    min_ts, max_ts = examples_df.agg(F.min("timestamp"), F.max("timestamp")).first()
    if min_ts == max_ts:
        return None
    is_train = (F.col("timestamp") - min_ts) * 100 < (
        max_ts - min_ts
    ) * training_percent
    return examples_df.where(is_train), examples_df.where(~is_train)


def _moments(feature_cols: Sequence[str], target_col: str) -> list[Column]:
    """Return aggregates for the normal equations of a linear fit with intercept, in row-major order.

    The aggregates are additive across groups.
    """
    regressors = ["1D", *feature_cols]
    products = (
        f"{left} * {right}"
        for left in regressors
        for right in (*regressors, target_col)
    )
    return [
        F.expr(f"sum({product}) AS moment_{index}")
        for index, product in enumerate(products)
    ]


def _solve_ridge(moments: Sequence[float], penalty: float) -> np.ndarray:
    """Solve for the intercept and coefficients from the ``_moments`` aggregates.

    ``penalty`` must be positive and is not applied to the intercept.
    """
    num_params = math.isqrt(len(moments))
    equations = np.reshape(moments, (num_params, num_params + 1))
    gram = equations[:, :-1] + np.diag([0.0] + [penalty] * (num_params - 1))
    # Scale to a unit diagonal so that one very large feature cannot reduce the others to rounding noise.
    scale = np.sqrt(gram.diagonal())
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), equations[:, -1] / scale)[0]
        / scale
    )


def _linear_predictor(weights: Column, feature_cols: Sequence[str]) -> Column:
    return sum(
        (weights[index] * F.col(name) for index, name in enumerate(feature_cols, 1)),
        weights[0],
    )


def forecast_range_variance(hourly: DataFrame) -> DataFrame:
    """Forecast the log of the next hour's ``ln_hi_lo_sqr_mean`` for the last 20% of the time range.

    The model is a heterogeneous autoregression (Corsi, 2009) pooled over all series: linear in the
    current bar's value and the series' trailing six-hour and one-day means.
    """
    feature_cols = ["own", "six_hour_mean", "day_mean"]
    log_variance_df = hourly.select(
        *SERIES_TIME_KEY, F.ln(finite_or_null("ln_hi_lo_sqr_mean")).alias("own")
    ).dropna()
    frames = {
        "actual": value_at("own", HOUR),
        "six_hour_mean": trailing_frame(F.avg("own"), 6 * HOUR),
        "day_mean": trailing_frame(F.avg("own"), DAY),
    }
    examples_df = materialize(
        with_range_aggregates(log_variance_df, SERIES_KEY, HOUR, **frames).where(
            F.isnotnull("actual")
        )
    )
    if not (splits := split_by_time(examples_df)):
        return examples_df.select(
            *SERIES_TIME_KEY, "actual", F.col("own").alias("predicted")
        ).limit(0)
    train_df, test_df = splits
    weights = _solve_ridge(
        train_df.agg(*_moments(feature_cols, "actual")).first(), penalty=1e-6
    )
    return test_df.select(
        *SERIES_TIME_KEY,
        "actual",
        _linear_predictor(F.lit(weights), feature_cols).alias("predicted"),
    )


def _fit_logistic(train_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit a logistic regression on the ``rose`` label and return its clipped log-odds as a column expression."""
    assembled_df = train_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col("rose").cast("double"),
    )
    model = LogisticRegression(labelCol="rose", family="binomial").fit(assembled_df)
    log_odds = _linear_predictor(
        F.lit([model.intercept, *model.coefficients.toArray().tolist()]), feature_cols
    )
    return F.least(F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS))


def classify_direction(hourly: DataFrame) -> DataFrame:
    """Predict the probability that the next hour closes above its open, for the last 20% of the time range.

    Two logistic models are fitted: one on the taker-buy share alone, and one that adds the bar's return, the gap
    between its TWAP and close, and its range. Returns are mostly noise, so the larger model is used only if it
    has a lower Bayesian information criterion (BIC) on the training set.
    """
    features = {
        "buy_share": buy_share(),
        "momentum": bar_return(),
        "twap_gap": F.tanh(F.try_divide("twap", "cl") - 1),
        "log_range": F.col("ln_hi_lo_mean"),
    }
    labeled_df = with_next_hour(hourly, F.col("cl") > F.col("op")).withColumns(features)
    examples_df = materialize(
        labeled_df.select(*SERIES_TIME_KEY, F.col("outcome").alias("rose"), *features)
    )
    if not (splits := split_by_time(examples_df)):
        return examples_df.select(
            *SERIES_TIME_KEY, "rose", F.lit(0.5).alias("probability")
        ).limit(0)
    train_df, test_df = splits
    feature_sets = [["buy_share"], list(features)]
    models = [_fit_logistic(train_df, feature_cols) for feature_cols in feature_sets]
    bic_scores = train_df.agg(
        *(
            2
            * F.sum(
                F.log1p(F.exp(F.when(F.col("rose"), -log_odds).otherwise(log_odds)))
            )
            + len(feature_cols) * F.ln(F.count("*"))
            for feature_cols, log_odds in zip(feature_sets, models)
        )
    ).first()
    return test_df.select(
        *SERIES_TIME_KEY,
        "rose",
        (1 / (1 + F.exp(-models[np.argmin(bic_scores)]))).alias("probability"),
    )


def walk_forward(
    hourly: DataFrame, training_days: int = 7, min_rows: int = 10, penalty: float = 1.0
) -> DataFrame:
    """Predict next-hour returns, in percent, with a ridge model per market refitted daily on the preceding days.

    Each day's examples are aggregated once into normal equations, which are then summed over each training window.
    """

    @F.pandas_udf("array<double>")
    def solve_ridge_udf(moments: pd.Series) -> pd.Series:
        return moments.map(lambda sums: _solve_ridge(sums, penalty))

    features = {
        "momentum": 100 * bar_return(),
        "imbalance": 2 * buy_share() - 1,
        "width": 100 * F.col("ln_hi_lo_mean"),
    }
    day = F.col("day")
    examples_df = with_next_hour(hourly, 100 * bar_return()).withColumns(
        features | {"day": floor_div("timestamp", DAY)}
    )
    daily_moments_df = examples_df.groupBy("market", "day").agg(
        *_moments(list(features), "outcome")
    )
    moments = F.array(
        *(
            F.sum(name)
            for name in daily_moments_df.columns
            if name.startswith("moment_")
        )
    )
    models_df = (
        daily_moments_df.withColumn(
            "day", F.explode(F.sequence(day + 1, day + training_days))
        )
        .groupBy("market", "day")
        .agg(
            F.sum("moment_0").cast("long").alias("training_rows"),
            moments.alias("moments"),
        )
        .where(F.col("training_rows") >= min_rows)
        .select(
            "market",
            "day",
            "training_rows",
            solve_ridge_udf("moments").alias("weights"),
        )
    )
    return lookup_join(examples_df, models_df, ["market", "day"]).select(
        *SERIES_TIME_KEY,
        "training_rows",
        F.col("outcome").alias("actual"),
        _linear_predictor(F.col("weights"), list(features)).alias("predicted"),
    )
