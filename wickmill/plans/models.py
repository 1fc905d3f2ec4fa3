"""Models fitted on the recorded tables."""

from pyspark.sql import DataFrame, SparkSession

from wickmill.models import anomalies, factor, forecast, garch, regimes
from wickmill.operators.revisions import deduplicate_stored_bars
from wickmill.plans.inputs import (
    read_five_minute_bars,
    read_hourly_bars,
    read_latest_minutes,
)
from wickmill.schemas import PRICE_MEASURES, SERIES_TIME_KEY
from wickmill.sources.tables import read_table

_SHAPE_OF_A_BAR = ("op", "cl", "volume", "buy_volume", "ln_hi_lo_mean")


def leading_return_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' loading on the first principal component of its market's hourly returns."""
    return factor.fit_leading_factor(read_hourly_bars(spark, data_dir, "op", "cl"))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample forecasts of the next hour's log range variance, with the actual values."""
    stored_bars = read_table(spark, data_dir, "stored_bars_1h").select(
        *SERIES_TIME_KEY, "load_id", "ln_hi_lo_sqr_mean"
    )
    return forecast.forecast_range_variance(deduplicate_stored_bars(stored_bars))


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample probabilities that the price rises in the next hour, with the actual labels."""
    return forecast.classify_direction(
        read_hourly_bars(spark, data_dir, *_SHAPE_OF_A_BAR, "twap")
    )


def walk_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-hour returns with a model retrained daily on the preceding week."""
    return forecast.walk_forward(read_hourly_bars(spark, data_dir, *_SHAPE_OF_A_BAR))


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each series' 5-minute returns."""
    return garch.fit_garch(read_five_minute_bars(spark, data_dir, "op", "cl"))


def market_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hourly bars with nonzero volume into four trading regimes."""
    return regimes.cluster_regimes(read_hourly_bars(spark, data_dir, *_SHAPE_OF_A_BAR))


def minute_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each minute's deviation from its series' typical return, range, volume and taker share."""
    return anomalies.score_minutes(
        read_latest_minutes(spark, data_dir, *PRICE_MEASURES, "volume", "buy_volume")
    )
