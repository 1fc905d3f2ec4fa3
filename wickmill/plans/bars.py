"""Plans that build feature bars from the decoded arrival log."""

from pyspark.sql import DataFrame, SparkSession

from wickmill.operators import bars
from wickmill.plans import inputs
from wickmill.schemas import (
    BAR_MEASURES,
    DAY,
    HOUR,
    MINUTE,
    PRICE_MEASURES,
    SERIES_KEY,
    get_interval_measures,
)


def _build_bars_in_stored_schema(
    spark: SparkSession, data_dir: str, interval: str
) -> DataFrame:
    finished_df = bars.finished_bars(
        inputs.read_accepted_minutes(spark, data_dir), [interval]
    )
    return finished_df.selectExpr(
        "timestamp", *get_interval_measures(interval), "symbol", "market"
    )


def hourly_feature_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished hourly bars with 19 price, flow, volatility and slippage measures."""
    return _build_bars_in_stored_schema(spark, data_dir, "1h")


def five_minute_feature_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished 5-minute bars with all hourly measures except ``twap_5m``."""
    return _build_bars_in_stored_schema(spark, data_dir, "5m")


def longer_interval_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished 15-minute, 4-hour and daily bars."""
    buckets_df = bars.roll_up(
        inputs.read_accepted_minutes(spark, data_dir), [15 * MINUTE, 4 * HOUR, DAY]
    )
    return bars.filter_finished_buckets(buckets_df).selectExpr(
        *SERIES_KEY, "interval_seconds", "timestamp", *BAR_MEASURES
    )


def open_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provisional 5-minute and hourly bars for each series' open buckets."""
    return bars.open_bars(inputs.read_accepted_minutes(spark, data_dir))


def rejected_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed buckets that produce no bar, with the names of their null measures."""
    return bars.rejected_bars(inputs.read_accepted_minutes(spark, data_dir))


def accepted_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to bar aggregation: the latest on-time revision of each minute."""
    return inputs.read_accepted_minutes(spark, data_dir).drop("newest")


def minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute features used to compute the bar measures."""
    return bars.describe_minutes(
        inputs.read_latest_minutes(spark, data_dir, *PRICE_MEASURES)
    )
