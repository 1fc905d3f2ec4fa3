"""Resample bars by day or trade count, fill gaps and join across intervals. Inputs have one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.functions.epochs import utc_date
from wickmill.functions.measures import AGGREGATES
from wickmill.functions.numeric import all_finite, divide_if_positive
from wickmill.operators.joins import union_all
from wickmill.operators.ordered import (
    fold_after,
    fold_before,
    max_fold,
    min_fold,
    time_block_id,
    total,
    explode_range,
)
from wickmill.schemas import (
    FIVE_MINUTES,
    FLOW_MEASURES,
    HOUR,
    MINUTE,
    MINUTE_MEASURES,
    PRICE_MEASURES,
    SERIES_KEY,
    SERIES_TIME_KEY,
)


def _rollup_aggregates(*measures: str) -> list[Column]:
    """Return the aggregates for ``measures``. Prices and flows roll up from bars the same way as from minutes."""
    return [F.expr(AGGREGATES[name]).alias(name) for name in measures]


def resample_daily(hourly: DataFrame) -> DataFrame:
    """Aggregate hourly bars into daily bars by UTC date, including incomplete days."""
    return (
        hourly.groupBy(*SERIES_KEY, utc_date("timestamp").alias("bar_date"))
        .agg(
            F.count("*").alias("hours"),
            *_rollup_aggregates(*PRICE_MEASURES, *FLOW_MEASURES),
            F.avg("twap").alias("twap"),
        )
        .withColumn("vwap", divide_if_positive("amount", "volume"))
    )


def resample_by_trade_count(
    minutes: DataFrame, trades_per_bar: int = 5000
) -> DataFrame:
    """Build one bar per ``trades_per_bar`` trades. Minutes are never split, so a busy minute can skip bar numbers."""
    active_minutes = minutes.filter(
        all_finite(MINUTE_MEASURES) & (F.col("trades") >= 1)
    )
    return (
        fold_before(
            active_minutes,
            SERIES_KEY,
            time_block_id(MINUTE),
            earlier_trades=total("trades"),
        )
        .groupBy(
            *SERIES_KEY,
            F.floor(F.col("earlier_trades") / trades_per_bar).alias("bar_number"),
        )
        .agg(
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.count("*").alias("minutes"),
            *_rollup_aggregates(*PRICE_MEASURES, "volume", "trades"),
        )
    )


def fill_gaps(bars: DataFrame, step: int = FIVE_MINUTES) -> DataFrame:
    """Forward-fill gaps in a regular grid with the last close and zero volume; ``stale_seconds`` is that close's age."""
    aligned = bars.filter(F.col("timestamp") % step == 0)
    spans = fold_after(
        aligned, SERIES_KEY, time_block_id(step), following=min_fold("timestamp")
    )
    grid = explode_range(
        spans,
        "slot",
        F.col("timestamp"),
        F.coalesce(F.col("following") - step, "timestamp"),
        step,
    )
    stale_seconds = F.col("slot") - F.col("timestamp")
    is_observed = stale_seconds == 0
    return grid.select(
        *SERIES_KEY,
        F.col("slot").alias("timestamp"),
        *(
            F.when(is_observed, F.col(price)).otherwise(F.col("cl")).alias(price)
            for price in PRICE_MEASURES
        ),
        F.when(is_observed, F.col("volume")).otherwise(0.0).alias("volume"),
        stale_seconds.alias("stale_seconds"),
    )


def with_hourly_context(five_minute: DataFrame, hourly: DataFrame) -> DataFrame:
    """As-of join each 5m close to the latest hourly bar completed by the 5m bar's start, with no staleness limit.

    Hourly bars are unioned into the 5m timeline at their end times and then forward-filled.
    """
    hour_bar = F.struct(
        *(F.col(name).alias(f"hour_{name}") for name in ("timestamp", "twap", "cl_std"))
    )
    hour_ends = hourly.select(
        *SERIES_KEY,
        (F.col("timestamp") + HOUR).alias("timestamp"),
        hour_bar.alias("hour"),
    )
    timeline = union_all(
        [five_minute.select(*SERIES_TIME_KEY, "cl"), hour_ends]
    ).withColumn("is_bar", F.isnull("hour"))
    return (
        fold_before(
            timeline,
            SERIES_KEY,
            time_block_id(FIVE_MINUTES),
            ["timestamp", "is_bar"],
            context=max_fold("hour"),
        )
        .filter("is_bar")
        .select(*SERIES_TIME_KEY, "cl", "context.*")
        .withColumn("z_score", divide_if_positive("cl - hour_twap", "hour_cl_std"))
    )
