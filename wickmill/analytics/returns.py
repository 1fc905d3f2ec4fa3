"""Per-series returns from hourly bars. Horizons are time-based rather than row-based, so gaps never extend them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.functions.measures import bar_return
from wickmill.functions.numeric import log_ratio, divide_if_positive
from wickmill.operators.joins import lookup_join
from wickmill.operators.ordered import (
    fold_before,
    max_fold,
    time_block_id,
    trailing_frame,
    value_at,
    with_range_aggregates,
)
from wickmill.schemas import DAY, HOUR, SERIES_KEY, SERIES_TIME_KEY


def with_next_hour(hourly: DataFrame, outcome: Column) -> DataFrame:
    """Add the next hour's ``outcome`` to each bar, keeping only bars with positive volume and a non-null outcome."""
    labeled = with_range_aggregates(
        hourly, SERIES_KEY, HOUR, outcome=value_at(outcome, HOUR)
    )
    return labeled.filter(F.isnotnull("outcome") & (F.col("volume") > 0))


def forward_twap(
    hourly: DataFrame, horizons: tuple[int, ...] = (1, 4, 24)
) -> DataFrame:
    """Compute forward returns, entering at the next hour's TWAP and exiting at the TWAP ``horizons`` hours later."""
    price = F.when(F.col("twap") > 0, F.col("twap"))
    exit_prices = {
        f"return_{hours}h": value_at(price, (1 + hours) * HOUR) for hours in horizons
    }
    return with_range_aggregates(
        hourly, SERIES_KEY, HOUR, entry_price=value_at(price, HOUR), **exit_prices
    ).select(
        *SERIES_TIME_KEY,
        "entry_price",
        *((F.col(name) / F.col("entry_price") - 1).alias(name) for name in exit_prices),
    )


def trailing_24h_features(hourly: DataFrame) -> DataFrame:
    """Compute momentum, volatility, range and turnover over the 24 hours up to and including each bar."""
    aggregates = {
        "bars": F.count("*"),
        "first_op": F.first("op"),
        "volatility": F.stddev_samp("bar_return"),
        "hi_24h": F.max("hi"),
        "lo_24h": F.min("lo"),
        "amount_24h": F.sum("amount"),
        "bought_24h": F.sum("buy_amount"),
    }
    frames = {
        name: trailing_frame(aggregate, DAY) for name, aggregate in aggregates.items()
    }
    return with_range_aggregates(
        hourly.withColumn("bar_return", bar_return()), SERIES_KEY, HOUR, **frames
    ).select(
        *SERIES_TIME_KEY,
        "bars",
        log_ratio("cl", "first_op").alias("momentum"),
        "volatility",
        "hi_24h",
        "lo_24h",
        "amount_24h",
        divide_if_positive("bought_24h", "amount_24h").alias("buy_share"),
    )


def max_drawdown(hourly: DataFrame) -> DataFrame:
    """Compute each series' maximum close-to-close drawdown, with its peak, trough and recovery timestamps.

    Timestamps are negated so that ties resolve to the earliest bar.
    """
    neg_timestamp = (-F.col("timestamp")).alias("earliness")
    close = F.struct("cl", neg_timestamp)
    peak = F.greatest(close, "earlier_peak")
    drawdown = F.struct(
        (1 - F.col("cl") / peak["cl"]).alias("depth"), neg_timestamp, peak.alias("peak")
    )
    max_drawdowns = (
        fold_before(
            hourly, SERIES_KEY, time_block_id(HOUR), earlier_peak=max_fold(close)
        )
        .groupBy(*SERIES_KEY)
        .agg(F.max(drawdown).alias("fall"))
    )
    has_drawdown = F.col("fall.depth") > 0
    troughs = max_drawdowns.select(
        *SERIES_KEY,
        F.col("fall.depth").alias("max_drawdown"),
        F.when(has_drawdown, -F.col("fall.peak.earliness")).alias("peak_timestamp"),
        F.when(has_drawdown, -F.col("fall.earliness")).alias("trough_timestamp"),
        F.col("fall.peak.cl").alias("peak_cl"),
    )
    is_recovered = (F.col("timestamp") > F.col("trough_timestamp")) & (
        F.col("cl") >= F.col("peak_cl")
    )
    return (
        lookup_join(hourly, troughs, SERIES_KEY)
        .groupBy(*SERIES_KEY, "max_drawdown", "peak_timestamp", "trough_timestamp")
        .agg(
            F.min(F.when(is_recovered, F.col("timestamp"))).alias("recovery_timestamp")
        )
    )
