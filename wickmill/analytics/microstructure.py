"""Market microstructure metrics: trading costs, order flow and price impact. Inputs have one row per key."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickmill.functions.epochs import bucket_start, utc_date
from wickmill.functions.measures import bar_return, close_change, net_taker_flow
from wickmill.functions.numeric import log_ratio, pearson, divide_if_positive
from wickmill.operators.bars import with_bucket_neighbors
from wickmill.operators.ordered import trailing_frame, with_range_aggregates
from wickmill.schemas import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    SERIES_KEY,
    SERIES_TIME_KEY,
)

BASIS_POINTS = 10_000


def high_low_spread(minutes: DataFrame) -> DataFrame:
    """Estimate the hourly bid-ask spread from the high-low ranges of adjacent minutes (Corwin and Schultz, 2012)."""
    prev_minute = (
        Window.partitionBy("hour", *SERIES_KEY)
        .orderBy("timestamp")
        .rangeBetween(-MINUTE, -MINUTE)
    )
    pairs = (
        minutes.filter((F.col("hi") >= F.col("lo")) & (F.col("lo") > 0))
        .withColumn("hour", bucket_start("timestamp", HOUR))
        .withColumns(
            {
                "previous_hi": F.max("hi").over(prev_minute),
                "previous_lo": F.max("lo").over(prev_minute),
            }
        )
        .filter(F.isnotnull("previous_hi"))
    )
    beta = log_ratio("hi", "lo") ** 2 + log_ratio("previous_hi", "previous_lo") ** 2
    pair_log_range = log_ratio("greatest(hi, previous_hi)", "least(lo, previous_lo)")
    k = 3 - 2 * math.sqrt(2)
    return (
        pairs.withColumn(
            "alpha",
            F.sqrt(beta) * ((math.sqrt(2) - 1) / k) - pair_log_range / math.sqrt(k),
        )
        .groupBy(*SERIES_KEY, F.col("hour").alias("timestamp"))
        .agg(
            F.count("*").alias("pairs"),
            F.avg("alpha").alias("alpha"),
            F.avg(F.greatest(2 * F.tanh(F.col("alpha") / 2), F.lit(0.0))).alias(
                "spread"
            ),
        )
    )


def direction_entropy(minutes: DataFrame) -> DataFrame:
    """Compute the hourly Shannon entropy, in bits, of the direction of close changes (up, down or flat)."""
    change = close_change(F.col("span"))
    directions = {"ups": change > 0, "downs": change < 0, "flats": change == 0}
    n_changes = sum(F.col(name) for name in directions)
    terms = (
        F.when(
            F.col(name) > 0, F.col(name) * F.log2(n_changes / F.col(name))
        ).otherwise(0.0)
        for name in directions
    )
    return (
        with_bucket_neighbors(minutes, HOUR)
        .groupBy(*SERIES_KEY, F.col("span").alias("timestamp"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in directions.items()
            )
        )
        .filter(n_changes > 0)
        .withColumn("entropy", sum(terms) / n_changes)
    )


def order_flow(bars: DataFrame) -> DataFrame:
    """Compute each bar's VWAP by side, taker imbalance, mean trade size and cumulative net buying for the day."""
    day_window = Window.partitionBy(
        bucket_start("timestamp", DAY), *SERIES_KEY
    ).orderBy("timestamp")
    return bars.select(
        *SERIES_TIME_KEY,
        divide_if_positive("amount", "volume").alias("vwap"),
        divide_if_positive("buy_amount", "buy_volume").alias("buy_vwap"),
        divide_if_positive("amount - buy_amount", "volume - buy_volume").alias(
            "sell_vwap"
        ),
        divide_if_positive("2 * buy_volume - volume", "volume").alias("imbalance"),
        divide_if_positive("amount", "trades").alias("trade_amount"),
        F.sum(net_taker_flow()).over(day_window).alias("day_net_buying"),
    )


def twap_slippage(hourly: DataFrame) -> DataFrame:
    """Compute daily slippage, in basis points, of hourly TWAP orders filled at each minute's worst price."""
    buy_bps = BASIS_POINTS * (F.col("hi_twap") - F.col("twap")) / F.col("twap")
    sell_bps = BASIS_POINTS * (F.col("twap") - F.col("lo_twap")) / F.col("twap")
    weight = F.when(F.col("amount") > 0, F.col("amount"))
    return (
        hourly.filter(F.col("twap") > 0)
        .groupBy(*SERIES_KEY, utc_date("timestamp").alias("bar_date"))
        .agg(
            F.count("*").alias("hours"),
            F.avg(buy_bps).alias("buy_bps"),
            F.avg(sell_bps).alias("sell_bps"),
            F.max(buy_bps + sell_bps).alias("worst_round_trip_bps"),
            (F.sum(weight * (buy_bps + sell_bps)) / F.sum(weight)).alias(
                "weighted_round_trip_bps"
            ),
        )
    )


def price_impact(bars: DataFrame, min_bars: int = 12) -> DataFrame:
    """Fit a daily least-squares regression of bar returns, in basis points, on net taker flow."""
    samples = bars.withColumns(
        {"x": net_taker_flow(), "y": BASIS_POINTS * bar_return()}
    )
    return (
        samples.groupBy(*SERIES_KEY, utc_date("timestamp").alias("bar_date"))
        .agg(
            F.count("*").alias("bars"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.when(F.min("y") < F.max("y"), pearson("x", "y")).alias("correlation"),
            (F.min("x") < F.max("x")).alias("flow_varies"),
        )
        .filter((F.col("bars") >= min_bars) & F.col("flow_varies"))
        .drop("flow_varies")
    )


def intraday_profile(hourly: DataFrame) -> DataFrame:
    """Aggregate turnover and range by UTC hour of day. The median reads one value per day, and the window 24 rows."""
    return (
        hourly.groupBy(
            *SERIES_KEY,
            (F.pmod("timestamp", DAY) / HOUR).cast("int").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("bars"),
            F.avg("amount").alias("mean_amount"),
            F.median("amount").alias("median_amount"),
            F.avg("ln_hi_lo_mean").alias("mean_log_range"),
        )
        .withColumn(
            "day_amount", F.sum("mean_amount").over(Window.partitionBy(*SERIES_KEY))
        )
        .withColumn("amount_share", divide_if_positive("mean_amount", "day_amount"))
        .select(
            *SERIES_KEY,
            "hour_of_day",
            "bars",
            "mean_amount",
            "median_amount",
            "amount_share",
            "mean_log_range",
        )
    )


def spot_perp_basis(bars: DataFrame, step: int = FIVE_MINUTES) -> DataFrame:
    """Compute each symbol's perpetual premium over spot, per bar and as a trailing 8-hour average."""
    pivot_columns = (
        F.max(F.when(F.col("market") == market, F.col(name))).alias(f"{market}_{name}")
        for name in ("cl", "amount")
        for market in ("perp", "spot")
    )
    paired = (
        bars.groupBy("symbol", "timestamp")
        .agg(*pivot_columns)
        .filter(F.isnotnull("perp_cl") & F.isnotnull("spot_cl"))
        .withColumn(
            "basis_bps",
            BASIS_POINTS * (F.col("perp_cl") - F.col("spot_cl")) / F.col("spot_cl"),
        )
    )
    perp_share = divide_if_positive("perp_amount", "perp_amount + spot_amount")
    return with_range_aggregates(
        paired,
        ["symbol"],
        step,
        basis_8h_bps=trailing_frame(F.avg("basis_bps"), 8 * HOUR),
    ).select(
        "symbol",
        "timestamp",
        "perp_cl",
        "spot_cl",
        "basis_bps",
        "basis_8h_bps",
        perp_share.alias("perp_amount_share"),
    )
