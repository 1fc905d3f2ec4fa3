"""Volatility estimates from stored bars and minute data. Inputs have one row per key."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.functions.epochs import bucket_start, utc_date
from wickmill.functions.measures import bar_return
from wickmill.functions.numeric import approximate_quantiles, log_ratio
from wickmill.operators.decay import level_after, running_levels, starting_levels
from wickmill.operators.ordered import (
    collect_blocks,
    time_block_id,
    value_at,
    with_range_aggregates,
)
from wickmill.schemas import DAY, FIVE_MINUTES, HOUR, MINUTE, SERIES_KEY


def daily_volatility_estimates(hourly: DataFrame) -> DataFrame:
    """Estimate daily volatility three ways: from minute ranges (Parkinson), minute changes and hourly returns."""

    def to_daily_volatility(variance: Column, period_seconds: int) -> Column:
        return F.when(
            F.avg(variance) >= 0, F.sqrt(F.avg(variance) * (DAY / period_seconds))
        )

    return hourly.groupBy(*SERIES_KEY, utc_date("timestamp").alias("bar_date")).agg(
        F.count("*").alias("hours"),
        to_daily_volatility(
            F.col("ln_hi_lo_sqr_mean") / (4 * math.log(2)), MINUTE
        ).alias("range_volatility"),
        to_daily_volatility(F.try_divide("cl_diff_std", "cl") ** 2, MINUTE).alias(
            "change_volatility"
        ),
        to_daily_volatility(bar_return() ** 2, HOUR).alias("hourly_volatility"),
    )


def realized(
    minutes: DataFrame, steps: Sequence[int] = (MINUTE, FIVE_MINUTES, HOUR)
) -> DataFrame:
    """Compute daily realized volatility at each sampling step, excluding returns that span an empty bucket."""
    group_keys = [*SERIES_KEY, "step_seconds"]
    closes = (
        minutes.where(F.col("cl") > 0)
        .withColumn("step_seconds", F.explode(F.lit(list(steps)).cast("array<long>")))
        .groupBy(*group_keys, bucket_start("timestamp", "step_seconds").alias("bucket"))
        .agg(F.max_by("cl", "timestamp").alias("cl"))
        .withColumn("slot", F.expr("bucket div step_seconds"))
    )
    log_return = F.col("change")
    return (
        with_range_aggregates(
            closes, group_keys, 1, "slot", previous_cl=value_at("cl", -1)
        )
        .where(F.isnotnull("previous_cl"))
        .withColumn("change", log_ratio("cl", "previous_cl"))
        .groupBy(*group_keys, utc_date("bucket").alias("bar_date"))
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.sqrt(
                F.sum(F.when(log_return < 0, log_return * log_return).otherwise(0.0))
            ).alias("downside_volatility"),
        )
    )


def range_quantiles(minutes: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of each series' one-minute log range."""
    return (
        minutes.where((F.col("hi") >= F.col("lo")) & (F.col("lo") > 0))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("minutes"),
            *approximate_quantiles(log_ratio("hi", "lo"), p50=0.5, p90=0.9, p99=0.99),
        )
    )


def exponentially_weighted(
    bars: DataFrame, decay: float = 0.94, step: int = FIVE_MINUTES
) -> DataFrame:
    """Compute each bar's EWMA ``volatility`` over the full series, and its ``shock`` (return / previous volatility).

    The variance is seeded with the first squared return and decays once per bar, regardless of gaps between bars.
    """

    def compute_variances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            variances = [
                running_levels(
                    (1 - decay) * returns**2, np.array([decay]), initial_levels
                )[0]
                for returns, initial_levels in zip(batch["values"], batch["levels"])
            ]
            yield batch.assign(levels=variances)

    blocks = collect_blocks(bars, SERIES_KEY, time_block_id(step), bar_return())
    summaries = blocks.withColumns(
        {
            "length": F.array_size("values"),
            "decays": F.lit([decay]),
            "adds": F.array(
                level_after(F.transform("values", lambda r: (1 - decay) * r * r), decay)
            ),
            "seeds": F.array(F.get("values", 0) ** 2),
        }
    )
    seeded_blocks = blocks.join(
        starting_levels(summaries, SERIES_KEY), [*SERIES_KEY, "block"]
    )
    index = F.col("index")
    previous_volatility = F.when(
        (index > 0) | ~F.col("is_first"), F.sqrt(F.get("levels", index))
    )
    return (
        seeded_blocks.mapInPandas(compute_variances, seeded_blocks.schema)
        .select("*", F.posexplode("timestamps").alias("index", "timestamp"))
        .select(
            *SERIES_KEY,
            "timestamp",
            F.sqrt(F.get("levels", index + 1)).alias("volatility"),
            F.try_divide(F.get("values", index), previous_volatility).alias("shock"),
        )
    )
