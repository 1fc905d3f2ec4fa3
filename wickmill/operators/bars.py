"""Aggregate minute bars into feature bars.

``minutes`` always has one row per series and timestamp, with the nine measures and the series'
``newest`` timestamp. A bucket is finished once its own series has a minute in a later bucket,
regardless of wall-clock time and other series.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickmill.functions.epochs import bucket_start
from wickmill.functions.measures import bar_aggregates, close_change, minute_terms
from wickmill.functions.numeric import matching_names_csv
from wickmill.operators.joins import lookup_join
from wickmill.operators.ordered import fold_before, time_block_id, total
from wickmill.operators.revisions import latest_minutes, get_latest_timestamps
from wickmill.schemas import (
    BAR_KEY,
    BAR_MEASURES,
    FIVE_MINUTES,
    HOUR,
    INTERVALS,
    MINUTE,
    SERIES_KEY,
    SERIES_TIME_KEY,
)
from wickmill.scratch import materialize


def with_bucket_neighbors(minutes: DataFrame, seconds: int) -> DataFrame:
    """Add the bucket start (``span``), plus the previous timestamp, previous close and next timestamp in the bucket."""
    span_window = Window.partitionBy("symbol", "market", "span").orderBy("timestamp")
    return minutes.withColumn("span", bucket_start("timestamp", seconds)).withColumns(
        {
            "previous_timestamp": F.lag("timestamp").over(span_window),
            "previous_cl": F.lag("cl").over(span_window),
            "next_timestamp": F.lead("timestamp").over(span_window),
        }
    )


def roll_up(
    minutes: DataFrame, bar_lengths: Iterable[int], **extra_aggregates: Column
) -> DataFrame:
    """Aggregate minutes directly into one row per non-empty bucket of each length (``interval_seconds``).

    Besides the measures and ``extra_aggregates``, each bucket has its count of ``minutes``, ``newest_timestamp``
    and an ``is_open`` flag. All lengths share one shuffle, partitioned by a span equal to their least common multiple.
    """
    bar_lengths = list(bar_lengths)
    if not bar_lengths or any(
        length <= 0 or length % FIVE_MINUTES for length in bar_lengths
    ):
        raise ValueError(
            f"bar lengths must be positive multiples of {FIVE_MINUTES} seconds, not {bar_lengths}"
        )
    seconds = F.col("interval_seconds")
    bucket = F.col("bucket")
    return (
        with_bucket_neighbors(minutes, math.lcm(*bar_lengths))
        .withColumns(minute_terms())
        .withColumn(
            "interval_seconds", F.explode(F.lit(bar_lengths).cast("array<long>"))
        )
        .withColumn("bucket", bucket_start("timestamp", "interval_seconds"))
        .withColumn("cl_diff", close_change(bucket))
        .groupBy("span", *SERIES_KEY, "interval_seconds", "bucket")
        .agg(
            F.count("*").alias("minutes"),
            F.max("timestamp").alias("newest_timestamp"),
            (F.max("newest") - bucket < seconds).alias("is_open"),
            *bar_aggregates(),
            *(value.alias(name) for name, value in extra_aggregates.items()),
        )
        .withColumnRenamed("bucket", "timestamp")
        .drop("span")
    )


def _has_all_measures() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in BAR_MEASURES))


def filter_finished_buckets(buckets: DataFrame) -> DataFrame:
    """Keep buckets that are closed, have no null measures and start after a new series' initial cursor (0)."""
    return buckets.filter(
        ~F.col("is_open") & _has_all_measures() & (F.col("timestamp") > 0)
    )


def buckets_to_bars(buckets: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert standard-interval buckets to bars, adding ``bar_interval`` and setting ``twap_5m`` to null for '5m'."""
    seconds = F.col("interval_seconds")
    label = F.coalesce(
        *(F.when(seconds == length, name) for name, length in INTERVALS.items())
    )
    bars = buckets.withColumns(
        {
            "bar_interval": label,
            "twap_5m": F.when(seconds > FIVE_MINUTES, F.col("twap_5m")),
        }
    )
    return bars.selectExpr(*BAR_KEY, *extra_columns, *BAR_MEASURES)


def finished_bars(
    minutes: DataFrame, intervals: Iterable[str] = tuple(INTERVALS)
) -> DataFrame:
    """Return the finished bars for the given intervals."""
    return buckets_to_bars(
        filter_finished_buckets(
            roll_up(minutes, (INTERVALS[name] for name in intervals))
        )
    )


def history_bars(history: DataFrame) -> DataFrame:
    """Build finished bars from decoded history. It is the exchange's authoritative record, so no rows count as late."""
    return finished_bars(
        lookup_join(
            latest_minutes(history),
            materialize(get_latest_timestamps(history)),
            SERIES_KEY,
        )
    )


def unfinished_minutes(minutes: DataFrame) -> DataFrame:
    """Return the minutes that still belong to an open bucket of any standard interval."""
    return minutes.filter(
        F.col("timestamp") >= bucket_start("newest", max(INTERVALS.values()))
    )


def open_bars(minutes: DataFrame) -> DataFrame:
    """Return the provisional bar for the latest bucket of each series and interval, even if measures are null."""
    buckets = roll_up(unfinished_minutes(minutes), INTERVALS.values())
    return buckets_to_bars(buckets.filter("is_open"), "minutes", "newest_timestamp")


def rejected_bars(minutes: DataFrame) -> DataFrame:
    """Return the closed buckets excluded from storage, listing the offending columns in ``null_measures``."""
    buckets = roll_up(minutes, INTERVALS.values()).filter(
        ~F.col("is_open") & ~_has_all_measures()
    )
    null_checks = {name: F.isnull(name) for name in BAR_MEASURES}
    null_checks["twap_5m"] &= F.col("bar_interval") != "5m"
    return buckets_to_bars(buckets, "minutes").select(
        *BAR_KEY, "minutes", matching_names_csv(null_checks).alias("null_measures")
    )


def describe_minutes(minutes: DataFrame) -> DataFrame:
    """Return each minute's row number in its series, its buckets and the terms it contributes to their measures."""
    numbered = with_bucket_neighbors(
        fold_before(
            minutes, SERIES_KEY, time_block_id(MINUTE), earlier=total(F.lit(1))
        ),
        HOUR,
    )
    bucket_5m = bucket_start("timestamp", FIVE_MINUTES)
    bucket_1h = bucket_start("timestamp", HOUR)
    return numbered.withColumns(minute_terms()).select(
        *SERIES_TIME_KEY,
        (F.col("earlier") + 1).alias("minute_number"),
        bucket_5m.alias("bucket_5m"),
        bucket_1h.alias("bucket_1h"),
        "hi_op",
        "lo_op",
        "ln_hi_lo",
        "ln_hi_lo_sqr",
        close_change(bucket_5m).alias("cl_diff_5m"),
        close_change(bucket_1h).alias("cl_diff_1h"),
        "close_5m",
    )
