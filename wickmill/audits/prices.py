"""Data quality checks for minute bars. ``minutes`` must have one row per series and timestamp, and no NaN values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.functions.numeric import any_of, matching_names
from wickmill.operators.joins import lookup_join
from wickmill.operators.ordered import (
    RangeFrame,
    fold_before,
    max_fold,
    time_block_id,
    with_range_aggregates,
)
from wickmill.operators.revisions import get_latest_timestamps
from wickmill.schemas import (
    FIVE_MINUTES,
    FLOW_MEASURES,
    MINUTE,
    MINUTE_MEASURES,
    PRICE_MEASURES,
    SERIES_KEY,
    SERIES_TIME_KEY,
)


def find_rule_violations(minutes: DataFrame) -> DataFrame:
    """Return one row per minute and violated rule. A comparison with null does not count as a violation."""
    rules = {
        "missing_value": any_of(F.isnull(name) for name in MINUTE_MEASURES),
        "nonpositive_price": F.least(*PRICE_MEASURES) <= 0,
        "bad_range": (F.col("hi") < F.greatest("op", "cl", "lo"))
        | (F.col("lo") > F.least("op", "cl")),
        "negative_flow": F.least(*FLOW_MEASURES) < 0,
        "buy_exceeds_total": (F.col("buy_volume") > F.col("volume"))
        | (F.col("buy_amount") > F.col("amount")),
    }
    invalid_minutes = minutes.filter(any_of(rules.values()))
    return invalid_minutes.select(
        *SERIES_TIME_KEY, F.explode(matching_names(rules)).alias("broken_rule"), "seq"
    )


def price_spikes(
    minutes: DataFrame,
    radius_seconds: int = FIVE_MINUTES,
    min_neighbours: int = 5,
    threshold: float = 0.1,
) -> DataFrame:
    """Find outlier closes that deviate from the rolling median of the positive closes within ``radius_seconds``."""
    closes = minutes.select(*SERIES_TIME_KEY, "cl").filter(F.col("cl") > 0)
    neighbour_count = F.array_size("around")
    median = (
        F.get("around", F.shiftright(neighbour_count - 1, 1))
        + F.get("around", F.shiftright(neighbour_count, 1))
    ) / 2
    return (
        with_range_aggregates(
            closes,
            SERIES_KEY,
            MINUTE,
            around=RangeFrame(F.collect_list("cl"), -radius_seconds, radius_seconds),
        )
        .withColumn("around", F.sort_array("around"))
        .select(
            *SERIES_TIME_KEY,
            "cl",
            median.alias("median_cl"),
            neighbour_count.cast("long").alias("neighbours")
        )
        .withColumn("deviation", F.try_divide("cl", "median_cl") - 1)
        .filter(
            (F.col("neighbours") >= min_neighbours) & (F.abs("deviation") > threshold)
        )
    )


def find_zero_volume_spans(minutes: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Find spans of consecutive minutes with exactly zero volume, which indicate a halted or frozen symbol."""
    timestamp = F.col("timestamp")
    flagged = minutes.select(
        *SERIES_TIME_KEY, F.col("volume").eqNullSafe(0).alias("idle")
    )
    previous_minute = RangeFrame(F.max(F.struct("timestamp", "idle")), -MINUTE, -1)
    continues_span = F.col("previous.idle") & (
        F.col("previous.timestamp") == timestamp - MINUTE
    )
    idle_minutes = (
        with_range_aggregates(flagged, SERIES_KEY, MINUTE, previous=previous_minute)
        .filter("idle")
        .select(
            *SERIES_TIME_KEY,
            F.when(continues_span, None).otherwise(timestamp).alias("start")
        )
    )
    idle_spans = (
        fold_before(
            idle_minutes,
            SERIES_KEY,
            time_block_id(MINUTE),
            earlier_start=max_fold("start"),
        )
        .groupBy(
            *SERIES_KEY, F.coalesce("start", "earlier_start").alias("first_timestamp")
        )
        .agg(F.max("timestamp").alias("last_timestamp"), F.count("*").alias("minutes"))
        .filter(F.col("minutes") >= min_minutes)
    )
    return (
        lookup_join(idle_spans, get_latest_timestamps(minutes), SERIES_KEY)
        .withColumn("still_idle", F.col("last_timestamp") == F.col("newest"))
        .drop("newest")
    )
