"""Audits of a decoded arrival log for late, out-of-order and missing records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickmill.functions.epochs import bucket_start, floor_div
from wickmill.operators.joins import lookup_join
from wickmill.operators.ordered import (
    BLOCK_ROWS,
    fold_before,
    max_fold,
    time_block_id,
    with_quantile_block,
    explode_range,
)
from wickmill.operators.revisions import clean_arrivals, with_lateness
from wickmill.schemas import ARRIVAL_ORDER, HOUR, MINUTE, SERIES_KEY, SERIES_TIME_KEY
from wickmill.scratch import materialize


def late_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the rows dropped as late, with their lateness and whether their minute had no on-time row."""
    arrival_keys = arrivals.select(*ARRIVAL_ORDER, *SERIES_TIME_KEY)
    with_blocks = with_quantile_block(
        arrival_keys, "seq", "arrival_block", time_block_id(MINUTE)
    ).distinct()
    # Sort by timestamp within each seq so that rows from the same call cannot mark each other as late.
    order_cols = ["seq", "timestamp", "pos"]
    with_watermark = fold_before(
        with_blocks,
        SERIES_KEY,
        F.col("arrival_block"),
        order_cols,
        newest_timestamp=max_fold("timestamp"),
    )
    late_rows = materialize(with_watermark.filter("newest_timestamp > timestamp"))
    # Once an arrival for a minute is late, all later ones are too, so only an earlier one can be on time.
    first_late = late_rows.groupBy(*SERIES_TIME_KEY).agg(
        F.min("seq").alias("first_late_seq")
    )
    lost_flags = (
        lookup_join(arrival_keys, first_late, SERIES_TIME_KEY)
        .groupBy(*SERIES_TIME_KEY)
        .agg(F.bool_and(F.col("seq") >= F.col("first_late_seq")).alias("minute_lost"))
    )
    late_seconds = (F.col("newest_timestamp") - F.col("timestamp")).alias(
        "late_seconds"
    )
    return lookup_join(late_rows, lost_flags, SERIES_TIME_KEY).select(
        *arrival_keys.columns, "newest_timestamp", late_seconds, "minute_lost"
    )


def late_rule_impact(arrivals: DataFrame) -> DataFrame:
    """Return the hours whose source rows would change if late arrivals counted, with the volume in both cases."""
    revision = F.struct(*ARRIVAL_ORDER, "volume")
    minutes = (
        with_lateness(clean_arrivals(arrivals, ["volume"]))
        .groupBy(*reversed(SERIES_TIME_KEY))
        .agg(
            F.max(revision).alias("full"),
            F.max(F.when(~F.col("is_late"), revision)).alias("kept"),
        )
    )
    return (
        minutes.groupBy(*SERIES_KEY, bucket_start("timestamp", HOUR).alias("timestamp"))
        .agg(
            F.count_if(F.isnull("kept")).alias("minutes_lost"),
            F.count_if(F.col("kept.seq") != F.col("full.seq")).alias("minutes_stale"),
            F.coalesce(F.sum("kept.volume"), F.lit(0.0)).alias("volume_kept"),
            F.coalesce(F.sum("full.volume"), F.lit(0.0)).alias("volume_full"),
        )
        .filter(F.col("minutes_lost") + F.col("minutes_stale") > 0)
    )


def _has_regressed(revision_col: str) -> Column:
    """Return whether any cumulative measure in ``revision_col`` regressed relative to the ``before`` column."""
    decreased_sql = " OR ".join(
        f"{revision_col}.{name} < before.{name}" for name in ("volume", "trades", "hi")
    )
    return F.expr(f"{decreased_sql} OR {revision_col}.lo > before.lo")


def revision_regressions(arrivals: DataFrame) -> DataFrame:
    """Find minutes whose cumulative measures regressed because a stale message overwrote a newer one.

    Consecutive revisions of a minute are compared within each arrival block, then across block boundaries.
    """
    cumulative_cols = ["volume", "trades", "hi", "lo"]
    minute_key = SERIES_TIME_KEY[::-1]
    block_window = Window.partitionBy(*minute_key, "arrival_block").orderBy(
        *ARRIVAL_ORDER
    )
    block_stats = (
        with_quantile_block(
            clean_arrivals(arrivals, cumulative_cols),
            "seq",
            "arrival_block",
            floor_div("pos", BLOCK_ROWS),
        )
        .distinct()
        .withColumn("revision", F.struct(*ARRIVAL_ORDER, *cumulative_cols))
        .withColumn("before", F.lag("revision").over(block_window))
        .withColumn("regressed_at", F.when(_has_regressed("revision"), F.col("seq")))
        .groupBy(*minute_key, "arrival_block")
        .agg(
            F.count("*").alias("arrivals"),
            F.count("regressed_at").alias("regressions"),
            F.min("regressed_at").alias("regressed_at"),
            F.max("volume").alias("peak_volume"),
            F.min("revision").alias("first"),
            F.max("revision").alias("last"),
        )
    )
    return (
        block_stats.withColumn(
            "before",
            F.lag("last").over(
                Window.partitionBy(*minute_key).orderBy("arrival_block")
            ),
        )
        .withColumn(
            "seam_regressed_at", F.when(_has_regressed("first"), F.col("first.seq"))
        )
        .groupBy(*minute_key)
        .agg(
            F.sum("arrivals").alias("arrivals"),
            (F.sum("regressions") + F.count("seam_regressed_at")).alias("regressions"),
            F.min(F.least("regressed_at", "seam_regressed_at")).alias(
                "first_regression_seq"
            ),
            F.max("last")["volume"].alias("final_volume"),
            F.max("peak_volume").alias("peak_volume"),
        )
        .filter(F.col("regressions") > 0)
        .select(
            *SERIES_TIME_KEY,
            "arrivals",
            "regressions",
            "first_regression_seq",
            "final_volume",
            "peak_volume",
        )
    )


def _minute_bit(timestamp: Column) -> Column:
    """Return the bit for a timestamp's minute in the 60-bit mask of its hour."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        (F.pmod(timestamp, HOUR) / MINUTE).cast("int"),
    )


def find_missing_minutes(arrivals: DataFrame) -> DataFrame:
    """Return the hours with missing minutes between each series' first and last timestamp, including empty hours."""
    hour_start = F.col("timestamp")
    hourly_masks = arrivals.groupBy(
        *SERIES_KEY, bucket_start("timestamp", HOUR).alias("timestamp")
    ).agg(F.bit_or(_minute_bit(F.col("timestamp"))).alias("present"))
    series_bounds = arrivals.groupBy(*SERIES_KEY).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    hours = explode_range(
        series_bounds,
        "timestamp",
        bucket_start("first", HOUR),
        bucket_start("last", HOUR),
        HOUR,
    )
    expected_mask = 2 * _minute_bit(
        F.least("last", hour_start + HOUR - 1)
    ) - _minute_bit(F.greatest("first", hour_start))
    missing_mask = F.col("missing")
    minutes_before_first_missing = F.bit_count(
        missing_mask.bitwiseAND(-missing_mask) - 1
    )
    return (
        hours.join(hourly_masks, list(SERIES_TIME_KEY), "left")
        .withColumn("missing", expected_mask - F.coalesce("present", F.lit(0)))
        .filter(missing_mask != 0)
        .select(
            *SERIES_TIME_KEY,
            F.bit_count(expected_mask).cast("long").alias("expected_minutes"),
            F.bit_count(expected_mask - missing_mask)
            .cast("long")
            .alias("present_minutes"),
            (hour_start + minutes_before_first_missing * MINUTE).alias("first_missing"),
        )
    )


def market_outages(arrivals: DataFrame) -> DataFrame:
    """Find time ranges with no data for any series in a market, and count the symbols that resumed immediately."""
    series_minutes = arrivals.select(
        *SERIES_KEY, bucket_start("timestamp", MINUTE).alias("timestamp")
    )
    market_minutes = series_minutes.drop("symbol").distinct()
    outage_bounds = (
        fold_before(
            market_minutes,
            ["market"],
            time_block_id(MINUTE),
            before=max_fold("timestamp"),
        )
        .withColumnRenamed("timestamp", "after")
        .filter(F.col("after") - F.col("before") > MINUTE)
        .withColumn("timestamp", F.explode(F.array("before", "after")))
    )
    symbol_presence = (
        lookup_join(series_minutes, materialize(outage_bounds), ["market", "timestamp"])
        .groupBy(*SERIES_KEY, "before", "after")
        .agg(
            (F.min("timestamp") == F.col("before")).alias("seen_before"),
            (F.max("timestamp") == F.col("after")).alias("seen_after"),
        )
    )
    return symbol_presence.groupBy(
        "market",
        (F.col("before") + MINUTE).alias("outage_start"),
        (F.col("after") - MINUTE).alias("outage_end"),
        (floor_div("after - before", MINUTE) - 1).alias("minutes"),
    ).agg(
        F.count_if("seen_before").alias("symbols_before"),
        F.count_if(F.col("seen_before") & F.col("seen_after")).alias(
            "symbols_returned"
        ),
    )
