"""Audits of stored bars. ``stored_bars`` holds the bars of all intervals, identified by ``bar_interval``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.audits.liveness import HEARTBEAT_TIMEOUT
from wickmill.functions.epochs import bucket_start, floor_div, interval_seconds
from wickmill.functions.numeric import all_finite, any_of, differs
from wickmill.operators.joins import lookup_join
from wickmill.operators.ordered import (
    fold_before,
    max_fold,
    time_block_id,
    explode_range,
)
from wickmill.operators.revisions import deduplicate_stored_bars
from wickmill.schemas import (
    BAR_KEY,
    BAR_MEASURES,
    DAY,
    FIVE_MINUTES,
    FLOW_MEASURES,
    HOUR,
    INTERVALS,
    MINUTE,
    MINUTE_MEASURES,
    SERIES_KEY,
    SERIES_INTERVAL_KEY,
    SERIES_TIME_KEY,
)
from wickmill.scratch import materialize


def duplicate_bars(stored_bars: DataFrame) -> DataFrame:
    """Find bars stored more than once. One version indicates a retried write; several indicate conflicting values."""
    versions = stored_bars.groupBy(*BAR_KEY, *BAR_MEASURES).agg(
        F.count("*").alias("copies"),
        F.min("load_id").alias("first_load_id"),
        F.max("load_id").alias("last_load_id"),
    )
    return (
        versions.groupBy(*BAR_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first_load_id").alias("first_load_id"),
            F.max("last_load_id").alias("last_load_id"),
        )
        .filter(F.col("copies") > 1)
    )


def bar_gaps(stored_bars: DataFrame) -> DataFrame:
    """Find gaps between stored bars, each reported from its first missing bar to its last."""
    step = interval_seconds()
    bar_keys = stored_bars.select(*BAR_KEY).distinct()
    elapsed_seconds = F.col("timestamp") - F.col("previous")
    return (
        fold_before(
            bar_keys,
            SERIES_INTERVAL_KEY,
            time_block_id(FIVE_MINUTES),
            previous=max_fold("timestamp"),
        )
        .filter(elapsed_seconds >= 2 * step)
        .select(
            *SERIES_INTERVAL_KEY,
            (F.col("previous") + step).alias("gap_start"),
            (F.col("timestamp") - step).alias("gap_end"),
            (F.call_function("div", elapsed_seconds, step) - 1).alias("missing"),
        )
    )


def refetch_requests(
    stored_bars: DataFrame, max_span_seconds: int = 28 * DAY
) -> DataFrame:
    """Return the history ranges needed to backfill every gap, from ``start_ms`` up to ``end_ms`` (exclusive).

    Only a later minute finalizes a bar, so each range includes the stored bucket after its gap, which is known to
    contain one. A series' overlapping or adjacent ranges are merged, then split into chunks of ``max_span_seconds``.
    """
    gaps = bar_gaps(stored_bars).withColumn(
        "gap_end", F.col("gap_end") + 2 * interval_seconds()
    )
    block_id = time_block_id(HOUR, "gap_start")
    order_cols = ["gap_start", "bar_interval"]
    gaps = fold_before(
        materialize(gaps), SERIES_KEY, block_id, order_cols, covered=max_fold("gap_end")
    )
    new_span_start = F.expr("if(gap_start <= covered, NULL, gap_start)")
    merged_spans = (
        fold_before(
            gaps, SERIES_KEY, block_id, order_cols, opened=max_fold(new_span_start)
        )
        .groupBy(*SERIES_KEY, F.coalesce(new_span_start, "opened").alias("span_start"))
        .agg(F.max("gap_end").alias("span_end"))
    )
    return (
        explode_range(
            merged_spans,
            "start",
            F.col("span_start"),
            F.col("span_end") - 1,
            max_span_seconds,
        )
        .withColumn("stop", F.least(F.col("start") + max_span_seconds, "span_end"))
        .selectExpr(*SERIES_KEY, "start * 1000 AS start_ms", "stop * 1000 AS end_ms")
        .withColumn("minutes", floor_div("end_ms - start_ms", MINUTE * 1000))
    )


def reconcile_hourly_with_five_minute(
    hourly: DataFrame, five_minute: DataFrame
) -> DataFrame:
    """Compare each hourly bar with the rollup of its 5m bars and label it 'match', 'mismatch' or 'incomplete'."""
    deduplicated_5m = deduplicate_stored_bars(
        five_minute.select(*SERIES_TIME_KEY, "load_id", *MINUTE_MEASURES)
    )
    rollup_exprs = {
        "op": F.min_by("op", "timestamp"),
        "hi": F.max("hi"),
        "lo": F.min("lo"),
        "cl": F.max_by("cl", "timestamp"),
        "twap_5m": F.avg("cl"),
        **{measure: F.sum(measure) for measure in FLOW_MEASURES},
    }
    rollups = deduplicated_5m.groupBy(
        *SERIES_KEY, bucket_start("timestamp", HOUR).alias("timestamp")
    ).agg(
        F.count("*").alias("bars_5m"),
        F.bool_and(all_finite(["hi", "lo", "cl", *FLOW_MEASURES])).alias(
            "parts_finite"
        ),
        *(expr.alias(f"expected_{name}") for name, expr in rollup_exprs.items()),
    )
    is_comparable = F.col("parts_finite") & all_finite([*rollup_exprs, "expected_op"])
    is_match = is_comparable & ~any_of(
        differs(name, f"expected_{name}") for name in rollup_exprs
    )
    status = (
        F.when(F.col("bars_5m") != HOUR // FIVE_MINUTES, "incomplete")
        .when(is_match, "match")
        .otherwise("mismatch")
    )
    deduplicated_1h = deduplicate_stored_bars(
        hourly.select(*SERIES_TIME_KEY, "load_id", *rollup_exprs)
    )
    return deduplicated_1h.join(rollups, list(SERIES_TIME_KEY)).select(
        *SERIES_TIME_KEY, "bars_5m", status.alias("status")
    )


def stale_series(
    stored_bars: DataFrame, max_lag_seconds: int = HEARTBEAT_TIMEOUT
) -> DataFrame:
    """Compute how far each series lags its market in each table and label it 'ok', 'stale' or 'absent'."""
    series_latest = stored_bars.groupBy(*SERIES_KEY).agg(
        *(
            F.max(F.when(F.col("bar_interval") == interval, F.col("timestamp"))).alias(
                interval
            )
            for interval in INTERVALS
        )
    )
    series_latest = series_latest.unpivot(
        list(SERIES_KEY), list(INTERVALS), "bar_interval", "last_timestamp"
    )
    market_latest = stored_bars.groupBy("market", "bar_interval").agg(
        F.max("timestamp").alias("market_end")
    )
    lag = F.col("market_end") - F.col("last_timestamp")
    status = (
        F.when(F.isnull("last_timestamp"), "absent")
        .when(lag > max_lag_seconds, "stale")
        .otherwise("ok")
    )
    return lookup_join(
        series_latest, market_latest, ["market", "bar_interval"], "left"
    ).select(
        *SERIES_INTERVAL_KEY,
        "last_timestamp",
        lag.alias("lag_seconds"),
        status.alias("status"),
    )
