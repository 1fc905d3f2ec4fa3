"""Collector health checks based on runs and the write log. Each successful write counts as a heartbeat."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.operators.joins import lookup_join, union_all
from wickmill.operators.ordered import fold_before, max_fold, time_block_id, total
from wickmill.operators.revisions import keep_latest_by_key
from wickmill.operators.settings import get_configured_intervals
from wickmill.schemas import FIVE_MINUTES, HOUR, MINUTE, RUN_ORDER, SERIES_INTERVAL_KEY
from wickmill.scratch import materialize

# A bar is due every hour, plus a five-minute grace period for the write.
HEARTBEAT_TIMEOUT = HOUR + FIVE_MINUTES


def _write_spans(writes: DataFrame) -> DataFrame:
    return writes.groupBy("run_id").agg(
        F.min("ping_at").alias("first_ping_at"), F.max("ping_at").alias("last_ping_at")
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently started run of each deployment."""
    return keep_latest_by_key(runs, ["tag"], RUN_ORDER)


def check_liveness(
    runs: DataFrame, writes: DataFrame, as_of: int | None = None
) -> DataFrame:
    """Check each deployment's latest run for a heartbeat timeout: 'ok', 'start_delayed' or 'ping_delayed'.

    ``as_of`` is the time of the check and defaults to the latest recorded start or write.
    """
    event_times = runs.select(F.col("start_at").alias("at")).union(
        writes.select("ping_at")
    )
    check_time = (
        event_times.agg(F.max("at")).scalar() if as_of is None else F.lit(as_of)
    )
    latest_runs = get_latest_runs(
        runs.select("tag", *RUN_ORDER, "start_limit", "ping_limit")
    )
    has_written = F.isnotnull("last_ping_at")
    silent_seconds = F.col("silent_seconds")
    status = (
        F.when(has_written & (silent_seconds > F.col("ping_limit")), "ping_delayed")
        .when(~has_written & (silent_seconds > F.col("start_limit")), "start_delayed")
        .otherwise("ok")
    )
    return (
        latest_runs.join(_write_spans(writes), "run_id", "left")
        .withColumn(
            "silent_seconds", check_time - F.coalesce("last_ping_at", "start_at")
        )
        .select(
            "tag", "run_id", "last_ping_at", "silent_seconds", status.alias("status")
        )
    )


def restart_downtime(runs: DataFrame, writes: DataFrame) -> DataFrame:
    """For each run with writes, compute the downtime and failed starts since its deployment's previous such run."""
    block_id = time_block_id(MINUTE, "start_at")
    has_written = F.isnotnull("last_ping_at")
    attempts = runs.select("tag", *RUN_ORDER).join(
        _write_spans(writes), "run_id", "left"
    )
    successful_runs = fold_before(
        attempts,
        ["tag"],
        block_id,
        RUN_ORDER,
        failures=total((~has_written).cast("long")),
    ).filter(has_written)
    previous_run = max_fold(F.struct(*RUN_ORDER, "failures", "last_ping_at"))
    return (
        fold_before(
            successful_runs, ["tag"], block_id, RUN_ORDER, previous=previous_run
        )
        .filter(F.isnotnull("previous"))
        .select(
            "tag",
            "run_id",
            F.col("previous.run_id").alias("previous_run_id"),
            (F.col("failures") - F.col("previous.failures")).alias("failed_starts"),
            F.col("previous.last_ping_at").alias("last_write_at"),
            F.col("first_ping_at").alias("first_write_at"),
            (F.col("first_ping_at") - F.col("previous.last_ping_at")).alias(
                "downtime_seconds"
            ),
        )
    )


def overlapping_writers(runs: DataFrame, writes: DataFrame) -> DataFrame:
    """Find the maximal time ranges in which multiple runs wrote the same series and interval, causing duplicate bars.

    A valid run is active from its start until its last write. A sweep line over start and end events avoids a
    self-join of runs. At most one run in an overlap started before it: the earlier run with the latest end time.
    """
    active_runs = runs.join(_write_spans(writes), "run_id").filter(
        "last_ping_at > start_at"
    )
    run_struct = F.struct(F.col("last_ping_at").alias("end_at"), "run_id", "tag").alias(
        "run"
    )
    writers = materialize(
        get_configured_intervals(active_runs, "start_at", run_struct).distinct()
    )
    count_deltas = (
        writers.selectExpr(
            "*", "stack(2, start_at, 1, run.end_at, -1) AS (timestamp, change)"
        )
        .groupBy(*SERIES_INTERVAL_KEY, "timestamp")
        .agg(F.sum("change").alias("change"), F.max("run").alias("longest"))
    )
    block_id = time_block_id(MINUTE)
    running_counts = fold_before(
        count_deltas,
        SERIES_INTERVAL_KEY,
        block_id,
        before=total("change"),
        veteran=max_fold("longest"),
    )
    overlapping = running_counts.withColumn(
        "active", F.col("before") + F.col("change")
    ).filter("greatest(before, active) >= 2")
    new_overlap_start = F.when(F.col("before") < 2, F.col("timestamp"))
    with_prior_start = fold_before(
        overlapping, SERIES_INTERVAL_KEY, block_id, opened=max_fold(new_overlap_start)
    )
    overlap_events = materialize(
        with_prior_start.withColumn(
            "overlap_start", F.coalesce(new_overlap_start, "opened")
        )
    )
    run_starts = writers.withColumnRenamed("start_at", "timestamp")
    started_in_overlap = lookup_join(
        run_starts,
        overlap_events.filter("active >= 2"),
        [*SERIES_INTERVAL_KEY, "timestamp"],
    )
    already_running = overlap_events.withColumn(
        "run", F.when(F.col("veteran.end_at") > new_overlap_start, F.col("veteran"))
    )
    return (
        union_all([started_in_overlap, already_running])
        .groupBy(*SERIES_INTERVAL_KEY, "overlap_start")
        .agg(
            F.max("timestamp").alias("overlap_end"),
            F.count("run").alias("runs"),
            F.count_distinct("run.tag").alias("deployments"),
            F.max("active").alias("peak_runs"),
        )
    )
