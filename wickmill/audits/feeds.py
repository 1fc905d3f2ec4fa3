"""Feed audits: per-run ingestion results and reconciliation of live data against history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.functions.epochs import bucket_start, interval_seconds
from wickmill.functions.numeric import differs_sql
from wickmill.operators.decode import run_stops
from wickmill.operators.joins import lookup_join
from wickmill.operators.ordered import fold_after, min_fold, time_block_id
from wickmill.operators.revisions import get_accepted_minutes
from wickmill.operators.settings import get_subscriptions
from wickmill.schemas import (
    ARRIVAL_ORDER,
    BAR_KEY,
    FIVE_MINUTES,
    INTERVALS,
    SERIES_INTERVAL_KEY,
    SERIES_TIME_KEY,
)
from wickmill.scratch import materialize


def summarize_run_ingestion(parsed_messages: DataFrame) -> DataFrame:
    """Return each run's stop message and its counts of ingested, ignored and skipped live messages."""
    message_kinds = materialize(
        parsed_messages.select("origin", "run_id", "seq", "kind")
    )
    before_stop = F.isnull("stop_seq") | (F.col("seq") < F.col("stop_seq"))
    return (
        lookup_join(
            message_kinds, materialize(run_stops(message_kinds)), ["run_id"], "left"
        )
        .groupBy("run_id", "stop_seq", "stop_kind")
        .agg(
            F.count_if(before_stop & (F.col("kind") == "bar")).alias("bars_taken"),
            F.count_if(before_stop & (F.col("kind") == "other")).alias(
                "others_ignored"
            ),
            F.count_if(F.col("seq") > F.col("stop_seq")).alias("skipped"),
        )
    )


def subscription_coverage(live_bars: DataFrame, runs: DataFrame) -> DataFrame:
    """For each run that received bars, label its symbols 'kept', 'unsubscribed' (not requested) or 'silent' (no data)."""
    received_counts = materialize(
        live_bars.groupBy("run_id", "symbol").agg(
            F.count("*").alias("messages"),
            F.count_distinct("timestamp").alias("minutes"),
        )
    )
    active_runs = runs.join(
        received_counts.select("run_id").distinct(), "run_id", "left_semi"
    )
    status = (
        F.when(F.isnull("messages"), "silent")
        .when(F.isnull("list_position"), "unsubscribed")
        .otherwise("kept")
    )
    return (
        received_counts.join(
            get_subscriptions(active_runs), ["run_id", "symbol"], "full"
        )
        .select("run_id", "symbol", status.alias("status"), "messages", "minutes")
        .fillna(0, ["messages", "minutes"])
    )


def reconcile(
    live: DataFrame, history: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compare two DataFrames that each have one row per join key.

    ``status`` is 'live_only', 'history_only', 'match' or 'mismatch', and ``differing`` lists the mismatched
    measures. The ``live`` and ``history`` map columns hold each side's values, keyed by measure name.
    """
    measure_values = F.expr(f"array({', '.join(sorted(measures))})")
    measure_names = F.lit(sorted(measures))
    mismatch_flags = F.expr(
        f"zip_with(live, history, (one, other) -> {differs_sql('one', 'other')})"
    )
    status = (
        F.when(F.isnull("history"), "live_only")
        .when(F.isnull("live"), "history_only")
        .when(F.isnull("differing"), "match")
        .otherwise("mismatch")
    )
    return (
        live.select(*keys, measure_values.alias("live"))
        .join(
            history.select(*keys, measure_values.alias("history")), list(keys), "full"
        )
        .withColumn(
            "differing",
            F.array_join(F.zip_with(mismatch_flags, measure_names, F.when), ","),
        )
        .withColumn("differing", F.nullif("differing", F.lit("")))
        .withColumns(
            {
                "status": status,
                **{
                    side: F.map_from_arrays(measure_names, side)
                    for side in ("live", "history")
                },
            }
        )
    )


def find_unfinalized_minutes(ingested_bars: DataFrame) -> DataFrame:
    """Find minutes that the live feed advanced past before the exchange marked them as final.

    The feed sends running totals, so when a minute's last message is lost or late, the bars built from it
    understate volume even though no minute is missing. These minutes should be restated from history.
    """
    minutes = get_accepted_minutes(
        ingested_bars.select(
            *SERIES_TIME_KEY, *ARRIVAL_ORDER, "run_id", "is_final", "volume"
        )
    )
    is_unfinalized = (F.col("timestamp") < F.col("newest")) & ~F.col("is_final")
    return minutes.filter(is_unfinalized).select(
        *SERIES_TIME_KEY, "seq", "run_id", "volume"
    )


def emission_delays(ingested_bars: DataFrame) -> DataFrame:
    """Compute the delay from each live bucket's end until a message for a later bucket of its series closed it.

    An idle or interrupted series delays its last bar, so this measures how long consumers wait for it.
    """
    first_messages = (
        ingested_bars.withColumn("bar_interval", F.explode(F.lit(list(INTERVALS))))
        .withColumn("seconds", interval_seconds())
        .groupBy(
            bucket_start("timestamp", "seconds").alias("timestamp"),
            *SERIES_INTERVAL_KEY,
        )
        .agg(F.min(F.struct("seq", "received_ms")).alias("opening"))
    )
    delay_ms = (
        F.col("closing.received_ms") - (F.col("timestamp") + interval_seconds()) * 1000
    )
    return (
        fold_after(
            first_messages,
            SERIES_INTERVAL_KEY,
            time_block_id(FIVE_MINUTES),
            closing=min_fold("opening"),
        )
        .filter(F.col("opening.seq") < F.col("closing.seq"))
        .select(
            *BAR_KEY,
            F.col("closing.seq").alias("closing_seq"),
            delay_ms.alias("delay_ms"),
        )
    )
