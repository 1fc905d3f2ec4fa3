"""Plans for settings validation, payload decoding and the handover from history to the live feed."""

from pyspark.sql import DataFrame, SparkSession

from wickmill.audits import feeds
from wickmill.jobs.backfill import quarantine_rejects
from wickmill.operators import settings
from wickmill.operators.decode import filter_bars
from wickmill.operators.joins import union_all
from wickmill.operators.revisions import get_accepted_minutes
from wickmill.plans import inputs
from wickmill.schemas import ARRIVAL_ORDER, MINUTE_MEASURES, SERIES_TIME_KEY
from wickmill.scratch import create_scratch_folder
from wickmill.sources.tables import read_table


def validate_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's settings and return its validation error, if any, and target tables."""
    return settings.validate_run_settings(read_table(spark, data_dir, "collector_runs"))


def subscription_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each run's asset list into symbols and live channels."""
    return settings.get_subscriptions(read_table(spark, data_dir, "collector_runs"))


def decode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode parseable history rows into typed, deduplicated minute bars."""
    bars_df = filter_bars(inputs.read_parsed_history(spark, data_dir))
    return bars_df.select(*ARRIVAL_ORDER, *SERIES_TIME_KEY, *MINUTE_MEASURES).distinct()


def decode_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode live bar messages into typed minute bars, including revisions and messages after an error."""
    return filter_bars(inputs.read_parsed_live(spark, data_dir)).select(
        "seq", "run_id", *SERIES_TIME_KEY, *MINUTE_MEASURES
    )


def run_error_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message that stopped each run's ingestion, with message counts before and after it."""
    return feeds.summarize_run_ingestion(inputs.read_parsed_live(spark, data_dir))


def quarantine_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write error events and malformed payloads from both feeds to a quarantine table and read it back."""
    parsed_df = union_all(
        [
            inputs.read_parsed_live(spark, data_dir),
            inputs.read_parsed_history(spark, data_dir),
        ]
    )
    return quarantine_rejects(
        parsed_df, create_scratch_folder(spark, "rejects") / "quarantine"
    )


def subscribed_symbol_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run's symbols as subscribed and received, received only, or subscribed only."""
    live_bars_df = filter_bars(inputs.read_parsed_live(spark, data_dir))
    return feeds.subscription_coverage(
        live_bars_df, read_table(spark, data_dir, "collector_runs")
    )


def history_live_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds by arrival order into one minute series, with the ``origin`` of each accepted minute."""
    parsed_df = union_all(
        [
            inputs.read_parsed_live(spark, data_dir),
            inputs.read_parsed_history(spark, data_dir),
        ]
    )
    return get_accepted_minutes(inputs.get_bars_before_cutoff(parsed_df)).select(
        *SERIES_TIME_KEY, "origin", "seq", *MINUTE_MEASURES
    )
