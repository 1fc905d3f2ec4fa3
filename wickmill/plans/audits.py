"""Data quality checks on the recorded tables."""

from pyspark.sql import DataFrame, SparkSession

from wickmill.audits import arrivals, feeds, liveness, prices, stored, traffic
from wickmill.operators.bars import finished_bars, history_bars
from wickmill.operators.decode import filter_bars
from wickmill.operators.revisions import get_accepted_minutes, latest_minutes
from wickmill.plans import inputs
from wickmill.schemas import (
    ARRIVAL_ORDER,
    BAR_KEY,
    BAR_MEASURES,
    MINUTE_MEASURES,
    SERIES_TIME_KEY,
)
from wickmill.sources.tables import read_stored_bars, read_table


def audit_duplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that are stored more than once and count their versions."""
    return stored.duplicate_bars(read_stored_bars(spark, data_dir))


def audit_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing bars in the stored tables."""
    return stored.bar_gaps(read_stored_bars(spark, data_dir))


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history requests needed to backfill every gap in the stored tables."""
    return stored.refetch_requests(read_stored_bars(spark, data_dir))


def audit_hourly_vs_five_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored hourly bar with its stored 5-minute bars."""
    hourly, five_minute = (
        read_table(spark, data_dir, name)
        for name in ("stored_bars_1h", "stored_bars_5m")
    )
    return stored.reconcile_hourly_with_five_minute(hourly, five_minute)


def audit_stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which series stopped updating while the rest of their market continued."""
    return stored.stale_series(read_stored_bars(spark, data_dir))


def audit_live_vs_history_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile finished bars built from the live feed with those built from history."""
    live_arrivals = inputs.filter_known_markets(
        inputs.get_bars_before_cutoff(inputs.read_parsed_live(spark, data_dir))
    )
    live = finished_bars(get_accepted_minutes(live_arrivals))
    history = history_bars(inputs.history(spark, data_dir))
    return feeds.reconcile(live, history, BAR_KEY, BAR_MEASURES).select(
        *BAR_KEY, "status", "differing"
    )


def audit_live_vs_history_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest live revision of each minute with its latest history revision."""
    live, history = (
        latest_minutes(
            filter_bars(parsed).select(
                *SERIES_TIME_KEY, *ARRIVAL_ORDER, *MINUTE_MEASURES
            )
        )
        for parsed in (
            inputs.read_parsed_live(spark, data_dir),
            inputs.read_parsed_history(spark, data_dir),
        )
    )
    reconciled = feeds.reconcile(live, history, SERIES_TIME_KEY[::-1], MINUTE_MEASURES)
    return reconciled.selectExpr(
        *SERIES_TIME_KEY,
        "status",
        "differing",
        "live.volume AS live_volume",
        "history.volume AS history_volume"
    )


def audit_partial_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live minutes that were aggregated into bars before their final message arrived."""
    columns = [*SERIES_TIME_KEY, *ARRIVAL_ORDER, "run_id", "is_final", "volume"]
    return feeds.find_unfinalized_minutes(
        inputs.get_bars_before_cutoff(inputs.read_parsed_live(spark, data_dir), columns)
    )


def bar_emission_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each live 5-minute and hourly bucket stayed open after its end time."""
    columns = [*SERIES_TIME_KEY, "seq", "received_ms"]
    return feeds.emission_delays(
        inputs.get_bars_before_cutoff(inputs.read_parsed_live(spark, data_dir), columns)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minute bars that arrived after a later minute of the same series."""
    return arrivals.late_arrivals(read_table(spark, data_dir, "minute_bars"))


def late_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours affected by dropping late rows, with the difference in volume."""
    return arrivals.late_rule_impact(read_table(spark, data_dir, "minute_bars"))


def audit_minute_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose bars are incomplete or missing because minutes never arrived."""
    return arrivals.find_missing_minutes(read_table(spark, data_dir, "minute_bars"))


def audit_market_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an entire market delivered no data."""
    return arrivals.market_outages(read_table(spark, data_dir, "minute_bars"))


def audit_revision_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a revision decreased a cumulative measure."""
    return arrivals.revision_regressions(read_table(spark, data_dir, "minute_bars"))


def audit_minute_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes that fail price bar validation, with each rule they violate."""
    return prices.find_rule_violations(inputs.read_latest_minutes(spark, data_dir))


def audit_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that deviate by more than 10% from the median of the ten surrounding minutes."""
    return prices.price_spikes(inputs.read_latest_minutes(spark, data_dir, "cl"))


def audit_idle_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans of five or more consecutive minutes with zero volume."""
    return prices.find_zero_volume_spans(
        inputs.read_latest_minutes(spark, data_dir, "volume")
    )


def write_watchdog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each deployment's current run is overdue for a write."""
    return liveness.check_liveness(
        read_table(spark, data_dir, "collector_runs"),
        read_table(spark, data_dir, "write_log"),
    )


def restart_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the write downtime caused by each restart of a deployment."""
    runs = read_table(spark, data_dir, "collector_runs")
    return liveness.restart_downtime(runs, read_table(spark, data_dir, "write_log"))


def audit_overlapping_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which multiple runs concurrently wrote the same series to the same table."""
    runs = read_table(spark, data_dir, "collector_runs")
    return liveness.overlapping_writers(runs, read_table(spark, data_dir, "write_log"))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of live feed latency per market and hour."""
    return traffic.feed_latency(filter_bars(inputs.read_parsed_live(spark, data_dir)))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of symbols and minutes for each market, per hour and per day."""
    return traffic.distinct_coverage(read_table(spark, data_dir, "minute_bars"))


def heavy_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter channels (at least 2% of their market's messages), which may need a dedicated collector."""
    return traffic.heavy_hitter_channels(read_table(spark, data_dir, "live_messages"))
