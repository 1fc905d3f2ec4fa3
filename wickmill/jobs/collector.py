"""The collector job: validate settings, recover cursors, catch up from history and stream the live feed."""

import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickmill.audits.liveness import HEARTBEAT_TIMEOUT
from wickmill.folders import Folder
from wickmill.functions.naming import (
    symbol_to_asset,
    collect_comma_separated,
    settings_validation_error,
)
from wickmill.operators.cursors import (
    filter_after_cursor,
    filter_after_resume_point,
    recover_cursors,
    get_resume_points,
)
from wickmill.operators.decode import parse_history, parse_live, with_raw_timestamp
from wickmill.operators.joins import lookup_join, union_all
from wickmill.schemas import (
    BAR_KEY,
    BAR_MEASURES,
    MARKETS,
    SERIES_KEY,
    SERIES_INTERVAL_KEY,
)
from wickmill.scratch import materialize
from wickmill.session import run_together
from wickmill.sources.landing import read_inbox_stream, mark_missing_keys_malformed
from wickmill.sources.warehouse import Warehouse
from wickmill.streaming.admission import BATCH_ROWS, FeedBatch
from wickmill.streaming.barrier import WaitPolicy
from wickmill.streaming.handover import TwoFeedJob


class InvalidSettings(ValueError):
    """Raised when a collector's market, assets or intervals are invalid."""


def create_deployment_settings(
    spark: SparkSession, market: str, assets: str, intervals: str
) -> DataFrame:
    """Create a single-row DataFrame from settings such as ``"perp", "AAA,BBB", "5m,1h"``."""
    values = {"market": market, "assets": assets, "intervals": intervals}
    return spark.range(1).select(
        *(F.lit(value).cast("string").alias(name) for name, value in values.items())
    )


def validate_and_get_markets(settings_df: DataFrame) -> list[str]:
    """Return the sorted distinct markets, or raise ``InvalidSettings`` if any row is invalid."""
    columns = ("market", "assets", "intervals")
    invalid_row, markets = (
        settings_df.withColumn("problem", settings_validation_error())
        .agg(
            F.min(F.when(F.isnotnull("problem"), F.struct("problem", *columns))),
            F.sort_array(F.collect_set("market")),
        )
        .first()
    )
    if invalid_row:
        raise InvalidSettings(
            f"{invalid_row.problem}: "
            + " ".join(f"{name}={invalid_row[name]!r}" for name in columns)
        )
    return markets


def get_notification_folder(destination: Folder, markets: Sequence[str]) -> Folder:
    """Return the folder that ``declare_feed_watermark`` uses to notify the collector of the given markets."""
    return destination / "notices" / "_".join(["for", *sorted(markets)])


class Collector(TwoFeedJob):
    """Keeps the warehouse at ``destination`` up to date for any number of deployments.

    ``settings_df`` has one row of ``market``, ``assets`` and ``intervals`` per deployment. The constructor validates
    the settings, recovers cursors from the warehouse index and logs a run for each market; call ``follow`` to start
    streaming. History and live messages share one ``seq`` ordering and one late-data policy, so each start first
    catches up on all landed data from both feeds. A backlog is parsed and committed in batches of about
    ``batch_rows``, and ``wait`` controls how long live messages are buffered for history that has not landed yet.

    Checkpoints are keyed by the set of series and intervals, regardless of how the settings are formatted. When that
    set changes, the collector restarts from the cursors, so a new asset or interval is fully backfilled.
    """

    def __init__(
        self,
        settings_df: DataFrame,
        destination: Folder,
        batch_rows: int = BATCH_ROWS,
        wait: WaitPolicy = WaitPolicy(),
    ):
        self._markets = validate_and_get_markets(settings_df)
        self.warehouse = Warehouse(destination, self._markets)
        self.warehouse.recover()
        self._last_load = self.warehouse.last_load()
        cursors_df = recover_cursors(settings_df, self.warehouse.ends())
        observation = Observation()
        self.cursors = materialize(
            cursors_df.observe(
                observation, F.bit_xor(F.xxhash64(*SERIES_INTERVAL_KEY)).alias("digest")
            )
        )
        digest = observation.get["digest"] or 0
        state_folder = destination / "collectors" / f"{digest % 2**64:016x}"
        super().__init__(
            state_folder,
            get_notification_folder(destination, self._markets),
            wait,
            batch_rows,
        )
        run_log = self.warehouse.runs.of("_".join(["of", *self._markets]))
        self._first_run_id = max(
            time.time_ns() // 1000, run_log.last_batch() + len(MARKETS)
        )
        log_start = partial(run_log.append, self._runs(), self._first_run_id)
        materialize_resume_points = partial(
            materialize, get_resume_points(self.cursors)
        )
        self._resume_points, _ = run_together(
            destination.spark, [materialize_resume_points, log_start]
        )

    def follow(
        self, live_df: DataFrame, *history: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on both feeds' file streams. Files with no rows for the configured markets are not parsed."""
        history_streams = (
            df.filter(self._is_ours() | F.isnull("market")) for df in history
        )
        return super().follow(
            live_df.filter(self._is_ours()), *history_streams, every=every
        )

    def intake_of(self, live_df: DataFrame, history: DataFrame) -> DataFrame:
        """Parse and union raw messages and history rows, first filtering out other markets and unneeded history."""
        history_df = with_raw_timestamp(
            mark_missing_keys_malformed(
                history.filter(self._is_ours() | F.isnull("market"))
            )
        )
        history_df = lookup_join(history_df, self._resume_points, SERIES_KEY, "left")
        pending_df = history_df.filter("timestamp IS NULL OR timestamp > resume_point")
        return union_all(
            [parse_live(live_df.filter(self._is_ours())), parse_history(pending_df)]
        )

    def appended(self) -> DataFrame:
        """Return the bars appended since the cursors were recovered. The scan skips row groups from earlier loads."""
        new_loads_df = self.warehouse.read().filter(F.col("load_id") > self._last_load)
        return filter_after_cursor(new_loads_df, self.cursors).selectExpr(
            *BAR_KEY, *BAR_MEASURES
        )

    def writes(self) -> DataFrame:
        """Return the warehouse write log entries for this instance's runs."""
        return self.warehouse.writes.read().filter(
            (F.col("run_id") - self._first_run_id).between(0, len(MARKETS) - 1)
        )

    def _is_ours(self) -> Column:
        return F.col("market").isin(self._markets)

    def _run_id(self) -> Column:
        return (
            self._first_run_id
            + F.array_position(F.lit(list(MARKETS)), F.col("market"))
            - 1
        )

    def _runs(self) -> DataFrame:
        return self.cursors.groupBy("market").agg(
            self._run_id().alias("run_id"),
            F.concat("market", F.lit(f"_{self.folder.name}")).alias("tag"),
            collect_comma_separated(symbol_to_asset("symbol")).alias("assets"),
            collect_comma_separated("bar_interval").alias("intervals"),
            F.expr(f"{self._first_run_id // 1_000_000}L AS start_at"),
            F.expr(f"{HEARTBEAT_TIMEOUT}L AS start_limit"),
            F.expr(f"{HEARTBEAT_TIMEOUT}L AS ping_limit"),
        )

    def _offer(
        self,
        arrivals_df: DataFrame,
        batch: FeedBatch,
        build_bars: Callable[[DataFrame], None],
    ) -> None:
        self.barrier.pass_on(
            filter_after_resume_point(arrivals_df, self._resume_points),
            batch,
            build_bars,
        )

    def _store(self, bars_df: DataFrame) -> None:
        self.warehouse.append(
            filter_after_cursor(bars_df, self.cursors), self._run_id()
        )


def run_collector(
    spark: SparkSession,
    market: str,
    assets: str,
    intervals: str,
    destination: str,
    *,
    history: str,
    live_inbox: str,
    refetch_inbox: str | None = None,
    every: str | None = None,
    batch_rows: int = BATCH_ROWS,
    wait: WaitPolicy = WaitPolicy(),
) -> tuple[Collector, StreamingQuery]:
    """Start or resume one deployment, for example ``run_collector(spark, "perp", "AAA,BBB", "5m,1h", ...)``.

    ``history`` and the inboxes are landing folders that receive Parquet files of raw history rows and messages, in
    ``seq`` order within each feed. Settings are validated before any folder is read. ``every`` is the trigger
    interval for polling new files; by default, the query stops once it has processed all available data.
    """
    settings_df = create_deployment_settings(spark, market, assets, intervals)
    collector = Collector(settings_df, Folder(spark, destination), batch_rows, wait)
    history_streams = (
        read_inbox_stream(spark, path, "history_rows")
        for path in (history, refetch_inbox)
        if path
    )
    return collector, collector.follow(
        read_inbox_stream(spark, live_inbox, "live_messages"),
        *history_streams,
        every=every,
    )
