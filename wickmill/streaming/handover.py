"""Streaming jobs that build finalized bars from the history and live feeds, which arrive independently."""

from abc import abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickmill.folders import Folder
from wickmill.functions.epochs import bucket_start, interval_seconds
from wickmill.operators.decode import (
    ARRIVAL_COLUMNS,
    PARSED_COLUMNS,
    parse_history,
    parse_live,
    extract_rejects,
)
from wickmill.operators.joins import lookup_join, union_all
from wickmill.schemas import (
    BAR_KEY,
    FIVE_MINUTES,
    INTERVALS,
    QUARANTINE_SCHEMA,
    SERIES_KEY,
    SERIES_INTERVAL_KEY,
)
from wickmill.scratch import summarized_table
from wickmill.session import run_together
from wickmill.sources.deltas import DeltaLog
from wickmill.sources.landing import mark_missing_keys_malformed
from wickmill.sources.warehouse import Warehouse
from wickmill.streaming.admission import (
    BATCH_ROWS,
    AdmissionController,
    FeedBatch,
    build_landing_stream,
)
from wickmill.streaming.barrier import OrderingBarrier, WaitPolicy
from wickmill.streaming.bars import BarBuilder
from wickmill.streaming.job import ErrorCutoffFilter, MicroBatchJob

_ORIGINS = ("history", "live")
_ORIGIN_COUNTS_SCHEMA = "market string, symbol string, timestamp long, history_minutes long, live_minutes long"
_FIRST_MESSAGE_SCHEMA = (
    "run_id long, market string, symbol string, seq long, timestamp long"
)


class TwoFeedJob(MicroBatchJob):
    """Base job that parses landed files in batches and builds bars from the rows the ordering barrier releases.

    ``notices`` is the folder where ``declare_feed_watermark`` publishes watermarks for the job.
    """

    def __init__(
        self, folder: Folder, notices: Folder, wait: WaitPolicy, batch_rows: int
    ):
        super().__init__(folder)
        self.notices = notices
        self.intake = ErrorCutoffFilter(self.progress)
        self.barrier = OrderingBarrier(self.progress, wait)
        self.builder = BarBuilder(self.progress, self._note_settled)
        self.quarantine = DeltaLog(folder / "quarantine", QUARANTINE_SCHEMA)
        self._admission = AdmissionController(self.progress, batch_rows)

    def follow(
        self, live: DataFrame, *history: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on the live and history file streams. Pass the same streams on every restart."""
        return self.start(build_landing_stream(self.notices, live, *history), every)

    def intake_of(self, live: DataFrame, history: DataFrame) -> DataFrame:
        """Parse and union raw live messages and history rows."""
        return union_all(
            [parse_live(live), parse_history(mark_missing_keys_malformed(history))]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        count_exprs = {
            "rejects": F.count("reason"),
            "live_rejects": F.expr("count(if(origin = 'live', reason, NULL))"),
        }
        for feed_batch in self._admission.parts(
            batch, batch_id, self.barrier.waiting()
        ):
            projected = self.intake_of(feed_batch.live, feed_batch.history).select(
                *PARSED_COLUMNS
            )
            with summarized_table(projected, **count_exprs) as (parsed, counts):
                rejects = (
                    self._set_aside(parsed, feed_batch.step)
                    if counts["rejects"]
                    else None
                )
                self._take_in(parsed, feed_batch, counts["live_rejects"] > 0, rejects)

    def _set_aside(self, parsed: DataFrame, step: int) -> DataFrame | None:
        """Quarantine the step's rejects and return the written rows, or None if the step was already written."""
        if self.quarantine.last_batch() >= step:
            return None
        self.quarantine.append(extract_rejects(parsed), step)
        return self.quarantine.parts()[-1].read_parquet(QUARANTINE_SCHEMA)

    def _take_in(
        self,
        parsed: DataFrame,
        feed_batch: FeedBatch,
        has_live_rejects: bool,
        rejects: DataFrame | None,
    ) -> None:
        arrivals = self.intake.take(
            parsed,
            feed_batch.step,
            has_live_rejects,
            (*ARRIVAL_COLUMNS, "run_id"),
            rejects,
        )
        self._offer(
            arrivals,
            feed_batch,
            lambda released: self.builder.advance(
                released, feed_batch.step, self._store
            ),
        )

    @abstractmethod
    def _offer(
        self,
        arrivals: DataFrame,
        feed_batch: FeedBatch,
        build_bars: Callable[[DataFrame], None],
    ) -> None:
        """Submit the arrivals relevant to this job to the ordering barrier."""

    @abstractmethod
    def _store(self, bars: DataFrame) -> None:
        """Append finalized bars. The same bars are replayed after a failure."""

    def _note_settled(self, minutes: DataFrame, step: int) -> None:
        """Hook called with finalized minutes, which can no longer be revised."""


def _get_first_messages(messages: DataFrame) -> DataFrame:
    first_message_aggs = F.min("seq").alias("seq"), F.min_by("timestamp", "seq").alias(
        "timestamp"
    )
    return messages.groupBy("run_id", *SERIES_KEY).agg(*first_message_aggs)


def _count_minutes_by_origin(minutes: DataFrame) -> DataFrame:
    count_exprs = (
        F.count_if(F.col("origin") == origin).alias(f"{origin}_minutes")
        for origin in _ORIGINS
    )
    return minutes.groupBy(
        *SERIES_KEY, bucket_start("timestamp", FIVE_MINUTES).alias("timestamp")
    ).agg(*count_exprs)


def _explode_intervals(df: DataFrame) -> DataFrame:
    """Emit each row once per ``bar_interval``, with ``timestamp`` truncated to the start of its bucket."""
    exploded = df.withColumn("bar_interval", F.explode(F.lit(list(INTERVALS))))
    with_seconds = exploded.withColumn("seconds", interval_seconds())
    return with_seconds.withColumn(
        "timestamp", bucket_start("timestamp", "seconds")
    ).drop("seconds")


class HandoverStream(TwoFeedJob):
    """Loads all series from both feeds into the warehouse at ``folder`` and records each run's history-to-live handover.

    By default, the bars do not depend on the order in which the feeds arrive. See ``WaitPolicy``.
    """

    def __init__(
        self,
        folder: Folder,
        wait: WaitPolicy = WaitPolicy(for_both_feeds=True),
        batch_rows: int = BATCH_ROWS,
    ):
        super().__init__(folder, folder / "notices", wait, batch_rows)
        self.warehouse = Warehouse(folder)
        self._first = DeltaLog(
            folder / "first_messages", _FIRST_MESSAGE_SCHEMA, _get_first_messages
        )
        self._origins = DeltaLog(folder / "minute_origins", _ORIGIN_COUNTS_SCHEMA)

    def handovers(self) -> DataFrame:
        """Return the bucket of the run's first bar message (``first_seq``) for each run, series and interval.

        ``history_minutes`` and ``live_minutes`` count the bucket's minutes by origin. ``op``, ``cl`` and ``volume``
        come from its stored bar, or are null if there is none. ``series_bars`` counts all stored bars for the
        series and interval.
        """
        count_columns = [f"{origin}_minutes" for origin in _ORIGINS]
        minute_counts = self._origins.read().unionByName(
            _count_minutes_by_origin(self.builder.open_minutes())
        )
        origin_counts = (
            _explode_intervals(minute_counts)
            .groupBy(*BAR_KEY)
            .agg(*(F.sum(name).alias(name) for name in count_columns))
        )
        bars = self.warehouse.read().select(*BAR_KEY, "op", "cl", "volume")
        bar_counts = bars.groupBy(*SERIES_INTERVAL_KEY).agg(
            F.count("*").alias("series_bars")
        )
        buckets = origin_counts.join(bars, list(BAR_KEY), "left")
        report = lookup_join(
            _explode_intervals(self._first.read()), buckets, BAR_KEY, "left"
        )
        report = lookup_join(
            report, bar_counts, SERIES_INTERVAL_KEY, "left"
        ).withColumnRenamed("seq", "first_seq")
        return report.fillna(0, [*count_columns, "series_bars"]).select(
            "run_id",
            *SERIES_INTERVAL_KEY,
            "first_seq",
            "timestamp",
            *count_columns,
            "op",
            "cl",
            "volume",
            "series_bars",
        )

    def _offer(
        self,
        arrivals: DataFrame,
        feed_batch: FeedBatch,
        build_bars: Callable[[DataFrame], None],
    ) -> None:
        record_first_messages = partial(
            self._first.append,
            _get_first_messages(arrivals.filter("origin = 'live'")),
            feed_batch.step,
        )
        submit_arrivals = partial(
            self.barrier.pass_on,
            arrivals.withColumn("resume_point", F.expr("0L")),
            feed_batch,
            build_bars,
        )
        run_together(
            self.folder.spark,
            (
                [submit_arrivals, record_first_messages]
                if feed_batch.live.inputFiles()
                else [submit_arrivals]
            ),
        )

    def _store(self, bars: DataFrame) -> None:
        self.warehouse.append(bars)

    def _note_settled(self, minutes: DataFrame, step: int) -> None:
        self._origins.append(_count_minutes_by_origin(minutes), step)
