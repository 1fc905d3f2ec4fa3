"""Streaming jobs replayed over the recorded tables. Each job stops and resumes between input batches."""

from pyspark.sql import DataFrame, SparkSession

from wickmill.schemas import BAR_KEY, BAR_MEASURES
from wickmill.scratch import create_scratch_folder
from wickmill.sources.replay import StreamReplayer
from wickmill.sources.tables import read_table
from wickmill.streaming.bars import LiveBarStream
from wickmill.streaming.gaps import GapAlertStream
from wickmill.streaming.job import MicroBatchJob
from wickmill.streaming.minutes import LiveMinuteStream, MinuteReconciler
from wickmill.streaming.prices import LatestPriceStream
from wickmill.streaming.stalls import WriteStallMonitor
from wickmill.streaming.throughput import FeedThroughputStream


def _replay_messages(
    spark: SparkSession, data_dir: str, job: MicroBatchJob | GapAlertStream
) -> None:
    replayer = StreamReplayer(
        "seq", live_messages=read_table(spark, data_dir, "live_messages")
    )
    replayer.feed(lambda: job.start(replayer.stream("live_messages")))


def live_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live messages into a new warehouse and return the completed bars."""
    job = LiveBarStream(create_scratch_folder(spark, "live_bars"))
    _replay_messages(spark, data_dir, job)
    return job.warehouse.read().selectExpr(*BAR_KEY, *BAR_MEASURES)


def stream_minute_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live feed into a minute table and return it, with each minute's accepted revision count."""
    job = LiveMinuteStream(create_scratch_folder(spark, "live_minutes"))
    _replay_messages(spark, data_dir, job)
    return job.table.read()


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each series after all live messages are processed."""
    job = LatestPriceStream(create_scratch_folder(spark, "price_board"))
    _replay_messages(spark, data_dir, job)
    return job.read()


def stream_feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per channel in five-minute windows that slide by one minute."""
    job = FeedThroughputStream(create_scratch_folder(spark, "throughput"))
    _replay_messages(spark, data_dir, job)
    return job.table.read()


def stream_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each live message that skips one or more minutes in its series."""
    job = GapAlertStream(create_scratch_folder(spark, "gap_alerts"))
    _replay_messages(spark, data_dir, job)
    return job.read()


def stream_write_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every write stall that exceeded its run's timeout, whether or not the run recovered."""
    monitor = WriteStallMonitor(
        create_scratch_folder(spark, "stalls"),
        read_table(spark, data_dir, "collector_runs"),
    )
    replayer = StreamReplayer(
        "ping_at", write_log=read_table(spark, data_dir, "write_log")
    )
    replayer.feed(lambda: monitor.start(replayer.stream("write_log")))
    return monitor.stalls(log_complete=True)


def stream_reconcile_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized live minutes that still differ from history after both streams have ended."""
    job = MinuteReconciler(create_scratch_folder(spark, "reconciled"))
    replayer = StreamReplayer(
        "seq",
        **{
            name: read_table(spark, data_dir, name)
            for name in ("live_messages", "history_rows")
        }
    )
    replayer.feed(
        lambda: job.follow(
            replayer.stream("live_messages"), replayer.stream("history_rows")
        )
    )
    return job.disagreements()
