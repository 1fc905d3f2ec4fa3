"""Plans that load the warehouse: initial and incremental backfills, repairs and collector runs."""

import logging
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickmill.audits.liveness import check_liveness
from wickmill.functions.naming import target_table
from wickmill.jobs import backfill, maintenance, rebalance
from wickmill.jobs.collector import Collector
from wickmill.operators.bars import history_bars
from wickmill.operators.cursors import recover_cursors
from wickmill.operators.decode import filter_bars
from wickmill.operators.joins import union_all
from wickmill.operators.settings import filter_valid_runs
from wickmill.plans import inputs
from wickmill.schemas import BAR_KEY, BAR_MEASURES, PRICE_MEASURES
from wickmill.scratch import materialize, create_scratch_folder
from wickmill.sources.replay import StreamReplayer
from wickmill.sources.snapshots import SnapshotStore
from wickmill.sources.tables import read_payloads, read_stored_bars, read_table
from wickmill.sources.warehouse import Warehouse
from wickmill.streaming.barrier import NO_WAIT

logger = logging.getLogger(__name__)


def cursor_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark and history resume point for each configured series and interval."""
    return recover_cursors(
        read_table(spark, data_dir, "collector_runs"), read_stored_bars(spark, data_dir)
    )


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all history into a new warehouse and return the contents of its four tables."""
    folder = create_scratch_folder(spark, "warehouse")
    warehouse = Warehouse(folder)
    backfill.backfill_all(
        inputs.history(spark, data_dir, folder / "quarantine"), warehouse
    )
    return warehouse.read().selectExpr("target_table", *BAR_KEY, *BAR_MEASURES)


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally backfill a copy of the stored bars from history and return the appended bars.

    A second pass recovers the cursors from the updated tables to confirm that nothing is left to append.
    """
    warehouse = inputs.create_warehouse_copy(spark, data_dir)
    runs_df = read_table(spark, data_dir, "collector_runs")
    history_df = read_payloads(spark, data_dir, "history_rows")
    return warehouse.loaded_by(
        backfill.resume(runs_df, history_df, warehouse),
        backfill.resume(runs_df, history_df, warehouse),
    )


def _plan_resumption(spark: SparkSession, data_dir: str) -> backfill.Resumption:
    runs_df = read_table(spark, data_dir, "collector_runs")
    history_df = read_payloads(spark, data_dir, "history_rows")
    return backfill.Resumption.plan(
        runs_df, read_stored_bars(spark, data_dir), history_df
    )


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded history rows that a resumed backfill reads after each configured series' resume point."""
    return _plan_resumption(spark, data_dir).history.distinct()


def advance_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how far a resumed backfill advances each cursor."""
    return _plan_resumption(spark, data_dir).advanced_cursors()


def pending_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes left pending by a resumed backfill, which seed the live stream."""
    return _plan_resumption(spark, data_dir).pending_minutes()


def repair_gaps_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in a copy of the stored bars and return the inserted bars.

    A second pass over the repaired tables confirms that no remaining gap can be filled from history.
    """
    warehouse = inputs.create_warehouse_copy(spark, data_dir)
    bars_df = materialize(history_bars(inputs.history(spark, data_dir)))
    return warehouse.loaded_by(
        maintenance.repair_gaps(bars_df, warehouse),
        maintenance.repair_gaps(bars_df, warehouse),
    )


def restate_bars_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars recomputed from history into a copy of the stored bars and return each bar's merge outcome."""
    table = maintenance.RestatedBars(create_scratch_folder(spark, "restated"))
    table.add_stored(read_stored_bars(spark, data_dir))
    table.restate(history_bars(inputs.history(spark, data_dir)))
    return table.read().select(*BAR_KEY, "outcome", *PRICE_MEASURES, "volume", "twap")


def _restate_and_roll_back(
    spark: SparkSession, data_dir: str
) -> tuple[SnapshotStore, list[int]]:
    snapshots = SnapshotStore(Warehouse(create_scratch_folder(spark, "warehouse")))
    initial_version = snapshots.merge(
        read_stored_bars(spark, data_dir), "the stored bars"
    )
    restated_version = maintenance.publish_restatement(
        history_bars(inputs.history(spark, data_dir)), snapshots
    )
    return snapshots, [
        initial_version,
        restated_version,
        snapshots.roll_back(initial_version),
    ]


def publish_bar_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored bars, restate them from history, roll back, and return the changes in each version."""
    snapshots, versions = _restate_and_roll_back(spark, data_dir)
    return union_all(map(snapshots.changes, versions))


def bar_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that a replica must apply for a restatement and its rollback."""
    snapshots, versions = _restate_and_roll_back(spark, data_dir)
    change_dfs = (
        snapshots.changed_bars(old, new).withColumn("version", F.lit(new))
        for old, new in pairwise(versions)
    )
    return union_all(change_dfs).select(
        "version",
        "target_table",
        "symbol",
        "timestamp",
        "change",
        *PRICE_MEASURES,
        "volume"
    )


def rebalance_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each configured series to one collector in its market, balancing message load across collectors."""
    runs_df = read_table(spark, data_dir, "collector_runs")
    messages_df = filter_bars(inputs.read_parsed_live(spark, data_dir))
    return rebalance.rebalance(
        runs_df, messages_df, create_scratch_folder(spark, "subscriptions")
    ).drop("intervals")


def _run_collector_sessions(
    spark: SparkSession, data_dir: str, cuts: Sequence[float]
) -> Iterator[Collector]:
    """Replay both feeds in batches; after each, run a new collector for all valid runs to completion and yield it.

    Each batch advances both feeds to the same ``seq``, so no live message has to wait for history.
    """
    runs_df = filter_valid_runs(read_table(spark, data_dir, "collector_runs"))
    destination = inputs.create_warehouse_copy(spark, data_dir).folder
    feeds = {
        name: read_table(spark, data_dir, name)
        for name in ("live_messages", "history_rows")
    }
    replayer = StreamReplayer("seq", cuts, **feeds)
    for _ in replayer:
        collector = Collector(runs_df, destination, wait=NO_WAIT)
        collector.follow(*map(replayer.stream, feeds)).awaitTermination()
        yield collector


def collector_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector for all valid runs on a copy of the stored bars and return the appended bars.

    The collector is restarted twice: before the first live message and halfway through the live feed.
    """
    cuts = read_table(spark, data_dir, "live_messages").approxQuantile(
        "seq", [0.0, 0.5], 0.05
    )
    sessions = list(_run_collector_sessions(spark, data_dir, cuts))
    logger.info(
        "%d runs stopped at a bad message", sessions[-1].intake.stopped_runs().count()
    )
    return sessions[0].appended()


def collector_restart_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bars appended per table and symbol by three collector sessions, alongside their write log counts.

    Each session processes the next third of the live messages' ``seq`` range, plus the history up to that point.
    """
    messages_df = read_table(spark, data_dir, "live_messages")
    min_seq, max_seq = messages_df.agg(F.min("seq"), F.max("seq")).fillna(0).first()
    cuts = [min_seq + session * ((max_seq - min_seq) // 3) + 1 for session in (1, 2)]
    sessions = [
        (collector, collector.appended())
        for collector in _run_collector_sessions(spark, data_dir, cuts)
    ]
    journal_dfs = []
    for session, (collector, bars_df) in enumerate(sessions, 1):
        table_col = target_table(F.col("market"), F.col("bar_interval")).alias(
            "target_table"
        )
        appended_df = bars_df.groupBy(table_col, "symbol").agg(
            *maintenance.inventory_aggregates()
        )
        logged_df = (
            collector.writes()
            .groupBy("target_table")
            .agg(F.sum("bar_count").alias("logged_bars"))
        )
        journal_dfs.append(
            appended_df.join(logged_df, "target_table", "left").select(
                F.lit(session).alias("session"), "*"
            )
        )
    liveness_df = check_liveness(
        collector.warehouse.runs.read(), collector.warehouse.writes.read()
    )
    for run in liveness_df.filter("status != 'ok'").collect():
        logger.warning(
            "%s is %s after %d seconds", run.tag, run.status, run.silent_seconds
        )
    return union_all(journal_dfs)
