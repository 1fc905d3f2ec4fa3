"""Tests for streaming state across micro-batches and crash recovery. All messages and failures are synthetic."""

import os
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.made_up import (
    T0,
    to_history_rows,
    to_live_messages,
    write_inbox_file,
    assign_sequence_numbers,
    table,
    make_minute,
)
from tests.support import assert_matches_sql, assert_same_rows, data_files
from wickmill.__main__ import main
from wickmill.jobs.collector import (
    Collector,
    InvalidSettings,
    get_notification_folder,
    run_collector,
)
from wickmill.plans import inputs_sql, streams_sql
from wickmill.schemas import BAR_KEY, BAR_MEASURES, SERIES_TIME_KEY
from wickmill.sources.landing import read_inbox_stream
from wickmill.sources.replay import StreamReplayer
from wickmill.sources.tables import read_table
from wickmill.sources.warehouse import Warehouse
from wickmill.streaming.admission import declare_feed_watermark
from wickmill.streaming.bars import BarStream, LiveBarStream
from wickmill.streaming.gaps import GapAlertStream, detect_gaps
from wickmill.streaming.minutes import LiveMinuteStream, MinuteReconciler
from wickmill.streaming.prices import LatestPriceStream
from wickmill.streaming.stalls import WriteStallMonitor
from wickmill.streaming.throughput import FeedThroughputStream


def fail_before_commit(job_type):
    """Patch the job to fail after writing a full batch, so that Spark replays that batch on restart."""
    original_process = job_type.process

    def process_then_fail(self, batch_df, batch_id):
        original_process(self, batch_df, batch_id)
        raise OSError("made-up failure")

    return mock.patch.object(job_type, "process", process_then_fail)


@pytest.mark.parametrize(
    "job_type, source, result, sql",
    [
        (
            BarStream,
            "minute_bars",
            lambda job: job.bars.read(),
            f"SELECT * FROM {inputs_sql.finished_bars(inputs_sql.accepted(inputs_sql.ARRIVALS))}",
        ),
        (
            LiveMinuteStream,
            "live_messages",
            lambda job: job.table.read(),
            streams_sql.STREAM_MINUTE_UPSERT,
        ),
        (
            LatestPriceStream,
            "live_messages",
            LatestPriceStream.read,
            streams_sql.STREAM_LATEST_PRICES,
        ),
        (
            FeedThroughputStream,
            "live_messages",
            lambda job: job.table.read(),
            streams_sql.STREAM_FEED_THROUGHPUT,
        ),
        (
            WriteStallMonitor,
            "write_log",
            lambda job: job.stalls(log_complete=True),
            streams_sql.STREAM_WRITE_STALLS,
        ),
        (
            LiveBarStream,
            "live_messages",
            lambda job: job.warehouse.read().select(*BAR_KEY, *BAR_MEASURES),
            streams_sql.LIVE_BARS_STREAM,
        ),
        (
            GapAlertStream,
            "live_messages",
            GapAlertStream.read,
            streams_sql.STREAM_GAP_ALERTS,
        ),
        (
            MinuteReconciler,
            "live_messages",
            MinuteReconciler.disagreements,
            streams_sql.STREAM_RECONCILE_MINUTES,
        ),
    ],
    ids=[
        "bars",
        "minutes",
        "prices",
        "throughput",
        "stalls",
        "live_bars",
        "gaps",
        "reconciler",
    ],
)
def test_output_is_independent_of_crashes_and_batch_boundaries(
    spark, awkward, folder, job_type, source, result, sql
):
    static_dfs = (
        [read_table(spark, awkward, "collector_runs")]
        if job_type is WriteStallMonitor
        else []
    )
    sources = [source, "history_rows"] if job_type is MinuteReconciler else [source]
    start_query = job_type.follow if job_type is MinuteReconciler else job_type.start
    tables = {name: read_table(spark, awkward, name) for name in sources}
    replayer = StreamReplayer(
        "ping_at" if source == "write_log" else "seq", 4, **tables
    )
    for batch_index, _ in enumerate(replayer):
        if batch_index == 1:
            with fail_before_commit(job_type), pytest.raises(
                StreamingQueryException, match="made-up failure"
            ):
                start_query(
                    job_type(folder, *static_dfs), *map(replayer.stream, sources)
                ).awaitTermination()
        else:
            start_query(
                job_type(folder, *static_dfs), *map(replayer.stream, sources)
            ).awaitTermination()
    assert_matches_sql(result(job_type(folder, *static_dfs)), awkward, sql)


def test_emits_bars_and_evicts_minutes_when_series_advances(spark, folder):
    job = BarStream(folder)
    steps = [(range(0, 5), 0, 5), ([5], 1, 6), ([3, 5], 1, 6), ([125], 3, 1)]
    for batch_id, (minutes, expected_bar_count, expected_pending_count) in enumerate(
        steps
    ):
        job.process(
            table(
                spark,
                "minute_bars",
                assign_sequence_numbers(
                    [[make_minute("A", m) for m in minutes]], batch_id
                ),
            ),
            batch_id,
        )
        assert (job.bars.read().count(), job.builder.pending().count()) == (
            expected_bar_count,
            expected_pending_count,
        )


def test_batch_writes_only_changed_minutes_and_expires_closed_hours(spark, folder):
    job = BarStream(folder)

    def process_and_count_state_rows(batch_id, *minutes):
        existing_files = data_files(job.progress)
        job.process(
            table(spark, "minute_bars", assign_sequence_numbers([minutes], batch_id)),
            batch_id,
        )
        return (
            spark.read.parquet(*map(str, data_files(job.progress) - existing_files))
            .groupBy("symbol")
            .count()
        )

    initial_minutes = (
        make_minute(symbol, minute) for symbol in "AB" for minute in range(30)
    )
    assert_same_rows(
        process_and_count_state_rows(0, *initial_minutes), [("A", 30), ("B", 30)]
    )
    initial_delta_files = data_files(job.progress / "settled_minutes")
    assert_same_rows(
        process_and_count_state_rows(1, make_minute("A", 29, 2)), [("A", 1)]
    )
    assert_same_rows(process_and_count_state_rows(2, make_minute("A", 30)), [("A", 2)])
    assert_same_rows(process_and_count_state_rows(3, make_minute("A", 60)), [("A", 1)])
    assert_same_rows(process_and_count_state_rows(4, make_minute("B", 60)), [("B", 1)])
    assert_same_rows(process_and_count_state_rows(5, make_minute("B", 61)), [("B", 2)])
    assert initial_delta_files.isdisjoint(data_files(job.progress))
    hourly_bars_df = job.bars.read().where("bar_interval = '1h'")
    assert_same_rows(
        hourly_bars_df.select("symbol", "volume", "hi"),
        [("A", 31.0, 2.0), ("B", 30.0, 1.0)],
    )


def test_delta_compaction_preserves_minutes_of_stalled_series(spark, folder):
    with mock.patch("wickmill.streaming.bars._SETTLED_FAN_IN", 3):
        job = BarStream(folder)
    batches = [
        [make_minute("B", 0), make_minute("B", 1)],
        *([make_minute("A", 57 + step // 2, step + 1)] for step in range(10)),
    ]
    for batch_id, minutes in enumerate([*batches, [make_minute("B", 60)]]):
        job.process(
            table(spark, "minute_bars", assign_sequence_numbers([minutes], batch_id)),
            batch_id,
        )
    hourly_bars_df = job.bars.read().where("bar_interval = '1h'")
    assert_same_rows(
        hourly_bars_df.select("symbol", "volume", "twap"),
        [("A", 3.0, 4.0), ("B", 2.0, 1.0)],
    )
    assert_same_rows(
        job.builder.pending().select("symbol", "cl"),
        [("A", 8.0), ("A", 10.0), ("B", 1.0)],
    )


def test_redelivered_rows_do_not_duplicate_bars(spark, folder):
    job = BarStream(folder)
    rows = assign_sequence_numbers(
        [[make_minute("A", minute)] for minute in (0, 5, 70)]
    )
    job.process(table(spark, "minute_bars", rows), 0)
    job.process(table(spark, "minute_bars", rows[:2]), 1)
    assert_same_rows(
        job.bars.read().select("bar_interval", "timestamp"),
        [("5m", T0), ("5m", T0 + 300), ("1h", T0)],
    )


def test_running_stream_processes_backlog_in_size_limited_batches(
    spark, folder, tmp_path
):
    inbox, job = tmp_path / "inbox", BarStream(folder)
    for seq in range(3):
        write_inbox_file(
            inbox,
            "minute_bars",
            assign_sequence_numbers([[make_minute("A", 5 * seq)]], seq),
        )
        os.utime(inbox / f"{seq}.parquet", (T0 + seq, T0 + seq))
    query = job.start(
        read_inbox_stream(spark, str(inbox), "minute_bars", max_bytes_per_batch=1),
        every="1 second",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        progress.batchId for progress in query.recentProgress if progress.numInputRows
    ] == [0, 1, 2]
    assert_same_rows(job.bars.read().select("timestamp"), [(T0,), (T0 + 300,)])


def test_alerts_only_on_gaps_after_the_latest_minute(spark, folder):
    job = GapAlertStream(folder)
    batches = [[5, 6, 9, 7, 9, 8], [2, 10, 12, 12, 3000, 20, 3001]]
    for batch_id, minutes in enumerate(batches):
        messages = to_live_messages(
            [*(make_minute("A", minute) for minute in minutes), make_minute("B", 50)],
            100 * batch_id,
        )
        job.process(table(spark, "live_messages", messages), batch_id)
    alerts_df = job.read().selectExpr(
        "seq", f"(gap_start - {T0}) div 60", f"(gap_end - {T0}) div 60", "missing"
    )
    assert_same_rows(alerts_df, [(2, 7, 8, 2), (102, 11, 11, 1), (104, 13, 2999, 2987)])
    first_arrivals_df = table(
        spark, "minute_bars", assign_sequence_numbers([[make_minute("A", 0)]])
    ).select(*SERIES_TIME_KEY, "seq")
    plan = (
        detect_gaps(first_arrivals_df)._jdf.queryExecution().executedPlan().toString()
    )
    assert "Python" not in plan and "Pandas" not in plan


def test_latest_price_retains_one_hour_and_is_not_overwritten_by_late_data(
    spark, folder
):
    job = LatestPriceStream(folder)
    job.process(
        table(
            spark,
            "live_messages",
            to_live_messages([make_minute("A", m, 1 + m) for m in range(200)]),
        ),
        0,
    )
    assert job.prices.read().count() == 61
    job.process(
        table(
            spark,
            "live_messages",
            to_live_messages([make_minute("A", 139, 100), make_minute("A", 7, 5)], 500),
        ),
        1,
    )
    assert_same_rows(job.read(), [("spot", "A", T0 + 199 * 60, 199, 200.0, 100.0, 1.0)])


def test_reconciler_inserts_updates_and_removes_mismatches(spark, folder, tmp_path):
    job = MinuteReconciler(folder)
    live_inbox = write_inbox_file(
        tmp_path / "live", "live_messages", to_live_messages([make_minute("A", 0, 10)])
    )
    for seq, price, expected_mismatches in [
        (5, 11, [(10.0, 11.0)]),
        (7, 12, [(10.0, 12.0)]),
        (9, 10, []),
        (6, 13, []),
    ]:
        history_inbox = write_inbox_file(
            tmp_path / "history",
            "history_rows",
            to_history_rows(
                assign_sequence_numbers([[make_minute("A", 0, price)]], seq)
            ),
        )
        streams = read_inbox_stream(
            spark, live_inbox, "live_messages"
        ), read_inbox_stream(spark, history_inbox, "history_rows")
        job.follow(*streams).awaitTermination()
        assert_same_rows(
            job.disagreements().select("live_cl", "history_cl"), expected_mismatches
        )


def test_reports_ongoing_stall_and_its_recovery(spark, folder):
    limits = {"start_limit": 100, "ping_limit": 100}
    runs = [(1, "a", 0), (2, "b", 0), (3, "a", 9000)]
    runs = table(
        spark,
        "collector_runs",
        [dict(zip(("run_id", "tag", "start_at"), run), **limits) for run in runs],
    )
    monitor = WriteStallMonitor(folder, runs)
    steps = [
        (2, 100, []),
        (2, 101, [(1, 0, 101, False)]),
        (1, 150, [(1, 0, 150, True)]),
    ]
    for batch_id, (run_id, ping_at, expected_stalls) in enumerate(steps):
        monitor.process(
            table(spark, "write_log", [{"run_id": run_id, "ping_at": ping_at}]),
            batch_id,
        )
        assert_same_rows(
            monitor.stalls().select(
                "run_id", "silent_from", "silent_until", "recovered"
            ),
            expected_stalls,
        )


@pytest.mark.parametrize(
    "settings, problem",
    [
        (("Spot", "A", "1h"), "bad_market"),
        (("spot", "A", "1h,"), "bad_interval"),
        (("perp", None, "5m"), "no_assets"),
    ],
)
def test_invalid_settings_are_rejected_before_any_io(spark, folder, settings, problem):
    with pytest.raises(InvalidSettings, match=problem):
        run_collector(
            spark, *settings, folder.path, history="nowhere", live_inbox="nowhere"
        )
    assert not folder.exists()


def test_collector_switches_from_history_to_live_and_recovers_from_crash(
    spark, folder, tmp_path, capsys
):
    def make_minute_range(first_minute, last_minute, symbol="AUSDT"):
        return [
            make_minute(symbol, minute)
            for minute in range(first_minute, last_minute + 1)
        ]

    history_inbox = write_inbox_file(
        tmp_path / "history",
        "history_rows",
        to_history_rows(
            assign_sequence_numbers(
                [make_minute_range(0, 62), make_minute_range(0, 62, "BUSDT")]
            )
        ),
    )
    refetch_inbox = write_inbox_file(
        tmp_path / "refetched",
        "history_rows",
        to_history_rows(assign_sequence_numbers([make_minute_range(62, 66)], 5)),
    )
    live_inbox = write_inbox_file(
        tmp_path / "live",
        "live_messages",
        to_live_messages(make_minute_range(67, 92), 10),
    )
    argv = [
        "collect",
        "--market",
        "spot",
        "--assets",
        "A",
        "--destination",
        folder.path,
        "--history",
        history_inbox,
    ]
    argv += ["--live-inbox", live_inbox, "--refetch-inbox", refetch_inbox]
    with fail_before_commit(Collector), pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        main(argv)

    new_messages = to_live_messages(make_minute_range(93, 200), 100)
    new_messages[30]["payload"] = '{"data":{"e":"error"}}'
    write_inbox_file(tmp_path / "live", "live_messages", new_messages)
    main(argv)

    assert "run 1 stopped at message 130: error" in capsys.readouterr().out
    grouped_bars = Warehouse(folder).read().groupBy("symbol", "bar_interval", "volume")
    assert_same_rows(
        grouped_bars.agg(F.count("*"), F.count_distinct("timestamp")),
        [("AUSDT", "5m", 5.0, 24, 24), ("AUSDT", "1h", 60.0, 2, 2)],
    )


def test_settings_change_backfills_new_assets_and_intervals(spark, folder, tmp_path):
    history_batches = [
        [make_minute(symbol, minute) for minute in range(61)]
        for symbol in ("AUSDT", "BUSDT")
    ]
    input_paths = {
        "history": write_inbox_file(
            tmp_path / "history",
            "history_rows",
            to_history_rows(assign_sequence_numbers(history_batches)),
        ),
        "live_inbox": write_inbox_file(
            tmp_path / "live",
            "live_messages",
            to_live_messages([make_minute("AUSDT", 65)], 10),
        ),
    }
    declare_feed_watermark(get_notification_folder(folder, ["spot"]), through=10)
    steps = {
        ("A", "5m"): [("AUSDT", "5m", 13)],
        ("A,B", "5m,1h"): [("AUSDT", "1h", 1), ("BUSDT", "5m", 12), ("BUSDT", "1h", 1)],
    }
    for settings, expected_counts in steps.items():
        collector, query = run_collector(
            spark, "spot", *settings, folder.path, **input_paths
        )
        query.awaitTermination()
        assert_same_rows(
            collector.appended().groupBy("symbol", "bar_interval").count(),
            expected_counts,
        )
