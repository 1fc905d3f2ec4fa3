"""Tests for the collector across restarts, backlogs and crashes. Messages and failures are simulated."""

import os
import re
from contextlib import contextmanager
from pathlib import Path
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
    make_minute,
)
from tests.support import assert_same_rows, damaged, data_files
from wickmill.__main__ import main
from wickmill.audits.liveness import HEARTBEAT_TIMEOUT, check_liveness
from wickmill.jobs.collector import Collector, create_deployment_settings, run_collector
from wickmill.sources.warehouse import Warehouse
from wickmill.streaming.barrier import NO_WAIT, WaitPolicy
from wickmill.streaming.bars import BarBuilder


class DeploymentHarness:
    """Manages the directories of one deployment and writes minute bars to its inboxes in sequence order."""

    def __init__(self, folder, root):
        self.folder = folder
        self.history = root / "history"
        self.live = root / "live"
        self._seq = 0
        self.history.mkdir()
        self.live.mkdir()

    def fetch(self, first, last, **changes):
        rows = to_history_rows(
            assign_sequence_numbers(
                [[make_minute("AUSDT", minute) for minute in range(first, last + 1)]],
                self._seq,
            )
        )
        write_inbox_file(self.history, "history_rows", [row | changes for row in rows])
        self._seq += 1

    def send(self, first, last, **changes):
        messages = to_live_messages(
            [make_minute("AUSDT", minute) for minute in range(first, last + 1)],
            self._seq,
        )
        write_inbox_file(
            self.live, "live_messages", [message | changes for message in messages]
        )
        self._seq += len(messages)

    @contextmanager
    def slow_fetch(self, first, last, **changes):
        """Simulate a slow history fetch: reserve its ``seq`` on entry and write its file on exit."""
        reserved_seq, self._seq = self._seq, self._seq + 1
        yield
        next_seq, self._seq = self._seq, reserved_seq
        self.fetch(first, last, **changes)
        self._seq = next_seq

    def run(self, assets="A", intervals="5m,1h", **options):
        run_options = {
            "history": str(self.history),
            "live_inbox": str(self.live),
        } | options
        collector, query = run_collector(
            self.folder.spark,
            "spot",
            assets,
            intervals,
            self.folder.path,
            **run_options
        )
        query.awaitTermination()
        return collector

    def assert_whole_bars(self, five_minute_count, hourly_count):
        warehouse = Warehouse(self.folder)
        stored_counts_df = (
            warehouse.read()
            .groupBy("bar_interval", "volume")
            .agg(F.count("*"), F.count_distinct("timestamp"))
        )
        assert_same_rows(
            stored_counts_df,
            [
                ("5m", 5.0, five_minute_count, five_minute_count),
                ("1h", 60.0, hourly_count, hourly_count),
            ],
        )
        logged_counts_df = (
            warehouse.writes.read().groupBy("target_table").sum("bar_count")
        )
        assert_same_rows(
            logged_counts_df,
            [("ohlcv_spot_5m", five_minute_count), ("ohlcv_spot", hourly_count)],
        )


@pytest.fixture
def site(folder, tmp_path):
    return DeploymentHarness(folder, tmp_path)


@pytest.mark.parametrize("live_before_the_stop", [False, True])
def test_restart_catches_up_from_new_history_files(site, live_before_the_stop):
    site.fetch(0, 62)
    if live_before_the_stop:
        site.send(62, 71)
    site.run()
    site.fetch(62, 130)
    os.utime(site.history / "1.parquet", (T0, T0))
    site.send(131, 185)
    site.run()
    site.assert_whole_bars(37, 3)


def test_backlog_in_both_feeds_is_committed_in_batches_and_resumes_after_crash(site):
    for start in (0, 62, 124):
        site.fetch(start, start + 30)
        site.send(start + 31, start + 61)
    steps, original_advance = [], BarBuilder.advance

    def advance_and_fail_once(self, arrivals, step, store):
        original_advance(self, arrivals, step, store)
        steps.append(step)
        if len(steps) == 2:
            raise OSError("made-up failure")

    with mock.patch.object(BarBuilder, "advance", advance_and_fail_once):
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            site.run(batch_rows=70)
        site.run()
    assert steps == [0, 1, 1, 2]
    site.assert_whole_bars(37, 3)


def test_unlogged_append_is_logged_exactly_once_on_restart(site):
    site.fetch(0, 60)
    original_write = Warehouse._write

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("made-up failure")

    with mock.patch.object(Warehouse, "_write", write_and_fail), pytest.raises(
        StreamingQueryException
    ):
        site.run(history=str(site.history / "0.parquet"))
    site.run(history=str(site.history / "0.parquet"))
    site.assert_whole_bars(12, 1)


def test_equivalent_settings_share_checkpoint_and_revisions_log_no_writes(site, capsys):
    site.fetch(0, 60)
    first_collector = site.run("A,B", "5m,1h")
    site.send(60, 60)
    with mock.patch(
        "wickmill.streaming.bars.roll_up"
    ) as mock_roll_up, mock.patch.object(Warehouse, "append") as mock_append:
        second_collector = site.run("B,,A,B", "1h,5m")
    assert not mock_roll_up.called and not mock_append.called
    assert second_collector.folder.path == first_collector.folder.path
    assert (first_collector.writes().count(), second_collector.writes().count()) == (
        2,
        0,
    )

    runs_df = second_collector.warehouse.runs.read()
    writes_df = second_collector.warehouse.writes.read()
    assert_same_rows(
        runs_df.select("market", "assets", "intervals"), 2 * [("spot", "A,B", "1h,5m")]
    )
    overdue_at = runs_df.agg(F.max("start_at")).first()[0] + HEARTBEAT_TIMEOUT + 1
    assert_same_rows(
        check_liveness(runs_df, writes_df, overdue_at).select("status"),
        [("start_delayed",)],
    )
    main(["watchdog", "--destination", site.folder.path])
    assert ": ok, silent for" in capsys.readouterr().out


def test_other_markets_and_old_history_are_filtered_before_parsing(spark, site):
    site.fetch(0, 125)
    site.fetch(0, 0, payload="not JSON")
    assert_same_rows(site.run().quarantine.read().select("payload"), [("not JSON",)])
    site.send(126, 130, market="perp")
    collector = Collector(
        create_deployment_settings(spark, "spot", "A", "5m,1h"), site.folder
    )
    parsed_df = collector.intake_of(
        spark.read.parquet(str(site.live)), spark.read.parquet(str(site.history))
    )
    assert_same_rows(
        parsed_df.select("timestamp"),
        [(None,), *((T0 + 60 * minute,) for minute in range(61, 126))],
    )

    query_execution = parsed_df._jdf.queryExecution()
    physical_plan = spark._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )
    assert (
        len(
            re.findall(
                r"PushedFilters: .*EqualTo\(market,spot\).*\nReadSchema: .*payload",
                physical_plan,
            )
        )
        == 2
    )
    optimized_plan = query_execution.optimizedPlan().toString()
    assert optimized_plan.rindex("from_json") < optimized_plan.index("> resume_point")


def test_backlog_is_parsed_in_batches_without_reparsing_committed_batches(site):
    for start in range(0, 125, 25):
        site.fetch(start, start + 9)
        site.send(start + 10, start + 24)
    batches = []
    original_intake_of = Collector.intake_of

    def record_and_fail_on_third_batch(self, live, history):
        raw_df = live.select("seq").union(history.select("seq"))
        batches.append(([seq for (seq,) in raw_df.collect()], raw_df.inputFiles()))
        if len(batches) == 3:
            raise OSError("made-up failure")
        return original_intake_of(self, live, history)

    with mock.patch.object(Collector, "intake_of", record_and_fail_on_third_batch):
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            site.run(batch_rows=25)
        site.run()
    assert sorted(batches.pop(2)[0]) == sorted(batches[2][0]) and len(batches) == 5
    assert sum(len(seqs) for seqs, _ in batches) == 125
    assert all(len(seqs) <= 30 and len(files) <= 3 for seqs, files in batches)
    site.assert_whole_bars(24, 2)


def test_startup_does_not_read_stored_bars_or_other_market_files(spark, site):
    site.fetch(0, 125)
    warehouse = site.run().warehouse
    Warehouse(site.folder).append(warehouse.read().withColumn("market", F.lit("perp")))
    with damaged(data_files(site.folder) - data_files(site.folder / "_cursors/perp")):
        collector = Collector(
            create_deployment_settings(spark, "perp", "A,B", "5m,1h"), site.folder
        )
    assert_same_rows(
        collector.cursors.select("symbol", "bar_interval", "last_timestamp"),
        [
            ("AUSDT", "5m", T0 + 7200),
            ("AUSDT", "1h", T0 + 3600),
            ("BUSDT", "5m", 0),
            ("BUSDT", "1h", 0),
        ],
    )


def test_live_files_arriving_before_history_produce_same_bars(site):
    with site.slow_fetch(0, 62):
        site.send(62, 71)
        assert (
            site.run().barrier.held().count() == 10
            and Warehouse(site.folder).read().isEmpty()
        )
    with site.slow_fetch(71, 130, run_id=2):
        site.send(131, 185, run_id=2)
        assert site.run().barrier.held().count() == 55
        site.assert_whole_bars(14, 1)
    assert not site.run().barrier.is_holding()
    site.assert_whole_bars(37, 3)


def test_only_series_without_history_is_buffered_and_can_be_released_manually(
    site, capsys
):
    site.fetch(0, 9)
    minutes = [
        make_minute(symbol, minute)
        for minute in range(10, 21)
        for symbol in ("AUSDT", "BUSDT")
    ]
    write_inbox_file(site.live, "live_messages", to_live_messages(minutes, 100))
    common_args = ["--market", "spot", "--destination", site.folder.path]
    collect_args = [
        "collect",
        *common_args,
        "--assets",
        "A,B",
        "--history",
        str(site.history),
        "--live-inbox",
        str(site.live),
    ]
    main(collect_args)
    assert (
        capsys.readouterr().out
        == "appended 4 bars\n11 arrivals up to seq 121 wait for the other feed\n"
    )
    main(["release", *common_args, "--through", "121"])
    main(collect_args)
    assert capsys.readouterr().out == "appended 2 bars\n"


@pytest.mark.parametrize("later_wait", [WaitPolicy(seconds=1), NO_WAIT])
def test_series_with_unfilled_gap_is_released_after_timeout(site, later_wait):
    site.fetch(0, 3)
    site.send(10, 15)
    with mock.patch("wickmill.streaming.barrier.time", **{"time.return_value": T0}):
        assert site.run().appended().isEmpty()
    site.send(16, 16)
    collector = site.run(wait=later_wait)
    assert_same_rows(
        collector.appended().select("timestamp", "volume"), [(T0, 4.0), (T0 + 600, 5.0)]
    )
    assert not collector.barrier.is_holding()


def test_input_file_names_may_contain_special_characters(site):
    site.fetch(0, 60)
    Path(site.history, "0.parquet").rename(
        site.history / "100% of [spot] {a,b} é+*.parquet"
    )
    site.run()
    site.assert_whole_bars(12, 1)
