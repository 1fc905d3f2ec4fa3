"""Tests for which rows the ordering barrier releases and which data it scans. Arrivals and failures are simulated."""

import re

import pytest
from pyspark.sql import functions as F

from tests.made_up import (
    arrivals,
    to_live_messages,
    write_inbox_file,
    assign_sequence_numbers,
    table,
    make_minute,
)
from tests.support import assert_same_rows, damaged, data_files
from wickmill.scratch import materialize
from wickmill.sources.landing import read_inbox_stream
from wickmill.streaming.admission import LAST_SEQ, FeedWatermarks, FeedBatch
from wickmill.streaming.barrier import NO_WAIT, OrderingBarrier, WaitPolicy
from wickmill.streaming.handover import HandoverStream

WAIT_FOR_BOTH_FEEDS = WaitPolicy(for_both_feeds=True)


def live(minutes_df):
    return materialize(
        minutes_df.selectExpr(
            "*", "'live' AS origin", "1L AS run_id", "0L AS resume_point"
        )
    )


def get_released_rows(barrier, df, step, history_watermark):
    released_dfs = []
    barrier.pass_on(
        df,
        FeedBatch(
            step, None, None, LAST_SEQ, FeedWatermarks(LAST_SEQ, history_watermark)
        ),
        released_dfs.append,
    )
    return released_dfs[0]


def test_trigger_with_nothing_to_release_does_not_read_buffered_rows(
    spark, folder, tmp_path
):
    inboxes = {name: tmp_path / name for name in ("live_messages", "history_rows")}
    inboxes["history_rows"].mkdir()

    def write_messages_and_run(symbol, first_seq):
        write_inbox_file(
            inboxes["live_messages"],
            "live_messages",
            to_live_messages(
                [make_minute(symbol, 0), make_minute(symbol, 1)], first_seq
            ),
        )
        job = HandoverStream(folder)
        job.follow(
            *(
                read_inbox_stream(spark, str(inbox), feed)
                for feed, inbox in inboxes.items()
            )
        ).awaitTermination()
        return job

    write_messages_and_run("AUSDT", 10)
    with damaged(data_files(folder / "progress/held_arrivals")):
        job = write_messages_and_run("BUSDT", 20)
    buffered_df = job.barrier.held().select("symbol", "seq")
    assert_same_rows(
        buffered_df, [("AUSDT", 10), ("AUSDT", 11), ("BUSDT", 20), ("BUSDT", 21)]
    )


def test_release_pushes_down_seq_range_filter(spark, folder):
    barrier = OrderingBarrier(folder, WAIT_FOR_BOTH_FEEDS)
    live_df = live(
        arrivals(spark, [[make_minute("AUSDT", minute)] for minute in range(9)])
    )
    get_released_rows(barrier, live_df, 0, 2)
    released_df = get_released_rows(barrier, live_df.limit(0), 1, 5)
    assert_same_rows(released_df.select("seq"), [(3,), (4,), (5,)])
    plan = spark._jvm.PythonSQLUtils.explainString(
        released_df._jdf.queryExecution(), "formatted"
    )
    pushed_filters = re.search(r"held_arrivals.*\nPushedFilters: (.*)", plan)[1]
    assert (
        "GreaterThanOrEqual(seq,3)" in pushed_filters
        and "LessThanOrEqual(seq,5)" in pushed_filters
    )


def test_rows_with_null_market_or_seq_are_not_buffered_and_duplicates_are_preserved(
    spark, folder
):
    null_market_row, duplicate_row, other_symbol_row = assign_sequence_numbers(
        [
            [make_minute("AUSDT", 0)],
            [make_minute("AUSDT", 1)],
            [make_minute("BUSDT", 0)],
        ],
        5,
    )
    rows = [
        null_market_row | {"market": None},
        duplicate_row,
        duplicate_row,
        duplicate_row | {"seq": None},
        other_symbol_row | {"seq": None},
    ]
    barrier = OrderingBarrier(folder, WAIT_FOR_BOTH_FEEDS)
    live_df = live(table(spark, "minute_bars", rows))

    def release(df, step, history_watermark):
        return get_released_rows(barrier, df, step, history_watermark).select(
            "market", "symbol", "seq"
        )

    assert_same_rows(
        release(live_df, 0, 0), [(None, "AUSDT", 5), ("spot", "BUSDT", None)]
    )
    assert_same_rows(release(live_df.limit(0), 1, 1), [])
    assert_same_rows(release(live_df.limit(0), 2, 6), 2 * [("spot", "AUSDT", 6)])
    assert_same_rows(
        release(live_df.filter("market IS NULL").withColumn("seq", F.expr("9L")), 3, 6),
        [(None, "AUSDT", 9)],
    )
    assert_same_rows(release(live_df.limit(0), 4, 6), [])
    assert not barrier.is_holding()


@pytest.mark.parametrize(
    ("wait", "replayed", "freed"),
    [(NO_WAIT, WAIT_FOR_BOTH_FEEDS, 4), (WAIT_FOR_BOTH_FEEDS, NO_WAIT, 2)],
)
def test_replay_with_different_wait_policy_uses_saved_release_state(
    spark, folder, wait, replayed, freed
):
    live_df = live(
        arrivals(spark, [[make_minute("AUSDT", minute)] for minute in range(4)], 1)
    )
    get_released_rows(OrderingBarrier(folder, WAIT_FOR_BOTH_FEEDS), live_df, 0, 0)
    for barrier in (OrderingBarrier(folder, wait), OrderingBarrier(folder, replayed)):
        assert get_released_rows(barrier, live_df.limit(0), 1, 2).count() == freed
        assert barrier.held().count() == 4 - freed
