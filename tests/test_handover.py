"""Test the history-to-live handover with feeds arriving in any order. Messages and failures are simulated."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import (
    T0,
    to_history_rows,
    to_live_messages,
    write_inbox_file,
    assign_sequence_numbers,
    make_minute,
)
from tests.support import assert_matches_sql, assert_same_rows, data_files
from wickmill.plans.inputs_sql import COMBINED_FEEDS, accepted, finished_bars
from wickmill.schemas import BAR_KEY, BAR_MEASURES
from wickmill.sources.landing import read_inbox_stream
from wickmill.sources.replay import StreamReplayer
from wickmill.sources.tables import read_table
from wickmill.streaming.admission import declare_feed_watermark
from wickmill.streaming.barrier import OrderingBarrier
from wickmill.streaming.handover import HandoverStream

FEEDS = {"L": "live_messages", "H": "history_rows"}
BARS_IN_SEQ_ORDER = f"SELECT * FROM {finished_bars(accepted(COMBINED_FEEDS))} WHERE market IN ('spot', 'perp')"


@pytest.mark.parametrize("order", ["LLHH", "HHLL", "LHHL"])
def test_bars_are_unaffected_by_arrival_order_and_crash(spark, awkward, folder, order):
    replayers = {
        key: StreamReplayer("seq", 2, **{name: read_table(spark, awkward, name)})
        for key, name in FEEDS.items()
    }
    original_pass_on = OrderingBarrier.pass_on

    def run_stream():
        HandoverStream(folder).follow(
            *(replayers[key].stream(name) for key, name in FEEDS.items())
        ).awaitTermination()

    def pass_on_then_fail(*args):
        original_pass_on(*args)
        raise OSError("made-up failure")

    for step, key in enumerate(order):
        replayers[key].deliver()
        if step == 2:
            with mock.patch.object(
                OrderingBarrier, "pass_on", pass_on_then_fail
            ), pytest.raises(StreamingQueryException):
                run_stream()
        elif step < 2:
            run_stream()
    job = HandoverStream(folder)
    declare_feed_watermark(job.notices)
    run_stream()
    assert not job.barrier.is_holding()
    assert (
        assert_matches_sql(
            job.warehouse.read().select(*BAR_KEY, *BAR_MEASURES),
            awkward,
            BARS_IN_SEQ_ORDER,
        )
        > 0
    )


def test_messages_are_buffered_without_rewrites_until_history_catches_up(
    spark, folder, tmp_path
):
    inboxes = {name: tmp_path / name for name in FEEDS.values()}

    def make_minutes(first, last, price):
        return [
            make_minute("AUSDT", minute, price) for minute in range(first, last + 1)
        ]

    def ingest_and_count(feed_name, rows, **options):
        write_inbox_file(inboxes[feed_name], feed_name, rows)
        job = HandoverStream(folder, **options)
        job.follow(
            *(
                read_inbox_stream(spark, str(inbox), feed)
                for feed, inbox in inboxes.items()
            )
        ).awaitTermination()
        return job.barrier.held().count(), job.warehouse.read().count()

    inboxes["history_rows"].mkdir()
    messages = to_live_messages(make_minutes(7, 11, 2), 10) + to_live_messages(
        make_minutes(3, 3, 3) + make_minutes(18, 20, 3), 30, run_id=2
    )
    assert ingest_and_count("live_messages", messages) == (9, 0)
    assert ingest_and_count(
        "history_rows",
        to_history_rows(assign_sequence_numbers([make_minutes(0, 7, 1)], 1)),
    ) == (9, 1)
    assert (
        spark.read.parquet(
            *map(str, data_files(folder / "progress/held_arrivals"))
        ).count()
        == 9
    )
    assert ingest_and_count(
        "history_rows",
        to_history_rows(assign_sequence_numbers([make_minutes(11, 17, 1)], 20)),
        batch_rows=8,
    ) == (4, 3)
    declare_feed_watermark(HandoverStream(folder).notices)
    assert ingest_and_count("history_rows", []) == (0, 4)
    assert_same_rows(
        HandoverStream(folder).handovers().drop("market", "symbol"),
        [
            (1, "5m", 10, T0 + 300, 2, 3, 1.0, 2.0, 5.0, 4),
            (2, "5m", 30, T0, 5, 0, 1.0, 1.0, 5.0, 4),
            (1, "1h", 10, T0, 14, 7, None, None, None, 0),
            (2, "1h", 30, T0, 14, 7, None, None, None, 0),
        ],
    )
