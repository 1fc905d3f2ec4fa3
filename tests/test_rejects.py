"""Test how bad payloads stop a run and which files are scanned to detect it. Payloads and failures are synthetic."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import (
    to_history_rows,
    to_live_messages,
    write_inbox_file,
    assign_sequence_numbers,
    make_minute,
)
from tests.support import assert_same_rows
from wickmill.operators.decode import run_stops
from wickmill.sources.landing import read_inbox_stream
from wickmill.streaming.handover import HandoverStream
from wickmill.streaming.job import ErrorCutoffFilter

FEEDS = ("live_messages", "history_rows")


def follow(folder, inbox_dir, **rows_by_feed):
    """Run the streaming job once and return it along with the files it scanned for run stops."""
    for feed in FEEDS:
        (inbox_dir / feed).mkdir(exist_ok=True)
        if feed in rows_by_feed:
            write_inbox_file(inbox_dir / feed, feed, rows_by_feed[feed])
    job, scanned_files = HandoverStream(folder), []

    def run_stops_spy(rejects, known):
        scanned_files.extend(rejects.inputFiles())
        return run_stops(rejects, known)

    with mock.patch(
        "wickmill.streaming.job.run_stops", run_stops_spy
    ), mock.patch.object(HandoverStream, "_offer"):
        job.follow(
            *(
                read_inbox_stream(folder.spark, str(inbox_dir / feed), feed)
                for feed in FEEDS
            )
        ).awaitTermination()
    return job, scanned_files


def messages_with_duplicate_null_payload():
    good, bad = to_live_messages([make_minute("AUSDT", 0), make_minute("AUSDT", 1)], 10)
    return [good, *(2 * [bad | {"payload": None}])]


def test_run_stops_are_detected_from_quarantined_rows(folder, tmp_path):
    job, scanned_files = follow(
        folder, tmp_path, live_messages=messages_with_duplicate_null_payload()
    )
    assert_same_rows(job.intake.stopped_runs(), [(1, 11, "unreadable")])
    assert scanned_files and all(
        job.quarantine.folder.path in file for file in scanned_files
    )


def test_malformed_history_is_quarantined_without_scanning_for_run_stops(
    folder, tmp_path
):
    rows = [
        row | {"payload": "not JSON"}
        for row in to_history_rows(assign_sequence_numbers([[make_minute("AUSDT", 0)]]))
    ]
    job, scanned_files = follow(folder, tmp_path, history_rows=rows)
    assert job.quarantine.read().count() == 1 and not scanned_files


def test_replay_detects_run_stops_from_already_quarantined_rows(folder, tmp_path):
    with mock.patch.object(
        ErrorCutoffFilter, "take", side_effect=OSError("made-up failure")
    ):
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            follow(
                folder, tmp_path, live_messages=messages_with_duplicate_null_payload()
            )
    job, _ = follow(folder, tmp_path)
    assert_same_rows(job.intake.stopped_runs(), [(1, 11, "unreadable")])
    assert job.quarantine.read().count() == 1
