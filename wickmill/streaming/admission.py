"""Admission control for new live and history files, batched by ``seq`` range before any payload is read.

The stream carries only each row's file path and ``seq``. A trigger that exceeds the batch size, such as after long
downtime, is split at ``seq`` boundaries shared by all input directories. Each sub-batch reads only the files that
overlap its range and is committed independently.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wickmill.folders import Folder, empty_frame, literal_path
from wickmill.operators.joins import union_all
from wickmill.operators.ordered import compute_range_boundaries
from wickmill.schemas import TABLE_SCHEMAS

BATCH_ROWS = 50_000_000
FIRST_SEQ, LAST_SEQ = -(2**63), 2**63 - 1
_STEPS_PER_TRIGGER = 1_000_000
_FEED_TABLES = {"live": "live_messages", "history": "history_rows"}
_PLAN_FILE = "_plan.json"


class FeedWatermarks(NamedTuple):
    """The ``seq`` through which each feed is complete. Feeds arrive in order, so this is the maximum seen so far."""

    live: int = FIRST_SEQ
    history: int = FIRST_SEQ


class FeedBatch(NamedTuple):
    """A sub-batch of raw rows from both feeds. Later steps of the same trigger only contain rows after ``last_seq``."""

    step: int
    live: DataFrame
    history: DataFrame
    last_seq: int
    landed: FeedWatermarks


class PendingRows(NamedTuple):
    """Rows buffered from earlier triggers, with an upper bound on their count that requires no scan."""

    rows: DataFrame
    at_most: int


def declare_feed_watermark(notices_dir: Folder, through: int = LAST_SEQ) -> None:
    """Notify a running or stopped job that both feeds are complete up to ``through``. The default ends both feeds."""
    notice_df = notices_dir.spark.range(0, 1, 1, 1).select(
        F.lit(through).cast("long").alias("seq")
    )
    notice_df.write.parquet(notices_dir.path, mode="append")


def build_landing_stream(
    notices_dir: Folder, live: DataFrame, *history: DataFrame
) -> DataFrame:
    """Union file streams into one stream of ``origin``, ``file`` and ``seq``.

    Watermark notices come first in the union so that their files are listed first.
    """
    notices_dir.create()
    notice_stream = notices_dir.spark.readStream.schema("seq long").parquet(
        notices_dir.path
    )
    streams = [
        ("notice", notice_stream),
        ("live", live),
        *(("history", df) for df in history),
    ]
    return union_all(
        df.selectExpr(f"'{origin}' AS origin", "_metadata.file_path AS file", "seq")
        for origin, df in streams
    )


class AdmissionController:
    """Splits ``build_landing_stream`` triggers into checkpointed sub-batches of about ``batch_rows`` rows."""

    def __init__(self, checkpoint_dir: Folder, batch_rows: int = BATCH_ROWS):
        self._folder = checkpoint_dir / "admitted"
        self._batch_rows = batch_rows

    def parts(
        self, batch: DataFrame, batch_id: int, pending: PendingRows | None = None
    ) -> Iterator[FeedBatch]:
        """Yield uncommitted sub-batches in order. Advancing the iterator commits the previous sub-batch.

        A replayed trigger reuses its original boundaries. ``pending`` rows from earlier triggers count towards the
        size of the sub-batch that covers their ``seq``, since it may release them.
        """
        seq = F.coalesce("seq", F.lit(FIRST_SEQ))
        aggregates = (
            F.min(seq).alias("first"),
            F.max(seq).alias("last"),
            F.count("*").alias("rows"),
        )
        file_stats = batch.groupBy("origin", "file").agg(*aggregates).collect()
        trigger_dir = self._planned(batch, batch_id, file_stats, pending)
        plan = json.loads(trigger_dir.read_text(_PLAN_FILE))
        for index, (start, end) in enumerate(
            pairwise([FIRST_SEQ, *plan["cuts"], LAST_SEQ + 1])
        ):
            if not trigger_dir.is_marked(f"_DONE_{index}"):
                feed_dfs = (
                    self._rows(file_stats, origin, start, end - 1)
                    for origin in _FEED_TABLES
                )
                yield FeedBatch(
                    batch_id * _STEPS_PER_TRIGGER + index,
                    *feed_dfs,
                    end - 1,
                    FeedWatermarks(*plan["landed"]),
                )
                trigger_dir.mark(f"_DONE_{index}")

    def _planned(
        self,
        batch: DataFrame,
        batch_id: int,
        file_stats: Sequence[Row],
        pending: PendingRows | None,
    ) -> Folder:
        dir_name = f"{batch_id:012}"
        prior_dirs = self._folder.marked_children(_PLAN_FILE)
        if prior_dirs and prior_dirs[-1].name.startswith(dir_name):
            return prior_dirs[-1]
        prior_watermarks = (
            json.loads(prior_dirs[-1].read_text(_PLAN_FILE))["landed"]
            if prior_dirs
            else FeedWatermarks()
        )
        watermarks = [
            max(
                [
                    watermark,
                    *(
                        file.last
                        for file in file_stats
                        if file.origin in (origin, "notice")
                    ),
                ]
            )
            for origin, watermark in zip(_FEED_TABLES, prior_watermarks)
        ]
        row_count = sum(file.rows for file in file_stats)
        backlog_df = batch.filter("origin != 'notice'").select("seq")
        if pending and row_count + pending.at_most > self._batch_rows:
            row_count = row_count + pending.rows.count()
            backlog_df = backlog_df.union(pending.rows.select("seq"))
        raw_boundaries = compute_range_boundaries(
            backlog_df,
            "seq",
            min(-(-row_count // self._batch_rows), _STEPS_PER_TRIGGER),
        )
        boundaries = [
            int(boundary)
            for boundary in raw_boundaries
            if FIRST_SEQ < boundary <= LAST_SEQ
        ]
        trigger_dir = self._folder.new_child(dir_name)
        trigger_dir.remember()
        trigger_dir.mark(
            _PLAN_FILE, json.dumps({"cuts": boundaries, "landed": watermarks})
        )
        for expired_dir in filter(None, map(Folder.if_owned, prior_dirs)):
            expired_dir.remove()
        return trigger_dir

    def _rows(
        self, file_stats: Sequence[Row], origin: str, min_seq: int, max_seq: int
    ) -> DataFrame:
        """Read a feed's rows in an inclusive ``seq`` range. Rows with a null ``seq`` go to the first sub-batch."""
        spark = self._folder.spark
        schema = TABLE_SCHEMAS[_FEED_TABLES[origin]]
        overlapping_files = [
            file
            for file in file_stats
            if file.origin == origin and file.first <= max_seq and file.last >= min_seq
        ]
        if not overlapping_files:
            return empty_frame(spark, schema)
        df = spark.read.schema(schema).parquet(
            *(literal_path(stats.file) for stats in overlapping_files)
        )
        in_range = F.col("seq").between(min_seq, max_seq)
        return df.filter(
            in_range | F.isnull("seq") if min_seq == FIRST_SEQ else in_range
        )
