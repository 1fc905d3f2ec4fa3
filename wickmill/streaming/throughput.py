"""Sliding-window throughput per live channel, tracked because an overloaded collector loses its connection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.folders import Folder
from wickmill.functions.epochs import floor_div
from wickmill.schemas import FIVE_MINUTES, HOUR, MINUTE
from wickmill.scratch import temporary_table
from wickmill.sources.versioned import KeyedTable
from wickmill.streaming.job import MicroBatchJob

_WINDOW_SCHEMA = "market string, channel string, window_start long, messages long, payload_bytes long, largest_bytes long"


def _merge_window_totals(loads: DataFrame) -> DataFrame:
    return loads.groupBy("market", "channel", "window_start").agg(
        F.sum("messages").alias("messages"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.max("largest_bytes").alias("largest_bytes"),
    )


class FeedThroughputStream(MicroBatchJob):
    """Counts messages and bytes per channel in windows of ``length`` seconds that start every ``slide`` seconds.

    Each batch is merged into a table instead of held in streaming state, so no watermark is needed and late
    messages are always counted. Messages are pre-aggregated per slide before being exploded into their windows.
    """

    def __init__(self, folder: Folder, length: int = FIVE_MINUTES, slide: int = MINUTE):
        if length % slide:
            raise ValueError("the window length must be a multiple of the slide")
        super().__init__(folder)
        self._length, self._slide = length, slide
        self.table = KeyedTable(
            folder / "windows",
            _WINDOW_SCHEMA,
            _merge_window_totals,
            HOUR,
            "window_start",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        payload_size = F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")
        messages = batch.select(
            "market",
            F.coalesce("channel", F.lit("")).alias("channel"),
            (floor_div("received_ms", self._slide * 1000) * self._slide).alias(
                "window_start"
            ),
            F.lit(1).alias("messages"),
            payload_size.alias("payload_bytes"),
            payload_size.alias("largest_bytes"),
        )
        with temporary_table(_merge_window_totals(messages)) as slide_totals:
            last_window_start = F.col("window_start")
            window_starts = F.sequence(
                last_window_start - self._length + self._slide,
                last_window_start,
                F.lit(self._slide),
            )
            self.table.merge(
                slide_totals.withColumn("window_start", F.explode(window_starts)),
                batch_id,
            )
