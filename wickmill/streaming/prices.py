"""Streaming snapshot of each series' latest price and its change over the last hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.folders import Folder
from wickmill.operators.decode import filter_bars, parse_live
from wickmill.operators.joins import lookup_join
from wickmill.operators.revisions import get_latest_timestamps
from wickmill.schemas import HOUR, SERIES_KEY, SERIES_TIME_KEY
from wickmill.scratch import temporary_table
from wickmill.sources.versioned import BatchStateStore
from wickmill.streaming.job import MicroBatchJob

_PRICE_SCHEMA = "market string, symbol string, timestamp long, seq long, cl double, is_hour_old boolean"


class LatestPriceStream(MicroBatchJob):
    """Tracks the latest price per series from raw live messages, which may arrive in any order.

    A series' latest timestamp never decreases, so the state only needs the minutes in its last hour
    and the most recent minute before that window.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.prices = BatchStateStore(folder / "recent_prices", _PRICE_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        closes = (
            filter_bars(parse_live(batch))
            .filter(F.col("cl") > 0)
            .select(*SERIES_TIME_KEY, "seq", "cl")
        )
        with temporary_table(closes) as new_prices:
            prices = new_prices.unionByName(
                self.prices.before(batch_id).drop("is_hour_old")
            )
            recent_minute = F.when(
                F.col("timestamp") > F.col("newest") - HOUR, F.col("timestamp")
            )
            retained_prices = (
                lookup_join(prices, get_latest_timestamps(prices), SERIES_KEY)
                .groupBy(recent_minute.alias("recent_minute"), *SERIES_KEY)
                .agg(F.max(F.struct("timestamp", "seq", "cl")).alias("latest"))
                .select(
                    *SERIES_KEY,
                    "latest.*",
                    F.isnull("recent_minute").alias("is_hour_old")
                )
            )
            self.prices.save(retained_prices, batch_id)

    def read(self) -> DataFrame:
        """Return each series' latest price and one-hour change as of the most recent batch."""
        return (
            self.prices.read()
            .groupBy(*SERIES_KEY)
            .agg(
                F.max("timestamp").alias("timestamp"),
                F.max_by("seq", "timestamp").alias("seq"),
                F.max_by("cl", "timestamp").alias("cl"),
                F.max(F.when(F.col("is_hour_old"), F.col("cl"))).alias("reference_cl"),
            )
            .withColumn("change_1h", F.col("cl") / F.col("reference_cl") - 1)
        )
