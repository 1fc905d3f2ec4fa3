"""Gap alerts for minutes missing from a series' live feed, so that they can be backfilled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.folders import Folder
from wickmill.functions.epochs import floor_div
from wickmill.operators.decode import filter_bars, parse_live
from wickmill.operators.ordered import (
    fold_after,
    fold_before,
    max_fold,
    min_fold,
    time_block_id,
)
from wickmill.operators.revisions import get_latest_timestamps
from wickmill.schemas import MINUTE, SERIES_KEY, SERIES_TIME_KEY
from wickmill.scratch import temporary_table
from wickmill.sources.versioned import BatchLog, BatchStateStore
from wickmill.streaming.job import MIN_SEQ, MicroBatchJob

_ALERT_SCHEMA = (
    "seq long, market string, symbol string, gap_start long, gap_end long, missing long"
)


def detect_gaps(first_arrivals: DataFrame) -> DataFrame:
    """Return one gap per arrival that advances its series by two minutes or more.

    ``first_arrivals`` holds the minimum ``seq`` per series and minute. A minute advances its series if it arrives
    before every later minute, and the gap is measured from the previous minute that advanced it. Both are computed
    over time-ordered blocks, so no task has to hold an entire series.
    """
    block_id = time_block_id(MINUTE)
    with_later_seq_df = fold_after(
        first_arrivals, SERIES_KEY, block_id, overtaken_at=min_fold("seq")
    )
    in_order_df = with_later_seq_df.filter(
        F.isnull("overtaken_at") | (F.col("seq") < F.col("overtaken_at"))
    )
    return (
        fold_before(in_order_df, SERIES_KEY, block_id, newest=max_fold("timestamp"))
        .filter(F.col("timestamp") - F.col("newest") >= 2 * MINUTE)
        .select(
            "seq",
            *SERIES_KEY,
            (F.col("newest") + MINUTE).alias("gap_start"),
            (F.col("timestamp") - MINUTE).alias("gap_end"),
            (floor_div("timestamp - newest", MINUTE) - 1).alias("missing"),
        )
    )


class GapAlertStream(MicroBatchJob):
    """Detects gaps in raw live messages arriving in ``seq`` order and writes each alert exactly once.

    The only state is the latest timestamp of each series.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._newest = BatchStateStore(
            self.progress / "newest_minutes",
            "market string, symbol string, newest long",
        )
        self._alerts = BatchLog(folder / "alerts", _ALERT_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state_df = self._newest.before(batch_id).select("*", F.lit(MIN_SEQ))
        arrivals = (
            filter_bars(parse_live(batch))
            .select(*SERIES_TIME_KEY, "seq")
            .union(state_df)
        )
        with temporary_table(
            arrivals.groupBy(*SERIES_TIME_KEY).agg(F.min("seq").alias("seq"))
        ) as first_arrivals:
            self._alerts.append(detect_gaps(first_arrivals), batch_id)
            self._newest.save(get_latest_timestamps(first_arrivals), batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read()
