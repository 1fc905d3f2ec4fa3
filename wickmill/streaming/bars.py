"""Streaming aggregation of minutes into finished bars. Batches must arrive in ``seq`` order and never split a call."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.folders import Folder
from wickmill.functions.epochs import bucket_start
from wickmill.operators.bars import (
    filter_finished_buckets,
    buckets_to_bars,
    roll_up,
    unfinished_minutes,
)
from wickmill.operators.decode import ARRIVAL_COLUMNS, parse_live
from wickmill.operators.joins import lookup_join, union_all
from wickmill.operators.revisions import (
    BlockStats,
    get_accepted_minutes,
    clean_arrivals,
    keep_latest_by_key,
    measured_blocks,
    get_latest_timestamps,
)
from wickmill.schemas import (
    BAR_SCHEMA,
    FIVE_MINUTES,
    HOUR,
    INTERVALS,
    MINUTE_MEASURES,
    SERIES_KEY,
    SERIES_TIME_KEY,
    double_columns_ddl,
)
from wickmill.scratch import summarized_table
from wickmill.session import run_together
from wickmill.sources.deltas import DeltaLog
from wickmill.sources.versioned import BatchLog
from wickmill.sources.warehouse import Warehouse
from wickmill.streaming.job import MIN_SEQ, ErrorCutoffFilter, MicroBatchJob

_MINUTE_STATE_SCHEMA = f"market string, symbol string, timestamp long, origin string, {double_columns_ddl(MINUTE_MEASURES)}"
_MINUTE_COLUMNS = (*SERIES_TIME_KEY, "origin", *MINUTE_MEASURES)
# At one delta per minute, an hour's deltas expire before there are enough to trigger compaction.
_SETTLED_FAN_IN = 64


def _latest(newest: DataFrame) -> DataFrame:
    return keep_latest_by_key(newest, SERIES_KEY, ["batch_id"]).select(
        *_MINUTE_COLUMNS, "batch_id"
    )


def _filter_open_hours(newest: DataFrame, minutes: DataFrame) -> DataFrame:
    return unfinished_minutes(
        lookup_join(minutes, get_latest_timestamps(newest), SERIES_KEY)
    ).drop("newest")


class BarBuilder:
    """Builds bars across micro-batches and emits each once, when its series advances to a later bucket.

    The state is the minutes of each series' open hour, stored as deltas in two logs. The *newest* minute can still
    be revised and is the late-data cutoff, so it is the only state that every batch must read. The *settled* minutes
    before it are written once, read only when a bucket closes, and expire with their hour. A batch therefore writes
    only the minutes that it changes. ``on_settled`` is called with each batch's newly settled minutes and its ID.
    """

    def __init__(
        self,
        checkpoint_dir: Folder,
        on_settled: Callable[[DataFrame, int], object] | None = None,
    ):
        self._newest = DeltaLog(
            checkpoint_dir / "newest_minutes",
            f"{_MINUTE_STATE_SCHEMA}, batch_id long",
            _latest,
        )
        self._settled = DeltaLog(
            checkpoint_dir / "settled_minutes",
            _MINUTE_STATE_SCHEMA,
            fan_in=_SETTLED_FAN_IN,
        )
        self._on_settled = on_settled

    def open_minutes(self) -> DataFrame:
        """Return the latest minute of each series."""
        return self._newest.read().drop("batch_id")

    def pending(self) -> DataFrame:
        """Return the minutes in unfinished buckets."""
        return _filter_open_hours(
            self.open_minutes(), self._settled.read()
        ).unionByName(self.open_minutes())

    def advance(
        self,
        arrivals: DataFrame,
        batch_id: int,
        write_bars: Callable[[DataFrame], object],
    ) -> None:
        """Process a batch of decoded arrivals and, if any bucket closes, pass the finished bars to ``write_bars``."""
        state_df = (
            self._newest.before(batch_id)
            .drop("batch_id")
            .withColumn("seq", F.lit(MIN_SEQ))
        )
        candidates_df = union_all([arrivals, state_df])
        is_closed, in_closed_hour = (
            F.col("timestamp") < bucket_start("newest", span)
            for span in (FIVE_MINUTES, HOUR)
        )

        def emit_finished_bars(minutes: DataFrame) -> None:
            """Aggregate and write the bars finished by this batch.

            A series' earliest minute here was previously its latest, so earlier five-minute buckets are already emitted.
            """
            series_bounds_df = minutes.groupBy(*SERIES_KEY, "newest").agg(
                F.min("timestamp").alias("was_newest")
            )
            prior_minutes = lookup_join(
                self._settled.before(batch_id), series_bounds_df, SERIES_KEY
            )
            is_emitted = (
                F.col("timestamp") < bucket_start("was_newest", FIVE_MINUTES)
            ).eqNullSafe(True)
            all_minutes = union_all([minutes, prior_minutes]).withColumn(
                "dealt_with", is_emitted
            )
            rollup_input_df = all_minutes.filter(
                is_closed & (in_closed_hour | ~F.col("dealt_with"))
            )
            buckets = roll_up(
                rollup_input_df, INTERVALS.values(), dealt_with=F.bool_and("dealt_with")
            )
            write_bars(
                buckets_to_bars(
                    filter_finished_buckets(buckets.filter("NOT dealt_with"))
                )
            )

        def get_changed_minutes(block_stats: BlockStats) -> DataFrame:
            is_changed = (F.col("seq") != MIN_SEQ) | F.expr("timestamp < newest")
            return (
                get_accepted_minutes(candidates_df, block_stats)
                .filter(is_changed)
                .select(*_MINUTE_COLUMNS, "newest")
            )

        conditions = {
            "moves_on": F.expr("timestamp < newest"),
            "closes": is_closed,
            "ends_hour": in_closed_hour,
        }
        aggregates = {"changes": F.count("*")} | {
            name: F.bool_or(condition) for name, condition in conditions.items()
        }
        with measured_blocks(candidates_df) as block_stats, summarized_table(
            get_changed_minutes(block_stats), **aggregates
        ) as (minutes, metrics):
            latest_df = minutes.filter("timestamp = newest").selectExpr(
                *_MINUTE_COLUMNS, f"{batch_id}L AS batch_id"
            )
            tasks = [partial(emit_finished_bars, minutes)] if metrics["closes"] else []
            tasks += (
                [partial(self._newest.append, latest_df, batch_id)]
                if metrics["changes"]
                else []
            )
            if metrics["moves_on"]:
                settled_df = minutes.filter("timestamp < newest")
                delta_df = unfinished_minutes(settled_df).drop("newest")
                filter_unexpired = partial(
                    _filter_open_hours,
                    latest_df.union(self._newest.deltas_before(batch_id)),
                )
                tasks.append(
                    partial(
                        self._settled.append,
                        delta_df,
                        batch_id,
                        filter_unexpired,
                        metrics["ends_hour"],
                    )
                )
                tasks += (
                    [partial(self._on_settled, settled_df, batch_id)]
                    if self._on_settled
                    else []
                )
            run_together(minutes.sparkSession, tasks)


class BarStream(MicroBatchJob):
    """Aggregates decoded arrivals from any market into a single table of finished ``bars``."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.builder = BarBuilder(self.progress)
        self.bars = BatchLog(folder / "bars", BAR_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.builder.advance(
            clean_arrivals(batch),
            batch_id,
            lambda bars: self.bars.append(bars, batch_id),
        )


class LiveBarStream(MicroBatchJob):
    """Aggregates raw live messages into finished bars and appends them to the warehouse at ``folder``."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.intake = ErrorCutoffFilter(self.progress)
        self.builder = BarBuilder(self.progress)
        self.warehouse = Warehouse(folder)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        projected_df = parse_live(batch).selectExpr(
            *ARRIVAL_COLUMNS, "run_id", "kind", "reason"
        )
        with summarized_table(projected_df, rejects=F.count("reason")) as (
            parsed_df,
            counts,
        ):
            accepted_df = self.intake.take(parsed_df, batch_id, counts["rejects"] > 0)
            self.builder.advance(accepted_df, batch_id, self.warehouse.append)
