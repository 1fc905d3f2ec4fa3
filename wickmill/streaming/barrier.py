"""Ordering barrier for the backfill-to-live handover: buffers live messages until the preceding history arrives.

Once a series advances, it rejects earlier minutes. If a live file arrived ahead of the backfill, the remaining history
would be dropped as late data, leaving the bars around the handover incomplete or missing. Each series therefore has a
gate: while it is closed, arrivals with a ``seq`` at or after its ``closed_at`` are buffered in a table.
"""

import time
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.folders import Folder
from wickmill.operators.decode import ARRIVAL_COLUMNS
from wickmill.operators.joins import lookup_join, union_all
from wickmill.schemas import MINUTE, MINUTE_SCHEMA, SERIES_KEY
from wickmill.session import run_together
from wickmill.sources.deltas import DeltaLog
from wickmill.streaming.admission import FeedBatch, PendingRows

_RUN_SERIES_KEY = ("run_id", *SERIES_KEY)
_BUFFERED_SCHEMA = (
    f"{MINUTE_SCHEMA}, origin string, run_id long, resume_point long, held_at long"
)


class WaitPolicy(NamedTuple):
    """Controls when arrivals are buffered. Each feed must arrive in ``seq`` order, but one may lag the other.

    By default only the affected series is blocked, starting at a message whose run has not delivered the preceding
    minute: the run's first message, or one after a gap. It is released when that minute arrives, when the history
    watermark reaches the message's ``seq``, or on the first trigger after a timeout of ``seconds``.

    With ``for_both_feeds``, every arrival is buffered, with no timeout, until both watermarks reach its ``seq``. The
    bars then exactly match those of a single ordered feed. Call ``declare_feed_watermark`` whenever a feed goes idle.
    """

    seconds: int = 15 * MINUTE
    for_both_feeds: bool = False


NO_WAIT = WaitPolicy(seconds=0)


def _reach(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_RUN_SERIES_KEY).agg(F.max("reach").alias("reach"))


def _filter_blocked(gates: DataFrame, rows: DataFrame) -> DataFrame:
    return (
        lookup_join(rows, gates, SERIES_KEY)
        .filter("seq >= closed_at")
        .drop("closed_at")
    )


def _filter_released(gates: DataFrame, rows: DataFrame, max_seq: int) -> DataFrame:
    """Return the rows that are not blocked by a gate.

    The gates already block rows beyond ``max_seq``; the explicit filter enables predicate pushdown.
    """
    eligible_df = rows.filter(
        (F.col("seq") <= max_seq) | F.isnull("seq") | F.isnull("market")
    )
    return lookup_join(eligible_df, gates, SERIES_KEY, "left").filter(
        "closed_at IS NULL OR seq < closed_at"
    )


class OrderingBarrier:
    """Releases arrivals in ``seq`` order per series. A buffered row is written once, regardless of how long it waits.

    The buffer is read only by steps that may open a gate, and only by ``seq`` range. Feeds arrive in ``seq``
    order, so Parquet statistics let the scan skip the remaining data.
    """

    def __init__(self, checkpoint_dir: Folder, wait: WaitPolicy):
        self._wait = wait
        self._held = DeltaLog(checkpoint_dir / "held_arrivals", _BUFFERED_SCHEMA)
        self._gates = DeltaLog(
            checkpoint_dir / "closed_gates",
            "market string, symbol string, closed_at long",
        )
        self._reach = DeltaLog(
            checkpoint_dir / "run_reach",
            "run_id long, market string, symbol string, reach long",
            _reach,
        )

    def is_holding(self) -> bool:
        return bool(self._gates.parts())

    def held(self) -> DataFrame:
        """Return the buffered arrivals, with the time each was buffered (``held_at``)."""
        return _filter_blocked(self._gates.read(), self._held.read())

    def waiting(self) -> PendingRows | None:
        """Return the buffered rows, if any, for sizing the sub-batches that may release them."""
        return (
            PendingRows(self.held(), self._held.size()) if self.is_holding() else None
        )

    def pass_on(
        self,
        arrivals: DataFrame,
        feed_batch: FeedBatch,
        consume: Callable[[DataFrame], object],
    ) -> None:
        """Call ``consume`` with the new and previously buffered arrivals that can be released, and buffer the rest.

        Arrivals must have a ``run_id`` and a ``resume_point``, up to which their series needs no history. The gates
        are saved first, so a replay releases the same rows regardless of wall-clock time.
        """
        step, now = feed_batch.step, int(time.time())
        if (
            self._wait == NO_WAIT
            and not self.is_holding()
            and self._gates.last_batch() < step
        ):
            consume(arrivals.select(*ARRIVAL_COLUMNS))
            return
        # On replay, the saved gates may have been computed under a different ``WaitPolicy``.
        use_watermarks = self._wait.for_both_feeds and self._gates.last_batch() < step
        max_seq = (
            min(feed_batch.last_seq, *feed_batch.landed)
            if use_watermarks
            else feed_batch.last_seq
        )
        new_df = arrivals.selectExpr(
            *ARRIVAL_COLUMNS, "run_id", "resume_point", f"{now}L AS held_at"
        )
        prior_gates = self._gates.before(step)
        earliest_gate = prior_gates.orderBy("closed_at").first()
        may_open = earliest_gate is not None and earliest_gate.closed_at <= max_seq
        if may_open:
            buffered_df = self._held.before(step).filter(
                F.col("seq") >= earliest_gate.closed_at
            )
            candidates_df = gate_input_df = new_df.unionByName(
                _filter_blocked(prior_gates, buffered_df)
            )
        else:
            # A gate's ``closed_at`` is the minimum ``seq`` of the rows it blocks, so it can represent them all.
            candidates_df = new_df
            gate_input_df = union_all(
                [new_df, prior_gates.dropna().withColumnRenamed("closed_at", "seq")]
            )
        self._gates.replace(
            self._closed_gates(gate_input_df, feed_batch, max_seq, now), step
        )
        gates = self._gates.read()

        def filter_buffered(rows: DataFrame) -> DataFrame:
            return _filter_blocked(
                gates, rows.filter(F.col("seq") > max_seq) if use_watermarks else rows
            )

        released_df = _filter_released(gates, candidates_df, max_seq)
        tasks = [partial(consume, released_df.select(*ARRIVAL_COLUMNS))]
        if self.is_holding() or self._held.parts():
            tasks.append(
                partial(
                    self._held.append,
                    filter_buffered(new_df),
                    step,
                    filter_buffered,
                    sweep=may_open,
                )
            )
        if not self._wait.for_both_feeds:
            tasks.append(
                partial(
                    self._reach.append,
                    _reach(released_df.withColumnRenamed("timestamp", "reach")),
                    step,
                )
            )
        run_together(arrivals.sparkSession, tasks)

    def _closed_gates(
        self, candidates_df: DataFrame, feed_batch: FeedBatch, max_seq: int, now: int
    ) -> DataFrame:
        blocking_dfs = [
            candidates_df.filter(F.col("seq") > max_seq).select(*SERIES_KEY, "seq")
        ]
        if self._wait.seconds and not self._wait.for_both_feeds:
            is_awaiting_history = (F.col("seq") > feed_batch.landed.history) & (
                F.col("held_at") > now - self._wait.seconds
            )
            blocking_dfs.append(
                self._jumps(candidates_df, feed_batch.step)
                .filter(is_awaiting_history)
                .select(*SERIES_KEY, "seq")
            )
        return (
            union_all(blocking_dfs)
            .groupBy(*SERIES_KEY)
            .agg(F.min("seq").alias("closed_at"))
        )

    def _jumps(self, candidates_df: DataFrame, step: int) -> DataFrame:
        """Return the first live message of each minute that follows a gap in its run."""
        is_live_message = F.expr("lead = 0 AND origin = 'live'")
        gap_candidates_df = (
            candidates_df.withColumn("lead", F.explode(F.lit([0, MINUTE])))
            .filter(F.expr(f"timestamp + lead - {MINUTE} > resume_point"))
            .groupBy(*_RUN_SERIES_KEY, F.expr("timestamp + lead AS timestamp"))
            .agg(
                F.min(F.when(is_live_message, F.col("seq"))).alias("seq"),
                F.min(F.when(is_live_message, F.col("held_at"))).alias("held_at"),
                F.min(F.when(~is_live_message, F.col("seq"))).alias("led_up_by"),
            )
            .filter("seq IS NOT NULL AND (led_up_by IS NULL OR led_up_by > seq)")
        )
        is_after_gap = f"reach IS NULL OR timestamp - {MINUTE} > reach"
        return lookup_join(
            gap_candidates_df, self._reach.before(step), _RUN_SERIES_KEY, "left"
        ).filter(is_after_gap)
