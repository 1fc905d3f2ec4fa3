"""Stall detection on the write stream: reports every gap in a run's writes that exceeds its timeout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.folders import Folder
from wickmill.operators.joins import lookup_join
from wickmill.operators.ordered import (
    fold_after,
    fold_before,
    max_fold,
    min_fold,
    time_block_id,
)
from wickmill.schemas import MINUTE, RUN_ORDER
from wickmill.scratch import materialize, temporary_table
from wickmill.sources.versioned import BatchLog, BatchStateStore
from wickmill.streaming.job import MicroBatchJob

_STALL_SCHEMA = "run_id long, status string, silent_from long, silent_until long, deadline long, recovered boolean"


def _detect_stalls(gaps: DataFrame, gap_end: Column, recovered: bool) -> DataFrame:
    """Return the gaps that exceed their timeout, measured from ``last_write`` (``start_at`` if null) to ``gap_end``."""
    has_written = F.isnotnull("last_write")
    gap_start = F.coalesce("last_write", "start_at")
    timeout = F.when(has_written, F.col("ping_limit")).otherwise(F.col("start_limit"))
    return gaps.filter(gap_end - gap_start > timeout).select(
        "run_id",
        F.when(has_written, "ping_delayed").otherwise("start_delayed").alias("status"),
        gap_start.alias("silent_from"),
        gap_end.alias("silent_until"),
        (gap_start + timeout).alias("deadline"),
        F.lit(recovered).alias("recovered"),
    )


class WriteStallMonitor(MicroBatchJob):
    """Monitors each run in ``runs`` from its start until the next run of the same deployment starts.

    Writes must arrive in ``ping_at`` order. The state holds one row per run: ``last_write`` is its latest write
    while monitored, and ``last_seen`` is its latest write overall. The maximum ``last_seen`` across runs is used
    as the current event time.
    """

    def __init__(self, folder: Folder, runs: DataFrame):
        super().__init__(folder)
        runs = runs.select("run_id", "tag", "start_at", "start_limit", "ping_limit")
        run_spans = fold_after(
            runs,
            ["tag"],
            time_block_id(MINUTE, "start_at"),
            RUN_ORDER,
            replaced_at=min_fold("start_at"),
        )
        self._spans = materialize(run_spans.drop("tag"))
        self._writes = BatchStateStore(
            self.progress / "last_writes",
            "run_id long, last_write long, last_seen long",
        )
        self._recovered = BatchLog(folder / "recovered_stalls", _STALL_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ping_at = F.col("ping_at")
        previous_state = self._writes.before(batch_id)
        is_monitored = ping_at.between(
            F.col("start_at"), F.coalesce("replaced_at", ping_at)
        )
        run_state = self._spans.join(previous_state.drop("last_seen"), "run_id", "left")
        pings = lookup_join(
            batch.select("run_id", "ping_at").distinct(), run_state, ["run_id"], "left"
        )
        with temporary_table(pings) as pings:
            new_pings = pings.filter(
                is_monitored & ~ping_at.eqNullSafe(F.col("last_write"))
            )
            new_pings = fold_before(
                new_pings,
                ["run_id"],
                time_block_id(MINUTE, "ping_at"),
                ["ping_at"],
                earlier=max_fold(ping_at),
            )
            gaps = new_pings.withColumn(
                "last_write", F.coalesce("earlier", "last_write")
            )
            self._recovered.append(
                _detect_stalls(gaps, ping_at, recovered=True), batch_id
            )
            writes = pings.select(
                "run_id",
                F.when(is_monitored, ping_at).alias("last_write"),
                ping_at.alias("last_seen"),
            )
            writes_by_run = writes.unionByName(previous_state).groupBy("run_id")
            self._writes.save(
                writes_by_run.agg(
                    *(F.max(name).alias(name) for name in ("last_write", "last_seen"))
                ),
                batch_id,
            )

    def stalls(self, log_complete: bool = False) -> DataFrame:
        """Return both recovered stalls (ended by a write) and unrecovered stalls.

        While writes are still arriving, a gap can only be measured up to the latest write of any run. With
        ``log_complete``, a replaced run's final gap extends to the time it was replaced.
        """
        writes = self._writes.read()
        max_event_time = writes.agg(F.max("last_seen")).scalar()
        gap_end = F.coalesce("replaced_at", max_event_time)
        if not log_complete:
            gap_end = F.when(gap_end < max_event_time, gap_end).otherwise(
                max_event_time
            )
        unrecovered_stalls = _detect_stalls(
            self._spans.join(writes, "run_id", "left"), gap_end, recovered=False
        )
        return self._recovered.read().unionByName(unrecovered_stalls)
