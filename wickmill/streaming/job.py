"""Base class and shared utilities for the streaming jobs.

The jobs use ``foreachBatch`` to run the batch operators on each micro-batch together with a small state
table. Spark's built-in stateful operators are a poor fit: its watermark is global while lateness here is
per series, its streaming deduplication keeps the first revision rather than the last, and a per-key state
function would route every message of the hottest series through a single Python task.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wickmill.folders import Folder
from wickmill.operators.decode import ARRIVAL_COLUMNS, run_stops, filter_ingested_bars
from wickmill.sources.versioned import BatchStateStore

# Rows restored from state must sort before any row in a new batch, even if a file was delivered out of order or twice.
MIN_SEQ = -(2**63)


def checkpointed_writer(
    stream: DataFrame, progress_folder: Folder, every: str | None
) -> DataStreamWriter:
    """Return a checkpointed writer with trigger interval ``every`` (e.g. '10 seconds'), or ``availableNow`` if unset."""
    writer = stream.writeStream.option(
        "checkpointLocation", (progress_folder / "checkpoint").path
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


class MicroBatchJob(ABC):
    """A resumable streaming job that stores its output, checkpoint and state under one folder."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.progress = folder / "progress"

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark replays the batch after a failure."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job on a stream."""
        return (
            checkpointed_writer(stream, self.progress, every)
            .foreachBatch(self.process)
            .start()
        )


class ErrorCutoffFilter:
    """Stops ingesting each run at its first error or malformed message, tracking the cutoff across batches."""

    def __init__(self, progress_folder: Folder):
        self._stops = BatchStateStore(
            progress_folder / "stopped_runs",
            "run_id long, stop_seq long, stop_kind string",
        )

    def take(
        self,
        parsed: DataFrame,
        batch_id: int,
        has_rejects: bool = True,
        columns: Sequence[str] = ARRIVAL_COLUMNS,
        rejects: DataFrame | None = None,
    ) -> DataFrame:
        """Return the bars to ingest from a batch of parsed payloads. If ``has_rejects`` is false, no cutoffs are added.

        If the batch's ``rejects`` table is provided, cutoffs are computed from it to avoid scanning the batch.
        """
        cutoffs = self._stops.before(batch_id)
        if has_rejects:
            cutoffs = self._stops.save(
                run_stops(parsed if rejects is None else rejects, cutoffs), batch_id
            )
        return filter_ingested_bars(parsed, cutoffs, columns)

    def stopped_runs(self) -> DataFrame:
        """Return the runs stopped so far, with the ``stop_seq`` and ``stop_kind`` of the offending message."""
        return self._stops.read()
