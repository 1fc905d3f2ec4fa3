"""Replay recorded tables through streaming jobs, to rebuild their output or test them before deployment."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickmill.operators.ordered import compute_range_boundaries
from wickmill.scratch import create_scratch_folder
from wickmill.session import configured, run_together
from wickmill.sources.landing import read_inbox_stream
from wickmill.sources.tables import repartition_to_cores

# Match row groups to Spark's minimum split size, and skip dictionary encoding for payloads, which rarely repeat.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.enable.dictionary#payload": False,
}


class StreamReplayer:
    """Delivers the rows of ``tables`` to inboxes in up to ``batches`` consecutive ranges of the ``order`` column.

    All tables are split on the first table's quantiles, so rows with the same ``order`` value always arrive
    together. Instead of a count, ``batches`` may list the start values of the second and subsequent batches.
    Each batch becomes one micro-batch. A table with enough input splits is copied in a single pass, without a
    shuffle or sort. Row groups are small, so all cores can read a batch even if it has few files.
    """

    def __init__(
        self, order: str, batches: int | Sequence[float] = 3, **tables: DataFrame
    ):
        first_df = next(iter(tables.values()))
        self._folder = create_scratch_folder(first_df.sparkSession, "replay")
        self._tables = list(tables)
        boundaries = (
            compute_range_boundaries(first_df, order, batches)
            if isinstance(batches, int)
            else batches
        )
        self._waiting = [f"delivery={i}" for i in range(len(boundaries) + 1)]
        batch_index = sum(
            (
                F.when(F.col(order) >= boundary, 1).otherwise(0)
                for boundary in boundaries
            ),
            F.lit(0),
        )

        def stage_table(name: str) -> None:
            batched_df = repartition_to_cores(
                tables[name], splits_per_core=0.5
            ).withColumn("delivery", batch_index)
            writer = batched_df.write.options(**_PARQUET_WRITE_OPTIONS)
            writer.parquet(
                (self._folder / f"staged/{name}").path, partitionBy="delivery"
            )
            (self._folder / f"inbox/{name}").create()

        # A task that reaches this many open files falls back to sorting its remaining rows.
        with configured(
            first_df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": str(len(boundaries) + 2)},
        ):
            run_together(
                first_df.sparkSession, (partial(stage_table, name) for name in tables)
            )

    def stream(self, table: str) -> DataFrame:
        """Return a streaming DataFrame that reads the table's inbox."""
        return read_inbox_stream(
            self._folder.spark, (self._folder / f"inbox/{table}").path, table
        )

    def deliver(self) -> str | None:
        """Move the next batch into the inboxes and return its name, or None if no batches remain."""
        if not self._waiting:
            return None
        batch_name = self._waiting.pop(0)
        for name in self._tables:
            if (self._folder / f"staged/{name}/{batch_name}").exists():
                self._folder.move(
                    f"staged/{name}/{batch_name}",
                    f"inbox/{name}/{batch_name.replace('=', '_')}",
                )
        return batch_name

    def __iter__(self) -> Iterator[str]:
        """Deliver the pending batches, yielding after each, then delete the temporary copies of the tables."""
        yield from iter(self.deliver, None)
        self._folder.remove()

    def feed(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Run a query after each batch. It must resume from its checkpoint and terminate once it has caught up."""
        for _ in self:
            start_query().awaitTermination()
