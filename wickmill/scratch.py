"""Scratch space in the cluster's shared checkpoint directory, so that results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wickmill.folders import Folder, OwnedFolder


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an empty folder that is deleted when the application exits."""
    folder = Folder(spark, _get_scratch_root(spark)).new_child(f"wickmill_{purpose}")
    folder.remove_at_exit()
    return folder


def write_table(rows: DataFrame, folder: Folder, **options: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back. Fails if the table already exists."""
    rows.write.options(**options).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. Use for expensive results that are read repeatedly."""
    return write_table(rows, create_scratch_folder(rows.sparkSession, "rows") / "table")


@contextmanager
def temporary_table(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit from the block, so that streams don't accumulate files."""
    folder = Folder(rows.sparkSession, _get_scratch_root(rows.sparkSession)).new_child(
        "wickmill_batch"
    )
    try:
        yield write_table(rows, folder, **options)
    finally:
        folder.remove()


@contextmanager
def summarized_table(
    rows: DataFrame, /, **aggregates: Column
) -> Iterator[tuple[DataFrame, dict]]:
    """Yield a ``temporary_table`` and its aggregates, which are observed during the write to avoid a second job.

    Dictionary encoding is disabled for numeric columns because it costs more than it saves over so few reads.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    numeric_columns = (
        name for name, dtype in rows.dtypes if dtype in ("bigint", "double")
    )
    with temporary_table(
        observed_df,
        **{f"parquet.enable.dictionary#{name}": "false" for name in numeric_columns},
    ) as table:
        yield table, observation.get


class IterationCheckpointer:
    """Checkpoint each step of an iterative computation, keeping only the latest table."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark, "steps")
        self._step = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next table and delete the previous one, which can then no longer be read."""
        self._step += 1
        table = write_table(rows, self._folder / str(self._step))
        self._folder.remove(str(self._step - 1))
        return table
