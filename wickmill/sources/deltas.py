"""Logs and streaming state stored as small deltas with incremental compaction.

Each batch writes its rows to a new folder (a part). The batch is committed once that folder has a manifest, which
lists all parts in the log at that point. Periodically, a batch also compacts the small parts that precede it.
A part is rewritten only when the later parts have outgrown it, so both the number of parts and the rewrites per
row grow logarithmically, and a small batch never has to rewrite a large state.

Unreferenced parts are deleted one batch later, so that a replay can still read them, and only by the process
that wrote them. A log supports one writer at a time.
"""

import json
from collections.abc import Callable, Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wickmill.folders import Folder, read_folders

FAN_IN = 8
DataFrameTransform = Callable[[DataFrame], DataFrame]
_MANIFEST_FILE = "_parts.json"


class _Manifest(NamedTuple):
    """Row counts by part name, oldest first, ``before`` and ``after`` the latest batch."""

    batch_id: int
    before: dict[str, int]
    after: dict[str, int]


def select_parts_to_compact(parts: dict[str, int], fan_in: int) -> list[str]:
    """Select the oldest part that is no larger than all later parts combined, along with those later parts.

    Return an empty list unless the selection plus the incoming part reaches ``fan_in`` parts.
    """
    names = list(parts)
    sizes = list(parts.values())
    total = sum(parts.values())
    start = next(
        (
            i
            for i, running_total in enumerate(accumulate(sizes))
            if sizes[i] <= total - running_total
        ),
        len(names),
    )
    return names[start:] if len(names) - start + 1 >= fan_in else []


class DeltaLog:
    """A table that applies each batch exactly once, in order of non-negative batch ID.

    ``combine`` reduces rows to those worth retaining, such as the latest per key, and must accept input that
    includes its own output. It is applied on read and during compaction.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        combine: DataFrameTransform = lambda df: df,
        fan_in: int = FAN_IN,
    ):
        self.folder = folder
        self._schema = schema
        self._combine = combine
        self._fan_in = fan_in

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return int((self._head() or "-1").partition("_")[0])

    def parts(self) -> list[Folder]:
        """Return the folders that hold the current rows."""
        return [self.folder / name for name in self._manifest().after]

    def size(self) -> int:
        """Return the stored row count, before ``combine`` is applied, without scanning any data."""
        return sum(self._manifest().after.values())

    def read(self) -> DataFrame:
        """Read the current rows. The result is only guaranteed to stay readable through the next batch."""
        return self._combine(self._read(self._manifest().after))

    def before(self, batch_id: int) -> DataFrame:
        """Read the state preceding ``batch_id``, which is either a new batch or a replay of the latest one."""
        return self._combine(self.deltas_before(batch_id))

    def deltas_before(self, batch_id: int) -> DataFrame:
        """Read the same rows as ``before``, without applying ``combine``."""
        manifest = self._manifest()
        if batch_id < manifest.batch_id:
            raise ValueError(f"{self.folder.path} has gone past batch {batch_id}")
        return self._read(
            manifest.before if batch_id == manifest.batch_id else manifest.after
        )

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        retention_filter: DataFrameTransform | None = None,
        sweep: bool = False,
    ) -> None:
        """Append a batch atomically. Do nothing if the log has already reached ``batch_id``.

        ``retention_filter`` selects the stored rows that are still needed; the rest are dropped during compaction.
        If ``sweep`` is set, one extra scan finds fully expired parts, which are dropped without being rewritten.
        """
        manifest = self._manifest()
        if batch_id <= manifest.batch_id:
            return
        parts = (
            self._in_use(manifest.after, retention_filter)
            if sweep and manifest.after
            else manifest.after
        )
        if parts_to_compact := select_parts_to_compact(parts, self._fan_in):
            existing_df = (
                retention_filter(self._read(parts_to_compact))
                if retention_filter
                else self._read(parts_to_compact)
            )
            df = self._combine(existing_df.select(df.columns).union(df)).hint(
                "rebalance"
            )
        retained_parts = {
            name: size for name, size in parts.items() if name not in parts_to_compact
        }
        self._commit(df, _Manifest(batch_id, manifest.after, retained_parts))

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the entire log with a new batch."""
        manifest = self._manifest()
        if batch_id > manifest.batch_id:
            self._commit(df, _Manifest(batch_id, manifest.after, {}))

    def _commit(self, df: DataFrame, manifest: _Manifest) -> None:
        part = self.folder.new_child(f"{manifest.batch_id:019}")
        observation = Observation()
        part.remember()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(part.path)
        if row_count := observation.get["rows"]:
            manifest.after[part.name] = row_count
        part.mark(_MANIFEST_FILE, json.dumps(manifest._asdict()))
        for name in set(self.folder.names()) - {
            part.name,
            *manifest.before,
            *manifest.after,
        }:
            if stale_part := (self.folder / name).if_owned():
                stale_part.remove()

    def _in_use(
        self, parts: dict[str, int], retention_filter: DataFrameTransform
    ) -> dict[str, int]:
        tagged_df = self._read(parts).withColumn(
            "_part", F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        )
        active_parts = {
            name
            for (name,) in retention_filter(tagged_df)
            .select("_part")
            .distinct()
            .collect()
        }
        return {name: size for name, size in parts.items() if name in active_parts}

    def _read(self, names: Iterable[str]) -> DataFrame:
        return read_folders(
            self.folder.spark, [self.folder / name for name in names], self._schema
        )

    def _head(self) -> str | None:
        return max(self.folder.names(f"*/{_MANIFEST_FILE}"), default=None)

    def _manifest(self) -> _Manifest:
        head = self._head()
        return (
            _Manifest(**json.loads(self.folder.read_text(head)))
            if head
            else _Manifest(-1, {}, {})
        )


class MultiWriterLog:
    """A table shared by multiple writers, each with its own ``DeltaLog``."""

    def __init__(self, folder: Folder, schema: str):
        self._folder, self._schema = folder, schema

    def of(self, writer: str) -> DeltaLog:
        return DeltaLog(self._folder / writer, self._schema)

    def read(self) -> DataFrame:
        parts = [
            part for writer in self._folder.names() for part in self.of(writer).parts()
        ]
        return read_folders(self._folder.spark, parts, self._schema)
