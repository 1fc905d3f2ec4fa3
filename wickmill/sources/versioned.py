"""Mutable tables stored as immutable, versioned Parquet directories.

Each write goes to a new numbered directory and is committed by a completion marker. A job that fails
mid-write leaves the previous contents intact, and a replayed micro-batch is skipped because its version exists.
Superseded directories are deleted only by the instance that wrote them, and one version later so that replays and
active readers can still access them. There is a single writer; other processes reopen the table to see new versions.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.folders import Folder, OwnedFolder, read_folders
from wickmill.functions.epochs import bucket_start
from wickmill.schemas import DAY

FAN_IN = 8
_COMPLETE_MARKER = "_COMPLETE"


def _list_complete_versions(folder: Folder) -> dict[int, Folder]:
    return {
        int(child.name.partition("_")[0]): child
        for child in folder.marked_children(_COMPLETE_MARKER)
    }


def _write_version(
    folder: Folder, version_id: int, df: DataFrame, partition_by: str | None = None
) -> OwnedFolder:
    version = folder.new_child(str(version_id))
    df.write.parquet(version.path, partitionBy=partition_by)
    version.mark(_COMPLETE_MARKER)
    return version


class BatchLog:
    """An append-only table with idempotent writes, keyed by micro-batch ID."""

    def __init__(self, folder: Folder, schema: str):
        self._folder, self._schema = folder, schema

    @cached_property
    def _taken(self) -> set[int]:
        return set(_list_complete_versions(self._folder))

    def append(self, df: DataFrame, batch_id: int) -> None:
        if batch_id not in self._taken:
            _write_version(self._folder, batch_id, df)
            self._taken.add(batch_id)

    def read(self) -> DataFrame:
        return read_folders(
            self._folder.spark,
            _list_complete_versions(self._folder).values(),
            self._schema,
        )


class BatchStateStore:
    """Versioned state carried between micro-batches. A replayed batch starts from the same state."""

    def __init__(self, folder: Folder, schema: str):
        self._folder, self._schema = folder, schema
        self._versions = _list_complete_versions(folder)

    def has(self, batch_id: int) -> bool:
        """Return whether state is saved for the given batch."""
        return batch_id in self._versions

    def has_passed(self, batch_id: int) -> bool:
        """Return whether state is saved for a later batch."""
        return any(version_id > batch_id for version_id in self._versions)

    def before(self, batch_id: int) -> DataFrame:
        """Return the most recent state saved before the given batch."""
        prior_ids = sorted(
            version_id for version_id in self._versions if version_id < batch_id
        )
        return read_folders(
            self._folder.spark,
            [self._versions[version_id] for version_id in prior_ids[-1:]],
            self._schema,
        )

    def read(self) -> DataFrame:
        """Return the latest state."""
        return self.before(max(self._versions, default=0) + 1)

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Save a batch's resulting state and return it, reloaded from storage."""
        if batch_id not in self._versions:
            self._versions[batch_id] = _write_version(self._folder, batch_id, df)
        for version_id in sorted(self._versions)[:-2]:
            if isinstance(
                expired_version := self._versions.pop(version_id), OwnedFolder
            ):
                expired_version.remove()
        return self.before(batch_id + 1)


class _Part(NamedTuple):
    """A subset of one period's rows. A part supersedes the period's earlier parts at lower levels."""

    version: Folder
    period: int
    level: int

    @property
    def name(self) -> str:
        return f"part={self.period}_{self.level}"


class KeyedTable:
    """A merge-on-read table with one row per key, partitioned by time period. Each merge appends a new part.

    ``combine`` reduces rows to one per key and must accept its own output as input. It is applied on read to
    periods with multiple parts. Compaction is tiered: ``fan_in`` parts of a period at the same level are merged
    into one at the next level, so read and write amplification both grow only logarithmically.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        period: int = DAY,
        time_column: str = "timestamp",
        fan_in: int = FAN_IN,
    ):
        self._folder = folder / f"periods_of_{period}s"
        self._schema = schema
        self._combine = combine
        self._period = bucket_start(time_column, period)
        self._fan_in = fan_in
        self._parts: dict[int, list[_Part]] = defaultdict(list)
        self._superseded: list[_Part] = []
        self._latest = -1
        for version_id, version in sorted(
            _list_complete_versions(self._folder).items()
        ):
            self._register(version_id, version)

    def read(self) -> DataFrame:
        single_part_df = self._read(
            part for parts in self._parts.values() if len(parts) == 1 for part in parts
        )
        multi_part_df = self._read(
            part for parts in self._parts.values() if len(parts) > 1 for part in parts
        )
        return single_part_df.unionByName(self._combine(multi_part_df))

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Atomically merge ``df`` into the table. It is evaluated twice, so materialize it if it is expensive.

        An already merged ``batch_id`` is skipped, so replays are idempotent even with an additive ``combine``.
        """
        version_id = self._latest + 1 if batch_id is None else batch_id
        if version_id <= self._latest:
            return
        periods_by_level = defaultdict(list)
        for (period,) in df.select(self._period).distinct().collect():
            periods_by_level[self._free_level(period)].append(period)
        if periods_by_level:
            targets = (
                (period, level)
                for level, periods in periods_by_level.items()
                for period in periods
            )
            existing_df = self._read(
                part
                for period, level in targets
                for part in self._parts[period]
                if part.level < level
            )
            merged_df = self._combine(
                existing_df.unionByName(df, allowMissingColumns=True)
            )
            level_exprs = (
                F.when(self._period.isin(periods), level)
                for level, periods in periods_by_level.items()
                if level
            )
            part_name = F.concat_ws(
                "_", self._period, F.coalesce(*level_exprs, F.lit(0))
            )
            partitioned_df = merged_df.withColumn("part", part_name).hint(
                "rebalance", "part"
            )
            version = _write_version(self._folder, version_id, partitioned_df, "part")
            self._remove_superseded()
            self._register(version_id, version)

    def _free_level(self, period: int) -> int:
        levels = [part.level for part in self._parts[period]]
        return next(
            level for level in count() if levels.count(level) < self._fan_in - 1
        )

    def _read(self, parts: Iterable[_Part]) -> DataFrame:
        return read_folders(
            self._folder.spark,
            [part.version / part.name for part in parts],
            self._schema,
        )

    def _register(self, version_id: int, version: Folder) -> None:
        self._latest, self._superseded = version_id, []
        for child in version.children():
            new_part = _Part(
                version, *map(int, child.name.removeprefix("part=").split("_"))
            )
            self._superseded += [
                part
                for part in self._parts[new_part.period]
                if part.level < new_part.level
            ]
            self._parts[new_part.period] = [
                part
                for part in self._parts[new_part.period]
                if part.level >= new_part.level
            ] + [new_part]

    def _remove_superseded(self) -> None:
        active_versions = {
            part.version for parts in self._parts.values() for part in parts
        }
        for part in self._superseded:
            if isinstance(part.version, OwnedFolder):
                part.version.remove(
                    part.name if part.version in active_versions else None
                )
