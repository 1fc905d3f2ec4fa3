"""A Parquet table partitioned by ``bar_date`` that supports compaction without modifying existing files.

A compaction writes its partitions to a new folder under ``_compacted``, each with a manifest of the appended files
it replaces. It is committed once the table's index, which has one entry per compacted date, points to that folder.
Readers then load the date from that folder, plus any files appended later. Reading one date opens the index and at
most that date's manifest, regardless of the number of compactions. ``SnapshotStore`` exposes the same files to
other engines.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wickmill.folders import Folder, read_folders
from wickmill.functions.epochs import utc_date
from wickmill.sources.ledger import CommitLog, hash_file_names

_COMPACTED_DIR = "_compacted"
_REPLACED_FILES_MANIFEST = "_replaced_files.txt"
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def partition_date() -> Column:
    """Return the UTC date of ``timestamp``, clamping out-of-range values so they do not fail the write."""
    return utc_date(
        f"least(greatest(timestamp, {_MIN_EPOCH_SECONDS}), {_MAX_EPOCH_SECONDS})"
    )


def partition_name(day: date | str) -> str:
    return f"bar_date={day}"


def _version_name(version: int) -> str:
    return f"version={version:08}"


class _DatePartition(NamedTuple):
    """A date's storage: its latest ``compaction`` folder, if any, and its uncompacted (``loose``) appended files."""

    compaction: str | None
    loose: set[str]
    superseded: set[str]


class DatePartitionedTable:
    """A date-partitioned table. ``schema`` must include ``bar_date``. A missing table is read as empty."""

    def __init__(self, folder: Folder, schema: str):
        self.folder, self._schema = folder, schema
        self._index = CommitLog(folder / _COMPACTED_DIR / "_index")

    def append(
        self,
        df: DataFrame,
        mode: str = "append",
        observation: Observation | None = None,
    ) -> None:
        """Write ``df``. ``observation`` records the row count after the shuffle, so retried tasks count only once."""
        rebalanced_df = df.hint("rebalance", "bar_date")
        if observation is not None:
            rebalanced_df = rebalanced_df.observe(
                observation, F.count("*").alias("rows")
            )
        # A unique attempt ID prevents this write from committing task output left behind by a killed write.
        write_options = {
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31
        }
        rebalanced_df.write.options(**write_options).parquet(
            self.folder.path, mode=mode, partitionBy="bar_date"
        )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``dates`` without listing other partitions."""
        compactions = self._compactions(dates)
        if not compactions:
            return self._appended(dates)
        return self._rows(self._dates(compactions, dates))

    def files(self) -> dict[date, list[str]]:
        """Return the active data files for each date, relative to the table's folder."""
        files = defaultdict(list)
        for day, (compaction, uncompacted, _) in self._dates(
            self._compactions()
        ).items():
            files[day] += [
                f"{partition_name(day)}/{name}" for name in sorted(uncompacted)
            ]
            if compaction:
                files[day] += [
                    f"{compaction}/{name}"
                    for name in (self.folder / compaction).names("*.parquet")
                ]
        return dict(files)

    def loose_closed_dates(self) -> list[date]:
        """Return the dates that have uncompacted files, excluding the table's latest date."""
        partitions = self._dates(self._compactions())
        return [day for day in sorted(partitions)[:-1] if partitions[day].loose]

    def replace(
        self, dates: Collection[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically replace the rows for ``dates`` with the result of applying ``transform`` to them.

        A single file listing determines both what is read and what is replaced, so concurrently appended files
        remain active alongside the result. If two replacements run concurrently, the later one to commit fails.
        """
        base_version = self._index.last()
        partitions = self._dates(self._compactions(dates), dates)
        version_dir = (self.folder / _COMPACTED_DIR).new_child(
            _version_name(base_version + 1)
        )
        transform(self._rows(partitions, as_listed=True)).write.parquet(
            version_dir.path, partitionBy="bar_date"
        )
        replaced_files = {
            day: uncompacted | superseded
            for day, (_, uncompacted, superseded) in partitions.items()
        }
        for day, names in replaced_files.items():
            (version_dir / partition_name(day)).mark(
                _REPLACED_FILES_MANIFEST, "\n".join(sorted(names))
            )
        entries = {
            str(day): [version_dir.name, hash_file_names(names)]
            for day, names in replaced_files.items()
        }
        self._index.add(self._index.read(base_version) | entries, after=base_version)

    def superseded_files(self) -> list[str]:
        """Return the data files this table will never read again. Published versions may still reference them.

        These are appended files replaced by a compaction, and the output of compactions, finished or not, that a
        later one has superseded. The output of a compaction that can still commit is excluded.
        """
        next_version = f"{_COMPACTED_DIR}/{_version_name(self._index.last() + 1)}"
        partitions = self._dates(self._compactions())
        active_dirs = {compaction for compaction, _, _ in partitions.values()}
        compacted_files = self.folder.names(
            f"{_COMPACTED_DIR}/version=*/{partition_name('*')}/*.parquet"
        )
        files = [
            file
            for file in compacted_files
            if file < next_version and file.rpartition("/")[0] not in active_dirs
        ]
        files += [
            f"{partition_name(day)}/{name}"
            for day in partitions
            for name in partitions[day].superseded
        ]
        return sorted((self.folder / file).path for file in files)

    def _rows(
        self, partitions: dict[date, _DatePartition], as_listed: bool = False
    ) -> DataFrame:
        """Read ``partitions``. Never-compacted ones are read by folder, which is faster, unless ``as_listed`` is set."""
        appended_paths, compacted_paths = [], []
        for day, (compaction, uncompacted, _) in partitions.items():
            partition_dir = self.folder / partition_name(day)
            appended_paths += (
                [partition_dir / name for name in uncompacted]
                if compaction or as_listed
                else [partition_dir]
            )
            compacted_paths += [self.folder / compaction] if compaction else []
        compacted_df = self._read(self.folder / _COMPACTED_DIR, compacted_paths).drop(
            "version"
        )
        return self._read(self.folder, appended_paths).unionByName(compacted_df)

    def _read(self, base_dir: Folder, paths: list[Folder]) -> DataFrame:
        return read_folders(base_dir.spark, paths, self._schema, basePath=base_dir.path)

    def _appended(self, dates: Collection[date] | None) -> DataFrame:
        folders = (
            [self.folder]
            if dates is None
            else [self.folder / partition_name(day) for day in dates]
        )
        return self._read(self.folder, list(filter(Folder.exists, folders)))

    def _appended_files(
        self, dates: Collection[date] | None = None
    ) -> dict[date, set[str]]:
        files = defaultdict(set)
        for *_, partition, name in (
            path.split("/") for path in self._appended(dates).inputFiles()
        ):
            files[date.fromisoformat(partition.removeprefix(partition_name("")))].add(
                name
            )
        return files

    def _compactions(
        self, dates: Collection[date] | None = None
    ) -> dict[date, list[str]]:
        """Return the index entries: each date's latest compaction and a digest of the file names it replaced."""
        entries = {
            date.fromisoformat(day): entry
            for day, entry in self._index.read(self._index.last()).items()
        }
        return (
            entries
            if dates is None
            else {day: entries[day] for day in dates if day in entries}
        )

    def _dates(
        self, compactions: dict[date, list[str]], dates: Collection[date] | None = None
    ) -> dict[date, _DatePartition]:
        """Resolve each date's files. Its manifest is read only if files were added or removed since compaction."""
        appended_files = self._appended_files(dates)
        partitions = {
            day: _DatePartition(None, names, set())
            for day, names in appended_files.items()
        }
        for day, (version, digest) in compactions.items():
            compaction_dir = f"{_COMPACTED_DIR}/{version}/{partition_name(day)}"
            superseded = appended_files[day]
            if superseded and hash_file_names(superseded) != digest:
                superseded = superseded.intersection(
                    (self.folder / compaction_dir)
                    .read_text(_REPLACED_FILES_MANIFEST)
                    .splitlines()
                )
            partitions[day] = _DatePartition(
                compaction_dir, appended_files[day] - superseded, superseded
            )
        return partitions
