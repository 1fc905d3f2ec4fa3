"""Immutable, versioned snapshots of the four bar tables, readable by any Parquet reader.

Under the warehouse folder, ``published/versions/<number>.json`` references a manifest for each table and date. A
manifest is a text file listing one data file per line. All paths are relative to the warehouse folder, and files
are never modified. Versions share the manifests and data files of unchanged dates, so publishing the warehouse
or rolling back copies no data, and a merge rewrites only the affected partitions.

A version's commit record is written last and atomically. All tables therefore change together, and an
interrupted operation leaves the previous version current. Only one process may publish at a time.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.folders import empty_frame
from wickmill.functions.epochs import utc_date
from wickmill.functions.naming import TABLE_NAMES, target_table
from wickmill.functions.numeric import finite_or_null
from wickmill.operators.joins import union_all
from wickmill.operators.revisions import keep_latest_by_key
from wickmill.schemas import BAR_KEY, BAR_MEASURES
from wickmill.scratch import summarized_table
from wickmill.session import run_together
from wickmill.sources.dated import partition_date, partition_name
from wickmill.sources.ledger import CommitLog, hash_file_names
from wickmill.sources.warehouse import (
    ROWS_PER_FILE,
    Warehouse,
    to_storage_schema,
    filter_for_table,
    file_schema,
    with_target_columns,
)

_PUBLISHED_DIR = "published"
_TARGETS_BY_TABLE_NAME = {name: target for target, name in TABLE_NAMES.items()}

# Keyed by table and ISO date. ``manifest`` is the partition's current manifest, and ``taken`` is the manifest of
# the warehouse's own files when they were last published.
_SnapshotContents = dict[str, dict[str, dict[str, str]]]


def _manifest_path(table: str, day: str, files: Iterable[str]) -> str:
    return f"{_PUBLISHED_DIR}/manifests/{table}/{partition_name(day)}/{hash_file_names(files)}.txt"


class SnapshotStore:
    """The published versions of a warehouse. Version 0 is empty, and ``version=None`` selects the current one."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._folder = warehouse.folder
        self._versions = CommitLog(self._folder / _PUBLISHED_DIR / "versions")

    def current(self) -> int:
        return self._versions.last()

    def history(self) -> Iterator[tuple[int, str]]:
        """Iterate over each version's number and commit reason."""
        return (
            (version, self._versions.read(version)["reason"])
            for version in range(1, self.current() + 1)
        )

    def paths(
        self,
        table: str,
        version: int | None = None,
        dates: Collection[date | str] | None = None,
    ) -> list[str]:
        """Return the Parquet files that make up a table. If ``dates`` is given, only their manifests are read."""
        partitions = self._contents(self.current() if version is None else version)[
            table
        ]
        selected_days = (
            partitions if dates is None else partitions.keys() & set(map(str, dates))
        )
        return self._listed(partitions[day]["manifest"] for day in selected_days)

    def table(
        self,
        name: str,
        version: int | None = None,
        dates: Collection[date | str] | None = None,
    ) -> DataFrame:
        """Read one table directly from its ``paths``."""
        return self._read(name, self.paths(name, version, dates))

    def read(
        self, version: int | None = None, dates: Collection[date | str] | None = None
    ) -> DataFrame:
        """Read the union of all four tables, tagged with ``target_table``, ``market`` and ``bar_interval``."""
        version = self.current() if version is None else version
        return union_all(
            with_target_columns(self.table(name, version, dates), *target)
            for name, target in _TARGETS_BY_TABLE_NAME.items()
        )

    def publish(self) -> int:
        """Publish new and compacted data for the warehouse's ``markets`` and return the current version.

        No version is added if nothing has changed. Warehouse files are referenced as is, including duplicates.
        Only partitions previously changed by ``merge`` are rewritten, keeping the highest ``load_id`` per bar, so
        that restatements survive later appends and compactions.

        Collectors may run concurrently. A version never includes a partial load: a market with a load in progress
        keeps its previously published state.
        """
        base_version = self.current()
        warehouse = self._warehouse
        contents = self._contents(base_version)
        upserts = {}
        settled_files = {
            market: warehouse.settled_files(market) for market in warehouse.markets
        }
        for name, (market, interval) in _TARGETS_BY_TABLE_NAME.items():
            merged_days, merged_paths = [], []
            for day, files in settled_files.get(market, {}).get(interval, {}).items():
                paths, entry = [f"{name}/{file}" for file in files], contents[
                    name
                ].setdefault(str(day), {})
                if entry.get("taken") != (
                    manifest := _manifest_path(name, str(day), paths)
                ):
                    if entry.get("manifest") == entry.get("taken"):
                        entry["manifest"] = self._save_manifest(name, str(day), paths)
                    else:
                        merged_days.append(day)
                        merged_paths += [(self._folder / path).path for path in paths]
                    entry["taken"] = manifest
            if merged_days:
                upserts[name] = self._read(name, merged_paths), merged_days
        if contents == self._contents(base_version):
            return base_version
        return self._commit(
            base_version, contents, upserts, ["load_id"], "published the warehouse"
        )

    def merge(self, bars_df: DataFrame, reason: str = "merged bars") -> int:
        """Upsert ``bars_df`` into a new version and return its number.

        The input has the columns of ``Warehouse.read`` and is deduplicated by key, keeping the highest ``load_id``.
        Bars for unknown markets are ignored. The warehouse's own tables are not modified.
        """
        table_col = target_table(F.col("market"), F.col("bar_interval"))
        affected_partitions = F.concat_ws(
            ",", F.collect_set(F.concat_ws(" ", table_col, partition_date()))
        )
        with summarized_table(
            bars_df.filter(table_col.isNotNull()), places=affected_partitions
        ) as (updates_df, summary):
            days_by_table = defaultdict(list)
            base_version = self.current()
            for table, day in map(
                str.split, filter(None, summary["places"].split(","))
            ):
                days_by_table[table].append(day)
            upserts = {
                table: (
                    filter_for_table(updates_df, *_TARGETS_BY_TABLE_NAME[table]),
                    days_by_table[table],
                )
                for table in days_by_table
            }
            return self._commit(
                base_version,
                self._contents(base_version),
                upserts,
                ["is_offered", "load_id"],
                reason,
            )

    def roll_back(self, version: int) -> int:
        """Commit a new version with the same files as ``version`` and return its number. No data is written."""
        record = {
            "tables": self._contents(version),
            "files_written": {},
            "reason": f"rolled back to version {version}",
        }
        return self._versions.add(record, after=self.current())

    def changes(self, version: int) -> DataFrame:
        """Summarize a version per table and UTC date: ``bars``, finite ``volume`` and changes since the previous one.

        Keys count as ``added``, ``removed``, or ``replaced`` if their ``load_id`` changed, even with equal values.
        ``files_written`` counts new data files. Only partitions whose manifests differ are compared by key.
        """
        new_contents = self._contents(version)
        old_contents = self._contents(version - 1)

        def read_diff_side(
            contents: _SnapshotContents,
            other: _SnapshotContents,
            is_shared: bool,
            is_new: bool,
        ) -> DataFrame:
            bars_df = self._compared_to(other, contents, is_shared).withColumn(
                "volume", finite_or_null("volume")
            )
            return bars_df.selectExpr(
                "target_table",
                "symbol",
                "timestamp",
                f"if({is_new}, 1L, 0L) AS bars",
                f"if({is_new}, volume, NULL) AS volume",
                f"if({is_new}, load_id, NULL) AS new_load",
                f"if({is_shared or not is_new}, load_id, NULL) AS old_load",
            )

        totals = [
            F.sum("bars").alias("bars"),
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        ]
        diff_df = (
            read_diff_side(new_contents, old_contents, is_shared=False, is_new=True)
            .union(
                read_diff_side(
                    old_contents, new_contents, is_shared=False, is_new=False
                )
            )
            .groupBy("target_table", "symbol", "timestamp")
            .agg(
                *totals,
                F.max("new_load").alias("new_load"),
                F.max("old_load").alias("old_load"),
            )
        )
        change_conditions = {
            "added": "old_load IS NULL",
            "removed": "new_load IS NULL",
            "replaced": "new_load != old_load",
        }
        return (
            diff_df.union(
                read_diff_side(new_contents, old_contents, is_shared=True, is_new=True)
            )
            .groupBy(
                "target_table",
                F.lit(version).alias("version"),
                utc_date("timestamp").alias("bar_date"),
            )
            .agg(
                *totals,
                *(
                    F.count_if(F.expr(condition)).alias(change_type)
                    for change_type, condition in change_conditions.items()
                ),
            )
            .join(self._files_written(version), ["target_table", "bar_date"], "left")
            .fillna(0, "files_written")
            .select(
                "target_table",
                "version",
                "bar_date",
                "bars",
                "volume",
                *change_conditions,
                "files_written",
            )
        )

    def changed_bars(
        self, from_version: int, to_version: int | None = None
    ) -> DataFrame:
        """Return the change feed from ``from_version`` to ``to_version``. Either one may be the later version.

        Each key is represented by its bar with the highest ``load_id``. ``change`` is 'added', 'replaced' if the
        ``load_id`` changed, or 'removed', in which case the row has the old values. Only partitions whose manifests
        differ are read, and intermediate versions are skipped, so a lagging consumer catches up in one step.
        """
        old_contents = self._contents(from_version)
        new_contents = self._contents(
            self.current() if to_version is None else to_version
        )
        old_df = self._compared_to(new_contents, old_contents).selectExpr(
            "*", "false AS is_new", "load_id AS old_load"
        )
        new_df = self._compared_to(old_contents, new_contents).selectExpr(
            "*", "true AS is_new"
        )
        latest_df = keep_latest_by_key(
            union_all([old_df, new_df]),
            BAR_KEY,
            ["is_new", "load_id"],
            old_load=F.max("old_load"),
        )
        change_type = (
            F.when(~F.col("is_new"), "removed")
            .when(F.isnull("old_load"), "added")
            .otherwise("replaced")
        )
        changed_df = latest_df.filter("NOT (is_new AND load_id <=> old_load)")
        return changed_df.select(
            "target_table",
            *BAR_KEY,
            change_type.alias("change"),
            "load_id",
            *BAR_MEASURES,
        )

    def unneeded_files(self, oldest_version: int) -> list[str]:
        """List data files unused by the warehouse and by versions from ``oldest_version`` on. Nothing is deleted.

        The output of an interrupted merge or compaction is listed only after a later one commits the same version
        number. Until then, it is indistinguishable from the output of a running job.
        """

        def get_referenced_files(versions: Iterable[int]) -> set[str]:
            table_partitions = (
                partitions
                for version in versions
                for partitions in self._contents(version).values()
            )
            return set(
                self._listed(
                    {
                        entry["manifest"]
                        for partitions in table_partitions
                        for entry in partitions.values()
                    }
                )
            )

        tables = [self._warehouse.table(*target) for target in TABLE_NAMES]
        current_version = self.current()
        oldest_version = min(oldest_version, current_version)
        active_files = {
            (table.folder / file).path
            for table in tables
            for files in table.files().values()
            for file in files
        }
        candidates = get_referenced_files(range(1, oldest_version)).union(
            *(table.superseded_files() for table in tables)
        )
        data_dir = self._folder / _PUBLISHED_DIR / "data"
        merged_files = data_dir.names(f"*/*/{partition_name('*')}/*.parquet")
        candidates.update(
            (data_dir / file).path
            for file in merged_files
            if int(file.partition("_")[0]) <= current_version
        )
        return sorted(
            candidates
            - active_files
            - get_referenced_files(range(oldest_version, self.current() + 1))
        )

    def _compared_to(
        self,
        other: _SnapshotContents,
        contents: _SnapshotContents,
        is_shared: bool = False,
    ) -> DataFrame:
        """Read the partitions of ``contents`` whose manifests differ from ``other``, or match it if ``is_shared``."""
        dfs = []
        for name, target in _TARGETS_BY_TABLE_NAME.items():
            manifests, other_manifests = (
                {entry["manifest"] for entry in snapshot[name].values()}
                for snapshot in (contents, other)
            )
            files = self._listed(
                manifests & other_manifests
                if is_shared
                else manifests - other_manifests
            )
            dfs.append(with_target_columns(self._read(name, files), *target))
        return union_all(dfs)

    def _contents(self, version: int) -> _SnapshotContents:
        return {name: {} for name in _TARGETS_BY_TABLE_NAME} | self._versions.read(
            version
        ).get("tables", {})

    def _files_written(self, version: int) -> DataFrame:
        file_counts = self._versions.read(version)["files_written"]
        rows = [
            (name, date.fromisoformat(day), count)
            for name in file_counts
            for day, count in file_counts[name].items()
        ]
        return self._folder.spark.createDataFrame(
            rows, "target_table string, bar_date date, files_written long"
        )

    def _listed(self, manifests: Iterable[str]) -> list[str]:
        files = (
            file
            for manifest in manifests
            for file in self._folder.read_text(manifest).splitlines()
        )
        return sorted((self._folder / file).path for file in files)

    def _read(self, table: str, paths: list[str]) -> DataFrame:
        spark = self._folder.spark
        schema = file_schema(_TARGETS_BY_TABLE_NAME[table][1])
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(spark, schema)
        )

    def _save_manifest(self, table: str, day: str, files: list[str]) -> str:
        manifest = _manifest_path(table, day, files)
        parent_dir, _, name = manifest.rpartition("/")
        if not self._folder.is_marked(manifest):
            (self._folder / parent_dir).mark(name, "\n".join(sorted(files)))
        return manifest

    def _commit(
        self,
        base_version: int,
        contents: _SnapshotContents,
        upserts: dict[str, tuple[DataFrame, list]],
        order_by: list[str],
        reason: str,
    ) -> int:
        """Apply each table's ``upserts`` (bars and their dates), then commit the version after ``base_version``."""
        output_dir = (self._folder / _PUBLISHED_DIR / "data").new_child(
            f"{base_version + 1:08}"
        )

        def rewrite_partitions(
            name: str, updates_df: DataFrame, days: list
        ) -> dict[str, int]:
            existing_df = self.table(name, base_version, days)
            combined_df = union_all(
                to_storage_schema(df, _TARGETS_BY_TABLE_NAME[name][1]).withColumn(
                    "is_offered", F.lit(df is updates_df)
                )
                for df in (existing_df, updates_df)
            )
            merged_df = keep_latest_by_key(
                combined_df, ["bar_date", "symbol", "timestamp"], order_by
            ).select(*existing_df.columns, "bar_date")
            writer = (
                merged_df.hint("rebalance", "bar_date")
                .sortWithinPartitions("bar_date", "symbol", "timestamp")
                .write
            )
            writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
                (output_dir / name).path, partitionBy="bar_date"
            )
            files = defaultdict(list)
            for file in (output_dir / name).names(f"{partition_name('*')}/*.parquet"):
                day = file.partition("/")[0].removeprefix(partition_name(""))
                files[day].append(
                    f"{_PUBLISHED_DIR}/data/{output_dir.name}/{name}/{file}"
                )
            for day in files:
                contents[name].setdefault(day, {})["manifest"] = self._save_manifest(
                    name, day, files[day]
                )
            return {day: len(files[day]) for day in files}

        file_counts = run_together(
            self._folder.spark,
            (partial(rewrite_partitions, name, *upserts[name]) for name in upserts),
        )
        record = {
            "tables": contents,
            "files_written": dict(zip(upserts, file_counts)),
            "reason": reason,
        }
        return self._versions.add(record, after=base_version)
