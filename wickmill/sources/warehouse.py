"""The warehouse: four append-only Parquet tables of finished bars, one per market and interval."""

import json
import time
from collections import defaultdict, deque
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wickmill.folders import Folder, empty_frame
from wickmill.functions.naming import TABLE_NAMES
from wickmill.operators.cursors import table_ends
from wickmill.operators.joins import lookup_join, union_all
from wickmill.operators.revisions import keep_latest_by_key
from wickmill.schemas import (
    BAR_KEY,
    BAR_MEASURES,
    INTERVALS,
    LOADED_BAR_SCHEMA,
    MARKETS,
    TABLE_SCHEMAS,
    double_columns_ddl,
    get_interval_measures,
)
from wickmill.session import run_together
from wickmill.sources.dated import DatePartitionedTable, partition_date
from wickmill.sources.deltas import DeltaLog, MultiWriterLog

ROWS_PER_FILE = 1_000_000
_JOURNAL_SCHEMA = f"{LOADED_BAR_SCHEMA}, run_id long"
_TABLE_CURSOR_SCHEMA = (
    "market string, symbol string, bar_interval string, timestamp long"
)
_MAX_TRACKED_LOADS = 8
_STAGED, _ADOPTING = "_STAGED", "_ADOPTING"


class _TableLoad(NamedTuple):
    """Metadata for the portion of a load that targets one table."""

    market: str
    interval: str
    load_id: int
    run_id: int | None
    dates: list[date]
    first_timestamp: int


def file_schema(interval: str) -> str:
    """Return the DDL schema of the data files for an interval's tables."""
    return f"timestamp long, {double_columns_ddl(get_interval_measures(interval))}, symbol string, load_id long"


def filter_for_table(bars: DataFrame, market: str, interval: str) -> DataFrame:
    """Filter bars to the given market and interval."""
    return bars.filter(f"market = '{market}' AND bar_interval = '{interval}'")


def to_storage_schema(bars: DataFrame, interval: str) -> DataFrame:
    """Project bars to the interval's file schema and add the ``bar_date`` partition column."""
    projected_df = bars.selectExpr(
        "timestamp", *get_interval_measures(interval), "symbol", "load_id"
    )
    return projected_df.withColumn("bar_date", partition_date())


def with_target_columns(rows: DataFrame, market: str, interval: str) -> DataFrame:
    """Prepend the ``target_table``, ``market`` and ``bar_interval`` columns to a table's rows."""
    table_name = TABLE_NAMES[market, interval]
    return rows.selectExpr(
        f"'{table_name}' AS target_table",
        f"'{market}' AS market",
        f"'{interval}' AS bar_interval",
        "*",
    )


def _published_marker(market: str) -> str:
    return f"_PUBLISHED_{market}"


def _contents() -> list[Column]:
    """Return aggregates for a load's target partitions (``places``) and minimum timestamp (``first``)."""
    partition = F.struct(
        "market", "bar_interval", "load_id", "run_id", partition_date()
    )
    partitions_json = F.to_json(F.collect_set(partition), {"ignoreNullFields": "false"})
    return [partitions_json.alias("places"), F.min("timestamp").alias("first")]


def _build_table_loads(places: str, first: int) -> list[_TableLoad]:
    dates_by_target = defaultdict(list)
    for *target, bar_date in map(dict.values, json.loads(places)):
        dates_by_target[tuple(target)].append(date.fromisoformat(bar_date))
    return [
        _TableLoad(*target, dates, first)
        for target, dates in dates_by_target.items()
        if target[:2] in TABLE_NAMES
    ]


def _read_staged_table_loads(entry: Folder) -> list[_TableLoad]:
    return _build_table_loads(
        *entry.read_parquet(_JOURNAL_SCHEMA).agg(*_contents()).first()
    )


def _repartition_for_compaction(rows: DataFrame, rows_per_file: int) -> DataFrame:
    """Deduplicate, repartition and sort bars for compaction, without increasing any date's file count."""
    latest_df = keep_latest_by_key(
        rows, ["bar_date", "symbol", "timestamp"], ["load_id"]
    )
    current_file_counts = (
        rows.select("bar_date", F.input_file_name())
        .distinct()
        .groupBy("bar_date")
        .agg(F.count("*").alias("had"))
    )
    target_file_counts = latest_df.groupBy("bar_date").agg(
        F.ceil(F.count("*") / rows_per_file).alias("needs")
    )
    file_number = F.pmod(F.hash("symbol"), F.least("had", "needs"))
    repartitioned_df = lookup_join(
        latest_df,
        current_file_counts.join(target_file_counts, "bar_date"),
        ["bar_date"],
    ).repartition("bar_date", file_number)
    return repartitioned_df.select(*rows.columns).sortWithinPartitions(
        "bar_date", "symbol", "timestamp"
    )


class Warehouse:
    """The bar tables under a folder, each partitioned by ``bar_date``.

    Each table contains ``timestamp``, its interval's measures, ``symbol`` and the ``load_id`` of the append.
    Appends only write to the tables of ``markets``, and each market supports one writer at a time.

    Parquet appends are not atomic, and a cursor read from a partially written table would permanently skip
    the missing bars. Each load is therefore staged in full in a write-ahead journal, and the market's
    next writer completes any pending loads. A journal entry is deleted once the load is committed to the tables,
    the market's cursor index (the last timestamp of each series) and the write log.

    ``runs`` and ``writes`` log collector starts and successful appends in the format the watchdog expects.
    """

    def __init__(self, folder: Folder, markets: Sequence[str] = MARKETS):
        self.folder = folder
        self.markets = [market for market in MARKETS if market in markets]
        self.runs = MultiWriterLog(
            folder / "collector_runs", TABLE_SCHEMAS["collector_runs"]
        )
        self.writes = MultiWriterLog(folder / "write_log", TABLE_SCHEMAS["write_log"])
        self._journal = folder / "_journal"
        self._recent_loads = deque(maxlen=_MAX_TRACKED_LOADS)
        self._ends = {
            market: DeltaLog(
                folder / "_cursors" / market, _TABLE_CURSOR_SCHEMA, table_ends
            )
            for market in self.markets
        }

    def table(self, market: str, interval: str) -> DatePartitionedTable:
        """Return the underlying table for a market and interval."""
        return DatePartitionedTable(
            self.folder / TABLE_NAMES[market, interval],
            f"{file_schema(interval)}, bar_date date",
        )

    def read(self) -> DataFrame:
        """Return the union of all four tables, tagged with ``target_table``, ``market`` and ``bar_interval``."""
        return union_all(self._bars(*target) for target in TABLE_NAMES)

    def ends(self) -> DataFrame:
        """Return the last ``timestamp`` per series and interval in ``markets``, equivalent to a full table scan.

        This reads the cursor index and writes nothing. Bars are scanned only for the dates of a load that is still
        in the journal, or if the tables were populated externally and no writer has indexed them yet.
        """
        if not self.markets:
            return empty_frame(self.folder.spark, _TABLE_CURSOR_SCHEMA)
        return union_all(map(self._ends_of, self.markets))

    def last_load(self) -> int:
        """Return an exclusive lower bound on the load ID of any future append to ``markets``."""
        return min((index.last_batch() for index in self._ends.values()), default=-1)

    def stored(self, interval: str) -> DataFrame:
        """Return one interval's bars for both markets, in the schema of a ``stored_bars`` input table."""
        bars = self.read().filter(F.col("bar_interval") == interval)
        return bars.selectExpr(
            "timestamp", *get_interval_measures(interval), "symbol", "market", "load_id"
        )

    def loaded_by(self, *load_ids: int) -> DataFrame:
        """Return the bars added by the given loads, pruning partitions if all are recent loads of this instance."""
        recent_loads = dict(self._recent_loads)
        if recent_loads.keys() >= set(load_ids):
            dates_by_target = {target: set() for target in TABLE_NAMES}
            for table_load in (
                table_load
                for load_id in load_ids
                for table_load in recent_loads[load_id]
            ):
                dates_by_target[table_load.market, table_load.interval].update(
                    table_load.dates
                )
            bars = union_all(
                self._bars(*target, dates) for target, dates in dates_by_target.items()
            )
        else:
            bars = self.read()
        return bars.filter(F.col("load_id").isin(*load_ids)).selectExpr(
            *BAR_KEY, *BAR_MEASURES
        )

    def settled_files(self, market: str) -> dict[str, dict[date, list[str]]]:
        """List a market's data files by interval, or return ``{}`` if a load is pending or ran during the listing."""

        def is_loading() -> bool:
            return bool(
                self._unfinished(market, _STAGED) or self._unfinished(market, _ADOPTING)
            )

        last_load_id = self._ends[market].last_batch()
        was_loading = is_loading()
        files = {
            interval: self.table(market, interval).files() for interval in INTERVALS
        }
        return (
            {}
            if was_loading
            or is_loading()
            or self._ends[market].last_batch() != last_load_id
            else files
        )

    def adopt(self, external_bars: DataFrame, mode: str = "error") -> None:
        """Import external bars with their load IDs and duplicates, creating the tables unless ``mode`` is 'append'.

        The bars are not staged in the journal. If the import is interrupted, the next writer indexes what was written.
        """
        self.recover()
        load_id = self._next_load_id()
        entry = self._journal.new_child("_".join([str(load_id), *self.markets]))
        entry.mark(_ADOPTING)
        targets = [
            (market, interval) for market in self.markets for interval in INTERVALS
        ]
        tasks = [
            partial(
                self._write, filter_for_table(external_bars, *target), *target, mode
            )
            for target in targets
        ]
        run_together(
            self.folder.spark,
            [
                *tasks,
                *(
                    partial(self._index, external_bars, m, load_id)
                    for m in self.markets
                ),
            ],
        )
        entry.remove()

    def append(self, bars: DataFrame, run_id: Column | None = None) -> int:
        """Append bars whose keys are not already stored and return the load ID. ``bars`` must be unique by key.

        If ``run_id`` gives the run for each bar's market, one row is logged to ``writes`` per table with new bars.
        """
        self.recover()
        load_id = self._next_load_id()
        entry = self._journal.new_child("_".join([str(load_id), *self.markets]))
        bars_with_run_id = bars.withColumn("run_id", F.lit(run_id).cast("long"))
        observation = Observation()
        staged_df = bars_with_run_id.selectExpr(
            *BAR_KEY, *BAR_MEASURES, f"{load_id}L AS load_id", "run_id"
        )
        staged_df.observe(observation, *_contents()).write.parquet(entry.path)
        entry.mark(_STAGED)
        self._publish(
            entry, table_loads := _build_table_loads(**observation.get), self.markets
        )
        entry.remove()
        self._recent_loads.append((load_id, table_loads))
        return load_id

    def recover(self) -> None:
        """Complete interrupted appends and index externally populated tables. Writers call this first."""
        for market in self.markets:
            if not self._is_indexed(market):
                self.reindex(market)
            for entry in self._unfinished(market, _STAGED):
                self._publish(
                    entry, _read_staged_table_loads(entry), [market], resumed=True
                )

    def reindex(self, market: str) -> None:
        """Rebuild a market's cursor index from a full scan. Required after its files are modified manually."""
        self._ends[market].replace(self._scanned_ends(market), self._next_load_id())
        for entry in self._unfinished(market, _ADOPTING):
            entry.mark(_published_marker(market))

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> int:
        """Compact closed date partitions, keeping each bar's latest load, and return the number of partitions.

        Each table's latest partition is skipped because it is still being written, as are partitions unchanged since
        their last compaction. An interrupted compaction has no effect. No files are deleted: see ``DatePartitionedTable``.

        Writers may run concurrently. Rows they add to a closed partition are picked up by the next compaction.
        """
        tables = [
            self.table(market, interval)
            for market in self.markets
            for interval in INTERVALS
        ]
        candidates = [
            (table, dates) for table in tables if (dates := table.loose_closed_dates())
        ]
        rewrite = partial(_repartition_for_compaction, rows_per_file=rows_per_file)
        run_together(
            self.folder.spark,
            (partial(table.replace, dates, rewrite) for table, dates in candidates),
        )
        return sum(len(dates) for _, dates in candidates)

    def _bars(
        self, market: str, interval: str, dates: Collection[date] | None = None
    ) -> DataFrame:
        return with_target_columns(
            self.table(market, interval).read(dates), market, interval
        )

    def _next_load_id(self) -> int:
        """Return the current time in microseconds, or the last load ID plus one if the clock moved backwards."""
        return max(
            [
                time.time_ns() // 1000,
                *(index.last_batch() + 1 for index in self._ends.values()),
            ]
        )

    def _unfinished(self, market: str, marker: str) -> list[Folder]:
        entries = self._journal.marked_children(marker)
        return [
            entry
            for entry in entries
            if market in entry.name and not entry.is_marked(_published_marker(market))
        ]

    def _is_indexed(self, market: str) -> bool:
        if self._unfinished(market, _ADOPTING):
            return False
        has_index = self._ends[market].last_batch() >= 0
        return has_index or not any(
            self.table(market, interval).folder.exists() for interval in INTERVALS
        )

    def _scanned_ends(self, market: str) -> DataFrame:
        return table_ends(
            union_all(self._bars(market, interval) for interval in INTERVALS)
        )

    def _ends_of(self, market: str) -> DataFrame:
        if not self._is_indexed(market):
            return self._scanned_ends(market)
        index = self._ends[market]
        entries = self._unfinished(market, _STAGED)
        pending_loads = [
            load
            for entry in entries
            for load in _read_staged_table_loads(entry)
            if load.market == market
        ]
        if not pending_loads:
            return index.read()
        if pending_loads[0].load_id < index.last_batch():
            return self._scanned_ends(market)
        written_dfs = (
            self._bars(market, load.interval, load.dates) for load in pending_loads
        )
        return table_ends(
            union_all([index.before(pending_loads[0].load_id), *written_dfs])
        )

    def _publish(
        self,
        entry: Folder,
        table_loads: list[_TableLoad],
        markets: Sequence[str],
        resumed: bool = False,
    ) -> None:
        staged_df = entry.read_parquet(_JOURNAL_SCHEMA)
        market_loads = [load for load in table_loads if load.market in markets]
        tasks = [
            partial(self._append_missing, staged_df, load, resumed)
            for load in market_loads
        ]
        tasks += [
            partial(self._index, staged_df, *key)
            for key in {(load.market, load.load_id) for load in market_loads}
        ]
        run_together(self.folder.spark, tasks)
        for market in markets:
            entry.mark(_published_marker(market))

    def _index(self, bars: DataFrame, market: str, load_id: int) -> None:
        """Update the market's cursor index with a load's bars.

        An index rebuilt while the load was pending is already past ``load_id``, so the next batch ID is used instead.
        """
        index = self._ends[market]
        market_bars = bars.filter(
            (F.col("market") == market) & F.col("bar_interval").isin(*INTERVALS)
        )
        index.append(
            table_ends(market_bars),
            load_id if load_id >= (last_id := index.last_batch()) else last_id + 1,
        )

    def _append_missing(
        self, staged_df: DataFrame, table_load: _TableLoad, resumed: bool
    ) -> None:
        """Append staged bars missing from the table, reading only the keys in the load's date partitions.

        The logged row count is observed during the write. Only a ``resumed`` load, which may already be partially
        written, is read back to count its rows.
        """
        join_keys = ["timestamp", "symbol"]
        target = (table_load.market, table_load.interval)
        table = self.table(*target)
        existing_keys = (
            table.read(table_load.dates)
            .filter(f"timestamp >= {table_load.first_timestamp}")
            .select(*join_keys)
            .distinct()
        )
        new_bars = filter_for_table(staged_df, *target).join(
            existing_keys, join_keys, "left_anti"
        )
        if table_load.run_id is None:
            self._write(new_bars, *target, "append")
            return
        self._write(new_bars, *target, "append", observation := Observation())
        bar_count = (
            table.read(table_load.dates)
            .filter(f"load_id = {table_load.load_id}")
            .count()
            if resumed
            else observation.get["rows"]
        )
        log_entry = self.folder.spark.range(0, 1, 1, 1).selectExpr(
            f"{table_load.run_id}L AS run_id",
            f"{int(time.time())}L AS ping_at",
            f"'{TABLE_NAMES[target]}' AS target_table",
            f"{bar_count}L AS bar_count",
        )
        self.writes.of(TABLE_NAMES[target]).append(
            log_entry.filter("bar_count > 0"), table_load.load_id
        )

    def _write(
        self,
        bars: DataFrame,
        market: str,
        interval: str,
        mode: str,
        observation: Observation | None = None,
    ) -> None:
        self.table(market, interval).append(
            to_storage_schema(bars, interval), mode, observation
        )
