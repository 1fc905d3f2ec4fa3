"""Warehouse maintenance: external loads, gap repair, restatement from history, compaction and inventory reports."""

import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickmill.folders import Folder
from wickmill.functions.epochs import bucket_start, interval_seconds, utc_date
from wickmill.functions.naming import TABLE_NAMES
from wickmill.functions.numeric import finite_or_null
from wickmill.jobs.backfill import decode_valid_history
from wickmill.operators.bars import finished_bars
from wickmill.operators.joins import lookup_join, union_all
from wickmill.operators.ordered import (
    fold_before,
    max_fold,
    filter_overlapping,
    time_block_id,
)
from wickmill.operators.revisions import keep_latest_by_key, latest_minutes
from wickmill.schemas import (
    BAR_KEY,
    FIVE_MINUTES,
    LOADED_BAR_SCHEMA,
    SERIES_KEY,
    SERIES_INTERVAL_KEY,
)
from wickmill.scratch import materialize, temporary_table
from wickmill.sources.history_index import HistoryIndex
from wickmill.sources.snapshots import SnapshotStore
from wickmill.sources.versioned import KeyedTable
from wickmill.sources.warehouse import Warehouse


def append_loads(loads_df: DataFrame, warehouse: Warehouse) -> int:
    """Append several loads at once as if applied sequentially, deduplicating bars by lowest ``load_id``."""
    return warehouse.append(
        keep_latest_by_key(
            loads_df.withColumn("earliness", F.bitwise_not("load_id")),
            BAR_KEY,
            ["earliness"],
        )
    )


def inventory_aggregates() -> list[Column]:
    """Return aggregate expressions for the bar count, first and last timestamp, and total finite ``volume``."""
    return [
        F.count("*").alias("bars"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.coalesce(F.sum(finite_or_null("volume")), F.lit(0.0)).alias("volume"),
    ]


def inventory(warehouse: Warehouse) -> DataFrame:
    """Summarize the stored bars by table, symbol and UTC date."""
    by_date = warehouse.read().groupBy(
        "target_table", "symbol", utc_date("timestamp").alias("bar_date")
    )
    return by_date.agg(*inventory_aggregates())


def _file_stats_by_date(snapshots: SnapshotStore, version: int) -> DataFrame:
    columns = (utc_date("timestamp"), finite_or_null("volume"), F.input_file_name())
    table_names = TABLE_NAMES.values()
    table_dfs = (
        snapshots.table(name, version).select(
            F.lit(name).alias("target_table"), *columns
        )
        for name in table_names
    )
    by_date = (
        union_all(table_dfs)
        .toDF("target_table", "bar_date", "volume", "file")
        .groupBy("target_table", "bar_date")
    )
    return by_date.agg(
        *map(
            F.expr,
            (
                "count(*) AS rows",
                "count(DISTINCT file) AS files",
                "sum(volume) AS volume",
            ),
        )
    )


def compact(warehouse: Warehouse) -> DataFrame:
    """Compact the closed dates and publish a snapshot so that other engines also read the compacted files.

    A snapshot is also published before compaction. The returned report has row and file counts per table and UTC
    date for both versions, as seen by a plain Parquet read of their paths. Interrupted loads are recovered first so
    that the report covers every market. Unlike ``Warehouse.compact`` alone, this requires stopping the collectors.
    """
    warehouse.recover()
    snapshots = SnapshotStore(warehouse)
    before_df = _file_stats_by_date(snapshots, snapshots.publish()).alias("before")
    warehouse.compact()
    after_df = _file_stats_by_date(snapshots, snapshots.publish()).alias("after")
    return before_df.join(after_df, ["target_table", "bar_date"]).select(
        "target_table",
        "bar_date",
        (
            F.col("bar_date")
            < F.max("bar_date").over(Window.partitionBy("target_table"))
        ).alias("closed"),
        F.col("before.rows").alias("rows_before"),
        F.col("after.rows").alias("rows_after"),
        F.coalesce("after.volume", F.lit(0.0)).alias("volume"),
        F.col("before.files").alias("files_before"),
        F.col("after.files").alias("files_after"),
    )


def repair_gaps(recomputed_df: DataFrame, warehouse: Warehouse) -> int:
    """Insert the recomputed bars that fall in gaps between a series' stored bars, and return the load ID."""
    warehouse.recover()
    stored_ranges_df = (
        warehouse.read()
        .groupBy(*SERIES_INTERVAL_KEY)
        .agg(
            F.min("timestamp").alias("first_stored"),
            F.max("timestamp").alias("last_stored"),
        )
    )
    in_stored_range = F.col("timestamp").between(
        F.col("first_stored"), F.col("last_stored")
    )
    return warehouse.append(
        lookup_join(recomputed_df, stored_ranges_df, SERIES_INTERVAL_KEY).filter(
            in_stored_range
        )
    )


def _find_gaps(stored_df: DataFrame) -> DataFrame:
    """Return the time ranges of buckets that start between consecutive stored bars, which may not be bucket-aligned."""
    bar_keys_df = stored_df.select(
        *BAR_KEY, interval_seconds().alias("seconds")
    ).distinct()
    seconds = F.col("seconds")
    start = bucket_start("previous", "seconds") + seconds
    end = bucket_start("timestamp - 1", "seconds") + seconds - 1
    return (
        fold_before(
            bar_keys_df,
            SERIES_INTERVAL_KEY,
            time_block_id(FIVE_MINUTES),
            previous=max_fold("timestamp"),
        )
        .filter(start < F.col("timestamp"))
        .select(*SERIES_INTERVAL_KEY, start.alias("span_start"), end.alias("span_end"))
    )


def repair_gaps_from_index(
    history_index: HistoryIndex, warehouse: Warehouse, quarantine: Folder | None = None
) -> int:
    """Fill the same gaps as ``repair_gaps``, reading only history files that overlap a gap, and return the load ID.

    The index shows whether history has advanced past a bucket, so the file containing the later minute does not
    need to be read. Malformed payloads in the scanned files go to ``quarantine``.
    """
    warehouse.recover()
    with temporary_table(
        _find_gaps(warehouse.read().filter(F.col("market").isin(warehouse.markets)))
    ) as gaps_df:
        minutes_df = latest_minutes(
            decode_valid_history(history_index.rows_during(gaps_df), quarantine)
        )
        # Buckets outside the gaps may be missing minutes from skipped files.
        bars_df = finished_bars(
            lookup_join(minutes_df, materialize(history_index.newest()), SERIES_KEY)
        )
        with temporary_table(bars_df) as recomputed_df:
            missing_df = filter_overlapping(
                recomputed_df,
                gaps_df,
                SERIES_INTERVAL_KEY,
                "timestamp",
                "timestamp",
                FIVE_MINUTES,
            )
            return warehouse.append(missing_df)


def _drop_earliest_bars(recomputed_df: DataFrame) -> DataFrame:
    """Drop the earliest bar per series and interval: it may lack its first minutes, so must not replace a stored bar."""
    earliest_df = recomputed_df.groupBy(*SERIES_INTERVAL_KEY).agg(
        F.min("timestamp").alias("earliest")
    )
    return (
        lookup_join(recomputed_df, earliest_df, SERIES_INTERVAL_KEY)
        .filter(F.col("timestamp") > F.col("earliest"))
        .drop("earliest")
    )


def publish_restatement(recomputed_df: DataFrame, snapshots: SnapshotStore) -> int:
    """Merge bars recomputed from history into the current snapshot as one new load, and return the new version."""
    with temporary_table(
        recomputed_df.withColumn("load_id", F.lit(time.time_ns() // 1000))
    ) as load_df:
        return snapshots.merge(_drop_earliest_bars(load_df), "restated from history")


def _resolve_latest_versions(versions: DataFrame) -> DataFrame:
    """Keep each bar's latest restatement, else its latest load. A non-null ``load_id`` means it was ever stored."""
    versions_df = versions.withColumn("loaded", F.col("load_id"))
    return keep_latest_by_key(
        versions_df, BAR_KEY, ["restatement", "loaded"], load_id=F.max("load_id")
    ).drop("loaded")


class RestatedBars:
    """A deduplicated copy of the stored bars, into which bars recomputed from history are upserted.

    The warehouse itself is append-only and is not modified. Each operation is atomic and can be repeated
    in any order.
    """

    def __init__(self, folder: Folder):
        self._table = KeyedTable(
            folder, f"{LOADED_BAR_SCHEMA}, restatement long", _resolve_latest_versions
        )

    def add_stored(self, stored_df: DataFrame) -> None:
        """Merge stored bars without overwriting restated ones."""
        self._table.merge(stored_df)

    def restate(self, recomputed_df: DataFrame) -> None:
        """Upsert the recomputed bars, except each series' earliest, which may be missing its first minutes."""
        recomputed_df = materialize(
            recomputed_df.withColumn(
                "restatement", F.unix_micros(F.current_timestamp())
            )
        )
        self._table.merge(_drop_earliest_bars(recomputed_df))

    def read(self) -> DataFrame:
        """Return the bars with their restatement ``outcome``: 'kept', 'inserted' or 'replaced'."""
        outcome = (
            F.when(F.isnull("restatement"), "kept")
            .when(F.isnull("load_id"), "inserted")
            .otherwise("replaced")
        )
        return self._table.read().withColumn("outcome", outcome)
