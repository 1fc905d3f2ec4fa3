"""Tests for warehouse compaction. Failures are simulated."""

import math
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, texts_opened
from wickmill.__main__ import main
from wickmill.folders import Folder
from wickmill.jobs.maintenance import compact
from wickmill.plans.inputs_sql import HOURLY_MEASURES_SQL, STORED_BARS, date_of
from wickmill.schemas import BAR_KEY, BAR_MEASURES
from wickmill.sources.dated import DatePartitionedTable
from wickmill.sources.snapshots import SnapshotStore
from wickmill.sources.tables import read_stored_bars
from wickmill.sources.warehouse import Warehouse

DAY = date(2024, 1, 1)
COMPACTED_SQL = f"""
SELECT market, symbol, bar_interval, timestamp, load_id, {HOURLY_MEASURES_SQL} FROM {STORED_BARS} WHERE market IN ('spot', 'perp')
QUALIFY load_id = max(load_id) OVER (PARTITION BY market, symbol, bar_interval, timestamp)
     OR {date_of("timestamp")} = max({date_of("timestamp")}) OVER (PARTITION BY market, bar_interval)"""


@pytest.fixture
def warehouse(spark, awkward, folder):
    for remainder in range(2):
        Warehouse(folder).adopt(
            read_stored_bars(spark, awkward).filter(F.col("load_id") % 2 == remainder),
            "append",
        )
    return Warehouse(folder)


def list_parquet_files(warehouse):
    return set(Path(warehouse.folder.path).rglob("*.parquet"))


def test_compaction_is_atomic_and_idempotent(warehouse, awkward, capsys):
    row_count = warehouse.read().count()
    files_before = list_parquet_files(warehouse)
    with mock.patch.object(
        Folder, "mark", side_effect=OSError("made-up failure")
    ), pytest.raises(OSError):
        warehouse.compact()
    assert warehouse.read().count() == row_count

    report = compact(warehouse).collect()
    assert_matches_sql(
        warehouse.read().select(*BAR_KEY, "load_id", *BAR_MEASURES),
        awkward,
        COMPACTED_SQL,
    )
    assert (
        sum(partition.rows_before for partition in report)
        == row_count
        > sum(partition.rows_after for partition in report)
    )
    assert all(
        partition.files_after == (1 if partition.closed else partition.files_before)
        for partition in report
    )

    files_after = list_parquet_files(warehouse)
    main(["compact", "--destination", warehouse.folder.path])
    assert (
        capsys.readouterr().out == "compacted 0 dates\n"
        and list_parquet_files(warehouse) == files_after > files_before
    )


def test_compacted_partition_can_be_repaired_and_recompacted(warehouse):
    warehouse.compact(rows_per_file=10)
    table = warehouse.table("spot", "1h")
    active_files = {path.removeprefix("file://") for path in table.read().inputFiles()}
    assert table.superseded_files() and active_files.isdisjoint(
        table.superseded_files()
    )

    oldest_df = (
        warehouse.read()
        .filter("target_table = 'ohlcv_spot'")
        .orderBy("timestamp", "symbol")
        .limit(1)
    )
    incoming_df = oldest_df.withColumn("shift", F.explode(F.lit([0, 1]))).withColumn(
        "timestamp", F.expr("timestamp + shift")
    )
    load_id = warehouse.append(incoming_df.withColumn("cl", F.lit(math.pi)))
    assert_same_rows(warehouse.loaded_by(load_id).select("cl"), [(math.pi,)])
    assert warehouse.compact() == 1
    assert_same_rows(warehouse.loaded_by(load_id).select("cl"), [(math.pi,)])


def test_retry_publishes_compacted_snapshot_after_crash_before_publish(
    spark, warehouse, awkward
):
    snapshots = SnapshotStore(warehouse)
    row_count = warehouse.read().count()
    original_compact = Warehouse.compact

    def compact_and_fail(self):
        original_compact(self)
        raise OSError("made-up failure")

    with mock.patch.object(Warehouse, "compact", compact_and_fail), pytest.raises(
        OSError
    ):
        compact(warehouse)
    assert snapshots.read().count() == row_count

    for partition in compact(warehouse).collect():
        paths = snapshots.paths(partition.target_table, dates=[partition.bar_date])
        assert (len(paths), sum(pq.read_metadata(path).num_rows for path in paths)) == (
            partition.files_after,
            partition.rows_after,
        )
    assert snapshots.current() == 2 and snapshots.read(1).count() == row_count
    assert snapshots.unneeded_files(oldest_version=1) == []
    for path in snapshots.unneeded_files(oldest_version=2):
        Path(path).unlink()
    assert len(list(Path(warehouse.folder.path).glob("ohlcv*/**/*.parquet"))) == len(
        snapshots.read().inputFiles()
    )
    for source in (snapshots, warehouse):
        assert_matches_sql(
            source.read().select(*BAR_KEY, "load_id", *BAR_MEASURES),
            awkward,
            COMPACTED_SQL,
        )


def test_manifest_reads_per_partition_do_not_grow_with_compaction_count(spark, folder):
    table = DatePartitionedTable(folder, "id long, bar_date date")
    dates = [date(2024, 1, 1), date(2024, 1, 2)]

    def create_row_df(row_id, bar_date):
        return spark.range(row_id, row_id + 1, 1, 1).withColumn(
            "bar_date", F.lit(bar_date)
        )

    def read_first_partition():
        with texts_opened() as opened_paths:
            return sorted(row.id for row in table.read(dates[:1]).collect()), len(
                opened_paths
            )

    table.append(create_row_df(-1, dates[0]).union(create_row_df(-1, dates[1])))
    table.replace(dates[:1], lambda _: create_row_df(0, dates[0]))
    assert read_first_partition() == ([0], 1)
    for row_id in range(1, 50):
        table.replace(
            [dates[row_id % 2]], lambda _: create_row_df(row_id, dates[row_id % 2])
        )
    assert read_first_partition() == ([48], 1)
    table.append(create_row_df(50, dates[0]))
    assert read_first_partition() == ([48, 50], 2)


@pytest.fixture
def numbers(spark, folder):
    """Create a table with ids 0 and 1 in the ``DAY`` partition."""
    table = DatePartitionedTable(folder, "id long, bar_date date")
    table.append(create_dated_df(spark, 0, 1))
    return table


def create_dated_df(spark, *ids):
    return spark.range(min(ids), max(ids) + 1, 1, 1).withColumn("bar_date", F.lit(DAY))


def read_sorted_ids(table):
    return sorted(row.id for row in table.read().collect())


def test_rows_appended_during_compaction_are_kept_exactly_once(spark, numbers):
    original_appended_files = DatePartitionedTable._appended_files
    new_ids = iter(range(2, 99))

    def list_and_append(*args):
        files = original_appended_files(*args)
        numbers.append(create_dated_df(spark, next(new_ids)))
        return files

    def append_during_rewrite(df):
        numbers.append(create_dated_df(spark, next(new_ids)))
        return df

    for _ in range(2):
        with mock.patch.object(
            DatePartitionedTable, "_appended_files", list_and_append
        ):
            numbers.replace([DAY], append_during_rewrite)
    assert read_sorted_ids(numbers) == list(range(6)) and len(numbers.files()[DAY]) > 2
    numbers.replace([DAY], lambda df: df.coalesce(1))
    assert read_sorted_ids(numbers) == list(range(6)) and len(numbers.files()[DAY]) == 1


def test_conflicting_compaction_fails_and_its_files_are_listed_as_superseded(numbers):
    def rewrite_with_concurrent_commit(df):
        numbers.replace([DAY], lambda concurrent_df: concurrent_df.coalesce(1))
        return df.withColumn("id", -F.col("id"))

    with pytest.raises(FileExistsError):
        numbers.replace([DAY], rewrite_with_concurrent_commit)
    for path in numbers.superseded_files():
        Path(path).unlink()
    assert read_sorted_ids(numbers) == [0, 1] and len(list_parquet_files(numbers)) == 1


def test_compaction_does_not_interfere_with_in_progress_load(warehouse):
    oldest_df = (
        warehouse.read()
        .filter("target_table = 'ohlcv_spot'")
        .orderBy("timestamp", "symbol")
        .limit(1)
    )
    original_write = Warehouse._write
    compacted_counts = []

    def compact_and_write(*args):
        compacted_counts.append(Warehouse(warehouse.folder, ["spot"]).compact())
        original_write(*args)

    with mock.patch.object(Warehouse, "_write", compact_and_write):
        load_id = warehouse.append(oldest_df.withColumn("symbol", F.lit("LATEUSDT")))
    assert len(compacted_counts) == 1 and compacted_counts[0] > 0
    assert_same_rows(warehouse.loaded_by(load_id).select("symbol"), [("LATEUSDT",)])
    assert Warehouse(warehouse.folder, ["spot"]).compact() == 1
