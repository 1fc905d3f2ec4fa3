"""Test versioned snapshots of the warehouse. All bars and failures are synthetic."""

from datetime import date
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.made_up import (
    T0,
    arrivals,
    to_history_rows,
    write_inbox_file,
    assign_sequence_numbers,
    make_minute,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    damaged,
    data_files,
    texts_opened,
)
from wickmill.__main__ import main
from wickmill.operators.bars import history_bars
from wickmill.plans import loading, loading_sql
from wickmill.schemas import DAY, get_interval_measures
from wickmill.scratch import materialize
from wickmill.sources.ledger import CommitLog
from wickmill.sources.snapshots import SnapshotStore
from wickmill.sources.warehouse import Warehouse

DAYS = [date(2024, 1, day) for day in (1, 2, 3)]


@pytest.fixture(scope="module")
def bars(spark):
    """Return one series with two 5-minute bars and one hourly bar on each of three dates."""
    minutes = [
        make_minute("AUSDT", 1440 * day + minute)
        for day in range(3)
        for minute in (0, 5)
    ] + [make_minute("AUSDT", 9999)]
    return materialize(history_bars(arrivals(spark, [minutes])))


@pytest.fixture
def snapshots(folder, bars):
    Warehouse(folder).append(bars)
    assert SnapshotStore(Warehouse(folder)).publish() == 1
    return SnapshotStore(Warehouse(folder))


def make_restated_bars(bars):
    """Return the first bars of the second date with a different close price."""
    return bars.filter(F.col("timestamp") == T0 + DAY).withColumns(
        {"cl": F.lit(7.0), "load_id": F.lit(2**62)}
    )


def test_change_report_matches_reference_sql(spark, data_dir):
    report = materialize(loading.publish_bar_snapshots(spark, data_dir))
    assert (
        assert_matches_sql(
            report.drop("files_written"), data_dir, loading_sql.VERSION_CHANGES
        )
        > 0
    )
    assert report.filter(
        "(files_written > 0) != (version < 3 AND added + removed + replaced > 0)"
    ).isEmpty()


def test_publish_is_zero_copy_and_isolated_from_later_appends(folder, snapshots, bars):
    assert snapshots.publish() == 1 and not data_files(folder / "published")
    Warehouse(folder).append(bars.withColumn("symbol", F.lit("BUSDT")))
    assert snapshots.read().count() == 9
    assert snapshots.publish() == 2
    assert (
        snapshots.read(0).count(),
        snapshots.read(1).count(),
        snapshots.read().count(),
    ) == (0, 9, 18)


def test_version_never_contains_partial_load(folder, snapshots, bars):
    original_write = Warehouse._write
    published_versions = []

    def write_and_publish(self, rows, market, interval, mode):
        original_write(self, rows, market, interval, mode)
        published_versions.append(snapshots.publish())

    with mock.patch.object(Warehouse, "_write", write_and_publish):
        Warehouse(folder).append(bars.withColumn("symbol", F.lit("BUSDT")))
    assert (
        published_versions == [1, 1]
        and snapshots.read(snapshots.publish()).count() == 18
    )


def test_duckdb_reads_every_version_from_file_paths(snapshots, bars):
    snapshots.merge(make_restated_bars(bars))
    snapshots.roll_back(1)
    for version, close_sum in [(1, 6.0), (2, 12.0), (3, 6.0)]:
        table = duckdb.read_parquet(
            snapshots.paths("ohlcv_spot_5m", version), hive_partitioning=False
        )
        assert table.columns == [
            "timestamp",
            *get_interval_measures("5m"),
            "symbol",
            "load_id",
        ]
        assert table.aggregate("count(*), sum(cl)").fetchall() == [(6, close_sum)]
    assert (
        snapshots.paths("ohlcv_spot", 3)
        == snapshots.paths("ohlcv_spot", 1)
        != snapshots.paths("ohlcv_spot", 2)
    )
    hourly_changes = (
        snapshots.changes(2)
        .filter("target_table = 'ohlcv_spot'")
        .select("bar_date", "replaced", "files_written")
    )
    assert_same_rows(hourly_changes, zip(DAYS, (0, 1, 0), (0, 1, 0)))


def test_failed_merge_leaves_all_tables_at_previous_version(snapshots, bars):
    with mock.patch.object(
        CommitLog, "add", side_effect=OSError("made-up failure")
    ), pytest.raises(OSError):
        snapshots.merge(make_restated_bars(bars))
    assert snapshots.current() == 1 and snapshots.read().filter("cl = 7").isEmpty()
    assert snapshots.merge(make_restated_bars(bars)) == 2
    assert_same_rows(snapshots.read().groupBy("cl").count(), [(1.0, 7), (7.0, 2)])


def test_reading_one_date_prunes_other_partitions(folder, snapshots):
    other_date_files = (
        path
        for path in Path(folder.path).rglob("bar_date=*/*")
        if str(DAYS[1]) not in str(path)
    )
    with damaged(other_date_files), texts_opened() as opened_paths:
        assert snapshots.read(dates=DAYS[1:2]).count() == 3
    assert all(
        str(DAYS[1]) in path or path.endswith("versions/00000001.json")
        for path in opened_paths
    )


def test_restatement_survives_partition_repair_and_compaction(folder, snapshots, bars):
    snapshots.merge(make_restated_bars(bars))
    assert snapshots.publish() == 2
    Warehouse(folder).append(bars.withColumn("symbol", F.lit("BUSDT")))
    Warehouse(folder).compact()
    assert snapshots.publish() == snapshots.publish() == 3
    close_counts = snapshots.read().groupBy("symbol", "cl").count()
    assert_same_rows(
        close_counts, [("AUSDT", 1.0, 7), ("AUSDT", 7.0, 2), ("BUSDT", 1.0, 9)]
    )


def test_cli_restates_and_rolls_back(spark, folder, snapshots, tmp_path, capsys):
    def run_cli(*args):
        main([*args, "--destination", folder.path])
        return capsys.readouterr().out.splitlines()

    def read_closes():
        paths = run_cli("paths", "--table", "ohlcv_spot_5m", "--date", "2024-01-01")
        return sorted(bar.cl for bar in spark.read.parquet(*paths).collect())

    refetched_rows = to_history_rows(
        assign_sequence_numbers(
            [[make_minute("AUSDT", minute, 7) for minute in (0, 5, 10, 15)]]
        )
    )
    history_path = write_inbox_file(
        tmp_path / "history", "history_rows", refetched_rows
    )
    assert run_cli("publish") == ["version 1 is current"]
    assert (run_cli("restate", "--history", history_path), read_closes()) == (
        ["version 2 is current"],
        [1, 7, 7],
    )
    assert (run_cli("roll-back", "--version", "1"), read_closes()) == (
        ["version 3 is current"],
        [1, 1],
    )
    assert run_cli("versions") == [
        "1: published the warehouse",
        "2: restated from history",
        "3: rolled back to version 1",
    ]
    with pytest.raises(LookupError):
        snapshots.roll_back(4)


def test_applying_change_feed_reproduces_target_version(folder, snapshots, bars):
    def collect_by_key(df):
        return {
            (bar.target_table, bar.symbol, bar.timestamp): bar
            for bar in df.orderBy("load_id").collect()
        }

    snapshots.merge(make_restated_bars(bars))
    Warehouse(folder).append(bars.withColumn("symbol", F.lit("BUSDT")))
    Warehouse(folder).adopt(
        make_restated_bars(bars).withColumn("timestamp", F.lit(T0).cast("long")),
        "append",
    )
    assert snapshots.publish() == 3 and snapshots.read().count() == 20
    versions = [collect_by_key(snapshots.read(version)) for version in range(4)]
    for since, until, expected_count in [(0, 3, 18), (1, 3, 13), (3, 2, 11), (2, 2, 0)]:
        replica, changes = (
            dict(versions[since]),
            snapshots.changed_bars(since, until).collect(),
        )
        for bar in changes:
            key = bar.target_table, bar.symbol, bar.timestamp
            assert (replica.pop(key, None) is None) == (bar.change == "added")
            replica |= {} if bar.change == "removed" else {key: bar}
        assert (
            len(changes) == expected_count and replica.keys() == versions[until].keys()
        )
        assert all(
            (replica[key].cl, replica[key].load_id) == (bar.cl, bar.load_id)
            for key, bar in versions[until].items()
        )


def test_change_feed_export_skips_unchanged_partitions(
    spark, folder, snapshots, bars, tmp_path, capsys
):
    snapshots.merge(make_restated_bars(bars))
    with damaged(
        path
        for path in Path(folder.path).rglob("bar_date=*/*")
        if str(DAYS[1]) not in str(path)
    ):
        main(
            [
                "changes",
                "--destination",
                folder.path,
                "--since",
                "1",
                "--output",
                f"{tmp_path}/feed",
            ]
        )
    assert capsys.readouterr().out == "2 bars differ between versions 1 and 2\n"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/feed").select("change", "cl"),
        2 * [("replaced", 7.0)],
    )


def test_failed_merge_files_are_orphaned_once_version_number_is_reused(
    folder, snapshots, bars, capsys
):
    with mock.patch.object(
        CommitLog, "add", side_effect=OSError("made-up failure")
    ), pytest.raises(OSError):
        snapshots.merge(make_restated_bars(bars))
    uncommitted_files = data_files(folder / "published")
    assert uncommitted_files and snapshots.unneeded_files(1) == []
    snapshots.merge(make_restated_bars(bars))
    main(["unneeded", "--destination", folder.path, "--oldest-version", "1"])
    assert set(map(Path, capsys.readouterr().out.splitlines())) == uncommitted_files
