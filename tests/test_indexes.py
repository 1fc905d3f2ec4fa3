"""Tests for the cursor index and the history file index. All rows are synthetic and all failures are simulated."""

import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.made_up import (
    T0,
    arrivals,
    to_history_rows,
    write_inbox_file,
    assign_sequence_numbers,
    table,
    make_minute,
)
from tests.support import assert_matches_sql, assert_same_rows, damaged, data_files
from wickmill.__main__ import main
from wickmill.folders import Folder
from wickmill.jobs.catch_up import get_deployment_backlog, get_history_index
from wickmill.jobs.maintenance import append_loads, repair_gaps_from_index
from wickmill.operators.bars import history_bars
from wickmill.operators.cursors import table_ends
from wickmill.operators.ordered import filter_overlapping
from wickmill.plans.inputs import create_warehouse_copy
from wickmill.plans.loading_sql import REPAIR_GAPS_FROM_HISTORY
from wickmill.scratch import materialize
from wickmill.sources.deltas import DeltaLog
from wickmill.sources.history_index import HistoryIndex
from wickmill.sources.landing import FILE_FORMATS, write_history_files
from wickmill.sources.tables import read_stored_bars, read_table
from wickmill.sources.warehouse import Warehouse, to_storage_schema, filter_for_table


@pytest.fixture(scope="module")
def bars(spark):
    """Return bars covering three complete hours of one series."""
    return materialize(
        history_bars(
            arrivals(spark, [[make_minute("AUSDT", minute) for minute in range(181)]])
        )
    )


def make_history_rows(first, last, seq, symbol="AUSDT"):
    return to_history_rows(
        assign_sequence_numbers(
            [[make_minute(symbol, minute) for minute in range(first, last + 1)]], seq
        )
    )


def assert_index_matches_full_scan(folder):
    assert_same_rows(Warehouse(folder).ends(), table_ends(Warehouse(folder).read()))


def test_cursors_match_full_scan_after_adopt_append_and_compact(spark, awkward, folder):
    warehouse = Warehouse(folder)
    stored_df = read_stored_bars(spark, awkward)
    assert warehouse.ends().isEmpty()
    warehouse.adopt(stored_df.filter("pmod(load_id, 2) = 0"))
    assert_index_matches_full_scan(folder)
    append_loads(stored_df, warehouse)
    warehouse.compact()
    expected = table_ends(warehouse.read()).collect()
    with damaged(data_files(folder) - data_files(folder / "_cursors")):
        assert_same_rows(warehouse.ends(), expected)


@pytest.mark.parametrize("is_first_load", [True, False])
@pytest.mark.parametrize("failing_step", ["_write", "_index"])
def test_cursors_match_full_scan_before_and_after_recovering_interrupted_append(
    folder, bars, failing_step, is_first_load
):
    if not is_first_load:
        Warehouse(folder).append(bars.filter(F.col("timestamp") < T0 + 3600))
    with mock.patch.object(
        Warehouse, failing_step, side_effect=OSError("made-up failure")
    ), pytest.raises(OSError):
        Warehouse(folder).append(bars)
    assert_index_matches_full_scan(folder)
    Warehouse(folder, ["spot"]).recover()
    with damaged(data_files(folder) - data_files(folder / "_cursors")):
        assert_same_rows(
            Warehouse(folder, ["spot"]).ends().select("timestamp"),
            [(T0 + 10_500,), (T0 + 7200,)],
        )
    assert Warehouse(folder).read().count() == 39


def test_interrupted_adopt_indexes_only_written_rows(folder, bars):
    original_write = Warehouse._write

    def write_hourly_or_fail(self, rows, market, interval, mode):
        if interval != "1h":
            raise OSError("made-up failure")
        original_write(self, rows, market, interval, mode)

    with mock.patch.object(Warehouse, "_write", write_hourly_or_fail), pytest.raises(
        OSError
    ):
        Warehouse(folder).adopt(bars.withColumn("load_id", F.expr("1L")))
    assert_index_matches_full_scan(folder)
    Warehouse(folder).recover()
    with damaged(data_files(folder / "ohlcv_spot")):
        assert_same_rows(Warehouse(folder).ends(), [("spot", "AUSDT", "1h", T0 + 7200)])


def test_externally_written_tables_fall_back_to_full_scan_until_indexed(folder, bars):
    external_df = to_storage_schema(
        filter_for_table(bars.withColumn("load_id", F.expr("1L")), "spot", "1h"), "1h"
    )
    external_df.write.parquet(f"{folder.path}/ohlcv_spot", partitionBy="bar_date")
    assert_index_matches_full_scan(folder)
    Warehouse(folder).append(bars.withColumn("symbol", F.lit("BUSDT")))
    assert_index_matches_full_scan(folder)


def test_load_ids_are_monotonic_when_clock_moves_backwards(folder, bars):
    first_load_id = Warehouse(folder).append(
        bars.filter(F.col("timestamp") == T0), F.lit(1)
    )
    with mock.patch(
        "wickmill.sources.warehouse.time",
        **{"time_ns.return_value": 0, "time.return_value": 0},
    ):
        assert Warehouse(folder).append(bars, F.lit(1)) > first_load_id
    assert_index_matches_full_scan(folder)
    assert Warehouse(folder).writes.read().agg(F.sum("bar_count")).first()[0] == 39


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_history_files_are_indexed_exactly_once_by_parseable_rows(
    spark, folder, file_format
):
    index = HistoryIndex(folder / "landed", folder / "index", file_format)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        index.refresh()
    truncated_rows = [
        row | {"payload": row["payload"][:-9]} for row in make_history_rows(500, 500, 3)
    ]
    for name, rows in {
        "a b": make_history_rows(0, 9, 1)
        + make_history_rows(5, 6, 2, "B")
        + truncated_rows,
        "100%": [],
        "c": truncated_rows,
    }.items():
        write_history_files(
            table(spark, "history_rows", rows).coalesce(1),
            f"{folder.path}/landed/{name}",
            file_format,
        )
    original_append = DeltaLog.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("made-up failure")

    with mock.patch.object(DeltaLog, "append", append_then_fail), pytest.raises(
        OSError
    ):
        index.refresh(files_per_commit=1)
    assert (index.refresh(), index.refresh()) == (2, 0)
    assert_same_rows(
        index.entries().select(
            "symbol", "first_timestamp", "last_timestamp", "records"
        ),
        [
            ("AUSDT", T0, T0 + 540, 11),
            ("B", T0 + 300, T0 + 360, 2),
            ("AUSDT", None, None, 1),
        ],
    )


def test_index_supports_history_partitioned_by_market_and_symbol(spark, folder):
    history_df = table(
        spark,
        "history_rows",
        make_history_rows(0, 9, 1) + make_history_rows(0, 4, 2, "B/C"),
    ).coalesce(1)
    history_df.write.parquet(f"{folder.path}/landed", partitionBy=["market", "symbol"])
    resume_points_df = spark.sql(
        "SELECT 'spot' AS market, 'B/C' AS symbol, 0L AS resume_point"
    )
    pending_df = HistoryIndex(folder / "landed", folder / "index").rows_after(
        resume_points_df
    )
    assert_same_rows(
        pending_df.select(history_df.columns), history_df.filter("symbol = 'B/C'")
    )


def test_backlog_and_resume_skip_history_files_without_pending_minutes(
    spark, folder, tmp_path, capsys
):
    def run_cli(command):
        main(
            [
                command,
                "--market",
                "spot",
                "--assets",
                "A",
                "--history",
                history_dir,
                "--destination",
                folder.path,
            ]
        )
        return capsys.readouterr().out

    for seq, minute_range in enumerate([(0, 60), (61, 125)]):
        history_dir = write_inbox_file(
            tmp_path / "history", "history_rows", make_history_rows(*minute_range, seq)
        )
    write_inbox_file(
        tmp_path / "history", "history_rows", make_history_rows(0, 999, 2, "BUSDT")
    )
    assert run_cli("resume") == "appended 27 bars\n"
    write_inbox_file(
        tmp_path / "history", "history_rows", make_history_rows(120, 180, 3)
    )
    with damaged(Path(history_dir, name) for name in ("0.parquet", "2.parquet")):
        with damaged(Path(folder.path).glob("ohlcv*/*/*.parquet")):
            assert run_cli("backlog") == f"AUSDT: 120 minutes due after {T0 + 3600}\n"
            assert_same_rows(
                get_deployment_backlog(
                    Folder(spark, folder.path), "spot", "A,C", "5m", history_dir
                ),
                [
                    (
                        "AUSDT",
                        "spot",
                        T0 + 7200,
                        None,
                        T0 + 7200,
                        60,
                        T0 + 7260,
                        T0 + 10_800,
                        60.0,
                    ),
                    ("CUSDT", "spot", 0, None, 0, 0, None, None, 0.0),
                ],
            )
        assert run_cli("resume") == "appended 12 bars\n"


def test_filter_overlapping_matches_brute_force(spark):
    def random_ranges(count):
        starts = (100 * rng.randrange(-150, 150) for _ in range(count))
        return [
            (rng.choice("abc"), start, start + rng.choice([0, 99, 100, 2500]))
            for start in starts
        ]

    rng = random.Random(5)
    rows = random_ranges(400)
    spans = random_ranges(30)
    open_ended = [("a", None, 10**6), ("b", -(10**6), None)]
    dfs = (
        spark.createDataFrame(rows + open_ended, "key string, low long, high long"),
        spark.createDataFrame(
            spans + open_ended, "key string, span_start long, span_end long"
        ),
    )
    expected = [
        row
        for row in rows
        if any(
            key == row[0] and start <= row[2] and row[1] <= end
            for key, start, end in spans
        )
    ]
    assert 0 < len(expected) < len(rows)
    assert_same_rows(filter_overlapping(*dfs, ["key"], "low", "high", step=1), expected)


def test_gap_repair_from_index_matches_full_history_repair(spark, data_dir, folder):
    read_table(spark, data_dir, "history_rows").repartitionByRange(
        12, "seq"
    ).write.parquet(folder.path)
    warehouse = create_warehouse_copy(spark, data_dir)
    load_id = repair_gaps_from_index(
        get_history_index(warehouse, folder.path), warehouse
    )
    assert (
        assert_matches_sql(
            warehouse.loaded_by(load_id), data_dir, REPAIR_GAPS_FROM_HISTORY
        )
        > 0
    )


def test_gap_repair_reads_only_history_files_overlapping_gaps(folder, bars, tmp_path):
    for seq, minute_range in enumerate([(0, 59), (60, 91), (92, 119), (120, 180)]):
        history_dir = write_inbox_file(
            tmp_path / "history", "history_rows", make_history_rows(*minute_range, seq)
        )
    write_inbox_file(
        tmp_path / "history", "history_rows", make_history_rows(0, 180, 4, "BUSDT")
    )
    warehouse = Warehouse(folder)
    in_gap = F.col("timestamp").between(T0 + 3600, T0 + 7199)
    warehouse.append(bars.filter(~in_gap))
    index = get_history_index(warehouse, history_dir)
    index.refresh()
    with damaged(
        Path(history_dir, f"{file_number}.parquet") for file_number in (0, 3, 4)
    ):
        assert_same_rows(
            warehouse.loaded_by(repair_gaps_from_index(index, warehouse)),
            bars.filter(in_gap),
        )
    with damaged(Path(history_dir).iterdir()):
        assert warehouse.loaded_by(repair_gaps_from_index(index, warehouse)).isEmpty()
