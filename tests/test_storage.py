"""Tests for sink idempotency and failure recovery. All rows and failures are synthetic."""

from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.made_up import (
    T0,
    arrivals,
    to_history_rows,
    generate_edge_case_tables,
    assign_sequence_numbers,
    table,
    make_minute,
)
from tests.support import assert_same_rows
from wickmill.folders import Folder
from wickmill.jobs import backfill, maintenance
from wickmill.jobs.minute_table import MinuteTable, import_history
from wickmill.operators.bars import history_bars
from wickmill.operators.cursors import recover_cursors
from wickmill.operators.decode import parse_history
from wickmill.schemas import BAR_KEY, QUARANTINE_SCHEMA, get_interval_measures
from wickmill.scratch import materialize, create_scratch_folder, temporary_table
from wickmill.sources.landing import (
    FILE_FORMATS,
    read_history_files,
    write_history_files,
)
from wickmill.sources.versioned import BatchStateStore, KeyedTable
from wickmill.sources.warehouse import Warehouse


def minutes(spark, last_minute, price=1):
    return arrivals(
        spark,
        [[make_minute("AUSDT", minute, price) for minute in range(last_minute + 1)]],
    )


def create_raw_history_df(spark, last_minute):
    return table(
        spark,
        "history_rows",
        to_history_rows(
            assign_sequence_numbers(
                [[make_minute("AUSDT", minute) for minute in range(last_minute + 1)]]
            )
        ),
    )


def create_settings_df(spark, intervals="5m,1h"):
    return table(
        spark,
        "collector_runs",
        [{"market": "spot", "assets": "A,B", "intervals": intervals}],
    )


def bar_minutes(bars_df):
    return sorted(
        (bar.bar_interval, (bar.timestamp - T0) // 60) for bar in bars_df.collect()
    )


def list_parquet_files(folder):
    return set(Path(folder.path).rglob("*.parquet"))


@pytest.fixture(scope="module")
def bars(spark):
    """Return two hours of completed bars for a single series."""
    return materialize(history_bars(minutes(spark, 120)))


def test_append_routes_by_market_and_interval_and_skips_existing_bars(
    spark, folder, bars
):
    warehouse = Warehouse(folder)
    multi_market_df = bars.withColumn(
        "market", F.explode(F.lit(["spot", "perp", "margin"]))
    )
    warehouse.append(multi_market_df)
    assert warehouse.loaded_by(
        warehouse.append(multi_market_df.withColumn("cl", F.lit(9.0)))
    ).isEmpty()
    assert_same_rows(
        maintenance.inventory(warehouse).select("target_table", "bars"),
        [("ohlcv", 2), ("ohlcv_5m", 24), ("ohlcv_spot", 2), ("ohlcv_spot_5m", 24)],
    )
    stored_columns = spark.read.parquet(f"{folder.path}/ohlcv_spot_5m").columns
    assert stored_columns == [
        "timestamp",
        *get_interval_measures("5m"),
        "symbol",
        "load_id",
        "bar_date",
    ]


def test_append_loads_keeps_earliest_load_per_bar(folder, bars):
    warehouse = Warehouse(folder)
    loads_df = bars.withColumn("load_id", F.explode(F.lit([5, -3, 8]))).withColumn(
        "cl", F.col("load_id").cast("double")
    )
    maintenance.append_loads(loads_df, warehouse)
    assert_same_rows(warehouse.read().groupBy("cl").count(), [(-3.0, 26)])


def test_each_interval_resumes_from_its_own_cursor(spark, folder):
    warehouse = Warehouse(folder)
    backfill.backfill_all(minutes(spark, 70), warehouse)
    initial_files = list_parquet_files(folder)
    assert_same_rows(
        recover_cursors(create_settings_df(spark), warehouse.read()).drop("market"),
        [
            ("AUSDT", "5m", T0 + 3900, T0, T0 * 1000 + 1000),
            ("AUSDT", "1h", T0, T0, T0 * 1000 + 1000),
            ("BUSDT", "5m", 0, 0, 1000),
            ("BUSDT", "1h", 0, 0, 1000),
        ],
    )
    first_load_id, second_load_id = (
        backfill.resume(
            create_settings_df(spark), create_raw_history_df(spark, 120), warehouse
        )
        for _ in range(2)
    )
    assert bar_minutes(warehouse.loaded_by(first_load_id)) == [
        ("1h", 60),
        *(("5m", minute) for minute in range(70, 120, 5)),
    ]
    assert warehouse.loaded_by(second_load_id).isEmpty()
    assert initial_files < list_parquet_files(folder)


def test_resume_completes_partial_append_before_reading_cursors(spark, folder, bars):
    original_write = Warehouse._write

    def write_latest_then_fail(self, df, *destination):
        original_write(self, df.filter(F.col("timestamp") >= T0 + 3600), *destination)
        raise OSError("made-up failure")

    with mock.patch.object(Warehouse, "_write", write_latest_then_fail), pytest.raises(
        OSError
    ):
        backfill.resume(
            create_settings_df(spark),
            create_raw_history_df(spark, 120),
            Warehouse(folder),
        )
    Warehouse(folder, ["perp"]).recover()
    assert Warehouse(folder).read().count() == 13
    backfill.resume(
        create_settings_df(spark), create_raw_history_df(spark, 120), Warehouse(folder)
    )
    assert bar_minutes(Warehouse(folder).read()) == bar_minutes(bars)


def test_orphaned_task_output_is_not_committed(folder, bars):
    bars.write.parquet(
        f"{folder.path}/ohlcv_spot/_temporary/0/task_0_0000_m_000000/bar_date=2024-01-01"
    )
    Warehouse(folder).append(bars)
    assert bar_minutes(Warehouse(folder).read()) == bar_minutes(bars)


def test_missing_table_reads_as_empty_and_corrupt_table_raises(spark, folder):
    assert Warehouse(folder).read().isEmpty()
    corrupt_partition = Path(folder.path, "ohlcv_spot", "bar_date=2024-01-01")
    corrupt_partition.mkdir(parents=True)
    (corrupt_partition / "part-0.parquet").write_text("not Parquet")
    with pytest.raises((Py4JJavaError, PySparkException), match="FAILED_READ_FILE"):
        recover_cursors(create_settings_df(spark), Warehouse(folder).read()).collect()


def test_repair_fills_only_gaps_between_stored_bars(folder, bars):
    warehouse = Warehouse(folder)
    warehouse.append(bars.filter(F.col("timestamp").isin(T0 + 600, T0 + 1500)))
    first_load_id, second_load_id = (
        maintenance.repair_gaps(bars, warehouse) for _ in range(2)
    )
    assert bar_minutes(warehouse.loaded_by(first_load_id)) == [("5m", 15), ("5m", 20)]
    assert warehouse.loaded_by(second_load_id).isEmpty()


def test_interrupted_restatement_preserves_data_and_can_be_rerun(spark, folder, bars):
    stored_df = bars.withColumn("load_id", F.explode(F.lit([1, 2])))
    recomputed_df = history_bars(minutes(spark, 125, price=7))
    maintenance.RestatedBars(folder).add_stored(stored_df)
    with mock.patch.object(
        Folder, "mark", side_effect=OSError("made-up failure")
    ), pytest.raises(OSError):
        maintenance.RestatedBars(folder).restate(recomputed_df)
    assert_same_rows(
        maintenance.RestatedBars(folder).read().select(*bars.columns), bars
    )
    for _ in range(2):
        restated_bars = maintenance.RestatedBars(folder)
        restated_bars.restate(recomputed_df)
        restated_bars.add_stored(stored_df)
        outcome_counts_df = (
            restated_bars.read()
            .groupBy("outcome", "hi_twap")
            .agg(F.count("*"), F.count_distinct(*BAR_KEY))
        )
        assert_same_rows(
            outcome_counts_df,
            [("kept", 1.0, 2, 2), ("replaced", 7.0, 24, 24), ("inserted", 7.0, 1, 1)],
        )


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 1, 0)])
def test_minute_upsert_is_idempotent_and_order_independent(spark, folder, order):
    batches = [
        [make_minute("A", 0, 10), make_minute("A", 2000, 20)],
        [make_minute("A", 0, 11, volume=None)],
        [make_minute("a", 0, 12)],
    ]
    for seq in order:
        MinuteTable(folder).upsert(arrivals(spark, [batches[seq]], seq))
    assert_same_rows(
        MinuteTable(folder).read().select("symbol", "seq", "cl", "volume"),
        [("A", 1, 11.0, None), ("A", 0, 20.0, 1.0), ("a", 2, 12.0, 1.0)],
    )


def test_minute_upsert_writes_only_the_revised_row(spark, folder):
    minute_table = MinuteTable(folder)
    minute_table.upsert(
        arrivals(
            spark,
            [[make_minute(symbol, minute) for symbol in "ABC" for minute in range(50)]],
        )
    )
    initial_files = list_parquet_files(folder)
    minute_table.upsert(arrivals(spark, [[make_minute("B", 7, 99)]], 1))
    delta_df = spark.read.parquet(*map(str, list_parquet_files(folder) - initial_files))
    assert_same_rows(delta_df.select("symbol", "cl"), [("B", 99.0)])
    assert_same_rows(minute_table.read().groupBy("cl").count(), [(1.0, 149), (99.0, 1)])


def test_keyed_table_compacts_by_level_and_skips_replayed_batches(spark, folder):
    def open_counter_table():
        schema = "timestamp long, n long"
        return KeyedTable(
            folder,
            schema,
            lambda df: df.groupBy("timestamp").agg(sum_expr),
            10,
            fan_in=2,
        )

    sum_expr = F.sum("n").alias("n")
    first_run_table = open_counter_table()
    first_run_table.merge(
        spark.sql("SELECT explode(array(-5L, 5L)) AS timestamp, 1L AS n"), 0
    )
    first_run_files = list_parquet_files(folder)
    second_run_table = open_counter_table()
    for batch_id in (0, 1, 1, *range(2, 9)):
        second_run_table.merge(spark.sql("SELECT 5L AS timestamp, 1L AS n"), batch_id)
        assert_same_rows(open_counter_table().read(), [(-5, 1), (5, 1 + batch_id)])
    assert first_run_files < list_parquet_files(folder)
    assert len(list_parquet_files(folder) - first_run_files) == 2


def test_state_store_prunes_old_versions_and_supports_replay(spark, folder):
    state_store = BatchStateStore(folder, "id long")
    for batch_id in range(12):
        state_store.save(spark.range(batch_id, batch_id + 1), batch_id)
    assert len(folder.children()) == 2
    assert_same_rows(BatchStateStore(folder, "id long").before(11), [(10,)])
    assert_same_rows(BatchStateStore(folder, "id long").read(), [(11,)])


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_history_files_round_trip_losslessly(spark, folder, file_format):
    payloads = [
        None,
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        "\n",
        "\r",
        "a\r\nb",
        " a ",
        "#x",
        "\\N",
        "null",
        "霧\0狐",
        "﻿",
    ]
    edge_case_rows = [
        {
            "seq": -1,
            "pos": 0,
            "market": "m",
            "symbol": payload or "",
            "payload": payload,
        }
        for payload in payloads
    ]
    history_df = table(
        spark,
        "history_rows",
        edge_case_rows + generate_edge_case_tables()["history_rows"][:500],
    )
    write_history_files(history_df, folder.path, file_format)
    assert_same_rows(read_history_files(spark, folder.path, file_format), history_df)


def test_import_quarantines_malformed_records(spark, folder):
    landing_folder = folder / "landed"
    write_history_files(
        table(
            spark,
            "history_rows",
            to_history_rows(assign_sequence_numbers([[make_minute("A", 0)]])),
        ),
        landing_folder.path,
        "json",
    )
    Path(landing_folder.path, "more.json").write_text(
        '{"seq": 9, "pos"\nnot JSON\n{"market": "spot", "symbol": "A"}\n'
    )
    for _ in range(2):
        report_df = import_history(landing_folder, "json", folder / "imported")
        counts_df = report_df.select("symbol", "records", "unreadable", "minutes")
        assert_same_rows(counts_df, [("A", 2, 1, 1), (None, 2, 2, 0)])
        assert (folder / "imported/quarantine").read_parquet(
            QUARANTINE_SCHEMA
        ).count() == 3


def test_quarantine_deduplicates_rejected_records(spark, folder):
    parsed_df = parse_history(
        table(spark, "history_rows", 2 * [{"seq": 1, "pos": 0, "payload": "[1,"}])
    )
    backfill.quarantine_rejects(parsed_df, folder)
    assert_same_rows(
        backfill.quarantine_rejects(parsed_df, folder).select("payload"), [("[1,",)]
    )


def test_temporary_table_uses_checkpoint_dir_and_cleans_up(spark):
    with temporary_table(spark.range(3)) as df:
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert files and all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_a_cluster(master):
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "test")
