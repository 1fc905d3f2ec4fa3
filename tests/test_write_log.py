"""Tests for the collector's write log, append reporting and the reads they require. All bars are synthetic."""

from unittest import mock

from pyspark.sql import functions as F

from tests.made_up import T0
from tests.support import assert_same_rows
from wickmill.jobs.collector import Collector, create_deployment_settings
from wickmill.schemas import BAR_MEASURES, SERIES_INTERVAL_KEY
from wickmill.sources.dated import DatePartitionedTable
from wickmill.sources.warehouse import Warehouse


def bars(spark, *bar_indices, symbol="'AUSDT'"):
    timestamp_col = F.explode(
        F.lit([T0 + 300 * index for index in bar_indices]).cast("array<long>")
    ).alias("timestamp")
    series_exprs = (
        "'spot' AS market",
        f"string({symbol}) AS symbol",
        "'5m' AS bar_interval",
    )
    return (
        spark.range(0, 1, 1, 1)
        .select(timestamp_col)
        .selectExpr("*", *series_exprs, *(f"1D AS {name}" for name in BAR_MEASURES))
    )


def test_append_logs_added_bar_count_without_rereading_bars(spark, folder):
    warehouse = Warehouse(folder)
    edge_case_df = bars(spark, 1, 2, 2).union(bars(spark, 1, symbol="NULL"))
    with mock.patch.object(
        DatePartitionedTable,
        "read",
        autospec=True,
        side_effect=DatePartitionedTable.read,
    ) as read_spy:
        for run_id, load_df in enumerate(
            [bars(spark, 0, 1), edge_case_df, bars(spark, 0)]
        ):
            warehouse.append(load_df, F.lit(run_id))
    assert_same_rows(
        warehouse.writes.read().select("run_id", "bar_count"), [(0, 2), (1, 3)]
    )
    assert read_spy.call_count == 3


def test_appended_pushes_down_load_id_filter_to_skip_earlier_loads(spark, folder):
    previous_load_id = Warehouse(folder).append(bars(spark, 0, 1))
    collector = Collector(
        create_deployment_settings(spark, "spot", "A,B", "5m"), folder
    )
    collector.warehouse.append(
        bars(spark, 1, 2).union(bars(spark, 0, symbol="'BUSDT'"))
    )
    appended_df = collector.appended()
    assert_same_rows(
        appended_df.select("symbol", "timestamp"), [("AUSDT", T0 + 600), ("BUSDT", T0)]
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        appended_df._jdf.queryExecution(), "formatted"
    )
    assert f"GreaterThan(load_id,{previous_load_id})" in plan
    digest = collector.cursors.agg(F.bit_xor(F.xxhash64(*SERIES_INTERVAL_KEY))).first()[
        0
    ]
    assert collector.folder.name == f"{digest % 2**64:016x}"


def test_collector_without_deployments_appends_nothing(spark, folder):
    collector = Collector(
        create_deployment_settings(spark, "spot", "A", "5m").limit(0), folder
    )
    assert collector.folder.name == 16 * "0" and collector.appended().isEmpty()
