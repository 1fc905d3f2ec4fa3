"""Test the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F

from tests.made_up import T0
from wickmill.operators import revisions
from wickmill.operators.bars import finished_bars
from wickmill.operators.ordered import (
    fold_before,
    time_block_id,
    total,
    trailing_frame,
    with_range_aggregates,
)
from wickmill.operators.revisions import get_accepted_minutes, measured_blocks
from wickmill.plans import audits, bars, ingest, research
from wickmill.schemas import MINUTE_MEASURES, SERIES_KEY
from wickmill.session import configured
from wickmill.sources.replay import StreamReplayer

# Simulate cluster-scale data, where nothing is small enough to broadcast or to coalesce into one partition.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def generate_arrivals(spark, minute_expr: str):
    columns = [
        "'spot' AS market",
        "'HOT' AS symbol",
        f"{T0} + 60 * ({minute_expr}) AS timestamp",
        "id AS seq",
        "0L AS pos",
    ]
    return spark.range(0, 120_000, 1, 8).selectExpr(
        *columns, *(f"1D + id AS {name}" for name in MINUTE_MEASURES)
    )


def test_skewed_minute_is_split_across_tasks(spark):
    with configured(spark, LARGE_DATA_CONF):
        arrivals = generate_arrivals(spark, "if(id % 2 = 0, 500, id div 100)")
        assert "skew=true" in executed_plan(
            finished_bars(get_accepted_minutes(arrivals))
        )


def test_arrivals_with_block_stats_are_shuffled_and_sorted_once(spark):
    arrivals = generate_arrivals(spark, "id div 3")
    with measured_blocks(arrivals) as blocks:
        physical_plan = executed_plan(get_accepted_minutes(arrivals, blocks))
    assert physical_plan.count("+- Exchange") == physical_plan.count(" Sort [") == 1


def test_skewed_block_is_still_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(revisions, "CROWDED_ROWS", 50_000)
    arrivals = generate_arrivals(spark, "if(id < 60000, 0, id div 100)")
    with configured(spark, LARGE_DATA_CONF), measured_blocks(arrivals) as blocks:
        minutes = get_accepted_minutes(
            arrivals, blocks._replace(table=F.broadcast(blocks.table))
        )
        assert "skew=true" in executed_plan(minutes)


def test_table_with_one_partition_per_core_is_replayed_without_shuffle(spark):
    df = spark.range(0, 9000, 1, spark.sparkContext.defaultParallelism).toDF("seq")
    replayer = StreamReplayer("seq", [3000, 6000], live_messages=df)
    file_stats = []
    while replayer.deliver():
        pass

    def collect_file_stats(batch_df, _):
        file_stats.extend(
            batch_df.groupBy("file_path")
            .agg(F.min("seq"), F.max("seq"), F.count("*"))
            .collect()
        )

    stream_df = replayer.stream("live_messages").select("_metadata.file_path", "seq")
    stream_df.writeStream.trigger(availableNow=True).foreachBatch(
        collect_file_stats
    ).start().awaitTermination()
    assert sum(count for *_, count in file_stats) == 9000
    assert all(
        last - first + 1 == count and first // 3000 == last // 3000
        for _, first, last, count in file_stats
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: fold_before(
            df, SERIES_KEY, time_block_id(60), result=total("volume")
        ),
        lambda df: with_range_aggregates(
            df, SERIES_KEY, 60, result=trailing_frame(F.sum("volume"), 600)
        ),
    ],
    ids=["fold", "nearby"],
)
def test_single_long_series_is_distributed_across_tasks(spark, operator):
    with configured(spark, LARGE_DATA_CONF):
        by_partition = operator(generate_arrivals(spark, "id")).groupBy(
            F.spark_partition_id()
        )
        assert (
            max(
                count
                for *_, count in by_partition.agg(
                    F.sum("result"), F.count("*")
                ).collect()
            )
            < 120_000 / 10
        )


@pytest.mark.parametrize(
    "plan", [bars.hourly_feature_bars, bars.longer_interval_bars, research.max_drawdown]
)
def test_batch_plans_avoid_python_udfs_and_forced_broadcasts(spark, recorded, plan):
    with configured(spark, LARGE_DATA_CONF):
        physical_plan = executed_plan(plan(spark, recorded))
    assert not re.search(
        "Python|Pandas|Broadcast|Cartesian|SinglePartition", physical_plan
    )
    assert "ReusedExchange" in physical_plan


def test_additional_intervals_add_no_shuffles(spark, recorded):
    with configured(spark, LARGE_DATA_CONF):
        single_interval_plan = executed_plan(bars.hourly_feature_bars(spark, recorded))
        multi_interval_plan = executed_plan(bars.longer_interval_bars(spark, recorded))
    assert single_interval_plan.count("+- Exchange") == multi_interval_plan.count(
        "+- Exchange"
    )


@pytest.mark.parametrize(
    "plan", [ingest.decode_live, ingest.decode_history, audits.approx_feed_latency]
)
def test_payloads_are_parsed_by_one_operator(spark, recorded, plan):
    operators = executed_plan(plan(spark, recorded)).splitlines()
    assert sum("from_json" in operator for operator in operators) == 1


@pytest.mark.parametrize(
    "plan, columns",
    [
        (audits.heavy_channels, {"market", "channel"}),
        (audits.audit_bar_gaps, {"market", "symbol", "timestamp"}),
        (
            audits.audit_price_spikes,
            {"market", "symbol", "timestamp", "seq", "pos", "cl"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, recorded, plan, columns):
    schemas = re.findall(
        "ReadSchema: struct<(.*)>", executed_plan(plan(spark, recorded))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns
