"""Test the operators that split large groups against equivalent single-task computations."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows
from wickmill.analytics import correlation, cross_section
from wickmill.analytics.trading import first_below
from wickmill.analytics.volatility import exponentially_weighted
from wickmill.operators import ordered
from wickmill.operators.components import find_component_roots
from wickmill.operators.decay import running_levels
from wickmill.operators.ranks import has_large_group
from wickmill.plans import research_sql
from wickmill.plans.inputs import read_hourly_bars
from wickmill.schemas import BAR_MEASURES


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    group_sizes = {"hot": 600, "sparse": 12, "single": 1, None: 20}
    records = [
        (key, timestamp, rng.choice([None, rng.randint(-50, 50)]))
        for key, size in group_sizes.items()
        for timestamp in rng.sample(range(-3000, 3000), size)
    ]
    return spark.createDataFrame(records, "key string, timestamp long, value long")


@pytest.mark.parametrize("span", [1, 37, 10**6])
@pytest.mark.parametrize(
    "fold, direction", [(ordered.fold_before, F.asc), (ordered.fold_after, F.desc)]
)
def test_folds_match_unbounded_window(rows, fold, direction, span):
    folds = {
        "sum": ordered.total("value"),
        "max": ordered.max_fold("value"),
        "min": ordered.min_fold("value"),
    }
    window = (
        Window.partitionBy("key")
        .orderBy(direction("timestamp"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = rows.select(
        "*",
        F.zeroifnull(F.sum("value").over(window)),
        F.max("value").over(window),
        F.min("value").over(window),
    )
    assert_same_rows(
        fold(rows, ["key"], F.floor(F.col("timestamp") / span), **folds), expected
    )


@pytest.mark.parametrize("start, end", [(-90, 0), (-7, -7), (40, 2500), (-1500, 1500)])
def test_range_aggregates_match_range_window(rows, start, end):
    window = Window.partitionBy("key").orderBy("timestamp").rangeBetween(start, end)
    actual = ordered.with_range_aggregates(
        rows, ["key"], 1, sum=ordered.RangeFrame(F.sum("value"), start, end)
    )
    assert_same_rows(actual, rows.select("*", F.sum("value").over(window)))


@pytest.mark.parametrize("count", [1, ordered.BLOCK_ROWS, ordered.BLOCK_ROWS + 1, 5000])
def test_explode_range_emits_each_step_once(spark, count):
    steps = ordered.explode_range(
        spark.range(1), "step", F.lit(-30), F.lit(-30 + 10 * (count - 1)), 10
    )
    assert sorted(row.step for row in steps.collect()) == list(
        range(-30, -30 + 10 * count, 10)
    )


def test_quantile_blocks_are_balanced_and_ordered_for_skewed_values(spark):
    df = spark.range(20_000).selectExpr("id * id * id * id - 5 AS seq")
    blocked_df = ordered.with_quantile_block(df, "seq", "block")
    blocks = sorted(
        blocked_df.groupBy("block")
        .agg(F.min("seq"), F.max("seq"), F.count("*"))
        .collect()
    )
    assert max(size for *_, size in blocks) < 20_000 / 20
    assert all(earlier[2] < later[1] for earlier, later in zip(blocks, blocks[1:]))


def test_hot_value_is_split_into_ordered_blocks(spark):
    df = spark.range(20_000).selectExpr(
        "id", "if(id BETWEEN 5000 AND 15000, 5000, id) AS seq"
    )
    blocked_df = ordered.with_quantile_block(df, "seq", "block", F.expr("id div 500"))
    blocks = (
        blocked_df.groupBy("block")
        .agg(F.min("id"), F.max("id"), F.count("*"))
        .orderBy("block")
        .collect()
    )
    assert max(size for *_, size in blocks) < 20_000 / 20
    assert all(earlier[2] < later[1] for earlier, later in zip(blocks, blocks[1:]))


def test_large_groups_are_detected(rows):
    assert has_large_group(rows, ["key"], limit=599)
    assert not has_large_group(rows, ["key"], limit=600)


def test_split_ranks_match_window_ranks(spark, awkward):
    hourly = read_hourly_bars(spark, awkward, *BAR_MEASURES)
    assert_matches_sql(
        cross_section.return_ranks(hourly, split=True),
        awkward,
        research_sql.CROSS_SECTION_RANKS,
    )
    correlations = cross_section.information_coefficients(hourly, split=True)
    assert_matches_sql(correlations, awkward, research_sql.MEASURE_RANK_CORRELATION)


@pytest.mark.parametrize("size", [1, 3])
def test_correlations_are_independent_of_tile_size(spark, awkward, size):
    hourly = read_hourly_bars(spark, awkward, "op", "cl")
    assert_matches_sql(
        correlation.top_correlated_peers(hourly, tile_series=size),
        awkward,
        research_sql.CORRELATED_PEERS,
    )
    assert_matches_sql(
        correlation.cluster_by_correlation(hourly, tile_series=size),
        awkward,
        research_sql.CORRELATION_CLUSTERS,
    )


def hourly_returns(spark, **returns_by_symbol):
    rows = [
        ("spot", symbol, 3600 * hour, 1.0, float(np.exp(value)))
        for symbol, returns in returns_by_symbol.items()
        for hour, value in enumerate(returns)
        if not np.isnan(value)
    ]
    return spark.createDataFrame(
        rows, "market string, symbol string, timestamp long, op double, cl double"
    )


@pytest.mark.parametrize("deviation", [1e-7, 1e-9])
def test_correlation_is_accurate_for_near_constant_returns_and_skips_constant_returns(
    spark, deviation
):
    common, idiosyncratic = np.random.default_rng(1).normal(0, deviation, (2, 1500))
    earlier_returns = np.linspace(-0.2, 0.3, 900)
    missing = np.full(900, np.nan)
    hourly = hourly_returns(
        spark,
        A=np.append(missing, 0.01 + common),
        B=np.append(earlier_returns, 0.01 + common + idiosyncratic / 3),
        C=np.append(earlier_returns[::-1], np.full(1500, 0.01)),
    )
    returns = hourly.selectExpr("symbol", "timestamp", "ln(cl / op) AS r").toPandas()
    overlap = returns.pivot(index="timestamp", columns="symbol", values="r").dropna()
    [peer] = correlation.top_correlated_peers(hourly).where("symbol = 'A'").collect()
    assert (peer.peer_symbol, peer.shared_hours) == ("B", 1500)
    assert peer.correlation == pytest.approx(
        np.corrcoef(overlap.A, overlap.B)[0, 1], abs=1e-9
    )
    assert_same_rows(
        correlation.cluster_by_correlation(hourly).select("symbol", "cluster_symbol"),
        zip("ABC", "AAC"),
    )


def test_large_market_correlation_is_distributed_across_tasks(spark):
    hourly = spark.range(24_000).selectExpr(
        "'spot' market",
        "string(id % 1000) symbol",
        "id div 1000 * 3600 timestamp",
        "1D op",
        "2 + sin(id) cl",
    )
    tiles = correlation._map_tiles(
        correlation._pack_returns(hourly),
        lambda tile: [pd.DataFrame({"pairs": [tile.correlation.size]})],
        "pairs long",
        correlation.SERIES_PER_TILE,
    )
    assert (
        max(
            pairs
            for _, pairs in tiles.groupBy(F.spark_partition_id()).sum("pairs").collect()
        )
        < 1000**2 / 3
    )


def test_first_below_matches_linear_scan():
    rng = np.random.default_rng(2)
    for length in (1, 2, 3, 8, 9, 100):
        values, starts, limits = (
            rng.integers(0, 50, length),
            rng.integers(0, length + 1, 300),
            rng.integers(0, 50, 300),
        )
        expected = [
            next((i for i in range(start, length) if values[i] < limit), length)
            for start, limit in zip(starts, limits)
        ]
        assert first_below(values, starts, limits).tolist() == expected


def test_finds_component_roots_of_long_shuffled_chains(spark):
    vertices = random.Random(5).sample(range(300), 300)
    chains = [("a", vertices[:200]), ("a", vertices[200:]), ("b", vertices[150:250])]
    edges = [
        (scope, max(pair), min(pair))
        for scope, chain in chains
        for pair in zip(chain, chain[1:])
    ]
    roots = find_component_roots(
        spark.createDataFrame(2 * edges, "scope string, node long, parent long"),
        "scope",
    )
    assert_same_rows(
        roots,
        [
            (scope, node, min(chain))
            for scope, chain in chains
            for node in sorted(chain)[1:]
        ],
    )


def test_running_levels_match_recurrence():
    values = np.random.default_rng(0).normal(size=777)
    decays = np.array([0, 0.5, 0.999])
    level = np.array([1.0, 2, 3])
    expected = [level]
    for value in values:
        expected.append(decays * expected[-1] + value)
    np.testing.assert_allclose(
        running_levels(values, decays, level), np.transpose(expected), atol=1e-10
    )


def test_ewma_volatility_propagates_across_blocks(spark):
    returns = np.random.default_rng(1).normal(0, 0.01, 400)
    bars = [
        ("spot", "A", index**2, 1.0, float(np.exp(r)))
        for index, r in enumerate(returns)
    ]
    variances = [returns[0] ** 2]
    for r in returns[1:]:
        variances.append(0.94 * variances[-1] + 0.06 * r**2)
    bars = spark.createDataFrame(
        bars, "market string, symbol string, timestamp long, op double, cl double"
    )
    result = exponentially_weighted(bars, step=1).toPandas().sort_values("timestamp")
    np.testing.assert_allclose(result["volatility"], np.sqrt(variances), rtol=1e-9)
    np.testing.assert_allclose(
        result["shock"], [np.nan, *(returns[1:] / np.sqrt(variances[:-1]))], rtol=1e-9
    )
