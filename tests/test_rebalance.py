"""Test load balancing of series across collectors."""

import heapq
import random
from collections import Counter

import pytest

from tests.support import assert_matches_sql, assert_same_rows
from wickmill.__main__ import main
from wickmill.operators.balance import plan_assignments, assign_workers
from wickmill.operators.settings import get_configured_intervals
from wickmill.plans import loading, loading_sql
from wickmill.schemas import SERIES_KEY
from wickmill.sources.tables import read_table


def greedy_worker_loads(weights, num_workers):
    """Return the sorted worker loads after assigning each item, heaviest first, to the least loaded worker."""
    loads = [0] * num_workers
    for weight in sorted(weights, reverse=True):
        heapq.heapreplace(loads, loads[0] + weight)
    return sorted(loads)


@pytest.mark.parametrize("seed", range(50))
def test_range_assignment_matches_per_item_greedy_assignment(seed):
    rng = random.Random(seed)
    weights = [int(rng.paretovariate(0.7)) for _ in range(rng.randrange(200))]
    num_workers = rng.randint(1, 30)
    loads, ranks = [0] * num_workers, set()
    for weight, first_rank, last_rank, worker in plan_assignments(
        Counter(weights).items(), num_workers
    ):
        for rank in range(first_rank, last_rank + 1):
            loads[worker - 1 + rank - first_rank] += weight
            ranks.add((weight, rank))
    assert sorted(loads) == greedy_worker_loads(weights, num_workers) and len(
        ranks
    ) == len(weights)


def test_assignment_handles_tied_weights_and_ignores_row_order(spark):
    weights = [0] * 50 + [7] * 3000 + list(range(1, 300)) + [10**6]
    pool_sizes = {"few": 3, "many": 4000}
    rows = [
        (pool, str(index), weight, pool_sizes[pool])
        for pool in pool_sizes
        for index, weight in enumerate(weights)
    ]
    schema = "pool string, item string, weight long, workers int"
    columns = ("pool", "item", "weight", "workers", "to")
    first, second = (
        assign_workers(spark.createDataFrame(data, schema), *columns).collect()
        for data in (rows, rows[::-1])
    )
    assert sorted(first) == sorted(second) and sorted(
        row[:4] for row in first
    ) == sorted(rows)
    for pool, num_workers in pool_sizes.items():
        loads = dict.fromkeys(range(1, num_workers + 1), 0)
        for row in first:
            loads[row.to if row.pool == pool else 1] += row.weight * (row.pool == pool)
        assert sorted(loads.values()) == greedy_worker_loads(weights, num_workers)


def test_loads_match_sql_and_no_single_reassignment_improves_balance(spark, data_dir):
    report = loading.rebalance_subscriptions(spark, data_dir)
    assert (
        assert_matches_sql(
            report.drop("collector", "collector_messages"),
            data_dir,
            loading_sql.SERIES_LOADS,
        )
        > 0
    )
    rows, totals = report.collect(), Counter()
    for row in rows:
        totals[row.market, row.collector] += row.messages
    for row in rows:
        min_load = min(
            totals[row.market, collector] for collector in range(1, row.collectors + 1)
        )
        assert (
            1 <= row.collector <= row.collectors
            and row.collector_messages == totals[row.market, row.collector]
        )
        assert row.messages == 0 or row.collector_messages - row.messages <= min_load


def test_output_settings_assign_each_series_to_one_collector(spark, awkward, folder):
    main(["rebalance", awkward, "--output", folder.path])
    before = get_configured_intervals(read_table(spark, awkward, "collector_runs"))
    after = get_configured_intervals(
        spark.read.parquet(f"{folder.path}/collectors"), "collector"
    )
    assert before.subtract(after.drop("collector")).isEmpty()
    assert_same_rows(
        after.select(*SERIES_KEY, "collector").distinct().drop("collector"),
        before.select(*SERIES_KEY).distinct(),
    )
