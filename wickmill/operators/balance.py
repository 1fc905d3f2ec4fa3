"""Greedy load balancing: assign items to the least-loaded worker, heaviest first (LPT scheduling; Graham, 1969).

The algorithm is sequential, but items of equal weight are interchangeable, as are workers with equal load. It therefore
runs on the weight histogram and assigns whole ranges of items to ranges of workers. Integer weights that sum to
``n`` have fewer than ``sqrt(2n)`` distinct values, and the items themselves are never collected into a single task.
"""

import heapq
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.operators.ordered import BLOCK_ROWS, fold_before, total, explode_range

_ASSIGNMENT_COLUMNS = ("_weight", "_first_rank", "_last_rank", "_first_worker")


def plan_assignments(
    histogram: Iterable[tuple[int, int]], num_workers: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (weight, first rank, last rank, first worker) assignments from (weight, item count) pairs.

    Ranks index the items of one weight. Each weight splits at most one range of equally loaded workers.
    """
    worker_ranges = [(0, 1, num_workers)]
    for weight, item_count in sorted(histogram, reverse=True):
        rank = 0
        while rank < item_count:
            load, first_worker, range_size = heapq.heappop(worker_ranges)
            num_assigned = min(range_size, item_count - rank)
            yield weight, rank, rank + num_assigned - 1, first_worker
            heapq.heappush(worker_ranges, (load + weight, first_worker, num_assigned))
            if num_assigned < range_size:
                heapq.heappush(
                    worker_ranges,
                    (load, first_worker + num_assigned, range_size - num_assigned),
                )
            rank += num_assigned


def assign_workers(
    items_df: DataFrame,
    pool_col: str,
    item_col: str,
    weight_col: str,
    num_workers_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the worker assigned to each distinct item in a pool, from 1 to the pool's worker count.

    A worker's load, minus any one of its positive-weight items, is at most the pool's minimum load. Items with a
    non-positive weight are distributed by hash. The result does not depend on row order. The input is read several times.
    """

    def plan_pool(histogram_pdf: pd.DataFrame) -> pd.DataFrame:
        weight_counts = zip(
            histogram_pdf[weight_col].tolist(), histogram_pdf["count"].tolist()
        )
        plan_pdf = pd.DataFrame(
            plan_assignments(
                weight_counts, int(histogram_pdf[num_workers_col].iloc[0])
            ),
            columns=_ASSIGNMENT_COLUMNS,
        )
        return plan_pdf.assign(**{pool_col: histogram_pdf[pool_col].iloc[0]})

    weighted_df = items_df.where(F.col(weight_col) > 0).withColumn(
        "_lot", F.pmod(F.xxhash64(item_col), BLOCK_ROWS)
    )
    schema = ", ".join(
        [
            *(f"{column} long" for column in _ASSIGNMENT_COLUMNS),
            items_df.select(pool_col).schema.toDDL(),
        ]
    )
    plan_df = (
        weighted_df.groupBy(pool_col, num_workers_col, weight_col)
        .count()
        .groupBy(pool_col)
        .applyInPandas(plan_pool, schema)
    )
    assignments_df = explode_range(
        plan_df, "_rank", F.col("_first_rank"), F.col("_last_rank"), 1
    ).selectExpr(
        pool_col,
        f"_weight AS {weight_col}",
        "_rank",
        f"int(_first_worker + _rank - _first_rank) AS {output_col}",
    )
    ranked_df = fold_before(
        weighted_df,
        [pool_col, weight_col],
        F.col("_lot"),
        [item_col],
        _rank=total(F.lit(1)),
    )
    hashed_worker = (F.pmod(F.xxhash64(item_col), F.col(num_workers_col)) + 1).cast(
        "int"
    )
    unweighted_df = items_df.where(F.col(weight_col) <= 0).withColumn(
        output_col, hashed_worker
    )
    return (
        ranked_df.join(assignments_df, [pool_col, weight_col, "_rank"])
        .select(*items_df.columns, output_col)
        .union(unweighted_df)
    )
