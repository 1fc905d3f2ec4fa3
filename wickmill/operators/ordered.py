"""Ordered per-key computations that never collect all of a key's rows into one task.

A window partitioned only by series sorts the whole series in a single task. Here each key's rows are split
into blocks along the sort order, and windows are partitioned by key and block:

* ``fold_before`` and ``fold_after`` handle unbounded frames. Each block is reduced to a partial aggregate,
  the partial aggregates are accumulated, and each block is seeded with the result for the blocks before it.
* ``with_range_aggregates`` handles bounded frames. Rows near a block boundary are replicated to the adjacent block.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickmill.functions.epochs import floor_div
from wickmill.operators.joins import union_all

BLOCK_ROWS = 1024


class Fold(NamedTuple):
    """An aggregate of ``value`` that can also merge its own partial results.

    Nulls are ignored, and ``of_nothing`` is the result for empty input.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    of_nothing: int | None = None


def total(value: Column | str) -> Fold:
    """Return a sum fold that yields 0 for empty input."""
    return Fold(F.sum, value, 0)


def max_fold(value: Column | str) -> Fold:
    """Return a maximum fold. For a struct whose first field is the sort key, it selects the latest row."""
    return Fold(F.max, value)


def min_fold(value: Column | str) -> Fold:
    """Return a minimum fold."""
    return Fold(F.min, value)


def time_block_id(step: int, column: str = "timestamp") -> Column:
    """Return a block ID such that a series with one row every ``step`` has ``BLOCK_ROWS`` rows per block."""
    return floor_div(column, step * BLOCK_ROWS)


def compute_range_boundaries(
    rows: DataFrame, column: str, num_ranges: int
) -> list[float]:
    """Return up to ``num_ranges - 1`` boundaries that split a column into ranges with roughly equal row counts."""
    probabilities = [index / num_ranges for index in range(1, num_ranges)]
    return (
        sorted(set(rows.approxQuantile(column, probabilities, 0.1 / num_ranges)))
        if probabilities
        else []
    )


def with_range_id(
    rows: DataFrame, column: str, boundaries: Sequence[float], output_column: str
) -> DataFrame:
    """Add the index of the range containing each value of ``column``. Equal values always share a range."""
    if not boundaries:
        return rows.withColumn(output_column, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=column,
        outputCol=output_column,
    )
    return bucketizer.transform(rows).withColumn(
        output_column, F.col(output_column).cast("int")
    )


def with_quantile_block(
    rows: DataFrame, column: str, output_column: str, tiebreaker: Column | None = None
) -> DataFrame:
    """Add a block ID for a column whose distribution, unlike time, is unknown, such as an arrival sequence number.

    The column is split at approximate quantiles into ranges that each hold a quarter of an average task's rows.
    Any value more frequent than that becomes a boundary, and its rows are split further by ``tiebreaker``.
    """
    boundaries = compute_range_boundaries(
        rows,
        column,
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    bucketed = with_range_id(rows, column, boundaries, output_column)
    if tiebreaker is None or not boundaries:
        return bucketed
    is_boundary = F.expr(
        f"double({column}) IN ({', '.join(f'{boundary!r}D' for boundary in boundaries)})"
    )
    tie_key = F.when(is_boundary, F.array(column, tiebreaker))
    return bucketed.withColumn(
        output_column,
        F.struct(
            F.col(output_column),
            (~is_boundary).alias("after_cut"),
            tie_key.alias("tie"),
        ),
    )


def fold_before(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str] = ("timestamp",),
    **folds: Fold,
) -> DataFrame:
    """Add each fold as a running aggregate over the key's preceding rows, excluding the current row.

    ``order`` must be unique within a key, and ``block`` must be non-decreasing in ``order``.
    """
    return _with_running_aggregates(rows, keys, block, order, folds, F.asc)


def fold_after(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str] = ("timestamp",),
    **folds: Fold,
) -> DataFrame:
    """Like ``fold_before``, but aggregate over the following rows."""
    return _with_running_aggregates(rows, keys, block, order, folds, F.desc)


def _with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    folds: dict[str, Fold],
    direction: Callable[[str], Column],
) -> DataFrame:
    """Add running aggregates, prepending a seed row to each block's window to avoid a join."""
    values = {
        name: F.col(fold.value) if isinstance(fold.value, str) else fold.value
        for name, fold in folds.items()
    }
    block_rows = rows.withColumns({"_block": block, "_is_row": F.lit(True), **values})
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    cross_block_window = preceding_frame.partitionBy(*keys).orderBy(direction("_block"))
    in_block_window = preceding_frame.partitionBy(*reversed(keys), "_block").orderBy(
        "_is_row", *map(direction, order)
    )
    seed_rows = (
        block_rows.groupBy(*keys, "_block")
        .agg(*(fold.aggregate(name).alias(name) for name, fold in folds.items()))
        .withColumns(
            {
                name: fold.aggregate(name).over(cross_block_window)
                for name, fold in folds.items()
            }
        )
        .withColumn("_is_row", F.lit(False))
    )
    results = {
        name: F.coalesce(
            fold.aggregate(name).over(in_block_window), F.lit(fold.of_nothing)
        )
        for name, fold in folds.items()
    }
    return (
        union_all([block_rows, seed_rows])
        .withColumns(results)
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def filter_overlapping(
    rows: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    step: int,
) -> DataFrame:
    """Keep rows whose range [``start_column``, ``end_column``] overlaps any [``span_start``, ``span_end``] of their key.

    Bounds are inclusive, null bounds never match, and ranges usually start at least ``step`` apart. A sweep line
    avoids a range join: each row only needs the maximum end of the spans that start at or before its own end.
    """
    probes = rows.withColumns({"_at": F.col(end_column), "_is_probe": F.lit(True)})
    span_events = spans.selectExpr(
        *keys, "span_start AS _at", "span_end AS _end", "false AS _is_probe"
    )
    events = union_all([probes, span_events]).filter("_at IS NOT NULL")
    with_max_end = fold_before(
        events,
        keys,
        time_block_id(step, "_at"),
        ["_at", "_is_probe"],
        _reach=max_fold("_end"),
    )
    return with_max_end.filter(
        F.col("_is_probe") & (F.col("_reach") >= F.col(start_column))
    ).select(*rows.columns)


class RangeFrame(NamedTuple):
    """An aggregate over a range frame from offset ``start`` to ``end``, inclusive, relative to the current row."""

    aggregate: Column
    start: int
    end: int


def value_at(value: Column | str, offset: int) -> RangeFrame:
    """Return a frame that yields the value exactly ``offset`` from the current row, or null if there is no such row."""
    return RangeFrame(F.max(value), offset, offset)


def trailing_frame(aggregate: Column, length: int) -> RangeFrame:
    """Return a frame that aggregates the current row and the rows less than ``length`` before it."""
    return RangeFrame(aggregate, 1 - length, 0)


def with_range_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    step: int,
    order: str = "timestamp",
    **frames: RangeFrame,
) -> DataFrame:
    """Add aggregates over range frames on the ``order`` column, where ``step`` is the typical spacing between rows."""
    lookback = max(0, *(-frame.start for frame in frames.values()))
    lookahead = max(0, *(frame.end for frame in frames.values()))
    block_width = max(step * BLOCK_ROWS, lookback + lookahead)
    target_blocks = F.sequence(
        floor_div(f"{order} - {lookahead}", block_width),
        floor_div(f"{order} + {lookback}", block_width),
    )
    window = Window.partitionBy(*reversed(keys), "_block").orderBy(order)
    results = {
        name: value.over(window.rangeBetween(start, end))
        for name, (value, start, end) in frames.items()
    }
    return (
        rows.withColumn("_block", F.explode(target_blocks))
        .withColumns(results)
        .filter(F.col("_block") == floor_div(order, block_width))
        .drop("_block")
    )


def explode_range(
    rows: DataFrame, output_column: str, start: Column, end: Column, step: int
) -> DataFrame:
    """Repeat each row for every ``step`` from ``start`` to ``end``, inclusive. Long ranges are repartitioned by block."""
    block_width = step * BLOCK_ROWS
    block_start = F.col("_block_start")
    return (
        rows.withColumn(
            "_block_start", F.explode(F.sequence(start, end, F.lit(block_width)))
        )
        .repartition(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            block_start,
            *rows.columns,
        )
        .withColumn(
            output_column,
            F.explode(
                F.sequence(
                    block_start,
                    F.least(block_start + block_width - step, end),
                    F.lit(step),
                )
            ),
        )
        .drop("_block_start")
    )


def collect_blocks(
    rows: DataFrame, keys: Sequence[str], block: Column, value: Column
) -> DataFrame:
    """Return one row per key and ``block``, with ``timestamps`` and ``values`` arrays sorted by time."""
    entries = F.sort_array(F.collect_list(F.struct("timestamp", value.alias("value"))))
    return (
        rows.groupBy(*keys, block.alias("block"))
        .agg(entries.alias("entries"))
        .selectExpr(
            *keys, "block", "entries.timestamp AS timestamps", "entries.value AS values"
        )
    )
