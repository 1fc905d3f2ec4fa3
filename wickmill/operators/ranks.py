"""Exact ranks within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickmill.operators.joins import lookup_join
from wickmill.operators.ordered import fold_before, total, with_quantile_block
from wickmill.scratch import materialize

# Maximum group size to sort in a single task.
MAX_GROUP_ROWS = 100_000


def has_large_group(
    df: DataFrame, keys: Sequence[str], limit: int = MAX_GROUP_ROWS
) -> bool:
    """Return whether any key has more than ``limit`` rows. Reads only the keys and pre-aggregates before the shuffle."""
    return (df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0) > limit


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], split_groups: bool, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, using a join if ``split_groups`` is set and a window otherwise."""
    if split_groups:
        return lookup_join(
            df,
            df.groupBy(*keys).agg(
                *(value.alias(name) for name, value in aggregates.items())
            ),
            keys,
        )
    return df.withColumns(
        {
            name: value.over(Window.partitionBy(*keys))
            for name, value in aggregates.items()
        }
    )


def with_ranks(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], split_groups: bool
) -> DataFrame:
    """Add counts of the group's rows with a smaller (``<column>_below``) and smaller or equal (``<column>_up_to``) value.

    ``columns`` must not contain nulls. Groups known to be small need one shuffle for all columns. With ``split_groups``,
    rows are first counted per value and the counts accumulated over value ranges, so no task processes a whole group.
    """
    for column in columns:
        below_column = f"{column}_below"
        up_to_column = f"{column}_up_to"
        if split_groups:
            df = materialize(df)
            value_counts = (
                with_quantile_block(df, column, "value_block")
                .groupBy(*keys, "value_block", column)
                .count()
            )
            cumulative_counts = fold_before(
                value_counts,
                keys,
                F.col("value_block"),
                [column],
                **{below_column: total("count")},
            )
            ranks = cumulative_counts.select(
                *keys,
                column,
                below_column,
                (F.col(below_column) + F.col("count")).alias(up_to_column),
            )
            df = lookup_join(df, ranks, [*keys, column])
        else:
            window = Window.partitionBy(*keys).orderBy(column)
            df = df.withColumns(
                {
                    below_column: F.rank().over(window).cast("long") - 1,
                    up_to_column: F.count("*").over(window),
                }
            )
    return df
