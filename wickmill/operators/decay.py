"""Evaluate the recurrence ``level = decay * level + value`` over a series without collecting it into one task.

The recurrence is linear: a block of ``n`` values multiplies its initial level by ``decay ** n`` and adds
its own contribution. Blocks are therefore summarised in parallel, and only the summaries (one per
thousand rows) are scanned sequentially per series. Each block is then evaluated from its initial level.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def level_after(values: Column, decay: Column | float) -> Column:
    """Apply the recurrence to an array of values, starting from zero, and return the final level."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc * decay + x)


def starting_levels(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the initial ``levels`` (one per decay) and an ``is_first`` flag for each key and ``block``.

    Each summary has the block's ``length`` and three equal-sized arrays: ``decays``, ``adds`` (the block's final
    levels when starting from zero) and ``seeds`` (the initial levels to use if it is the key's first block).
    """

    def append_next_levels(acc: Column, block: Column) -> Column:
        previous = F.element_at(acc, -1)
        decayed = F.zip_with(
            previous,
            block["decays"],
            lambda level, decay: level * F.pow(decay, block["length"]),
        )
        return F.array_append(
            acc,
            F.zip_with(
                decayed, block["adds"], lambda level, increment: level + increment
            ),
        )

    blocks = F.sort_array(
        F.collect_list(F.struct("block", "length", "decays", "adds", "seeds"))
    )
    levels = F.aggregate(
        "blocks",
        F.array(F.get("blocks", 0)["seeds"]).cast("array<array<double>>"),
        append_next_levels,
    )
    return (
        summaries.groupBy(*keys)
        .agg(blocks.alias("blocks"))
        .select(
            *keys,
            F.col("blocks.block").alias("block"),
            F.slice(levels, 1, F.array_size("blocks")).alias("levels")
        )
        .select(
            *keys,
            F.posexplode(F.arrays_zip("block", "levels")).alias("position", "start")
        )
        .select(*keys, "start.*", (F.col("position") == 0).alias("is_first"))
    )


def running_levels(
    values: np.ndarray, decays: np.ndarray, initial_levels: np.ndarray
) -> np.ndarray:
    """Return one row per decay, holding its initial level followed by the level after each value.

    Runs within a task as a prefix scan. Each pass doubles the number of values included in a level,
    so a block takes about ten vectorized steps.
    """
    levels = np.column_stack([initial_levels, np.tile(values, (len(decays), 1))])
    stride = 1
    while stride < levels.shape[1]:
        levels[:, stride:] += decays[:, None] ** stride * levels[:, :-stride]
        stride *= 2
    return levels
