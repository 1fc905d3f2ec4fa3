"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key lookup table to ``df``, whose join keys may be heavily skewed.

    Spark broadcasts ``lookup_df`` if it is below the broadcast threshold. It overestimates the size of aggregates,
    so materialize those that are usually tiny: with accurate size statistics, ``df`` is not shuffled at all.

    Above the threshold, adaptive query execution splits a hot key across tasks, but only if both sides come
    directly from a shuffle and no downstream operator relies on the join's partitioning. An aggregate on the same
    keys, before or after the join, would prevent that. Adding a hash of the keys to the join keys gives the join
    its own partitioning and a cheap sort prefix.
    """
    key_hash = F.xxhash64(*keys)
    joined = df.withColumn("_digest", key_hash).join(
        lookup_df.withColumn("_digest", key_hash), ["_digest", *keys], how
    )
    return joined.drop("_digest")


def broadcast_if_small(
    df: DataFrame, row_bytes: Column | int, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its rows total at most ``max_bytes``; else return it as is."""
    total_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= max_bytes else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
