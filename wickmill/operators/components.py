"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.operators.joins import lookup_join
from wickmill.scratch import IterationCheckpointer


def _min_parents(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*group_keys, "node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Repoint each edge to the minimum parent of its current parent, if there is one."""
    grandparents = _min_parents(edges, group_keys).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, [*group_keys, "parent"], "left")
    return joined.select(
        *group_keys, "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node and all of its parents to the minimum of those parents."""
    new_edges = lookup_join(
        edges, _min_parents(edges, group_keys), [*group_keys, "node"]
    ).select(
        *group_keys,
        F.explode(F.array("node", "parent")).alias("node"),
        F.col("least").alias("parent")
    )
    return new_edges.filter(F.col("node") != F.col("parent")).distinct()


def _is_star_forest(edges: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return whether every vertex that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        *group_keys, F.posexplode(F.array("node", "parent")).alias("end", "vertex")
    )
    is_non_leaf_child = (F.count("*") > 1) & (F.min("end") == 0)
    return (
        endpoints.groupBy(*group_keys, "vertex")
        .agg(is_non_leaf_child.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def find_component_roots(edges: DataFrame, *group_keys: str) -> DataFrame:
    """Set each node's ``parent`` to the minimum vertex of its connected component, within each ``group_keys`` group.

    Input edges must point from a ``node`` to a smaller ``parent``. Roots have no output row of their own.
    The number of iterations is logarithmic in the length of the longest path.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    edges = checkpointer.advance(edges.select(*group_keys, "node", "parent").distinct())
    while not _is_star_forest(edges, group_keys):
        edges = checkpointer.advance(
            _small_star(_large_star(edges, group_keys), group_keys)
        )
    return edges
