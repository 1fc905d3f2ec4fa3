"""Sharding by best-fit-decreasing bin packing (Johnson, 1974), with identical texts as indivisible groups.

Groups are assigned, largest first, to the shard with the least free space that still fits them. This looks
sequential, but groups of the same size are interchangeable, and the shard that takes one remains the best fit until
it is full. The packing can therefore be planned on a histogram of group sizes, whose length grows only roughly as the
square root of the corpus size, with exactly the same result as packing group by group. Spark then sorts the rows into
the same order, and a row's rank determines its shard and slot. Texts are read once and never shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickmill.llm.balanced_tree import BalancedTree
from wickmill.llm.batches import lengths_to_offsets
from wickmill.llm.documents import pack_documents, text_bytes, text_or_empty, hash128
from wickmill.operators.joins import lookup_join
from wickmill.scratch import materialize, temporary_table

ROW_OVERHEAD = 8
# Number of low bits of ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_BITS = 33


class SizeClass(NamedTuple):
    """A histogram bucket: the number of ``groups`` that each total ``size`` bytes across ``copies`` rows."""

    size: int
    copies: int
    groups: int


def pack_best_fit(
    size_classes: Iterable[SizeClass], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(shard, row_count)`` runs for classes in descending size order. An oversized group gets its own shard."""
    free_space_tree, num_shards = BalancedTree(), 0
    for size, copies, num_groups in size_classes:
        while num_groups:
            free_bytes, shard = free_space_tree.pop_ceiling((size,)) or (
                max(capacity, size),
                num_shards,
            )
            num_placed = min(num_groups, free_bytes // size)
            free_space_tree.add((free_bytes - num_placed * size, shard))
            num_groups = num_groups - num_placed
            num_shards = max(num_shards, shard + 1)
            yield shard, num_placed * copies


def find_tight_capacity(size_classes: list[SizeClass], shards: int) -> int:
    """Find a capacity that needs at most ``shards`` shards, where one byte less would need more.

    Follows Coffman, Garey and Johnson (1978). The search starts from the average shard size, excluding groups that
    are themselves larger than that average.
    """
    remaining_bytes = sum(size * num_groups for size, _, num_groups in size_classes)
    remaining_shards = shards
    for size in (
        size
        for size_class in size_classes
        for size in repeat(size_class.size, size_class.groups)
    ):
        if size * remaining_shards <= remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size
        remaining_shards = remaining_shards - 1

    def is_feasible(capacity: int) -> bool:
        return all(shard < shards for shard, _ in pack_best_fit(size_classes, capacity))

    lower_bound = -(-remaining_bytes // remaining_shards) - 1
    step = 1
    while not is_feasible(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > 1:
        step //= 2
        lower_bound += 0 if is_feasible(lower_bound + step) else step
    return lower_bound + 1


def _sort_for_packing(docs: DataFrame) -> DataFrame:
    """Return one metadata row per document, with ``serial`` increasing in packing order. Groups may span partitions."""
    metadata = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text_bytes()).cast("long") + ROW_OVERHEAD).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        *hash128(text_or_empty()),
        F.monotonically_increasing_id().alias("serial"),
    )
    with temporary_table(metadata) as rows:
        groups = rows.groupBy("high", "low").agg(
            F.sum("size").alias("group_size"), F.count("*").alias("copies")
        )
        sort_keys = [
            F.desc("group_size"),
            F.desc("copies"),
            "high",
            "low",
            "doc_id",
            "serial",
        ]
        sorted_rows = (
            lookup_join(rows, groups, ["high", "low"])
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        return materialize(
            sorted_rows.withColumn("serial", F.monotonically_increasing_id())
        )


def _shard_assignment(
    sorted_rows: DataFrame, runs: Iterable[tuple[int, int]]
) -> Column:
    """Return each sorted row's ``shard`` and ``slot``. Only the runs and one offset per partition are broadcast."""
    row_counts = dict(
        sorted_rows.groupBy(F.shiftright("serial", _ROW_BITS)).count().collect()
    )
    partition_offsets = lengths_to_offsets(
        [
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ]
    )
    plan, next_slot, rank = [], {}, 0
    for shard, length in runs:
        plan.append((rank, shard, next_slot.get(shard, 0)))
        next_slot[shard], rank = next_slot.get(shard, 0) + length, rank + length
    broadcast_plan = sorted_rows.sparkSession.sparkContext.broadcast(
        (partition_offsets, *np.array(plan, np.int64).reshape(-1, 3).T)
    )

    @F.arrow_udf("shard int, slot long")
    def assign_udf(serials: pa.Array) -> pa.Array:
        offsets, first_ranks, shards, first_slots = broadcast_plan.value
        partitions, row_idx = np.divmod(serials.to_numpy(), 1 << _ROW_BITS)
        ranks = offsets[partitions] + row_idx
        run_idx = np.searchsorted(first_ranks, ranks, "right") - 1
        slots = first_slots[run_idx] + ranks - first_ranks[run_idx]
        return pa.StructArray.from_arrays(
            [shards[run_idx].astype(np.int32), slots], ["shard", "slot"]
        )

    return assign_udf("serial")


def assign_shards(
    docs: DataFrame, capacity: int | None = None, shards: int | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` (UTF-8 bytes plus 8), ``text_crc32``, ``shard``, ``slot`` and ``doc`` key.

    Pass either a ``capacity`` in bytes, to use as few shards as best fit allows, or a number of ``shards``, to balance
    their sizes as evenly as the groups allow. Identical texts, however many, share a shard and take consecutive slots
    ordered by ``doc_id``. Slots are contiguous from 0, and each duplicate row gets its own slot. Null texts are grouped
    with empty ones. Ties between equally full shards go to the lowest shard number, and the result does not depend
    on the order or partitioning of the input. With fewer groups than shards, the last shards stay empty.
    """
    if (capacity is None) == (shards is None) or (
        shards if capacity is None else capacity
    ) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    sorted_rows = _sort_for_packing(docs)
    histogram = (
        sorted_rows.groupBy("group_size", "copies")
        .agg(F.expr("count(*) DIV copies"))
        .toArrow()
    )
    size_classes = sorted(map(SizeClass, *histogram.to_pydict().values()), reverse=True)
    runs = pack_best_fit(
        size_classes, capacity or find_tight_capacity(size_classes, shards)
    )
    doc_key = F.struct(
        F.col("doc_id").alias("id"), F.col("high").alias("content")
    ).alias("doc")
    return sorted_rows.withColumn("place", _shard_assignment(sorted_rows, runs)).select(
        "doc_id", "size", "text_crc32", "place.*", doc_key
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, whose files hold each ``row`` in ``slot`` order.

    Rows with the same id and text take consecutive slots in arbitrary order.
    """
    first_slots = assignment.groupBy("doc", "shard").agg(F.min("slot").alias("slot"))
    assigned_rows = lookup_join(pack_documents(docs), first_slots, ["doc"]).select(
        "shard", "slot", "row"
    )
    duplicate_idx = (
        F.row_number().over(Window.partitionBy("shard", "slot").orderBy("slot")) - 1
    )
    partitioned_rows = assigned_rows.repartitionByRange("shard", "slot").withColumn(
        "slot", F.col("slot") + duplicate_idx
    )
    partitioned_rows.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
