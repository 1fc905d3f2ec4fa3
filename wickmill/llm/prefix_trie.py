"""Build a trie of shared conversation prefixes to measure the savings from prefix caching or packed training.

Conversations are split into *blocks* of a fixed number of turns. A block is identified by the prefix digests at its
``entry`` and ``exit``, so a single aggregation merges all conversations that match through a whole block into a
*branch*. A branch without siblings is a chain whose turns map directly to nodes. Only branches that share an entry
are regrouped turn by turn to find where they diverge.

Subtree totals do not need a pass per depth. A node is *owned* by its member with the lowest id, and a conversation
owns its nodes from the depth at which it *forks* from all lower ids. Each total is then a sum over a node's members.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickmill.functions.epochs import floor_div
from wickmill.llm.documents import text_or_empty
from wickmill.operators.joins import lookup_join, union_all
from wickmill.operators.ordered import BLOCK_ROWS, Fold, fold_before, total
from wickmill.scratch import materialize, temporary_table

BLOCK_TURNS = 4
_HASH_HALVES = ("high", "low")
_IDS_PER_CHUNK = 1 << 10
_DIGESTS_PER_BATCH = 10_000
# Adds running aggregates over the preceding rows of each conversation. The first sort column must be an integer.
_ScanFn = Callable[..., DataFrame]


def _scan_with_window(
    rows: DataFrame, order: Sequence[str], **folds: Fold
) -> DataFrame:
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running = {
        name: fold.aggregate(fold.value).over(preceding) for name, fold in folds.items()
    }
    return rows.withColumns(
        {
            name: F.coalesce(running[name], F.lit(fold.of_nothing))
            for name, fold in folds.items()
        }
    )


def _scan_in_blocks(rows: DataFrame, order: Sequence[str], **folds: Fold) -> DataFrame:
    return fold_before(
        rows, ["conv_id"], floor_div(order[0], BLOCK_ROWS), order, **folds
    )


def _dispatch_by_length(
    turns: DataFrame, transform: Callable[[DataFrame, _ScanFn], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with a scan strategy chosen by conversation length. Both strategies give the same result.

    For conversations of up to ``BLOCK_ROWS`` turns, all scans share one shuffle. Longer ones are split across tasks.
    """
    turns = turns.filter("conv_id IS NOT NULL")
    is_long = (F.count("*") > BLOCK_ROWS).alias("_is_long")
    long_convs = materialize(turns.groupBy("conv_id").agg(is_long).filter("_is_long"))
    if long_convs.isEmpty():
        return transform(turns, _scan_with_window)
    flagged = lookup_join(turns, long_convs, ["conv_id"], "left")
    strategies = {"_is_long IS NULL": _scan_with_window, "_is_long": _scan_in_blocks}
    return union_all(
        transform(flagged.filter(condition).drop("_is_long"), scan)
        for condition, scan in strategies.items()
    )


def with_turn_position(turns: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add each turn's zero-based ``position`` in its conversation, by ``turn`` (nulls first), then ``tie_breakers``.

    Turns with a null ``conv_id`` are dropped.
    """
    return _dispatch_by_length(
        turns,
        lambda rows, scan: scan(
            rows, ["turn", *tie_breakers], position=total(F.lit(1))
        ),
    )


def _digest_struct(high: Column, low: Column) -> Column:
    return F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))


def _root() -> Column:
    return _digest_struct(F.lit(0), F.lit(0))


def _extend_prefix_digest(prefix: Column, turns: Column) -> Column:
    """Extend a prefix digest by XORing in the turn hashes, each of which includes the turn's position."""
    return _digest_struct(
        *(_xor_all(prefix[half], turns[half]) for half in _HASH_HALVES)
    )


def _xor_all(initial: Column, values: Column) -> Column:
    return F.aggregate(values, initial, lambda acc, value: acc.bitwiseXOR(value))


def _total_bytes(turns: Column) -> Column:
    return F.aggregate(
        turns["bytes"], F.lit(0).cast("long"), lambda acc, size: acc + size
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    role = text_or_empty("role")
    text = text_or_empty()
    hashes = [
        F.xxhash64(F.lit(seed), role, text).alias(half)
        for seed, half in enumerate(_HASH_HALVES)
    ]
    ids = turns["conv_id"].cast("long"), turns["turn"].cast("long")
    return turns.select(*ids, *hashes, F.octet_length(text).alias("bytes")).filter(
        "conv_id IS NOT NULL"
    )


def _blocks(hashed: DataFrame, scan: _ScanFn, block_turns: int) -> DataFrame:
    """Split each conversation into blocks. ``reach`` is the depth at a block's exit, plus one if more turns follow."""
    numbered = scan(hashed, ["turn", *_HASH_HALVES], position=total(F.lit(1)))
    block = F.expr(f"position div {block_turns}")
    # Also emit a block's first turn to the previous block, to signal that the conversation continues.
    is_first = (F.col("position") % block_turns == 0) & (block > 0)
    target_blocks = F.when(is_first, F.array(block, block - 1)).otherwise(
        F.array(block)
    )
    turn = F.struct(
        "position",
        "bytes",
        *(F.xxhash64("position", half).alias(half) for half in _HASH_HALVES),
    )
    blocks = (
        numbered.withColumn("block", F.explode(target_blocks))
        .groupBy("conv_id", "block")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("block") == block, turn))).alias(
                "turns"
            ),
            (F.max("position") + 1).alias("reach"),
        )
    )
    digest = _extend_prefix_digest(_root(), F.col("turns"))
    prefix_folds = {half: Fold(F.bit_xor, digest[half], 0) for half in _HASH_HALVES} | {
        "start": total(_total_bytes(F.col("turns")))
    }
    with_prefix = scan(blocks, ["block"], **prefix_folds)
    entry = _digest_struct(*map(F.col, _HASH_HALVES))
    return with_prefix.select(
        "conv_id",
        "turns",
        "reach",
        "start",
        entry.alias("entry"),
        _extend_prefix_digest(entry, F.col("turns")).alias("exit"),
    )


def _build_nodes(blocks: DataFrame, forks: DataFrame, **folds: Fold) -> DataFrame:
    """Return every non-root node, with each fold aggregated over the blocks of its members.

    Each node has its ``parent``, its ``depth``, and the byte offsets at which its turn starts and ends (``start``
    and ``end``). ``forks`` holds the entries shared by multiple branches.
    """

    def aggregate_folds(rows: DataFrame, key: str, *dependent_cols: str) -> DataFrame:
        aggregates = (fold.aggregate(name).alias(name) for name, fold in folds.items())
        return rows.groupBy(key, *dependent_cols).agg(*aggregates)

    fold_inputs = blocks.withColumns({name: fold.value for name, fold in folds.items()})
    branches = lookup_join(
        aggregate_folds(fold_inputs, "exit", "entry", "start", "turns"),
        forks,
        ["entry"],
        "left",
    )
    turns_before, turns_through = (
        F.slice("turns", 1, F.col("offset") + extra) for extra in (0, 1)
    )
    branch_nodes = branches.select(
        "*", F.posexplode("turns").alias("offset", "turn")
    ).select(
        _extend_prefix_digest(F.col("entry"), turns_through).alias("node"),
        _extend_prefix_digest(F.col("entry"), turns_before).alias("parent"),
        (F.col("turn.position") + 1).alias("depth"),
        (F.col("start") + _total_bytes(turns_before)).alias("start"),
        (F.col("start") + _total_bytes(turns_through)).alias("end"),
        *folds,
        "diverges",
    )
    merged_nodes = aggregate_folds(
        branch_nodes.filter("diverges"), "node", "parent", "depth", "start", "end"
    )
    return (
        branch_nodes.filter(F.isnull("diverges"))
        .drop("diverges")
        .unionByName(merged_nodes)
    )


def _members(
    blocks: DataFrame, forks: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return each conversation with its last ``node`` and its overlap with conversations that have lower ids.

    ``shared_bytes`` is the size of the longest prefix shared with them, and ``fork_node`` is where it diverges
    (null if it owns no node). ``is_leaf`` is 1 if it owns a leaf node.
    """
    owned_nodes = _build_nodes(
        blocks,
        forks,
        conv_id=Fold(F.min, F.col("conv_id")),
        reach=Fold(F.max, F.col("reach")),
    ).select(
        "conv_id",
        F.struct("depth", "parent", "start").alias("first"),
        F.expr("reach = depth AS is_leaf"),
    )
    last_blocks = blocks.filter(
        F.col("reach") == F.element_at("turns", -1)["position"] + 1
    )
    end_nodes = last_blocks.select(
        "conv_id",
        "exit",
        (F.col("start") + _total_bytes(F.col("turns"))).alias("bytes"),
    )
    extra_ids = (
        []
        if conversations is None
        else [conversations.select(conversations["conv_id"].cast("long"))]
    )
    return (
        union_all([owned_nodes, end_nodes, *extra_ids])
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("exit"), _root()).alias("node"),
            F.min("first")["parent"].alias("fork_node"),
            F.coalesce(F.min("first")["start"], F.max("bytes"), F.lit(0)).alias(
                "shared_bytes"
            ),
            F.count_if("is_leaf").alias("is_leaf"),
        )
    )


class PrefixTrie:
    """A prefix trie over a table of turns: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Turns are equal if their role and text match, with nulls treated as empty strings. They are compared by 128-bit
    hash, so no text is shuffled, and ordered by ``turn``, nulls first, with ties broken by hash. Duplicate rows count
    as separate turns. Rows with a null ``conv_id`` are ignored. ``conversations`` may supply additional ids; those
    without turns are members of the root only. If there are no conversations, the trie has no nodes.
    """

    def __init__(
        self,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        block_turns: int = BLOCK_TURNS,
    ):
        with temporary_table(_hash_turns(turns)) as hashed:
            self._blocks = materialize(
                _dispatch_by_length(hashed, partial(_blocks, block_turns=block_turns))
            )
        has_multiple_exits = F.expr(
            "min(exit.high) < max(exit.high) OR min(exit.low) < max(exit.low)"
        ).alias("diverges")
        self._forks = materialize(
            self._blocks.groupBy("entry").agg(has_multiple_exits).filter("diverges")
        )
        self._members = materialize(
            _members(self._blocks, self._forks, conversations).filter(
                "conv_id IS NOT NULL"
            )
        )

    def endings(self) -> DataFrame:
        """Return each ``conv_id`` with its last ``node`` and the prefix bytes shared with a lower-id conversation."""
        return self._members.select("conv_id", "node", "shared_bytes")

    def nodes(self) -> DataFrame:
        """Return one row for the root and each distinct prefix, with the ``node`` and ``parent`` digests.

        ``conv_id`` and ``parent_conv_id`` are the lowest member ids of the node and its parent. ``n_convs`` and
        ``n_children`` count members and children. Over the subtree, including the node itself, ``n_leaves`` counts
        the leaves, and ``saved_bytes`` sums the UTF-8 bytes of each node's text for all but one of its members.
        """
        folds = {
            "conv_id": Fold(F.min, F.col("conv_id")),
            "n_convs": total(F.lit(1)),
            "n_leaves": total(F.col("is_leaf")),
            "all_shared": total(F.col("shared_bytes")),
        }
        descendants = _build_nodes(
            lookup_join(self._blocks, self._members, ["conv_id"]), self._forks, **folds
        )
        root = self._members.groupBy(_root().alias("node")).agg(
            *(fold.aggregate(fold.value).alias(name) for name, fold in folds.items())
        )
        nodes = materialize(
            union_all([descendants, root.selectExpr("*", "0L AS depth", "0L AS start")])
        )

        fork_points = self._members.filter("fork_node IS NOT NULL").selectExpr(
            "conv_id", "fork_node AS node"
        )
        fork_owners = lookup_join(
            fork_points, nodes.selectExpr("node", "conv_id AS host"), ["node"]
        ).drop("node")
        owners = self._members.withColumnRenamed("node", "last_node").join(
            fork_owners, "conv_id", "left"
        )
        enriched = lookup_join(nodes, owners, ["conv_id"]).join(
            fork_points.groupBy("node").count(), "node", "left"
        )
        # Exclude the root: its owner also forks there, so it is already included in the fork count.
        owner_continues = (F.col("depth") > 0) & (F.col("node") != F.col("last_node"))
        return enriched.select(
            "node",
            "parent",
            "conv_id",
            "depth",
            F.expr(
                "CASE WHEN parent = fork_node THEN host WHEN depth > 0 THEN conv_id END AS parent_conv_id"
            ),
            "n_convs",
            (F.coalesce("count", F.lit(0)) + owner_continues.cast("long")).alias(
                "n_children"
            ),
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            F.expr("all_shared - shared_bytes - (n_convs - 1) * start AS saved_bytes"),
        )

    def ending_digests(self) -> DataFrame:
        """Return ``ends_sha256``, the digest of the ids that end at a ``node``, for each node where any do.

        Ids are formatted as decimals, sorted ascending and comma-separated. SHA-256 cannot be parallelized, so the
        ids are serialized in parallel chunks, and each node's chunks are then streamed through the hash in order.
        """

        def compute_digests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            rows = chain.from_iterable(
                zip(*batch.to_pydict().values()) for batch in batches
            )
            for (high, low), chunks in groupby(rows, lambda row: row[:2]):
                digest = hashlib.sha256(next(chunks)[2].encode())
                for *_, ids in chunks:
                    digest.update(f",{ids}".encode())
                buffer.append(
                    {
                        "node": {"high": high, "low": low},
                        "ends_sha256": digest.hexdigest(),
                    }
                )
                if len(buffer) == _DIGESTS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer = []
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer)

        return (
            self._members.groupBy(
                "node.high",
                "node.low",
                floor_div("conv_id", _IDS_PER_CHUNK).alias("chunk"),
            )
            .agg(
                F.concat_ws(
                    ",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")
                ).alias("ids")
            )
            .repartition(*_HASH_HALVES)
            .sortWithinPartitions(*_HASH_HALVES, "chunk")
            .drop("chunk")
            .mapInArrow(
                compute_digests,
                "node struct<high: long, low: long>, ends_sha256 string",
            )
        )
