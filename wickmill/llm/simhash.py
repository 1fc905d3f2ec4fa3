"""Near-duplicate detection with SimHash (Charikar, 2002) and deletion variants (Zhang et al., 2013).

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one segment
differs in at most one bit. Treating that bit as a wildcard makes the segments equal, so an equi-join on
single-wildcard variants places every near-duplicate pair in some *bucket*, where its distance is verified.

A bucket is the set of fingerprints that match on all but its ``free`` bits. This is the same problem on fewer
bits, so oversized buckets are split recursively until all are within the size limit. Identical fingerprints
are deduplicated first, and each bucket emits a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.llm.documents import (
    KEY_BYTES,
    document_key,
    pack_documents,
    text_bytes,
    unpack_documents,
)
from wickmill.llm.expressions import let, build_array
from wickmill.operators.components import find_component_roots
from wickmill.operators.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    lookup_join,
    union_all,
)
from wickmill.scratch import materialize, temporary_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_LIMIT = 1024
_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000
_CELL_KEY = ["segment", "rest", "value"]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
                for shift in range(width)
            )
        )
        digests = b"".join(
            [
                xxhash.xxh64_digest(shingle, _SEED)
                for shingle in map(b" ".join, shingles)
            ]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a column of UTF-8 bytes.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles. Only ASCII letters are
    lowercased, and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text)


def _single_bit_masks(mask: Column) -> Column:
    """Return an array with one single-bit mask for each bit set in ``mask``."""
    all_bits = F.expr(
        f"array({', '.join(f'shiftleft(1L, {shift})' for shift in range(64))})"
    )
    return F.filter(all_bits, lambda bit: bit.bitwiseAND(mask) != 0)


def _segment_masks(free_mask: Column, segment_count: int) -> Column:
    """Split the free bits into ``segment_count`` masks of nearly equal width."""

    def build_mask(bits: Column, segment_index: Column) -> Column:
        segment_bits = F.filter(
            bits,
            lambda _, i: F.floor(i * segment_count / F.size(bits)) == segment_index,
        )
        return F.aggregate(
            segment_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return let(
        _single_bit_masks(free_mask),
        lambda bits: build_array(F.lit(segment_count), lambda i: build_mask(bits, i)),
    )


def _split_buckets(members_df: DataFrame, segment_count: int) -> DataFrame:
    """Assign ``free, fingerprint`` rows to sub-buckets with two or more members, adding the bucket ``size``.

    Variants are generated per *cell* (a distinct value of a segment), so each join key matches at most two
    cells: one with the wildcard bit set and one with it cleared.
    """
    segments_df = members_df.withColumn(
        "segment", F.explode(_segment_masks(F.col("free"), segment_count))
    ).selectExpr(
        "fingerprint",
        "segment",
        "free ^ segment AS rest",
        "fingerprint & ~(free ^ segment) AS value",
    )
    cells_df = segments_df.groupBy(*_CELL_KEY).agg(F.count("*").alias("size"))
    variants_df = cells_df.withColumn(
        "wildcard", F.explode(_single_bit_masks(F.expr("segment & value")))
    ).selectExpr(
        "segment", "rest", "value ^ wildcard AS value", "wildcard", "size AS other_size"
    )
    one_bit_matches_df = variants_df.join(cells_df, _CELL_KEY).selectExpr(
        "segment",
        "rest",
        "explode(array(value, value | wildcard)) AS value",
        "wildcard",
        "size + other_size AS size",
    )
    exact_matches_df = cells_df.filter("size > 1").withColumn(
        "wildcard", F.lit(0).cast("long")
    )
    return lookup_join(
        segments_df, one_bit_matches_df.unionByName(exact_matches_df), _CELL_KEY
    ).selectExpr("rest | wildcard AS free", "fingerprint", "size")


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each left/right pair in place, compressing paths so every node points to its tree's minimum node."""
    while np.any(roots[left] != roots[right]):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while np.any((grandparents := roots[roots]) != roots):
            roots[:] = grandparents


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints pairwise within each bucket and emit at most one edge per member."""
    for buckets in (
        batch["members"][start : start + 512]
        for batch in batches
        for start in range(0, len(batch), 512)
    ):
        members = buckets.flatten().to_numpy()
        sizes = buckets.value_lengths().to_numpy()
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(members))
        for offset in range(1, sizes.max()):
            left = left[left + offset < bucket_end[left]]
            matched = left[
                np.bitwise_count(
                    (members[left] ^ members[left + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            _union_trees(roots, node_indices[matched], node_indices[matched + offset])
        yield pa.record_batch({"node": nodes, "parent": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def with_component_root(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Add a ``root`` column with the minimum ``fingerprint`` in each row's connected component.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. Buckets larger than
    ``bucket_limit`` are split further; the limit does not affect the result.
    """
    segment_count = max_distance // 2 + 1
    if bucket_limit < 2 ** (2 * segment_count - 1):
        raise ValueError(
            f"a distance of {max_distance} needs a bucket_limit of {2 ** (2 * segment_count - 1)} or more"
        )
    oversized_df = fingerprints_df.select(
        F.lit(-1).cast("long").alias("free"), "fingerprint"
    )
    small_bucket_dfs = []
    with ExitStack() as stack:
        while not small_bucket_dfs or not oversized_df.isEmpty():
            members_df = stack.enter_context(
                temporary_table(_split_buckets(oversized_df.distinct(), segment_count))
            )
            small_bucket_dfs.append(members_df.filter(F.col("size") <= bucket_limit))
            oversized_df = members_df.filter(F.col("size") > bucket_limit).drop("size")
        edges_df = (
            union_all(small_bucket_dfs)
            .groupBy("free", F.expr("fingerprint & ~free"))
            .agg(F.collect_set("fingerprint").alias("members"))
            .select("members")
            .mapInArrow(
                partial(_build_spanning_forest, max_distance=max_distance),
                "node long, parent long",
            )
        )
        # The edges depend on how buckets are batched, so materialize them before a shuffle retry can recompute them.
        roots_df = find_component_roots(
            stack.enter_context(temporary_table(edges_df))
        ).toDF("fingerprint", "root")
    return lookup_join(fingerprints_df, roots_df, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _compute_document_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    hashed_df = docs.select(
        document_key(),
        simhash_fingerprint(text_bytes(), shingle_words).alias("fingerprint"),
    )
    with temporary_table(hashed_df) as fingerprints_df:
        return materialize(with_component_root(fingerprints_df, max_distance))


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for every row.

    ``component_id`` is the minimum ID in the connected component, and is null only if all its IDs are null.
    Rows are matched on text only, never on a shared ID. Texts with no words have fingerprint 0 and are matched
    like any other text.
    """
    doc_roots_df = _compute_document_roots(docs, shingle_words, max_distance)
    components_df = doc_roots_df.groupBy("root").agg(
        F.min("doc.id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(doc_roots_df, components_df, ["root"]).select(
        F.col("doc.id").alias("doc_id"), "fingerprint", "component_id", "component_size"
    )


def _find_duplicates_to_drop(doc_roots_df: DataFrame) -> DataFrame:
    """Return the ``doc`` keys that have rows to drop.

    ``one_stays`` is true if the key is its component's representative, so only its extra copies are dropped.
    """
    sort_key = F.struct(F.col("doc.id").isNull().alias("nameless"), "doc")
    representatives_df = doc_roots_df.groupBy("root").agg(
        F.min(sort_key)["doc"].alias("chosen"), F.count("*").alias("size")
    )
    return (
        lookup_join(doc_roots_df, representatives_df.filter("size > 1"), ["root"])
        .groupBy("doc", F.expr("doc = chosen AS one_stays"))
        .count()
        .filter("NOT one_stays OR count > 1")
        .drop("count")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Keep exactly one row per component, with all its columns, preferring the minimum non-null ID.

    If the keys to drop fit in ``broadcast_bytes``, they are broadcast and only the text of repeated rows is
    shuffled. Otherwise a shuffle join is used, with the same result.
    """
    keyed_df = pack_documents(docs)
    drop_keys_df = materialize(
        _find_duplicates_to_drop(
            _compute_document_roots(docs, shingle_words, max_distance)
        )
    )
    deduplicated_df = keyed_df.join(
        broadcast_if_small(drop_keys_df, KEY_BYTES, broadcast_bytes), "doc", "left_anti"
    )
    repeated_keys_df = drop_keys_df.filter("one_stays")
    if not repeated_keys_df.isEmpty():
        copies_df = keyed_df.join(
            broadcast_if_small(repeated_keys_df, KEY_BYTES, broadcast_bytes),
            "doc",
            "left_semi",
        )
        deduplicated_df = deduplicated_df.union(copies_df.dropDuplicates(["doc"]))
    return unpack_documents(deduplicated_df)
