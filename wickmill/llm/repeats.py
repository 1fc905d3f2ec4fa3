"""Exact substring deduplication with suffix arrays (Lee et al., 2022), sharded without missing any duplicates.

A *window* is ``min_length`` consecutive bytes of a document. A single suffix array over the corpus would run as one
task, and arrays over arbitrary shards would miss cross-shard duplicates. Windows are therefore sharded by content:

1. A window's *anchor* is its minimizer: the minimum hash of its n-grams. Equal windows have equal anchors, so a
   window with a unique anchor cannot be a duplicate. Adjacent windows usually share an anchor and form one *run*.
2. All runs with the same anchor get the same partition key, ``home``, derived from a location of that anchor.
   Adjacent runs with the same key are extracted as one *excerpt*. Of identical excerpts, only the earliest is kept.
3. A frequent (*hot*) anchor would skew its partition. Its distinct excerpts go through these steps again with
   longer n-grams, and finally with whole windows, where deduplication leaves at most one copy of each.
4. Excerpts are hash-partitioned into shards by ``home``. A shard's suffix array (``suffix_sort``) makes equal
   windows adjacent, and its longest common prefix (LCP) array delimits the groups. The earliest window of each
   group is the first occurrence; all other candidate windows are duplicates.

The steps emit the boundaries of window ranges, alternately marking them as candidates and clearing them. Every
range is nested in one from the previous step, so sorting and pairing a document's boundaries yields exactly its
duplicate windows.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.llm.batches import (
    iter_chunks,
    sliding_uint64,
    lengths_to_offsets,
    segment_ids_and_positions,
)
from wickmill.llm.documents import (
    document_key,
    pack_documents,
    text_bytes,
    unpack_documents,
)
from wickmill.llm.expressions import (
    count_covered_positions,
    expand_struct_once,
    let,
    array_or_empty,
    boundaries_to_spans,
    complement_spans,
    build_array,
    union_boundaries,
)
from wickmill.llm.spill import Spool, Workspace
from wickmill.llm.suffix_sort import MAX_PREFIX, build_suffix_array
from wickmill.operators.joins import union_all
from wickmill.scratch import materialize, temporary_table
from wickmill.session import configured

MIN_LENGTH = 100
_CHUNK_KEY = ["id", "content", "start"]
_WINDOWS_PER_LOCATION = 4096
_HASH_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Every step writes its output to a table, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class TuningConfig(NamedTuple):
    """Partitioning and memory settings. They do not affect the result."""

    piece_windows: int = 1 << 20
    crowd: int = 64
    shard_bytes: int = 4 << 20
    max_shards: int = 50_000
    items_in_memory: int = 1_500_000


def _split_into_chunks(
    docs: DataFrame, min_length: int, windows_per_chunk: int
) -> DataFrame:
    """Split texts into overlapping chunks (``start``, ``data``) so that each window is in exactly one chunk."""

    def build_chunk(index: Column) -> Column:
        start = index * windows_per_chunk
        data = F.substring("data", start + 1, F.lit(windows_per_chunk + min_length - 1))
        return F.struct(start.alias("start"), data.alias("data"))

    num_chunks = F.ceil((F.octet_length("data") - min_length + 1) / windows_per_chunk)
    keyed_docs = docs.select(
        expand_struct_once(F.struct(document_key(), text_bytes().alias("data")))
    )
    return keyed_docs.select("doc.*", F.inline(build_array(num_chunks, build_chunk)))


def _ngram_hashes(data: bytes, gram: int) -> np.ndarray:
    words = sliding_uint64(data) & np.uint64((1 << 8 * min(gram, 8)) - 1)
    hashes = np.zeros(len(data) - gram + 1, np.uint64)
    for offset in (*range(0, gram - 8, 8), max(gram - 8, 0)):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes.view(np.int64)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], min_length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's runs of windows, ``first`` to ``end``, that share an ``anchor``.

    ``times`` counts the new occurrences of the anchor within the run.
    """
    for chunks in iter_chunks(batches, "data", _HASH_BATCH_SIZE):
        lengths = pc.binary_length(chunks["data"]).to_numpy()
        offsets = lengths_to_offsets(lengths)[:-1]
        window_counts = lengths - min_length + 1
        hashes = _ngram_hashes(b"".join(chunks["data"].to_pylist()), gram)
        anchors = _sliding_minima(hashes, min_length - gram + 1)
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[offsets] = True
        is_new_occurrence = is_run_start | (anchors == hashes[min_length - gram :])
        # Isolate windows that cross into the next chunk, and cap the run length for periodic text.
        chunk_idx, location_idx = segment_ids_and_positions(
            -(-window_counts // _WINDOWS_PER_LOCATION)
        )
        is_run_start[(offsets + window_counts)[:-1]] = is_run_start[
            offsets[chunk_idx] + location_idx * _WINDOWS_PER_LOCATION
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        chunk_idx = offsets.searchsorted(run_starts, "right") - 1
        columns = {
            "anchor": anchors[run_starts],
            "times": np.add.reduceat(is_new_occurrence, run_starts, dtype=np.int32),
            "first": (run_starts - offsets[chunk_idx]).astype(np.int32),
            "end": (
                np.append(run_starts[1:], len(anchors)) - offsets[chunk_idx]
            ).astype(np.int32),
        }
        runs = pa.record_batch(
            {name: chunks[name].take(chunk_idx) for name in _CHUNK_KEY} | columns
        )
        yield runs.filter(columns["first"] < window_counts[chunk_idx])


def _merge_adjacent_runs(stretches: Column) -> Column:
    """Merge adjacent runs with the same ``home``, up to a maximum length. The input must be sorted."""

    def is_boundary(left: Column, right: Column) -> Column:
        is_adjacent = (left["end"] == right["first"]) & (
            left["end"] % _WINDOWS_PER_LOCATION != 0
        )
        return ~(is_adjacent & (left["home"] == right["home"])).eqNullSafe(True)

    first_runs = F.filter(
        stretches, lambda run, index: is_boundary(F.get(stretches, index - 1), run)
    )
    last_runs = F.filter(
        stretches, lambda run, index: is_boundary(run, F.get(stretches, index + 1))
    )
    return F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )


def _find_candidate_runs(
    chunks: DataFrame,
    min_length: int,
    gram: int,
    skew_threshold: int,
    exit_stack: ExitStack,
) -> DataFrame:
    """Return each chunk's ``runs`` with a non-unique anchor. A run's ``home`` is negative if its anchor is hot."""
    schema = (
        "id long, content long, start int, anchor long, times int, first int, end int"
    )
    location_hash = (
        F.hash("content", F.expr(f"(start + first) DIV {_WINDOWS_PER_LOCATION}")).cast(
            "long"
        )
        + 2**31
    )
    partition_key = F.when(
        F.count("*") > skew_threshold, F.col("anchor").bitwiseOR(-(2**63))
    ).otherwise(F.min(location_hash))
    with temporary_table(
        chunks.mapInArrow(
            partial(_find_anchor_runs, min_length=min_length, gram=gram), schema
        )
    ) as anchor_runs:
        anchors = (
            anchor_runs.groupBy("anchor")
            .agg(F.when(F.sum("times") > 1, partition_key).alias("home"))
            .dropna()
        )
        with temporary_table(anchors) as repeated_anchors:
            merged_runs = let(
                F.sort_array(F.collect_set(F.struct("first", "end", "home"))),
                _merge_adjacent_runs,
            )
            candidates = (
                anchor_runs.join(repeated_anchors, "anchor")
                .groupBy(*_CHUNK_KEY)
                .agg(merged_runs.alias("runs"))
            )
            return exit_stack.enter_context(temporary_table(candidates))


def _extract_excerpts(
    chunks: DataFrame, candidates: DataFrame, min_length: int
) -> DataFrame:
    """Extract each run's bytes as a chunk with a ``home``, keeping only the earliest of identical excerpts."""
    chunk_key = F.struct(*_CHUNK_KEY).alias("piece")
    return (
        chunks.select(chunk_key, "data")
        .join(candidates.select(chunk_key, "runs").hint("shuffle_hash"), "piece")
        .select("piece.*", "data", F.inline("runs"))
        .select(
            "home",
            F.expr(f"substring(data, first + 1, end - first + {min_length - 1})").alias(
                "data"
            ),
            F.struct("id", "content", F.expr("start + first AS start")).alias("origin"),
        )
        .groupBy("home", "data")
        .agg(F.min("origin").alias("origin"))
        .select("origin.*", "data", "home")
    )


def _find_first_windows_in_shard(
    batches: Iterator[pa.RecordBatch], min_length: int, space: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield the range boundaries of first-occurrence windows in a shard, which must be sorted earliest first."""
    size = 0
    spools = symbols, is_window_start, offsets, origins = (
        Spool(np.uint16),
        Spool(bool),
        Spool(np.int64),
        Spool(np.int64),
    )
    for excerpts in iter_chunks(batches, "data", space.block):
        lengths = pc.binary_length(excerpts["data"]).to_numpy()
        excerpt_idx, byte_idx = segment_ids_and_positions(lengths)
        symbols.extend(
            np.frombuffer(b"".join(excerpts["data"].to_pylist()), np.uint8)
            + np.uint16(1)
        )
        is_window_start.extend(byte_idx + min_length <= lengths[excerpt_idx])
        offsets.extend(size + lengths_to_offsets(lengths)[:-1])
        origin_columns = (
            excerpts["id"].fill_null(0),
            excerpts["id"].is_null(),
            excerpts["content"],
            excerpts["start"],
        )
        origins.extend(
            np.column_stack([column.cast(pa.int64()) for column in origin_columns])
        )
        size += len(excerpt_idx)
    symbols.extend([0])
    is_window_start.extend([False])
    symbols, is_window_start, offsets, origins = (spool.finish() for spool in spools)
    suffix_array, lcp = build_suffix_array(space, symbols, 257, min_length)

    # Entry p + 1 flags the window at p. Suffixes that start no window map to the sentinel's entry, which is never read.
    is_first = space.zeros(size + 2, bool)
    running_min = size
    for block in space.blocks(size + 1):
        candidates = np.append(
            running_min,
            np.where(is_window_start[suffix_array[block]], suffix_array[block], size),
        )
        group_minima = np.minimum.reduceat(
            candidates, np.flatnonzero(np.append(True, lcp[block] < min_length))
        )
        is_first[group_minima[:-1] + 1], running_min = True, group_minima[-1]
    is_first[running_min + 1] = True

    for block in space.blocks(size):
        boundaries = block.start + np.flatnonzero(
            is_first[1:][block] != is_first[block]
        )
        excerpt_idx = offsets.searchsorted(boundaries, "right") - 1
        ids, id_is_null, content_hashes, starts = origins.reshape(-1, 4)[excerpt_idx].T
        group_starts = np.flatnonzero(np.diff(excerpt_idx, prepend=-1))
        text_offsets = (starts + boundaries - offsets[excerpt_idx]).astype(np.int32)
        boundary_lists = pa.ListArray.from_arrays(
            np.append(group_starts, len(boundaries)), text_offsets
        )
        doc_keys = {
            "id": pa.array(ids[group_starts], mask=id_is_null[group_starts] > 0),
            "content": content_hashes[group_starts],
        }
        yield pa.record_batch(doc_keys | {"edges": boundary_lists})


def _find_first_occurrences(
    excerpts: DataFrame, min_length: int, tuning: TuningConfig
) -> DataFrame:
    total_bytes = excerpts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    parallelism = excerpts.sparkSession.sparkContext.defaultParallelism
    shards = excerpts.repartition(
        min(
            max(math.ceil(total_bytes / tuning.shard_bytes), parallelism),
            tuning.max_shards,
        ),
        "home",
    )
    find_first_windows = partial(
        _find_first_windows_in_shard,
        min_length=min_length,
        space=Workspace(tuning.items_in_memory),
    )
    return shards.sortWithinPartitions(*_CHUNK_KEY).mapInArrow(
        find_first_windows, "id long, content long, edges array<int>"
    )


def find_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, tuning: TuningConfig = TuningConfig()
) -> DataFrame:
    """Return the maximal UTF-8 byte spans covered by duplicate windows, as ascending ``edges`` per ``doc`` key.

    A window is a duplicate if the same bytes also occur under a smaller ``doc_id``, or earlier in the same text.
    Windows may overlap, never cross documents, and are all evaluated against the original input. Null, empty and
    short texts have no windows. Duplicate rows count as one document and do not remove each other. Null ids sort
    first, and different texts with the same id are ordered by hash. A document without duplicates may have no row.
    """
    if not 2 <= min_length <= MAX_PREFIX:
        raise ValueError(f"min_length must be from 2 to {MAX_PREFIX}")
    with configured(
        docs.sparkSession, _SHUFFLE_CLEANUP_CONF
    ), ExitStack() as exit_stack:
        chunks, boundary_dfs, excerpt_dfs = (
            _split_into_chunks(docs, min_length, tuning.piece_windows),
            [],
            [],
        )
        for gram in sorted(
            {math.ceil(fraction * min_length) for fraction in (0.32, 0.92, 1)}
        ):
            candidates = _find_candidate_runs(
                chunks, min_length, gram, tuning.crowd, exit_stack
            )
            excerpts = exit_stack.enter_context(
                temporary_table(_extract_excerpts(chunks, candidates, min_length))
            )
            is_hot = (F.col("home") < 0) & F.lit(gram < min_length)
            excerpt_dfs.append(excerpts.filter(~is_hot))
            chunks = excerpts.filter(is_hot).drop("home")
            cleared_bounds = F.array(F.lit(0), F.octet_length("data") - min_length + 1)
            for ranges, bounds in (
                (candidates, F.concat("runs.first", "runs.end")),
                (chunks, cleared_bounds),
            ):
                text_offsets = F.transform(
                    bounds, lambda offset: F.col("start") + offset
                )
                boundary_dfs.append(
                    ranges.select("id", "content", text_offsets.alias("edges"))
                )
            if chunks.isEmpty():
                break
        boundary_dfs.append(
            _find_first_occurrences(union_all(excerpt_dfs), min_length, tuning)
        )
        paired_boundaries = boundaries_to_spans(
            F.sort_array(F.flatten(F.collect_list("edges")))
        )
        window_ranges = F.filter(
            paired_boundaries, lambda span: span["start"] < span["end"]
        )
        spans = F.transform(
            window_ranges,
            lambda span: span.withField("end", span["end"] + (min_length - 1)),
        )
        # Partial aggregation does not shrink collected lists, so repartition first and shuffle them as they are.
        by_document = (
            union_all(boundary_dfs)
            .withColumn("doc", F.struct("id", "content"))
            .repartition("doc")
            .groupBy("doc")
        )
        return materialize(by_document.agg(union_boundaries(spans).alias("edges")))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each ``row`` as a struct, with ``n_bytes``, ``n_removed``, ``removed_spans`` and the ``kept`` bytes."""
    boundaries = array_or_empty("edges")

    def build_result(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return F.substring(
                data, span["start"] + 1, span["end"] - span["start"]
            ).cast("string")

        remaining_text = F.array_join(
            F.transform(
                complement_spans(boundaries, F.octet_length(data)), extract_span
            ),
            "",
        )
        return F.struct(
            F.octet_length(data).cast("long").alias("n_bytes"),
            count_covered_positions(boundaries).alias("n_removed"),
            boundaries_to_spans(boundaries).alias("removed_spans"),
            remaining_text.cast("binary").alias("kept"),
        )

    joined = pack_documents(docs).join(spans.hint("shuffle_hash"), "doc", "left")
    return joined.select(
        "row", expand_struct_once(let(text_bytes("row.text"), build_result))
    )


def drop_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, tuning: TuningConfig = TuningConfig()
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, keeping all rows and columns.

    The remaining bytes of a partially removed character are replaced with U+FFFD.
    """
    deduplicated = remove_spans(docs, find_repeated_spans(docs, min_length, tuning))
    return unpack_documents(
        deduplicated, F.make_valid_utf8(F.col("kept").cast("string"))
    )
