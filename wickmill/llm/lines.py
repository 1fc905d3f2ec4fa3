"""Sort-based line deduplication that produces a run-length encoded keep bitmap per document.

Only line hashes are sorted, not the text. They are range-partitioned by hash and document, then sorted by position
within each. This avoids skew even when a line appears in a third of all documents, whether their ids are distinct or
shared. Each task streams its partition and keeps a line in the first document that contains it. A line at a partition
boundary may continue in the adjacent partition, so its first few documents are marked ``open`` and resolved later.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickmill.llm.documents import (
    document_key,
    pack_documents,
    unpack_documents,
    text_or_empty,
    hash128,
)
from wickmill.llm.expressions import (
    ASCII_WHITESPACE,
    count_covered_positions,
    expand_struct_once,
    let,
    lower_ascii,
    array_or_empty,
    positions_to_boundaries,
    complement_spans,
)
from wickmill.operators.joins import lookup_join
from wickmill.scratch import materialize, temporary_table

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
_DECISION_SCHEMA = (
    "high long, low long, id long, content long, position int, open boolean"
)


def _extract_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    keyed_df = docs.select(
        expand_struct_once(
            F.struct(document_key(), lower_ascii(text_or_empty()).alias("text"))
        )
    )
    return (
        keyed_df.select(
            "doc", F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .withColumn("key", F.btrim("line", F.lit(ASCII_WHITESPACE)))
        .filter(F.length("key") >= min_length)
        .select(*hash128(F.col("key")), "doc.id", "doc.content", "position")
    )


def _row_change_mask(*columns: pa.Array) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always marked."""
    arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
    return np.concatenate(
        [[True], np.any([values[1:] != values[:-1] for values in arrays], axis=0)]
    )


def _mark_unresolved(rows: pa.RecordBatch) -> pa.RecordBatch:
    return rows.append_column("open", pa.repeat(True, len(rows)))


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield the line occurrences in a sorted partition that are either dropped or unresolved (``open``).

    Only a line's first ``min_documents`` ids are buffered for the next batch. If their rows exceed the batch size, they
    are emitted as unresolved instead. One row per id stays buffered to preserve the count, so it is emitted twice.
    """
    buffered, first_line_unresolved = [], True
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        is_new_line = _row_change_mask(rows["high"], rows["low"])
        is_new_doc = is_new_line | _row_change_mask(
            rows["id"].fill_null(0), rows["id"].is_null()
        )
        line_index = np.cumsum(is_new_line) - 1
        doc_rank = np.cumsum(is_new_doc)
        doc_rank -= doc_rank[is_new_line][line_index]
        is_common = np.bincount(line_index, is_new_doc)[line_index] >= min_documents
        should_buffer = (doc_rank < min_documents) & (line_index == line_index[-1])
        is_unresolved = (
            (doc_rank < min_documents) & (line_index == 0) & first_line_unresolved
        )
        should_emit = (is_unresolved | is_common & (doc_rank > 0)) & ~should_buffer
        yield rows.append_column("open", pa.array(is_unresolved)).filter(should_emit)
        buffered = [rows.filter(should_buffer)]
        first_line_unresolved = first_line_unresolved and line_index[-1] == 0
        if should_buffer.sum() > len(batch):
            yield from map(_mark_unresolved, buffered)
            buffered = [rows.filter(should_buffer & is_new_doc)]
            first_line_unresolved = True
    yield from map(_mark_unresolved, buffered)


def _resolve_open_occurrences(
    unresolved_df: DataFrame, min_documents: int
) -> DataFrame:
    """Return the unresolved occurrences to drop. Each partition contributes at most ``min_documents`` ids per line."""
    line_window = Window.partitionBy("high", "low")
    # Wrap the id in a struct to make the join null-safe.
    keyed_df = unresolved_df.withColumn("holder", F.struct("id"))
    join_keys = ["high", "low", "holder"]
    is_duplicate = (F.col("holder") < F.max("holder").over(line_window)) & (
        F.count("*").over(line_window) >= min_documents
    )
    duplicates_df = (
        keyed_df.select(join_keys)
        .distinct()
        .withColumn("loses", is_duplicate)
        .filter("loses")
    )
    return lookup_join(keyed_df, duplicates_df, join_keys).select(unresolved_df.columns)


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return the ``doc`` key and ``keep_bitmap`` for each document with at least one dropped line.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least ``min_length`` code
    points that appears under at least ``min_documents`` ids is kept only under the largest id, including any repeats
    there. Rows with the same id count as one document, as do all rows with a null id. The bitmap is run-length
    encoded: it starts in the "keep" state and lists the zero-based line numbers at which the state flips.
    """
    sort_keys = ["high", "low", F.desc("id"), "content"]
    with temporary_table(_extract_line_occurrences(docs, min_length)) as occurrences_df:
        sorted_df = occurrences_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys, "position"
        )
        scanned_df = sorted_df.mapInArrow(
            partial(_scan_sorted_partition, min_documents=min_documents),
            _DECISION_SCHEMA,
        )
        decisions_df = materialize(scanned_df)
    dropped_df = decisions_df.filter("NOT open").unionByName(
        _resolve_open_occurrences(decisions_df.filter("open"), min_documents)
    )
    return dropped_df.groupBy(F.struct("id", "content").alias("doc")).agg(
        positions_to_boundaries(F.collect_set("position")).alias("keep_bitmap")
    )


def apply_bitmaps(docs: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct with ``keep_bitmap``, ``n_lines``, ``n_dropped`` and ``kept_text``.

    Null or empty text counts as one empty line. If every line is dropped, ``kept_text`` is empty.
    """
    bitmap = F.col("keep_bitmap")

    def filter_lines(lines):
        keep_spans = complement_spans(bitmap, F.size(lines))
        kept_lines = F.flatten(
            F.transform(
                keep_spans,
                lambda span: F.slice(
                    lines, span["start"] + 1, span["end"] - span["start"]
                ),
            )
        )
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            count_covered_positions(bitmap).alias("n_dropped"),
            F.array_join(kept_lines, "\n").alias("kept_text"),
        )

    # Use a shuffle hash join with the bitmaps as the build side to avoid sorting the document text.
    joined_df = lookup_join(
        pack_documents(docs), bitmaps_df.hint("shuffle_hash"), ["doc"], "left"
    )
    joined_df = joined_df.withColumn("keep_bitmap", array_or_empty(bitmap))
    return joined_df.select(
        "row",
        bitmap,
        expand_struct_once(let(F.split(text_or_empty("row.text"), "\n"), filter_lines)),
    )


def drop_common_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove the duplicate lines found by ``build_keep_bitmaps`` from ``text``, preserving all rows and columns."""
    return unpack_documents(
        apply_bitmaps(docs, build_keep_bitmaps(docs, min_length, min_documents)),
        F.col("kept_text"),
    )
