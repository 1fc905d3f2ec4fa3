"""Tests for line deduplication."""

import random

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    create_text_df,
    edge_case_rows,
    random_text,
    read_rows,
    sha256,
    with_conflicting_columns,
)
from wickmill.llm import lines, queries
from wickmill.session import configured

BOILERPLATE_LINE = "All rights reserved by the makers of this page."


def test_report_matches_brute_force(spark, recorded):
    rows = read_rows(recorded)
    expected = [
        (
            doc_id,
            text.count("\n") + 1,
            text.count("\n") + 1 - len(kept_lines),
            sha256("\n".join(kept_lines)),
        )
        for (doc_id, text), kept_lines in zip(rows, brute_force.deduplicate_lines(rows))
    ]
    assert any(row[2] for row in expected)
    assert to_multiset(queries.line_dedup(spark, recorded)) == to_multiset(expected)


def test_keep_bitmaps_encode_boundaries_of_dropped_runs(spark):
    rows = [
        (
            1,
            f"a\n{BOILERPLATE_LINE}\n  {BOILERPLATE_LINE.upper()}\r\nb\n{BOILERPLATE_LINE}",
        ),
        *((i, BOILERPLATE_LINE) for i in (2, 3, 4)),
    ]
    rows.append((5, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"))
    bitmaps_df = lines.build_keep_bitmaps(create_text_df(spark, rows)).select(
        "doc.id", "keep_bitmap"
    )
    assert to_multiset(bitmaps_df) == to_multiset(
        [(1, [1, 3, 4, 5]), (2, [0, 1]), (3, [0, 1]), (4, [0, 1])]
    )
    assert lines.build_keep_bitmaps(create_text_df(spark, rows[1:] * 2)).isEmpty()


def test_length_counts_code_points_and_case_folding_is_ascii_only(spark):
    text = "\n".join(["🙂" * 39, "é" * 40])
    rows = [(i, text) for i in range(1, 6)] + [(0, "É" * 40)]
    assert to_multiset(
        lines.drop_common_lines(create_text_df(spark, rows))
    ) == to_multiset([(i, "🙂" * 39) for i in range(1, 5)] + rows[4:])


@pytest.mark.parametrize(
    ("ranges", "batch_rows", "min_documents"), [(1, 3, 5), (37, 2, 5), (8, 1000, 2)]
)
def test_deduplicates_across_partition_and_batch_boundaries(
    spark, ranges, batch_rows, min_documents
):
    rng = random.Random(ranges)
    line_pool = (
        [random_text(seed, 9) for seed in range(40)]
        + [BOILERPLATE_LINE] * 20
        + ["", "short"]
    )
    rows = (
        [(i % 55, "\n".join(rng.choices(line_pool, k=5))) for i in range(60)]
        + [(None, BOILERPLATE_LINE)]
        + edge_case_rows()
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": str(ranges),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
    }
    with configured(spark, spark_conf):
        actual = to_multiset(
            lines.drop_common_lines(
                with_conflicting_columns(create_text_df(spark, rows)),
                min_documents=min_documents,
            )
        )
    expected_lines = brute_force.deduplicate_lines(rows, min_documents=min_documents)
    assert actual == to_multiset(
        (i, text and "\n".join(kept_lines), *CONFLICTING_COLUMNS)
        for (i, text), kept_lines in zip(rows, expected_lines)
    )


@pytest.mark.parametrize(("shared_id", "others"), [(None, 4), (99, 4), (None, 3)])
def test_handles_skewed_doc_ids(spark, shared_id, others):
    rows = [(shared_id, f"{i}\n{BOILERPLATE_LINE}") for i in range(200)] + [
        (i, BOILERPLATE_LINE) for i in range(others)
    ]
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with configured(spark, spark_conf):
        actual = to_multiset(lines.drop_common_lines(create_text_df(spark, rows)))
    assert actual == to_multiset(
        (i, "\n".join(kept_lines))
        for (i, _), kept_lines in zip(rows, brute_force.deduplicate_lines(rows))
    )


def test_partition_scan_bounds_buffered_rows_for_single_doc_id():
    zeros = [0] * 1000
    table = pa.table(
        {
            "high": zeros,
            "low": zeros,
            "id": zeros,
            "content": range(1000),
            "position": zeros,
        }
    )
    output_batches = list(
        lines._scan_sorted_partition(iter(table.to_batches(10)), lines.MIN_DOCUMENTS)
    )
    assert max(map(len, output_batches)) <= 20
    assert {
        row["content"]
        for batch in output_batches
        for row in batch.to_pylist()
        if row["open"]
    } == set(range(1000))
