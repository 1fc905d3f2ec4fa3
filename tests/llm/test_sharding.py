"""Test sharding by best-fit-decreasing bin packing."""

import bisect
import random
import zlib
from collections import Counter

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    create_text_df,
    edge_case_rows,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from wickmill.llm import queries, sharding
from wickmill.llm.balanced_tree import BalancedTree
from wickmill.session import configured

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def reference_shard_sizes(rows, capacity):
    group_sizes, shard_sizes = Counter(), []
    for _, text in rows:
        group_sizes[text or ""] += len((text or "").encode()) + 8
    for group_size in sorted(group_sizes.values(), reverse=True):
        candidates = [
            shard_size
            for shard_size in shard_sizes
            if shard_size + group_size <= capacity
        ]
        if candidates:
            shard_sizes[shard_sizes.index(max(candidates))] += group_size
        else:
            shard_sizes.append(group_size)
    return shard_sizes


def validate_shard_sizes(assignment_df, rows):
    """Assert that all rows are assigned, slots are contiguous and duplicates share a shard; return bytes per shard."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = to_multiset(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts
    )
    assert to_multiset(assignment_df.select("doc_id", "size", "text_crc32")) == expected
    assignment_pdf = assignment_df.toPandas()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignment_pdf.groupby("shard").slot
    )
    assert assignment_pdf.groupby(["text_crc32", "size"]).shard.nunique().max() == 1
    return assignment_pdf.groupby("shard")["size"].sum().tolist()


def test_tree_matches_sorted_list_and_stays_balanced():
    rng = random.Random(1)
    tree = BalancedTree()
    sorted_keys = []
    for step in range(6000):
        key = (step if step < 2000 else rng.randrange(2500), step)
        if step < 2000 or rng.random() < 0.4:
            tree.add(key)
            bisect.insort(sorted_keys, key)
        else:
            index = bisect.bisect_left(sorted_keys, key[:1])
            assert tree.pop_ceiling(key[:1]) == (
                sorted_keys.pop(index) if index < len(sorted_keys) else None
            )
        assert tree.height <= 1.45 * (len(sorted_keys) + 2).bit_length()


def test_report_produces_24_balanced_shards(spark, recorded):
    report_df = queries.packed_shards(spark, recorded)
    shard_sizes = validate_shard_sizes(report_df, read_rows(recorded))
    assert len(shard_sizes) == 24 and max(shard_sizes) < 1.02 * min(shard_sizes)
    assert to_multiset(
        report_df.select("law", "grown_shard").distinct()
    ) == to_multiset([("bytes", None)])


@pytest.mark.parametrize("capacity", [90, 1000])
def test_histogram_planning_matches_per_group_packing(spark, capacity):
    rows = [
        (i, random_text(i % 300, 1 + i % 300 % 6)) for i in range(500)
    ] + edge_case_rows()
    with configured(spark, MANY_PARTITIONS_CONF):
        assignment_df = sharding.assign_shards(
            with_conflicting_columns(create_text_df(spark, rows)), capacity=capacity
        )
    assert validate_shard_sizes(assignment_df, rows) == reference_shard_sizes(
        rows, capacity
    )
    assert to_multiset(assignment_df) == to_multiset(
        sharding.assign_shards(
            create_text_df(spark, rows[::-1]).coalesce(1), capacity=capacity
        )
    )


@pytest.mark.parametrize("seed", range(2))
def test_fixed_shard_count_matches_reference_at_tight_capacity(spark, seed):
    rng = random.Random(seed)
    rows = [
        (i, random_text(group := rng.randrange(200), 1 + group % 17))
        for i in range(300)
    ]
    shard_sizes = validate_shard_sizes(
        sharding.assign_shards(create_text_df(spark, rows), shards=24), rows
    )
    assert shard_sizes == reference_shard_sizes(rows, max(shard_sizes))
    assert (
        len(shard_sizes) == 24 < len(reference_shard_sizes(rows, max(shard_sizes) - 1))
    )


def test_oversized_group_gets_own_shard_and_others_stay_balanced(spark):
    rows = [
        (i, random_text(0 if i % 3 == 0 else i, 1 + i % 3 * (i % 5)))
        for i in range(3000)
    ]
    shard_sizes = validate_shard_sizes(
        sharding.assign_shards(create_text_df(spark, rows), shards=24), rows
    )
    assert (
        len(shard_sizes) == 24
        and shard_sizes[0] > 3 * shard_sizes[1]
        and max(shard_sizes[1:]) < 1.1 * min(shard_sizes[1:])
    )


def test_fewer_groups_than_shards(spark):
    rows = [(1, "a"), (2, "b"), (3, None), (4, "")]
    assert validate_shard_sizes(
        sharding.assign_shards(create_text_df(spark, rows), shards=24), rows
    ) == [16, 9, 9]
    with pytest.raises(ValueError, match="either"):
        sharding.assign_shards(create_text_df(spark, rows))


def test_written_shards_contain_all_rows(spark, tmp_path):
    docs_df = with_conflicting_columns(create_text_df(spark, edge_case_rows()))
    assignment_df = sharding.assign_shards(docs_df, shards=3)
    sharding.write_shards(docs_df, assignment_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.select("row.*")) == to_multiset(
        row + CONFLICTING_COLUMNS for row in edge_case_rows()
    )
    assert to_multiset(written_df.select("row.doc_id", "shard", "slot")) == to_multiset(
        assignment_df.select("doc_id", "shard", "slot")
    )
