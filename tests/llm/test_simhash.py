"""Test SimHash fingerprints and their connected components."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    create_text_df,
    edge_case_rows,
    physical_plan,
    random_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from wickmill.llm import queries, simhash
from wickmill.session import configured


def assert_report_matches_reference(spark, data_dir):
    rows = read_rows(data_dir)
    expected = [
        (doc_id, f"{brute_force.simhash(text):016x}", component)
        for (doc_id, text), component in zip(rows, brute_force.component_ids(rows))
    ]
    assert to_multiset(
        queries.simhash_components(spark, data_dir).drop("component_size")
    ) == to_multiset(expected)


def test_report_matches_brute_force(spark, recorded):
    assert_report_matches_reference(spark, recorded)


def test_report_handles_edge_case_rows_short_texts_and_tied_bit_votes(spark, tmp_path):
    rows = [
        (1, "One"),
        (2, "one  "),
        (3, "two words"),
        (4, "just four words here"),
        (5, random_text(5, 70_000)),
    ]
    assert_report_matches_reference(
        spark, write_corpus(tmp_path, documents=rows + edge_case_rows())
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(3, 1024), (3, 24), (0, 1024), (5, 1024)]
)
def test_components_match_brute_force_for_chains_and_skewed_buckets(
    spark, max_distance, bucket_limit
):
    rng = random.Random(max_distance)

    def flip_bits(value, num_bits, positions=range(64)):
        return value ^ sum(
            1 << position for position in rng.sample(positions, num_bits)
        )

    fingerprints = [rng.getrandbits(64)]
    for _ in range(150):
        fingerprints.append(
            flip_bits(fingerprints[-1], rng.randint(0, max_distance + 1))
        )
    fingerprints += [
        flip_bits(fingerprints[0], rng.randint(2, 6), range(20, 64)) for _ in range(150)
    ]
    signed_fingerprints = [
        fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints
    ]
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in signed_fingerprints], "fingerprint long"
    )
    expected = brute_force.connected_components(signed_fingerprints, max_distance)
    roots_df = simhash.with_component_root(fingerprints_df, max_distance, bucket_limit)
    assert to_multiset(roots_df) == to_multiset(
        (fingerprint, min(expected[fingerprint])) for fingerprint in signed_fingerprints
    )


def test_rejects_bucket_limit_too_small_to_reach_by_splitting(spark):
    with pytest.raises(ValueError, match="bucket_limit"):
        simhash.with_component_root(spark.range(1).toDF("fingerprint"), bucket_limit=4)


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = random_text(1, 3000)
    rows = [
        (7, long_text),
        *2 * [(3, f"{long_text} more")],
        (None, long_text),
        (None, random_text(2, 50)),
        (9, None),
        (10, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(create_text_df(spark, rows))
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        rows[index] + CONFLICTING_COLUMNS for index in (1, 4, 5)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_shuffles_texts_only_when_dropped_keys_exceed_broadcast_threshold(
    spark, broadcast_bytes
):
    rows = [(i, random_text(i if i % 3 else 0, 40)) for i in range(60)] + [
        (None, random_text(1, 40)),
        (None, random_text(99, 40)),
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = simhash.drop_near_duplicates(
            create_text_df(spark, rows), broadcast_bytes=broadcast_bytes
        )
        assert ("Exchange hashpartitioning" in physical_plan(deduplicated_df)) == (
            broadcast_bytes == 0
        )
        assert to_multiset(deduplicated_df) == to_multiset(
            [rows[0], *(row for row in rows[:60] if row[0] % 3), rows[-1]]
        )
