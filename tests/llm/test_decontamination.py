"""Tests for benchmark decontamination."""

import random
import re
from unittest import mock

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
    sha256,
    with_conflicting_columns,
)
from wickmill.llm import decontamination, queries
from wickmill.session import configured


def assert_overlap_matches_reference(spark, rows, items, **options):
    docs = with_conflicting_columns(create_text_df(spark, rows))
    benchmark = with_conflicting_columns(create_text_df(spark, items, "item_id"))
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            [position for span in row.hit_spans for position in range(*span)],
            row.item_ids,
        )
        for row in decontamination.benchmark_overlap(
            docs, benchmark, **options
        ).collect()
    ]
    overlaps = brute_force.find_overlaps(rows, items, options.get("window_words", 10))
    expected = [
        (row[0], n_words, len(hits), sorted(hits), sorted(item_ids))
        for row, (n_words, hits, item_ids) in zip(rows, overlaps)
    ]
    assert to_multiset(actual) == to_multiset(expected)
    return sum(row[2] > 0 for row in expected)


def test_report_matches_brute_force(spark, recorded):
    rows = read_rows(recorded)
    expected = [
        (
            row[0],
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            bool(hits),
        )
        for row, (n_words, hits, item_ids) in zip(
            rows, brute_force.find_overlaps(rows, read_rows(recorded, "benchmark"))
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.benchmark_contamination(spark, recorded)) == to_multiset(
        expected
    )


def test_detects_ten_word_overlap_at_any_offset_but_not_nine(spark):
    item_words = random_text(0, 40).split()
    rows = [
        (
            100 * length + start,
            f"{random_text(start + 1, start % 7)} {'; '.join(item_words[start : start + length]).title()}",
        )
        for length in (9, 10)
        for start in range(31)
    ]
    assert (
        assert_overlap_matches_reference(
            spark, rows, [(1, " ".join(item_words).title())]
        )
        == 31
    )


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_bytes": 0}, {"window_words": 4}, {"gram_words": 2}]
)
def test_handles_short_items_and_hash_ties(spark, options):
    rng = random.Random(3)

    def generate_text(n_words):
        return " ".join(rng.choices(["a", "B", "é"], [5, 3, 1], k=n_words))

    rows = [(i, generate_text(rng.randint(0, 60))) for i in range(60)] + [
        (60, "a " * 50),
        (61, "x-ray"),
        (62, "yes"),
    ]
    items = [
        (i, generate_text(n_words))
        for i, n_words in enumerate([4, 5, 6, 7, 9, 10, 11, 30, 30, 30])
    ]
    items += [(20, "a " * 12), (21, "X ray"), (22, "yes!"), (23, "é é é")]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert assert_overlap_matches_reference(spark, rows, items, **options) > 10


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    items = [
        (1, None),
        (2, "?!"),
        (None, random_text(9011, 12)),
        (3, random_text(9007, 15)),
        (3, random_text(9007, 15)),
        (4, "東京"),
    ]
    items += [
        (10, random_text(9007, 10)),
        (5, random_text(9008, 40)),
        (6, " ".join(random_text(9005, 30_000).split()[-10:])),
    ]
    assert assert_overlap_matches_reference(spark, edge_case_rows(), items) == 6
    assert assert_overlap_matches_reference(spark, edge_case_rows(), []) == 0


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, random_text(1, 30)),
        (None, random_text(1, 30)),
        (1, random_text(2, 30)),
        (None, None),
        (None, None),
    ]
    clean_df = decontamination.drop_contaminated(
        with_conflicting_columns(create_text_df(spark, rows)),
        create_text_df(spark, [rows[0]], "item_id"),
    )
    assert to_multiset(clean_df) == to_multiset(
        row + CONFLICTING_COLUMNS for row in rows[2:]
    )


def test_plan_avoids_python_udfs_and_per_fingerprint_text_copies(spark):
    plans = []
    original_materialize = decontamination.materialize

    def capture_plan_and_materialize(df):
        plans.append(physical_plan(df))
        return original_materialize(df)

    docs = spark.range(3).selectExpr(
        "id AS doc_id", "repeat('a b ', int(id) * 6) AS text"
    )
    items = spark.range(12).selectExpr(
        "id AS item_id", "left(repeat('a b ', 6), int(id) * 2) AS text"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        with mock.patch.object(
            decontamination, "materialize", capture_plan_and_materialize
        ):
            plans.append(physical_plan(decontamination.benchmark_overlap(docs, items)))
    assert not re.search("Python|Arrow|Pandas|RDD", "".join(plans))
    codegen_stage_ids = re.findall(
        r"\*\((\d+)\) (?:BroadcastHashJoin \[fingerprint|Generate explode\(marks)",
        plans[1],
    )
    assert len(codegen_stage_ids) == 2 and len(set(codegen_stage_ids)) == 1
