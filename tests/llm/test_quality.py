"""Tests for quality metrics, filtering policies and rule ablations."""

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
)
from wickmill.llm import quality, queries

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# One synthetic failing text per quality rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": random_text(1, 19),
    "repeated_passages": f"{random_text(2, 8)} {random_text(3, 30)} {random_text(2, 8)}",
    "many_symbols": random_text(4, 30).replace(" ", " | "),
    "odd_word_length": " ".join(
        random_text(seed, 6).replace(" ", "") for seed in range(30)
    ),
    "repeated_lines": random_text(5, 40) + "\nmenu" * 4,
    "few_letters": " ".join(str(1000 + number) for number in range(30)),
    "shouting": random_text(6, 30).upper(),
    "broken_encoding": random_text(7, 30).replace(" ", "� "),
    "bullet_list": "\n".join(f"- {random_text(seed, 6)}" for seed in range(6)),
    "teasers": "\n".join(f"{random_text(seed, 6)}..." for seed in range(6)),
    "stuttering": " ".join(
        f"{word} {word} {word}" for word in random_text(8, 10).split()
    ),
}


def test_report_matches_brute_force(spark, recorded):
    expected = []
    for doc_id, text in read_rows(recorded):
        metrics = brute_force.quality_metrics(text)
        expected.append(
            (doc_id, *metrics, metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0])
        )
    report = queries.quality_rules(spark, recorded)
    assert to_multiset(
        report.select("doc_id", *BASE_METRICS, "base_failed")
    ) == to_multiset(expected)
    assert report.where("kept AND base_failed").isEmpty()


def test_filter_decisions_agree_with_quality_labels(spark, recorded):
    labels_df = spark.read.parquet(f"{recorded}/labels.parquet")
    labelled_pdf = (
        queries.quality_rules(spark, recorded)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert labelled_pdf.kept[labelled_pdf.quality == 1].all()
    assert labelled_pdf.kept[labelled_pdf.quality == 0].mean() < 0.1


def test_computes_metrics_for_edge_case_rows(spark):
    rows = edge_case_rows() + [
        (1, "x " * 9),
        (2, "x " * 8),
        (3, "one\n \none\n \none \nOne"),
        (4, "a b c " * 5 + "d"),
    ]
    metrics_df = quality.compute_quality_metrics(
        with_conflicting_columns(create_text_df(spark, rows))
    )
    assert to_multiset(metrics_df.select("doc_id", *BASE_METRICS)) == to_multiset(
        (doc_id, *brute_force.quality_metrics(text)) for doc_id, text in rows
    )
    assert {row.failed_bits for row in metrics_df.where("n_words = 0").collect()} == {
        quality.RULE_BITS["too_few_words"]
    }


def test_each_rule_sets_its_own_bit(spark):
    rows = [
        (quality.RULE_BITS[rule], LOW_QUALITY_TEXTS[rule]) for rule in quality.RULES
    ] + [(0, random_text(0, 20))]
    assert all(
        row.doc_id == row.failed_bits
        for row in quality.compute_quality_metrics(
            create_text_df(spark, rows)
        ).collect()
    )


@pytest.mark.parametrize(("filler", "kept"), [(42, True), (41, False)])
def test_repetition_threshold_allows_exactly_thirty_percent(spark, filler, kept):
    docs = create_text_df(
        spark,
        [(1, f"{random_text(1, 9)} {random_text(2, filler)} {random_text(1, 9)}")],
    )
    result = quality.apply_policy(quality.compute_quality_metrics(docs)).first()
    assert (result.n_repeat_words, result.kept) == (18, kept)
    assert result.rejected_by == ("" if kept else "repeated_passages")


def test_ablations_match_applying_modified_policy(spark):
    texts = [*LOW_QUALITY_TEXTS.values(), random_text(0, 30), "SHORT AND LOUD", None]
    metrics_df = quality.compute_quality_metrics(
        create_text_df(spark, enumerate(texts))
    )
    failure_masks = [row.failed_bits for row in metrics_df.collect()]
    report = {
        (row.policy, row.rule): row
        for row in quality.compute_rule_ablations(metrics_df).collect()
    }
    for policy in quality.POLICIES:
        for rule, bit in quality.RULE_BITS.items():
            row = report[policy.version, rule]
            assert row.in_policy == (rule in policy.rules)
            assert row.kept_without == sum(
                not bits & policy.mask & ~bit for bits in failure_masks
            )
            assert row.kept_with == sum(
                not bits & (policy.mask | bit) for bits in failure_masks
            )
    shouting_row = report["v2", "shouting"]
    assert (
        shouting_row.n_failing,
        shouting_row.words_at_stake,
        shouting_row.always_with,
    ) == (2, 30, quality.RULE_BITS["shouting"])
    assert (
        shouting_row.ever_with
        == quality.RULE_BITS["shouting"] | quality.RULE_BITS["too_few_words"]
    )


def test_filtering_preserves_extra_columns_and_computes_metrics_once(spark, recorded):
    rows = [
        (1, random_text(1, 30)),
        (1, random_text(1, 30)),
        (None, random_text(2, 30)),
        (3, None),
        (4, LOW_QUALITY_TEXTS["shouting"]),
    ]
    assert to_multiset(
        quality.drop_low_quality(with_conflicting_columns(create_text_df(spark, rows)))
    ) == to_multiset(row + CONFLICTING_COLUMNS for row in rows[:3])
    plan = physical_plan(
        quality.drop_low_quality(spark.read.parquet(f"{recorded}/documents.parquet"))
    )
    assert plan.count("regexp_extract_all") == 1
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
