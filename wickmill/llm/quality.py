"""Document quality rules, with failures recorded in a bitmask.

Scanning the text is the expensive step, so it happens once: ``compute_quality_metrics`` computes every metric and
sets one bit for each rule that a document fails. A policy is a mask over those bits. Changing the policy or
measuring the effect of one rule needs only the stored metrics, not the text. Everything runs in the JVM.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.llm.documents import unpack_documents, text_or_empty
from wickmill.llm.expressions import (
    count_covered_positions,
    expand_struct_once,
    let,
    matches,
    sliding_map,
    sliding_reduce,
    union_boundaries,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 8

# Failure condition for each rule. Order determines the bit position, so only append to keep stored metrics valid.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "broken_encoding": "100 * n_broken > 5 * word_chars",
    "bullet_list": "n_lines >= 5 AND 100 * n_bullet_lines > 90 * n_lines",
    "teasers": "n_lines >= 5 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "stuttering": "100 * n_echoes > 50 * n_words",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


class Policy(NamedTuple):
    """A versioned set of rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def extended(self, version: str, rules: tuple[str, ...]) -> "Policy":
        return Policy(version, self.rules + rules)

    def violations(self) -> Column:
        """Return ``failed_bits`` masked to the rules in this policy."""
        return F.col("failed_bits").bitwiseAND(self.mask)


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_passages"))
STANDARD_POLICY = BASE_POLICY.extended(
    "v2",
    (
        "many_symbols",
        "odd_word_length",
        "repeated_lines",
        "few_letters",
        "shouting",
        "broken_encoding",
        "stuttering",
    ),
)
PROSE_ONLY_POLICY = STANDARD_POLICY.extended("v3", ("bullet_list", "teasers"))
POLICIES = (BASE_POLICY, STANDARD_POLICY, PROSE_ONLY_POLICY)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. A hash prefilter rules out most texts; the rest are compared exactly."""
    ngrams = sliding_map(words, REPEAT_WINDOW, lambda window: F.array_join(window, " "))
    indexed_ngrams = F.transform(
        ngrams,
        lambda ngram, start: F.struct(ngram.alias("words"), start.alias("start")),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, index - 1)["words"],
                F.get(sorted_ngrams, index + 1)["words"],
            )

        starts = F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])
        spans = F.transform(
            starts,
            lambda start: F.struct(
                start.alias("start"), (start + REPEAT_WINDOW).alias("end")
            ),
        )
        return count_covered_positions(union_boundaries(spans))

    may_repeat = (
        let(sliding_map(words, REPEAT_WINDOW, F.xxhash64), _count_duplicates) > 0
    )
    return F.when(
        may_repeat, let(F.sort_array(indexed_ngrams), count_covered_words)
    ).otherwise(0)


def _text_metrics(text: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_echoes": F.size(
                F.array_remove(sliding_reduce(words, 2, operator.eq), False)
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_broken": count_chars(r"\x00-\x08\x0E-\x1F�"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        matches(text, WORD_PATTERN),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _build_quality_metrics(docs: DataFrame, passthrough_col: Column | str) -> DataFrame:
    bits = (
        F.when(F.expr(condition), RULE_BITS[rule]).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    metrics = docs.select(
        passthrough_col, expand_struct_once(_text_metrics(text_or_empty()))
    )
    return metrics.withColumn(
        "failed_bits", reduce(lambda left, right: left.bitwiseOR(right), bits)
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failed_bits`` for every row, without a shuffle.

    Words are split on ASCII whitespace, and blank lines are ignored. A null or empty text has all metrics equal
    to 0 and fails only ``too_few_words``. A value exactly on a threshold passes. Rows are processed independently,
    so null and duplicate ids have no effect. Other columns are ignored.
    """
    return _build_quality_metrics(docs, "doc_id")


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag, and the violated rules as ``rejected_by``."""
    violated_rules = (
        F.when(policy.violations().bitwiseAND(bit) != 0, rule)
        for rule, bit in RULE_BITS.items()
    )
    return metrics.withColumns(
        {
            "policy": F.lit(policy.version),
            "kept": policy.violations() == 0,
            "rejected_by": F.concat_ws(",", *violated_rules),
        }
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the documents kept with the rule disabled and enabled.

    The metrics are first aggregated to one row per ``failed_bits`` value. ``always_with`` is the bitmask of rules
    that fail whenever this one does, and ``ever_with`` of those that fail with it at least once; both are null
    for a rule that never fails. Empty input returns no rows.
    """
    variants = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(bit).cast("long").alias("bit"),
        )
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]
    return (
        metrics.groupBy("failed_bits")
        .agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("*", F.inline(F.array(*variants)))
        .groupBy("policy", "rule", F.expr("mask & bit != 0").alias("in_policy"))
        .agg(
            F.expr("sum(if(failed_bits & bit != 0, documents, 0)) AS n_failing"),
            F.expr(
                "sum(if(failed_bits & mask & ~bit = 0, documents, 0)) AS kept_without"
            ),
            F.expr(
                "sum(if(failed_bits & (mask | bit) = 0, documents, 0)) AS kept_with"
            ),
            F.expr(
                "sum(if(failed_bits & (mask | bit) = bit, words, 0)) AS words_at_stake"
            ),
            F.expr(
                "bit_and(failed_bits) FILTER (WHERE failed_bits & bit != 0) AS always_with"
            ),
            F.expr(
                "bit_or(failed_bits) FILTER (WHERE failed_bits & bit != 0) AS ever_with"
            ),
        )
    )


def drop_low_quality(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass the policy, preserving all their columns."""
    return unpack_documents(
        apply_policy(
            _build_quality_metrics(docs, F.struct("*").alias("row")), policy
        ).filter("kept")
    )
