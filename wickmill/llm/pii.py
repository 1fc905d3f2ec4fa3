"""PII detection using weak supervision (Ratner et al., 2016), with no hand-labeled data.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one. Spark counts the vote
patterns across the corpus, and expectation-maximization uses those counts to estimate each labeler's accuracy per
PII kind. The resulting soft labels train a span classifier. The classifier also uses a span's words, shape and
context as features, so it can accept spans on which every labeler abstains.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickmill.llm.documents import text_bytes, unpack_documents
from wickmill.llm.expressions import expand_struct_once, let
from wickmill.llm.pii_candidates import find_candidates
from wickmill.llm.pii_labelers import LABELERS, check, votes
from wickmill.llm.weak_supervision import LabelModel, fit_label_model, fit_logistic
from wickmill.scratch import materialize

THRESHOLD = 0.5
_NUM_FEATURES = 1 << 14
# A negative bias makes spans with only unseen features default to non-PII.
_LOGIT_OFFSET = -2.0
_MAX_SAMPLES_PER_PATTERN = 999
_CANDIDATE_FIELDS = {
    "kind": "string",
    "start": "long",
    "end": "long",
    "is_plain": "boolean",
    "is_valid": "boolean",
}
_CANDIDATE_FIELDS |= dict.fromkeys(("value", "before", "after"), "string")
_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}


class Training(NamedTuple):
    """Training settings. The classifier uses up to about ``sample_rows`` candidates, stratified by vote pattern.

    The label model is not sampled: it uses counts over all candidates.
    """

    sample_rows: int = 20_000
    steps: int = 150
    decay: float = 0.05


def _candidate_spans(text: Column) -> Column:
    candidate_type = pa.struct(
        {name: _ARROW_TYPES[type_name] for name, type_name in _CANDIDATE_FIELDS.items()}
    )

    @F.arrow_udf(
        f"array<struct<{', '.join(map(': '.join, _CANDIDATE_FIELDS.items()))}>>"
    )
    def find_candidates_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [
                    find_candidates(value.as_py().decode(errors="replace"))
                    for value in batch
                ],
                pa.list_(candidate_type),
            )

    return find_candidates_udf(text)


def _hash_features(span: Column, namespace: str, values: Column) -> Column:
    return F.transform(
        values,
        lambda value, index: F.pmod(
            F.hash(span["kind"], F.lit(namespace), index, value), _NUM_FEATURES
        ),
    )


def _surface_features(span: Column) -> Column:
    """Return hashed features for the span's shape, its first and last words, and the surrounding words."""

    def extract_word(text: Column, pattern: str) -> Column:
        return F.regexp_extract(F.lower(text), f"(?U){pattern}", 1)

    value = span["value"]
    before = span["before"]
    after = span["after"]
    shape = F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]", "9")
    span_words = extract_word(value, r"^\W*(\w+)"), extract_word(
        F.reverse(value), r"^\W*(\w+)"
    )
    context_words = (
        extract_word(before, r"(\w+)\W*$"),
        extract_word(before, r"(\w+)\W+\w+\W*$"),
        extract_word(after, r"^\W*(\w+)"),
    )
    return _hash_features(
        span, "surface", F.array(F.lit(""), shape, *span_words, *context_words)
    )


def _vote_features(span: Column, span_votes: Column) -> Column:
    """Return hashed features for the votes. All abstentions map to the same feature, regardless of labeler."""
    return F.zip_with(
        span_votes,
        _hash_features(span, "vote", span_votes),
        lambda vote, feature: F.abs(vote) * feature,
    )


class PiiModel(NamedTuple):
    """A label model for each PII kind seen in training, plus the classifier's coefficients."""

    label_models: dict[str, LabelModel]
    coefficients: np.ndarray

    def reliabilities(self) -> dict[tuple[str, str], float]:
        """Return the estimated probability that a vote is correct, keyed by PII kind and labeler name."""
        return {
            (kind, labeler.__name__): float(reliability)
            for kind, model in self.label_models.items()
            for labeler, reliability in zip(LABELERS, model.reliabilities())
        }

    def probability(self, span: Column) -> Column:
        """Return the classifier's probability that a candidate is PII."""
        weights = F.split(
            F.lit(",".join(f"{coef:.4g}" for coef in self.coefficients)), ","
        ).cast("array<double>")
        features = F.concat(
            _surface_features(span),
            let(votes(span), lambda span_votes: _vote_features(span, span_votes)),
        )
        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    features,
                    F.lit(_LOGIT_OFFSET),
                    lambda acc, feature: acc + weights[feature],
                )
            )
        )

    def accepted(self, spans: Column) -> Column:
        """Return the candidates that are flagged ``is_plain`` or score above the threshold, with ``probability``."""

        def score_span(span: Column) -> Column:
            output_fields = (
                span[name].alias(name) for name in ("kind", "start", "end", "is_plain")
            )
            return F.struct(*output_fields, self.probability(span).alias("probability"))

        return F.filter(
            F.transform(spans, score_span),
            lambda span: span["is_plain"] | (span["probability"] > THRESHOLD),
        )


def _fit_from_candidates(candidates_df: DataFrame, config: Training) -> PiiModel:
    """Fit the label models and the classifier.

    ``is_plain`` spans are known positives. Other spans that fail validation or have no positive vote are negatives.
    """
    span = F.col("span")
    pattern_cols = ("kind", "is_plain", "votes")
    votes_df = candidates_df.select(F.explode("spans").alias("span")).select(
        "span", "span.kind", "span.is_plain"
    )
    votes_df = materialize(votes_df.withColumn("votes", votes(span)))
    pattern_counts = sorted(votes_df.groupBy(*pattern_cols).count().collect())
    if not pattern_counts:
        return PiiModel({}, np.zeros(_NUM_FEATURES))

    label_models, soft_labels = {}, {}
    for kind in sorted({row.kind for row in pattern_counts}):
        _, is_plain, vote_matrix, counts = map(
            np.array, zip(*(row for row in pattern_counts if row.kind == kind))
        )
        is_negative = (vote_matrix[:, LABELERS.index(check)] < 0) | (
            vote_matrix.max(axis=1) < 1
        )
        known_labels = np.select([is_plain, is_negative], [1.0, 0.0], np.nan)
        label_models[kind], labels = fit_label_model(vote_matrix, counts, known_labels)
        soft_labels |= {
            (kind, plain, *row): label
            for plain, row, label in zip(is_plain, vote_matrix, labels)
        }

    samples_per_pattern = max(
        1, min(_MAX_SAMPLES_PER_PATTERN, config.sample_rows // len(pattern_counts))
    )
    sample_rank = F.row_number().over(
        Window.partitionBy(*pattern_cols).orderBy(F.xxhash64(span))
    )
    sampled_df = votes_df.withColumn("draw", sample_rank).filter(
        F.col("draw") <= samples_per_pattern
    )
    sample = sorted(
        sampled_df.select(
            *pattern_cols, _surface_features(span), _vote_features(span, F.col("votes"))
        ).collect()
    )
    labels = np.array(
        [soft_labels[row.kind, row.is_plain, *row.votes] for row in sample]
    )
    surface_features, vote_features = (
        np.array([row[column] for row in sample]) for column in (-2, -1)
    )
    # Add a copy of each span with its votes masked, so the classifier learns to predict without them.
    features = np.block(
        [[surface_features, vote_features], [surface_features, 0 * vote_features]]
    )
    sample_weights = np.repeat([1.0, 0.5], len(sample))
    coefficients = fit_logistic(
        features,
        np.tile(labels, 2),
        sample_weights,
        _NUM_FEATURES,
        _LOGIT_OFFSET,
        config.steps,
        config.decay,
    )
    return PiiModel(label_models, coefficients)


def _extract_candidates(docs: DataFrame) -> DataFrame:
    return docs.select(
        docs["doc_id"].cast("long"), _candidate_spans(text_bytes()).alias("spans")
    )


def fit_pii(docs: DataFrame, config: Training = Training()) -> PiiModel:
    """Fit a PII model from labeler votes on all documents. The result is independent of row order and partitioning."""
    return _fit_from_candidates(_extract_candidates(docs), config)


def find_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for every row. If ``model`` is omitted, fit one without rereading the text.

    Each span has a ``kind``, ``start`` and exclusive ``end`` in code points, and the classifier's ``probability``.
    Emails, IPv4 addresses, card numbers of 16 to 19 digits and international phone numbers that pass validation are
    always reported (``is_plain``). Spans are sorted by kind (``pii_candidates.KINDS`` order), then start, and may
    overlap. Null and empty texts have no spans, identical texts get identical spans, and a probability of exactly
    0.5 is rejected.
    """
    candidates_df = _extract_candidates(docs)
    if model is None:
        candidates_df = materialize(candidates_df)
        model = _fit_from_candidates(candidates_df, Training())
    return candidates_df.withColumn("spans", model.accepted(F.col("spans")))


def redact_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``. Overlaps are merged; nulls are preserved."""
    model = model or fit_pii(docs)

    @F.arrow_udf("string")
    def mask_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(_masked, texts.to_pylist(), spans.to_pylist()), pa.string())

    candidates_df = docs.select(
        F.struct("*").alias("row"), _candidate_spans(text_bytes()).alias("spans")
    )
    detected_df = candidates_df.select(
        "row",
        expand_struct_once(F.struct(model.accepted(F.col("spans")).alias("spans"))),
    )
    return unpack_documents(
        detected_df, mask_spans_udf(F.col("row.text").cast("binary"), "spans")
    )


def _masked(data: bytes | None, spans: list[dict]) -> str | None:
    if data is None:
        return None
    text = data.decode(errors="replace")
    parts = []
    prev_end = 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= prev_end:
            parts += [text[prev_end : span["start"]], f"[{span['kind'].upper()}]"]
        prev_end = max(prev_end, span["end"])
    return "".join([*parts, text[prev_end:]])
