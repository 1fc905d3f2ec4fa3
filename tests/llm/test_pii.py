"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random
import re
import time

import numpy as np
import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    create_text_df,
    edge_case_rows,
    random_text,
    read_rows,
    sha256,
    with_conflicting_columns,
    write_corpus,
)
from wickmill.llm import pii, queries
from wickmill.llm.pii_candidates import find_candidates
from wickmill.llm.weak_supervision import fit_label_model


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_DETECTORS[kind][1](match[0])
    ]


def reference_report(doc_id, text):
    spans = reference_spans(text)
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *(sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS),
        sha256(serialized_spans),
        serialized_spans,
        0,
    )


def random_labelled_span(rng):
    """Return a random ``(preceding context, span text, PII kind)``. The kind is None if the span is not PII."""

    def fill_digits(template):
        return "".join(
            str(rng.randint(1, 5)) if char == "9" else char for char in template
        )

    def choose(options):
        return rng.choice(options.split(","))

    name = f"{choose('Anna,John,Pierre,Carmen,Oyelaran')} {choose('Smith,Müller,Dupont,García,Okonkwo')}"
    return rng.choice(
        [
            (choose("signed by,my name is,mrs"), name, "name"),
            (
                choose("call,her phone is,tel"),
                fill_digits(choose("(999) 999-9999,999-999-9999")),
                "phone",
            ),
            (
                choose("his ssn is,social security number"),
                fill_digits("999-99-9999"),
                "national_id",
            ),
            (
                choose("my birthday is,her dob is"),
                fill_digits("2009-09-19"),
                "birth_date",
            ),
            (
                choose("lives at,deliver to"),
                f"{fill_digits('99')} {choose('Elm,Mill,Station')} {choose('Street,Road')}",
                "address",
            ),
            (
                choose("write to,my email is"),
                f"{choose('ann,bob')} [at] {choose('gmail,nowhere')} [dot] com",
                "email",
            ),
            (
                choose("see,about"),
                f"{choose('The,New,Open,Big')} {choose('Bank,Harbour,Source,City')}",
                None,
            ),
            (choose("order,serial,item"), fill_digits("99 999 999"), None),
            (choose("released,until"), fill_digits("2009-09-19"), None),
            (choose("copyright,since"), f"{fill_digits('2009')} Acme Inc", None),
        ]
    )


def labelled_corpus(seed, n_docs):
    rng = random.Random(seed)
    rows = []
    true_spans = set()
    for doc_id in range(n_docs):
        context, value, kind = random_labelled_span(rng)
        prefix = f"{random_text(seed + doc_id, 6)} {context} "
        rows.append((doc_id, f"{prefix}{value} {random_text(-seed - doc_id, 6)}"))
        true_spans |= (
            {(doc_id, kind, len(prefix), len(prefix + value))} if kind else set()
        )
    return rows, true_spans


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii(
        with_conflicting_columns(
            create_text_df(spark, labelled_corpus(1, 2000)[0] + edge_case_rows())
        )
    )


def test_report_includes_regex_spans_and_adds_only_missed_cards(spark, recorded):
    texts = dict(read_rows(recorded))
    report = queries.personal_data_spans(spark, recorded).collect()
    expected = {
        doc_id: reference_report(doc_id, text) for doc_id, text in texts.items()
    }
    assert any(row[6] for row in expected.values())
    assert to_multiset(row[:6] for row in report) == to_multiset(
        row[:6] for row in expected.values()
    )
    for row in report:
        actual_spans, regex_spans = (
            set(spans.split(",")) - {""}
            for spans in (row.spans, expected[row.doc_id][6])
        )
        assert (
            regex_spans <= actual_spans
            and len(actual_spans - regex_spans) == row.n_learned
        )
        for kind, start, end in (
            span.split(":") for span in actual_spans - regex_spans
        ):
            assert kind == "card" and reference_spans(
                texts[row.doc_id][int(start) : int(end)]
            )


def test_handles_edge_case_rows_and_code_point_offsets(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        (1, "🙂é a@b.c@d.e 1.2.3.256 001.2.3.4 +49 30 1234567"),
        (2, "東京 4111 1111 1111 1111"),
    ]
    report = queries.personal_data_spans(spark, write_corpus(tmp_path, documents=rows))
    assert to_multiset(report) == to_multiset(reference_report(*row) for row in rows)


def test_plain_candidates_match_reference_regexes_on_random_texts():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"@@...--++ ()é\na01",
        "bc",
        "25",
        "256",
        "1.2",
        "4111",
        "4111111111111111",
        "z" * 150,
        " " * 90,
    ]
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=rng.randrange(80)))
        assert [span[:3] for span in find_candidates(text) if span.is_plain] == (
            expected := reference_spans(text)
        ), text
        seen_kinds |= {span[0] for span in expected}
    assert seen_kinds == set(REFERENCE_DETECTORS)


@pytest.mark.parametrize(
    "piece", ["a", "7", "1.", "1 ", "+1", "a@", "Ab", "+1" + "(" * 999, "a[at]"]
)
def test_candidate_search_takes_linear_time_on_repetitive_input(piece):
    start = time.process_time()
    find_candidates(piece * (400_000 // len(piece)) + "@b.c")
    assert time.process_time() - start < 5


def test_expectation_maximisation_recovers_reliabilities_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.6, 0.6, 0.6])
    true_labels = rng.random(50_000) < 0.3
    is_correct = rng.random((len(true_labels), 5)) < accuracies
    has_vote = rng.random((len(true_labels), 5)) < 0.7
    votes = np.where(is_correct == true_labels[:, None], 1, -1) * has_vote
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model, _ = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert label_model.reliabilities() == pytest.approx(accuracies, abs=0.04)
    assert ((label_model.probabilities(votes) > 0.5) == true_labels).mean() > (
        (votes.sum(axis=1) > 0) == true_labels
    ).mean() + 0.05


def test_precision_and_recall_on_held_out_texts(spark, model):
    rows, true_spans = labelled_corpus(10_000, 600)
    predicted_spans = {
        (row.doc_id, *span[:3])
        for row in pii.find_pii(create_text_df(spark, rows), model).collect()
        for span in row.spans
    }
    assert len(predicted_spans & true_spans) > 0.95 * max(
        len(predicted_spans), len(true_spans)
    )
    assert model.reliabilities()["name", "gazetteer"] > 0.9


def test_classifier_detects_name_when_all_labelers_abstain(spark, model):
    rows = [(1, "ho ka Oyelaran Okonkwo mu ne"), (2, "ho ka Open Harbour mu ne")]
    detected_df = pii.find_pii(create_text_df(spark, rows), model).selectExpr(
        "doc_id", "spans.kind"
    )
    assert to_multiset(detected_df) == to_multiset([(1, ["name"]), (2, [])])


def test_redaction_preserves_other_text_and_columns(spark, model):
    rows = [
        (1, "é a@b.org, signed by Anna Smith!"),
        (2, "+12345678@b.org"),
        (None, None),
        (3, ""),
    ]
    expected = [(1, "é [EMAIL], signed by [NAME]!"), (2, "[EMAIL]"), *rows[2:]]
    assert to_multiset(
        pii.redact_pii(with_conflicting_columns(create_text_df(spark, rows)), model)
    ) == to_multiset(row + CONFLICTING_COLUMNS for row in expected)
