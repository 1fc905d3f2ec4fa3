"""Test the GRU network and toxicity scoring. The toxic words in this file are synthetic."""

import zlib
from unittest import mock

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    to_multiset,
    create_text_df,
    edge_case_rows,
    random_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from wickmill.llm import gru, queries, toxicity
from wickmill.llm.toxicity_model import WINDOW_STRIDE, WINDOW_WORDS, ToxicityModel

TOXIC_WORDS = ["grobwit", "grobwits", "grobwitted", "snarx"]
LABELLED_DOCS = [
    (
        i,
        f"{random_text(i, i % 70)} {TOXIC_WORDS[i % 4] * (i % 3 == 0)} {random_text(-i - 999, i % 40)}",
    )
    for i in range(600)
]
LABELS = [(i, int(i % 3 == 0)) for i in range(600)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (1, None), (3, 0), (-99, 1), (9005, 0), (9001, 0)]
    labels_df = spark.createDataFrame(
        LABELS + edge_case_labels, "doc_id long, toxic int"
    )
    return toxicity.fit_toxicity(
        with_conflicting_columns(
            create_text_df(spark, LABELLED_DOCS + edge_case_rows())
        ),
        with_conflicting_columns(labels_df),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: 5 * values.astype(float)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    weight_grads, input_grads = gru.ForwardPass(
        weights, inputs, mask, for_training=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    gru.ForwardPass(weights, inputs, mask).logits @ logit_grads
                )
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                gradient[index], abs=1e-7
            )


def reference_embedding(model, word):
    """Concatenate the word embedding with the max-pooled byte 3-gram and 5-gram embeddings of the space-padded word."""
    padded = f" {word} ".encode()
    ngrams = [
        int.from_bytes(padded[offset : offset + size], "little")
        for offset in range(len(padded) - 1)
        for size in (3, 5)
    ]
    word_key = np.array([xxhash.xxh3_64_intdigest(word.encode())], np.uint64).view(
        np.int64
    )
    lookups = (model._words, word_key), (model._grams, np.array(ngrams))
    return np.concatenate(
        [table.vectors[table.rows_of(keys)].max(axis=0) for table, keys in lookups]
    )


def reference_window_score(weights, vectors):
    """Score a zero-padded window with the standard GRU equations, one time step and direction at a time."""
    padded = [*vectors, *[0 * vectors[0]] * (WINDOW_WORDS - len(vectors))]
    states = []
    for direction, step in enumerate((1, -1)):
        state = np.zeros(weights["state"].shape[-1])
        direction_states = []
        for vector in padded[::step]:
            input_proj = np.split(
                weights["input"][direction] @ vector + weights["bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["state"][direction] @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            direction_states.append(state)
        states.append(direction_states[::step][: len(vectors)])
    states = np.hstack(states)
    attention = np.exp(states @ weights["attention"])
    return 1 / (
        1
        + np.exp(
            -attention @ states @ weights["output"] / attention.sum()
            - weights["offset"][0]
        )
    )


@pytest.mark.parametrize("length", [1, 31, 32, 33, 57, 200])
def test_score_matches_max_reference_window_score(model, length):
    for words in (
        random_text(length, length).split(),
        [*random_text(length, length - 1).split(), "snarx"],
    ):
        vectors, last_start = [reference_embedding(model, word) for word in words], max(
            0, length - WINDOW_WORDS
        )
        starts = [*range(0, last_start, WINDOW_STRIDE), last_start]
        scores = [
            reference_window_score(model.weights, vectors[start : start + WINDOW_WORDS])
            for start in starts
        ]
        [score], [start] = model.score([" ".join(words).encode()])
        assert (
            score == pytest.approx(max(scores), rel=1e-3) == scores[starts.index(start)]
        )


def test_returns_first_window_when_scores_tie(model):
    repeated_text = " ".join([*random_text(1, WINDOW_STRIDE - 1).split(), "snarx "])
    assert model.score(
        [(repeated_text * 9 + random_text(1, WINDOW_WORDS - WINDOW_STRIDE)).encode()]
    )[1].tolist() == [0]


def test_trains_on_untruncated_texts_and_learns_toxic_word_found_only_in_long_texts(
    spark,
):
    long_rows = [
        (
            i,
            f"{random_text(i, 900 * i)} {'blorvax' * (i % 2)} {random_text(-i, 13_000 - 900 * i)}",
        )
        for i in range(14)
    ]
    rows = long_rows + [
        (i, f"{random_text(i, 30)} {'snarx' * (i % 20 == 1)}") for i in range(100, 200)
    ]
    labels_df = create_text_df(spark, rows).selectExpr(
        "doc_id", "int(text RLIKE 'blorvax|snarx') AS toxic"
    )
    with mock.patch.object(
        ToxicityModel, "learn", autospec=True, side_effect=ToxicityModel.learn
    ) as learn_spy:
        fitted_model = toxicity.fit_toxicity(create_text_df(spark, rows), labels_df)
    assert min(len(text) for _, text in long_rows) > 100_000
    assert {text for call in learn_spy.call_args_list for text in call.args[1]} == {
        text.encode() for _, text in rows
    }
    scores, _ = fitted_model.score(
        [
            f"{random_text(777, 50)} {word} {random_text(778, 50)}".encode()
            for word in ("blorvax", "")
        ]
    )
    assert scores[0] > 0.5 > scores[1]


def test_detects_single_toxic_word_anywhere_in_long_text(model):
    words = random_text(5000, 3001).split()
    positions = [*range(60), 1500, 2999, 3000, 3001]
    scores, starts = model.score(
        [
            " ".join([*words[:position], "SNARX!", *words[position:]]).encode()
            for position in positions
        ]
    )
    assert scores.min() > 0.5 > model.score([" ".join(words).encode()])[0][0]
    assert all(
        start <= position < start + WINDOW_WORDS
        for start, position in zip(starts, positions)
    )


def test_character_ngrams_generalize_to_unseen_word(model):
    texts = [
        f"{random_text(7000, 20)} {word} {random_text(7001, 20)}".encode()
        for word in ("grobwitty", "pretty")
    ]
    scores, _ = model.score(texts)
    assert scores[0] > 10 * scores[1]


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    scores_df = toxicity.score_toxicity(
        with_conflicting_columns(create_text_df(spark, edge_case_rows())), model
    )
    assert to_multiset(
        scores_df.selectExpr("doc_id", "score BETWEEN 0 AND 0.5", "predicted")
    ) == to_multiset((doc_id, True, 0) for doc_id, _ in edge_case_rows())


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    flipped_labels = [
        (i, label ^ (zlib.crc32(str(i).encode()) % 5 == 0)) for i, label in LABELS
    ]
    make_temp_dir = tmp_path_factory.mktemp
    data_dirs = [
        write_corpus(make_temp_dir("corpus"), documents=LABELLED_DOCS, labels=labels)
        for labels in (LABELS, flipped_labels)
    ]
    original_pdf, flipped_pdf = (
        queries.toxicity_scores(spark, data_dir).orderBy("doc_id").toPandas()
        for data_dir in data_dirs
    )
    assert original_pdf.held_out.tolist() == [
        original != flipped for original, flipped in zip(LABELS, flipped_labels)
    ]
    assert original_pdf.score.tolist() == pytest.approx(
        flipped_pdf.score.tolist(), abs=1e-6
    )


def test_accuracy_on_held_out_documents(spark, recorded):
    data_dir = recorded.replace("sf0.01", "sf0.1")
    scores_pdf = queries.toxicity_scores(spark, data_dir).toPandas()
    assert sorted(scores_pdf.doc_id) == sorted(row[0] for row in read_rows(data_dir))
    held_out_pdf = (
        scores_pdf.assign(
            toxic=scores_pdf.doc_id.map(dict(read_rows(data_dir, "labels")))
        )
        .query("held_out")
        .dropna()
    )
    toxic_scores, non_toxic_scores = (
        held_out_pdf.score[held_out_pdf.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > non_toxic_scores).mean() > 0.95
    assert (toxic_scores >= 0.5).mean() > 0.9 and (
        non_toxic_scores >= 0.5
    ).mean() < 0.02
