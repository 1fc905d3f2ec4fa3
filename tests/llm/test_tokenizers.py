"""Test piece encoding, decoding and unigram token counts against the sentencepiece library."""

import os
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    to_multiset,
    create_text_df,
    edge_case_rows,
    random_text,
    read_rows,
    sha256,
    with_conflicting_columns,
    run_with_peak_memory_mb,
)
from wickmill.llm import piece_encoding, queries, token_counts
from wickmill.llm.automaton import NO_MATCH, Automaton
from wickmill.llm.piece_model import DEFAULT_MODEL_FILE, PieceModel

UNIGRAM, MERGES = 1, 2
FRAGMENTS = [*"  \n\ra0é東🙂\U0001d11e▁.", " " * 7, "the", "ing", "<s>", "=" * 5]


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number * 8 + 2, len(payload)]) + payload


def with_model_type(serialized: bytes, model_type: int) -> bytes:
    return serialized + encode_proto_field(2, bytes([3 * 8, model_type]))


def build_synthetic_model(rng: random.Random, model_type: int, score_fn) -> bytes:
    """Build a serialized model with a tiny vocabulary, arbitrary scores, space collapsing and no byte fallback."""
    pieces = {
        *"ab▁",
        *("".join(rng.choices("aab▁", k=rng.randint(2, 5))) for _ in range(40)),
    }
    entries = [
        encode_proto_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score_fn())
        for piece in sorted(pieces)
    ]
    vocabulary = b"".join(
        encode_proto_field(1, entry)
        for entry in [encode_proto_field(1, b"<unk>") + b"\x18\x02", *entries]
    )
    return with_model_type(vocabulary, model_type)


def random_texts(
    rng: random.Random, fragments, count: int, max_fragments: int
) -> list[bytes]:
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments))).encode()
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def serialized():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def hard_texts(serialized):
    rng = random.Random(1)
    # The last entry is deliberately invalid UTF-8.
    edge_cases = [b" " * length for length in range(70)] + [
        b"-" * 3001,
        b"a\xffb\xe2\x82 \xed\xa0\x80",
    ]
    pieces = list(PieceModel(serialized).vocabulary().values())
    return (
        random_texts(rng, FRAGMENTS, 1000, 40)
        + random_texts(rng, pieces, 2000, 12)
        + edge_cases
    )


def test_automaton_finds_all_matches():
    rng = random.Random(2)
    patterns = dict(enumerate(sorted(set(random_texts(rng, "abc", 60, 6)) - {b""})))
    automaton = Automaton(patterns)
    data = "".join(rng.choices("abcd", k=2000)).encode()
    for end, match in enumerate(
        automaton.longest_matches(np.frombuffer(data, np.uint8)).tolist(), 1
    ):
        matched_ids = set()
        while match != NO_MATCH:
            matched_ids.add(match)
            match = automaton.shorter[match]
        assert matched_ids == {
            pattern_id
            for pattern_id, pattern in patterns.items()
            if data.endswith(pattern, 0, end)
        }


def test_round_trip_report_matches_sentencepiece(spark, recorded, serialized):
    reference = SentencePieceProcessor(model_proto=serialized)
    encoded = [(doc_id, reference.encode(text)) for doc_id, text in read_rows(recorded)]
    expected = [
        (i, len(ids), sha256(",".join(map(str, ids))), sha256(reference.decode(ids)))
        for i, ids in encoded
    ]
    assert to_multiset(queries.piece_round_trip(spark, recorded)) == to_multiset(
        expected
    )


def test_encoding_edge_case_texts_matches_sentencepiece(serialized, hard_texts):
    reference = SentencePieceProcessor(model_proto=serialized)
    codec = piece_encoding.PieceCodec(PieceModel(serialized))
    for text, ids in zip(hard_texts, codec.encode(hard_texts)):
        assert ids.tolist() == reference.encode(text)
        assert codec.decode(ids) == reference.decode(ids.tolist())


def test_decoding_arbitrary_ids_matches_sentencepiece(serialized):
    reference = SentencePieceProcessor(model_proto=serialized)
    codec = piece_encoding.PieceCodec(PieceModel(serialized))
    rng = random.Random(3)
    id_pool = [0, 1, 2, *reference.encode("   a \U0001d11e\n")] * 9 + list(
        range(3, 300)
    )
    for ids in (rng.choices(id_pool, k=rng.randint(0, 8)) for _ in range(3000)):
        assert codec.decode(np.array(ids, np.int32)) == reference.decode(ids)
    with pytest.raises(ValueError, match="out of range"):
        codec.decode(np.array([-1]))


@pytest.mark.parametrize("seed", range(20))
def test_bpe_merges_with_tied_and_unordered_scores(seed):
    rng = random.Random(seed)
    serialized = build_synthetic_model(rng, MERGES, lambda: -rng.randint(1, 8))
    reference = SentencePieceProcessor(model_proto=serialized)
    codec = piece_encoding.PieceCodec(PieceModel(serialized))
    texts = random_texts(rng, "aaabb ?", 200, 30)
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids.tolist() == reference.encode(text)
        assert codec.decode(ids) == reference.decode(ids.tolist())


def test_encodes_decodes_and_counts_edge_case_rows(spark, serialized):
    bpe, unigram = (
        SentencePieceProcessor(model_proto=with_model_type(serialized, model_type))
        for model_type in (MERGES, UNIGRAM)
    )
    model = PieceModel(serialized)
    docs_df = with_conflicting_columns(create_text_df(spark, edge_case_rows()))
    rows = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    decoded_df = piece_encoding.decode(piece_encoding.encode(docs_df, model), model)
    assert to_multiset(decoded_df) == to_multiset(
        (i, bpe.encode(text), text.replace("▁", " ")) for i, text in rows
    )
    counts_df = token_counts.count_tokens(docs_df, model)
    assert to_multiset(counts_df) == to_multiset(
        (i, len(unigram.encode(text)), len(text.encode())) for i, text in rows
    )


def test_token_count_report_matches_sentencepiece(spark, recorded, serialized):
    reference = SentencePieceProcessor(model_proto=with_model_type(serialized, UNIGRAM))
    expected = [
        (doc_id, len(reference.encode(text)), len(text.encode()))
        for doc_id, text in read_rows(recorded)
    ]
    assert to_multiset(queries.unigram_token_counts(spark, recorded)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("lane_characters", [5, 2048])
def test_token_counts_of_edge_case_texts_match_sentencepiece(
    serialized, hard_texts, lane_characters
):
    reference = SentencePieceProcessor(model_proto=with_model_type(serialized, UNIGRAM))
    counter = token_counts.UnigramCounter(PieceModel(serialized), lane_characters)
    assert counter.count(hard_texts).tolist() == [
        len(reference.encode(text)) for text in hard_texts
    ]
    assert counter.count([b"", b""]).tolist() == [0, 0]


@pytest.mark.parametrize("unit", [1, 0.1, 0.7, 333.3])
def test_tie_breaking_and_rounding_match_sentencepiece(unit):
    rng = random.Random(unit)
    serialized = build_synthetic_model(rng, UNIGRAM, lambda: -unit * rng.randint(1, 6))
    reference = SentencePieceProcessor(model_proto=serialized)
    texts = random_texts(rng, "aaabb ?", 300, 30) + random_texts(
        rng, "aaabb ?", 30, 3000
    )
    counts = token_counts.UnigramCounter(
        PieceModel(serialized), lane_characters=64
    ).count(texts)
    assert counts.tolist() == [len(reference.encode(text)) for text in texts]


@pytest.mark.parametrize("is_made_up", [False, True])
def test_chunking_does_not_change_token_ids_or_counts(
    serialized, hard_texts, is_made_up
):
    rng, texts = random.Random(4), hard_texts[::25] + hard_texts[-2:]
    if is_made_up:
        serialized = build_synthetic_model(
            rng, MERGES, lambda: -0.7 * rng.randint(1, 6)
        )
        texts = random_texts(rng, "aaabb ??", 60, 200)
    bpe, unigram = (
        SentencePieceProcessor(model_proto=with_model_type(serialized, model_type))
        for model_type in (MERGES, UNIGRAM)
    )
    encoded = piece_encoding.PieceCodec(PieceModel(serialized), stretch_bytes=7).encode(
        texts
    )
    counts = token_counts.UnigramCounter(PieceModel(serialized), stretch_bytes=7).count(
        texts
    )
    assert [ids.tolist() for ids in encoded] == [bpe.encode(text) for text in texts]
    assert counts.tolist() == [len(unigram.encode(text)) for text in texts]


def count_and_round_trip(text):
    [count] = token_counts.UnigramCounter(PieceModel.load()).count([text])
    codec = piece_encoding.PieceCodec(PieceModel.load())
    return count, codec.decode(*codec.encode([text])).encode() == text


def test_tokenizes_20_mb_text_with_bounded_memory():
    text = (random_text(1, 30_000) + "\n").encode() * 83
    (count, is_lossless), peak_mb = run_with_peak_memory_mb(count_and_round_trip, text)
    assert len(text) > 20e6 and count > 2e6 and is_lossless and peak_mb < 400


def test_rejects_unsupported_models(serialized):
    with pytest.raises(ValueError, match="merge-type"):
        piece_encoding.PieceCodec(PieceModel(with_model_type(serialized, UNIGRAM)))
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(
            serialized
            + encode_proto_field(1, encode_proto_field(1, b"<mask>") + b"\x18\x04")
        )
