"""SentencePiece encoding and decoding for BPE models, without applying merges to the input text.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*, meaning that the
pair's concatenated text encodes to those same two tokens. Every prefix therefore has a unique last token: the match
ending there that is compatible with the last token of the preceding prefix. One pass fills this prefix table from the
automaton's matches, and backtracking through it yields the ids. This takes linear time even for text without spaces.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cache, cached_property, lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.llm.automaton import NO_MATCH, SEPARATOR, Automaton, utf8_start_mask
from wickmill.llm.batches import map_texts, lengths_to_offsets, broadcast_object
from wickmill.llm.expressions import array_or_empty
from wickmill.llm.piece_model import (
    TEXT_CHUNK_BYTES,
    PieceType,
    PieceModel,
    decode_utf8_lenient,
)

_CHUNK_BYTES = 3 << 20
_MAX_VECTORIZED_CHARS = 32
_PAIR_CACHE_SIZE = 1 << 18
_JOIN_BATCH_SIZE = 1 << 16


class _MergeStage(NamedTuple):
    """One step in a token's merge sequence: the first and last symbols, and the score of the next merge."""

    first: str
    last: str
    next_score: float


class _Encoder:
    def __init__(self, model: PieceModel):
        vocabulary = model.vocabulary()
        self._model = model
        self._automaton = Automaton(
            {token_id: piece.encode() for token_id, piece in vocabulary.items()}
        )
        self._scores = {
            piece: model.scores[token_id] for token_id, piece in vocabulary.items()
        }
        self._lengths = np.array([*map(len, model.pieces), 1], np.int32)
        self._fallbacks = np.full(256, model.kinds.index(PieceType.UNKNOWN), np.int32)
        for token_id, byte_value in model.byte_values().items():
            self._fallbacks[byte_value] = token_id
        self._joins_words = any(
            " " in piece.lstrip(" ") for piece in vocabulary.values()
        )
        self._stages = cache(self._stages)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)

    def _stages(self, token_id: int) -> list[_MergeStage]:
        """Return the token's merge stages (highest score first, then leftmost), or ``[]`` if it is unreachable."""
        symbols = list(self._model.pieces[token_id])
        stages = []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if max(scores) == -math.inf:
                return []
            stages.append(_MergeStage(symbols[0], symbols[-1], max(scores)))
            best = scores.index(max(scores))
            symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
        return [*stages, _MergeStage(symbols[0], symbols[0], -math.inf)]

    def _compatible(self, prev_id: int, token_id: int) -> bool:
        """Replay both tokens' merges in priority order and check that no cross-boundary merge takes precedence."""
        if prev_id == NO_MATCH or not self._stages(token_id):
            return bool(self._stages(token_id))
        left_stages = iter(self._stages(prev_id))
        right_stages = iter(self._stages(token_id))
        left = next(left_stages)
        right = next(right_stages)
        while left:
            boundary_score = self._scores.get(left.last + right.first, -math.inf)
            if boundary_score > left.next_score and boundary_score >= right.next_score:
                return False
            if left.next_score >= right.next_score:
                left = next(left_stages, None)
            else:
                right = next(right_stages)
        return True

    def _are_compatible(
        self, prev_ids: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        pairs = pa.array(
            prev_ids.astype(np.int64) * len(self._lengths) + token_ids
        ).dictionary_encode()
        distinct_pairs = (
            side.tolist()
            for side in np.divmod(pairs.dictionary.to_numpy(), len(self._lengths))
        )
        return np.fromiter(map(self._compatible, *distinct_pairs), bool)[
            pairs.indices.to_numpy()
        ]

    def _last_tokens(
        self, longest_matches: np.ndarray, separators: np.ndarray
    ) -> np.ndarray:
        """Build the prefix table: the longest compatible match ending at each character, or ``NO_MATCH``.

        The leading characters are vectorized across all words. The few longer words are finished in a scalar loop.
        """
        table = longest_matches.copy()
        lengths = self._lengths
        shorter_match = self._automaton.shorter
        positions = separators[:-1] + 1
        word_ends = separators[1:]
        for _ in range(_MAX_VECTORIZED_CHARS):
            pending = positions
            while len(pending := pending[table[pending] != NO_MATCH]):
                pending = pending[
                    ~self._are_compatible(
                        table[pending - lengths[table[pending]]], table[pending]
                    )
                ]
                table[pending] = shorter_match[table[pending]]
            positions, word_ends = (
                positions[positions + 1 < word_ends] + 1,
                word_ends[positions + 1 < word_ends],
            )
        table_view = table.data
        lengths = lengths.data
        shorter_match = shorter_match.data
        for end in chain.from_iterable(map(range, positions, word_ends)):
            while table_view[end] != NO_MATCH and not self._compatible(
                table_view[end - lengths[table_view[end]]], table_view[end]
            ):
                table_view[end] = shorter_match[table_view[end]]
        return table

    def _token_ends(self, table: np.ndarray, separators: np.ndarray) -> np.ndarray:
        """Return a mask of characters that end a token, backtracking from each word's end by pointer doubling."""
        back_pointers = np.arange(len(table)) - self._lengths[table]
        visited = np.zeros(len(table), bool)
        back_pointers[separators], visited[separators[1:] - 1] = separators, True
        while not visited[targets := back_pointers[visited]].all():
            visited[targets], back_pointers = True, back_pointers[back_pointers]
        visited[separators] = False
        return visited

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data = np.frombuffer(
            SEPARATOR.join([b"", *words.to_numpy(zero_copy_only=False), b""]), np.uint8
        )
        is_char_start = utf8_start_mask(data)
        is_separator = data == SEPARATOR[0]
        char_index = np.cumsum(is_char_start) - 1
        separators = np.flatnonzero(is_separator[is_char_start])
        table = self._last_tokens(
            self._automaton.longest_matches(data)[np.roll(is_char_start, -1)],
            separators,
        )
        tokens = table[char_index]
        is_token_end = self._token_ends(table, separators)[char_index]
        # Encode unknown characters as bytes if byte fallback is enabled; otherwise collapse each run into one token.
        is_unknown = is_token_end & (tokens == NO_MATCH)
        should_emit = np.where(
            is_unknown,
            self._model.byte_fallback | ~np.roll(is_unknown, 1),
            is_token_end & is_char_start,
        )
        ids = np.where(is_unknown, self._fallbacks[data], tokens)[should_emit]
        return pa.ListArray.from_arrays(np.cumsum(should_emit)[is_separator], ids)

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Encode normalized texts. If no piece spans two words (the usual case), each distinct word is encoded once."""
        normalized = [text.encode() for text in texts]
        data = b"".join(normalized)
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        is_space = np.frombuffer(data + b" ", np.uint8) == ord(" ")
        is_word_start = is_space & ~np.roll(is_space, 1) & (not self._joins_words)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, *map(pa.py_buffer, (word_offsets, data))],
        )
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_offsets.searchsorted(text_offsets[1:-1])],
        )


class PieceCodec:
    """Encoder and decoder matching the sentencepiece library. Lookup tables are built lazily in each process."""

    def __init__(self, model: PieceModel, stretch_bytes: int = TEXT_CHUNK_BYTES):
        if not model.merges:
            raise ValueError("the prefix table needs a merge-type (BPE) model")
        self._model = model
        self._stretch_bytes = stretch_bytes

    @cached_property
    def _encoder(self) -> _Encoder:
        return _Encoder(self._model)

    @cached_property
    def _surfaces(self) -> np.ndarray:
        surfaces = np.array([piece.encode() for piece in self._model.pieces], object)
        surfaces[self._kinds == PieceType.CONTROL] = b""
        surfaces[self._kinds == PieceType.UNKNOWN] = self._model.unknown_surface
        for token_id, byte_value in self._model.byte_values().items():
            surfaces[token_id] = bytes([byte_value])
        return surfaces

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.array(self._model.kinds, np.uint8)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text. Short texts are encoded in one batch and long texts in chunks."""
        ids = self._encoder.encode(
            self._model.normalize(text * (len(text) <= self._stretch_bytes))
            for text in texts
        )
        for i, text in enumerate(texts):
            if len(text) > self._stretch_bytes:
                chunks = self._model.stretches(text, self._stretch_bytes)
                ids[i] = np.concatenate(
                    [self._encoder.encode([chunk])[0] for chunk in chunks]
                )
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids, stripping the leading space added by encoding. Control ids emit no text but end a byte run."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._kinds):
            raise ValueError("token id out of range")
        piece_types = self._kinds[ids]
        num_prefix_spaces = 0
        for i in (
            i
            for i, piece_type in enumerate(piece_types)
            if piece_type != PieceType.CONTROL
        ):
            surface = self._surfaces[ids[i]]
            may_strip = self._model.dummy_prefix or self._model.collapses_spaces
            has_prefix_space = (
                may_strip
                and piece_types[i] == PieceType.NORMAL
                and surface.startswith(b" ")
            )
            num_prefix_spaces += has_prefix_space
            if len(surface) > has_prefix_space or not self._model.collapses_spaces:
                break
        runs = np.split(ids, np.flatnonzero(piece_types == PieceType.CONTROL))
        return "".join(decode_utf8_lenient(self._joined(run)) for run in runs)[
            num_prefix_spaces:
        ]

    def _joined(self, ids: np.ndarray) -> bytes:
        """Concatenate pieces in batches, since the per-item memory overhead of ``join`` far exceeds a piece's size."""
        batches = (
            ids[start : start + _JOIN_BATCH_SIZE]
            for start in range(0, len(ids), _JOIN_BATCH_SIZE)
        )
        return b"".join([b"".join(self._surfaces[batch].tolist()) for batch in batches])


def encode(docs: DataFrame, model: PieceModel, decode_again: bool = False) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, without BOS or EOS ids. Does not shuffle.

    Null and empty texts produce no ids, and ``doc_id`` is passed through. With ``decode_again``, the ids are also
    decoded into a ``decoded`` column, which differs from the input wherever normalization is lossy.
    """
    get_codec = broadcast_object(docs.sparkSession, PieceCodec(model))

    def encode_batch(texts: list[bytes]) -> dict[str, pa.Array]:
        ids = get_codec().encode(texts)
        columns = {
            "token_ids": pa.ListArray.from_arrays(
                lengths_to_offsets([len(row_ids) for row_ids in ids]),
                np.concatenate(ids),
            )
        }
        if decode_again:
            columns["decoded"] = pa.array(
                [get_codec().decode(row_ids) for row_ids in ids], pa.string()
            )
        return columns

    return map_texts(
        docs,
        encode_batch,
        "token_ids array<int>" + ", decoded string" * decode_again,
        _CHUNK_BYTES,
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null arrays and ids produce no text; out-of-range ids raise."""
    get_codec = broadcast_object(encoded_df.sparkSession, PieceCodec(model))

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [get_codec().decode(ids.values.to_numpy()) for ids in batch],
                pa.string(),
            )

    return encoded_df.withColumn(
        "decoded", decode_udf(F.array_compact(array_or_empty("token_ids")))
    )
