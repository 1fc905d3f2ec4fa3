"""Token counting for a unigram vocabulary (Kudo, 2018), using a Viterbi pass that never materializes the tokens.

An automaton finds the pieces that start at each character. The dynamic program tracks only the best score and
its piece count for the next few positions. It matches the sentencepiece library: scores are accumulated in
single precision and recentered when their magnitude exceeds ``_RECENTER_THRESHOLD``, and ties go to the path
whose last piece starts first.

Texts are split into *lanes* at positions that no piece spans, and all lanes are processed together with
vectorized operations. Floating-point rounding makes a lane's result depend on its initial score, so lanes start
from a speculative score and are rerun until each initial score exactly equals the previous lane's final score.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickmill.llm.automaton import NO_MATCH, SEPARATOR, Automaton, utf8_start_mask
from wickmill.llm.batches import map_texts, lengths_to_offsets, broadcast_object
from wickmill.llm.piece_model import TEXT_CHUNK_BYTES, PieceModel

LANE_CHARACTERS = 2048
_UNKNOWN_PENALTY = 10.0
_RECENTER_THRESHOLD = 100_000.0
_SPECULATIVE_PASSES = 3
_CHUNK_BYTES = 3 << 20


class UnigramCounter:
    """Token counter for UTF-8 texts. Lookup tables are built lazily in the process that first uses them."""

    def __init__(
        self,
        model: PieceModel,
        lane_characters: int = LANE_CHARACTERS,
        stretch_bytes: int = TEXT_CHUNK_BYTES,
    ):
        self._model = model
        self._lane_characters = lane_characters
        self._stretch_bytes = stretch_bytes

    @cached_property
    def _automaton(self) -> Automaton:
        """Automaton over the reversed pieces, so a backward scan finds the pieces that start at each position."""
        return Automaton(
            {
                token: piece.encode()[::-1]
                for token, piece in self._model.vocabulary().items()
            }
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.array([*map(len, self._model.pieces), 1], np.int32)

    @cached_property
    def _edges(self) -> np.ndarray:
        """Piece scores, with a row per longest match and a column per length. The last row is for unknown characters."""
        edges = np.full((len(self._lengths), self._lengths.max()), -np.inf, np.float32)
        for longest_match in self._model.vocabulary():
            match = longest_match
            while match != NO_MATCH:
                edges[longest_match, self._lengths[match] - 1] = self._model.scores[
                    match
                ]
                match = self._automaton.shorter[match]
        edges[NO_MATCH, 0] = edges[np.isfinite(edges)].min() - _UNKNOWN_PENALTY
        return edges

    def _viterbi(
        self,
        matches: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        initial_scores: np.ndarray,
    ):
        """Return the final score and piece count of each lane. Lanes must be sorted by descending length."""
        best_scores = np.full(
            (self._edges.shape[1] + 1, len(starts)), -np.inf, np.float32
        )
        best_scores[0], piece_counts = initial_scores, np.zeros(
            best_scores.shape, np.int32
        )
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            scores = best_scores[:, :num_active]
            counts = piece_counts[:, :num_active]
            scores -= scores[0] * (np.abs(scores[0]) > _RECENTER_THRESHOLD)
            candidates = np.add(
                self._edges.take(matches[starts[:num_active] + step], axis=0).T,
                scores[0],
                order="C",
            )
            counts[:-1] = counts[1:] + (candidates > scores[1:]) * (
                counts[0] + 1 - counts[1:]
            )
            scores[:-1] = np.maximum(candidates, scores[1:], out=candidates)
        return best_scores[0], piece_counts[0]

    def _lane_bounds(self, matches: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        positions = np.arange(len(matches), dtype=np.int32)
        safe_splits = 1 + np.flatnonzero(
            np.maximum.accumulate(positions + self._lengths[matches]) == positions + 1
        )
        target_splits = [
            np.arange(*bounds, self._lane_characters)[1:]
            for bounds in zip(text_bounds, text_bounds[1:])
        ]
        return np.union1d(
            text_bounds,
            safe_splits[np.searchsorted(safe_splits, np.concatenate(target_splits))],
        )

    def _run_lanes(
        self,
        matches: np.ndarray,
        bounds: np.ndarray,
        is_continuation: np.ndarray,
        initial_score: float,
    ):
        """Return the piece count and final score of each lane. A text's first lane starts from ``initial_score``."""
        starts, lengths = bounds[:-1], np.diff(bounds)
        initial_scores, final_scores = np.zeros((2, len(starts)), np.float32)
        counts = np.zeros(len(starts), np.int64)
        is_stale = np.ones(len(starts), bool)
        num_passes = 0
        while is_stale.any():
            inherited_scores = np.where(
                is_continuation, np.roll(final_scores, 1), initial_score
            )
            # If speculation does not converge, run each text's lanes sequentially to keep the total work linear.
            lanes = np.flatnonzero(
                is_stale
                if num_passes < _SPECULATIVE_PASSES
                else _first_marked_lanes(is_stale, is_continuation)
            )
            lanes = lanes[np.argsort(-lengths[lanes])]
            initial_scores[lanes] = inherited_scores[lanes]
            final_scores[lanes], counts[lanes] = self._viterbi(
                matches, starts[lanes], lengths[lanes], initial_scores[lanes]
            )
            is_stale = (
                np.where(is_continuation, np.roll(final_scores, 1), initial_score)
                != initial_scores
            )
            num_passes = num_passes + 1
        return counts, final_scores

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the token count of each text.

        Short texts are counted in one batch. Long texts are counted in chunks, carrying the score between chunks.
        """
        counts, _ = self._count(
            [
                self._model.normalize(text * (len(text) <= self._stretch_bytes))
                for text in texts
            ]
        )
        for i, text in enumerate(texts):
            final_scores = [0.0]
            for chunk in (
                self._model.stretches(text, self._stretch_bytes)
                if len(text) > self._stretch_bytes
                else ()
            ):
                (count,), final_scores = self._count([chunk], final_scores[-1])
                counts[i] += count
        return counts

    def _count(
        self, normalized: list[str], initial_score: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        text_bounds = lengths_to_offsets([len(text) for text in normalized])
        data = np.frombuffer(SEPARATOR.join(map(str.encode, normalized)), np.uint8)
        is_char_start = utf8_start_mask(data) & (data != SEPARATOR[0])
        matches = self._automaton.longest_matches(data[::-1])[::-1][is_char_start]
        bounds = self._lane_bounds(matches, text_bounds)
        counts, final_scores = self._run_lanes(
            matches, bounds, ~np.isin(bounds[:-1], text_bounds), initial_score
        )

        # Every path counts an unknown character as one piece. With byte fallback it becomes one token per byte;
        # otherwise consecutive unknown characters merge into a single token.
        unknown = np.flatnonzero(matches == NO_MATCH)
        if self._model.byte_fallback:
            corrections = np.searchsorted(
                [0xC0, 0xE0, 0xF0], data[is_char_start][unknown], "right"
            )
        else:
            corrections = -1 * (
                (matches[unknown - 1] == NO_MATCH) & ~np.isin(unknown, text_bounds)
            )
        text_indices = (
            np.searchsorted(
                text_bounds, np.concatenate([bounds[:-1], unknown]), "right"
            )
            - 1
        )
        return (
            np.bincount(
                text_indices, np.concatenate([counts, corrections]), len(normalized)
            ).astype(np.int64),
            final_scores,
        )


def _first_marked_lanes(
    is_marked: np.ndarray, is_continuation: np.ndarray
) -> np.ndarray:
    """Return a mask that selects the first marked lane of each text."""
    num_marked_before = np.cumsum(is_marked) - is_marked
    return is_marked & (
        num_marked_before == np.maximum.accumulate(num_marked_before * ~is_continuation)
    )


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``n_bytes`` for every row, without a shuffle.

    Counts exclude BOS and EOS tokens. The model's pieces and scores are treated as a unigram vocabulary regardless
    of its declared type. Null and empty texts count as 0, and ``doc_id`` is passed through unchanged.
    """
    get_counter = broadcast_object(docs.sparkSession, UnigramCounter(model))

    def count_batch(texts: list[bytes]) -> dict[str, pa.Array]:
        return {
            "n_tokens": pa.array(get_counter().count(texts)),
            "n_bytes": pa.array(map(len, texts), pa.int64()),
        }

    return map_texts(docs, count_batch, "n_tokens long, n_bytes long", _CHUNK_BYTES)
