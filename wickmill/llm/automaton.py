"""A vectorized Aho-Corasick (1975) automaton that matches vocabulary pieces in many text chunks at once."""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

NO_MATCH = -1
# This byte never occurs in UTF-8, so no match crosses it.
SEPARATOR = b"\xff"
_LANE_BYTES = 256


def utf8_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes that are not continuation bytes."""
    return data & 0xC0 != 0x80


class Automaton:
    """Multi-pattern matcher over bytes.

    To list all patterns ending at a position, start from the longest match and follow the ``shorter`` output links
    until ``NO_MATCH``.
    """

    def __init__(self, patterns: dict[int, bytes]):
        prefixes = sorted(
            {
                pattern[:end]
                for pattern in patterns.values()
                for end in range(len(pattern) + 1)
            },
            key=len,
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        parents = np.array([state_by_prefix[prefix[:-1]] for prefix in prefixes])
        labels = np.array([prefix[-1] if prefix else 0 for prefix in prefixes])
        pattern_ids = list(patterns)
        accepting_states = [state_by_prefix[pattern] for pattern in patterns.values()]
        self._depth = len(prefixes[-1])
        self._moves = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        self._longest = np.full(len(prefixes), NO_MATCH, np.int32)
        self._longest[accepting_states] = pattern_ids
        failure_links = np.zeros(len(prefixes), int)
        for bounds in pairwise(
            np.searchsorted(
                [len(prefix) for prefix in prefixes], range(1, self._depth + 2)
            )
        ):
            level = np.arange(*bounds)
            failure_links[level] = self._moves[parents[level], labels[level]]
            self._moves[parents[level], labels[level]] = level
            self._moves[level] = self._moves[failure_links[level]]
            non_accepting_states = level[self._longest[level] == NO_MATCH]
            self._longest[non_accepting_states] = self._longest[
                failure_links[non_accepting_states]
            ]
        self.shorter = np.full(max(pattern_ids) + 1, NO_MATCH, np.int32)
        self.shorter[pattern_ids] = self._longest[failure_links[accepting_states]]

    def longest_matches(self, data: np.ndarray) -> np.ndarray:
        """Return the ID of the longest pattern ending at each byte, or ``NO_MATCH``.

        A state depends on at most as many bytes as the longest pattern has, so the data is scanned in parallel
        lanes, each overlapping the previous one by that length.
        """
        padded = np.pad(
            data,
            (self._depth, _LANE_BYTES - len(data) % _LANE_BYTES),
            constant_values=SEPARATOR[0],
        )
        lanes = np.ascontiguousarray(
            sliding_window_view(padded, self._depth + _LANE_BYTES)[::_LANE_BYTES].T
        )
        states = np.zeros((len(lanes) + 1, lanes.shape[1]), self._moves.dtype)
        for step, symbols in enumerate(lanes):
            states[step + 1] = self._moves[states[step], symbols]
        return self._longest[states[-_LANE_BYTES:].T.ravel()[: len(data)]]
