"""Suffix array and longest common prefix (LCP) array construction by external-memory induced sorting.

Based on Nong, Zhang and Chan (2009), Fischer (2011), and Bingmann, Fischer and Osipov (2013). A suffix is
*L-type* if it is greater than the next suffix and *S-type* otherwise; an S-type suffix that follows an L-type
one is *leftmost S-type* (LMS). The sorted LMS suffixes induce the order of the L-type suffixes in an ascending
sweep, and those induce the order of the S-type suffixes in a descending sweep. The LMS suffixes are sorted
recursively, using a reduced text of at most half the length in which each LMS substring is replaced by its
rank. The recursion ends when the reduced text fits in memory.

Each sweep drains a disk-backed priority queue of (position, LCP with the previous entry, induced flag) entries
and pushes the suffix one position to the left of each. All ready entries are processed as one vectorized batch.
Memory use is bounded by the workspace capacity regardless of text length; everything else spills to disk.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from wickmill.llm.spill import DiskQueue, Workspace

MAX_PREFIX = 2**15 - 2
_POSITION_SHIFT = 16
# A sort key packs two ranks and a position, each this many bits wide.
_RANK_BITS = 21


class SortedSuffixes(NamedTuple):
    """Suffix positions in sorted order, and the LCP length of each suffix with its predecessor."""

    positions: np.ndarray
    prefixes: np.ndarray


class _RecursionLevel(NamedTuple):
    """A text and its per-symbol counts of L-type (``falling``), S-type (``rising``) and LMS (``valleys``) suffixes."""

    space: Workspace
    text: np.ndarray
    falling: np.ndarray
    rising: np.ndarray
    valleys: np.ndarray

    def new_suffixes(self, count: int) -> SortedSuffixes:
        return SortedSuffixes(
            self.space.indices(count, len(self.text)), self.space.zeros(count, np.int16)
        )


class _PrefixMinima:
    """Range minimum queries over the LCP values seen so far, for ranges that end in the latest batch.

    From earlier batches, only values smaller than all later ones are retained: at most one per distinct value.
    """

    def __init__(self):
        self._ranks = np.array([-1])
        self._values = np.zeros(1, np.int16)
        self._first_rank = 0

    def extend(self, first_rank: int, values: np.ndarray) -> None:
        keep_mask = np.ones(len(self._values), bool)
        np.less(
            self._values[:-1],
            np.minimum.accumulate(self._values[:0:-1])[::-1],
            out=keep_mask[:-1],
        )
        self._ranks = np.concatenate(
            [self._ranks[keep_mask], np.arange(first_rank, first_rank + len(values))]
        )
        self._values, self._first_rank = (
            np.concatenate([self._values[keep_mask], values]),
            first_rank,
        )

    def between(self, start_ranks: np.ndarray, end_ranks: np.ndarray) -> np.ndarray:
        count = len(self._values)
        start = start_ranks + (count - 1 - self._ranks[-1])
        end = end_ranks + (count - 1 - self._ranks[-1])
        [before_batch] = (start_ranks < self._first_rank).nonzero()
        start[before_batch] = self._ranks.searchsorted(start_ranks[before_batch])
        levels = np.frexp(end - start)[1] - 1
        sparse_table = np.empty((levels.max() + 1, count), np.int16)
        sparse_table[0] = row = self._values
        for level in range(1, len(sparse_table)):
            half = 1 << level - 1
            row = np.minimum(
                row[:-half], row[half:], out=sparse_table[level, : len(row) - half]
            )
        return np.minimum(
            sparse_table.take(levels * count + start),
            sparse_table.take(levels * count + end - (1 << levels)),
        )


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths for pairs of distinct suffixes by direct comparison, up to a per-pair limit."""
    lengths, [active], offset = np.zeros(len(left), np.int64), (limits > 0).nonzero(), 0
    while len(active):
        active = active.compress(
            text[offset:].take(left.take(active))
            == text[offset:].take(right.take(active))
        )
        lengths[active] = offset = offset + 1
        active = active.compress(limits.take(active) > offset)
    return lengths


def _classify_suffixes(
    space: Workspace, text: np.ndarray, alphabet_size: int
) -> tuple[_RecursionLevel, np.ndarray]:
    """Count suffix types per symbol and collect the LMS positions in a single backward scan."""
    level = _RecursionLevel(
        space, text, *(space.zeros(alphabet_size, np.int64) for _ in range(3))
    )
    lms_positions = space.indices(len(text) // 2, len(text))
    write_end = len(lms_positions)
    next_is_s_type = True
    for block in reversed(space.blocks(len(text) - 1)):
        symbols = text[block.start : block.stop + 1]
        run_ends = np.where(
            np.append(symbols[:-1] != symbols[1:], True),
            np.arange(len(symbols)),
            len(symbols),
        )
        is_s_type = np.append(symbols[:-1] < symbols[1:], next_is_s_type)[
            np.minimum.accumulate(run_ends[::-1])[::-1]
        ]
        lms_offsets = 1 + np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1])
        np.add.at(level.falling, symbols[:-1][~is_s_type[:-1]], 1)
        np.add.at(level.rising, symbols[:-1][is_s_type[:-1]], 1)
        np.add.at(level.valleys, symbols[lms_offsets], 1)
        lms_positions[write_end - len(lms_offsets) : write_end] = (
            block.start + lms_offsets
        )
        write_end = write_end - len(lms_offsets)
        next_is_s_type = is_s_type[0]
    return level, lms_positions[write_end:]


def _bucket_heads(
    space: Workspace,
    induced_counts: np.ndarray,
    seed_counts: np.ndarray,
    direction: int,
):
    """Return each symbol's starting sweep ranks for induced suffixes and for seeds, plus the total suffix count."""
    induced_heads = space.zeros(len(induced_counts), np.int64)
    seed_heads = space.zeros(len(induced_counts), np.int64)
    total = 0
    for block in space.blocks(len(induced_counts)):
        num_induced = induced_counts[::direction][block]
        num_seeds = seed_counts[::direction][block]
        ends = total + np.cumsum(num_induced + num_seeds)
        induced_heads[::direction][block], seed_heads[::direction][block] = (
            ends - num_seeds - num_induced,
            ends - num_seeds,
        )
        total = int(ends[-1])
    return induced_heads, seed_heads, total


def _argsort_for_sweep(symbols: np.ndarray, direction: int) -> np.ndarray:
    return (symbols if direction > 0 else ~symbols).argsort(kind="stable")


def _allocate_ranks(
    heads: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each of the sorted symbols the next free rank in its bucket, advancing ``heads`` in place.

    Return the ranks and the boundaries of the runs of equal symbols.
    """
    is_boundary = np.ones(len(symbols) + 1, bool)
    np.not_equal(symbols[1:], symbols[:-1], out=is_boundary[1:-1])
    [bounds] = is_boundary.nonzero()
    buckets = symbols[bounds[:-1]]
    counts = bounds[1:] - bounds[:-1]
    ranks = (heads[buckets] - bounds[:-1]).repeat(counts) + np.arange(len(symbols))
    heads[buckets] += counts
    return ranks, bounds


def _pack_entries(
    positions: np.ndarray, lcps: np.ndarray | int, is_induced: bool
) -> np.ndarray:
    return (
        positions.astype(np.int64, copy=False) << _POSITION_SHIFT
        | lcps
        | is_induced << _POSITION_SHIFT - 1
    )


def _induction_sweep(
    level: _RecursionLevel,
    seeds: Iterable[SortedSuffixes],
    direction: int,
    max_lcp: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run one induction sweep, yielding batches of ``(positions, lcps, is_induced)``.

    ``direction`` is 1 for an ascending sweep from LMS seeds, or -1 for a descending sweep from L-type seeds.
    """
    space, text = level.space, level.text
    bucket_sizes = (
        (level.falling, level.valleys)
        if direction > 0
        else (level.rising, level.falling)
    )
    induced_heads, seed_heads, total = _bucket_heads(space, *bucket_sizes, direction)
    queue = DiskQueue(space, total)
    for positions, lcps in seeds:
        symbols = text.take(positions)
        order = _argsort_for_sweep(symbols, direction)
        queue.push(
            _allocate_ranks(seed_heads, symbols.take(order))[0],
            _pack_entries(positions, lcps, False).take(order),
        )

    sorts_after = np.greater if direction > 0 else np.less
    lcp_minima = _PrefixMinima()
    last_end_ranks = space.zeros(len(induced_heads), np.int64)
    prev_position = 0
    for first_rank, entries in queue.drain():
        positions = entries >> _POSITION_SHIFT
        low_bits = entries.astype(np.int16)
        lcps = low_bits & MAX_PREFIX + 1
        is_induced = low_bits < 0
        symbols = text.take(positions)
        prev_symbols = text.take(positions - 1)
        if max_lcp:
            # Between a bucket's last induced suffix and its first seed, the common prefix is just a run of its symbol.
            [boundaries] = (low_bits == 0).nonzero()
            if len(boundaries):
                predecessors = np.where(
                    boundaries > 0, positions[boundaries - 1], prev_position
                )
                lcps[boundaries] = _common_prefix_lengths(
                    text,
                    predecessors,
                    positions[boundaries],
                    max_lcp * (first_rank + boundaries > 0),
                )
            lcp_minima.extend(first_rank, lcps)
            prev_position = positions[-1]
        yield positions, lcps, is_induced

        [inducing] = (
            (
                sorts_after(prev_symbols, symbols)
                | (prev_symbols == symbols) & is_induced
            )
            & (positions > 0)
        ).nonzero()
        if not len(inducing):
            continue
        inducing = inducing.take(
            _argsort_for_sweep(prev_symbols.take(inducing), direction)
        )
        target_symbols = prev_symbols.take(inducing)
        induced_lcps = 0
        ranks, bounds = _allocate_ranks(induced_heads, target_symbols)
        if max_lcp:
            # The LCP of adjacent suffixes in a bucket is 1 plus the minimum LCP between the suffixes that induced them.
            buckets = target_symbols[bounds[:-1]]
            end_ranks = first_rank + 1 + inducing
            start_ranks = np.concatenate([end_ranks[:1], end_ranks[:-1]])
            start_ranks[bounds[:-1]], last_end_ranks[buckets] = (
                last_end_ranks[buckets],
                end_ranks[bounds[1:] - 1],
            )
            induced_lcps = np.minimum(
                lcp_minima.between(start_ranks, end_ranks) + 1, max_lcp
            ) * (start_ranks > 0)
        queue.push(
            ranks, _pack_entries(positions.take(inducing) - 1, induced_lcps, True)
        )


def _induced_sort(
    level: _RecursionLevel, lms_suffixes: Iterable[SortedSuffixes], max_lcp: int
) -> SortedSuffixes:
    """Induce the order of all suffixes from the given order of the LMS suffixes."""
    l_suffixes, count = level.new_suffixes(level.falling.sum() + 1), 0
    for positions, lcps, is_induced in _induction_sweep(
        level, lms_suffixes, 1, max_lcp
    ):
        l_positions = positions.compress(is_induced)
        l_suffixes.positions[count : count + len(l_positions)] = l_positions
        l_suffixes.prefixes[count : count + len(l_positions)] = lcps.compress(
            is_induced
        )
        count += len(l_positions)

    l_reversed = SortedSuffixes(
        l_suffixes.positions[:-1][::-1], l_suffixes.prefixes[1:][::-1]
    )
    seeds = (
        SortedSuffixes(l_reversed.positions[block], l_reversed.prefixes[block])
        for block in level.space.blocks(count)
    )
    result = level.new_suffixes(len(level.text) + 1)
    write_end = len(level.text)
    for positions, lcps, _ in _induction_sweep(level, seeds, -1, max_lcp):
        result.positions[write_end - len(positions) : write_end] = positions[::-1]
        result.prefixes[write_end - len(positions) + 1 : write_end + 1] = lcps[::-1]
        write_end -= len(positions)
    result.positions[0] = len(level.text) - 1
    return SortedSuffixes(result.positions[:-1], result.prefixes[:-1])


def _rank_lms_substrings(
    level: _RecursionLevel, lms_positions: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the dense rank of each LMS substring and the number of distinct LMS substrings."""
    space, text = level.space, level.text
    lms_index_lookup = space.indices(len(text) // 2 + 1, len(lms_positions))
    for block in space.blocks(len(lms_positions)):
        lms_index_lookup[lms_positions[block] // 2] = np.arange(block.start, block.stop)
    unsorted_seeds = (
        SortedSuffixes(lms_positions[block], np.int16(0))
        for block in space.blocks(len(lms_positions))
    )
    substring_order = _induced_sort(level, unsorted_seeds, 0).positions
    ranks = space.indices(len(lms_positions), len(lms_positions))
    last_rank = 0
    prev_index = len(lms_positions) - 1
    for block in space.blocks(len(text) - 1):
        positions = substring_order[1:][block]
        lms_indices = lms_index_lookup.take(positions >> 1)
        lms_indices = np.append(
            prev_index,
            lms_indices.compress(lms_positions.take(lms_indices) == positions),
        )
        starts = lms_positions.take(lms_indices)
        lengths = lms_positions.take(lms_indices + 1, mode="clip") - starts + 1
        lcps = _common_prefix_lengths(
            text, starts[:-1], starts[1:], lengths[1:] * (lengths[1:] == lengths[:-1])
        )
        ranks[lms_indices[1:]] = last_rank + np.cumsum(lcps < lengths[1:])
        last_rank = int(ranks[lms_indices[-1]])
        prev_index = lms_indices[-1]
    return ranks, last_rank + 1


def _sort_in_memory(text: np.ndarray, max_lcp: int) -> SortedSuffixes:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993). This is the base case of the recursion."""
    ranks = [text]
    positions = np.arange(len(text))
    prefix_length = 1
    while prefix_length == 1 or prefix_length < max_lcp:
        pairs = ranks[-1].astype(np.int64) << _RANK_BITS
        pairs[:-prefix_length] |= ranks[-1][prefix_length:]
        keys = np.sort(pairs << _RANK_BITS | positions)
        order = keys & (1 << _RANK_BITS) - 1
        prefix_length = 2 * prefix_length
        ranks.append(np.zeros(len(text), np.int32))
        ranks[-1][order[1:]] = np.cumsum(np.diff(keys >> _RANK_BITS) > 0)
    lcps = np.zeros(len(text), np.int64)
    for doublings, rank in reversed(list(enumerate(ranks))):
        lcps[1:] += (
            rank.take(order[:-1] + lcps[1:]) == rank.take(order[1:] + lcps[1:])
        ) << doublings
    return SortedSuffixes(order, np.minimum(lcps, max_lcp))


def _sort_lms_suffixes(
    level: _RecursionLevel, lms_positions: np.ndarray, max_lcp: int
) -> Iterator[SortedSuffixes]:
    """Sort the LMS suffixes. Each LCP comes from the reduced text's LCP plus a partial match of one LMS substring."""
    space = level.space
    reduced_text, alphabet_size = _rank_lms_substrings(level, lms_positions)
    # Each reduced symbol covers at least two original symbols, so the LCP limit can be halved.
    if len(reduced_text) <= min(space.capacity, 1 << _RANK_BITS):
        reduced = _sort_in_memory(reduced_text, (max_lcp + 1) // 2)
    else:
        reduced = build_suffix_array(
            space, reduced_text, alphabet_size, (max_lcp + 1) // 2
        )

    def expand_block(block: slice) -> SortedSuffixes:
        ranks = np.arange(block.start, block.stop)
        indices = reduced.positions[block]
        prev_indices = reduced.positions[ranks - 1]
        reduced_lcps = reduced.prefixes[block]
        base_lcps = lms_positions[indices + reduced_lcps] - lms_positions[indices]
        limits = (max_lcp - base_lcps) * (ranks > 0)
        extra_lcps = _common_prefix_lengths(
            level.text,
            lms_positions[prev_indices + reduced_lcps],
            lms_positions[indices + reduced_lcps],
            limits,
        )
        return SortedSuffixes(
            lms_positions[indices], np.minimum(base_lcps + extra_lcps, max_lcp)
        )

    return map(expand_block, space.blocks(len(lms_positions)))


def build_suffix_array(
    space: Workspace, text: np.ndarray, alphabet_size: int, max_lcp: int
) -> SortedSuffixes:
    """Build the suffix and LCP arrays of a text whose symbols are below ``alphabet_size``.

    The text must end in a sentinel 0 that occurs nowhere else. Order and LCP lengths are exact up to ``max_lcp``
    symbols. Suffixes that share a longer prefix are adjacent in unspecified order, with an LCP of ``max_lcp``.
    """
    if not 0 <= max_lcp <= MAX_PREFIX:
        raise ValueError(f"common prefixes can be counted up to {MAX_PREFIX}")
    if len(text) == 1:
        return SortedSuffixes(np.zeros(1, np.int32), np.zeros(1, np.int16))
    level, lms_positions = _classify_suffixes(space, text, alphabet_size)
    return _induced_sort(
        level, _sort_lms_suffixes(level, lms_positions, max_lcp), max_lcp
    )
