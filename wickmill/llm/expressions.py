"""Column expressions for text, word arrays and position sets."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, like a let binding.

    The optimizer may inline a projected column into a lambda, which then recomputes it for every element.
    A lambda's argument is never inlined.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns. Using a generator keeps it from being inlined into filters on them."""
    return F.inline(F.array(struct))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def matches(text: Column, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def build_array(count: Column, element_fn: Callable[[Column], Column]) -> Column:
    """Build an array of ``element_fn(i)`` for ``0 <= i < count``. It is empty if ``count`` is not positive."""
    return F.transform(
        F.array_repeat(F.lit(0), count.cast("int")), lambda _, index: element_fn(index)
    )


def sliding_map(values: Column, width: int, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each sliding window of ``width`` values. Bind ``values`` with ``let`` first."""
    return build_array(
        F.size(values) - width + 1,
        lambda start: func(F.slice(values, start + 1, width)),
    )


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values, e.g. to a minimum or a hash, in O(log width) passes.

    The two half-windows that a pass combines may overlap.
    """

    def combine_halves(partials: Column) -> Column:
        count = F.greatest(F.size(partials) - width // 2, F.lit(0))
        halves = F.slice(partials, 1, count), F.slice(partials, 1 + width // 2, count)
        return F.zip_with(*halves, lambda left, right: combine(left, right))

    return (
        values
        if width == 1
        else let(sliding_reduce(values, width - width // 2, combine), combine_halves)
    )


def ngram_hashes(words: Column, width: int) -> Column:
    """Hash each n-gram of ``width`` words."""
    return sliding_reduce(
        F.transform(words, lambda word: F.xxhash64(word)), width, F.xxhash64
    )


def positions_to_boundaries(positions: Column) -> Column:
    """Run-length encode a set of positions as sorted boundaries: the indices at which its bitmap flips, initially 0."""

    def find_boundaries(values: Column) -> Column:
        successors = F.transform(values, lambda position: position + 1)
        return F.sort_array(
            F.concat(
                F.array_except(values, successors), F.array_except(successors, values)
            )
        )

    return let(positions, find_boundaries)


def boundaries_to_spans(boundaries: Column) -> Column:
    """Pair up sorted boundaries into spans with a ``start`` and an exclusive ``end``."""

    def build_spans(bounds: Column) -> Column:
        return build_array(
            F.size(bounds) / 2,
            lambda i: F.struct(
                bounds[2 * i].alias("start"), bounds[2 * i + 1].alias("end")
            ),
        )

    return let(boundaries, build_spans)


def complement_spans(boundaries: Column, length: Column) -> Column:
    """Return the spans of ``[0, length)`` not covered by ``boundaries_to_spans``. The first and last may be empty."""
    return boundaries_to_spans(F.concat(F.array(F.lit(0)), boundaries, F.array(length)))


def union_boundaries(spans: Column) -> Column:
    """Return the boundaries of the union of ``spans``, which must be sorted by both ``start`` and ``end``."""

    def find_boundaries(sorted_spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return F.coalesce(left["end"] < right["start"], F.lit(True))

        opening_spans = F.filter(
            sorted_spans,
            lambda span, index: has_gap(F.get(sorted_spans, index - 1), span),
        )
        closing_spans = F.filter(
            sorted_spans,
            lambda span, index: has_gap(span, F.get(sorted_spans, index + 1)),
        )
        return F.sort_array(F.concat(opening_spans["start"], closing_spans["end"]))

    return let(spans, find_boundaries)


def count_covered_positions(boundaries: Column) -> Column:
    """Count the positions covered by ``boundaries_to_spans(boundaries)``."""
    signed = F.transform(
        boundaries,
        lambda boundary, index: F.when(index % 2 == 0, -boundary).otherwise(boundary),
    )
    return F.aggregate(signed, F.lit(0).cast("long"), lambda acc, x: acc + x)


def array_or_empty(values: Column | str) -> Column:
    """Return the array, replacing null with an empty array."""
    return F.coalesce(values, F.array())


def array_sha256(values: Column) -> Column:
    """Return the SHA-256 hex digest of an array's comma-joined values."""
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)
