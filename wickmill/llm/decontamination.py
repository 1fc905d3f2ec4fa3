"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003), running entirely in the JVM.

Winnowing hashes each n-gram of ``gram`` words and selects the minimum of every ``width`` consecutive hashes. The
selection depends only on those ``width + gram - 1`` words, so texts that share a span of that length share a
fingerprint at the same offset in the span. Training fingerprints are joined to the benchmark fingerprints (the
seeds), and each match is extended to the surrounding windows, which are then compared exactly. No occurrence is
missed, and hash collisions cause no false positives.

Items shorter than a window need a width of one. That selects every n-gram, so no pass over the hashes is required.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.llm.documents import (
    KEY_BYTES,
    document_key,
    pack_documents,
    unpack_documents,
    text_or_empty,
)
from wickmill.llm.expressions import (
    expand_struct_once,
    ngram_hashes,
    let,
    lower_ascii,
    matches,
    array_or_empty,
    positions_to_boundaries,
    sliding_map,
    sliding_reduce,
    boundaries_to_spans,
)
from wickmill.operators.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    lookup_join,
    union_all,
)
from wickmill.scratch import materialize, temporary_table

WINDOW_WORDS = 10
GRAM_WORDS = 5
# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_POSITION_BITS = (1 << 31) - 1


class _WinnowingScheme(NamedTuple):
    """Winnowing parameters for benchmark windows of ``shortest`` to ``longest`` words."""

    gram: int
    width: int
    shortest: int
    longest: int


def _words() -> Column:
    return matches(lower_ascii(text_or_empty()), WORD)


def _winnow(words: Column, scheme: _WinnowingScheme, offset: int = 0) -> Column:
    """Return the positions of the selected n-grams, shifted by ``offset``. Ties go to the leftmost n-gram."""
    offset = F.lit(offset).cast("long")
    if scheme.width == 1:
        return array_or_empty(
            F.when(
                F.size(words) >= scheme.gram,
                F.sequence(offset, offset + F.size(words) - scheme.gram),
            )
        )
    ranks = F.transform(
        ngram_hashes(words, scheme.gram),
        lambda value, pos: value.bitwiseAND(~_POSITION_BITS) + pos,
    )
    min_ranks = F.array_distinct(sliding_reduce(ranks, scheme.width, F.least))
    return F.transform(min_ranks, lambda rank: rank.bitwiseAND(_POSITION_BITS) + offset)


def _fingerprint(scheme: _WinnowingScheme) -> Column:
    """Hash the n-gram that starts at ``position`` in the ``words`` column."""
    return F.xxhash64(
        *(F.col("words")[F.col("position") + i] for i in range(scheme.gram))
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with its ``length`` in words and the ``item_ids`` that contain it."""

    def build_windows(words: Column) -> Column:
        whole_item = F.array(F.array_join(words, " "))
        sliding_windows = sliding_map(
            words, window_words, lambda window: F.array_join(window, " ")
        )
        return F.when(F.size(words).between(1, window_words), whole_item).otherwise(
            sliding_windows
        )

    return (
        benchmark.select(
            "item_id", F.explode(let(_words(), build_windows)).alias("window")
        )
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("length", F.size(F.split("window", " ")))
    )


def _build_schemes(
    windows: DataFrame, window_words: int, gram_words: int
) -> list[_WinnowingScheme]:
    """Build a scheme for full windows, plus one each for single-word items and other short items, if present."""
    gram = min(gram_words, window_words)
    short_groups = windows.filter(F.col("length") < window_words).groupBy(
        F.col("length") > 1
    )
    length_ranges = sorted(
        row[1:] for row in short_groups.agg(F.min("length"), F.max("length")).collect()
    )
    full_scheme = _WinnowingScheme(
        gram, window_words - gram + 1, window_words, window_words
    )
    return [
        full_scheme,
        *(
            _WinnowingScheme(min(gram, min_len), 1, min_len, max_len)
            for min_len, max_len in length_ranges
        ),
    ]


def _benchmark_fingerprints(
    windows: DataFrame, schemes: list[_WinnowingScheme]
) -> DataFrame:
    """Group windows by their first ``fingerprint``, collecting the few distinct (offset, length) pairs as ``shapes``."""
    fingerprints = union_all(
        windows.filter(F.col("length").between(scheme.shortest, scheme.longest))
        .withColumn("words", F.split("window", " "))
        .withColumn("position", _winnow(F.col("words"), scheme)[0].cast("int"))
        .select("length", "position", _fingerprint(scheme).alias("fingerprint"))
        for scheme in schemes
    )
    shape = F.struct(F.col("position").alias("lead"), "length")
    return fingerprints.groupBy("fingerprint").agg(F.collect_set(shape).alias("shapes"))


def _training_fingerprints(
    docs: DataFrame, schemes: list[_WinnowingScheme]
) -> DataFrame:
    """Return each ``fingerprint`` with its ``doc``, ``words`` and ``position``, for all schemes in a single scan."""

    def winnow_document(words: Column) -> Column:
        tagged_positions = (
            _winnow(words, scheme, i << 32) for i, scheme in enumerate(schemes)
        )
        return F.struct(
            document_key(),
            words.alias("words"),
            F.concat(*tagged_positions).alias("marks"),
        )

    scheme_index = F.shiftright("mark", 32)
    fingerprint = F.coalesce(
        *(
            F.when(scheme_index == i, _fingerprint(scheme))
            for i, scheme in enumerate(schemes)
        )
    )
    return (
        docs.select(expand_struct_once(let(_words(), winnow_document)))
        .select("doc", "words", F.explode("marks").alias("mark"))
        .withColumn("position", F.col("mark").bitwiseAND(_POSITION_BITS).cast("int"))
        .select(
            "doc",
            "words",
            "position",
            F.coalesce(fingerprint, F.lit(0)).alias("fingerprint"),
        )
    )


def _join_seeds(
    fingerprints: DataFrame, seeds: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """Join training fingerprints to seeds, keeping the ``words`` (from index ``first``) needed to extend each match.

    Whole-stage codegen passes a document's words through a broadcast join without copying them. In any other plan,
    each row carries only the words around its fingerprint.
    """
    hinted_seeds = broadcast_if_small(
        seeds, 64 + 32 * F.size("shapes"), broadcast_bytes
    )
    if (
        hinted_seeds is not seeds
        and fingerprints.sparkSession.conf.get("spark.sql.codegen.wholeStage") == "true"
    ):
        return fingerprints.withColumn("first", F.lit(0)).join(
            hinted_seeds, "fingerprint"
        )
    context_start = F.greatest(F.col("position") - window_words, F.lit(0))
    trimmed = fingerprints.withColumns(
        {
            "first": context_start,
            "words": F.slice("words", context_start + 1, 2 * window_words),
        }
    )
    return lookup_join(trimmed, hinted_seeds, ["fingerprint"])


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    gram_words: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Return ``doc``, ``n_hit``, ``hit_spans`` and ``item_ids`` for each contaminated document."""
    with temporary_table(_benchmark_windows(benchmark, window_words)) as windows:
        schemes = _build_schemes(windows, window_words, gram_words)
        seeds = materialize(_benchmark_fingerprints(windows, schemes))
        window_bytes = (
            64 + F.octet_length("window") + 8 * F.octet_length(F.to_json("item_ids"))
        )
        windows = broadcast_if_small(
            windows.drop("length"), window_bytes, broadcast_bytes
        )
        candidates = (
            _join_seeds(
                _training_fingerprints(docs, schemes),
                seeds,
                window_words,
                broadcast_bytes,
            )
            .select("*", F.inline("shapes"))
            .filter(
                "position >= lead AND position - lead - first + length <= size(words)"
            )
            .selectExpr(
                "doc",
                "named_struct('start', position - lead, 'last', position - lead + length - 1) AS span",
                "concat_ws(' ', slice(words, position - lead - first + 1, length)) AS window",
            )
        )
        hit_positions = F.transform(
            F.collect_set("span"), lambda span: F.sequence(span["start"], span["last"])
        )
        return materialize(
            lookup_join(candidates, windows, ["window"])
            .groupBy("doc")
            .agg(
                F.array_distinct(F.flatten(hit_positions)).alias("hit"),
                F.sort_array(
                    F.array_distinct(F.flatten(F.collect_set("item_ids")))
                ).alias("item_ids"),
            )
            .select(
                "doc",
                F.size("hit").alias("n_hit"),
                boundaries_to_spans(positions_to_boundaries(F.col("hit"))).alias(
                    "hit_spans"
                ),
                "item_ids",
            )
        )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Measure each document's overlap with a benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` (0-based word indices, end exclusive) and ``item_ids``.

    A window is ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole
    item if it is shorter. A word in a document is a hit if it falls within an occurrence of a window. Null and empty
    texts on either side have no words and match nothing. An item with a null id still matches but is not listed,
    and duplicate ids are listed once. Each row of ``docs`` is evaluated on its own text.

    ``gram_words`` and ``broadcast_bytes`` affect only performance. The benchmark tables are broadcast if their size
    is at most ``broadcast_bytes``; otherwise a shuffle join is used.
    """
    overlaps = _find_overlaps(
        docs, benchmark, window_words, gram_words, broadcast_bytes
    )
    word_counts = docs.select(
        document_key(),
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("n_words"),
    )
    return word_counts.join(overlaps, "doc", "left").select(
        F.col("doc.id").alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        array_or_empty("hit_spans").alias("hit_spans"),
        array_or_empty("item_ids").alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows in which ``benchmark_overlap`` finds no hits, keeping all columns."""
    contaminated = _find_overlaps(
        docs, benchmark, window_words, gram_words, broadcast_bytes
    ).select("doc")
    return unpack_documents(
        pack_documents(docs).join(
            broadcast_if_small(contaminated, KEY_BYTES, broadcast_bytes),
            "doc",
            "left_anti",
        )
    )
