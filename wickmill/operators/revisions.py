"""Deduplicate revisions of minutes and bars by keeping the latest arrival. Lateness is evaluated per series."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickmill.functions.epochs import floor_div
from wickmill.functions.numeric import all_finite, finite_or_null
from wickmill.operators.joins import lookup_join
from wickmill.operators.ordered import fold_after, max_fold, min_fold, time_block_id
from wickmill.schemas import (
    ARRIVAL_ORDER,
    BAR_MEASURES,
    HOUR,
    MINUTE,
    MINUTE_MEASURES,
    SERIES_KEY,
    SERIES_TIME_KEY,
)
from wickmill.scratch import summarized_table

# Maximum number of arrivals per block to sort in a single task (about 50 MB).
CROWDED_ROWS = 250_000
_BLOCK_SECONDS = 4 * HOUR
_BLOCK = (*SERIES_KEY, "_period")


def keep_latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the row with the greatest ``order`` for each key. ``aggregates`` add or replace columns.

    Uses an aggregate rather than a window, so duplicates of a hot key are combined map-side before the shuffle.
    """
    other_columns = [
        name for name in df.columns if name not in (*keys, *order, *aggregates)
    ]
    latest_row = F.max(F.struct(*order, *other_columns)).alias("_last")
    # The aggregate sorts by its grouping keys, which is fastest with the most selective key first.
    grouped = df.groupBy(*reversed(keys)).agg(
        latest_row, *(value.alias(name) for name, value in aggregates.items())
    )
    return grouped.select(*keys, "_last.*", *aggregates)


def clean_arrivals(
    arrivals: DataFrame, measures: Sequence[str] = MINUTE_MEASURES
) -> DataFrame:
    """Select the keys, arrival order and given measures from an arrival log, replacing NaN and infinity with null."""
    return arrivals.select(
        *SERIES_TIME_KEY,
        *ARRIVAL_ORDER,
        *(finite_or_null(name).alias(name) for name in measures),
    )


def _revision_order(arrivals: DataFrame) -> Sequence[str]:
    return ("seq", "origin", "pos") if "origin" in arrivals.columns else ARRIVAL_ORDER


def latest_minutes(arrivals: DataFrame) -> DataFrame:
    """Return the latest arrival of each minute, even if late. On equal ``seq``, 'live' sorts after 'history' and is kept."""
    return keep_latest_by_key(arrivals, SERIES_TIME_KEY, _revision_order(arrivals))


def with_lateness(arrivals: DataFrame) -> DataFrame:
    """Add ``is_late`` and the series' ``newest`` timestamp.

    A row is late if a later minute of its series arrived with a lower ``seq``. Equivalently, each minute
    has a deadline: the minimum ``seq`` of any later minute. Deadlines are computed from one row per minute,
    so a series' arrivals are never sorted together, however many revisions there are.
    """
    first_arrivals = arrivals.groupBy(*SERIES_TIME_KEY).agg(
        F.min("seq").alias("first_seq")
    )
    deadlines = fold_after(
        first_arrivals,
        SERIES_KEY,
        time_block_id(MINUTE),
        deadline=min_fold("first_seq"),
        newest=max_fold("timestamp"),
    ).select(
        *SERIES_TIME_KEY, "deadline", F.coalesce("newest", "timestamp").alias("newest")
    )
    is_late = (F.col("seq") > F.col("deadline")).eqNullSafe(True)
    return (
        lookup_join(arrivals, deadlines, SERIES_TIME_KEY)
        .withColumn("is_late", is_late)
        .drop("deadline")
    )


def drop_late_arrivals(arrivals: DataFrame) -> DataFrame:
    """Drop late arrivals and add the series' ``newest`` timestamp to the remaining rows."""
    return with_lateness(arrivals).filter(~F.col("is_late")).drop("is_late")


class BlockStats(NamedTuple):
    """Block statistics: ``table`` has one row per series and time block, and ``largest`` is the maximum arrival count."""

    table: DataFrame
    largest: int


def _with_time_block(arrivals: DataFrame) -> DataFrame:
    return arrivals.withColumn("_period", floor_div("timestamp", _BLOCK_SECONDS))


def _is_after_deadline(seq: Column, deadline: Column) -> Column:
    return (seq > deadline).eqNullSafe(True)


@contextmanager
def measured_blocks(arrivals: DataFrame) -> Iterator[BlockStats]:
    """Yield per-block statistics for ``get_accepted_minutes``.

    Each block has its row count, the deadline set by later blocks and its series' latest timestamp.
    """
    desc_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("_period"))
    block_stats = (
        _with_time_block(arrivals)
        .groupBy(*_BLOCK)
        .agg(
            F.count("*").alias("_arrivals"),
            F.min(F.min("seq"))
            .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_deadline"),
            F.max(F.max("timestamp"))
            .over(desc_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("_newest"),
        )
    )
    with summarized_table(block_stats, largest=F.max("_arrivals")) as (table, summary):
        yield BlockStats(table, summary["largest"] or 0)


def _get_accepted_within_blocks(arrivals: DataFrame) -> DataFrame:
    """Keep the latest on-time revision of each minute, evaluating lateness within each block.

    Sorted by minute and revision descending, a row is late if a preceding row has a lower ``seq``. A minute's late
    rows therefore come first, and the next row is the one to keep. The key hash provides a cheap sort prefix.
    """
    sort_columns = ("timestamp", *_revision_order(arrivals))
    tiebreakers = (
        name for name in arrivals.columns if name not in (*_BLOCK, *sort_columns)
    )
    desc_window = Window.partitionBy("_digest", *_BLOCK).orderBy(
        *map(F.desc, (*sort_columns, *tiebreakers))
    )
    deadline = F.min("seq").over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
    is_latest_revision = (
        ~F.lag("timestamp").over(desc_window).eqNullSafe(F.col("timestamp"))
    )
    is_accepted = ~_is_after_deadline(F.col("seq"), deadline) & (
        is_latest_revision
        | _is_after_deadline(F.lag("seq").over(desc_window), deadline)
    )
    hashed = arrivals.withColumn("_digest", F.xxhash64(*_BLOCK))
    return (
        hashed.withColumn("_counts", is_accepted)
        .filter("_counts")
        .select(*arrivals.columns)
    )


def get_accepted_minutes(
    arrivals: DataFrame, block_stats: BlockStats | None = None
) -> DataFrame:
    """Drop late arrivals, then keep the latest revision of each minute, as a live collector would.

    With ``block_stats`` from ``measured_blocks``, the same result needs one shuffle and one sort. Only blocks too large
    for one task fall back to a join with per-minute deadlines, which can split even a single minute across tasks.
    """
    if block_stats is None:
        return latest_minutes(drop_late_arrivals(arrivals))
    candidates = lookup_join(
        _with_time_block(arrivals), block_stats.table, _BLOCK
    ).filter(~_is_after_deadline(F.col("seq"), F.col("_deadline")))
    is_oversized = F.col("_arrivals") > CROWDED_ROWS
    columns = (*arrivals.columns, "_newest")
    minutes = _get_accepted_within_blocks(
        candidates.filter(~is_oversized).select(*columns, "_period")
    ).select(*columns)
    if block_stats.largest > CROWDED_ROWS:
        minutes = minutes.union(
            get_accepted_minutes(
                candidates.filter(is_oversized).select(*columns)
            ).select(*columns)
        )
    return minutes.withColumnRenamed("_newest", "newest")


def get_latest_timestamps(df: DataFrame) -> DataFrame:
    """Return the latest timestamp of each series as ``newest``."""
    return df.groupBy(*SERIES_KEY).agg(F.max("timestamp").alias("newest"))


def deduplicate_stored_bars(stored_bars: DataFrame) -> DataFrame:
    """Deduplicate stored bars, keeping the row from the latest append (highest ``load_id``)."""
    return keep_latest_by_key(stored_bars, SERIES_TIME_KEY, ["load_id"]).drop("load_id")


def get_usable_bars(stored_bars: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the given measures of bars usable for research.

    A bar is usable if its latest version has only finite measures and a positive open and close.
    """
    is_usable = all_finite(
        name for name in BAR_MEASURES if name in stored_bars.columns
    ) & F.expr("op > 0 AND cl > 0")
    versions = stored_bars.select(
        *SERIES_TIME_KEY, "load_id", is_usable.alias("_usable"), *measures
    )
    return deduplicate_stored_bars(versions).filter("_usable").drop("_usable")
