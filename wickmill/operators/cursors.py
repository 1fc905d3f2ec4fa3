"""Cursors track each series' high-water mark, so a restarted job reads and writes only new data.

A cursor (``last_timestamp``) is the start of the last stored bar of a series and interval, or 0 if there is
none. A series' ``resume_point`` is the minimum of its cursors. Input is read from that point, and then
each interval is filtered by its own cursor.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickmill.operators.joins import lookup_join, union_all
from wickmill.operators.settings import get_configured_intervals
from wickmill.schemas import SERIES_KEY, SERIES_INTERVAL_KEY


def _resume_point(cursor_column: str) -> Column:
    """Return the minimum cursor per series. Each window partition has only one row per interval."""
    return F.min(cursor_column).over(Window.partitionBy(*SERIES_KEY))


def table_ends(bars: DataFrame) -> DataFrame:
    """Return the latest ``timestamp`` per series and interval. The result can be passed back in as ``bars``."""
    return bars.groupBy(*SERIES_INTERVAL_KEY).agg(F.max("timestamp").alias("timestamp"))


def recover_cursors(runs: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return a cursor for each series and interval configured by a valid run, with the ``start_ms`` for history fetches.

    ``stored_bars`` can be the full stored bars or just their ``table_ends``.
    """
    configured = get_configured_intervals(runs).withColumn("wanted", F.lit(True))
    return (
        union_all([configured, stored_bars.select(*SERIES_INTERVAL_KEY, "timestamp")])
        .groupBy(*SERIES_INTERVAL_KEY)
        .agg(
            F.bool_or("wanted").alias("wanted"),
            F.coalesce(F.max("timestamp"), F.lit(0)).alias("last_timestamp"),
        )
        .filter("wanted")
        .select(
            *SERIES_INTERVAL_KEY,
            "last_timestamp",
            _resume_point("last_timestamp").alias("resume_point"),
        )
        .withColumn("start_ms", (F.col("resume_point") + 1) * 1000)
    )


def get_resume_points(cursors: DataFrame) -> DataFrame:
    """Return one row per configured series, with its ``resume_point``."""
    return cursors.select(*SERIES_KEY, "resume_point").distinct()


def filter_after_resume_point(df: DataFrame, resume_points: DataFrame) -> DataFrame:
    """Add each series' ``resume_point`` and keep the rows after it. Series not in ``resume_points`` are dropped."""
    return lookup_join(df, resume_points, SERIES_KEY).filter("timestamp > resume_point")


def filter_after_cursor(bars: DataFrame, cursors: DataFrame) -> DataFrame:
    """Keep the bars of configured series and intervals that start after their cursor.

    The comparison is strict because the bucket at the cursor is re-read without its first minute.
    """
    last_timestamps = cursors.select(*SERIES_INTERVAL_KEY, "last_timestamp")
    return (
        lookup_join(bars, last_timestamps, SERIES_INTERVAL_KEY)
        .filter("timestamp > last_timestamp")
        .drop("last_timestamp")
    )


def advance(cursors: DataFrame, appended_bars: DataFrame) -> DataFrame:
    """Return each cursor's value before and after ``appended_bars``, with the series' new ``resume_point``."""
    progress = appended_bars.groupBy(*SERIES_INTERVAL_KEY).agg(
        F.count("*").alias("bars"), F.max("timestamp").alias("reached")
    )
    return (
        cursors.join(progress, list(SERIES_INTERVAL_KEY), "left")
        .select(
            *SERIES_INTERVAL_KEY,
            F.col("last_timestamp").alias("old_timestamp"),
            F.coalesce("bars", F.lit(0)).alias("bars_appended"),
            F.greatest("last_timestamp", "reached").alias("new_timestamp"),
        )
        .withColumn("resume_point", _resume_point("new_timestamp"))
    )
