"""Full and incremental backfills that aggregate raw history into finished bars in the warehouse."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.folders import Folder
from wickmill.operators.bars import history_bars
from wickmill.operators.cursors import (
    advance,
    filter_after_cursor,
    filter_after_resume_point,
    recover_cursors,
    get_resume_points,
)
from wickmill.operators.decode import (
    filter_bars,
    parse_history,
    extract_rejects,
    with_raw_timestamp,
)
from wickmill.operators.revisions import latest_minutes
from wickmill.schemas import (
    ARRIVAL_ORDER,
    MINUTE_MEASURES,
    QUARANTINE_SCHEMA,
    SERIES_TIME_KEY,
)
from wickmill.scratch import materialize
from wickmill.sources.history_index import HistoryIndex
from wickmill.sources.warehouse import Warehouse


def quarantine_rejects(parsed_df: DataFrame, quarantine: Folder) -> DataFrame:
    """Append rejected payloads to the quarantine table, skipping duplicates, and return the full table."""
    new_rejects_df = extract_rejects(parsed_df).subtract(
        quarantine.read_parquet(QUARANTINE_SCHEMA)
    )
    new_rejects_df.write.parquet(quarantine.path, mode="append")
    return quarantine.read_parquet(QUARANTINE_SCHEMA)


def decode_valid_history(
    raw_df: DataFrame, quarantine: Folder | None = None
) -> DataFrame:
    """Return the valid history rows, materialized to avoid reparsing. Rejects go to ``quarantine``, if given."""
    parsed_df = materialize(parse_history(raw_df))
    if quarantine:
        quarantine_rejects(parsed_df, quarantine)
    return filter_bars(parsed_df).select(
        *SERIES_TIME_KEY, *ARRIVAL_ORDER, *MINUTE_MEASURES
    )


def backfill_all(history_df: DataFrame, warehouse: Warehouse) -> int:
    """Append all finished bars from decoded history that are missing from the warehouse, and return the load ID."""
    return warehouse.append(history_bars(history_df))


class Resumption(NamedTuple):
    """An incremental backfill plan: the ``cursors`` and the decoded ``history`` that follows them."""

    cursors: DataFrame
    history: DataFrame

    @classmethod
    def plan(
        cls,
        runs_df: DataFrame,
        stored_df: DataFrame,
        raw_history: DataFrame | HistoryIndex,
    ) -> "Resumption":
        """Build a plan with a cursor at the last stored bar of each series and interval configured in ``runs_df``.

        Rows up to a series' resume point are filtered out before parsing, and rows up to the earliest resume point
        are filtered out before the join as well. For indexed history, files with no later rows are skipped.
        """
        cursors_df = materialize(recover_cursors(runs_df, stored_df))
        if isinstance(raw_history, HistoryIndex):
            raw_history = raw_history.rows_after(get_resume_points(cursors_df))
        min_resume_point = cursors_df.agg(F.min("resume_point")).scalar()
        recent_df = with_raw_timestamp(raw_history).filter(
            F.col("timestamp") > min_resume_point
        )
        return cls(
            cursors_df,
            decode_valid_history(
                filter_after_resume_point(recent_df, get_resume_points(cursors_df))
            ),
        )

    def new_bars(self) -> DataFrame:
        """Return the finished bars after their cursor."""
        return filter_after_cursor(history_bars(self.history), self.cursors)

    def advanced_cursors(self) -> DataFrame:
        """Return the cursors as they will be once ``new_bars`` are stored."""
        return advance(self.cursors, self.new_bars())

    def pending_minutes(self) -> DataFrame:
        """Return the minutes after the advanced resume point, which a live stream needs to complete its first bars."""
        pending_df = filter_after_resume_point(
            self.history, get_resume_points(self.advanced_cursors())
        )
        return latest_minutes(pending_df).select(
            *SERIES_TIME_KEY, "resume_point", *MINUTE_MEASURES
        )


def resume(
    runs_df: DataFrame, raw_history: DataFrame | HistoryIndex, warehouse: Warehouse
) -> int:
    """Append the finished bars after the end of each configured table, and return the load ID.

    Gaps before a cursor are not filled; use ``maintenance.repair_gaps`` for those.
    """
    warehouse.recover()
    return warehouse.append(
        Resumption.plan(runs_df, warehouse.ends(), raw_history).new_bars()
    )
