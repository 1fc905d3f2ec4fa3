"""Compute deployment backlogs from the warehouse index and the index of landed history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.folders import Folder
from wickmill.jobs.collector import create_deployment_settings, validate_and_get_markets
from wickmill.operators.cursors import filter_after_resume_point, get_resume_points
from wickmill.operators.decode import filter_bars, parse_history, with_raw_timestamp
from wickmill.operators.joins import lookup_join
from wickmill.operators.revisions import latest_minutes
from wickmill.operators.settings import get_configured_intervals
from wickmill.schemas import (
    ARRIVAL_ORDER,
    INTERVALS,
    SERIES_KEY,
    SERIES_INTERVAL_KEY,
    SERIES_TIME_KEY,
)
from wickmill.scratch import materialize
from wickmill.sources.history_index import HistoryIndex
from wickmill.sources.ledger import hash_file_names
from wickmill.sources.warehouse import Warehouse

_CURSOR_COLUMNS = {interval: f"cursor_{interval}" for interval in INTERVALS}


def get_history_index(
    warehouse: Warehouse, history_path: str, file_format: str = "parquet"
) -> HistoryIndex:
    """Return the index of a history folder, stored next to the tables by the writer of the warehouse's markets."""
    index_name = "_".join(
        [*warehouse.markets, hash_file_names([history_path.rstrip("/"), file_format])]
    )
    history_folder = Folder(warehouse.folder.spark, history_path)
    return HistoryIndex(
        history_folder, warehouse.folder / "_history_index" / index_name, file_format
    )


def _cursors(deployments_df: DataFrame, last_bars_df: DataFrame) -> DataFrame:
    cursor = F.coalesce("timestamp", F.lit(0))
    return (
        lookup_join(
            get_configured_intervals(deployments_df, "tag"),
            last_bars_df,
            SERIES_INTERVAL_KEY,
            "left",
        )
        .groupBy("tag", *SERIES_KEY)
        .agg(
            *(
                F.max(F.when(F.col("bar_interval") == interval, cursor)).alias(name)
                for interval, name in _CURSOR_COLUMNS.items()
            )
        )
        .withColumn("resume_point", F.least(*_CURSOR_COLUMNS.values()))
    )


def compute_backlogs(
    deployments_df: DataFrame, warehouse: Warehouse, history_index: HistoryIndex
) -> DataFrame:
    """Return the cursors and backlog for each ``tag`` and symbol of the valid deployments.

    A cursor is 0 if no bars are stored, and null if the deployment does not configure that interval. The backlog
    is the landed minutes after the resume point, summarized by count, first and last timestamp, and total finite
    volume. Deployments that share a series have at most one distinct resume point per interval, which bounds how
    often its minutes are aggregated regardless of the number of deployments.
    """
    cursors_df = materialize(_cursors(deployments_df, warehouse.ends()))
    resume_points_df = get_resume_points(cursors_df)
    min_resume_points_df = cursors_df.groupBy(*SERIES_KEY).agg(
        F.min("resume_point").alias("resume_point")
    )
    recent_df = filter_after_resume_point(
        with_raw_timestamp(history_index.rows_after(min_resume_points_df)),
        min_resume_points_df,
    )
    minutes_df = latest_minutes(
        filter_bars(parse_history(recent_df)).select(
            *SERIES_TIME_KEY, *ARRIVAL_ORDER, "volume"
        )
    )
    backlog_df = (
        filter_after_resume_point(minutes_df, resume_points_df)
        .groupBy(*resume_points_df.columns)
        .agg(
            F.count("*").alias("minutes_due"),
            F.min("timestamp").alias("first_due"),
            F.max("timestamp").alias("last_due"),
            F.sum("volume").alias("volume_due"),
        )
    )
    report_df = lookup_join(
        cursors_df, backlog_df, resume_points_df.columns, "left"
    ).fillna({"minutes_due": 0, "volume_due": 0.0})
    return report_df.select(
        "tag",
        "symbol",
        "market",
        *_CURSOR_COLUMNS.values(),
        *backlog_df.drop(*SERIES_KEY).columns,
    )


def get_deployment_backlog(
    destination: Folder,
    market: str,
    assets: str,
    intervals: str,
    history_path: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Run ``compute_backlogs`` for one deployment, skipping bar files and indexed history files with no backlog."""
    settings_df = create_deployment_settings(
        destination.spark, market, assets, intervals
    )
    warehouse = Warehouse(destination, validate_and_get_markets(settings_df))
    history_index = get_history_index(warehouse, history_path, file_format)
    return compute_backlogs(
        settings_df.withColumn("tag", F.col("market")), warehouse, history_index
    ).drop("tag")
