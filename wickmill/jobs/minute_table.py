"""Minute tables that hold the latest record for each minute, upserted from decoded arrivals or landed files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.folders import Folder
from wickmill.jobs.backfill import quarantine_rejects
from wickmill.operators.decode import filter_bars, parse_history
from wickmill.operators.revisions import clean_arrivals, latest_minutes
from wickmill.schemas import MINUTE_SCHEMA, SERIES_KEY
from wickmill.scratch import materialize
from wickmill.sources.landing import read_history_files
from wickmill.sources.versioned import KeyedTable


class MinuteTable:
    """A table with one row per series and minute. Upserts are idempotent and independent of batching and order."""

    def __init__(self, folder: Folder):
        self._table = KeyedTable(folder, MINUTE_SCHEMA, latest_minutes)

    def upsert(self, arrivals_df: DataFrame) -> None:
        """Insert new minutes, and replace the entire row when a record arrives with a higher (``seq``, ``pos``)."""
        self._table.merge(clean_arrivals(arrivals_df))

    def read(self) -> DataFrame:
        return self._table.read()


def import_history(source: Folder, file_format: str, destination: Folder) -> DataFrame:
    """Load a folder of history files into ``destination/minutes`` and return a reconciliation report.

    Malformed records go to ``destination/quarantine``. For each series, the report has the number of ``records``
    read, the number that were ``unreadable``, and summary statistics of the updated minute table.
    """
    parsed_df = materialize(
        parse_history(read_history_files(source.spark, source.path, file_format))
    )
    quarantine_rejects(parsed_df, destination / "quarantine")
    table = MinuteTable(destination / "minutes")
    table.upsert(filter_bars(parsed_df))
    input_counts_df = parsed_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("records"), F.count("reason").alias("unreadable")
    )
    table_stats_df = (
        table.read()
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("minutes"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.sum("volume").alias("volume"),
        )
    )
    report_df = input_counts_df.join(table_stats_df, list(SERIES_KEY), "left").fillna(
        0, ["minutes", "volume"]
    )
    return report_df.select(F.lit(file_format).alias("file_format"), "*")
