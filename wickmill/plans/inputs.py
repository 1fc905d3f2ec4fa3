"""Cleaned views of the source tables, used as inputs to the plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickmill.folders import Folder
from wickmill.jobs.backfill import decode_valid_history
from wickmill.operators import decode, revisions
from wickmill.schemas import MARKETS, MINUTE_MEASURES
from wickmill.scratch import materialize, create_scratch_folder
from wickmill.sources.tables import read_payloads, read_stored_bars, read_table
from wickmill.sources.warehouse import Warehouse


def filter_known_markets(df: DataFrame) -> DataFrame:
    """Filter to markets that have warehouse tables."""
    return df.filter(F.col("market").isin(*MARKETS))


def read_parsed_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, parse and classify all live messages."""
    return decode.parse_live(read_payloads(spark, data_dir, "live_messages"))


def read_parsed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, parse and classify all history rows."""
    return decode.parse_history(read_payloads(spark, data_dir, "history_rows"))


def get_bars_before_cutoff(
    parsed_df: DataFrame, columns: Sequence[str] = decode.ARRIVAL_COLUMNS
) -> DataFrame:
    """Return bars that arrived before their run stopped, materializing the input so payloads are parsed only once."""
    parsed_df = materialize(
        parsed_df.select(*dict.fromkeys(["origin", "run_id", "seq", "kind", *columns]))
    )
    return decode.filter_ingested_bars(
        parsed_df, materialize(decode.run_stops(parsed_df)), columns
    )


def history(
    spark: SparkSession, data_dir: str, quarantine_folder: Folder | None = None
) -> DataFrame:
    """Read and decode the valid history rows for known markets."""
    return decode_valid_history(
        filter_known_markets(read_payloads(spark, data_dir, "history_rows")),
        quarantine_folder,
    )


def read_accepted_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the arrival log, dropping late rows and superseded revisions."""
    return revisions.get_accepted_minutes(
        revisions.clean_arrivals(read_table(spark, data_dir, "minute_bars"))
    )


def read_latest_minutes(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    """Read the latest revision of each minute, including late arrivals, with the given measures (default: all nine)."""
    arrivals_df = read_table(spark, data_dir, "minute_bars")
    return revisions.latest_minutes(
        revisions.clean_arrivals(arrivals_df, measures or MINUTE_MEASURES)
    )


def read_hourly_bars(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Read the usable stored hourly bars with the given measures."""
    return revisions.get_usable_bars(
        read_table(spark, data_dir, "stored_bars_1h"), measures
    )


def read_five_minute_bars(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    """Read the usable stored 5-minute bars with the given measures."""
    return revisions.get_usable_bars(
        read_table(spark, data_dir, "stored_bars_5m"), measures
    )


def create_warehouse_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with a copy of the stored bars."""
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    warehouse.adopt(read_stored_bars(spark, data_dir))
    return warehouse
