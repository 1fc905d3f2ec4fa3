"""Validate and expand the ``market``, ``assets`` and ``intervals`` settings of collector runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.functions.naming import (
    asset_count,
    symbol_to_channel,
    items,
    settings_validation_error,
    asset_to_symbol,
    target_table,
)
from wickmill.schemas import SERIES_INTERVAL_KEY


def validate_run_settings(runs: DataFrame) -> DataFrame:
    """Return each run's first validation error (``problem``) if any, its symbol count and its target tables."""
    tables = F.transform(
        F.array_distinct(items("intervals")),
        lambda interval: target_table(F.col("market"), interval),
    )
    return runs.withColumn("problem", settings_validation_error()).select(
        "run_id",
        "problem",
        asset_count().alias("symbol_count"),
        F.when(F.isnull("problem"), F.array_join(F.sort_array(tables), ",")).alias(
            "target_tables"
        ),
    )


def filter_valid_runs(runs: DataFrame) -> DataFrame:
    """Keep the runs whose settings pass validation."""
    return runs.filter(settings_validation_error().isNull())


def _explode_symbols(runs: DataFrame) -> DataFrame:
    exploded = runs.select(
        "*", F.posexplode(items("assets")).alias("asset_index", "asset")
    )
    return exploded.filter(F.col("asset") != "").withColumn(
        "symbol", asset_to_symbol(F.col("asset"))
    )


def get_subscriptions(runs: DataFrame) -> DataFrame:
    """Return each run's distinct symbols, with their live channel and first position in the asset list."""
    return (
        _explode_symbols(runs)
        .groupBy("run_id", "symbol")
        .agg((F.min("asset_index") + 1).cast("long").alias("list_position"))
        .select(
            "run_id",
            "symbol",
            symbol_to_channel(F.col("symbol")).alias("channel"),
            "list_position",
        )
    )


def get_configured_intervals(
    runs: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return every market, symbol and ``bar_interval`` configured by a valid run, without deduplicating."""
    configured = _explode_symbols(filter_valid_runs(runs)).withColumn(
        "bar_interval", F.explode(items("intervals"))
    )
    return configured.select(*SERIES_INTERVAL_KEY, *extra_columns)
