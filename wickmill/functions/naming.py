"""Derive symbols, channels and table names from user-entered settings. Settings are not trimmed or case-folded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickmill.schemas import INTERVALS, MARKETS

# The quote asset of every symbol, and the suffix of a one-minute bar channel.
QUOTE_ASSET = "USDT"
CHANNEL_SUFFIX = "@kline_1m"

# The warehouse table for each market and interval.
TABLE_NAMES = {
    ("perp", "1h"): "ohlcv",
    ("perp", "5m"): "ohlcv_5m",
    ("spot", "1h"): "ohlcv_spot",
    ("spot", "5m"): "ohlcv_spot_5m",
}


def items(col_name: str) -> Column:
    """Split a comma-separated setting into an array, keeping empty items."""
    return F.split(col_name, ",")


def asset_to_symbol(asset: Column) -> Column:
    """Append the quote asset to form an asset's trading pair symbol."""
    return F.concat(asset, F.lit(QUOTE_ASSET))


def symbol_to_asset(symbol: str) -> Column:
    """Strip the quote asset suffix from a configured symbol."""
    return F.left(symbol, F.length(symbol) - len(QUOTE_ASSET))


def collect_comma_separated(item: Column | str) -> Column:
    """Aggregate the distinct items into a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.collect_set(item)), ",")


def symbol_to_channel(symbol: Column) -> Column:
    """Return a symbol's live channel name. The collation keeps lowercasing independent of the JVM locale."""
    lowercase_symbol = F.lower(F.collate(symbol, "UNICODE")).cast("string")
    return F.concat(lowercase_symbol, F.lit(CHANNEL_SUFFIX))


def target_table(market: Column, interval: Column) -> Column:
    """Return the warehouse table for a market and interval, or null for an unknown combination."""
    return F.coalesce(
        *(
            F.when((market == m) & (interval == i), name)
            for (m, i), name in TABLE_NAMES.items()
        )
    )


def asset_count() -> Column:
    """Count the distinct, non-empty items in the ``assets`` setting."""
    return F.coalesce(
        F.array_size(F.array_remove(F.array_distinct(items("assets")), "")), F.lit(0)
    ).cast("long")


def settings_validation_error() -> Column:
    """Return the first error in the ``market``, ``intervals`` and ``assets`` settings, or null if they are valid."""
    is_valid_market = F.col("market").isin(*MARKETS)
    has_valid_intervals = F.forall(
        items("intervals"), lambda item: item.isin(*INTERVALS)
    )
    return (
        F.when(~is_valid_market.eqNullSafe(True), "bad_market")
        .when(~has_valid_intervals.eqNullSafe(True), "bad_interval")
        .when(asset_count() == 0, "no_assets")
    )
