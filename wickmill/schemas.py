"""Column names, keys and table schemas. Times are epoch seconds unless a name ends in ``_ms``."""

from collections.abc import Iterable

MINUTE = 60
FIVE_MINUTES = 300
HOUR = 3600
DAY = 86400

MARKETS = ("spot", "perp")
INTERVALS = {"5m": FIVE_MINUTES, "1h": HOUR}

SERIES_KEY = ("market", "symbol")
SERIES_TIME_KEY = (*SERIES_KEY, "timestamp")
SERIES_INTERVAL_KEY = (*SERIES_KEY, "bar_interval")
BAR_KEY = (*SERIES_INTERVAL_KEY, "timestamp")
ARRIVAL_ORDER = ("seq", "pos")
RUN_ORDER = ("start_at", "run_id")

PRICE_MEASURES = ("op", "hi", "lo", "cl")
FLOW_MEASURES = ("volume", "amount", "trades", "buy_volume", "buy_amount")
MINUTE_MEASURES = (*PRICE_MEASURES, *FLOW_MEASURES)
BAR_MEASURES = (
    *MINUTE_MEASURES,
    "twap",
    "twap_5m",
    "cl_std",
    "cl_diff_std",
    "hi_twap",
    "lo_twap",
    "hi_op_max",
    "lo_op_min",
    "ln_hi_lo_mean",
    "ln_hi_lo_sqr_mean",
)


def get_interval_measures(interval: str) -> tuple[str, ...]:
    """Return the measures stored for an interval; ``twap_5m`` exists only for bars longer than five minutes."""
    return tuple(
        name
        for name in BAR_MEASURES
        if name != "twap_5m" or INTERVALS[interval] > FIVE_MINUTES
    )


def double_columns_ddl(column_names: Iterable[str]) -> str:
    """Return a DDL string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in column_names)


MINUTE_SCHEMA = f"market string, symbol string, timestamp long, seq long, pos long, {double_columns_ddl(MINUTE_MEASURES)}"
BAR_SCHEMA = f"market string, symbol string, bar_interval string, timestamp long, {double_columns_ddl(BAR_MEASURES)}"
LOADED_BAR_SCHEMA = f"{BAR_SCHEMA}, load_id long"
QUARANTINE_SCHEMA = "origin string, seq long, pos long, run_id long, kind string, reason string, payload string"

TABLE_SCHEMAS = {
    "live_messages": "seq long, run_id long, market string, channel string, received_ms long, payload string",
    "history_rows": "seq long, pos long, run_id long, market string, symbol string, payload string",
    "minute_bars": MINUTE_SCHEMA,
    "stored_bars_5m": f"timestamp long, {double_columns_ddl(get_interval_measures('5m'))}, symbol string, market string, load_id long",
    "stored_bars_1h": f"timestamp long, {double_columns_ddl(get_interval_measures('1h'))}, symbol string, market string, load_id long",
    "collector_runs": (
        "run_id long, tag string, market string, assets string, intervals string, "
        "start_at long, start_limit long, ping_limit long"
    ),
    "write_log": "run_id long, ping_at long, target_table string, bar_count long",
}
