"""DuckDB SQL equivalents of the queries in ``plans.ingest``."""

from wickmill.plans.inputs_sql import (
    COMBINED_FEEDS,
    PARSED_HISTORY,
    HISTORY_MINUTES,
    LIVE_MINUTES,
    PARSED_MESSAGES,
    MESSAGES_WITH_CUTOFF,
    MINUTE_MEASURES_SQL,
    TARGET_TABLE,
    accepted,
)

VALIDATE_SETTINGS = f"""
SELECT run_id,
       CASE WHEN market IS NULL OR market NOT IN ('spot', 'perp') THEN 'bad_market'
            WHEN intervals IS NULL OR NOT regexp_full_match(intervals, '(5m|1h)(,(5m|1h))*') THEN 'bad_interval'
            WHEN symbol_count = 0 THEN 'no_assets' END AS problem,
       symbol_count,
       CASE WHEN problem IS NULL THEN array_to_string(list_sort(list_distinct(
           [{TARGET_TABLE} FOR bar_interval IN string_split(intervals, ',')])), ',') END AS target_tables
FROM (SELECT *, coalesce(len(list_distinct([a FOR a IN string_split(assets, ',') IF a <> ''])), 0) AS symbol_count
      FROM collector_runs)"""

SUBSCRIPTION_CHANNELS = """
SELECT run_id, asset || 'USDT' AS symbol, lower(asset) || 'usdt@kline_1m' AS channel, min(place) AS list_position
FROM (SELECT run_id, unnest(string_split(assets, ',')) AS asset,
             generate_subscripts(string_split(assets, ','), 1) AS place
      FROM collector_runs)
WHERE asset <> '' GROUP BY run_id, asset"""

DECODE_HISTORY = f"SELECT * FROM {HISTORY_MINUTES}"

DECODE_LIVE = f"SELECT seq, run_id, market, symbol, timestamp, {MINUTE_MEASURES_SQL} FROM {LIVE_MINUTES}"

RUN_ERROR_CUTOFF = f"""
SELECT run_id, stop_seq, max(kind) FILTER (seq = stop_seq) AS stop_kind,
       count(*) FILTER (kind = 'bar' AND seq <= coalesce(stop_seq, seq)) AS bars_taken,
       count(*) FILTER (kind = 'other' AND seq <= coalesce(stop_seq, seq)) AS others_ignored,
       count(*) FILTER (seq > stop_seq) AS skipped
FROM {MESSAGES_WITH_CUTOFF} GROUP BY run_id, stop_seq"""

# Omits the free-text ``reason`` column.
REJECTED_PAYLOADS = f"""
SELECT 'live' AS origin, seq, 0 AS pos, run_id, kind, payload FROM {PARSED_MESSAGES} WHERE kind IN ('error', 'unreadable')
UNION ALL SELECT 'history', seq, pos, run_id, 'unreadable', payload FROM {PARSED_HISTORY} WHERE NOT readable"""

SUBSCRIBED_SYMBOL_FILTER = f"""
WITH received AS (
    SELECT run_id, symbol, count(*) AS n, count(DISTINCT timestamp) AS m FROM {LIVE_MINUTES} GROUP BY run_id, symbol)
SELECT run_id, symbol,
       CASE WHEN n IS NULL THEN 'silent' WHEN channel IS NULL THEN 'unsubscribed' ELSE 'kept' END AS status,
       coalesce(n, 0) AS messages, coalesce(m, 0) AS minutes
FROM received FULL JOIN ({SUBSCRIPTION_CHANNELS}) USING (run_id, symbol)
WHERE run_id IN (SELECT run_id FROM received)"""

HISTORY_LIVE_HANDOVER = f"SELECT market, symbol, timestamp, origin, seq, {MINUTE_MEASURES_SQL} FROM {accepted(COMBINED_FEEDS)}"
