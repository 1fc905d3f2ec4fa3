"""DuckDB SQL equivalents of the results in ``plans.loading``."""

from wickmill.plans.inputs_sql import (
    COMBINED_FEEDS,
    HISTORY_BARS,
    HISTORY_MINUTES,
    LIVE_MINUTES,
    MINUTE_MEASURES_SQL,
    STORED_BARS,
    TARGET_TABLE,
    accepted,
    date_of,
    each,
    finished_bars,
    latest_revisions,
)

CURSOR_RECOVERY = f"""
SELECT *, (resume_point + 1) * 1000 AS start_ms FROM (
    SELECT market, symbol, bar_interval, coalesce(stored_end, 0) AS last_timestamp,
           min(coalesce(stored_end, 0)) OVER (PARTITION BY market, symbol) AS resume_point
    FROM (SELECT DISTINCT market, asset || 'USDT' AS symbol, unnest(string_split(intervals, ',')) AS bar_interval
          FROM (SELECT *, unnest(string_split(assets, ',')) AS asset FROM collector_runs)
          WHERE market IN ('spot', 'perp') AND regexp_full_match(intervals, '(5m|1h)(,(5m|1h))*') AND asset <> '')
    LEFT JOIN (SELECT market, symbol, bar_interval, max(timestamp) AS stored_end FROM {STORED_BARS} GROUP BY ALL)
        USING (market, symbol, bar_interval))"""


def _bars_after_cursor(bars: str) -> str:
    return f"""
SELECT b.* FROM {bars} AS b JOIN ({CURSOR_RECOVERY}) USING (market, symbol, bar_interval)
WHERE timestamp > last_timestamp"""


HISTORY_BACKFILL = f"SELECT {TARGET_TABLE} AS target_table, * FROM {HISTORY_BARS}"

HISTORY_SCAN = f"""
SELECT DISTINCT market, symbol, timestamp, seq, pos, {MINUTE_MEASURES_SQL}
FROM {HISTORY_MINUTES} JOIN ({CURSOR_RECOVERY}) USING (market, symbol) WHERE timestamp > resume_point"""

RESUME_BACKFILL = _bars_after_cursor(HISTORY_BARS)

COLLECTOR_RUN = _bars_after_cursor(finished_bars(accepted(COMBINED_FEEDS)))

COLLECTOR_RESTART_JOURNAL = f"""
WITH thirds AS (SELECT coalesce(min(seq), 0) AS a, coalesce((max(seq) - min(seq)) // 3, 0) AS d FROM live_messages),
first_arrivals AS (SELECT market, symbol, timestamp, min(seq) AS seq FROM {COMBINED_FEEDS} GROUP BY ALL),
closed AS (
    SELECT *, (SELECT min(seq) FROM first_arrivals AS f
               WHERE f.market = b.market AND f.symbol = b.symbol
                 AND f.timestamp >= b.timestamp + if(bar_interval = '5m', 300, 3600)) AS closed_by
    FROM ({COLLECTOR_RUN}) AS b)
SELECT *, (sum(bars) OVER (PARTITION BY session, target_table))::BIGINT AS logged_bars FROM (
    SELECT CASE WHEN closed_by <= a + d THEN 1 WHEN closed_by <= a + 2 * d THEN 2 ELSE 3 END AS session,
           {TARGET_TABLE} AS target_table, symbol, count(*) AS bars, min(timestamp) AS first_timestamp,
           max(timestamp) AS last_timestamp, sum(volume) AS volume
    FROM closed, thirds GROUP BY ALL)"""

ADVANCE_CURSORS = f"""
SELECT *, min(new_timestamp) OVER (PARTITION BY market, symbol) AS resume_point FROM (
    SELECT market, symbol, bar_interval, last_timestamp AS old_timestamp, count(timestamp) AS bars_appended,
           coalesce(max(timestamp), last_timestamp) AS new_timestamp
    FROM ({CURSOR_RECOVERY}) LEFT JOIN ({RESUME_BACKFILL}) USING (market, symbol, bar_interval)
    GROUP BY market, symbol, bar_interval, last_timestamp)"""

PENDING_MINUTES = f"""
SELECT market, symbol, timestamp, resume_point, {MINUTE_MEASURES_SQL}
FROM {latest_revisions(HISTORY_MINUTES)}
JOIN (SELECT DISTINCT market, symbol, resume_point FROM ({ADVANCE_CURSORS})) USING (market, symbol)
WHERE timestamp > resume_point"""

REPAIR_GAPS_FROM_HISTORY = f"""
SELECT b.* FROM {HISTORY_BARS} AS b
JOIN (SELECT market, symbol, bar_interval, list(timestamp) AS held FROM {STORED_BARS} GROUP BY ALL)
    USING (market, symbol, bar_interval)
WHERE NOT list_contains(held, timestamp) AND timestamp BETWEEN list_min(held) AND list_max(held)"""

RESTATE_BARS_FROM_HISTORY = f"""
SELECT market, symbol, bar_interval, timestamp,
       CASE WHEN h.op IS NULL THEN 'kept' WHEN load_id IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome,
       {each("coalesce(h.{0}, s.{0}) AS {0}", ("op", "hi", "lo", "cl", "volume", "twap"))}
FROM (SELECT * FROM {STORED_BARS}
      QUALIFY load_id = max(load_id) OVER (PARTITION BY market, symbol, bar_interval, timestamp)) AS s
FULL JOIN (SELECT * FROM {HISTORY_BARS}
           QUALIFY timestamp > min(timestamp) OVER (PARTITION BY market, symbol, bar_interval)) AS h
    USING (market, symbol, bar_interval, timestamp)"""

# The output of ``publish_bar_snapshots``, excluding the file counts.
VERSION_CHANGES = f"""
WITH keys AS (
    SELECT {TARGET_TABLE} AS target_table, {date_of("timestamp")} AS bar_date, outcome, volume, stored_volume
    FROM ({RESTATE_BARS_FROM_HISTORY})
    LEFT JOIN (SELECT market, symbol, bar_interval, timestamp, arg_max(volume, load_id) AS stored_volume
               FROM {STORED_BARS} GROUP BY ALL) USING (market, symbol, bar_interval, timestamp)
    WHERE market IN ('spot', 'perp'))
SELECT target_table, version, bar_date, count(*) FILTER (version = 2 OR outcome <> 'inserted') AS bars,
       coalesce(sum(held) FILTER (isfinite(held)), 0) AS volume,
       count(*) FILTER (version = if(outcome = 'inserted', 2, 1)) AS added,
       count(*) FILTER (version = 3 AND outcome = 'inserted') AS removed,
       count(*) FILTER (version > 1 AND outcome = 'replaced') AS replaced
FROM (SELECT *, if(version = 2, volume, stored_volume) AS held FROM (SELECT *, unnest([1, 2, 3]) AS version FROM keys))
GROUP BY target_table, version, bar_date HAVING version > 1 OR bars > 0"""

BAR_CHANGE_FEED = f"""
SELECT version, {TARGET_TABLE} AS target_table, symbol, timestamp,
       CASE WHEN outcome = 'replaced' THEN outcome WHEN version = 2 THEN 'added' ELSE 'removed' END AS change,
       {each("if(version = 2, r.{0}, coalesce(s.{0}, r.{0})) AS {0}", ("op", "hi", "lo", "cl", "volume"))}
FROM (SELECT *, unnest([2, 3]) AS version FROM ({RESTATE_BARS_FROM_HISTORY}) WHERE outcome <> 'kept') AS r
LEFT JOIN (SELECT * FROM {STORED_BARS}
           QUALIFY load_id = max(load_id) OVER (PARTITION BY market, symbol, bar_interval, timestamp)) AS s
    USING (market, symbol, bar_interval, timestamp)
WHERE market IN ('spot', 'perp')"""

# The input to ``rebalance_subscriptions``: message counts per series and collector counts per market.
SERIES_LOADS = f"""
WITH received AS (
    SELECT tag, m.market, symbol, count(*) AS n
    FROM {LIVE_MINUTES} AS m JOIN collector_runs USING (run_id) GROUP BY ALL)
SELECT market, symbol, coalesce(n, 0) AS messages, coalesce(tags, 1) AS collectors
FROM (SELECT DISTINCT market, symbol FROM ({CURSOR_RECOVERY}))
LEFT JOIN (SELECT market, symbol, max(n) AS n FROM received GROUP BY ALL) USING (market, symbol)
LEFT JOIN (SELECT market, count(DISTINCT tag) AS tags FROM received GROUP BY ALL) USING (market)"""
