"""DuckDB SQL equivalents of the final results in ``plans.streams``."""

from wickmill.plans.inputs_sql import (
    HISTORY_MINUTES,
    LIVE_BARS,
    LIVE_MINUTES,
    MINUTE_MEASURES_SQL,
    MINUTES_BEFORE_CUTOFF,
    values_differ,
    floor_to_multiple,
    latest_revisions,
    with_lateness,
)

LIVE_BARS_STREAM = f"SELECT * FROM {LIVE_BARS}"

STREAM_MINUTE_UPSERT = f"""
SELECT market, symbol, timestamp, seq, count(*) OVER same_minute AS revisions,
       timestamp = max(timestamp) OVER (PARTITION BY market, symbol) AS is_open, {MINUTE_MEASURES_SQL}
FROM {with_lateness(MINUTES_BEFORE_CUTOFF)} WHERE NOT late
WINDOW same_minute AS (PARTITION BY market, symbol, timestamp)
QUALIFY seq = max(seq) OVER same_minute"""

STREAM_LATEST_PRICES = f"""
SELECT *, cl / reference_cl - 1 AS change_1h FROM (
    SELECT market, symbol, timestamp, seq, cl,
           last(cl) OVER (PARTITION BY market, symbol ORDER BY timestamp
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 3600 PRECEDING) AS reference_cl
    FROM {latest_revisions(f"(SELECT * FROM {LIVE_MINUTES} WHERE cl > 0)")}
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY market, symbol))"""

STREAM_FEED_THROUGHPUT = f"""
SELECT market, channel, window_start, count(*) AS messages, CAST(sum(size) AS BIGINT) AS payload_bytes,
       max(size) AS largest_bytes
FROM (SELECT market, coalesce(channel, '') AS channel, coalesce(strlen(payload), 0) AS size,
             {floor_to_multiple("received_ms", 60000)} // 1000 - unnest([0, 60, 120, 180, 240]) AS window_start
      FROM live_messages)
GROUP BY market, channel, window_start"""

STREAM_GAP_ALERTS = f"""
SELECT seq, market, symbol, newest_timestamp + 60 AS gap_start, timestamp - 60 AS gap_end,
       (timestamp - newest_timestamp) // 60 - 1 AS missing
FROM {with_lateness(LIVE_MINUTES)} WHERE timestamp - newest_timestamp >= 120"""

STREAM_WRITE_STALLS = """
WITH spans AS (
    SELECT *, coalesce(lead(start_at) OVER (PARTITION BY tag ORDER BY start_at, run_id),
                       (SELECT max(ping_at) FROM write_log)) AS watched_until
    FROM collector_runs),
marks AS (
    SELECT run_id, 'start_delayed' AS status, start_at AS silent_from, start_limit AS allowed, watched_until FROM spans
    UNION
    SELECT run_id, 'ping_delayed', ping_at, ping_limit, watched_until
    FROM spans JOIN write_log USING (run_id) WHERE ping_at BETWEEN start_at AND watched_until)
SELECT run_id, status, silent_from, coalesce(next_write, watched_until) AS silent_until,
       silent_from + allowed AS deadline, next_write IS NOT NULL AS recovered
FROM (SELECT *, lead(silent_from) OVER (PARTITION BY run_id ORDER BY silent_from, status DESC) AS next_write FROM marks)
WHERE silent_until > deadline"""

_FINAL_MINUTES = f"(SELECT * FROM {LIVE_MINUTES} WHERE is_final)"

STREAM_RECONCILE_MINUTES = f"""
SELECT market, symbol, timestamp, l.cl AS live_cl, h.cl AS history_cl,
       l.volume AS live_volume, h.volume AS history_volume
FROM {latest_revisions(_FINAL_MINUTES)} AS l JOIN {latest_revisions(HISTORY_MINUTES)} AS h USING (market, symbol, timestamp)
WHERE {values_differ("l.cl", "h.cl")} OR {values_differ("l.volume", "h.volume")}"""
