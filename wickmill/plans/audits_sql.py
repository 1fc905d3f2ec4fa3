"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``plans.audits``."""

from wickmill.plans.inputs_sql import (
    ARRIVALS,
    HISTORY_BARS,
    HISTORY_MINUTES,
    HOURLY_MEASURES,
    LATEST_MINUTES,
    LIVE_BARS,
    LIVE_MINUTES,
    MINUTE_MEASURES,
    HOURLY_MEASURES_SQL,
    STORED_BARS,
    MINUTES_BEFORE_CUTOFF,
    accepted,
    values_differ,
    each,
    floor_to_multiple,
    latest_loaded_bars,
    latest_revisions,
    with_lateness,
)

AUDIT_DUPLICATE_BARS = f"""
SELECT market, symbol, bar_interval, timestamp, count(*) AS copies, count(DISTINCT [{HOURLY_MEASURES_SQL}]) AS versions,
       min(load_id) AS first_load_id, max(load_id) AS last_load_id
FROM {STORED_BARS} GROUP BY ALL HAVING count(*) > 1"""

AUDIT_BAR_GAPS = f"""
SELECT market, symbol, bar_interval, a + step AS gap_start, b - step AS gap_end, (b - a) // step - 1 AS missing
FROM (SELECT *, if(bar_interval = '5m', 300, 3600) AS step, timestamp AS b,
             lag(timestamp) OVER (PARTITION BY market, symbol, bar_interval ORDER BY timestamp) AS a
      FROM {STORED_BARS})
WHERE b - a >= 2 * step"""

REFETCH_REQUESTS = f"""
WITH gaps AS (SELECT *, gap_end + 2 * if(bar_interval = '5m', 300, 3600) AS gap_stop FROM ({AUDIT_BAR_GAPS})),
chained AS (
    SELECT *, gap_start <= max(gap_stop) OVER (PARTITION BY market, symbol ORDER BY gap_start
                                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS touches
    FROM gaps),
spans AS (
    SELECT market, symbol, unnest(range(min(gap_start), max(gap_stop), 28 * 86400)) AS since, max(gap_stop) AS until
    FROM (SELECT *, count(*) FILTER (touches IS NOT TRUE) OVER (PARTITION BY market, symbol ORDER BY gap_start) AS span
          FROM chained)
    GROUP BY market, symbol, span)
SELECT market, symbol, since * 1000 AS start_ms, least(since + 28 * 86400, until) * 1000 AS end_ms,
       (end_ms - start_ms) // 60000 AS minutes
FROM spans"""

_AGREES = "isfinite(h.{0}) AND NOT " + values_differ("h.{0}", "p.{0}")

AUDIT_HOURLY_VS_FIVE_MINUTE = f"""
SELECT h.market, h.symbol, h.timestamp, bars_5m,
       CASE WHEN bars_5m <> 12 THEN 'incomplete'
            WHEN sound AND {each(_AGREES, (*MINUTE_MEASURES, "twap_5m"), " AND ")} THEN 'match'
            ELSE 'mismatch' END AS status
FROM {latest_loaded_bars("stored_bars_1h")} AS h
JOIN (SELECT market, symbol, {floor_to_multiple("timestamp", 3600)} AS hour_start, count(*) AS bars_5m,
             bool_and({each("isfinite(b.{0})", MINUTE_MEASURES, " AND ")}) AS sound,
             arg_min(b.op, timestamp) AS op, max(b.hi) AS hi, min(b.lo) AS lo, arg_max(b.cl, timestamp) AS cl,
             avg(b.cl) AS twap_5m, {each("sum(b.{0}) AS {0}", MINUTE_MEASURES[4:])}
      FROM {latest_loaded_bars("stored_bars_5m")} AS b GROUP BY ALL) AS p
    ON h.market = p.market AND h.symbol = p.symbol AND h.timestamp = hour_start"""

AUDIT_STALE_SERIES = f"""
SELECT *, CASE WHEN last_timestamp IS NULL THEN 'absent' WHEN lag_seconds > 3900 THEN 'stale' ELSE 'ok' END AS status
FROM (SELECT market, symbol, bar_interval, last_timestamp,
             max(last_timestamp) OVER (PARTITION BY market, bar_interval) - last_timestamp AS lag_seconds
      FROM (SELECT DISTINCT market, symbol, unnest(['5m', '1h']) AS bar_interval FROM {STORED_BARS})
      LEFT JOIN (SELECT market, symbol, bar_interval, max(timestamp) AS last_timestamp FROM {STORED_BARS} GROUP BY ALL)
          USING (market, symbol, bar_interval))"""


def _comparison_sql(
    live: str, history: str, keys: str, measures: tuple[str, ...]
) -> str:
    mismatch_exprs = each(
        "if(" + values_differ("l.{0}", "h.{0}") + ", '{0}', NULL)",
        tuple(sorted(measures)),
    )
    return f"""(
    SELECT {keys},
           CASE WHEN h.symbol IS NULL THEN 'live_only' WHEN l.symbol IS NULL THEN 'history_only'
                WHEN concat_ws(',', {mismatch_exprs}) = '' THEN 'match' ELSE 'mismatch' END AS status,
           CASE WHEN status = 'mismatch' THEN concat_ws(',', {mismatch_exprs}) END AS differing,
           l.volume AS live_volume, h.volume AS history_volume
    FROM {live} AS l FULL JOIN {history} AS h USING ({keys}))"""


AUDIT_LIVE_VS_HISTORY_BARS = f"""
SELECT * EXCLUDE (live_volume, history_volume)
FROM {_comparison_sql(LIVE_BARS, HISTORY_BARS, "market, symbol, bar_interval, timestamp", HOURLY_MEASURES)}"""

AUDIT_LIVE_VS_HISTORY_MINUTES = f"""
SELECT *
FROM {_comparison_sql(latest_revisions(LIVE_MINUTES), latest_revisions(HISTORY_MINUTES), "market, symbol, timestamp", MINUTE_MEASURES)}"""

AUDIT_PARTIAL_MINUTES = f"""
SELECT market, symbol, timestamp, seq, run_id, volume FROM {accepted(MINUTES_BEFORE_CUTOFF)}
QUALIFY timestamp < max(timestamp) OVER (PARTITION BY market, symbol) AND NOT is_final"""

BAR_EMISSION_DELAY = f"""
SELECT market, symbol, if(step = 300, '5m', '1h') AS bar_interval, lag(bucket) OVER w AS timestamp,
       seq AS closing_seq, received_ms - (lag(bucket) OVER w + step) * 1000 AS delay_ms
FROM (SELECT market, symbol, seq, received_ms, step, {floor_to_multiple("timestamp", "step")} AS bucket
      FROM (SELECT *, unnest([300, 3600]) AS step FROM {with_lateness(MINUTES_BEFORE_CUTOFF)} WHERE NOT late))
WINDOW w AS (PARTITION BY market, symbol, step ORDER BY seq) QUALIFY bucket > lag(bucket) OVER w"""

LATE_ARRIVALS = f"""
SELECT seq, pos, market, symbol, timestamp, newest_timestamp, newest_timestamp - timestamp AS late_seconds, minute_lost
FROM (SELECT *, bool_and(late) OVER (PARTITION BY market, symbol, timestamp) AS minute_lost
      FROM {with_lateness(ARRIVALS)})
WHERE late"""

LATE_RULE_IMPACT = f"""
SELECT market, symbol, hour_start AS timestamp, count(*) FILTER (kept IS NULL) AS minutes_lost,
       count(*) FILTER (kept <> whole) AS minutes_stale,
       coalesce(sum(kept_volume), 0) AS volume_kept, coalesce(sum(whole_volume), 0) AS volume_full
FROM (SELECT market, symbol, {floor_to_multiple("timestamp", 3600)} AS hour_start,
             max([seq, pos]) AS whole, max([seq, pos]) FILTER (NOT late) AS kept,
             last(volume ORDER BY seq, pos) AS whole_volume,
             last(volume ORDER BY seq, pos) FILTER (NOT late) AS kept_volume
      FROM {with_lateness(ARRIVALS)} GROUP BY market, symbol, timestamp)
GROUP BY ALL HAVING minutes_lost + minutes_stale > 0"""

_PRESENT = f"(SELECT DISTINCT market, symbol, {floor_to_multiple('timestamp', 60)} AS t FROM minute_bars)"

AUDIT_MINUTE_LOSS = f"""
SELECT market, symbol, {floor_to_multiple("t", 3600)} AS timestamp, count(*) AS expected_minutes,
       count(p.t) AS present_minutes, min(t) FILTER (p.t IS NULL) AS first_missing
FROM (SELECT market, symbol, unnest(generate_series(min(t), max(t), 60)) AS t FROM {_PRESENT} GROUP BY market, symbol)
LEFT JOIN {_PRESENT} AS p USING (market, symbol, t)
GROUP BY ALL HAVING present_minutes < expected_minutes"""

AUDIT_MARKET_OUTAGES = f"""
SELECT market, t + 60 AS outage_start, lead(t) OVER onward - 60 AS outage_end,
       (lead(t) OVER onward - t) // 60 - 1 AS minutes, len(symbols) AS symbols_before,
       len(list_intersect(symbols, lead(symbols) OVER onward)) AS symbols_returned
FROM (SELECT market, t, list(symbol) AS symbols FROM {_PRESENT} GROUP BY ALL)
WINDOW onward AS (PARTITION BY market ORDER BY t) QUALIFY minutes > 0"""

AUDIT_REVISION_REGRESSIONS = f"""
SELECT market, symbol, timestamp, count(*) AS arrivals, count(*) FILTER (regressed) AS regressions,
       min(seq) FILTER (regressed) AS first_regression_seq, last(volume ORDER BY seq, pos) AS final_volume,
       max(volume) AS peak_volume
FROM (SELECT *, volume < lag(volume) OVER w OR trades < lag(trades) OVER w
                OR hi < lag(hi) OVER w OR lo > lag(lo) OVER w AS regressed
      FROM {ARRIVALS} WINDOW w AS (PARTITION BY market, symbol, timestamp ORDER BY seq, pos))
GROUP BY ALL HAVING regressions > 0"""

AUDIT_MINUTE_RULES = f"""
SELECT market, symbol, timestamp,
       unnest(list_distinct([
           if({each("{0} IS NULL", MINUTE_MEASURES, " OR ")}, 'missing_value', NULL),
           if(op <= 0 OR hi <= 0 OR lo <= 0 OR cl <= 0, 'nonpositive_price', NULL),
           if(hi < op OR hi < cl OR hi < lo OR lo > op OR lo > cl, 'bad_range', NULL),
           if({each("{0} < 0", MINUTE_MEASURES[4:], " OR ")}, 'negative_flow', NULL),
           if(buy_volume > volume OR buy_amount > amount, 'buy_exceeds_total', NULL)])) AS broken_rule,
       seq
FROM {LATEST_MINUTES}"""

AUDIT_PRICE_SPIKES = f"""
SELECT *, cl / median_cl - 1 AS deviation FROM (
    SELECT market, symbol, timestamp, cl, median(cl) OVER around AS median_cl, count(*) OVER around AS neighbours
    FROM {LATEST_MINUTES} WHERE cl > 0
    WINDOW around AS (PARTITION BY market, symbol ORDER BY timestamp RANGE BETWEEN 300 PRECEDING AND 300 FOLLOWING))
WHERE neighbours >= 5 AND abs(deviation) > 0.1"""

AUDIT_IDLE_STRETCHES = f"""
SELECT market, symbol, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, count(*) AS minutes,
       bool_or(is_last) AS still_idle
FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY market, symbol ORDER BY timestamp) AS stretch
      FROM (SELECT *, lag(volume) OVER w = 0 AND lag(timestamp) OVER w = timestamp - 60 AS continues,
                   lead(timestamp) OVER w IS NULL AS is_last
            FROM {LATEST_MINUTES} WINDOW w AS (PARTITION BY market, symbol ORDER BY timestamp)))
WHERE volume = 0 GROUP BY market, symbol, stretch HAVING count(*) >= 5"""

_RUNS_WITH_WRITES = """(
    SELECT * FROM collector_runs
    LEFT JOIN (SELECT run_id, min(ping_at) AS first_ping_at, max(ping_at) AS last_ping_at FROM write_log GROUP BY ALL)
        USING (run_id))"""

WRITE_WATCHDOG = f"""
SELECT tag, run_id, last_ping_at, as_of - coalesce(last_ping_at, start_at) AS silent_seconds,
       CASE WHEN last_ping_at IS NOT NULL AND silent_seconds > ping_limit THEN 'ping_delayed'
            WHEN last_ping_at IS NULL AND silent_seconds > start_limit THEN 'start_delayed' ELSE 'ok' END AS status
FROM (SELECT *, greatest((SELECT max(start_at) FROM collector_runs), (SELECT max(ping_at) FROM write_log)) AS as_of
      FROM {_RUNS_WITH_WRITES})
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY start_at DESC, run_id DESC) = 1"""

RESTART_DOWNTIME = f"""
SELECT tag, run_id, lag(run_id) OVER w AS previous_run_id, place - lag(place) OVER w - 1 AS failed_starts,
       lag(last_ping_at) OVER w AS last_write_at, first_ping_at AS first_write_at,
       first_ping_at - lag(last_ping_at) OVER w AS downtime_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY start_at, run_id) AS place FROM {_RUNS_WITH_WRITES})
WHERE first_ping_at IS NOT NULL
WINDOW w AS (PARTITION BY tag ORDER BY place) QUALIFY previous_run_id IS NOT NULL"""

HEAVY_CHANNELS = """
SELECT market, channel, count(*) AS messages,
       CAST(sum(count(*)) OVER (PARTITION BY market) AS BIGINT) AS market_messages
FROM live_messages WHERE channel IS NOT NULL GROUP BY market, channel QUALIFY messages * 50 >= market_messages"""

AUDIT_OVERLAPPING_WRITERS = """
WITH writers AS (
    SELECT DISTINCT market, asset || 'USDT' AS symbol, unnest(string_split(intervals, ',')) AS bar_interval,
           run_id, tag, start_at, end_at
    FROM (SELECT *, unnest(string_split(assets, ',')) AS asset FROM collector_runs)
    JOIN (SELECT run_id, max(ping_at) AS end_at FROM write_log GROUP BY run_id) USING (run_id)
    WHERE market IN ('spot', 'perp') AND regexp_full_match(intervals, '(5m|1h)(,(5m|1h))*') AND asset <> ''
      AND end_at > start_at),
moments AS (
    SELECT market, symbol, bar_interval, moment, count(*) FILTER (start_at <= moment AND moment < end_at) AS active,
           lag(active, 1, 0) OVER w AS before, lead(moment) OVER w AS until
    FROM (SELECT DISTINCT market, symbol, bar_interval, unnest([start_at, end_at]) AS moment FROM writers)
    JOIN writers USING (market, symbol, bar_interval)
    GROUP BY market, symbol, bar_interval, moment
    WINDOW w AS (PARTITION BY market, symbol, bar_interval ORDER BY moment)),
spans AS (
    SELECT market, symbol, bar_interval, min(moment) AS overlap_start, max(until) AS overlap_end, max(active) AS peak
    FROM (SELECT *, count(*) FILTER (before < 2) OVER (PARTITION BY market, symbol, bar_interval ORDER BY moment) AS n
          FROM moments WHERE active >= 2)
    GROUP BY market, symbol, bar_interval, n)
SELECT market, symbol, bar_interval, overlap_start, overlap_end, count(DISTINCT run_id) AS runs,
       count(DISTINCT tag) AS deployments, max(peak) AS peak_runs
FROM spans JOIN writers USING (market, symbol, bar_interval)
WHERE start_at < overlap_end AND end_at > overlap_start GROUP BY ALL"""
