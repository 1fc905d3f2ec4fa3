"""DuckDB SQL fragments shared by several plans. Relations are parenthesised for use as subqueries."""

from wickmill.schemas import MINUTE_MEASURES, get_interval_measures

HOURLY_MEASURES = get_interval_measures("1h")
FIVE_MINUTE_MEASURES = get_interval_measures("5m")


def each(template: str, columns: tuple[str, ...], separator: str = ", ") -> str:
    """Substitute each column name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(column) for column in columns)


def floor_to_multiple(expr: str, step: int | str) -> str:
    """Return SQL that rounds an integer expression down to a multiple of ``step``."""
    return f"({expr} - ({expr} % {step} + {step}) % {step})"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def date_of(epoch_seconds: str) -> str:
    return f"(DATE '1970-01-01' + CAST({floor_to_multiple(epoch_seconds, 86400)} // 86400 AS INTEGER))"


def values_differ(left: str, right: str) -> str:
    return (
        f"(({left} IS NULL) <> ({right} IS NULL)"
        f" OR coalesce(abs({left} - {right}) > 1e-9 * greatest(1, abs({left}), abs({right})), false))"
    )


MINUTE_MEASURES_SQL = ", ".join(MINUTE_MEASURES)
HOURLY_MEASURES_SQL = ", ".join(HOURLY_MEASURES)
TARGET_TABLE = (
    "'ohlcv' || if(market = 'spot', '_spot', '') || if(bar_interval = '5m', '_5m', '')"
)


def _integer_at(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> '{path}' AS BIGINT) END"


def _is_numeric_at(path: str) -> str:
    return f"""(json_type(doc, '{path}') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR json_type(doc, '{path}') = 'VARCHAR'
        AND regexp_full_match(doc ->> '{path}', 'NaN|[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'))"""


def _decode_payloads(table: str, time_path: str, measure_paths: list[str]) -> str:
    measure_exprs = (
        finite_or_null(f"TRY_CAST(doc ->> '{path}' AS DOUBLE)")
        for path in measure_paths
    )
    return f"""(
    SELECT *, {_integer_at(time_path)} AS open_ms,
           CAST({floor_to_multiple("CAST(open_ms AS HUGEINT)", 1000)} // 1000 AS BIGINT) AS timestamp,
           {", ".join(f"{expr} AS {name}" for expr, name in zip(measure_exprs, MINUTE_MEASURES))},
           open_ms IS NOT NULL AND {" AND ".join(map(_is_numeric_at, measure_paths))} AS sound
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM {table}))"""


PARSED_HISTORY = f"""(
    SELECT *, coalesce(sound AND json_array_length(doc) = 12, false) AS readable
    FROM {_decode_payloads("history_rows", "$[0]", [f"$[{index}]" for index in (1, 2, 3, 4, 5, 7, 8, 9, 10)])})"""

HISTORY_MINUTES = f"(SELECT seq, pos, market, symbol, timestamp, {MINUTE_MEASURES_SQL} FROM {PARSED_HISTORY} WHERE readable)"

PARSED_MESSAGES = f"""(
    SELECT *, doc ->> '$.data.s' AS symbol, {_integer_at("$.data.E")} AS sent_ms,
           CASE WHEN json_type(doc, '$.data.k.x') = 'BOOLEAN' THEN (doc ->> '$.data.k.x') = 'true' END AS is_final,
           CASE WHEN json_type(doc, '$.data.e') IS DISTINCT FROM 'VARCHAR' THEN 'unreadable'
                WHEN (doc ->> '$.data.e') = 'error' THEN 'error'
                WHEN (doc ->> '$.data.e') <> 'kline' THEN 'other'
                WHEN sound AND json_type(doc, '$.data.s') = 'VARCHAR'
                     AND list_has_all(json_keys(doc, '$.data.k'), ['T', 'B']) THEN 'bar'
                ELSE 'unreadable' END AS kind
    FROM {_decode_payloads("live_messages", "$.data.k.t", [f"$.data.k.{key}" for key in "ohlcvqnVQ"])})"""

LIVE_MINUTES = f"(SELECT *, 0 AS pos FROM {PARSED_MESSAGES} WHERE kind = 'bar')"

MESSAGES_WITH_CUTOFF = f"""(
    SELECT *, min(seq) FILTER (kind IN ('error', 'unreadable')) OVER (PARTITION BY run_id) AS stop_seq
    FROM {PARSED_MESSAGES})"""

MINUTES_BEFORE_CUTOFF = f"""(
    SELECT *, 0 AS pos FROM {MESSAGES_WITH_CUTOFF} WHERE kind = 'bar' AND (stop_seq IS NULL OR seq < stop_seq))"""

# Live messages get the maximum pos so they take precedence over history rows with the same seq.
COMBINED_FEEDS = f"""(
    SELECT 'history' AS origin, * FROM {HISTORY_MINUTES}
    UNION ALL SELECT 'live', seq, 9223372036854775807, market, symbol, timestamp, {MINUTE_MEASURES_SQL} FROM {MINUTES_BEFORE_CUTOFF})"""

ARRIVALS = f"""(
    SELECT DISTINCT seq, pos, market, symbol, timestamp, {each(finite_or_null("{0}") + " AS {0}", MINUTE_MEASURES)}
    FROM minute_bars)"""


def with_lateness(arrivals: str) -> str:
    return f"""(
    SELECT *, coalesce(timestamp < newest_timestamp, false) AS late FROM (
        SELECT *, max(timestamp) OVER (PARTITION BY market, symbol ORDER BY seq
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_timestamp
        FROM {arrivals}))"""


def latest_revisions(arrivals: str) -> str:
    return f"""(
    SELECT * FROM {arrivals}
    QUALIFY row_number() OVER (PARTITION BY market, symbol, timestamp ORDER BY seq DESC, pos DESC) = 1)"""


def accepted(arrivals: str) -> str:
    return latest_revisions(
        f"(SELECT * EXCLUDE (late, newest_timestamp) FROM {with_lateness(arrivals)} WHERE NOT late)"
    )


def aggregate_buckets(minutes: str, interval_seconds: list[int]) -> str:
    """Return SQL that aggregates minutes into buckets of each interval and computes their measures."""
    return f"""(
    SELECT market, symbol, interval_seconds, bucket AS timestamp, count(*) AS minutes, max(ts) AS newest_timestamp,
           bucket = max(bucket) OVER (PARTITION BY market, symbol, interval_seconds) AS is_open,
           first(m.op ORDER BY ts) AS op, max(m.hi) AS hi, min(m.lo) AS lo, last(m.cl ORDER BY ts) AS cl,
           {each("coalesce(sum({0}), 0) AS {0}", MINUTE_MEASURES[4:])},
           avg(m.cl) AS twap, avg(m.cl) FILTER (ends_5m) AS twap_5m,
           coalesce(stddev_samp(m.cl), 0) AS cl_std, coalesce(stddev_samp(change), 0) AS cl_diff_std,
           avg(m.hi) AS hi_twap, avg(m.lo) AS lo_twap, avg(m.hi - m.op) AS hi_op_max, avg(m.lo - m.op) AS lo_op_min,
           avg(log_range) AS ln_hi_lo_mean, avg(log_range * log_range) AS ln_hi_lo_sqr_mean
    FROM (SELECT *, CASE WHEN isfinite(hi / lo) AND hi / lo > 0 THEN ln(hi / lo) END AS log_range,
                 cl - coalesce(lag(cl) OVER (PARTITION BY market, symbol, interval_seconds, bucket ORDER BY ts), op)
                     AS change,
                 ts = max(ts) OVER (PARTITION BY market, symbol, {floor_to_multiple("ts", 300)}) AS ends_5m
          FROM (SELECT market, symbol, {MINUTE_MEASURES_SQL}, timestamp AS ts, interval_seconds,
                       {floor_to_multiple("timestamp", "interval_seconds")} AS bucket
                FROM (SELECT *, CAST(unnest({interval_seconds}) AS BIGINT) AS interval_seconds FROM {minutes}))) AS m
    GROUP BY market, symbol, interval_seconds, bucket)"""


IS_FINISHED = f"NOT is_open AND timestamp > 0 AND {each('{0} IS NOT NULL', FIVE_MINUTE_MEASURES, ' AND ')}"


def interval_buckets(minutes: str) -> str:
    """Return SQL for all 5-minute and hourly buckets."""
    return f"""(
    SELECT * REPLACE (if(interval_seconds = 300, NULL, twap_5m) AS twap_5m),
           if(interval_seconds = 300, '5m', '1h') AS bar_interval
    FROM {aggregate_buckets(minutes, [300, 3600])})"""


def finished_bars(minutes: str) -> str:
    return f"""(
    SELECT market, symbol, bar_interval, timestamp, {HOURLY_MEASURES_SQL} FROM {interval_buckets(minutes)} WHERE {IS_FINISHED})"""


LATEST_MINUTES = latest_revisions(ARRIVALS)
HISTORY_BARS = f"(SELECT * FROM {finished_bars(latest_revisions(HISTORY_MINUTES))} WHERE market IN ('spot', 'perp'))"
LIVE_BARS = f"(SELECT * FROM {finished_bars(accepted(MINUTES_BEFORE_CUTOFF))} WHERE market IN ('spot', 'perp'))"

STORED_BARS = """(
    SELECT *, '1h' AS bar_interval FROM stored_bars_1h
    UNION ALL BY NAME SELECT *, '5m' AS bar_interval FROM stored_bars_5m)"""


def latest_loaded_bars(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY load_id = max(load_id) OVER (PARTITION BY market, symbol, timestamp))"


def _usable_bars(table: str, measures: tuple[str, ...]) -> str:
    return f"""(
    SELECT *, {date_of("timestamp")} AS bar_date, CASE WHEN op > 0 AND cl > 0 AND cl / op > 0 THEN ln(cl / op) END AS r
    FROM {latest_loaded_bars(table)} WHERE op > 0 AND cl > 0 AND {each("isfinite({0})", measures, " AND ")})"""


HOURLY_BARS = _usable_bars("stored_bars_1h", HOURLY_MEASURES)
FIVE_MINUTE_BARS = _usable_bars("stored_bars_5m", FIVE_MINUTE_MEASURES)
