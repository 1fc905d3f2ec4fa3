"""DuckDB SQL equivalents of the queries in ``plans.bars``."""

from wickmill.plans.inputs_sql import (
    ARRIVALS,
    FIVE_MINUTE_MEASURES,
    IS_FINISHED,
    LATEST_MINUTES,
    MINUTE_MEASURES_SQL,
    HOURLY_MEASURES_SQL,
    accepted,
    aggregate_buckets,
    each,
    finished_bars,
    floor_to_multiple,
    interval_buckets,
)

_MINUTES = accepted(ARRIVALS)

HOURLY_FEATURE_BARS = f"""
SELECT timestamp, {HOURLY_MEASURES_SQL}, symbol, market FROM {finished_bars(_MINUTES)} WHERE bar_interval = '1h'"""

FIVE_MINUTE_FEATURE_BARS = f"""
SELECT timestamp, {", ".join(FIVE_MINUTE_MEASURES)}, symbol, market
FROM {finished_bars(_MINUTES)} WHERE bar_interval = '5m'"""

LONGER_INTERVAL_BARS = f"""
SELECT market, symbol, interval_seconds, timestamp, {HOURLY_MEASURES_SQL}
FROM {aggregate_buckets(_MINUTES, [900, 14400, 86400])} WHERE {IS_FINISHED} AND twap_5m IS NOT NULL"""

OPEN_BUCKETS = f"""
SELECT market, symbol, bar_interval, timestamp, minutes, newest_timestamp, {HOURLY_MEASURES_SQL}
FROM {interval_buckets(_MINUTES)} WHERE is_open"""

REJECTED_BUCKETS = f"""
SELECT market, symbol, bar_interval, timestamp, minutes, array_to_string(list_sort(names), ',') AS null_measures
FROM (SELECT *, list_distinct([if(twap_5m IS NULL AND bar_interval = '1h', 'twap_5m', NULL),
                               {each("if({0} IS NULL, '{0}', NULL)", FIVE_MINUTE_MEASURES)}]) AS names
      FROM {interval_buckets(_MINUTES)})
WHERE NOT is_open AND len(names) > 0"""

ACCEPTED_MINUTES = (
    f"SELECT market, symbol, timestamp, seq, pos, {MINUTE_MEASURES_SQL} FROM {_MINUTES}"
)

MINUTE_FEATURES = f"""
SELECT market, symbol, timestamp,
       row_number() OVER (PARTITION BY market, symbol ORDER BY timestamp) AS minute_number, bucket_5m, bucket_1h,
       hi - op AS hi_op, lo - op AS lo_op,
       CASE WHEN isfinite(hi / lo) AND hi / lo > 0 THEN ln(hi / lo) END AS ln_hi_lo, ln_hi_lo ** 2 AS ln_hi_lo_sqr,
       cl - coalesce(lag(cl) OVER five, op) AS cl_diff_5m, cl - coalesce(lag(cl) OVER sixty, op) AS cl_diff_1h,
       CASE WHEN lead(timestamp) OVER five IS NULL THEN cl END AS close_5m
FROM (SELECT *, {floor_to_multiple("timestamp", 300)} AS bucket_5m, {floor_to_multiple("timestamp", 3600)} AS bucket_1h
      FROM {LATEST_MINUTES})
WINDOW five AS (PARTITION BY market, symbol, bucket_5m ORDER BY timestamp),
       sixty AS (PARTITION BY market, symbol, bucket_1h ORDER BY timestamp)"""
