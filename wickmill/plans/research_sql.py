"""DuckDB SQL equivalents of the exact (non-approximate) results in ``plans.research``."""

from wickmill.plans.inputs_sql import (
    FIVE_MINUTE_BARS,
    HOURLY_BARS,
    LATEST_MINUTES,
    MINUTE_MEASURES,
    date_of,
    each,
    floor_to_multiple,
)

DAILY_BARS = f"""
SELECT market, symbol, bar_date, count(*) AS hours, arg_min(op, timestamp) AS op, max(hi) AS hi, min(lo) AS lo,
       arg_max(cl, timestamp) AS cl, {each("sum({0}) AS {0}", MINUTE_MEASURES[4:])}, avg(twap) AS twap,
       CASE WHEN sum(volume) > 0 THEN sum(amount) / sum(volume) END AS vwap
FROM {HOURLY_BARS} GROUP BY market, symbol, bar_date"""

TRADE_COUNT_BARS = f"""
SELECT market, symbol, bar_number, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(*) AS minutes, arg_min(op, timestamp) AS op, max(hi) AS hi, min(lo) AS lo, arg_max(cl, timestamp) AS cl,
       sum(volume) AS volume, sum(trades) AS trades
FROM (SELECT *, CAST(floor((sum(trades) OVER (PARTITION BY market, symbol ORDER BY timestamp) - trades) / 5000)
                     AS BIGINT) AS bar_number
      FROM {LATEST_MINUTES} WHERE trades >= 1 AND {each("{0} IS NOT NULL", MINUTE_MEASURES, " AND ")})
GROUP BY ALL"""

GAP_FILLED_BARS = f"""
SELECT g.market, g.symbol, slot AS timestamp,
       {each("if(slot = b.timestamp, b.{0}, b.cl) AS {0}", MINUTE_MEASURES[:4])},
       if(slot = b.timestamp, b.volume, 0) AS volume, slot - b.timestamp AS stale_seconds
FROM (SELECT market, symbol, unnest(generate_series(min(timestamp), max(timestamp), 300)) AS slot
      FROM {FIVE_MINUTE_BARS} WHERE timestamp % 300 = 0 GROUP BY market, symbol) AS g
ASOF JOIN (SELECT * FROM {FIVE_MINUTE_BARS} WHERE timestamp % 300 = 0) AS b
    ON g.market = b.market AND g.symbol = b.symbol AND slot >= b.timestamp"""

FIVE_MINUTE_WITH_HOURLY_CONTEXT = f"""
SELECT b.market, b.symbol, b.timestamp, b.cl, h.timestamp AS hour_timestamp, h.twap AS hour_twap,
       h.cl_std AS hour_cl_std, CASE WHEN h.cl_std > 0 THEN (b.cl - h.twap) / h.cl_std END AS z_score
FROM {FIVE_MINUTE_BARS} AS b ASOF LEFT JOIN {HOURLY_BARS} AS h
    ON b.market = h.market AND b.symbol = h.symbol AND b.timestamp >= h.timestamp + 3600"""

DAILY_RANGE_VOLATILITY = f"""
SELECT market, symbol, bar_date, count(*) AS hours,
       CASE WHEN avg(ln_hi_lo_sqr_mean) >= 0 THEN sqrt(1440 * avg(ln_hi_lo_sqr_mean) / (4 * ln(2))) END
           AS range_volatility,
       sqrt(1440 * avg((cl_diff_std / cl) ** 2)) AS change_volatility, sqrt(24 * avg(r * r)) AS hourly_volatility
FROM {HOURLY_BARS} GROUP BY market, symbol, bar_date"""

REALIZED_VOLATILITY = f"""
SELECT market, symbol, step_seconds, {date_of("bucket")} AS bar_date, count(*) AS return_count,
       sqrt(sum(r * r)) AS volatility, sqrt(sum(least(r, 0) ** 2)) AS downside_volatility
FROM (SELECT *, ln(closing / lag(closing) OVER w) AS r
      FROM (SELECT market, symbol, step_seconds, {floor_to_multiple("timestamp", "step_seconds")} AS bucket,
                   arg_max(cl, timestamp) AS closing
            FROM (SELECT *, CAST(unnest([60, 300, 3600]) AS BIGINT) AS step_seconds FROM {LATEST_MINUTES} WHERE cl > 0)
            GROUP BY ALL)
      WINDOW w AS (PARTITION BY market, symbol, step_seconds ORDER BY bucket)
      QUALIFY lag(bucket) OVER w = bucket - step_seconds)
GROUP BY ALL"""

EWMA_VOLATILITY = f"""
SELECT market, symbol, timestamp, volatility,
       r / nullif(lag(volatility) OVER (PARTITION BY market, symbol ORDER BY timestamp), 0) AS shock
FROM (SELECT *, sqrt(list_reduce(squares, lambda v, square: 0.94 * v + 0.06 * square)) AS volatility
      FROM (SELECT *, list(r * r) OVER (PARTITION BY market, symbol ORDER BY timestamp) AS squares
            FROM {FIVE_MINUTE_BARS}))"""

HIGH_LOW_SPREAD = f"""
WITH kept AS (SELECT *, {floor_to_multiple("timestamp", 3600)} AS hour_start FROM {LATEST_MINUTES} WHERE hi >= lo AND lo > 0)
SELECT market, symbol, hour_start AS timestamp, count(*) AS pairs, avg(a) AS alpha,
       avg(greatest(0, 2 * (exp(a) - 1) / (exp(a) + 1))) AS spread
FROM (SELECT market, symbol, hour_start, ln(x.hi / x.lo) ** 2 + ln(y.hi / y.lo) ** 2 AS b,
             ln(greatest(x.hi, y.hi) / least(x.lo, y.lo)) ** 2 AS g, 3 - 2 * sqrt(2) AS k,
             (sqrt(2 * b) - sqrt(b)) / k - sqrt(g / k) AS a
      FROM kept AS x JOIN kept AS y USING (market, symbol, hour_start) WHERE y.timestamp = x.timestamp + 60)
GROUP BY ALL"""

CLOSE_DIRECTION_ENTROPY = f"""
SELECT market, symbol, hour_start AS timestamp, count(*) FILTER (change > 0) AS ups,
       count(*) FILTER (change < 0) AS downs, count(*) FILTER (change = 0) AS flats, entropy(sign(change)) AS entropy
FROM (SELECT market, symbol, hour_start,
             cl - coalesce(lag(cl) OVER (PARTITION BY market, symbol, hour_start ORDER BY timestamp), op) AS change
      FROM (SELECT *, {floor_to_multiple("timestamp", 3600)} AS hour_start FROM {LATEST_MINUTES}))
WHERE change IS NOT NULL GROUP BY ALL"""

ORDER_FLOW_BARS = f"""
SELECT market, symbol, timestamp, CASE WHEN volume > 0 THEN amount / volume END AS vwap,
       CASE WHEN buy_volume > 0 THEN buy_amount / buy_volume END AS buy_vwap,
       CASE WHEN volume > buy_volume THEN (amount - buy_amount) / (volume - buy_volume) END AS sell_vwap,
       CASE WHEN volume > 0 THEN (2 * buy_volume - volume) / volume END AS imbalance,
       CASE WHEN trades > 0 THEN amount / trades END AS trade_amount,
       sum(2 * buy_amount - amount) OVER (PARTITION BY market, symbol, bar_date ORDER BY timestamp) AS day_net_buying
FROM {FIVE_MINUTE_BARS}"""

TWAP_SLIPPAGE = f"""
SELECT market, symbol, bar_date, count(*) AS hours, avg(buy) AS buy_bps, avg(sell) AS sell_bps,
       max(buy + sell) AS worst_round_trip_bps,
       sum(amount * (buy + sell)) FILTER (amount > 0) / sum(amount) FILTER (amount > 0) AS weighted_round_trip_bps
FROM (SELECT *, 10000 * (hi_twap - twap) / twap AS buy, 10000 * (twap - lo_twap) / twap AS sell
      FROM {HOURLY_BARS} WHERE twap > 0)
GROUP BY ALL"""

PRICE_IMPACT = f"""
SELECT market, symbol, bar_date, count(*) AS bars, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM (SELECT *, 2 * buy_amount - amount AS x, 10000 * r AS y FROM {FIVE_MINUTE_BARS})
GROUP BY market, symbol, bar_date HAVING count(*) >= 12 AND count(DISTINCT x) > 1"""

INTRADAY_PROFILE = f"""
SELECT market, symbol, hour_of_day, bars, mean_amount, median_amount,
       CASE WHEN sum(mean_amount) OVER w > 0 THEN mean_amount / sum(mean_amount) OVER w END AS amount_share,
       mean_log_range
FROM (SELECT market, symbol, CAST((timestamp - {floor_to_multiple("timestamp", 86400)}) // 3600 AS INTEGER) AS hour_of_day,
             count(*) AS bars, avg(amount) AS mean_amount, median(amount) AS median_amount,
             avg(ln_hi_lo_mean) AS mean_log_range
      FROM {HOURLY_BARS} GROUP BY ALL)
WINDOW w AS (PARTITION BY market, symbol)"""

SPOT_PERP_BASIS = f"""
SELECT symbol, timestamp, perp_cl, spot_cl, basis_bps,
       avg(basis_bps) OVER (PARTITION BY symbol ORDER BY timestamp RANGE 28799 PRECEDING) AS basis_8h_bps,
       perp_amount_share
FROM (SELECT symbol, timestamp, p.cl AS perp_cl, s.cl AS spot_cl, 10000 * (p.cl - s.cl) / s.cl AS basis_bps,
             CASE WHEN p.amount + s.amount > 0 THEN p.amount / (p.amount + s.amount) END AS perp_amount_share
      FROM {FIVE_MINUTE_BARS} AS p JOIN {FIVE_MINUTE_BARS} AS s USING (symbol, timestamp)
      WHERE p.market = 'perp' AND s.market = 'spot')"""


def _price_after(hours: int) -> str:
    return f"""(SELECT max(twap) FROM bars AS later WHERE later.market = b.market AND later.symbol = b.symbol
                AND later.timestamp = b.timestamp + 3600 * {hours} AND later.twap > 0)"""


FORWARD_TWAP_RETURNS = f"""
WITH bars AS {HOURLY_BARS}
SELECT market, symbol, timestamp, p1 AS entry_price,
       p2 / p1 - 1 AS return_1h, p5 / p1 - 1 AS return_4h, p25 / p1 - 1 AS return_24h
FROM (SELECT *, {", ".join(f"{_price_after(hours)} AS p{hours}" for hours in (1, 2, 5, 25))} FROM bars AS b)"""

ROLLING_DAY_FEATURES = f"""
SELECT market, symbol, timestamp, count(*) OVER w AS bars, ln(cl / first(op) OVER w) AS momentum,
       stddev_samp(r) OVER w AS volatility, max(hi) OVER w AS hi_24h, min(lo) OVER w AS lo_24h,
       sum(amount) OVER w AS amount_24h,
       CASE WHEN sum(amount) OVER w > 0 THEN sum(buy_amount) OVER w / sum(amount) OVER w END AS buy_share
FROM {HOURLY_BARS} WINDOW w AS (PARTITION BY market, symbol ORDER BY timestamp RANGE 86399 PRECEDING)"""

MAX_DRAWDOWN = f"""
WITH falls AS (SELECT *, max(cl) OVER (PARTITION BY market, symbol ORDER BY timestamp) AS peak FROM {HOURLY_BARS}),
troughs AS (
    SELECT market, symbol, 1 - cl / peak AS depth, timestamp AS trough, peak AS height FROM falls
    QUALIFY row_number() OVER (PARTITION BY market, symbol ORDER BY 1 - cl / peak DESC, timestamp) = 1)
SELECT market, symbol, depth AS max_drawdown, min(timestamp) FILTER (depth > 0 AND cl = height) AS peak_timestamp,
       min(trough) FILTER (depth > 0) AS trough_timestamp,
       min(timestamp) FILTER (depth > 0 AND timestamp > trough AND cl >= height) AS recovery_timestamp
FROM falls JOIN troughs USING (market, symbol) GROUP BY ALL"""

CROSS_SECTION_RANKS = f"""
SELECT market, symbol, timestamp, hour_return, count(*) OVER w AS group_size,
       rank() OVER (w ORDER BY hour_return) AS return_rank, percent_rank() OVER (w ORDER BY hour_return) AS rank_share,
       hour_return - avg(hour_return) OVER w AS excess_return,
       CASE WHEN count(DISTINCT hour_return) OVER w > 1
            THEN (hour_return - avg(hour_return) OVER w) / stddev_samp(hour_return) OVER w END AS z_score
FROM (SELECT *, cl / op - 1 AS hour_return FROM {HOURLY_BARS}) WINDOW w AS (PARTITION BY market, timestamp)"""

MEASURE_RANK_CORRELATION = f"""
WITH pairs AS (
    SELECT market, b.timestamp, later.cl / later.op AS y,
           unnest(['momentum', 'buy_share', 'twap_ratio', 'volatility']) AS feature,
           unnest([b.cl / b.op, b.buy_volume / b.volume, b.twap / b.cl, b.cl_diff_std / b.cl]) AS x
    FROM {HOURLY_BARS} AS b JOIN {HOURLY_BARS} AS later USING (market, symbol)
    WHERE later.timestamp = b.timestamp + 3600 AND b.volume > 0),
places AS (
    SELECT *, row_number() OVER (PARTITION BY market, timestamp, feature ORDER BY x) AS x_place,
           row_number() OVER (PARTITION BY market, timestamp, feature ORDER BY y) AS y_place
    FROM pairs),
ranks AS (
    SELECT *, avg(x_place) OVER (PARTITION BY market, timestamp, feature, x) AS x_rank,
           avg(y_place) OVER (PARTITION BY market, timestamp, feature, y) AS y_rank
    FROM places)
SELECT market, feature, count(*) AS hours, avg(rho) AS mean_correlation, stddev_samp(rho) AS std_correlation
FROM (SELECT market, feature, corr(x_rank, y_rank) AS rho FROM ranks
      GROUP BY market, timestamp, feature HAVING count(DISTINCT x) > 1 AND count(DISTINCT y) > 1)
GROUP BY ALL"""

TOP_TURNOVER_DAILY = f"""
SELECT market, bar_date, place, symbol, amount, CASE WHEN whole > 0 THEN amount / whole END AS amount_share,
       lag(bar_date) OVER (PARTITION BY market, symbol ORDER BY bar_date) IS DISTINCT FROM bar_date - 1 AS is_new
FROM (SELECT *, sum(amount) OVER (PARTITION BY market, bar_date) AS whole,
             CAST(row_number() OVER (PARTITION BY market, bar_date ORDER BY amount DESC, symbol) AS INTEGER) AS place
      FROM (SELECT market, symbol, bar_date, round(sum(amount), 2) AS amount FROM {HOURLY_BARS} GROUP BY ALL))
WHERE place <= 10"""

MARKET_INDEX = f"""
SELECT *, 100 * product(1 + index_return) OVER (PARTITION BY market ORDER BY timestamp) AS index_level
FROM (SELECT market, b.timestamp, count(*) AS members,
             sum(earlier.amount * (b.cl / earlier.cl - 1)) / sum(earlier.amount) AS index_return
      FROM {HOURLY_BARS} AS b JOIN {HOURLY_BARS} AS earlier USING (market, symbol)
      WHERE earlier.timestamp = b.timestamp - 3600 AND earlier.amount > 0 GROUP BY ALL)"""

BETA_TO_MARKET = f"""
SELECT market, symbol, count(*) AS hours, regr_slope(r, x) AS beta, regr_intercept(r, x) AS alpha,
       corr(x, r) AS correlation
FROM (SELECT *, avg(r) OVER (PARTITION BY market, timestamp
                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS x
      FROM {HOURLY_BARS})
WHERE x IS NOT NULL GROUP BY ALL HAVING count(*) >= 24 AND stddev_samp(x) > 1e-12 AND stddev_samp(r) > 1e-12"""

_CORRELATIONS = f"""(
    SELECT market, a.symbol, b.symbol AS peer_symbol, count(*) AS shared_hours, corr(a.r, b.r) AS correlation
    FROM {HOURLY_BARS} AS a JOIN {HOURLY_BARS} AS b USING (market, timestamp) WHERE a.symbol <> b.symbol
    GROUP BY ALL HAVING count(*) >= 24 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))"""

CORRELATED_PEERS = f"""
SELECT market, symbol,
       CAST(row_number() OVER (PARTITION BY market, symbol ORDER BY round(correlation, 9) DESC, peer_symbol)
            AS INTEGER) AS place,
       peer_symbol, shared_hours, correlation
FROM {_CORRELATIONS} QUALIFY place <= 5"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE edges AS (SELECT * FROM {_CORRELATIONS} WHERE correlation >= 0.7),
reach AS (
    SELECT DISTINCT market, symbol, symbol AS reached FROM {HOURLY_BARS}
    UNION
    SELECT reach.market, reach.symbol, peer_symbol
    FROM reach JOIN edges ON reach.market = edges.market AND reached = edges.symbol)
SELECT market, symbol, min(reached) AS cluster_symbol, count(*) AS cluster_size,
       (SELECT count(*) FROM edges WHERE edges.market = reach.market AND edges.symbol = reach.symbol) AS links
FROM reach GROUP BY market, symbol"""

LIMIT_ORDER_FILLS = f"""
WITH bars AS {FIVE_MINUTE_BARS},
orders AS (
    SELECT market, symbol, timestamp, unnest(['buy', 'sell']) AS side,
           unnest([cl - (hi - lo), cl + (hi - lo)]) AS limit_price
    FROM bars WHERE hi >= lo),
fills AS (
    SELECT market, symbol, o.timestamp, side, limit_price,
           min(b.timestamp) FILTER (b.timestamp > o.timestamp AND if(side = 'buy', lo < limit_price, hi > limit_price))
               AS fill_timestamp
    FROM orders AS o JOIN bars AS b USING (market, symbol) GROUP BY market, symbol, o.timestamp, side, limit_price)
SELECT f.*, fill_timestamp - f.timestamp AS wait_seconds,
       if(side = 'buy', 1, -1) * 10000 * (cl - limit_price) / cl AS markout_bps
FROM fills AS f
LEFT JOIN bars AS m ON m.market = f.market AND m.symbol = f.symbol AND m.timestamp = fill_timestamp + 3600"""

MOMENTUM_BACKTEST = f"""
WITH weights AS (
    SELECT *, if(sum(abs(lead)) OVER h < 1e-12, 0, lead / sum(abs(lead)) OVER h) AS weight,
           dense_rank() OVER (PARTITION BY market ORDER BY timestamp) AS turn
    FROM (SELECT *, momentum - avg(momentum) OVER (PARTITION BY market, timestamp) AS lead
          FROM ({ROLLING_DAY_FEATURES}) JOIN ({FORWARD_TWAP_RETURNS}) USING (market, symbol, timestamp))
    WINDOW h AS (PARTITION BY market, timestamp)),
turns AS (
    SELECT market, turn, timestamp, count(*) AS symbols, sum(weight * coalesce(return_1h, 0)) AS gross_return
    FROM weights GROUP BY ALL),
trades AS (
    SELECT * FROM (
        SELECT market, symbol, turn, abs(coalesce(weight, 0) - coalesce(held, 0)) AS trade FROM weights
        FULL JOIN (SELECT market, symbol, turn + 1 AS turn, weight AS held FROM weights) USING (market, symbol, turn))
    JOIN turns USING (market, turn)),
charged AS (
    SELECT t.market, t.timestamp, symbols, gross_return, sum(trade) AS turnover,
           sum(trade * (hi_twap - lo_twap) / (2 * cl)) AS cost
    FROM trades AS t ASOF JOIN {HOURLY_BARS} AS b
        ON t.market = b.market AND t.symbol = b.symbol AND t.timestamp + 3600 >= b.timestamp
    GROUP BY ALL)
SELECT *, greatest(max(profit) OVER (PARTITION BY market ORDER BY timestamp), 0) - profit AS drawdown
FROM (SELECT *, sum(gross_return - cost) OVER (PARTITION BY market ORDER BY timestamp) AS profit FROM charged)"""
