"""Test research plans against pure-Python references, on synthetic bars with ties, gaps and midnight at a boundary."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise
from math import exp, isfinite, log, log2, sqrt
from operator import attrgetter
from statistics import correlation, fmean, linear_regression, median, stdev
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows
from wickmill.plans import research
from wickmill.schemas import (
    DAY,
    FLOW_MEASURES,
    HOUR,
    MINUTE_MEASURES,
    get_interval_measures,
)

SERIES = ("market", "symbol")
SERIES_DAY = ("market", "symbol", "day")
MARKET_HOUR = ("market", "timestamp")
EXPECTATIONS = []


def expectation(rows_of):
    """Register a generator of the expected rows for the plan of the same name."""
    EXPECTATIONS.append(rows_of)
    return rows_of


def get_latest_records(data_dir, table, *order_by):
    rows = [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]
    for row in rows:
        row.key, row.hour = (
            row.market,
            row.symbol,
            row.timestamp,
        ), row.timestamp // HOUR * HOUR
        row.day, row.hour_of_day = (
            date(1970, 1, 1) + timedelta(row.timestamp // DAY),
            row.timestamp % DAY // HOUR,
        )
    return sorted(
        {row.key: row for row in sorted(rows, key=attrgetter(*order_by))}.values(),
        key=attrgetter("timestamp"),
    )


@pytest.fixture(scope="module")
def tables(awkward):
    def read_valid_bars(interval):
        bars = get_latest_records(awkward, f"stored_bars_{interval}", "load_id")
        return [
            b
            for b in bars
            if all(map(isfinite, attrgetter(*get_interval_measures(interval))(b)))
            and min(b.op, b.cl) > 0
        ]

    minutes = get_latest_records(awkward, "minute_bars", "seq", "pos")
    for fields in map(vars, minutes):
        fields.update(
            {name: None for name in MINUTE_MEASURES if not isfinite(fields[name] or 0)}
        )
    return SimpleNamespace(
        hourly=read_valid_bars("1h"), fives=read_valid_bars("5m"), minutes=minutes
    )


def groups(rows, *key_columns):
    grouped = defaultdict(list)
    for row in rows:
        grouped[attrgetter(*key_columns)(row)].append(row)
    return grouped.items()


def values(rows, column):
    return [getattr(row, column) for row in rows]


def safe_ratio(numerator, denominator):
    return numerator / denominator if denominator > 0 else None


def all_non_constant(*samples):
    return all(len(set(sample)) > 1 for sample in samples)


def make_offset_lookup(bars):
    """Return a function mapping a bar and an offset in seconds to the same series' bar at that offset, or None."""
    by_key = {bar.key: bar for bar in bars}
    return lambda bar, seconds: by_key.get(
        (bar.market, bar.symbol, bar.timestamp + seconds)
    )


def compute_ohlc(rows):
    return rows[0].op, max(values(rows, "hi")), min(values(rows, "lo")), rows[-1].cl


def move(bar):
    return log(bar.cl / bar.op)


def net_buying(bar):
    return 2 * bar.buy_amount - bar.amount


@expectation
def daily_bars(t):
    for key, bars in groups(t.hourly, *SERIES_DAY):
        sums = [sum(values(bars, flow)) for flow in FLOW_MEASURES]
        yield *key, len(bars), *compute_ohlc(bars), *sums, fmean(
            values(bars, "twap")
        ), safe_ratio(sums[1], sums[0])


@expectation
def trade_count_bars(t):
    cumulative_trades = defaultdict(float)
    bars = defaultdict(list)
    for m in t.minutes:
        if None not in attrgetter(*MINUTE_MEASURES)(m) and m.trades >= 1:
            bars[m.market, m.symbol, int(cumulative_trades[m.key[:2]] // 5000)].append(
                m
            )
            cumulative_trades[m.key[:2]] += m.trades
    for key, minutes in bars.items():
        sums = (sum(values(minutes, flow)) for flow in ("volume", "trades"))
        yield *key, minutes[0].timestamp, minutes[-1].timestamp, len(
            minutes
        ), *compute_ohlc(minutes), *sums


@expectation
def gap_filled_bars(t):
    for key, bars in groups(
        [bar for bar in t.fives if bar.timestamp % 300 == 0], *SERIES
    ):
        yield from ((*bar.key, *compute_ohlc([bar]), bar.volume, 0) for bar in bars)
        for bar, next_bar in pairwise(bars):
            for stale_seconds in range(300, next_bar.timestamp - bar.timestamp, 300):
                yield *key, bar.timestamp + stale_seconds, *[
                    bar.cl
                ] * 4, 0.0, stale_seconds


@expectation
def five_minute_with_hourly_context(t):
    hourly_by_series = dict(groups(t.hourly, *SERIES))
    for bar in t.fives:
        last_closed = [
            h
            for h in hourly_by_series.get(bar.key[:2], [])
            if h.timestamp + HOUR <= bar.timestamp
        ][-1:]
        context = [
            (h.timestamp, h.twap, h.cl_std, safe_ratio(bar.cl - h.twap, h.cl_std))
            for h in last_closed
        ] or [[None] * 4]
        yield *bar.key, bar.cl, *context[0]


@expectation
def daily_range_volatility(t):
    for key, bars in groups(t.hourly, *SERIES_DAY):
        parkinson_var = 1440 * fmean(values(bars, "ln_hi_lo_sqr_mean")) / (4 * log(2))
        other_vars = 1440 * fmean(
            (b.cl_diff_std / b.cl) ** 2 for b in bars
        ), 24 * fmean(move(b) ** 2 for b in bars)
        yield *key, len(bars), (
            sqrt(parkinson_var) if parkinson_var >= 0 else None
        ), *map(sqrt, other_vars)


@expectation
def realized_volatility(t):
    returns_by_key = defaultdict(list)
    for step in (60, 300, HOUR):
        last_by_bucket = {
            (m.market, m.symbol, m.timestamp // step): m
            for m in t.minutes
            if (m.cl or 0) > 0
        }
        for (market, symbol, bucket), m in last_by_bucket.items():
            if previous := last_by_bucket.get((market, symbol, bucket - 1)):
                returns_by_key[market, symbol, step, m.day].append(
                    log(m.cl / previous.cl)
                )
    for key, returns in returns_by_key.items():
        yield *key, len(returns), sqrt(sum(r * r for r in returns)), sqrt(
            sum(r * r for r in returns if r < 0)
        )


@expectation
def high_low_spread(t):
    k = 3 - 2 * sqrt(2)
    for key, minutes in groups(
        [m for m in t.minutes if (m.hi or 0) >= (m.lo or 0) > 0], *SERIES, "hour"
    ):
        alphas = []
        for m, n in combinations(minutes, 2):
            if n.timestamp == m.timestamp + 60:
                beta = log(m.hi / m.lo) ** 2 + log(n.hi / n.lo) ** 2
                gamma = log(max(m.hi, n.hi) / min(m.lo, n.lo)) ** 2
                alphas.append((sqrt(2 * beta) - sqrt(beta)) / k - sqrt(gamma / k))
        if alphas:
            yield *key, len(alphas), fmean(alphas), fmean(
                max(0, 2 * (exp(a) - 1) / (exp(a) + 1)) for a in alphas
            )


@expectation
def close_direction_entropy(t):
    for key, minutes in groups(t.minutes, *SERIES, "hour"):
        prev_closes = [None, *values(minutes, "cl")]
        price_pairs = [
            (m.op if prev_close is None else prev_close, m.cl)
            for m, prev_close in zip(minutes, prev_closes)
        ]
        if signs := [
            (close > base) - (close < base)
            for base, close in price_pairs
            if None not in (base, close)
        ]:
            counts = [signs.count(sign) for sign in (1, -1, 0)]
            yield *key, *counts, sum(
                count / len(signs) * log2(len(signs) / count)
                for count in counts
                if count
            )


@expectation
def order_flow_bars(t):
    for _, bars in groups(t.fives, *SERIES_DAY):
        for count, b in enumerate(bars, 1):
            sell_side = b.amount - b.buy_amount, b.volume - b.buy_volume
            sides = (b.amount, b.volume), (b.buy_amount, b.buy_volume), sell_side
            ratios = (
                safe_ratio(*pair)
                for pair in (
                    *sides,
                    (2 * b.buy_volume - b.volume, b.volume),
                    (b.amount, b.trades),
                )
            )
            yield *b.key, *ratios, sum(map(net_buying, bars[:count]))


@expectation
def twap_slippage(t):
    for key, bars in groups([bar for bar in t.hourly if bar.twap > 0], *SERIES_DAY):
        costs = [
            (1e4 * (b.hi_twap - b.twap) / b.twap, 1e4 * (b.twap - b.lo_twap) / b.twap)
            for b in bars
        ]
        round_trips = [*map(sum, costs)]
        weights = [max(b.amount, 0) for b in bars]
        yield *key, len(bars), *map(fmean, zip(*costs)), max(round_trips), (
            fmean(round_trips, weights) if any(weights) else None
        )


@expectation
def price_impact(t):
    for key, bars in groups(t.fives, *SERIES_DAY):
        x = [*map(net_buying, bars)]
        y = [1e4 * move(bar) for bar in bars]
        if len(bars) >= 12 and all_non_constant(x):
            yield *key, len(bars), *linear_regression(x, y), (
                correlation(x, y) if all_non_constant(y) else None
            )


@expectation
def intraday_profile(t):
    for key, series in groups(t.hourly, *SERIES):
        daily_total = sum(
            fmean(values(bars, "amount")) for _, bars in groups(series, "hour_of_day")
        )
        for hour, bars in groups(series, "hour_of_day"):
            amounts = values(bars, "amount")
            ranges = values(bars, "ln_hi_lo_mean")
            share = safe_ratio(fmean(amounts), daily_total)
            yield *key, hour, len(bars), fmean(amounts), median(amounts), share, fmean(
                ranges
            )


@expectation
def spot_perp_basis(t):
    spot_bars = {bar.key[1:]: bar for bar in t.fives if bar.market == "spot"}
    basis_history = defaultdict(dict)
    for perp in t.fives:
        if perp.market == "perp" and (spot := spot_bars.get(perp.key[1:])):
            basis = basis_history[perp.symbol][perp.timestamp] = (
                1e4 * (perp.cl - spot.cl) / spot.cl
            )
            rolling_mean = fmean(
                value
                for ts, value in basis_history[perp.symbol].items()
                if ts > perp.timestamp - 8 * HOUR
            )
            yield *perp.key[1:], perp.cl, spot.cl, basis, rolling_mean, safe_ratio(
                perp.amount, perp.amount + spot.amount
            )


@expectation
def forward_twap_returns(t):
    bar_at = make_offset_lookup(t.hourly)
    for bar in t.hourly:
        entry, *exits = (
            b.twap if b and b.twap > 0 else None
            for b in (bar_at(bar, k * HOUR) for k in (1, 2, 5, 25))
        )
        yield *bar.key, entry, *(
            entry and price and price / entry - 1 for price in exits
        )


@expectation
def rolling_day_features(t):
    for _, series in groups(t.hourly, *SERIES):
        for bar in series:
            window = [
                other for other in series if 0 <= bar.timestamp - other.timestamp < DAY
            ]
            volatility = stdev(map(move, window)) if len(window) > 1 else None
            amount = sum(values(window, "amount"))
            buy_share = safe_ratio(sum(values(window, "buy_amount")), amount)
            yield *bar.key, len(window), log(
                bar.cl / window[0].op
            ), volatility, *compute_ohlc(window)[1:3], amount, buy_share


@expectation
def max_drawdown(t):
    for key, bars in groups(t.hourly, *SERIES):
        drawdowns = (
            (max(bars[:count], key=attrgetter("cl")), bar)
            for count, bar in enumerate(bars, 1)
        )
        peak, trough = max(drawdowns, key=lambda pair: 1 - pair[1].cl / pair[0].cl)
        recovery = next(
            (
                b.timestamp
                for b in bars
                if b.timestamp > trough.timestamp and b.cl >= peak.cl
            ),
            None,
        )
        times = (
            (peak.timestamp, trough.timestamp, recovery)
            if trough.cl < peak.cl
            else [None] * 3
        )
        yield *key, 1 - trough.cl / peak.cl, *times


@expectation
def cross_section_ranks(t):
    for _, bars in groups(t.hourly, *MARKET_HOUR):
        returns = [bar.cl / bar.op - 1 for bar in bars]
        for bar, bar_return in zip(bars, returns):
            num_below = sum(other < bar_return for other in returns)
            excess = bar_return - fmean(returns)
            z_score = excess / stdev(returns) if all_non_constant(returns) else None
            yield *bar.key, bar_return, len(bars), num_below + 1, num_below / max(
                len(bars) - 1, 1
            ), excess, z_score


@expectation
def measure_rank_correlation(t):
    formulas = dict(
        momentum="cl/op",
        buy_share="buy_volume/volume",
        twap_ratio="twap/cl",
        volatility="cl_diff_std/cl",
    )
    bar_at = make_offset_lookup(t.hourly)
    correlations_by_key = defaultdict(list)
    for (market, _), bars in groups(
        [b for b in t.hourly if b.volume > 0 and bar_at(b, HOUR)], *MARKET_HOUR
    ):
        forward_returns = [bar_at(bar, HOUR).cl / bar_at(bar, HOUR).op for bar in bars]
        for feature, formula in formulas.items():
            signals = [
                safe_ratio(*attrgetter(*formula.split("/"))(bar)) for bar in bars
            ]
            if all_non_constant(signals, forward_returns):
                correlations_by_key[market, feature].append(
                    correlation(signals, forward_returns, method="ranked")
                )
    for key, correlations in correlations_by_key.items():
        yield *key, len(correlations), fmean(correlations), (
            stdev(correlations) if len(correlations) > 1 else None
        )


@expectation
def top_turnover_daily(t):
    top_symbols = {}
    for (market, day), bars in groups(t.hourly, "market", "day"):
        amounts = {
            symbol: sum(values(symbol_bars, "amount"))
            for symbol, symbol_bars in groups(bars, "symbol")
        }
        top_symbols[market, day] = sorted(
            amounts, key=lambda symbol: (-amounts[symbol], symbol)
        )[:10]
        for rank, symbol in enumerate(top_symbols[market, day], 1):
            is_new = symbol not in top_symbols.get((market, day - timedelta(1)), [])
            yield market, day, rank, symbol, amounts[symbol], safe_ratio(
                amounts[symbol], sum(amounts.values())
            ), is_new


@expectation
def market_index(t):
    bar_at = make_offset_lookup(t.hourly)
    levels = defaultdict(lambda: 100.0)
    for key, bars in groups(
        [b for b in t.hourly if bar_at(b, -HOUR) and bar_at(b, -HOUR).amount > 0],
        *MARKET_HOUR,
    ):
        index_return = fmean(
            [b.cl / bar_at(b, -HOUR).cl - 1 for b in bars],
            [bar_at(b, -HOUR).amount for b in bars],
        )
        levels[key[0]] *= 1 + index_return
        yield *key, len(bars), index_return, levels[key[0]]


@expectation
def beta_to_market(t):
    pairs_by_series = defaultdict(list)
    for _, bars in groups(t.hourly, *MARKET_HOUR):
        for bar in bars if len(bars) > 1 else []:
            pairs_by_series[bar.key[:2]].append(
                (fmean(move(other) for other in bars if other is not bar), move(bar))
            )
    for key, (x, y) in (
        (key, zip(*pairs)) for key, pairs in pairs_by_series.items() if len(pairs) >= 24
    ):
        if min(stdev(x), stdev(y)) > 1e-12:
            yield *key, len(x), *linear_regression(x, y), correlation(x, y)


def compute_peers(t):
    returns = {
        key: {bar.timestamp: move(bar) for bar in bars}
        for key, bars in groups(t.hourly, *SERIES)
    }
    peers = {key: [] for key in returns}
    for left, right in combinations(returns, 2):
        x, y = (
            [returns[side][ts] for ts in returns[left] if ts in returns[right]]
            for side in (left, right)
        )
        if left[0] == right[0] and len(x) >= 24 and all_non_constant(x, y):
            peers[left].append((right[1], len(x), correlation(x, y)))
            peers[right].append((left[1], len(x), correlation(x, y)))
    return peers


@expectation
def correlated_peers(t):
    for key, peers in compute_peers(t).items():
        for rank, peer in enumerate(
            sorted(peers, key=lambda peer: (-round(peer[2], 9), peer[0]))[:5], 1
        ):
            yield *key, rank, *peer


@expectation
def correlation_clusters(t):
    adjacency = {
        key: {peer[0] for peer in peers if peer[2] >= 0.7}
        for key, peers in compute_peers(t).items()
    }
    for (market, symbol), neighbors in adjacency.items():
        cluster = [symbol]
        for member in cluster:
            cluster += adjacency[market, member] - set(cluster)
        yield market, symbol, min(cluster), len(cluster), len(neighbors)


@expectation
def limit_order_fills(t):
    bar_at = make_offset_lookup(t.fives)
    for _, bars in groups(t.fives, *SERIES):
        for count, bar in enumerate(bars, 1):
            for side, sign in [("buy", 1), ("sell", -1)] if bar.hi >= bar.lo else []:
                limit = bar.cl - sign * (bar.hi - bar.lo)
                fill = next(
                    (
                        b
                        for b in bars[count:]
                        if (b.lo < limit if side == "buy" else b.hi > limit)
                    ),
                    None,
                )
                markout_bar = fill and bar_at(fill, HOUR)
                times = (
                    (fill.timestamp, fill.timestamp - bar.timestamp)
                    if fill
                    else (None, None)
                )
                yield *bar.key, side, limit, *times, markout_bar and sign * 1e4 * (
                    markout_bar.cl - limit
                ) / markout_bar.cl


@expectation
def momentum_backtest(t):
    momentum = {row[:3]: row[4] for row in rolling_day_features(t)}
    returns = {row[:3]: row[4] or 0 for row in forward_twap_returns(t)}
    for market, market_bars in groups(t.hourly, "market"):
        positions, pnl, peak = {}, 0.0, 0.0
        for ts, bars in groups(market_bars, "timestamp"):
            signals = {
                bar.symbol: momentum[bar.key] - fmean(momentum[b.key] for b in bars)
                for bar in bars
            }
            dispersion = sum(map(abs, signals.values()))
            weights = {
                symbol: signal / dispersion if dispersion >= 1e-12 else 0.0
                for symbol, signal in signals.items()
            }
            trades = {
                symbol: abs(weights.get(symbol, 0) - positions.get(symbol, 0))
                for symbol in weights | positions
            }
            slippage = {
                b.symbol: (b.hi_twap - b.lo_twap) / (2 * b.cl)
                for b in market_bars
                if b.timestamp <= ts + HOUR
            }
            gross = sum(weights[bar.symbol] * returns[bar.key] for bar in bars)
            cost = sum(trade * slippage[symbol] for symbol, trade in trades.items())
            positions, pnl, peak = (
                weights,
                pnl + gross - cost,
                max(peak, pnl + gross - cost),
            )
            yield market, ts, len(bars), gross, sum(
                trades.values()
            ), cost, pnl, peak - pnl


@pytest.mark.parametrize("rows_of", EXPECTATIONS)
def test_plan_matches_python_reference(spark, awkward, tables, rows_of):
    expected = list(rows_of(tables))
    assert expected
    assert_same_rows(getattr(research, rows_of.__name__)(spark, awkward), expected)
