"""Backtests on stored bars: resting limit order fills and a long-short momentum portfolio."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.functions.numeric import log_ratio
from wickmill.operators.joins import lookup_join, union_all
from wickmill.operators.ordered import (
    fold_after,
    fold_before,
    max_fold,
    min_fold,
    collect_blocks,
    time_block_id,
    total,
    trailing_frame,
    value_at,
    with_range_aggregates,
)
from wickmill.schemas import DAY, FIVE_MINUTES, HOUR, SERIES_KEY, SERIES_TIME_KEY
from wickmill.scratch import materialize

_BOOK_KEY = (*SERIES_KEY, "side")
_ROUTED_SCHEMA = "market string, symbol string, side string, block long, placed array<long>, limits array<double>"
_MARKET_HOUR = ("market", "timestamp")
# A market's momentum values are treated as equal if their total absolute deviation from the mean is below this.
_MIN_DISPERSION = 1e-12


def first_below(
    values: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start with a value below its limit, or ``len(values)`` if none."""
    sparse_table = [np.append(values, -np.inf)]
    while (stride := 1 << len(sparse_table) - 1) < len(values):
        sparse_table.append(
            np.minimum(
                sparse_table[-1],
                sparse_table[-1].take(np.arange(len(values) + 1) + stride, mode="clip"),
            )
        )
    for level, range_mins in reversed(list(enumerate(sparse_table))):
        starts = starts + (range_mins[starts] >= limits) * np.minimum(
            1 << level, len(values) - starts
        )
    return starts


def _route_orders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Group each block's orders by the block in which they fill. Orders that never fill stay in their source block."""
    for batch in batches:
        routed = []
        for row in batch.itertuples():
            num_orders = len(row.limits)
            next_block = np.searchsorted(row.blocks, row.block, "right")
            unfilled_in_block = (
                first_below(row.levels, np.arange(1, num_orders + 1), row.limits)
                == num_orders
            )
            fill_block_indices = first_below(
                row.lowest, np.full(num_orders, next_block), row.limits
            )
            target_blocks = np.where(
                unfilled_in_block,
                np.append(row.blocks, row.block)[fill_block_indices],
                row.block,
            )
            for block in np.unique(target_blocks):
                mask = target_blocks == block
                routed.append(
                    (
                        row.market,
                        row.symbol,
                        row.side,
                        block,
                        row.timestamps[mask],
                        row.limits[mask],
                    )
                )
        yield pd.DataFrame(routed)


def limit_order_fills(bars: DataFrame, markout_after: int = HOUR) -> DataFrame:
    """Simulate fill times and markouts for buy and sell limit orders one high-low range from each 5-minute close.

    Orders never expire. Sell prices are negated so that every order fills at the first level below its limit.
    Per-block minimum levels identify the block containing each fill, so no task has to hold a whole series.
    """

    @F.pandas_udf("array<long>")
    def find_fill_indices(
        timestamps: pd.Series, levels: pd.Series, placed: pd.Series, limits: pd.Series
    ) -> pd.Series:
        starts = (
            np.searchsorted(bar_times, order_times, "right")
            for bar_times, order_times in zip(timestamps, placed)
        )
        return pd.Series(map(first_below, levels, starts, limits), dtype=object)

    sides_expr = "stack(2, 'buy', lo, cl - (hi - lo), 'sell', -hi, -(cl + (hi - lo))) AS (side, level, limit)"
    # A bar whose high is below its low can fill existing orders, but places no new ones.
    entry = F.struct("level", F.expr("if(hi >= lo, limit, NULL) AS limit"))
    packed = collect_blocks(
        bars.selectExpr("*", sides_expr), _BOOK_KEY, time_block_id(FIVE_MINUTES), entry
    )
    blocks = materialize(
        packed.selectExpr(
            *_BOOK_KEY,
            "block",
            "timestamps",
            "values.level levels",
            "values.limit limits",
        )
    )
    block_mins = F.sort_array(
        F.collect_list(F.struct("block", F.array_min("levels").alias("lowest")))
    )
    summaries = blocks.groupBy(*_BOOK_KEY).agg(
        block_mins["block"].alias("blocks"), block_mins["lowest"].alias("lowest")
    )
    routed = lookup_join(blocks, summaries, _BOOK_KEY).mapInPandas(
        _route_orders, _ROUTED_SCHEMA
    )
    sign = F.when(F.col("side") == "buy", 1).otherwise(-1)
    orders = (
        lookup_join(routed, blocks.drop("limits"), [*_BOOK_KEY, "block"])
        .withColumn(
            "places", find_fill_indices("timestamps", "levels", "placed", "limits")
        )
        .withColumn(
            "filled", F.expr("transform(places, place -> get(timestamps, int(place)))")
        )
        .select(*_BOOK_KEY, F.inline(F.arrays_zip("placed", "limits", "filled")))
        .dropna(subset="limits")
        .withColumns(
            {
                "limit_price": sign * F.col("limits"),
                "timestamp": F.col("filled") + markout_after,
            }
        )
    )
    return lookup_join(
        orders, bars.select(*SERIES_TIME_KEY, "cl"), SERIES_TIME_KEY, "left"
    ).select(
        *SERIES_KEY,
        F.col("placed").alias("timestamp"),
        "side",
        "limit_price",
        F.col("filled").alias("fill_timestamp"),
        (F.col("filled") - F.col("placed")).alias("wait_seconds"),
        (sign * 10_000 * (F.col("cl") - F.col("limit_price")) / F.col("cl")).alias(
            "markout_bps"
        ),
    )


def _momentum_positions(hourly: DataFrame) -> DataFrame:
    """Compute each bar's portfolio ``weight``, the ``next_return`` it earns and the ``slippage`` within the bar."""
    price = F.when(F.col("twap") > 0, F.col("twap"))
    frames = dict(
        first_op=trailing_frame(F.first("op"), DAY),
        entry=value_at(price, HOUR),
        exit=value_at(price, 2 * HOUR),
    )
    signals = materialize(
        with_range_aggregates(hourly, SERIES_KEY, HOUR, **frames).select(
            *SERIES_TIME_KEY,
            log_ratio("cl", "first_op").alias("momentum"),
            F.expr("coalesce(exit / entry - 1, 0D) AS next_return"),
            F.expr("(hi_twap - lo_twap) / (2 * cl) AS slippage"),
        )
    )
    means = signals.groupBy(*_MARKET_HOUR).agg(F.avg("momentum").alias("mean"))
    demeaned = lookup_join(signals, means, _MARKET_HOUR).withColumn(
        "lead", F.col("momentum") - F.col("mean")
    )
    dispersions = demeaned.groupBy(*_MARKET_HOUR).agg(
        F.sum(F.abs("lead")).alias("dispersion")
    )
    weight = F.when(
        F.col("dispersion") >= _MIN_DISPERSION, F.try_divide("lead", "dispersion")
    ).otherwise(0.0)
    weighted = lookup_join(demeaned, dispersions, _MARKET_HOUR).withColumn(
        "weight", weight
    )
    return weighted.select(*SERIES_TIME_KEY, "weight", "next_return", "slippage")


def _trading_costs(positions: DataFrame, market_hours: DataFrame) -> DataFrame:
    """Compute rebalancing ``turnover`` and its ``cost`` at the latest known slippage, per market and hour."""
    next_hours = fold_after(
        market_hours.select(*_MARKET_HOUR),
        ["market"],
        time_block_id(HOUR),
        following=min_fold("timestamp"),
    )
    trades = (
        lookup_join(positions, next_hours, _MARKET_HOUR)
        .selectExpr(
            *SERIES_KEY,
            "stack(2, timestamp, weight, following, -weight) AS (decided_at, change)",
        )
        .where(F.isnotnull("decided_at"))
        .groupBy(*SERIES_KEY, "decided_at")
        .agg(F.abs(F.sum("change")).alias("trade"))
        .withColumn("timestamp", F.col("decided_at") + HOUR)
    )
    quotes = positions.select(
        *SERIES_TIME_KEY, F.struct("timestamp", "slippage").alias("quote")
    )
    events = union_all([quotes, trades])
    return (
        fold_before(
            events,
            SERIES_KEY,
            time_block_id(HOUR),
            ["timestamp", "decided_at"],
            quote=max_fold("quote"),
        )
        .where(F.isnotnull("decided_at"))
        .groupBy("market", F.col("decided_at").alias("timestamp"))
        .agg(
            F.sum("trade").alias("turnover"),
            F.sum(F.col("trade") * F.col("quote.slippage")).alias("cost"),
        )
    )


def momentum_backtest(hourly: DataFrame) -> DataFrame:
    """Backtest 24-hour momentum, reporting returns, costs, cumulative profit and drawdown per market and hour.

    Weights are each symbol's momentum minus the market mean, normalized to a gross exposure of one. Trades
    execute at the next hour's TWAP, and the position in any symbol without a bar is closed out.
    """
    positions = materialize(_momentum_positions(hourly))
    market_hours = positions.groupBy(*_MARKET_HOUR).agg(
        F.count("*").alias("symbols"),
        F.sum(F.col("weight") * F.col("next_return")).alias("gross_return"),
    )
    results = materialize(
        market_hours.join(_trading_costs(positions, market_hours), list(_MARKET_HOUR))
    )
    net = F.col("gross_return") - F.col("cost")
    profit = F.col("profit")
    cumulative = fold_before(
        results, ["market"], time_block_id(HOUR), profit=total(net)
    ).withColumn("profit", profit + net)
    peaks = fold_before(
        cumulative, ["market"], time_block_id(HOUR), peak=max_fold(profit)
    )
    return peaks.withColumn(
        "drawdown", F.greatest("peak", profit, F.lit(0.0)) - profit
    ).drop("peak")
