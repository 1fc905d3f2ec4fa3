"""Research tables derived from the stored bars and the arrival log."""

from pyspark.sql import DataFrame, SparkSession

from wickmill.analytics import (
    correlation,
    cross_section,
    microstructure,
    resample,
    returns,
    trading,
    volatility,
)
from wickmill.operators.ranks import has_large_group
from wickmill.plans.inputs import (
    read_five_minute_bars,
    read_hourly_bars,
    read_latest_minutes,
)
from wickmill.schemas import FLOW_MEASURES, PRICE_MEASURES
from wickmill.sources.tables import read_table


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored hourly bars by UTC date."""
    return resample.resample_daily(
        read_hourly_bars(spark, data_dir, *PRICE_MEASURES, *FLOW_MEASURES, "twap")
    )


def trade_count_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute bars into one bar per 5,000 trades."""
    return resample.resample_by_trade_count(read_latest_minutes(spark, data_dir))


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps in the stored 5-minute bars to produce a regular time grid."""
    return resample.fill_gaps(
        read_five_minute_bars(spark, data_dir, *PRICE_MEASURES, "volume")
    )


def five_minute_with_hourly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each 5-minute close against the latest preceding completed hourly bar."""
    closes = read_five_minute_bars(spark, data_dir, "cl")
    return resample.with_hourly_context(
        closes, read_hourly_bars(spark, data_dir, "twap", "cl_std")
    )


def daily_range_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three daily volatility estimates from the stored hourly measures."""
    return volatility.daily_volatility_estimates(
        read_hourly_bars(
            spark, data_dir, "op", "cl", "cl_diff_std", "ln_hi_lo_sqr_mean"
        )
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility at 1, 5 and 60-minute sampling; differences indicate microstructure noise."""
    return volatility.realized(read_latest_minutes(spark, data_dir, "cl"))


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of each series' one-minute log range."""
    return volatility.range_quantiles(read_latest_minutes(spark, data_dir, "hi", "lo"))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted volatility after each stored 5-minute bar."""
    return volatility.exponentially_weighted(
        read_five_minute_bars(spark, data_dir, "op", "cl")
    )


def high_low_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly bid-ask spread from minute highs and lows."""
    return microstructure.high_low_spread(
        read_latest_minutes(spark, data_dir, "hi", "lo")
    )


def close_direction_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly entropy of minute close directions (up, down or flat)."""
    return microstructure.direction_entropy(
        read_latest_minutes(spark, data_dir, "op", "cl")
    )


def order_flow_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy and sell VWAPs and order flow imbalance for each stored 5-minute bar."""
    return microstructure.order_flow(
        read_five_minute_bars(spark, data_dir, *FLOW_MEASURES)
    )


def twap_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the worst-case slippage of TWAP buy and sell orders, per series and day."""
    return microstructure.twap_slippage(
        read_hourly_bars(spark, data_dir, "twap", "hi_twap", "lo_twap", "amount")
    )


def price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price impact of net taker buying, per series and day."""
    return microstructure.price_impact(
        read_five_minute_bars(spark, data_dir, "op", "cl", "amount", "buy_amount")
    )


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series' turnover and range by hour of day, for scheduling orders."""
    return microstructure.intraday_profile(
        read_hourly_bars(spark, data_dir, "amount", "ln_hi_lo_mean")
    )


def spot_perp_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the premium of each perpetual over its spot market at 5-minute intervals."""
    return microstructure.spot_perp_basis(
        read_five_minute_bars(spark, data_dir, "cl", "amount")
    )


def forward_twap_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tradable 1, 4 and 24-hour forward returns for each hourly bar."""
    return returns.forward_twap(read_hourly_bars(spark, data_dir, "twap"))


def rolling_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour features for each hourly bar."""
    return returns.trailing_24h_features(
        read_hourly_bars(spark, data_dir, *PRICE_MEASURES, "amount", "buy_amount")
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' maximum drawdown and recovery timestamp from hourly closes."""
    return returns.max_drawdown(read_hourly_bars(spark, data_dir, "cl"))


def _has_large_market_hour(spark: SparkSession, data_dir: str) -> bool:
    return has_large_group(
        read_table(spark, data_dir, "stored_bars_1h"), cross_section.MARKET_HOUR
    )


def cross_section_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hourly return's rank and z-score within its market."""
    return cross_section.return_ranks(
        read_hourly_bars(spark, data_dir, "op", "cl"),
        _has_large_market_hour(spark, data_dir),
    )


def measure_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation (information coefficient) of four features with next-hour returns, per market."""
    hourly_bars = read_hourly_bars(
        spark, data_dir, "op", "cl", "volume", "buy_volume", "twap", "cl_diff_std"
    )
    return cross_section.information_coefficients(
        hourly_bars, _has_large_market_hour(spark, data_dir)
    )


def top_turnover_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by turnover, per market and day."""
    return cross_section.top_turnover(read_hourly_bars(spark, data_dir, "amount"))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a turnover-weighted hourly price index for each market, with a base value of 100."""
    return cross_section.market_index(read_hourly_bars(spark, data_dir, "cl", "amount"))


def beta_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' beta to the rest of its market."""
    return cross_section.market_beta(read_hourly_bars(spark, data_dir, "op", "cl"))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' top five peers by correlation of hourly returns."""
    return correlation.top_correlated_peers(
        read_hourly_bars(spark, data_dir, "op", "cl")
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components, linking pairs with a correlation of at least 0.7."""
    return correlation.cluster_by_correlation(
        read_hourly_bars(spark, data_dir, "op", "cl")
    )


def limit_order_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate buy and sell limit orders after each 5-minute bar, and return time to fill and one-hour markout."""
    return trading.limit_order_fills(
        read_five_minute_bars(spark, data_dir, "hi", "lo", "cl")
    )


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a long-short momentum portfolio per market, and return hourly profit and drawdown net of slippage."""
    return trading.momentum_backtest(
        read_hourly_bars(spark, data_dir, "op", "cl", "twap", "hi_twap", "lo_twap")
    )
