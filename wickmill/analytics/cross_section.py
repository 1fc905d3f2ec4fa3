"""Cross-sectional analytics within each market. Inputs are hourly bars with one row per key."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickmill.analytics.returns import with_next_hour
from wickmill.functions.epochs import utc_date
from wickmill.functions.measures import bar_return, buy_share
from wickmill.functions.numeric import pearson, divide_if_positive
from wickmill.operators.joins import lookup_join
from wickmill.operators.ordered import (
    fold_before,
    time_block_id,
    total,
    value_at,
    with_range_aggregates,
)
from wickmill.operators.ranks import with_group_aggregates, with_ranks
from wickmill.schemas import HOUR, SERIES_KEY, SERIES_TIME_KEY

MARKET_HOUR = ("timestamp", "market")

# A standard deviation of returns below this is rounding noise.
_MIN_DISPERSION = 1e-12


def return_ranks(hourly: DataFrame, split: bool = True) -> DataFrame:
    """Rank and standardize each bar's return within its market and hour; ties share the lowest rank.

    Pass ``split=False`` if ``ranks.has_large_group`` has shown that every hour fits in one task.
    """
    hour_return = F.col("hour_return")
    returns = hourly.select(
        *SERIES_TIME_KEY, (F.try_divide("cl", "op") - 1).alias("hour_return")
    )
    with_stats = with_group_aggregates(
        returns,
        MARKET_HOUR,
        split,
        group_size=F.count("*"),
        mean=F.avg(hour_return),
        deviation=F.stddev_samp(hour_return),
        lowest=F.min(hour_return),
        highest=F.max(hour_return),
    )
    count_below = F.col("hour_return_below")
    excess_return = hour_return - F.col("mean")
    return with_ranks(with_stats, MARKET_HOUR, ["hour_return"], split).select(
        *SERIES_TIME_KEY,
        "hour_return",
        "group_size",
        (count_below + 1).alias("return_rank"),
        (count_below / F.greatest(F.col("group_size") - 1, F.lit(1))).alias(
            "rank_share"
        ),
        excess_return.alias("excess_return"),
        F.when(
            F.col("lowest") < F.col("highest"), F.try_divide(excess_return, "deviation")
        ).alias("z_score"),
    )


def information_coefficients(hourly: DataFrame, split: bool = True) -> DataFrame:
    """Summarize each feature's hourly Spearman correlation with the next hour's return, per market.

    See ``return_ranks`` for ``split``.
    """
    price_ratio = F.try_divide("cl", "op")
    features = {
        "momentum": price_ratio,
        "buy_share": buy_share(),
        "twap_ratio": F.try_divide("twap", "cl"),
        "volatility": F.try_divide("cl_diff_std", "cl"),
    }
    samples = (
        with_next_hour(hourly, price_ratio)
        .withColumns(features)
        .select(*MARKET_HOUR, *features, "outcome")
    )
    ranked = with_ranks(samples, MARKET_HOUR, [*features, "outcome"], split)
    # This equals 2 * average rank - 1, which is sufficient because correlation is invariant to scale and shift.
    ranks = ranked.withColumns(
        {
            name: F.col(f"{name}_below") + F.col(f"{name}_up_to")
            for name in (*features, "outcome")
        }
    )
    varies = {name: F.min(name) < F.max(name) for name in (*features, "outcome")}
    return (
        ranks.groupBy(*MARKET_HOUR)
        .agg(
            *(
                F.when(
                    varies[name] & varies["outcome"], pearson(name, "outcome")
                ).alias(name)
                for name in features
            )
        )
        .unpivot(["market"], list(features), "feature", "correlation")
        .groupBy("market", "feature")
        .agg(
            F.count("correlation").alias("hours"),
            F.avg("correlation").alias("mean_correlation"),
            F.stddev_samp("correlation").alias("std_correlation"),
        )
        .filter(F.col("hours") > 0)
    )


def top_turnover(hourly: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each market's daily ``top_n`` symbols by turnover, flagging those not listed the previous day.

    Spark applies the rank limit within each task before the shuffle, and the per-market window only
    processes each day's top rows.
    """
    market_day = ["market", "bar_date"]
    amounts = hourly.groupBy(*SERIES_KEY, utc_date("timestamp").alias("bar_date")).agg(
        F.round(F.sum("amount"), 2).alias("amount")
    )
    rank = F.row_number().over(
        Window.partitionBy(*market_day).orderBy(F.desc("amount"), "symbol")
    )
    top_symbols = amounts.withColumn("place", rank).filter(F.col("place") <= top_n)
    previous_day = (
        Window.partitionBy("market")
        .orderBy(F.unix_date("bar_date"))
        .rangeBetween(-1, -1)
    )
    totals = amounts.groupBy(*market_day).agg(F.sum("amount").alias("market_amount"))
    return top_symbols.join(totals, market_day).select(
        *market_day,
        "place",
        "symbol",
        "amount",
        divide_if_positive("amount", "market_amount").alias("amount_share"),
        (
            ~F.array_contains(
                F.collect_list("symbol").over(previous_day), F.col("symbol")
            )
        ).alias("is_new"),
    )


def market_index(hourly: DataFrame, base: float = 100.0) -> DataFrame:
    """Compute a chained price index per market, weighting each series by its turnover in the previous hour."""
    constituents = with_range_aggregates(
        hourly,
        SERIES_KEY,
        HOUR,
        weight=value_at("amount", -HOUR),
        earlier_cl=value_at("cl", -HOUR),
    ).filter(F.col("weight") > 0)
    weighted_return = F.col("weight") * (F.col("cl") / F.col("earlier_cl") - 1)
    index_returns = constituents.groupBy("market", "timestamp").agg(
        F.count("*").alias("members"),
        (F.sum(weighted_return) / F.sum("weight")).alias("index_return"),
    )
    log_return = F.coalesce(F.log1p("index_return"), F.lit(-math.inf))
    return (
        fold_before(
            index_returns,
            ["market"],
            time_block_id(HOUR),
            earlier_growth=total(log_return),
        )
        .withColumn("index_level", base * F.exp(F.col("earlier_growth") + log_return))
        .drop("earlier_growth")
    )


def market_beta(hourly: DataFrame, min_hours: int = 24) -> DataFrame:
    """Regress each series' returns on the mean return of all other series in its market."""
    returns = hourly.select(*SERIES_TIME_KEY, bar_return().alias("y"))
    market_totals = returns.groupBy(*MARKET_HOUR).agg(
        F.sum("y").alias("sum_y"), F.count("*").alias("series")
    )
    return (
        lookup_join(returns, market_totals.filter(F.col("series") > 1), MARKET_HOUR)
        .withColumn("x", (F.col("sum_y") - F.col("y")) / (F.col("series") - 1))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("hours"),
            F.regr_slope("y", "x").alias("beta"),
            F.regr_intercept("y", "x").alias("alpha"),
            pearson("x", "y").alias("correlation"),
            F.least(F.stddev_samp("x"), F.stddev_samp("y")).alias("least_deviation"),
        )
        .filter(
            (F.col("hours") >= min_hours) & (F.col("least_deviation") > _MIN_DISPERSION)
        )
        .drop("least_deviation")
    )
