"""Low-cost feed traffic summaries, computed from sketches that can be merged across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.functions.epochs import bucket_start, floor_div
from wickmill.functions.numeric import approximate_quantiles
from wickmill.operators.joins import lookup_join
from wickmill.schemas import DAY, HOUR

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14


def feed_latency(live_bars: DataFrame) -> DataFrame:
    """Compute send-to-receive latency quantiles per market and hour. Clock skew can make latency negative."""
    hour_start = floor_div("received_ms", HOUR * 1000) * HOUR
    latency = F.try_subtract("received_ms", "sent_ms")
    return (
        live_bars.filter(F.isnotnull("sent_ms"))
        .groupBy("market", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            *approximate_quantiles(latency, p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
            F.max(latency).alias("max_ms"),
        )
    )


def distinct_coverage(arrivals: DataFrame) -> DataFrame:
    """Estimate distinct symbols and minutes per market, by hour and by day. Daily counts merge the hourly sketches."""
    key_hashes = {
        "symbols": F.xxhash64("symbol"),
        "minutes": F.xxhash64("symbol", "timestamp"),
    }
    hourly_sketches = arrivals.groupBy(
        "market", bucket_start("timestamp", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("arrivals"),
        *(
            F.hll_sketch_agg(key_hash, _REGISTER_BITS).alias(name)
            for name, key_hash in key_hashes.items()
        ),
    )
    return (
        hourly_sketches.withColumn(
            "period_seconds", F.explode(F.lit([HOUR, DAY]).cast("array<long>"))
        )
        .groupBy(
            "market",
            "period_seconds",
            bucket_start("hour", "period_seconds").alias("period_start"),
        )
        .agg(
            F.sum("arrivals").alias("arrivals"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
    )


def heavy_hitter_channels(messages: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return the channels that account for at least ``min_share`` of their market's messages.

    Counts are exact: there are far fewer channels than messages, so partial aggregates are as small as a sketch.
    """
    counts = (
        messages.filter(F.isnotnull("channel"))
        .groupBy("market", "channel")
        .agg(F.count("*").alias("messages"))
    )
    totals = counts.groupBy("market").agg(F.sum("messages").alias("market_messages"))
    return lookup_join(counts, totals, ["market"]).filter(
        F.col("messages") / F.col("market_messages") >= min_share
    )
