"""Bar measure definitions shared by batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickmill.functions.epochs import bucket_start
from wickmill.functions.numeric import log_ratio
from wickmill.schemas import FIVE_MINUTES, FLOW_MEASURES

# Open and close come from the first and last row, so they preserve nulls; all other aggregates ignore nulls.
# ``hi_op_max`` and ``lo_op_min`` are means despite their names, which are fixed by the stored table schemas.
AGGREGATES = {
    "op": "min_by(op, timestamp)",
    "hi": "max(hi)",
    "lo": "min(lo)",
    "cl": "max_by(cl, timestamp)",
    **{measure: f"coalesce(sum({measure}), 0D)" for measure in FLOW_MEASURES},
    "twap": "avg(cl)",
    "twap_5m": "avg(close_5m)",
    "cl_std": "coalesce(stddev_samp(cl), 0D)",
    "cl_diff_std": "coalesce(stddev_samp(cl_diff), 0D)",
    "hi_twap": "avg(hi)",
    "lo_twap": "avg(lo)",
    "hi_op_max": "avg(hi_op)",
    "lo_op_min": "avg(lo_op)",
    "ln_hi_lo_mean": "avg(ln_hi_lo)",
    "ln_hi_lo_sqr_mean": "avg(ln_hi_lo_sqr)",
}


def bar_aggregates() -> list[Column]:
    """Return the aggregate expressions for all bar measures. Requires the ``minute_terms`` columns and ``cl_diff``."""
    return [F.expr(f"{agg_sql} AS {name}") for name, agg_sql in AGGREGATES.items()]


def minute_terms() -> dict[str, Column]:
    """Return the derived per-minute columns that do not depend on the bar interval. Requires ``next_timestamp``."""
    log_range = log_ratio("hi", "lo")
    is_last_in_5m_bucket = F.col("next_timestamp").isNull() | (
        bucket_start("next_timestamp", FIVE_MINUTES) > F.col("timestamp")
    )
    return {
        "hi_op": F.col("hi") - F.col("op"),
        "lo_op": F.col("lo") - F.col("op"),
        "ln_hi_lo": log_range,
        "ln_hi_lo_sqr": log_range * log_range,
        "close_5m": F.when(is_last_in_5m_bucket, F.col("cl")),
    }


def close_change(bucket: Column) -> Column:
    """Return the close minus the previous close in the bucket, or minus the minute's open if there is none.

    Requires ``previous_timestamp`` and ``previous_cl``.
    """
    previous_close = F.when(F.col("previous_timestamp") >= bucket, F.col("previous_cl"))
    return F.col("cl") - F.coalesce(previous_close, F.col("op"))


def bar_return() -> Column:
    """Compute a bar's open-to-close log return. Both prices must be positive."""
    return F.ln(F.try_divide("cl", "op"))


def buy_share() -> Column:
    """Return taker buy volume as a fraction of total volume, or null if the bar has no volume."""
    return F.try_divide("buy_volume", "volume")


def net_taker_flow() -> Column:
    """Return the taker buy amount minus the taker sell amount, in the quote asset."""
    return 2 * F.col("buy_amount") - F.col("amount")
