"""Balance each market's series across its collectors by message load, since overloaded collectors get disconnected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.folders import Folder
from wickmill.functions.naming import symbol_to_asset, collect_comma_separated, items
from wickmill.operators.balance import assign_workers
from wickmill.operators.joins import lookup_join
from wickmill.operators.settings import get_configured_intervals
from wickmill.schemas import SERIES_KEY
from wickmill.scratch import materialize, temporary_table, write_table


def series_loads(runs_df: DataFrame, bar_messages_df: DataFrame) -> DataFrame:
    """Return each configured series with its ``intervals``, ``messages`` count and market's number of ``collectors``.

    Deployments that subscribe to the same series concurrently receive the same messages, so its load is the maximum
    count across deployments. ``collectors`` counts the deployments that received any message for the market, with a
    minimum of one.
    """
    run_counts_df = bar_messages_df.groupBy("run_id", *SERIES_KEY).count()
    tagged_df = lookup_join(run_counts_df, runs_df.select("run_id", "tag"), ["run_id"])
    with temporary_table(
        tagged_df.groupBy("tag", *SERIES_KEY).agg(F.sum("count").alias("messages"))
    ) as message_counts_df:
        loads_df = message_counts_df.groupBy(*SERIES_KEY).agg(
            F.max("messages").alias("messages")
        )
        collector_counts_df = message_counts_df.groupBy("market").agg(
            F.count_distinct("tag").cast("int").alias("collectors")
        )
        configured_df = (
            get_configured_intervals(runs_df)
            .groupBy(*SERIES_KEY)
            .agg(collect_comma_separated("bar_interval").alias("intervals"))
        )
        joined_df = lookup_join(
            configured_df.join(loads_df, list(SERIES_KEY), "left"),
            collector_counts_df,
            ["market"],
            "left",
        )
        return materialize(joined_df.fillna({"messages": 0, "collectors": 1}))


def build_collector_settings(assignment_df: DataFrame) -> DataFrame:
    """Build the ``market``, ``assets`` and ``intervals`` settings for each collector with at least one series."""
    return (
        assignment_df.withColumn("bar_interval", F.explode(items("intervals")))
        .groupBy("market", "collector")
        .agg(
            collect_comma_separated(symbol_to_asset("symbol")).alias("assets"),
            collect_comma_separated("bar_interval").alias("intervals"),
        )
    )


def rebalance(
    runs_df: DataFrame, bar_messages_df: DataFrame, destination: Folder
) -> DataFrame:
    """Assign each ``series_loads`` row to a ``collector`` and add that collector's total load, ``collector_messages``.

    No collector exceeds the least loaded one by more than the load of its own lightest active series. Writes two new
    tables under ``destination``: ``assignment``, and ``collectors`` with the output of ``build_collector_settings``.
    """
    assigned_df = assign_workers(
        series_loads(runs_df, bar_messages_df),
        "market",
        "symbol",
        "messages",
        "collectors",
        "collector",
    )
    assignment_df = write_table(assigned_df, destination / "assignment")
    write_table(build_collector_settings(assignment_df), destination / "collectors")
    totals_df = assignment_df.groupBy("market", "collector").agg(
        F.sum("messages").alias("collector_messages")
    )
    return lookup_join(assignment_df, totals_df, ["market", "collector"]).select(
        *SERIES_KEY,
        "intervals",
        "messages",
        "collectors",
        "collector",
        "collector_messages"
    )
