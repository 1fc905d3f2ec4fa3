"""Parse raw history rows and live messages into typed minute bars, retaining bad payloads for quarantine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickmill.functions import payloads
from wickmill.functions.epochs import floor_div
from wickmill.functions.numeric import finite_or_null
from wickmill.operators.joins import lookup_join, union_all
from wickmill.schemas import ARRIVAL_ORDER, MINUTE_MEASURES, SERIES_TIME_KEY

FATAL_KINDS = ("error", "unreadable")
ARRIVAL_COLUMNS = (*SERIES_TIME_KEY, *ARRIVAL_ORDER, "origin", *MINUTE_MEASURES)
PARSED_COLUMNS = (*ARRIVAL_COLUMNS, "run_id", "kind", "reason", "payload")


def _with_minute_bar(decoded: DataFrame) -> DataFrame:
    """Convert decoded values to minute bar columns, setting ``payload`` to null unless there is a reject ``reason``."""
    measures = {name: finite_or_null(name) for name in MINUTE_MEASURES}
    return decoded.withColumns(
        {
            "timestamp": floor_div("open_ms", 1000),
            "payload": F.expr("if(reason IS NULL, NULL, payload)"),
            **measures,
        }
    )


def parse_history(raw_history: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse each history row into one row of ``kind`` 'bar' or 'unreadable'.

    Bars have a timestamp and the nine measures, with non-finite values set to null. Only unreadable rows
    keep their ``payload``, along with a ``reason``. ``extra_columns`` are passed through.
    """
    decoded = payloads.decode_rows(raw_history).withColumns(
        {
            "origin": F.lit("history"),
            "kind": F.expr("if(fault IS NULL, 'bar', 'unreadable')"),
            "reason": F.col("fault"),
        }
    )
    return _with_minute_bar(decoded).selectExpr(*PARSED_COLUMNS, *extra_columns)


def with_raw_timestamp(raw_history: DataFrame) -> DataFrame:
    """Add ``timestamp`` to raw history rows at a fraction of the cost of parsing. It is only reliable for readable rows."""
    with_raw_ms = raw_history.withColumn("claimed_ms", payloads.leading_integer())
    return with_raw_ms.withColumn("timestamp", floor_div("claimed_ms", 1000)).drop(
        "claimed_ms"
    )


def parse_live(messages: DataFrame) -> DataFrame:
    """Parse each live message into one row of ``kind`` 'bar', 'other', 'error' or 'unreadable'.

    The schema is that of ``parse_history``, plus ``received_ms`` and the exchange's ``sent_ms`` and
    ``is_final`` flag. The symbol comes from the payload, not the channel name.
    """
    is_error = f"event = '{payloads.ERROR_EVENT}'"
    kind = f"""CASE WHEN fault IS NOT NULL THEN 'unreadable' WHEN event = '{payloads.BAR_EVENT}' THEN 'bar'
                    WHEN {is_error} THEN 'error' ELSE 'other' END"""
    reason = f"if({is_error}, 'the feed reported an error', fault)"
    decoded = payloads.decode_messages(messages).withColumns(
        {
            "origin": F.lit("live"),
            "pos": F.expr("0L"),
            "kind": F.expr(kind),
            "reason": F.expr(reason),
        }
    )
    return _with_minute_bar(decoded).selectExpr(
        *PARSED_COLUMNS, "received_ms", "sent_ms", "is_final"
    )


def filter_bars(parsed: DataFrame) -> DataFrame:
    """Keep the parsed rows that are minute bars."""
    return parsed.filter(F.col("kind") == "bar")


def extract_rejects(parsed: DataFrame) -> DataFrame:
    """Return deduplicated error events and unreadable payloads as quarantine table rows."""
    rejects = parsed.filter(F.col("kind").isin(*FATAL_KINDS))
    return rejects.select(
        "origin", "seq", "pos", "run_id", "kind", "reason", "payload"
    ).distinct()


def run_stops(parsed: DataFrame, *previous_stops: DataFrame) -> DataFrame:
    """Return the ``stop_seq`` and ``stop_kind`` of the first fatal live message of each stopped run.

    ``previous_stops`` are stops found in earlier messages.
    """
    fatal_messages = parsed.filter(
        (F.col("origin") == "live") & F.col("kind").isin(*FATAL_KINDS)
    )
    return (
        union_all(
            [
                fatal_messages.selectExpr(
                    "run_id", "seq AS stop_seq", "kind AS stop_kind"
                ),
                *previous_stops,
            ]
        )
        .groupBy("run_id")
        .agg(
            F.min("stop_seq").alias("stop_seq"),
            F.min_by("stop_kind", "stop_seq").alias("stop_kind"),
        )
    )


def filter_ingested_bars(
    parsed: DataFrame, stops: DataFrame, columns: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Keep the bars a collector ingests: all history bars, and live bars received before their run stopped."""
    is_after_stop = (F.col("origin") == "live") & (F.col("seq") >= F.col("stop_seq"))
    bars = lookup_join(filter_bars(parsed), stops, ["run_id"], "left")
    return bars.filter(~is_after_stop.eqNullSafe(True)).select(*columns)
