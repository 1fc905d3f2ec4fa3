"""Streaming jobs that incrementally maintain minute-level tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickmill.folders import Folder
from wickmill.functions.numeric import differs
from wickmill.operators.decode import filter_bars, parse_history, parse_live
from wickmill.operators.joins import union_all
from wickmill.operators.revisions import keep_latest_by_key, drop_late_arrivals
from wickmill.schemas import HOUR, MINUTE_MEASURES, SERIES_TIME_KEY, double_columns_ddl
from wickmill.scratch import temporary_table
from wickmill.sources.versioned import BatchStateStore, KeyedTable
from wickmill.streaming.job import ErrorCutoffFilter, MicroBatchJob

_LIVE_MINUTE_SCHEMA = (
    f"market string, symbol string, timestamp long, seq long, revisions long, is_open boolean, "
    f"{double_columns_ddl(MINUTE_MEASURES)}"
)
_VERSION_TYPE = "struct<seq: long, pos: long, cl: double, volume: double>"
_MATCHED_MINUTE_SCHEMA = f"market string, symbol string, timestamp long, live {_VERSION_TYPE}, history {_VERSION_TYPE}, disputed boolean"


def _merge_latest_revisions(versions: DataFrame) -> DataFrame:
    return keep_latest_by_key(
        versions, SERIES_TIME_KEY, ["seq"], is_open=F.bool_and("is_open")
    )


class LiveMinuteStream(MicroBatchJob):
    """Upserts live messages, received in ``seq`` order, into a minute table.

    Only the latest minute of a series can still be revised, so it is the only minute kept in state.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.intake = ErrorCutoffFilter(self.progress)
        self.table = KeyedTable(
            folder / "minutes", _LIVE_MINUTE_SCHEMA, _merge_latest_revisions, HOUR
        )
        self._open_minutes = BatchStateStore(
            self.progress / "open_minutes", _LIVE_MINUTE_SCHEMA
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_table(parse_live(batch)) as parsed:
            arrivals = (
                self.intake.take(parsed, batch_id)
                .drop("origin", "pos")
                .withColumn("revisions", F.lit(1))
            )
            accepted = drop_late_arrivals(
                arrivals.unionByName(
                    self._open_minutes.before(batch_id).drop("is_open")
                )
            )
            deduplicated = keep_latest_by_key(
                accepted, SERIES_TIME_KEY, ["seq"], revisions=F.sum("revisions")
            )
            flagged = deduplicated.withColumn(
                "is_open", F.col("timestamp") == F.col("newest")
            ).drop("newest")
            with temporary_table(flagged) as minutes:
                self.table.merge(minutes, batch_id)
                self._open_minutes.save(
                    minutes.filter("is_open").hint("rebalance"), batch_id
                )


def _match_versions(versions: DataFrame) -> DataFrame:
    latest_versions = versions.groupBy(*reversed(SERIES_TIME_KEY)).agg(
        F.max("live").alias("live"), F.max("history").alias("history")
    )
    is_mismatch = differs("live.cl", "history.cl") | differs(
        "live.volume", "history.volume"
    )
    return latest_versions.withColumn(
        "disputed", F.isnotnull("live") & F.isnotnull("history") & is_mismatch
    )


class MinuteReconciler(MicroBatchJob):
    """Reconciles finalized live minutes with refetched history, regardless of arrival order or delay.

    The delay is unbounded, so a stream-stream join could never evict its state. Instead, the latest version
    from each feed is stored in a table, and each batch reads and rewrites only the affected hourly partitions.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._table = KeyedTable(
            folder / "matched_minutes", _MATCHED_MINUTE_SCHEMA, _match_versions, HOUR
        )

    def follow(
        self, live: DataFrame, history: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on streams of raw live messages and raw history rows."""
        version = F.struct("seq", "pos", "cl", "volume")
        bars_by_origin = {
            "live": filter_bars(parse_live(live)).filter("is_final"),
            "history": filter_bars(parse_history(history)),
        }
        versions = union_all(
            bars.select(*SERIES_TIME_KEY, version.alias(origin))
            for origin, bars in bars_by_origin.items()
        )
        return self.start(versions, every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_table(batch) as versions:
            self._table.merge(versions, batch_id)

    def disagreements(self) -> DataFrame:
        """Return the minutes whose close or volume currently differs between the live and history feeds."""
        value_exprs = (
            f"{origin}.{name} AS {origin}_{name}"
            for name in ("cl", "volume")
            for origin in ("live", "history")
        )
        return (
            self._table.read()
            .filter("disputed")
            .selectExpr(*SERIES_TIME_KEY, *value_exprs)
        )
