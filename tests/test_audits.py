"""Boundary tests for the audit rules, using synthetic rows with injected faults."""

import math

from pyspark.sql import functions as F

from tests.made_up import (
    BLOCK_BOUNDARY,
    T0,
    arrivals,
    to_live_messages,
    table,
    make_minute,
)
from tests.support import assert_same_rows
from wickmill.audits import arrivals as arrival_audits
from wickmill.audits import feeds, liveness, prices, stored
from wickmill.functions.numeric import any_of
from wickmill.jobs.maintenance import repair_gaps
from wickmill.operators.bars import history_bars
from wickmill.operators.decode import parse_live
from wickmill.operators.settings import validate_run_settings, get_subscriptions
from wickmill.schemas import DAY, HOUR, MINUTE_MEASURES, SERIES_TIME_KEY
from wickmill.sources.warehouse import Warehouse

MINUTE_NUMBER = f"(timestamp - {T0}) div 60"


def create_bar_keys_df(spark, **series_timestamps):
    """Create a DataFrame of stored bar keys from keyword arguments such as ``A_5m=[0, 300]``."""
    rows = [
        ("spot", *name.split("_"), timestamp)
        for name, timestamps in series_timestamps.items()
        for timestamp in timestamps
    ]
    return spark.createDataFrame(
        rows, "market string, symbol string, bar_interval string, timestamp long"
    )


def test_settings_are_parsed_without_normalization(spark):
    runs_df = table(
        spark,
        "collector_runs",
        [
            {
                "run_id": 1,
                "market": "spot",
                "assets": ",I,i, I,I,İ",
                "intervals": "5m,1h,5m",
            },
            {"run_id": 2, "market": "spot ", "assets": None, "intervals": "2h"},
            {"run_id": 3, "market": "perp", "assets": ",", "intervals": "1h,"},
            {"run_id": 4, "market": "perp", "assets": "", "intervals": "1h"},
        ],
    )
    expected_errors = [
        (2, "bad_market", 0, None),
        (3, "bad_interval", 0, None),
        (4, "no_assets", 0, None),
    ]
    assert_same_rows(
        validate_run_settings(runs_df),
        [(1, None, 4, "ohlcv_spot,ohlcv_spot_5m"), *expected_errors],
    )
    assert_same_rows(
        get_subscriptions(runs_df).select("channel", "list_position"),
        [
            ("iusdt@kline_1m", 2),
            ("iusdt@kline_1m", 3),
            (" iusdt@kline_1m", 4),
            ("İ".lower() + "usdt@kline_1m", 6),
        ],
    )


def test_liveness_limit_is_inclusive_and_applies_only_to_current_run(spark):
    run_starts = [
        (1, "on time", 0),
        (2, "silent", 0),
        (3, "restarted", 0),
        (4, "restarted", 1099),
        (5, "new", 1100),
    ]
    limits = {"start_limit": 3900, "ping_limit": 3900}
    runs_df = table(
        spark,
        "collector_runs",
        [dict(zip(("run_id", "tag", "start_at"), run), **limits) for run in run_starts],
    )
    pings = [(1, 1100), (2, 1099), (3, 5000)]
    writes_df = table(
        spark,
        "write_log",
        [{"run_id": run_id, "ping_at": ping_at} for run_id, ping_at in pings],
    )
    assert_same_rows(
        liveness.check_liveness(runs_df, writes_df).select("tag", "status"),
        [
            ("on time", "ok"),
            ("silent", "ping_delayed"),
            ("restarted", "start_delayed"),
            ("new", "ok"),
        ],
    )
    assert (
        liveness.check_liveness(runs_df, writes_df, as_of=4999)
        .filter("status != 'ok'")
        .isEmpty()
    )


def test_gaps_are_merged_into_refetch_requests_of_bounded_length(spark):
    bars_df = create_bar_keys_df(
        spark,
        A_5m=[0, 0, 300, HOUR, 9 * HOUR, 9 * HOUR + 600],
        A_1h=[0, 2 * HOUR],
        B_1h=[0, 30 * DAY],
    )
    assert_same_rows(
        stored.bar_gaps(bars_df)
        .filter("bar_interval = '5m'")
        .select("gap_start", "gap_end", "missing"),
        [(600, 3300, 10), (3900, 32_100, 95), (32_700, 32_700, 1)],
    )
    assert_same_rows(
        stored.refetch_requests(bars_df).selectExpr(
            "symbol", "start_ms div 1000", "end_ms div 1000"
        ),
        [
            ("A", 600, 33_300),
            ("B", HOUR, 28 * DAY + HOUR),
            ("B", 28 * DAY + HOUR, 30 * DAY + HOUR),
        ],
    )


def test_refetching_only_requested_minutes_fills_all_gaps(spark, folder):
    all_minutes_df = spark.range(30 * DAY // 60).selectExpr(
        *(
            "'spot' market",
            "'A' symbol",
            f"{T0} + 60 * id timestamp",
            "0L seq",
            "id pos",
        ),
        *(f"1D {name}" for name in MINUTE_MEASURES),
    )
    offset = F.col("timestamp") - T0
    is_missing = (
        (offset == 600)
        | offset.between(2 * HOUR, 3 * HOUR - 1)
        | offset.between(6 * HOUR, 29 * DAY - 1)
    )
    warehouse = Warehouse(folder)
    warehouse.append(history_bars(all_minutes_df).filter(~is_missing))
    requests = stored.refetch_requests(warehouse.read()).collect()
    assert len(requests) == 4
    is_requested = any_of(
        (F.col("timestamp") * 1000).between(request.start_ms, request.end_ms - 1)
        for request in requests
    )
    repair_gaps(history_bars(all_minutes_df.filter(is_requested)), warehouse)
    assert stored.bar_gaps(warehouse.read()).isEmpty()
    assert_same_rows(
        warehouse.read().select("bar_interval", "volume").distinct(),
        [("5m", 5.0), ("1h", 60.0)],
    )


def test_series_is_stale_only_when_limit_is_exceeded(spark):
    report_df = stored.stale_series(
        create_bar_keys_df(spark, A_5m=[5000], B_5m=[1100], C_5m=[1099], D_1h=[0])
    )
    statuses_df = report_df.filter("bar_interval = '5m'").select("symbol", "status")
    assert_same_rows(
        statuses_df, [("A", "ok"), ("B", "ok"), ("C", "stale"), ("D", "absent")]
    )


def test_audits_pass_on_fresh_warehouse_and_flag_corrupted_bars(spark, folder):
    warehouse = Warehouse(folder)
    warehouse.append(
        history_bars(
            arrivals(
                spark,
                [[make_minute("A", minute, 1.1 + minute % 7) for minute in range(181)]],
            )
        )
    )
    hourly_df = warehouse.stored("1h")
    five_minute_df = warehouse.stored("5m")
    assert (
        stored.duplicate_bars(warehouse.read()).isEmpty()
        and stored.bar_gaps(warehouse.read()).isEmpty()
    )
    assert_same_rows(
        stored.reconcile_hourly_with_five_minute(hourly_df, five_minute_df).select(
            "status"
        ),
        3 * [("match",)],
    )
    corrupted_df = five_minute_df.filter(f"{MINUTE_NUMBER} != 5").withColumn(
        "lo", F.when(F.expr(MINUTE_NUMBER) == 65, math.nan).otherwise(F.col("lo"))
    )
    assert_same_rows(
        stored.reconcile_hourly_with_five_minute(hourly_df, corrupted_df).selectExpr(
            MINUTE_NUMBER, "status"
        ),
        [(0, "incomplete"), (60, "mismatch"), (120, "match")],
    )


def test_reconcile_ignores_float_noise_but_flags_missing_values(spark):
    live = [
        make_minute("A", 0, 1e6, volume=None),
        make_minute("A", 3),
        make_minute("A", 4, op=None, cl=1.00001),
    ]
    history = [
        make_minute("A", 0, 1e6 + 1e-4, volume=None),
        make_minute("A", 2),
        make_minute("A", 4),
    ]
    reconciled_df = feeds.reconcile(
        arrivals(spark, [live]),
        arrivals(spark, [history]),
        SERIES_TIME_KEY,
        MINUTE_MEASURES,
    )
    assert_same_rows(
        reconciled_df.selectExpr(MINUTE_NUMBER, "status", "differing"),
        [
            (0, "match", None),
            (2, "history_only", None),
            (3, "live_only", None),
            (4, "mismatch", "cl,op"),
        ],
    )


def test_late_minute_is_lost_only_if_it_never_arrived_on_time(spark):
    arrivals_df = arrivals(
        spark,
        [
            [make_minute("A", minute) for minute in delivery]
            for delivery in ([0], [3, 2], [0], [1], [3])
        ],
    )
    late_df = arrival_audits.late_arrivals(arrivals_df)
    assert_same_rows(
        late_df.select("seq", "late_seconds", "minute_lost"),
        [(2, 180, False), (3, 120, True)],
    )
    assert_same_rows(
        arrival_audits.late_rule_impact(arrivals_df).drop(*SERIES_TIME_KEY),
        [(1, 1, 3.0, 4.0)],
    )


def test_market_outage_requires_all_symbols_to_be_missing(spark):
    arrivals_df = arrivals(
        spark,
        [
            [make_minute("A", minute) for minute in (0, 2, 125)],
            [make_minute("B", minute) for minute in (1, 2)],
        ],
    )
    assert_same_rows(
        arrival_audits.market_outages(arrivals_df),
        [("spot", T0 + 180, T0 + 124 * 60, 122, 2, 1)],
    )
    assert_same_rows(
        arrival_audits.find_missing_minutes(arrivals_df).drop("market", "timestamp"),
        [("A", 60, 2, T0 + 60), ("A", 60, 0, T0 + HOUR), ("A", 6, 1, T0 + 2 * HOUR)],
    )


def test_zero_volume_span_is_merged_across_block_boundaries(spark):
    first_minute = (BLOCK_BOUNDARY - T0) // 60 - 1500
    minutes_df = arrivals(
        spark,
        [
            [
                make_minute("A", first_minute + offset, volume=int(offset == 4))
                for offset in range(3000)
            ]
        ],
    )
    assert_same_rows(
        prices.find_zero_volume_spans(minutes_df).select("minutes", "still_idle"),
        [(2995, True)],
    )


def test_inactive_series_delays_bar_emission(spark):
    parsed_df = parse_live(
        table(
            spark,
            "live_messages",
            to_live_messages([make_minute("A", minute) for minute in (0, 5, 32, 12)]),
        )
    )
    assert_same_rows(
        feeds.emission_delays(parsed_df).selectExpr(MINUTE_NUMBER, "delay_ms"),
        [(0, 0), (5, 22 * 60_000)],
    )
