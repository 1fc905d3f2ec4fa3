"""Edge-case tests for plans, using small synthetic inputs and hand-computed expected results."""

from datetime import date
from math import log

from tests.made_up import (
    T0,
    to_history_rows,
    to_live_messages,
    assign_sequence_numbers,
    make_minute,
    write_tables,
)
from tests.support import assert_same_rows
from wickmill.plans import audits, bars, ingest, loading, research
from wickmill.schemas import BAR_MEASURES, HOUR


def stored(symbol, offset, **measures):
    key = {"market": "spot", "symbol": symbol, "timestamp": T0 + offset, "load_id": 1}
    return key | dict.fromkeys(BAR_MEASURES, 1.0) | measures


def run(run_id, start_at=0, tag="main", assets="A", intervals="1h"):
    return dict(
        run_id=run_id,
        tag=tag,
        start_at=start_at,
        market="spot",
        assets=assets,
        intervals=intervals,
    )


def make_ping_rows(*pairs):
    return [{"run_id": run_id, "ping_at": ping_at} for run_id, ping_at in pairs]


def test_minute_features_skip_gaps_but_do_not_cross_bucket_boundaries(spark, tmp_path):
    minutes = [
        make_minute("A", 0, 10, cl=11, hi=20),
        make_minute("A", 3, 12, cl=14),
        make_minute("A", 5, 20, cl=21, lo=0),
    ]
    minutes.append(make_minute("A", 60, 30))
    features_df = bars.minute_features(
        spark, write_tables(tmp_path, minute_bars=assign_sequence_numbers([minutes]))
    )
    assert_same_rows(
        features_df.select(
            "minute_number",
            "bucket_5m",
            "hi_op",
            "ln_hi_lo",
            "cl_diff_5m",
            "cl_diff_1h",
            "close_5m",
        ),
        [
            (1, T0, 10.0, log(2), 1.0, 1.0, None),
            (2, T0, 0.0, 0.0, 3.0, 3.0, 14.0),
            (3, T0 + 300, 0.0, None, 1.0, 7.0, 21.0),
            (4, T0 + HOUR, 0.0, 0.0, 0.0, 0.0, 30.0),
        ],
    )


def test_only_stored_bars_advance_cursor_and_later_minutes_stay_pending(
    spark, tmp_path
):
    history = [
        make_minute("AUSDT", minute, cl=None if minute == 11 else 1)
        for minute in (0, 5, 6, 11, 15)
    ]
    data_dir = write_tables(
        tmp_path,
        collector_runs=[run(1, assets="A,B", intervals="5m")],
        stored_bars_5m=[stored("AUSDT", 0)],
        history_rows=to_history_rows(
            assign_sequence_numbers(
                [history, [make_minute("AUSDT", 6, 7)], [make_minute("CUSDT", 1)]]
            )
        ),
    )
    assert_same_rows(
        loading.advance_cursors(spark, data_dir).drop("market", "bar_interval"),
        [("AUSDT", T0, 1, T0 + 300, T0 + 300), ("BUSDT", 0, 0, 0, 0)],
    )
    pending_df = loading.pending_minutes(spark, data_dir).select("timestamp", "cl")
    assert_same_rows(pending_df, [(T0 + 360, 7.0), (T0 + 660, None), (T0 + 900, 1.0)])


def test_symbols_are_classified_as_kept_unsubscribed_or_silent(spark, tmp_path):
    messages = to_live_messages(
        [
            make_minute("AUSDT", 0),
            make_minute("AUSDT", 0),
            make_minute("AUSDT", 1),
            make_minute("bUSDT", 0),
        ]
    )
    data_dir = write_tables(
        tmp_path, collector_runs=[run(1, assets="A,,B"), run(2)], live_messages=messages
    )
    assert_same_rows(
        ingest.subscribed_symbol_filter(spark, data_dir),
        [
            (1, "AUSDT", "kept", 3, 2),
            (1, "bUSDT", "unsubscribed", 1, 1),
            (1, "BUSDT", "silent", 0, 0),
        ],
    )


def test_downtime_skips_failed_starts_and_is_negative_for_overlapping_runs(
    spark, tmp_path
):
    runs = [
        run(1, 0),
        run(2, 50),
        run(3, 50),
        run(4, 50),
        run(5, 90),
        run(6, 0, "other"),
    ]
    writes = make_ping_rows(
        (1, 10), (1, 40), (4, 70), (4, 100), (5, 95), (6, 1), (99, 5)
    )
    downtime_df = audits.restart_downtime(
        spark, write_tables(tmp_path, collector_runs=runs, write_log=writes)
    )
    assert_same_rows(
        downtime_df, [("main", 4, 1, 2, 40, 70, 30), ("main", 5, 4, 0, 100, 95, -5)]
    )


def test_adjacent_overlaps_are_merged_and_adjacent_runs_do_not_overlap(spark, tmp_path):
    runs = [
        run(1, 0),
        run(2, 10, "b"),
        run(3, 20, "b"),
        run(4, 25),
        run(5, 100),
        run(6, 5),
        run(7, 5, intervals="2h"),
    ]
    writes = make_ping_rows(
        (1, 100), (2, 20), (3, 30), (4, 27), (5, 200), (6, 5), (7, 50)
    )
    overlaps_df = audits.audit_overlapping_writers(
        spark, write_tables(tmp_path, collector_runs=runs, write_log=writes)
    )
    assert_same_rows(overlaps_df, [("spot", "AUSDT", "1h", 10, 30, 4, 2, 3)])


def test_regression_check_compares_only_consecutive_revisions(spark, tmp_path):
    rows = assign_sequence_numbers(
        [[make_minute("A", 0, volume=volume)] for volume in (5, 5, None, 4, 3, 4)]
        + [[make_minute("A", 1)]]
    )
    regressions_df = audits.audit_revision_regressions(
        spark, write_tables(tmp_path, minute_bars=rows + rows[:1])
    )
    assert_same_rows(regressions_df, [("spot", "A", T0, 6, 1, 4, 4.0, 5.0)])


def test_minute_is_partial_when_final_message_arrives_late(spark, tmp_path):
    messages = to_live_messages(
        [
            make_minute("A", minute, volume=seq)
            for seq, minute in enumerate([0, 0, 1, 2, 1])
        ]
    )
    for seq in (0, 2, 3):
        messages[seq]["payload"] = messages[seq]["payload"].replace("true", "false")
    partial_df = audits.audit_partial_minutes(
        spark, write_tables(tmp_path, live_messages=messages)
    )
    assert_same_rows(partial_df, [("spot", "A", T0 + 60, 2, 1, 2.0)])


def test_channel_with_exactly_two_percent_share_is_heavy_hitter(spark, tmp_path):
    channels = ["hot"] * 4 + [None] * 50 + [str(i) for i in range(196)]
    messages = [
        {"seq": seq, "market": "spot", "channel": channel}
        for seq, channel in enumerate(channels)
    ]
    heavy_hitters_df = audits.heavy_channels(
        spark, write_tables(tmp_path, live_messages=messages)
    )
    assert_same_rows(heavy_hitters_df, [("spot", "hot", 4, 200)])


def test_price_impact_requires_twelve_bars_in_same_day(spark, tmp_path):
    rows = [stored("A", 300 * step, buy_amount=step + 20.0) for step in range(-11, 12)]
    impact_df = research.price_impact(
        spark, write_tables(tmp_path, stored_bars_5m=rows)
    )
    assert_same_rows(impact_df, [("spot", "A", date(2024, 1, 1), 12, 0.0, 0.0, None)])


def test_limit_order_does_not_fill_on_touch_and_stays_open_across_blocks(
    spark, tmp_path
):
    fill_offset = 300 * 5000
    rows = [
        stored("A", 0, hi=11.0, lo=9.0, cl=10.0),
        stored("A", 300 * 2000, hi=12.0, lo=8.0),
    ]
    rows += [
        stored("A", fill_offset, hi=7.0, lo=7.5),
        stored("A", fill_offset + HOUR, cl=16.0),
    ]
    fills_df = research.limit_order_fills(
        spark, write_tables(tmp_path, stored_bars_5m=rows)
    )
    assert_same_rows(
        fills_df.filter(f"timestamp IN ({T0}, {T0 + fill_offset})").drop(
            "market", "symbol", "timestamp"
        ),
        [
            ("buy", 8.0, T0 + fill_offset, fill_offset, 5000.0),
            ("sell", 12.0, None, None, None),
        ],
    )
