"""Small synthetic test tables, including deliberately corrupted payloads.

``generate_edge_case_tables`` produces far dirtier data than a real feed. Its series span the block boundaries of
the ordered operators, so results depend on the state carried from one block to the next.
"""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wickmill.functions.payloads import WIRE_FIELDS
from wickmill.schemas import (
    DAY,
    HOUR,
    MINUTE_MEASURES,
    PRICE_MEASURES,
    TABLE_SCHEMAS,
    get_interval_measures,
)

T0 = 1_704_067_200

# A midnight timestamp that is a block boundary for 1-minute, 5-minute and hourly bars.
BLOCK_BOUNDARY = 154 * 3 * 1024 * HOUR

_ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
_ASSETS = ["AAA", "aaa", " AAA", "霧狐", 'Q"U\\O\nTE', "\U0001f4c8", "Ａ"]
_SERIES = [
    (market, f"{asset}USDT") for market in ("spot", "perp") for asset in _ASSETS
] + [
    ("Spot", "AAAUSDT"),
    ("perp", ""),
    ("spot", "123"),
    ("perp", "A,B\r\nC "),
]


def _arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, TABLE_SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_inbox_file(inbox: Path, name: str, rows: list[dict]) -> str:
    """Write rows to a new Parquet file in the inbox, using the named table's schema."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        _arrow_table(name, rows), inbox / f"{len(list(inbox.iterdir()))}.parquet"
    )
    return str(inbox)


def make_minute(
    symbol: str, minute: int, price: float = 1, **overrides: float | None
) -> dict:
    """Build a spot minute bar with a single trade at ``price``, ``minute`` minutes after ``T0``."""
    measures = (
        dict.fromkeys(MINUTE_MEASURES, 1)
        | dict.fromkeys(PRICE_MEASURES, price)
        | overrides
    )
    measures = {
        name: None if value is None else float(value)
        for name, value in measures.items()
    }
    return {
        "market": "spot",
        "symbol": symbol,
        "timestamp": T0 + 60 * minute,
    } | measures


def assign_sequence_numbers(
    deliveries: list[list[dict]], first_seq: int = 0
) -> list[dict]:
    """Flatten consecutive deliveries into rows, adding ``seq`` per delivery and ``pos`` within it."""
    return [
        row | {"seq": seq, "pos": pos}
        for seq, rows in enumerate(deliveries, first_seq)
        for pos, row in enumerate(rows)
    ]


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_arrow_table(name, rows))


def arrivals(
    spark: SparkSession, deliveries: list[list[dict]], first_seq: int = 0
) -> DataFrame:
    return table(spark, "minute_bars", assign_sequence_numbers(deliveries, first_seq))


def to_history_rows(minutes: list[dict]) -> list[dict]:
    """Convert minute bars with sequence numbers to raw history rows."""
    return [
        row | {"run_id": 1, "payload": history_payload(row["timestamp"], row)}
        for row in minutes
    ]


def to_live_messages(
    minutes: list[dict], first_seq: int = 0, run_id: int = 1
) -> list[dict]:
    """Convert minute bars to consecutive live messages, each flagged as final."""
    return [
        row
        | {"seq": seq, "run_id": run_id, "received_ms": row["timestamp"] * 1000}
        | {"payload": live_payload(row["symbol"], row["timestamp"], row, final=True)}
        for seq, row in enumerate(minutes, first_seq)
    ]


def _wire_values(timestamp: int, measures: dict) -> list:
    special_values = {"None": None, "nan": "NaN", "inf": "1e999", "-inf": "-1e999"}
    serialized = {
        name: special_values.get(repr(measures[name]), repr(measures[name]))
        for name in MINUTE_MEASURES
    }
    fields = serialized | {
        "open_ms": timestamp * 1000,
        "close_ms": timestamp * 1000 + 59_999,
        "unused": "0",
    }
    return [fields[name] for name in WIRE_FIELDS]


def history_payload(timestamp: int, measures: dict) -> str:
    return json.dumps(_wire_values(timestamp, measures))


def live_payload(
    symbol: str, timestamp: int, measures: dict, final: object, sent_ms: object = 0
) -> str:
    bar = dict(zip(WIRE_FIELDS.values(), _wire_values(timestamp, measures)), x=final)
    return json.dumps(
        {"data": {"e": "kline", "E": sent_ms, "s": symbol, "k": bar}},
        ensure_ascii=False,
    )


def _generate_minute(rng: random.Random, idle: bool = False) -> dict:
    op, cl = (100 + rng.randint(-8, 8) / 4 for _ in range(2))
    volume = 0.0 if idle else float(rng.randint(1, 50))
    buy_volume = volume * rng.randint(0, 4) / 4
    values = (
        op,
        max(op, cl) + rng.randint(0, 3) / 4,
        min(op, cl) - rng.randint(0, 3) / 4,
        cl,
    )
    values += (
        volume,
        volume * cl,
        float(rng.choice([0, 1, 40, 900, 12_000])),
        buy_volume,
        buy_volume * cl,
    )
    measures = dict(zip(MINUTE_MEASURES, values))
    while rng.random() < 0.12:
        measures[rng.choice(MINUTE_MEASURES)] = rng.choice(
            [None, math.nan, math.inf, -math.inf, 0.0, -3.0, 150.0]
        )
    return measures


def _generate_deliveries(
    rng: random.Random, count: int, start: int
) -> list[tuple[str, str, list[int]]]:
    """Generate mostly ordered deliveries, with revisions, late arrivals, gaps and unaligned timestamps."""
    clocks = dict.fromkeys(_SERIES, start)
    deliveries = []
    for _ in range(count):
        series = _SERIES[0] if rng.random() < 0.35 else rng.choice(_SERIES)
        timestamps = []
        for _ in range(1 if rng.random() < 0.85 else rng.randint(2, 20)):
            clocks[series] += rng.choices(
                [0, 60, 180, 2 * HOUR, 3 * DAY], [30, 64, 5, 0.7, 0.15]
            )[0]
            timestamps.append(
                clocks[series]
                + rng.choices([0, -60, -600, -4 * DAY, 17], [90, 5, 3, 0.3, 1.5])[0]
            )
        deliveries.append((*series, timestamps))
    return deliveries


def _generate_arrival_log(rng: random.Random) -> list[dict]:
    deliveries = _generate_deliveries(rng, 2500, BLOCK_BOUNDARY - HOUR)
    deliveries += [
        ("old", "EPOCHUSDT", [60 * minute]) for minute in range(-130, 130)
    ] + [("perp", "ONCEUSDT", [BLOCK_BOUNDARY])]
    rows = [
        {
            "seq": 7 * seq**2,
            "pos": pos,
            "market": market,
            "symbol": symbol,
            "timestamp": timestamp,
        }
        | _generate_minute(rng, idle=(timestamp + 600) // 1200 % 6 == 0)
        for seq, (market, symbol, timestamps) in enumerate(deliveries)
        for pos, timestamp in enumerate(timestamps)
    ]
    return rows + rng.sample(rows, 200)


def _generate_feeds(rng: random.Random) -> tuple[list[dict], list[dict]]:
    live, history = [], []
    backfill = [
        (*series, list(range(BLOCK_BOUNDARY - 5 * HOUR, BLOCK_BOUNDARY - HOUR, 60)))
        for series in _SERIES[::2]
    ]
    for seq, (market, symbol, timestamps) in enumerate(
        backfill + _generate_deliveries(rng, 3000, BLOCK_BOUNDARY - HOUR)
    ):
        metadata = {
            "seq": seq,
            "run_id": seq // 150 * 3 + rng.randrange(3),
            "market": market,
        }
        if len(timestamps) > 1:
            for pos, timestamp in enumerate(timestamps):
                payload = history_payload(timestamp, _generate_minute(rng))
                malformed_payloads = [
                    None,
                    "",
                    payload[:30],
                    payload + "]",
                    "[1, 2]",
                    '<html>\r\n"busy",\n</html>',
                ]
                payload = (
                    rng.choice(malformed_payloads) if rng.random() < 0.02 else payload
                )
                history.append(
                    metadata | {"pos": pos, "symbol": symbol, "payload": payload}
                )
        if len(timestamps) == 1 or seq > len(backfill) and rng.random() < 0.1:
            sent_ms = rng.choices(
                [BLOCK_BOUNDARY * 1000 + seq * 4000, "soon", 1.5, None], [94, 2, 2, 2]
            )[0]
            payload = live_payload(
                symbol,
                timestamps[-1],
                _generate_minute(rng),
                rng.choice([True, False, "true", 1]),
                sent_ms,
            )
            unexpected_payloads = [
                '{"data":{"e":"trade"}}',
                '{"data":{"e":"error"}}',
                None,
                payload[:-1],
                '{"data":{"e":7}}',
            ]
            payload = rng.choices(
                [payload, *unexpected_payloads], [980, 12, 2, 2, 2, 2]
            )[0]
            channel = rng.choices([f"{symbol.lower()}@kline_1m", None, ""], [96, 3, 1])[
                0
            ]
            received_ms = (
                BLOCK_BOUNDARY * 1000
                + seq * 4000
                + rng.choices([-50, 80, 900, -DAY * 1000], [5, 70, 24, 1])[0]
            )
            live.append(
                metadata
                | {"channel": channel, "received_ms": received_ms, "payload": payload}
            )
    return live, history + rng.sample(history, 60)


def _generate_stored_bars(
    rng: random.Random, interval: str, timestamps: range
) -> list[dict]:
    market_returns = {timestamp: rng.gauss(0, 0.01) for timestamp in timestamps}
    rows = []
    for index, (market, symbol) in enumerate(
        _SERIES[: -1 if interval == "1h" else None]
    ):
        series_timestamps = (
            timestamps
            if index % 3
            else timestamps[: timestamps.index(BLOCK_BOUNDARY - 3 * HOUR)]
        )
        for timestamp in series_timestamps[-10:] if index == 5 else series_timestamps:
            if (
                rng.random() < 0.03
                or index == 7
                and abs(timestamp - BLOCK_BOUNDARY) < 8 * timestamps.step
            ):
                continue
            for load_id in rng.sample(
                range(100), rng.choices([1, 2, 3], [90, 8, 2])[0]
            ):
                bar = {
                    name: rng.randint(1, 400) / 4
                    for name in get_interval_measures(interval)
                }
                noise = rng.gauss(0, 0.002 + 0.002 * (index % 7))
                bar["cl"] = bar["op"] * (
                    1 if index == 4 else math.exp(market_returns[timestamp] + noise)
                )
                bar["buy_volume"] = bar["volume"] * rng.randint(0, 4) / 4
                bar["ln_hi_lo_mean"] = 0.001 * rng.lognormvariate(index / 10, 0.4)
                bar["ln_hi_lo_sqr_mean"] = bar["ln_hi_lo_mean"] ** 2
                if rng.random() < 0.06:
                    bar[rng.choice(list(bar))] = rng.choice(
                        [math.nan, math.inf, 0.0, -0.25]
                    )
                bar_start = timestamp + (17 if rng.random() < 0.01 else 0)
                rows.append(
                    bar
                    | {
                        "market": market,
                        "symbol": symbol,
                        "timestamp": bar_start,
                        "load_id": load_id,
                    }
                )
    return rows + [
        row | {"load_id": 100 + offset}
        for offset, row in enumerate(rng.sample(rows, 40))
    ]


def _generate_runs_and_writes(rng: random.Random) -> tuple[list[dict], list[dict]]:
    runs, writes = [], []
    for run_id in rng.sample(range(200), 120):
        start_at = BLOCK_BOUNDARY + rng.randint(-40, 40) * 5000
        runs.append(
            {
                "run_id": run_id,
                "tag": rng.choices(
                    ["main", "Main", "", f"trial-{run_id}"], [60, 15, 10, 15]
                )[0],
                "market": rng.choice(
                    ["spot", "perp", "spot", "perp", "Spot", "", None]
                ),
                "assets": rng.choice(
                    [None, "", ",", ",".join(rng.choices([*_ASSETS, "", "NEW"], k=3))]
                ),
                "intervals": rng.choice(
                    ["5m", "1h", "1h,5m", "5m,5m", "5m,", "", "1H", " 1h", None]
                ),
                "start_at": start_at,
                "start_limit": rng.choice([600, 3900]),
                "ping_limit": rng.choice([600, 3900]),
            }
        )
        for _ in range(rng.choice([0, 0, 1, 12])):
            ping_at = start_at + rng.choice(
                [0, 600, 601, 3900, 5000, rng.randint(-500, 20_000)]
            )
            writer_run_id = run_id if rng.random() < 0.95 else 999
            writes.append(
                {
                    "run_id": writer_run_id,
                    "ping_at": ping_at,
                    "target_table": "ohlcv",
                    "bar_count": 1,
                }
            )
    return runs, writes


def _generate_overlapping_writers() -> tuple[list[dict], list[dict]]:
    """Generate runs of several deployments on the same series, with nested, adjacent and identical active periods."""
    rng, runs, writes = random.Random(2), [], []
    for run_id in range(200, 260):
        start_at = BLOCK_BOUNDARY + rng.randint(-60, 60) * 1000
        settings = {
            "market": "spot",
            "assets": rng.choice(["RIVAL", "RIVAL,NEW,RIVAL"]),
            "intervals": "1h,1h",
        }
        limits = {"start_limit": 3900, "ping_limit": 3900}
        runs.append(
            {"run_id": run_id, "tag": f"rival-{run_id % 3}", "start_at": start_at}
            | settings
            | limits
        )
        ping_at = start_at + rng.choice([0, 1, 1, 2, 3, 9]) * 1000
        writes.append(
            {
                "run_id": run_id,
                "ping_at": ping_at,
                "target_table": "ohlcv_spot",
                "bar_count": 1,
            }
        )
    return runs, writes


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables, with their rows shuffled."""
    rng = random.Random(seed)
    live, history = _generate_feeds(rng)
    runs, writes = (
        base + overlapping
        for base, overlapping in zip(
            _generate_runs_and_writes(rng), _generate_overlapping_writers()
        )
    )
    tables = {
        "minute_bars": _generate_arrival_log(rng),
        "live_messages": live,
        "history_rows": history,
        "stored_bars_5m": _generate_stored_bars(
            rng, "5m", range(BLOCK_BOUNDARY - 10 * HOUR, BLOCK_BOUNDARY + 4 * HOUR, 300)
        ),
        "stored_bars_1h": _generate_stored_bars(
            rng, "1h", range(BLOCK_BOUNDARY - 7 * DAY, BLOCK_BOUNDARY + 3 * DAY, HOUR)
        ),
        "collector_runs": runs,
        "write_log": writes,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
