"""Test payload decoding against Python's JSON parser. All payloads are synthetic, many deliberately corrupted."""

import json
import math
import random
import re

from tests.made_up import T0
from tests.support import assert_same_rows
from wickmill.operators.decode import (
    filter_bars,
    parse_history,
    parse_live,
    extract_rejects,
    run_stops,
    filter_ingested_bars,
)
from wickmill.schemas import MINUTE_MEASURES, TABLE_SCHEMAS

WIRE_KEYS = "tohlcvTqnVQB"
VALID_VALUES = [
    f"{T0}000",
    '"100"',
    '"104"',
    '"99"',
    '"102"',
    '"10"',
    "1",
    '"1010"',
    "5",
    '"6"',
    '"606"',
    '"0"',
]
TOKENS = [
    *[
        "0",
        "-0",
        "-1",
        "-1500",
        "1.0",
        "1.5",
        "1e3",
        "1E-400",
        "1e999",
        "-1e999",
        "01",
        "+1",
        ".5",
        "1.",
        "0x10",
    ],
    *[
        str(2**63 - 1),
        str(-(2**63)),
        str(2**63),
        "9" * 60,
        "0.1234567890123456789012345",
    ],
    *[
        "null",
        "true",
        "false",
        "[]",
        "[1]",
        "{}",
        '{"a":1}',
        "NaN",
        "Infinity",
        "'1'",
        "",
    ],
    *[
        '"1"',
        '"+1.5e-3"',
        '"-.5"',
        '"5."',
        '"007"',
        '"1e999"',
        '"\\u0031"',
        '"NaN"',
        '"nan"',
        '"-NaN"',
        '"null"',
    ],
    *[
        '"Infinity"',
        '"inf"',
        '""',
        '" 1"',
        '"1 "',
        '"1\\n"',
        '"1 2"',
        '"1,5"',
        '"1d"',
        '"0x1p3"',
        '"1e"',
        '"."',
        '"１"',
    ],
    *[
        '"kline"',
        '"error"',
        '"KLINE"',
        '"true"',
        '"AUSDT"',
        '"a\tb"',
        '"\\u031"',
        '"a\t',
        '"1\\5',
    ],
]


def build_row_payload(values):
    return f"[{','.join(values)}]"


def build_message_payload(
    values=VALID_VALUES,
    keys=WIRE_KEYS,
    e='"kline"',
    s='"AAAUSDT"',
    sent="7",
    final="true",
):
    """Build a message in the feed's canonical format, so that its variations exercise both parsing paths."""
    fields = dict(zip(WIRE_KEYS, values), i='"1m"', x=final)
    bar_json = ",".join(
        f'"{key}":{fields[key]}' for key in "tTiohlcvqnVQBx" if key in keys + "ix"
    )
    return f'{{"stream":"aaausdt@kline_1m","data":{{"e":{e},"E":{sent},"s":{s},"k":{{{bar_json}}}}}}}'


def replace_token(index, token):
    return [*VALID_VALUES[:index], token, *VALID_VALUES[index + 1 :]]


def generate_corrupt_payloads(payload):
    rng = random.Random(0)
    yield from (
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        "<html>",
        f"[{payload}]",
        f" \n{payload}\t\r\n",
    )
    yield from (
        payload + suffix
        for suffix in (
            "x",
            "]",
            "}",
            "]}",
            ",",
            " 1",
            payload,
            "," + payload,
            '],"x":[1',
        )
    )
    yield from (payload[:length] for length in range(len(payload)))
    yield from (payload[:pos] + payload[pos + 1 :] for pos in range(len(payload)))
    yield from (
        payload[:pos] + rng.choice('{}[]",: \\-.e0') + payload[pos:]
        for pos in 3 * list(range(len(payload)))
    )


def try_parse_json(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def is_long(value):
    return type(value) is int and -(2**63) <= value < 2**63


def parse_bar(values):
    """Return the timestamp and measures, or None if the twelve values cannot be parsed as a bar."""
    measures = [values[index] for index in (1, 2, 3, 4, 5, 7, 8, 9, 10)]
    decimal_pattern = re.compile(r"NaN|[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
    if not is_long(values[0]) or not all(
        value is None
        or type(value) in (int, float)
        or type(value) is str
        and decimal_pattern.fullmatch(value)
        for value in measures
    ):
        return None
    numbers = (math.nan if value is None else float(value) for value in measures)
    return values[0] // 1000, *(
        number if math.isfinite(number) else None for number in numbers
    )


def expected_message(payload):
    data = (
        document.get("data")
        if isinstance(document := try_parse_json(payload), dict)
        else None
    )
    if not isinstance(data, dict) or not isinstance(data.get("e"), str):
        return "unreadable", None
    if data["e"] != "kline":
        return "error" if data["e"] == "error" else "other", None
    fields = data.get("k")
    if (
        isinstance(data.get("s"), str)
        and isinstance(fields, dict)
        and set(WIRE_KEYS) <= set(fields)
    ):
        if bar := parse_bar([fields[key] for key in WIRE_KEYS]):
            return "bar", (
                data["s"],
                data["E"] if is_long(data.get("E")) else None,
                fields.get("x") is True,
                *bar,
            )
    return "unreadable", None


def live(spark, payloads, runs=1):
    rows = [
        (seq, seq % runs, "spot", None, 0, payload)
        for seq, payload in enumerate(payloads)
    ]
    return parse_live(spark.createDataFrame(rows, TABLE_SCHEMAS["live_messages"]))


def history(spark, payloads):
    rows = [
        (seq, 0, 0, "spot", "AAAUSDT", payload) for seq, payload in enumerate(payloads)
    ]
    return parse_history(spark.createDataFrame(rows, TABLE_SCHEMAS["history_rows"]))


def test_both_wire_formats_decode_to_same_minute_bar(spark):
    expected = [
        ("AAAUSDT", T0, 100.0, 104.0, 99.0, 102.0, 10.0, 1010.0, 5.0, 6.0, 606.0)
    ]
    for parsed_df in (
        history(spark, [build_row_payload(VALID_VALUES)]),
        live(spark, [build_message_payload()]),
    ):
        assert_same_rows(
            filter_bars(parsed_df).select("symbol", "timestamp", *MINUTE_MEASURES),
            expected,
        )


def test_history_row_parsing_matches_reference_parser(spark):
    payloads = [
        build_row_payload(replace_token(index, token))
        for index in range(12)
        for token in TOKENS
    ]
    payloads += [
        build_row_payload(VALID_VALUES[:-1]),
        build_row_payload([*VALID_VALUES, "1"]),
        *generate_corrupt_payloads(build_row_payload(VALID_VALUES)),
    ]
    parsed_rows = history(spark, payloads).collect()
    assert len(parsed_rows) == len(payloads)
    for row in parsed_rows:
        values = try_parse_json(payloads[row.seq])
        expected = (
            parse_bar(values)
            if isinstance(values, list) and len(values) == 12
            else None
        )
        actual = (
            tuple(row[name] for name in ("timestamp", *MINUTE_MEASURES))
            if row.kind == "bar"
            else None
        )
        assert actual == expected, payloads[row.seq]


def test_live_message_classification_and_parsing_match_reference_parser(spark):
    payloads = [
        build_message_payload(replace_token(index, token))
        for index in range(12)
        for token in TOKENS
    ]
    payloads += [
        build_message_payload(**{field: token})
        for field in ("e", "s", "sent", "final")
        for token in TOKENS
    ]
    payloads += [
        build_message_payload(keys=WIRE_KEYS.replace(key, "")) for key in WIRE_KEYS
    ]
    payloads += [f'{{"data":{token}}}' for token in TOKENS]
    payloads += [
        f'{{"data":{{"k":{token},"e":"{event}","s":"A"}}}}'
        for token in TOKENS
        for event in ("kline", "x")
    ]
    payloads += [
        '{"e":"error"}',
        json.dumps(json.loads(build_message_payload()), indent=2, sort_keys=True),
    ]
    payloads += [
        *generate_corrupt_payloads(build_message_payload()),
        *generate_corrupt_payloads(build_message_payload(sent='"soon"')),
        *generate_corrupt_payloads('{"data":{"e":"error"}}'),
    ]
    parsed_rows = live(spark, payloads).collect()
    assert len(parsed_rows) == len(payloads)
    for row in parsed_rows:
        bar = (
            row.symbol,
            row.sent_ms,
            bool(row.is_final),
            *(row[name] for name in ("timestamp", *MINUTE_MEASURES)),
        )
        assert (row.kind, bar if row.kind == "bar" else None) == expected_message(
            payloads[row.seq]
        ), payloads[row.seq]


def test_rejects_include_full_payload_and_reason(spark):
    payloads = [
        build_message_payload(),
        '{"data":{"e":"trade"}}',
        '{"data":{"e":"error"}}',
        None,
        "<html>" + "é\n" * 40_000,
    ]
    rejects = sorted(extract_rejects(live(spark, payloads)).collect())
    assert [reject.kind for reject in rejects] == ["error", "unreadable", "unreadable"]
    assert [reject.payload for reject in rejects] == payloads[2:]
    assert all(reject.reason for reject in rejects)


def test_invalid_message_stops_only_its_own_run(spark):
    parsed_df = live(
        spark,
        [
            build_message_payload(),
            build_message_payload(),
            "{",
            build_message_payload(),
            build_message_payload(),
            build_message_payload(),
            '{"data":{"e":"error"}}',
        ],
        runs=2,
    )
    stops_df = run_stops(parsed_df)
    assert_same_rows(stops_df, [(0, 2, "unreadable")])
    assert_same_rows(
        filter_ingested_bars(parsed_df, stops_df).select("seq"),
        [(0,), (1,), (3,), (5,)],
    )
