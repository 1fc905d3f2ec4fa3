"""JVM-side parsing and validation of the two minute-bar wire formats.

Parsing dominates the cost of ingestion, and nearly every payload uses the same canonical layout. A single regex
validates and extracts that layout as a fast path, and only the remaining payloads fall back to ``from_json``.
That parser returns null for missing, malformed and null fields alike, and coerces any value to a string, so the
few payloads where the distinction matters get an additional check.

The private helpers return SQL expressions over a column named ``payload``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.functions.naming import QUOTE_ASSET
from wickmill.schemas import MINUTE_MEASURES

# The twelve bar fields in history row order, mapped to their keys in a live message.
WIRE_FIELDS = {
    "open_ms": "t",
    "op": "o",
    "hi": "h",
    "lo": "l",
    "cl": "c",
    "volume": "v",
    "close_ms": "T",
    "amount": "q",
    "trades": "n",
    "buy_volume": "V",
    "buy_amount": "Q",
    "unused": "B",
}

# Event types handled by the collector.
BAR_EVENT = "kline"
ERROR_EVENT = "error"

_UINT_PATTERN = "(?:0|[1-9][0-9]{0,17}+)"
_DECIMAL_PATTERN = r"[0-9]++(?:\.[0-9]++)?+"
_UNESCAPED_TEXT_PATTERN = r'[^"\\,\x00-\x1f]*+'

# Capture groups: open time and the nine measures.
_FAST_PATH_ROW_PATTERN = (
    rf'\[({_UINT_PATTERN}),"({_DECIMAL_PATTERN})","({_DECIMAL_PATTERN})","({_DECIMAL_PATTERN})","({_DECIMAL_PATTERN})","({_DECIMAL_PATTERN})",'
    rf'{_UINT_PATTERN},"({_DECIMAL_PATTERN})",({_UINT_PATTERN}),"({_DECIMAL_PATTERN})","({_DECIMAL_PATTERN})","{_DECIMAL_PATTERN}"\]'
)

# Capture groups: send time, symbol, open time, the nine measures and the is_final flag.
_FAST_PATH_MESSAGE_PATTERN = (
    rf'\{{"stream":"{_UNESCAPED_TEXT_PATTERN}","data":\{{"e":"{BAR_EVENT}","E":({_UINT_PATTERN}),"s":"({_UNESCAPED_TEXT_PATTERN})",'
    rf'"k":\{{"t":({_UINT_PATTERN}),"T":{_UINT_PATTERN},"i":"1m","o":"({_DECIMAL_PATTERN})","h":"({_DECIMAL_PATTERN})","l":"({_DECIMAL_PATTERN})",'
    rf'"c":"({_DECIMAL_PATTERN})","v":"({_DECIMAL_PATTERN})","q":"({_DECIMAL_PATTERN})","n":({_UINT_PATTERN}),"V":"({_DECIMAL_PATTERN})","Q":"({_DECIMAL_PATTERN})",'
    rf'"B":"{_DECIMAL_PATTERN}","x":(true|false)\}}\}}\}}'
)

_LEADING_INTEGER_PATTERN = r"\A\s*+\[\s*+(-?[0-9]++)\s*+,"

# A JSON number that overflows a double is parsed as the word Infinity, including the quotation marks.
_MEASURE_PATTERN = (
    rf'(?:[+-]?+{_DECIMAL_PATTERN}(?:[eE][+-]?+[0-9]++)?+|NaN|"-?Infinity")'
)

# True if each of the nine ``texts`` is null, a decimal number or NaN.
_ALL_NUMERIC_SQL = rf"array_join(texts, ' ', 'NaN') RLIKE r'\A{' '.join([_MEASURE_PATTERN] * len(MINUTE_MEASURES))}\z'"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _struct(**fields: str) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def _parse_strict_json(source_schema: str, target_schema: str) -> str:
    """Return SQL that parses the payload and renames its fields, or yields null unless it is exactly one JSON value.

    ``from_json`` ignores trailing content after the first value, so the payload is wrapped in an object that ends
    with a sentinel key. Trailing content then causes a syntax error, adds an entry, or keeps the parser from
    reaching the sentinel.
    """
    wrapped_payload = """concat('{"found":[', payload, '],"parsed_to_end":[]}')"""
    is_single_value = "cardinality(parsed) = 2 AND parsed.parsed_to_end IS NOT NULL AND array_size(parsed.found) = 1"
    return _let(
        "parsed",
        f"from_json({wrapped_payload}, 'map<string, array<{source_schema}>>', {_STRICT_JSON_OPTIONS})",
        f"if({is_single_value}, CAST(parsed.found[0] AS {target_schema}), NULL)",
    )


def _fallback_row_sql() -> str:
    measures_sql = ", ".join(
        f"get(elements, {list(WIRE_FIELDS).index(name)})" for name in MINUTE_MEASURES
    )
    open_ms = "try_cast(get(elements, 0) AS long)"
    error_sql = f"""CASE
        WHEN payload IS NULL THEN 'the payload is null'
        WHEN elements IS NULL THEN 'the payload is not a JSON array'
        WHEN array_size(elements) != {len(WIRE_FIELDS)} THEN 'the array does not have {len(WIRE_FIELDS)} elements'
        WHEN {open_ms} IS NULL OR NOT payload RLIKE r'{_LEADING_INTEGER_PATTERN}' THEN 'the open time is not a 64-bit integer'
        WHEN NOT {_ALL_NUMERIC_SQL} THEN 'a measure is not a number' END"""
    result = _struct(fault=error_sql, open_ms=open_ms, measures="texts")
    return _let(
        "elements",
        _parse_strict_json("array<string>", "array<string>"),
        _let("texts", f"array({measures_sql})", result),
    )


def _envelope_schema(
    event: str,
    sent_ms: str,
    symbol: str,
    bar: str,
    bar_fields: Iterable[str],
    is_final: str,
) -> str:
    open_time, *string_fields = bar_fields
    string_fields_ddl = ", ".join(f"{name}: string" for name in string_fields)
    return (
        f"struct<data: struct<{event}: string, {sent_ms}: long, {symbol}: string, "
        f"{bar}: struct<{open_time}: long, {string_fields_ddl}, {is_final}: boolean>>>"
    )


def _is_string(key: str) -> str:
    """Return a SQL predicate that checks whether ``data.<key>`` in the message is a JSON string."""
    return f"schema_of_variant(from_json(payload, 'data struct<{key}: variant>').data.{key}) <=> 'STRING'"


def _fallback_message_sql() -> str:
    measures_sql = ", ".join(f"data.bar.{name}" for name in MINUTE_MEASURES)
    fields = ("sent_ms", "bar.is_final", *(f"bar.{name}" for name in WIRE_FIELDS))
    has_null = " OR ".join(f"data.{field} IS NULL" for field in fields)
    required_keys = ", ".join(f"'{key}'" for key in WIRE_FIELDS.values())
    missing_keys = f"array_except(array({required_keys}), json_object_keys(get_json_object(payload, '$.data.k')))"
    error_sql = f"""CASE
        WHEN payload IS NULL THEN 'the payload is null'
        WHEN data.event IS NULL THEN 'the payload is not a JSON object with an event type'
        WHEN data.event != '{BAR_EVENT}' THEN if({_is_string("e")}, NULL, 'the event type is not a string')
        WHEN data.symbol IS NULL OR NOT (endswith(data.symbol, '{QUOTE_ASSET}') OR {_is_string("s")})
            THEN 'the symbol is not a string'
        WHEN data.bar.open_ms IS NULL THEN 'the open time is not a 64-bit integer'
        WHEN ({has_null}) AND NOT array_size({missing_keys}) <=> 0 THEN 'a key of the bar is missing or malformed'
        WHEN NOT {_ALL_NUMERIC_SQL} THEN 'a measure is not a number' END"""
    result = _struct(
        fault=error_sql,
        event="data.event",
        sent_ms="data.sent_ms",
        symbol="data.symbol",
        open_ms="data.bar.open_ms",
        measures="texts",
        is_final="data.bar.is_final",
    )
    # Rename the wire keys: some differ only in case (t and T), but column names are case-insensitive.
    message = _parse_strict_json(
        _envelope_schema("e", "E", "s", "k", WIRE_FIELDS.values(), "x"),
        _envelope_schema("event", "sent_ms", "symbol", "bar", WIRE_FIELDS, "is_final"),
    )
    return _let(
        "data", f"{message}.data", _let("texts", f"array({measures_sql})", result)
    )


def _decode(
    df: DataFrame,
    pattern: str,
    first_measure_index: int,
    fallback_sql: str,
    **group_exprs: str,
) -> DataFrame:
    """Add columns from ``group_exprs`` where the payload matches ``pattern``, else from the ``fallback_sql`` struct.

    Fast-path payloads are parsed in generated code and then set to null. The rest are parsed inside a single-row
    generator, which blocks predicate pushdown so that downstream filters do not repeat the parsing.
    """
    group_refs = ",".join(
        f"${group}" for group in range(1, pattern.count("(") - pattern.count("(?:") + 1)
    )
    groups_sql = rf"split(regexp_replace(payload, r'\A(?:{pattern}\z|(?s:.*+))', '{group_refs}'), ',')"
    column_exprs = {
        name: (expr, f"_other.{name}") for name, expr in group_exprs.items()
    }
    for index, name in enumerate(MINUTE_MEASURES):
        string_exprs = (
            f"_groups[{first_measure_index + index}]",
            f"get(_other.measures, {index})",
        )
        column_exprs[name] = tuple(
            f"try_cast({expr} AS double)" for expr in string_exprs
        )
    is_fast_path = "_groups[0] != ''"
    fast_path_cols = {
        name: F.expr(f"if({is_fast_path}, {expr}, NULL)")
        for name, (expr, _) in column_exprs.items()
    }
    merged_cols = {
        name: F.expr(f"if(_is_usual, {name}, {expr})")
        for name, (_, expr) in column_exprs.items()
    }
    return (
        df.withColumn("_groups", F.expr(groups_sql))
        .withColumns(
            {
                **fast_path_cols,
                "_is_usual": F.expr(is_fast_path),
                "payload": F.expr(f"if({is_fast_path}, NULL, payload)"),
            }
        )
        .selectExpr(
            "*", f"explode(array(if(_is_usual, NULL, {fallback_sql}))) AS _other"
        )
        .withColumns({**merged_cols, "fault": F.col("_other.fault")})
        .drop("_groups", "_is_usual", "_other")
    )


def decode_rows(df: DataFrame) -> DataFrame:
    """Parse history payloads into ``open_ms``, the nine measures and ``fault`` (the parse error, if any)."""
    return _decode(
        df, _FAST_PATH_ROW_PATTERN, 1, _fallback_row_sql(), open_ms="bigint(_groups[0])"
    )


def decode_messages(df: DataFrame) -> DataFrame:
    """Parse live payloads into the ``decode_rows`` columns plus ``event``, ``sent_ms``, ``symbol`` and ``is_final``."""
    return _decode(
        df,
        _FAST_PATH_MESSAGE_PATTERN,
        3,
        _fallback_message_sql(),
        event=f"'{BAR_EVENT}'",
        sent_ms="bigint(_groups[0])",
        symbol="_groups[1]",
        open_ms="bigint(_groups[2])",
        is_final="_groups[12] = 'true'",
    )


def leading_integer() -> Column:
    """Extract the leading integer of a history payload, or null if there is none."""
    return F.regexp_extract("payload", _LEADING_INTEGER_PATTERN, 1).try_cast("long")
