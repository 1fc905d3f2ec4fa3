"""Detect credentials in texts, including under nested URL, Unicode, base64 and compression layers.

A worklist starts with the raw text. Each layer is scanned, then decoded into further layers, until no new ones
appear. A layer is skipped if one with the same content and origin was already seen at the same or a shallower
depth, which breaks cycles and avoids duplicate work for decoders that commute. Every finding is mapped back through
the layers to its code points in the original text.

The traversal is depth-first, so only the layers on the current path are held, and large ones are spilled to disk.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.llm.automaton import utf8_start_mask
from wickmill.llm.buffers import (
    ByteBuffer,
    PrefilteredPattern,
    char_run_pattern,
    windows,
)
from wickmill.llm.documents import text_bytes
from wickmill.llm.layers import DECOMPRESSORS, DecodeBudget, Span, DecodedData, unwrap

DECODING_BUDGET = 1 << 30
OPAQUE = "opaque"
_BUDGET_PER_BYTE = 16
# Mapping a span back through one layer takes about as long as scanning this many bytes.
_BYTES_PER_STEP_BACK = 256
_REMEMBERED_LAYERS = 1 << 17


class Detector(NamedTuple):
    """Reports capture ``group`` of each leftmost, non-overlapping match if it has at least ``min_length`` bytes."""

    search: PrefilteredPattern
    group: int
    min_length: int


_ASSIGNMENT = re.compile(
    rb"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
DETECTORS = {
    "assign": Detector(
        PrefilteredPattern(
            _ASSIGNMENT,
            re.compile(rb"passw|secret|token|api"),
            bytes(range(256)).lower(),
        ),
        2,
        8,
    ),
    "access": Detector(
        PrefilteredPattern(re.compile(rb"AKIA[A-Z0-9]+"), re.compile(rb"AKIA")), 0, 16
    ),
    "hex": Detector(char_run_pattern(rb"[0-9a-f]", 32, rb"[0-9a-f]+"), 0, 32),
}
KINDS = (*DETECTORS, OPAQUE)


class Finding(NamedTuple):
    """A detected secret. ``layers`` lists its encodings, outermost first (``base64>gzip``), or is empty if none."""

    kind: str
    start: int
    end: int
    layers: str


class _Layer(NamedTuple):
    """A decoded layer, whose ``origin`` is its span in the original text.

    ``is_blurred`` is set under compression, where offsets are lost and every span maps to the whole ``origin``.
    """

    content: DecodedData
    origin: Span
    is_blurred: bool
    inner: Iterator[DecodedData]


def _to_text_span(stack: list[_Layer], start: int, end: int) -> Span:
    """Map a span of the innermost layer back to the original text."""
    for depth in reversed(range(1, len(stack))):
        layer = stack[depth]
        if layer.is_blurred or end - start == len(layer.content.data):
            return layer.origin
        start, end = layer.content.source(start, end)
    return start, end


def _encoding_path(stack: list[_Layer]) -> str:
    return ">".join(layer.content.encoding for layer in stack[1:])


def _run_detectors(stack: list[_Layer], with_names: bool) -> Iterator[Finding]:
    for kind, (pattern, group, min_length) in DETECTORS.items():
        for match in pattern.matches(stack[-1].content.data):
            if match.end(group) - match.start(group) >= min_length:
                yield Finding(
                    kind,
                    *_to_text_span(stack, *match.span(0 if with_names else group)),
                    _encoding_path(stack)
                )
                if stack[-1].is_blurred:
                    break


def _digest(data: ByteBuffer) -> bytes:
    hasher = xxhash.xxh3_128()
    for chunk in windows(data, 0, len(data)):
        hasher.update(chunk)
    return hasher.digest()


def _scan_layers(text: bytes, budget: float, with_names: bool) -> Iterator[Finding]:
    """Yield the findings in all layers, as byte offsets into the text.

    Each outermost layer adds to the budget, so a decompression bomb cannot starve its siblings.
    """
    decode_budget = DecodeBudget(budget)
    seen_depths = {}
    root = DecodedData("", text, lambda *span: span)
    stack = [
        _Layer(root, (0, len(text)), False, iter(unwrap(text, True, DecodeBudget())))
    ]
    yield from _run_detectors(stack, with_names)
    while stack:
        content = next(stack[-1].inner, None)
        if content is None:
            stack.pop()
            continue
        if len(stack) == 1:
            decode_budget.left = max(decode_budget.left, 0) + _BUDGET_PER_BYTE * len(
                content.data
            )
        decode_budget.left -= _BYTES_PER_STEP_BACK * (len(stack) - 1)
        if len(content.data):
            origin = _to_text_span(stack, *content.source(0, len(content.data)))
            layer_key = origin, _digest(content.data)
            if len(stack) < seen_depths.get(layer_key, math.inf):
                seen_depths = (
                    seen_depths if len(seen_depths) < _REMEMBERED_LAYERS else {}
                )
                seen_depths[layer_key] = len(stack)
                under_compression = (
                    stack[-1].is_blurred or content.encoding in DECOMPRESSORS
                )
                stack.append(
                    _Layer(
                        content,
                        origin,
                        under_compression,
                        iter(unwrap(content.data, False, decode_budget)),
                    )
                )
                yield from _run_detectors(stack, with_names)
        if decode_budget.left < 0:
            yield Finding(OPAQUE, *stack[1].origin, _encoding_path(stack))
            del stack[1:]


def _distinct_findings(
    text: bytes, budget: float, with_names: bool = False
) -> list[Finding]:
    """Return sorted findings, deduplicated by kind and span, keeping the one with the fewest encoding layers."""
    shallowest = {}
    for finding in _scan_layers(text, budget, with_names):
        key = finding.start, KINDS.index(finding.kind), finding.end
        candidates = shallowest.get(key, finding), finding
        shallowest[key] = min(
            candidates,
            key=lambda candidate: candidate.layers.count(">") + bool(candidate.layers),
        )
    return [shallowest[key] for key in sorted(shallowest)]


def scan(
    text: bytes, budget: float = DECODING_BUDGET, with_names: bool = False
) -> list[Finding]:
    """Return the distinct findings in a UTF-8 text, in code points, sorted by start, kind (as in ``KINDS``) and end."""
    findings = _distinct_findings(text, budget, with_names)
    if not findings or text.isascii():
        return findings
    char_counts = np.cumsum(
        utf8_start_mask(np.frombuffer(text, np.uint8)), dtype=np.int32
    )
    return [
        finding._replace(
            start=int(char_counts[finding.start]) - 1,
            end=int(char_counts[finding.end - 1]),
        )
        for finding in findings
    ]


def _findings_column(text: Column, budget: float, with_names: bool) -> Column:
    finding_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "layers": pa.string(),
        }
    )

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, layers: string>>")
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan(value.as_py(), budget, with_names) for value in texts],
            pa.list_(finding_type),
        )

    return scan_udf(text)


def find_secrets(
    docs: DataFrame, budget: float = DECODING_BUDGET, with_names: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start``, exclusive ``end`` and ``layers``.

    Rows are scanned independently, without a shuffle. Null and empty texts have no findings. Memory use does not
    depend on layer size, but time and spill space do, and a kilobyte of nested bzip2 can expand to petabytes. Decoding
    is therefore limited per text to ``budget`` bytes, which may be infinite, plus 16 times the size of the outermost
    layers. Everything within the limit is scanned, and an encoded span that exceeds it is also reported in full as
    a finding of kind ``opaque``.

    For an assignment such as ``token = value``, the span covers the value, or starts at the name if ``with_names``.
    """
    return docs.withColumn(
        "secrets", _findings_column(text_bytes(), budget, with_names)
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", budget: float = DECODING_BUDGET
) -> DataFrame:
    """Replace each contiguous span of ``text`` covered by findings with ``mask``. Null texts stay null."""

    def redact(text: bytes) -> bytes:
        clean_parts, cursor = [], 0
        for finding in _distinct_findings(text, budget):
            if finding.start > cursor or not clean_parts:
                clean_parts.append(text[cursor : finding.start])
            cursor = max(cursor, finding.end)
        return mask.encode().join([*clean_parts, text[cursor:]])

    @F.arrow_udf("binary")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array([redact(value.as_py()) for value in texts], pa.binary())

    return docs.withColumn(
        "text",
        F.when(F.col("text").isNotNull(), redact_udf(text_bytes()).cast("string")),
    )
