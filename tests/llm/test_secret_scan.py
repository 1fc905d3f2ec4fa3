"""Test secret scanning. All credentials in this file are fake."""

import base64
import bz2
import gzip
import json
import lzma
import random
import re
import zlib
from contextlib import suppress
from urllib.parse import quote, quote_plus, unquote_to_bytes

import pytest
import zstandard

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    create_text_df,
    edge_case_rows,
    random_text,
    read_rows,
    sha256,
    with_conflicting_columns,
    run_with_peak_memory_mb,
    write_corpus,
)
from wickmill.llm import buffers, layers, queries, secret_scan
from wickmill.llm.layers import DecodedData
from wickmill.llm.secret_scan import Finding, scan

SECRET = b"password=not-a-real-one"
REFERENCE_DETECTORS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def deflate(data):
    return zlib.compress(data, wbits=-zlib.MAX_WBITS)


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), detector_index, f"{kind}:{match.start()}:{match.end()}")
        for detector_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_DETECTORS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    joined_spans = ",".join(span[2] for span in spans)
    return (
        doc_id,
        *(
            sum(span[1] == detector_index for span in spans)
            for detector_index in range(3)
        ),
        sha256(joined_spans),
        joined_spans,
        0,
    )


def test_report_matches_regex_reference(spark, recorded):
    expected = [reference_report(*row) for row in read_rows(recorded)]
    assert any(row[5] for row in expected)
    assert to_multiset(queries.secret_spans(spark, recorded)) == to_multiset(expected)


def test_report_handles_min_lengths_casing_overlaps_and_edge_case_rows(spark, tmp_path):
    texts = [
        f"🙂é \"Api_Key\" = '{'ab' * 16}' secret:AKIA{'X' * 12} AKIA{'X' * 11} {'0' * 31}",
        "token: token: abcdefghi passwd=1234567 PASSWD=12345678",
        "ſecret=abcdefghi toKen=abcdefghi token=\tabcdefghi",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    report_df = queries.secret_spans(spark, write_corpus(tmp_path, documents=rows))
    assert to_multiset(report_df) == to_multiset(reference_report(*row) for row in rows)


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    rows = [
        (1, f"é token = '{'a' * 32}'"),
        (2, "password = 1234567"),
        (3, f"{'0' * 31}api_key=12345678"),
    ]
    spans_with_name = "assign:2:43,hex:11:43"
    overlapping_spans = "hex:0:32,assign:31:47"
    assert to_multiset(
        queries.secret_spans(spark, write_corpus(tmp_path, documents=rows))
    ) == to_multiset(
        [
            (1, 1, 0, 1, sha256(spans_with_name), spans_with_name, 0),
            (2, 0, 0, 0, sha256(""), "", 0),
            (3, 1, 0, 1, sha256(overlapping_spans), overlapping_spans, 0),
        ]
    )


def test_with_names_covers_encoded_names_and_reports_plain_assignment_once():
    text = SECRET + b" token%3Dnot-a-real-one"
    assert scan(text, with_names=True) == [
        Finding("assign", 0, 23, ""),
        Finding("assign", 24, 46, "url"),
    ]


@pytest.mark.parametrize(
    ("before", "carrier", "layers"),
    [
        ("é ?password%3D", "not%2Da-real%2Done", "url"),
        ("a=1&password+%3D+%22", "not-a-real-one", "form"),
        ("password%253D", "not-a-real-one", "url>url"),
        ("\\u0070assword\\x3d", "\\u006eot-a-real-on&#101;", "unicode"),
        ('{\\"token\\": \\"', "not-a-real-one", "unicode"),
        ("ｔｏ\u200bｋｅｎ＝", "ｎot-a-real-onｅ", "unicode"),
        ("password\\\\u003d", "not-a-real-one", "unicode>unicode"),
        ("\0".join("token=") + "\0", "\0".join("12345678"), "utf16"),
        ("pass%5Cu0077ord=", "not-a-real-one", "url>unicode"),
        ("🙂 a/path/cGFzc3dvcmQ9", "bm90LWEtcmVhbC1vbmU", "base64"),
    ],
)
def test_spans_map_back_to_encoded_source_offsets(before, carrier, layers):
    assert scan(f"first line\n{before}{carrier} end".encode()) == [
        Finding("assign", 11 + len(before), 11 + len(before + carrier), layers)
    ]


@pytest.mark.parametrize(
    ("name", "compress"),
    [
        ("gzip", gzip.compress),
        ("zlib", zlib.compress),
        ("deflate", deflate),
        ("bzip2", bz2.compress),
        ("xz", lzma.compress),
        ("zstd", zstandard.compress),
    ],
)
def test_nested_compression(name, compress):
    blob = quote(
        base64.b64encode(
            compress(b"-" * 9 + b" " * 300 + base64.urlsafe_b64encode(SECRET))
        ),
        safe="",
    )
    findings = [
        finding
        for finding in scan(f"data {blob} end".encode())
        if f"base64>{name}>base64" in finding.layers
    ]
    assert any(
        finding.start == 5 and len(blob) - 2 < finding.end <= 5 + len(blob)
        for finding in findings
    )


def test_finds_each_occurrence_of_line_wrapped_base64():
    blob = base64.encodebytes(b"." * 44 + b" " + SECRET)
    first, second = scan(blob + b" " + blob)
    assert (
        b"\n" in blob[first.start : first.end]
        and second.start == first.start + len(blob) + 1
    )


def test_line_wrapped_base64_with_escaped_line_breaks():
    text = json.dumps(
        base64.encodebytes(b"." * 52 + b" " + SECRET).decode().replace("\n", "\r\n")
    ).encode()
    assert [(finding.kind, finding.layers) for finding in scan(text)] == [
        ("assign", "unicode>base64")
    ]


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-le", "utf-16-be"])
def test_base64_encoded_utf16(encoding):
    utf16_bytes = f"é 東京 {SECRET.decode()}".encode(encoding)
    [finding] = scan(base64.b64encode(utf16_bytes))
    start = utf16_bytes.index(b"n\0o\0t")
    end = utf16_bytes.rindex(b"e") + 1
    assert finding == Finding(
        "assign", 4 * start // 3, -(-4 * end // 3), "base64>utf16"
    )


@pytest.mark.parametrize(
    ("name", "codec"), [("gzip", gzip), ("zlib", zlib), ("bzip2", bz2), ("xz", lzma)]
)
def test_finds_secret_despite_corrupt_or_truncated_trailer(name, codec):
    # The trailer is truncated or corrupted on purpose.
    compressed = codec.compress(b" " * 300 + SECRET + b" " * 300)
    for stream in (
        compressed[:-3],
        compressed[:-3] + bytes(value ^ 0xFF for value in compressed[-3:]),
    ):
        assert f"base64>{name}" in [
            finding.layers for finding in scan(base64.b64encode(stream))
        ]


def test_random_bytes_after_compression_header_produce_no_findings():
    rng = random.Random(0)
    headers = [
        compress(b"a")[:10]
        for compress in (gzip.compress, zlib.compress, bz2.compress, zstandard.compress)
    ]
    for header in 100 * [*headers, lzma.compress(b"a")[:24]]:
        assert scan(base64.b64encode(header + rng.randbytes(rng.randrange(2000)))) == []


def test_nesting_has_no_depth_limit():
    [finding] = scan(b"password&" + b"amp;" * 1500 + b"equals;not-a-real-one")
    assert finding.layers.count("unicode") == 1501


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    monkeypatch.setattr(
        secret_scan,
        "unwrap",
        lambda data, *_: [DecodedData("mirror", data[::-1], lambda *_: (0, 23))],
    )
    assert scan(SECRET[::-1]) == [Finding("assign", 0, 23, "mirror")]


def test_decompression_bomb_is_reported_without_hiding_adjacent_secrets():
    bomb = base64.b64encode(gzip.compress(bytes(1 << 22)))
    findings = scan(
        bomb + b" " + base64.b64encode(SECRET) + b" " + SECRET, budget=1 << 20
    )
    assert [f"{finding.kind} {finding.layers}" for finding in findings] == [
        "opaque base64>gzip",
        "assign base64",
        "assign ",
    ]


ENCODERS = [
    lambda data: quote(data, safe="").encode(),
    lambda data: quote_plus(data).encode(),
    lambda data: re.sub(rb"[=aA/\\]", lambda match: b"\\u%04x" % match[0][0], data),
    *(
        lambda data, compress=compress: base64.b64encode(compress(data))
        for compress in (
            bytes,
            gzip.compress,
            zlib.compress,
            deflate,
            bz2.compress,
            lzma.compress,
        )
    ),
]
DECODERS = [
    unquote_to_bytes,
    lambda data: unquote_to_bytes(data.replace(b"+", b" ")),
    lambda data: re.sub(
        rb"\\u00([0-9a-f]{2})", lambda match: bytes.fromhex(match[1].decode()), data
    ),
    lambda data: base64.b64decode(data, validate=True),
    lambda data: zlib.decompress(data, -zlib.MAX_WBITS),
    *(codec.decompress for codec in (gzip, zlib, bz2, lzma)),
]


def brute_force_secrets(data, seen):
    """Return the (kind, value) pairs found by recursively applying every decoder to the data and each of its words."""
    if data in seen:
        return set()
    seen.add(data)
    matches = (
        (detector, match)
        for detector in REFERENCE_DETECTORS
        for match in re.finditer(detector[1], data.decode("latin-1"))
    )
    secrets = {
        (kind, match[group])
        for (kind, _, group, min_length), match in matches
        if len(match[group]) >= min_length
    }
    for part in {data, *data.split()}:
        for decode in DECODERS:
            with suppress(ValueError, OSError, EOFError, zlib.error, lzma.LZMAError):
                secrets |= brute_force_secrets(decode(part), seen)
    return secrets


def nested(seed):
    rng = random.Random(seed)
    key = rng.randbytes(16).hex().encode()
    data = rng.choice(
        [
            b'password = "not-a-real-one"',
            b"AKIA" + key[:16].upper(),
            key,
            b"nothing = here",
        ]
    )
    for _ in range(rng.randint(1, 5)):
        data = b"%b %b end" % (
            random_text(seed, rng.randrange(9)).encode(),
            rng.choice(ENCODERS)(b"it: " + data),
        )
    return data


def test_random_nested_encodings_match_brute_force():
    for text in map(nested, range(300)):
        expected, findings, masked = (
            brute_force_secrets(text, set()),
            scan(text),
            list(text.decode()),
        )
        assert {finding.kind for finding in findings} == {
            kind for kind, _ in expected
        }, text
        for finding in findings:
            masked[finding.start : finding.end] = "!" * (finding.end - finding.start)
        assert brute_force_secrets("".join(masked).encode(), set()).isdisjoint(
            expected
        ), text


def test_findings_are_independent_of_window_size_slice_size_and_spilling(monkeypatch):
    texts = [
        b"\n".join(map(nested, range(seed, seed + 3))) for seed in range(0, 120, 3)
    ]
    expected = list(map(scan, texts))
    monkeypatch.setattr(buffers, "WINDOW", 8)
    monkeypatch.setattr(buffers, "_IN_MEMORY", 40)
    monkeypatch.setattr(layers, "_SLICE", 5)
    assert list(map(scan, texts)) == expected


@pytest.mark.parametrize(("filler", "megabytes"), [(b"some words. ", 64), (b"%20", 30)])
def test_scans_both_ends_of_large_layer_with_bounded_memory(filler, megabytes):
    compressor = zstandard.ZstdCompressor().compressobj()
    block = filler * ((1 << 20) // len(filler))
    stream = b"".join(
        map(
            compressor.compress,
            [SECRET + b" ", *megabytes * [block], b" AK%49A" + b"X" * 12],
        )
    )
    findings, peak_mb = run_with_peak_memory_mb(
        scan, base64.b64encode(stream + compressor.flush())
    )
    zstd_findings = [
        (finding.kind, finding.layers)
        for finding in findings
        if "zstd" in finding.layers
    ]
    assert (
        zstd_findings == [("assign", "base64>zstd"), ("access", "base64>zstd>url")]
        and peak_mb < 120
    )


def test_redaction_preserves_surrounding_text_and_other_columns(spark):
    rows = [
        (1, f"é token={'a' * 32} and password%3Dnot-a-real-one!"),
        (2, "f" * 32),
        (None, None),
        (3, ""),
    ]
    redacted_df = secret_scan.redact_secrets(
        with_conflicting_columns(create_text_df(spark, rows)), "*"
    )
    assert to_multiset(redacted_df) == to_multiset(
        row + CONFLICTING_COLUMNS
        for row in [(1, "é token=* and password%3D*!"), (2, "*"), *rows[2:]]
    )
