"""Decoders that remove one layer of encoding or compression and map decoded spans back to source offsets.

All decoders stream in chunks, so neither a decoded layer nor its offset map has to fit in memory.
"""

import base64
import bz2
import html
import lzma
import math
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import accumulate
from typing import NamedTuple

import zstandard

from wickmill.llm.buffers import (
    WINDOW,
    ByteBuffer,
    PrefilteredPattern,
    concat_to_buffer,
    copied,
    char_run_pattern,
    windows,
)

Span = tuple[int, int]


class DecodedData(NamedTuple):
    """Decoded ``data`` with a ``source`` function that maps a decoded span to its span in the encoded input."""

    encoding: str
    data: ByteBuffer
    source: Callable[[int, int], Span]


class DecodeBudget:
    """Tracks how many more bytes may be decoded. A layer may exceed the budget by one chunk and is then truncated."""

    def __init__(self, max_bytes: float = math.inf):
        self.left = max_bytes

    def collect(self, chunks: Iterable[bytes]) -> ByteBuffer:
        def take_until_exhausted() -> Iterator[bytes]:
            for chunk in chunks:
                self.left -= len(chunk)
                yield chunk
                if self.left < 0:
                    return

        return concat_to_buffer(take_until_exhausted())


_PERCENT = re.compile(rb"(%[0-9A-Fa-f]{2})")
_PERCENT_OR_PLUS = re.compile(rb"(%[0-9A-Fa-f]{2}|\+)")
# A plus sign indicates a form-encoded space only next to a percent escape or on both sides of a separator.
_FORM = re.compile(rb"\+(?:%[0-9A-Fa-f]{2}|[:=]\+)|%[0-9A-Fa-f]{2}\+")
_UNICODE = re.compile(
    rb"""( \\(?:x[0-9A-Fa-f]{2} | u[0-9A-Fa-f]{4} | U000[0-9A-Fa-f]{5} | u\{[0-9A-Fa-f]{1,5}\} | ["'/\\nr])
         | &(?:\#[0-9]{1,7} | \#[xX][0-9A-Fa-f]{1,6} | amp | quot | apos | equals | colon);
         | \xef[\xbc\xbd][\x80-\xbf]  # full-width forms
         | \xe2\x80[\x8b-\x8d] | \xe2\x81\xa0 | \xef\xbb\xbf | \xc2\xad  # invisible characters
         )""",
    re.VERBOSE,
)
_ESCAPED_BREAKS = {b"n": b"\n", b"r": b"\r"}
_LONGEST_ESCAPE = 16
_SLICE = 16 << 10
_FEW_PARTS = 100
_SHORTEST_SECRET = len("token=12345678")
# ASCII text encoded as UTF-16. In either byte order, adjacent characters are separated by a null byte.
_UTF16 = PrefilteredPattern(
    re.compile(rb"[\t\n\r -~](?:\x00[\t\n\r -~])++"),
    re.compile(b"\0".join([b"a"] * _SHORTEST_SECRET)),
    re.sub(rb"[\t\n\r -~]", b"a", bytes(range(256))),
)
# The shortest secret takes 19 base64 characters. Lines of 60 or more continue past a line break, as in MIME and PEM.
_BASE64 = char_run_pattern(
    rb"[\w+/-]", 19, rb"[\w+/-]++(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+"
)
_LINE_BREAK = re.compile(rb"(\r?\n)")
# Magic bytes of each compression format.
_COMPRESSED = PrefilteredPattern(
    re.compile(
        rb"\x1f(?P<gzip>\x8b\x08)|\x78(?P<zlib>[\x01\x5e\x9c\xda])|B(?P<bzip2>Zh[1-9]1AY&SY)"
        rb"|\xfd(?P<xz>7zXZ\x00)|\x28(?P<zstd>\xb5\x2f\xfd)"
    )
)
DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "deflate": partial(zlib.decompressobj, -zlib.MAX_WBITS),
    "bzip2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, memlimit=128 << 20),
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
_DAMAGE = (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError)
# Input bytes per decompressor call. This much zstd or deflate data expands to at most a few megabytes.
_FEED = 128


def _decode_url_escape(escape: bytes) -> bytes:
    return b" " if escape == b"+" else bytes([int(escape[1:], 16)])


def _normalize_unicode_char(escape: bytes) -> bytes:
    if escape.startswith(rb"\x"):
        return bytes([int(escape[2:], 16)])
    if escape.startswith((rb"\u", rb"\U")):
        return chr(int(escape[2:].strip(b"{}"), 16)).encode(errors="replace")
    if escape.startswith(b"\\"):
        return _ESCAPED_BREAKS.get(escape[1:], escape[1:])
    if escape.startswith(b"&"):
        return html.unescape(escape.decode()).encode()
    is_invisible = unicodedata.category(escape.decode()) == "Cf"
    return (
        b"" if is_invisible else unicodedata.normalize("NFKC", escape.decode()).encode()
    )


class _MappedSubstitution:
    """Replaces every escape sequence in a span of the data and maps decoded offsets back to the source.

    A replacement maps to its whole escape sequence, and other bytes map one to one. Only the start offset of each
    slice is stored, so mapping a position decodes its slice again.
    """

    def __init__(
        self,
        data: ByteBuffer,
        span: Span,
        escape_pattern: re.Pattern,
        decode: Callable[[bytes], bytes],
    ):
        self._data = data
        self._within = span
        self._escapes = escape_pattern
        self._decode = decode
        self._starts = [span[0]]
        self._decoded_starts = [0]
        self._remembered = (None, None)

    def pieces(self) -> Iterator[bytes]:
        while self._starts[-1] < self._within[1]:
            parts, decoded = self._slice(self._starts[-1])
            chunk = b"".join(decoded)
            self._starts.append(self._starts[-1] + sum(map(len, parts)))
            self._decoded_starts.append(self._decoded_starts[-1] + len(chunk))
            yield chunk

    def source(self, start: int, end: int) -> Span:
        if (start, end) == (0, self._decoded_starts[-1]):
            return self._starts[0], self._starts[-1]
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _slice(self, start: int) -> tuple[list[bytes], list[bytes]]:
        """Return a slice's alternating literal and escape parts, raw and decoded. A slice never ends mid-escape."""
        end = min(start + _SLICE + _LONGEST_ESCAPE, self._within[1])
        parts = self._escapes.split(copied(self._data, start, end))
        lookahead = _LONGEST_ESCAPE * (end < self._within[1])
        while len(parts[-1]) < lookahead:
            lookahead -= len(parts.pop())
        if lookahead and len(parts) % 2:
            parts[-1] = parts[-1][:-lookahead]
        decoded = parts.copy()
        decoded[1::2] = map(
            lru_cache(None)(self._decode) if len(parts) > _FEW_PARTS else self._decode,
            parts[1::2],
        )
        return parts, decoded

    def _part_starts(self, slice_index: int) -> list[list[int]]:
        """Return the source and decoded start offsets of each part of a slice, caching them if there are few parts."""
        if self._remembered[0] == slice_index:
            return self._remembered[1]
        raw_and_decoded = zip(
            self._slice(self._starts[slice_index]), (self._starts, self._decoded_starts)
        )
        starts = [
            list(accumulate(map(len, parts), initial=offsets[slice_index]))
            for parts, offsets in raw_and_decoded
        ]
        if len(starts[0]) < _FEW_PARTS:
            self._remembered = slice_index, starts
        return starts

    def _origin(self, pos: int) -> Span:
        starts, decoded_starts = self._part_starts(
            bisect_right(self._decoded_starts, pos) - 1
        )
        index = bisect_right(decoded_starts, pos) - 1
        literal_pos = starts[index] + pos - decoded_starts[index]
        return (
            (starts[index], starts[index + 1])
            if index % 2
            else (literal_pos, literal_pos + 1)
        )


def _decode_escaped_lines(
    data: ByteBuffer, budget: DecodeBudget
) -> Iterator[DecodedData]:
    for encoding, detect_pattern, escape_pattern, decode in (
        ("url", _PERCENT, _PERCENT, _decode_url_escape),
        ("form", _FORM, _PERCENT_OR_PLUS, _decode_url_escape),
        ("unicode", _UNICODE, _UNICODE, _normalize_unicode_char),
    ):
        for line_span in PrefilteredPattern(detect_pattern).lines(data):
            substitution = _MappedSubstitution(data, line_span, escape_pattern, decode)
            yield DecodedData(
                encoding, budget.collect(substitution.pieces()), substitution.source
            )


def _decode_utf16_runs(data: ByteBuffer, budget: DecodeBudget) -> Iterator[DecodedData]:
    for run in _UTF16.matches(data):
        decoded = budget.collect(chunk[::2] for chunk in windows(data, *run.span()))
        yield DecodedData(
            "utf16",
            decoded,
            lambda start, end, offset=run.start(): (
                offset + 2 * start,
                offset + 2 * end - 1,
            ),
        )


def _base64_source_span(
    digits: _MappedSubstitution, skipped: int, start: int, end: int
) -> Span:
    return digits.source(skipped + 4 * start // 3, skipped + (4 * end + 2) // 3)


def _decode_base64(digits: bytes) -> bytes:
    return base64.urlsafe_b64decode(digits + b"A" * (-len(digits) % 4))[
        : 3 * len(digits) // 4
    ]


def _decode_base64_runs(
    data: ByteBuffer, budget: DecodeBudget
) -> Iterator[DecodedData]:
    """Decode each base64 run at all four alignments, since it may start with an unrelated path or word."""
    for run in _BASE64.matches(data):
        joined_lines = _MappedSubstitution(data, run.span(), _LINE_BREAK, lambda _: b"")
        digits = concat_to_buffer(joined_lines.pieces())
        for skipped in range(4):
            decoded = budget.collect(
                map(_decode_base64, windows(digits, skipped, len(digits)))
            )
            yield DecodedData(
                "base64", decoded, partial(_base64_source_span, joined_lines, skipped)
            )


class _CompressedStream:
    """Decompresses as much of a stream as possible. A corrupt stream is read up to just before the error."""

    def __init__(self, codec: str, data: ByteBuffer, start: int):
        self._codec = codec
        self._data = data
        self._start = start
        self.end, self.is_whole = start, False

    def pieces(self) -> Iterator[bytes]:
        emitted_bytes = 0
        try:
            for chunk in self._inflate(careful_from=len(self._data)):
                emitted_bytes += len(chunk)
                yield chunk
        except _DAMAGE:
            yield from self._salvage(emitted_bytes) if self._codec != "deflate" else ()

    def _salvage(self, skip_bytes: int) -> Iterator[bytes]:
        """Recover the output lost by a failed call: reread the stream and feed the failing chunk byte by byte."""
        try:
            for chunk in self._inflate(careful_from=self.end):
                yield chunk[max(skip_bytes, 0) :]
                skip_bytes -= len(chunk)
        except _DAMAGE:
            return

    def _inflate(self, careful_from: int) -> Iterator[bytes]:
        decompressor, self.end = DECOMPRESSORS[self._codec](), self._start
        max_length_args = [WINDOW] if hasattr(decompressor, "needs_input") else []
        while self.end < len(self._data) and not decompressor.eof:
            input_chunk = copied(
                self._data,
                self.end,
                self.end + (_FEED if self.end < careful_from else 1),
            )
            yield decompressor.decompress(input_chunk, *max_length_args)
            while max_length_args and not (
                decompressor.needs_input or decompressor.eof
            ):
                yield decompressor.decompress(b"", *max_length_args)
            self.end += len(input_chunk) - len(decompressor.unused_data)
        self.is_whole = decompressor.eof


def _decompress_streams(
    data: ByteBuffer, budget: DecodeBudget
) -> Iterator[DecodedData]:
    """Decompress each stream in the data. Any decoded span maps back to the whole stream.

    Raw deflate has no header, so it is accepted only if it spans the whole input or exhausts the budget.
    """

    def read_stream(codec: str, start: int) -> Iterator[DecodedData]:
        stream = _CompressedStream(codec, data, start)
        content = budget.collect(stream.pieces())
        budget.left -= stream.end - start
        if (
            codec != "deflate"
            or budget.left < 0
            or stream.is_whole
            and len(data) - stream.end < 3
        ):
            yield DecodedData(
                codec,
                content,
                lambda *_: (start, len(data) if budget.left < 0 else stream.end),
            )

    for header in _COMPRESSED.matches(data):
        yield from read_stream(header.lastgroup, header.start())
    yield from read_stream("deflate", 0)


def unwrap(
    data: ByteBuffer, is_text: bool, budget: DecodeBudget
) -> Iterator[DecodedData]:
    """Yield every result of decoding one layer. Text skips decompression, as it cannot hold a raw compressed stream."""
    if not is_text:
        yield from _decompress_streams(data, budget)
    yield from _decode_escaped_lines(data, budget)
    yield from _decode_utf16_runs(data, budget)
    yield from _decode_base64_runs(data, budget)
