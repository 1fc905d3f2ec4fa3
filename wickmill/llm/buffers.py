"""Bounded-memory byte buffers. Large buffers are memory-mapped from a spill file and searched one window at a time."""

import mmap
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

from wickmill.llm.spill import create_spill_file

ByteBuffer = bytes | mmap.mmap
WINDOW = 1 << 20
_IN_MEMORY = 16 << 10
_LONGEST_OPENING = 64


def concat_to_buffer(chunks: Iterable[bytes]) -> ByteBuffer:
    """Concatenate the chunks, spilling to a memory-mapped file if they exceed the in-memory limit."""
    chunks, buffer = iter(chunks), bytearray()
    for chunk in chunks:
        if len(buffer) + len(chunk) > _IN_MEMORY:
            with create_spill_file() as file:
                file.writelines(chain([buffer, chunk], chunks))
                file.flush()
                return mmap.mmap(
                    file.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False
                )
        buffer += chunk
    return bytes(buffer)


def _release_mapped_pages(data: ByteBuffer) -> None:
    """Release this process's resident pages of the buffer if it is memory-mapped."""
    if isinstance(data, mmap.mmap):
        data.madvise(mmap.MADV_DONTNEED)


def copied(data: ByteBuffer, start: int, end: int) -> bytes:
    """Copy ``data[start:end]`` and release any mapped pages, so only the copy stays in memory."""
    chunk = data[start:end]
    _release_mapped_pages(data)
    return chunk


def windows(data: ByteBuffer, start: int, end: int) -> Iterator[bytes]:
    """Yield ``data[start:end]`` in chunks of ``WINDOW`` bytes. The last chunk may be shorter."""
    return (
        copied(data, offset, min(offset + WINDOW, end))
        for offset in range(start, end, WINDOW)
    )


def _line_start(data: ByteBuffer, pos: int) -> int:
    for end in range(pos, 0, -WINDOW):
        if start := data.rfind(b"\n", max(0, end - WINDOW), end) + 1:
            return start
        _release_mapped_pages(data)
    return 0


def _line_end(data: ByteBuffer, pos: int) -> int:
    for start in range(pos, len(data), WINDOW):
        if end := data.find(b"\n", start, start + WINDOW) + 1:
            return end
        _release_mapped_pages(data)
    return len(data)


class PrefilteredPattern(NamedTuple):
    """A regex ``pattern`` with an optional prefilter for finding candidate matches.

    Every match must start with the short prefix pattern ``opening`` once the bytes are translated by ``table``.
    """

    pattern: re.Pattern
    opening: re.Pattern | None = None
    table: bytes | None = None

    def matches(self, data: ByteBuffer) -> Iterator[re.Match]:
        """Yield the leftmost non-overlapping matches, which may be of any length."""
        return (match for match, _ in self._found(data, re.Match.end))

    def lines(self, data: ByteBuffer) -> Iterator[tuple[int, int]]:
        """Yield the span of each line that contains a match, including its line break."""
        line_matches = self._found(data, lambda match: _line_end(data, match.end()))
        return ((_line_start(data, match.start()), end) for match, end in line_matches)

    def _found(
        self, data: ByteBuffer, get_resume_pos: Callable[[re.Match], int]
    ) -> Iterator[tuple[re.Match, int]]:
        """Yield each match with the position at which the search resumes."""
        pos, prefilter = 0, self.opening or self.pattern
        while pos < len(data):
            start = pos
            window = copied(data, pos, pos + WINDOW + _LONGEST_OPENING)
            window = window.translate(self.table) if self.table else window
            while (
                candidate := prefilter.search(window, pos - start)
            ) and candidate.start() < WINDOW:
                pos = start + candidate.start() + 1
                if match := self.pattern.match(data, pos - 1):
                    pos = get_resume_pos(match)
                    yield match, pos
            pos = max(pos, start + WINDOW)


def char_run_pattern(
    char_class: bytes, length: int, pattern: bytes
) -> PrefilteredPattern:
    """Build a prefiltered pattern whose matches start with ``length`` consecutive characters from ``char_class``."""
    table = bytes(
        bool(re.fullmatch(char_class, bytes([value]))) for value in range(256)
    )
    return PrefilteredPattern(re.compile(pattern), re.compile(b"\1" * length), table)
