"""Candidate span generation for PII detection. Patterns favor recall, and the labelers then vote on the matches.

Every pattern runs in time linear in the text length, and most are only tried near a character they require.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "iban", "national_id", "birth_date", "address", "name")
CONTEXT_CHARACTERS = 48
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOOKBACK_CHARS = 256
_MAX_NEAR_MISS_LENGTH = 24
# Matches digits separated by gaps of at most 160 characters.
_DIGIT_CLUSTER = re.compile(r"[0-9](?:[^0-9]{0,160}+[0-9])*+")
_CLUSTER_MARGIN = 80
_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_NAME_TAIL = rf"[a-zß-öø-ÿ]{{1,24}}+(?:-{_CAPITAL}[a-zß-öø-ÿ]{{1,24}}+)?"
_NAME_WORD = _CAPITAL + _NAME_TAIL
_OBFUSCATED_AT = re.compile(r"[\[({]at[])}]", re.IGNORECASE)


class Candidate(NamedTuple):
    """A candidate span over code points ``[start, end)``. ``is_plain`` marks a strict match that passed validation."""

    kind: str
    start: int
    end: int
    is_plain: bool
    is_valid: bool | None
    value: str
    before: str
    after: str


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _is_card_number(value: str, shortest: int = 16) -> bool:
    """Return whether the value has between ``shortest`` and 19 digits and passes the Luhn checksum."""
    digits = _extract_digits(value)[::-1]
    digit_sums = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits)
    )
    return shortest <= len(digits) <= 19 and sum(digit_sums) % 10 == 0


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet := raw_octet.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for raw_octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_loopback
    except ValueError:
        return False


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_social_security_number(value: str) -> bool:
    return not re.match(r"000|666|9|....00|.{7}0000", value)


def _is_date(value: str) -> bool:
    low, high = sorted(int(part) for part in re.split("[./-]", value) if len(part) <= 2)
    return 1 <= low <= 12 and high <= 31


class _PiiPattern(NamedTuple):
    kind: str
    pattern: re.Pattern
    check: Callable[[str], bool | None] = lambda value: None
    is_strict: bool = False


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile a pattern so that it cannot match inside a longer word or number."""
    return re.compile(rf"(?<![\w+.:/-])(?:{pattern})(?![\w:]|[./-][0-9])")


_CARD_GROUPS = r"[0-9]{4}(?:[ -]?[0-9]{4}){3}|[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{3,5}"
_NATIONAL_PHONE = r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,5}|0[0-9](?:[ .][0-9]{2}){4}"
_DATE = (
    r"[12][09][0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][12][09][0-9]{2}"
)
_NUMERIC_PATTERNS = (
    _PiiPattern(
        "ip",
        re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
        _is_ipv4,
        True,
    ),
    _PiiPattern(
        "card", re.compile(r"[0-9](?:[ -]?[0-9]){15,}+"), _is_card_number, True
    ),
    _PiiPattern(
        "ip",
        _compile_with_boundaries(r"[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7}"),
        _is_ipv6,
    ),
    _PiiPattern(
        "card",
        _compile_with_boundaries(_CARD_GROUPS),
        lambda value: _is_card_number(value, shortest=13),
    ),
    _PiiPattern("phone", _compile_with_boundaries(_NATIONAL_PHONE)),
    _PiiPattern(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"
        ),
        _is_iban,
    ),
    _PiiPattern(
        "national_id",
        _compile_with_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _is_social_security_number,
    ),
    _PiiPattern("birth_date", _compile_with_boundaries(_DATE), _is_date),
    _PiiPattern(
        "address",
        _compile_with_boundaries(
            rf"[0-9]{{1,5}},?(?: rue| calle| avenue)?(?: {_NAME_WORD}){{1,3}}"
        ),
    ),
    _PiiPattern(
        "address",
        _compile_with_boundaries(
            rf"(?:{_CAPITAL}[a-zß-ÿ]{{2,24}}(?:straße|strasse|weg)|Calle {_NAME_WORD}) [0-9]{{1,4}}"
        ),
    ),
)
_PHONE = _PiiPattern(
    "phone",
    re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    lambda value: 8 <= len(_extract_digits(value)) <= 15,
    True,
)
_OBFUSCATED_DOMAIN = (
    r"[a-z0-9-]{1,63}+(?:(?:\.| ?[\[({]dot[])}] ?)[a-z0-9-]{1,63}+){1,8}"
)
_OBFUSCATED_EMAIL = _PiiPattern(
    "email",
    _compile_with_boundaries(
        rf"(?i:[\w.%+-]{{1,64}}+ ?{_OBFUSCATED_AT.pattern} ?{_OBFUSCATED_DOMAIN})"
    ),
    lambda value: True,
)
_EMAIL = _PiiPattern("email", _DOMAIN, lambda value: True, True)
# Start with a character class rather than the lookbehind, so the regex engine can skip ahead to it.
_NAME = _PiiPattern(
    "name",
    re.compile(rf"{_CAPITAL}(?<![\w-].){_NAME_TAIL}(?: (?:[A-Z]\. )?{_NAME_WORD}\b)++"),
)
_HEADLINE_WORDS = 7


def _find_name_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield a span for each pair of distinct adjacent capitalized words, as in "Ask Jane Doe", skipping headlines."""
    for match in _NAME.pattern.finditer(text):
        words = list(
            islice(
                re.compile(_NAME_WORD).finditer(text, *match.span()), _HEADLINE_WORDS
            )
        )
        if len(words) < _HEADLINE_WORDS:
            yield from (
                (first.start(), last.end())
                for first, last in pairwise(words)
                if first[0] != last[0]
            )


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning backward from each domain for the local part, stopping at the previous address."""
    prev_end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        match_length = _LOOKBACK_CHARS
        while match_length == _LOOKBACK_CHARS:
            match_length = _LOCAL_PART.match(
                text[max(prev_end, start - _LOOKBACK_CHARS) : start][::-1]
            ).end()
            start -= match_length
        if start < domain.start():
            yield start, (prev_end := domain.end())


def _spans(text: str) -> Iterator[tuple[_PiiPattern, int, int]]:
    yield from ((_EMAIL, *span) for span in _find_email_spans(text))
    yield from ((_PHONE, *match.span()) for match in _PHONE.pattern.finditer(text))
    if _OBFUSCATED_AT.search(text):
        yield from (
            (_OBFUSCATED_EMAIL, *match.span())
            for match in _OBFUSCATED_EMAIL.pattern.finditer(text)
        )
    for cluster in _DIGIT_CLUSTER.finditer(text):
        search_range = (
            max(0, cluster.start() - _CLUSTER_MARGIN),
            cluster.end() + _CLUSTER_MARGIN,
        )
        yield from (
            (rule, *match.span())
            for rule in _NUMERIC_PATTERNS
            for match in rule.pattern.finditer(text, *search_range)
        )
    yield from ((_NAME, *span) for span in _find_name_spans(text))


def find_candidates(text: str) -> list[Candidate]:
    """Return all PII candidates in the text, sorted by kind (``KINDS`` order) and then by start offset.

    A strict match that fails validation is kept as a negative example unless it exceeds ``_MAX_NEAR_MISS_LENGTH``.
    Candidates contained in an ``is_plain`` span of the same kind are dropped as redundant.
    """
    spans_by_key = {}
    candidates = []
    plain_end_by_kind = dict.fromkeys(KINDS, 0)
    for rule, start, end in _spans(text):
        is_valid = rule.check(text[start:end])
        if is_valid or not rule.is_strict or end - start <= _MAX_NEAR_MISS_LENGTH:
            context = (
                text[max(0, start - CONTEXT_CHARACTERS) : start],
                text[end : end + CONTEXT_CHARACTERS],
            )
            span = Candidate(
                rule.kind,
                start,
                end,
                rule.is_strict and is_valid,
                is_valid,
                text[start:end],
                *context,
            )
            spans_by_key.setdefault((KINDS.index(rule.kind), start, -end), span)
    for span in map(spans_by_key.get, sorted(spans_by_key)):
        if span.end > plain_end_by_kind[span.kind]:
            candidates.append(span)
        if span.is_plain:
            plain_end_by_kind[span.kind] = span.end
    return candidates
