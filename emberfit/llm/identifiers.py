"""Detect known and candidate personal identifiers (PII) in text."""

from __future__ import annotations

from collections.abc import Iterator

import regex

_WINDOW = 48
_MIN_CANDIDATE_LENGTH = 7

_WORD = regex.compile(r"\p{L}+")

# Alphanumeric runs joined by single separators (or spaces between digits), with a digit early on.
_CANDIDATE = regex.compile(
    r"(?<!\w)(?=[A-Za-z._/-]{0,40}+[0-9])"
    r"[A-Za-z0-9]++(?:[._/-][A-Za-z0-9]++|(?<=[0-9]) [0-9]++(?![\w.]\w))*+"
)
# Numeric formats that are not treated as PII: dates, year ranges, amounts and versions.
_NON_PII_PATTERN = regex.compile(
    r"[0-9]{4}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2[0-9]{2,4}"
    r"|[12][0-9]{3}[/ -][12][0-9]{3}|[0-9]+\.[0-9]+|v?[0-9]{1,3}(\.[0-9]{1,3}){2}"
)


def _digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _digits(match)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_digits(match)) <= 15


# Regex and validator for each identifier kind. The lookbehinds do not affect the results: they
# only prevent a long failed match from being retried at every character.
_FORMATS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9])+", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
_RECOGNISERS = {
    kind: (regex.compile(pattern), validator)
    for kind, (pattern, validator) in _FORMATS.items()
}

KINDS = tuple(_FORMATS)


def find_known_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each kind's valid leftmost non-overlapping matches."""
    for kind, (pattern, validator) in _RECOGNISERS.items():
        for match in pattern.finditer(text):
            if validator(match[0]):
                yield kind, *match.span()


def find_candidate_spans(
    text: str, known_spans: list[tuple[str, int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each candidate identifier outside ``known_spans``."""
    position = 0
    for start, end in [
        *sorted(span[1:] for span in known_spans),
        (len(text), len(text)),
    ]:
        for match in _CANDIDATE.finditer(text, position, max(position, start)):
            if len(match[0]) >= _MIN_CANDIDATE_LENGTH:
                yield match.span()
        position = max(position, end)


def is_non_pii(candidate: str) -> bool:
    """Return whether a candidate is formatted as a date, an amount or a version."""
    return _NON_PII_PATTERN.fullmatch(candidate) is not None


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lowercase context patterns around a span, such as ``call me _``."""
    words_before = _WORD.findall(text[max(0, start - _WINDOW) : start].lower())[-2:]
    words_after = _WORD.findall(text[end : end + _WINDOW].lower())[:2]
    prev_word = words_before[-1:]
    next_word = words_after[:1]
    contexts = [
        (words_before, []),
        (prev_word, []),
        (prev_word, next_word),
        ([], next_word),
        ([], words_after),
    ]
    return sorted(
        {" ".join([*left, "_", *right]) for left, right in contexts if left or right}
    )
