"""Regex-based detection of fixed-format PII. Each search runs in linear time on any input."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# PII kinds detected by the patterns, in output order.
PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Invalid matches are not rescanned."""
    detectors = {
        "ip": (_IP_PATTERN, lambda value: all(map(_is_octet, value.split(".")))),
        "card": (
            _CARD_PATTERN,
            lambda value: 13 <= count_digits(value) <= 19 and luhn_checksum(value) == 0,
        ),
        "phone": (_PHONE_PATTERN, lambda value: 9 <= count_digits(value) <= 15),
    }
    spans = list(_find_emails(text))
    for kind, (pattern, is_valid) in detectors.items():
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def count_digits(text: str) -> int:
    return sum(map(text.count, string.digits))


def luhn_checksum(text: str) -> int:
    """Return the Luhn checksum of the digits in ``text``, which is 0 for a valid card number."""
    digits = [
        int(character) for character in reversed(text) if character in string.digits
    ]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each domain. Trying every start would be quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()
