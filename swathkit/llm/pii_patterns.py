"""Regex-based PII detection for email addresses, IP addresses, card numbers and international phone numbers.

For each kind, the leftmost non-overlapping matches are found first, and those that fail validation are then dropped.
All searches run in linear time, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN_RE = re.compile(r"@(?:[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Luhn checksum lookup table: the digit sum of 2 * d for each digit d.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(_LUHN_DOUBLED[digit] for digit in digits[1::2]))
        % 10
        == 0
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning back from each ``@domain`` over the local part, up to the previous address or ``@``."""
    min_start = 0
    for match in _AT_DOMAIN_RE.finditer(text):
        at_pos, end = match.span()
        start = min_start + len(text[min_start:at_pos].rstrip(_LOCAL_PART_CHARS))
        is_address = start < at_pos and end > at_pos + 1
        if is_address:
            yield start, end
        min_start = end if is_address else at_pos + 1


def find_base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each valid match, grouped by kind. Offsets are in code points and end is exclusive."""
    for start, end in _find_emails(text):
        yield "email", start, end
    for kind, pattern, is_valid in (
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    ):
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield kind, *match.span()
