"""Regex detection of structured PII: email addresses, IP addresses, card numbers and phone numbers.

Each kind is matched left to right, without overlaps, in linear time. A match that fails validation
is discarded, and its substrings are not rescanned.
"""

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for every valid match. Offsets are in code points and ends are exclusive."""
    return [
        *(("email", *span) for span in _find_emails(text)),
        *(
            ("ip", *match.span())
            for match in _IP.finditer(text)
            if all(map(_is_valid_octet, match[0].split(".")))
        ),
        *(
            ("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_valid_card_number(_extract_digits(match[0]))
        ),
        *(
            ("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    ]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning outwards from each "@". A left-to-right search is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in string.digits]


def _is_valid_octet(number: str) -> bool:
    significant = number.lstrip("0")
    return len(significant) < 3 or (len(significant) == 3 and significant <= "255")


def _is_valid_card_number(digits: list[int]) -> bool:
    """Return whether the number has 12 to 19 digits and passes the Luhn check."""
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0
