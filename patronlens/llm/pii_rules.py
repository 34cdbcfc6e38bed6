"""PII kinds, regex rules for their standard formats, and validation checks that apply to any format."""

import ipaddress
import re

from patronlens.llm.spans import Rule

KINDS = ("email", "ip", "card", "phone")

_LOOSE_EMAIL_PATTERN = re.compile(
    r"\S+ ?(@|\[at]|\(at\)| at(?=.* dot )) ?\S+( ?(\.|\[dot]|\(dot\)| dot ) ?\w+)+",
    re.IGNORECASE,
)
_GROUPED_DIGITS_PATTERN = re.compile(r"\+?[0-9 ()./-]+")
_MAX_VALUE_LENGTH = 320


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in ``text`` as integers."""
    return [int(char) for char in text if "0" <= char <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def is_plausible(kind: str, value: str) -> bool:
    """Validate a predicted value for its kind. The tagger sees only shapes and cannot verify checksums or ranges."""
    if len(value) > _MAX_VALUE_LENGTH:
        return False
    if kind == "email":
        return bool(_LOOSE_EMAIL_PATTERN.search(value))
    if kind == "ip":
        return _is_ip_address(value.replace("[.]", "."))
    if not _GROUPED_DIGITS_PATTERN.fullmatch(value):
        return False
    if kind == "card":
        return _is_card(value, min_digits=13)
    return 9 <= len(extract_digits(value)) <= 15 and not value.isdigit()


def _is_card(value: str, min_digits: int) -> bool:
    digits = extract_digits(value)
    return min_digits <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip_address(value: str) -> bool:
    try:
        return not ipaddress.ip_address(value).is_unspecified
    except ValueError:
        return False


def _has_valid_octets(address: str) -> bool:
    return all(
        (len(octet.lstrip("0")), octet[-3:]) <= (3, "255")
        for octet in address.split(".")
    )


RULES = (
    Rule(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lead="[A-Za-z0-9._%+-]+",
    ),
    Rule(
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: _has_valid_octets(match[0]),
        lead="[0-9]+",
    ),
    Rule(
        "card",
        "[0-9]([ -]?[0-9]){15,}",
        lambda match: _is_card(match[0], min_digits=16),
    ),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match[0])) <= 15,
    ),
)
