"""Regexes for detecting PII and secrets: high-confidence seed patterns and a looser candidate pattern.

The patterns target Java's regex engine. Possessive quantifiers and lookbehinds don't change the matches, but
prevent quadratic backtracking and stack overflows on very long runs of letters or digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    when,
)


class IdentifierPattern(NamedTuple):
    """A rule selecting the leftmost, non-overlapping matches of ``pattern`` that pass ``is_valid``.

    Every match contains at least one of the substrings in ``clues``.
    """

    kind: str | None
    pattern: str
    clues: tuple[str, ...]
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(
        r"^(?:(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?)(?:\.|\z)){4}"
    )


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    return length(_extract_digits(value)).between(13, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


_DIGITS = tuple("0123456789")
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

PII_PATTERNS = (
    IdentifierPattern(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
    ),
    IdentifierPattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _DIGITS, _is_ip
    ),
    IdentifierPattern("card", r"[0-9](?:[ -]?[0-9])++", _DIGITS, _is_card),
    IdentifierPattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", ("+",), _is_phone),
)

# Match access keys with a known vendor prefix, and digit-containing values assigned to a credential name.
_VENDOR_KEY = r"\b(?:AKIA[0-9A-Z]{16}|ghp_[0-9A-Za-z]{36})\b"
_CREDENTIAL_NAME = r"(?i:password|passwd|secret|token|api[_-]?key)"
_ASSIGNED_CREDENTIAL = rf"""\b(?=[A-Za-z_+/-]{{0,64}}+[0-9])(?<={_CREDENTIAL_NAME}["']? ?[=:] ?["']?)[\w+/-]{{8,}}+"""
SECRET_PATTERN = IdentifierPattern(
    "secret", f"{_VENDOR_KEY}|{_ASSIGNED_CREDENTIAL}", ("AKIA", "ghp_", "=", ":")
)

SEED_PATTERNS = (*PII_PATTERNS, SECRET_PATTERN)

# Match obfuscated email addresses, grouped digits, and words of five or more characters containing a digit, @ or _.
_OBFUSCATED_EMAIL = (
    r"[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++"
)
_GROUPED_DIGITS = r"[+(]{0,2}[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?![\w@])"
_ALPHANUMERIC_ID = r"(?=[A-Za-z./+-]*+[0-9@_])[\w@](?:[./+-]?[\w@]){4,}+"
CANDIDATE_PATTERN = IdentifierPattern(
    None,
    rf"(?<![\p{{L}}\w@./+-])(?:{_OBFUSCATED_EMAIL}|{_GROUPED_DIGITS}|{_ALPHANUMERIC_ID})",
    (*_DIGITS, "@", "_", "at)", "at]"),
)
