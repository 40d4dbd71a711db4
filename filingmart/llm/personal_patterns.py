"""PII detection with regex patterns and checksum validation. Every pattern runs in time linear in the text length."""

from collections.abc import Callable
from typing import NamedTuple

import regex

PATTERN_KINDS = ("email", "ip", "card", "phone")

# A match can only start at the beginning of a run or right after the previous match, so the lookbehinds avoid
# redundant scanning without missing any matches.
_EMAIL_PATTERN = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP_PATTERN = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = regex.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_PATTERN = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT_PATTERN = regex.compile("[0-9]")

# Honorifics and phrases that precede a person's name, in English, German, French and Spanish.
_NAME_PREFIXES = (
    *("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Dear", "name is"),
    *("Herr", "Frau", "ich heiße"),
    *("Monsieur", "Madame", "m'appelle"),
    *("Señor", "Señora", "me llamo"),
)
NAME_PREFIX_PATTERN = (
    "(?:" + "|".join(phrase.replace(".", r"\.") for phrase in _NAME_PREFIXES) + ") "
)
_PREFIXED_NAME_PATTERN = regex.compile(
    rf"\b{NAME_PREFIX_PATTERN}\K\p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+){{0,2}}\b"
)


class Span(NamedTuple):
    """A range of text, with offsets in code points and an exclusive end."""

    kind: str | None
    start: int
    end: int


class PatternMatches(NamedTuple):
    """The ``valid`` matches, sorted by start then kind, and the false positives that failed validation (``refuted``)."""

    valid: list[Span]
    refuted: list[Span]


def match_patterns(text: str) -> PatternMatches:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping.
    """
    checks: list[tuple[str, regex.Pattern, Callable[[str], bool]]] = []
    if "@" in text:
        checks.append(("email", _EMAIL_PATTERN, bool))
    if _DIGIT_PATTERN.search(text):
        checks += [
            ("ip", _IP_PATTERN, _is_valid_ipv4),
            ("card", _CARD_PATTERN, _is_valid_card),
            ("phone", _PHONE_PATTERN, _is_valid_phone),
        ]
    valid, rejected = [], []
    for kind, pattern, is_valid in checks:
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                valid.append(Span(kind, *match.span()))
            elif kind == "ip" or (kind == "card" and _is_card_false_positive(match[0])):
                rejected.append(Span(kind, *match.span()))
    return PatternMatches(sorted(valid, key=lambda span: span.start), rejected)


def find_prefixed_names(text: str) -> list[Span]:
    """Find names of up to three capitalised words that follow an honorific or introductory phrase."""
    return [
        Span("name", *match.span()) for match in _PREFIXED_NAME_PATTERN.finditer(text)
    ]


def _is_valid_ipv4(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_valid_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_card_false_positive(match: str) -> bool:
    """Check that an invalid match is long enough for a card and is not a valid card next to another number."""
    return len(_DIGIT_PATTERN.findall(match)) >= 12 and not any(
        map(_is_valid_card, match.split())
    )


def _is_valid_phone(match: str) -> bool:
    return 9 <= len(_DIGIT_PATTERN.findall(match)) <= 15
