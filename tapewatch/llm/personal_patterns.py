"""High-confidence PII detection using regular expressions and validation checks."""

import re

from tapewatch.llm.tagger import Span

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The email pattern consumes the local part even if no domain follows, and the IP pattern only starts at a number's
# first digit. This does not change the results, but avoids repeatedly rescanning very long words or numbers.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
# RE2 prefilter with one alternative per pattern above. Every detected span contains a match of it.
PII_PREFILTER_PATTERN = r"@|\.[0-9]+\.[0-9]+\.|[0-9](?:[ -]?[0-9]){12}|\+[0-9]"


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind, dropping those that fail validation."""
    matches = []
    if "@" in text:
        matches += [("email", match) for match in _EMAIL.finditer(text) if match[1]]
    if _DIGIT.search(text):
        matches += [
            ("ip", match)
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ]
        matches += [
            ("card", match)
            for match in _CARD.finditer(text)
            if _is_card_number(_DIGIT.findall(match[0]))
        ]
        matches += [
            ("phone", match)
            for match in _PHONE.finditer(text)
            if 9 <= len(_DIGIT.findall(match[0])) <= 15
        ]
    return [Span(kind, *match.span()) for kind, match in matches]


def _is_octet(digits: str) -> bool:
    return not digits[:-3].strip("0") and int(digits[-3:]) <= 255


def _is_card_number(digits: list[str]) -> bool:
    """Return whether the number has 13 to 19 digits and passes the Luhn check."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
