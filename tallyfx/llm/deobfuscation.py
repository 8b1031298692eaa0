"""Normalize obfuscated addresses and numbers while tracking character offsets into the source text.

A transducer takes a text and yields ordered, non-overlapping edits. Transducers are applied in sequence, and a span of
the normalized text is mapped back to the source through each transducer's edits.
"""

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from html import unescape
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote


class Edit(NamedTuple):
    """A replacement of the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    replacement: str


type Transducer = Callable[[str], Iterator[Edit]]

# Cyrillic letters, Greek letters and punctuation that look like ASCII but have no Unicode decomposition to it.
_LOOKALIKES = {
    "АВЕКМНОРСТХЅІЈавеорсухѕіј": "ABEKMHOPCTXSIJabeopcyxsij",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορυ": "ABEZHIKMNOPTYXaivopu",
    "‐‑‒–−·。": "-----..",
}
# Letters commonly substituted for digits.
_LETTER_TO_DIGIT = str.maketrans("OoIl", "0011")

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_NAME_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# Spoken variants of digit names.
_NAME_TO_DIGIT |= {"oh": "0", "nought": "0", "zwo": "2"}
_REPEAT_COUNTS = {"double": 2, "triple": 3}
# Group names by first letter so that the regex engine can skip most alternatives.
_DIGIT_PATTERNS_BY_INITIAL = [
    f"{initial}(?:{'|'.join(name[1:] for name in names)})"
    for initial, names in groupby(sorted(_NAME_TO_DIGIT), itemgetter(0))
]
_DIGIT_NAME = rf"\b(?:{'|'.join(_DIGIT_PATTERNS_BY_INITIAL)})\b"

# "@" and "." with their German, French and Spanish names, and common top-level domains.
_AT_SIGN = "@|ät|klammeraffe|arobase|arroba"
_DOT_SIGN = r"\.|punkt|point|punto"
_TLD = r"(?:com|org|net|edu|gov|info|io|co|eu|uk|de|fr|es)\b"
# English determiners. One of these after "at" starts a phrase, not a domain.
_DETERMINER = re.compile(
    r"(?:a|an|the|this|that|each|every|any|some|another|my|your|his|her|its|our|their)\s",
    re.I,
)

_WHITESPACE = r"[ \t\r\n]"
_GAP = rf"{_WHITESPACE}{{1,3}}"
_OPEN = rf"{_WHITESPACE}{{0,3}}[\[({{<] ?"
_CLOSE = rf" ?[\])}}>]{_WHITESPACE}{{0,3}}"
_MARKED_AT = rf"{_OPEN}(?:at|{_AT_SIGN}){_CLOSE}|{_GAP}(?:{_AT_SIGN}){_GAP}|(?-i:(?<=[a-z]) AT (?=[a-z]))"
_BARE_AT = rf"{_GAP}at{_GAP}|_at_|-at-"
_MARKED_DOT = rf"{_OPEN}(?:dot|{_DOT_SIGN}){_CLOSE}|{_GAP}dot{_GAP}|_dot_|-dot-"
_LOOSE_DOT = rf" (?:{_DOT_SIGN}) "
_OBFUSCATED_DOT = (
    rf"{_MARKED_DOT}|{_LOOSE_DOT}(?={_TLD})|(?<=[0-9]){_LOOSE_DOT}(?=[0-9])"
)

PII_PREFILTER_PATTERN = rf"[0-9&\[({{<]|[^\x00-\x7F\xC0-\xFF]|{_AT_SIGN}|(?-i: AT )|\bdot\b|_dot_|{_LOOSE_DOT}{_TLD}|{_DIGIT_NAME}"
"""A text with no case-insensitive match for this pattern contains no digit or @ after any transducer."""

_ESCAPE = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus|nbsp);|%(?:40|2[BbEe])"
)
_SPACED_OUT = re.compile(r"\b[a-z0-9](?: [a-z0-9._+@-](?!\w)){5,}+", re.IGNORECASE)

_DOMAIN = re.compile(
    rf"[a-z0-9-]{{1,63}}?(?:(?:{_OBFUSCATED_DOT}|\.)[a-z0-9-]{{1,63}}){{1,8}}",
    re.IGNORECASE,
)
_ANY_AT = re.compile(
    rf"(?<=[a-z0-9])(?![a-z0-9])(?:(?P<marked>{_MARKED_AT})|(?P<bare>{_BARE_AT})|@)",
    re.IGNORECASE,
)
_DOT = re.compile(
    rf"(?<=[a-z0-9])(?![a-z0-9])(?:{_OBFUSCATED_DOT})(?=[a-z0-9])", re.IGNORECASE
)

_NUMBER_PART = re.compile(
    rf"\b(?:(?:{'|'.join(_REPEAT_COUNTS)}) )?{_DIGIT_NAME}|[0-9]+", re.IGNORECASE
)
_SEPARATOR = rf"{_MARKED_DOT}|{_LOOSE_DOT}|[ ().-]{{1,3}}|(?<![0-9]), (?![0-9])"
_NUMBER = re.compile(
    r"(?=[0-9]|\b\w)(?P<plus>plus )?"
    rf"(?:{_NUMBER_PART.pattern})(?:(?:{_SEPARATOR})(?:{_NUMBER_PART.pattern}))*+",
    re.IGNORECASE,
)
_LETTERS_IN_NUMBER = re.compile(r"[0-9]([OoIl]{1,3})(?=[0-9]|[ .-][0-9])")


def escapes(text: str) -> Iterator[Edit]:
    """Decode HTML entities such as ``&#64;`` and URL escapes such as ``%40``."""
    if "&" in text or "%" in text:
        yield from (
            Edit(*match.span(), unescape(unquote(match[0])))
            for match in _ESCAPE.finditer(text)
        )


def homoglyphs(text: str) -> Iterator[Edit]:
    """Convert full-width, styled and non-Latin homoglyphs to ASCII, and remove invisible characters."""
    if not text.isascii():
        mapping = _build_homoglyph_map()
        for match in re.finditer(r"[^\x00-\x7F\xC0-\xFF]+", text):
            yield from (
                Edit(pos, pos + 1, mapping[text[pos]])
                for pos in range(*match.span())
                if text[pos] in mapping
            )


def spaced_letters(text: str) -> Iterator[Edit]:
    """Remove the spaces from spaced-out email addresses such as ``j o @ x . o r g``."""
    if " @ " in text:
        for match in _SPACED_OUT.finditer(text):
            if "@" in match[0]:
                yield from (
                    Edit(pos, pos + 1, "")
                    for pos in range(match.start() + 1, match.end(), 2)
                )


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits to numerals, e.g. ``plus one double five`` to ``+155``.

    A single digit name before or after numerals is treated as prose.
    """
    for number in _NUMBER.finditer(text):
        parts = list(_NUMBER_PART.finditer(text, *number.span()))
        tokens = (part[0].lower().rpartition(" ") for part in parts)
        digits = [
            _REPEAT_COUNTS.get(multiplier, 1) * _NAME_TO_DIGIT.get(name, "")
            for multiplier, _, name in tokens
        ]
        if number["plus"]:
            yield Edit(*number.span("plus"), "+")
        if (
            any(digits[1:-1])
            or len(digits) > 1
            and digits[0]
            and (digits[-1] or number["plus"])
        ):
            for index, (part, digit) in enumerate(zip(parts, digits)):
                if digit:
                    separator_start = (
                        parts[index - 1].end()
                        if index and digits[index - 1]
                        else part.start()
                    )
                    drop_separator = text[separator_start : part.start()] in (
                        " ",
                        "-",
                        ", ",
                    )
                    yield Edit(
                        separator_start if drop_separator else part.start(),
                        part.end(),
                        digit,
                    )


def letter_digits(text: str) -> Iterator[Edit]:
    """Replace lookalike letters inside numbers with digits, e.g. ``4O12`` with ``4012``."""
    return (
        Edit(*match.span(1), match[1].translate(_LETTER_TO_DIGIT))
        for match in _LETTERS_IN_NUMBER.finditer(text)
    )


def hidden_ats(text: str) -> Iterator[Edit]:
    """Replace ``[at]`` and its variants with ``@`` when followed by a domain.

    A bare ``at`` is usually prose. It is replaced only if the domain contains an obfuscated dot and is neither the
    local part of an email address nor a phrase such as "the dot com".
    """
    for match in _ANY_AT.finditer(text):
        if match.lastgroup and (domain := _DOMAIN.match(text, match.end())):
            next_at = _ANY_AT.match(text, domain.end())
            is_false_positive = (
                _DETERMINER.match(domain[0])
                or next_at
                and _DOMAIN.match(text, next_at.end())
            )
            if match["marked"] or _DOT.search(domain[0]) and not is_false_positive:
                yield Edit(*match.span(), "@")


def hidden_dots(text: str) -> Iterator[Edit]:
    """Replace ``dot``, ``(dot)`` and ``[.]`` with ``.`` between letters or digits.

    ``point`` and a period between spaces are usually prose, so they match only between digits or before a common TLD.
    """
    return (Edit(*match.span(), ".") for match in _DOT.finditer(text))


TRANSDUCERS: tuple[Transducer, ...] = (
    escapes,
    homoglyphs,
    spaced_letters,
    spelled_digits,
    letter_digits,
    hidden_ats,
    hidden_dots,
)


class NormalizedText:
    """The normalized ``text`` produced by the transducers, with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: Sequence[Transducer] = TRANSDUCERS):
        self.text = source
        self._steps: list[tuple[list[int], list[Edit]]] = []
        for transducer in transducers:
            if edits := list(transducer(self.text)):
                self._apply(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalized text to the shortest source span that covers it."""
        for new_starts, edits in reversed(self._steps):
            start = _source_span(new_starts, edits, start)[0]
            end = _source_span(new_starts, edits, end - 1)[1]
        return start, end

    def _apply(self, edits: list[Edit]) -> None:
        segments = []
        new_starts = []
        cursor = 0
        length_delta = 0
        for start, end, replacement in edits:
            segments += self.text[cursor:start], replacement
            new_starts.append(start + length_delta)
            cursor = end
            length_delta = length_delta + len(replacement) - (end - start)
        self.text = "".join([*segments, self.text[cursor:]])
        self._steps.append((new_starts, edits))


def _source_span(
    new_starts: list[int], edits: list[Edit], position: int
) -> tuple[int, int]:
    """Return the source span of one character, given each replacement's start offset in the edited text."""
    index = bisect_right(new_starts, position) - 1
    if index < 0:
        return position, position + 1
    start, end, replacement = edits[index]
    offset_past_edit = position - new_starts[index] - len(replacement)
    return (
        (start, end)
        if offset_past_edit < 0
        else (end + offset_past_edit, end + offset_past_edit + 1)
    )


@cache
def _build_homoglyph_map() -> dict[str, str]:
    mapping = {}
    for character in map(chr, range(0x80, sys.maxunicode + 1)):
        category = unicodedata.category(character)
        if category == "Cf":
            mapping[character] = ""
        elif category == "Nd":
            mapping[character] = str(unicodedata.decimal(character))
        elif (
            category[0] != "C"
            and (normalized := unicodedata.normalize("NFKC", character)).isascii()
        ):
            mapping[character] = normalized
    return mapping | {
        glyph: normalized
        for pair in _LOOKALIKES.items()
        for glyph, normalized in zip(*pair, strict=True)
    }
