"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run twice: on the raw text and on the text normalized by ``deobfuscation``. Spans from the second pass are
mapped back to source offsets, so redaction removes the obfuscated identifier and none of the surrounding text.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.llm.deobfuscation import PII_PREFILTER_PATTERN, NormalizedText
from tallyfx.llm.tasks import map_texts

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match from code point offset ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]+", "", found)


def _is_ip(found: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in found.split(".")
    )


def _passes_luhn_check(found: str) -> bool:
    if not 16 <= len(digits := _extract_digits(found)) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


# Maps each PII kind to a character the text must contain, a regex, and a validator for the matches.
# The patterns run in linear time: a long run that fails to match is never retried from a position inside it.
_DETECTORS: dict[str, tuple[str, re.Pattern, Callable[[str], bool]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda found: "@" in found,
    ),
    "ip": (".", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])++"), _passes_luhn_check),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 8 <= len(_extract_digits(found)) <= 15,
    ),
}
PII_KINDS = tuple(_DETECTORS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add or replace ``personal_data``, an array of ``Span`` sorted in ``PII_KINDS`` order and then by position.

    Each text is scanned independently, so ids and duplicate rows don't matter. A null or empty text has no spans.
    """
    return docs.withColumn(
        "personal_data", map_texts(docs, _find_in_texts, _SPANS_TYPE)
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Null texts stay null and other columns are
    unchanged.
    """
    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), map_texts(docs, _redact_texts, pa.string()))
    )


def find_spans(text: str) -> list[Span]:
    """Return each PII kind's leftmost, non-overlapping matches that pass validation, plus any obfuscated matches."""
    spans = [Span(*match, False) for match in _detect(text)]
    normalized = NormalizedText(text)
    if normalized.text != text:
        plain_matches = {span[:3] for span in spans}
        for kind, start, end in _detect(normalized.text):
            # Avoid false positives: "server at 10 dot 0 dot 0 dot 1" is not an email address.
            is_plausible = kind != "email" or normalized.text[end - 1].isalpha()
            if (
                is_plausible
                and (match := (kind, *normalized.source_span(start, end)))
                not in plain_matches
            ):
                spans.append(Span(*match, True))
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def redacted(text: str) -> str:
    """Replace PII with placeholders, repeating to catch matches that only appear once an adjacent one is redacted."""
    while spans := find_spans(text):
        segments, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                segments += text[cursor : span.start], f"<{span.kind.upper()}>"
            cursor = max(cursor, span.end)
        text = "".join([*segments, text[cursor:]])
    return text


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (required_char, pattern, is_valid) in _DETECTORS.items():
        if required_char in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _may_contain_pii(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, PII_PREFILTER_PATTERN, ignore_case=True)


def _find_in_texts(texts: pa.Array) -> pa.Array:
    candidate_texts = pc.if_else(_may_contain_pii(texts), texts, "").to_pylist()
    return pa.array(
        [find_spans(text) if text else [] for text in candidate_texts], _SPANS_TYPE
    )


def _redact_texts(texts: pa.Array) -> pa.Array:
    candidate_mask = _may_contain_pii(texts)
    replacements = pa.array(
        map(redacted, texts.filter(candidate_mask).to_pylist()), pa.string()
    )
    return pc.replace_with_mask(texts.cast(pa.string()), candidate_mask, replacements)
