"""License detection using conditional compression.

A candidate block is a span of template vocabulary around a prefilter keyword. It is compressed once without a
dictionary and once with each template as a raw Zstandard dictionary: the more bytes a template saves, the more of that
template the block contains. Templates are then aligned with the block word by word, in rank order, and the word-level
diff determines the match. The ranking only sets the evaluation order: a template is pruned only if word counts prove
that it can't match within the tolerance, or can't beat an earlier match.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.llm.license_templates import (
    LICENSE_PREFILTER_PATTERN,
    DECISIVE_WORDS,
    TEMPLATES,
    LicenseTemplate,
)
from tallyfx.llm.tasks import map_texts

_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "form": pa.string(),
        "verdict": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "saved_bytes": pa.int64(),
        "missing_words": pa.string(),
        "added_words": pa.string(),
    }
)

_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W_0-9]+")
# Map British spellings to those used in the templates.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
}
_COMPRESSION_LEVEL = 19


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    tolerance: float = 0.15,
) -> DataFrame:
    """Return one row per license statement found in each document.

    A template matches if the word-level edit distance is at most ``tolerance`` times its word count.
    Case, punctuation and line breaks are ignored.

    Columns: ``doc_id``, ``license``, ``form``, ``start`` and ``end`` in code points, ``saved_bytes``,
    ``missing_words``, ``added_words`` and ``verdict``: ``exact``, ``reworded``, or ``altered`` if a version or one of
    ``DECISIVE_WORDS`` differs. Null, empty and unlicensed texts produce no rows. Duplicate rows produce duplicate
    findings, null IDs are preserved, and other columns are ignored.

    The verdict applies only to the span from ``start`` to ``end``. For the ``terms`` form, that is the full license.
    For ``grant``, it is only the grant clauses: the rest of the license is missing or differs beyond the tolerance.
    """
    if unmatchable := [
        template
        for template in templates
        if not re.search(LICENSE_PREFILTER_PATTERN, template.wording, re.IGNORECASE)
    ]:
        raise ValueError(
            f"these templates hold no cue word and could never be found: {unmatchable}"
        )
    findings = map_texts(
        docs, partial(_scan_texts, tuple(templates), tolerance), pa.list_(_FINDING_TYPE)
    )
    return docs.select("doc_id", F.inline(findings))


class Alignment(NamedTuple):
    """The word span that best matches a template, with its edit distance and the words that differ."""

    start: int
    end: int
    edits: int
    missing: tuple[str, ...]
    added: tuple[str, ...]


def align(template_words: Sequence[str], words: Sequence[str]) -> Alignment:
    """Find the first span of ``words`` with the minimum edit distance to the full template."""
    is_mismatch = np.array(template_words, object)[:, None] != np.array(words, object)
    costs = np.zeros((len(template_words) + 1, len(words) + 1), np.int64)
    insertion_costs = np.arange(len(words) + 1)
    for row in range(1, len(template_words) + 1):
        costs[row] = costs[row - 1] + 1
        costs[row, 1:] = np.minimum(
            costs[row, 1:], costs[row - 1, :-1] + is_mismatch[row - 1]
        )
        costs[row] = (
            np.minimum.accumulate(costs[row] - insertion_costs) + insertion_costs
        )
    end = int(costs[-1].argmin())
    row = len(template_words)
    column = end
    missing = []
    added = []
    while row:
        if (
            column
            and costs[row, column]
            == costs[row - 1, column - 1] + is_mismatch[row - 1, column - 1]
        ):
            row, column = row - 1, column - 1
            if is_mismatch[row, column]:
                missing.append(template_words[row])
                added.append(words[column])
        elif costs[row, column] == costs[row - 1, column] + 1:
            missing.append(template_words[row := row - 1])
        else:
            added.append(words[column := column - 1])
    return Alignment(
        column,
        end,
        int(costs[-1, end]),
        tuple(reversed(missing)),
        tuple(reversed(added)),
    )


class _Match(NamedTuple):
    template: LicenseTemplate
    saved_bytes: int
    alignment: Alignment

    def shifted(self, offset: int) -> "_Match":
        start, end, *differences = self.alignment
        return self._replace(
            alignment=Alignment(start + offset, end + offset, *differences)
        )

    @property
    def strength(self) -> tuple[int, int, int]:
        """Ranking key: span length minus an edit penalty, then fewest differing decisive words, then bytes saved."""
        start, end, edits, missing, added = self.alignment
        return (
            end - start - 2 * edits,
            -len(DECISIVE_WORDS.intersection(missing + added)),
            self.saved_bytes,
        )

    @property
    def verdict(self) -> str:
        _, _, edits, missing, added = self.alignment
        is_version_missing = self.template.form not in ("terms", "grant") and any(
            word[0].isdigit() for word in missing
        )
        if is_version_missing or DECISIVE_WORDS.intersection(missing + added):
            return "altered"
        return "reworded" if edits else "exact"


class _LicenseScanner:
    """Matches texts against templates using their compressors. Built once per worker."""

    def __init__(self, templates: tuple[LicenseTemplate, ...], tolerance: float):
        self._templates = templates
        self._wordings = [
            tuple(map(_normalize_word, _WORD.findall(template.wording)))
            for template in templates
        ]
        self._vocabulary = {
            word: word_id for word_id, word in enumerate(set().union(*self._wordings))
        }
        counts = [self._counts(words) for words in self._wordings]
        self._word_counts = np.array(counts, np.int64).reshape(
            len(templates), len(self._vocabulary)
        )
        self._allowed_edits = tolerance * self._word_counts.sum(axis=1)
        max_words = max(map(len, self._wordings), default=1)
        self._most_edits = int(tolerance * max_words)
        self._longest = max_words + self._most_edits + 1
        self._plain = _build_compressor(())
        self._compressors = [_build_compressor(words) for words in self._wordings]
        self._own_sizes = np.array(
            [
                len(self._plain.compress(_encode_words(words)))
                for words in self._wordings
            ]
        )
        # Cache matches, since the same notices recur throughout a corpus.
        self._matches = lru_cache(maxsize=4096)(self._find_matches)

    def findings(self, text: str) -> list[tuple]:
        """Return the license statements in text order, keeping only the strongest of any overlapping matches."""
        tokens = list(_WORD.finditer(text))
        words = tuple(_normalize_word(token[0]) for token in tokens)
        matches = [
            match.shifted(start)
            for start, end in self._blocks(words)
            for match in self._matches(words[start:end])
        ]
        is_covered = np.zeros(len(words), bool)
        findings_by_start = {}
        for match in sorted(matches, key=lambda match: match.strength, reverse=True):
            start, end, _, missing, added = match.alignment
            if not is_covered[start:end].any():
                is_covered[start:end] = True
                span = (tokens[start].start(), tokens[end - 1].end())
                differences = map(" ".join, (missing, added))
                findings_by_start[start] = (
                    *match.template[:2],
                    match.verdict,
                    *span,
                    match.saved_bytes,
                    *differences,
                )
        return [findings_by_start[start] for start in sorted(findings_by_start)]

    def _blocks(self, words: tuple[str, ...]) -> Iterator[tuple[int, int]]:
        """Yield the start and end of each candidate block.

        Segments are split only at out-of-vocabulary runs too long for any match to contain. Blocks within a segment
        overlap by the maximum match length.
        """
        vocab_positions = np.flatnonzero([word in self._vocabulary for word in words])
        for segment in np.split(
            vocab_positions,
            np.flatnonzero(np.diff(vocab_positions) > self._most_edits + 1) + 1,
        ):
            for start in (
                range(segment[0], segment[-1] + 1, self._longest)
                if len(segment)
                else ()
            ):
                end = min(start + 2 * self._longest, segment[-1] + 1)
                if re.search(LICENSE_PREFILTER_PATTERN, " ".join(words[start:end])):
                    yield start, end

    def _counts(self, words: Sequence[str]) -> np.ndarray:
        """Count the occurrences of each vocabulary word."""
        word_ids = np.array(
            [self._vocabulary[word] for word in words if word in self._vocabulary],
            np.int64,
        )
        return np.bincount(word_ids, minlength=len(self._vocabulary))

    def _candidates(self, block: tuple[str, ...]) -> Iterator[tuple[int, int, int]]:
        """Yield (index, bytes saved, missing word count) for each template that could match, in rank order."""
        # Each template word missing from the block costs one edit.
        missing_counts = np.maximum(self._word_counts - self._counts(block), 0).sum(
            axis=1
        )
        candidates = np.flatnonzero(missing_counts <= self._allowed_edits)
        if not len(candidates):
            return
        encoded = _encode_words(block)
        conditional_sizes = np.array(
            [len(self._compressors[index].compress(encoded)) for index in candidates]
        )
        saved_bytes = len(self._plain.compress(encoded)) - conditional_sizes
        # Weight savings by template coverage; otherwise long templates would rank first on common phrases alone.
        ranking = np.argsort(
            -saved_bytes * np.abs(saved_bytes) / self._own_sizes[candidates],
            kind="stable",
        )
        yield from zip(
            *(
                values[ranking].tolist()
                for values in (candidates, saved_bytes, missing_counts[candidates])
            )
        )

    def _find_matches(self, block: tuple[str, ...]) -> tuple[_Match, ...]:
        """Find the block's strongest match within the tolerance, then recurse on the words before and after it."""
        if not re.search(LICENSE_PREFILTER_PATTERN, " ".join(block)):
            return ()
        best = None
        for index, saved_bytes, missing_count in self._candidates(block):
            template_words = self._wordings[index]
            strength_upper_bound = (
                len(template_words) - 2 * missing_count,
                0,
                saved_bytes,
            )
            if best and strength_upper_bound <= best.strength:
                continue
            match = _Match(
                self._templates[index], saved_bytes, align(template_words, block)
            )
            if match.alignment.edits <= self._allowed_edits[index] and (
                not best or match.strength > best.strength
            ):
                best = match
        if not best:
            return ()
        before = self._matches(block[: best.alignment.start])
        after = self._matches(block[best.alignment.end :])
        return *before, best, *(match.shifted(best.alignment.end) for match in after)


_get_scanner = cache(_LicenseScanner)


def _scan_texts(
    templates: tuple[LicenseTemplate, ...], tolerance: float, texts: pa.Array
) -> pa.Array:
    scanner = _get_scanner(templates, tolerance)
    prefiltered = pc.if_else(
        pc.match_substring_regex(texts, LICENSE_PREFILTER_PATTERN, ignore_case=True),
        texts,
        "",
    )
    return pa.array(
        [scanner.findings(text) if text else [] for text in prefiltered.to_pylist()],
        pa.list_(_FINDING_TYPE),
    )


def _normalize_word(word: str) -> str:
    normalized = word.lower().removesuffix(".0")
    return _SPELLING_VARIANTS.get(normalized, normalized)


def _encode_words(words: Sequence[str]) -> bytes:
    """Encode words as bytes, padded so Zstandard's match finder, which stops before the end, reaches the last words."""
    return f" {' '.join(words)} ".encode() + bytes(16)


def _build_compressor(template_words: Sequence[str]) -> zstandard.ZstdCompressor:
    content = _encode_words(template_words).rstrip(b"\0")
    dictionary = (
        zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
        if template_words
        else None
    )
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False, write_dict_id=False
    )
