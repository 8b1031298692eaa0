"""Finding and redacting identifiers. All addresses and numbers here are made up for the tests."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfx.llm import queries
from tallyfx.llm.corpus import CorpusReader
from tallyfx.llm.deobfuscation import PII_PREFILTER_PATTERN, Edit, NormalizedText
from tallyfx.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    redacted,
    find_spans,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparison import collect_sorted_rows


def find_reference_spans(text):
    """Return (kind, start, end) PII spans using unoptimized reference patterns."""

    def get_reversed_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]

    def passes_luhn(candidate):
        return (
            sum(
                get_reversed_digits(candidate)[::2]
                + [
                    2 * digit - 9 * (digit > 4)
                    for digit in get_reversed_digits(candidate)[1::2]
                ]
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 16 <= len(get_reversed_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 8 <= len(get_reversed_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"a_@.- +(1Ｏ２\u200b⑩",
    "b.c",
    "1.2.",
    "256",
    "0007",
    "4111111111111111",
    " at ",
    " dot ",
    "[at]",
    "one ",
    "&#64;",
    "&commat;",
    "%40",
    " AT ",
    "_at_",
    "_dot_",
    "-dot-",
    " . ",
    " point ",
    "com",
    " arroba ",
    " @ ",
    "a b ",
    "plus ",
    "double ",
    "oh, ",
    "\n",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_and_all_spans_are_in_bounds(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert not spans or re.search(PII_PREFILTER_PATTERN, text, re.IGNORECASE)


OBFUSCATED_PII_CASES = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo(at)example.com"),
    ("email", "jo dot doe at mail dot example dot com"),
    ("email", "JO AT EXAMPLE DOT COM"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "jо@ехаmple.com"),
    ("email", "j\u200bo\u200b@example.com"),
    ("email", "jo AT example.com"),
    ("email", "jo_at_example_dot_com"),
    ("email", "jo-at-mail-dot-example-dot-com"),
    ("email", "jo  [at]  example  [dot]  com"),
    ("email", "jo at\nexample dot com"),
    ("email", "jo @ example . com"),
    ("email", "j o @ e x a m p l e . c o m"),
    ("email", "jo arroba example punto com"),
    ("email", "jo (ät) example (punkt) test"),
    ("email", "&#106;o&#x40;example&period;co&#109;"),
    ("email", "jo%40example.com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "192 . 0 . 2 . 17"),
    ("ip", "un neuf deux point zéro point deux point un sept"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("ip", "١٩٢.٠.٢.١٧"),
    ("card", "four one one one 1111 1111 one one one one"),
    ("card", "four one one one, one one one one, one one one one, one triple one"),
    ("card", "4l11 1111 1111 1111"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("phone", "plus one two zero two five five five zero one four three"),
    ("phone", "plus one two oh two double five five oh one four three"),
    ("phone", "+49 drei null fünf fünf fünf null eins"),
]


@pytest.mark.parametrize(("kind", "disguise"), OBFUSCATED_PII_CASES)
def test_obfuscated_pii_maps_to_exact_source_span(kind, disguise):
    text = f"😀 ﬁrst two three, write at {disguise}, and that is all."
    assert [
        (span.kind, text[span.start : span.end])
        for span in find_spans(text)
        if span.disguised
    ] == [(kind, disguise)]
    assert redacted(text) == text.replace(disguise, f"<{kind.upper()}>")


NON_PII_TEXTS = [
    "Look at example.com at one.",
    "LOOK AT EXAMPLE.COM",
    "Look at the dot com boom.",
    "They worked at a dot com.",
    "A polka dot dress at nine",
    "See stay-at-home.example for more.",
    "We are at home . Then we leave .",
    "Sales fell at one point 3rd quarter",
    "un 111111111111117",
    "Tom &amp; Ann gave 100%40 times.",
    "Привет",
]


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_prose_has_no_false_positives(text):
    assert not find_spans(text)


@pytest.mark.parametrize("after", [" . Then", " point taken", ", one day"])
def test_redaction_preserves_text_after_email(after):
    assert redacted(f"jo@example.com{after}") == f"<EMAIL>{after}"


def test_redacts_number_exposed_by_another_redaction():
    assert redacted("4111111111111111 1.2.3.4") == "<CARD> <IP>"


def test_offsets_map_to_source_after_expanding_shrinking_and_deleting_edits():
    def get_first_pass_edits(_):
        return [Edit(0, 1, ""), Edit(1, 2, "BBB"), Edit(3, 6, "-")]

    normalized = NormalizedText(
        "abcdefg", [get_first_pass_edits, lambda _: [Edit(2, 4, "x")]]
    )
    assert normalized.text == "BBx-g"
    assert [normalized.source_span(offset, offset + 1) for offset in range(5)] == [
        (1, 2),
        (1, 2),
        (1, 3),
        (3, 6),
        (6, 7),
    ]


def test_dataframe_api_handles_edge_cases_and_all_obfuscations(spark):
    long_text = f"{'a' * 300_000} {'7' * 300_000}.1.1.1 {generate_text(1, 20_000)} jo@example.com"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "nothing here"),
        (4, "nothing here"),
        *((None, text) for _, text in OBFUSCATED_PII_CASES),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "personal_data")
    result_rows = find_personal_data(docs).collect()
    assert [len(row.personal_data) > 0 for row in result_rows] == [
        False,
        False,
        True,
        False,
        False,
    ] + [True] * len(OBFUSCATED_PII_CASES)
    assert_extra_columns_preserved(result_rows)
    expected = [
        None,
        "",
        long_text.replace("jo@example.com", "<EMAIL>"),
        "nothing here",
        "nothing here",
    ]
    assert [row.text for row in redact_personal_data(docs).collect()] == expected + [
        f"<{kind.upper()}>" for kind, _ in OBFUSCATED_PII_CASES
    ]
    assert redact_personal_data(find_personal_data(documents(spark, []))).count() == 0


def test_report_matches_reference(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for doc_id, text in collect_sorted_rows(
        CorpusReader(spark, data_dir).documents(), "doc_id", "text"
    ):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_reference_spans(text)
        )
        counts = (
            serialized_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert collect_sorted_rows(queries.personal_data_spans(spark, data_dir)) == expected
