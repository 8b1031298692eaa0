"""Tests for detecting license statements embedded in synthetic text."""

import re

import pytest

from tallyfx.llm import queries
from tallyfx.llm.corpus import CorpusReader
from tallyfx.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyfx.llm.licenses import align, scan_licenses
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support.comparison import collect_sorted_rows

LICENSE_TEXTS = {
    (template.license, template.form): template.wording for template in TEMPLATES
}


def test_alignment_reports_missing_and_added_words():
    assert align("a b c d e f g".split(), "x a b z d y e f g x".split()) == (
        1,
        9,
        2,
        ("c",),
        ("z", "y"),
    )
    assert align("a b c d".split(), "x a b d".split())[2:4] == (1, ("c",))


def test_detects_and_distinguishes_all_templates(spark):
    cases = [(template, seed) for template in TEMPLATES for seed in range(6)]
    texts = [
        f"{generate_text(case, 30)}\n{case[0].wording}\n{generate_text((case, 1), 5 * case[1])}"
        for case in cases
    ]
    matches_df = scan_licenses(documents(spark, enumerate(texts)))
    expected = [
        (doc_id, template.license, template.form, "exact")
        for doc_id, (template, _) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(matches_df, "doc_id", "license", "form", "verdict")
        == expected
    )


@pytest.mark.parametrize("form", ["grant", "terms"])
def test_reports_word_level_diff_for_modified_text(spark, form):
    terms = LICENSE_TEXTS["MIT", form]
    header = LICENSE_TEXTS["GPL-3.0-or-later", "header"]
    texts = [
        terms.upper().replace("\n", "\n * "),
        terms.replace("any person", "any living soul"),
        terms.replace("is hereby", "is not hereby"),
        "Made available under the GNU General Public License, version 9.",
        f"We lost our driving licence, and our rights. {header[:80]}",
    ]
    matches_df = scan_licenses(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(
        matches_df, "doc_id", "verdict", "missing_words", "added_words"
    ) == [
        (0, "exact", "", ""),
        (1, "reworded", "person", "living soul"),
        (2, "altered", "", "not"),
        (3, "altered", "2", ""),
    ]


@pytest.mark.parametrize("form", ["grant", "terms"])
def test_detects_license_with_long_inserted_clause(spark, form):
    clause = "except arms dealers tobacco growers casinos oil traders whalers spammers"
    text = LICENSE_TEXTS["MIT", form].replace(
        "permit persons", f"permit persons ({clause})"
    )
    matches_df = scan_licenses(documents(spark, [(1, text)]))
    assert collect_sorted_rows(matches_df, "license", "verdict", "added_words") == [
        ("MIT", "altered", clause)
    ]


def test_compares_text_after_grant_clauses(spark):
    restriction = "The Software shall be used for Good, not Evil."
    texts = [
        LICENSE_TEXTS["MIT", "terms"].replace(
            "THE SOFTWARE IS PROVIDED", f"{restriction} THE SOFTWARE IS PROVIDED"
        ),
        LICENSE_TEXTS["Zlib", "terms"].replace(
            "may\n    not be removed", "may be removed"
        ),
        LICENSE_TEXTS["BSD-3-Clause", "terms"].replace(
            "3. Neither",
            """3. All advertising materials mentioning features or use of this software must display the following
            acknowledgement: This product includes software developed by the gardeners. 4. Neither""",
        ),
        LICENSE_TEXTS["MIT", "terms"].partition("THE SOFTWARE IS PROVIDED")[0]
        + restriction,
    ]
    matches = collect_sorted_rows(
        scan_licenses(documents(spark, enumerate(texts))),
        "doc_id",
        "license",
        "form",
        "verdict",
    )
    assert matches == [
        (0, "MIT", "terms", "altered"),
        (1, "Zlib", "terms", "altered"),
        (2, "BSD-4-Clause", "terms", "reworded"),
        (3, "MIT", "grant", "exact"),
    ]


def test_unknown_version_matches_same_license_family(spark):
    header = LICENSE_TEXTS["LGPL-2.1-or-later", "header"].replace("2.1", "2")
    [match] = scan_licenses(
        documents(spark, [(1, f"{header} See the GNU General Public License.")])
    ).collect()
    assert match.license.startswith("LGPL") and (match.verdict, match.added_words) == (
        "altered",
        "2",
    )


def test_abbreviated_names_resolve_to_correct_version(spark):
    texts = [
        "Released under the GPLv3.",
        "Released under the LGPLv2.1.",
        "Text is available under CC-BY-SA-3.0.",
    ]
    matches_df = scan_licenses(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(matches_df, "doc_id", "license") == [
        (0, "GPL-3.0"),
        (1, "LGPL-2.1"),
        (2, "CC-BY-SA-3.0"),
    ]


def test_detects_notice_when_similar_templates_rank_higher(spark):
    # With these prefixes, at least six other templates rank above the correct one.
    texts = [
        f"{generate_text(seed, 12)}\nLicensed under CC BY-NC 4.0."
        for seed in (609, 706, 1040, 1108)
    ]
    matches_df = scan_licenses(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(matches_df, "doc_id", "license", "verdict") == [
        (doc_id, "CC-BY-NC-4.0", "exact") for doc_id in range(4)
    ]


def test_detects_notice_next_to_mention_of_another_license(spark):
    texts = [
        "Unlike the GNU Lesser General Public License, this is released under the MIT License.",
        "See the GNU General Public License for more details. All rights reserved.",
    ]
    matches_df = scan_licenses(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(matches_df, "doc_id", "license") == [
        (0, "MIT"),
        (1, "LicenseRef-All-Rights-Reserved"),
    ]


def test_returns_spans_for_all_statements_in_long_text(spark):
    notices = "Ünder 😀 the sun. All rights reserved. Released under the MIT licence, or under CC BY-SA 4.0.\n"
    text = generate_text("long", 50_000) + " " + notices * 100
    matches = scan_licenses(documents(spark, [(1, text)])).collect()
    spans = [text[row.start : row.end] for row in matches]
    assert (
        spans
        == ["All rights reserved", "under the MIT licence", "under CC BY-SA 4.0"] * 100
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "All rights reserved."),
        (3, "All rights reserved"),
        (3, "All rights reserved"),
    ]
    assert collect_sorted_rows(
        scan_licenses(with_conflicting_columns(documents(spark, rows), "license")),
        "doc_id",
    ) == [(None,), (3,), (3,)]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_accepts_custom_templates_only_with_cue_word(spark):
    docs = documents(
        spark, [(1, "Shared under the Made Up Garden License. All rights reserved.")]
    )
    custom_template = LicenseTemplate(
        "Garden", "notice", "under the Made Up Garden License"
    )
    assert collect_sorted_rows(scan_licenses(docs, [custom_template]), "license") == [
        ("Garden",)
    ]
    with pytest.raises(ValueError, match="cue"):
        scan_licenses(docs, [LicenseTemplate("Free", "notice", "do as you like")])


def test_report_finds_all_license_notices(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = collect_sorted_rows(
        CorpusReader(spark, data_dir).documents(), "doc_id", "text"
    )
    notice_pattern = re.compile(
        r"(licensed|released)\W+under|all\W+rights\W+reserved", re.IGNORECASE
    )
    expected = [
        (doc_id, "exact")
        for doc_id, text in texts
        for _ in notice_pattern.finditer(text)
    ]
    assert (
        expected
        and collect_sorted_rows(
            queries.license_statements(spark, data_dir), "doc_id", "verdict"
        )
        == expected
    )
