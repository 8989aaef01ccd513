"""Test licence detection on synthetic texts, and banded alignment against a dynamic programming reference."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseload.llm import queries
from caseload.llm.__main__ import main
from caseload.llm.license_templates import LicenseTemplate, default_templates
from caseload.llm.licenses import align, scan_licenses
from caseload.sources.tables import read_table
from tests.llm.corpora import TextGenerator, make_documents_df, make_edge_case_rows

MIT = default_templates()[0].text
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def matches(spark, *texts, **options):
    return [
        row.matches
        for row in scan_licenses(make_documents_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    ]


@given(SEQUENCES, SEQUENCES, st.integers(-3, 8), st.integers(0, 6))
def test_alignment_is_optimal_within_band(template, text, diagonal, band):
    best_scores = Counter()
    for i, template_word in enumerate(template):
        for j, word in enumerate(text):
            if abs(j - i - diagonal) <= band:
                match_score = 2 if word == template_word else -1
                best_scores[i, j] = max(
                    0,
                    best_scores[i - 1, j - 1] + match_score,
                    best_scores[i - 1, j] - 1,
                    best_scores[i, j - 1] - 1,
                )
    score, pairs = align(np.array(template), np.array(text), diagonal, band)
    assert score == max(best_scores.values(), default=0)
    assert all(template[i] == text[j] for i, j in pairs) and 2 * len(pairs) >= score


def test_each_template_matches_only_itself(spark):
    generator = TextGenerator()
    templates = default_templates()
    texts = [
        f"{generator.text(30)}\n{template.text}\n{generator.text(30)}"
        for template in templates
    ]
    for template, text, doc_matches in zip(
        templates, texts, matches(spark, *texts), strict=True
    ):
        assert [
            (match.license, match.kind, match.coverage) for match in doc_matches
        ] == [(template.license, template.kind, 1)]
        assert text[doc_matches[0].start : doc_matches[0].end] == template.text.rstrip(
            "./"
        )


def test_edits_reduce_coverage_but_formatting_does_not(spark):
    commented = "© é\n" + "\n".join(
        f" * {line}" for line in MIT.replace('"', "”").lower().splitlines()
    )
    edited = MIT.replace(
        "THE AUTHORS OR COPYRIGHT\nHOLDERS",
        "ACME WIDGETS OF SPRINGFIELD AND ALL ITS STAFF",
    )
    results = matches(spark, commented, edited, MIT[:800], MIT[:200])
    assert [[match.license for match in doc_matches] for doc_matches in results] == [
        ["MIT"],
        ["MIT"],
        ["MIT"],
        [],
    ]
    assert (
        1
        == results[0][0].coverage
        > results[1][0].coverage
        > 0.95
        > results[2][0].coverage
        > 0.7
    )


@pytest.mark.parametrize(
    ("name", "last_words"),
    [
        ("ISC", "PERFORMANCE OF THIS SOFTWARE"),
        ("BSD-2-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("Unlicense", "unlicense.org"),
    ],
)
def test_coverage_and_span_use_full_license_text(spark, name, last_words):
    template = next(
        candidate
        for candidate in default_templates()
        if candidate[:2] == (name, "text")
    )
    text = " ".join(template.text.split())
    (full_match,), (opening_match,), remainder_matches = matches(
        spark, text, template.opening, template.text[len(template.opening) :]
    )
    assert (full_match.license, full_match.coverage, full_match.start) == (
        name,
        1,
        0,
    ) and text[: full_match.end].endswith(last_words)
    assert opening_match.license == name and opening_match.coverage < 0.5
    assert remainder_matches == []


def test_notice_requires_keywords_and_each_occurrence_is_reported(spark):
    other_notices = "Released under the Zlib License. Licensed under the Apache License, Version 1.1. Some rights reserved."
    repeated = "All rights reserved. " * 300
    results = matches(
        spark,
        other_notices,
        "Licensed under the MIT license",
        repeated,
        "All rights",
        "reserved",
    )
    assert [[match.coverage for match in doc_matches] for doc_matches in results] == [
        [],
        [0.8],
        [1] * 300,
        [],
        [],
    ]


def test_custom_templates(spark):
    custom_templates = [
        LicenseTemplate("House", "notice", "for use within this house only")
    ]
    assert matches(
        spark, "Only for use within this old house only!", templates=custom_templates
    )[0][0][:3] == ("House", "notice", 1)
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            make_documents_df(spark, []),
            [LicenseTemplate("Short", "notice", "too short")],
        )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_without_licenses_are_preserved(spark, rows):
    scanned_rows = scan_licenses(make_documents_df(spark, rows)).collect()
    assert Counter(
        (row.doc_id, *row.licenses, *row.matches) for row in scanned_rows
    ) == Counter(row[:1] for row in rows)


def test_cli_detects_notices_in_sample_data(spark, sample_dir, out):
    main(["license_findings", sample_dir, out])
    docs_df = queries.read_table(spark, sample_dir, "documents")
    scanned_rows = read_table(spark, out).join(docs_df, "doc_id").collect()
    notices = {
        "the mit license": "MIT",
        "cc by-nc 4.0": "CC-BY-NC-4.0",
        "public license, version 3": "GPL-3.0",
    }
    for phrase, name in notices.items():
        rows_with_notice = [row for row in scanned_rows if phrase in row.text.lower()]
        assert rows_with_notice and all(
            name in row.licenses for row in rows_with_notice
        )
