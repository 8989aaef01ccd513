"""Test text statistics against a Python reference, and robust estimates against known distributions and labels."""

from collections import Counter

import numpy as np
import pytest

from caseload.frames import create_literal_df
from caseload.llm import queries, robust
from caseload.llm.quality import COUNT_COLUMNS, evaluate_quality, filter_by_quality
from tests.llm.corpora import (
    TextGenerator,
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    words,
)


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_and_base_rules_match_reference(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a #b\n\na #b\r\n \n \na #b\n<|>", None, None),
        (2, "p q r " * 2 + "s t u v w x"),
    ]
    quality_df = evaluate_quality(make_documents_df(spark, rows))
    assert collect_multiset(
        quality_df, "doc_id", *COUNT_COLUMNS[:5], "base_failed"
    ) == Counter((row[0], *reference_counts(row[1])) for row in rows)
    assert (
        quality_df.filter(
            "kept IS NULL OR (kept AND base_failed) OR (distance IS NULL) <> base_failed"
        ).count()
        == 0
    )


def test_outlier_detection_is_per_source_and_resists_masking(spark):
    generator = TextGenerator(4)

    def make_tabular_text():
        return generator.text(generator.randint(80, 300)).replace(" ", "| ")

    clean_rows = [
        (generator.text(generator.randint(50, 400)), "en", source)
        for source in ["web"] * 120 + [None, "tiny"]
    ]
    tabular_rows = [(make_tabular_text(), "en", "tables") for _ in range(60)]
    low_quality_rows = [(make_tabular_text(), "en", "web") for _ in range(45)] + [
        (generator.text(90).upper(), "en", "web")
    ] * 400
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, *row)
            for doc_id, row in enumerate(clean_rows + tabular_rows + low_quality_rows)
        ],
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_multiset(filtered_df, "text", "lang", "source") == Counter(
        clean_rows + tabular_rows
    )


def test_repetition_tolerance_applies_only_to_short_texts(spark):
    generator = TextGenerator(6)

    def make_repeated_line_text(n_unique, n_repeated):
        unique_lines = [generator.text(30).replace("\n", " ") for _ in range(n_unique)]
        return "\n".join(unique_lines + ["anthed"] * n_repeated)

    def make_repeated_passage_text(prefix_length, passage_length):
        return " ".join(
            [generator.text(prefix_length), *[generator.text(passage_length)] * 2]
        ).replace("\n", " ")

    valid_texts = [generator.text(generator.randint(50, 400)) for _ in range(100)] + [
        make_repeated_line_text(2, 5),
        make_repeated_passage_text(32, 14),
    ]
    texts = [
        *valid_texts,
        make_repeated_line_text(50, 120),
        make_repeated_passage_text(1600, 700),
    ]
    quality_df = evaluate_quality(make_documents_df(spark, enumerate(texts)))
    assert collect_multiset(quality_df, "doc_id", "base_failed", "kept") == Counter(
        (n, False, n < len(valid_texts)) for n in range(len(texts))
    )


def test_mcd_is_robust_to_20_percent_multivariate_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    inliers = rng.multivariate_normal([3, -1], covariance, 4000)
    outliers = rng.multivariate_normal([4.5, -2.5], 0.05 * np.eye(2), 1000)
    rows = [(1, *point) for point in np.vstack([inliers, outliers]).tolist()] + [
        (2, 7.0, 7.0)
    ]
    points_df = create_literal_df(
        spark, {"group": "long", "x": "double", "y": "double"}, rows
    ).repartition(4)
    estimates = {
        row.group: row
        for row in robust.fit_mcd(points_df, {"x": 0.01, "y": 0.01}).collect()
    }
    whitener = np.reshape(estimates[1].whitener, (2, 2))
    assert estimates[1].center == pytest.approx([3, -1], abs=0.06)
    assert np.linalg.inv(whitener.T @ whitener) == pytest.approx(covariance, abs=0.1)
    assert (estimates[2].center, estimates[2].whitener) == (
        [7, 7],
        pytest.approx([100, 0, 0, 100]),
    )


@pytest.mark.parametrize(
    ("share", "degrees", "value"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.975, 6, 14.449)],
)
def test_chi_square_quantiles(share, degrees, value):
    assert robust.chi_square_quantile(share, degrees) == pytest.approx(value, abs=1e-3)


def test_quality_results_match_sample_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        quality_df.filter("n_words >= 50"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(make_documents_df(spark, [])).count() == 0
