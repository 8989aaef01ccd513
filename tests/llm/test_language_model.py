"""Test deleted interpolation against a dictionary-based reference implementation."""

from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseload.llm import queries
from caseload.llm.language_model import mixture_weights, score_documents
from tests.llm.corpora import make_documents_df, lower_words, make_edge_case_rows

HELD_OUT = "pmod(doc_id, 5) = 1"


def extract_ngrams(text, order):
    """Return the text's n-grams, using a space as the start token and an empty string as the end token."""
    tokens = [" "] * (order - 1) + lower_words(text) + [""]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def count_ngrams(texts, order):
    ngram_counts = Counter(
        ngram[start:]
        for text in texts
        for ngram in extract_ngrams(text, order)
        for start in range(order)
    )
    context_counts = Counter()
    for ngram, count in ngram_counts.items():
        context_counts[ngram[:-1]] += count
    return ngram_counts, context_counts


def score_ngram(
    ngram,
    ngram_counts,
    context_counts,
    vocab_size,
    deleted_ngrams=Counter(),
    deleted_contexts=Counter(),
):
    """Return the n-gram's bucket and its probability under each mixture component."""
    suffixes = [ngram[start:] for start in reversed(range(len(ngram)))]
    totals = [
        context_counts[suffix[:-1]] - deleted_contexts[suffix[:-1]]
        for suffix in suffixes
    ]
    bucket = tuple((count.bit_length() + 1) // 2 for count in totals[1:])
    estimates = [
        (ngram_counts[suffix] - deleted_ngrams[suffix]) / max(count, 1)
        for suffix, count in zip(suffixes, totals)
    ]
    return bucket, [1 / (vocab_size + 1), *estimates]


def training_texts(rows):
    return [text for doc_id, text in rows if doc_id is None or doc_id % 5 != 1]


@pytest.fixture(scope="module", params=[1, 3])
def fitted(request, spark):
    model = score_documents(
        make_documents_df(spark, make_edge_case_rows()),
        F.expr(HELD_OUT),
        request.param,
        block_bytes=20_000,
    )
    return request.param, model


def test_scores_match_reference_implementation(fitted):
    order, model = fitted
    ngram_counts, context_counts = count_ngrams(
        training_texts(make_edge_case_rows()), order
    )
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    expected = []
    for doc_id, text in make_edge_case_rows():
        token_counts, score = [
            ngram_counts[ngram[-1:]] for ngram in extract_ngrams(text, order)
        ], 0
        for ngram in extract_ngrams(text, order):
            bucket, estimates = score_ngram(
                ngram, ngram_counts, context_counts, vocab_size
            )
            active_mask = np.array([1, 1, *bucket]) > 0
            score += log10(
                np.dot(
                    model.weights.get(bucket, active_mask / active_mask.sum()),
                    estimates,
                )
            )
        base_score = sum(
            log10((count + 0.5) / (context_counts[()] + 0.5 * (vocab_size + 1)))
            for count in token_counts
        )
        held_out = doc_id is not None and doc_id % 5 == 1
        expected.append(
            (
                doc_id,
                held_out,
                len(token_counts),
                sum(count > 0 for count in token_counts),
                context_counts[()],
                base_score,
                score,
            )
        )

    def sort_key(row):
        return str(row[:4]), row[5]

    for actual_row, expected_row in zip(
        sorted(model.scores.collect(), key=sort_key),
        sorted(expected, key=sort_key),
        strict=True,
    ):
        assert actual_row[:7] == pytest.approx(expected_row)


def test_weights_maximise_leave_one_document_out_likelihood(fitted):
    order, model = fitted
    texts = training_texts(make_edge_case_rows())
    ngram_counts, context_counts = count_ngrams(texts, order)
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    estimates_by_bucket = defaultdict(list)
    for text in texts:
        doc_ngrams, doc_contexts = count_ngrams([text], order)
        for ngram in extract_ngrams(text, order):
            bucket, estimates = score_ngram(
                ngram,
                ngram_counts,
                context_counts,
                vocab_size,
                doc_ngrams,
                doc_contexts,
            )
            estimates_by_bucket[bucket].append(estimates)

    assert set(model.weights) == set(estimates_by_bucket)
    for bucket, estimates in estimates_by_bucket.items():
        estimates = np.array(estimates)
        active_mask = np.array([1, 1, *bucket]) > 0
        optimal_weights = mixture_weights(
            estimates, np.ones(len(estimates)), active_mask
        )
        assert sum(model.weights[bucket]) == pytest.approx(1)
        assert (np.array(model.weights[bucket]) > 0).tolist() == active_mask.tolist()
        assert (
            np.log(estimates @ model.weights[bucket]).mean()
            > np.log(estimates @ optimal_weights).mean() - 0.03
        )


def test_expectation_maximisation_recovers_known_mixture():
    distributions = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    counts = 1e6 * distributions @ [0.25, 0.75]
    assert mixture_weights(distributions, counts, np.ones(2)) == pytest.approx(
        [0.25, 0.75], abs=1e-3
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    model_score, base_score = scores_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < model_score < 0


def test_scores_are_zero_without_training_data(spark):
    scores_df = score_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]), F.lit(True)
    ).scores
    assert sorted(row[:7] for row in scores_df.collect()) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]


def test_empty_input_returns_no_scores(spark):
    assert score_documents(make_documents_df(spark, [])).scores.count() == 0
