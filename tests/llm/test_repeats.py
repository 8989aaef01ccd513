"""Test byte-level and passage-level deduplication against a brute-force sliding-window reference."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseload.llm import queries, queries_sql
from caseload.llm.substring_dedup import remove_repeated_passages
from caseload.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    collect_in_corpus_order,
    make_edge_case_rows,
    words,
)
from tests.support import assert_matches_sql

# A single block, multiple blocks, and multiple blocks with every repeated anchor treated as a hot key.
LAYOUTS = [
    {"block_bytes": 2**30},
    {"block_bytes": 8000},
    {"block_bytes": 8000, "hot_anchor": 1},
]


def utf8(text):
    return (text or "").encode()


def brute_force_repeats(docs_df, tokenize, window_size):
    """Yield each document's ID, token count, removed spans and retained tokens (bytes or words)."""
    seen = set()
    for doc_id, text in collect_in_corpus_order(docs_df):
        tokens = tokenize(text)
        removed_mask = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            window = tokens[start : start + window_size]
            if window in seen:
                removed_mask[start : start + window_size] = [True] * window_size
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if is_removed
        ]
        retained = [
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        ]
        yield doc_id, len(tokens), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained


def make_small_alphabet_texts(separator, length_limit):
    """Generate texts from a two-letter alphabet so that partial matches of every length are common."""
    rng = Random(3)
    return [
        (
            doc_id,
            separator.join(rng.choices("ab", [5, 1], k=rng.randrange(length_limit))),
        )
        for doc_id in range(150)
    ]


def collect_results(df):
    return Counter(
        (row[0], row[1], row[2], tuple(map(tuple, row[3])), row[4])
        for row in df.collect()
    )


@pytest.mark.parametrize("layout", LAYOUTS, ids=str)
@pytest.mark.parametrize(
    ("rows", "size"),
    [(make_edge_case_rows(), 100), (make_small_alphabet_texts("", 400), 29)],
    ids=["odd", "dense"],
)
def test_byte_deduplication_matches_reference(spark, rows, size, layout):
    docs_df = make_documents_df(spark, rows)
    expected = [
        (doc_id, n, n - len(retained), spans, bytes(retained))
        for doc_id, n, spans, retained in brute_force_repeats(docs_df, utf8, size)
    ]
    assert collect_results(remove_repeated_bytes(docs_df, size, **layout)) == Counter(
        expected
    )


@pytest.mark.parametrize("layout", LAYOUTS, ids=str)
@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), make_small_alphabet_texts(" \n", 200)],
    ids=["odd", "dense"],
)
def test_passage_deduplication_matches_reference(spark, rows, layout):
    docs_df = make_documents_df(spark, rows)
    reference_rows = brute_force_repeats(docs_df, lambda text: tuple(words(text)), 20)
    expected = [
        (doc_id, n, n - len(retained), spans, " ".join(retained))
        for doc_id, n, spans, retained in reference_rows
    ]
    assert collect_results(remove_repeated_passages(docs_df, **layout)) == Counter(
        expected
    )


@given(
    st.lists(st.sampled_from([0, 0, 0, 0, 0, 0, 0, 1, 255]), max_size=300).map(bytes),
    st.integers(8, 30),
)
def test_suffix_sort_compares_only_up_to_depth(data, depth):
    starts = np.arange(len(data) - depth + 1)
    sorted_starts, is_group_start = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, depth
    )
    assert sorted_starts.tolist() == sorted(
        starts.tolist(), key=lambda start: data[start : start + depth]
    )
    windows = [data[start : start + depth] for start in sorted_starts]
    assert is_group_start.tolist() == [
        window != previous for previous, window in zip([None, *windows], windows)
    ]


def test_split_multibyte_character_is_replaced_only_in_text_column(spark):
    row = (
        remove_repeated_bytes(
            make_documents_df(spark, [(1, "abcdefgé"), (2, "abcdefgè!")]), 8
        )
        .filter("doc_id = 2")
        .first()
    )
    assert (row.kept, row.text) == (b"\xa8!", "�!")


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "null"])
def test_handles_empty_input_and_null_text(spark, remove, rows):
    assert collect_multiset(
        remove(make_documents_df(spark, rows)), "n_removed", "text"
    ) == Counter([(0, "")] * len(rows))


def test_sample_data_digests_match_reference(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    assert collect_multiset(
        queries.repeated_byte_removal(spark, sample_dir), "*"
    ) == Counter(
        (doc_id, n, n - len(retained), len(spans), sha256(bytes(retained)).hexdigest())
        for doc_id, n, spans, retained in brute_force_repeats(docs_df, utf8, 100)
    )
    passages_df = queries.repeated_passage_removal(spark, sample_dir)
    assert_matches_sql(passages_df, queries_sql.REPEATED_PASSAGE_DIGESTS, sample_dir)
