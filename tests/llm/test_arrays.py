"""Property-based tests of the array helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from caseload.llm import arrays, texts
from caseload.llm.index import InvertedIndex

NUMBERS = st.lists(
    st.one_of(
        st.integers(0, 3), st.integers(0, 2**64 - 1), st.integers(2**64 - 4, 2**64 - 1)
    )
)


@given(st.lists(NUMBERS))
def test_varints_round_trip(segments):
    values = np.array([value for segment in segments for value in segment], np.uint64)
    offsets = arrays.lengths_to_offsets(
        np.array([len(segment) for segment in segments], np.int64)
    )
    decoded_values, decoded_offsets = arrays.from_varints(
        arrays.to_varints(values, offsets)
    )
    assert (decoded_values.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@given(NUMBERS)
def test_sort_order_is_stable(values):
    order = arrays.sort_order(np.array(values, np.uint64))
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)


@given(NUMBERS, st.integers(1, 9))
def test_winnow_selects_leftmost_minimum(values, width):
    window_starts = range(len(values) - width + 1)
    expected = [
        min(range(start, start + width), key=lambda i: values[i] >> 32)
        for start in window_starts
    ]
    assert arrays.winnow(np.array(values, np.uint64), width).tolist() == expected


@given(st.lists(st.integers(0, 1), max_size=200), st.integers(1, 13))
def test_ngram_hashes_match_only_for_equal_ngrams(values, size):
    hashes = arrays.hash_ngrams(arrays.mix64(np.array(values, np.int64)), size).tolist()
    ngrams = [
        tuple(values[start : start + size]) for start in range(len(values) - size + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_merge_spans_preserves_coverage(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = arrays.merge_spans(starts, starts + lengths)
    assert set(np.flatnonzero(arrays.span_mask(merged_starts, merged_ends, 50))) == set(
        arrays.concat_ranges(starts, lengths)
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@given(
    st.lists(st.one_of(st.binary(), st.text("ab\x00 \n", max_size=60).map(str.encode)))
)
def test_hash_words_matches_split_without_collisions(values):
    flattened = texts.flatten_texts(
        pa.array([b"skipped", *values], pa.binary()).slice(1)
    )
    word_spans, hashes = texts.hash_words(flattened)
    words = texts.excerpts(flattened, word_spans.starts, word_spans.ends).to_pylist()
    assert words == [word for value in values for word in value.split()]
    assert word_spans.counts.tolist() == [len(value.split()) for value in values]
    assert (
        len(set(words))
        == len(set(hashes.tolist()))
        == len(set(zip(words, hashes.tolist())))
    )


@given(st.lists(st.text()))
def test_lowercasing_preserves_length(values):
    code_points, offsets = texts.to_lower_code_points(
        pa.array([value.encode() for value in values], pa.binary())
    )
    assert len(code_points) == offsets[-1] == sum(len(value) + 1 for value in values)


@given(NUMBERS, NUMBERS)
def test_inverted_index_finds_all_occurrences(indexed_keys, query_keys):
    index = InvertedIndex.of(np.array(indexed_keys, np.uint64))
    query_positions, matched_keys = index.find(np.array(query_keys, np.uint64))
    hits, postings = index.expand(matched_keys)
    expected = [
        (i, j)
        for i, query_key in enumerate(query_keys)
        for j, key in enumerate(indexed_keys)
        if query_key == key
    ]
    assert list(zip(query_positions[hits].tolist(), postings.tolist())) == expected
