"""Tests of corpus-wide totals against a ``Counter``, for different numbers of shards and shuffle hops."""

from collections import Counter

import pytest

from caseload.llm import arrays, blocks, texts
from caseload.llm.blocks import DocumentBlocks, BlockKeys, KeySpace
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    words,
)
from tests.support import stages_run


@pytest.mark.parametrize(("fan_out_bits", "hops"), [(12, 1), (2, 3)])
def test_computes_word_totals_with_single_text_shuffle(
    spark, monkeypatch, fan_out_bits, hops
):
    def extract_keys(block):
        return [BlockKeys(texts.hash_words(texts.flatten_texts(block["text"]))[1])] * 2

    def sum_word_totals(block, totals):
        word_spans, hashes = texts.hash_words(texts.flatten_texts(block["text"]))
        wide, narrow = (
            arrays.sum_segments(
                totals.lookup(space_index, hashes)[0], word_spans.offsets
            )
            for space_index in range(2)
        )
        return arrays.to_table(doc_id=block["doc_id"], wide=wide, narrow=narrow)

    monkeypatch.setattr(blocks, "FAN_OUT_BITS", fan_out_bits)
    word_counts = Counter(
        word for _, text in make_edge_case_rows() for word in words(text)
    )
    expected = Counter(
        (doc_id, *[sum(word_counts[word] for word in words(text))] * 2)
        for doc_id, text in make_edge_case_rows()
    )
    doc_blocks = DocumentBlocks.deal(
        make_documents_df(spark, make_edge_case_rows()), block_bytes=5000
    )
    key_spaces = [KeySpace(5, 63), KeySpace(1, 45)]
    result_df = doc_blocks.with_totals(
        key_spaces, extract_keys, sum_word_totals, "doc_id long, wide long, narrow long"
    )
    with stages_run(spark) as stages:
        assert collect_multiset(result_df, "*") == expected
    # Expect one shuffle for the test setup, one for the texts, and one in each direction per hop.
    assert sum(stage.shuffleWriteRecords() > 0 for stage in stages) == 2 + 2 * hops
