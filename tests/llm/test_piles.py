"""Test data skew from duplicate rows: no single task receives all the duplicates, and results are unchanged."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseload import frames
from caseload.llm.blocks import DocumentBlocks
from caseload.llm.jaccard import JaccardJoinConfig, find_near_duplicate_groups
from caseload.llm.language_model import score_documents
from caseload.llm.packing import BatchingConfig, batch_sequences
from caseload.llm.substring_dedup import remove_repeated_passages
from caseload.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import TextGenerator, collect_multiset, make_documents_df
from tests.support import stages_run

BLOCK_BYTES = 8000
PAGE = TextGenerator().text(60)
# The duplicate rows share a doc_id with other texts containing the same passage, so their order matters.
ROWS = [
    *[(5, PAGE)] * 300,
    *[(None, None)] * 1500,
    *((5, f"{PAGE} x{i}") for i in range(6)),
    (9, "other"),
]


@pytest.mark.parametrize(
    "broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)
def test_duplicates_are_partitioned_into_target_size_blocks(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [(*row, "en" if i % 3 else None, "web") for i, row in enumerate(ROWS)]
    blocks = DocumentBlocks.deal(
        make_documents_df(spark, rows), F.col("lang"), block_bytes=BLOCK_BYTES
    )
    partitioned_rows = blocks.rows.collect()
    block_sizes = Counter()
    for row in partitioned_rows:
        block_sizes[row.block] += len(row.text) + 16
    assert max(block_sizes.values()) < 1.2 * BLOCK_BYTES and set(block_sizes) <= set(
        range(blocks.count)
    )
    expected = Counter((doc_id, text or "", lang) for doc_id, text, lang, _ in rows)
    assert (
        Counter((row.doc_id, row.text.decode(), row.lang) for row in partitioned_rows)
        == expected
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_deduplication_keeps_same_copy_as_single_block_run(spark, remove):
    docs_df = make_documents_df(spark, ROWS)
    columns = ("doc_id", "n_removed", "text")
    assert collect_multiset(
        remove(docs_df, block_bytes=BLOCK_BYTES), *columns
    ) == collect_multiset(remove(docs_df, block_bytes=2**30), *columns)


def test_language_model_counts_every_duplicate(spark):
    docs_df = make_documents_df(spark, ROWS)
    columns = ("doc_id", "train_tokens", F.round("score", 6))
    multi_block_scores, single_block_scores = (
        collect_multiset(score_documents(docs_df, block_bytes=size).scores, *columns)
        for size in (BLOCK_BYTES, 2**30)
    )
    assert multi_block_scores == single_block_scores


def test_near_duplicate_groups_include_every_duplicate(spark):
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, ROWS), JaccardJoinConfig(block_bytes=BLOCK_BYTES)
    )
    assert collect_multiset(groups_df, "component_id", "component_size") == {
        (5, 306): 306,
        (None, 1): 1500,
        (9, 1): 1,
    }


def test_duplicate_chunks_are_assigned_slots_without_being_shuffled(spark):
    rows = [*[(7, 100)] * 2000, *((doc_id, 1 + doc_id % 90) for doc_id in range(200))]
    lengths_df = frames.create_literal_df(
        spark, {"doc_id": "long", "n_tokens": "long"}, rows
    )
    with stages_run(spark) as stages:
        actual = collect_multiset(
            batch_sequences(lengths_df, BatchingConfig(64, 4, 300, slice_rows=100)), "*"
        )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 1000
    assert actual == collect_multiset(
        batch_sequences(lengths_df, BatchingConfig(64, 4, 300)), "*"
    ) and set(actual.values()) == {1}
