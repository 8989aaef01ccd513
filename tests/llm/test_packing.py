"""Test token counts against the tokenizer, bucket boundaries against brute force, and batch invariants."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

from hypothesis import given
from hypothesis import strategies as st

from caseload.frames import create_literal_df
from caseload.llm import queries
from caseload.llm.packing import (
    BatchingConfig,
    batch_documents,
    batch_sequences,
    batch_tokens,
    find_optimal_boundaries,
)
from caseload.llm.tokens import count_tokens, build_encoding, read_ranks
from tests.llm.corpora import collect_multiset, make_documents_df, make_edge_case_rows


def total_padding(histogram, bounds):
    return sum(
        count * (min(b for b in bounds if b >= length) - length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimise_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    bounds = find_optimal_boundaries(histogram, num_buckets)
    assert len(bounds) <= num_buckets
    assert total_padding(histogram, bounds) == min(
        total_padding(histogram, [*candidate, max_length]) for candidate in candidates
    )


def test_token_counts_match_full_text_encoding(spark):
    rng = Random(0)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "　",
        "\x1c",
        "'s",
        "'",
        "ab",
        "é",
        "1",
        ".",
    ]
    rows = [
        *make_edge_case_rows(),
        (1, "<|endoftext|>"),
        *((n, "".join(rng.choices(fragments, k=n % 30))) for n in range(2000)),
    ]
    encoding = build_encoding(read_ranks())
    expected = Counter(
        (doc_id, len(encoding.encode_ordinary(text or "")) + 1) for doc_id, text in rows
    )
    assert (
        collect_multiset(count_tokens(make_documents_df(spark, rows)), "*") == expected
    )


def test_count_tokens_handles_long_whitespace_runs(spark):
    assert collect_multiset(
        count_tokens(make_documents_df(spark, [(1, "a b" + " " * 2_000_000 + "c")])),
        "n_tokens",
    ) == {(2_000_003,): 1}


def test_plan_covers_each_token_once_and_fills_batches_regardless_of_partitioning(
    spark,
):
    rng = Random(1)
    rows = [(doc_id, rng.choice([17, rng.randint(1, 150)])) for doc_id in range(900)]
    rows += [rows[0], rows[0], (None, 64), (None, 64), (1, 5000), (2, None), (3, 0)]
    lengths_df = create_literal_df(spark, {"doc_id": "long", "n_tokens": "long"}, rows)
    plan = batch_sequences(
        lengths_df.repartition(3), BatchingConfig(64, 4, 300)
    ).collect()
    assert Counter(plan) == Counter(
        batch_sequences(lengths_df, BatchingConfig(64, 4, 300, slice_rows=20)).collect()
    )

    chunks = [
        (doc_id, start, min(64, total - start))
        for doc_id, total in rows
        for start in range(0, total or 0, 64)
    ]
    assert Counter(
        (row.doc_id, row.token_start, row.n_tokens) for row in plan
    ) == Counter(chunks)
    histogram = Counter(size for *_, size in chunks)
    assert sum(row.padded_length - row.n_tokens for row in plan) == total_padding(
        histogram, find_optimal_boundaries(histogram, 4)
    )

    batches = defaultdict(list)
    for row in plan:
        batches[row.batch_id, row.bucket, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _, _ in batches) == list(range(len(batches)))
    for (batch_id, bucket, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 300
        assert (
            len(slots) == 300 // length or (batch_id + 1, bucket, length) not in batches
        )


def test_token_batches_match_plan_and_decode_to_original_text(spark):
    rows = list(enumerate(text for _, text in make_edge_case_rows()))
    docs_df = make_documents_df(spark, rows)
    config = BatchingConfig(128, 3, 1000)
    ranks = read_ranks()
    sequences = (
        batch_tokens(docs_df, config)
        .selectExpr("batch_id", "inline(sequences)")
        .collect()
    )
    expected = collect_multiset(
        batch_documents(docs_df, config),
        "batch_id",
        "slot",
        "doc_id",
        "piece",
        "n_tokens",
    )
    assert Counter((*row[:-1], len(row.tokens)) for row in sequences) == expected

    tokens_by_doc = defaultdict(list)
    encoding = build_encoding(ranks)
    for row in sorted(sequences, key=lambda row: row.piece):
        tokens_by_doc[row.doc_id] += row.tokens
    for doc_id, text in rows:
        assert tokens_by_doc[doc_id].pop() == len(ranks) and encoding.decode(
            tokens_by_doc[doc_id]
        ) == (text or "")


def test_slots_are_independent_of_input_order_when_id_and_length_tie(spark):
    rows = [(None, letter) for letter in "abcdefgh"]
    forward_batches, reversed_batches = (
        batch_tokens(make_documents_df(spark, input_rows, partitions=1)).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert forward_batches == reversed_batches


def test_empty_input_returns_no_batches(spark):
    assert batch_documents(make_documents_df(spark, [])).count() == 0


def test_sample_data_has_low_padding_overhead(spark, sample_dir):
    plan_df = queries.length_bucket_batches(spark, sample_dir)
    doc_count, fill_ratio = plan_df.selectExpr(
        "count(DISTINCT doc_id)", "sum(n_tokens) / sum(padded_length)"
    ).first()
    assert (
        doc_count == queries.read_table(spark, sample_dir, "documents").count()
        and fill_ratio > 0.85
    )
