"""Tests of the size-aware Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from caseload.llm import jaccard, queries, queries_sql, transfers
from caseload.llm.jaccard import (
    JaccardJoinConfig,
    find_optimal_boundary,
    remove_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    TextGenerator,
    collect_multiset,
    make_documents_df,
    collect_in_corpus_order,
    lower_words,
    make_edge_case_rows,
)
from tests.support import assert_matches_sql

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size", "n_links")


def brute_force_components(docs, config=JaccardJoinConfig(), columns=5):
    """Return the expected result rows and the first document of each connected component."""
    rows = collect_in_corpus_order(docs)
    shingle_sets = []
    for _, text in rows:
        tokens = lower_words(text)
        starts = range(max(len(tokens) - config.shingle_words + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + config.shingle_words]) for start in starts}
        )
    roots, link_counts = list(range(len(rows))), Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= config.min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update([a, b])
            low, high = sorted([roots[a], roots[b]])
            roots = [low if root == high else root for root in roots]
    expected = Counter(
        (
            row.doc_id,
            len(shingle_sets[i]),
            rows[roots[i]].doc_id,
            roots.count(roots[i]),
            link_counts[i],
        )[:columns]
        for i, row in enumerate(rows)
    )
    return expected, Counter(tuple(rows[root]) for root in set(roots))


def make_near_duplicate_rows():
    """Build the edge-case rows plus a transitive chain with disjoint ends, a near-duplicate cluster, and pairs at the threshold."""
    generator, texts = TextGenerator(1), []
    chain_tokens = [f"c{i}" for i in range(200)]
    base_text = generator.text(150)
    texts += [" ".join(chain_tokens[start : start + 60]) for start in range(0, 140, 5)]
    texts += [generator.edited(base_text, 1 + i % 3) for i in range(60)]
    for size in (4, 8, 40, 79, 80):
        pair_tokens = [f"s{size}w{i}" for i in range(200)]
        texts += [
            " ".join(pair_tokens[: size + 4]),
            " ".join(pair_tokens[: -(-size * 5 // 4) + 4]),
        ]
    return [*make_edge_case_rows(), *((5000 - i, text) for i, text in enumerate(texts))]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(
            boundary=0, tile_shingles=2000, list_tiles=3, block_bytes=30_000
        ),
        JaccardJoinConfig(boundary=45, tile_shingles=1),
        JaccardJoinConfig(boundary=300, tile_shingles=4000),
    ],
    ids=["all heavy", "boundary between linked sets", "mostly light"],
)
def test_groups_and_links_match_brute_force(spark, join):
    docs = make_documents_df(spark, make_near_duplicate_rows())
    assert (
        collect_multiset(
            find_near_duplicate_groups(docs, join, count_links=True), *RESULT_COLUMNS
        )
        == brute_force_components(docs)[0]
    )


def test_handles_blocks_and_tiles_split_across_batches(spark, monkeypatch):
    monkeypatch.setattr(transfers, "TRANSFER_BYTES", 1000)
    docs = make_documents_df(spark, make_near_duplicate_rows())
    assert (
        collect_multiset(
            find_near_duplicate_groups(docs, count_links=True), *RESULT_COLUMNS
        )
        == brute_force_components(docs)[0]
    )


def test_small_sets_at_low_threshold_match_brute_force(spark):
    rng = Random(2)
    config = JaccardJoinConfig(
        shingle_words=1, min_percent=50, subset_size=3, boundary=9, tile_shingles=1500
    )
    docs = make_documents_df(
        spark,
        [
            (doc_id, " ".join(map(str, rng.sample(range(40), rng.randint(1, 14)))))
            for doc_id in range(200)
        ],
    )
    assert (
        collect_multiset(
            find_near_duplicate_groups(docs, config, count_links=True), *RESULT_COLUMNS
        )
        == brute_force_components(docs, config)[0]
    )


def test_groups_large_cluster_without_comparing_all_tile_pairs(spark, monkeypatch):
    generator = TextGenerator(3)
    original_compare_tiles = jaccard._compare_tiles
    candidate_counts = []
    base_text = generator.text(120)
    cluster = [generator.edited(base_text, 1) for _ in range(600)] + [
        generator.edited(base_text, n_edits) for n_edits in (2, 3, 4) * 4
    ]
    docs = make_documents_df(
        spark, [*enumerate(cluster), *make_near_duplicate_rows()[-100:]]
    )

    def compare_tiles_spy(tiles, candidates, join):
        candidate_counts.append(candidates.count())
        return original_compare_tiles(tiles, candidates, join)

    monkeypatch.setattr(jaccard, "_compare_tiles", compare_tiles_spy)
    groups_df = find_near_duplicate_groups(
        docs, JaccardJoinConfig(tile_shingles=2048, list_tiles=20)
    )
    assert (
        collect_multiset(groups_df, *RESULT_COLUMNS[:4])
        == brute_force_components(docs, columns=4)[0]
    )
    # The cluster spans 150 tiles, so an all-pairs comparison would check over 11,000 tile pairs.
    assert sum(candidate_counts) < 2000


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    docs = make_documents_df(spark, make_near_duplicate_rows())
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert (
        collect_multiset(deduplicated_df, "doc_id", "text")
        == brute_force_components(docs)[1]
    )


def test_optimal_boundary_minimizes_total_cost():
    assert (
        find_optimal_boundary(
            {5: 10, 9: 50, 20: 100, 70: 900}, {5: 90, 9: 20, 20: 200, 70: 300}
        )
        == 20
    )
    assert find_optimal_boundary({5: 10}, {5: 3}) == find_optimal_boundary({}, {}) == 0


def test_empty_table_has_no_groups(spark):
    assert remove_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_sample_table_groups_match_reference_sql(spark, sample_dir):
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    assert tuple(groups_df.columns) == RESULT_COLUMNS
    assert_matches_sql(groups_df, queries_sql.NEAR_DUPLICATE_GROUPS, sample_dir)
