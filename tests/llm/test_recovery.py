"""Test that results relying on row order within a block stay correct when an executor's shuffle files are lost."""

from caseload.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.test_recovery import simulate_shuffle_loss


def test_blocks_are_deterministic_across_recomputation_and_input_order(spark):
    def collect_sorted(df):
        return sorted(map(str, df.collect()))

    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, make_edge_case_rows()), block_bytes=20_000
    )
    expected = collect_sorted(deduplicated_df)
    simulate_shuffle_loss(spark)
    assert (
        collect_sorted(deduplicated_df)
        == expected
        == collect_sorted(
            remove_repeated_passages(
                make_documents_df(spark, make_edge_case_rows()[::-1], partitions=7)
            )
        )
    )
