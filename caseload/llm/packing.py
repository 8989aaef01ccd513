"""Batch sequences under a token budget, using length buckets whose boundaries minimize padding."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.frames import join_lookup
from caseload.llm import texts
from caseload.llm.piles import explode_copies
from caseload.llm.tokens import count_tokens, tokenize
from caseload.llm.transfers import small_transfers
from caseload.scratch import spill


@dataclass(frozen=True)
class BatchingConfig:
    """Batching limits: ``max_length`` tokens per sequence and ``token_budget`` tokens per batch, including padding."""

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65536
    # Seed for the deterministic shuffle of sequences within each bucket.
    seed: int = 0
    # Target rows per window partition when numbering sequences. Does not affect the result.
    slice_rows: int = 100_000

    def __post_init__(self) -> None:
        if not (0 < self.max_length <= self.token_budget and self.buckets > 0):
            raise ValueError(
                "There must be a bucket, and the longest sequence must fit into the token budget"
            )


def batch_documents(
    docs: DataFrame,
    config: BatchingConfig = BatchingConfig(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Run ``batch_sequences`` on document token counts. Null or empty text counts as one end-of-text token."""
    with small_transfers(docs.sparkSession):
        return batch_sequences(count_tokens(docs, vocabulary), config)


def batch_tokens(
    docs: DataFrame,
    config: BatchingConfig = BatchingConfig(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Return the ``batch_documents`` batches with tokens: batch_id, padded_length and ``sequences`` sorted by slot.

    Each sequence has slot, doc_id, piece and tokens. Padding is not stored and must be added by the consumer.
    """
    with small_transfers(docs.sparkSession):
        tokenized_df = spill(
            tokenize(docs, vocabulary).withColumn(
                "total", F.size("tokens").cast("long")
            ),
            "tokens",
        )
    plan_df = _plan_batches(
        tokenized_df,
        config,
        "slice(tokens, int(token_start) + 1, int(n_tokens)) AS tokens",
    )
    sequences = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "piece", "tokens"))
    )
    return plan_df.groupBy("batch_id", "padded_length").agg(
        sequences.alias("sequences")
    )


def batch_sequences(
    lengths_df: DataFrame, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Plan batches for rows of doc_id and n_tokens. Long rows are split into chunks rather than truncated.

    Returns one row per chunk: doc_id, piece, token_start, n_tokens, bucket, padded_length, batch_id and slot.
    Indices are zero-based. Only the last batch in each bucket may be partial. Duplicate rows and rows with a null id
    each get their own slot. Rows whose token count is null or below 1 are dropped. Empty input returns no rows.
    """
    totals_df = lengths_df.select(
        texts.doc_id(), F.col("n_tokens").cast("long").alias("total")
    )
    return _plan_batches(spill(totals_df, "lengths"), config)


def _plan_batches(
    df: DataFrame, config: BatchingConfig, *extra_exprs: str
) -> DataFrame:
    """Chunk materialized rows of doc_id and ``total`` and assign batch slots, adding any ``extra_exprs`` columns."""
    max_length = config.max_length
    chunks_df = (
        df.filter("total > 0")
        .selectExpr(
            "*",
            f"posexplode(sequence(0L, total - 1, {max_length}L)) AS (piece, token_start)",
        )
        .selectExpr(
            "doc_id",
            "bigint(piece) AS piece",
            "token_start",
            f"least(total - token_start, {max_length}) AS n_tokens",
            f"xxhash64(doc_id, piece, total, {config.seed}L) AS draw",
            *extra_exprs,
        )
    )
    # Safe to collect: the histogram has at most max_length rows.
    histogram = dict(chunks_df.groupBy("n_tokens").count().collect())
    bounds = find_optimal_boundaries(histogram, config.buckets) or [max_length]
    bucket_sizes = np.zeros(len(bounds), np.int64)
    for length, count in histogram.items():
        bucket_sizes[bisect_left(bounds, length)] += count
    batch_sizes = config.token_budget // np.array(bounds)
    batch_counts = -(-bucket_sizes // batch_sizes)

    def lookup_by_bucket(values) -> str:
        return f"array({', '.join(f'{value}L' for value in values)})[int(bucket)]"

    bucket = F.expr(" + ".join(f"bigint(n_tokens > {bound})" for bound in bounds))
    numbered_df = _number_within_buckets(
        chunks_df.withColumn("bucket", bucket),
        int(bucket_sizes.sum()),
        config.slice_rows,
    )
    return numbered_df.selectExpr(
        "doc_id",
        "piece",
        "token_start",
        "n_tokens",
        "bucket",
        f"{lookup_by_bucket(bounds)} AS padded_length",
        f"{lookup_by_bucket(np.cumsum(batch_counts) - batch_counts)} + number DIV {lookup_by_bucket(batch_sizes)} AS batch_id",
        f"number % {lookup_by_bucket(batch_sizes)} AS slot",
        *chunks_df.columns[len(chunks_df.columns) - len(extra_exprs) :],
    )


def find_optimal_boundaries(
    histogram: Mapping[int, int], max_buckets: int
) -> list[int]:
    """Return up to ``max_buckets`` padded lengths that minimize total padding for a histogram of lengths.

    Uses dynamic programming: ``costs[i]`` is the minimum padded token count for the ``i`` shortest lengths with the
    buckets so far. Each added bucket covers the lengths from some start up to ``i``. Ties go to the smaller boundary.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    costs = cumulative_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(costs), np.int64)]
    for _ in range(min(max_buckets, len(lengths)) - 1):
        prev_costs = costs.copy()
        best_starts = np.zeros(len(costs), np.int64)
        for end, length in enumerate(lengths, 1):
            candidate_costs = (
                prev_costs[:end]
                + (cumulative_counts[end] - cumulative_counts[:end]) * length
            )
            best_starts[end] = candidate_costs.argmin()
            costs[end] = candidate_costs[best_starts[end]]
        backpointers.append(best_starts)

    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return bounds[::-1]


def _number_within_buckets(
    chunks_df: DataFrame, total_rows: int, slice_rows: int
) -> DataFrame:
    """Add each chunk's ``number`` within its bucket, ordered by ``draw``: its slice offset plus its index in the slice."""
    num_slices = max(
        ceil(total_rows / slice_rows),
        int(chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Order by every column so that only exact duplicates tie, keeping the numbering deterministic across task retries.
    slice_window = Window.partitionBy("slice").orderBy(
        "draw", *chunks_df.drop("draw").columns
    )
    slice_id = F.shiftright(
        (F.shiftright("draw", 32) + 2**31) * num_slices, 32
    ).alias("number")
    chunks_df = chunks_df.withColumn("slice", F.struct("bucket", slice_id))
    running_total = F.sum("count").over(
        Window.partitionBy("slice.bucket").orderBy("slice.number")
    )
    offsets_df = spill(
        chunks_df.groupBy("slice")
        .count()
        .withColumn("before", running_total - F.col("count")),
        "offsets",
    )
    chunks_df = join_lookup(chunks_df, offsets_df.drop("count"), "slice")
    if offsets_df.filter(F.col("count") > 2 * slice_rows).isEmpty():
        return chunks_df.withColumn(
            "number", F.col("before") + F.row_number().over(slice_window) - 1
        )

    # Duplicate chunks have skewed a slice, so collapse each duplicate group to one row before applying the window.
    counts_df = chunks_df.groupBy(chunks_df.columns).agg(F.count("*").alias("copies"))
    counts_df = counts_df.withColumn(
        "before", F.col("before") + F.sum("copies").over(slice_window) - F.col("copies")
    )
    return explode_copies(
        counts_df, "before", F.lit(slice_rows), num_slices
    ).withColumn("number", F.expr("before + copy"))
