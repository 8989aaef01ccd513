"""Score texts with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted average of the uniform distribution and the maximum-likelihood estimates of
each order. The weights depend on the bucketed counts of the token's contexts, because estimates from frequent
contexts are more reliable. They are learned by expectation-maximisation on leave-one-out counts: each training
document is removed from the counts in turn and predicted from the remaining documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm import arrays, texts
from caseload.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    BlockKeys,
    KeySpace,
    BlockTotals,
)
from caseload.scratch import spill

MAX_ORDER = 4
_BEGIN, _END = arrays.mix64(np.array([1, 2]))
_BYTES_PER_TOKEN = 6
# About 1 in 2 ** 20 n-gram lookups hits a hash collision; unigrams use the full 63 bits.
_SPARE_BITS = 20
# Context counts are bucketed by powers of four, and held-out estimates are quantised in log2 steps of 0.5.
_BUCKET_BITS, _LEVEL_BITS = 4, 7
_EM_STEPS, _EM_TOLERANCE = 500, 1e-6

_BLOCK_COUNTS_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, n_tokens array<long>, counts array<binary>, "
    "train_tokens long, types double, events array<struct<bucket: long, levels: long, tokens: long>>"
)
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class ScoredCorpus:
    """Document ``scores`` and learned interpolation ``weights``, ordered from uniform to the highest n-gram order.

    The weights are keyed by the count bucket of each context length, starting at one word: 0 for an unseen context,
    otherwise 1 + floor(log4(count)).
    """

    scores: DataFrame
    weights: Mapping[tuple[int, ...], tuple[float, ...]]


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> ScoredCorpus:
    """Train on the documents where ``held_out`` is not true, then score every document.

    Tokens are the ASCII-lowercased words followed by one end token. ``scores`` has one row per input row:
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability
    under a unigram model with add-0.5 smoothing), score (log10 probability under the model) and perplexity.

    A null or empty text contains only the end token. Duplicate rows are each counted. All out-of-vocabulary words
    share one slot in the uniform distribution, so every score is finite; without training data the score is 0.
    Empty input returns no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    blocks = DocumentBlocks.deal(
        docs, is_held_out.alias("held_out"), block_bytes=block_bytes
    )
    estimated_tokens = blocks.text_bytes / _BYTES_PER_TOKEN
    # The empty n-gram is a single key, but each block requests it in a separate row.
    empty_ngram_space = KeySpace.sized(1000 * blocks.count, 0)
    unigram_space = KeySpace.sized(estimated_tokens / 4, 63)
    ngram_space = KeySpace.sized(estimated_tokens, _SPARE_BITS)
    block_counts = blocks.with_totals(
        [empty_ngram_space, unigram_space] + [ngram_space] * (order - 1),
        lambda block: _TokenStream.of(block).grams(order),
        lambda block, totals: _count_block(block, totals, order),
        _BLOCK_COUNTS_SCHEMA,
    )
    # Cache the counts for two passes. Partitions that don't fit in memory or are lost are recomputed from shuffle files.
    block_counts.persist(StorageLevel.MEMORY_ONLY)
    try:
        train_tokens, vocab_size = (
            round(n or 0)
            for n in block_counts.agg(F.max("train_tokens"), F.sum("types")).first()
        )
        weights = _learn_weights(block_counts, order, train_tokens, vocab_size)
        model = _NgramModel(
            train_tokens, vocab_size, _build_weight_table(weights, order, train_tokens)
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from model.score(
                        *(column[row].values for column in batch.columns)
                    ).to_batches()

        scores = block_counts.select(
            "doc_ids", "held_out", "n_tokens", "counts"
        ).mapInArrow(score_batches, _SCORES_SCHEMA)
        buckets = _unpack_digits(
            np.array(list(weights), np.int64), _BUCKET_BITS, order - 1
        ).tolist()
        return ScoredCorpus(
            spill(scores, "scores"), dict(zip(map(tuple, buckets), weights.values()))
        )
    finally:
        block_counts.unpersist()


class _TokenStream(NamedTuple):
    """A block's concatenated token hashes. Each document has a begin marker, its words and an end token."""

    hashes: np.ndarray
    offsets: np.ndarray
    training: np.ndarray

    @staticmethod
    def of(block: pa.Table) -> _TokenStream:
        words, word_hashes = texts.hash_words(
            texts.lower_ascii(texts.flatten_texts(block["text"]))
        )
        offsets = arrays.lengths_to_offsets(words.counts + 2)
        hashes = np.full(offsets[-1], _END)
        hashes[offsets[:-1]] = _BEGIN
        hashes[arrays.span_mask(offsets[:-1] + 1, offsets[1:] - 1, len(hashes))] = (
            word_hashes
        )
        return _TokenStream(hashes, offsets, ~block["held_out"].to_numpy())

    def grams(self, order: int) -> Iterator[BlockKeys]:
        """Yield the n-grams ending at each position for n from 0 to ``order``, padded with begin markers."""
        train_mask = np.repeat(self.training, np.diff(self.offsets))
        # The empty n-gram is the context of every token.
        yield BlockKeys(np.zeros_like(self.hashes), train_mask & (self.hashes != _END))
        ngrams = self.hashes
        yield BlockKeys(ngrams, train_mask)
        for _ in range(1, order):
            contexts = np.roll(ngrams, 1)
            contexts[self.offsets[:-1]] = _BEGIN
            ngrams = arrays.combine_hashes(contexts, self.hashes)
            yield BlockKeys(ngrams, train_mask)


def _count_block(block: pa.Table, totals: BlockTotals, order: int) -> pa.Table:
    """Return one row with the training count of each n-gram in the block and the block's held-out event counts."""
    stream = _TokenStream.of(block)
    doc_lengths = np.diff(stream.offsets)
    doc_indices = arrays.get_segment_ids(doc_lengths)
    train_mask = stream.training[doc_indices]
    train_tokens = totals.lookup(0, np.zeros(1, np.uint64))[0]
    counts = []
    leave_one_out_counts = [train_tokens - (doc_lengths - 1)[doc_indices[train_mask]]]
    for space_index, keys in islice(enumerate(stream.grams(order)), 1, None):
        ngram_counts, key_ids = totals.lookup(space_index, keys.hashes)
        counts.append(ngram_counts)
        leave_one_out_counts.append(
            ngram_counts[train_mask]
            - arrays.count_within_groups(key_ids[train_mask], doc_indices[train_mask])
        )

    is_token = np.ones(len(doc_indices), bool)
    is_token[stream.offsets[:-1]] = False
    list_offsets = np.array([0, len(doc_lengths)])
    encoded_counts = [
        arrays.to_varints(order_counts, np.array([0, len(order_counts)]))
        for order_counts in counts
    ]
    return arrays.to_table(
        doc_ids=pa.ListArray.from_arrays(
            list_offsets, block["doc_id"].combine_chunks()
        ),
        held_out=pa.ListArray.from_arrays(list_offsets, pa.array(~stream.training)),
        n_tokens=pa.ListArray.from_arrays(list_offsets, pa.array(doc_lengths - 1)),
        counts=pa.ListArray.from_arrays([0, order], pa.concat_arrays(encoded_counts)),
        train_tokens=train_tokens,
        # Each of a word's c occurrences contributes 1 / c, so the sum over all blocks is the vocabulary size.
        types=np.array([(1 / counts[0][is_token & train_mask]).sum()]),
        events=_count_held_out_events(
            leave_one_out_counts, np.flatnonzero(is_token[train_mask])
        ),
    )


def _estimate_probabilities(
    counts: list[np.ndarray], positions: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the per-order maximum-likelihood estimates and context buckets for the tokens at ``positions``.

    An n-gram's context count is the count of the (n - 1)-gram ending one position earlier.
    """
    estimates = []
    buckets = np.zeros(len(positions), np.int64)
    for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
        context_counts = lower_order_counts[positions - 1]
        estimates.append(
            np.minimum(ngram_counts[positions], context_counts)
            / np.maximum(context_counts, 1)
        )
        buckets = buckets << _BUCKET_BITS | np.minimum(
            (np.frexp(context_counts)[1] + 1) >> 1, 2**_BUCKET_BITS - 1
        )
    # The empty context is the same for all tokens, so mask it out of the bucket key.
    return estimates, buckets & (1 << _BUCKET_BITS * (len(estimates) - 1)) - 1


def _count_held_out_events(
    leave_one_out_counts: list[np.ndarray], positions: np.ndarray
) -> pa.Array:
    """Count tokens by context bucket and quantised estimates, excluding each token's own document from the counts."""
    estimates, event_keys = _estimate_probabilities(leave_one_out_counts, positions)
    with np.errstate(divide="ignore"):
        for estimate in estimates:
            level = np.where(
                estimate > 0, 1.5 - 2 * np.log2(estimate, dtype=np.float32), 0
            )
            event_keys = event_keys << _LEVEL_BITS | level.astype(np.int64)
    event_keys.sort()
    run_starts, token_counts = arrays.find_runs(event_keys)
    buckets, levels = np.divmod(
        event_keys[run_starts], 1 << _LEVEL_BITS * len(estimates)
    )
    return arrays.to_lists(
        np.array([0, len(run_starts)]),
        bucket=buckets,
        levels=levels,
        tokens=token_counts,
    )


def _unpack_digits(values: np.ndarray, digit_bits: int, n_digits: int) -> np.ndarray:
    """Unpack each value into a row of ``n_digits`` digits of ``digit_bits`` bits each, most significant first."""
    return (
        values[:, None] >> digit_bits * np.arange(n_digits)[::-1]
        & (1 << digit_bits) - 1
    )


def _available_components_mask(
    buckets: np.ndarray, order: int, train_tokens: int
) -> np.ndarray:
    """Return a mask of the mixture components available in each bucket, excluding those with an unseen context."""
    base_mask = np.tile([True, train_tokens > 0], (len(buckets), 1))
    return np.hstack([base_mask, _unpack_digits(buckets, _BUCKET_BITS, order - 1) > 0])


def _learn_weights(
    block_counts: DataFrame, order: int, train_tokens: int, vocab_size: int
) -> dict[int, tuple[float, ...]]:
    """Fit each bucket's interpolation weights independently, in parallel. Quantisation bounds each group's size."""

    def fit_bucket(events: pa.Table) -> pa.Table:
        events = events.sort_by("levels")
        bucket = events["bucket"].to_numpy()[:1]
        levels = _unpack_digits(events["levels"].to_numpy(), _LEVEL_BITS, order)
        estimates = np.where(levels > 0, np.exp2((1 - levels) / 2), 0)
        estimates = np.column_stack(
            [np.full(len(levels), 1 / (vocab_size + 1)), estimates]
        )
        prior = _available_components_mask(bucket, order, train_tokens)[0]
        weights = mixture_weights(estimates, events["tokens"].to_numpy(), prior)
        return arrays.to_table(bucket=bucket, weights=pa.array([weights]))

    events = (
        block_counts.select(F.inline("events"))
        .groupBy("bucket", "levels")
        .agg(F.sum("tokens").alias("tokens"))
    )
    bucket_weights = events.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    )
    return {
        bucket: tuple(weights) for bucket, weights in sorted(bucket_weights.collect())
    }


def mixture_weights(
    estimates: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation.

    ``estimates`` holds the probability of each held-out event under each component, and ``counts`` holds the event
    frequencies. The ``prior`` pseudocounts keep a component's weight above zero even if no held-out event supports it.
    """
    weights = prior / prior.sum()
    for _ in range(_EM_STEPS):
        expected_counts = (
            weights * ((counts / (estimates @ weights)) @ estimates) + prior
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _build_weight_table(
    weights: Mapping[int, tuple[float, ...]], order: int, train_tokens: int
) -> np.ndarray:
    """Build a weight lookup table for all buckets, defaulting to equal weights for those with no held-out tokens."""
    available_mask = _available_components_mask(
        np.arange(1 << _BUCKET_BITS * (order - 1)), order, train_tokens
    )
    table = available_mask / available_mask.sum(axis=1, keepdims=True)
    for bucket, learned_weights in weights.items():
        table[bucket] = learned_weights
    return table


class _NgramModel(NamedTuple):
    train_tokens: int
    types: int
    weights: np.ndarray

    def score(
        self,
        doc_ids: pa.Array,
        held_out: pa.Array,
        n_tokens: pa.Array,
        encoded_counts: pa.Array,
    ) -> pa.Table:
        """Score the documents in one block using the columns produced by ``_count_block``."""
        doc_lengths = n_tokens.to_numpy()
        offsets = arrays.lengths_to_offsets(doc_lengths)
        positions = arrays.concat_ranges(
            arrays.lengths_to_offsets(doc_lengths + 1)[:-1] + 1, doc_lengths
        )
        counts = [
            arrays.from_varints(encoded_counts.slice(index, 1))[0].view(np.int64)
            for index in range(len(encoded_counts))
        ]
        unigram_counts = counts[0][positions]
        estimates, buckets = _estimate_probabilities(
            [np.full_like(counts[0], self.train_tokens), *counts], positions
        )
        estimates.insert(0, 1 / (self.types + 1))
        token_probs = sum(
            weight[buckets] * estimate
            for weight, estimate in zip(self.weights.T, estimates)
        )
        score = arrays.sum_segments(np.log10(token_probs), offsets, np.float64)
        unigram_probs = (unigram_counts + 0.5) / (
            self.train_tokens + 0.5 * (self.types + 1)
        )
        return arrays.to_table(
            doc_id=doc_ids,
            held_out=held_out,
            n_tokens=doc_lengths,
            n_known=arrays.sum_segments(unigram_counts > 0, offsets),
            train_tokens=self.train_tokens,
            base_score=arrays.sum_segments(
                np.log10(unigram_probs), offsets, np.float64
            ),
            score=score,
            perplexity=10 ** (-score / doc_lengths),
        )
