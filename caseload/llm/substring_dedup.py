"""Deduplicate word sequences using seed-and-extend matching.

Winnowing selects an anchor in every window of the threshold length, and ``repeats`` joins the documents on these
anchors. Each occurrence of an anchor is a seed. It is paired with the earliest seed of the same anchor, and the
match is extended left and right, word by word. Matches that reach the threshold are duplicates, and overlapping
or adjacent ones are merged into maximal spans.

Two later seeds may match each other where both differ from the earliest. They then share the same mismatch
position and word, so seeds are regrouped by that word and extended again. This finds every duplicate in time
linear in the number of seeds, whereas comparing all pairs of an anchor's seeds would be quadratic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm import arrays, repeats, texts
from caseload.llm.blocks import BLOCK_BYTES


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = repeats.HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs earlier in the corpus.

    Returns one row per input row: doc_id, n_words, n_removed, repeats (the maximal removed spans as zero-based
    word offsets, start inclusive and end exclusive) and text (the remaining words, joined by single spaces).

    Words are split on ASCII whitespace and compared by a 64-bit hash of their exact bytes. Sequences are matched
    against the original input, may overlap their earlier occurrence, and never cross document boundaries. Null
    text has no words, and text shorter than the threshold keeps all its words. Among duplicate rows, one counts
    as the first occurrence. Null ids sort last. Empty input returns no rows.
    """
    if min_words < 2:
        raise ValueError("A repeat must have at least two words")
    strategy = _SeedAndExtend(min_words, anchor_size=max(2 * min_words // 5, 1))
    deduped_df = repeats.remove_repeats(docs, strategy, block_bytes, hot_anchor)
    return deduped_df.withColumn("text", F.col("text").cast("string"))


def _extend_matches(
    words: np.ndarray,
    pos: np.ndarray,
    ref_pos: np.ndarray,
    limits: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions in direction ``step``, up to ``limits``."""
    match_lengths = np.zeros(len(pos), np.int64)
    active = np.arange(len(pos))
    for length in range(limits.max(initial=0)):
        active = active[limits[active] > length]
        active = active[
            words[pos[active] + step * length] == words[ref_pos[active] + step * length]
        ]
        match_lengths[active] += 1
    return match_lengths


@dataclass(frozen=True)
class _SeedAndExtend:
    size: int
    anchor_size: int
    unit_bytes: int = 6
    schema: str = (
        f"doc_id long, n_words long, n_removed long, repeats {repeats.SPANS_TYPE}, text binary"
    )

    def units(self, buffer: texts.TextBuffer) -> repeats.TextUnits:
        words, hashes = texts.hash_words(buffer)

        def extract_spans(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
            return texts.excerpts(buffer, words.starts[starts], words.ends[ends - 1])

        return repeats.TextUnits(
            hashes, words.offsets[:-1], words.offsets[1:], extract_spans
        )

    def anchor_hashes(self, values: np.ndarray) -> np.ndarray:
        return arrays.hash_ngrams(values, self.anchor_size)

    def later_copies(
        self, values: np.ndarray, windows: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        run_starts, run_lengths = arrays.find_runs(anchors)
        seed_pos = anchors[run_starts]
        # Each seed covers the windows starting at word offsets `low` to `high` relative to it; both are <= 0.
        low = windows[run_starts] - seed_pos
        high = windows[run_starts + run_lengths - 1] - seed_pos
        max_left, max_right = -low, high + self.size
        seed = np.arange(len(seed_pos))
        key = values[seed_pos]
        for offset in range(1, self.anchor_size):
            key = arrays.combine_hashes(key, values[seed_pos + offset])

        is_duplicate = np.zeros(len(values), bool)
        while len(seed):
            first_indices, group_ids = arrays.group(key)
            ref_seed = seed[first_indices][group_ids]
            is_later = seed != ref_seed
            seed = seed[is_later]
            ref_seed = ref_seed[is_later]
            key = key[is_later]
            low = low[is_later]
            high = high[is_later]
            pos, ref_pos = seed_pos[seed], seed_pos[ref_seed]
            left = _extend_matches(
                values,
                pos - 1,
                ref_pos - 1,
                np.minimum(max_left[seed], max_left[ref_seed]),
                -1,
            )
            right = _extend_matches(
                values,
                pos,
                ref_pos,
                np.minimum(max_right[seed], max_right[ref_seed]),
                1,
            )
            first = np.maximum(low, -left)
            last = np.minimum(high, right - self.size)
            is_duplicate[
                arrays.concat_ranges(pos + first, np.maximum(last - first + 1, 0))
            ] = True

            # Each unmatched window contains the word that stopped the extension, on the left or else on the right.
            stop = np.column_stack([-left - 1, right]).ravel()
            low = np.column_stack([low, np.maximum(first, last + 1)]).ravel()
            high = np.column_stack([np.minimum(high, first - 1), high]).ravel()
            pending = np.flatnonzero(low <= high)
            seed = seed[pending // 2]
            key = key[pending // 2]
            stop = stop[pending]
            low = low[pending]
            high = high[pending]
            key = arrays.combine_hashes(
                arrays.combine_hashes(key, stop.view(np.uint64)),
                values[seed_pos[seed] + stop],
            )
        return is_duplicate[windows]

    def remove(
        self, block: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Table:
        buffer = texts.flatten_texts(block["text"])
        words = texts.find_word_spans(buffer)
        # Pad each text by one position so that spans from adjacent texts are not merged.
        padded_offsets = arrays.lengths_to_offsets(words.counts + 1)
        starts, ends = arrays.merge_spans(
            padded_offsets[rows] + starts, padded_offsets[rows] + ends
        )
        offsets = np.searchsorted(starts, padded_offsets)
        rows = arrays.get_segment_ids(np.diff(offsets))
        starts = starts - padded_offsets[rows]
        ends = ends - padded_offsets[rows]
        drop_mask = arrays.span_mask(
            words.offsets[rows] + starts, words.offsets[rows] + ends, len(words.starts)
        )
        n_removed = arrays.sum_segments(ends - starts, offsets)
        kept_words = texts.WordSpans(
            words.starts[~drop_mask],
            words.ends[~drop_mask],
            arrays.lengths_to_offsets(words.counts - n_removed),
        )
        return arrays.to_table(
            doc_id=block["doc_id"],
            n_words=words.counts,
            n_removed=n_removed,
            repeats=arrays.to_lists(offsets, start=starts, end=ends),
            text=_join_words(buffer, kept_words),
        )


def _join_words(buffer: texts.TextBuffer, words: texts.WordSpans) -> pa.Array:
    """Join the given words of each text with single spaces."""
    # Include the trailing whitespace byte of every word except the last one in each text.
    ends = words.ends + 1
    ends[words.offsets[1:][words.counts > 0] - 1] -= 1
    joined = buffer.data[
        arrays.span_mask(*arrays.merge_spans(words.starts, ends), len(buffer.data))
    ]
    joined[texts.is_space(joined)] = ord(" ")
    return arrays.to_binary(
        joined, arrays.lengths_to_offsets(ends - words.starts)[words.offsets]
    )
