"""Deduplicate byte sequences using a depth-limited radix sort of suffixes.

To find duplicates of a given length, suffixes only need to be sorted by a prefix of that length. A most significant
digit (MSD) radix sort can stop at that depth, and the groups still tied are exactly the duplicate windows.
``repeats`` partitions the suffixes into buckets without splitting any group, and each bucket is sorted independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm import arrays, repeats, texts
from caseload.llm.blocks import BLOCK_BYTES

_DIGIT_BYTES = 8


def remove_repeated_bytes(
    docs: DataFrame,
    threshold: int = 100,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = repeats.HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of ``threshold`` bytes that also occurs earlier in the corpus.

    Returns one row per input row: doc_id, n_bytes, n_removed, spans (the maximal removed spans as zero-based
    byte offsets, start inclusive and end exclusive), kept (the remaining bytes) and text (those bytes decoded
    as UTF-8, with partially removed characters replaced by U+FFFD).

    Sequences are matched against the original input, may overlap their earlier occurrence, and never cross
    document boundaries. Null text is treated as empty, and text shorter than the threshold is kept in full. Among
    duplicate rows, one counts as the first occurrence. Null ids sort last. Empty input returns no rows.
    """
    if threshold < _DIGIT_BYTES:
        raise ValueError(f"The threshold must be at least {_DIGIT_BYTES} bytes")
    strategy = _RadixSort(
        threshold, anchor_size=max(threshold // 3 // _DIGIT_BYTES, 1) * _DIGIT_BYTES
    )
    deduped_df = repeats.remove_repeats(docs, strategy, block_bytes, hot_anchor)
    return deduped_df.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the sorted start offsets and a mask marking the first suffix in each group of equal prefixes.
    Each pass reads the next eight-byte digit and sorts only the groups whose members differ in that digit.
    """
    uint64_view = texts.sliding_uint64_view(data)
    sorted_starts = starts.copy()
    is_group_start = np.arange(len(sorted_starts)) == 0
    group_ids = np.zeros(len(sorted_starts), np.int64)
    for offset in range(0, depth, _DIGIT_BYTES):
        # The last digit overlaps bytes already known to be equal, so that it ends exactly at `depth`.
        digits = uint64_view[min(offset, depth - _DIGIT_BYTES) :][sorted_starts]
        mismatches = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_group_start[1:])
        if not len(mismatches):
            continue
        needs_split = np.zeros(len(sorted_starts), bool)
        needs_split[group_ids[mismatches]] = True
        members = np.flatnonzero(needs_split[group_ids])
        digits = digits[members].byteswap()
        order = arrays.sort_order(digits & 0xFFFFFFFF)
        order = order[arrays.sort_order(digits[order] >> 32)]
        order = order[arrays.sort_order(group_ids[members[order]])]
        sorted_starts[members] = sorted_starts[members[order]]
        run_starts, run_lengths = arrays.find_runs(group_ids[members], digits[order])
        is_group_start[members[run_starts]] = True
        group_ids[members] = np.repeat(members[run_starts], run_lengths)
    return sorted_starts, is_group_start


@dataclass(frozen=True)
class _RadixSort:
    size: int
    anchor_size: int
    unit_bytes: int = 1
    schema: str = (
        f"doc_id long, n_bytes long, n_removed long, spans {repeats.SPANS_TYPE}, kept binary"
    )

    def units(self, buffer: texts.TextBuffer) -> repeats.TextUnits:
        return repeats.TextUnits(
            buffer.data,
            buffer.offsets[:-1],
            buffer.offsets[1:] - 1,
            lambda starts, ends: texts.excerpts(buffer, starts, ends),
        )

    def anchor_hashes(self, values: np.ndarray) -> np.ndarray:
        digit_hashes = (
            texts.sliding_uint64_view(values)[:-_DIGIT_BYTES] * arrays.GOLDEN_RATIO_64
        )
        return arrays.hash_ngrams(digit_hashes, self.anchor_size, covered=_DIGIT_BYTES)

    def later_copies(
        self, values: np.ndarray, windows: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        sorted_starts, is_group_start = sort_suffixes(values, windows, self.size)
        is_duplicate = np.zeros(len(values), bool)
        is_duplicate[sorted_starts] = ~is_group_start
        return is_duplicate[windows]

    def remove(
        self, block: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Table:
        buffer = texts.flatten_texts(block["text"])
        # The newline after each text prevents spans from adjacent texts from being merged.
        starts, ends = arrays.merge_spans(
            buffer.offsets[rows] + starts, buffer.offsets[rows] + ends
        )
        offsets = np.searchsorted(starts, buffer.offsets)
        doc_starts = np.repeat(buffer.offsets[:-1], np.diff(offsets))
        n_removed = arrays.sum_segments(ends - starts, offsets)
        drop_mask = arrays.span_mask(starts, ends, len(buffer.data))
        drop_mask[buffer.offsets[1:] - 1] = True
        return arrays.to_table(
            doc_id=block["doc_id"],
            n_bytes=buffer.lengths,
            n_removed=n_removed,
            spans=arrays.to_lists(
                offsets, start=starts - doc_starts, end=ends - doc_starts
            ),
            kept=arrays.to_binary(
                buffer.data[~drop_mask],
                arrays.lengths_to_offsets(buffer.lengths - n_removed),
            ),
        )
