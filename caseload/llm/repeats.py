"""Co-locate identical text windows across a corpus for the passage deduplication operators.

Each window is keyed by its anchor: the shorter n-gram within it that has the minimum hash (winnowing; Schleimer,
Wilkerson and Aiken, 2003). Identical windows have identical anchors, and adjacent windows usually share one. A
window whose anchor is unique in the corpus has no duplicate and is skipped. The rest are shuffled to their
anchor's bucket in chunks of many windows. Hashes only determine partitioning; duplicates are identified within
each bucket by the operator's own comparison.

Windows are ordered by doc_id, then by start position within the row. Null ids sort last, and rows with the same
id are ordered by a hash of their text.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from caseload.llm import arrays, texts
from caseload.llm.blocks import (
    DocumentBlocks,
    BlockKeys,
    KeySpace,
    BlockTotals,
    distribute_groups,
)

# Anchors that occur more often than this are salted to spread their windows across multiple buckets.
HOT_ANCHOR_THRESHOLD = 4096
SPANS_TYPE = "array<struct<start: long, end: long>>"
_BUCKETS_PER_BLOCK = 4
_WINNOW_BATCH_SIZE = 2**15
# Anchor fingerprint collisions only cause a few extra windows to be compared.
_SPARE_BITS = 10
_SPAN_LOCATION_SCHEMA = "block long, row long, start long, end long"


class TextUnits(NamedTuple):
    """Texts flattened into one array of the units that form windows. Text ``i`` is ``values[starts[i]:ends[i]]``."""

    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    excerpts: Callable[[np.ndarray, np.ndarray], pa.Array]

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.ends, positions, side="right")


class DedupStrategy(Protocol):
    """Operator-specific logic for splitting text into units, comparing windows and removing duplicates."""

    size: int
    anchor_size: int
    unit_bytes: int
    schema: str

    def units(self, buffer: texts.TextBuffer) -> TextUnits:
        """Split texts into units."""

    def anchor_hashes(self, values: np.ndarray) -> np.ndarray:
        """Hash every run of ``anchor_size`` consecutive units."""

    def later_copies(
        self, values: np.ndarray, windows: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Flag windows that duplicate an earlier one, given ascending window starts and each window's anchor start."""

    def remove(
        self, block: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Table:
        """Build a block's output from the duplicate spans in its rows. Spans may be unsorted and may overlap."""


def remove_repeats(
    docs: DataFrame,
    strategy: DedupStrategy,
    block_bytes: int,
    hot_anchor_threshold: int,
) -> DataFrame:
    """Find every window that duplicates an earlier one in the corpus and remove it using ``strategy``."""
    blocks = DocumentBlocks.deal(docs, block_bytes=block_bytes)
    num_buckets = _BUCKETS_PER_BLOCK * blocks.count
    estimated_anchors = ceil(
        2
        * blocks.text_bytes
        / strategy.unit_bytes
        / (strategy.size - strategy.anchor_size + 2)
    )

    def extract_anchor_keys(block: pa.Table) -> list[BlockKeys]:
        return [
            BlockKeys(
                _AnchorRuns.of(
                    strategy, strategy.units(texts.flatten_texts(block["text"]))
                ).keys
            )
        ]

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        return _find_duplicate_spans(strategy, bucket)

    def remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
        return strategy.remove(
            block, *(spans[name].to_numpy() for name in ("row", "start", "end"))
        )

    chunks_df = blocks.with_totals(
        [KeySpace.sized(estimated_anchors, _SPARE_BITS)],
        extract_anchor_keys,
        lambda block, totals: _route_windows(
            strategy, block, totals, num_buckets, hot_anchor_threshold
        ),
        f"{_SPAN_LOCATION_SCHEMA}, bucket long, doc_id long, anchor long, salts long, salt long, text binary",
    )
    return blocks.meet(
        distribute_groups(chunks_df, num_buckets, "bucket").applyInArrow(
            find_bucket_duplicates, _SPAN_LOCATION_SCHEMA
        ),
        remove_spans,
        strategy.schema,
    )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Together they cover every window of every text."""

    firsts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray

    @staticmethod
    def of(strategy: DedupStrategy, units: TextUnits) -> _AnchorRuns:
        num_windows = max(len(units.values) - strategy.size + 1, 0)
        batch_runs = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        ]
        for offset in range(0, num_windows, _WINNOW_BATCH_SIZE):
            hashes = strategy.anchor_hashes(
                units.values[offset : offset + _WINNOW_BATCH_SIZE + strategy.size - 1]
            )
            selected = arrays.winnow(hashes, strategy.size - strategy.anchor_size + 1)
            run_starts, _ = arrays.find_runs(selected)
            batch_runs.append(
                (
                    offset + run_starts,
                    offset + selected[run_starts],
                    hashes[selected[run_starts]],
                )
            )
        run_starts, anchors, hashes = map(np.concatenate, zip(*batch_runs))
        unique_indices, _ = arrays.find_runs(anchors)
        run_starts = run_starts[unique_indices]
        anchors = anchors[unique_indices]
        hashes = hashes[unique_indices]

        # Drop windows that extend outside the text containing their anchor.
        rows = np.minimum(units.rows_at(anchors), len(units.ends) - 1)
        run_ends = np.minimum(
            np.append(run_starts, num_windows)[1:], units.ends[rows] - strategy.size + 1
        )
        run_starts = np.maximum(run_starts, units.starts[rows])
        is_valid = run_ends > run_starts
        # Minimum hashes are biased toward leading zeros, so rehash them to get uniform keys.
        return _AnchorRuns(
            run_starts[is_valid],
            (run_ends - run_starts)[is_valid],
            anchors[is_valid],
            arrays.mix64(hashes[is_valid]),
        )


def _route_windows(
    strategy: DedupStrategy,
    block: pa.Table,
    totals: BlockTotals,
    num_buckets: int,
    hot_anchor_threshold: int,
) -> pa.Table:
    """Resolve duplicates within a block and assign buckets to windows that may have duplicates in other blocks."""
    block_id = block["block"][0].as_py()
    units = strategy.units(texts.flatten_texts(block["text"]))
    runs = _AnchorRuns.of(strategy, units)
    corpus_counts, key_ids = totals.lookup(0, runs.keys)
    block_counts = np.bincount(key_ids)[key_ids]

    window_counts = np.where(corpus_counts > 1, runs.counts, 0)
    windows = arrays.concat_ranges(runs.firsts, window_counts)
    run_ids = arrays.get_segment_ids(window_counts)
    is_duplicate = np.zeros(len(windows), bool)
    is_local = (block_counts > 1)[run_ids]
    is_duplicate[is_local] = strategy.later_copies(
        units.values, windows[is_local], runs.anchors[run_ids[is_local]]
    )
    rows, starts, ends = _windows_to_spans(units, windows[is_duplicate], strategy.size)
    resolved_spans = arrays.to_table(
        block=block_id,
        row=rows,
        start=starts,
        end=ends,
        bucket=(block_id + rows) % num_buckets,
    )

    is_unresolved = ~is_duplicate & (corpus_counts > block_counts)[run_ids]
    windows = windows[is_unresolved]
    run_ids = run_ids[is_unresolved]
    salt_counts = np.minimum(-(-corpus_counts // hot_anchor_threshold), num_buckets)
    salt = _compute_salts(units.values, windows, strategy.size, salt_counts[run_ids])
    order = np.argsort(run_ids * num_buckets + salt, kind="stable")
    group_starts, group_sizes = arrays.find_runs(run_ids[order], salt[order])
    first = order[group_starts]
    last = order[group_starts + group_sizes - 1]
    starts = windows[first]
    ends = windows[last] + strategy.size
    run_ids = run_ids[first]
    salt = salt[first]
    rows = units.rows_at(starts)
    chunks = arrays.to_table(
        block=block_id,
        row=rows,
        start=starts - units.starts[rows],
        end=ends - units.starts[rows],
        bucket=((runs.keys[run_ids] % num_buckets).view(np.int64) + salt) % num_buckets,
        doc_id=block["doc_id"].take(rows),
        anchor=runs.anchors[run_ids] - starts,
        salts=salt_counts[run_ids],
        salt=salt,
        text=units.excerpts(starts, ends),
    )
    return pa.concat_tables([chunks, resolved_spans], promote_options="default")


def _find_duplicate_spans(strategy: DedupStrategy, bucket: pa.Table) -> pa.Table:
    """Return the duplicate spans in one bucket. Rows with null text are already resolved and are passed through."""
    location_columns = ["block", "row", "start", "end"]
    resolved_spans = bucket.select(location_columns).filter(pc.is_null(bucket["text"]))
    chunks = bucket.filter(pc.is_valid(bucket["text"])).sort_by(
        [(name, "ascending") for name in ("doc_id", *location_columns)]
    )
    block, row, start, anchor, salt_counts, salt = (
        chunks[name].to_numpy()
        for name in ("block", "row", "start", "anchor", "salts", "salt")
    )
    units = strategy.units(texts.flatten_texts(chunks["text"]))
    window_counts = units.ends - units.starts - strategy.size + 1
    windows = arrays.concat_ranges(units.starts, window_counts)
    chunk_ids = arrays.get_segment_ids(window_counts)
    if (salt_counts > 1).any():
        matches_salt = (
            _compute_salts(units.values, windows, strategy.size, salt_counts[chunk_ids])
            == salt[chunk_ids]
        )
        windows = windows[matches_salt]
        chunk_ids = chunk_ids[matches_salt]

    is_duplicate = strategy.later_copies(
        units.values, windows, (units.starts + anchor)[chunk_ids]
    )
    chunk_ids, starts, ends = _windows_to_spans(
        units, windows[is_duplicate], strategy.size
    )
    new_spans = arrays.to_table(
        block=block[chunk_ids],
        row=row[chunk_ids],
        start=start[chunk_ids] + starts,
        end=start[chunk_ids] + ends,
    )
    return pa.concat_tables([new_spans, resolved_spans])


def _compute_salts(
    values: np.ndarray, windows: np.ndarray, window_size: int, salt_counts: np.ndarray
) -> np.ndarray:
    """Derive each window's salt from its content, so duplicates still land in the same bucket."""
    salt = np.zeros(len(windows), np.int64)
    hot_indices = np.flatnonzero(salt_counts > 1)
    if len(hot_indices):
        starts, ends = arrays.merge_spans(
            windows[hot_indices], windows[hot_indices] + window_size
        )
        covered = arrays.concat_ranges(starts, ends - starts)
        hashes = arrays.hash_ngrams(arrays.mix64(values[covered]), window_size)[
            np.searchsorted(covered, windows[hot_indices])
        ]
        salt[hot_indices] = (hashes >> 32).view(np.int64) % salt_counts[hot_indices]
    return salt


def _windows_to_spans(
    units: TextUnits, windows: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge consecutive windows into spans and return their rows and row-relative start and end offsets."""
    run_starts, run_lengths = arrays.find_runs(windows - np.arange(len(windows)))
    rows = units.rows_at(windows[run_starts])
    starts = windows[run_starts] - units.starts[rows]
    return rows, starts, starts + run_lengths + window_size - 1
