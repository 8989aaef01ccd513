"""Find approximate matches of benchmark passages in documents by q-gram filtering (Rasmussen, Stoye and Myers, 2006).

An edit changes at most ``q`` of a passage's q-grams. So wherever a passage of ``m`` characters occurs with at most
``k`` edits, ``m + 1 - q * (k + 1)`` of them are intact, and they lie on at most ``k + 1`` adjacent diagonals.
Whole items are indexed. Shared q-grams are counted in a sliding window along bands of diagonals, which overlap by
that much, and every start position that reaches the threshold is verified by alignment. The filter has no false
negatives, and the alignment removes all false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import BytesIO
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.frames import join_lookup, union_all
from caseload.llm import arrays, texts, verdicts
from caseload.llm.index import InvertedIndex
from caseload.llm.storage import resolve_file_system
from caseload.llm.transfers import small_transfers
from caseload.scratch import make_scratch_path, spill
from caseload.sources import files

_HITS_AT_ONCE = 2**20
_BANDS_AT_ONCE = 4096
_SHORT_GRAM_CHARS = 4
_SENTINEL_CHAR = 0xFFFFFFFF
_LEAK_SCHEMA = "doc_id long, row_key long, item_id long, coverage double, edits long, start long, end long"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Search settings. An item has leaked if a passage matches with edits to at most ``max_edit_percent`` of it."""

    # Minimum passage length, about 13 words. Passages start anywhere in an item; a shorter item is a single passage.
    min_passage_chars: int = 65
    max_edit_percent: int = 8
    gram_chars: int = 10
    # Shorter items, such as "Yes", would match by chance and are not evidence of a leak.
    min_item_chars: int = 30
    # Approximate size of the benchmark partition whose index a task holds. Larger benchmarks take multiple passes.
    benchmark_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        if not 0 < self.gram_chars <= self.min_item_chars <= self.min_passage_chars:
            raise ValueError(
                "A q-gram must fit into the shortest item, and that into a passage"
            )
        if (
            self.edit_budget(self.passage_lengths)
            < self.passage_lengths * self.max_edit_percent // 100
        ).any():
            raise ValueError(
                "So many edits could spoil every q-gram of a passage; choose shorter q-grams"
            )

    @property
    def max_passage_chars(self) -> int:
        """The maximum length to search. If a longer passage is within the edit rate, so is one of its halves."""
        return 2 * self.min_passage_chars - 1

    @property
    def passage_lengths(self) -> np.ndarray:
        """All passage lengths tried from each start position."""
        return np.arange(self.min_passage_chars, self.max_passage_chars + 1)

    def intact_grams(self, length, gram_chars: int):
        """Return the minimum number of q-grams of size ``gram_chars`` that a passage shares with any match."""
        return length + 1 - gram_chars * (self.edit_budget(length) + 1)

    def edit_budget(self, length):
        """Return the maximum edits allowed in a passage, capped so that short ones keep at least one q-gram intact."""
        return np.minimum(
            length * self.max_edit_percent // 100, length // self.gram_chars - 1
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row for each pair of a ``docs`` row and a ``benchmark`` row (item_id, text) that has leaked into it.

    The columns are doc_id, row_key, item_id, coverage (the fraction of the item's characters in matched passages),
    and the edits, start and end of the best match (fewest edits, then longest). Character offsets are zero-based and
    end-exclusive. Matching ignores case and collapses whitespace. Null and empty texts on either side match nothing.
    Duplicate rows are each reported, and null IDs are preserved. If either input is empty, so is the result.
    """
    items = benchmark.select(F.col("item_id").cast("long"), texts.text_bytes())
    total_bytes = items.select(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    num_partitions = max(ceil(total_bytes / config.benchmark_bytes), 1)
    rows = docs.select(texts.doc_id(), texts.row_key(), texts.text_bytes())

    def build_index(partition_items: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": partition_items["part"][:1],
                "items": [_BenchmarkIndex.of(partition_items, config).to_bytes()],
            }
        )

    folder = files.qualify_path(
        docs.sparkSession, make_scratch_path(docs.sparkSession, "benchmark")
    )
    partitioned = items.distinct().withColumn(
        "part", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions))
    )
    partitioned.groupBy("part").applyInArrow(
        build_index, "part long, items binary"
    ).write.partitionBy("part").parquet(folder)

    def scan_documents(partition_dir: str) -> DataFrame:
        def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            benchmark_index = _BenchmarkIndex.load(f"{folder}/{partition_dir}")
            for batch in texts.split_batches(batches):
                yield from _find_batch_leaks(
                    batch, benchmark_index, config
                ).to_batches()

        return rows.mapInArrow(scan_batches, _LEAK_SCHEMA)

    partition_dirs = [
        name
        for name in files.list_names(docs.sparkSession, folder)
        if name.startswith("part=")
    ]
    return (
        union_all(map(scan_documents, partition_dirs))
        if partition_dirs
        else docs.sparkSession.createDataFrame([], _LEAK_SCHEMA)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return doc_id, contaminated, n_items and ``leaks`` (from ``find_leaks``, sorted by item) for each input row."""
    leak = F.struct("item_id", "coverage", "edits", "start", "end")
    leaks = find_leaks(docs, benchmark, config).groupBy(
        F.struct("doc_id", "row_key").alias("key")
    )
    with small_transfers(docs.sparkSession):
        leaks = spill(
            leaks.agg(F.sort_array(F.collect_set(leak)).alias("leaks")), "leaks"
        )
    doc_keys = docs.select(F.struct(texts.doc_id(), texts.row_key()).alias("key"))
    return join_lookup(doc_keys, leaks, "key", "left").selectExpr(
        "key.doc_id",
        "leaks IS NOT NULL AS contaminated",
        "bigint(nvl(array_size(leaks), 0)) AS n_items",
        "nvl(leaks, array()) AS leaks",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no leaked items, preserving all columns."""
    with small_transfers(docs.sparkSession):
        return verdicts.exclude_documents(docs, find_leaks(docs, benchmark, config))


class _NormalizedTexts(NamedTuple):
    """Lowercased, whitespace-collapsed, space-terminated texts, with a mapping to original character positions."""

    chars: np.ndarray
    offsets: np.ndarray
    kept: np.ndarray
    original_offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> _NormalizedTexts:
        chars, offsets = texts.to_lower_code_points(column)
        is_space = texts.is_space(chars)
        keep_mask = ~(is_space & np.roll(is_space, 1))
        normalized = np.where(is_space, np.uint32(ord(" ")), chars)[keep_mask]
        return _NormalizedTexts(
            normalized,
            arrays.lengths_to_offsets(arrays.sum_segments(keep_mask, offsets)),
            keep_mask,
            offsets,
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.maximum(np.diff(self.offsets) - 1, 0)

    def original(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions in the normalized texts back to positions in the original texts."""
        flat_positions = self.offsets[rows] + np.clip(
            positions, 0, self.lengths[rows] - 1
        )
        return np.flatnonzero(self.kept)[flat_positions] - self.original_offsets[rows]


class _BenchmarkIndex(NamedTuple):
    """Benchmark items in ``_NormalizedTexts`` layout, with an inverted index from q-grams to positions in ``chars``."""

    item_ids: pa.Array
    offsets: np.ndarray
    chars: np.ndarray
    index: InvertedIndex

    @staticmethod
    def of(rows: pa.Table, config: LeakSearchConfig) -> _BenchmarkIndex:
        normalized = _NormalizedTexts.of(rows["text"])
        gram_counts = np.where(
            normalized.lengths >= config.min_item_chars,
            normalized.lengths - config.gram_chars + 1,
            0,
        )
        positions = arrays.concat_ranges(normalized.offsets[:-1], gram_counts)
        index = InvertedIndex.of(_hash_qgrams(normalized.chars, config)[positions])
        item_ids = rows["item_id"].combine_chunks()
        return _BenchmarkIndex(
            item_ids,
            normalized.offsets,
            normalized.chars,
            index._replace(places=positions[index.places]),
        )

    def around(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, start offset and length of the item containing each position."""
        item_idx = np.searchsorted(self.offsets, positions, side="right") - 1
        return (
            item_idx,
            self.offsets[item_idx],
            self.offsets[item_idx + 1] - self.offsets[item_idx] - 1,
        )

    def to_bytes(self) -> bytes:
        """Serialize all arrays into a single NPZ archive."""
        buffer = BytesIO()
        np.savez(
            buffer,
            self.item_ids.fill_null(0),
            self.item_ids.is_null(),
            self.offsets,
            self.chars,
            *self.index,
        )
        return buffer.getvalue()

    @staticmethod
    def load(folder: str) -> _BenchmarkIndex:
        """Load an index from a Parquet directory whose only row holds the output of ``to_bytes``."""
        file_system, path = resolve_file_system(folder)
        (file,) = (
            file
            for file in file_system.get_file_info(fs.FileSelector(path))
            if file.extension == "parquet"
        )
        with file_system.open_input_file(file.path) as source:
            serialized = (
                pq.ParquetFile(source).read(use_threads=False)["items"][0].as_py()
            )
        ids, null_mask, offsets, chars, *index_arrays, shift = np.load(
            BytesIO(serialized)
        ).values()
        return _BenchmarkIndex(
            pa.array(ids, mask=null_mask),
            offsets,
            chars,
            InvertedIndex(*index_arrays, int(shift)),
        )


def _hash_qgrams(chars: np.ndarray, config: LeakSearchConfig) -> np.ndarray:
    return arrays.hash_ngrams(chars * arrays.GOLDEN_RATIO_64, config.gram_chars)


def _find_batch_leaks(
    batch: pa.RecordBatch, items: _BenchmarkIndex, config: LeakSearchConfig
) -> pa.Table:
    normalized = _NormalizedTexts.of(batch["text"])
    alignments = [np.zeros((7, 0), np.int64)]
    for ranges in _find_candidate_ranges(normalized, items, config):
        bands = _find_candidate_starts(normalized, items, ranges, config)
        for offset in range(0, len(bands), _BANDS_AT_ONCE):
            alignments.append(
                _select_best_alignments(
                    _align(
                        normalized,
                        items,
                        bands[offset : offset + _BANDS_AT_ONCE],
                        config,
                    )
                )
            )
    row, benchmark_pos, max_match_length, edits, length, start, end = (
        _select_best_alignments(np.hstack(alignments))
    )
    item_idx, _, item_length = items.around(benchmark_pos)

    group_starts, group_sizes = arrays.find_runs(row, item_idx)
    max_end = np.maximum.accumulate(
        row * len(items.chars) + benchmark_pos + max_match_length
    )
    covered_chars = arrays.sum_segments(
        np.minimum(np.diff(max_end, prepend=0), max_match_length),
        arrays.lengths_to_offsets(group_sizes),
    )
    best = np.lexsort([end, start, -length, edits, item_idx, row])[group_starts]
    return arrays.to_table(
        doc_id=batch["doc_id"].take(row[best]),
        row_key=batch["row_key"].take(row[best]),
        item_id=items.item_ids.take(item_idx[best]),
        coverage=covered_chars / item_length[best],
        edits=edits[best],
        start=normalized.original(row[best], start[best]),
        end=normalized.original(row[best], end[best] - 1) + 1,
    )


def _select_best_alignments(alignments: np.ndarray) -> np.ndarray:
    """Keep the best ``_align`` result per (row, benchmark position), sorted, with the group's maximum match length."""
    row, benchmark_pos, max_match_length, edits, length, start, end = alignments
    order = np.lexsort([end, start, -length, edits, benchmark_pos, row])
    group_starts, _ = arrays.find_runs(row[order], benchmark_pos[order])
    best = alignments[:, order[group_starts]]
    best[2] = np.maximum.reduceat(max_match_length[order], group_starts)
    return best


def _get_stripe_width(config: LeakSearchConfig) -> int:
    """Return the number of diagonals per stripe. A band spans two stripes, so every match lies within some band."""
    return int(config.edit_budget(config.max_passage_chars)) + 1


def _find_candidate_ranges(
    normalized: _NormalizedTexts, items: _BenchmarkIndex, config: LeakSearchConfig
) -> Iterator[np.ndarray]:
    """Yield batches of start position ranges where a band has enough shared q-grams to satisfy the q-gram lemma.

    Each range is (row, first benchmark position, corresponding text position on the band's first diagonal, length).
    """
    stripe_width = _get_stripe_width(config)
    benchmark_size = len(items.chars)
    window = config.max_passage_chars - config.gram_chars
    # Minimum q-gram hits needed by any passage of an item, indexed by item length.
    min_hits = config.intact_grams(
        np.arange(config.max_passage_chars + 1), config.gram_chars
    )
    min_hits[config.min_passage_chars :] = np.minimum.accumulate(
        min_hits[config.min_passage_chars :]
    )
    # Pad between texts so that no window contains q-grams from two of them.
    padding = config.max_passage_chars + 2 * stripe_width
    padded_offsets = normalized.offsets + padding * np.arange(
        1, len(normalized.offsets) + 1
    )
    positions, key_ids = items.index.find(_hash_qgrams(normalized.chars, config))
    positions += padding * np.searchsorted(normalized.offsets, positions, side="right")

    for chunk_start, chunk_size in arrays.split_by_weight(
        items.index.counts(key_ids), _HITS_AT_ONCE
    ):
        chunk_end = np.searchsorted(
            positions, positions[chunk_start + chunk_size - 1] + padding
        )
        hit_idx, benchmark_pos = items.index.expand(key_ids[chunk_start:chunk_end])
        band = (positions[chunk_start + hit_idx] - benchmark_pos) // stripe_width
        # Each match is searched for in the band whose first stripe contains its lowest intact q-gram.
        band_hits = np.sort(band * benchmark_size + benchmark_pos)
        lower_band_hits = band_hits - benchmark_size
        lower_band_hits = lower_band_hits[
            np.searchsorted(band_hits, lower_band_hits + window, side="right")
            > np.searchsorted(band_hits, lower_band_hits - window)
        ]
        hits = np.sort(np.concatenate([band_hits, lower_band_hits]))

        benchmark_pos = hits % benchmark_size
        _, item_start, item_length = items.around(benchmark_pos)
        threshold_idx = (
            np.arange(len(hits))
            + min_hits[np.minimum(item_length, config.max_passage_chars)]
            - 1
        )
        min_start = hits - benchmark_pos + item_start
        low = np.maximum(hits.take(threshold_idx, mode="clip") - window, min_start)
        high = np.minimum(
            hits, min_start + np.maximum(item_length - config.min_passage_chars, 0)
        )
        is_candidate = (threshold_idx < len(hits)) & (low <= high)
        low, high = arrays.merge_spans(low[is_candidate], high[is_candidate] + 1)

        band, benchmark_pos = np.divmod(low, benchmark_size)
        row = (
            np.searchsorted(
                padded_offsets - padding,
                band * stripe_width + benchmark_pos,
                side="right",
            )
            - 1
        )
        ranges = np.column_stack(
            [
                row,
                benchmark_pos,
                band * stripe_width + benchmark_pos - padded_offsets[row],
                high - low,
            ]
        )
        for start, size in arrays.split_by_weight(high - low + padding, _HITS_AT_ONCE):
            yield ranges[start : start + size]


def _find_candidate_starts(
    normalized: _NormalizedTexts,
    items: _BenchmarkIndex,
    ranges: np.ndarray,
    config: LeakSearchConfig,
) -> np.ndarray:
    """Return (row, benchmark position, first diagonal) for each start that also satisfies the lemma for short q-grams.

    Common phrases pass the long q-gram filter. Short q-grams are too frequent to index, but cheap to count in a band.
    """
    row, benchmark_pos, diagonal, num_starts = ranges.T
    max_edits = _get_stripe_width(config) - 1
    gram_chars = min(_SHORT_GRAM_CHARS, config.gram_chars)
    # The same diagonals as in ``_align``.
    band_width = 3 * max_edits + 1
    span_lengths = num_starts + config.max_passage_chars + band_width
    text = normalized.chars.take(
        arrays.concat_ranges(
            normalized.offsets[row] + diagonal - max_edits, span_lengths
        ),
        mode="clip",
    )
    pattern = items.chars.take(
        arrays.concat_ranges(benchmark_pos, span_lengths), mode="clip"
    )[:-band_width]
    gram_matches = np.zeros(len(pattern) - gram_chars + 1, bool)
    for shift in range(band_width):
        char_matches = text[shift : shift + len(pattern)] == pattern
        gram_matches |= np.logical_and.reduce(
            [
                char_matches[offset : offset + len(gram_matches)]
                for offset in range(gram_chars)
            ]
        )
    prefix_sums = arrays.lengths_to_offsets(gram_matches)

    range_idx, offset = arrays.get_segment_ids(num_starts), arrays.concat_ranges(
        0, num_starts
    )
    _, item_start, item_length = items.around(benchmark_pos)
    positions = arrays.lengths_to_offsets(span_lengths)[range_idx] + offset
    remaining_chars = (item_start + item_length - benchmark_pos)[range_idx] - offset
    # If a passage matches, so does the shortest passage with the same start and edit budget.
    shortest_idx, _ = arrays.find_runs(config.edit_budget(config.passage_lengths))
    is_candidate = np.zeros(len(positions), bool)
    for length in config.passage_lengths[shortest_idx]:
        length = np.minimum(length, remaining_chars)
        is_candidate |= prefix_sums[positions + length - gram_chars + 1] - prefix_sums[
            positions
        ] >= config.intact_grams(length, gram_chars)
    range_idx, offset = range_idx[is_candidate], offset[is_candidate]
    return np.column_stack(
        [
            row[range_idx],
            benchmark_pos[range_idx] + offset,
            diagonal[range_idx] + offset,
        ]
    )


def _align(
    normalized: _NormalizedTexts,
    items: _BenchmarkIndex,
    bands: np.ndarray,
    config: LeakSearchConfig,
) -> np.ndarray:
    """Verify candidates by banded edit distance. Return one column per matching band: row, benchmark position,
    maximum match length, and the edits, length, text start and text end of the best match (fewest edits, then longest).

    All bands advance together, one item character at a time. A band's first stripe is widened by the edit budget,
    because a match can drift that many diagonals from its intact q-gram in that stripe.
    """
    row, benchmark_pos, diagonal = bands.T
    max_edits = _get_stripe_width(config) - 1
    band_width = 3 * max_edits + 1
    band_start = diagonal - max_edits
    positions = band_start + np.arange(config.max_passage_chars + band_width)[:, None]
    in_bounds = (positions >= 0) & (positions < normalized.lengths[row])
    text = np.where(
        in_bounds,
        normalized.chars.take(normalized.offsets[row] + positions, mode="clip"),
        np.uint32(_SENTINEL_CHAR),
    )
    pattern = items.chars.take(
        benchmark_pos + np.arange(config.max_passage_chars)[:, None], mode="clip"
    )
    _, item_start, item_length = items.around(benchmark_pos)
    min_length = np.minimum(item_length, config.min_passage_chars)
    max_length = np.minimum(
        item_start + item_length - benchmark_pos, config.max_passage_chars
    )

    # Costs are packed as edits * band_width + starting diagonal, so taking the minimum also propagates the start.
    diagonal_offsets = np.arange(band_width, dtype=np.int32)[:, None]
    cost, edit_cost = np.tile(diagonal_offsets, len(row)), np.int32(band_width)
    max_match_length = np.zeros(len(row), np.int64)
    result = np.zeros((4, len(row)), np.int64)
    result[0], active_idx = max_edits + 1, np.arange(len(row))
    for length in range(1, max_length.max() + 1):
        next_cost = cost + edit_cost * (
            text[length - 1 : length - 1 + band_width] != pattern[length - 1]
        )
        np.minimum(next_cost[:-1], cost[1:] + edit_cost, out=next_cost[:-1])
        for shift in (2**power for power in range(max_edits.bit_length())):
            np.minimum(
                next_cost[shift:],
                next_cost[:-shift] + shift * edit_cost,
                out=next_cost[shift:],
            )
        cost = next_cost
        edits, start_diagonal = np.divmod(cost.min(axis=0), band_width)
        is_match = (
            (min_length <= length)
            & (length <= max_length)
            & (edits <= config.edit_budget(length))
        )
        max_match_length[active_idx[is_match]] = length
        is_best = is_match & (edits <= result[0, active_idx])
        if is_best.any():
            best_idx = active_idx[is_best]
            result[0, best_idx], result[1, best_idx] = edits[is_best], length
            result[2:, best_idx] = (
                band_start[best_idx] + start_diagonal[is_best],
                band_start[best_idx] + cost[:, is_best].argmin(axis=0) + length,
            )
        if length % (max_edits + 1) == 0:
            is_active = (edits <= max_edits) & (max_length > length)
            active_idx = active_idx[is_active]
            min_length = min_length[is_active]
            max_length = max_length[is_active]
            cost, text, pattern = (
                np.compress(is_active, matrix, axis=1)
                for matrix in (cost, text, pattern)
            )
            if not len(active_idx):
                break
    return np.vstack([row, benchmark_pos, max_match_length, result])[
        :, max_match_length > 0
    ]
