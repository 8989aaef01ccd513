"""Vectorized NumPy and Arrow utilities used inside tasks: ragged ranges, grouping, hashing and compact encoding."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_MIN_COMPRESSION_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run in which all columns are constant."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split into consecutive (start, length) chunks, each weighing less than ``limit`` excluding its last element."""
    return zip(
        *(
            values.tolist()
            for values in find_runs(lengths_to_offsets(weights)[:-1] // limit)
        )
    )


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment delimited by ``offsets``, which must cover all values. Empty segments sum to zero."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the spans, which must be sorted and disjoint."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def sort_order(keys: np.ndarray) -> np.ndarray:
    """Return the stable argsort of non-negative integers.

    Sorting values is several times faster than argsort, so each index is packed into the low bits of its key.
    If packing truncates the keys, they end up nearly sorted, which is the best case for the final merge sort.
    """
    if len(keys) < 2:
        return np.arange(len(keys))
    index_bits = len(keys).bit_length()
    truncated_bits = max(int(keys.max()).bit_length() + index_bits - 64, 0)
    packed = keys.astype(np.uint64)
    packed >>= truncated_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if truncated_bits else order


def group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in key order, and each element's group ID in that order."""
    order = sort_order(keys)
    starts, lengths = find_runs(keys[order])
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = get_segment_ids(lengths)
    return order[starts], group_ids


def count_within_groups(keys: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Count the occurrences of each key within its group. ``group_ids`` must be non-decreasing."""
    order = sort_order(keys)
    _, lengths = find_runs(keys[order], group_ids[order])
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(lengths, lengths)
    return counts


def first_occurrence_mask(keys: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Mark the first occurrence of each key within its group. ``group_ids`` must be non-decreasing."""
    order = sort_order(keys)
    is_first = np.zeros(len(keys), bool)
    is_first[order[find_runs(keys[order], group_ids[order])[0]]] = True
    return is_first


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed 64-bit hashes with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of 64-bit values."""
    combined = left * GOLDEN_RATIO_64
    combined ^= combined >> 32
    combined *= _MIX_MULTIPLIER_1
    combined += right
    combined ^= combined >> 29
    combined *= _MIX_MULTIPLIER_2
    return combined


def hash_ngrams(values: np.ndarray, ngram_size: int, covered: int = 1) -> np.ndarray:
    """Hash every n-gram of length ``ngram_size``, given a 64-bit value for every n-gram of length ``covered``."""
    while covered < ngram_size:
        step = min(covered, ngram_size - covered)
        values = combine_hashes(values[:-step], values[step:])
        covered += step
    return values


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's minimum hash, comparing the upper 32 bits. Ties pick the leftmost."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000)
    minima |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    minima &= 0xFFFFFFFF
    return minima.view(np.int64)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of an array into one binary value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array and segment offsets. Inverse of ``to_binary``."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return values.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of non-negative integers as one binary value of varints (seven bits per byte).

    Long values are also compressed with Zstandard, because the shuffle codec does no entropy coding.
    The decoder identifies compressed values by their length.
    """
    remaining = values.astype(np.uint64)
    max_bytes = max(-(-int(remaining.max(initial=0)).bit_length() // 7), 1)
    lengths = np.ones(len(remaining), np.uint8)
    for byte_idx in range(1, max_bytes):
        lengths += remaining >= 1 << 7 * byte_idx
    byte_offsets = lengths_to_offsets(lengths)
    encoded = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    for _ in range(max_bytes):
        has_more = remaining > 127
        encoded[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    compress = zstandard.ZstdCompressor(level=1).compress
    return _recode_long_values(
        to_binary(encoded, byte_offsets[offsets]),
        lambda value: compress(value).ljust(_MIN_COMPRESSION_BYTES),
    )


def from_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a varint column into unsigned integers and segment offsets. Inverse of ``to_varints``."""
    encoded, byte_offsets = from_binary(
        _recode_long_values(column, zstandard.ZstdDecompressor().decompress)
    )
    last_byte_idx = np.flatnonzero(encoded < 128)
    lengths = np.diff(last_byte_idx, prepend=-1)
    values = encoded[last_byte_idx].astype(np.uint64)
    pending = np.arange(len(values))
    for byte_idx in range(1, lengths.max(initial=1)):
        pending = pending[lengths[pending] > byte_idx]
        values[pending] = (
            values[pending] << 7 | encoded[last_byte_idx[pending] - byte_idx] & 127
        )
    return values, np.searchsorted(last_byte_idx, byte_offsets)


def _recode_long_values(
    column: pa.Array | pa.ChunkedArray, recode: Callable[[bytes], bytes]
) -> pa.Array:
    values = column.to_pylist()
    return pa.array(
        [
            value if len(value) < _MIN_COMPRESSION_BYTES else recode(value)
            for value in values
        ],
        pa.binary(),
    )


def to_lists(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build one list of structs per segment from equal-length field arrays."""
    structs = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def to_table(**columns: np.ndarray | pa.Array | pa.ChunkedArray | int) -> pa.Table:
    """Build an Arrow table from arrays, expanding integer scalars into constant columns."""
    num_rows = next(
        len(values) for values in columns.values() if not np.isscalar(values)
    )
    return pa.table(
        {
            name: np.full(num_rows, v, np.int64) if np.isscalar(v) else v
            for name, v in columns.items()
        }
    )
