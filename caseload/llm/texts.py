"""Utilities for packing a batch of texts into a contiguous buffer and tokenizing it into words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm import arrays

# Small enough that the arrays derived from a batch fit in the CPU cache.
BATCH_BYTES = 2**19
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBuffer(NamedTuple):
    """Concatenated, newline-terminated UTF-8 texts. Text ``i`` starts at ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes, excluding the terminator."""
        return np.diff(self.offsets) - 1


class WordSpans(NamedTuple):
    """The spans of all words in a text buffer. The words of text ``i`` start at index ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def doc_id() -> Column:
    """Return ``doc_id`` cast to long, the type used in operator output."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows with null or duplicate ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias(
        "row_key"
    )


def text_bytes() -> Column:
    """Cast ``text`` to binary so that invalid UTF-8 cannot fail a task. Null text becomes empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` each. A single text is never split."""
    for batch in batches:
        for start, length in arrays.split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, length)


def map_texts(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to each Arrow batch of ``df`` after resizing with ``split_batches``."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield from batch_fn(batch).to_batches()

    return df.mapInArrow(process_partition, schema)


def flatten_texts(column: pa.Array | pa.ChunkedArray) -> TextBuffer:
    """Concatenate a binary column into a ``TextBuffer``. The column must not contain nulls."""
    empty, newline = (pa.scalar(value, column.type) for value in (b"", b"\n"))
    return TextBuffer(
        *arrays.from_binary(pc.binary_join_element_wise(column, empty, newline))
    )


def lower_ascii(buffer: TextBuffer) -> TextBuffer:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    is_upper = buffer.data - ord("A") < 26
    return TextBuffer(buffer.data | is_upper.view(np.uint8) * 32, buffer.offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes or code points: space, and tab through carriage return."""
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


def is_utf8_lead_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Return the maximal spans of true values in ``mask``. The last position of each text must be false."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return WordSpans(starts, ends, np.searchsorted(starts, offsets))


def find_word_spans(buffer: TextBuffer) -> WordSpans:
    """Return the byte spans of whitespace-delimited words."""
    return mask_to_spans(~is_space(buffer.data), buffer.offsets)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at every offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the bytes in each span. Spans may be of any length."""
    uint64_view = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = arrays.combine_hashes(
        uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)],
        lengths.view(np.uint64),
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    tail_offsets = 8 * arrays.concat_ranges(1, tail_counts)
    span_ids = np.repeat(long_spans, tail_counts)
    tails = (
        uint64_view[starts[span_ids] + tail_offsets]
        & _LOW_BYTES[np.minimum(lengths[span_ids] - tail_offsets, 8)]
    )
    tails = arrays.mix64(tails + tail_offsets.view(np.uint64) * arrays.GOLDEN_RATIO_64)
    hashes[long_spans] += arrays.sum_segments(
        tails, arrays.lengths_to_offsets(tail_counts), np.uint64
    )
    return hashes


def hash_words(buffer: TextBuffer) -> tuple[WordSpans, np.ndarray]:
    """Return the word spans in ``buffer`` and a 64-bit hash of each word."""
    words = find_word_spans(buffer)
    return words, hash_spans(buffer.data, words.starts, words.ends)


def to_lower_code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat array of lowercase code points, each text newline-terminated, and their offsets.

    Case mapping is one-to-one, so character positions match the original. Invalid bytes become U+FFFD.
    """
    decoded = [text.decode(errors="replace") + "\n" for text in column.to_pylist()]
    lowered = pc.utf8_lower(pa.scalar("".join(decoded), pa.large_string())).as_py()
    offsets = arrays.lengths_to_offsets(
        np.array([len(text) for text in decoded], np.int64)
    )
    return np.frombuffer(lowered.encode("utf-32-le"), np.uint32), offsets


def excerpts(buffer: TextBuffer, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the bytes of each span as a binary value. Spans may overlap."""
    # Arrow copies each span contiguously, whereas a per-byte index array would use eight times the memory.
    views = pa.LargeListViewArray.from_arrays(
        pa.array(starts), pa.array(ends - starts), pa.array(buffer.data)
    )
    return arrays.to_binary(
        views.flatten().to_numpy(), arrays.lengths_to_offsets(ends - starts)
    )
