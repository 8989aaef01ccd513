"""Tokenize texts and count tokens with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.errors import MissingInputError
from caseload.llm import arrays, texts

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex used by GPT-2 style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Larger batches deduplicate more words, but the intermediate arrays use many times the memory of the input text.
_BATCH_BYTES = 2**20
# Much longer whitespace runs cause a stack overflow in the tokenizer's regex engine.
MAX_SPACE_RUN = 2**16
_LONG_SPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{MAX_SPACE_RUN},}}")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load BPE ranks from a local tiktoken file, defaulting to ``DEFAULT_VOCABULARY`` in TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError("Name a vocabulary file, or set TOKENIZER_DIR")
    lines = (
        Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a tokenizer from BPE ranks. It defines no special tokens, so input text is never parsed as one."""
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Encode a text into token ids, consistent with ``count_tokens`` but without the end-of-text token."""
    split_points = [
        pos
        for run in _LONG_SPACE_PATTERN.finditer(text)
        for pos in range(*run.span(), MAX_SPACE_RUN)[1:]
    ]
    chunks = (
        text[start:end] for start, end in zip([0, *split_points], [*split_points, None])
    )
    return np.concatenate(
        [encoding.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks]
    )


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return doc_id and n_tokens per row. Counts include an end-of-text token, so null or empty text counts as 1.

    Whitespace runs longer than ``MAX_SPACE_RUN`` characters are encoded in chunks of that length.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = build_encoding(ranks.value)
        token_lengths = np.zeros(max(ranks.value.values()) + 1, np.int64)
        token_lengths[list(ranks.value.values())] = list(map(len, ranks.value))
        for batch in texts.split_batches(batches, _BATCH_BYTES):
            counts = _count_batch_tokens(
                texts.flatten_texts(batch["text"]), encoding, token_lengths
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": counts + 1})

    return _sanitize_texts(docs).mapInArrow(
        count_partition, "doc_id long, n_tokens long"
    )


def tokenize(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return doc_id and ``tokens`` per row, consistent with ``count_tokens``. The end-of-text id is max rank + 1."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoding = build_encoding(ranks.value)
        eot_id = max(ranks.value.values()) + 1
        for batch in texts.split_batches(batches, _BATCH_BYTES):
            encoded = (
                encode(encoding, text.decode()) for text in batch["text"].to_pylist()
            )
            tokens = pa.array(
                [np.append(token_ids, eot_id).astype(np.int32) for token_ids in encoded]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "tokens": tokens})

    return _sanitize_texts(docs).mapInArrow(
        tokenize_partition, "doc_id long, tokens array<int>"
    )


def _sanitize_texts(docs: DataFrame) -> DataFrame:
    sanitized = docs.select(
        texts.doc_id(), F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )
    return sanitized.select("doc_id", texts.text_bytes())


def _count_batch_tokens(
    buffer: texts.TextBuffer, encoding: tiktoken.Encoding, token_lengths: np.ndarray
) -> np.ndarray:
    """Count tokens per text, encoding each distinct word only once.

    This is safe because there is always a token boundary before a word's leading space.
    """
    spaces = np.flatnonzero(buffer.data == ord(" "))
    next_bytes = buffer.data[spaces + 1]
    starts = spaces[
        (next_bytes > ord(" ")) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
    ]
    offsets = np.searchsorted(starts, buffer.offsets)
    text_ends = buffer.offsets[1:] - 1
    boundaries = np.append(starts, len(buffer.data))
    ends = np.minimum(boundaries[1:], np.repeat(text_ends, np.diff(offsets)))

    unique_indices, inverse = arrays.group(texts.hash_spans(buffer.data, starts, ends))
    word_bytes, word_offsets = arrays.from_binary(
        texts.excerpts(buffer, starts[unique_indices], ends[unique_indices])
    )
    token_ids = encode(encoding, word_bytes.tobytes().decode())
    counts = np.diff(
        np.searchsorted(
            arrays.lengths_to_offsets(token_lengths[token_ids]), word_offsets
        )
    )

    prefixes = texts.excerpts(
        buffer, buffer.offsets[:-1], np.minimum(boundaries[offsets[:-1]], text_ends)
    ).to_pylist()
    return arrays.sum_segments(counts[inverse], offsets) + [
        len(encode(encoding, text.decode())) for text in prefixes
    ]
