"""Filter documents using two fixed quality rules and robust multivariate outlier detection per language and source."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.frames import join_lookup
from caseload.llm import arrays, robust, texts, verdicts
from caseload.llm.transfers import small_transfers
from caseload.scratch import spill

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
)
# Each statistic's SQL expression, transformed to be roughly normal, and its noise floor (the random spread of clean text).
# A single repeat is a large fraction of a short text, so the repetition ratios are smoothed by adding 10 lines and
# 100 words to their denominators. The effect diminishes as the text gets longer.
_STATISTICS = {
    "word_length": ("ln(greatest(word_chars / n_words, 1))", 0.06),
    "symbols": ("sqrt(n_symbols / greatest(word_chars, 1))", 0.03),
    "capitals": ("sqrt(n_capitals / greatest(word_chars, 1))", 0.05),
    "punctuation": ("sqrt(n_punctuation / greatest(word_chars, 1))", 0.03),
    "duplicate_lines": ("sqrt(n_dup_lines / (n_lines + 10))", 0.1),
    "repeated_words": ("sqrt(n_repeat_words / (n_words + 100))", 0.1),
}
_NONE, _SYMBOL, _PUNCTUATION, _CAPITAL, _OTHER = range(5)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Maximum Mahalanobis distance from the robust center of the document's language and source.
    max_distance: float = 6.0
    # Fraction of each group used for the estimate. The rest can be outliers without affecting it.
    support: float = 0.6
    # Sources with fewer documents in a language are too small to fit separately and are pooled by language.
    min_group: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return a quality result for each row of ``docs``, which must also have ``lang`` and ``source`` columns.

    Columns are doc_id, row_key, the ``COUNT_COLUMNS`` from ``compute_text_statistics``, base_failed (too short or
    too repetitive), distance (from the minimum covariance determinant estimate; null if base_failed) and kept.

    Estimates are fitted on all documents that pass the fixed rules. Documents with identical statistics count once,
    so that duplicates cannot dominate the fit, and all get the same result. Null or empty text has no words and
    fails. A null language or source is treated as its own value. Empty input returns no rows.
    """
    base_failed_sql = f"n_words < {max(rules.min_words, 1)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    with small_transfers(docs.sparkSession):
        stats_df = spill(compute_text_statistics(docs), "statistics").withColumn(
            "base_failed", F.expr(base_failed_sql)
        )
    stratum_sizes_df = stats_df.filter("NOT base_failed").groupBy("stratum").count()
    large_strata_df = spill(
        stratum_sizes_df.filter(F.col("count") >= rules.min_group), "strata"
    )
    features_df = join_lookup(stats_df, large_strata_df, "stratum", "left").withColumns(
        {"group": F.expr("if(count IS NULL, language, stratum)")}
        | {
            name: F.expr(f"if(base_failed, NULL, {formula})")
            for name, (formula, _) in _STATISTICS.items()
        }
    )

    distinct_df = spill(
        features_df.filter("NOT base_failed").select("group", *_STATISTICS).distinct(),
        "points",
    )
    estimates_df = robust.fit_mcd(
        distinct_df,
        {name: floor for name, (_, floor) in _STATISTICS.items()},
        rules.support,
    )
    distance = F.sqrt(robust.squared_mahalanobis_distance(list(_STATISTICS))).alias(
        "distance"
    )
    scored_df = join_lookup(features_df, estimates_df, "group", "left").select(
        "doc_id", "row_key", *COUNT_COLUMNS, "base_failed", distance
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= rules.max_distance)
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    return verdicts.exclude_documents(
        docs, evaluate_quality(docs, rules).filter("NOT kept")
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return doc_id, row_key, hashed ``language`` and ``stratum`` (language and source) keys, and text counts.

    The counts are n_words, word_chars (code points in words), n_symbols, n_capitals (A to Z), n_punctuation (other
    ASCII punctuation), n_lines (non-blank lines), n_dup_lines (non-blank lines that duplicate an earlier one) and
    n_repeat_words (words in any trigram that occurs more than once in the text).
    """

    def hash_columns(*names: str) -> Column:
        return F.xxhash64(
            *(
                part
                for name in names
                for part in (F.isnull(name), F.col(name).cast("string"))
            )
        )

    group_keys = hash_columns("lang").alias("language"), hash_columns(
        "lang", "source"
    ).alias("stratum")
    text_df = docs.select(
        texts.doc_id(), texts.row_key(), *group_keys, texts.text_bytes()
    )
    return texts.map_texts(
        text_df,
        _compute_batch_statistics,
        ", ".join(f"{name} long" for name in (*text_df.columns[:-1], *COUNT_COLUMNS)),
    )


def _build_byte_class_table() -> np.ndarray:
    """Map each byte value to a character class. Whitespace and UTF-8 continuation bytes map to ``_NONE``."""
    all_bytes = np.arange(256, dtype=np.uint8)
    byte_classes = np.full(256, _OTHER, np.uint8)
    byte_classes[list(string.punctuation.encode())] = _PUNCTUATION
    byte_classes[list(SYMBOLS)] = _SYMBOL
    byte_classes[list(string.ascii_uppercase.encode())] = _CAPITAL
    byte_classes[texts.is_space(all_bytes) | ~texts.is_utf8_lead_byte(all_bytes)] = (
        _NONE
    )
    return byte_classes


def _compute_batch_statistics(batch: pa.RecordBatch) -> pa.Table:
    buffer = texts.flatten_texts(batch["text"])
    words, hashes = texts.hash_words(buffer)
    byte_classes = np.frombuffer(
        buffer.data.tobytes().translate(_build_byte_class_table()), np.uint8
    )

    lines = texts.mask_to_spans(buffer.data != ord("\n"), buffer.offsets)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_first = arrays.first_occurrence_mask(
        texts.hash_spans(buffer.data, lines.starts, lines.ends),
        arrays.get_segment_ids(lines.counts),
    )

    trigram_counts = np.maximum(words.counts - 2, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], trigram_counts)
    starts = starts[
        arrays.count_within_groups(
            arrays.hash_ngrams(hashes, 3)[starts],
            arrays.get_segment_ids(trigram_counts),
        )
        > 1
    ]
    is_repeated = arrays.span_mask(*arrays.merge_spans(starts, starts + 3), len(hashes))

    return arrays.to_table(
        **{name: batch[name] for name in batch.column_names[:-1]},
        n_words=words.counts,
        word_chars=arrays.sum_segments(byte_classes != _NONE, buffer.offsets),
        n_symbols=arrays.sum_segments(byte_classes == _SYMBOL, buffer.offsets),
        n_dup_lines=arrays.sum_segments(has_words & ~is_first, lines.offsets),
        n_repeat_words=arrays.sum_segments(is_repeated, words.offsets),
        n_lines=arrays.sum_segments(has_words, lines.offsets),
        n_capitals=arrays.sum_segments(byte_classes == _CAPITAL, buffer.offsets),
        n_punctuation=arrays.sum_segments(byte_classes == _PUNCTUATION, buffer.offsets),
    )
