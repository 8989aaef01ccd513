"""Detect license texts and notices: winnowed fingerprints select candidates, and banded alignment scores them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm import arrays, texts
from caseload.llm.index import InvertedIndex
from caseload.llm.license_templates import LicenseTemplate, default_templates

GRAM_WORDS = 3
# Every run of GRAM_WORDS + _WINDOW - 1 template words contains a fingerprint. Short templates use a smaller window.
_WINDOW, _MIN_FINGERPRINTS = 4, 8
_MAX_BAND = 24
_MATCH, _PENALTY = 2, 1
_MATCH_FIELDS = (
    "license: string, kind: string, coverage: double, start: long, end: long"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return one row per input row with doc_id, sorted distinct ``licenses``, and ``matches`` ordered by position.

    Each match has the license, the template kind, the coverage (the fraction of template words aligned with the
    text), and zero-based start and end character offsets (end exclusive). Case, punctuation, comment markers and
    line breaks are ignored. Overlapping matches are resolved by alignment score, then by template order.

    Null or empty text has no matches. Duplicate rows are scanned independently. Empty input returns no rows.
    """
    template_index = _TemplateIndex.of(
        default_templates() if templates is None else templates
    )

    def scan_batch(batch: pa.RecordBatch) -> pa.Table:
        buffer = texts.flatten_texts(batch["text"])
        words, hashes = _hash_alphanumeric_words(buffer)
        raw_matches = np.array(
            list(_find_matches(template_index, words, hashes, min_coverage)), np.int64
        ).reshape(-1, 5)
        rows, template_ids, matched_counts, first_words, last_words = raw_matches.T
        continuation_offsets = np.flatnonzero(~texts.is_utf8_lead_byte(buffer.data))

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        matches = arrays.to_lists(
            np.searchsorted(rows, np.arange(len(batch) + 1)),
            license=pa.array(
                [template_index.templates[i].license for i in template_ids], pa.string()
            ),
            kind=pa.array(
                [template_index.templates[i].kind for i in template_ids], pa.string()
            ),
            coverage=matched_counts / template_index.words.counts[template_ids],
            start=to_char_offsets(words.starts[first_words])
            - to_char_offsets(buffer.offsets[rows]),
            end=to_char_offsets(words.ends[last_words])
            - to_char_offsets(buffer.offsets[rows]),
        )
        return arrays.to_table(doc_id=batch["doc_id"], matches=matches)

    text_df = docs.select(texts.doc_id(), texts.text_bytes())
    matches_df = texts.map_texts(
        text_df, scan_batch, f"doc_id long, matches array<struct<{_MATCH_FIELDS}>>"
    )
    return matches_df.select(
        "doc_id",
        F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def align(
    template: np.ndarray, text: np.ndarray, diagonal: int, band: int
) -> tuple[int, list[tuple[int, int]]]:
    """Compute the best local alignment (Smith and Waterman, 1981) within ``band`` of a diagonal.

    Returns the score and the matching (template, text) positions in ascending order.
    """
    band_cols = np.arange(2 * band + 1)
    positions = diagonal - band + np.arange(len(template))[:, None] + band_cols
    is_match = (
        (positions >= 0)
        & (positions < len(text))
        & (text[np.clip(positions, 0, len(text) - 1)] == template[:, None])
    )
    match_scores = np.where(is_match, _MATCH, -_PENALTY)
    gap_costs = _PENALTY * band_cols
    scores = np.zeros((len(template) + 1, len(band_cols) + 1), np.int64)
    for row, row_match_scores in enumerate(match_scores):
        best = np.maximum(
            np.maximum(scores[row, :-1] + row_match_scores, scores[row, 1:] - _PENALTY),
            0,
        )
        scores[row + 1, :-1] = np.maximum.accumulate(best + gap_costs) - gap_costs

    row, col = divmod(int(scores.argmax()), len(band_cols) + 1)
    score, pairs = int(scores[row, col]), []
    while scores[row, col]:
        if scores[row, col] == scores[row - 1, col] + match_scores[row - 1, col]:
            row -= 1
            if is_match[row, col]:
                pairs.append((row, int(positions[row, col])))
        elif scores[row, col] == scores[row - 1, col + 1] - _PENALTY:
            row, col = row - 1, col + 1
        else:
            col -= 1
    return score, pairs[::-1]


def _hash_alphanumeric_words(
    buffer: texts.TextBuffer,
) -> tuple[texts.WordSpans, np.ndarray]:
    """Return the spans of alphanumeric words and the hashes of their lowercase forms."""
    data = texts.lower_ascii(buffer).data
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    # These UTF-8 lead bytes start symbols, such as the copyright sign and typographic quotes.
    for lead_byte, char_bytes in ((0xC2, 2), (0xE2, 3)):
        symbol_starts = np.flatnonzero(data == lead_byte)
        is_word_byte[
            np.minimum(symbol_starts[:, None] + np.arange(char_bytes), len(data) - 1)
        ] = False
    words = texts.mask_to_spans(is_word_byte, buffer.offsets)
    return words, texts.hash_spans(data, words.starts, words.ends)


class _TemplateIndex(NamedTuple):
    templates: Sequence[LicenseTemplate]
    words: texts.WordSpans
    hashes: np.ndarray
    required: list[set[int]]
    opening_words: np.ndarray
    index: InvertedIndex

    @staticmethod
    def of(templates: Sequence[LicenseTemplate]) -> _TemplateIndex:
        def split_and_hash(values: list[str]) -> tuple[texts.WordSpans, np.ndarray]:
            return _hash_alphanumeric_words(
                texts.flatten_texts(pa.array(values, pa.binary()))
            )

        words, hashes = split_and_hash([template.text for template in templates])
        if not len(templates) or words.counts.min() < GRAM_WORDS:
            raise ValueError(
                f"There must be templates, each of at least {GRAM_WORDS} words"
            )
        ngram_hashes = arrays.hash_ngrams(hashes, GRAM_WORDS)
        selected = []
        for start, count in zip(words.offsets, words.counts - GRAM_WORDS + 1):
            window = np.clip(count // _MIN_FINGERPRINTS, 1, _WINDOW)
            selected.append(
                start
                + np.unique(arrays.winnow(ngram_hashes[start : start + count], window))
            )
        positions = np.concatenate(selected)
        index = InvertedIndex.of(ngram_hashes[positions])
        keywords, keyword_hashes = split_and_hash(
            [template.required for template in templates]
        )
        required = [
            set(segment.tolist())
            for segment in np.split(keyword_hashes, keywords.offsets[1:-1])
        ]
        opening_lengths = split_and_hash(
            [template.opening or template.text for template in templates]
        )[0].counts
        return _TemplateIndex(
            list(templates),
            words,
            hashes,
            required,
            opening_lengths,
            index._replace(places=positions[index.places]),
        )


def _find_matches(
    template_index: _TemplateIndex,
    words: texts.WordSpans,
    hashes: np.ndarray,
    min_coverage: float,
) -> Iterator[tuple]:
    """Yield (row, template id, matched word count, first word, last word) per match, ordered by row and position."""
    positions, keys = template_index.index.find(arrays.hash_ngrams(hashes, GRAM_WORDS))
    hits, postings = template_index.index.expand(keys)
    rows = np.searchsorted(words.offsets, positions[hits], side="right") - 1
    template_ids = (
        np.searchsorted(template_index.words.offsets, postings, side="right") - 1
    )
    text_positions = positions[hits] - words.offsets[rows]
    seeds = np.column_stack(
        [
            template_ids,
            text_positions,
            text_positions - postings + template_index.words.offsets[template_ids],
        ]
    )

    for start, count in zip(*arrays.find_runs(rows)):
        doc_start, doc_end = words.offsets[rows[start] : rows[start] + 2]
        candidates = _align_seeds(
            template_index,
            hashes[doc_start:doc_end],
            seeds[start : start + count].tolist(),
            min_coverage,
        )
        is_covered = np.zeros(doc_end - doc_start, bool)
        matches = []
        for _, template_id, matched_count, first, last in sorted(candidates):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                matches.append(
                    (
                        rows[start],
                        template_id,
                        matched_count,
                        doc_start + first,
                        doc_start + last,
                    )
                )
        yield from sorted(matches, key=lambda match: match[-1])


def _align_seeds(
    template_index: _TemplateIndex,
    text: np.ndarray,
    seeds: list[list[int]],
    min_coverage: float,
) -> Iterator[tuple]:
    """Align a text around each seed in order, skipping seeds up to the end of that template's last alignment."""
    last_aligned: dict[int, int] = {}
    for template_id, position, diagonal in seeds:
        if position <= last_aligned.get(template_id, -1):
            continue
        template = template_index.hashes[
            template_index.words.offsets[template_id] : template_index.words.offsets[
                template_id + 1
            ]
        ]
        opening, required = (
            template[: template_index.opening_words[template_id]],
            template_index.required[template_id],
        )
        band = min(len(opening) // 3, _MAX_BAND)
        nearby_words = set(
            text[
                max(diagonal - band, 0) : max(diagonal + len(opening) + band, 0)
            ].tolist()
        )
        min_matches = min_coverage * len(opening)
        if (
            not required <= nearby_words
            or sum(word in nearby_words for word in opening.tolist()) < min_matches
        ):
            continue
        score, pairs = align(opening, text, diagonal, band)
        if len(pairs) >= max(min_matches, 1) and required <= {
            int(template[template_pos]) for template_pos, _ in pairs
        }:
            if len(opening) < len(template):
                template_pos, text_pos = pairs[-1]
                full_score, full_pairs = align(
                    template, text, text_pos - template_pos, _MAX_BAND
                )
                if full_score > score and full_pairs[0][0] < len(opening):
                    score, pairs = full_score, full_pairs
            yield -score, template_id, len(pairs), pairs[0][1], pairs[-1][1]
        if pairs:
            last_aligned[template_id] = pairs[-1][1]
