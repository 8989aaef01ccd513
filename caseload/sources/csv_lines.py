"""Assemble CSV lines into records within the tasks that read them.

Whether a line ends inside a quoted field depends on its initial quote state and its ``effect``. A first pass scans
each file split from both possible states, and a fold over those summaries resolves each split's actual initial state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A line preserves the quote state, toggles it, or ends its record from either state (e.g. a malformed line).
KEEPS, SWAPS, ENDS = range(3)
SUMMARY_SCHEMA = (
    "split long, file_id string, split_start long, lines long, "
    "walks array<struct<records: long, open_since: long, "
    "spans: array<struct<record_no: long, first: long, last: long, is_sound: boolean>>>>"
)
RECORDS_SCHEMA = "file_id string, record_no long, record_text binary"
FRAGMENTS_SCHEMA = "file_id string, record_no long, line_no long, line binary"
_SPAN_TYPE = pa.struct(
    {
        "record_no": pa.int64(),
        "first": pa.int64(),
        "last": pa.int64(),
        "is_sound": pa.bool_(),
    }
)
_SCAN_STATES_TYPE = pa.list_(
    pa.struct(
        {"records": pa.int64(), "open_since": pa.int64(), "spans": pa.list_(_SPAN_TYPE)}
    )
)
_EARLIER_SPLIT = -1

Batches = Iterable[pa.RecordBatch]


class Span(NamedTuple):
    """The line range of a record that no read task assembles, because it crosses splits or is long and malformed."""

    record_no: int
    first: int
    last: int
    is_sound: bool


class Split(NamedTuple):
    """A split's position in its file, and the spans that overlap it."""

    file_id: str
    first_record: int
    first_line: int
    lines: int
    spans: list[Span]


def summarize(batches: Batches) -> Batches:
    """Yield each split's line count and two scan states: one starting outside a quoted field and one inside."""
    for split_id, chunks in _group_by_split(batches):
        states = [
            {"records": 0, "open_since": since, "spans": []}
            for since in (None, _EARLIER_SPLIT)
        ]
        line_count = 0
        for chunk in chunks:
            for state in states:
                _advance_scan_state(state, chunk, line_count)
            line_count += len(chunk)
        location = {name: chunk[name][:1] for name in ("file_id", "split_start")}
        yield pa.record_batch(
            {
                "split": [split_id],
                **location,
                "lines": [line_count],
                "walks": pa.array([states], _SCAN_STATES_TYPE),
            }
        )


def resolve_splits(summaries: Iterable) -> dict[int, Split]:
    """Resolve each split's first record, first line and spans by processing the summaries in file order."""
    splits = {}
    sorted_summaries = sorted(
        summaries, key=lambda summary: (summary.file_id, summary.split_start)
    )
    for file_id, file_summaries in groupby(
        sorted_summaries, lambda summary: summary.file_id
    ):
        record_offset = 0
        line_offset = 0
        open_since = None
        pending_splits = []
        for summary in file_summaries:
            split = splits[summary.split] = Split(
                file_id, record_offset, line_offset, summary.lines, []
            )
            state = summary.walks[open_since is not None]
            for record_no, first, last, is_valid in state.spans:
                first = open_since if first == _EARLIER_SPLIT else line_offset + first
                span = Span(
                    record_offset + record_no, first, line_offset + last, is_valid
                )
                for spanned_split in (*pending_splits, split):
                    spanned_split.spans.append(span)
                pending_splits = []
            if state.open_since != _EARLIER_SPLIT:
                open_since = (
                    None if state.open_since is None else line_offset + state.open_since
                )
            if open_since is not None:
                pending_splits.append(split)
            record_offset = record_offset + state.records
            line_offset = line_offset + summary.lines
        for spanned_split in pending_splits:
            spanned_split.spans.append(
                Span(record_offset, open_since, line_offset - 1, False)
            )
    return splits


def whole_records(batches: Batches, splits: Mapping[int, Split]) -> Batches:
    """Yield the records that are fully contained in one split."""
    for split, chunks in _add_line_numbers(batches, splits):
        buffer = []
        record_offset = split.first_record
        span_ends = [span.last for span in split.spans]
        for line_nos, chunk in chunks:
            if split.spans:
                outside_spans = _map_lines_to_span_records(line_nos, split.spans) < 0
                line_nos = line_nos[outside_spans]
                chunk = chunk.filter(outside_spans)
            ends = _find_record_ends(chunk, inside=bool(buffer))
            if len(ends):
                lines = pa.concat_arrays([*buffer, chunk["line"]])
                records = pa.ListArray.from_arrays(
                    np.append(0, ends + 1 + len(lines) - len(chunk)), lines
                )
                record_nos = (
                    record_offset
                    + np.arange(len(ends))
                    + np.searchsorted(span_ends, line_nos[ends])
                )
                yield _make_record_batch(
                    split,
                    record_no=record_nos,
                    record_text=pc.binary_join(records, b"\n"),
                )
                buffer = []
                record_offset = record_offset + len(ends)
                chunk = chunk.slice(ends[-1] + 1)
            if len(chunk):
                buffer.append(chunk["line"])


def fragments(batches: Batches, splits: Mapping[int, Split]) -> Batches:
    """Yield the lines of well-formed records that cross split boundaries."""
    for split, chunks in _add_line_numbers(batches, splits):
        for line_nos, chunk in chunks:
            record_nos = _map_lines_to_span_records(
                line_nos, [span for span in split.spans if span.is_sound]
            )
            mask = record_nos >= 0
            yield _make_record_batch(
                split,
                record_no=record_nos[mask],
                line_no=line_nos[mask],
                line=chunk["line"].filter(mask),
            )


def _group_by_split(batches: Batches) -> Iterator[tuple[int, Batches]]:
    """Group batches by split. Relies on a task reading its splits sequentially and each split's lines in order."""

    def iter_chunks() -> Batches:
        for batch in batches:
            bounds = [
                0,
                *np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1,
                len(batch),
            ]
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(bounds, bounds[1:])
            )

    def mark_header_end(chunks: Iterator[pa.RecordBatch]) -> Batches:
        first = next(chunks)
        if first["skips_line"][0].as_py():
            effects = np.append(np.int8(ENDS), first["effect"].to_numpy()[1:])
            first = first.set_column(
                first.column_names.index("effect"), "effect", pa.array(effects)
            )
        return chain([first], chunks)

    return (
        (key, mark_header_end(chunks))
        for key, chunks in groupby(
            iter_chunks(), lambda chunk: chunk["split"][0].as_py()
        )
    )


def _add_line_numbers(
    batches: Batches, splits: Mapping[int, Split]
) -> Iterator[tuple[Split, Iterator]]:
    """Yield each split with its chunks, pairing each chunk with its line numbers in the file."""
    input_changed_error = RuntimeError(
        "The CSV files or their splits changed between two passes over them"
    )

    def number_lines(
        split: Split, chunks: Batches
    ) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        line_offset = split.first_line
        for chunk in chunks:
            yield np.arange(line_offset, line_offset + len(chunk)), chunk
            line_offset += len(chunk)
        if line_offset != split.first_line + split.lines:
            raise input_changed_error

    for split_id, chunks in _group_by_split(batches):
        if split_id not in splits:
            raise input_changed_error
        yield splits[split_id], number_lines(splits[split_id], chunks)


def _find_record_ends(lines: pa.RecordBatch, inside: bool) -> np.ndarray:
    """Return the indices of lines that end outside quotes: those with an even toggle count since the last known state."""
    effects = lines["effect"].to_numpy()
    toggles = np.cumsum(effects == SWAPS) + inside
    return np.flatnonzero(
        (toggles - np.maximum.accumulate(np.where(effects == ENDS, toggles, 0))) % 2
        == 0
    )


def _advance_scan_state(state: dict, lines: pa.RecordBatch, first_line: int) -> None:
    open_since = state["open_since"]
    ends = _find_record_ends(lines, inside=open_since is not None)
    if not len(ends):
        state["open_since"] = first_line if open_since is None else open_since
        return
    is_valid = lines["closes"][ends[0]].as_py()
    if open_since == _EARLIER_SPLIT or (open_since is not None and not is_valid):
        state["spans"].append(
            (state["records"], open_since, first_line + ends[0], is_valid)
        )
    state["records"] += len(ends)
    state["open_since"] = (
        None if ends[-1] == len(lines) - 1 else first_line + ends[-1] + 1
    )


def _map_lines_to_span_records(line_nos: np.ndarray, spans: list[Span]) -> np.ndarray:
    """Map consecutive line numbers to the record number of the span containing each, or -1 if there is none."""
    record_nos = np.full(len(line_nos), -1)
    for span in spans:
        record_nos[
            max(span.first - line_nos[0], 0) : max(span.last + 1 - line_nos[0], 0)
        ] = span.record_no
    return record_nos


def _make_record_batch(
    split: Split, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {"file_id": pa.repeat(split.file_id, len(columns["record_no"])), **columns}
    )
