"""Tests of q-gram filtering against a brute-force edit-distance reference."""

from collections import Counter

import numpy as np
import pytest

from caseload.frames import create_literal_df
from caseload.llm import decontamination, queries
from caseload.llm.decontamination import (
    LeakSearchConfig,
    find_leaks,
    flag_contaminated,
    remove_contaminated,
)
from tests.llm.corpora import (
    TextGenerator,
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    words,
)


def make_items_df(spark, rows):
    return create_literal_df(spark, {"item_id": "long", "text": "string"}, rows)


def normalize_text(text):
    return " ".join(words(text)).lower()


def find_matching_passages(item, text):
    """Yield ``(start, length, edits)`` for each passage within its edit budget, using a full DP table per start offset."""
    min_length = min(len(item), 65)
    text_offsets = np.arange(len(text) + 1)
    item_chars, text_chars = (
        np.array(list(map(ord, value)), int) for value in (item, text)
    )
    starts = np.arange(len(item) - min_length + 1)
    distances = np.zeros((len(starts), len(text_offsets)), int)
    for length in range(1, 130):
        is_active = (starts + length <= len(item)) & (distances.min(axis=1) <= 10)
        starts = starts[is_active]
        distances = distances[is_active]
        if not len(starts):
            return
        substitution_costs = distances[:, :-1] + (
            text_chars != item_chars[starts + length - 1, None]
        )
        distances = np.hstack(
            [distances[:, :1] + 1, np.minimum(substitution_costs, distances[:, 1:] + 1)]
        )
        distances = (
            np.minimum.accumulate(distances - text_offsets, axis=1) + text_offsets
        )
        for start, edits in zip(starts.tolist(), distances.min(axis=1).tolist()):
            if length >= min_length and edits <= min(
                8 * length // 100, length // 10 - 1
            ):
                yield start, length, edits


def brute_force_matches(rows, items):
    for item_id, item in (
        (item_id, normalize_text(text)) for item_id, text in set(items)
    ):
        for doc_id, text in rows if len(item) >= 30 else []:
            matches = list(find_matching_passages(item, normalize_text(text)))
            if matches:
                max_length_by_start = {start: length for start, length, _ in matches}
                covered = {
                    pos
                    for start, length in max_length_by_start.items()
                    for pos in range(start, start + length)
                }
                yield doc_id, item_id, len(covered) / len(item), min(
                    edits for _, _, edits in matches
                )


def add_typos(rng, text, n_typos):
    for _ in range(n_typos):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "Q", "Q" + text[pos]]) + text[pos + 1 :]
    return text


def guard_collect(collect):
    def guarded_collect(df):
        assert "text" not in df.columns
        return collect(df)

    return guarded_collect


@pytest.fixture(scope="module")
def planted():
    generator = TextGenerator(5, vocabulary=60)
    items = [
        (item_id, generator.text(n_words))
        for item_id, n_words in enumerate([7, 12, 16, 25, 40])
    ]
    texts = [
        add_typos(generator, text, len(text) * rate // 100)
        for _, text in items
        for rate in range(0, 17)
    ]
    texts = [
        f"{generator.text(generator.choice([0, 20]))} {text} {generator.text(generator.choice([0, 20]))}"
        for text in texts
    ]
    item = items[2][1]
    texts += [
        item[:40] + "12345678" + item[40:],
        item[:40] + item[47:],
        item[5:],
        item[:50],
        item[50:],
    ]
    texts += [None, "", " ", item.upper().replace(" ", "\r\n "), "ab " * 500, "Yes"]
    excerpts = [
        items[4][1][start : start + 55 + start % 60] for start in range(0, 130, 7)
    ]
    texts += [
        f"{generator.text(5)} {add_typos(generator, text, generator.randrange(9))} {generator.text(5)}"
        for text in excerpts
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, item)]
    items += [
        (5, None),
        (6, ""),
        (7, "Yes"),
        (8, "ab " * 20),
        (None, items[0][1]),
        items[1],
    ]
    return rows, items, Counter(brute_force_matches(rows, items))


@pytest.mark.parametrize(
    "benchmark_bytes", [2**20, 300], ids=["one pass", "several passes"]
)
def test_leaks_match_brute_force(spark, planted, benchmark_bytes):
    rows, items, expected = planted
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        make_items_df(spark, items),
        LeakSearchConfig(benchmark_bytes=benchmark_bytes),
    )
    assert (
        collect_multiset(leaks_df, "doc_id", "item_id", "coverage", "edits") == expected
    )


def test_small_hit_and_band_batches_give_same_leaks(spark, planted, monkeypatch):
    rows, items, expected = planted
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 37)
    monkeypatch.setattr(decontamination, "_BANDS_AT_ONCE", 50)
    leaks_df = find_leaks(make_documents_df(spark, rows), make_items_df(spark, items))
    assert (
        collect_multiset(leaks_df, "doc_id", "item_id", "coverage", "edits") == expected
    )


def test_benchmark_is_not_collected_or_broadcast(spark, planted, monkeypatch):
    rows, items, expected = planted
    docs = make_documents_df(spark, rows)
    benchmark_df = make_items_df(spark, items)
    with monkeypatch.context() as patch:
        patch.setattr(
            type(benchmark_df), "collect", guard_collect(type(benchmark_df).collect)
        )
        patch.delattr(type(spark.sparkContext), "broadcast")
        leaks_df = find_leaks(docs, benchmark_df, LeakSearchConfig(benchmark_bytes=300))
    assert (
        collect_multiset(leaks_df, "doc_id", "item_id", "coverage", "edits") == expected
    )


def test_finds_excerpt_at_every_offset(spark):
    item = normalize_text(TextGenerator(8).text(60))[:233].strip()
    excerpts = [
        item[start : start + length]
        for length in (65, 100, 110)
        for start in range(len(item) - length + 1)
    ]
    docs = make_documents_df(
        spark,
        enumerate(f"0123456789{text}9876543210" for text in [*excerpts, item[20:70]]),
    )
    leaks_df = find_leaks(docs, make_items_df(spark, [(1, item)]))
    assert collect_multiset(leaks_df, "doc_id", "edits", "start", "end") == Counter(
        (doc_id, 0, 10, 10 + len(text)) for doc_id, text in enumerate(excerpts)
    )


def test_span_offsets_refer_to_original_text(spark):
    item = "which river flows through the old town?"
    text = "  É\t\t😀 WHICH river   flows through\nthe old town? End"
    leak = find_leaks(
        make_documents_df(spark, [(1, "other"), (2, text)], 1),
        make_items_df(spark, [(9, item)]),
    ).first()
    assert text[leak.start : leak.end] == "WHICH river   flows through\nthe old town?"


def test_flagging_and_removal_handle_edge_case_rows(spark):
    rows = make_edge_case_rows()
    item = max((text for _, text in rows if text), key=len)[-200:]
    docs = make_documents_df(spark, rows)
    benchmark_df = make_items_df(spark, [(1, item)])
    expected_flags = Counter((doc_id, item in (text or "")) for doc_id, text in rows)
    assert (
        collect_multiset(
            flag_contaminated(docs, benchmark_df), "doc_id", "contaminated"
        )
        == expected_flags
    )
    clean_df = remove_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        row for row in rows if item not in (row[1] or "")
    )


def test_empty_tables_have_no_leaks(spark):
    assert (
        find_leaks(
            make_documents_df(spark, []), make_items_df(spark, [(1, "x" * 50)])
        ).count()
        == 0
    )
    assert (
        find_leaks(
            make_documents_df(spark, [(1, "x" * 50)]), make_items_df(spark, [])
        ).count()
        == 0
    )


def test_rejects_edit_budget_exceeding_qgram_lemma_bound():
    with pytest.raises(ValueError, match="shorter q-grams"):
        LeakSearchConfig(max_edit_percent=10)


def test_finds_all_verbatim_leaks_in_sample_tables(spark, sample_dir):
    items = [
        row.text for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.3 * len(verbatim_ids)
    )
