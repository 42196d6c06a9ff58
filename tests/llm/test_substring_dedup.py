"""Tests for substring deduplication against a brute-force index of all sliding windows."""

from random import Random

import pytest

from landledger.llm import substring_dedup
from landledger.llm.queries import repeated_passages
from landledger.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    collect_with_edge_case_columns,
    make_corpus,
    apply_word_edits,
    sort_rows,
    make_random_text,
    with_edge_case_columns,
    split_on_whitespace,
)


def brute_force_dedup(rows, window_size):
    def sliding_windows(text):
        words = split_on_whitespace(text)
        return [
            (i, tuple(words[i : i + window_size]))
            for i in range(len(words) - window_size + 1)
        ]

    first_doc_by_window = {}
    for doc_id, text in sort_rows(rows):
        for _, window in sliding_windows(text) if doc_id is not None else []:
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, w in sliding_windows(text)
            if doc_id is not None and first_doc_by_window[w] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        remaining_words = [
            word
            for i, word in enumerate(split_on_whitespace(text))
            if i not in removed_positions
        ]
        yield doc_id, len(split_on_whitespace(text)), len(
            removed_positions
        ), remaining_words


def assert_matches_brute_force(spark, rows, window_size, **options):
    docs = with_edge_case_columns(make_corpus(spark, rows), "N_WORDS", "removed_spans")
    result = remove_repeated_passages(docs, window_size, **options)
    result_rows = collect_with_edge_case_columns(
        result, "doc_id", "n_words", "n_removed", "text"
    )
    actual = [(*counts, split_on_whitespace(text)) for *counts, text in result_rows]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, window_size))


def make_overlapping_docs(window_size):
    """Generate exact and near duplicates, shared passages near the window size, and periodic texts."""
    rng = Random(window_size)
    passages = [
        make_random_text(rng, n)
        for n in (window_size - 1, window_size, window_size + 1, 3 * window_size)
    ]
    texts = [make_random_text(rng, 4 * window_size) for _ in range(6)]
    texts += [
        apply_word_edits(rng, rng.choice(texts), rng.randrange(3)) for _ in range(15)
    ]
    for _ in range(60):
        padding = [
            make_random_text(rng, rng.randrange(window_size + 1), vocabulary=3)
            for _ in range(2)
        ]
        texts.append(f"\n{rng.choice(passages)}\t".join(padding))
    texts += ["la " * n for n in (window_size - 1, window_size, 4 * window_size)] + [
        "tick tock " * window_size
    ] * 2
    return list(zip(rng.sample(range(-99, 999), len(texts)), texts))


@pytest.mark.parametrize("size", [1, 6, 50])
def test_matches_brute_force(spark, tiny_batches, size):
    assert_matches_brute_force(spark, make_overlapping_docs(size), size)


def test_skewed_prefixes_are_extended_until_subtrees_fit_max_leaves(spark, monkeypatch):
    max_subtree_sizes = []
    original = substring_dedup._repeats_in_subtrees

    def spy(suffixes, window_words):
        subtree_sizes = (
            suffixes.select("prefix", "leaf").distinct().groupBy("prefix").count()
        )
        max_subtree_sizes.append(subtree_sizes.agg({"count": "max"}).first()[0])
        return original(suffixes, window_words)

    monkeypatch.setattr(substring_dedup, "_repeats_in_subtrees", spy)
    assert_matches_brute_force(spark, make_overlapping_docs(50), 50, max_leaves=3)
    assert len(max_subtree_sizes) == 3 and max(max_subtree_sizes) <= 3


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(Random(2), 200_000)
    shared_text = make_random_text(Random(3), 8)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, long_text),
        (21, f"start {long_text[-5000:]}"),
    ]
    rows += [
        (None, shared_text),
        (30, shared_text),
        (30, shared_text),
        (31, shared_text),
        (31, "other words " * 5),
    ]
    assert_matches_brute_force(spark, rows, 3)


def test_reports_spans_and_source_docs_and_preserves_whitespace(spark):
    docs = make_corpus(
        spark, [(1, "a b c"), (2, "c d e"), (3, " x\n\ta b\nc d  e y\n"), (4, None)]
    )
    passages = find_repeated_passages(docs, 3)
    assert collect_sorted_rows(passages, "doc_id", "start", "stop", "first_doc") == [
        (3, 1, 4, 1),
        (3, 3, 6, 2),
    ]
    deduplicated = {
        row.doc_id: row for row in remove_repeated_passages(docs, 3).collect()
    }
    assert (deduplicated[3].text, deduplicated[3].removed_spans) == (
        " x\n\ty\n",
        [(1, 6)],
    )
    assert (
        deduplicated[1].text,
        deduplicated[1].removed_spans,
        deduplicated[4].text,
    ) == ("a b c", [], None)


def test_query_matches_sql(spark, many_runs_dir):
    result = repeated_passages(spark, many_runs_dir)
    assert_matches_statement(result, "repeated_passages", many_runs_dir)
