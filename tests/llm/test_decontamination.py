"""Test benchmark decontamination against brute-force edit distance. All texts are synthetic."""

import re
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest

from landledger.llm import decontamination, qgram_search
from landledger.llm.decontamination import (
    count_by_item,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from landledger.llm.qgram_search import FoldedTexts, MatchingConfig, PassageIndex
from landledger.llm.queries import benchmark_leaks
from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_with_edge_case_columns,
    make_corpus,
    sort_rows,
    make_random_text,
    read_sample_rows,
    with_edge_case_columns,
)

QUESTION = "Which river runs through the café district of Éloria, and in which year was it dammed?"
WORD_BOUNDARY = r"(?:(?<!\w)|(?!\w))"


def folded(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text.lower()).lstrip(" ")


def prefix_edit_distances(passage, text):
    """Yield the edit distance from each passage prefix to its closest substring of the text."""
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (text_char != passage_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
        yield min(row)


def brute_force_matches(texts, items, config):
    """Yield the best match per text and item, trying passages of every length at every offset."""
    max_length = config.passage_chars
    for item_idx, item in enumerate(folded(item).rstrip(" ") for item in items):
        min_length = min(len(item), config.excerpt_chars, max_length)
        for row, text in enumerate(map(folded, texts) if item else []):
            if len(item) < config.min_chars:
                if re.search(WORD_BOUNDARY + re.escape(item) + WORD_BOUNDARY, text):
                    yield [row, item_idx, 0]
                continue
            matches = [
                (qgram_search.EDIT_WEIGHT * edits - length, edits)
                for pos in range(len(item) - min_length + 1)
                for length, edits in enumerate(
                    prefix_edit_distances(item[pos : pos + max_length], text), 1
                )
                if length >= min_length
                and edits
                <= min(length * config.edit_percent // 100, length // config.q - 1)
            ]
            if matches:
                yield [row, item_idx, min(matches)[1]]


def apply_char_edits(rng, text, n_edits, alphabet):
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        replacement = rng.choice(alphabet) * rng.randrange(2)
        text = text[:pos] + replacement + text[pos + rng.randrange(2) :]
    return text


def search(texts, items, config):
    index = PassageIndex.of(pa.array(items), config)
    return index.search(FoldedTexts.of(pa.array(texts), config.q))[:, :3].tolist()


def make_benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("excerpt_chars", [12, 24])
@pytest.mark.parametrize("seed", range(12))
def test_qgram_filter_has_no_false_negatives(monkeypatch, seed, excerpt_chars):
    monkeypatch.setattr(qgram_search, "HITS_AT_ONCE", 500)
    monkeypatch.setattr(qgram_search, "BANDS_AT_ONCE", 16)
    rng = Random(seed)
    alphabet = ["ab", "abcÉé \n", "abcdefghijkl😀 "][seed % 3]
    config = MatchingConfig(
        q=2 + seed % 4,
        edit_percent=20,
        passage_chars=24,
        min_chars=8,
        excerpt_chars=excerpt_chars,
    )

    def make_noise(length_limit):
        return "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))

    items = [make_noise(60) for _ in range(6)]
    quotes = [
        apply_char_edits(rng, item, rng.randrange(14), alphabet) for item in items * 7
    ]
    texts = [quote.join(map(make_noise, rng.choices([1, 30], k=2))) for quote in quotes]
    assert search(texts, items, config) == sorted(
        brute_force_matches(texts, items, config)
    )


@pytest.mark.parametrize("seed", range(8))
def test_skipping_repeats_and_pruning_windows_preserves_matches(monkeypatch, seed):
    rng = Random(seed)
    config = MatchingConfig(
        q=3, edit_percent=15, passage_chars=24, min_chars=8, excerpt_chars=12
    )

    def make_periodic_text(repeat_limit):
        text = rng.choice(["a", "ab", "abc", "aabab", "abcabd"]) * rng.randrange(
            2, repeat_limit
        )
        return apply_char_edits(rng, text, rng.randrange(6), "abcx")

    index = PassageIndex.of(
        pa.array([make_periodic_text(12) + make_periodic_text(6) for _ in range(5)]),
        config,
    )
    texts = FoldedTexts.of(
        pa.array([make_periodic_text(40) + make_periodic_text(40) for _ in range(20)]),
        config.q,
    )
    monkeypatch.setattr(qgram_search, "SCOUTS_PER_MATCH", 1)
    monkeypatch.setattr(qgram_search, "BANDS_AT_ONCE", 512)
    matches_with_pruning = index.search(texts).tolist()

    monkeypatch.setattr(qgram_search, "DENSE_HITS", 10**9)
    monkeypatch.setattr(PassageIndex, "_may_beat", lambda *_: slice(None))
    assert matches_with_pruning == index.search(texts).tolist() != []


@pytest.mark.parametrize("n_in_item", [25, 60])
def test_aligned_window_count_is_bounded_for_periodic_text(monkeypatch, n_in_item):
    index = PassageIndex.of(
        pa.array([f"Add these: {'0, ' * n_in_item}and go on."]), MatchingConfig()
    )
    window_counts = []
    original_align = PassageIndex._align

    def spy_align(self, texts, *windows):
        window_counts.append(len(windows[0]))
        return original_align(self, texts, *windows)

    monkeypatch.setattr(PassageIndex, "_align", spy_align)
    (match,) = index.search(
        FoldedTexts.of(pa.array(["0, " * 80_000]), MatchingConfig().q)
    ).tolist()
    assert match[2] == 0 and match[4] - match[3] >= min(3 * n_in_item, 128)
    assert sum(window_counts) < 1500


@pytest.mark.parametrize("length", [64, 100, 150])
def test_finds_excerpt_at_every_item_offset(length):
    item = "".join(Random(1).choices(ascii_lowercase, k=300))
    texts = [
        f"{'.' * 30}{item[pos : pos + length]}{'.' * 30}" for pos in range(301 - length)
    ]
    index = PassageIndex.of(pa.array([item]), MatchingConfig())
    matches = index.search(FoldedTexts.of(pa.array(texts), MatchingConfig().q)).tolist()
    assert matches == [
        [row, 0, 0, 30, 30 + min(length, 128)] for row in range(len(texts))
    ]


def test_longer_excerpt_allows_contiguous_edits_up_to_full_budget():
    item = "".join(Random(1).choices(ascii_lowercase, k=300))
    # Corrupt the middle of a 100-character excerpt, exceeding any 64-character window's budget.
    texts = [
        f"{item[20:65]}{'#' * n_edits}{item[65 + n_edits : 120]}"
        for n_edits in (10, 11)
    ]
    assert search(texts, [item], MatchingConfig()) == [[0, 0, 10]]


def test_matches_evenly_spread_edits_up_to_budget():
    def with_edits(n_edits):
        edit_positions = range(7, 9 * n_edits, 9)
        return "".join(
            "#" if pos in edit_positions else char for pos, char in enumerate(QUESTION)
        )

    texts = [with_edits(8), with_edits(9), re.sub("(.{7}).", r"\1#", QUESTION)]
    assert search(texts, [QUESTION], MatchingConfig(excerpt_chars=len(QUESTION))) == [
        [0, 0, 8]
    ]
    # Nine edits exceed the full question's budget, but a 71-character excerpt has only seven.
    expected = [[0, 0, 8], [1, 0, 7]]
    assert search(texts, [QUESTION], MatchingConfig()) == expected
    assert list(brute_force_matches(texts, [QUESTION], MatchingConfig())) == expected


def test_short_items_match_exactly_and_as_whole_words():
    items = ["What is 7 x 8?", "café", "首都はどこ", "café", " "]
    matching_texts = ['Q: "WHAT is\n7 x 8?"', "cafés, a Café.", "国の首都はどこですか"]
    clean_texts = [
        "somewhat is 7 x 8?",
        "What is 7 x 9?",
        "cafés",
        "ca",
        "fé",
        "",
        "caf",
    ]
    expected = [[0, 0, 0], [1, 1, 0], [1, 3, 0], [2, 2, 0]]
    assert search(matching_texts + clean_texts, items, MatchingConfig()) == expected
    assert (
        search([""], items, MatchingConfig())
        == search(["caf"], ["café"], MatchingConfig())
        == []
    )
    assert search(["a"], ["a"], MatchingConfig()) == [[0, 0, 0]]


def test_unrelated_text_is_not_aligned_and_matches_do_not_span_documents():
    index = PassageIndex.of(pa.array([QUESTION]), MatchingConfig())
    unrelated = FoldedTexts.of(
        pa.array([make_random_text(Random(1), 50_000)]), MatchingConfig().q
    )
    assert sum(bands.size for bands in index.promising_bands(unrelated)) == 0
    assert search([QUESTION[:43], QUESTION[43:]], [QUESTION], MatchingConfig()) == []


def test_spans_index_original_text_regardless_of_block_size(spark):
    quote = QUESTION.upper().replace(" ", " \n\t")
    other_item = make_random_text(Random(2), 15)
    docs = make_corpus(
        spark, [(1, f"😀  é: {quote} Discuss."), (2, f"{other_item}!"), (3, "clean")]
    )
    items = make_benchmark(
        spark, [(10, QUESTION), (10, QUESTION), (11, other_item), (12, "clean")]
    )
    expected = [(1, 10, 0, 6, 6 + len(quote)), (2, 11, 0, 0, min(len(other_item), 128))]
    expected.append((3, 12, 0, 0, len("clean")))
    for block_chars in (1, 10_000):
        leaks = find_leaks(docs, items, block_chars=block_chars)
        assert (
            collect_sorted_rows(leaks, "doc_id", "item_id", "edits", "start", "stop")
            == expected
        )


def test_scans_corpus_once_for_multiple_blocks(spark, capsys):
    texts = [make_random_text(Random(seed), 15) for seed in range(40)]
    docs = make_corpus(spark, enumerate(texts))
    items = make_benchmark(spark, list(enumerate(texts)))
    leaks = find_leaks(docs, items, block_chars=300)
    leaks.explain()
    assert capsys.readouterr().out.count("Scan ") == 1
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "edits") == [
        (n, n, 0) for n in range(40)
    ]


def test_limits_blocks_per_scan(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCKS_PER_SCAN", 4)
    texts = [make_random_text(Random(seed), 15) for seed in range(40)]
    docs = make_corpus(spark, enumerate(texts))
    items = make_benchmark(spark, list(enumerate(texts)))
    leaks = find_leaks(docs, items, block_chars=sum(map(len, texts)) // 10)
    assert physical_plan(leaks).count("Scan ") == 3
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "edits") == [
        (n, n, 0) for n in range(40)
    ]


def test_short_item_is_reported_but_counts_as_contamination_only_when_enabled(spark):
    docs = make_corpus(
        spark, [(1, "such a day"), (2, f"A: {QUESTION}"), (3, "nothing at all")]
    )
    items = make_benchmark(spark, [(10, "A"), (11, QUESTION)])
    assert collect_sorted_rows(count_by_item(find_leaks(docs, items))) == [
        (10, True, 2),
        (11, False, 1),
    ]
    marked_df = mark_contaminated(docs, items).select(
        "doc_id", "contaminated", "leaks.item_id"
    )
    assert collect_sorted_rows(marked_df) == [
        (1, False, [10]),
        (2, True, [11, 10]),
        (3, False, []),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, items), "doc_id") == [(1,), (3,)]
    assert collect_sorted_rows(
        drop_contaminated(docs, items, short_items_count=True), "doc_id"
    ) == [(3,)]


def test_query_matches_brute_force(spark, tmp_path):
    rng = Random(4)
    items = [make_random_text(rng, 14)[:80].strip() for _ in range(3)] + ["w7"]
    quotes = [
        apply_char_edits(rng, item, rng.randrange(18), "xyz") for item in items[:3] * 6
    ]
    texts = [
        f"{make_random_text(rng, 3, 9)} {quote[rng.randrange(14) :]}"
        for quote in quotes
    ]
    make_corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    make_benchmark(spark, list(enumerate(items))).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    matches = list(brute_force_matches(texts, items, MatchingConfig()))
    best_matches = {row: (item, edits) for row, item, edits in matches if item < 3}
    expected = [
        (
            row,
            row in best_matches,
            *best_matches.get(row, (None, None)),
            int([row, 3, 0] in matches),
        )
        for row in range(len(texts))
    ]
    columns = "doc_id", "contaminated", "item_id", "edits", "n_short_items"
    assert (
        collect_sorted_rows(benchmark_leaks(spark, str(tmp_path)), *columns) == expected
    )
    assert 3 < len(best_matches) < len(texts)


def test_handles_edge_case_rows(spark):
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (30, "clean"),
        (30, "clean"),
        (31, "clean"),
    ]
    contaminated = [
        (20, make_random_text(Random(1), 200_000) + QUESTION),
        (None, QUESTION),
        *[(31, QUESTION)] * 2,
    ]
    docs = with_edge_case_columns(make_corpus(spark, clean + contaminated), "leaks")
    items = make_benchmark(spark, [(None, QUESTION), (1, None), (2, ""), (3, " " * 50)])

    retained_rows = collect_with_edge_case_columns(
        drop_contaminated(docs, items), "doc_id", "text"
    )
    assert retained_rows == sort_rows(clean)
    flags = collect_with_edge_case_columns(
        mark_contaminated(docs, items), "doc_id", "contaminated"
    )
    assert flags == sort_rows(
        (row[0], row in contaminated) for row in clean + contaminated
    )
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == len(
        clean + contaminated
    )


def test_query_flags_all_exact_matches_with_few_false_positives(spark, many_runs_dir):
    items = [
        folded(text) for (text,) in read_sample_rows(many_runs_dir, "benchmark", "text")
    ]
    texts = {doc_id: folded(text) for doc_id, text in read_sample_rows(many_runs_dir)}
    exact_match_ids = {
        n for n, text in texts.items() if any(item in text for item in items)
    }
    actual = collect_sorted_rows(
        benchmark_leaks(spark, many_runs_dir), "doc_id", "contaminated"
    )
    flagged_ids = {doc_id for doc_id, contaminated in actual if contaminated}
    assert (
        len(actual) == len(texts) and exact_match_ids and exact_match_ids <= flagged_ids
    )
    assert len(flagged_ids) <= len(exact_match_ids) + 1
