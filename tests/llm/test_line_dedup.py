"""Test line deduplication against a brute-force pairwise comparison."""

from fractions import Fraction
from random import Random

import pytest

from landledger.llm import line_filters, line_matches, line_tokens
from landledger.llm.line_dedup import remove_similar_lines
from landledger.llm.queries import similar_lines
from tests.helpers import assert_no_partition_skew, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_with_edge_case_columns,
    make_corpus,
    apply_word_edits,
    sort_rows,
    make_random_text,
    read_sample_rows,
    with_edge_case_columns,
    split_on_whitespace,
)


def brute_force_dedup(rows, threshold=0.8, shingle_size=5):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen_shingles, removed_by_doc = [], {}
    for doc_id, text in sort_rows(set(rows)):
        removed_by_doc[doc_id, text] = []
        for line_no, line in enumerate((text or "").split("\n")):
            if doc_id is not None and (words := split_on_whitespace(line)):
                shingles = {
                    tuple(words[i : i + shingle_size])
                    for i in range(max(len(words) - shingle_size, 0) + 1)
                }
                candidates = (
                    other for other in seen_shingles if not shingles.isdisjoint(other)
                )
                if any(
                    len(shingles & c) * denominator >= len(shingles | c) * numerator
                    for c in candidates
                ):
                    removed_by_doc[doc_id, text].append(line_no)
                seen_shingles.append(shingles)
    for doc_id, text in rows:
        removed_lines = removed_by_doc[doc_id, text]
        deduped_text = text and "\n".join(
            x for i, x in enumerate(text.split("\n")) if i not in removed_lines
        )
        yield doc_id, removed_lines, deduped_text


def assert_matches_brute_force(spark, rows, threshold=0.8, shingle_size=5, **options):
    docs = with_edge_case_columns(make_corpus(spark, rows), "n_lines")
    result = remove_similar_lines(docs, threshold, shingle_size, **options)
    actual = collect_with_edge_case_columns(result, "doc_id", "removed_lines", "text")
    assert actual == sort_rows(brute_force_dedup(rows, threshold, shingle_size))


def make_overlapping_docs(vocab_size):
    rng = Random(vocab_size)
    lines = [
        make_random_text(rng, n, vocab_size)
        for n in (1, 3, 5, 9, 20, 45, 50, 60, 90, 150) * 3
    ]
    for _ in range(400):
        lines.append(apply_word_edits(rng, rng.choice(lines), rng.randrange(4)))
    rng.shuffle(lines)
    return [(7 * i % 101 - 50, "\n".join(lines[i::90])) for i in range(90)]


@pytest.mark.parametrize(
    ("threshold", "size", "vocabulary"),
    [(0.8, 5, 5000), (0.8, 1, 300), (0.5, 2, 12), (1, 1, 12)],
)
def test_matches_brute_force(spark, tiny_batches, threshold, size, vocabulary):
    assert_matches_brute_force(
        spark, make_overlapping_docs(vocabulary), threshold, size
    )


def test_counter_collisions_and_frequent_tokens_do_not_change_result(
    spark, monkeypatch
):
    monkeypatch.setattr(line_tokens, "CROWD_SIZE", 0)
    assert_matches_brute_force(
        spark, make_overlapping_docs(300), 0.4, 1, counter_bits=2
    )


def test_pair_at_threshold_matches_even_if_earlier_line_is_removed(spark):
    docs = make_corpus(spark, [(1, "a b c d\n\na b c d e"), (2, "b c d e\n \nb c d x")])
    result = collect_sorted_rows(
        remove_similar_lines(docs, shingle_words=1), "doc_id", "n_lines", "text"
    )
    assert result == [(1, 2, "a b c d\n"), (2, 2, " \nb c d x")]


@pytest.fixture
def verified(monkeypatch):
    """Record how many candidate pairs each verification batch joins to their tokens."""
    pair_counts = []
    original_verify = line_matches._verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_matches, "_verify", verify_spy)
    return pair_counts


def make_form_lines(count, n_fields):
    """Generate synthetic forms that differ only in their answers, so that no token is rare."""
    rng = Random(n_fields)
    for _ in range(count):
        answers = rng.choices(["yes", "no", "unknown"], k=n_fields)
        yield " ".join(
            f"option{i} of this item is {answer}" for i, answer in enumerate(answers)
        )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, verified):
    shared_text = make_random_text(Random(1), 40)
    result = remove_similar_lines(
        make_corpus(spark, [(i, f"{shared_text} {i}") for i in range(2000)])
    )
    assert collect_sorted_rows(result.where("text != ''"), "doc_id") == [(0,)]
    assert 1999 <= sum(verified) < 20 * 2000


@pytest.mark.parametrize(("count", "n_fields"), [(2000, 30), (60, 400)])
def test_dissimilar_form_pairs_are_pruned_before_token_join(
    spark, verified, count, n_fields
):
    lines = list(make_form_lines(count, n_fields))
    lines += [
        line.replace(f"option{i} ", "changed ") for i, line in enumerate(lines[:20])
    ]
    result = remove_similar_lines(make_corpus(spark, enumerate(lines)))
    assert collect_sorted_rows(result.where("text = ''"), "doc_id") == [
        (count + i,) for i in range(20)
    ]
    assert 20 <= sum(verified) < 100


def test_hot_token_postings_are_spread_across_partitions(spark, without_adaptation):
    n_lines = 8000
    lines = spark.range(n_lines).selectExpr(
        *[f"id AS {name}" for name in ("line_id", *line_matches.LINE_KEY)],
        "x'00' AS bitmap",
        "9L AS size",
        f"array(named_struct('position', 0, 'n_holders', {n_lines}, 'token', 7L)) AS shared",
    )
    postings = line_matches._build_postings(lines)
    tiles = line_matches._assign_tiles(postings, postings, range(2048, 16_384))
    assert_no_partition_skew(tiles.repartition("tile"))
    max_tile_size = max(size for _, size in tiles.groupBy("tile").count().collect())
    assert max_tile_size < 3 * line_matches.BLOCK_LINES


def test_small_tiles_and_bitmaps_do_not_miss_matches(spark, tiny_batches, monkeypatch):
    monkeypatch.setattr(line_matches, "BLOCK_LINES", 5)
    monkeypatch.setattr(line_filters, "TOKENS_PER_WORD", 4)
    monkeypatch.setattr(line_filters, "MAX_BITMAP_WORDS", 8)
    assert_matches_brute_force(spark, make_overlapping_docs(60)[:40], 0.6, 1)


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(Random(2), 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, long_text),
        (21, f"{long_text} end"),
        (22, "again\n" * 3000),
    ]
    rows += [
        (None, "a b"),
        (30, "a b"),
        (30, "a b"),
        (31, "new\na b"),
        (31, "a b\nnewer"),
    ]
    assert_matches_brute_force(spark, rows)


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (i, len(removed), text)
        for i, removed, text in brute_force_dedup(read_sample_rows(sample_dir))
    ]
    assert (
        collect_sorted_rows(
            similar_lines(spark, sample_dir), "doc_id", "n_removed", "text"
        )
        == expected
    )
