"""Test source mixing against reference implementations of water-filling and Pareto sampling."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from landledger.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from landledger.llm.queries import source_mix
from landledger.llm.support.words import split_words
from tests.helpers import (
    assert_no_partition_skew,
    physical_plan,
    recording_plans,
    collect_sorted_rows,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_with_edge_case_columns,
    read_sample_rows,
    with_edge_case_columns,
    split_on_whitespace,
)

SIZED_DOC_SCHEMA = "doc_id long, source string, n long"


def mix(spark, rows, weights, **options):
    weights = spark.createDataFrame(list(weights), "source string, weight double")
    return mix_sources(
        spark.createDataFrame(rows, SIZED_DOC_SCHEMA), weights, F.col("n"), **options
    )


def reference_targets(sizes, weights, total_ratio, max_epochs):
    targets, budget = {}, Fraction(total_ratio) * sum(sizes.values())
    while uncapped := sizes.keys() - targets.keys():
        shares = {
            src: budget * weights[src] / sum(weights[other] for other in uncapped)
            for src in uncapped
        }
        capped = {
            src: max_epochs * sizes[src]
            for src in uncapped
            if shares[src] > max_epochs * sizes[src]
        }
        targets |= capped or shares
        budget -= sum(capped.values())
    return {source: float(target) for source, target in targets.items()}


def reference_copies(documents, target):
    """Return the copy count per document for one source, given (id, size, 64-bit hash) tuples."""
    full_epochs, fraction = divmod(target / sum(size for _, size, _ in documents), 1)
    copies = {doc_id: int(full_epochs) for doc_id, _, _ in documents}
    strata = defaultdict(list)
    for doc_id, size, doc_hash in documents:
        if size:
            draw = ((doc_hash % 2**64 >> 12) + 0.5) / 2**52
            strata[(size * size).bit_length()].append((doc_id, size, draw))
    deficit = 0
    for _, stratum in sorted(strata.items(), reverse=True):
        total_size = sum(size for _, size, _ in stratum)
        deficit += fraction * total_size
        n_sampled = min(
            max(round(deficit / (total_size / len(stratum))), 0), len(stratum)
        )
        deficit -= n_sampled * (total_size / len(stratum))
        ranks = {}
        for doc_id, size, draw in stratum if n_sampled else ():
            probability = n_sampled * size / total_size
            ranks[doc_id] = (
                draw / (1 - draw) * (1 - probability) / probability
                if probability < 1
                else draw - 1
            )
        for doc_id in sorted(ranks, key=ranks.get)[:n_sampled]:
            copies[doc_id] += 1
    return copies


def assert_matches_reference_sample(mixed_df, seed=0):
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "source", "size")
    docs_by_source = defaultdict(list)
    actual = {}
    columns = "source", "target", "copies", "doc_id", "size", doc_hash
    for source, target, copies, *document in mixed_df.select(*columns).collect():
        docs_by_source[source, target].append(document)
        actual[document[0]] = copies
    expected = {}
    for (_, target), documents in docs_by_source.items():
        expected |= reference_copies(documents, target)
    assert actual == expected


def test_query_meets_targets_using_only_built_in_expressions(spark, many_runs_dir):
    with recording_plans(spark) as get_plans:
        mixed_df = source_mix(spark, many_runs_dir)
    plan = "".join([*get_plans(), physical_plan(mixed_df)])
    assert get_plans() and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )

    documents = read_sample_rows(many_runs_dir, "documents", "doc_id", "source", "text")
    sizes, sampled_sizes = Counter(), Counter()
    for _, source, text in documents:
        sizes[source] += len(split_on_whitespace(text))
    targets = reference_targets(
        sizes, dict(zip(sorted(sizes), cycle((5, 2, 1)))), 1.5, 2
    )
    assert any(targets[source] == 2 * sizes[source] for source in sizes)
    for (doc_id, source, text), row in zip(
        documents, collect_sorted_rows(mixed_df), strict=True
    ):
        size = len(split_on_whitespace(text))
        assert row[:4] == (doc_id, size, sizes[source], pytest.approx(targets[source]))
        assert row[4] in (0, size, 2 * size)
        sampled_sizes[source] += row[4]
    assert sampled_sizes == pytest.approx(targets, rel=0.05)
    assert_matches_reference_sample(mixed_df)


@pytest.mark.usefixtures("without_adaptation")
def test_hot_source_is_sampled_exactly_without_partition_skew(spark):
    rng = Random(3)
    rows = [(i, "hot", rng.randint(92, 127)) for i in range(12_000)]
    rows += [(-i, f"s{i % 40}", rng.randint(1, 3000)) for i in range(1, 12_000)]
    weights = [("hot", 1.9), *[(f"s{i}", 1.0 + i % 2) for i in range(40)]]
    mixed_df = mix(spark, rows, weights, seed=5)
    assert_no_partition_skew(mixed_df)
    assert_matches_reference_sample(mixed_df, seed=5)

    hot_rows = collect_sorted_rows(mixed_df.where("source = 'hot'"), "size", "copies")
    n_sampled = sum(copies for _, copies in hot_rows)
    total_size = sum(size for size, _ in hot_rows)
    for size_range in (range(92, 104), range(116, 128)):
        rows_in_range = [
            (size, copies) for size, copies in hot_rows if size in size_range
        ]
        expected = n_sampled * sum(size for size, _ in rows_in_range) / total_size
        assert sum(copies for _, copies in rows_in_range) == pytest.approx(
            expected, rel=0.04
        )


def test_excess_is_redistributed_and_unweighted_sources_get_zero_target(spark):
    sizes = {
        "a": 10,
        "b": 100,
        None: 300,
        "d": 1000,
        "empty": 0,
        "unlisted": 90,
        "bad": 0,
    }
    weights = [
        ("a", 4.0),
        ("b", 1.0),
        ("b", 1.0),
        (None, 1.0),
        ("d", 1.0),
        ("empty", 9.0),
    ]
    rows = [(i, source, size) for i, (source, size) in enumerate(sizes.items())]
    mixed_df = mix(
        spark, rows, [*weights, ("bad", math.nan), ("absent", 5.0)], max_epochs=2
    )
    expected = {
        "a": 20,
        "b": 200,
        None: 600,
        "d": 680,
        "empty": 0,
        "unlisted": 0,
        "bad": 0,
    }
    assert dict(collect_sorted_rows(mixed_df, "source", "target")) == pytest.approx(
        expected
    )


def test_infeasible_mix_is_capped_at_max_epochs(spark):
    mixed_df = mix(
        spark, [(1, "a", 5), (2, "b", 7)], [("a", 1.0)], total_ratio=9, max_epochs=3
    )
    assert collect_sorted_rows(explode_copies(mixed_df), "doc_id", "copy_no") == [
        (1, 1),
        (1, 2),
        (1, 3),
    ]


def test_handles_edge_case_texts_duplicate_rows_and_column_name_collisions(spark):
    rows = [(i, "a", text) for i, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (None, None, "no id")
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs = with_edge_case_columns(
        docs, "size", "copies", "target", "stratum", "draw", "weight"
    )
    word_count = F.when(F.isnotnull("text"), F.size(split_words(F.col("text"))))
    mixed_df = mix_sources(
        docs,
        assign_cyclic_weights(docs, [1]),
        word_count,
        total_ratio=1.5,
        max_epochs=2,
    )
    actual = collect_with_edge_case_columns(
        mixed_df, "doc_id", "size", "copies", "stratum", "draw"
    )
    assert actual[:-1:2] == actual[1::2] and actual[-1][:3] == (None, 2, 2)
    assert [row[1] for row in actual[:-1:2]] == [
        len(split_on_whitespace(text)) for text in EDGE_CASE_TEXTS
    ]
    assert {row[2:] for row in actual} == {
        (1, "stratum", "draw"),
        (2, "stratum", "draw"),
    }


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "a10", "a2", "é", "￿", "😀", None]
    docs = spark.createDataFrame(
        [(source,) for source in sources[::-1] * 2], "source string"
    )
    assert dict(collect_sorted_rows(assign_cyclic_weights(docs, (5, 2, 1, 7)))) == dict(
        zip(sources, cycle((5, 2, 1, 7)))
    )


def test_empty_input_returns_empty_mix(spark):
    mixed_df = mix(spark, [], [("a", 1.0)])
    assert mixed_df.columns == [
        "doc_id",
        "source",
        "n",
        "size",
        "source_size",
        "target",
        "copies",
    ]
    assert mixed_df.count() == 0
