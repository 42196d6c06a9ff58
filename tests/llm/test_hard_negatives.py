"""Test hard-negative mining against a brute-force search using arbitrary-precision integers."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landledger.llm.hard_negatives import MiningConfig, _Grid, mine_hard_negatives
from landledger.llm.residue_products import (
    EXACT_TERMS,
    PRIMES,
    ResidueMatrix,
    select_primes,
)
from landledger.llm.tables import read_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import read_sample_rows, with_edge_case_columns

VECTOR_SCHEMA_TEMPLATE = "vec_id long, embedding array<double>, label {}"


def reference_triplets(
    rows, every: int, mining: MiningConfig = MiningConfig()
) -> list[tuple]:
    labels = {vec_id: label for vec_id, _, label in rows}
    vectors = {
        vec_id: [math.floor(mining.scale * x) for x in vector]
        for vec_id, vector, _ in rows
    }
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % every == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[anchor], v))
            for vec_id, v in vectors.items()
        }
        ranked_ids = sorted(
            vectors.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        negatives = [
            vec_id for vec_id in ranked_ids if labels[vec_id] != labels[anchor]
        ]
        for positive in [
            vec_id for vec_id in ranked_ids if labels[vec_id] == labels[anchor]
        ][: mining.n_positives]:
            low, high = (
                mining.min_percent * scores[positive],
                mining.max_percent * scores[positive],
            )
            hard_negatives = [
                vec_id for vec_id in negatives if low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(
                hard_negatives[: mining.n_negatives], start=1
            ):
                score_pair = scores[positive], scores[negative]
                triplets.append((anchor, positive, rank, negative, *score_pair))
    return sorted(triplets)


def collect_mined_triplets(
    spark, rows, every: int, label_type: str = "int", **options
) -> list[tuple]:
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA_TEMPLATE.format(label_type))
    vectors = with_edge_case_columns(
        vectors, "is_anchor", "tile", "windows", "score", "rank"
    )
    return collect_sorted_rows(
        mine_hard_negatives(vectors, F.col("vec_id") % every == 0, **options)
    )


@pytest.mark.parametrize(
    ("largest", "width", "n_primes"),
    [(1, 8, 1), (127, 64, 3), (2**20, 2500, 7), (2**30, 7, 8)],
)
def test_inner_products_are_exact_beyond_float_precision(largest, width, n_primes):
    left, right = np.random.default_rng(0).integers(
        -largest, largest + 1, (2, 12, width)
    )
    left[0], right[0], right[1] = largest, largest, -largest
    primes = select_primes(left.astype(float), right.astype(float))
    encoded = [
        ResidueMatrix.of(matrix.astype(float), primes) for matrix in (left, right)
    ]
    assert len(primes) >= n_primes and encoded[0].residues.dtype == np.float32
    expected = left.astype(object) @ right.astype(object).T
    assert encoded[0].inner_products(encoded[1]).tolist() == expected.tolist()


def test_max_residues_accumulate_without_rounding():
    worst_case = np.full((1, 3 * EXACT_TERMS + 1), PRIMES[0] // 2, float)
    encoded = ResidueMatrix.of(worst_case, select_primes(worst_case, worst_case))
    assert (
        encoded.inner_products(encoded).item()
        == worst_case.size * (PRIMES[0] // 2) ** 2
    )


def test_matches_reference_on_sample_embeddings(spark, sample_dir):
    vectors = read_table(spark, sample_dir, "embeddings")
    expected = reference_triplets(
        read_sample_rows(sample_dir, "embeddings", *vectors.columns), every=20
    )
    assert (
        collect_sorted_rows(mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0))
        == expected
        != []
    )


@pytest.mark.parametrize(
    "mining", [MiningConfig(scale=1), MiningConfig(2, 3, 100, 100, scale=2**24)]
)
def test_handles_ties_and_duplicate_vectors_across_tiles(spark, mining):
    rng = Random(2)

    def make_vector(vec_id):
        return (
            [2.0, 1.0, 0.0]
            if vec_id % 3 == 0
            else [float(rng.randint(-3, 3)) for _ in "xyz"]
        )

    rows = [
        (n, make_vector(n), rng.choice(["a", "a", "b", "é", f"{n}"]))
        for n in range(-99, 200)
    ]
    actual = collect_mined_triplets(
        spark, rows, 2, "string", mining=mining, block_components=180
    )
    assert actual == reference_triplets(rows, 2, mining) != []


def test_handles_invalid_duplicate_short_and_empty_vectors(spark):
    valid_rows = [
        (0, [1.0, 1.0], 1),
        (1, [1.0], 1),
        (2, [], 1),
        (3, [-1.0, -0.001], 1),
        (4, [0.5, 0.0, 9.0], 2),
        (5, [0.0], 2),
        (6, [-0.5], 2),
        (10, [1.0], 3),
    ]
    invalid_rows = [
        *[
            (20, [0.5, invalid_value], 2)
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ],
        *[(30, None, 2), (40, [0.5], None), (None, [0.5], 2)],
    ]
    actual = collect_mined_triplets(
        spark, [*valid_rows, *valid_rows, (4, [0.6], 3), *invalid_rows], every=10
    )
    assert (
        actual
        == reference_triplets(valid_rows, 10)
        == [(0, 1, 1, 4, 65536, 32768), (0, 2, 1, 5, 0, 0)]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 1), (2, [1.0], 1)], [(0, [], 1), (1, [], 1)]]
)
def test_returns_no_triplets_without_rows_anchors_or_negatives(spark, rows):
    assert collect_mined_triplets(spark, rows, every=10) == []


def test_excludes_only_pairs_whose_score_could_overflow_int64(spark):
    in_range_rows = [
        (0, [2.0**30, 0.0], 1),
        (1, [2.0**16, 1e300], 1),
        (2, [2.0**15 + 1 / 256], 2),
    ]
    overflow_rows = [(3, [2.0**17], 1), (4, [1e308], 1), (5, [2.0**18 + 2.0**15], 2)]
    expected = [(0, 1, 1, 2, 2**62, 2**61 + 2**38)]
    assert (
        collect_mined_triplets(spark, in_range_rows + overflow_rows, every=10)
        == reference_triplets(in_range_rows, 10)
        == expected
    )


def test_tiles_are_bounded_and_cover_every_pair_exactly_once(spark):
    vectors = spark.range(600).select(
        F.col("id").alias("vec_id"),
        F.lit(1).alias("label"),
        F.lit([1.0, 2.0]).alias("embedding"),
        (F.col("id") % 2 == 0).alias("is_anchor"),
    )
    anchors = vectors.where("is_anchor").withColumn("windows", F.lit(True))
    assignments = collect_sorted_rows(
        _Grid.fitting(vectors, 200).tiles(anchors, vectors), "tile", "windows", "vec_id"
    )
    assert max(Counter(tile for tile, *_ in assignments).values()) < 1.3 * 200

    def get_vec_ids(tile, is_anchor):
        return [
            vec_id
            for row_tile, windows, vec_id in assignments
            if row_tile == tile and bool(windows) == is_anchor
        ]

    tile_members = [
        (get_vec_ids(tile, True), get_vec_ids(tile, False))
        for tile in {tile for tile, *_ in assignments}
    ]
    pairs = [
        (anchor, candidate)
        for left, right in tile_members
        for anchor in left
        for candidate in right
    ]
    assert len(pairs) == len(set(pairs)) == 300 * 600
