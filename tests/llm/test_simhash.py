"""Tests for SimHash components against reference fingerprints and an all-pairs comparison."""

from random import Random

import pytest
from xxhash import xxh64_intdigest

from landledger.llm.queries import simhash_components
from landledger.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_fingerprint_edges,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_shuffles_no_text,
    collect_with_edge_case_columns,
    make_corpus,
    apply_word_edits,
    sort_rows,
    make_random_text,
    read_sample_rows,
    with_edge_case_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def close_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a > b and hamming_distance(a, b) <= max_distance
    }


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(fingerprints, close_pairs(fingerprints, 4))
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            n
            for n, other in doc_fingerprints
            if n is not None and other in components[fingerprint]
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize("limit", [0, 1, 3, 4, 5])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, limit):
    rng = Random(limit)
    fingerprints = [
        0,
        -1,
        -(2**63),
        *[to_signed_int64(rng.getrandbits(64)) for _ in range(10)],
    ]
    for _ in range(400):
        flipped_bits = rng.sample(
            rng.choice([range(64), range(56, 64)]), rng.randrange(7)
        )
        fingerprints.append(
            to_signed_int64(
                rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
            )
        )
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = {tuple(edge) for edge in build_fingerprint_edges(df, limit).collect()}
    assert edges <= close_pairs(fingerprints, limit)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, close_pairs(fingerprints, limit)
    )


def test_chained_edits_and_edge_case_rows_match_brute_force(spark, tiny_batches):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "A b C",
        "a B c",
        "la " * 60_000,
        make_random_text(rng, 600),
    ]
    for _ in range(40):
        texts.append(apply_word_edits(rng, texts[-1], 2))
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [
        rows[-1],
        (None, texts[-1]),
        (None, "alone"),
        (600, "one text"),
        (600, "another"),
    ]
    docs = with_edge_case_columns(make_corpus(spark, rows), "Fingerprint")

    expected = [
        (doc_id, to_signed_int64(fp), component_id)
        for doc_id, fp, component_id in brute_force_clusters(rows)
    ]
    columns = "doc_id", "fingerprint", "component_id"
    assert collect_with_edge_case_columns(
        find_near_duplicates(docs), *columns
    ) == sort_rows(expected)
    expected_deduplicated = [
        (doc_id, "Fingerprint")
        for doc_id, _, component_id in expected
        if doc_id in (component_id, None)
    ]
    deduplicated = collect_with_edge_case_columns(
        drop_near_duplicates(docs), "doc_id", "Fingerprint"
    )
    assert deduplicated == sort_rows(expected_deduplicated)


def test_query_matches_brute_force_without_shuffling_text(spark, many_runs_dir, capsys):
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force_clusters(
            read_sample_rows(many_runs_dir)
        )
    ]
    result = simhash_components(spark, many_runs_dir)
    assert_shuffles_no_text(result, capsys)
    assert collect_sorted_rows(result) == expected
