"""Tests for vector bin packing: the placement heuristic, shard balance, and slot numbering."""

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from landledger.llm.queries import balanced_shards
from landledger.llm.sharding import assign_shards, pack_bins, write_shards
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_shuffles_no_text,
    collect_with_edge_case_columns,
    make_corpus,
    sort_rows,
    read_sample_rows,
    with_edge_case_columns,
    split_on_whitespace,
)


def relative_shard_loads(rows):
    """Return each shard's bytes, tokens and rows relative to the mean. Also validates sizes and slots."""
    slots = defaultdict(list)
    totals = defaultdict(int)
    for text, size, shard, slot in rows:
        assert size == len((text or "").encode()) + 16
        slots[shard].append(slot)
        totals[shard] += np.array([size, len(split_on_whitespace(text)), 1])
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    loads = np.array([totals[shard] for shard in range(len(totals))])
    return loads / loads.mean(axis=0)


def shards_by_text(rows):
    shards = defaultdict(set)
    for text, _, shard, _ in rows:
        shards[text or ""].add(shard)
    return shards


def test_pack_bins_maximizes_dot_product_with_remaining_capacity():
    remaining_capacity = np.array([[1.0, 0.2], [0.5, 0.9]])
    items = np.array([[0.55, 0.15], [0.3, 0.0], [0.1, 0.5], [0.2, 0.0]])
    assert pack_bins(items, remaining_capacity, np.ones(2)).tolist() == [0, 0, 1, 1]


@pytest.mark.parametrize("lane_groups", [64, 1024])
def test_balances_bytes_tokens_and_rows(spark, lane_groups):
    rng = Random(1)
    shapes = [
        (rng.choice([1, 15]), int(rng.lognormvariate(3, 1))) for _ in range(12_000)
    ]
    texts = [
        f"{n} " + ("x" * word_length + " ") * n_words
        for n, (word_length, n_words) in enumerate(shapes)
    ]
    docs = make_corpus(spark, enumerate(texts + texts[:500] + texts[:1] * 200))
    result = assign_shards(docs, 7, lane_groups_per_shard=lane_groups).toArrow()
    rows = collect_sorted_rows(result, "text", "size", "shard", "slot")
    assert len(relative_shard_loads(rows)) == 7
    assert (
        np.abs(relative_shard_loads(rows) - 1).max(axis=0) < [0.01, 0.05, 0.05]
    ).all()
    assert all(len(shards) == 1 for shards in shards_by_text(rows).values())
    repartitioned_result = assign_shards(
        docs.repartition(5), 7, lane_groups_per_shard=lane_groups
    )
    assert collect_sorted_rows(repartitioned_result) == collect_sorted_rows(result)


def test_splits_only_groups_exceeding_shard_byte_capacity(spark):
    texts = (
        ["the same text " * 7] * 3000
        + [""] * 3000
        + [f"{n} " * 20 for n in range(6000)]
    )
    result = assign_shards(make_corpus(spark, enumerate(texts)), 8)
    rows = collect_sorted_rows(result, "text", "size", "shard", "slot")
    split_texts = [
        text for text, shards in shards_by_text(rows).items() if len(shards) > 1
    ]
    assert split_texts == texts[:1]
    assert collect_sorted_rows(result.where("is_split").groupBy("text").count()) == [
        (texts[0], 3000)
    ]
    assert np.abs(relative_shard_loads(rows)[:, 0] - 1).max() < 0.03


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "a"),
        (30, "b"),
        (30, "b"),
        (30, "c"),
    ]
    result = assign_shards(
        with_edge_case_columns(make_corpus(spark, rows), "shard", "SIZE"), 3
    )
    actual = collect_with_edge_case_columns(
        result, "doc_id", "text", "size", "shard", "slot"
    )
    assert [row[:2] for row in actual] == sort_rows(rows)
    assert len(relative_shard_loads(row[1:] for row in actual)) == 3

    write_shards(result.select("text", "shard", "slot"), str(tmp_path / "out"))
    written_slots = [
        pq.read_table(tmp_path / f"out/shard={n}")["slot"].to_pylist() for n in range(3)
    ]
    assert sum(map(len, written_slots)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in written_slots)


def reference_packing(texts, n_shards, weights=(64, 2, 1)):
    """Return the shard for each text, assuming all are large enough to be packed in a single lane."""
    groups = {
        text: [n * (len(text.encode()) + 16), n * len(split_on_whitespace(text)), n]
        for text, n in Counter(texts).items()
    }
    capacity = [sum(dimension) / n_shards for dimension in zip(*groups.values())]
    loads = {
        text: [a / b for a, b in zip(group, capacity)] for text, group in groups.items()
    }

    def score_fit(text, free_capacity):
        return sum(
            weight * load * free
            for weight, load, free in zip(weights, loads[text], free_capacity)
        )

    remaining_capacity = [[1.0] * 3 for _ in range(n_shards)]
    shards = {}
    for text in sorted(
        groups, key=lambda t: (-score_fit(t, [1] * 3), sha256(t.encode()).digest())
    ):
        shards[text] = best = max(
            range(n_shards),
            key=lambda shard: score_fit(text, remaining_capacity[shard]),
        )
        remaining_capacity[best] = [
            free - load for free, load in zip(remaining_capacity[best], loads[text])
        ]
    return shards


def test_query_matches_reference_packing(spark, sample_dir):
    documents = read_sample_rows(sample_dir)
    shards = reference_packing([text for _, text in documents], 8)
    result = collect_sorted_rows(
        balanced_shards(spark, sample_dir, 8), "doc_id", "shard", "is_split"
    )
    assert result == [(doc_id, shards[text], False) for doc_id, text in documents]


def test_query_builds_forty_balanced_shards_without_shuffling_text(
    spark, ensemble_dir, capsys
):
    texts = dict(read_sample_rows(ensemble_dir))
    result = balanced_shards(spark, ensemble_dir)
    assert_shuffles_no_text(result, capsys)

    rows = result.collect()
    checksums = [(doc_id, crc32(text.encode())) for doc_id, text in texts.items()]
    assert sorted((row.doc_id, row.text_crc32) for row in rows) == checksums
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    loads = relative_shard_loads(
        (texts[row.doc_id], row["size"], row.shard, row.slot) for row in rows
    )
    assert len(loads) == 40 and np.abs(loads[:, 0] - 1).max() < 0.01
