"""Tests for the helpers shared by the corpus operators."""

import subprocess
import sys
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from landledger.llm.line_tokens import TokenOrder
from landledger.llm.support import shuffles
from landledger.llm.support.arrays import concat_ranges, run_offsets, slices_by_weight
from landledger.llm.support.components import find_connected_components
from landledger.llm.support.words import Words, phrase_hashes
from tests.llm.corpora import split_on_whitespace

TEXTS = st.lists(
    st.text("ab\x00é😀 \t\n\x0b\x0c\r\x0e ", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_match_whitespace_split(texts):
    words = Words.of(pa.array(["ignored", *texts])[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    for view in words, words.single_spaced():
        decoded = [
            view.data[start:end].tobytes().decode()
            for start, end in zip(view.starts, view.ends)
        ]
        assert decoded == expected
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * i + "b" + "a" * (size - i) for size in range(70) for i in range(size)
    ]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


def test_phrase_hash_is_position_independent():
    hashes = Words.of(pa.array(["a b c a b b a"])).hashes()
    first_hash, _, _, repeated_hash, _, reversed_hash = phrase_hashes(
        hashes, np.arange(6), np.arange(6) + 2
    )
    assert first_hash == repeated_hash != reversed_hash


def test_ragged_array_helpers():
    assert concat_ranges(np.array([5, 9, 1]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        1,
        2,
        3,
    ]
    assert run_offsets(np.array([1, 1, 2, 2]), np.array([0, 0, 0, 1])).tolist() == [
        0,
        2,
        3,
        4,
    ]
    assert run_offsets(np.array([])).tolist() == [0]
    slices = slices_by_weight(np.array([2, 9, 1, 0]), 4)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 4)]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = Random(1).sample(range(-10_000, 10_000), 700)
    path = sorted(nodes[:40])
    star = sorted(nodes[40:660])
    cycle = nodes[660:]
    edges = [
        *pairwise(path),
        *[(star[-1], node) for node in star[:-1]],
        *pairwise(cycle * 2),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = [
        (n, min(component))
        for component in (path, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert sorted(find_connected_components(edges_df).collect()) == sorted(expected)


def test_rebatch_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [1, 2, 3], [3, 4])
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in shuffles.rebatch_by_key(batches, "key")
    ]
    assert rebatched == [[1, 1, 1, 1, 2], [3, 3], [4]]


def test_counter_aggregation_respects_fan_in_limit(spark, monkeypatch):
    max_block_counts = []
    original = shuffles.map_buckets

    def spy(blocks, *args):
        max_block_counts.append(
            max(n for _, n in blocks.groupBy("bucket").count().collect())
        )
        return original(blocks, *args)

    def update_counters(counters, texts):
        counters[[int(text) % 5 for text in texts.to_pylist()]] += 2**30

    monkeypatch.setattr(shuffles, "map_buckets", spy)
    monkeypatch.setattr(shuffles, "COUNTER_FAN_IN", 4)
    docs = spark.range(0, 40, 1, 20).selectExpr("cast(id AS string) AS text")
    assert shuffles.count_over_corpus(docs, 7, update_counters).tolist() == [
        2**33
    ] * 5 + [0, 0]
    assert max_block_counts == [4, 4, 2]


def test_task_code_with_cross_module_references_unpickles_without_package():
    script = "import pickle, sys; sys.modules['landledger'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(TokenOrder), check=True
    )
