"""Test the conversation trie against a reference that enumerates every prefix.

All conversations in these tests are synthetic.
"""

from collections import defaultdict
from hashlib import sha256
from itertools import batched
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landledger.llm.prefix_trie import build_prefix_trie
from landledger.llm.support.digests import hash_id_lists
from landledger.llm.trie_forests import DIGEST_BYTES, Branch, Forest
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, with_edge_case_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_STAT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def checksum(ids) -> str:
    return sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return each prefix's ``NODE_STAT_COLUMNS`` and a checksum of the conversation ids ending there."""
    prefix_convs = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            prefix_convs[tuple(turns[:depth])].append(conv_id)

    def get_children(prefix):
        return [other for other in prefix_convs if other and other[:-1] == prefix]

    leaves = {prefix for prefix in prefix_convs if not get_children(prefix)}
    rows = []
    for prefix, ids in prefix_convs.items():
        subtree = [other for other in prefix_convs if other[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(prefix_convs[node]) - 1) * len(node[-1][1].encode())
            for node in subtree
            if node
        )
        ends_checksum = checksum(c for c in ids if len(conversations[c]) == len(prefix))
        parent_conv_id = min(prefix_convs[prefix[:-1]]) if prefix else None
        counts = len(ids), len(get_children(prefix)), len(leaves.intersection(subtree))
        rows.append(
            (
                min(ids),
                len(prefix),
                parent_conv_id,
                *counts,
                saved_tokens,
                ends_checksum,
            )
        )
    return sort_rows(rows)


def collect_trie_rows(spark, conversations, **options) -> list[tuple]:
    rows = [
        (c, i * i, *turn)
        for c, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = build_prefix_trie(spark.createDataFrame(rows, TURNS_SCHEMA), ids, **options)
    return collect_sorted_rows(
        trie.with_end_digests(), *NODE_STAT_COLUMNS, "ends_sha256"
    )


def make_branch(word: str, ids: list[int]) -> Branch:
    path = b"".join(letter.encode().rjust(DIGEST_BYTES) for letter in word)
    return Branch(path, [1] * len(word), min(ids), len(ids))


@given(
    st.lists(st.text("abc", max_size=5), min_size=1),
    st.integers(1, 5),
    st.integers(2, 3),
)
def test_forests_merge_to_same_trie_regardless_of_run_boundaries(
    words, run_length, fan_in
):
    branches = [
        make_branch(w, [i for i, word in enumerate(words) if word == w])
        for w in sorted({*words})
    ]
    forests = [Forest.of(list(run)) for run in batched(branches, run_length)]
    nodes = []
    while len(forests) > 1:
        nodes += [node for forest in forests for node in forest.contract()]
        forests = [Forest.spanning(adjacent) for adjacent in batched(forests, fan_in)]
    nodes += forests[0].contract(is_whole=True)

    deferred_conv_ids = {node.node_id: node.conv_id for node in nodes if node.was_open}
    nodes = [
        n._replace(parent_conv_id=deferred_conv_ids.get(n.parent_id, n.parent_conv_id))
        for n in nodes
    ]
    expected = reference_trie_rows(
        {i: [("", letter) for letter in word] for i, word in enumerate(words)}
    )
    actual = [
        tuple(getattr(node, name) for name in NODE_STAT_COLUMNS) for node in nodes
    ]
    assert sort_rows(actual) == [row[:-1] for row in expected]


def test_contracted_forest_does_not_grow_with_shared_prefix_fan_out():
    words = [f"a{chr(0x1000 + i)}z" for i in range(5000)]
    forest = Forest.of([make_branch(word, [i]) for i, word in enumerate(words)])
    assert len(forest.contract()) == 2 * 4998
    assert sorted(branch.depth for branch in forest.branches) == [0, 1, 3, 3]


@pytest.mark.usefixtures("tiny_batches", "without_adaptation")
def test_highly_branched_trie_matches_reference_across_ranges_and_merge_levels(spark):
    rng = Random(1)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "é" * 7)]
    conversations = {c: rng.choices(turns, k=rng.randrange(7)) for c in range(-50, 550)}
    conversations |= {c: turns * 2 for c in range(1000, 1300)}
    conversations |= {2000: turns * 40, 2001: turns * 39 + turns[::-1]}
    assert collect_trie_rows(spark, conversations, fan_in=4) == reference_trie_rows(
        conversations
    )


def test_handles_edge_case_turns_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        *[
            (c, i, "user", text)
            for c in (1, 2)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        *[
            (3, 0, None, None),
            (3, None, "a", "b:c"),
            (4, 5, "", ""),
            (4, 1, "a", "b:c"),
        ],
        (5, 0, "a:b", "c"),
        *[
            (6, 0, "user", "x"),
            (6, 0, "user", "x"),
            (7, 0, "user", "x"),
            (7, 1, "user", "x"),
        ],
        *[
            (8, 0, "bot", "p"),
            (8, 0, "bot", "q"),
            (9, 3, "bot", "q"),
            (9, 3, "bot", "p"),
        ],
        (None, 0, "user", "x"),
    ]
    turns = with_edge_case_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "path", "step", "depth"
    )
    trie = build_prefix_trie(turns)
    expected = {
        **dict.fromkeys((1, 2), [("user", text or "") for text in EDGE_CASE_TEXTS]),
        **dict.fromkeys((3, 4), [("a", "b:c"), ("", "")]),
        5: [("a:b", "c")],
        **dict.fromkeys((6, 7), [("user", "x")] * 2),
        **dict.fromkeys((8, 9), [("bot", "p"), ("bot", "q")]),
    }
    assert collect_sorted_rows(
        trie.with_end_digests(), *NODE_STAT_COLUMNS, "ends_sha256"
    ) == reference_trie_rows(expected)

    depths = dict(collect_sorted_rows(trie.nodes, "node_id", "depth"))
    assert {c: depths[node_id] for c, node_id in collect_sorted_rows(trie.ends)} == {
        c: len(turns) for c, turns in expected.items()
    }
    for parent_id, depth in collect_sorted_rows(trie.nodes, "parent_id", "depth"):
        assert depths.get(parent_id, -1) == depth - 1


def test_saved_tokens_uses_custom_token_count(spark):
    turns = spark.createDataFrame(
        [(c, 0, "user", "three short words") for c in range(5)], TURNS_SCHEMA
    )
    trie = build_prefix_trie(turns, n_tokens=F.size(F.split("text", " ")))
    assert collect_sorted_rows(trie.nodes, "depth", "saved_tokens") == [
        (0, 12),
        (1, 12),
    ]


def test_empty_conversations_yield_only_root_and_empty_input_yields_no_nodes(spark):
    assert collect_trie_rows(spark, {7: [], 10: []}) == [
        (7, 0, None, 2, 0, 1, 0, checksum([7, 10]))
    ]
    assert collect_trie_rows(spark, {}) == []


@pytest.mark.usefixtures("tiny_batches", "without_adaptation")
def test_large_group_is_hashed_in_numeric_order_across_tasks(spark):
    df = spark.range(-500, 1500).select(
        (F.col("id") % 100 == 0).cast("string").alias("k"), "id"
    )
    digests = hash_id_lists(df.withColumn("k", F.col("k").cast("binary")), "k", "id")
    assert collect_sorted_rows(digests) == [
        (b"false", checksum(i for i in range(-500, 1500) if i % 100)),
        (b"true", checksum(range(-500, 1500, 100))),
    ]
