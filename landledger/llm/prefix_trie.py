"""Build a prefix trie of conversations to measure shared turns and prefix cache savings.

Turns are hashed to 128-bit digests before the shuffle, and identical conversations are
deduplicated. The distinct paths are then range-partitioned and sorted, which spreads those with a
common prefix across tasks. Each task processes its range batch by batch and passes only a
contracted forest to the merge stage; see ``trie_forests`` for both steps. The forests are merged
across partition boundaries by a tree reduction with bounded fan-in.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from landledger.llm.support.digests import hash_id_lists
from landledger.llm.trie_forests import DIGEST_BYTES, Branch, Forest, Node
from landledger.operators.joins import CountedSummary
from landledger.storage.scratch import checkpoint

NODE_TYPE = pa.struct(
    {
        "node_id": pa.binary(),
        "parent_id": pa.binary(),
        "conv_id": pa.int64(),
        "depth": pa.int64(),
        "parent_conv_id": pa.int64(),
        "n_convs": pa.int64(),
        "n_children": pa.int64(),
        "n_leaves": pa.int64(),
        "saved_tokens": pa.int64(),
        "was_open": pa.bool_(),
    }
)
BRANCH_TYPE = pa.struct(
    {
        "path": pa.binary(),
        "sizes": pa.list_(pa.int64()),
        "conv_id": pa.int64(),
        "n_convs": pa.int64(),
        "n_children": pa.int64(),
        "leaves_below": pa.int64(),
        "saved_below": pa.int64(),
        "was_open": pa.bool_(),
    }
)
FOREST_TYPE = pa.struct(
    {
        "range": pa.int64(),
        "branches": pa.list_(BRANCH_TYPE),
        "first": pa.binary(),
        "last": pa.binary(),
    }
)

# Each output row holds either a completed node or the remaining forest for the task's range.
PARTIAL_TRIE_SCHEMA = pa.schema({"node": NODE_TYPE, "forest": FOREST_TYPE})


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in ``nodes`` per distinct prefix of turns, including the empty prefix.

    ``node_id``, ``parent_id``
        Digests of the prefix with and without its last turn; stable across corpora.
    ``conv_id``, ``parent_conv_id``
        The minimum id among conversations starting with the node's prefix, and with its parent's.
    ``depth``, ``n_convs``, ``n_children``
        The number of turns in the prefix, conversations starting with it, and child nodes.
    ``n_leaves``, ``saved_tokens``
        Totals over the node's subtree, including itself: the leaf count, and the tokens saved by
        processing each node's last turn once instead of once per conversation.

    ``ends`` maps each ``conv_id`` to its terminal ``node_id``.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a checksum of the conversations ending at each.

        It hashes their comma-separated ids in ascending order, or '' if there are none.
        """
        digests = hash_id_lists(self.ends, "node_id", "conv_id")
        checksum = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
        return self.nodes.join(digests, "node_id", "left").select(
            *self.nodes.columns, checksum
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    n_tokens: Column | None = None,
    fan_in: int = 64,
) -> PrefixTrie:
    """Build a trie from ``turns``, with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` may supply additional ids; those without turns end at the root. ``n_tokens``
    computes a turn's token count from its role and text, and defaults to the text's UTF-8 length.

    Turns are equal if their role and text match, treating null as empty. They are ordered by turn
    number, nulls first, with ties broken by digest; a duplicate row counts as another turn. Extra
    columns and rows with a null ``conv_id`` are ignored. With no conversations, the trie has no
    nodes, not even a root. Each conversation occupies one row of about 24 bytes per turn,
    regardless of text length.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    paths = _build_paths(
        turns, F.octet_length("text") if n_tokens is None else n_tokens, conversations
    )
    paths = checkpoint(paths)
    distinct_paths = paths.groupBy("path", "sizes").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    sorted_paths = distinct_paths.repartitionByRange("path").sortWithinPartitions(
        "path"
    )
    levels = [
        checkpoint(
            sorted_paths.mapInArrow(
                _build_partial_trie, from_arrow_schema(PARTIAL_TRIE_SCHEMA)
            )
        )
    ]
    while (
        max_range_id := levels[-1].agg(F.max("forest.range")).first()[0]
    ) is not None:
        levels.append(
            checkpoint(
                _merge_ranges(levels[-1], fan_in, is_whole=max_range_id < fan_in)
            )
        )

    nodes = reduce(DataFrame.union, levels).where(F.isnotnull("node")).select("node.*")
    ends = paths.select("conv_id", _digest(F.col("path")).alias("node_id"))
    return PrefixTrie(_fill_parent_conv_ids(nodes), ends)


def _build_paths(
    turns: DataFrame, n_tokens: Column, conversations: DataFrame | None
) -> DataFrame:
    """Return each conversation's ``path`` of concatenated turn digests and its turn ``sizes``."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    step = F.struct(
        "turn",
        _digest(F.concat_ws(":", F.octet_length(role), role, text)).alias("digest"),
        F.coalesce(n_tokens, F.lit(0)).cast("long").alias("size"),
    )
    conv_id = F.col("conv_id").cast("long")
    steps = turns.select(conv_id, step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    path = F.unhex(
        F.array_join(F.transform("steps.digest", lambda digest: F.hex(digest)), "")
    )
    return (
        steps.where(F.isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select("conv_id", path.alias("path"), F.col("steps.size").alias("sizes"))
    )


def _digest(value: Column) -> Column:
    return F.substring(F.unhex(F.sha2(value, 256)), 1, DIGEST_BYTES)


def _build_partial_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge batches of sorted paths, yielding completed nodes and then the remaining forest."""
    forest = None
    for batch in filter(len, batches):
        batch_forest = Forest.of([Branch(**row) for row in batch.to_pylist()])
        forest = Forest.spanning([forest, batch_forest]) if forest else batch_forest
        yield _serialize_nodes(forest.contract())
    if forest:
        yield _serialize_forest(forest, TaskContext.get().partitionId())


def _merge_ranges(partial_tries: DataFrame, fan_in: int, is_whole: bool) -> DataFrame:
    """Merge each group of ``fan_in`` adjacent ranges into a single range."""

    def merge(group: pa.Table) -> pa.Table:
        forest = Forest.spanning(
            [_deserialize_forest(row) for row in group.to_pylist()]
        )
        batches = [_serialize_nodes(forest.contract(is_whole))]
        if not is_whole:
            batches.append(_serialize_forest(forest, group["range"][0].as_py()))
        return pa.Table.from_batches(batches)

    forests = partial_tries.where(F.isnotnull("forest")).select("forest.*")
    grouped_forests = forests.withColumn(
        "range", F.floor(F.col("range") / fan_in)
    ).groupBy("range")
    return grouped_forests.applyInArrow(merge, from_arrow_schema(PARTIAL_TRIE_SCHEMA))


def _deserialize_forest(row: dict) -> Forest:
    return Forest(
        [Branch(**branch) for branch in row["branches"]], row["first"], row["last"]
    )


def _serialize_nodes(nodes: Sequence[Node]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(nodes, NODE_TYPE), pa.nulls(len(nodes), FOREST_TYPE)],
        schema=PARTIAL_TRIE_SCHEMA,
    )


def _serialize_forest(forest: Forest, range_id: int) -> pa.RecordBatch:
    row = (
        range_id,
        [astuple(branch) for branch in forest.branches],
        forest.first,
        forest.last,
    )
    return pa.record_batch(
        [pa.nulls(1, NODE_TYPE), pa.array([row], FOREST_TYPE)],
        schema=PARTIAL_TRIE_SCHEMA,
    )


def _fill_parent_conv_ids(nodes: DataFrame) -> DataFrame:
    """Fill in ``parent_conv_id`` for nodes that were completed before their parent.

    The parent is usually the root or a common prefix, so the join has to split hot keys.
    """
    is_unresolved = F.isnotnull("parent_id") & F.isnull("parent_conv_id")
    unresolved = nodes.where(is_unresolved).drop("parent_conv_id")
    parents = nodes.where("was_open").select(
        F.col("node_id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id")
    )
    parent_summary = unresolved.groupBy("parent_id").count().join(parents, "parent_id")
    resolved = CountedSummary(parent_summary, "parent_id", "count").join(
        unresolved, ["node_id"]
    )
    columns = [name for name in nodes.columns if name != "was_open"]
    return nodes.where(~is_unresolved).select(columns).union(resolved.select(columns))
