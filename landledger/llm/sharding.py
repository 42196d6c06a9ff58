"""Balance shards by bytes, tokens and rows simultaneously, using vector bin packing.

Identical texts form a group, whose load is a vector of the three measures. Groups are processed in
descending order of size, and each is assigned to the shard whose residual capacity has the highest
dot product with its load (Panigrahy et al., 2011).

This heuristic is sequential, so groups are partitioned into *lanes* of bounded length, each packed
by one task. The few groups that are large relative to a shard form the first lane. The rest are
hashed into lanes by size class, and each of these lanes fills its share of the remaining capacity.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.llm.support.words import split_words
from landledger.storage.scratch import checkpoint

MEASURES = ("bytes", "tokens", "rows")
RECORD_OVERHEAD = 16
DIGEST_BYTES = 32

# A group is large if any measure reaches this fraction of a shard, so at most 1,536 per shard are.
LARGE_LOAD_THRESHOLD = 1 / 512

# Loads within a lane differ by less than this factor. Some spread helps balance bytes against rows.
SIZE_CLASS_RATIO = 8.0

PARTS_PER_SHARD = 16
ROWS_PER_SLOT_BLOCK = 250_000
MIN_SLOT_BLOCKS = 32


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    weights: tuple[float, float, float] = (64, 2, 1),
    lane_groups_per_shard: int = 1024,
) -> DataFrame:
    """Add each row's ``size`` in bytes, ``shard`` and ``slot`` (consecutive from 0 in each shard).

    The size is the UTF-8 length of the text plus 16, and tokens are words. ``weights`` prioritizes
    bytes, tokens and rows when they cannot all be balanced. Slots are ordered by a hash of the id.

    Identical texts share a shard. If such a group exceeds a shard's capacity, balancing bytes takes
    priority:

    - If it exceeds the byte capacity, it is split by id and all its rows are flagged ``is_split``.
    - If it exceeds only the token or row capacity, it is not split. The packer substitutes its byte
      load for that measure, so its shard gets those tokens or rows on top of a nearly full share.

    Null and empty texts form one group. Duplicate rows and rows with a null id each get a slot. The
    result does not depend on the order or partitioning of the input, except that rows with the same
    id and text may take their adjacent slots in any order.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + RECORD_OVERHEAD
    digest = F.unhex(F.sha2(text, 256))
    loads = checkpoint(
        docs.select(
            "doc_id",
            digest.alias("digest"),
            size.alias("bytes"),
            F.size(split_words(text)).alias("tokens"),
            F.lit(1).alias("rows"),
        )
    )
    totals = np.array(
        [total or 1 for total in loads.agg(*_sum_measures()).first()], float
    )
    capacity = totals / n_shards

    loads_by_text = loads.groupBy("digest").agg(*_sum_measures())
    oversized = [
        row.digest
        for row in loads_by_text.where(F.col("bytes") > capacity[0]).collect()
    ]

    def build_group_key(text_digest: Column) -> Column:
        salt = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS_PER_SHARD * n_shards))
        salted_key = F.concat(text_digest, salt.cast("string").cast("binary"))
        return (
            F.when(text_digest.isin(oversized), salted_key)
            .otherwise(text_digest)
            .alias("group")
        )

    groups = loads.groupBy(build_group_key(F.col("digest"))).agg(*_sum_measures())
    assignments = _assign_groups_to_shards(
        groups, capacity, n_shards, np.array(weights), lane_groups_per_shard * n_shards
    )
    rows = docs.withColumn("size", size).drop("shard", "slot", "is_split")
    rows = rows.select(F.struct("*").alias("row"), "doc_id", build_group_key(digest))
    n_blocks = max(MIN_SLOT_BLOCKS, ceil(totals[2] / ROWS_PER_SLOT_BLOCK))
    with_slots = _assign_slots(rows.join(assignments, "group"), n_blocks)
    is_split = (F.length("group") > DIGEST_BYTES).alias("is_split")
    return with_slots.select("row.*", "shard", "slot", is_split)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def pack_bins(
    loads: np.ndarray, residual: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Assign loads to bins, largest first, by highest weighted dot product with free capacity."""
    residual = residual.copy()
    weighted_loads = loads * weights
    bins = np.empty(len(loads), np.int32)
    for item in np.argsort(-weighted_loads.sum(axis=1), kind="stable"):
        bins[item] = best_bin = (residual @ weighted_loads[item]).argmax()
        residual[best_bin] -= loads[item]
    return bins


def _assign_groups_to_shards(
    groups: DataFrame,
    capacity: np.ndarray,
    n_shards: int,
    weights: np.ndarray,
    groups_per_lane: int,
) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""

    def pack_lanes(lanes: DataFrame, residual: np.ndarray) -> DataFrame:
        def pack_lane(lane: pa.Table) -> pa.Table:
            lane = lane.sort_by("group")
            loads = _normalize_loads(
                np.column_stack([lane[name].to_numpy() for name in MEASURES]), capacity
            )
            lane_capacity = residual / residual.sum(axis=0) * loads.sum(axis=0)
            shards = pa.array(pack_bins(loads, lane_capacity, weights))
            return lane.select(["group", *MEASURES]).append_column("shard", shards)

        schema = "group binary, bytes long, tokens long, rows long, shard int"
        return lanes.groupBy("lane").applyInArrow(pack_lane, schema)

    load = F.greatest(*[F.col(name) / limit for name, limit in zip(MEASURES, capacity)])
    size_class = F.floor(F.log(SIZE_CLASS_RATIO, load / LARGE_LOAD_THRESHOLD))
    groups = checkpoint(groups.withColumn("size_class", size_class))
    is_large = F.col("size_class") >= 0

    initial_capacity = np.ones((n_shards, len(MEASURES)))
    large_groups = checkpoint(
        pack_lanes(
            groups.where(is_large).withColumn("lane", F.lit("large")), initial_capacity
        )
    )
    allocated = np.zeros_like(initial_capacity)
    for shard, *sums in large_groups.groupBy("shard").agg(*_sum_measures()).collect():
        allocated[shard] = sums

    small_groups = groups.where(~is_large)
    lane_counts = small_groups.groupBy("size_class").agg(
        F.ceil(F.count("*") / groups_per_lane).alias("n_lanes")
    )
    lane_key = F.concat_ws("/", "size_class", F.pmod(F.xxhash64("group"), "n_lanes"))
    # Size classes are logarithms of 64-bit counts, so there are at most 22 of them to broadcast.
    small_groups = small_groups.join(F.broadcast(lane_counts), "size_class").withColumn(
        "lane", lane_key
    )
    remaining_capacity = np.maximum(
        initial_capacity - _normalize_loads(allocated, capacity), np.finfo(float).eps
    )
    return checkpoint(
        large_groups.unionByName(pack_lanes(small_groups, remaining_capacity)).select(
            "group", "shard"
        )
    )


def _normalize_loads(amounts: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Express amounts as fractions of one shard's capacity.

    Token or row counts that exceed the capacity cannot be balanced. They are replaced by the byte
    load, so that they do not skew the byte distribution as well.
    """
    loads = amounts / capacity
    return np.where(loads > 1, loads[:, :1], loads)


def _assign_slots(df: DataFrame, n_blocks: int) -> DataFrame:
    """Number the rows of each shard block by block, so that no task has to sort a whole shard."""
    df = df.withColumn("block", F.pmod(F.xxhash64("doc_id", "group"), F.lit(n_blocks)))
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("block"))
    blocks = df.groupBy("shard", "block").count()
    blocks = blocks.withColumn("first_slot", running_count - F.col("count"))
    block_window = Window.partitionBy("shard", "block").orderBy(
        F.xxhash64("doc_id"), "group"
    )
    numbered = df.withColumn("place", F.row_number().over(block_window) - 1)
    slot = F.col("first_slot") + F.col("place")
    return numbered.join(blocks, ["shard", "block"]).withColumn("slot", slot)


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in MEASURES]
