"""Helpers for shuffling NumPy records in blocks and cleaning up shuffle files early.

Some operators shuffle a few bytes for nearly every word of a corpus. One row per record would cost
several times the payload size, so each task sends one binary block per *bucket* instead.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.support.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    run_offsets,
)
from landledger.llm.support.corpus import iter_text_chunks
from landledger.storage.scratch import checkpoint

BLOCK_SCHEMA = "bucket long, block binary"
COUNTER_SLICES = 256
COUNTER_FAN_IN = 128


def bucket_count(spark: SparkSession, amount: float, per_bucket: int) -> int:
    """Return a bucket count that bounds bucket size and is at least the shuffle partition count."""
    return max(
        ceil(amount / per_bucket), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def to_blocks(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``BLOCK_SCHEMA`` row per non-empty bucket, preserving their order."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    offsets = run_offsets(buckets)
    blocks = to_binary_array(records.take(order), offsets)
    return pa.record_batch({"bucket": buckets[offsets[:-1]], "block": blocks})


def map_buckets(
    blocks: DataFrame,
    record: np.dtype,
    function: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group ``BLOCK_SCHEMA`` rows by bucket and call ``function(bucket, records)`` per group."""

    def apply_to_bucket(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        data = np.concatenate(
            [get_bytes_and_offsets(chunk)[0] for chunk in table["block"].chunks]
        )
        return pa.Table.from_batches([function(key[0].as_py(), data.view(record))])

    return blocks.groupBy("bucket").applyInArrow(apply_to_bucket, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that rows with the same numeric key are in the same batch."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(combined[key].to_numpy())[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def count_over_corpus(
    docs: DataFrame, size: int, update: Callable[[np.ndarray, pa.Array], None]
) -> np.ndarray:
    """Aggregate a fixed-size array of counters over all texts.

    ``update(counters, texts)`` updates the task-local counters in place. They are summed slice by
    slice with a tree reduction, so neither task memory nor the amount of data collected to the
    driver depends on the number of tasks.
    """
    offsets = np.linspace(0, size, min(size, COUNTER_SLICES) + 1).astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int32)
        for chunk in iter_text_chunks(batches):
            update(counters, chunk["text"])
        if counters.any():
            blocks = to_binary_array(counters, offsets)
            base_bucket = TaskContext.get().partitionId() * COUNTER_SLICES
            yield pa.record_batch(
                {"bucket": base_bucket + np.arange(len(blocks)), "block": blocks}
            )

    blocks = _tree_reduce_level(
        docs.select("text").mapInArrow(count_partition, BLOCK_SCHEMA),
        np.int32,
        np.diff(offsets),
    )
    while not blocks.where(F.col("bucket") >= COUNTER_SLICES).isEmpty():
        blocks = _tree_reduce_level(blocks, np.int64, np.diff(offsets))
    totals = np.zeros(size, np.int64)
    for bucket, block in blocks.collect():
        totals[offsets[bucket] : offsets[bucket + 1]] = np.frombuffer(block, np.int64)
    return totals


def _tree_reduce_level(
    blocks: DataFrame, dtype: type, slice_lengths: np.ndarray
) -> DataFrame:
    """Sum each group of ``COUNTER_FAN_IN`` counter arrays into one.

    Bucket ids are ``array_index * COUNTER_SLICES + slice_index``.
    """

    def sum_slices(bucket: int, slices: np.ndarray) -> pa.RecordBatch:
        slices = slices.reshape(-1, slice_lengths[bucket % COUNTER_SLICES])
        return pa.record_batch(
            {"bucket": [bucket], "block": [slices.sum(0, np.int64).tobytes()]}
        )

    parent = F.floor(F.col("bucket") / (COUNTER_SLICES * COUNTER_FAN_IN))
    merged = blocks.withColumn(
        "bucket", parent * COUNTER_SLICES + F.col("bucket") % COUNTER_SLICES
    )
    return checkpoint_and_clean_shuffles(
        map_buckets(merged, np.dtype(dtype), sum_slices, BLOCK_SCHEMA)
    )


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and remove the shuffle files used to compute it.

    They would otherwise fill the executors' disks until the next garbage collection.
    """
    checkpointed = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed
