"""Checksums for groups of ids that are too large to collect into a single row."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from landledger.llm.support.arrays import to_list_array, run_offsets

GROUPS_PER_BATCH = 10_000


def hash_id_lists(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Return the hex ``sha256`` of each binary key's comma-separated ids, in ascending order.

    The ids are range-partitioned, sorted and serialized, so a large group is spread across tasks.
    Only the hashing is sequential, and it streams the serialized chunks one at a time. Keys and
    ids must be non-null, and ids must be unique within a group.
    """
    ids = df.select(key_col, id_col).toDF("key", "id")
    sorted_ids = ids.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    chunks = sorted_ids.mapInArrow(
        _serialize_ids, "key binary, first long, text string"
    )
    chunks = chunks.repartition("key").sortWithinPartitions("key", "first")
    return chunks.mapInArrow(_hash_serialized_ids, "key binary, sha256 string").toDF(
        key_col, "sha256"
    )


def _serialize_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        offsets = run_offsets(batch["key"].dictionary_encode().indices.to_numpy())
        texts = pc.binary_join(
            to_list_array(batch["id"].cast(pa.string()), offsets), ","
        )
        keys, first_ids = batch.take(offsets[:-1]).columns
        yield pa.record_batch(
            {"key": keys, "first": first_ids.cast(pa.int64()), "text": texts}
        )


def _hash_serialized_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[dict]) -> str:
        hasher = sha256(next(chunks)["text"].encode())
        for chunk in chunks:
            hasher.update(f",{chunk['text']}".encode())
        return hasher.hexdigest()

    groups = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("key")
    )
    digests = ({"key": key, "sha256": hash_chunks(chunks)} for key, chunks in groups)
    while rows := list(islice(digests, GROUPS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)
