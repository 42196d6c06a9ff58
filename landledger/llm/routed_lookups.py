"""Distributed key lookups for hash arrays that are too large to memory-map on every worker.

Keys are shuffled to the arrays instead. Each corpus chunk groups its distinct keys into one block
per *span* of adjacent files, sends each block to the task that maps that span, and receives
response blocks. A hot key is thus requested only once per chunk, and a task holds one span at a
time.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.recfunctions import structured_to_unstructured
from pyspark.sql import DataFrame

from landledger.llm.hash_arrays import HashArrays, SearchFn
from landledger.llm.support.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    run_offsets,
)

MAX_SPAN_FILES = 64

REQUEST_SCHEMA = "chunk long, call long, table long, span long, block binary"
RESPONSE_SCHEMA = "chunk long, call long, span long, layout string, block binary"


def map_chunks(
    chunks: DataFrame,
    func: Callable[[dict, SearchFn], pa.Table],
    schema: str,
    tables: Sequence[HashArrays],
    search: SearchFn,
) -> DataFrame:
    """Apply ``func(row, search)`` to each row. Rows must have a unique ``chunk`` value.

    ``func`` runs twice: once to record its lookup keys, and again with the lookup results. Its keys
    must therefore not depend on those results, and ``chunks`` should be materialized.
    """
    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    table_ids = {table.uri: table_id for table_id, table in enumerate(tables)}

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            requests, call_ids = [], count()

            def record_lookup(table: HashArrays, keys: np.ndarray) -> np.ndarray:
                metadata = {
                    "chunk": row["chunk"],
                    "call": next(call_ids),
                    "table": table_ids[table.uri],
                }
                requests.append(_build_requests(table, keys, n_partitions, metadata))
                return np.zeros((len(search(table, keys[:0])), len(keys)), np.int64)

            func(row, record_lookup)
            yield from requests

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            span_offsets = run_offsets(
                batch["table"].to_numpy(), batch["span"].to_numpy()
            )
            for start, stop in pairwise(span_offsets.tolist()):
                with tables[batch["table"][start].as_py()].briefly_mapped() as table:
                    yield _build_responses(table, search, batch[start:stop])

    def apply_responses(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        sorted_responses = sorted(responses.to_pylist(), key=itemgetter("call", "span"))
        results = (
            _concat_responses(blocks)
            for _, blocks in groupby(sorted_responses, itemgetter("call"))
        )
        return func(chunk.to_pylist()[0], lambda table, keys: next(results))

    requests = chunks.mapInArrow(emit_requests, REQUEST_SCHEMA).repartition(
        n_partitions, "table", "span"
    )
    responses = requests.sortWithinPartitions("table", "span").mapInArrow(
        serve_requests, RESPONSE_SCHEMA
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(apply_responses, schema)
    )


def _build_requests(
    table: HashArrays,
    sorted_keys: np.ndarray,
    n_partitions: int,
    metadata: dict[str, int],
) -> pa.RecordBatch:
    files_per_span = np.clip(2**table.bucket_bits // n_partitions, 1, MAX_SPAN_FILES)
    spans = table.bucket_of(sorted_keys) // files_per_span
    offsets = run_offsets(spans)
    columns = {
        name: np.full(len(offsets) - 1, value) for name, value in metadata.items()
    }
    blocks = {
        "span": spans[offsets[:-1]],
        "block": to_binary_array(sorted_keys, offsets),
    }
    return pa.record_batch(columns | blocks)


def _build_responses(
    table: HashArrays, search: SearchFn, requests: pa.RecordBatch
) -> pa.RecordBatch:
    """Look up the requested keys. Most counts are small, so columns use the narrowest dtype."""
    data, offsets = get_bytes_and_offsets(requests["block"])
    results = table.look_up(data.view(np.uint64), search)
    layout = ",".join(np.min_scalar_type(column.max()).str for column in results) + ","
    blocks = to_binary_array(np.rec.fromarrays(results, np.dtype(layout)), offsets // 8)
    responses = requests.select(["chunk", "call", "span"])
    responses = responses.append_column("layout", pa.repeat(layout, len(blocks)))
    return responses.append_column("block", blocks)


def _concat_responses(responses: Iterator[dict]) -> np.ndarray:
    records = (np.frombuffer(row["block"], row["layout"]) for row in responses)
    return np.concatenate(
        [structured_to_unstructured(block, np.int64) for block in records]
    ).T
