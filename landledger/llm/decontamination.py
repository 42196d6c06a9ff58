"""Detect and drop documents that contain exact or fuzzy matches of benchmark items.

Executors index the benchmark in blocks of bounded size and write them to shared storage. Workers
memory-map the blocks and search each corpus partition in place, so no document text is shuffled.
Each task maps a bounded number of blocks; larger benchmarks require additional corpus scans. See
``qgram_search`` for the matching algorithm.

Benchmarks also include answers such as "A", "Yes" and "42", which most documents contain by chance.
These *short* items are matched and reported like any other, but by default do not count as
contamination.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.llm.qgram_search import FoldedTexts, MatchingConfig, PassageIndex
from landledger.llm.support.array_files import mmap_arrays, write_arrays
from landledger.llm.support.corpus import (
    DOCUMENT_KEY,
    join_results,
    select_keyed_texts,
    iter_text_chunks,
)
from landledger.operators.joins import broadcast_if_small
from landledger.storage.locations import Location
from landledger.storage.scratch import new_scratch_path

LEAKS_SCHEMA = "doc_id long, text_hash int, item_id long, is_short boolean, edits int, start int, stop int"
DEFAULT_MATCHING = MatchingConfig()
BLOCK_CHARS = 1_000_000
SEARCH_CHUNK_BYTES = 2**19

# A full index block uses about 60 MB.
BLOCKS_PER_SCAN = 32


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = DEFAULT_MATCHING,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one ``LEAKS_SCHEMA`` row per matching pair of ``docs`` row and benchmark item.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Matching is case-insensitive and
    normalises whitespace. ``edits`` is the edit distance of the best matching passage, which spans
    code points ``[start, stop)`` of the document. Null and empty texts on either side never match.
    Duplicate rows and rows with a null id are searched like any other. Items that ``config``
    classifies as short (``is_short``) match wherever they occur as whole words.
    """
    index_files = _index_benchmark(benchmark, config, block_chars)

    def search_partition(
        scan_files: list[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = [_load_index_block(file, config) for file in scan_files]
        column_names = [*DOCUMENT_KEY, "item_id", "is_short", "edits", "start", "stop"]
        for chunk in iter_text_chunks(batches, SEARCH_CHUNK_BYTES):
            keys = chunk.select(DOCUMENT_KEY)
            normalised = FoldedTexts.of(chunk["text"], config.q)
            for item_ids, index in blocks:
                doc_idx, item_idx, *match_columns = (
                    index.search(normalised).astype(np.int32).T
                )
                item_columns = item_ids.take(item_idx), index.is_short[item_idx]
                yield pa.record_batch(
                    [*keys.take(doc_idx).columns, *item_columns, *match_columns],
                    column_names,
                )

    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    n_scans = max(ceil(len(index_files) / BLOCKS_PER_SCAN), 1)
    scans = [
        texts.mapInArrow(
            partial(search_partition, index_files[i::n_scans]), LEAKS_SCHEMA
        )
        for i in range(n_scans)
    ]
    return reduce(DataFrame.union, scans)


def count_by_item(leaks: DataFrame) -> DataFrame:
    """Count matching document rows per item, to distinguish leaked items from common phrases."""
    return leaks.groupBy("item_id", "is_short").agg(F.count("*").alias("n_documents"))


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = DEFAULT_MATCHING,
    short_items_count: bool = False,
) -> DataFrame:
    """Add a ``leaks`` array and a ``contaminated`` flag to each document.

    Leaks are sorted by edit distance, with short items last. Short items set the flag only if
    ``short_items_count`` is true.
    """
    leak_struct = F.struct("is_short", "edits", "item_id", "start", "stop")
    leaks_by_doc = find_leaks(docs, benchmark, config).groupBy(*DOCUMENT_KEY)
    marked = join_results(
        docs, leaks_by_doc.agg(F.sort_array(F.collect_set(leak_struct)).alias("leaks"))
    )
    is_contaminated = F.exists(
        "leaks",
        lambda leak: _counts_as_contamination(leak["is_short"], short_items_count),
    )
    marked = marked.withColumn("leaks", F.coalesce("leaks", F.array()))
    return marked.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = DEFAULT_MATCHING,
    short_items_count: bool = False,
) -> DataFrame:
    """Drop contaminated documents and return the remaining rows unchanged."""
    leaks = find_leaks(docs, benchmark, config)
    contaminated_keys = leaks.where(
        _counts_as_contamination(F.col("is_short"), short_items_count)
    ).select(*DOCUMENT_KEY)
    return join_results(
        docs, broadcast_if_small(contaminated_keys.distinct()), "left_anti"
    )


def _counts_as_contamination(is_short: Column, short_items_count: bool) -> Column:
    return ~is_short | F.lit(short_items_count)


def _index_benchmark(
    benchmark: DataFrame, config: MatchingConfig, block_chars: int
) -> list[str]:
    """Hash-partition distinct items into blocks of about ``block_chars`` characters.

    Write one index file per block and return the file URIs.
    """
    spark = benchmark.sparkSession
    index_uri = Location(spark, new_scratch_path(spark, "benchmark-index")).arrow_uri()
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items = items.where(F.length("text") > 0).distinct()
    n_blocks = ceil((items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars)

    def write_index_block(block: pa.Table) -> pa.Table:
        file = f"{index_uri}/{block['block'][0].as_py():08d}.arrow"
        write_arrays(
            file,
            item_ids=block["item_id"].fill_null(0).to_numpy(),
            lacks_id=block["item_id"].is_null().to_numpy().view(np.uint8),
            **PassageIndex.of(block["text"].combine_chunks(), config).arrays(),
        )
        return pa.table({"file": [file]})

    blocks = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    )
    index_files = blocks.groupBy("block").applyInArrow(write_index_block, "file string")
    return [row.file for row in index_files.collect()]


def _load_index_block(
    file: str, config: MatchingConfig
) -> tuple[pa.Array, PassageIndex]:
    """Memory-map an index block and return its item ids and passage index."""
    arrays = mmap_arrays(file)
    item_ids = pa.array(arrays.pop("item_ids"), mask=arrays.pop("lacks_id").view(bool))
    return item_ids, PassageIndex(config, **arrays)
