"""Scan newly written hash arrays to build their file manifests and summary statistics."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from landledger.llm.hash_arrays import HashArrays

RARE_COUNTS = {"n1": 1, "n2": 2, "n3": 3, "n4": 4}
SUM_COLUMNS = ("n_bytes", "total", *RARE_COUNTS)

# Number of bits in a bitmap produced by Spark's bitmap_construct_agg.
BUCKETS_PER_PAGE = 32_768


@dataclass(frozen=True)
class TableStats:
    """A table's manifest, size in bytes, and statistics for its first count column.

    ``total`` is the column's sum, and ``n_rare`` holds the frequency of each count from 1 to 4.
    """

    manifest: bytes
    n_bytes: int
    total: int
    n_rare: Sequence[int]


def collect_table_stats(
    spark: SparkSession, tables: Sequence[HashArrays]
) -> dict[str, TableStats]:
    """Return table statistics by directory name. The driver collects only one bit per file."""
    tables_by_name = {table.uri.rpartition("/")[2]: table for table in tables}

    def scan_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, (name, table) in product(
                batch["id"].to_pylist(), tables_by_name.items()
            ):
                if stats := _compute_file_stats(table, bucket):
                    yield pa.RecordBatch.from_pylist(
                        [{"name": name, "bucket": bucket, **stats}]
                    )

    schema = ", ".join(
        ["name string, bucket long", *(f"{name} long" for name in SUM_COLUMNS)]
    )
    file_stats = spark.range(
        max(2**table.bucket_bits for table in tables)
    ).mapInArrow(scan_buckets, schema)
    bitmap = F.bitmap_construct_agg(F.col("bucket") % BUCKETS_PER_PAGE).alias("present")
    pages = file_stats.groupBy(
        "name", F.floor(F.col("bucket") / BUCKETS_PER_PAGE).alias("page")
    )
    pages = pages.agg(
        bitmap, *[F.sum(name).alias(name) for name in SUM_COLUMNS]
    ).collect()
    return {
        name: _merge_page_stats([page for page in pages if page.name == name])
        for name in tables_by_name
    }


def _compute_file_stats(table: HashArrays, bucket: int) -> dict[str, int]:
    with table.briefly_mapped():
        try:
            n_bytes = sum(array.nbytes for array in table.read(bucket).values())
        except FileNotFoundError:
            return {}
        counts = table.counts_in(bucket, slice(None))[:, 0]
    n_rare = {
        name: np.count_nonzero(counts == count) for name, count in RARE_COUNTS.items()
    }
    return {"n_bytes": n_bytes, "total": counts.sum(), **n_rare}


def _merge_page_stats(pages: Sequence[Row]) -> TableStats:
    bitmaps = {page.page: page.present for page in pages}
    empty_bitmap = bytes(BUCKETS_PER_PAGE // 8)
    ordered_bitmaps = (
        bitmaps.get(page_id, empty_bitmap)
        for page_id in range(max(bitmaps, default=0) + 1)
    )
    n_bytes, total, *n_rare = (
        sum(page[name] for page in pages) for name in SUM_COLUMNS
    )
    return TableStats(b"".join(ordered_bitmaps).rstrip(b"\0"), n_bytes, total, n_rare)
