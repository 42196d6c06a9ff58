"""Deduplication for at-least-once feeds. Duplicates are identified by their position in a file."""

from collections.abc import Sequence
from itertools import accumulate
from math import prod
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.operators import sizing
from landledger.storage.locations import Location

LINE_KEY = ("file_id", "row_no")
CELL_KEY = (*LINE_KEY, "col_no")

# Feeds up to this size fit in a single task, so counting their rows is not worth the cost.
SMALL_FEED_BYTES = 4 * 1024 * 1024

# Matrices are repartitioned in square blocks of this many rows and columns.
BLOCK_SIDE = 64


def deduplicate(
    rows: DataFrame, *columns: str, feed: DataFrame | None = None
) -> DataFrame:
    """Select the deduplication key and the given columns, and remove duplicate rows.

    Duplicates match on every column, so ``distinct`` over the required columns is enough. It uses
    a hash aggregate, whereas ``dropDuplicates`` would need a sort. A plain ``distinct`` holds all
    of a task's input in memory, so large feeds are first repartitioned into tasks of bounded size.
    Partitioning by block colocates the rows of a small file and distributes those of a large one.

    If ``rows`` comes from a join, pass its source as ``feed``, which is cheaper to count.
    """
    dedup_key = _dedup_key(rows)
    selected = rows.select(*dedup_key, *columns)
    feed = rows if feed is None else feed
    if rows.isStreaming or _is_small(feed):
        return selected.distinct()

    n_rows, skewed_file_ids = _profile_feed(feed)
    if skewed_file_ids:
        is_skewed = F.col("file_id").isin(skewed_file_ids).eqNullSafe(True)
        selected = selected.where(~is_skewed).union(
            selected.where(is_skewed).distinct()
        )
    block_hash = F.xxhash64(
        "file_id", *[F.floor(F.col(name) / BLOCK_SIDE) for name in dedup_key[1:]]
    )
    n_tasks = sizing.estimate_task_count(rows.sparkSession, n_rows)
    partitioned = selected.withColumn("_block", block_hash).repartition(
        n_tasks, "_block"
    )
    return _distinct_within_partitions(partitioned).drop("_block")


def sum_deduplicated(rows: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Sum a measure per key, ignoring duplicates. The sum is null if all its values are null.

    Most cells are zero, and duplicate zeros do not affect the sum. Their deduplication key is set
    to null so that they collapse to one row per group before the shuffle.
    """
    is_nonzero = F.col(measure) != 0
    masked_key = [
        F.when(is_nonzero, F.col(name)).alias(f"_{name}") for name in _dedup_key(rows)
    ]
    deduplicated = rows.select(*keys, measure, *masked_key).distinct()
    return deduplicated.groupBy(*keys).agg(F.sum(measure).alias(measure))


def _distinct_within_partitions(partitioned: DataFrame) -> DataFrame:
    """Deduplicate rows already partitioned by ``_block``, using half the memory of ``distinct``.

    The partial and final aggregates would run in the same task, each with a hash table of all its
    rows. A window buffers them only once, in a sort. Adding zero normalizes -0.0 to 0.0, matching
    the behaviour of an aggregate.
    """
    data_columns = [name for name in partitioned.columns if name != "_block"]
    row_number = F.row_number().over(
        Window.partitionBy("_block", *data_columns).orderBy("_block")
    )
    deduplicated = (
        partitioned.withColumn("_copy_no", row_number)
        .where(F.col("_copy_no") == 1)
        .drop("_copy_no")
    )
    double_columns = [name for name, dtype in partitioned.dtypes if dtype == "double"]
    return deduplicated.withColumns(
        {name: F.col(name) + 0.0 for name in double_columns}
    )


def _is_small(feed: DataFrame) -> bool:
    files = feed.inputFiles()
    sizes = (Location(feed.sparkSession, unquote(uri)).size_bytes() for uri in files)
    return bool(files) and all(
        total_bytes <= SMALL_FEED_BYTES for total_bytes in accumulate(sizes)
    )


def _profile_feed(feed: DataFrame) -> tuple[int, list[int]]:
    """Return the row count and the IDs of skewed files, whose duplicates alone would fill a task.

    Duplicates of a row hash to the same partition, so these files are deduplicated before
    repartitioning.
    """
    n_positions = prod(F.max(name).cast("long") for name in _dedup_key(feed)[1:])
    file_stats = feed.groupBy("file_id").agg(
        F.count("*").alias("n_rows"), n_positions.alias("n_places")
    )
    is_skewed = F.col("n_rows") - F.col("n_places") > sizing.ROWS_PER_TASK
    skewed_file_ids = F.collect_list(F.when(is_skewed, F.col("file_id")))
    n_rows, file_ids = file_stats.agg(F.sum("n_rows"), skewed_file_ids).first()
    return n_rows or 0, file_ids


def _dedup_key(rows: DataFrame) -> Sequence[str]:
    return CELL_KEY if "col_no" in rows.columns else LINE_KEY
