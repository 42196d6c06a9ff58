"""Distributed listing and reading of directory trees with many small files.

Spark's built-in file sources hold the entire listing in one process and skip files that are empty
or whose name starts with ``_`` or a dot. A run archive can be too large for one process to list,
and empty exports must be reported in the quarantine, so executors traverse the tree instead.
"""

import os
from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landledger.storage.locations import Location
from landledger.storage.scratch import checkpoint

ENTRY_SCHEMA = "path string, is_folder boolean, size_bytes bigint, modified_us bigint"

FOLDERS_PER_TASK = 1000
BYTES_PER_TASK = 64 * 1024 * 1024
TEXT_BATCH_BYTES = 32 * 1024 * 1024

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 16 * 1024


def list_files(root: Location) -> DataFrame:
    """List files recursively, with root-relative ``path``, ``size_bytes`` and ``written_at``.

    Folders are repartitioned at each level so no task traverses an entire subtree. The listing is
    checkpointed, so all steps of a job see the same files even while new ones arrive.
    """
    if not root.exists():
        raise FileNotFoundError(root.path)
    list_batches = partial(_list_folder_batches, root.arrow_uri())
    folders_df = root.spark.sql(
        "SELECT '' path, true is_folder, 0L size_bytes, 0L modified_us"
    )
    level_dfs = []
    while n_folders := folders_df.count():
        partitioned_df = _repartition_for_tasks(
            folders_df, n_folders / FOLDERS_PER_TASK, "path"
        )
        level_dfs.append(
            checkpoint(partitioned_df.mapInArrow(list_batches, ENTRY_SCHEMA))
        )
        folders_df = level_dfs[-1].where("is_folder")
    files_df = reduce(DataFrame.union, level_dfs).where(~F.col("is_folder"))
    return files_df.select(
        "path", "size_bytes", F.timestamp_micros("modified_us").alias("written_at")
    )


def with_text(files: DataFrame, root: Location, path: Column) -> DataFrame:
    """Read each root-relative ``path`` into ``file_text``, sizing partitions by ``size_bytes``.

    The text is null if the path is null or the file is missing or not valid UTF-8. Any other read
    error fails the task so that Spark retries it.
    """
    partitioned_df = repartition_by_size(files.withColumn("_path", path), "_path")
    schema = StructType([*files.schema, StructField("file_text", StringType())])
    return partitioned_df.mapInArrow(
        partial(_read_text_batches, root.arrow_uri()), schema
    )


def repartition_by_size(files: DataFrame, key: str) -> DataFrame:
    """Repartition a file listing by ``key``, deriving the partition count from ``size_bytes``."""
    total_cost_bytes = (
        files.agg(F.sum(F.col("size_bytes") + OPEN_COST_BYTES)).first()[0] or 0
    )
    return _repartition_for_tasks(files, total_cost_bytes / BYTES_PER_TASK, key)


def _repartition_for_tasks(rows: DataFrame, n_tasks: float, key: str) -> DataFrame:
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(ceil(n_tasks), parallelism), key)


def _list_folder_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(uri)
    prefix = f"{root.rstrip('/')}/"
    for batch in batches:
        for folder in batch["path"].to_pylist():
            entries = _list_entries(file_system, prefix + folder)
            columns = [
                [entry.path[len(prefix) :] for entry in entries],
                [entry.type == fs.FileType.Directory for entry in entries],
                [entry.size or 0 for entry in entries],
                [(entry.mtime_ns or 0) // 1000 for entry in entries],
            ]
            yield pa.record_batch(columns, schema=batch.schema)


def _list_entries(file_system: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    if isinstance(file_system, fs.LocalFileSystem):
        # FileSelector would silently skip broken symlinks.
        return file_system.get_file_info([entry.path for entry in os.scandir(folder)])
    return file_system.get_file_info(fs.FileSelector(folder))


def _read_text_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        metadata = batch.drop_columns(["_path"])
        texts = []
        buffered_size = 0
        for end, path in enumerate(batch["_path"].to_pylist(), start=1):
            texts.append(
                None if path is None else _text_of(file_system, f"{root}/{path}")
            )
            buffered_size += len(texts[-1] or "")
            if buffered_size >= TEXT_BATCH_BYTES or end == len(batch):
                output_batch = metadata.slice(end - len(texts), len(texts))
                yield output_batch.append_column(
                    "file_text", pa.array(texts, pa.string())
                )
                texts = []
                buffered_size = 0


def _text_of(file_system: fs.FileSystem, path: str) -> str | None:
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read().decode()
    except (FileNotFoundError, UnicodeDecodeError):
        return None
