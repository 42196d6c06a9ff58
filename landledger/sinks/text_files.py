"""Write text files with exact names from the executors.

Chart pages look up their data by file name, but Spark's built-in writers only produce ``part-*``
files. Documents are represented as fragments: rows with a ``path``, a ``place`` (a numeric array
used as the sort key within a file) and a ``text``. Spark shuffles and sorts the fragments, and
tasks stream them to storage, so no document is ever held in memory.
"""

import posixpath
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.storage.locations import Location

INDEX = "index"
INDEX_SCHEMA = "path string, size_bytes bigint"
INDEX_BATCH_ROWS = 10_000


def fragment(text: Column, *sort_keys: Column | int) -> Column:
    """Build a struct of ``place`` (the sort key) and ``text``. Null text omits the fragment."""
    key_array = F.array(*[F.lit(key).cast("long") for key in sort_keys])
    return F.struct(key_array.alias("place"), text.alias("text"))


def to_fragments(df: DataFrame, *pieces: Column) -> DataFrame:
    """Explode each row into the given :func:`fragment` structs, keeping its ``path``."""
    return df.select("path", F.inline(F.array(*pieces))).where(
        F.col("text").isNotNull()
    )


def repartition_by_path(df: DataFrame) -> DataFrame:
    """Repartition by ``path``. Renderers that call this first avoid a second shuffle on write.

    Cost depends on file count rather than data size, so the partitions must not be coalesced.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), "path"
    )


def write_files(
    pieces: DataFrame,
    folder: str,
    index_folder: str | None = None,
    rename: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write fragments as files under ``folder``, plus a new index (also there by default).

    Each file is written atomically, so retried or speculative tasks are safe.

    ``rename`` may map each file to a new, unique ``path``. It is applied after sorting, so
    fragments that are already partitioned by path do not need another shuffle.
    """
    ordered = repartition_by_path(pieces).sortWithinPartitions("path", "place")
    ordered = rename(ordered) if rename else ordered
    write = partial(_write_partition, Location(pieces.sparkSession, folder).arrow_uri())
    index = ordered.select("path", "text").mapInArrow(write, INDEX_SCHEMA)
    index.write.parquet(index_folder or f"{folder}/{INDEX}")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's ``path`` and ``size_bytes`` from the index, avoiding a directory listing."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/{INDEX}")


def _write_partition(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    write = partial(write_file, *fs.FileSystem.from_uri(uri))
    index_rows = (
        {"path": path, "size_bytes": write(path, map(itemgetter(1), chunks))}
        for path, chunks in groupby(_iter_file_chunks(batches), itemgetter(0))
    )
    while rows := list(islice(index_rows, INDEX_BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows)


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield ``(path, text)`` for each path in each batch, concatenating the text in Arrow."""
    for batch in batches:
        paths = pc.run_end_encode(batch["path"])
        grouped = pa.ListArray.from_arrays(
            [0, *paths.run_ends.to_pylist()], batch["text"]
        )
        texts = pc.binary_join(grouped, pa.scalar("", batch["text"].type))
        yield from zip(
            paths.values.to_pylist(), (text.as_buffer() for text in texts), strict=True
        )


def write_file(
    file_system: fs.FileSystem,
    root: str,
    path: str,
    chunks: Iterator[pa.Buffer | bytes],
) -> int:
    """Write a file atomically and return its size in bytes. Must run inside a Spark task."""
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"Not a plain relative path: {path!r}")
    target = f"{root}/{path}"
    parent = posixpath.dirname(target)
    temp_path = f"{parent}/.attempt-{TaskContext.get().taskAttemptId()}"
    file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        size = sum(stream.write(chunk) for chunk in chunks)
    file_system.move(temp_path, target)
    return size
