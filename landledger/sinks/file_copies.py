"""Byte-for-byte copies and checksums of files of any type and size, run on the executors.

Only paths pass through Spark. Tasks stream the bytes between file systems, so a file is never
decoded, shuffled or held in memory.
"""

import errno
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from landledger.sinks.text_files import write_file
from landledger.sources.folders import repartition_by_size
from landledger.storage.locations import Location
from landledger.storage.scratch import store

CHECKSUM_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "reason": pa.string(),
    }
)
CHECKSUM_DDL = "path string, size_bytes bigint, sha256 string, reason string"
ERRNO_REASONS = {
    errno.ENOENT: "missing",
    errno.EACCES: "forbidden",
    errno.ELOOP: "link_loop",
}
BLOCK_BYTES = 4 * 1024 * 1024


def compute_checksums(files: DataFrame, root: Location) -> DataFrame:
    """Compute the actual ``size_bytes`` and hex ``sha256`` of each ``path`` under ``root``.

    Unreadable files get a ``reason`` instead. Input sizes are used only to balance partitions.
    """
    partitioned = repartition_by_size(files.select("path", "size_bytes"), "path")
    return partitioned.mapInArrow(
        partial(_checksum_partition, root.arrow_uri()), CHECKSUM_DDL
    )


def copy_files(
    manifest: DataFrame, source: Location, target: Location, index_path: str
) -> DataFrame:
    """Copy each ``source_path`` to its ``path`` and write the manifest to ``index_path``.

    Each copy is committed atomically, and only if it matches the expected ``sha256``. Tasks are
    idempotent, and a concurrently modified file fails the job instead of yielding two versions.
    """
    copy_partition = partial(_copy_partition, source.arrow_uri(), target.arrow_uri())
    return store(
        repartition_by_size(manifest, "path").mapInArrow(
            copy_partition, manifest.schema
        ),
        index_path,
    )


def _checksum_partition(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        paths = batch["path"].to_pylist()
        rows = [
            {"path": path, **_checksum_file(file_system, f"{root}/{path}")}
            for path in paths
        ]
        yield pa.RecordBatch.from_pylist(rows, CHECKSUM_SCHEMA)


def _checksum_file(file_system: fs.FileSystem, path: str) -> dict[str, int | str]:
    digest, size = sha256(), 0
    try:
        # Opening a pipe or a device could block forever.
        if file_system.get_file_info(path).type == fs.FileType.Unknown:
            return {"reason": "not_a_file"}
        for block in _blocks(file_system, path):
            digest.update(block)
            size += len(block)
    except OSError as error:
        return {"reason": ERRNO_REASONS.get(error.errno, "unreadable")}
    return {"size_bytes": size, "sha256": digest.hexdigest()}


def _copy_partition(
    source_uri: str, target_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    source_fs, source_root = fs.FileSystem.from_uri(source_uri)
    target_fs, target_root = fs.FileSystem.from_uri(target_uri)
    for batch in batches:
        for row in batch.to_pylist():
            blocks = _read_verified_blocks(
                source_fs, f"{source_root}/{row['source_path']}", row["sha256"]
            )
            write_file(target_fs, target_root, row["path"], blocks)
        yield batch


def _read_verified_blocks(
    file_system: fs.FileSystem, path: str, expected_sha256: str
) -> Iterator[bytes]:
    digest = sha256()
    for block in _blocks(file_system, path):
        digest.update(block)
        yield block
    if digest.hexdigest() != expected_sha256:
        raise OSError(f"{path} has changed since its checksum was taken")


def _blocks(file_system: fs.FileSystem, path: str) -> Iterator[bytes]:
    with file_system.open_input_stream(path, compression=None) as stream:
        yield from iter(partial(stream.read, BLOCK_BYTES), b"")
