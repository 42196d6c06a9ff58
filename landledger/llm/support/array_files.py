"""Arrow IPC files of named NumPy arrays, written by one task and memory-mapped by all workers."""

import os
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from xxhash import xxh3_128_hexdigest

from landledger.llm.support.arrays import lengths_to_offsets, to_list_array


def write_arrays(uri: str, **arrays: np.ndarray) -> None:
    """Write flat numeric arrays to a file. The write is atomic, even if a task runs twice."""
    batch = pa.record_batch(
        {
            name: to_list_array(a, lengths_to_offsets([len(a)]))
            for name, a in arrays.items()
        }
    )
    filesystem, path = fs.FileSystem.from_uri(uri)
    tmp_path = f"{path}.{uuid4().hex}.tmp"
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(tmp_path) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(tmp_path, path)


def mmap_arrays(uri: str, cache_locally: bool = True) -> dict[str, np.ndarray]:
    """Memory-map a file's arrays (zero-copy). Raises ``FileNotFoundError`` if it does not exist.

    Mapping a file on a remote filesystem requires a local copy. If ``cache_locally`` is false, such
    a file is read into memory instead.
    """
    filesystem, path = fs.FileSystem.from_uri(uri)
    use_mmap = cache_locally or isinstance(filesystem, fs.LocalFileSystem)
    file = (
        pa.memory_map(ensure_local_path(filesystem, path))
        if use_mmap
        else filesystem.open_input_file(path)
    )
    with file:
        batch = pa.ipc.open_file(file).get_batch(0)
        return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def ensure_local_path(filesystem: fs.FileSystem, path: str) -> str:
    """Return a local path, copying a remote file to the executor's SparkFiles directory if needed.

    The copy is only a cache: the workers of an executor share it, and a new executor makes its own.
    """
    if isinstance(filesystem, fs.LocalFileSystem):
        return path
    cache_path = Path(
        SparkFiles.getRootDirectory(), f"{xxh3_128_hexdigest(path.encode())}.arrow"
    )
    if not cache_path.exists():
        tmp_path = f"{cache_path}.{uuid4().hex}.tmp"
        fs.copy_files(path, tmp_path, source_filesystem=filesystem)
        os.replace(tmp_path, cache_path)
    return str(cache_path)
