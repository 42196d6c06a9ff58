"""Intermediate data, kept in the shared folder that the cluster names in spark.checkpoint.dir."""

import atexit
import logging
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from landledger.storage.locations import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TEMPORARY_PREFIX = "landledger-temporary-"

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = _get_temporary_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Logs a warning if the directory is temporary."""
    path = f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"
    if f"/{TEMPORARY_PREFIX}" in path:
        message = (
            "%s is deleted when this program ends; name an output or set %s to keep it"
        )
        log.warning(message, path, CHECKPOINT_SETTING)
    return path


@contextmanager
def staged(frame: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Stage a DataFrame as Parquet in a temporary directory for the duration of the block."""
    spark = frame.sparkSession
    with Location(spark, get_shared_folder(spark)).temporary_subfolder() as staging_dir:
        yield store(frame, (staging_dir / "rows").path, *partition_by)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage. The checkpoint survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and return the stored copy."""
    frame.write.partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _get_temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix=TEMPORARY_PREFIX)
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
