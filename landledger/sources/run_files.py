"""Load scenario run files from a table or from per-run directory trees."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.operators.joins import broadcast_if_small
from landledger.sources import folders
from landledger.sources.families import FAMILIES, select_family_files
from landledger.sources.tables import Tables
from landledger.storage.locations import Location


class RunFiles:
    """A listing of run files whose contents are read on demand.

    ``listing`` has ``file_id``, ``run_id``, ``file_path`` (relative to the run's root),
    ``written_at`` and ``size_bytes``. Without a ``root``, it must also include ``file_text``.
    """

    def __init__(self, listing: DataFrame, root: Location | None = None) -> None:
        self.listing = listing
        self._root = root

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "RunFiles":
        """Load the ``run_files`` table if it exists; otherwise treat each subfolder as a run."""
        reader = Tables(spark, data_dir)
        if reader.has("run_files"):
            return cls(reader.read("run_files"))
        return cls(list_subfolder_files(reader.folder, "run_id"), reader.folder)

    def where(self, condition: Column) -> "RunFiles":
        return RunFiles(self.listing.where(condition), self._root)

    def read(
        self, families: Iterable[str] = FAMILIES, runs: DataFrame | None = None
    ) -> DataFrame:
        """Return files in the given families with their ``file_text``, optionally filtered by run.

        When reading from a directory tree, only matching files are opened.
        """
        files_df = select_family_files(self.listing, families)
        if runs is not None:
            files_df = files_df.join(
                broadcast_if_small(runs.select("run_id")), "run_id", "left_semi"
            )
        if self._root is None:
            return files_df
        return folders.with_text(
            files_df, self._root, F.concat_ws("/", "folder", "file_path")
        )


def list_subfolder_files(root: Location, id_column: str) -> DataFrame:
    """List the files in each subfolder of ``root``, with the subfolder's name as ``folder``.

    The ID is parsed from names like ``17`` or ``<id_column>=17``; any other name is hashed.
    IDs depend only on names, so they are stable across listings.
    """
    path = F.col("path")
    folder = F.substring_index(path, "/", 1)
    parsed_id = F.regexp_extract(
        folder, rf"\A(?:{id_column}=)?(0|-?[1-9]\d*)\z", 1
    ).try_cast("long")
    return (
        folders.list_files(root)
        .where(path.contains("/"))
        .select(
            F.xxhash64(path).alias("file_id"),
            F.coalesce(parsed_id, F.xxhash64(folder)).alias(id_column),
            F.substr(path, F.length(folder) + 2).alias("file_path"),
            "written_at",
            "size_bytes",
            folder.alias("folder"),
        )
    )
