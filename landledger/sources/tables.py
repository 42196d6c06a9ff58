"""Read input tables from a data folder, each stored as a ``NAME.parquet`` file or folder.

Tables published by a job to the subfolder ``NAME`` are also supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.numbers import finite
from landledger.sources.schemas import MEASURES, SCHEMAS
from landledger.storage.editions import Snapshot, SnapshotStore
from landledger.storage.keyed_table import KeyedTable
from landledger.storage.locations import Location

MAX_BROADCAST_BYTES = 1024 * 1024

# Subfolder that records the sequence number and runs of each feed load.
LOADS = "loads"


@dataclass(frozen=True)
class Lookups:
    """Lookup tables for land use attributes, emission source names and per-source gas weights."""

    land_uses: DataFrame
    ghg_sources: DataFrame
    gas_weights: DataFrame


class Tables:
    """Reads tables from a data folder, normalizing NaN and infinite measures to null."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = Location(spark, str(data_dir))

    def has(self, name: str) -> bool:
        return self._location(name).exists() or self._published(name) is not None

    def read(self, name: str) -> DataFrame:
        snapshot = self._published(name)
        if snapshot and "keys" in snapshot.notes:
            df = KeyedTable(self.spark, snapshot.root).read().drop("load_no")
        else:
            path = snapshot.folder if snapshot else self._location(name).path
            df = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        return _with_finite_measures(df, name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up newly added Parquet files."""
        stream_df = self._follow(SCHEMAS[name], [f"{name}.parquet"], files_per_batch)
        return _with_finite_measures(stream_df, name)

    def stream_feed(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the rows from all loads of a feed, each with its ``load_no``.

        Parquet files added directly to the feed are treated as load 0.
        """
        patterns = [f"{name}.parquet", f"{name}/*/loaded"]
        stream_df = self._follow(
            f"{SCHEMAS[name]}, load_no int", patterns, files_per_batch
        )
        return _with_finite_measures(stream_df.fillna(0, "load_no"), name)

    def stream_loads(self) -> DataFrame:
        """Stream the ``run_id`` and ``load_no`` of each run replaced by a completed load."""
        return self._follow("run_id bigint, load_no int", [f"{LOADS}/*/runs"], None)

    def lookup(self, name: str) -> DataFrame:
        """Read a lookup table with a broadcast hint if small. Larger tables use a shuffle join."""
        df = self.read(name)
        snapshot = self._published(name)
        location = (
            Location(self.spark, snapshot.folder) if snapshot else self._location(name)
        )
        return F.broadcast(df) if location.size_bytes() <= MAX_BROADCAST_BYTES else df

    def _follow(
        self, schema: str, paths: Sequence[str], files_per_batch: int | None
    ) -> DataFrame:
        """Stream Parquet via a brace glob, so a path may be a single file or not exist yet."""
        # The default maxFileAge would skip late-arriving files over a week older than the newest.
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet((self.folder / f"{{{','.join(paths)}}}").path)

    def _published(self, name: str) -> Snapshot | None:
        if self._location(name).exists():
            return None
        return SnapshotStore(self.spark, (self.folder / name).path).current()

    def _location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"


def _with_finite_measures(table: DataFrame, name: str) -> DataFrame:
    return table.withColumns(
        {measure: finite(measure) for measure in MEASURES.get(name, ())}
    )
