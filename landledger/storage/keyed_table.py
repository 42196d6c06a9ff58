"""A Parquet table that supports upserts by key."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landledger.operators.joins import broadcast_if_small, join_summary
from landledger.storage.editions import SnapshotStore
from landledger.storage.scratch import store


class KeyedTable:
    """Upserts by anti-join and union, committing each result atomically as a new snapshot.

    A snapshot is the full table in plain Parquet, with one subdirectory for each side of the union:
    ``loaded`` holds the new rows, and ``kept`` holds the existing rows for all other keys.

    The ``keys`` columns must be non-null, and only need to be specified when creating the table.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self._editions = SnapshotStore(spark, root)
        self.keys = self.note("keys") or list(keys)
        if keys and self.keys != list(keys):
            raise ValueError(
                f"The table in {root} is keyed by {self.keys}, not by {list(keys)}"
            )

    def exists(self) -> bool:
        return self._editions.current() is not None

    def note(self, name: str) -> Any:
        """Return the named metadata value from the latest commit, or None."""
        snapshot = self._editions.current()
        return snapshot.notes.get(name) if snapshot else None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later upserts do not affect the returned DataFrame."""
        snapshot = self._editions.require_current()
        schema = StructType.fromJson(snapshot.notes["schema"])
        return self.spark.read.schema(schema).parquet(
            snapshot.folder, recursiveFileLookup=True
        )

    def replace(
        self, rows: DataFrame, covering: DataFrame | None = None, **notes: Any
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows for their keys. Return their stored copy.

        Keys that appear only in ``covering`` are deleted. The ``notes`` metadata is committed
        atomically with the data, so callers can detect a load that has already been applied.
        """

        def get_replaced_keys(loaded_df: DataFrame) -> DataFrame:
            keys = loaded_df.select(self.keys)
            keys = keys if covering is None else keys.union(covering.select(self.keys))
            return broadcast_if_small(keys.distinct())

        return self._publish(rows, get_replaced_keys, notes)

    def replace_keys(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Like :meth:`replace`, with precomputed ``keys`` that must include every key in ``rows``.

        This avoids rescanning the loaded rows and lets several tables share one set of keys.
        """
        return self._publish(rows, lambda _: keys, {})

    def _publish(
        self,
        rows: DataFrame,
        get_replaced_keys: Callable[[DataFrame], DataFrame],
        notes: dict[str, Any],
    ) -> DataFrame:
        existing_df = self.read() if self.exists() else None
        if existing_df is not None and dict(rows.dtypes) != dict(existing_df.dtypes):
            raise ValueError(
                f"Cannot load the columns {rows.dtypes} into {existing_df.dtypes}"
            )

        notes |= {"keys": self.keys, "schema": rows.schema.jsonValue()}
        with self._editions.publishing(**notes) as snapshot:
            loaded_df = store(rows, f"{snapshot.folder}/loaded")
            if existing_df is not None:
                unchanged_df = join_summary(
                    existing_df, get_replaced_keys(loaded_df), self.keys, "left_anti"
                )
                store(unchanged_df.select(rows.columns), f"{snapshot.folder}/kept")
        return loaded_df
