"""Quarantine invalid report input with a rejection reason instead of silently dropping it."""

from pyspark.sql import DataFrame

from landledger.storage.editions import publish_table
from landledger.storage.scratch import new_scratch_path


def write_quarantine(rejected_df: DataFrame, output: str | None) -> DataFrame:
    """Publish rejected rows to ``output`` or a new shared scratch directory; return the table."""
    return publish_table(
        rejected_df, output or new_scratch_path(rejected_df.sparkSession, "quarantine")
    )
