"""Long-format fact tables, loaded incrementally by run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.storage.keyed_table import KeyedTable
from landledger.storage.scratch import new_scratch_path


def overwrite_runs(
    fact: DataFrame,
    source_df: DataFrame,
    output: str | None,
    **key_values: Sequence[str]
) -> DataFrame:
    """Write ``fact`` to ``output`` or a new shared scratch directory, and return the full table.

    Every run in ``source_df`` is overwritten, even if it now has no rows in ``fact``. For partial
    loads, ``key_values`` maps additional key columns to the values that this load overwrites.
    """
    spark = fact.sparkSession
    overwrite_keys = source_df.select("run_id").distinct()
    for column, values in key_values.items():
        overwrite_keys = overwrite_keys.withColumn(
            column, F.explode(F.lit(list(values)))
        )
    table = KeyedTable(
        spark, output or new_scratch_path(spark, "fact"), overwrite_keys.columns
    )
    table.replace(fact, covering=overwrite_keys)
    return table.read()
