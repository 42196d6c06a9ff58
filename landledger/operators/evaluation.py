"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that downstream filters and expressions can use without re-evaluation.

    The optimizer inlines a projected column's expression into every filter that references it.
    It cannot inline through a generator, so a single-row generator acts as an optimization barrier.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))
