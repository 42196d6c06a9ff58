"""Aggregation and reshaping helpers shared by the reports."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions.numbers import total


class DuplicateKeyError(ValueError):
    """Raised when multiple rows share a report key that must be unique."""


def group_sum(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    alias: str | None = None,
    unit: float = 1.0,
) -> DataFrame:
    """Sum a measure per key and divide it by ``unit``. Missing values count as 0."""
    return df.groupBy(*keys).agg((total(measure) / unit).alias(alias or measure))


def sum_by_dimensions(
    df: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[str],
    measure: str,
    alias: str | None = None,
    unit: float = 1.0,
) -> DataFrame:
    """Unpivot dimensions to ``dimension`` and ``member``, then apply :func:`group_sum` in one pass.

    A row that is null in one dimension still contributes to the others.
    """
    unpivoted = df.unpivot([*keys, measure], list(dimensions), "dimension", "member")
    non_null = unpivoted.where(F.col("member").isNotNull())
    return group_sum(non_null, [*keys, "dimension", "member"], measure, alias, unit)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, storing each one's mapping key in ``label_col``."""
    labelled = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def pivot_aggregates(
    pivot_col: str,
    aliases: Mapping[str, str] | Mapping[int, str],
    measure: str,
    agg_func: Callable[[Column], Column] = F.sum,
    others: str | None = None,
) -> list[Column]:
    """Build one conditional aggregate per pivot value, named according to ``aliases``.

    ``others`` names an extra column for all remaining values, including null. Unlike ``pivot``,
    this needs a single aggregation and can be combined with other aggregates.
    """
    label = F.col(pivot_col)
    value = F.col(measure)
    aggs = [
        agg_func(F.when(label == key, value)).alias(name)
        for key, name in aliases.items()
    ]
    if others:
        aggs.append(
            agg_func(F.when(label.isin(*aliases), None).otherwise(value)).alias(others)
        )
    return aggs


def single_value_or_null(value: Column | str) -> Column:
    """Aggregate to the value of a group's only row, or null if the group has multiple rows."""
    return F.when(F.count("*") == 1, F.max(value))


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df``, or raise :class:`DuplicateKeyError` with the lowest duplicate key."""
    duplicate = (
        df.groupBy(*keys).count().where(F.col("count") > 1).orderBy(*keys).first()
    )
    if duplicate:
        key = ", ".join(f"{name}={duplicate[name]!r}" for name in keys)
        raise DuplicateKeyError(f"{duplicate['count']} rows for {key}")
    return df


def nest_series(
    points: DataFrame, keys: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Collect each key's points into ``data``, an array of (name, value) structs sorted by name.

    Names should come from a lookup table so that the array size is bounded.
    """
    point = F.struct(F.col(name_col).alias("name"), F.col(value_col).alias("value"))
    return points.groupBy(*keys).agg(F.sort_array(F.collect_list(point)).alias("data"))
