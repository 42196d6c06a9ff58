"""Select the first file of a run and the latest export of each year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.operators.joins import broadcast_if_small
from landledger.operators.ranking import first_per_group

BEFORE = "before"
AFTER = "after"

# Feeds have no file paths, so their files are ordered by year and ID.
PATH_ORDER = ("file_path", "file_id")
YEAR_ORDER = ("model_year", "file_id")


def newest_first() -> list[Column]:
    """Return the sort order that puts the latest export before the ones it supersedes."""
    return [F.desc("written_at"), F.desc("file_id")]


def select_first_files(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return ``run_id`` and ``file_id`` of each group's first file, given files or their rows."""
    files = df.select(
        *dict.fromkeys(["run_id", "file_id", *keys, *order_by])
    ).distinct()
    return first_per_group(files, keys, order_by).select("run_id", "file_id")


def select_latest_files(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and ``file_id`` of each group's latest export, given files or their rows."""
    files = df.select(*keys, "written_at", "file_id").distinct()
    return first_per_group(files, keys, newest_first()).drop("written_at")


def flag_first_file(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``is_first``, which is true for rows from the first file of their group."""
    first_files = broadcast_if_small(select_first_files(df, keys, order_by)).withColumn(
        "is_first", F.lit(True)
    )
    return df.join(first_files, ["run_id", "file_id"], "left").fillna(False, "is_first")


def prepend_base_year(
    df: DataFrame, before: str, after: str, measure: str, base_year: int
) -> DataFrame:
    """Unpivot before/after columns into a time series that starts at the base year.

    Each row emits its ``after`` value for its own year. The base year has no file, so rows flagged
    ``is_first`` also emit their ``before`` value for that year. ``side`` distinguishes the two.
    """

    def point(side: str, year: Column, value_col: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            year.alias("model_year"),
            F.col(value_col).alias(measure),
        )

    points = F.array(
        point(AFTER, F.col("_year"), after), point(BEFORE, F.lit(base_year), before)
    )
    return (
        df.withColumnRenamed("model_year", "_year")
        .select("*", F.inline(points))
        .where(F.col("is_first") | (F.col("side") == AFTER))
        .drop("_year", "is_first", before, after)
    )
