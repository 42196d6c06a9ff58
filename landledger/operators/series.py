"""Operators for yearly time series.

Window-based operators expect input that is already aggregated to ``model_year``. Years have four
digits, so each window partition stays small regardless of the number of files in a run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from landledger.operators.joins import broadcast_if_small
from landledger.vocabulary import RUN_YEAR_KEY


def year_window(*series_keys: str) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by year."""
    return Window.partitionBy(*series_keys).orderBy("model_year")


def running_total(measure: Column | str, *series_keys: str) -> Column:
    """Return the cumulative sum of each series, up to and including the current year."""
    return F.sum(measure).over(
        year_window(*series_keys).rowsBetween(Window.unboundedPreceding, 0)
    )


def filter_first_and_last_years(rows: DataFrame) -> DataFrame:
    """Filter rows of any grain to each run's first and last year, and add ``is_last_year``."""
    bounds = rows.groupBy("run_id").agg(
        F.min("model_year").alias("first_year"), F.max("model_year").alias("last_year")
    )
    boundary_year = F.explode(F.array_distinct(F.array("first_year", "last_year")))
    is_last = (F.col("model_year") == F.col("last_year")).alias("is_last_year")
    boundary_keys = bounds.withColumn("model_year", boundary_year).select(
        *RUN_YEAR_KEY, is_last
    )
    return rows.join(broadcast_if_small(boundary_keys), list(RUN_YEAR_KEY))


def with_adjacent_years(rows: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return the distinct years of each series with their ``previous_year`` and ``next_year``."""
    years = rows.select(*series_keys, "model_year").distinct()
    return years.select(
        "*",
        F.lag("model_year").over(year_window(*series_keys)).alias("previous_year"),
        F.lead("model_year").over(year_window(*series_keys)).alias("next_year"),
    )


def interpolate_years(
    points: DataFrame, series_keys: Sequence[str], measure: str
) -> DataFrame:
    """Linearly interpolate between reported years, flagging the new rows as ``interpolated``."""
    year = F.col("model_year")
    window = year_window(*series_keys)
    intervals = points.select(
        *series_keys,
        year,
        measure,
        F.coalesce(F.lead(year).over(window) - year, F.lit(1)).alias("_years"),
        F.coalesce(F.lead(measure).over(window) - F.col(measure), F.lit(0.0)).alias(
            "_change"
        ),
    )
    offset = F.col("_offset")
    exploded = intervals.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.col("_years") - 1))
    )
    return exploded.select(
        *series_keys,
        (year + offset).alias("model_year"),
        (F.col(measure) + F.col("_change") * offset / F.col("_years")).alias(measure),
        (offset > 0).alias("interpolated"),
    )


def fit_linear_trend(
    points: DataFrame, series_keys: Sequence[str], measure: str
) -> DataFrame:
    """Fit a least-squares line to each series.

    Returns ``n_years``, ``last_year``, ``slope``, ``level`` (the fitted value at the last year) and
    ``rmse``. Residuals are summed explicitly because the closed-form expression suffers from
    catastrophic cancellation for a near-perfect fit.
    """
    series_window = Window.partitionBy(*series_keys)
    year = F.col("model_year")
    slope = F.regr_slope(measure, year).over(series_window)
    fitted = F.avg(measure).over(series_window) + slope * (
        year - F.avg(year).over(series_window)
    )
    return (
        points.withColumns({"_slope": slope, "_fitted": fitted})
        .groupBy(*series_keys)
        .agg(
            F.count("*").alias("n_years"),
            F.max(year).alias("last_year"),
            F.max("_slope").alias("slope"),
            F.max_by("_fitted", year).alias("level"),
            F.sqrt(F.avg((F.col(measure) - F.col("_fitted")) ** 2)).alias("rmse"),
        )
    )
