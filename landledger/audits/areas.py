"""Area reconciliation across years and between the land-use and irrigation crosstabs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.audits.totals import SUM_TOLERANCE
from landledger.functions.numbers import fill_missing
from landledger.operators.aggregates import pivot_aggregates
from landledger.operators.exports import AFTER, BEFORE
from landledger.operators.matrix import drop_total_labels
from landledger.operators.series import with_adjacent_years
from landledger.plans.area import select_latest_margin, filter_yearly_crosstabs
from landledger.sources.tables import Tables
from landledger.vocabulary import (
    CROSSTAB_TOTALS,
    IRRIGATION_CROSSTAB,
    LAND_USE_CROSSTAB,
    RUN_YEAR_KEY,
)

# The two crosstabs are aggregated from separate maps and can differ by up to one square kilometre.
MAP_TOLERANCE_KM2 = 1.0 + SUM_TOLERANCE


def area_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find land uses whose opening area differs from the previous year's closing area."""
    cells = filter_yearly_crosstabs(
        Tables(spark, data_dir).read("crosstab_cells"), LAND_USE_CROSSTAB
    )
    margins = select_latest_margin(cells, AFTER).unionByName(
        select_latest_margin(cells, BEFORE)
    )
    labelled_margins = drop_total_labels(margins.dropna(subset="label"), "label")

    # Shift each closing area to the next year to align it with that year's opening area.
    is_closing = F.col("side") == AFTER
    year = F.col("model_year")
    boundary_cols = {
        "model_year": F.when(is_closing, F.col("next_year")).otherwise(year),
        "previous_year": F.when(is_closing, year).otherwise(F.col("previous_year")),
    }
    closing = F.col("closing_km2")
    opening = F.col("opening_km2")
    return (
        labelled_margins.join(
            with_adjacent_years(cells, ["run_id"]), list(RUN_YEAR_KEY)
        )
        .withColumns(boundary_cols)
        .dropna(subset=list(boundary_cols))
        .groupBy(*RUN_YEAR_KEY, "label", "previous_year")
        .agg(
            *pivot_aggregates(
                "side", {AFTER: "closing_km2", BEFORE: "opening_km2"}, "area_km2"
            )
        )
        .where(
            (closing.isNull() != opening.isNull())
            | (F.abs(closing - opening) > SUM_TOLERANCE)
        )
    )


def area_totals_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each year's total area between the land-use and irrigation crosstabs."""
    pivot_cols = {
        LAND_USE_CROSSTAB: "land_use_km2",
        IRRIGATION_CROSSTAB: "irrigation_km2",
    }
    cells = filter_yearly_crosstabs(
        Tables(spark, data_dir).read("crosstab_cells"), *pivot_cols
    )
    detail_area = F.when(F.col("label").isin(*CROSSTAB_TOTALS), 0.0).otherwise(
        fill_missing("area_km2")
    )
    abs_diff = F.abs(F.col("land_use_km2") - F.col("irrigation_km2"))
    status = (
        F.when(abs_diff.isNull(), "one_sided")
        .when(abs_diff <= MAP_TOLERANCE_KM2, "agree")
        .otherwise("disagree")
    )
    return (
        select_latest_margin(cells, AFTER)
        .withColumn("area_km2", detail_area)
        .groupBy(*RUN_YEAR_KEY)
        .agg(*pivot_aggregates("base_name", pivot_cols, "area_km2"))
        .withColumn("status", status)
    )
