"""Validate a run's stated totals and shares against values recomputed from its detail rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.numbers import fill_missing, percent
from landledger.operators import matrix
from landledger.operators.aggregates import pivot_aggregates, union_with_label
from landledger.operators.lookups import enrich_land_use
from landledger.operators.repeats import deduplicate, sum_deduplicated
from landledger.plans.emission_detail import (
    REPORTED_GROUPS,
    filter_sectors,
    is_detail,
    is_reported,
)
from landledger.plans.emission_totals import is_stated_total
from landledger.plans.water import REGION_YEAR, build_water_fact
from landledger.sources.tables import Tables
from landledger.vocabulary import RUN_YEAR_KEY

# Input values have two decimal places, so allow for rounding error across a few dozen cells.
SUM_TOLERANCE = 0.125
SHARE_TOLERANCE_PCT = 0.01


def find_margin_mismatches(cells: DataFrame, measure_col: str) -> DataFrame:
    """Return margin cells whose ``stated`` value is null or differs from the ``computed`` sum."""
    in_body = matrix.in_body()
    value = F.col(measure_col)
    relevant_cells = matrix.with_extent(cells).where(~in_body | (value != 0))

    def build_margin_key(row_index_col: str, col_index_col: str) -> Column:
        return F.struct(
            F.col(row_index_col).alias("row_no"), F.col(col_index_col).alias("col_no")
        )

    # A body cell contributes to its row, column and grand totals; a margin cell maps to itself.
    margin_keys = [
        build_margin_key("row_no", "n_cols"),
        build_margin_key("n_rows", "col_no"),
        build_margin_key("n_rows", "n_cols"),
    ]
    target_keys = F.when(in_body, F.array(*margin_keys)).otherwise(
        F.array(build_margin_key("row_no", "col_no"))
    )
    is_margin = F.col("is_margin")
    return (
        deduplicate(
            relevant_cells, *RUN_YEAR_KEY, "n_rows", "n_cols", measure_col, feed=cells
        )
        .select(
            "file_id",
            F.inline(target_keys),
            *RUN_YEAR_KEY,
            value,
            (~in_body).alias("is_margin"),
        )
        .groupBy("file_id", "row_no", "col_no", *RUN_YEAR_KEY)
        .agg(
            F.max(F.when(is_margin, value)).alias("stated"),
            fill_missing(F.sum(F.when(~is_margin, value))).alias("computed"),
            F.bool_or(is_margin).alias("exists"),
        )
        .where(
            F.col("exists")
            & (F.isnull("stated") | ~_is_within_tolerance("stated", F.col("computed")))
        )
        .drop("exists")
    )


def matrix_margin_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched row, column and grand totals in money matrices and crosstabs."""
    tables = Tables(spark, data_dir)
    money = find_margin_mismatches(tables.read("money_cells"), "amount")
    crosstabs = find_margin_mismatches(tables.read("crosstab_cells"), "area_km2")
    return union_with_label({"money": money, "crosstab": crosstabs}, "origin")


def ghg_stated_vs_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sector's stated tonnes with the detail rows that reports include and exclude.

    ``status`` is ``no_total``, ``match``, ``dropped_rows`` if the excluded rows account for the
    difference, or ``unexplained``.
    """
    tables = Tables(spark, data_dir)
    cells = filter_sectors(tables.read("ghg_cells"), *REPORTED_GROUPS)
    cell_category = (
        F.when(is_stated_total(), "stated")
        .when(is_detail() & is_reported(), "kept")
        .when(is_detail(), "dropped")
    )
    enriched = enrich_land_use(cells, "row_label", tables.lookup("land_uses"), "left")
    pivot_cols = {name: f"{name}_t" for name in ("stated", "kept", "dropped")}
    status = (
        F.when(F.isnull("stated_t"), "no_total")
        .when(_is_within_tolerance("stated_t", F.col("kept_t")), "match")
        .when(
            _is_within_tolerance("stated_t", F.col("kept_t") + F.col("dropped_t")),
            "dropped_rows",
        )
        .otherwise("unexplained")
    )
    return (
        sum_deduplicated(
            enriched.withColumn("part", cell_category),
            [*RUN_YEAR_KEY, "sector", "part"],
            "tonnes",
        )
        .groupBy(*RUN_YEAR_KEY, "sector")
        .agg(*pivot_aggregates("part", pivot_cols, "tonnes"))
        .fillna(0.0, ["kept_t", "dropped_t"])
        .withColumn("status", status)
    )


def water_share_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find water rows with a ``bad_number``, ``no_limit``, ``no_share`` or ``share_mismatch``."""
    limit = F.col("limit_ml")
    stated_pct = F.col("share_pct")
    computed_pct = F.when(limit > 0, percent("required_ml", limit))
    problem = (
        F.when(F.isnull("required_ml") | limit.isNull(), "bad_number")
        .when(limit <= 0, "no_limit")
        .when(stated_pct.isNull(), "no_share")
        .when(F.abs(stated_pct - computed_pct) > SHARE_TOLERANCE_PCT, "share_mismatch")
    )
    audit_cols = {
        "problem": problem,
        "stated_pct": stated_pct,
        "computed_pct": computed_pct,
    }
    audited = build_water_fact(Tables(spark, data_dir).read("water_rows")).withColumns(
        audit_cols
    )
    return deduplicate(audited.dropna(subset="problem"), *REGION_YEAR, *audit_cols)


def _is_within_tolerance(stated_col: str, computed: Column) -> Column:
    return F.abs(F.col(stated_col) - computed) <= SUM_TOLERANCE
