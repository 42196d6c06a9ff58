"""Land-use transitions between the first and last year of a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.numbers import format_whole
from landledger.operators import matrix
from landledger.operators.exports import YEAR_ORDER
from landledger.operators.repeats import deduplicate
from landledger.sinks.fact_tables import overwrite_runs
from landledger.sources.tables import Tables
from landledger.vocabulary import (
    BEGIN_END_YEAR,
    LAND_USE_CROSSTAB,
    RUN_YEAR_KEY,
    TRANSITION_TOTAL,
)

CELL_COLUMNS = ("run_id", "row_no", "col_no", "from_label", "to_label")

# Transition measures, mapped to the unit suffix of their display text.
UNIT_SUFFIXES = {"area_km2": "", "share_pct": "%"}


def comparison_from_feed(crosstab_cells: DataFrame) -> DataFrame:
    """Return each run's first land-use comparison as deduplicated cells with matrix dimensions."""
    cells = crosstab_cells.where(
        (F.col("year_type") == BEGIN_END_YEAR)
        & F.col("base_name").contains(LAND_USE_CROSSTAB)
    )
    first_file_cells = matrix.select_first_file_cells(
        cells.drop("written_at"), ["run_id"], YEAR_ORDER
    )
    columns = ["run_id", "n_rows", "n_cols", "row_label", "col_label", "area_km2"]
    return deduplicate(first_file_cells, *columns, feed=cells)


def build_transition_fact(cells: DataFrame) -> DataFrame:
    """Return each non-margin cell's area and its share of the source land use's initial area."""
    return (
        cells.withColumn(
            "share_pct", matrix.share_of_row_total("area_km2", TRANSITION_TOTAL)
        )
        .where(matrix.in_body())
        .withColumnsRenamed({"row_label": "from_label", "col_label": "to_label"})
        .select("file_id", *CELL_COLUMNS, *UNIT_SUFFIXES)
    )


def build_heatmap_report(fact: DataFrame, measure: str) -> DataFrame:
    """Select one measure, adding ``heat`` (min-max scaled per matrix row) and ``display`` text."""
    return fact.select(
        *CELL_COLUMNS,
        measure,
        matrix.min_max_scale_by_row(measure).alias("heat"),
        format_whole(measure, UNIT_SUFFIXES[measure]).alias("display"),
    )


def fact_transition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load first-to-last-year transitions into ``output``, overwriting the runs in the input."""
    cells = Tables(spark, data_dir).read("crosstab_cells")
    return overwrite_runs(
        build_transition_fact(comparison_from_feed(cells)), cells, output
    )


def transition_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data for the area converted between land uses from first to last year."""
    cells = comparison_from_feed(Tables(spark, data_dir).read("crosstab_cells"))
    return build_heatmap_report(build_transition_fact(cells), "area_km2")


def transition_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data for transitions as a percentage of each land use's initial area."""
    cells = comparison_from_feed(Tables(spark, data_dir).read("crosstab_cells"))
    return build_heatmap_report(build_transition_fact(cells), "share_pct")


def matrix_to_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the body of each land-use crosstab to (x, y, value) points; y increases upward."""
    cells = Tables(spark, data_dir).read("crosstab_cells")
    land_use = cells.where(F.col("base_name").contains(LAND_USE_CROSSTAB))
    body = matrix.with_extent(land_use).where(matrix.in_body())
    points = deduplicate(body, *RUN_YEAR_KEY, "n_rows", "area_km2", feed=land_use)
    return points.select(
        "file_id", *matrix.chart_coordinates(), *RUN_YEAR_KEY, "area_km2"
    )
