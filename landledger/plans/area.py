"""Area by land use and by irrigation status, in square kilometres.

Areas are read as reported from the margins of the yearly crosstabs, and are never recomputed from
the body cells.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.labels import recode
from landledger.functions.numbers import total
from landledger.operators import matrix
from landledger.operators.aggregates import pivot_aggregates, single_value_or_null
from landledger.operators.exports import AFTER, BEFORE, YEAR_ORDER, newest_first
from landledger.operators.lookups import enrich_land_use
from landledger.sinks.fact_tables import overwrite_runs
from landledger.sinks.quarantine import write_quarantine
from landledger.sources.tables import Tables
from landledger.storage.scratch import checkpoint
from landledger.vocabulary import (
    BASE_YEAR,
    IRRIGATION_CROSSTAB,
    IRRIGATION_NAMES,
    LAND_USE_CROSSTAB,
    RUN_YEAR_KEY,
    SINGLE_YEAR,
)


def filter_yearly_crosstabs(crosstab_cells: DataFrame, *base_names: str) -> DataFrame:
    """Filter the feed to the given crosstabs, excluding first-to-last-year comparisons."""
    is_yearly = F.col("year_type") == SINGLE_YEAR
    return crosstab_cells.where(is_yearly & F.col("base_name").isin(*base_names))


def margins_from_feed(cells: DataFrame) -> DataFrame:
    """Select each feed file's closing margin, plus the opening margin of a run's first file."""
    opening_margin = matrix.select_margin(
        cells, BEFORE, ["run_id", "base_name"], YEAR_ORDER
    )
    return matrix.select_margin(cells, AFTER).unionByName(opening_margin)


def start_and_end_margins(cells: DataFrame, end_year: int) -> DataFrame:
    """Select the margins for the base year and ``end_year``, without sorting the others."""
    first_file_cells = matrix.select_first_file_cells(
        cells, ["run_id", "base_name"], YEAR_ORDER
    ).select(cells.columns)
    closing_cells = cells.where(F.col("model_year").isin(BASE_YEAR, end_year))
    return matrix.select_margin(closing_cells, AFTER).unionByName(
        matrix.select_margin(first_file_cells, BEFORE)
    )


def select_latest_margin(cells: DataFrame, side: str) -> DataFrame:
    """Select one margin from the feed's latest export of each crosstab, per run and year."""
    return matrix.select_margin(
        cells, side, [*RUN_YEAR_KEY, "base_name"], newest_first()
    )


def margins_from_scan(cells: DataFrame) -> DataFrame:
    """Like :func:`margins_from_feed`, for scanned cells with extent and ``is_first`` columns."""
    return matrix.select_margins(cells).where(
        F.col("is_first") | (F.col("side") == AFTER)
    )


def build_margin_fact(margins: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Build one fact row per labelled margin cell, assigning opening margins to the base year."""
    year = F.when(F.col("side") == BEFORE, base_year).otherwise(F.col("model_year"))
    return matrix.drop_total_labels(margins, "label").select(
        "file_id",
        "side",
        "label_no",
        "run_id",
        year.alias("model_year"),
        "base_name",
        "label",
        "area_km2",
    )


def build_fact_from_feed(crosstab_cells: DataFrame, *base_names: str) -> DataFrame:
    """Build the margin fact for the given crosstabs directly from the feed."""
    return build_margin_fact(
        margins_from_feed(filter_yearly_crosstabs(crosstab_cells, *base_names))
    )


def land_use_areas(fact: DataFrame, land_uses: DataFrame) -> DataFrame:
    """Add the reporting name ``land_use`` to the land-use margins, dropping unmatched labels."""
    return enrich_land_use(
        fact.where(F.col("base_name") == LAND_USE_CROSSTAB), "label", land_uses
    )


def irrigation_areas(fact: DataFrame) -> DataFrame:
    """Add ``irrigation`` to the irrigation margins: Dry, Irrigated, or else the original label."""
    margins = fact.where(F.col("base_name") == IRRIGATION_CROSSTAB)
    return margins.withColumn("irrigation", recode("label", IRRIGATION_NAMES))


def build_area_report(areas: DataFrame, *dimensions: str) -> DataFrame:
    """Sum area by run, year and the given dimensions, counting source margins in ``n_margins``.

    Labels within one margin are additive. Multiple margins are conflicting reports of the same
    area, so the area is set to null to avoid double counting.
    """
    n_margins = F.count_distinct("file_id", "side")
    return areas.groupBy(*RUN_YEAR_KEY, *dimensions).agg(
        n_margins.alias("n_margins"),
        F.when(n_margins == 1, F.sum("area_km2")).alias("area_km2"),
    )


def find_conflicts(report: DataFrame) -> DataFrame:
    """Return the area report keys that appear in more than one margin."""
    return report.where(F.col("n_margins") > 1).drop("area_km2")


def yearly_land_use(crosstab_cells: DataFrame, land_uses: DataFrame) -> DataFrame:
    """Build the area report by land use directly from the feed."""
    fact = build_fact_from_feed(crosstab_cells, LAND_USE_CROSSTAB)
    return build_area_report(land_use_areas(fact, land_uses), "land_use")


def fact_area_margins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the area fact for both crosstabs into ``output``, overwriting the input runs."""
    cells = Tables(spark, data_dir).read("crosstab_cells")
    return overwrite_runs(
        build_fact_from_feed(cells, LAND_USE_CROSSTAB, IRRIGATION_CROSSTAB),
        cells,
        output,
    )


def fact_area_land_use(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the area per margin and reported land use, overwriting the input runs."""
    tables = Tables(spark, data_dir)
    cells = tables.read("crosstab_cells")
    areas = land_use_areas(
        build_fact_from_feed(cells, LAND_USE_CROSSTAB), tables.lookup("land_uses")
    )
    fact = areas.groupBy("file_id", "side", *RUN_YEAR_KEY, "land_use").agg(
        F.sum("area_km2").alias("area_km2")
    )
    return overwrite_runs(fact, cells, output)


def fact_area_irrigation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the dry and irrigated area per margin, overwriting the input runs."""
    cells = Tables(spark, data_dir).read("crosstab_cells")
    areas = irrigation_areas(build_fact_from_feed(cells, IRRIGATION_CROSSTAB))
    fact = areas.select(
        "file_id", "side", "label_no", *RUN_YEAR_KEY, "irrigation", "area_km2"
    )
    return overwrite_runs(fact, cells, output)


def area_by_land_use(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the area per run, year and land use, with livestock rolled up by animal.

    Keys that appear in more than one margin are quarantined in ``output``.
    """
    tables = Tables(spark, data_dir)
    report = checkpoint(
        yearly_land_use(tables.read("crosstab_cells"), tables.lookup("land_uses"))
    )
    write_quarantine(find_conflicts(report), output)
    return report


def area_by_irrigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dry and irrigated area per run and year.

    An area reported more than once is set to null and flagged as a conflict.
    """
    columns = {code: f"{name.lower()}_km2" for code, name in IRRIGATION_NAMES.items()}
    return (
        build_fact_from_feed(
            Tables(spark, data_dir).read("crosstab_cells"), IRRIGATION_CROSSTAB
        )
        .where(F.col("label").isin(*columns))
        .groupBy(*RUN_YEAR_KEY, "label")
        .agg(
            single_value_or_null("area_km2").alias("area_km2"),
            (F.count("*") > 1).alias("conflict"),
        )
        .groupBy(*RUN_YEAR_KEY)
        .agg(
            *pivot_aggregates("label", columns, "area_km2"),
            F.bool_or("conflict").alias("conflict"),
        )
    )


def margin_transform_hook(
    spark: SparkSession,
    data_dir: str,
    step: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply the custom transform ``step`` to both margins of every yearly land-use crosstab.

    The default transform aggregates by land group, using ``Unknown`` for unmatched labels.
    """
    tables = Tables(spark, data_dir)

    def aggregate_by_land_group(margins: DataFrame) -> DataFrame:
        enriched = enrich_land_use(margins, "label", tables.lookup("land_uses"), "left")
        return (
            enriched.fillna("Unknown", "land_group")
            .groupBy("file_id", "side", "land_group", *RUN_YEAR_KEY)
            .agg(F.count("*").alias("n_labels"), total("area_km2").alias("area_km2"))
        )

    cells = filter_yearly_crosstabs(tables.read("crosstab_cells"), LAND_USE_CROSSTAB)
    return matrix.select_labelled_margins(cells, step or aggregate_by_land_group)
