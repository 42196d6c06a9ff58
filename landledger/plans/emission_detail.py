"""Greenhouse-gas emissions by land use, irrigation, source and gas.

Values are in tonnes of CO2 equivalent, and are negative for removals and reductions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions import paths
from landledger.functions.labels import concat_distinct_labels, qualify
from landledger.functions.numbers import fill_missing
from landledger.operators.aggregates import nest_series, pivot_aggregates
from landledger.operators.lookups import (
    allocate_weighted,
    enrich_land_use,
    recode_lookup,
)
from landledger.operators.repeats import CELL_KEY, deduplicate, sum_deduplicated
from landledger.operators.series import filter_first_and_last_years
from landledger.sinks import nested_json
from landledger.sinks.fact_tables import overwrite_runs
from landledger.sinks.run_reports import publish_reports, report_path
from landledger.sources.tables import Lookups, Tables
from landledger.vocabulary import (
    AGRICULTURE,
    CROP,
    DEFAULT_GAS,
    EMISSION_TOTAL,
    LIVESTOCK,
    MANAGEMENT,
    MILLION,
    NON_AGRICULTURE,
    PLANTINGS,
    RUN_YEAR_KEY,
    SECTOR_FILES,
)

# Land groups included in reports, for each sector that has detail-level data.
REPORTED_GROUPS = {
    AGRICULTURE: (CROP, LIVESTOCK),
    MANAGEMENT: (CROP, LIVESTOCK),
    NON_AGRICULTURE: (PLANTINGS,),
}

LAND = ("land_use", "land_group", "land_category")
DETAIL_COLUMNS = (*RUN_YEAR_KEY, "sector", *LAND, "irrigation", "source", "tonnes")
IRRIGATION_COLUMNS = {"dry": "dry_mt", "irr": "irr_mt"}


def filter_sectors(ghg_cells: DataFrame, *sectors: str) -> DataFrame:
    """Filter cells to the given sectors and add a ``sector`` column."""
    if unknown := [sector for sector in sectors if sector not in SECTOR_FILES]:
        raise ValueError(
            f"Unknown emission sectors {unknown}; choose from {list(SECTOR_FILES)}"
        )
    sector_cells = ghg_cells.where(
        F.col("base_name").isin([SECTOR_FILES[name] for name in sectors])
    )
    return sector_cells.withColumn("sector", paths.sector("base_name"))


def in_value_column() -> Column:
    """Check whether a cell is outside the total column. A null ``col_group`` is not a total."""
    return ~F.col("col_group").eqNullSafe(EMISSION_TOTAL)


def is_detail() -> Column:
    """Check whether a cell is outside both the total row and the total column."""
    return in_value_column() & ~F.col("row_label").eqNullSafe(EMISSION_TOTAL)


def is_reported() -> Column:
    """Check whether ``land_group`` is reported for the cell's ``sector``; null if it is missing."""
    sector_conditions = [
        F.when(F.col("sector") == sector, F.col("land_group").isin(*groups))
        for sector, groups in REPORTED_GROUPS.items()
    ]
    return F.coalesce(*sector_conditions)


def select_detail_cells(ghg_cells: DataFrame, *sectors: str) -> DataFrame:
    """Select the cells of the given sectors, excluding totals."""
    return filter_sectors(ghg_cells, *sectors).where(is_detail())


def classify_cells(detail_cells: DataFrame, land_uses: DataFrame) -> DataFrame:
    """Enrich detail cells with land-use attributes and filter to the reported land groups.

    Unallocated land and labels missing from the lookup are dropped.
    """
    return enrich_land_use(detail_cells, "row_label", land_uses).where(is_reported())


def land_class() -> Column:
    """Return the land class label: ``Crop``, or livestock combined with its land type."""
    return concat_distinct_labels("land_group", "land_category")


def with_source_names(rows: DataFrame, ghg_sources: DataFrame) -> DataFrame:
    """Add ``source`` by looking up the source code's name, falling back to the code itself."""
    return recode_lookup(rows, ghg_sources, "source_code", "source_name", into="source")


def build_detail_fact(
    detail_cells: DataFrame, land_uses: DataFrame, ghg_sources: DataFrame
) -> DataFrame:
    """Build one fact row per reported cell, with its land-use attributes and source name."""
    return with_source_names(
        classify_cells(detail_cells, land_uses), ghg_sources
    ).select(*CELL_KEY, *DETAIL_COLUMNS)


def allocate_to_gases(rows: DataFrame, gas_weights: DataFrame) -> DataFrame:
    """Split each row into one row per ``gas``, allocating tonnes by its source's gas weights."""
    weights = gas_weights.withColumnRenamed("source_name", "source")
    return allocate_weighted(rows, weights, "source", "gas", "tonnes", DEFAULT_GAS)


def build_allocated_fact(detail_fact: DataFrame, gas_weights: DataFrame) -> DataFrame:
    """Expand the detail fact to one row per cell and gas."""
    return allocate_to_gases(detail_fact, gas_weights).select(
        *CELL_KEY, "gas", *DETAIL_COLUMNS
    )


def gas_fact(ghg_cells: DataFrame, lookups: Lookups) -> DataFrame:
    """Build the per-gas fact for all sectors with detail data. Expects deduplicated cells."""
    cells = select_detail_cells(ghg_cells, *REPORTED_GROUPS)
    detail_fact = build_detail_fact(cells, lookups.land_uses, lookups.ghg_sources)
    return build_allocated_fact(detail_fact, lookups.gas_weights)


def sum_megatonnes(detail_cells: DataFrame, *dimensions: str) -> DataFrame:
    """Sum emissions as ``mt`` by run, year and the given dimensions, ignoring duplicate cells."""
    sums = sum_deduplicated(detail_cells, [*RUN_YEAR_KEY, *dimensions], "tonnes")
    return sums.select(
        *RUN_YEAR_KEY, *dimensions, (fill_missing("tonnes") / MILLION).alias("mt")
    )


def build_first_and_last_year_report(boundary_year_cells: DataFrame) -> DataFrame:
    """Sum megatonnes by irrigation and land use, given each run's first- and last-year cells."""
    period = qualify("irrigation", "model_year").alias("period_label")
    sums = sum_megatonnes(
        boundary_year_cells.dropna(subset="irrigation"), "irrigation", "land_use"
    )
    return sums.select(*RUN_YEAR_KEY, "irrigation", "land_use", period, "mt")


def render_last_year_json(boundary_year_cells: DataFrame) -> DataFrame:
    """Render each run's JSON fragments: final-year megatonnes by source and land use."""
    points = sum_megatonnes(
        boundary_year_cells.where("is_last_year").dropna(subset="source"),
        "source",
        "land_use",
    )
    series = nest_series(points, ["run_id", "source"], "land_use", "mt")
    return nested_json.render(
        series, report_path("GHG_last_year_by_source.json"), "source"
    )


def fact_ghg_classified(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the reported emission cells before gas allocation, overwriting the input runs."""
    tables = Tables(spark, data_dir)
    return overwrite_runs(
        _build_fact_from_feed(tables, *REPORTED_GROUPS),
        tables.read("ghg_cells"),
        output,
    )


def fact_ghg(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sector: str | None = None,
) -> DataFrame:
    """Load one emission fact row per cell and gas into ``output``, overwriting the input runs."""
    tables = Tables(spark, data_dir)
    sectors = list(REPORTED_GROUPS) if sector is None else [sector]
    fact = build_allocated_fact(
        _build_fact_from_feed(tables, *sectors), tables.lookup("gas_weights")
    )
    return overwrite_runs(fact, tables.read("ghg_cells"), output, sector=sectors)


def ghg_by_land_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly agricultural emissions for crops, and for livestock by land type."""
    return sum_megatonnes(
        select_reported_cells(Tables(spark, data_dir), AGRICULTURE), "land_class"
    )


def ghg_by_irrigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly agricultural emissions, pivoted into dry, irrigated and other land."""
    return _sum_by_irrigation(Tables(spark, data_dir), AGRICULTURE)


def ghg_by_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly agricultural emissions by gas. Sources without weights default to CO2."""
    return _sum_by_gas(Tables(spark, data_dir), AGRICULTURE)


def ghg_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly agricultural emissions by source name."""
    cells = select_reported_cells(Tables(spark, data_dir), AGRICULTURE, named=True)
    return sum_megatonnes(cells.dropna(subset="source"), "source")


def ghg_first_vs_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first- and last-year agricultural emissions by irrigation and land use."""
    cells = select_reported_cells(Tables(spark, data_dir), AGRICULTURE)
    return build_first_and_last_year_report(filter_first_and_last_years(cells))


def ghg_last_year_nested(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each run's final agricultural emissions as nested JSON series, and read them back."""
    cells = select_reported_cells(Tables(spark, data_dir), AGRICULTURE, named=True)
    files = publish_reports(
        render_last_year_json(filter_first_and_last_years(cells)), output
    )
    return nested_json.parse(files).withColumnsRenamed(
        {"series_name": "source", "point_name": "land_use", "value": "mt"}
    )


def ghg_non_agricultural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sequestration from non-agricultural plantings."""
    return sum_megatonnes(
        select_reported_cells(Tables(spark, data_dir), NON_AGRICULTURE), "land_group"
    )


def abatement_by_management(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly abatement by management practice. The weights lookup lists each as a gas."""
    return _sum_by_gas(Tables(spark, data_dir), MANAGEMENT).withColumnRenamed(
        "gas", "management"
    )


def abatement_by_land_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly abatement from management for crops, and for livestock by land type."""
    return sum_megatonnes(
        select_reported_cells(Tables(spark, data_dir), MANAGEMENT), "land_class"
    )


def abatement_by_irrigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly abatement from management, pivoted into dry, irrigated and other land."""
    return _sum_by_irrigation(Tables(spark, data_dir), MANAGEMENT)


def select_reported_cells(
    tables: Tables, sector: str, named: bool = False
) -> DataFrame:
    """Read one sector's reported cells, including duplicates; ``named`` adds the source name."""
    cells = classify_cells(
        select_detail_cells(tables.read("ghg_cells"), sector),
        tables.lookup("land_uses"),
    )
    classified = cells.withColumn("land_class", land_class())
    return (
        with_source_names(classified, tables.lookup("ghg_sources"))
        if named
        else classified
    )


def _build_fact_from_feed(tables: Tables, *sectors: str) -> DataFrame:
    cells = select_detail_cells(tables.read("ghg_cells"), *sectors)
    deduplicated = deduplicate(
        cells,
        *RUN_YEAR_KEY,
        "sector",
        "row_label",
        "irrigation",
        "source_code",
        "tonnes",
    )
    return build_detail_fact(
        deduplicated, tables.lookup("land_uses"), tables.lookup("ghg_sources")
    )


def _sum_by_gas(tables: Tables, sector: str) -> DataFrame:
    cells = select_reported_cells(tables, sector, named=True)
    return sum_megatonnes(allocate_to_gases(cells, tables.lookup("gas_weights")), "gas")


def _sum_by_irrigation(tables: Tables, sector: str) -> DataFrame:
    aggregates = pivot_aggregates(
        "irrigation", IRRIGATION_COLUMNS, "mt", others="other_mt"
    )
    return (
        sum_megatonnes(select_reported_cells(tables, sector), "irrigation")
        .groupBy(*RUN_YEAR_KEY)
        .agg(*aggregates)
    )
