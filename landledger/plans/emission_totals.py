"""Net greenhouse-gas emissions, based on the grand total in each emission file.

The detail cells included in reports do not sum to these totals, so neither is derived from the
other. A run may write one file per tile for a sector; files for the same year are additive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions import paths
from landledger.functions.numbers import row_total
from landledger.operators.aggregates import group_sum, pivot_aggregates
from landledger.operators.ranking import number_rows
from landledger.operators.repeats import sum_deduplicated
from landledger.operators.series import running_total
from landledger.sinks.fact_tables import overwrite_runs
from landledger.sources.tables import Tables
from landledger.vocabulary import (
    AGRICULTURE,
    EMISSION_TOTAL,
    MANAGEMENT,
    MILLION,
    NON_AGRICULTURE,
    RUN_YEAR_KEY,
    SECTOR_FILES,
    TRANSITION_PENALTY,
)

SECTOR_COLUMNS = {
    AGRICULTURE: "agricultural_mt",
    MANAGEMENT: "management_mt",
    NON_AGRICULTURE: "non_agricultural_mt",
    TRANSITION_PENALTY: "transition_penalty_mt",
}


def is_stated_total() -> Column:
    """Check whether a cell is in both the total row and the total column."""
    return (F.col("row_label") == EMISSION_TOTAL) & (
        F.col("col_group") == EMISSION_TOTAL
    )


def select_stated_totals(ghg_cells: DataFrame) -> DataFrame:
    """Select the grand total cells and add a ``sector`` column."""
    return ghg_cells.where(is_stated_total()).withColumn(
        "sector", paths.sector("base_name")
    )


def build_totals_fact(ghg_cells: DataFrame) -> DataFrame:
    """Sum the grand totals as ``tonnes`` per file; null if all values are null."""
    return sum_deduplicated(
        select_stated_totals(ghg_cells), ["file_id", *RUN_YEAR_KEY, "sector"], "tonnes"
    )


def sector_totals(ghg_cells: DataFrame) -> DataFrame:
    """Sum the grand totals as ``tonnes`` per run, year and sector; null if all values are null."""
    return sum_deduplicated(
        select_stated_totals(ghg_cells), [*RUN_YEAR_KEY, "sector"], "tonnes"
    )


def build_net_report(totals: DataFrame) -> DataFrame:
    """Aggregate totals of any finer grain to ``net_mt`` per run and year."""
    return group_sum(totals, RUN_YEAR_KEY, "tonnes", "net_mt", MILLION)


def with_cumulative(net_emissions: DataFrame) -> DataFrame:
    """Add ``cumulative_mt``, the running total of ``net_mt`` within each run."""
    return net_emissions.withColumn("cumulative_mt", running_total("net_mt", "run_id"))


def yearly_net(ghg_cells: DataFrame) -> DataFrame:
    """Compute ``net_mt`` per run and year directly from emission cells."""
    return build_net_report(
        sum_deduplicated(select_stated_totals(ghg_cells), RUN_YEAR_KEY, "tonnes")
    )


def net_for_complete_runs(ghg_cells: DataFrame, year: int) -> DataFrame:
    """Return ``net_mt`` in ``year`` for runs with a total for every sector in ``SECTOR_FILES``.

    Runs with a missing sector are excluded because their net would be over- or understated.
    """
    totals = sector_totals(ghg_cells.where(F.col("model_year") == year)).dropna(
        subset="tonnes"
    )
    n_known_sectors = F.count_if(F.col("sector").isin(*SECTOR_FILES))
    return (
        totals.groupBy("run_id")
        .agg(
            (F.sum("tonnes") / MILLION).alias("net_mt"),
            n_known_sectors.alias("n_named"),
        )
        .where(F.col("n_named") == len(SECTOR_FILES))
        .drop("n_named")
    )


def fact_ghg_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each emission file's grand total into ``output``, overwriting the input runs.

    ``sort_no`` orders the files of a run by year and then by tonnes.
    """
    cells = Tables(spark, data_dir).read("ghg_cells")
    sort_order = ["model_year", F.asc_nulls_last("tonnes"), "file_id"]
    return overwrite_runs(
        number_rows(build_totals_fact(cells), ["run_id"], sort_order, "sort_no"),
        cells,
        output,
    )


def ghg_net_and_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-sector net megatonnes per run and year, and a running total of reported years."""
    return with_cumulative(yearly_net(Tables(spark, data_dir).read("ghg_cells")))


def ghg_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return megatonnes per run and year, pivoted by sector, with the net total."""
    totals = sector_totals(Tables(spark, data_dir).read("ghg_cells"))
    return (
        totals.withColumn("mt", F.col("tonnes") / MILLION)
        .groupBy(*RUN_YEAR_KEY)
        .agg(*pivot_aggregates("sector", SECTOR_COLUMNS, "mt", others="other_mt"))
        .withColumn("net_mt", row_total(*SECTOR_COLUMNS.values(), "other_mt"))
    )
