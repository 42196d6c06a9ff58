"""Land-use transitions within a run, and profit and emissions per unit area of each land use."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.numbers import fill_missing, negate, percent, total
from landledger.operators import flows, matrix
from landledger.operators.exports import AFTER, newest_first
from landledger.operators.lookups import enrich_land_use
from landledger.operators.repeats import sum_deduplicated
from landledger.plans.area import (
    select_latest_margin,
    filter_yearly_crosstabs,
    yearly_land_use,
)
from landledger.plans.emission_detail import REPORTED_GROUPS, select_detail_cells
from landledger.plans.management import filter_management_rows, parse_labels
from landledger.sources.tables import Tables
from landledger.vocabulary import LAND_USE_CROSSTAB, RUN_YEAR_KEY

LAND_USE_YEAR = [*RUN_YEAR_KEY, "land_use"]


def aggregate_land_transitions(
    crosstab_cells: DataFrame, per: Sequence[str] = RUN_YEAR_KEY
) -> DataFrame:
    """Sum area by source and target label, using the latest land-use crosstab in each group."""
    cells = filter_yearly_crosstabs(crosstab_cells, LAND_USE_CROSSTAB)
    transitions = (
        matrix.select_first_file_cells(
            cells, per, [F.desc("model_year"), *newest_first()]
        )
        .where(matrix.in_body() & (F.col("area_km2") > 0))
        .withColumnsRenamed({"row_label": "from_label", "col_label": "to_label"})
        .dropna(subset=["from_label", "to_label"])
    )
    return sum_deduplicated(
        transitions, [*RUN_YEAR_KEY, "from_label", "to_label"], "area_km2"
    )


def get_land_use_areas(tables: Tables) -> DataFrame:
    """Return non-null, positive ``area_km2`` per run, year and reported land use."""
    areas = yearly_land_use(tables.read("crosstab_cells"), tables.lookup("land_uses"))
    return areas.where(F.col("area_km2") > 0).drop("n_margins")


def land_gains_and_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly area retained, gained and lost per land use, and its main loss destination."""
    source = F.col("from_label")
    target = F.col("to_label")
    area = F.col("area_km2")
    land_use = F.col("land_use")
    is_gain = source != land_use
    is_loss = target != land_use
    largest_loss = F.min(F.when(is_loss, F.struct((-area).alias("rank"), target)))
    return (
        aggregate_land_transitions(Tables(spark, data_dir).read("crosstab_cells"))
        .withColumn("land_use", F.explode(F.array_distinct(F.array(source, target))))
        .groupBy(*LAND_USE_YEAR)
        .agg(
            total(F.when(source == target, area)).alias("kept_km2"),
            total(F.when(is_gain, area)).alias("gained_km2"),
            total(F.when(is_loss, area)).alias("lost_km2"),
            largest_loss["to_label"].alias("main_destination"),
        )
    )


def land_change_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yearly land-use change into net change, exchange and shift.

    Net change alters the total area of each land use. Exchange is area swapped between two uses,
    and shift is area cycled among three or more. Neither affects the totals, so a large value of
    either suggests solver churn. The decomposition follows Pontius and Santacruz (2014).
    """
    source = F.col("from_label")
    target = F.col("to_label")
    area = F.col("area_km2")
    forward = F.col("forth")
    reverse = F.col("back")
    pairs = (
        aggregate_land_transitions(Tables(spark, data_dir).read("crosstab_cells"))
        .where(source != target)
        .groupBy(*RUN_YEAR_KEY, F.array_sort(F.array(source, target)).alias("pair"))
        .agg(
            total(F.when(source < target, area)).alias("forth"),
            total(F.when(source > target, area)).alias("back"),
        )
    )
    # Each pair is counted once for each of its two land uses, so the final sums are halved.
    gain = F.when(F.col("land_use") == F.get("pair", 0), reverse - forward).otherwise(
        forward - reverse
    )
    land_use_changes = (
        pairs.withColumn("land_use", F.explode("pair"))
        .groupBy(*LAND_USE_YEAR)
        .agg(
            F.sum(forward + reverse).alias("changed"),
            F.abs(F.sum(gain)).alias("net"),
            F.sum(2 * F.least(forward, reverse)).alias("exchange"),
            (F.sum(F.abs(gain)) - F.abs(F.sum(gain))).alias("shift"),
        )
    )
    components = ("changed", "net", "exchange", "shift")
    return land_use_changes.groupBy(*RUN_YEAR_KEY).agg(
        *[(F.sum(component) / 2).alias(f"{component}_km2") for component in components]
    )


def transition_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final use of each run's initial land by chaining its yearly crosstabs."""
    transitions = aggregate_land_transitions(
        Tables(spark, data_dir).read("crosstab_cells")
    )
    return flows.trace_flows(transitions).withColumnRenamed("label", "final_use")


def land_use_projection(
    spark: SparkSession, data_dir: str, n_steps: int = 20
) -> DataFrame:
    """Project each run's land use beyond its last year by repeating that year's transitions."""
    latest_transitions = aggregate_land_transitions(
        Tables(spark, data_dir).read("crosstab_cells"), per=["run_id"]
    )
    renames = {"label": "land_use", "model_year": "from_year"}
    return flows.project_flows(latest_transitions, n_steps).withColumnsRenamed(renames)


def management_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each land use under each management practice, per run and year."""
    tables = Tables(spark, data_dir)
    management_rows = parse_labels(filter_management_rows(tables.read("switch_rows")))
    managed_areas = sum_deduplicated(
        management_rows, [*LAND_USE_YEAR, "management"], "area_after"
    )
    total_areas = (
        select_latest_margin(
            filter_yearly_crosstabs(tables.read("crosstab_cells"), LAND_USE_CROSSTAB),
            AFTER,
        )
        .groupBy(*RUN_YEAR_KEY, F.col("label").alias("land_use"))
        .agg(F.sum("area_km2").alias("total_km2"))
    )
    managed_km2 = fill_missing("area_after")
    total_km2 = F.col("total_km2")
    return managed_areas.join(total_areas, LAND_USE_YEAR, "left").select(
        *LAND_USE_YEAR,
        "management",
        managed_km2.alias("managed_km2"),
        total_km2,
        F.when(total_km2 > 0, percent(managed_km2, total_km2)).alias("adoption_pct"),
    )


def land_use_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit (dollars) and emissions (tonnes) per square kilometre by land use and year."""
    tables = Tables(spark, data_dir)
    land_uses = tables.lookup("land_uses")

    def sum_by_land_use(cells: DataFrame, value: Column, name: str) -> DataFrame:
        enriched = enrich_land_use(cells, "row_label", land_uses)
        return sum_deduplicated(
            enriched.withColumn(name, fill_missing(value)), LAND_USE_YEAR, name
        )

    kind = F.col("money_kind")
    signed_amount = F.when(kind == "revenue", F.col("amount")).when(
        kind == "cost", negate("amount")
    )
    money_cells = matrix.with_extent(tables.read("money_cells")).where(matrix.in_body())
    emissions = select_detail_cells(tables.read("ghg_cells"), *REPORTED_GROUPS)
    area = F.col("area_km2")
    return (
        get_land_use_areas(tables)
        .join(
            sum_by_land_use(money_cells, signed_amount, "profit"), LAND_USE_YEAR, "left"
        )
        .join(
            sum_by_land_use(emissions, F.col("tonnes"), "tonnes"), LAND_USE_YEAR, "left"
        )
        .select(
            *LAND_USE_YEAR,
            area,
            (F.col("profit") / area).alias("profit_per_km2"),
            (F.col("tonnes") / area).alias("tonnes_per_km2"),
        )
    )
