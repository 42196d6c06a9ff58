"""Emission sources, drivers of change and cumulative totals for each run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.analysis.land import LAND_USE_YEAR, get_land_use_areas
from landledger.functions.numbers import percent
from landledger.operators.repeats import sum_deduplicated
from landledger.operators.series import interpolate_years
from landledger.plans.emission_detail import sum_megatonnes, select_reported_cells
from landledger.plans.emission_totals import with_cumulative, yearly_net
from landledger.sources.tables import Tables
from landledger.storage.scratch import checkpoint
from landledger.vocabulary import AGRICULTURE, MILLION, RUN_YEAR_KEY


def annual_carbon_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net and cumulative emissions per calendar year, comparable across time steps."""
    net_emissions = yearly_net(Tables(spark, data_dir).read("ghg_cells"))
    return with_cumulative(interpolate_years(net_emissions, ["run_id"], "net_mt"))


def top_emission_sources(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the top-emitting (land use, source) pairs per run and year, with share of total."""
    cells = select_reported_cells(Tables(spark, data_dir), AGRICULTURE, named=True)
    tonnes = F.col("tonnes")
    pairs = sum_deduplicated(
        cells.where(tonnes != 0), [*LAND_USE_YEAR, "source"], "tonnes"
    )
    pairs = checkpoint(pairs.where(F.col("source").isNotNull() & (tonnes > 0)))
    totals = pairs.groupBy(*RUN_YEAR_KEY).agg(F.sum(tonnes).alias("all_tonnes"))
    # Round so that sums differing only by floating-point error tie, then break ties by name.
    rank_window = Window.partitionBy(*RUN_YEAR_KEY).orderBy(
        F.round(tonnes, 2).desc(), "land_use", "source"
    )
    return (
        pairs.withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top)
        .join(totals, list(RUN_YEAR_KEY))
        .select(
            *RUN_YEAR_KEY,
            "rank_no",
            "land_use",
            "source",
            (tonnes / MILLION).alias("mt"),
            percent(tonnes, "all_tonnes").alias("share_pct"),
        )
    )


def emission_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each land use's change in emissions into an area effect and an intensity effect.

    Each factor's change is weighted by the mean of the other, so the two effects add up exactly.
    """
    tables = Tables(spark, data_dir)
    emissions = sum_megatonnes(select_reported_cells(tables, AGRICULTURE), "land_use")
    intensities = emissions.join(get_land_use_areas(tables), LAND_USE_YEAR).select(
        "run_id",
        "land_use",
        F.col("model_year").alias("year"),
        "mt",
        F.col("area_km2").alias("area"),
        (F.col("mt") / F.col("area_km2")).alias("intensity"),
    )
    value_cols = ("year", "mt", "area", "intensity")
    endpoints = intensities.groupBy("run_id", "land_use").agg(
        *[F.min_by(name, "year").alias(f"first_{name}") for name in value_cols],
        *[F.max_by(name, "year").alias(f"last_{name}") for name in value_cols],
    )
    change = {
        name: F.col(f"last_{name}") - F.col(f"first_{name}") for name in value_cols
    }
    mean = {
        name: (F.col(f"first_{name}") + F.col(f"last_{name}")) / 2
        for name in value_cols
    }
    return endpoints.where(change["year"] > 0).select(
        "run_id",
        "land_use",
        "first_year",
        "last_year",
        change["mt"].alias("change_mt"),
        (change["area"] * mean["intensity"]).alias("area_effect_mt"),
        (change["intensity"] * mean["area"]).alias("intensity_effect_mt"),
    )
