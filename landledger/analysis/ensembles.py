"""Ensemble statistics across runs.

The data can be heavily skewed by study or land use, so quantiles and distinct counts use
sketches that are built per partition and then merged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.numbers import percent
from landledger.operators.aggregates import pivot_aggregates
from landledger.operators.lookups import filter_in_lookup
from landledger.operators.repeats import deduplicate
from landledger.plans.area import (
    build_area_report,
    land_use_areas,
    build_margin_fact,
    start_and_end_margins,
    filter_yearly_crosstabs,
)
from landledger.plans.emission_detail import in_value_column
from landledger.plans.emission_totals import net_for_complete_runs, yearly_net
from landledger.sources.tables import Tables
from landledger.vocabulary import (
    BASE_YEAR,
    CROSSTAB_TOTALS,
    HORIZON_YEAR,
    LAND_USE_CROSSTAB,
)

CUBE_SETTINGS = ("study", "objective", "limit_mode")
BIN_WIDTHS = {"resolution": 1, "carbon_price": 50, "ghg_target_mt": 25}
AGREEMENT_PCT = 80

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# With 2**14 registers, a HyperLogLog distinct count has a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14


def compute_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the exact row count and one column per named approximate quantile for each key."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    summary = df.groupBy(*keys).agg(
        F.count("*").alias(count_col), estimates.alias("estimates")
    )
    quantile_cols = [
        F.get("estimates", i).alias(name) for i, name in enumerate(quantiles)
    ]
    return summary.select(*keys, count_col, *quantile_cols)


def ensemble_emission_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly net emissions by study, objective and limit mode, with all subtotals.

    ``level`` is a bitmask of the rolled-up settings: 4 = study, 2 = objective, 1 = limit mode.
    """
    tables = Tables(spark, data_dir)
    settings = [F.lower(name).alias(name) for name in CUBE_SETTINGS]
    runs = tables.read("scenario_runs").select("run_id", *settings).fillna("")
    grouping_sets = [["model_year"]]
    for name in CUBE_SETTINGS:
        grouping_sets += [[*keys, name] for keys in grouping_sets]
    return (
        yearly_net(tables.read("ghg_cells"))
        .join(runs, "run_id")
        .groupingSets(grouping_sets, "model_year", *CUBE_SETTINGS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.count("*").alias("n_runs"),
            F.avg("net_mt").alias("mean_mt"),
            F.min("net_mt").alias("min_mt"),
            F.max("net_mt").alias("max_mt"),
        )
        .select(
            "model_year",
            "level",
            *CUBE_SETTINGS,
            "n_runs",
            "mean_mt",
            "min_mt",
            "max_mt",
        )
        .fillna("")
    )


def ensemble_emission_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 5th and 95th percentiles of net emissions per study and year."""
    tables = Tables(spark, data_dir)
    runs = tables.read("scenario_runs").dropna(subset="study")
    net_emissions = yearly_net(tables.read("ghg_cells")).join(runs, "run_id")
    quantiles = {"p05_mt": 0.05, "p50_mt": 0.5, "p95_mt": 0.95}
    return compute_quantiles(
        net_emissions, ["study", "model_year"], "net_mt", "n_runs", quantiles
    )


def ensemble_land_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a study's runs agree that a land use ``grows`` or ``shrinks`` by 2050.

    The verdict is ``mixed`` unless at least 80% of runs change in the same direction.
    """
    tables = Tables(spark, data_dir)
    cells = filter_yearly_crosstabs(tables.read("crosstab_cells"), LAND_USE_CROSSTAB)
    margins = build_margin_fact(start_and_end_margins(cells, HORIZON_YEAR))
    areas = build_area_report(
        land_use_areas(margins, tables.lookup("land_uses")), "land_use"
    )
    endpoint_aggs = pivot_aggregates(
        "model_year", {BASE_YEAR: "start", HORIZON_YEAR: "end"}, "area_km2"
    )
    change = F.col("end") - F.col("start")
    threshold = F.col("n_runs") * AGREEMENT_PCT
    verdict = (
        F.when(F.col("n_growing") * 100 >= threshold, "grows")
        .when(F.col("n_shrinking") * 100 >= threshold, "shrinks")
        .otherwise("mixed")
    )
    return (
        areas.groupBy("run_id", "land_use")
        .agg(*endpoint_aggs)
        .join(tables.read("scenario_runs"), "run_id")
        .dropna(subset=["study", "start", "end"])
        .groupBy("study", "land_use")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(change > 0).alias("n_growing"),
            F.count_if(change < 0).alias("n_shrinking"),
            F.avg(change).alias("mean_change_km2"),
        )
        .withColumn("verdict", verdict)
    )


def setting_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of variance in 2050 net emissions explained by each setting alone.

    Runs are grouped by setting value, with numeric settings binned. ``explained_pct`` is the
    between-group share of the total variance, and ``range_mt`` is the range of the group means.
    """
    tables = Tables(spark, data_dir)
    group_exprs = {name: F.lower(name) for name in CUBE_SETTINGS}
    for name, width in BIN_WIDTHS.items():
        group_exprs[name] = F.floor(F.col(name) / width).cast("string")
    n = F.col("n")
    mean = F.col("mean")
    ss_between = F.sum(n * mean**2) - F.sum(n * mean) ** 2 / F.sum(n)
    return (
        net_for_complete_runs(tables.read("ghg_cells"), HORIZON_YEAR)
        .join(tables.read("scenario_runs").withColumns(group_exprs), "run_id")
        .unpivot("net_mt", list(group_exprs), "setting", "class")
        .dropna(subset="class")
        .groupBy("setting", "class")
        .agg(
            F.count("*").alias("n"),
            F.avg("net_mt").alias("mean"),
            F.var_pop("net_mt").alias("within"),
        )
        .groupBy("setting")
        .agg(
            F.sum(n).alias("n_runs"),
            F.count("*").alias("n_classes"),
            percent(ss_between, ss_between + F.sum(n * F.col("within"))).alias(
                "explained_pct"
            ),
            (F.max(mean) - F.min(mean)).alias("range_mt"),
        )
    )


def cell_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of non-zero emission cells by land use and source to validate new runs."""
    tables = Tables(spark, data_dir)
    keys = ["land_use", "source_code"]
    cells = tables.read("ghg_cells").where(
        in_value_column() & F.col("source_code").isNotNull() & (F.col("tonnes") != 0)
    )
    matched = filter_in_lookup(
        cells, "row_label", tables.lookup("land_uses"), "land_use"
    )
    deduped = deduplicate(
        matched.withColumnRenamed("row_label", "land_use"), *keys, "tonnes"
    )
    quantiles = {"p01_t": 0.01, "p50_t": 0.5, "p99_t": 0.99}
    return compute_quantiles(deduped, keys, "tonnes", "n_cells", quantiles)


def conversion_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct run counts for each land conversion, per decade and overall (``all``)."""
    cells = filter_yearly_crosstabs(
        Tables(spark, data_dir).read("crosstab_cells"), LAND_USE_CROSSTAB
    )
    source = F.col("row_label")
    target = F.col("col_label")
    is_total = source.isin(*CROSSTAB_TOTALS) | target.isin(*CROSSTAB_TOTALS)
    decade = F.floor(F.col("model_year") / 10) * 10
    sketches = (
        cells.where((F.col("area_km2") > 0) & (source != target) & ~is_total)
        .groupBy(
            source.alias("from_label"), target.alias("to_label"), decade.alias("decade")
        )
        .agg(F.hll_sketch_agg("run_id", SKETCH_LOG_REGISTERS).alias("runs"))
    )
    periods = F.array(F.format_string("%ds", "decade"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("from_label", "to_label", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("runs")).alias("approx_runs"))
    )
