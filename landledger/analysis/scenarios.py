"""Comparisons of runs against their targets, their baselines and each other."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.functions.numbers import fill_missing, total
from landledger.operators.hierarchy import resolve_roots
from landledger.operators.joins import broadcast_if_small, join_summary, join_targets
from landledger.operators.ranking import pareto_front
from landledger.plans.emission_totals import (
    net_for_complete_runs,
    sector_totals,
    yearly_net,
)
from landledger.plans.money import yearly_profit
from landledger.sources.tables import Tables
from landledger.storage.scratch import checkpoint
from landledger.vocabulary import (
    BILLION,
    HORIZON_YEAR,
    MILLION,
    RUN_YEAR_KEY,
    WATER_LIMIT_PCT,
)

# Below this level of avoided emissions, the cost per tonne is dominated by noise.
MIN_AVOIDED_MT = 0.001

# Runs are compared at six decimal places, so a profit bin holds at most 100,000 distinct values.
FRONTIER_DECIMALS = 6
FRONTIER_BIN_WIDTH_BN = 0.1


def add_final_outcomes(
    runs: DataFrame, ghg_cells: DataFrame, water_rows: DataFrame
) -> DataFrame:
    """Add each run's outcomes for its ``last_year`` of emissions data, or nulls if it has none."""
    final_emissions = (
        yearly_net(ghg_cells)
        .groupBy("run_id")
        .agg(
            F.max("model_year").alias("last_year"),
            F.max_by("net_mt", "model_year").alias("net_mt"),
            F.min(F.when(F.col("net_mt") <= 0, F.col("model_year"))).alias(
                "net_zero_year"
            ),
        )
    )
    breaches = (
        water_rows.where(F.col("share_pct") > WATER_LIMIT_PCT)
        .groupBy("run_id", F.col("model_year").alias("last_year"))
        .agg(F.count_distinct("region_name").alias("regions_over_limit"))
    )
    with_breaches = final_emissions.join(breaches, ["run_id", "last_year"], "left")
    outcomes = with_breaches.fillna(0, "regions_over_limit")
    target_met = F.col("net_mt") <= F.col("ghg_target_mt")
    return runs.join(outcomes, "run_id", "left").withColumn("target_met", target_met)


def get_baseline_facts(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each run's baseline facts keyed by its own id, excluding self-referencing runs."""
    has_other_baseline = F.col("baseline_run_id") != F.col("run_id")
    links = runs.where(has_other_baseline).select("run_id", "baseline_run_id")
    baseline_facts = facts.withColumnRenamed("run_id", "baseline_run_id")
    return join_targets(links, baseline_facts, "run_id", "baseline_run_id")


def scenario_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run: final net emissions vs. target, net-zero year, profit and water."""
    tables = Tables(spark, data_dir)
    inputs = map(tables.read, ("scenario_runs", "ghg_cells", "water_rows"))
    outcomes = checkpoint(add_final_outcomes(*inputs).drop("notes"))
    last_years = broadcast_if_small(
        outcomes.select("run_id", F.col("last_year").alias("model_year"))
    )
    final_cells = tables.read("money_cells").join(
        last_years, list(RUN_YEAR_KEY), "left_semi"
    )
    profit = yearly_profit(final_cells, tables.lookup("land_uses"))
    final_profit = profit.withColumnRenamed("model_year", "last_year")
    return outcomes.join(final_profit, ["run_id", "last_year"], "left").select(
        "run_id",
        "study",
        "last_year",
        "net_mt",
        "target_met",
        "net_zero_year",
        "profit_bn",
        "regions_over_limit",
    )


def scenario_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's sector emissions with its baseline's, for years present in both."""
    tables = Tables(spark, data_dir)
    mt = (fill_missing("tonnes") / MILLION).alias("run_mt")
    run_facts = checkpoint(
        sector_totals(tables.read("ghg_cells")).select(*RUN_YEAR_KEY, "sector", mt)
    )
    renamed = run_facts.withColumnRenamed("run_mt", "baseline_mt")
    baseline_facts = get_baseline_facts(tables.read("scenario_runs"), renamed)

    # Keep only years with rows from both sides; baseline_run_id is set only on baseline rows.
    run_year_window = Window.partitionBy(*RUN_YEAR_KEY)
    presence_cols = {
        "baseline_run_id": F.max("baseline_run_id").over(run_year_window),
        "any_own": F.max("run_mt").over(run_year_window),
    }
    return (
        run_facts.unionByName(baseline_facts, allowMissingColumns=True)
        .withColumns(presence_cols)
        .dropna(subset=list(presence_cols))
        .groupBy(*RUN_YEAR_KEY, "sector", "baseline_run_id")
        .agg(total("run_mt").alias("run_mt"), total("baseline_mt").alias("baseline_mt"))
        .withColumn("delta_mt", F.col("run_mt") - F.col("baseline_mt"))
    )


def abatement_cost_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's forgone profit per tonne of emissions avoided relative to its baseline."""
    tables = Tables(spark, data_dir)
    profit = yearly_profit(tables.read("money_cells"), tables.lookup("land_uses"))
    joined = yearly_net(tables.read("ghg_cells")).join(profit, list(RUN_YEAR_KEY))
    run_facts = checkpoint(joined.select(*RUN_YEAR_KEY, "net_mt", "profit_bn"))
    renamed = run_facts.withColumnsRenamed(
        {"net_mt": "baseline_mt", "profit_bn": "baseline_bn"}
    )
    avoided_mt = F.col("baseline_mt") - F.col("net_mt")
    forgone_bn = F.col("baseline_bn") - F.col("profit_bn")
    cost_per_tonne = F.when(
        avoided_mt > MIN_AVOIDED_MT, BILLION / MILLION * forgone_bn / avoided_mt
    )
    return run_facts.join(
        get_baseline_facts(tables.read("scenario_runs"), renamed), list(RUN_YEAR_KEY)
    ).select(
        *RUN_YEAR_KEY,
        "baseline_run_id",
        avoided_mt.alias("avoided_mt"),
        forgone_bn.alias("forgone_bn"),
        cost_per_tonne.alias("dollars_per_tonne"),
    )


def profit_emission_frontier(
    spark: SparkSession, data_dir: str, year: int = HORIZON_YEAR
) -> DataFrame:
    """Flag the runs on each study's Pareto frontier of profit versus net emissions."""
    tables = Tables(spark, data_dir)
    money_cells = tables.read("money_cells").where(F.col("model_year") == year)
    runs = checkpoint(
        tables.read("scenario_runs")
        .dropna(subset="study")
        .join(yearly_profit(money_cells, tables.lookup("land_uses")), "run_id")
        .join(net_for_complete_runs(tables.read("ghg_cells"), year), "run_id")
        .select("run_id", "study", "profit_bn", "net_mt")
    )
    points = runs.select(
        "*",
        F.round("profit_bn", FRONTIER_DECIMALS).alias("gain"),
        F.round("net_mt", FRONTIER_DECIMALS).alias("loss"),
    )
    frontier = pareto_front(points, ["study"], "gain", "loss", FRONTIER_BIN_WIDTH_BN)
    flagged = points.join(
        frontier.withColumn("on_frontier", F.lit(True)), frontier.columns, "left"
    )
    return flagged.select(*runs.columns, "on_frontier").fillna(False, "on_frontier")


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root of each run's baseline chain and count the runs that share that root."""
    links = (
        Tables(spark, data_dir)
        .read("scenario_runs")
        .select("run_id", "baseline_run_id")
    )
    roots = resolve_roots(links, "run_id", "baseline_run_id")
    family_sizes = roots.groupBy("root").agg(F.count("*").alias("family_size"))
    return join_summary(roots, family_sizes, ["root"], "left").select(
        "run_id", F.col("root").alias("root_run_id"), "depth", "family_size"
    )
