"""Learn interpretable rules that describe the settings under which runs succeed.

Uses sequential covering with FOIL information gain (Quinlan, 1990): each rule is grown greedily by
adding the highest-gain condition, the runs it covers are removed, and the next rule is learned from
the remainder. Runs are pre-aggregated by the conditions they satisfy, so each search step is a
single aggregation over those groups that returns a count per condition.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.models.training import TEST, TRAIN, split
from landledger.plans.emission_totals import net_for_complete_runs
from landledger.sources.tables import Tables
from landledger.storage.scratch import checkpoint
from landledger.vocabulary import HORIZON_YEAR, WATER_LIMIT_PCT

CATEGORICAL_SETTINGS = ("study", "limit_mode", "objective")
NUMERIC_SETTINGS = ("carbon_price", "ghg_target_mt", "resolution")
SPLIT_QUANTILES = [step / 8 for step in range(1, 8)]

# Minimum support per rule (fraction and count of training runs) and minimum gain per condition.
MIN_SUPPORT = 0.05
MIN_RUNS = 5
MIN_GAIN_BITS = 2.0


@dataclass(frozen=True)
class Condition:
    """A predicate that compares one setting with a value. A null setting never matches."""

    setting: str
    relation: str
    value: str | float

    def holds(self) -> Column:
        setting = F.col(self.setting)
        if self.relation == "=":
            return F.lower(setting) == self.value
        return setting >= self.value if self.relation == ">=" else setting < self.value

    def __str__(self) -> str:
        formatted_value = (
            repr(self.value) if isinstance(self.value, str) else f"{self.value:g}"
        )
        return f"{self.setting} {self.relation} {formatted_value}"


def generate_candidate_conditions(train_df: DataFrame) -> tuple[list[Condition], float]:
    """Return the candidate conditions and the minimum number of runs a rule must cover.

    Categorical values below the minimum support are skipped, leaving at most twenty per setting.
    """
    quantiles = [
        F.percentile_approx(name, SPLIT_QUANTILES) for name in NUMERIC_SETTINGS
    ]
    n_runs, *split_points = train_df.agg(F.count("*"), *quantiles).first()
    min_runs = max(MIN_SUPPORT * n_runs, MIN_RUNS)
    frequent_values = (
        train_df.unpivot([], list(CATEGORICAL_SETTINGS), "setting", "choice")
        .groupBy("setting", F.lower("choice").alias("choice"))
        .count()
        .where(F.col("choice").isNotNull() & (F.col("count") >= min_runs))
    )
    conditions = [
        Condition(setting, "=", choice)
        for setting, choice, _ in sorted(frequent_values.collect())
    ]
    for setting, values in zip(NUMERIC_SETTINGS, split_points, strict=True):
        thresholds = sorted({float(f"{value:.2g}") for value in values or ()})
        conditions += [
            Condition(setting, op, value) for value in thresholds for op in (">=", "<")
        ]
    return conditions, min_runs


def discover_rules(
    runs: DataFrame, max_rules: int = 3, max_conditions: int = 4
) -> DataFrame:
    """Learn rules that predict ``success`` from run settings and evaluate them on held-out runs.

    Each run is assigned to the first rule it matches. The last rule, ``otherwise``, is the default.
    """
    dataset = runs.dropna(subset="success").withColumn("split", split())
    dataset = checkpoint(
        dataset.select(*CATEGORICAL_SETTINGS, *NUMERIC_SETTINGS, "success", "split")
    )
    conditions, min_runs = generate_candidate_conditions(
        dataset.where(F.col("split") == TRAIN)
    )
    groups = checkpoint(_group_by_conditions(dataset, conditions))

    rules = []
    uncovered = groups.where(F.col("split") == TRAIN)
    while len(rules) < max_rules and (
        rule := _grow_rule(uncovered, min_runs, max_conditions)
    ):
        rules.append(rule)
        uncovered = uncovered.where(~_matches_rule(rule))

    rule_texts = [_format_rule([conditions[i] for i in rule]) for rule in rules] + [
        "otherwise"
    ]
    cases = [
        F.when(_matches_rule(rule), rule_no)
        for rule_no, rule in enumerate(rules, start=1)
    ]
    return (
        groups.withColumn("rule_no", F.coalesce(*cases, F.lit(len(rule_texts))))
        .withColumn("rule", F.element_at(F.lit(rule_texts), F.col("rule_no")))
        .groupBy("rule_no", "rule")
        .agg(*_split_metrics(TRAIN), *_split_metrics(TEST))
    )


def scenario_rule_discovery(
    spark: SparkSession, data_dir: str, year: int = HORIZON_YEAR
) -> DataFrame:
    """Find the settings under which runs meet their emission target and all regional water limits.

    Runs that stopped early, or lack a sector or water data for ``year``, are excluded because
    their outcome is unknown.
    """
    tables = Tables(spark, data_dir)
    water = (
        tables.read("water_rows")
        .where(F.col("model_year") == year)
        .dropna(subset=["region_name", "share_pct"])
        .groupBy("run_id")
        .agg(F.max("share_pct").alias("peak_pct"))
    )
    net_emissions = net_for_complete_runs(tables.read("ghg_cells"), year)
    runs = (
        tables.read("scenario_runs").join(net_emissions, "run_id").join(water, "run_id")
    )
    success = (F.col("net_mt") <= F.col("ghg_target_mt")) & (
        F.col("peak_pct") <= WATER_LIMIT_PCT
    )
    return discover_rules(
        runs.dropna(subset="ghg_target_mt").withColumn("success", success)
    )


def _group_by_conditions(runs: DataFrame, conditions: Sequence[Condition]) -> DataFrame:
    """Count ``runs`` and ``successes`` by split and ``met``, the indices of matching conditions."""
    matches = F.array(
        *[F.when(condition.holds(), i) for i, condition in enumerate(conditions)]
    )
    return runs.groupBy(
        "split", F.array_compact(matches).cast("array<int>").alias("met")
    ).agg(F.count("*").alias("runs"), F.count_if("success").alias("successes"))


def _grow_rule(groups: DataFrame, min_runs: float, max_conditions: int) -> list[int]:
    """Greedily select condition indices for one rule; empty if none reaches the minimum gain."""
    rule = []
    while len(rule) < max_conditions:
        gains = _compute_information_gains(groups.where(_matches_rule(rule)), min_runs)
        best_index = max(sorted(gains), key=gains.get, default=None)
        if best_index is None or gains[best_index] < MIN_GAIN_BITS:
            break
        rule.append(best_index)
    return rule


def _compute_information_gains(groups: DataFrame, min_runs: float) -> dict[int, float]:
    """Return the information gain, in bits, of each condition that meets the minimum support."""
    # The null condition matches every run, so it provides the baseline success rate.
    exploded = groups.withColumn(
        "condition", F.explode(F.array_append("met", F.lit(None)))
    )
    totals = (
        exploded.groupBy("condition").agg(F.sum("runs"), F.sum("successes")).collect()
    )
    rates = {condition: successes / runs for condition, runs, successes in totals}
    return {
        condition: successes * math.log2(rates[condition] / rates[None])
        for condition, runs, successes in totals
        if condition is not None and successes and runs >= min_runs
    }


def _matches_rule(rule: Sequence[int]) -> Column:
    return (
        F.array_size(F.array_except(F.lit(list(rule)).cast("array<int>"), "met")) == 0
    )


def _format_rule(conditions: Sequence[Condition]) -> str:
    # Keep the last bound per setting and operator: it can only have added gain by being tighter.
    tightest = {
        (condition.setting, condition.relation): condition for condition in conditions
    }
    return " and ".join(map(str, tightest.values()))


def _split_metrics(split_name: str) -> list[Column]:
    def split_sum(name: str) -> Column:
        return F.sum(F.when(F.col("split") == split_name, F.col(name)).otherwise(0))

    rate = F.try_divide(split_sum("successes"), split_sum("runs"))
    return [
        split_sum("runs").alias(f"{split_name}_runs"),
        rate.alias(f"{split_name}_success_rate"),
    ]
