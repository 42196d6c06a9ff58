"""Test models against simple baselines on held-out runs and on synthetic data with known labels."""

from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from landledger.models import clusters, emulator, plausibility, rules, water_risk
from landledger.sources.tables import Tables
from landledger.storage.editions import SnapshotStore, read_published
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)

EMULATED_RUNS_SQL = """
-- uses: complete_nets
SELECT run_id,
       CASE WHEN net_mt IS NULL THEN 'score' WHEN run_id % 5 = 0 THEN 'test' ELSE 'train' END,
       net_mt
FROM scenario_runs LEFT JOIN complete_nets USING (run_id)
WHERE isfinite(ghg_target_mt) AND isfinite(carbon_price)
"""

BREACHES_SQL = """
-- uses: water_lines
SELECT run_id, model_year, region_name, CASE WHEN run_id % 5 = 0 THEN 'test' ELSE 'train' END,
       max(share_pct) > 100
FROM water_lines JOIN scenario_runs USING (run_id)
WHERE region_name IS NOT NULL AND share_pct IS NOT NULL GROUP BY ALL
"""

# Runs that reach 2030, whose matrices have consistent dimensions and end with a totals row, and
# whose closing areas are all non-null with labels found in the lookup table.
VALID_RUNS_SQL = """
-- uses: money_matrix, crosstab_matrix
WITH last_rows AS (
    SELECT run_id, model_year, money_kind AS kind, n_rows, n_cols, row_label, true AS is_usable
    FROM money_matrix WHERE row_no = n_rows
    UNION ALL
    SELECT run_id, model_year, base_name, row_no, max(col_no) OVER file, row_label, true
    FROM ghg_cells WINDOW file AS (PARTITION BY file_id) QUALIFY row_no = max(row_no) OVER file
    UNION ALL
    SELECT run_id, model_year, base_name, n_rows, n_cols, row_label,
           land_use IS NOT NULL AND area_km2 IS NOT NULL
    FROM crosstab_matrix LEFT JOIN land_uses ON land_use = col_label
    WHERE row_no = n_rows AND col_no < n_cols
      AND base_name = 'crosstab-lumap' AND year_type = 'single_year'
)
SELECT run_id FROM last_rows GROUP BY run_id
HAVING bool_or(model_year = 2030) AND count(DISTINCT (kind, n_rows, n_cols)) = count(DISTINCT kind)
   AND bool_and(is_usable AND lower(row_label) IN ('total', 'all', 'sum'))
ORDER BY run_id DESC
"""

FINAL_MIXES_SQL = """
-- uses: newest_crosstabs
SELECT run_id, sum(area_km2 * (land_group = 'Crop')::INT) / sum(area_km2),
       sum(area_km2 * (land_group = 'Livestock')::INT) / sum(area_km2),
       sum(area_km2 * (land_group = 'Unallocated')::INT) / sum(area_km2),
       sum(area_km2 * (land_group = 'Non-Agricultural Landuse')::INT) / sum(area_km2)
FROM (SELECT * FROM newest_crosstabs WHERE base_name = 'crosstab-lumap'
      QUALIFY model_year = max(model_year) OVER (PARTITION BY run_id))
JOIN land_uses ON land_use = col_label
WHERE row_no = n_rows AND area_km2 > 0 GROUP BY ALL
"""


def with_settings(result_df, data_dir) -> pd.DataFrame:
    settings = pd.read_parquet(f"{data_dir}/scenario_runs.parquet")
    return result_df.toPandas().merge(settings, on="run_id")


def mean_square(errors) -> float:
    return float(np.mean(np.square(errors)))


def within_group_sum_of_squares(groups) -> float:
    """Return the sum of squared distances from each row to its group mean."""
    return sum(np.var(np.asarray(group), axis=0).sum() * len(group) for group in groups)


def test_emulator_rmse_is_no_worse_than_least_squares(spark, ensemble_dir, tmp_path):
    scored_df = emulator.emission_emulator(spark, ensemble_dir, str(tmp_path))
    runs = with_settings(scored_df, ensemble_dir)
    design_matrix = np.column_stack(
        [
            np.ones(len(runs)),
            runs.ghg_target_mt,
            runs.carbon_price,
            runs.limit_mode == "hard",
        ]
    )
    train = runs.split == "train"
    test = runs.split == "test"
    coefficients = np.linalg.lstsq(design_matrix[train], runs.actual_mt[train])[0]
    rmse = mean_square((runs.predicted_mt - runs.actual_mt)[test]) ** 0.5
    assert (
        rmse
        <= mean_square(design_matrix[test] @ coefficients - runs.actual_mt[test]) ** 0.5
    )

    snapshot = SnapshotStore(spark, str(tmp_path)).current()
    assert snapshot.notes["test_rmse_mt"] == pytest.approx(rmse)
    unseen_df = spark.sql(
        "SELECT 'hard' limit_mode, 100d carbon_price, explode(array(-50d, 0d)) ghg_target_mt"
    )
    strict_target, lax_target = emulator.predict(unseen_df, snapshot).collect()
    assert strict_target.predicted_mt < lax_target.predicted_mt


def test_emulator_scores_every_run_with_valid_settings(spark, dirty_dir):
    rows = collect_sorted_rows(emulator.emission_emulator(spark, dirty_dir))
    assert_same_rows(
        [row[:3] for row in rows], fetch_sql_rows(EMULATED_RUNS_SQL, dirty_dir)
    )
    assert np.isfinite([row[3] for row in rows]).all()


@pytest.mark.parametrize(
    ("nets", "predicted"),
    [
        ({5: 1.0}, None),
        ({1: 3.0, 5: 1e9}, 3.0),
        ({1: 0.0, 2: 0.0}, 0.0),
        ({1: 1.0, 2: 3.0}, 2.0),
    ],
)
def test_emulator_fits_on_training_runs_only(spark, tmp_path, nets, predicted):
    settings = [
        {"run_id": run, "carbon_price": 1.0, "ghg_target_mt": 2.0} for run in (1, 2, 5)
    ]
    runs_df = spark.createDataFrame(make_arrow_table("scenario_runs", settings))
    labels_df = spark.createDataFrame(
        list(nets.items()), "run_id bigint, net_mt double"
    )
    scored_df = emulator.train_and_predict(runs_df, labels_df, str(tmp_path))
    assert_same_rows(collect_sorted_rows(scored_df, "predicted_mt"), [(predicted,)] * 3)


def test_water_risk_outperforms_study_and_region_base_rate(
    spark, ensemble_dir, tmp_path
):
    scored_df = water_risk.water_breach_classifier(spark, ensemble_dir, str(tmp_path))
    rows = with_settings(scored_df, ensemble_dir).fillna({"study": "none"})
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    rates = train.groupby(["study", "region_name"]).breached.mean().rename("rate")
    baseline = test.join(rates, on=["study", "region_name"]).rate.fillna(
        train.breached.mean()
    )
    brier_score = mean_square(test.probability - test.breached)
    assert brier_score < mean_square(baseline - test.breached)
    snapshot = SnapshotStore(spark, str(tmp_path)).current()
    assert snapshot.notes["test_brier_score"] == pytest.approx(brier_score)


def test_water_risk_scores_every_row_and_ignores_test_labels(
    spark, dirty_dir, tmp_path
):
    scored = collect_sorted_rows(water_risk.water_breach_classifier(spark, dirty_dir))
    assert_same_rows(
        [row[:5] for row in scored], fetch_sql_rows(BREACHES_SQL, dirty_dir)
    )
    assert all(0 <= row[5] <= 1 for row in scored)

    tables = Tables(spark, dirty_dir)
    zeroed_test_share = F.expr("IF(run_id % 5 = 0, share_pct * 0, share_pct)")
    modified_df = tables.read("water_rows").withColumn("share_pct", zeroed_test_share)
    runs_df = tables.read("scenario_runs")
    rescored = collect_sorted_rows(
        water_risk.classify_breaches(runs_df, modified_df, str(tmp_path))
    )
    assert [row[5] for row in rescored] == pytest.approx(
        [row[5] for row in scored], abs=1e-6
    )


@pytest.mark.parametrize(
    ("shares", "probability"),
    [({5: 120.0}, None), ({1: 9.0, 5: 120.0}, 0.0), ({1: 120.0, 5: 9.0}, 1.0)],
)
def test_water_risk_handles_empty_or_single_row_training_set(
    spark, tmp_path, shares, probability
):
    rows = [
        {"run_id": run, "model_year": 2020, "region_name": f"r{run}", "share_pct": pct}
        for run, pct in shares.items()
    ]
    runs_df = spark.createDataFrame(
        make_arrow_table("scenario_runs", [{"run_id": run} for run in shares])
    )
    water_df = spark.createDataFrame(make_arrow_table("water_rows", rows))
    scored_df = water_risk.classify_breaches(runs_df, water_df, str(tmp_path))
    assert collect_sorted_rows(scored_df, "probability") == [(probability,)] * len(
        shares
    )


def test_clusters_converge_with_variance_no_higher_than_quartiles(
    spark, ensemble_dir, tmp_path
):
    runs = clusters.scenario_clusters(spark, ensemble_dir, str(tmp_path)).toPandas()
    runs = runs.sort_values(["planted_share", "run_id"])
    shares = runs[list(clusters.SHARE_COLUMNS.values())]
    means = shares.groupby(runs.cluster).mean()
    distances = ((shares.to_numpy()[:, None] - means.to_numpy()) ** 2).sum(axis=2)
    assert (means.index[distances.argmin(axis=1)] == runs.cluster).mean() >= 0.95

    cluster_groups = [group for _, group in shares.groupby(runs.cluster)]
    assert within_group_sum_of_squares(cluster_groups) <= within_group_sum_of_squares(
        np.array_split(shares.to_numpy(), 4)
    )
    centroids_df = read_published(spark, str(tmp_path)).drop("n_runs")
    assert_same_rows(centroids_df.collect(), means.itertuples())


def test_clusters_cover_every_run_with_a_final_land_mix(spark, dirty_dir):
    rows = collect_sorted_rows(clusters.scenario_clusters(spark, dirty_dir))
    assert_same_rows(
        [row[:5] for row in rows], fetch_sql_rows(FINAL_MIXES_SQL, dirty_dir)
    )
    assert {row[5] for row in rows} <= {0, 1, 2, 3}


def test_identical_land_mixes_share_a_cluster(spark, tmp_path):
    mixes_df = spark.createDataFrame(
        [(run, 1.0, 0.0, 0.0, 0.0) for run in (1, 2)],
        ["run_id", *clusters.SHARE_COLUMNS.values()],
    )
    assert collect_sorted_rows(
        clusters.cluster(mixes_df, str(tmp_path)), "cluster"
    ) == [(0,), (0,)]


def test_flags_runs_with_an_anomalous_series(spark, tmp_path):
    """All series in a run share a scale and trend, except one series in each anomalous run.

    Run 998 has only one series, and run 999 has none.
    """
    inverted_trend = {3: "cost_dollars", 40: "planted_km2"}
    wrong_unit = {77: "revenue_dollars"}
    rng, rows = Random(8), []
    for run in range(150):
        scale = rng.uniform(1, 1000)
        trend = 0.2 if run in inverted_trend else rng.uniform(-0.25, 0.25)
        for step, name in product(range(-2, 3), plausibility.SERIES):
            factor = 1 + step * (-trend if inverted_trend.get(run) == name else trend)
            level = scale * (1000 if wrong_unit.get(run) == name else 1)
            if run in inverted_trend or rng.random() < 0.9:
                rows.append(
                    (run, 2030 + 10 * step, name, level * (factor + rng.gauss(0, 0.01)))
                )
    rows.append((998, 2050, "cost_dollars", 500.0))
    schema = "run_id bigint, model_year int, series string, value double"
    runs_df = spark.createDataFrame(
        make_arrow_table("scenario_runs", [{"run_id": 999}])
    )

    scored_df = plausibility.flag_anomalous_runs(
        runs_df, spark.createDataFrame(rows, schema), str(tmp_path)
    )
    assert collect_sorted_rows(
        scored_df.where("flagged AND run_id < 900"), "run_id", "series", "aspect"
    ) == [
        *[(*anomaly, "course") for anomaly in inverted_trend.items()],
        *[(*anomaly, "level") for anomaly in wrong_unit.items()],
    ]
    assert collect_sorted_rows(
        scored_df.where("run_id > 900"), "run_id", "flagged"
    ) == [
        (998, True),
        (999, None),
    ]


def test_anomaly_detection_returns_one_row_per_run_on_dirty_data(
    spark, dirty_dir, dirty_tables
):
    scores = collect_sorted_rows(
        plausibility.implausible_run_detection(spark, dirty_dir), "run_id", "score"
    )
    assert len(dict(scores)) == len(scores)
    assert dict(scores).keys() >= {run[0] for run in dirty_tables["scenario_runs"]}
    assert np.isfinite([score for _, score in scores if score is not None]).all()


def test_known_rule_is_recovered_and_holds_on_test_runs(spark):
    rng = Random(9)
    settings = [
        {
            "run_id": run,
            "study": rng.choice([None, "north", f"one-off {run}"]),
            "limit_mode": rng.choice(["hard", "HARD", "soft", None]),
            "carbon_price": rng.choice([None, 0.0, 50.0, 100.0, 150.0]),
            "ghg_target_mt": rng.uniform(-100, 100),
        }
        for run in range(1000)
    ]
    success = F.expr("lower(limit_mode) <=> 'hard' AND (carbon_price >= 100) <=> true")
    runs_df = spark.createDataFrame(make_arrow_table("scenario_runs", settings))
    rules_df = rules.discover_rules(runs_df.withColumn("success", success))
    assert collect_sorted_rows(rules_df, "rule_no", "rule", "test_success_rate") == [
        (1, "carbon_price >= 100 and limit_mode = 'hard'", 1.0),
        (2, "otherwise", 0.0),
    ]
    assert (
        sum(map(sum, collect_sorted_rows(rules_df, "train_runs", "test_runs"))) == 1000
    )


def test_discovered_rules_outperform_default_rule_on_test_runs(spark, ensemble_dir):
    *discovered_rules, default_rule = collect_sorted_rows(
        rules.scenario_rule_discovery(spark, ensemble_dir),
        "rule_no",
        "test_runs",
        "test_success_rate",
    )
    n_successes = sum(n_runs * (rate or 0) for _, n_runs, rate in discovered_rules)
    assert (
        n_successes / sum(n_runs for _, n_runs, _ in discovered_rules)
        > 2 * default_rule[2]
    )
