"""Predict the probability that a region exceeds its water limit, before a run is executed.

Studies and regions are target-encoded for logistic regression using their breach rates in the
training runs. The rates are joined from a table, so region cardinality is not limited.
"""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.functions.numbers import fill_missing
from landledger.models.training import (
    TRAIN,
    feature_vector,
    held_out,
    indicator,
    model_path,
    split,
)
from landledger.operators.joins import join_summary
from landledger.plans.water import REGION_YEAR, peak_shares
from landledger.sources.tables import Tables
from landledger.storage.editions import Snapshot, SnapshotStore
from landledger.storage.scratch import checkpoint, new_scratch_path, store
from landledger.vocabulary import BASE_YEAR, WATER_LIMIT_PCT

log = logging.getLogger(__name__)

# Pseudo-count used to smooth each rate toward the rate at the next coarser level.
PRIOR_ROWS = 10.0

# Keeps the log-odds finite for a region with many rows that always or never breaches.
MIN_RATE = 1e-4

RIDGE_PENALTY = 1e-3
TOLERANCE = 1e-4


def aggregate_breach_history(train_df: DataFrame) -> DataFrame:
    """Count training ``rows`` and ``breaches`` per study and region. Null studies form a group."""
    return train_df.groupBy("study", "region_name").agg(
        F.count("*").alias("rows"), F.count_if("breached").alias("breaches")
    )


def with_features(
    examples: DataFrame,
    history: DataFrame,
    overall_rate: float,
    in_history: bool = False,
) -> DataFrame:
    """Add ``features``. With ``in_history``, each row's breach rates exclude its own run.

    This prevents target leakage: the years of a run are highly correlated, so including them would
    make the rates look more predictive in training than they are for a new run.
    """
    region_counts = history.groupBy("region_name").agg(
        F.sum("rows").alias("region_rows"), F.sum("breaches").alias("region_breaches")
    )
    pair_key = F.struct("study", "region_name").alias("pair")
    run_window = Window.partitionBy("run_id", "region_name")
    run_aggs = {"own_rows": F.count("*"), "own_breaches": F.count_if("breached")}
    with_run_counts = examples.withColumns(
        {
            name: agg.over(run_window) if in_history else F.lit(0)
            for name, agg in run_aggs.items()
        }
    )
    pair_counts = history.select(pair_key, "rows", "breaches")
    with_pair_counts = with_run_counts.select("*", pair_key).join(
        pair_counts, "pair", "left"
    )
    joined = join_summary(with_pair_counts, region_counts, ["region_name"], "left")

    def smoothed_rate(breaches_col: str, rows_col: str, prior: Column) -> Column:
        numerator = (
            fill_missing(breaches_col) - F.col("own_breaches") + PRIOR_ROWS * prior
        )
        return numerator / (fill_missing(rows_col) - F.col("own_rows") + PRIOR_ROWS)

    region_rate = smoothed_rate("region_breaches", "region_rows", F.lit(overall_rate))
    pair_rate = smoothed_rate("breaches", "rows", region_rate)
    years_since_base = F.col("model_year") - BASE_YEAR
    mode_flags = [indicator("limit_mode", "hard"), indicator("objective", "maxprofit")]
    features = feature_vector(
        pair_rate,
        _log_odds(pair_rate),
        _log_odds(region_rate),
        years_since_base,
        *mode_flags,
        *[flag * years_since_base for flag in mode_flags],
        fill_missing("carbon_price"),
        fill_missing("ghg_target_mt"),
    )
    return joined.select(*examples.columns, features.alias("features"))


def predict(examples: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add a breach ``probability`` from each row's region, year and settings via a saved model."""
    history = examples.sparkSession.read.parquet(f"{snapshot.folder}/history")
    model = LogisticRegressionModel.load(model_path(snapshot))
    scored = model.transform(
        with_features(examples, history, snapshot.notes["overall_rate"])
    )
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def classify_breaches(runs: DataFrame, water_rows: DataFrame, output: str) -> DataFrame:
    """Fit on the training runs, publish the model and history, and add ``probability`` to all rows.

    Records ``test_brier_score`` in the snapshot's notes. Nothing is published if the training
    split is empty.
    """
    columns = [*REGION_YEAR, "split", "breached"]
    examples = checkpoint(
        peak_shares(water_rows)
        .join(runs, "run_id")
        .withColumns(
            {"split": split(), "breached": F.col("share_pct") > WATER_LIMIT_PCT}
        )
        .select(
            *columns,
            "study",
            "limit_mode",
            "objective",
            "carbon_price",
            "ghg_target_mt",
        )
    )
    train_df = examples.where(F.col("split") == TRAIN)
    n_rows, n_breaches = train_df.agg(F.count("*"), F.count_if("breached")).first()
    if n_rows == 0:
        return examples.select(
            *columns, F.lit(None).cast("double").alias("probability")
        )

    overall_rate = (n_breaches + 0.5) / (n_rows + 1)
    label = F.col("breached").cast("double")
    with SnapshotStore(runs.sparkSession, output).publishing(
        overall_rate=overall_rate
    ) as snapshot:
        history = store(
            aggregate_breach_history(train_df), f"{snapshot.folder}/history"
        )
        features_df = with_features(train_df, history, overall_rate, in_history=True)
        estimator = LogisticRegression(
            family="binomial", regParam=RIDGE_PENALTY, tol=TOLERANCE
        )
        model = estimator.fit(
            checkpoint(features_df.select("features", label.alias("label")))
        )
        model.save(model_path(snapshot))

        scored = checkpoint(predict(examples, snapshot).select(*columns, "probability"))
        brier_score = held_out(scored, F.avg((F.col("probability") - label) ** 2))
        snapshot.notes["test_brier_score"] = brier_score
    log.info("Held-out Brier score of the water risk model: %s", brier_score)
    return scored


def water_breach_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the water limit breach probability per region and year from run settings alone."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "water-risk")
    return classify_breaches(
        tables.read("scenario_runs"), tables.read("water_rows"), output
    )


def _log_odds(rate: Column) -> Column:
    return F.log((rate + MIN_RATE) / (1 - rate + MIN_RATE))
