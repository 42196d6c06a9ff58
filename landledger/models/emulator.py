"""A fast surrogate for the scenario model: predicts a run's final net emission from settings."""

import logging

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.models.training import (
    TRAIN,
    feature_vector,
    held_out,
    indicator,
    model_path,
    split,
)
from landledger.plans.emission_totals import net_for_complete_runs
from landledger.sources.tables import Tables
from landledger.storage.editions import Snapshot, SnapshotStore
from landledger.storage.scratch import checkpoint, new_scratch_path
from landledger.vocabulary import HORIZON_YEAR

log = logging.getLogger(__name__)

REQUIRED_SETTINGS = ["ghg_target_mt", "carbon_price"]

# Just enough regularisation to keep the normal equations solvable when features are collinear.
RIDGE_PENALTY = 1e-6


def build_features() -> Column:
    """Build the features: target, carbon price, a hard-limit indicator and its interactions."""
    target = F.col("ghg_target_mt")
    price = F.col("carbon_price")
    is_hard = indicator("limit_mode", "hard")
    return feature_vector(
        target, price, is_hard, is_hard * target, is_hard * price
    ).alias("features")


def predict(runs: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``predicted_mt`` to actual runs or hypothetical settings, using a saved emulator."""
    model = LinearRegressionModel.load(model_path(snapshot))
    return model.transform(runs.select("*", build_features())).drop("features")


def train_and_predict(
    runs: DataFrame, net_emissions: DataFrame, output: str
) -> DataFrame:
    """Fit on the training runs with a ``net_mt``, publish the model, and predict for every run.

    ``test_rmse_mt`` is recorded in the snapshot's notes. Nothing is published if the training set
    is empty.
    """
    columns = ["run_id", "split", "actual_mt"]
    examples = checkpoint(
        runs.dropna(subset=REQUIRED_SETTINGS)
        .join(net_emissions.withColumnRenamed("net_mt", "actual_mt"), "run_id", "left")
        .withColumn("split", F.when(F.isnull("actual_mt"), "score").otherwise(split()))
        .select(*columns, *REQUIRED_SETTINGS, "limit_mode")
    )
    training = examples.where(F.col("split") == TRAIN)
    if training.isEmpty():
        return examples.select(
            *columns, F.lit(None).cast("double").alias("predicted_mt")
        )

    regression = LinearRegression(
        labelCol="actual_mt",
        predictionCol="predicted_mt",
        regParam=RIDGE_PENALTY,
        solver="normal",
    )
    with SnapshotStore(runs.sparkSession, output).publishing() as snapshot:
        regression.fit(training.select("actual_mt", build_features())).save(
            model_path(snapshot)
        )
        predictions = predict(examples, snapshot).select(*columns, "predicted_mt")
        rmse = F.sqrt(F.avg((F.col("predicted_mt") - F.col("actual_mt")) ** 2))
        snapshot.notes["test_rmse_mt"] = held_out(predictions, rmse)
    log.info("Held-out error of the emulator: %s Mt", snapshot.notes["test_rmse_mt"])
    return predictions


def emission_emulator(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each run's 2050 net emission, including the runs that have no result yet."""
    tables = Tables(spark, data_dir)
    net_emissions = net_for_complete_runs(tables.read("ghg_cells"), HORIZON_YEAR)
    return train_and_predict(
        tables.read("scenario_runs"),
        net_emissions,
        output or new_scratch_path(spark, "emulator"),
    )
