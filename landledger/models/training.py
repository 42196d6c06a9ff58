"""Shared model helpers: train/test split, feature encoding and model paths."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.storage.editions import Snapshot

TRAIN = "train"
TEST = "test"
HOLDOUT_MODULUS = 5


def split() -> Column:
    """Assign every fifth run to ``test`` and the rest to ``train``. No run spans both splits."""
    return F.when(F.col("run_id") % HOLDOUT_MODULUS == 0, TEST).otherwise(TRAIN)


def held_out(predictions: DataFrame, metric: Column) -> float | None:
    """Evaluate an aggregate metric on the test split. Return None if the split is empty."""
    return predictions.where(F.col("split") == TEST).agg(metric).first()[0]


def indicator(setting: str, value: str) -> Column:
    """Return 1 if the lowercased setting equals ``value``, and 0 if it differs or is null."""
    return F.lower(setting).eqNullSafe(value).cast("double")


def feature_vector(*features: Column | str) -> Column:
    """Assemble numeric columns into an ML feature vector. Inputs must not be null."""
    return array_to_vector(F.array(*features))


def model_path(snapshot: Snapshot) -> str:
    """Return the path of the fitted model in a snapshot."""
    return f"{snapshot.folder}/model"
