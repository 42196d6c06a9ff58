"""Residuals of each value in an observation, conditional on the observation's other values.

Observations have ``values``, a fixed-length array with nullable elements, and an ``aspect``, one
of a few categories that are modelled separately. Each aspect is fitted with a multivariate normal
distribution, using robust estimates so that the outliers being detected do not skew it. Only
percentiles and mean products are collected to the driver, so the fit scales to any number of
observations.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions.numbers import fill_missing

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
INTERDECILE_RANGE_SIGMAS = 2.563

# Values more than this many standard deviations from their median are excluded from training.
MAX_TRAINING_Z_SCORE = 4.0

# Lower bounds on each value's standard deviation and on its residual share of variance.
MIN_STDDEV = 0.01
MIN_EIGENVALUE = 0.05

PREDICTOR_SCHEMA = pa.schema(
    {
        "aspect": pa.string(),
        "pattern": pa.int32(),
        "position": pa.int32(),
        "weights": pa.list_(pa.float64()),
        "offset": pa.float64(),
        "usual_residual": pa.float64(),
    }
)


@dataclass(frozen=True)
class MultivariateNormal:
    """A multivariate normal distribution."""

    mean: list[float]
    covariance: list[list[float]]

    def predictors(self, patterns: Iterable[int]) -> Iterator[dict]:
        """For each null pattern, yield a linear predictor of each non-null value from the others.

        ``pattern`` is a bitmask of the non-null values. Applying ``weights`` and ``offset`` to
        those values gives the residual of the value at ``position``.
        """
        n_features = len(self.mean)
        for pattern in patterns:
            present = [i for i in range(n_features) if pattern >> i & 1]
            block = np.ix_(present, present)
            precision = np.zeros((n_features, n_features))
            precision[block] = np.linalg.inv(np.array(self.covariance)[block])
            for i in present:
                weights = precision[i] / precision[i, i]
                yield {
                    "pattern": pattern,
                    "position": i,
                    "weights": weights,
                    "offset": -weights @ self.mean,
                    "usual_residual": precision[i, i] ** -0.5,
                }


def fit(observations: DataFrame, n_features: int) -> dict[str, MultivariateNormal]:
    """Fit a distribution per aspect from the medians and the covariance of the inliers."""
    stats = _compute_robust_stats(observations, n_features)
    pairs = list(combinations_with_replacement(range(n_features), 2))
    moment_aggs = [F.avg(F.get("scores", i) * F.get("scores", j)) for i, j in pairs]
    z_scores = observations.select("aspect", _training_z_scores(stats).alias("scores"))

    models = {}
    for aspect, *averages in z_scores.groupBy("aspect").agg(*moment_aggs).collect():
        moments = np.eye(n_features)
        for (i, j), average in zip(pairs, averages, strict=True):
            if average is not None:
                moments[i, j] = moments[j, i] = average
        medians, stddevs = stats[aspect]
        covariance = _make_positive_definite(moments) * np.outer(stddevs, stddevs)
        models[aspect] = MultivariateNormal(medians, covariance.tolist())
    return models


def compute_residuals(
    observations: DataFrame, models: Mapping[str, MultivariateNormal], n_features: int
) -> DataFrame:
    """Return one row per non-null value, with its ``position``, ``residual`` and ``score``.

    The score is the absolute residual in standard deviations.
    """
    values = [F.get("values", i) for i in range(n_features)]
    pattern = sum(
        value.isNotNull().cast("int") * 2**i for i, value in enumerate(values)
    )
    # At most 2**n_features patterns are collected, regardless of data volume.
    patterns = observations.agg(F.collect_set(pattern)).first()[0]
    rows = [
        {"aspect": aspect, **row}
        for aspect, model in models.items()
        for row in model.predictors(patterns)
    ]
    predictors = observations.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, PREDICTOR_SCHEMA)
    )
    terms = [
        F.get("weights", i) * fill_missing(value) for i, value in enumerate(values)
    ]
    return (
        observations.withColumn("pattern", pattern)
        .join(F.broadcast(predictors), ["aspect", "pattern"])
        .withColumn("residual", sum(terms, F.col("offset")))
        .withColumn("score", F.abs("residual") / F.col("usual_residual"))
        .select(*observations.columns, "position", "residual", "score")
    )


def _compute_robust_stats(
    observations: DataFrame, n_features: int
) -> dict[str, tuple[list, list]]:
    """Compute the median and robust standard deviation for each aspect and position."""
    values = observations.select(
        "aspect", F.posexplode("values").alias("at", "value")
    ).dropna()
    deciles = values.groupBy("aspect", "at").agg(
        F.percentile_approx("value", [0.1, 0.5, 0.9])
    )
    stats = {}
    for aspect, i, (p10, median, p90) in deciles.collect():
        medians, stddevs = stats.setdefault(
            aspect, ([0.0] * n_features, [MIN_STDDEV] * n_features)
        )
        medians[i] = median
        stddevs[i] = max((p90 - p10) / INTERDECILE_RANGE_SIGMAS, MIN_STDDEV)
    return stats


def _training_z_scores(stats: Mapping[str, tuple[list, list]]) -> Column:
    """Convert values to z-scores, replacing those beyond ``MAX_TRAINING_Z_SCORE`` with null."""
    scores = F.col("values")
    for aspect, (medians, stddevs) in stats.items():
        centred = F.zip_with(
            "values", F.lit(medians), lambda value, median: value - median
        )
        standardised = F.zip_with(
            centred, F.lit(stddevs), lambda value, stddev: value / stddev
        )
        scores = F.when(F.col("aspect") == aspect, standardised).otherwise(scores)
    return F.transform(
        scores, lambda score: F.when(F.abs(score) <= MAX_TRAINING_Z_SCORE, score)
    )


def _make_positive_definite(moments: np.ndarray) -> np.ndarray:
    """Clip the eigenvalues to at least ``MIN_EIGENVALUE``.

    Each pair is averaged over a different subset of observations, so the raw matrix may not be a
    valid covariance matrix.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(moments)
    return (eigenvectors * np.maximum(eigenvalues, MIN_EIGENVALUE)) @ eigenvectors.T
