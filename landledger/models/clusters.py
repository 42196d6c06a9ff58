"""K-means clustering of runs by their final land-use shares."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.numbers import total
from landledger.jobs.concurrency import run_concurrently
from landledger.models.training import feature_vector
from landledger.operators import matrix
from landledger.operators.aggregates import pivot_aggregates
from landledger.operators.exports import AFTER, newest_first
from landledger.operators.lookups import enrich_land_use
from landledger.plans.area import filter_yearly_crosstabs
from landledger.sources.tables import Tables
from landledger.storage.editions import publish_table
from landledger.storage.scratch import checkpoint, new_scratch_path
from landledger.vocabulary import (
    CROP,
    LAND_USE_CROSSTAB,
    LIVESTOCK,
    PLANTINGS,
    UNALLOCATED,
)

SHARE_COLUMNS = {
    CROP: "crop_share",
    LIVESTOCK: "livestock_share",
    UNALLOCATED: "idle_share",
    PLANTINGS: "planted_share",
}

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3, 4)
MAX_ITERATIONS = 50


def compute_final_land_shares(
    crosstab_cells: DataFrame, land_uses: DataFrame
) -> DataFrame:
    """Compute the area shares of the four land groups at the end of each run's last year."""
    cells = filter_yearly_crosstabs(crosstab_cells, LAND_USE_CROSSTAB)
    final_areas = matrix.select_margin(
        cells, AFTER, ["run_id"], [F.desc("model_year"), *newest_first()]
    )
    share_aggs = pivot_aggregates(
        "land_group",
        SHARE_COLUMNS,
        "area_km2",
        lambda area: total(area) / F.sum("area_km2"),
    )
    positive_areas = enrich_land_use(
        final_areas.where(F.col("area_km2") > 0), "label", land_uses
    )
    return positive_areas.groupBy("run_id").agg(*share_aggs)


def cluster(shares: DataFrame, output: str, n_clusters: int = 4) -> DataFrame:
    """Assign each run a ``cluster`` and publish the table of centroids to ``output``."""
    points = checkpoint(
        shares.withColumn("features", feature_vector(*SHARE_COLUMNS.values()))
    )
    # Spark's k-means fails with fewer than two distinct points.
    if len(points.select("features").distinct().take(2)) < 2:
        labelled = points.withColumn("cluster", F.lit(0))
    else:
        labelled = _fit_best_kmeans(points, n_clusters).transform(points)
    centroid = [F.avg(share).alias(share) for share in SHARE_COLUMNS.values()]
    publish_table(
        labelled.groupBy("cluster").agg(F.count("*").alias("n_runs"), *centroid), output
    )
    return labelled.drop("features")


def scenario_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group runs into four clusters by their final crop, livestock, idle and planted shares."""
    tables = Tables(spark, data_dir)
    shares = compute_final_land_shares(
        tables.read("crosstab_cells"), tables.lookup("land_uses")
    )
    return cluster(shares, output or new_scratch_path(spark, "clusters"))


def _fit_best_kmeans(points: DataFrame, n_clusters: int) -> KMeansModel:
    kmeans = KMeans(k=n_clusters, maxIter=MAX_ITERATIONS, predictionCol="cluster")
    fit_jobs = {
        f"seed {seed}": partial(kmeans.fit, points, {kmeans.seed: seed})
        for seed in SEEDS
    }
    models = run_concurrently(points.sparkSession, fit_jobs).values()
    return min(models, key=lambda model: model.summary.trainingCost)
