"""Copy a site template's static assets (images, fonts, styles, scripts) into each run's site."""

import logging
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.operators.joins import join_targets
from landledger.sinks.file_copies import compute_checksums, copy_files
from landledger.sinks.run_reports import report_path
from landledger.sources.sites import Assets
from landledger.storage.editions import SnapshotStore
from landledger.storage.locations import Location
from landledger.storage.scratch import checkpoint, store

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

log = logging.getLogger(__name__)


def publish_assets(runs: DataFrame, static_folder: str, output: str) -> DataFrame:
    """Copy ``static_folder`` for each ``run_id`` and list the copies with recomputed checksums.

    The copies form a new snapshot of ``output`` that supersedes any previous one. For sites with
    pages and reports, :func:`landledger.jobs.run_sites.publish_run_sites` copies the assets.
    """
    spark = runs.sparkSession
    assets = Assets.open(spark, static_folder)
    with SnapshotStore(spark, output).publishing() as snapshot:
        copies = copy_assets(
            assets, checkpoint(runs.select("run_id").distinct()), snapshot.folder
        )
    asset_paths = copies.select(
        "path", "run_id", F.col("source_path").alias("asset_path")
    )
    checksums = compute_checksums(copies, Location(spark, snapshot.folder))
    return asset_paths.join(checksums, "path").drop("path", "reason")


def copy_assets(assets: Assets, runs: DataFrame, folder: str) -> DataFrame:
    """Copy the assets to ``folder/run_id=<id>/`` for each run. ``runs`` must be deduplicated.

    Returns the manifest of copied files, which is stored in ``folder/assets``. Unreadable assets
    are skipped and recorded with a reason in ``folder/unreadable_assets``.
    """
    checksums = checkpoint(compute_checksums(assets.listing, assets.root))
    unreadable = checksums.where(F.isnotnull("reason")).select("path", "reason")
    errors_path = f"{folder}/unreadable_assets"
    if n_unreadable := store(
        unreadable.toDF("asset_path", "reason"), errors_path
    ).count():
        log.warning("%d assets could not be read; see %s", n_unreadable, errors_path)

    source_path = F.col("path").alias("source_path")
    readable = checksums.where(F.isnull("reason")).select(
        source_path, "size_bytes", "sha256"
    )
    copies = cross_join_runs(readable, runs).withColumn(
        "path", report_path(F.col("source_path"))
    )
    return copy_files(
        copies, assets.root, Location(runs.sparkSession, folder), f"{folder}/assets"
    )


def cross_join_runs(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Cross join a materialised file listing with every ``run_id``.

    The listing is broadcast if it is small enough. Otherwise it is hashed into buckets of bounded
    size, and each run is matched to every bucket using a salted join.
    """
    n_bytes = files.agg(F.sum(F.octet_length(F.concat_ws("", *files.columns)))).first()[
        0
    ]
    n_buckets = ceil((n_bytes or 1) / MAX_BROADCAST_BYTES)
    bucketed_files = files.withColumn(
        "_bundle", F.pmod(F.hash(*files.columns), F.lit(n_buckets))
    )
    run_buckets = runs.withColumn(
        "_bundle", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    if n_buckets == 1:
        return run_buckets.join(F.broadcast(bucketed_files), "_bundle").drop("_bundle")
    return join_targets(run_buckets, bucketed_files, "run_id", "_bundle").drop(
        "_bundle"
    )
