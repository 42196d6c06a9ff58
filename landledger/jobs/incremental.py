"""Update stored tables incrementally, processing only the data that has changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.operators.exports import select_latest_files
from landledger.operators.joins import broadcast_if_small, join_summary
from landledger.plans.emission_totals import with_cumulative, yearly_net
from landledger.sources import scans
from landledger.sources.csv_files import validate_files
from landledger.sources.run_files import RunFiles
from landledger.storage.keyed_table import KeyedTable
from landledger.storage.scratch import checkpoint
from landledger.vocabulary import RUN_YEAR_KEY


def refresh_net_emissions(files: RunFiles, output: str) -> DataFrame:
    """Recompute net emissions for runs whose files have changed, and return the full report.

    ``output/progress`` tracks the processed file count and latest write time per run. Unlike a
    single high-water mark, this also detects late-arriving files. Progress is committed after
    ``output/report``, so a load interrupted between the two writes is safe to retry. ``load_no``
    identifies the load that wrote each row.
    """
    spark = files.listing.sparkSession
    report = KeyedTable(spark, f"{output}/report", ["run_id"])
    progress = KeyedTable(spark, f"{output}/progress", ["run_id"])

    run_stats = files.listing.groupBy("run_id").agg(
        F.count("*").alias("n_files"), F.max("written_at").alias("latest_file_at")
    )
    changed_runs = None
    if progress.exists():
        changed_runs = checkpoint(
            run_stats.join(progress.read(), run_stats.columns, "left_anti")
        )
        if changed_runs.isEmpty():
            return report.read()

    load_no = (progress.note("load_no") or 0) + 1
    cells = scans.ghg_cells(validate_files(files.read(["ghg"], runs=changed_runs)))
    net_emissions = with_cumulative(yearly_net(cells))
    report.replace(
        net_emissions.withColumn("load_no", F.lit(load_no)), covering=changed_runs
    )
    progress.replace(
        run_stats if changed_runs is None else changed_runs, load_no=load_no
    )
    return report.read()


def upsert_quantity_exports(batch: DataFrame, output: str) -> DataFrame:
    """Upsert quantity rows, keeping the latest export per run and year, and return the table.

    A newer file replaces all rows of an older one, and stale files are ignored. A file may be split
    across batches or delivered more than once, and batch order does not affect the result.
    """
    table = KeyedTable(batch.sparkSession, output, RUN_YEAR_KEY)
    columns = [
        *RUN_YEAR_KEY,
        "row_no",
        "file_id",
        "written_at",
        "commodity",
        "prod_target",
    ]
    rows = batch.select(*columns)
    if table.exists():
        batch_keys = rows.select(*RUN_YEAR_KEY).distinct()
        rows = rows.unionByName(
            join_summary(table.read(), batch_keys, RUN_YEAR_KEY, "left_semi")
        )
    latest_rows = rows.join(
        broadcast_if_small(select_latest_files(rows, RUN_YEAR_KEY)),
        "file_id",
        "left_semi",
    )
    table.replace(latest_rows.select(*columns).distinct())
    return table.read()
