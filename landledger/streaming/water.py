"""Streaming ingestion of water use files and alerts for regions over their limit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.operators.repeats import LINE_KEY
from landledger.plans.water import REGION_YEAR, build_water_fact
from landledger.sources import scans
from landledger.sources.csv_files import validate_files
from landledger.sources.families import select_family_files
from landledger.sources.tables import Tables
from landledger.storage.scratch import new_scratch_path
from landledger.streaming.reloads import LiveReport
from landledger.streaming.runner import AVAILABLE_NOW, Pace, run
from landledger.vocabulary import WATER_LIMIT_PCT

FILE_DETAIL_COLUMNS = ("file_path", "reason", "file_text")


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append the parsed rows of incoming water files to ``output/table`` and return them.

    Malformed files go to the ``outcome=quarantined`` partition of the same table, with the failure
    reason and raw text. A single sink commits both partitions, so they stay consistent.
    """
    output = output or new_scratch_path(spark, "water-lines")
    files = Tables(spark, data_dir).stream("run_files", pace.files_per_batch)
    lines = scans.water_rows(
        validate_files(select_family_files(files, ["water"])), with_broken=True
    )
    outcome = F.when(F.isnull("reason"), "loaded").otherwise("quarantined")
    fact_df = (
        build_water_fact(lines, *FILE_DETAIL_COLUMNS)
        .drop("unread_volumes")
        .withColumn("outcome", outcome)
    )

    table_path = f"{output}/table"
    writer = (
        fact_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", table_path)
    )
    run(writer, output, pace)
    stored_df = spark.read.schema(fact_df.schema).parquet(table_path)
    return stored_df.where(F.col("outcome") == "loaded").drop(
        "outcome", *FILE_DETAIL_COLUMNS
    )


def stream_water_shares(reader: Tables, pace: Pace) -> DataFrame:
    """Return a stream of the water feed rows that have both a region and a share."""
    lines = reader.stream_feed("water_rows", pace.files_per_batch)
    columns = [*REGION_YEAR, "load_no", "written_at", *LINE_KEY, "share_pct"]
    return lines.dropna(subset=["region_name", "share_pct"]).select(columns)


def is_over_limit() -> Column:
    """Return a predicate for rows where the region's water use exceeds its limit."""
    return F.col("share_pct") > WATER_LIMIT_PCT


def alerts(current_lines: DataFrame) -> DataFrame:
    """Return the regions that exceed the limit, with their share and source file."""
    columns = [*REGION_YEAR, "share_pct", "file_id", "written_at"]
    return current_lines.where(is_over_limit()).select(columns)


WATER_ALERTS = LiveReport(("model_year", "region_name"), alerts)


def stream_water_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of the regions whose latest row exceeds the water limit.

    The state also retains the latest row for compliant regions. Otherwise, a late-arriving older
    export would raise an alert that a newer one has already cleared. The alert is raised again if
    the run is reloaded without the newer export.
    """
    reader = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "alerts")
    return WATER_ALERTS.follow(
        stream_water_shares(reader, pace), reader.stream_loads(), output, pace
    )
