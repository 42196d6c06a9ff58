"""Live dashboard of each run's net emissions and water alerts, from feeds or run directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.numbers import fill_missing
from landledger.jobs.feeds import load_feeds
from landledger.operators.repeats import CELL_KEY
from landledger.sources.run_files import RunFiles
from landledger.sources.tables import Lookups, Tables
from landledger.storage.scratch import new_scratch_path
from landledger.streaming.emissions import stream_emission_totals
from landledger.streaming.reloads import LiveReport
from landledger.streaming.runner import AVAILABLE_NOW, Pace
from landledger.streaming.water import stream_water_shares, is_over_limit
from landledger.vocabulary import MILLION, RUN_YEAR_KEY


def board(rows: DataFrame) -> DataFrame:
    """Aggregate totals and current shares into one row per run and year with a total or an alert.

    Only emission totals have a ``total_cell``. ``net_mt`` is null if there are no totals.
    """
    is_total = F.isnotnull("total_cell")
    return (
        rows.where(is_total | is_over_limit())
        .groupBy(*RUN_YEAR_KEY)
        .agg(
            (F.sum(F.when(is_total, fill_missing("tonnes"))) / MILLION).alias("net_mt"),
            F.count_distinct("total_cell.file_id").alias("n_files"),
            F.count_if(~is_total).alias("n_alerts"),
            F.max("load_no").alias("load_no"),
        )
    )


BOARD = LiveReport(("model_year", "region_name", "total_cell"), board)


def stream_run_board(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a dashboard of net emissions and water alerts that stays correct across reloads.

    Both feeds share one stream and one state table, so a row never mixes two loads of a run.
    ``load_no`` identifies the load, or is 0 for rows delivered as plain Parquet files.
    """
    reader = Tables(spark, data_dir)
    totals = stream_emission_totals(reader, pace).withColumn(
        "total_cell", F.struct(*CELL_KEY)
    )
    rows = totals.unionByName(
        stream_water_shares(reader, pace), allowMissingColumns=True
    )
    return BOARD.follow(
        rows, reader.stream_loads(), output or new_scratch_path(spark, "board"), pace
    )


def load_and_refresh_board(files: RunFiles, lookups: Lookups, output: str) -> DataFrame:
    """Load runs into the feeds in ``output/feeds`` and refresh ``output/board``.

    Every run with a file in this load is fully replaced, so loading fewer files than before
    rolls it back. Other runs are unchanged.
    """
    load_feeds(files, lookups, f"{output}/feeds")
    return stream_run_board(
        files.listing.sparkSession, f"{output}/feeds", f"{output}/board"
    )
