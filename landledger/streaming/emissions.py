"""Streaming aggregation of net emissions from incoming emission cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.numbers import total
from landledger.operators.repeats import CELL_KEY
from landledger.plans.emission_totals import is_stated_total
from landledger.sources.tables import Tables
from landledger.storage.scratch import new_scratch_path
from landledger.streaming.reloads import RUN_LOAD_KEY, LiveReport
from landledger.streaming.runner import AVAILABLE_NOW, Pace
from landledger.vocabulary import MILLION, RUN_YEAR_KEY


def stream_emission_totals(reader: Tables, pace: Pace) -> DataFrame:
    """Return a stream of the stated totals in the emission feed."""
    totals = reader.stream_feed("ghg_cells", pace.files_per_batch).where(
        is_stated_total()
    )
    return totals.select(*RUN_LOAD_KEY, "model_year", "written_at", *CELL_KEY, "tonnes")


def nets(totals: DataFrame) -> DataFrame:
    """Compute ``net_mt``, ``n_files`` and ``updated_at`` per run and year from deduplicated totals."""
    return totals.groupBy(*RUN_YEAR_KEY).agg(
        (total("tonnes") / MILLION).alias("net_mt"),
        F.count_distinct("file_id").alias("n_files"),
        F.max("written_at").alias("updated_at"),
    )


NET_EMISSIONS = LiveReport(CELL_KEY, nets)


def stream_ghg_net(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of net emissions per run and year.

    Cells are deduplicated however late they arrive. Reloading a run drops all its previous totals.
    """
    reader = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "nets")
    return NET_EMISSIONS.follow(
        stream_emission_totals(reader, pace), reader.stream_loads(), output, pace
    )
