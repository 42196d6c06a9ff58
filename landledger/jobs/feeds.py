"""Ingest raw run files into the feed tables used by all feed-based queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landledger.functions.numbers import total
from landledger.jobs.concurrency import run_concurrently
from landledger.operators.aggregates import union_with_label
from landledger.operators.joins import broadcast_if_small
from landledger.plans.emission_detail import gas_fact
from landledger.sources import scans
from landledger.sources.csv_files import select_invalid_files, validate_files
from landledger.sources.run_files import RunFiles
from landledger.sources.schemas import SCHEMAS
from landledger.sources.standard_lookups import load_lookups
from landledger.sources.tables import LOADS, Lookups, Tables
from landledger.storage.editions import Snapshot, SnapshotStore, publish_table
from landledger.storage.keyed_table import KeyedTable
from landledger.storage.scratch import new_scratch_path, staged, store

# The (label, measure) columns used to summarise each loaded table.
SUMMARY_COLUMNS = {
    "quantity_rows": ("commodity", "prod_target"),
    "money_cells": ("row_label", "amount"),
    "crosstab_cells": ("row_label", "area_km2"),
    "switch_rows": ("row_label", "area_after"),
    "ghg_cells": ("row_label", "tonnes"),
    "water_rows": ("region_name", "share_pct"),
    "fact_ghg": ("land_use", "tonnes"),
}


def load_feed_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load run files into the six feeds and the emissions fact table, and return control totals.

    ``data_dir`` contains either the ``run_files`` table or one directory tree per run. After the
    load, ``output`` can itself be used as a data directory.
    """
    files = RunFiles.open(spark, data_dir)
    lookups = load_lookups(Tables(spark, data_dir))
    tables = load_feeds(files, lookups, output or new_scratch_path(spark, "feeds"))
    summaries = {
        name: summarise_files(tables[name], *cols)
        for name, cols in SUMMARY_COLUMNS.items()
    }
    return union_with_label(summaries, "table_name")


def load_feeds(files: RunFiles, lookups: Lookups, output: str) -> dict[str, DataFrame]:
    """Load the feeds, ``fact_ghg`` and ``broken_files`` under ``output``; return the full tables.

    Each table is overwritten for the runs in ``files``, leaving other runs unchanged. The lookup
    tables are stored alongside. An interrupted load is safe to retry.

    Feed rows are tagged with their load number, and the load's run IDs are written last. Streaming
    consumers use these to determine which rows to retract, even if a run now has no rows.
    """
    spark = files.listing.sparkSession
    runs = broadcast_if_small(files.listing.select("run_id").distinct())
    current_load = _begin_load(spark, output)
    load_no = F.lit(current_load.number).alias("load_no")

    def load_table(name: str, rows: DataFrame) -> DataFrame:
        table = KeyedTable(spark, f"{output}/{name}", ["run_id"])
        table.replace_keys(rows, runs)
        return table.read()

    def load_emissions(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Load GHG cells, then build facts from only those cells without waiting on other feeds."""
        feed = KeyedTable(spark, f"{output}/ghg_cells", ["run_id"])
        loaded_cells = feed.replace_keys(cells, runs)
        return feed.read(), load_table("fact_ghg", gas_fact(loaded_cells, lookups))

    with staged(validate_files(files.read()), "family") as validated:
        parsed_feeds = split_into_feeds(validated)
        feeds = {name: rows.select("*", load_no) for name, rows in parsed_feeds.items()}
        actions = {"emissions": partial(load_emissions, feeds.pop("ghg_cells"))}
        for name, rows in (
            feeds | {"broken_files": select_invalid_files(validated)}
        ).items():
            actions[name] = partial(load_table, name, rows)
        for name, rows in vars(lookups).items():
            actions[name] = partial(publish_table, rows, f"{output}/{name}")
        tables = run_concurrently(spark, actions)

    tables["ghg_cells"], tables["fact_ghg"] = tables.pop("emissions")
    store(runs.select("run_id", load_no), f"{current_load.folder}/runs")
    return tables


def split_into_feeds(validated: DataFrame) -> dict[str, DataFrame]:
    """Parse the valid files into one DataFrame per feed, projected to that feed's schema."""
    feeds = {
        "quantity_rows": scans.quantity_rows(validated),
        "money_cells": scans.money_cells(validated),
        "crosstab_cells": scans.crosstab_cells(validated, *scans.CROSSTAB_FAMILIES),
        "switch_rows": scans.switch_rows(validated),
        "ghg_cells": scans.ghg_cells(validated),
        "water_rows": scans.water_rows(validated),
    }
    return {
        name: rows.select(StructType.fromDDL(SCHEMAS[name]).names)
        for name, rows in feeds.items()
    }


def summarise_files(rows: DataFrame, label: str, measure: str) -> DataFrame:
    """Compute per-file control totals: row, distinct label and null counts, and absolute sum."""
    return rows.groupBy("file_id", "run_id", "model_year").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(label).alias("n_labels"),
        F.count_if(F.isnull(measure)).alias("n_missing"),
        total(F.abs(measure)).alias("abs_sum"),
    )


def _begin_load(spark: SparkSession, output: str) -> Snapshot:
    """Reserve the next load number so it is never reused, even if this load is interrupted."""
    with SnapshotStore(spark, f"{output}/{LOADS}").publishing() as snapshot:
        return snapshot
