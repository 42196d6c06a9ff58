"""Completeness, readability and schema drift checks for report input files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.functions import paths
from landledger.operators.aggregates import pivot_aggregates, union_with_label
from landledger.operators.series import with_adjacent_years, year_window
from landledger.plans.emission_detail import in_value_column
from landledger.sinks.quarantine import write_quarantine
from landledger.sources.csv_files import select_invalid_files, validate_files
from landledger.sources.families import FAMILIES, select_family_files
from landledger.sources.run_files import RunFiles
from landledger.sources.schemas import FEEDS
from landledger.sources.tables import Tables
from landledger.vocabulary import BASE_YEAR, RUN_YEAR_KEY, SECTOR_FILES, SINGLE_YEAR

# State inputs are required every year. Change inputs are relative to the previous year, so they
# do not exist for the base year.
STATE_INPUTS = ("revenue", "cost", "water", *SECTOR_FILES)
CHANGE_INPUTS = ("quantity", "lumap", "lmmap", "switches")
INPUTS = (*STATE_INPUTS, *CHANGE_INPUTS)

SINGLE_FILE_INPUTS = ("quantity", "lumap", "lmmap", "water")
TILED_INPUTS = ("revenue", "cost", *SECTOR_FILES)


def get_yearly_inputs(listing: DataFrame) -> DataFrame:
    """Return yearly files with ``input_name`` set to their family, or sector for emissions."""
    families = [
        name for name, family in FAMILIES.items() if family.year_type == SINGLE_YEAR
    ]
    name = F.when(F.col("family") == "ghg", paths.sector("base_name")).otherwise(
        F.col("family")
    )
    return select_family_files(listing, families).withColumn("input_name", name)


def is_required_input(base_year: int = BASE_YEAR) -> Column:
    """Return a predicate for whether ``input_name`` is required for ``model_year``'s reports."""
    name = F.col("input_name")
    after_base_year = F.col("model_year") > base_year
    return name.isin(*STATE_INPUTS) | (name.isin(*CHANGE_INPUTS) & after_base_year)


def broken_file_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List unreadable inputs and their errors, quarantining them with their text in ``output``."""
    validated = validate_files(RunFiles.open(spark, data_dir).read())
    return write_quarantine(select_invalid_files(validated), output).drop("file_text")


def run_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing (``absent``) or duplicate (``doubled``) inputs per run and year by path only."""
    counts = pivot_aggregates(
        "input_name", {name: name for name in INPUTS}, "file_id", F.count
    )
    n_files = F.col("n_files")
    is_duplicate = F.col("input_name").isin(*SINGLE_FILE_INPUTS) & (n_files > 1)
    problem = F.when(is_required_input() & (n_files == 0), "absent").when(
        is_duplicate, "doubled"
    )
    return (
        get_yearly_inputs(RunFiles.open(spark, data_dir).listing)
        .groupBy(*RUN_YEAR_KEY)
        .agg(*counts)
        .unpivot(list(RUN_YEAR_KEY), list(INPUTS), "input_name", "n_files")
        .select(*RUN_YEAR_KEY, "input_name", problem.alias("problem"), n_files)
        .dropna(subset="problem")
    )


def tile_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inputs that are present for some but not all tiles of a tiled run.

    Tiles are summed, so a missing tile silently lowers the total.
    """
    tiled_inputs = (
        get_yearly_inputs(RunFiles.open(spark, data_dir).listing)
        .withColumn("tile", paths.tile("file_path"))
        .where(F.col("input_name").isin(*TILED_INPUTS) & (F.col("tile") != ""))
    )
    actual = tiled_inputs.groupBy(*RUN_YEAR_KEY, "input_name").agg(
        F.count_distinct("tile").alias("n_tiles")
    )
    expected = tiled_inputs.groupBy("run_id").agg(
        F.count_distinct("tile").alias("run_tiles")
    )
    return actual.join(expected, "run_id").where(F.col("n_tiles") < F.col("run_tiles"))


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last year per run and feed, flagging feeds that end before others."""
    tables = Tables(spark, data_dir)
    feeds = {name: tables.read(name).select(*RUN_YEAR_KEY) for name in FEEDS}
    run_last_year = F.max("last_year").over(Window.partitionBy("run_id"))
    return (
        union_with_label(feeds, "feed")
        .groupBy("run_id", "feed")
        .agg(
            F.min("model_year").alias("first_year"),
            F.max("model_year").alias("last_year"),
        )
        .withColumn("ends_early", F.col("last_year") < run_last_year)
    )


def header_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emission columns that were ``added`` or ``removed`` since a file's previous year."""
    series_keys = ["run_id", "base_name"]
    header_keys = ["irrigation", "source_code"]
    # Keep cells outside value columns until adjacent years are computed, so their years count too.
    headers = (
        Tables(spark, data_dir)
        .read("ghg_cells")
        .withColumn("irrigation", F.when(in_value_column(), F.col("irrigation")))
        .select(*series_keys, "model_year", *header_keys)
        .distinct()
    )
    header_window = year_window(*series_keys, *header_keys)
    header_history = (
        headers.dropna(subset=header_keys)
        .join(with_adjacent_years(headers, series_keys), [*series_keys, "model_year"])
        .withColumn("last_seen", F.lag("model_year").over(header_window))
        .withColumn("next_seen", F.lead("model_year").over(header_window))
    )

    def detect_change(
        change_type: str, adjacent_col: str, seen_col: str, from_col: str, to_col: str
    ) -> Column:
        is_missing = F.col(adjacent_col).isNotNull() & ~F.col(adjacent_col).eqNullSafe(
            F.col(seen_col)
        )
        years = [
            F.col(to_col).alias("model_year"),
            F.col(from_col).alias("previous_year"),
        ]
        return F.when(is_missing, F.struct(*years, F.lit(change_type).alias("change")))

    changes = F.array(
        detect_change(
            "added", "previous_year", "last_seen", "previous_year", "model_year"
        ),
        detect_change("removed", "next_year", "next_seen", "model_year", "next_year"),
    )
    return (
        header_history.select(*series_keys, *header_keys, F.inline(changes))
        .dropna(subset="change")
        .select(*series_keys, "model_year", *header_keys, "previous_year", "change")
    )
