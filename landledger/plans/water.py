"""Water use of each region against its limit. Volumes are in megalitres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.numbers import parse_grouped_number
from landledger.operators.aggregates import require_unique, single_value_or_null
from landledger.operators.joins import join_summary
from landledger.operators.repeats import deduplicate
from landledger.sinks.fact_tables import overwrite_runs
from landledger.sinks.quarantine import write_quarantine
from landledger.sources.tables import Tables
from landledger.storage.scratch import checkpoint
from landledger.vocabulary import RUN_YEAR_KEY

REGION_YEAR = (*RUN_YEAR_KEY, "region_name")
VOLUME_COLUMNS = ("required_ml", "limit_ml", "abs_diff_ml")


def deduplicate_lines(water_rows: DataFrame) -> DataFrame:
    """Remove duplicate rows from the water feed."""
    return deduplicate(water_rows, *REGION_YEAR, *VOLUME_COLUMNS, "share_pct")


def build_water_fact(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the volume columns as numbers, passing through any ``extra_columns``.

    If any volume fails to parse, ``unread_volumes`` keeps the raw strings of all three.
    """
    any_unparsed = F.greatest(*[F.isnull(name) for name in VOLUME_COLUMNS])
    return (
        lines.select(
            "file_id",
            "row_no",
            *REGION_YEAR,
            *VOLUME_COLUMNS,
            "share_pct",
            *extra_columns
        )
        .withColumn("unread_volumes", F.struct(*VOLUME_COLUMNS))
        .withColumns({name: parse_grouped_number(name) for name in VOLUME_COLUMNS})
        .withColumn("unread_volumes", F.when(any_unparsed, F.col("unread_volumes")))
    )


def build_water_report(fact: DataFrame, *measures: str) -> DataFrame:
    """Return the reported measures per run, year and region, or nulls if ``n_lines`` exceeds 1."""
    return (
        fact.dropna(subset="region_name")
        .groupBy(*REGION_YEAR)
        .agg(
            F.count("*").alias("n_lines"),
            *[single_value_or_null(name).alias(name) for name in measures]
        )
    )


def find_rejected_lines(fact: DataFrame) -> DataFrame:
    """Return rows with a duplicate run, year and region key (``conflict``) or unparsed volumes."""
    conflicts = build_water_report(fact).where(F.col("n_lines") > 1)
    flagged = join_summary(fact, conflicts, REGION_YEAR, "left").select(
        *fact.columns, F.col("n_lines").isNotNull().alias("conflict")
    )
    return flagged.where(F.col("conflict") | F.col("unread_volumes").isNotNull())


def peak_shares(water_rows: DataFrame) -> DataFrame:
    """Return the maximum share of the limit per run, year and region. Duplicates have no effect."""
    non_null_rows = water_rows.dropna(subset=["region_name", "share_pct"])
    return non_null_rows.groupBy(*REGION_YEAR).agg(
        F.max("share_pct").alias("share_pct")
    )


def fact_water(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load water rows with parsed volumes into ``output``, overwriting the runs in the input."""
    rows = Tables(spark, data_dir).read("water_rows")
    return overwrite_runs(
        build_water_fact(deduplicate_lines(rows)).drop("unread_volumes"), rows, output
    )


def water_share_of_limit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each region's yearly water use as a percentage of its limit. Values may exceed 100.

    Rows with duplicate keys or unparsed volumes are quarantined in ``output``.
    """
    return build_water_report(
        _build_fact_with_quarantine(Tables(spark, data_dir), output), "share_pct"
    )


def water_volume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each region's yearly water requirement, its limit and their absolute difference.

    Rows with duplicate keys or unparsed volumes are quarantined in ``output``.
    """
    return build_water_report(
        _build_fact_with_quarantine(Tables(spark, data_dir), output), *VOLUME_COLUMNS
    )


def pivot_strict_conflicts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List duplicate run, year and region keys with their latest file, to identify stale files.

    In ``strict`` mode any duplicate raises a ``DuplicateKeyError`` that names the key.
    """
    rows = Tables(spark, data_dir).read("water_rows").dropna(subset="region_name")
    lines = deduplicate(rows, *REGION_YEAR, "written_at", "share_pct")
    if strict:
        require_unique(lines, REGION_YEAR)
    n_lines = F.count("*")
    n_shares = F.count("share_pct")
    shares_differ = (n_shares > 0) & (
        (n_shares < n_lines) | (F.min("share_pct") < F.max("share_pct"))
    )
    return (
        lines.groupBy(*REGION_YEAR)
        .agg(
            n_lines.alias("n_lines"),
            F.count_distinct("file_id").alias("n_files"),
            F.max(F.struct("written_at", "file_id"))["file_id"].alias("newest_file_id"),
            shares_differ.alias("shares_differ"),
        )
        .where(F.col("n_lines") > 1)
    )


def _build_fact_with_quarantine(
    tables: Tables, quarantine_output: str | None
) -> DataFrame:
    fact = checkpoint(build_water_fact(deduplicate_lines(tables.read("water_rows"))))
    write_quarantine(find_rejected_lines(fact), quarantine_output)
    return fact
