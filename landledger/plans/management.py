"""Area by agricultural management practice, read from each run's switch files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.labels import is_qualified, split_qualified
from landledger.operators.aggregates import group_sum
from landledger.operators.exports import YEAR_ORDER, flag_first_file, prepend_base_year
from landledger.operators.matrix import drop_total_labels
from landledger.operators.repeats import deduplicate
from landledger.sinks.fact_tables import overwrite_runs
from landledger.sinks.quarantine import write_quarantine
from landledger.sources.tables import Tables
from landledger.vocabulary import BASE_YEAR, RUN_YEAR_KEY, TOTAL

MANAGEMENT_FILE_PATTERN = "(?s)switches.*amstat"


def filter_management_rows(switch_rows: DataFrame) -> DataFrame:
    """Filter the feed to management switch files. Other switch files track land uses."""
    return switch_rows.where(F.col("base_name").rlike(MANAGEMENT_FILE_PATTERN))


def deduplicate_lines(rows: DataFrame) -> DataFrame:
    """Deduplicate feed lines and add the ``is_first`` flag.

    Each management practice has its own files, so the first file is flagged per run and base name.
    """
    flagged = flag_first_file(rows, ["run_id", "base_name"], YEAR_ORDER)
    return deduplicate(
        flagged, *RUN_YEAR_KEY, "is_first", "row_label", "area_prior", "area_after"
    )


def parse_labels(lines: DataFrame) -> DataFrame:
    """Parse ``Land use (Management)`` labels into ``land_use`` and ``management``.

    Lines that do not match this format are dropped.
    """
    land_use, management = split_qualified("row_label")
    matched = lines.where(is_qualified("row_label"))
    return matched.withColumns({"land_use": land_use, "management": management})


def find_unmatched_labels(lines: DataFrame) -> DataFrame:
    """Return the deduplicated lines that :func:`parse_labels` drops, excluding totals."""
    unmatched = drop_total_labels(
        lines.where(~is_qualified("row_label")), "row_label", [TOTAL]
    )
    return deduplicate(
        unmatched, *RUN_YEAR_KEY, "base_name", "row_label", "area_prior", "area_after"
    )


def build_management_fact(lines: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Build one fact row per line and side, adding the base year. Livestock is not rolled up."""
    areas = prepend_base_year(
        parse_labels(lines), "area_prior", "area_after", "area_km2", base_year
    )
    return areas.select(
        "file_id", "row_no", "side", *RUN_YEAR_KEY, "land_use", "management", "area_km2"
    )


def fact_area_management(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the managed area fact into ``output``, overwriting the input runs.

    Unmatched labels are written to ``output/quarantine``.
    """
    rows = Tables(spark, data_dir).read("switch_rows")
    return overwrite_runs(
        _build_fact_with_quarantine(rows, output and f"{output}/quarantine"),
        rows,
        output,
    )


def area_by_management(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the area per run, year and management practice.

    Unmatched labels are quarantined in ``output``.
    """
    fact = _build_fact_with_quarantine(
        Tables(spark, data_dir).read("switch_rows"), output
    )
    return group_sum(fact, [*RUN_YEAR_KEY, "management"], "area_km2")


def managed_area_by_land_use(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the managed area per run, year and land use, summed over all management practices.

    Unmatched labels are quarantined in ``output``.
    """
    fact = _build_fact_with_quarantine(
        Tables(spark, data_dir).read("switch_rows"), output
    )
    return group_sum(fact, [*RUN_YEAR_KEY, "land_use"], "area_km2")


def _build_fact_with_quarantine(
    switch_rows: DataFrame, quarantine_output: str | None
) -> DataFrame:
    rows = filter_management_rows(switch_rows)
    write_quarantine(find_unmatched_labels(rows), quarantine_output)
    return build_management_fact(deduplicate_lines(rows))
