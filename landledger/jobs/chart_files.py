"""Generate chart CSVs per run, using the file names and headers that the standard pages expect."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.functions.numbers import total
from landledger.jobs.reports import build_all
from landledger.sinks.run_reports import CSV_REPORTS, SITE_FILE_NAMES, SITE_HEADERS
from landledger.sources.run_files import RunFiles
from landledger.sources.standard_lookups import load_lookups
from landledger.sources.tables import Lookups, Tables
from landledger.sources.written_reports import WrittenReports, parse_report_cells
from landledger.storage.scratch import new_scratch_path
from landledger.vocabulary import BASE_YEAR


def write_chart_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Write each run's 29 CSV reports with the site headers and return their column dictionary.

    ``data_dir`` contains either the ``run_files`` table or one directory tree per run.
    """
    files = RunFiles.open(spark, data_dir)
    lookups = load_lookups(Tables(spark, data_dir))
    reports = build_chart_reports(
        files, lookups, output or new_scratch_path(spark, "charts"), base_year
    )
    return build_column_dictionary(parse_report_cells(reports.read(CSV_REPORTS)))


def build_chart_reports(
    files: RunFiles, lookups: Lookups, output: str, base_year: int = BASE_YEAR
) -> WrittenReports:
    """Build all reports with the site file names and headers, and return a reader for them."""
    build_all(files, lookups, output, base_year, SITE_FILE_NAMES, SITE_HEADERS)
    return WrittenReports.open(files.listing.sparkSession, output)


def build_column_dictionary(cells: DataFrame) -> DataFrame:
    """Return the ``title`` and control totals of each non-empty report column.

    ``field_no`` numbers the non-empty columns from left to right. Files with no values are
    excluded; years and labels do not count as values.
    """
    file_window = Window.partitionBy("run_id", "report_file")
    return (
        cells.groupBy(
            "run_id", "report_file", "field_no", F.col("field").alias("title")
        )
        .agg(F.count("value").alias("n_values"), total(F.abs("value")).alias("abs_sum"))
        .withColumn("field_no", F.row_number().over(file_window.orderBy("field_no")))
        .withColumn("has_values", F.max("n_values").over(file_window) > 0)
        .where("has_values")
        .drop("has_values")
    )
