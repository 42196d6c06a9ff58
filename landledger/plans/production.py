"""Commodity production per run, in tonnes or kilolitres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions import csv_text
from landledger.functions.labels import capitalize
from landledger.operators.exports import YEAR_ORDER, flag_first_file, prepend_base_year
from landledger.operators.repeats import deduplicate
from landledger.sinks import wide_csv
from landledger.sinks.fact_tables import overwrite_runs
from landledger.sinks.run_reports import publish_reports, report_path
from landledger.sources.published import unpivot_wide
from landledger.sources.tables import Tables
from landledger.vocabulary import BASE_YEAR, RUN_YEAR_KEY, THOUSAND


def deduplicate_lines(quantity_rows: DataFrame) -> DataFrame:
    """Deduplicate the quantity feed and flag lines from each run's first file as ``is_first``."""
    flagged = flag_first_file(quantity_rows, ["run_id"], YEAR_ORDER)
    return deduplicate(
        flagged, *RUN_YEAR_KEY, "is_first", "commodity", "prod_base", "prod_target"
    )


def build_quantity_fact(lines: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Build one fact row per line and side, adding the base year and capitalizing commodities."""
    capitalized = lines.withColumn("commodity", capitalize("commodity"))
    return prepend_base_year(
        capitalized, "prod_base", "prod_target", "quantity", base_year
    ).select("file_id", "row_no", "side", *RUN_YEAR_KEY, "commodity", "quantity")


def build_production_report(fact: DataFrame) -> DataFrame:
    """Compute production in kilotonnes per run, year and commodity.

    Lines with the same key report the same quantity and are not additive, so they are averaged.
    """
    valid_rows = fact.dropna(subset=["commodity", "quantity"])
    mean_kt = F.avg("quantity") / THOUSAND
    return valid_rows.groupBy(*RUN_YEAR_KEY, "commodity").agg(
        mean_kt.alias("quantity_kt")
    )


def fact_quantity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the production fact into the table at ``output``, overwriting the input runs."""
    rows = Tables(spark, data_dir).read("quantity_rows")
    return overwrite_runs(build_quantity_fact(deduplicate_lines(rows)), rows, output)


def production_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production in kilotonnes per run, year and commodity, starting at the base year."""
    rows = Tables(spark, data_dir).read("quantity_rows")
    return build_production_report(build_quantity_fact(deduplicate_lines(rows)))


def sink_wide_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each run's quantities with their raw labels as a wide CSV, and read it back."""
    rows = Tables(spark, data_dir).read("quantity_rows")
    valid_rows = rows.where(
        (F.col("commodity") != "") & F.col("prod_target").isNotNull()
    )
    mean_quantities = (
        deduplicate(valid_rows, *RUN_YEAR_KEY, "commodity", "prod_target")
        .groupBy(*RUN_YEAR_KEY, "commodity")
        .agg(F.avg("prod_target").alias("quantity"))
    )
    cells = wide_csv.long_to_cells(
        mean_quantities, report_path("production_raw.csv"), "commodity", "quantity"
    )
    files = publish_reports(wide_csv.render(cells), output)
    unpivoted = unpivot_wide(
        files.withColumn("lines", csv_text.split_records("file_text")), "quantity"
    )
    year = F.col("first_field").cast("int").alias("model_year")
    return unpivoted.select("run_id", "line_no", "field_no", year, "member", "quantity")
