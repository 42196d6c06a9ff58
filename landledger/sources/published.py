"""Read wide CSV reports and unpivot them to long format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions import csv_text, paths
from landledger.operators.evaluation import with_columns_evaluated_once
from landledger.sources.csv_files import is_ragged, parse_matrix_cells
from landledger.sources.tables import Tables


def unpivot_wide(files_df: DataFrame, value_col: str) -> DataFrame:
    """Unpivot each file's ``lines`` array to one row per member cell, including empty cells.

    Rows include ``line_no``, ``field_no``, ``member`` and the line's ``first_field``.
    """
    lines = F.col("lines")
    parsed_df = with_columns_evaluated_once(
        files_df,
        header=F.array(csv_text.fields(F.get(lines, 0))),
        body=F.slice(lines, 2, F.array_size(lines)),
    )
    return parse_matrix_cells(
        parsed_df.drop("lines"), ["member"], value_col
    ).withColumnsRenamed(
        {"row_no": "line_no", "col_no": "field_no", "row_label": "first_field"}
    )


def unpivot_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numeric cells from published sites' CSV reports to compare archived and new runs.

    Files with ragged lines are skipped. ``model_year`` is null unless a line starts with a year.
    """
    site_files_df = Tables(spark, data_dir).read("site_files")
    reports_df = site_files_df.where(
        F.col("page_keyword").isNull() & F.col("file_path").endswith(".csv")
    )
    report_name = F.regexp_replace(paths.file_name("file_path"), r"\.csv\z", "")
    split_df = with_columns_evaluated_once(
        reports_df, lines=csv_text.lines("file_text"), report=report_name
    )
    cells_df = unpivot_wide(split_df.where(~is_ragged(F.col("lines"))), "cell_value")
    year = F.col("first_field")
    return cells_df.where(F.col("cell_value").isNotNull()).select(
        "file_id",
        "line_no",
        "field_no",
        "site_id",
        "report",
        F.when(year.rlike(r"\A\d{4}\z"), year.cast("int")).alias("model_year"),
        "member",
        "cell_value",
    )
