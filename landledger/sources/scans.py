"""Parse validated files into typed rows and cells compatible with the feed tables.

Facts and reports accept either source. Rows scanned here contain no duplicates, and cells include
the dimensions of their matrix.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.numbers import parse_number
from landledger.sinks.quarantine import write_quarantine
from landledger.sources.csv_files import (
    select_invalid_files,
    validate_files,
    parse_matrix_cells,
    parse_named_fields,
    select_valid_files,
)
from landledger.sources.run_files import RunFiles
from landledger.storage.scratch import checkpoint
from landledger.vocabulary import MONEY_KINDS, RUN_YEAR_KEY

CROSSTAB_FAMILIES = ("lumap", "lmmap", "transition")


def quantity_rows(validated_df: DataFrame) -> DataFrame:
    """Parse each commodity's production in the base year and the file's model year."""
    rows_df = parse_named_fields(
        select_valid_files(validated_df, "quantity"), "quantity"
    )
    return _parse_numeric_columns(rows_df, "prod_base", "prod_target")


def switch_rows(validated_df: DataFrame) -> DataFrame:
    """Parse the before and after areas for each label in the switch files."""
    rows_df = parse_named_fields(
        select_valid_files(validated_df, "switches"), "switches"
    )
    return _parse_numeric_columns(rows_df, "area_prior", "area_after")


def water_rows(validated_df: DataFrame, with_broken: bool = False) -> DataFrame:
    """Parse water files, adding one row per invalid file if ``with_broken`` is set.

    Volumes remain strings to match the feed schema.
    """
    files_df = (
        validated_df.where(F.col("family") == "water")
        if with_broken
        else select_valid_files(validated_df, "water")
    )
    return _parse_numeric_columns(parse_named_fields(files_df, "water"), "share_pct")


def money_cells(validated_df: DataFrame) -> DataFrame:
    """Parse revenue and cost matrices into cells, including totals."""
    cells_df = parse_matrix_cells(
        select_valid_files(validated_df, *MONEY_KINDS),
        ["irrigation", "money_type"],
        "amount",
    )
    return cells_df.withColumnRenamed("family", "money_kind")


def crosstab_cells(validated_df: DataFrame, *families: str) -> DataFrame:
    """Parse crosstabs in the given families into cells, including totals."""
    return parse_matrix_cells(
        select_valid_files(validated_df, *families), ["col_label"], "area_km2"
    )


def ghg_cells(validated_df: DataFrame) -> DataFrame:
    """Parse emission matrices into cells, including totals."""
    return parse_matrix_cells(
        select_valid_files(validated_df, "ghg"),
        ["col_group", "irrigation", "source_code"],
        "tonnes",
    )


def scan_yearly_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all quantity and switch files as ``label``, ``value_before`` and ``value_after``.

    Invalid files are quarantined in ``output``.
    """
    validated_df = _load_validated_files(
        spark, data_dir, ["quantity", "switches"], output
    )

    def align_schema(
        df: DataFrame, label_col: str, before_col: str, after_col: str
    ) -> DataFrame:
        renames = {
            label_col: "label",
            before_col: "value_before",
            after_col: "value_after",
        }
        selected_df = df.select("file_id", "row_no", *RUN_YEAR_KEY, "family", *renames)
        return selected_df.withColumnsRenamed(renames)

    quantities_df = align_schema(
        quantity_rows(validated_df), "commodity", "prod_base", "prod_target"
    )
    switches_df = align_schema(
        switch_rows(validated_df), "row_label", "area_prior", "area_after"
    )
    return quantities_df.unionByName(switches_df)


def scan_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all crosstab cells with their positions and labels.

    Invalid files are quarantined in ``output``.
    """
    validated_df = _load_validated_files(spark, data_dir, CROSSTAB_FAMILIES, output)
    return crosstab_cells(validated_df, *CROSSTAB_FAMILIES).select(
        "file_id",
        "row_no",
        "col_no",
        *RUN_YEAR_KEY,
        "n_rows",
        "n_cols",
        "row_label",
        "col_label",
        F.col("area_km2").alias("cell_value"),
    )


def scan_multiheader(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all revenue, cost and emission matrix cells with their multi-row column headers.

    Invalid files are quarantined in ``output``.
    """
    families = [*MONEY_KINDS, "ghg"]
    headers = ["header_1", "header_2", "header_3"]
    validated_df = _load_validated_files(spark, data_dir, families, output)
    return parse_matrix_cells(
        select_valid_files(validated_df, *families), headers, "cell_value"
    ).select(
        "file_id",
        "row_no",
        "col_no",
        *RUN_YEAR_KEY,
        "family",
        "row_label",
        *headers,
        "cell_value",
    )


def _load_validated_files(
    spark: SparkSession, data_dir: str, families: Iterable[str], output: str | None
) -> DataFrame:
    """Read, validate and checkpoint files in the given families, and quarantine invalid ones."""
    validated_df = checkpoint(
        validate_files(RunFiles.open(spark, data_dir).read(families))
    )
    write_quarantine(select_invalid_files(validated_df), output)
    return validated_df


def _parse_numeric_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: parse_number(name) for name in columns})
