"""Validate each file family's CSV text and parse it into numbered rows and cells.

Each file is validated against its own header and parsed in the task that reads it, so no shuffle
is needed. Positions come from ``posexplode`` and are deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions import csv_text
from landledger.functions.numbers import parse_number
from landledger.operators.evaluation import with_columns_evaluated_once
from landledger.sources.families import FAMILIES

# After a multi-row header, a line that is empty past its first field only names the label column.
CAPTION_LINE_PATTERN = rf'\A{csv_text.FIELD_PATTERN}(?:,(?:"")?+)*+\z'


def validate_files(files_df: DataFrame) -> DataFrame:
    """Validate files and split into ``header`` (fields per header line) and ``body`` (data lines).

    ``reason`` is null for a valid file. Otherwise it is the first failed check: ``unreadable``,
    ``ragged`` (an unclosed quote or inconsistent field counts), ``no_rows`` or ``missing_column``.
    ``file_text`` is set to null for valid files, and ``body`` for invalid files.
    """
    lines = F.col("_lines")
    header_depth = F.col("_depth")
    split_df = with_columns_evaluated_once(
        files_df, _lines=csv_text.lines("file_text"), _depth=_header_line_count()
    )
    has_caption = (header_depth > 1) & F.get(lines, header_depth).rlike(
        CAPTION_LINE_PATTERN
    )
    parsed_df = with_columns_evaluated_once(
        split_df,
        header=F.transform(F.slice(lines, 1, header_depth), csv_text.fields),
        body=F.slice(
            lines,
            header_depth + F.when(has_caption, 2).otherwise(1),
            F.array_size(lines),
        ),
    )
    reason = (
        F.when(lines.isNull(), "unreadable")
        .when(is_ragged(lines), "ragged")
        .when(F.size("body") == 0, "no_rows")
        .when(_has_missing_column(), "missing_column")
    )
    return (
        with_columns_evaluated_once(parsed_df, reason=reason)
        .withColumn("file_text", F.when(F.isnotnull("reason"), F.col("file_text")))
        .withColumn("body", F.when(F.isnull("reason"), F.col("body")))
        .drop("_lines", "_depth")
    )


def is_ragged(lines: Column) -> Column:
    """Check whether the lines have an unclosed quote or inconsistent field counts."""
    field_counts = F.array_distinct(F.transform(lines, csv_text.field_count))
    return F.size(F.filter(field_counts, lambda count, i: count.isNull() | (i > 0))) > 0


def select_valid_files(validated_df: DataFrame, *families: str) -> DataFrame:
    """Return the files in the given families that passed validation."""
    return validated_df.where(
        F.col("family").isin(*families) & F.col("reason").isNull()
    )


def select_invalid_files(validated_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the failure reason and raw text."""
    return validated_df.where(F.col("reason").isNotNull()).select(
        "file_id", "run_id", "model_year", "family", "file_path", "reason", "file_text"
    )


def parse_named_fields(files_df: DataFrame, family: str) -> DataFrame:
    """Parse each data line into ``row_label`` and the family's columns, resolved by header name.

    All parsed columns are strings. An invalid file yields a single row in which they are null.
    """
    layout = FAMILIES[family]
    positions = {
        f"_at_{name}": _column_index(family, header)
        for name, header in layout.columns.items()
    }
    values = {name: _get_field(F.col(f"_at_{name}")) for name in layout.columns}
    lines_df = _explode_data_lines(files_df.withColumns(positions))
    return lines_df.withColumns(values).drop("header", "_fields", *positions)


def parse_matrix_cells(
    files_df: DataFrame, header_cols: list[str], value_col: str
) -> DataFrame:
    """Unpivot valid files to one row per value cell, including totals and empty cells.

    ``header_cols`` names the output column for each header level, from top to bottom. Rows also
    include ``row_no``, ``col_no``, ``row_label`` and the dimensions ``n_rows`` and ``n_cols``.
    """
    dimensions = {"n_rows": F.size("body"), "n_cols": F.size(F.get("header", 0)) - 1}
    lines_df = _explode_data_lines(files_df.withColumns(dimensions))
    cells_df = lines_df.select(
        "*", F.posexplode_outer("_fields").alias("col_no", "_field")
    )
    columns = {
        name: F.get(F.get("header", i), "col_no") for i, name in enumerate(header_cols)
    }
    columns[value_col] = parse_number(csv_text.unquote("_field"))
    return (
        cells_df.where(F.col("col_no") > 0)
        .withColumns(columns)
        .drop("header", "_fields", "_field")
    )


def _explode_data_lines(files_df: DataFrame) -> DataFrame:
    lines_df = files_df.select("*", F.posexplode_outer("body").alias("_index", "_line"))
    # Extract the label separately so that filtered-out lines are never split into fields.
    labeled_df = with_columns_evaluated_once(
        lines_df, _first=csv_text.first_raw_field("_line")
    )
    columns = {
        "row_no": F.col("_index") + 1,
        "row_label": csv_text.unquote("_first"),
        "_fields": csv_text.split_raw_fields("_line"),
    }
    return labeled_df.withColumns(columns).drop("body", "_index", "_line", "_first")


def _get_field(index: Column) -> Column:
    return csv_text.unquote(F.get("_fields", index))


def _column_index(family: str, header: str) -> Column:
    """Return the zero-based index of the first column with this header, or null if absent."""
    offset = int(FAMILIES[family].is_matrix)
    header_row = F.get("header", 0)
    position = F.array_position(
        F.slice(header_row, offset + 1, F.array_size(header_row)), header
    )
    return (F.nullif(position, F.lit(0)) + (offset - 1)).cast("int")


def _header_line_count() -> Column:
    family = F.col("family")
    line_counts = {
        name: f.header_lines for name, f in FAMILIES.items() if f.header_lines > 1
    }
    return F.coalesce(
        *[F.when(family == name, n) for name, n in line_counts.items()], F.lit(1)
    )


def _has_missing_column() -> Column:
    is_missing = F.lit(False)
    for name, layout in FAMILIES.items():
        for header in layout.columns.values():
            is_missing |= (F.col("family") == name) & _column_index(
                name, header
            ).isNull()
    return is_missing
