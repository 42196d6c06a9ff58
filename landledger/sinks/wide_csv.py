"""Wide-format CSV for charts: one row per year and one column per dimension member in the data.

Members differ between files, so there is no pivot to a common schema. Instead, each cell becomes a
file fragment, prefixed with the commas that separate it from the previous cell.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions import csv_text
from landledger.functions.columns import ColumnOrName, as_column
from landledger.sinks.text_files import repartition_by_path, fragment, to_fragments


def long_to_cells(
    df: DataFrame,
    path: Column,
    member: ColumnOrName,
    value: ColumnOrName,
    member_rank: Column | int = 0,
    line_key: str | None = None,
) -> DataFrame:
    """Convert long-format rows to wide CSV cells. Cells from multiple reports can be unioned.

    There must be one row per path, ``model_year``, optional ``line_key`` and non-null member.
    Columns are ordered by ``member_rank`` and then by code point.
    """
    year = F.col("model_year")
    key_fields = [
        year.cast("string"),
        *([csv_text.quote(line_key)] if line_key else []),
    ]
    return df.select(
        path.alias("path"),
        F.lit(line_key).cast("string").alias("key_title"),
        year,
        F.concat_ws(",", *key_fields).alias("line_start"),
        F.lit(member_rank).cast("int").alias("member_rank"),
        as_column(member).alias("member"),
        as_column(value).cast("string").alias("value"),
    )


def wide_to_cells(df: DataFrame, path: Column, columns: Sequence[str]) -> DataFrame:
    """Unpivot a wide report with one row per path and year into cells, preserving column order."""
    string_df = df.withColumns({name: F.col(name).cast("string") for name in columns})
    long_df = string_df.unpivot(
        [path.alias("path"), "model_year"], list(columns), "member", "value"
    )
    rank = F.array_position(F.lit(list(columns)), F.col("member"))
    return long_to_cells(long_df, F.col("path"), "member", "value", rank)


def render(wide_cells: DataFrame, headers: Column | None = None) -> DataFrame:
    """Render cells from :func:`long_to_cells` as CSV fragments. Missing and null cells are empty.

    ``headers`` is an optional array of header overrides for the leading columns of each ``path``.
    """
    file_window = Window.partitionBy("path")
    member_window = file_window.orderBy("member_rank", "member")
    line_window = file_window.orderBy("model_year", "line_start")
    field_window = Window.partitionBy("path", "model_year", "line_start").orderBy(
        "field_no"
    )
    field_no = F.col("field_no")

    # The first cell of each member also emits the column header; ties are broken arbitrarily.
    positioned = (
        repartition_by_path(wide_cells)
        .withColumn("field_no", F.dense_rank().over(member_window))
        .withColumn(
            "heads_column",
            F.rank().over(member_window) == F.row_number().over(member_window),
        )
        .withColumn("width", F.max(field_no).over(file_window))
        .withColumn("previous_field", F.lag(field_no, 1, 0).over(field_window))
        .withColumn("ends_line", F.lead(field_no).over(field_window).isNull())
        .withColumn("line_no", F.dense_rank().over(line_window))
    )
    header = _header_field(F.lit(headers).cast("array<string>"))
    cell = _delimited_field(
        "line_start", F.col("previous_field"), "value", F.col("ends_line")
    )
    return to_fragments(
        positioned,
        fragment(F.when(F.col("heads_column"), header), 0, field_no),
        fragment(cell, F.col("line_no"), field_no),
    )


def _header_field(headers: Column) -> Column:
    """Build a member's header field, prefixing the first with the year and optional key headers."""

    def resolve_header(index: Column | int, default: ColumnOrName) -> Column:
        return F.coalesce(F.get(headers, index), default)

    field_no = F.col("field_no")
    has_key = F.isnotnull("key_title")
    key_headers = resolve_header(0, F.lit("year")), F.when(
        has_key, resolve_header(1, "key_title")
    )
    member_header = resolve_header(field_no + has_key.cast("int"), "member")
    line_prefix = F.concat_ws(",", *map(csv_text.quote, key_headers))
    return _delimited_field(
        line_prefix, field_no - 1, member_header, field_no == F.col("width")
    )


def _delimited_field(
    line_prefix: ColumnOrName,
    previous_field: Column,
    content: ColumnOrName,
    ends_line: Column,
) -> Column:
    """Format a field with the delimiters needed since the previous populated field.

    The first field on a line also gets ``line_prefix``; the last pads the line and adds a newline.
    """
    comma = F.lit(",")
    field_no = F.col("field_no")
    return F.concat_ws(
        "",
        F.when(previous_field == 0, as_column(line_prefix)),
        F.repeat(comma, field_no - previous_field),
        csv_text.quote(content),
        F.when(
            ends_line, F.concat(F.repeat(comma, F.col("width") - field_no), F.lit("\n"))
        ),
    )
