"""Render matrices as HTML heatmap tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions.markup import escape
from landledger.functions.numbers import fill_missing
from landledger.sinks.text_files import fragment, to_fragments

TABLE_START = '<meta charset="utf-8">\n<table class="heat">\n<tr><th></th>'
TABLE_END = "</tr>\n</table>\n"
COLUMN_HEADER_TEMPLATE = '<th scope="col">%s</th>'
ROW_HEADER_START = '<th scope="row">'
ROW_START = f"</tr>\n<tr>{ROW_HEADER_START}%s</th>"
CELL_TEMPLATE = '<td style="background-color: rgba(230, 85, 13, %.3f)">%s</td>'
CELL_NUMBER_PATTERN = r">([^<>%]*)%?</td>"

FOOTER_SORT_KEY = 2**31


def render(cells: DataFrame, path: Column) -> DataFrame:
    """Render one HTML table per path as text fragments.

    The cells must form a complete ``row_no`` by ``col_no`` grid and have ``from_label``,
    ``to_label``, ``display`` text and a ``heat`` value between 0 and 1.
    """
    row_no = F.col("row_no")
    col_no = F.col("col_no")
    is_first_cell = (row_no == 1) & (col_no == 1)
    column_header = F.format_string(COLUMN_HEADER_TEMPLATE, escape("to_label"))
    row_start = F.format_string(ROW_START, escape("from_label"))
    return to_fragments(
        cells.withColumn("path", path),
        fragment(F.when(is_first_cell, TABLE_START), 0, 0),
        fragment(F.when(row_no == 1, column_header), 0, col_no),
        fragment(F.when(col_no == 1, row_start), row_no, 0),
        fragment(
            F.format_string(CELL_TEMPLATE, fill_missing("heat"), escape("display")),
            row_no,
            col_no,
        ),
        fragment(F.when(is_first_cell, TABLE_END), FOOTER_SORT_KEY, 0),
    )
