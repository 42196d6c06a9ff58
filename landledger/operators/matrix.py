"""Labelled matrices in long format: one row per cell with ``file_id``, ``row_no`` and ``col_no``.

The last row and last column of a matrix are its margins, the totals reported by the run. In a
crosstab, the last column is the state before a change and the last row is the state after it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.columns import ColumnOrName
from landledger.functions.numbers import fill_missing, percent
from landledger.operators.exports import AFTER, BEFORE
from landledger.operators.joins import CountedSummary
from landledger.operators.ranking import first_per_group
from landledger.vocabulary import CROSSTAB_TOTALS, RUN_YEAR_KEY


def compute_extents(cells: DataFrame, *file_columns: str) -> DataFrame:
    """Return each file's ``n_rows`` and ``n_cols`` (max row and column number) and ``n_cells``."""
    return cells.groupBy("file_id", *file_columns).agg(
        F.max("row_no").alias("n_rows"),
        F.max("col_no").alias("n_cols"),
        F.count("*").alias("n_cells"),
    )


def with_extent(cells: DataFrame) -> DataFrame:
    """Add ``n_rows`` and ``n_cols`` to every cell. Duplicate cells may be dropped."""
    return _join_extents(cells, compute_extents(cells))


def select_first_file_cells(
    cells: DataFrame, keys: Sequence[str], file_order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the cells of each group's first file by ``file_order``, with that file's extent."""
    file_columns = [
        name for name in cells.columns if name in (*keys, *RUN_YEAR_KEY, "written_at")
    ]

    def keep_first_files(files: DataFrame) -> DataFrame:
        return first_per_group(files, keys, file_order).drop(*file_columns)

    return _join_extents(cells, compute_extents(cells, *file_columns), keep_first_files)


def in_body() -> Column:
    """Match cells outside both margins, regardless of label. Requires the extent columns."""
    return (F.col("row_no") < F.col("n_rows")) & (F.col("col_no") < F.col("n_cols"))


def drop_total_labels(
    df: DataFrame, label_col: str, total_labels: Sequence[str] = CROSSTAB_TOTALS
) -> DataFrame:
    """Drop rows labelled as totals. Rows with a null label are kept."""
    return df.where(F.col(label_col).isNull() | ~F.col(label_col).isin(*total_labels))


def select_margins(cells: DataFrame) -> DataFrame:
    """Return both margins with ``side``, ``label_no`` and ``label``. Requires extent columns."""
    sides = F.array(
        F.when(F.col("col_no") == F.col("n_cols"), F.struct(*_margin_columns(BEFORE))),
        F.when(F.col("row_no") == F.col("n_rows"), F.struct(*_margin_columns(AFTER))),
    )
    return (
        cells.where(~in_body())
        .select("*", F.inline(sides))
        .where(F.col("side").isNotNull())
    )


def select_margin(
    cells: DataFrame,
    side: str,
    keys: Sequence[str] = ("file_id",),
    file_order: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return one margin of every file, or of each ``keys`` group's first file by ``file_order``.

    Does not require extents. Each map task keeps only its outermost cell per position along the
    margin, which avoids shuffling the matrix body and duplicate cells.
    """
    margin_axis, cross_axis = (
        ("row_no", "col_no") if side == BEFORE else ("col_no", "row_no")
    )
    order_by = [*file_order, F.desc(cross_axis)]
    outermost = first_per_group(cells, [*keys, margin_axis], order_by)
    margin = first_per_group(outermost, keys, order_by, with_ties=True)
    return margin.select("*", *_margin_columns(side))


def select_labelled_margins(
    cells: DataFrame, transform_fn: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return both margins of every file, excluding the grand total.

    The optional ``transform_fn`` is applied to the margins of all files at once, so it should
    include ``file_id`` and ``side`` in its keys.
    """
    margins = drop_total_labels(
        select_margin(cells, BEFORE).unionByName(select_margin(cells, AFTER)), "label"
    )
    return margins.transform(transform_fn) if transform_fn else margins


def share_of_row_total(value_col: str, total_label: str) -> Column:
    """Return each cell as a percentage of its row's reported total, or 0 if undefined."""
    total_position = F.when(F.col("col_label") == total_label, F.col("col_no"))
    row_total = F.min_by(value_col, total_position).over(_matrix_row_window())
    return fill_missing(percent(value_col, row_total))


def min_max_scale_by_row(value_col: str) -> Column:
    """Min-max scale each cell to [0, 1] within its row. Constant rows scale to 0."""
    row_min = F.min(value_col).over(_matrix_row_window())
    row_max = F.max(value_col).over(_matrix_row_window())
    scaled = fill_missing(F.try_divide(F.col(value_col) - row_min, row_max - row_min))
    return F.when(F.col(value_col).isNotNull(), scaled)


def chart_coordinates() -> list[Column]:
    """Return ``x`` (0 at the first column) and ``y`` (1 at the bottom row of the body)."""
    return [
        (F.col("col_no") - 1).alias("x"),
        (F.col("n_rows") - F.col("row_no")).alias("y"),
    ]


def _join_extents(
    cells: DataFrame,
    extents: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join cells to their extents. A shuffle join salts large files, even if they are filtered out.

    The salt is based on cell position, so duplicates would land in the same partition. Files with
    far more cells than positions are therefore deduplicated first, starting on the map side.
    """
    summary = CountedSummary(extents, "file_id", "n_cells", by_rows=True)
    excess_cells = F.col("n_cells") - F.col("n_rows").cast("long") * F.col("n_cols")
    if not summary.fits_broadcast and (
        files_to_dedup := summary.hot_keys(excess_cells)
    ):
        needs_dedup = F.col("file_id").isin(*files_to_dedup)
        cells = cells.where(~needs_dedup).union(cells.where(needs_dedup).distinct())
    return summary.join(cells, ["row_no", "col_no"], filter_fn).drop("n_cells")


def _matrix_row_window():
    return Window.partitionBy("run_id", "file_id", "row_no")


def _margin_columns(side: str) -> list[Column]:
    index, label = (
        ("row_no", "row_label") if side == BEFORE else ("col_no", "col_label")
    )
    return [
        F.lit(side).alias("side"),
        F.col(index).alias("label_no"),
        F.col(label).alias("label"),
    ]
