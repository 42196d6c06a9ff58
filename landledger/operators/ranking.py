"""Rank and select rows within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.columns import ColumnOrName
from landledger.storage.scratch import checkpoint


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    with_ties: bool = False,
) -> DataFrame:
    """Return the first row of each group. Each map task shuffles only its local top-ranked rows."""
    rank = F.rank() if with_ties else F.row_number()
    ranked = df.withColumn(
        "_place", rank.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col("_place") == 1).drop("_place")


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], alias: str
) -> DataFrame:
    """Number the rows of each group from 1. Group keys must not be null.

    A plain ``row_number`` would sort a whole group in one task. Instead, rows are range-partitioned
    and numbered within each partition, then offset by the group's row count in earlier partitions.
    """
    repartitioned = df.repartitionByRange(*keys, *order_by)
    with_partition_id = checkpoint(
        repartitioned.withColumn("_slice", F.spark_partition_id())
    )
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_slice"))
    counts = with_partition_id.groupBy(*keys, "_slice").count()
    offsets = counts.select(
        *keys, "_slice", (running_count - F.col("count")).alias("_offset")
    )
    local_row_no = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    with_offsets = with_partition_id.join(offsets, [*keys, "_slice"])
    return with_offsets.select(
        *df.columns, (F.col("_offset") + local_row_no).alias(alias)
    )


def pareto_front(
    points: DataFrame, keys: Sequence[str], gain: str, loss: str, band_width: float
) -> DataFrame:
    """Return each group's distinct non-dominated points, maximizing gain and minimizing loss.

    A point is on the front if its loss is lower than that of every point with higher gain. The
    running minimum is computed within gain bands of ``band_width``, then across the band minima,
    which avoids a self-join or a whole group in one task. Keys and measures must not be null.
    """
    candidates = points.groupBy(*keys, gain).agg(F.min(loss).alias(loss))
    candidates = candidates.withColumn("_band", F.floor(F.col(gain) / band_width))

    def preceding_min(partition_cols: Sequence[str], order_col: str):
        window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        return F.min(loss).over(window.rowsBetween(Window.unboundedPreceding, -1))

    bands = candidates.groupBy(*keys, "_band").agg(F.min(loss).alias(loss))
    bands = bands.select(
        *keys, "_band", preceding_min(keys, "_band").alias("_in_higher_bands")
    )
    loss_threshold = F.least("_in_higher_bands", "_in_own_band")
    return (
        candidates.withColumn("_in_own_band", preceding_min([*keys, "_band"], gain))
        .join(bands, [*keys, "_band"])
        .where(loss_threshold.isNull() | (F.col(loss) < loss_threshold))
        .select(*keys, gain, loss)
    )
