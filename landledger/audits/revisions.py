"""Compare a run's superseded export files with their latest versions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.numbers import parse_grouped_number
from landledger.operators.exports import select_latest_files
from landledger.operators.joins import join_summary
from landledger.operators.repeats import sum_deduplicated
from landledger.plans.water import VOLUME_COLUMNS
from landledger.sources.tables import Tables
from landledger.storage.scratch import checkpoint
from landledger.vocabulary import RUN_YEAR_KEY, SINGLE_YEAR

EXPORT_KEY = [*RUN_YEAR_KEY, "input_name", "year_type"]


def unpivot_measures(
    df: DataFrame, label_cols: list[str], measure_cols: list[str]
) -> DataFrame:
    """Unpivot exports with multiple files to one ``value`` per file and ``item``.

    ``item`` is an array of the row's labels and the measure name.
    """
    has_multiple_files = F.min("file_id") < F.max("file_id")
    duplicate_exports = (
        df.groupBy(*EXPORT_KEY)
        .agg(has_multiple_files.alias("repeated"))
        .where("repeated")
    )
    id_cols = [name for name in df.columns if name not in measure_cols]
    unpivoted = (
        join_summary(df, duplicate_exports, EXPORT_KEY, "left_semi")
        .unpivot(id_cols, measure_cols, "measure", "value")
        .withColumn("item", F.array(*label_cols, "measure"))
    )
    return sum_deduplicated(
        unpivoted, [*EXPORT_KEY, "file_id", "written_at", "item"], "value"
    )


def compare_with_latest(items: DataFrame) -> DataFrame:
    """Compare each superseded file with its export's latest file, by ``item`` and ``value``."""
    latest_files = select_latest_files(items, EXPORT_KEY).withColumnRenamed(
        "file_id", "newest_file_id"
    )
    with_latest_id = join_summary(items, latest_files, EXPORT_KEY)
    is_latest = F.col("file_id") == F.col("newest_file_id")
    latest_items = with_latest_id.where(is_latest).select(
        *EXPORT_KEY,
        "item",
        F.col("value").alias("new_value"),
        F.lit(True).alias("kept"),
    )
    latest_counts = latest_items.groupBy(*EXPORT_KEY).agg(
        F.count("*").alias("n_current")
    )
    return (
        with_latest_id.where(~is_latest)
        .join(latest_items, [*EXPORT_KEY, "item"], "left")
        .groupBy(*EXPORT_KEY, "file_id", "newest_file_id")
        .agg(
            F.count("kept").alias("n_kept"),
            F.count_if(F.isnull("kept")).alias("n_removed"),
            F.count_if(F.col("kept") & ~F.equal_null("value", "new_value")).alias(
                "n_changed"
            ),
            F.max(F.abs(F.col("new_value") - F.col("value"))).alias("largest_change"),
        )
        .join(latest_counts, EXPORT_KEY)
        .withColumn("n_added", F.col("n_current") - F.col("n_kept"))
        .select(
            *EXPORT_KEY,
            "file_id",
            "newest_file_id",
            "n_added",
            "n_removed",
            "n_changed",
            "largest_change",
        )
    )


def export_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values added, removed and changed between each superseded export and the latest.

    Reports null out any value that appears in two exports, even if they agree. This audit
    distinguishes harmless duplicates from real revisions. Each measure in a row counts as one
    value. Values are matched by label because row and column positions can change; values with
    the same label, or with no label, are summed.
    """
    tables = Tables(spark, data_dir)

    def read_yearly_feed(feed: str, input_name: str) -> DataFrame:
        export_cols = {"input_name": F.lit(input_name), "year_type": F.lit(SINGLE_YEAR)}
        return tables.read(feed).withColumns(export_cols)

    quantities = read_yearly_feed("quantity_rows", "quantity")
    parsed_volumes = {name: parse_grouped_number(name) for name in VOLUME_COLUMNS}
    water = read_yearly_feed("water_rows", "water").withColumns(parsed_volumes)
    crosstabs = tables.read("crosstab_cells").withColumnRenamed(
        "base_name", "input_name"
    )
    feeds = [
        unpivot_measures(quantities, ["commodity"], ["prod_base", "prod_target"]),
        unpivot_measures(water, ["region_name"], [*VOLUME_COLUMNS, "share_pct"]),
        unpivot_measures(crosstabs, ["row_label", "col_label"], ["area_km2"]),
    ]
    return compare_with_latest(checkpoint(reduce(DataFrame.union, feeds)))
