"""Audits that split feed labels into parts and find labels missing from the lookup tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.labels import concat_labels, normalize_label, split_at
from landledger.functions.numbers import total
from landledger.operators import matrix
from landledger.operators.aggregates import union_with_label
from landledger.operators.lookups import filter_not_in_lookup
from landledger.operators.repeats import deduplicate
from landledger.plans.emission_detail import is_detail
from landledger.sources.tables import Tables


def find_unknown_labels(
    cells: DataFrame,
    label_col: str,
    measure_col: str,
    lookup: DataFrame,
    lookup_key: str,
) -> DataFrame:
    """Return labels missing from the lookup, with counts, absolute totals and a suggested key."""
    unmatched = filter_not_in_lookup(
        cells.dropna(subset=label_col), label_col, lookup, lookup_key
    )
    label_stats = (
        deduplicate(unmatched, "run_id", label_col, measure_col)
        .groupBy(F.col(label_col).alias("label"))
        .agg(
            F.count("*").alias("n_cells"),
            F.count_distinct("run_id").alias("n_runs"),
            total(F.abs(measure_col)).alias("abs_total"),
        )
    )
    suggestions = lookup.groupBy(normalize_label(lookup_key).alias("folded")).agg(
        F.min(lookup_key).alias("suggestion")
    )
    return label_stats.join(
        suggestions, normalize_label("label") == F.col("folded"), "left"
    ).drop("folded")


def unknown_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find land uses and source codes that are missing from the lookup tables.

    Each label has its cell count, run count and absolute total in dollars or tonnes.
    ``suggestion`` is a lookup key that differs only in case or surrounding spaces.
    """
    tables = Tables(spark, data_dir)
    land_uses = tables.lookup("land_uses")
    sources = tables.lookup("ghg_sources")
    money = matrix.with_extent(tables.read("money_cells")).where(matrix.in_body())
    ghg = tables.read("ghg_cells").where(is_detail())
    unknown_by_origin = {
        "money_row": find_unknown_labels(
            money, "row_label", "amount", land_uses, "land_use"
        ),
        "ghg_row": find_unknown_labels(
            ghg, "row_label", "tonnes", land_uses, "land_use"
        ),
        "ghg_source": find_unknown_labels(
            ghg, "source_code", "tonnes", sources, "source_code"
        ),
    }
    return union_with_label(unknown_by_origin, "origin")


def explode_label_parts(
    cells: DataFrame, **label_specs: tuple[Column, str]
) -> DataFrame:
    """Split each distinct label and return one row per ``part``.

    ``label_specs`` maps each origin to a label column and its separator. All origins share one
    scan, and each label is split once regardless of how many cells and files contain it.
    """
    origin = F.col("origin")
    labels = [label.alias(name) for name, (label, _) in label_specs.items()]
    split_exprs = [
        F.when(origin == name, split_at("label", sep))
        for name, (_, sep) in label_specs.items()
    ]
    return (
        cells.unpivot("file_id", labels, "origin", "label")
        .where(F.isnotnull("label"))
        .groupBy("origin", "label")
        .agg(F.count_distinct("file_id").alias("n_files"))
        .withColumn("parts", F.coalesce(*split_exprs))
        .select(
            "*",
            F.size("parts").alias("n_parts"),
            F.posexplode("parts").alias("index", "part"),
        )
        .withColumn("part_no", F.col("index") + 1)
        .select("origin", "label", "part_no", "part", "n_parts", "n_files")
    )


def split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split composite row and column labels into parts, such as animal and land type.

    Labels are included whether or not they appear in the lookup tables.
    """
    tables = Tables(spark, data_dir)
    row_label = F.col("row_label")
    money_column = concat_labels("irrigation", "money_type", "="), "="
    ghg_column = concat_labels("irrigation", "source_code", "+"), "+"
    parts = [
        explode_label_parts(
            tables.read("money_cells"),
            money_row=(row_label, "-"),
            money_column=money_column,
        ),
        explode_label_parts(tables.read("crosstab_cells"), area_row=(row_label, " - ")),
        explode_label_parts(
            tables.read("ghg_cells"), ghg_row=(row_label, " - "), ghg_column=ghg_column
        ),
    ]
    return reduce(DataFrame.union, parts)
