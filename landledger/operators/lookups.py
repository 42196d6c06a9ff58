"""Lookup table joins. Whether to broadcast a lookup is decided when it is read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_in_lookup(
    df: DataFrame, label_col: str, lookup: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose label matches a lookup key."""
    return df.join(lookup.select(F.col(key).alias(label_col)), label_col, "left_semi")


def filter_not_in_lookup(
    df: DataFrame, label_col: str, lookup: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose label is null or matches no lookup key."""
    return df.join(lookup.select(F.col(key).alias(label_col)), label_col, "left_anti")


def enrich_land_use(
    df: DataFrame, label_col: str, land_uses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``land_group``, ``land_category`` and ``land_use``, the display name used in reports.

    For livestock the display name is the animal, so grouping by it rolls up the land types. An
    inner join drops labels that are missing from the lookup.
    """
    lookup = land_uses.select(
        F.col("land_use").alias(label_col),
        F.col("report_label").alias("land_use"),
        "land_group",
        "land_category",
    )
    return df.join(lookup, label_col, how)


def recode_lookup(
    df: DataFrame, lookup: DataFrame, key: str, name: str, into: str
) -> DataFrame:
    """Write each key's lookup name to column ``into``, falling back to the key if unmatched."""
    joined = df.join(lookup.select(key, F.col(name).alias("_name")), key, "left")
    return joined.withColumn(into, F.coalesce("_name", key)).drop("_name")


def allocate_weighted(
    df: DataFrame,
    weights: DataFrame,
    key: str,
    target_col: str,
    measure: str,
    default: str,
) -> DataFrame:
    """Allocate each row across its key's targets, scaling the measure by their ``weight``.

    A row whose key has no weights is allocated entirely to the ``default`` target.
    """
    allocation_cols = {
        target_col: F.coalesce(target_col, F.lit(default)),
        measure: F.col(measure) * F.coalesce("weight", F.lit(1.0)),
    }
    return df.join(weights, key, "left").withColumns(allocation_cols).drop("weight")
