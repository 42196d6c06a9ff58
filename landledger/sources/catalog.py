"""Catalog of scenario run output files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions import paths
from landledger.sources.run_files import RunFiles
from landledger.storage.editions import publish_table
from landledger.storage.scratch import new_scratch_path
from landledger.vocabulary import BEGIN_END_YEAR, SINGLE_YEAR

# The other categories are maps and solver arrays, which are catalogued but never read.
TABLE_CATEGORIES = ("quantity", "revenue", "cost", "cross_table", "GHG", "water")


def build_catalog(listing: DataFrame) -> DataFrame:
    """Derive file metadata from paths, excluding logs and settings (outside ``out_`` folders).

    Directory listings retain the ``folder`` column so each run ID can be traced to its source.
    """
    path = F.col("file_path")
    return listing.where(path.contains(paths.OUTPUT_MARKER)).select(
        *[
            name
            for name in ("file_id", "run_id", "folder", "file_path")
            if name in listing.columns
        ],
        paths.model_year(path).alias("model_year"),
        paths.year_type(path).alias("year_type"),
        paths.category(path).alias("category"),
        paths.base_name(path).alias("base_name"),
        paths.extension(path).alias("extension"),
    )


def select_files(
    files_df: DataFrame,
    categories: Sequence[str] | None = None,
    year_type: str | None = None,
    base_name: str | None = None,
) -> DataFrame:
    """Filter the catalog by all given criteria. ``base_name`` is an unanchored regex."""
    if year_type not in (None, SINGLE_YEAR, BEGIN_END_YEAR):
        raise ValueError(
            f"Unknown year type {year_type!r}; choose {SINGLE_YEAR} or {BEGIN_END_YEAR}"
        )
    if categories is not None:
        files_df = files_df.where(F.col("category").isin(list(categories)))
    if year_type is not None:
        files_df = files_df.where(F.col("year_type") == year_type)
    if base_name is not None:
        files_df = files_df.where(F.col("base_name").rlike(base_name))
    return files_df


def file_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the catalog: year, year type, category, base name and extension of each file."""
    listing_df = RunFiles.open(spark, data_dir).listing
    return publish_table(
        build_catalog(listing_df), output or new_scratch_path(spark, "catalog")
    )


def catalog_select(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] | None = TABLE_CATEGORIES,
    year_type: str | None = SINGLE_YEAR,
    base_name: str | None = None,
) -> DataFrame:
    """Find output files by category, year type and base name. Defaults to all yearly tables."""
    catalog_df = build_catalog(RunFiles.open(spark, data_dir).listing)
    return select_files(catalog_df, categories, year_type, base_name)
