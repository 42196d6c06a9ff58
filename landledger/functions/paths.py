"""Expressions that extract metadata from an output file's path, relative to its run's root."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landledger.functions.columns import ColumnOrName, as_column
from landledger.functions.labels import recode
from landledger.vocabulary import BEGIN_END_YEAR, SECTOR_FILES, SINGLE_YEAR

# Naming conventions of the scenario model's output folders.
OUTPUT_MARKER = "out_"
YEAR_FOLDER_PATTERN = r"out_(\d{4})"
COMPARISON_FOLDER = "begin_end_compare"
SEPARATE_MAPS_FOLDER = "lucc_separate"
SEPARATE_MAP_NAME_PATTERN = r"(?d)lucc_separate/(.*)_\d"
TIMESTAMP_PATTERN = r"(?d)_\d{4}.*\d{2}"

# File name prefix pattern for each category.
CATEGORY_PREFIXES = {
    "dvar": "ag|non_ag",
    "ammap": "ammap",
    "GHG": "GHG",
    "lumap": "lumap",
    "lmmap": "lmmap",
    "water": "water",
    "lumap_separate": r"(Non-)?Agriculture Landuse_\d{2}",
    "cross_table": "crosstab|switches",
    "quantity": "quantity",
    "revenue": "revenue",
    "cost": "cost",
}

# The stem includes any leading dots and extends to the last remaining dot, if there is one.
STEM_AND_EXTENSION_PATTERN = r"(?s)\A(\.*+(?:.*(?=\.)|.*))(.*)"


def file_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def extension(path: ColumnOrName) -> Column:
    """Return the file extension including the dot, or an empty string if there is none."""
    return F.regexp_extract(file_name(path), STEM_AND_EXTENSION_PATTERN, 2)


def base_name(path: ColumnOrName) -> Column:
    """Return the file name without its extension and timestamp.

    A year-only suffix, as in ``water_2030``, is preserved.
    """
    stem = F.regexp_extract(file_name(path), STEM_AND_EXTENSION_PATTERN, 1)
    return F.regexp_replace(stem, TIMESTAMP_PATTERN, "")


def model_year(path: ColumnOrName) -> Column:
    """Return the year from the first ``out_YYYY`` in the path, or null if there is none."""
    return F.nullif(F.regexp_extract(path, YEAR_FOLDER_PATTERN, 1), F.lit("")).cast(
        "int"
    )


def tile(path: ColumnOrName) -> Column:
    """Return the subpath between the year folder and the file name; empty for untiled runs."""
    return F.regexp_extract(path, rf"{YEAR_FOLDER_PATTERN}[^/]*/(.*)/", 2)


def year_type(path: ColumnOrName) -> Column:
    """Classify a file as single-year output or a comparison of the first and last years."""
    is_comparison = as_column(path).contains(COMPARISON_FOLDER)
    return F.when(is_comparison, BEGIN_END_YEAR).otherwise(SINGLE_YEAR)


def category(path: ColumnOrName) -> Column:
    """Return an output file's category, or null for a name that the model does not produce."""
    path = as_column(path)
    name = file_name(path)
    prefix_matches = [
        F.when(name.rlike(rf"\A(?:{prefix})"), label)
        for label, prefix in CATEGORY_PREFIXES.items()
    ]
    separate_map_category = F.when(
        path.rlike(SEPARATE_MAP_NAME_PATTERN),
        F.concat(
            F.lit("lumap_separate_"),
            F.regexp_extract(path, SEPARATE_MAP_NAME_PATTERN, 1),
        ),
    )
    is_separate_map = path.contains(SEPARATE_MAPS_FOLDER)
    return F.when(is_separate_map, separate_map_category).otherwise(
        F.coalesce(*prefix_matches)
    )


def sector(name: ColumnOrName) -> Column:
    """Map a base name to its emission sector. Unknown base names are returned unchanged."""
    return recode(name, {file: label for label, file in SECTOR_FILES.items()})
