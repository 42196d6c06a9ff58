"""Define the CSV file families used by reports and classify files by path."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions import paths
from landledger.operators.evaluation import with_columns_evaluated_once
from landledger.vocabulary import (
    BEGIN_END_YEAR,
    IRRIGATION_CROSSTAB,
    LAND_USE_CROSSTAB,
    SINGLE_YEAR,
    TRANSITION_TOTAL,
)


@dataclass(frozen=True)
class FileFamily:
    """The naming pattern and layout shared by a family of CSV files.

    ``base_name`` is a regex matched at the start of the base name. ``columns`` maps output column
    names to required CSV headers. In a matrix, the first field has no header.
    """

    base_name: str
    header_lines: int = 1
    columns: Mapping[str, str] = field(default_factory=dict)
    is_matrix: bool = True
    year_type: str = SINGLE_YEAR


# File names and column headers as the scenario model writes them.
FAMILIES = {
    "quantity": FileFamily(
        r"quantity_comparison\z",
        columns={
            "commodity": "Commodity",
            "prod_base": "Prod_base_year (tonnes, KL)",
            "prod_target": "Prod_targ_year (tonnes, KL)",
        },
        is_matrix=False,
    ),
    "revenue": FileFamily("revenue", header_lines=2),
    "cost": FileFamily("cost", header_lines=2),
    "lumap": FileFamily(rf"{LAND_USE_CROSSTAB}\z"),
    "lmmap": FileFamily(rf"{IRRIGATION_CROSSTAB}\z"),
    "transition": FileFamily(
        f".*{LAND_USE_CROSSTAB}",
        columns={"total": TRANSITION_TOTAL},
        year_type=BEGIN_END_YEAR,
    ),
    "switches": FileFamily(
        "switches.*amstat",
        columns={
            "area_prior": "Area prior [ km2 ]",
            "area_after": "Area after [ km2 ]",
        },
        is_matrix=False,
    ),
    "ghg": FileFamily(r"GHG(?!_emissions\z)", header_lines=3),
    "water": FileFamily(
        "water",
        columns={
            "region_name": "REGION_NAME",
            "required_ml": "TOT_WATER_REQ_ML",
            "limit_ml": "WATER_USE_LIMIT_ML",
            "abs_diff_ml": "ABS_DIFF_ML",
            "share_pct": "PROPORTION_%",
        },
        is_matrix=False,
    ),
}


def select_family_files(
    files_df: DataFrame, families: Iterable[str] = FAMILIES
) -> DataFrame:
    """Filter files to the given families and add ``model_year``, ``base_name`` and ``family``."""
    families = list(families)
    if unknown := sorted(set(families) - set(FAMILIES)):
        raise ValueError(
            f"Unknown file families {unknown}; choose from {list(FAMILIES)}"
        )
    path = F.col("file_path")
    yearly_df = files_df.where(
        path.rlike(paths.YEAR_FOLDER_PATTERN)
        & ~path.contains(paths.SEPARATE_MAPS_FOLDER)
    )
    parsed_df = with_columns_evaluated_once(
        yearly_df, base_name=paths.base_name(path), year_type=paths.year_type(path)
    )
    family = F.coalesce(
        *[F.when(_matches_family(FAMILIES[name]), name) for name in families]
    )
    return (
        with_columns_evaluated_once(parsed_df, family=family)
        .where(F.col("family").isNotNull())
        .withColumn("model_year", paths.model_year(path))
    )


def _matches_family(family: FileFamily) -> Column:
    name_matches = F.col("base_name").rlike(rf"(?s)\A{family.base_name}")
    return (F.col("year_type") == family.year_type) & name_matches
