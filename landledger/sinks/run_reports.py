"""Output paths, publishing and readers for per-run report files."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions import csv_text, paths
from landledger.functions.labels import recode, replace_text
from landledger.functions.numbers import parse_numbers
from landledger.sinks import heat_table, nested_json
from landledger.sinks.text_files import read_index, write_files
from landledger.sources.folders import with_text
from landledger.storage.editions import SnapshotStore
from landledger.storage.locations import Location
from landledger.storage.scratch import new_scratch_path

# Maps every report file of a run to the file name that the standard page templates expect.
SITE_FILE_NAMES = {
    "production_by_commodity.csv": "production_1_quantity_df_wide.csv",
    "production_revenue_by_irrigation.csv": "production_2_revenue_1_Irrigation_wide.csv",
    "production_revenue_by_source.csv": "production_2_revenue_2_Source_wide.csv",
    "production_revenue_by_source_type.csv": "production_2_revenue_3_Source_type_wide.csv",
    "production_revenue_by_type.csv": "production_2_revenue_4_Type_wide.csv",
    "production_revenue_by_crop_lvstk.csv": "production_2_revenue_5_crop_lvstk_wide.csv",
    "production_cost_by_irrigation.csv": "production_3_cost_1_Irrigation_wide.csv",
    "production_cost_by_source.csv": "production_3_cost_2_Source_wide.csv",
    "production_cost_by_source_type.csv": "production_3_cost_3_Source_type_wide.csv",
    "production_cost_by_type.csv": "production_3_cost_4_Type_wide.csv",
    "production_cost_by_crop_lvstk.csv": "production_3_cost_5_crop_lvstk_wide.csv",
    "production_profit.csv": "production_4_rev_cost_all.csv",
    "area_by_land_use.csv": "area_1_total_area_wide.csv",
    "area_by_irrigation.csv": "area_2_irrigation_area_wide.csv",
    "area_by_management.csv": "area_3_am_total_area_wide.csv",
    "area_by_managed_land_use.csv": "area_4_am_lu_area_wide.csv",
    "area_transition_km2.html": "area_5_begin_end_area.html",
    "area_transition_share.html": "area_6_begin_end_pct.html",
    "GHG_net_and_cumulative.csv": "GHG_1_cunsum_emission_Mt.csv",
    "GHG_by_sector.csv": "GHG_2_individual_emission_Mt.csv",
    "GHG_agriculture_by_land_class.csv": "GHG_3_crop_lvstk_emission_Mt.csv",
    "GHG_agriculture_by_irrigation.csv": "GHG_4_dry_irr_emission_Mt.csv",
    "GHG_agriculture_by_gas.csv": "GHG_5_category_emission_Mt.csv",
    "GHG_agriculture_by_source.csv": "GHG_6_sources_emission_Mt.csv",
    "GHG_first_and_last_year.csv": "GHG_7_lu_lm_emission_Mt_wide.csv",
    "GHG_last_year_by_source.json": "GHG_8_lu_source_emission_Mt.json",
    "GHG_sequestration_by_land_class.csv": "GHG_9_non_ag_crop_lvstk_emission_Mt.csv",
    "GHG_abatement_by_gas.csv": "GHG_10_GHG_ag_man_df_wide_Mt.csv",
    "GHG_abatement_by_land_class.csv": "GHG_11_GHG_ag_man_GHG_crop_lvstk_df_wide_Mt.csv",
    "GHG_abatement_by_irrigation.csv": "GHG_12_GHG_ag_man_dry_irr_df_wide_Mt.csv",
    "water_share_of_limit.csv": "water_1_percent_to_limit.csv",
    "water_volume.csv": "water_2_volum_to_limit.csv",
}
CSV_REPORTS = tuple(name for name in SITE_FILE_NAMES if name.endswith(".csv"))

# The only report with multiple rows per year; its second column is part of the row key.
PERIOD_REPORT = "GHG_first_and_last_year.csv"

# Number of fixed (data-independent) leading columns, for reports with more than the year column.
FIXED_COLUMNS = {
    "production_profit.csv": 6,
    "GHG_net_and_cumulative.csv": 3,
    PERIOD_REPORT: 2,
}

# Header overrides for leading columns that the standard page templates expect under other names.
SITE_HEADERS = {
    **{name: ("Year",) for name in CSV_REPORTS if name.startswith(("area", "GHG"))},
    "GHG_net_and_cumulative.csv": ("year", "Net_emission", "Net_emission_cum"),
    "GHG_by_sector.csv": ("year",),
    PERIOD_REPORT: ("Year", "Irrigation"),
}


def report_path(file_name: Column | str) -> Column:
    """Build the path ``run_id=<id>/<file name>`` from the ``run_id`` column."""
    return F.concat(
        F.lit("run_id="), F.col("run_id").cast("string"), F.lit("/"), F.lit(file_name)
    )


def extract_run_id(path: str) -> Column:
    """Extract the ``run_id`` from a path built by :func:`report_path`."""
    return F.regexp_extract(path, r"\Arun_id=(-?\d+)/", 1).cast("long")


def validate_headers(headers: Mapping[str, Sequence[str]]) -> None:
    """Validate that header overrides apply only to the fixed columns of known CSV reports."""
    if unknown := sorted(headers.keys() - CSV_REPORTS):
        raise ValueError(
            f"Unknown CSV reports {unknown}; choose from {list(CSV_REPORTS)}"
        )
    for name, overrides in headers.items():
        if len(overrides) > (n_fixed := FIXED_COLUMNS.get(name, 1)):
            raise ValueError(
                f"{name} takes at most {n_fixed} titles; the rest come from the data"
            )


def headers_by_path(headers: Mapping[str, Sequence[str]]) -> Column:
    """Return the header overrides for the report at ``path``, or null if it has none."""
    if not headers:
        return F.lit(None)
    # Use a map lookup: a branch per report would generate code too large for the JVM to compile.
    entries = [
        F.lit(item)
        for report, overrides in headers.items()
        for item in (report, [*overrides])
    ]
    return F.try_element_at(F.create_map(*entries), paths.file_name("path"))


def validate_file_names(file_names: Mapping[str, str]) -> None:
    """Validate that renames refer to known reports and leave each a unique, valid file name."""
    if unknown := sorted(file_names.keys() - SITE_FILE_NAMES.keys()):
        raise ValueError(
            f"Unknown reports {unknown}; choose from {list(SITE_FILE_NAMES)}"
        )
    name_counts = Counter(file_names.get(name, name) for name in SITE_FILE_NAMES)
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(f"Two reports cannot share a file name: {duplicates}")
    if invalid := [
        name for name in name_counts if "/" in name or name in ("", ".", "..")
    ]:
        raise ValueError(f"Not plain file names: {invalid}")


def rename_reports(pieces: DataFrame, file_names: Mapping[str, str]) -> DataFrame:
    """Rename report files to match the names that existing pages expect."""
    if not file_names:
        return pieces
    validate_file_names(file_names)
    folder = F.substring_index("path", "/", 1)
    with_file_name = pieces.withColumn("_name", paths.file_name("path"))
    path = F.concat_ws("/", folder, recode("_name", file_names))
    return with_file_name.withColumn("path", path).drop("_name")


def read_reports(
    spark: SparkSession, *folders: str, where: Column | None = None
) -> DataFrame:
    """Read the report files in ``folders`` as ``run_id``, ``path`` and ``file_text``.

    The optional ``where`` predicate on ``run_id`` and ``path`` is applied before files are opened.
    """

    def read_folder(folder: str) -> DataFrame:
        files = read_index(spark, folder).withColumn("run_id", extract_run_id("path"))
        filtered = files if where is None else files.where(where)
        return with_text(filtered, Location(spark, folder), F.col("path"))

    return reduce(DataFrame.union, map(read_folder, folders)).select(
        "run_id", "path", "file_text"
    )


def extract_report_values(file_name: Column, text: Column) -> Column:
    """Extract the numeric values of a report file, excluding years, labels and empty cells."""

    def drop_first(items: Column) -> Column:
        return F.slice(items, 2, F.size(items))

    lines = F.transform(
        drop_first(csv_text.lines(text)), lambda line: drop_first(csv_text.fields(line))
    )
    points = F.flatten(F.from_json(text, nested_json.SERIES_SCHEMA)["data"])
    cells = F.regexp_extract_all(text, F.lit(heat_table.CELL_NUMBER_PATTERN))
    cleaned_cells = F.transform(cells, lambda cell: replace_text(cell, ",", ""))
    return F.array_compact(
        F.when(file_name.endswith(".json"), points["value"])
        .when(file_name.endswith(".html"), parse_numbers(cleaned_cells))
        .otherwise(parse_numbers(F.flatten(lines)))
    )


def publish_reports(pieces: DataFrame, output: str | None) -> DataFrame:
    """Replace the snapshot with one report file per run; return ``run_id`` and ``file_text``."""
    spark = pieces.sparkSession
    with SnapshotStore(
        spark, output or new_scratch_path(spark, "reports")
    ).publishing() as snapshot:
        write_files(pieces, snapshot.folder)
    return read_reports(spark, snapshot.folder).drop("path")
