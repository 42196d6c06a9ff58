"""Parse run report files back into values, exactly as a report page would read them."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions import csv_text, paths
from landledger.functions.labels import replace_text
from landledger.functions.numbers import parse_number
from landledger.operators.aggregates import require_unique
from landledger.operators.evaluation import with_columns_evaluated_once
from landledger.sinks import heat_table, nested_json
from landledger.sinks.run_reports import PERIOD_REPORT, SITE_FILE_NAMES, extract_run_id
from landledger.sinks.text_files import read_index
from landledger.sources.folders import with_text
from landledger.sources.run_files import list_subfolder_files
from landledger.storage.editions import Snapshot, SnapshotStore
from landledger.storage.locations import Location


@dataclass(frozen=True)
class WrittenReports:
    """A snapshot of the report files for a set of runs.

    ``listing`` has ``run_id``, ``report_file``, ``size_bytes`` and the root-relative ``path``.
    ``file_names`` maps default report names to file name overrides.
    """

    root: Location
    listing: DataFrame
    file_names: Mapping[str, str]

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, build: int | None = None
    ) -> "WrittenReports":
        """Open the reports from a build's output, defaulting to the latest build.

        Any other folder, such as a snapshot of sites, is assumed to have one subfolder per run.
        Reports may be at any depth within it, under their default names or those the pages expect.
        """
        root = Location(spark, folder)
        manifest_store = SnapshotStore(spark, f"{folder}/manifest")
        manifest = (
            manifest_store.current()
            if build is None
            else manifest_store.numbered(build)
        )
        return cls._of_build(root, manifest) if manifest else cls._of_tree(root)

    def name_of(self, report: str) -> str:
        return self.file_names.get(report, report)

    def of_runs(self, runs_df: DataFrame) -> "WrittenReports":
        return replace(self, listing=self.listing.join(runs_df, "run_id", "left_semi"))

    def read(self, reports: Collection[str] = SITE_FILE_NAMES.keys()) -> DataFrame:
        """Read ``run_id``, ``report`` (the default name), ``report_file`` and ``file_text``."""
        name_map = F.create_map(
            *[F.lit(name) for r in reports for name in (self.name_of(r), r)]
        )
        files_df = self.listing.withColumn(
            "report", F.try_element_at(name_map, "report_file")
        )
        contents_df = with_text(
            files_df.where(F.isnotnull("report")), self.root, F.col("path")
        )
        return contents_df.select("run_id", "report", "report_file", "file_text")

    @classmethod
    def _of_build(cls, root: Location, manifest: Snapshot) -> "WrittenReports":
        def read_listing(folder: str) -> DataFrame:
            return read_index(root.spark, (root / folder).path).select(
                extract_run_id("path").alias("run_id"),
                paths.file_name("path").alias("report_file"),
                "size_bytes",
                F.concat_ws("/", F.lit(folder), "path").alias("path"),
            )

        listing_dfs = [
            read_listing(f"{subject}/reports") for subject in manifest.notes["subjects"]
        ]
        return cls(
            root, reduce(DataFrame.union, listing_dfs), manifest.notes["file_names"]
        )

    @classmethod
    def _of_tree(cls, root: Location) -> "WrittenReports":
        name = paths.file_name("file_path").alias("report_file")
        path = F.concat_ws("/", "folder", "file_path").alias("path")
        files_df = list_subfolder_files(root, "run_id").select(
            "run_id", name, "size_bytes", path
        )
        for file_names in (SITE_FILE_NAMES, {}):
            expected_names = [
                file_names.get(report, report) for report in SITE_FILE_NAMES
            ]
            reports_df = files_df.where(F.col("report_file").isin(expected_names))
            if not reports_df.isEmpty():
                return cls(
                    root,
                    require_unique(reports_df, ["run_id", "report_file"]),
                    file_names,
                )
        raise FileNotFoundError(
            f"{root.path} holds neither a finished build nor any run's reports"
        )


def parse_report_cells(reports_df: DataFrame) -> DataFrame:
    """Explode each ``file_text`` into non-empty cells with their position and numeric ``value``.

    ============  ==================================  =====================
    Format        ``line``                            ``field``
    ============  ==================================  =====================
    CSV           year or period label                column header
    Heatmap       row number                          column number
    JSON          series name                         point name
    ============  ==================================  =====================

    ``field_no`` is one-based and counts year and label fields. ``value`` is null for years and
    non-numeric cells. ``model_year`` is only set for CSV reports.
    """
    report, text = F.col("report"), F.col("file_text")
    normalized_text = F.concat(replace_text(text, "\r\n", "\n"), F.lit("\n"))
    rows = F.transform(
        F.array_remove(csv_text.split_records(normalized_text), ""), csv_text.fields
    )
    files_df = with_columns_evaluated_once(
        reports_df, csv_rows=F.when(report.endswith(".csv"), rows)
    )
    lines = (
        F.when(report.endswith(".json"), _parse_series_lines(text))
        .when(report.endswith(".html"), _parse_heatmap_lines(text))
        .otherwise(_parse_csv_lines(F.col("csv_rows"), report == PERIOD_REPORT))
    )
    passthrough_cols = [name for name in reports_df.columns if name != "file_text"]
    cells_df = files_df.select(*passthrough_cols, F.inline(lines)).select(
        *passthrough_cols,
        "line",
        "model_year",
        F.posexplode(F.arrays_zip("fields", "texts")),
    )
    is_year = report.endswith(".csv") & (F.col("pos") == 0)
    non_empty_df = cells_df.where(F.col("col.texts") != "")
    return with_columns_evaluated_once(
        non_empty_df, number=parse_number("col.texts")
    ).select(
        *passthrough_cols,
        "line",
        "model_year",
        (F.col("pos") + 1).alias("field_no"),
        F.coalesce("col.fields", F.lit("")).alias("field"),
        F.when(~is_year, F.col("number")).alias("value"),
    )


def _parse_csv_lines(rows: Column, has_periods: Column) -> Column:
    def parse_row(row: Column) -> Column:
        name = F.get(row, has_periods.cast("int"))
        return _line_struct(
            name, F.get(rows, 0), row, year=F.get(row, 0).try_cast("int")
        )

    return F.transform(F.slice(rows, 2, F.array_size(rows)), parse_row)


def _parse_heatmap_lines(text: Column) -> Column:
    def parse_row(row: Column, index: Column) -> Column:
        raw_values = F.regexp_extract_all(
            replace_text(row, ",", ""), F.lit(heat_table.CELL_NUMBER_PATTERN)
        )
        col_numbers = F.transform(
            raw_values, lambda _, col_index: (col_index + 1).cast("string")
        )
        return _line_struct((index + 1).cast("string"), col_numbers, raw_values)

    rows = F.split(text, heat_table.ROW_HEADER_START)
    return F.transform(F.slice(rows, 2, F.array_size(rows)), parse_row)


def _parse_series_lines(text: Column) -> Column:
    def parse_series(series: Column) -> Column:
        points = series["data"]
        return _line_struct(
            series["name"], points["name"], points["value"].cast("array<string>")
        )

    return F.transform(F.from_json(text, nested_json.SERIES_SCHEMA), parse_series)


def _line_struct(
    name: Column, fields: Column, raw_values: Column, year: Column | None = None
) -> Column:
    year = F.lit(year).cast("int").alias("model_year")
    return F.struct(
        name.alias("line"), year, fields.alias("fields"), raw_values.alias("texts")
    )
