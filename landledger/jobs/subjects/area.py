"""Four reports per run: area by land use, irrigation, management and managed land use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.jobs.subjects.base import Frames, Subject
from landledger.operators.aggregates import sum_by_dimensions, union_with_label
from landledger.operators.exports import PATH_ORDER, flag_first_file
from landledger.plans import area, management
from landledger.sinks import wide_csv
from landledger.sinks.run_reports import report_path
from landledger.sources import scans
from landledger.sources.csv_files import select_valid_files
from landledger.vocabulary import RUN_YEAR_KEY

CROSSTABS = ("lumap", "lmmap")


class Area(Subject):
    """Area reports built from the marginal totals of yearly crosstabs and from switch files."""

    name = "area"
    families = (*CROSSTABS, "switches")

    def facts(self, validated: DataFrame) -> Frames:
        files = flag_first_file(
            select_valid_files(validated, *self.families),
            ["run_id", "base_name"],
            PATH_ORDER,
        )
        margins = area.margins_from_scan(scans.crosstab_cells(files, *CROSSTABS))
        return {
            "area_margins": area.build_margin_fact(margins, self.base_year),
            "area_management": management.build_management_fact(
                scans.switch_rows(files), self.base_year
            ),
        }

    def derived_facts(self, facts: Frames) -> Frames:
        return {"area_stated": self._stated_areas(facts["area_margins"])}

    def results(self, facts: Frames) -> DataFrame:
        columns = ["run_id", "report", "model_year", "member", "area_km2"]
        rows = facts["area_management"].withColumnRenamed(
            "land_use", "managed_land_use"
        )
        managed_areas = sum_by_dimensions(
            rows, RUN_YEAR_KEY, ["management", "managed_land_use"], "area_km2"
        )
        crosstab_areas = facts["area_stated"].select(*columns)
        return crosstab_areas.unionByName(
            managed_areas.withColumnRenamed("dimension", "report")
        )

    def documents(self, facts: Frames, results: DataFrame) -> DataFrame:
        path = report_path(F.format_string("area_by_%s.csv", "report"))
        return self.csv_files(
            wide_csv.long_to_cells(results, path, "member", "area_km2")
        )

    def rejects(self, validated: DataFrame, facts: Frames) -> Frames:
        return {
            "conflicts": area.find_conflicts(facts["area_stated"]),
            "unmatched_labels": management.find_unmatched_labels(
                scans.switch_rows(validated)
            ),
        }

    def _stated_areas(self, margins: DataFrame) -> DataFrame:
        """Build the land use and irrigation reports, with a count of source margins per area."""
        reports = {
            "land_use": area.land_use_areas(margins, self.lookups.land_uses),
            "irrigation": area.irrigation_areas(margins).dropna(subset="irrigation"),
        }
        member_areas = {
            name: areas.select(
                "file_id",
                "side",
                *RUN_YEAR_KEY,
                F.col(name).alias("member"),
                "area_km2"
            )
            for name, areas in reports.items()
        }
        return area.build_area_report(
            union_with_label(member_areas, "report"), "report", "member"
        )
