"""Two reports per run, by year and region: required water volume and its share of the limit."""

from pyspark.sql import DataFrame

from landledger.functions.labels import recode
from landledger.jobs.subjects.base import Frames, Subject
from landledger.plans.water import (
    REGION_YEAR,
    find_rejected_lines,
    build_water_fact,
    build_water_report,
)
from landledger.sinks import wide_csv
from landledger.sinks.run_reports import report_path
from landledger.sources import scans

MEASURE_FILES = {
    "required_ml": "water_volume.csv",
    "share_pct": "water_share_of_limit.csv",
}


class Water(Subject):
    """Water use reports built from the yearly regional tables."""

    name = "water"
    families = ("water",)

    def facts(self, checked_files: DataFrame) -> Frames:
        return {"water": build_water_fact(scans.water_rows(checked_files))}

    def results(self, facts: Frames) -> DataFrame:
        return build_water_report(facts["water"], *MEASURE_FILES)

    def documents(self, facts: Frames, results: DataFrame) -> DataFrame:
        unpivoted = results.unpivot(
            list(REGION_YEAR), list(MEASURE_FILES), "measure", "value"
        )
        path = report_path(recode("measure", MEASURE_FILES))
        return self.csv_files(
            wide_csv.long_to_cells(unpivoted, path, "region_name", "value")
        )

    def rejects(self, checked_files: DataFrame, facts: Frames) -> Frames:
        return {"lines": find_rejected_lines(facts["water"])}
