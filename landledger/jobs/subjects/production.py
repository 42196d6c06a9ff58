"""One report per run: production by year and commodity."""

from pyspark.sql import DataFrame

from landledger.jobs.subjects.base import Frames, Subject
from landledger.operators.exports import PATH_ORDER, flag_first_file
from landledger.plans.production import build_production_report, build_quantity_fact
from landledger.sinks import wide_csv
from landledger.sinks.run_reports import report_path
from landledger.sources import scans
from landledger.sources.csv_files import select_valid_files


class Production(Subject):
    """Production report built from the yearly quantity comparisons against the base year."""

    name = "production"
    families = ("quantity",)

    def facts(self, checked_files: DataFrame) -> Frames:
        files = flag_first_file(
            select_valid_files(checked_files, *self.families), ["run_id"], PATH_ORDER
        )
        return {
            "quantity": build_quantity_fact(scans.quantity_rows(files), self.base_year)
        }

    def results(self, facts: Frames) -> DataFrame:
        return build_production_report(facts["quantity"])

    def documents(self, facts: Frames, results: DataFrame) -> DataFrame:
        path = report_path("production_by_commodity.csv")
        return self.csv_files(
            wide_csv.long_to_cells(results, path, "commodity", "quantity_kt")
        )
