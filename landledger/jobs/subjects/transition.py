"""Two heatmaps per run: land-use transitions from the first to the last year, by area and by share."""

from pyspark.sql import DataFrame

from landledger.functions.numbers import format_whole
from landledger.jobs.subjects.base import Frames, Subject
from landledger.operators.exports import PATH_ORDER, flag_first_file
from landledger.plans.transition import (
    CELL_COLUMNS,
    build_heatmap_report,
    build_transition_fact,
)
from landledger.sinks import heat_table
from landledger.sinks.run_reports import report_path
from landledger.sources import scans
from landledger.sources.csv_files import select_valid_files


class Transition(Subject):
    """Land-use transition reports built from each run's first valid comparison crosstab."""

    name = "transition"
    families = ("transition",)

    def facts(self, checked_files: DataFrame) -> Frames:
        files = flag_first_file(
            select_valid_files(checked_files, *self.families), ["run_id"], PATH_ORDER
        )
        cells = scans.crosstab_cells(files.where("is_first"), *self.families)
        return {"transition": build_transition_fact(cells)}

    def results(self, facts: Frames) -> DataFrame:
        return facts["transition"].select(
            *CELL_COLUMNS,
            "area_km2",
            "share_pct",
            format_whole("area_km2").alias("area_text"),
            format_whole("share_pct", "%").alias("share_text"),
        )

    def documents(self, facts: Frames, results: DataFrame) -> DataFrame:
        areas = build_heatmap_report(facts["transition"], "area_km2")
        shares = build_heatmap_report(facts["transition"], "share_pct")
        area_heatmap = heat_table.render(areas, report_path("area_transition_km2.html"))
        share_heatmap = heat_table.render(
            shares, report_path("area_transition_share.html")
        )
        return area_heatmap.union(share_heatmap)
