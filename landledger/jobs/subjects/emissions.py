"""Twelve reports per run: two for stated totals, eight breakdowns, and two for the first and last years."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions.labels import recode
from landledger.jobs.subjects.base import Frames, Subject
from landledger.operators.aggregates import sum_by_dimensions
from landledger.operators.series import filter_first_and_last_years
from landledger.plans import emission_detail, emission_totals
from landledger.sinks import wide_csv
from landledger.sinks.run_reports import report_path
from landledger.sources import scans
from landledger.vocabulary import (
    AGRICULTURE,
    MANAGEMENT,
    MILLION,
    NON_AGRICULTURE,
    RUN_YEAR_KEY,
)

STATED = "stated"

# Breakdown dimensions and output file name prefixes for each sector with detail data.
DIMENSIONS = {
    AGRICULTURE: ("land_class", "irrigation", "gas", "source"),
    MANAGEMENT: ("land_class", "irrigation", "gas"),
    NON_AGRICULTURE: ("land_class",),
}
FILE_STEMS = {
    AGRICULTURE: "GHG_agriculture",
    MANAGEMENT: "GHG_abatement",
    NON_AGRICULTURE: "GHG_sequestration",
}


class Emissions(Subject):
    """Greenhouse gas reports built from each emission sector's matrices."""

    name = "ghg"
    families = ("ghg",)

    def facts(self, checked_files: DataFrame) -> Frames:
        cells = scans.ghg_cells(checked_files)
        detail = emission_detail.build_detail_fact(
            emission_detail.select_detail_cells(cells, *DIMENSIONS),
            self.lookups.land_uses,
            self.lookups.ghg_sources,
        )
        return {
            "ghg_totals": emission_totals.build_totals_fact(cells),
            "ghg_detail": detail,
        }

    def derived_facts(self, facts: Frames) -> Frames:
        by_gas = emission_detail.build_allocated_fact(
            facts["ghg_detail"], self.lookups.gas_weights
        )
        return {"ghg_by_gas": by_gas}

    def results(self, facts: Frames) -> DataFrame:
        def sum_megatonnes(df: DataFrame, *dimensions: str) -> DataFrame:
            return sum_by_dimensions(
                df, [*RUN_YEAR_KEY, "sector"], dimensions, "tonnes", "mt", MILLION
            )

        detail = facts["ghg_detail"].withColumn(
            "land_class", emission_detail.land_class()
        )
        return (
            sum_megatonnes(detail, "land_class", "irrigation", "source")
            .union(sum_megatonnes(facts["ghg_by_gas"], "gas"))
            .where(_is_reported_dimension())
            .union(
                sum_megatonnes(
                    facts["ghg_totals"].withColumn(STATED, F.lit("total")), STATED
                )
            )
        )

    def documents(self, facts: Frames, results: DataFrame) -> DataFrame:
        net_emissions = emission_totals.build_net_report(facts["ghg_totals"])
        first_and_last_years = filter_first_and_last_years(
            facts["ghg_detail"].where(F.col("sector") == AGRICULTURE)
        )
        cells = [
            _build_net_cells(net_emissions),
            _build_sector_cells(results, net_emissions),
            _build_breakdown_cells(results),
            _build_first_and_last_year_cells(first_and_last_years),
        ]
        csv_files = self.csv_files(reduce(DataFrame.union, cells))
        return csv_files.union(
            emission_detail.render_last_year_json(first_and_last_years)
        )


def _is_reported_dimension() -> Column:
    sector_conditions = [
        (F.col("sector") == sector) & F.col("dimension").isin(*dimensions)
        for sector, dimensions in DIMENSIONS.items()
    ]
    return reduce(or_, sector_conditions)


def _build_net_cells(net_emissions: DataFrame) -> DataFrame:
    report = emission_totals.with_cumulative(net_emissions)
    path = report_path("GHG_net_and_cumulative.csv")
    return wide_csv.wide_to_cells(report, path, ["net_mt", "cumulative_mt"])


def _build_sector_cells(results: DataFrame, net_emissions: DataFrame) -> DataFrame:
    path = report_path("GHG_by_sector.csv")
    sector_cells = wide_csv.long_to_cells(
        results.where(F.col("dimension") == STATED), path, "sector", "mt"
    )
    return sector_cells.union(
        wide_csv.long_to_cells(
            net_emissions, path, F.lit("Net emission"), "net_mt", member_rank=1
        )
    )


def _build_breakdown_cells(results: DataFrame) -> DataFrame:
    path = report_path(
        F.format_string("%s_by_%s.csv", recode("sector", FILE_STEMS), "dimension")
    )
    return wide_csv.long_to_cells(
        results.where(F.col("dimension") != STATED), path, "member", "mt"
    )


def _build_first_and_last_year_cells(first_and_last_years: DataFrame) -> DataFrame:
    report = emission_detail.build_first_and_last_year_report(first_and_last_years)
    path = report_path("GHG_first_and_last_year.csv")
    return wide_csv.long_to_cells(
        report, path, "land_use", "mt", line_key="period_label"
    )
