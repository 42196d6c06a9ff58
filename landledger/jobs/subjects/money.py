"""Eleven reports per run: five revenue breakdowns, five cost breakdowns, and profit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.jobs.subjects.base import Frames, Subject
from landledger.operators.aggregates import pivot_aggregates
from landledger.operators.matrix import in_body
from landledger.plans.money import (
    HEADER_COLUMNS,
    LEGEND,
    build_breakdown_report,
    build_money_fact,
    build_profit_report,
)
from landledger.sinks import wide_csv
from landledger.sinks.run_reports import report_path
from landledger.sources import scans
from landledger.vocabulary import MONEY_KINDS, RUN_YEAR_KEY

PROFIT = "profit"
PROFIT_MEMBERS = {"revenue_bn": "Revenue", "cost_bn": "Cost", "profit_bn": "Profit"}


class Money(Subject):
    """Financial reports, in dollars, built from the revenue and cost matrices."""

    name = "money"
    families = MONEY_KINDS

    def facts(self, checked_files: DataFrame) -> Frames:
        body_cells = scans.money_cells(checked_files).where(in_body())
        return {
            "money": build_money_fact(
                body_cells, self.lookups.land_uses, HEADER_COLUMNS
            )
        }

    def results(self, facts: Frames) -> DataFrame:
        breakdowns = build_breakdown_report(facts["money"]).withColumnRenamed(
            "money_kind", "report"
        )
        profit = (
            build_profit_report(facts["money"])
            .withColumnsRenamed(PROFIT_MEMBERS)
            .unpivot(
                list(RUN_YEAR_KEY), list(PROFIT_MEMBERS.values()), "member", "billions"
            )
            .withColumns({"report": F.lit(PROFIT), "dimension": F.lit("total")})
        )
        return breakdowns.unionByName(profit)

    def documents(self, facts: Frames, results: DataFrame) -> DataFrame:
        return self.csv_files(
            _build_breakdown_cells(results).union(_build_profit_cells(results))
        )


def _build_breakdown_cells(results: DataFrame) -> DataFrame:
    path = report_path(
        F.format_string("production_%s_by_%s.csv", "report", "dimension")
    )
    return wide_csv.long_to_cells(
        results.where(F.col("report") != PROFIT), path, "member", "billions"
    )


def _build_profit_cells(results: DataFrame) -> DataFrame:
    headers = {member: f"{member} (billion)" for member in PROFIT_MEMBERS.values()}
    report = (
        results.where(F.col("report") == PROFIT)
        .groupBy(*RUN_YEAR_KEY)
        .agg(*pivot_aggregates("member", headers, "billions"))
        .withColumns({name: F.lit(label) for name, label in LEGEND.items()})
    )
    path = report_path("production_profit.csv")
    return wide_csv.wide_to_cells(report, path, [*headers.values(), *LEGEND])
