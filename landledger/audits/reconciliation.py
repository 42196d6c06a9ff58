"""Reconcile the totals of written reports that break down the same yearly metric.

Totals can legitimately differ: profit covers only sources with both revenue and cost, and cells
without an irrigation label are excluded from irrigation breakdowns. Readers comparing two charts
will still notice these discrepancies, so they should be identified before a site is published.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.numbers import is_close, negate
from landledger.jobs.chart_files import build_chart_reports
from landledger.plans.money import DIMENSIONS
from landledger.sinks.run_reports import PERIOD_REPORT
from landledger.sources.run_files import RunFiles
from landledger.sources.standard_lookups import load_lookups
from landledger.sources.tables import Tables
from landledger.sources.written_reports import WrittenReports, parse_report_cells
from landledger.storage.editions import publish_table
from landledger.storage.scratch import new_scratch_path
from landledger.vocabulary import RUN_YEAR_KEY


@dataclass(frozen=True)
class ControlTotal:
    """A yearly sum over all values in a CSV report, or over a single column."""

    report: str
    field_no: int | None = None
    is_negated: bool = False

    def total(self) -> Column:
        """Return an aggregate summing a run and year's matching cells, or null without values."""
        condition = F.col("report") == self.report
        if self.field_no:
            condition &= F.col("field_no") == self.field_no
        amount = F.sum(F.when(condition, F.col("value")))
        return negate(amount) if self.is_negated else amount


@dataclass(frozen=True)
class ReconciliationCheck:
    """A check that a report sums to a control total, in all years or only those it contains."""

    report: str
    expected: ControlTotal
    in_every_year: bool = True


REVENUE = ControlTotal("production_profit.csv", field_no=2)
COST = ControlTotal("production_profit.csv", field_no=3, is_negated=True)
AGRICULTURE = ControlTotal("GHG_agriculture_by_land_class.csv")
ABATEMENT = ControlTotal("GHG_abatement_by_land_class.csv")
CHECKS = (
    *[
        ReconciliationCheck(f"production_revenue_by_{name}.csv", REVENUE)
        for name in DIMENSIONS
    ],
    *[
        ReconciliationCheck(f"production_cost_by_{name}.csv", COST)
        for name in DIMENSIONS
    ],
    ReconciliationCheck(
        "area_by_managed_land_use.csv", ControlTotal("area_by_management.csv")
    ),
    ReconciliationCheck("GHG_agriculture_by_irrigation.csv", AGRICULTURE),
    ReconciliationCheck("GHG_agriculture_by_gas.csv", AGRICULTURE),
    ReconciliationCheck("GHG_agriculture_by_source.csv", AGRICULTURE),
    ReconciliationCheck(
        PERIOD_REPORT,
        ControlTotal("GHG_agriculture_by_irrigation.csv"),
        in_every_year=False,
    ),
    ReconciliationCheck("GHG_abatement_by_gas.csv", ABATEMENT),
    ReconciliationCheck("GHG_abatement_by_irrigation.csv", ABATEMENT),
)


def report_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the reports for every run and reconcile each breakdown against its control total.

    Reports are written to ``output/build`` and findings to ``output/findings``.
    """
    output = output or new_scratch_path(spark, "reconciliation")
    files = RunFiles.open(spark, data_dir)
    lookups = load_lookups(Tables(spark, data_dir))
    return reconcile(
        build_chart_reports(files, lookups, f"{output}/build"), f"{output}/findings"
    )


def reconcile(
    reports: WrittenReports, output: str, checks: Sequence[ReconciliationCheck] = CHECKS
) -> DataFrame:
    """Publish ``total`` and ``expected`` for each checked report, run and year to ``output``.

    ``status`` is ``match``, ``mismatch``, or ``one_sided`` if only one value is present. Each file
    is read once, and all checks for a run and year are computed in a single aggregation.
    """

    def build_check_struct(check: ReconciliationCheck) -> Column:
        actual = ControlTotal(check.report).total()
        expected = check.expected.total()
        if not check.in_every_year:
            expected = F.when(F.isnotnull(actual), expected)
        report_file = F.lit(reports.name_of(check.report)).alias("report_file")
        return F.struct(report_file, actual.alias("total"), expected.alias("expected"))

    required_reports = {
        report for check in checks for report in (check.report, check.expected.report)
    }
    by_run_year = parse_report_cells(reports.read(required_reports)).groupBy(
        *RUN_YEAR_KEY
    )
    check_totals = by_run_year.agg(
        F.array(*map(build_check_struct, checks)).alias("findings")
    )
    is_match = is_close("total", "expected")
    status = (
        F.when(is_match, "match").when(~is_match, "mismatch").otherwise("one_sided")
    )
    findings = (
        check_totals.select(*RUN_YEAR_KEY, F.inline("findings"))
        .where(F.isnotnull("total") | F.isnotnull("expected"))
        .select(
            "run_id",
            "report_file",
            "model_year",
            "total",
            "expected",
            status.alias("status"),
        )
    )
    return publish_table(findings, output)
