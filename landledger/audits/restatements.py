"""Diff two report snapshots to find published values that were added, revised or withdrawn.

A late-arriving file adds years and revises the totals it contributes to. A duplicate export can
cause a conflict, which withdraws the value. Consumers of the old snapshot need to know about all
three change types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions import csv_text
from landledger.functions.numbers import is_close
from landledger.operators.aggregates import pivot_aggregates
from landledger.operators.evaluation import with_columns_evaluated_once
from landledger.operators.joins import broadcast_if_small
from landledger.operators.ranking import first_per_group
from landledger.sinks.run_reports import PERIOD_REPORT
from landledger.sources.written_reports import WrittenReports, parse_report_cells
from landledger.storage.editions import publish_table
from landledger.storage.scratch import staged

FILE = ("run_id", "report")
CELL_KEY = ("run_id", "report_file", "line", "field")
VALUE_COLUMNS = {"old": "old_value", "new": "new_value"}


def publish_restatements(
    old_reports: WrittenReports, new_reports: WrittenReports, output: str
) -> DataFrame:
    """Publish each ``change`` between two snapshots to ``output``, with its key and both values.

    Only runs with at least one value in the old snapshot are compared, since the others have
    nothing to restate. Reports are matched across file renames and listed under the new name.
    """
    with staged(old_reports.read().toDF(*FILE, "old_file", "old")) as old_files:
        runs = broadcast_if_small(_find_runs_with_values(old_files))
        published = old_files.join(runs, "run_id", "left_semi")
        changed_reports = _drop_unchanged_lines(
            _find_changed_reports(published, new_reports.of_runs(runs).read())
        )
        return publish_table(_diff_values(changed_reports), output)


def _find_runs_with_values(old_files: DataFrame) -> DataFrame:
    """Return the IDs of runs with at least one non-null value.

    One value is enough, so a run's other files are parsed only if its smallest file has none.
    """
    files = old_files.withColumnRenamed("old_file", "report_file").dropna(subset="old")
    smallest_files = first_per_group(
        files, ["run_id"], [F.octet_length("old"), "report"]
    )
    matched_runs = broadcast_if_small(
        _values(smallest_files, "old").select("run_id").distinct()
    )
    remaining_files = files.join(matched_runs, "run_id", "left_anti")
    return (
        _values(remaining_files, "old").select("run_id").distinct().union(matched_runs)
    )


def _find_changed_reports(old_files: DataFrame, new_files: DataFrame) -> DataFrame:
    """Return the old and new text of each report that differs between the snapshots."""
    joined = old_files.join(
        new_files.withColumnRenamed("file_text", "new"), list(FILE), "full"
    )
    report_file = F.coalesce("report_file", "old_file").alias("report_file")
    return joined.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *FILE, report_file, *VALUE_COLUMNS
    )


def _drop_unchanged_lines(files: DataFrame) -> DataFrame:
    """Remove data lines common to the old and new text of each CSV report.

    This is safe only if the headers match and years are unique within each file. Otherwise, both
    texts are left unchanged.
    """

    def split_yearly_records(text_col: str) -> Column:
        is_yearly = F.col("report").endswith(".csv") & (
            F.col("report") != PERIOD_REPORT
        )
        lines = F.array_remove(
            csv_text.split_records(F.concat(text_col, F.lit("\n"))), ""
        )
        return F.when(is_yearly & ~F.col(text_col).contains("\r"), lines)

    def has_unique_years(lines: Column) -> Column:
        years = F.transform(
            F.transform(lines, csv_text.first_raw_field), csv_text.unquote
        )
        return F.array_size(F.array_distinct(years)) == F.array_size(lines)

    def drop_common_lines(text_col: str, lines: Column, other_lines: Column) -> Column:
        diff_text = F.array_join(
            F.array_prepend(F.array_except(lines, other_lines), F.get(lines, 0)), "\n"
        )
        return (
            F.when(F.col("aligned"), diff_text)
            .otherwise(F.col(text_col))
            .alias(text_col)
        )

    old_lines = F.col("old_lines")
    new_lines = F.col("new_lines")
    is_aligned = (
        (F.get(old_lines, 0) == F.get(new_lines, 0))
        & has_unique_years(old_lines)
        & has_unique_years(new_lines)
    )
    with_lines = with_columns_evaluated_once(
        files,
        old_lines=split_yearly_records("old"),
        new_lines=split_yearly_records("new"),
    )
    return with_columns_evaluated_once(with_lines, aligned=is_aligned).select(
        *FILE,
        "report_file",
        drop_common_lines("old", old_lines, new_lines),
        drop_common_lines("new", new_lines, old_lines)
    )


def _diff_values(changed_reports: DataFrame) -> DataFrame:
    change_type = (
        F.when(F.isnull("old_value"), "added")
        .when(F.isnull("new_value"), "withdrawn")
        .when(~is_close("new_value", "old_value"), "revised")
    )
    return (
        _values(changed_reports, *VALUE_COLUMNS)
        .groupBy(*CELL_KEY)
        .agg(*pivot_aggregates("edition", VALUE_COLUMNS, "value"))
        .select(*CELL_KEY, change_type.alias("change"), *VALUE_COLUMNS.values())
        .where(F.isnotnull("change"))
    )


def _values(files: DataFrame, *text_cols: str) -> DataFrame:
    texts = files.unpivot(
        [*FILE, "report_file"], list(text_cols), "edition", "file_text"
    )
    return parse_report_cells(texts).where(F.isnotnull("value"))
