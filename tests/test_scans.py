"""Tests of CSV scans on synthetic files that cover format edge cases."""

import pytest

from landledger.audits.files import broken_file_quarantine
from landledger.sources import scans
from landledger.sources.published import unpivot_published_reports
from tests.helpers import at_minute, collect_sorted_rows, write_tables

QUANTITY_HEADER = (
    'Commodity,"Prod_base_year (tonnes, KL)","Prod_targ_year (tonnes, KL)"'
)


def write_run_files(data_dir, files):
    rows = [
        (file_id, 1, path, at_minute(0), 0, text)
        for file_id, (path, text) in enumerate(files.items())
    ]
    return write_tables(data_dir, run_files=rows)


def make_matrix_csv(n_rows, n_cols):
    header = ",".join(["", *(f'"use, {col}"' for col in range(n_cols))])
    return "\n".join([header, *("2020" + ",1" * n_cols for _ in range(n_rows))])


@pytest.mark.parametrize(("n_rows", "n_cols"), [(3, 50_000), (50_000, 3)])
def test_reads_very_wide_and_very_long_files_without_truncation(
    spark, tmp_path, n_rows, n_cols
):
    text = make_matrix_csv(n_rows, n_cols)
    runs_dir = write_run_files(tmp_path / "runs", {"out_2020/crosstab-lumap.csv": text})
    sites_dir = write_tables(
        tmp_path / "sites", site_files=[(1, 1, "area.csv", None, text)]
    )
    for cells_df in (
        scans.scan_matrix(spark, runs_dir),
        unpivot_published_reports(spark, sites_dir),
    ):
        assert cells_df.groupBy().sum("cell_value").first()[0] == n_rows * n_cols


def test_headers_are_resolved_per_file(spark, tmp_path):
    files = {
        "out_2011/cost.csv": ',dry,\r\n,"Seed, feed",Fuel\r\nland use,,\r\n"Trial ""B""",1,x\r\n',
        "out_2012/cost.csv": ",irr\n,Fuel\n\nland use,\n,\n",
    }
    cells_df = scans.scan_multiheader(spark, write_run_files(tmp_path, files))
    columns = (
        "model_year",
        "row_no",
        "row_label",
        "header_1",
        "header_2",
        "cell_value",
    )
    assert collect_sorted_rows(cells_df, *columns) == [
        (2011, 1, 'Trial "B"', "dry", "Seed, feed", 1.0),
        (2011, 1, 'Trial "B"', None, "Fuel", None),
        (2012, 1, None, "irr", "Fuel", None),
    ]


def test_duplicate_column_name_uses_first_occurrence(spark, tmp_path):
    files = {
        "out_2011/quantity_comparison.csv": f"{QUANTITY_HEADER},Commodity\nhay ,1, 2 ,rice"
    }
    result_df = scans.scan_yearly_csv(spark, write_run_files(tmp_path, files))
    assert collect_sorted_rows(result_df, "label", "value_before", "value_after") == [
        ("hay ", 1.0, 2.0)
    ]


def test_quarantine_reports_first_matching_reason(spark, tmp_path):
    expected_reasons = {
        None: "unreadable",
        '"Commodity': "ragged",
        "Commodity\nhay,1": "ragged",
        "\r\n": "no_rows",
        "Commodity": "no_rows",
        f"{QUANTITY_HEADER.lower()}\nhay,1,2": "missing_column",
    }
    file_texts = [*expected_reasons, f"{QUANTITY_HEADER}\n,,"]
    files = {
        f"out_{2011 + i}/quantity_comparison.csv": text
        for i, text in enumerate(file_texts)
    }
    quarantine_df = broken_file_quarantine(spark, write_run_files(tmp_path, files))
    assert collect_sorted_rows(quarantine_df, "file_id", "reason") == list(
        enumerate(expected_reasons.values())
    )
