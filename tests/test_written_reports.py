"""Test headers, reconciliation and restatements using small synthetic report files."""

import re

import pytest
from pyspark.sql import functions as F

from landledger.audits.reconciliation import reconcile
from landledger.audits.restatements import publish_restatements
from landledger.cli import main
from landledger.jobs.chart_files import build_column_dictionary
from landledger.operators.aggregates import DuplicateKeyError
from landledger.sinks import wide_csv
from landledger.sinks.run_reports import (
    SITE_HEADERS,
    validate_headers,
    publish_reports,
    report_path,
    headers_by_path,
)
from landledger.sources.written_reports import WrittenReports, parse_report_cells
from landledger.storage.editions import read_published
from tests import example_run
from tests.helpers import (
    assert_same_rows,
    read_csv,
    collect_sorted_rows,
    with_settings,
    write_tree,
)

PERIODS_FILE = "GHG_7_lu_lm_emission_Mt_wide.csv"
SERIES_FILE = "GHG_8_lu_source_emission_Mt.json"
HEATMAP_FILE = "area_5_begin_end_area.html"
WATER_FILE = "water_1_percent_to_limit.csv"


def make_written_reports(spark, reports_dir, files):
    return WrittenReports.open(spark, write_tree(reports_dir, files))


def make_heatmap_html(*cells):
    row = "".join(f"<td>{cell}</td>" for cell in cells)
    return f'<table><tr><th scope="col">7</th></tr><tr><th scope="row">1,5</th>{row}</tr></table>'


def test_builds_use_site_headers_and_late_file_causes_restatements(spark, tmp_path):
    runs_dir = write_tree(tmp_path / "runs", example_run.make_example_files("7"))
    output = tmp_path / "out"
    main(["charts", runs_dir, str(output)])
    headers = {
        file.name: read_csv(file)[0]
        for file in output.glob("*/*/reports/run_id=7/*.csv")
    }
    lowercase_year_prefixes = ("production", "water", "GHG_1_", "GHG_2_")
    assert len(headers) == 29
    assert all(
        h[0] == ("year" if n.startswith(lowercase_year_prefixes) else "Year")
        for n, h in headers.items()
    )
    assert headers["GHG_1_cunsum_emission_Mt.csv"][1:] == [
        "Net_emission",
        "Net_emission_cum",
    ]
    assert headers[PERIODS_FILE] == ["Year", "Irrigation", "Apples", "Beef"]

    duplicate_csv = example_run.FILES["out_2011/water_2011.csv"]
    write_tree(tmp_path / "runs", {"7/out_2011/water_again.csv": duplicate_csv})
    main(["charts", runs_dir, str(output)])
    main(
        [
            "restated",
            str(output),
            str(output),
            f"{tmp_path}/changes",
            "--old-build",
            "1",
        ]
    )
    assert collect_sorted_rows(read_published(spark, f"{tmp_path}/changes")) == [
        (7, WATER_FILE, "2011", "North, Upper", "withdrawn", 123.45, None),
        (
            7,
            "water_2_volum_to_limit.csv",
            "2011",
            "North, Upper",
            "withdrawn",
            1234.5,
            None,
        ),
    ]

    # One crop has revenue but no cost, so the profit report excludes its 50 billion.
    main(["reconcile", str(output), f"{tmp_path}/findings"])
    findings_df = read_published(spark, f"{tmp_path}/findings")
    mismatches_df = findings_df.where("status != 'match'")
    assert (
        collect_sorted_rows(mismatches_df, "total", "expected", "status")
        == [(745, 695, "mismatch")] * 5
    )
    assert findings_df.count() == 10 + 2 + 4 * 2 + 2


def test_header_overrides_apply_by_position_not_member_name(spark):
    data = [(1, 2020, "dry", "year", 1.0), (1, 2020, "dry", "key", 2.0)]
    data = spark.createDataFrame(data, ["run_id", "model_year", "key", "member", "mt"])
    cells_df = wide_csv.long_to_cells(
        data, report_path("a.csv"), "member", "mt", line_key="key"
    )
    fragments_df = wide_csv.render(
        cells_df, headers_by_path({"a.csv": ["Year", 'Kind, "so"'], "b.csv": []})
    )
    expected_csv = 'Year,"Kind, ""so""",key,year\n2020,dry,2.0,1.0\n'
    assert collect_sorted_rows(publish_reports(fragments_df, None)) == [
        (1, expected_csv)
    ]


@pytest.mark.parametrize(
    "titles", [{"water_volume.csv": ["Year", "North"]}, {"no.csv": ["Year"]}]
)
def test_rejects_header_overrides_for_member_columns_or_unknown_reports(titles):
    with pytest.raises(ValueError):
        validate_headers(titles)


def test_column_dictionary_skips_empty_columns_and_files_without_values(
    spark, tmp_path
):
    files = {
        f"1/{WATER_FILE}": 'year,Empty," a ""b"", c",Ünï\n2020,,0.0,-2.5\n2021,,,1.0E1\n',
        f"1/{PERIODS_FILE}": "Year,Irrigation,Hay\r\n2020,dry (2020),3",
        f"2/{WATER_FILE}": "year,North\n2020,\n",
    }
    assert collect_sorted_rows(
        build_column_dictionary(
            parse_report_cells(make_written_reports(spark, tmp_path, files).read())
        )
    ) == [
        (1, PERIODS_FILE, 1, "Year", 0, 0),
        (1, PERIODS_FILE, 2, "Irrigation", 0, 0),
        (1, PERIODS_FILE, 3, "Hay", 1, 3),
        (1, WATER_FILE, 1, "year", 0, 0),
        (1, WATER_FILE, 2, ' a "b", c', 1, 0),
        (1, WATER_FILE, 3, "Ünï", 2, 12.5),
    ]


def test_reconciles_reports_with_default_names_from_file_contents(spark, tmp_path):
    cost_file = "production_cost_by_type.csv"
    irrigation_file = "GHG_agriculture_by_irrigation.csv"
    first_last_file = "GHG_first_and_last_year.csv"
    files = {
        "production_profit.csv": "year,R,C,P,rev_color\n2020,9,-3,6,Revenue\n2021,0,0,0,Revenue\n",
        cost_file: "year,Fuel,Labour\n2020,1,2.000000001\n2022,,0\n2023,,\n",
        irrigation_file: "year,dry,irr\n2020,1,2\n2021,1,1\n2022,4,\n",
        first_last_file: "year,period_label,Hay\n2020,dry (2020),1\n2020,irr (2020),2\n2022,dry (2022),5\n",
    }
    reports = make_written_reports(
        spark, tmp_path / "in", {f"3/data/{n}": text for n, text in files.items()}
    )
    findings_df = reconcile(reports, f"{tmp_path}/out").where(
        F.col("report_file").isin(cost_file, first_last_file)
    )
    assert_same_rows(
        collect_sorted_rows(findings_df),
        [
            (3, first_last_file, 2020, 3.0, 3.0, "match"),
            (3, first_last_file, 2022, 5.0, 4.0, "mismatch"),
            (3, cost_file, 2020, 3.000000001, 3.0, "match"),
            (3, cost_file, 2021, None, 0.0, "one_sided"),
            (3, cost_file, 2022, 0.0, None, "one_sided"),
        ],
    )


def test_restatements_detect_all_change_types_across_file_formats(spark, tmp_path):
    old = {
        f"1/{WATER_FILE}": "year,North,South\n2020,0,100\n2021,5,\n",
        f"1/{PERIODS_FILE}": "Year,Irrigation,Hay\n2020,dry (2020),1\n2020,irr (2020),2\n",
        f"1/{SERIES_FILE}": '[{"name": "Soil", "data": [{"name": "Hay", "value": 0.1}]}]',
        f"1/{HEATMAP_FILE}": make_heatmap_html("1,500", "", "-3"),
        f"2/{WATER_FILE}": "year,North\n2020,\n",
    }
    new = {
        f"1/{WATER_FILE}": "year,East,North,South\n2020,0,,100.00000001\n2021,,5,\n",
        f"1/{PERIODS_FILE}": "Year,Irrigation,Hay\n2020,dry (2020),1\n2020,irr (2020),2.5\n",
        f"1/{HEATMAP_FILE}": make_heatmap_html("1,501", "0", "-3"),
        **{f"{run}/{WATER_FILE}": "year,North\n2020,1\n" for run in (2, 3)},
    }
    old = make_written_reports(spark, tmp_path / "old", old)
    new = make_written_reports(spark, tmp_path / "new", new)
    assert collect_sorted_rows(publish_restatements(old, new, f"{tmp_path}/out")) == [
        (1, PERIODS_FILE, "irr (2020)", "Hay", "revised", 2, 2.5),
        (1, SERIES_FILE, "Soil", "Hay", "withdrawn", 0.1, None),
        (1, HEATMAP_FILE, "1", "1", "revised", 1500, 1501),
        (1, HEATMAP_FILE, "1", "2", "added", None, 0),
        (1, WATER_FILE, "2020", "East", "added", None, 0),
        (1, WATER_FILE, "2020", "North", "withdrawn", 0, None),
    ]
    assert collect_sorted_rows(publish_restatements(old, old, f"{tmp_path}/out")) == []


def test_restatements_detect_changes_when_versions_share_lines(spark, tmp_path):
    version_pairs = [
        ("year,A\n2020,1\n", "year,A\n2020,1\n2021,2\n"),
        ("year,A,B\n2020,1,\n", "year,B,A\n2020,1,\n"),
        ('year,A\n2020,1\n"2020",2\n', "year,A\n2020,1\n"),
        ('year,"A\nB"\n2020,1\n2021,2', 'year,"A\nB"\n2021,3\n2020,1\n'),
    ]
    old, new = (
        {f"{run}/{WATER_FILE}": pair[i] for run, pair in enumerate(version_pairs)}
        for i in (0, 1)
    )
    # The smallest file in this run contains no values.
    old[f"0/{SERIES_FILE}"] = "[]"
    old = make_written_reports(spark, tmp_path / "old", old)
    new = make_written_reports(spark, tmp_path / "new", new)
    assert collect_sorted_rows(publish_restatements(old, new, f"{tmp_path}/out")) == [
        (0, WATER_FILE, "2021", "A", "added", None, 2),
        (1, WATER_FILE, "2020", "A", "withdrawn", 1, None),
        (1, WATER_FILE, "2020", "B", "added", None, 1),
        (2, WATER_FILE, "2020", "A", "revised", 3, 1),
        (3, WATER_FILE, "2021", "A\nB", "revised", 2, 3),
    ]


def test_header_overrides_keep_codegen_below_jit_method_size_limit(spark, capsys):
    df = spark.createDataFrame(
        [(1, 2020, "a", 1.0)], ["run_id", "model_year", "member", "mt"]
    )
    cells_df = wide_csv.long_to_cells(df, report_path("a.csv"), "member", "mt")
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        wide_csv.render(cells_df, headers_by_path(SITE_HEADERS)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_rejects_directory_with_no_reports_or_duplicate_reports(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="neither a finished build"):
        make_written_reports(spark, tmp_path, {"1/notes.txt": ""})
    with pytest.raises(DuplicateKeyError):
        make_written_reports(
            spark, tmp_path, {f"1/a/{WATER_FILE}": "", f"1/b/{WATER_FILE}": ""}
        )
