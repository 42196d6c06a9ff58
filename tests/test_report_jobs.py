"""End-to-end tests of the report build, from run directories to report files."""

import json
import re

import pytest

from landledger.definitions import get_query_sql
from landledger.jobs.reports import build_report_data, build_subject
from landledger.jobs.subjects import SUBJECTS, Water
from landledger.sinks.run_reports import SITE_FILE_NAMES, validate_file_names
from landledger.storage.editions import SnapshotStore, read_published
from tests import example_run
from tests.helpers import (
    assert_matches_sql,
    current_snapshot_folder,
    read_csv,
    collect_sorted_rows,
    write_tree,
)

# Deliberately malformed files: empty, invalid UTF-8, truncated, and missing a column.
BAD_RUN = {
    "bad run 100%/out_2011/cost.csv": "",
    "bad run 100%/out_2011/revenue.csv": b"\xff\xfe",
    "bad run 100%/out_2011/a/b/c/_d/crosstab-lumap.csv": ',a,Total\n"a,1',
    "bad run 100%/out_2011/water.csv": "REGION_NAME\nNorth\n",
}

EXPECTED_CSV = {
    "production_by_commodity": "year,Apples,Sheep meat\n2010,,2.0\n2011,3.0,2.5",
    "production_revenue_by_source": (
        "year,Apples,Dairy,Other non-cereal crops\n2011,400.0,295.0,50.0"
    ),
    "production_revenue_by_source_type": (
        "year,Apples Crop,Dairy,Dairy Live Exports,Other non-cereal crops Crop\n"
        "2011,400.0,280.0,15.0,50.0"
    ),
    "production_revenue_by_crop_lvstk": "year,Crop,Livestock\n2011,450.0,295.0",
    "production_cost_by_type": "year,Labour\n2011,100.0",
    "production_profit": (
        "year,Revenue (billion),Cost (billion),Profit (billion),rev_color,cost_color\n"
        "2011,695.0,-100.0,595.0,Revenue,Cost"
    ),
    "area_by_land_use": "year,Beef\n2010,120.0\n2011,119.0",
    "area_by_irrigation": "year,Dry,Irrigated\n2010,100.0,20.0\n2011,95.0,25.0",
    "area_by_management": (
        "year,Ecological Grazing,Precision Agriculture\n2010,1.0,2.0\n2011,4.0,3.0"
    ),
    "area_by_managed_land_use": "year,Apples,Beef - natural land\n2010,2.0,1.0\n2011,3.0,4.0",
    "GHG_net_and_cumulative": "year,net_mt,cumulative_mt\n2010,130.0,130.0\n2011,110.0,240.0",
    "GHG_by_sector": (
        "year,Agricultural Landuse,Agricultural Management,Non-Agricultural Landuse,Net emission\n"
        "2010,130.0,,,130.0\n2011,120.0,-3.0,-7.0,110.0"
    ),
    "GHG_agriculture_by_gas": "year,CH4,CO2,N2O\n2010,50.0,58.0,20.0\n2011,50.0,58.0,10.0",
    "GHG_agriculture_by_land_class": (
        "year,Crop,Livestock - natural land\n2010,28.0,100.0\n2011,18.0,100.0"
    ),
    "GHG_abatement_by_gas": "year,Precision Agriculture\n2011,-3.0",
    "GHG_sequestration_by_land_class": "year,Non-Agricultural Landuse\n2011,-7.0",
    "GHG_first_and_last_year": (
        "year,period_label,Apples,Beef\n2010,dry (2010),20.0,100.0\n2010,irr (2010),8.0,0.0\n"
        "2011,dry (2011),10.0,100.0\n2011,irr (2011),8.0,0.0"
    ),
    "water_volume": 'year,"North, Upper",South\n2011,1234.5,',
    "water_share_of_limit": 'year,"North, Upper",South\n2011,123.45,',
}


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    """Build reports for a valid and a malformed run under a root named like a year folder."""
    base_dir = tmp_path_factory.mktemp("build")
    runs_dir = write_tree(
        base_dir / "out_1999", example_run.make_example_files("7") | BAD_RUN
    )
    build_report_data(spark, runs_dir, str(base_dir / "output"))
    return base_dir / "output"


@pytest.fixture(scope="module")
def reports(spark, build):
    folders = [
        current_snapshot_folder(spark, build / name) / "reports/run_id=7"
        for name in SUBJECTS
    ]
    return {
        file.name: file.read_text() for folder in folders for file in folder.iterdir()
    }


def get_snapshot_numbers(spark, output_dir):
    snapshots = {
        name: SnapshotStore(spark, f"{output_dir}/{name}").current()
        for name in SUBJECTS
    }
    return {name: snapshot.number for name, snapshot in snapshots.items() if snapshot}


def test_complete_run_generates_all_reports(reports):
    assert len(reports) == 32 and reports.keys() == SITE_FILE_NAMES.keys()


@pytest.mark.parametrize("name", EXPECTED_CSV)
def test_csv_report(reports, name):
    assert reports[f"{name}.csv"] == EXPECTED_CSV[name] + "\n"


def test_nested_report_contains_last_year(reports):
    series = {
        item["name"]: item["data"]
        for item in json.loads(reports["GHG_last_year_by_source.json"])
    }
    soil_emissions = series["Agricultural soils: Direct Soil Emissions (biogenic)"]
    assert soil_emissions == [
        {"name": "Apples", "value": 10.0},
        {"name": "Beef", "value": 0.0},
    ]


def test_heatmaps_are_shaded_by_row_and_zero_total_yields_zero_shares(reports):
    area_html = reports["area_transition_km2.html"]
    share_html = reports["area_transition_share.html"]
    assert re.findall(r">([^<]*)</td>", area_html) == ["1,500", "500", "0", "0"]
    assert re.findall(r">([^<]*)</td>", share_html) == ["75%", "25%", "0%", "0%"]
    for html in (area_html, share_html):
        assert re.findall(r'([\d.]+)\)">', html) == ["1.000", "0.000", "0.000", "0.000"]


def test_malformed_files_are_quarantined_with_reasons(spark, build):
    quarantine_dfs = [
        read_published(spark, f"{build}/{name}", "quarantine/broken_files")
        for name in SUBJECTS
    ]
    assert {
        row
        for df in quarantine_dfs
        for row in collect_sorted_rows(df, "family", "reason", "file_text")
    } == {
        ("cost", "no_rows", ""),
        ("revenue", "unreadable", None),
        ("lumap", "ragged", ',a,Total\n"a,1'),
        ("water", "missing_column", "REGION_NAME\nNorth\n"),
    }
    manifest_df = (
        read_published(spark, f"{build}/manifest").where("run_id != 7").drop("run_id")
    )
    assert ("money", 0, 2, None, None, 0) in collect_sorted_rows(manifest_df)


def test_conflicts_and_unmatched_labels_are_quarantined(spark, build):
    conflicts_df = read_published(spark, f"{build}/water", "quarantine/lines")
    unmatched_df = read_published(spark, f"{build}/area", "quarantine/unmatched_labels")
    assert collect_sorted_rows(conflicts_df, "region_name", "row_no", "conflict") == [
        ("South", 2, True),
        ("South", 3, True),
    ]
    assert collect_sorted_rows(unmatched_df, "row_label") == [("no brackets",)]


def test_catalog_includes_empty_and_binary_files_and_ignores_root_name(spark, build):
    catalog_rows = collect_sorted_rows(
        read_published(spark, f"{build}/catalog"), "folder", "file_path", "model_year"
    )
    expected = {*example_run.make_example_files("7"), *BAD_RUN} - {"7/logs/solver.log"}
    assert {f"{folder}/{path}" for folder, path, _ in catalog_rows} == expected
    assert {year for _, _, year in catalog_rows} == {2010, 2011}


def test_facts_are_stored_in_raw_units(spark, build):
    fact_df = read_published(spark, f"{build}/ghg", "facts/ghg_totals")
    assert collect_sorted_rows(fact_df, "tonnes") == [
        (-7e6,),
        (-3e6,),
        (120e6,),
        (130e6,),
    ]


def test_emission_facts_are_stored_per_gas(spark, build):
    fact_df = read_published(spark, f"{build}/ghg", "facts/ghg_by_gas")
    beef_df = fact_df.where("model_year = 2010 AND land_use = 'Beef' AND tonnes > 0")
    assert collect_sorted_rows(beef_df, "gas", "tonnes") == [
        ("CH4", 50e6),
        ("CO2", 50e6),
    ]


@pytest.mark.parametrize(
    "file_names",
    [
        {"water_volume.csv": "water_share_of_limit.csv"},
        {"water_volume.csv": "all.csv", "GHG_by_sector.csv": "all.csv"},
        {"water_volume.csv": "../water.csv"},
        {"weather.csv": "water.csv"},
    ],
)
def test_rejects_invalid_file_name_mappings(file_names):
    with pytest.raises(ValueError):
        validate_file_names(file_names)


def test_directory_input_matches_table_input(spark, dirty_tables, dirty_dir, tmp_path):
    files = {
        f"run_id={run_id}/{path}": b"\xff" if text is None else text
        for _, run_id, path, _, _, text in dirty_tables["run_files"]
    }
    result_df = build_subject(spark, write_tree(tmp_path, files), "area")
    assert_matches_sql(result_df, get_query_sql("area_report_job"), dirty_dir)


def test_base_year_is_configurable(spark, tmp_path):
    runs_dir = write_tree(tmp_path / "runs", example_run.make_example_files("7"))
    build_subject(spark, runs_dir, "production", str(tmp_path / "out"), base_year=2005)
    snapshot_dir = current_snapshot_folder(spark, tmp_path / "out")
    report_path = snapshot_dir / "reports/run_id=7/production_by_commodity.csv"
    assert [row[0] for row in read_csv(report_path)] == ["year", "2005", "2011"]


def test_interrupted_build_resumes_and_completed_build_is_replaced(
    spark, tmp_path, monkeypatch
):
    runs_dir = write_tree(tmp_path / "runs", example_run.make_example_files("7"))
    output_dir = tmp_path / "out"

    def raise_interrupted(*_):
        raise InterruptedError

    def run_interrupted_build():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Water, "documents", raise_interrupted)
            build_report_data(spark, runs_dir, str(output_dir))

    run_interrupted_build()
    assert "water" not in get_snapshot_numbers(spark, output_dir)
    assert build_report_data(spark, runs_dir, str(output_dir)).count() == 6
    assert get_snapshot_numbers(spark, output_dir) == dict.fromkeys(SUBJECTS, 1)

    # The next build starts from scratch. Its partial output cannot be reused if the input changes.
    run_interrupted_build()
    other_runs_dir = write_tree(
        tmp_path / "other runs", example_run.make_example_files("8")
    )
    assert (
        collect_sorted_rows(
            build_report_data(spark, other_runs_dir, str(output_dir)), "run_id"
        )
        == [(8,)] * 6
    )
    assert get_snapshot_numbers(spark, output_dir) == dict.fromkeys(SUBJECTS, 3) | {
        "water": 2
    }
    assert not (
        current_snapshot_folder(spark, output_dir / "money") / "reports/run_id=7"
    ).exists()


def test_rejects_unknown_subject_and_missing_input_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown subject"):
        build_subject(spark, str(tmp_path), "weather")
    with pytest.raises(FileNotFoundError):
        build_subject(spark, str(tmp_path / "nowhere"), "water")
