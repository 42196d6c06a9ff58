"""Test streams over loaded feeds as synthetic runs are reloaded, updated and rolled back."""

import re

import pytest

from landledger.jobs import feeds
from landledger.plans.emission_totals import ghg_net_and_cumulative
from landledger.sources.run_files import RunFiles
from landledger.sources.schemas import SCHEMAS
from landledger.sources.standard_lookups import load_lookups
from landledger.sources.tables import Tables
from landledger.streaming.board import load_and_refresh_board, stream_run_board
from landledger.streaming.emissions import stream_ghg_net
from landledger.streaming.runner import Pace
from landledger.streaming.water import stream_water_alerts
from tests.example_run import make_single_source_csv
from tests.helpers import (
    at_minute,
    drop_last_batch_commit,
    recording_plans,
    collect_sorted_rows,
)

WATER_HEADER = (
    "REGION_NAME,TOT_WATER_REQ_ML,WATER_USE_LIMIT_ML,ABS_DIFF_ML,PROPORTION_%"
)


def make_emissions_file(file_id, run_id, year, emissions_mt):
    text = make_single_source_csv("Apples", "TCO2E_SOIL", emissions_mt)
    return file_id, run_id, f"out_{year}/GHG_{file_id}.csv", at_minute(file_id), 1, text


def make_water_file(file_id, run_id, year, share_pct):
    text = f"{WATER_HEADER}\nNorth,1,1,0,{share_pct}\n"
    return (
        file_id,
        run_id,
        f"out_{year}/water_{file_id}.csv",
        at_minute(file_id),
        1,
        text,
    )


@pytest.fixture
def load(spark, tmp_path):
    """Provide a function that loads files, refreshes the run board and returns its rows."""

    def load_files(*files):
        files_df = spark.createDataFrame(list(files), SCHEMAS["run_files"]).coalesce(1)
        lookups = load_lookups(Tables(spark, str(tmp_path)))
        return collect_sorted_rows(
            load_and_refresh_board(RunFiles(files_df), lookups, str(tmp_path))
        )

    return load_files


def test_streams_match_stored_feeds_after_each_type_of_reload(spark, tmp_path, load):
    data_dir = f"{tmp_path}/feeds"

    def assert_stream_outputs(expected_alerts, output_name, trigger=Pace()):
        stream_df = stream_ghg_net(
            spark, data_dir, f"{tmp_path}/{output_name}/nets", trigger
        )
        batch_df = ghg_net_and_cumulative(spark, data_dir)
        assert collect_sorted_rows(
            stream_df, *batch_df.columns[:3]
        ) == collect_sorted_rows(batch_df, *batch_df.columns[:3])
        alerts_df = stream_water_alerts(
            spark, data_dir, f"{tmp_path}/{output_name}/alerts", trigger
        )
        assert (
            collect_sorted_rows(alerts_df, "run_id", "model_year", "share_pct")
            == expected_alerts
        )

    ghg_file = make_emissions_file(1, 7, 2020, 5)
    alert_file = make_water_file(3, 7, 2020, 120)
    other_run_files = [
        make_emissions_file(10, 8, 2020, 1),
        make_water_file(11, 8, 2030, 150),
    ]
    other_run_rows = [(8, 2020, 1.0, 1, 0, 1), (8, 2030, None, 0, 1, 1)]
    assert load(ghg_file, alert_file, *other_run_files) == [
        (7, 2020, 5.0, 1, 1, 1),
        *other_run_rows,
    ]
    assert_stream_outputs([(7, 2020, 120), (8, 2030, 150)], "resumed")

    # Reload the same total under a new file ID, plus a new year and a file that clears the alert.
    drop_last_batch_commit(tmp_path / "board")
    within_limit_file = make_water_file(4, 7, 2020, 90)
    updated_rows = load(
        make_emissions_file(2, 7, 2020, 5),
        make_emissions_file(5, 7, 2030, 2),
        alert_file,
        within_limit_file,
    )
    assert updated_rows == [
        (7, 2020, 5.0, 1, 0, 2),
        (7, 2030, 2.0, 1, 0, 2),
        *other_run_rows,
    ]
    assert_stream_outputs([(8, 2030, 150)], "resumed")

    # Reload with a changed total, two files removed, and one run reduced to just a log file.
    log_file = (12, 8, "solver.log", at_minute(0), 1, "stopped")
    final_rows = load(make_emissions_file(1, 7, 2020, 6), alert_file, log_file)
    assert final_rows == [(7, 2020, 6.0, 1, 1, 3)]
    assert_stream_outputs([(7, 2020, 120)], "resumed")
    assert_stream_outputs([(7, 2020, 120)], "new")
    assert (
        collect_sorted_rows(
            stream_run_board(spark, data_dir, pace=Pace(files_per_batch=1))
        )
        == final_rows
    )


def test_reload_scans_only_newly_loaded_emission_cells(spark, tmp_path):
    lookups = load_lookups(Tables(spark, str(tmp_path)))

    def load_files(*files):
        files_df = spark.createDataFrame(list(files), SCHEMAS["run_files"]).coalesce(1)
        return feeds.load_feeds(RunFiles(files_df), lookups, str(tmp_path / "feeds"))

    load_files(make_water_file(1, 7, 2020, 120), make_water_file(2, 8, 2020, 150))
    with recording_plans(spark) as get_plans:
        tables = load_files(make_emissions_file(3, 7, 2020, 5))
    scanned_feeds = re.findall(
        r"FileScan .*/feeds/(\w+)/000002-\w+(/\w+)?", "\n".join(get_plans())
    )
    assert scanned_feeds == [("ghg_cells", "/loaded")]
    assert collect_sorted_rows(tables["water_rows"], "run_id", "load_no") == [(8, 1)]


def test_next_load_replaces_rows_streamed_from_an_interrupted_load(
    spark, tmp_path, load, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feeds, "gas_fact", raise_interrupted)
        load(make_emissions_file(1, 7, 2020, 5))
    stream_run_board(spark, f"{tmp_path}/feeds", f"{tmp_path}/board")
    assert load(make_emissions_file(2, 7, 2030, 3)) == [(7, 2030, 3.0, 1, 0, 2)]
