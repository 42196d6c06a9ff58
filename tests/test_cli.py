"""Tests for the CLI, run in the shared test SparkSession."""

from pathlib import Path

import pytest

from landledger.cli import main
from landledger.queries import QUERIES
from tests import example_run
from tests.helpers import current_snapshot_folder, read_csv, write_tree

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_save_option_writes_query_result(spark, sample_dir, tmp_path):
    main(["query", "ghg_by_sector", sample_dir, "--save", str(tmp_path / "result")])
    assert "net_mt" in spark.read.parquet(str(tmp_path / "result")).columns


def test_output_option_is_rejected_for_read_only_query(sample_dir, capsys):
    with pytest.raises(SystemExit):
        main(["query", "ghg_by_sector", sample_dir, "--output", "unused"])
    assert "--save" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "column"),
    [
        (["refresh"], "load_no"),
        (["merge"], "prod_target"),
        (["stream", "stream_export_sessions"], "session_end"),
    ],
)
def test_job_prints_result(sample_dir, tmp_path, capsys, command, column):
    main([*command, sample_dir, str(tmp_path)])
    assert column in capsys.readouterr().out


def test_build_accepts_base_year_and_rename_options(spark, tmp_path):
    runs_dir = write_tree(tmp_path / "runs", example_run.make_example_files("7"))
    options = [
        "--base-year",
        "2009",
        "--rename",
        "area_by_irrigation.csv",
        "area_wet_and_dry.csv",
    ]
    main(["build", runs_dir, str(tmp_path / "out"), *options])
    reports_dir = (
        current_snapshot_folder(spark, tmp_path / "out/area") / "reports/run_id=7"
    )
    assert read_csv(reports_dir / "area_wet_and_dry.csv")[1] == [
        "2009",
        "100.0",
        "20.0",
    ]
    assert len(list(reports_dir.iterdir())) == 4


def test_embed_accepts_page_option_and_current_prints_snapshot_path(tmp_path, capsys):
    sites_dir = write_tree(
        tmp_path / "in",
        {"4/rivers.html": '<div class="content"></div>', "4/water.csv": "a,b"},
    )
    main(["embed", sites_dir, str(tmp_path / "out"), "--page", "rivers", "water"])
    main(["current", str(tmp_path / "out")])
    snapshot_dir = Path(capsys.readouterr().out.splitlines()[-1])
    assert "a,b</pre>" in (snapshot_dir / "sites/site_id=4/rivers.html").read_text()
