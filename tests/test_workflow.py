"""End-to-end tests of site publishing and feed loading, using synthetic runs and pages."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from landledger.cli import main
from landledger.jobs.feeds import load_feed_tables
from landledger.jobs.run_sites import (
    resolve_current_site,
    publish_run_sites,
    publish_sites,
)
from landledger.queries import QUERIES
from landledger.sinks.run_reports import SITE_FILE_NAMES
from landledger.sources import folders, scans
from landledger.sources.run_files import RunFiles
from landledger.sources.schemas import FEEDS, SCHEMAS
from landledger.sources.tables import Tables
from landledger.storage.editions import read_published
from landledger.storage.keyed_table import KeyedTable
from tests import example_run
from tests.helpers import assert_same_rows, collect_sorted_rows, write_tree

BLANK_SITE = {
    "index.html": '<a href="pages/area.html">Land</a> <a href="pages/water print.html">Print</a>',
    "assets/look.css": "a > b { margin: 0 }\r\n",
    "assets/logo.png": b"\x89PNG\r\n\x1a\n\x00\xff",
    "pages/area.html": (
        '<link href="../assets/look.css"><div id="data_csv">stale</div><div class="content">'
        '<iframe src="../data/area_5_begin_end_area.html"></iframe>'
        '<iframe src="../data/area_6_begin_end_pct.html"></iframe></div>'
    ),
    "pages/water print.html": "<p>No place for data</p>",
}
BROKEN_RUN = {"8/out_2011/cost.csv": ""}


def test_publishes_site_with_valid_links(spark, tmp_path, capsys):
    runs_dir = write_tree(
        tmp_path / "runs", example_run.make_example_files("7") | BROKEN_RUN
    )
    output = tmp_path / "www"
    manifest_df = publish_run_sites(
        spark, runs_dir, str(output), write_tree(tmp_path / "blank", BLANK_SITE)
    )

    main(["current", str(output), "--run-id", "7"])
    site = Path(capsys.readouterr().out.strip())
    target = re.search('url=(.*?)"', (output / "latest/run_id=7.html").read_text())[1]
    assert (output / "latest" / target).samefile(site / "index.html")
    assert {file.name for file in (site / "data").iterdir()} == set(
        SITE_FILE_NAMES.values()
    )
    links = [
        page.parent / link
        for page in site.rglob("*.html")
        for link in re.findall('(?:href|src)="(.*?)"', page.read_text())
    ]
    assert len(links) == 5 and all(link.is_file() for link in links)
    assert (site / "assets/look.css").read_bytes().decode() == BLANK_SITE[
        "assets/look.css"
    ]
    assert (site / "assets/logo.png").read_bytes() == BLANK_SITE["assets/logo.png"]
    assert "Year,Dry,Irrigated" in (site / "pages/area.html").read_text()

    empty_page = Path(
        resolve_current_site(spark, str(output), 8), "pages/area.html"
    ).read_text()
    assert "<pre" not in empty_page and "stale" not in empty_page
    skipped_df = read_published(spark, f"{output}/sites", "skipped_pages")
    assert collect_sorted_rows(skipped_df, "file_path", "reason") == [
        ("pages/water print.html", "no_content_div")
    ]

    file_stats = {
        name: (n, total, bool(pages))
        for _, name, n, total, pages in manifest_df.collect()
    }
    assert len(file_stats) == 32
    assert file_stats["area_2_irrigation_area_wide.csv"] == (4, 240, True)
    assert file_stats["area_5_begin_end_area.html"] == (4, 2000, False)
    assert file_stats["area_6_begin_end_pct.html"] == (4, 100, False)
    assert file_stats["production_4_rev_cost_all.csv"] == (3, 1390, False)
    assert file_stats["GHG_8_lu_source_emission_Mt.json"] == (6, 118, False)


def test_republish_overwrites_site_and_preserves_other_runs(spark, tmp_path):
    page = (1, "pages/a b.html", "water", '<div class="content"></div>')
    templates_df = spark.createDataFrame([page], SCHEMAS["page_templates"])

    def publish(name, *run_ids):
        rows = [(run, name, f"year,a<b\n2020,{run}\n") for run in run_ids]
        reports_df = spark.createDataFrame(rows, ["run_id", "report_file", "file_text"])
        return collect_sorted_rows(
            publish_sites(reports_df, reports_df, templates_df, str(tmp_path))
        )

    def list_site_files(run):
        site = Path(resolve_current_site(spark, str(tmp_path), run))
        return sorted(file.name for file in site.rglob("*.*"))

    share_file = "water_1_percent_to_limit.csv"
    volume_file = "water_2_volum_to_limit.csv"
    assert publish(share_file, 1, 2) == [
        (1, share_file, 1, 1, "1"),
        (2, share_file, 1, 2, "1"),
    ]
    assert publish(volume_file, 2) == [(2, volume_file, 1, 2, "1")]
    assert (list_site_files(1), list_site_files(2)) == (
        ["a b.html", share_file],
        ["a b.html", volume_file],
    )
    assert "pages/a%20b.html" in (tmp_path / "latest/run_id=2.html").read_text()
    with pytest.raises(FileNotFoundError):
        resolve_current_site(spark, str(tmp_path), 3)


def test_queries_run_on_loaded_feed_tables(spark, tmp_path):
    feeds_dir = str(tmp_path / "feeds")
    initial_files = example_run.make_example_files(
        "7"
    ) | example_run.make_example_files("8")
    load_feed_tables(spark, write_tree(tmp_path / "first", initial_files), feeds_dir)
    summary_df = load_feed_tables(
        spark, write_tree(tmp_path / "second", BROKEN_RUN), feeds_dir
    )

    assert collect_sorted_rows(
        summary_df.groupBy("run_id", "table_name").sum("n_rows")
    ) == [
        (7, "crosstab_cells", 30),
        (7, "fact_ghg", 18),
        (7, "ghg_cells", 40),
        (7, "money_cells", 33),
        (7, "quantity_rows", 3),
        (7, "switch_rows", 4),
        (7, "water_rows", 3),
    ]
    quarantined_df = KeyedTable(spark, f"{feeds_dir}/broken_files").read()
    assert collect_sorted_rows(quarantined_df, "run_id", "reason") == [(8, "no_rows")]
    for name in FEEDS:
        columns = Tables(spark, feeds_dir).read(name).dtypes
        assert ", ".join(" ".join(column) for column in columns) == SCHEMAS[name]

    by_gas = (
        QUERIES["fact_ghg"](spark, feeds_dir)
        .where("model_year = 2010")
        .groupBy("run_id", "gas")
    )
    assert collect_sorted_rows(by_gas.sum("tonnes")) == [
        (7, "CH4", 50e6),
        (7, "CO2", 58e6),
        (7, "N2O", 20e6),
    ]
    assert_same_rows(
        collect_sorted_rows(
            QUERIES["revenue_cost_profit"](spark, feeds_dir), "profit_bn"
        ),
        [(595,)],
    )
    stream_result_df = QUERIES["stream_ghg_net"](spark, feeds_dir).where("run_id = 7")
    assert collect_sorted_rows(stream_result_df, "model_year", "net_mt") == [
        (2010, 130),
        (2011, 110),
    ]


def test_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "BYTES_PER_TASK", 2 * folders.OPEN_COST_BYTES)
    n_files = 2 * spark.sparkContext.defaultParallelism
    sizes = {"1": folders.OPEN_COST_BYTES, "2": 3 * folders.OPEN_COST_BYTES}
    tree = {
        f"{run}/out_2011/cost{n}": "x" * sizes[run]
        for run in sizes
        for n in range(n_files)
    }
    files = RunFiles.open(spark, write_tree(tmp_path, tree))
    partition_counts = [
        files.where(F.col("run_id") == run).read().rdd.getNumPartitions()
        for run in (1, 2)
    ]
    assert partition_counts == [n_files, 2 * n_files]


@pytest.mark.parametrize(
    ("scan", "n_files"),
    [(scans.scan_yearly_csv, 3), (scans.scan_matrix, 3), (scans.scan_multiheader, 7)],
)
def test_scan_opens_each_file_once(spark, tmp_path, monkeypatch, scan, n_files):
    log_path = tmp_path / "opened"
    original_read = folders._text_of

    def read_with_logging(file_system, path):
        with log_path.open("a") as log_file:
            log_file.write(f"{path}\n")
        return original_read(file_system, path)

    monkeypatch.setattr(folders, "_text_of", read_with_logging)
    runs_dir = write_tree(
        tmp_path / "runs", example_run.make_example_files("7") | BROKEN_RUN
    )
    assert scan(spark, runs_dir).collect()
    opened_paths = log_path.read_text().splitlines()
    assert len(opened_paths) == len(set(opened_paths)) == n_files
