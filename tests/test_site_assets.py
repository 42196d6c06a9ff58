"""Tests for publishing static site assets. All files are synthetic; none is a valid image."""

import os
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from landledger.jobs import site_assets
from landledger.jobs.run_sites import resolve_current_site, publish_sites
from landledger.jobs.site_assets import cross_join_runs, publish_assets
from landledger.sinks import file_copies
from landledger.sources.sites import load_templates
from landledger.storage.editions import read_published
from landledger.storage.locations import Location
from tests.helpers import (
    assert_no_partition_skew,
    current_snapshot_folder,
    physical_plan,
    collect_sorted_rows,
    write_tree,
)

STATIC_FILES = {
    "img/logo.png": b"\x89PNG\r\n\x1a\n" + bytes(range(256)) * 9,
    "img/Logo é 100%.png": b"\x89PNG\r\n\x1a\n" + bytes(range(256)) * 9,
    "fonts/text.woff2": b"wOF2\x00\x01\xff\xfe",
    "js/latin.js": "alert('café')\r\n".encode("latin-1"),
    "js/packed.js.gz": b"\x1f\x8b not really compressed",
    ".hidden": b"",
    "_headers": b"\xef\xbb\xbf",
}


def read_tree(root_dir: Path) -> dict[str, bytes]:
    files = (file for file in root_dir.rglob("*") if file.is_file())
    return {str(file.relative_to(root_dir)): file.read_bytes() for file in files}


def make_runs(spark, *run_ids):
    return spark.createDataFrame([(run_id,) for run_id in run_ids], "run_id long")


def test_copies_assets_exactly_to_each_run_and_reports_unreadable_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_copies, "BLOCK_BYTES", 1000)
    static_dir = write_tree(tmp_path / "static", STATIC_FILES)
    output_dir = tmp_path / "out"
    Path(static_dir, "img/gone.svg").symlink_to(tmp_path / "nowhere")
    Path(static_dir, "loop").symlink_to("loop")
    os.mkfifo(Path(static_dir, "pipe"))

    expected = sorted(
        (run_id, path, len(content), sha256(content).hexdigest())
        for run_id in (-1, 2)
        for path, content in STATIC_FILES.items()
    )
    for _ in range(2):
        assert (
            collect_sorted_rows(
                publish_assets(make_runs(spark, -1, 2, 2), static_dir, str(output_dir))
            )
            == expected
        )
    assert (
        read_tree(current_snapshot_folder(spark, output_dir) / "run_id=-1")
        == STATIC_FILES
    )
    assert collect_sorted_rows(
        read_published(spark, str(output_dir), "unreadable_assets")
    ) == [
        ("img/gone.svg", "missing"),
        ("loop", "link_loop"),
        ("pipe", "not_a_file"),
    ]


def test_published_site_includes_all_template_files_except_sample_reports(
    spark, tmp_path
):
    unchanged_files = STATIC_FILES | {
        "index.html": "<p>Départ</p>".encode("utf-16"),
        "pages/GHG.html": '<div class="content">é</div>'.encode("latin-1"),
    }
    page_path = "pages/water.html"
    sample_path = "data/water_2_volum_to_limit.csv"
    site_template = unchanged_files | {
        page_path: '<div class="content"></div>',
        sample_path: "year,a\n2020,1\n",
    }
    site_template = write_tree(tmp_path / "blank", site_template)
    report_row = (5, "water_1_percent_to_limit.csv", "year,North\n2020,80\n")
    reports_df = spark.createDataFrame(
        [report_row], "run_id long, report_file string, file_text string"
    )

    pages_df, assets = load_templates(spark, site_template)
    publish_sites(make_runs(spark, 5), reports_df, pages_df, f"{tmp_path}/www", assets)
    site_files = read_tree(Path(resolve_current_site(spark, f"{tmp_path}/www", 5)))
    assert b"2020,80" in site_files.pop(page_path)
    assert site_files == unchanged_files | {
        f"data/{report_row[1]}": report_row[2].encode()
    }
    assert "run_id=5/index.html" in (tmp_path / "www/latest/run_id=5.html").read_text()


def test_file_modified_during_copy_is_not_published(spark, tmp_path):
    source = Location(spark, write_tree(tmp_path / "static", {"a.bin": b"new"}))
    copy_row = ("a.bin", "b.bin", 3, sha256(b"old").hexdigest())
    copies_df = spark.createDataFrame(
        [copy_row], ["source_path", "path", "size_bytes", "sha256"]
    )
    with pytest.raises(PySparkException, match="has changed"):
        file_copies.copy_files(copies_df, source, source / "out", f"{tmp_path}/index")
    assert not (tmp_path / "static/out/b.bin").exists()


@pytest.mark.usefixtures("without_adaptation")
def test_cross_join_is_complete_when_template_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(site_assets, "MAX_BROADCAST_BYTES", 50_000)
    files_df = spark.range(12_000).select(
        F.format_string("tiles/%d.png", "id").alias("file_path")
    )
    copies_df = cross_join_runs(files_df, spark.range(60).toDF("run_id"))
    assert "Broadcast" not in physical_plan(copies_df)
    assert_no_partition_skew(copies_df)
    assert copies_df.count() == copies_df.distinct().count() == 12_000 * 60


def test_published_report_is_read_as_single_row_and_hashed_once(spark, tmp_path):
    water_file = "water_1_percent_to_limit.csv"
    heatmap_file = "area_5_begin_end_area.html"
    report_rows = [
        (1, water_file, "year,A,B,C\n2020,0.0,-2.5,\n2021,1e999,NaN,4\n"),
        (1, heatmap_file, "<td>-1,500</td><td></td><td>2%</td>"),
        (2, water_file, "year,A\n2020,\n"),
    ]
    reports_df = spark.createDataFrame(
        report_rows, "run_id long, report_file string, file_text string"
    )
    page_row = (5, "water", "water.html", '<div class="content"></div>')
    pages_df = spark.createDataFrame(
        [page_row], ["template_id", "page_keyword", "file_path", "file_text"]
    )
    published_df = publish_sites(
        make_runs(spark, 1, 2), reports_df, pages_df, str(tmp_path)
    )
    assert (
        "explode"
        not in physical_plan(published_df)
        .partition("sha2(cast(file_text")[2]
        .split("\n")[1]
    )
    assert collect_sorted_rows(published_df) == [
        (1, heatmap_file, 2, 1502, ""),
        (1, water_file, 3, 6.5, "5"),
    ]
