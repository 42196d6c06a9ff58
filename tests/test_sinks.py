"""Tests that verify sink output by reading it back with the standard library."""

import json
from random import Random
from xml.etree import ElementTree

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from landledger.operators.aggregates import nest_series
from landledger.plans.production import sink_wide_csv
from landledger.sinks import heat_table, nested_json, wide_csv
from landledger.sinks.text_files import fragment, to_fragments, read_index, write_files
from tests.helpers import (
    at_minute,
    current_snapshot_folder,
    read_csv,
    collect_sorted_rows,
    write_tables,
    write_tree,
)

EDGE_CASE_MEMBERS = [
    "a",
    "A",
    "a ",
    " a",
    'say "b"',
    "c, d",
    "é",
    "two\nlines",
    "cr\r",
    "ｚ",
    "😀",
    "year",
]


def test_fragments_are_concatenated_in_order_across_arrow_batches(spark, tmp_path):
    id_col = F.col("id")
    df = spark.range(25_000).withColumn(
        "path", F.when(id_col == 7, "b.gz").otherwise("é %/a.txt")
    )
    output_dir = tmp_path / "out put"
    write_files(
        to_fragments(df, fragment(F.format_string("%d,", id_col), -id_col)),
        str(output_dir),
    )
    expected = "".join(f"{n}," for n in reversed(range(25_000)) if n != 7)
    assert (output_dir / "é %/a.txt").read_text() == expected
    assert (output_dir / "b.gz").read_text() == "7,"
    assert collect_sorted_rows(read_index(spark, str(output_dir))) == [
        ("b.gz", 2),
        ("é %/a.txt", len(expected)),
    ]


def test_task_retry_overwrites_output_of_failed_attempt(spark, tmp_path):
    write_tree(
        tmp_path,
        {"a.txt": "written before the executor was lost", ".attempt-0": "cut o"},
    )
    df = spark.range(1).withColumn("path", F.lit("a.txt"))
    write_files(to_fragments(df, fragment(F.lit("whole"), 0)), str(tmp_path))
    assert (tmp_path / "a.txt").read_text() == "whole"
    assert collect_sorted_rows(read_index(spark, str(tmp_path))) == [("a.txt", 5)]


def test_rejects_path_traversal(spark, tmp_path):
    df = spark.range(1).withColumn("path", F.lit("../outside.txt"))
    with pytest.raises(PythonException, match="Not a plain relative path"):
        write_files(to_fragments(df, fragment(F.lit("x"), 0)), str(tmp_path / "inside"))
    assert not (tmp_path / "outside.txt").exists()


def test_wide_csv_has_per_file_columns_and_leaves_missing_values_empty(spark, tmp_path):
    rng = Random(5)
    cells = {
        (file, year, member): rng.choice([None, 0.0, 1e-7, 123456789.125])
        for file in "xyz"
        for year in (2050, 2010, 2030)
        for member in rng.sample(EDGE_CASE_MEMBERS, 3)
    }
    schema = "file string, model_year int, member string, value double"
    long_df = spark.createDataFrame(
        [(*key, value) for key, value in cells.items()], schema
    )
    fragments_df = wide_csv.render(
        wide_csv.long_to_cells(long_df, F.col("file"), "member", "value")
    )
    write_files(fragments_df, str(tmp_path))
    for file in "xyz":
        members = sorted({member for name, _, member in cells if name == file})
        header, *rows = read_csv(tmp_path / file)
        assert header == ["year", *members]
        assert [[float(field) if field else None for field in row] for row in rows] == [
            [year, *[cells.get((file, year, member)) for member in members]]
            for year in (2010, 2030, 2050)
        ]


def test_wide_csv_round_trips_and_replaces_previous_export(spark, tmp_path):
    def export_run(run_id, members):
        rows = [
            (1, i, run_id, 2020, at_minute(0), member, None, 0.1 * i)
            for i, member in enumerate(members)
        ]
        data_dir = write_tables(tmp_path / f"input{run_id}", quantity_rows=rows)
        return sink_wide_csv(spark, data_dir, str(tmp_path / "out"))

    export_run(1, ["gone"])
    expected = sorted(
        (2, member, 0.1 * i) for i, member in enumerate(EDGE_CASE_MEMBERS)
    )
    assert (
        collect_sorted_rows(
            export_run(2, EDGE_CASE_MEMBERS), "run_id", "member", "quantity"
        )
        == expected
    )
    csv_paths = current_snapshot_folder(spark, tmp_path / "out").rglob("*.csv")
    assert [path.parent.name for path in csv_paths] == ["run_id=2"]


def test_nested_series_are_sorted_on_both_levels(spark, tmp_path):
    points = [("b", "y", 0.0), ('a "1"', "é", 2.5), ("b", "X", -1.0)]
    df = spark.createDataFrame(points, "source string, land string, mt double")
    series_df = nest_series(df, ["source"], "land", "mt")
    write_files(
        nested_json.render(series_df, F.lit("series.json"), "source"), str(tmp_path)
    )
    assert json.loads((tmp_path / "series.json").read_text()) == [
        {"name": 'a "1"', "data": [{"name": "é", "value": 2.5}]},
        {
            "name": "b",
            "data": [{"name": "X", "value": -1.0}, {"name": "y", "value": 0.0}],
        },
    ]


def test_heatmap_html_is_well_formed_and_shaded(spark, tmp_path):
    cells = [
        (1, 1, "a<b", "x", "1", 0.0),
        (1, 2, "a<b", None, "9", 1.0),
        (2, 1, "c&d", "x", None, None),
        (2, 2, "c&d", None, "5", 0.5),
    ]
    schema = ["row_no", "col_no", "from_label", "to_label", "display", "heat"]
    fragments_df = heat_table.render(
        spark.createDataFrame(cells, schema), F.lit("t.html")
    )
    write_files(fragments_df, str(tmp_path))
    table = ElementTree.fromstring((tmp_path / "t.html").read_text().split("\n", 1)[1])
    cell_texts = [[cell.text for cell in row] for row in table]
    assert cell_texts == [[None, "x", None], ["a<b", "1", "9"], ["c&d", None, "5"]]
    assert [cell.get("style")[-6:-1] for cell in table.iter("td")] == [
        "0.000",
        "1.000",
        "0.000",
        "0.500",
    ]
