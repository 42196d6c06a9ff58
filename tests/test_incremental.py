"""Tests for incremental refreshes and upserts of stored tables."""

import pytest

from landledger.jobs.incremental import upsert_quantity_exports, refresh_net_emissions
from landledger.sources.run_files import RunFiles
from landledger.storage.editions import SnapshotStore
from landledger.storage.keyed_table import KeyedTable
from tests.example_run import make_single_source_csv
from tests.helpers import make_arrow_table, at_minute, collect_sorted_rows


@pytest.fixture
def refresh(spark, tmp_path):
    """Return a function that refreshes one table from (run, year, minute written, Mt) file specs."""

    def run_refresh(*files):
        rows = [
            (
                file_id,
                run_id,
                f"out_{year}/GHG_x.csv",
                at_minute(minute),
                1,
                emissions_mt and make_single_source_csv("Hay", "x", emissions_mt),
            )
            for file_id, (run_id, year, minute, emissions_mt) in enumerate(files)
        ]
        files_df = spark.createDataFrame(make_arrow_table("run_files", rows))
        return collect_sorted_rows(
            refresh_net_emissions(RunFiles(files_df), str(tmp_path))
        )

    return run_refresh


def test_rebuilds_only_changed_runs_including_late_arriving_files(
    spark, refresh, tmp_path
):
    existing_files = [(1, 2020, 50, 5), (2, 2020, 60, 1)]
    refresh(*existing_files, (3, 2020, 60, 8))
    late_file = (1, 2010, 10, -2)
    unreadable_file = (3, 2020, 70, None)
    expected = [
        (1, 2010, -2.0, -2.0, 2),
        (1, 2020, 5.0, 3.0, 2),
        (2, 2020, 1.0, 1.0, 1),
    ]
    assert refresh(*existing_files, late_file, unreadable_file) == expected
    assert refresh(*existing_files, late_file, unreadable_file) == expected
    assert SnapshotStore(spark, f"{tmp_path}/report").current().number == 2


def test_load_interrupted_before_checkpoint_is_reprocessed(refresh, monkeypatch):
    refresh((1, 2010, 0, 5))
    original_replace = KeyedTable.replace
    files = [(1, 2010, 0, 5), (1, 2020, 9, 1)]

    def fail_on_checkpoint(table, rows, **options):
        if "n_files" in rows.columns:
            raise InterruptedError
        original_replace(table, rows, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "replace", fail_on_checkpoint)
        refresh(*files)
    assert refresh(*files) == [(1, 2010, 5.0, 5.0, 2), (1, 2020, 1.0, 6.0, 2)]


@pytest.mark.parametrize(
    "order", [("old", "new", "rest", "old"), ("rest", "old", "new", "rest")]
)
def test_upsert_keeps_latest_export_regardless_of_batch_order(spark, tmp_path, order):
    def make_row(file_id, row_no, year, minute):
        return file_id, row_no, 1, year, at_minute(minute), "hay", None, 1.0

    batches = {
        "old": [
            make_row(9, 1, 2020, 0),
            make_row(9, 2, 2020, 0),
            make_row(9, 3, 2020, 0),
            make_row(3, 1, 2030, 0),
        ],
        "new": [make_row(2, 1, 2020, 5), make_row(2, 1, 2020, 5)],
        "rest": [make_row(2, 2, 2020, 5)],
    }
    for name in order:
        batch_df = spark.createDataFrame(
            make_arrow_table("quantity_rows", batches[name])
        )
        table = upsert_quantity_exports(batch_df, str(tmp_path))
    assert collect_sorted_rows(table, "model_year", "file_id", "row_no") == [
        (2020, 2, 1),
        (2020, 2, 2),
        (2030, 3, 1),
    ]
