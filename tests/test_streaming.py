"""Tests that streams match batch results regardless of arrival order and recover on restart."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from landledger.audits.files import broken_file_quarantine
from landledger.definitions import get_query_sql
from landledger.queries import QUERIES
from landledger.storage.keyed_table import KeyedTable
from landledger.streaming.arrivals import stream_export_sessions
from landledger.streaming.runner import Pace
from landledger.streaming.water import stream_file_ingest, stream_water_alerts
from tests.helpers import (
    assert_matches_sql,
    at_minute,
    append_parquet_file,
    drop_last_batch_commit,
    collect_sorted_rows,
    write_tables,
)

STREAM_INPUTS = {
    "stream_file_ingest": "run_files",
    "stream_year_ready": "run_files",
    "stream_export_sessions": "run_files",
    "stream_ghg_net": "ghg_cells",
    "stream_water_alerts": "water_rows",
}


@pytest.mark.parametrize(("name", "table"), STREAM_INPUTS.items())
def test_restart_does_not_lose_or_duplicate_rows(
    spark, dirty_tables, tmp_path, name, table
):
    rows = Random(6).sample(dirty_tables[table], len(dirty_tables[table]))
    input_path = tmp_path / "data"
    output_path = tmp_path / "output"
    trigger = Pace(files_per_batch=1)
    data_dir = write_tables(input_path, **{table: rows[0::3]})
    append_parquet_file(input_path, table, rows[1::3])
    QUERIES[name](spark, data_dir, str(output_path), trigger)

    drop_last_batch_commit(output_path)
    append_parquet_file(input_path, table, rows[2::3])
    assert_matches_sql(
        QUERIES[name](spark, data_dir, str(output_path), trigger),
        get_query_sql(name),
        data_dir,
    )


@pytest.mark.parametrize(("name", "table"), STREAM_INPUTS.items())
def test_stream_starts_with_empty_source(spark, tmp_path, name, table):
    (tmp_path / f"{table}.parquet").mkdir()
    assert QUERIES[name](spark, str(tmp_path)).collect() == []


def test_alert_is_retracted_and_not_restored_by_late_stale_export(spark, tmp_path):
    def ingest_export(file_id, minute, share_pct):
        append_parquet_file(
            tmp_path,
            "water_rows",
            [
                (
                    file_id,
                    1,
                    1,
                    2020,
                    at_minute(minute),
                    "North",
                    "1",
                    "1",
                    "0",
                    share_pct,
                )
            ],
        )
        alerts_df = stream_water_alerts(spark, str(tmp_path), str(tmp_path / "out"))
        return collect_sorted_rows(alerts_df, "share_pct")

    assert ingest_export(1, minute=10, share_pct=120.0) == [(120.0,)]
    assert ingest_export(2, minute=20, share_pct=100.0) == []
    assert ingest_export(3, minute=15, share_pct=150.0) == []


def test_ingests_file_with_very_old_modification_time(spark, tmp_path):
    def append_export(year):
        row = (year, 1, 1, year, at_minute(0), "North", "1", "1", "0", 120.0)
        append_parquet_file(tmp_path, "water_rows", [row])

    append_export(2020)
    stream_water_alerts(spark, str(tmp_path), str(tmp_path / "out"))
    append_export(2030)
    os.utime(tmp_path / "water_rows.parquet/part-001.parquet", (10**9, 10**9))
    alerts_df = stream_water_alerts(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted_rows(alerts_df, "model_year") == [(2020,), (2030,)]


def test_late_file_merges_two_sessions(spark, tmp_path):
    def ingest_files(*minutes):
        append_parquet_file(
            tmp_path,
            "run_files",
            [(m, 1, f"{m}.log", at_minute(m), 10, None) for m in minutes],
        )
        sessions_df = stream_export_sessions(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return collect_sorted_rows(sessions_df, "session_start", "n_files")

    assert ingest_files(0, 60, 91) == [
        (at_minute(0), 1),
        (at_minute(60), 1),
        (at_minute(91), 1),
    ]
    assert ingest_files(30) == [(at_minute(0), 3), (at_minute(91), 1)]


def test_malformed_files_are_quarantined_without_stopping_stream(
    spark, dirty_dir, tmp_path
):
    assert stream_file_ingest(spark, dirty_dir, str(tmp_path)).count() > 0
    quarantine_df = spark.read.parquet(f"{tmp_path}/table").where(
        "outcome = 'quarantined'"
    )
    expected_df = broken_file_quarantine(spark, dirty_dir).where("family = 'water'")
    assert (
        collect_sorted_rows(quarantine_df, "file_id", "reason")
        == collect_sorted_rows(expected_df, "file_id", "reason")
        != []
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/out/table", ["run_id"])

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while table.note("batch_id") != batch_id:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    append_parquet_file(
        tmp_path, "run_files", [(1, 1, "a.log", at_minute(0), 10, None)]
    )
    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(interval="200 milliseconds")
        future = pool.submit(
            stream_export_sessions, spark, str(tmp_path), f"{tmp_path}/out", trigger
        )
        try:
            wait_for_batch(0)
            append_parquet_file(
                tmp_path, "run_files", [(2, 1, "b.log", at_minute(5), 10, None)]
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "n_files", "total_bytes") == [(2, 20)]
