"""Tests for snapshot publishing, keyed tables and shared scratch storage."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from landledger.sources import tables
from landledger.storage import scratch
from landledger.storage.editions import SnapshotStore, publish_table, read_published
from landledger.storage.keyed_table import KeyedTable
from landledger.storage.locations import Location
from landledger.storage.scratch import (
    checkpoint,
    new_scratch_path,
    get_shared_folder,
    staged,
)
from tests.helpers import current_snapshot_folder, collect_sorted_rows


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value int").coalesce(1)


def test_new_snapshot_replaces_previous_without_affecting_readers(spark, tmp_path):
    previous_df = publish_table(spark.range(2), str(tmp_path))
    publish_table(spark.range(5, 6), str(tmp_path), author="test")
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == [(5,)]
    assert collect_sorted_rows(previous_df) == [(0,), (1,)]
    assert SnapshotStore(spark, str(tmp_path)).current().notes == {"author": "test"}


def test_failed_snapshot_is_not_visible(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(InterruptedError), store.publishing():
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        store.require_current()


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(
        FileExistsError
    ), store.publishing(), store.publishing() as committed_snapshot:
        pass
    assert store.current() == committed_snapshot


def test_keyed_table_replaces_rows_by_key_and_is_readable_as_parquet(spark, tmp_path):
    rng = Random(4)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {key: [key] for key in range(5_000)}
    table.replace(make_key_value_df(spark, *[(key, key) for key in expected]))
    for batch_id in range(8):
        changes = {
            key: [batch_id] * rng.randint(0, 2) for key in rng.sample(range(6), 3)
        }
        rows = [(key, value) for key, values in changes.items() for value in values]
        table.replace(
            make_key_value_df(spark, *rows),
            covering=make_key_value_df(spark, *[(key, 0) for key in changes]),
        )
        expected |= changes
        assert collect_sorted_rows(table.read()) == [
            (key, v) for key, values in expected.items() for v in values
        ]
    assert collect_sorted_rows(
        pq.read_table(current_snapshot_folder(spark, tmp_path))
    ) == collect_sorted_rows(table.read())


def test_failed_load_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, (1, 1)), load="first")
    failing_df = make_key_value_df(spark, (1, 2)).withColumn(
        "value", F.raise_error("stopped").cast("int")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing_df, load="second")
    assert (collect_sorted_rows(table.read()), table.note("load")) == (
        [(1, 1)],
        "first",
    )


def test_rejects_load_with_mismatched_schema(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, (1, 1)))
    with pytest.raises(ValueError, match="Cannot load"):
        table.replace(make_key_value_df(spark, (1, 1)).drop("value"))


def test_keyed_table_persists_key_columns(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"]).replace(
        make_key_value_df(spark, (1, 1), (2, 1))
    )
    reopened_table = KeyedTable(spark, str(tmp_path))
    reopened_table.replace(make_key_value_df(spark, (2, 2)))
    assert collect_sorted_rows(reopened_table.read()) == [(1, 1), (2, 2)]
    with pytest.raises(ValueError, match="is keyed by"):
        KeyedTable(spark, str(tmp_path), ["value"])


def test_intermediate_data_uses_configured_checkpoint_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "x").startswith(f"{shared_dir}/x-")
    checkpointed_df = checkpoint(spark.range(3))
    assert list(Path(shared_dir).glob("*/rdd-*")) and checkpointed_df.count() == 3


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_staging_cleans_up_only_its_own_directory(spark):
    shared_dir = Path(get_shared_folder(spark))
    entries_before = set(shared_dir.iterdir())
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    assert set(shared_dir.iterdir()) == entries_before


def test_arrow_uri_is_absolute_and_percent_encoded(spark):
    location = Location(spark, "/data/résumé 100%")
    assert location.arrow_uri() == "file:///data/r%C3%A9sum%C3%A9%20100%25"


@pytest.mark.parametrize(("limit", "hinted"), [(10**6, True), (10, False)])
def test_only_small_lookup_tables_get_broadcast_hint(
    spark, sample_dir, monkeypatch, capsys, limit, hinted
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", limit)
    tables.Tables(spark, sample_dir).lookup("land_uses").explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted


def test_store_stays_current_and_writable_after_oldest_commit_is_deleted(
    spark, tmp_path
):
    store = SnapshotStore(spark, str(tmp_path))

    def publish():
        with store.publishing() as snapshot:
            return snapshot.number

    assert [publish() for _ in range(3)] == [1, 2, 3]
    (tmp_path / "_published/000001.json").unlink()
    assert (store.current().number, publish()) == (3, 4)

    (tmp_path / "_published/999999.json").write_text('{"name": "old", "notes": {}}')
    assert [publish(), publish(), store.current().number] == [
        1_000_000,
        1_000_001,
        1_000_001,
    ]


def test_warns_when_output_path_is_temporary(spark, caplog):
    new_scratch_path(spark, "reports")
    assert not caplog.messages
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_SETTING, scratch._get_temporary_folder())
    assert f"{new_scratch_path(session, 'reports')} is deleted when" in caplog.text
