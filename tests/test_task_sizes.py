"""Tests that large inputs are repartitioned into bounded tasks, using scaled-down thresholds."""

import re

import pytest
from pyspark.sql import functions as F

from landledger.definitions import get_query_sql
from landledger.operators import repeats, sizing
from landledger.operators.matrix import with_extent
from landledger.operators.repeats import deduplicate
from landledger.queries import QUERIES
from tests.helpers import (
    assert_matches_sql,
    physical_plan,
    recording_plans,
    collect_sorted_rows,
    with_settings,
)

ROWS_PER_TASK = 1000

pytestmark = pytest.mark.usefixtures("small_tasks")


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(repeats, "SMALL_FEED_BYTES", 0)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


def make_matrix_cells(spark, n_files, matrix_size):
    id_col = F.col("id")
    return spark.range(n_files * matrix_size**2).select(
        F.floor(id_col / matrix_size**2).alias("file_id"),
        (F.floor(id_col / matrix_size) % matrix_size + 1).cast("int").alias("row_no"),
        (id_col % matrix_size + 1).cast("int").alias("col_no"),
        id_col.cast("double").alias("value"),
    )


def partition_row_counts(df):
    return [
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def assert_matches_sql_without_caching_inputs(spark, query_name, data_dir):
    with recording_plans(spark) as get_plans:
        result_df = QUERIES[query_name](spark, data_dir)
    plan = "\n".join([*get_plans(), physical_plan(result_df)])
    pre_shuffle_plans = re.findall(
        r"(?s)Exchange hashpartitioning\(_block.*?FileScan", plan
    )
    assert pre_shuffle_plans and not any(
        "Aggregate" in subplan for subplan in pre_shuffle_plans
    )
    assert_matches_sql(result_df, get_query_sql(query_name), data_dir)


@pytest.mark.parametrize("n_files", [200, 2000])
def test_partition_size_stays_bounded_as_input_grows(spark, n_files):
    cells_df = make_matrix_cells(spark, n_files, 5)
    row_counts = partition_row_counts(
        deduplicate(cells_df.union(cells_df.where("row_no = 1")), "value")
    )
    assert sum(row_counts) == 25 * n_files and max(row_counts) <= 2 * ROWS_PER_TASK


def test_large_file_is_partitioned_by_block(spark):
    row_counts = partition_row_counts(
        deduplicate(make_matrix_cells(spark, 1, 256), "value")
    )
    assert sum(row_counts) == 256**2 and max(row_counts) <= 3 * repeats.BLOCK_SIDE**2


def test_heavily_duplicated_rows_are_deduplicated_before_repartitioning(spark):
    cells_df = make_matrix_cells(spark, 3, 2).withColumn(
        "file_id", F.nullif("file_id", F.lit(2))
    )
    duplicates_df = (
        cells_df.where("value = 0").crossJoin(spark.range(5 * ROWS_PER_TASK)).drop("id")
    )
    deduped_df = deduplicate(cells_df.union(duplicates_df), "value")
    assert (
        "HashAggregate"
        in physical_plan(deduped_df).partition("hashpartitioning(_block")[2]
    )
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(cells_df)


def test_input_path_may_contain_special_characters(spark, tmp_path):
    cells_df = make_matrix_cells(spark, 2, 2)
    input_dir = f"{tmp_path}/é 100%25 +"
    cells_df.union(cells_df).coalesce(1).write.parquet(input_dir)
    assert collect_sorted_rows(
        deduplicate(spark.read.parquet(input_dir), "value")
    ) == collect_sorted_rows(cells_df)


def test_extent_join_keeps_partitions_bounded_without_broadcast(spark):
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        row_counts = partition_row_counts(
            with_extent(make_matrix_cells(spark, 2000, 5))
        )
    assert sum(row_counts) == 50_000 and max(row_counts) <= 2 * ROWS_PER_TASK


def test_gases_are_allocated_from_repartitioned_cells(spark, dirty_dir):
    assert_matches_sql_without_caching_inputs(spark, "fact_ghg", dirty_dir)


@pytest.mark.parametrize("name", ["fact_ghg", "fact_ghg_classified"])
def test_task_buffers_repartitioned_cells_only_once(spark, dirty_dir, name):
    with recording_plans(spark) as get_plans:
        QUERIES[name](spark, dirty_dir)
    post_shuffle_plan, exchange, _ = get_plans()[0].partition(
        "Exchange hashpartitioning(_block"
    )
    assert (
        exchange and len(re.findall(r"HashAggregate|Sort \[", post_shuffle_plan)) == 1
    )


def test_repartitioned_rows_are_deduplicated_only_when_all_columns_match(spark):
    cell_keys = [(1, 1, 1), (1, 1, None), (1, None, 1), (None, 1, 1)]
    values = [
        (None, None),
        ("", None),
        ("a", -0.0),
        ("b", -0.0),
        ("b", 0.0),
        ("b", float("nan")),
    ]
    cells_df = spark.createDataFrame(
        2 * [(*key, *value) for key in cell_keys for value in values],
        "file_id bigint, row_no int, col_no int, label string, value double",
    )
    deduped_df = deduplicate(cells_df, "label", "value")
    expected_df = cells_df.distinct()
    assert deduped_df.schema == expected_df.schema and expected_df.count() == 20
    # Compare by repr so that NaN equals itself and -0.0 differs from 0.0.
    assert sorted(map(repr, deduped_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_filter_on_deduplicated_rows_is_pushed_below_shuffle(spark):
    filtered_df = deduplicate(make_matrix_cells(spark, 3, 2), "value").where(
        "row_no = 2"
    )
    assert re.search(
        r"(?s)hashpartitioning\(_block.*Filter", physical_plan(filtered_df)
    )
    assert filtered_df.count() == 6
