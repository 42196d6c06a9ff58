"""Test the intermediate plans that checkpoints and writes hide from a query's final plan."""

import re

import pytest
from pyspark.sql import functions as F

from landledger.queries import QUERIES
from landledger.session import RUNTIME_DEFAULTS
from landledger.sources.tables import Tables
from landledger.storage.keyed_table import KeyedTable
from landledger.streaming.emissions import NET_EMISSIONS
from tests.helpers import physical_plan, recording_plans


def capture_query_plans(spark, query_name, data_dir):
    with recording_plans(spark) as get_plans:
        result_df = QUERIES[query_name](spark, data_dir)
    return [*get_plans(), physical_plan(result_df)]


def find_table_scans(table, plans):
    return re.findall(rf"FileScan .*/{table}\.parquet.*", "\n".join(plans))


def test_profit_scans_money_cells_twice(spark, sample_dir):
    assert (
        len(
            find_table_scans(
                "money_cells",
                capture_query_plans(spark, "revenue_cost_profit", sample_dir),
            )
        )
        == 2
    )


def test_scorecard_filters_money_cells_to_final_year_before_aggregating(
    spark, sample_dir
):
    plans = "\n".join(capture_query_plans(spark, "scenario_scorecard", sample_dir))
    below_last_aggregate = [
        part.rpartition("Aggregate")[2] for part in plans.split("money_cells")
    ]
    assert len(below_last_aggregate) == 3
    assert all(
        re.search(r"model_year.*LeftSemi", part) for part in below_last_aggregate[:-1]
    )


def test_land_agreement_prunes_columns_and_pushes_down_year_filter(spark, sample_dir):
    plans = capture_query_plans(spark, "ensemble_land_agreement", sample_dir)
    extent_scan, *margin_scans = find_table_scans("crosstab_cells", plans)
    assert "area_km2" not in extent_scan
    assert ["In(model_year, [2010,2050])" in scan for scan in margin_scans] == [
        True,
        False,
    ]


def test_top_sources_applies_group_limit_before_shuffle(spark, sample_dir):
    *_, final_plan = capture_query_plans(spark, "top_emission_sources", sample_dir)
    assert re.search("WindowGroupLimit.*5, Partial", final_plan)


@pytest.mark.parametrize("name", ["transition_chain", "land_use_projection"])
def test_land_flow_queries_use_no_python_udfs(spark, sample_dir, name):
    assert not re.search(
        "Python|Arrow|Pandas", "".join(capture_query_plans(spark, name, sample_dir))
    )


def test_streamed_totals_are_deduplicated_before_shuffle(spark, sample_dir, tmp_path):
    cells_df = (
        Tables(spark, sample_dir).read("ghg_cells").withColumn("load_no", F.lit(1))
    )
    with recording_plans(spark) as get_plans:
        NET_EMISSIONS.merge(cells_df, KeyedTable(spark, str(tmp_path), ["run_id"]))
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit \[.*col_no.*Partial", get_plans()[0]
    )


def test_queries_do_not_modify_session_config(spark, sample_dir):
    session = spark.newSession()
    QUERIES["ghg_by_sector"](session, sample_dir)
    assert [session.conf.get(key, None) for key in RUNTIME_DEFAULTS] == [None] * len(
        RUNTIME_DEFAULTS
    )
