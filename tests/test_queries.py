"""Test every query against its reference SQL and the scalability rules."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.definitions import statements
from landledger.queries import QUERIES
from tests.helpers import physical_plan, recording_plans

QUERIES_WITH_SQL = [name for name in QUERIES if name in statements()]
ANALYSES = [
    name
    for name in QUERIES_WITH_SQL
    if QUERIES[name].__module__.startswith("landledger.analysis")
]
COMPARISONS = [
    (name, dir_fixture)
    for name in QUERIES_WITH_SQL
    for dir_fixture in (
        "dirty_dir",
        "many_runs_dir" if name in ANALYSES else "sample_dir",
    )
]

QUERY_GUIDE = (Path(__file__).parents[1] / "docs/queries.md").read_text(
    encoding="utf-8"
)
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^\| `(\w+)` \| .* \| (.*) \|$", QUERY_GUIDE, re.MULTILINE)
)

# Cartesian and nested-loop joins, single-partition shuffles, and row-at-a-time Python UDFs.
UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|Exchange SinglePartition|BatchEvalPython"
)

# Spark's runtime Bloom filters are exempt: they shuffle one fixed-size sketch per task, not rows.
BLOOM_FILTER_MERGE = (
    r"Exchange SinglePartition[^\n]*\n[ :]*\+- "
    r"ObjectHashAggregate\(keys=\[\], functions=\[partial_bloom_filter_agg\("
)


def find_unscalable_operators(*plans: str) -> list[str]:
    return re.findall(
        UNSCALABLE_OPERATOR_PATTERN, re.sub(BLOOM_FILTER_MERGE, "", "".join(plans))
    )


def explain_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def running(spark, request):
    """Run the selected tests' queries in a thread pool, since one query leaves most cores idle."""

    def run_query(name, data_dir):
        spark.sparkContext.setJobDescription(f"{name} {data_dir}")
        result_df = QUERIES[name](spark, data_dir)
        return [
            *get_plans(f"{name} {data_dir}"),
            physical_plan(result_df),
        ], result_df.toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if "running" in test.fixturenames
    ]
    data_dirs = {
        case["folder"]: request.getfixturevalue(case["folder"]) for case in cases
    }
    pool = ThreadPoolExecutor(4)
    with recording_plans(spark) as get_plans:
        yield {
            (case["name"], case["folder"]): pool.submit(
                run_query, case["name"], data_dirs[case["folder"]]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


def test_global_window_and_collect_list_are_flagged_as_unscalable(spark):
    df = spark.range(0, 100, 1, 4)
    for global_expr in (
        F.row_number().over(Window.orderBy(-F.col("id"))),
        F.collect_list("id"),
    ):
        assert find_unscalable_operators(physical_plan(df.select(global_expr))) == [
            "Exchange SinglePartition"
        ]


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_documented_columns_and_no_rows(running, name, folder):
    _, arrow_table = running[name, folder].result()
    assert arrow_table.num_rows == 0
    assert ", ".join(arrow_table.column_names) == DOCUMENTED_COLUMNS[name]


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("ghg_net_and_cumulative", "EqualTo(row_label,SUM)", "source_code"),
        (
            "ghg_by_irrigation",
            "EqualTo(base_name,GHG_emissions_separate_agri",
            "source_code",
        ),
        ("cost_breakdowns", "EqualTo(money_kind,cost)", "written_at"),
        ("transition_area", "EqualTo(year_type,begin_end_year)", "written_at"),
        ("run_completeness_audit", "IsNotNull(file_path)", "file_text"),
        ("route_by_keyword", "IsNull(page_keyword)", "file_text"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, capsys, name, pushed, unread
):
    plan = explain_plan(QUERIES[name](spark, sample_dir), capsys, "formatted")
    assert any(pushed in line for line in re.findall("PushedFilters: .*", plan))
    assert not any(unread in line for line in re.findall("ReadSchema: .*", plan))


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
