"""Test operators against brute-force implementations on uniform and skewed data."""

from collections import defaultdict
from itertools import product
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from landledger.operators import flows
from landledger.operators.aggregates import DuplicateKeyError, require_unique
from landledger.operators.hierarchy import resolve_roots
from landledger.operators.joins import (
    CountedSummary,
    broadcast_if_small,
    join_summary,
    join_targets,
)
from landledger.operators.matrix import (
    compute_extents,
    select_first_file_cells,
    with_extent,
)
from landledger.operators.ranking import number_rows, pareto_front
from landledger.operators.repeats import sum_deduplicated
from landledger.operators.series import interpolate_years, fit_linear_trend
from tests.helpers import (
    assert_no_partition_skew,
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
)

FLOW_SCHEMA = (
    "run_id bigint, model_year int, from_label string, to_label string, area_km2 double"
)


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcasts and keeping many partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_sum_deduplicates_cells_but_keeps_equal_values_in_other_rows(spark):
    cells = [(1, 1, "a", 2.0)] * 3 + [
        (1, 2, "a", 2.0),
        (2, 1, "b", 0.0),
        (3, 1, "c", None),
    ]
    df = spark.createDataFrame(
        cells, "file_id int, row_no int, key string, value double"
    )
    assert collect_sorted_rows(sum_deduplicated(df, ["key"], "value")) == [
        ("a", 4.0),
        ("b", 0.0),
        ("c", None),
    ]


def test_require_unique_reports_the_duplicate_key(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, "b")], "run_id int, region string"
    )
    with pytest.raises(DuplicateKeyError, match="2 rows for run_id=1, region='b'"):
        require_unique(df, ["run_id", "region"])


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_across_partitions_of_a_large_group(spark):
    rng = Random(1)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), rng.choice([None, 0, 1, 2]), row_id)
        for row_id in range(900)
    ]
    df = spark.createDataFrame(rows, "run int, value int, id int")
    numbered_df = number_rows(df, ["run"], [F.asc_nulls_last("value"), "id"], "no")
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, row[1], row[2]))
    expected = [
        (*row, row_no)
        for run in (1, 2, 3)
        for row_no, row in enumerate(
            (row for row in sorted_rows if row[0] == run), start=1
        )
    ]
    assert_same_rows(numbered_df.collect(), expected)


@pytest.mark.parametrize("band_width", [0.5, 7.0, 1000.0])
def test_pareto_front_is_independent_of_band_width(spark, band_width):
    rng = Random(2)
    gains = [float(rng.randint(-20, 20)) for _ in range(300)]
    points = [(rng.choice("aab"), gain, gain + rng.randint(0, 9)) for gain in gains]
    non_dominated = {
        point
        for point in points
        if not any(
            other != point
            and other[0] == point[0]
            and other[1] >= point[1]
            and other[2] <= point[2]
            for other in points
        )
    }
    df = spark.createDataFrame(points, "study string, gain double, loss double")
    assert_same_rows(
        pareto_front(df, ["study"], "gain", "loss", band_width).collect(), non_dominated
    )


def test_resolve_roots_handles_long_chains_stars_and_cycles(spark):
    chain = {node: node - 1 for node in range(1, 140)}
    star = {500: None, **dict.fromkeys(range(501, 600), 500)}
    cycles = {700: 701, 701: 700, 702: 701, 710: 711, 711: 712, 712: 710}
    parents = chain | star | cycles | {800: 800}
    edges_df = spark.createDataFrame(list(parents.items()), "id int, up int")
    assert_same_rows(
        resolve_roots(edges_df, "id", "up").collect(),
        [
            *[(node, 1, node - 1) for node in chain],
            *[(node, 500, int(node != 500)) for node in star],
            *[(node, None, None) for node in cycles],
            (800, 800, 0),
        ],
    )


def test_salted_join_on_hot_key_matches_unsalted_join(spark):
    edges_df = spark.createDataFrame(
        [(node, 0 if node % 2 else node) for node in range(200)], "id int, to int"
    )
    facts_df = spark.createDataFrame(
        [*product((0, 2, 999), "xy")], "to int, fact string"
    )
    salted_df = join_targets(edges_df, facts_df, "id", "to", salts=8)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        edges_df.join(facts_df, "to")
    )


@pytest.mark.usefixtures("as_if_large")
def test_aqe_skew_join_splits_a_large_file_across_tasks(spark, capsys):
    row_id = F.col("id")
    cells_df = spark.range(0, 100_000, 1, 8).select(
        F.when(row_id % 100 == 0, row_id).otherwise(1).alias("file_id"),
        row_id.alias("row_no"),
        F.lit(1).alias("col_no"),
    )
    joined_df = join_summary(
        cells_df, compute_extents(cells_df), ["file_id"]
    ).distinct()
    assert len(joined_df.collect()) == 100_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def make_skewed_cells(spark, hot_position_fn):
    """Generate cells with half in file -1 at the given positions and the rest in 10x10 files."""
    cell_index = F.floor(F.col("id") / 2)
    is_hot = F.col("id") % 2 == 0
    position = F.when(is_hot, hot_position_fn(cell_index)).otherwise(cell_index % 100)
    return spark.range(0, 200_000, 1, 8).select(
        F.when(is_hot, -1).otherwise(F.floor(cell_index / 100)).alias("file_id"),
        (F.floor(position / 10) + 1).cast("int").alias("row_no"),
        (position % 10 + 1).cast("int").alias("col_no"),
    )


@pytest.mark.usefixtures("without_adaptation")
@pytest.mark.parametrize(
    ("hot_place", "hot_rows"),
    [(lambda index: index, 10_000), (lambda index: F.least(index, F.lit(29)), 3)],
    ids=["a huge matrix", "copies of one cell"],
)
def test_with_extent_avoids_partition_skew_without_aqe(spark, hot_place, hot_rows):
    cells_df = make_skewed_cells(spark, hot_place)
    result_df = with_extent(cells_df)
    assert "Broadcast" not in physical_plan(result_df)
    assert_no_partition_skew(result_df)

    n_rows = F.when(F.col("file_id") == -1, hot_rows).otherwise(10)
    assert collect_sorted_rows(result_df.distinct()) == collect_sorted_rows(
        cells_df.distinct().select("*", n_rows, F.lit(10))
    )


def join_input_rows_per_task(df) -> list[int]:
    """Return the number of rows each task reads from the left side of a shuffle join."""
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return [len(rows) for rows in node.execute().toJavaRDD().glom().collect()]


@pytest.mark.usefixtures("without_adaptation")
@pytest.mark.parametrize("order", [F.asc, F.desc], ids=["picked", "passed over"])
def test_join_avoids_skew_whether_or_not_the_hot_file_is_selected(spark, order):
    cells_df = make_skewed_cells(spark, lambda index: index)
    cells_df = cells_df.withColumn("run_id", F.pmod("file_id", F.lit(500)))
    selected_df = select_first_file_cells(cells_df, ["run_id"], [order("file_id")])
    row_counts = join_input_rows_per_task(selected_df)
    assert sum(row_counts) == 200_000 and max(row_counts) <= 3 * median(row_counts)

    file_ids = range(-1, 499) if order is F.asc else range(500, 1000)
    expected_df = with_extent(cells_df).where(
        F.col("file_id").between(file_ids[0], file_ids[-1])
    )
    assert collect_sorted_rows(selected_df) == collect_sorted_rows(expected_df)


@pytest.mark.usefixtures("without_adaptation")
def test_summary_join_keeps_each_row_once_at_any_key_frequency(spark):
    key = F.unhex(F.md5(F.floor(F.log2(F.col("id") + 1)).cast("string"))).alias("key")
    df = spark.range(50_000).select(key, "id")
    summary = CountedSummary(df.groupBy("key").count(), "key", "count")
    joined_df = summary.join(df, ["id"])
    assert len(set(summary.hot_keys(F.col("count")).values())) > 5
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(df.groupBy("key").count(), "key")
    )
    assert_no_partition_skew(joined_df)


def test_extents_are_broadcast_for_small_file_counts(spark):
    plan = physical_plan(with_extent(make_skewed_cells(spark, lambda index: index)))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("limit", "broadcast"), [(200_000, True), (199_999, False)])
def test_keys_are_broadcast_only_up_to_the_limit(spark, capsys, limit, broadcast):
    joined_df = spark.range(10).join(
        broadcast_if_small(spark.range(7, 200_007), limit), "id"
    )
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
    assert joined_df.count() == 3


def test_missing_years_are_linearly_interpolated(spark):
    points = [(1, 2010, 0.0), (1, 2013, 6.0), (2, 2020, 5.0)]
    df = spark.createDataFrame(points, "run int, model_year int, v double")
    filled_df = interpolate_years(df, ["run"], "v")
    interpolated = [(1, 2011, 2.0, True), (1, 2012, 4.0, True)]
    assert_same_rows(
        filled_df.collect(), [(*point, False) for point in points] + interpolated
    )


def test_exact_linear_trend_with_large_offset_has_zero_error(spark):
    points = [(1, year, 1e6 + 1234.5 * (year - 2010)) for year in (2010, 2020, 2045)]
    df = spark.createDataFrame(points, "run int, model_year int, v double")
    expected = (1, 3, 2045, 1234.5, points[-1][2], 0.0)
    assert_same_rows(fit_linear_trend(df, ["run"], "v").collect(), [expected])


def make_random_flows(years_by_run: dict[int, list[int]]) -> list[tuple]:
    """Generate sparse flows where run ``n`` has up to ``n`` labels, some with no outflow."""
    rng = Random(3)
    return [
        (run, year, source, target, float(rng.randint(1, 9)))
        for run, years in years_by_run.items()
        for year in years
        for source, target in rng.sample([*product("abcdeé"[:run], repeat=2)], run + 1)
    ]


def apply_transition(
    areas: dict[str, float], step_flows: list[tuple]
) -> dict[str, float]:
    next_areas = defaultdict(float)
    for label, area in areas.items():
        outflows = {
            target: flow for _, _, source, target, flow in step_flows if source == label
        } or {label: 1}
        for target, flow in outflows.items():
            next_areas[target] += area * flow / sum(outflows.values())
    return next_areas


def test_trace_flows_matches_brute_force_and_conserves_area(spark):
    years_by_run = {2: [2011], 3: [2011, 2020, 2050], 5: [2030], 6: [2011, 2012, 2013]}
    years_by_run[4] = list(range(2011, 2051))
    # These runs end just before and just after completed runs are removed from the iteration.
    years_by_run |= {
        run: list(range(2011, 2011 + n)) for run, n in enumerate((4, 5, 16, 17), 7)
    }
    rows = make_random_flows(years_by_run)
    expected = []
    for run, years in years_by_run.items():
        steps = [[row for row in rows if row[:2] == (run, year)] for year in years]
        for origin in {row[2] for row in steps[0]}:
            areas = {origin: sum(row[4] for row in steps[0] if row[2] == origin)}
            for step in steps:
                areas = apply_transition(areas, step)
            expected += [
                (run, origin, label, area, len(years)) for label, area in areas.items()
            ]
    traced = flows.trace_flows(spark.createDataFrame(rows, FLOW_SCHEMA)).collect()
    assert_same_rows(traced, expected)
    initial_area = sum(row[4] for row in rows if row[:2] == (4, 2011))
    assert sum(row.area_km2 for row in traced if row.run_id == 4) == pytest.approx(
        initial_area
    )


@pytest.mark.parametrize("n_steps", [1, 4, 20])
def test_project_flows_matches_brute_force(spark, n_steps):
    rows = make_random_flows({2: [2050], 6: [2050]})
    expected = []
    for run in (2, 6):
        step = [row for row in rows if row[0] == run]
        areas = {
            row[3]: sum(other[4] for other in step if other[3] == row[3])
            for row in step
        }
        for step_no in range(1, n_steps + 1):
            areas = apply_transition(areas, step)
            expected += [
                (run, step_no, label, 2050, area) for label, area in areas.items()
            ]
    projected_df = flows.project_flows(
        spark.createDataFrame(rows, FLOW_SCHEMA), n_steps
    )
    assert_same_rows(projected_df.collect(), expected)
