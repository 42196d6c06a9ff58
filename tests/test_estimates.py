"""Tests comparing sketch-based statistics with their exact values."""

import math
from random import Random

import pytest

from landledger.analysis import ensembles
from tests.helpers import at_minute, collect_sorted_rows, fetch_sql_rows, write_tables

NETS_BY_STUDY_SQL = """
-- uses: ghg_net_and_cumulative
SELECT study, model_year, list(net_mt ORDER BY net_mt)
FROM ghg_net_and_cumulative JOIN scenario_runs USING (run_id)
WHERE study IS NOT NULL GROUP BY ALL
"""

CELLS_BY_SOURCE_SQL = """
-- uses: ghg_matrix
SELECT land_use, source_code, list(tonnes ORDER BY tonnes)
FROM ghg_matrix JOIN land_uses ON land_use = row_label
WHERE source_code IS NOT NULL AND col_group IS DISTINCT FROM 'SUM' AND tonnes <> 0 GROUP BY ALL
"""

RUNS_BY_CONVERSION_SQL = """
SELECT row_label, col_label, period, count(DISTINCT run_id)
FROM (SELECT *, unnest([model_year // 10 * 10 || 's', 'all']) AS period FROM crosstab_cells)
WHERE base_name = 'crosstab-lumap' AND year_type = 'single_year' AND isfinite(area_km2)
  AND area_km2 > 0 AND row_label <> col_label
  AND row_label NOT IN ('Total', 'All') AND col_label NOT IN ('Total', 'All')
GROUP BY ALL
"""


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with enough runs in one group to force the sketches to approximate."""
    rng = Random(7)
    run_ids = range(60_000)
    timestamp = at_minute(0)
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        scenario_runs=[{"run_id": run_id, "study": "all"} for run_id in run_ids],
        ghg_cells=[
            (
                run_id,
                row,
                1,
                run_id,
                2050,
                timestamp,
                "GHG_x",
                label,
                group,
                "dry",
                "x",
                rng.lognormvariate(9, 2),
            )
            for run_id in run_ids
            for row, label, group in ((1, "Hay", None), (2, "SUM", "SUM"))
        ],
        crosstab_cells=[
            (
                run_id,
                1,
                1,
                run_id,
                2010 + run_id % 25,
                timestamp,
                "crosstab-lumap",
                "single_year",
                "a",
                "b",
                1.0,
            )
            for run_id in run_ids
        ],
    )


@pytest.fixture(params=["dirty_dir", "sample_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "statement", "levels", "slack"),
    [
        (ensembles.ensemble_emission_bands, NETS_BY_STUDY_SQL, (0.05, 0.5, 0.95), 0.01),
        (ensembles.cell_value_quantiles, CELLS_BY_SOURCE_SQL, (0.01, 0.5, 0.99), 0.002),
    ],
    ids=["bands", "cells"],
)
def test_quantiles_are_within_rank_error(
    spark, data_dir, query, statement, levels, slack
):
    exact = {row[:2]: row[2] for row in fetch_sql_rows(statement, data_dir)}
    estimated = {
        row[:2]: row[2:] for row in collect_sorted_rows(query(spark, data_dir))
    }
    assert exact and estimated.keys() == exact.keys()
    for key, (count, *estimates) in estimated.items():
        values = exact[key]
        assert count == len(values) and estimates == sorted(estimates)
        for level, estimate in zip(levels, estimates, strict=True):
            min_rank = max(math.floor((level - slack) * count), 1)
            max_rank = min(math.ceil((level + slack) * count), count)
            assert (
                values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9
            )


def test_run_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:3]: row[3] for row in fetch_sql_rows(RUNS_BY_CONVERSION_SQL, data_dir)
    }
    estimated = {
        row[:3]: row[3]
        for row in collect_sorted_rows(ensembles.conversion_run_counts(spark, data_dir))
    }
    assert exact and estimated == pytest.approx(exact, rel=0.05)
