"""Tests for cross-run analyses, using four synthetic runs with hand-computed results."""

from itertools import count

import pytest

from landledger.analysis import emissions, scenarios, trends
from landledger.vocabulary import AGRICULTURE, SECTOR_FILES
from tests.helpers import assert_same_rows, at_minute, collect_sorted_rows, write_tables

# Per run and year: (emissions in Mt, profit in billions, area in km2). Hay is the only land use.
OUTCOMES = {
    1: {2020: (10, 5, 100), 2050: (10, 5, 100)},
    2: {2020: (10, 5, 100), 2030: (0, 4, 100), 2050: (4, 2, 80)},
    3: {2050: (6, 2, 100)},
    4: {2050: (4, 2, 100)},
}
WATER_SHARES = {
    2010: 101.0,
    2015: None,
    2020: 130.0,
    2025: 130.0,
    2030: 100.0,
    2050: 105.0,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    file_ids = count()
    tables = {"ghg_cells": [], "money_cells": [], "crosstab_cells": []}

    def add_file(table, run_id, year, *cells):
        file_id = next(file_ids)
        tables[table] += [
            (file_id, row, col, run_id, year, at_minute(0), *rest)
            for row, col, *rest in cells
        ]

    for run_id, outcomes_by_year in OUTCOMES.items():
        for year, (emissions_mt, profit, area) in outcomes_by_year.items():
            for sector, name in SECTOR_FILES.items():
                tonnes = emissions_mt * 1e6 if sector == AGRICULTURE else 0.0
                ghg_cell = (1, 1, name, "Hay", "Farm", "dry", "TCO2E_SOIL", tonnes)
                add_file(
                    "ghg_cells",
                    run_id,
                    year,
                    ghg_cell,
                    (2, 2, name, *["SUM"] * 4, tonnes),
                )
            for kind, dollars in (("revenue", (profit + 1) * 1e9), ("cost", 1e9)):
                money_cell = (1, 1, kind, "Hay", "dry", "Crop", dollars)
                add_file(
                    "money_cells",
                    run_id,
                    year,
                    money_cell,
                    (2, 2, kind, *["Total"] * 3, dollars),
                )
            total_area_cell = (
                2,
                1,
                "crosstab-lumap",
                "single_year",
                "Total",
                "Hay",
                float(area),
            )
            add_file("crosstab_cells", run_id, year, total_area_cell)

    runs = [
        {"run_id": run_id, "baseline_run_id": 1, "study": "hay", "ghg_target_mt": 4.0}
        for run_id in (*OUTCOMES, 5)
    ]
    water_rows = [
        (year, 1, 2, year, at_minute(0), "North", None, None, None, share)
        for year, share in WATER_SHARES.items()
    ]
    folder = tmp_path_factory.mktemp("hay")
    return write_tables(folder, scenario_runs=runs, water_rows=water_rows, **tables)


def test_scorecard(spark, data_dir):
    assert collect_sorted_rows(
        scenarios.scenario_scorecard(spark, data_dir).drop("study")
    ) == [
        (1, 2050, 10.0, False, None, 5.0, 0),
        (2, 2050, 4.0, True, 2030, 2.0, 1),
        (3, 2050, 6.0, False, None, 2.0, 0),
        (4, 2050, 4.0, True, None, 2.0, 0),
        (5, None, None, None, None, None, None),
    ]


def test_abatement_cost_requires_shared_year_with_emissions_below_baseline(
    spark, data_dir
):
    costs = scenarios.abatement_cost_vs_baseline(spark, data_dir)
    assert collect_sorted_rows(costs, "run_id", "model_year", "dollars_per_tonne") == [
        (2, 2020, None),
        (2, 2050, 500.0),
        (3, 2050, 750.0),
        (4, 2050, 500.0),
    ]


def test_pareto_frontier_includes_ties_and_excludes_dominated_runs(spark, data_dir):
    frontier = scenarios.profit_emission_frontier(spark, data_dir)
    assert collect_sorted_rows(frontier.where("on_frontier"), "run_id") == [
        (1,),
        (2,),
        (4,),
    ]
    assert collect_sorted_rows(frontier.where("NOT on_frontier"), "run_id") == [(3,)]


def test_area_and_intensity_effects_sum_to_total_change(spark, data_dir):
    assert_same_rows(
        emissions.emission_change_drivers(spark, data_dir).collect(),
        [
            (1, "Hay", 2020, 2050, 0.0, 0.0, 0.0),
            (2, "Hay", 2020, 2050, -6.0, -1.5, -4.5),
        ],
    )


def test_carbon_budget_includes_every_calendar_year(spark, data_dir):
    final_year_df = emissions.annual_carbon_budget(spark, data_dir).where(
        "model_year = 2050"
    )
    expected = [(1, 31 * 10.0), (2, 55.0 + 42.0), (3, 6.0), (4, 4.0)]
    assert_same_rows(
        collect_sorted_rows(final_year_df, "run_id", "cumulative_mt"), expected
    )


def test_water_breach_spans_unreported_years_and_ends_when_usage_returns_to_limit(
    spark, data_dir
):
    assert collect_sorted_rows(trends.water_breach_spells(spark, data_dir)) == [
        (2, "North", 2010, 2025, 3, 130.0, 2020, False),
        (2, "North", 2050, 2050, 1, 105.0, 2050, True),
    ]
