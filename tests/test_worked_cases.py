"""Test fact, audit, analysis and streaming queries against hand-calculated results.

Each case is named after its query and returns the input tables and all expected rows.
"""

from concurrent.futures import ThreadPoolExecutor
from math import nan

import pytest

from landledger.queries import QUERIES
from landledger.vocabulary import (
    AGRICULTURE,
    MANAGEMENT,
    NON_AGRICULTURE,
    SECTOR_FILES,
    TRANSITION_PENALTY,
)
from tests.feeds import (
    BEEF_MODIFIED,
    BEEF_NATURAL,
    make_crosstab_cells,
    make_emission_cells,
    make_feed_rows,
    make_money_cells,
    make_stated_total,
)
from tests.helpers import assert_same_rows, at_minute, collect_sorted_rows, write_tables

CASES = {}
LMMAP = "crosstab-lmmap"
BASE_YEAR_INPUTS = ["revenue", "cost", "water", *SECTOR_FILES.values()]
LATER_INPUTS = ["quantity_comparison", "crosstab-lumap", LMMAP, "switches-amstat-a"]


def case(function):
    CASES[function.__name__] = function()
    return function


def files(*paths):
    """Build run_files rows for run 1, with timestamps one minute apart."""
    return [
        (i, 1, f"{path}.csv", at_minute(i), 0, None) for i, path in enumerate(paths)
    ]


def make_year_paths(year, names):
    return [f"out_{year}/{name}" for name in names]


@case
def fact_area_margins():
    first = make_crosstab_cells(
        2, ["Hay", None, "All"], ("Rice", 1, 2, 30), ("Sum", 10, nan, 40)
    )
    same_year = make_crosstab_cells(
        3, ["Hay", "Total"], ("Hay", 5, 6), ("Total", 7, 8), minute=-5
    )
    later_year = make_crosstab_cells(
        1, ["Hay", "Total"], ("Hay", 5, 6), ("Total", 9, 8), year=2030
    )
    comparison = make_crosstab_cells(0, ["Hay"], ("Hay", 1), year_type="begin_end_year")
    name = "crosstab-lumap"
    return {"crosstab_cells": first * 2 + same_year + later_year + comparison}, [
        (2, "before", 1, 1, 2010, name, "Rice", 30),
        (2, "before", 2, 1, 2010, name, "Sum", 40),
        (2, "after", 1, 1, 2020, name, "Hay", 10),
        (2, "after", 2, 1, 2020, name, None, None),
        (3, "after", 1, 1, 2020, name, "Hay", 7),
        (1, "after", 1, 1, 2030, name, "Hay", 9),
    ]


@case
def fact_area_land_use():
    columns = [BEEF_MODIFIED, BEEF_NATURAL, "Moon", "Hay", "Total"]
    matrix = make_crosstab_cells(
        1, columns, (BEEF_NATURAL, 0, 0, 0, 0, 9), ("Total", 2, 3, 4, None, 9)
    )
    return {"crosstab_cells": matrix * 2}, [
        (1, "before", 1, 2010, "Beef", 9),
        (1, "after", 1, 2020, "Beef", 5),
        (1, "after", 1, 2020, "Hay", None),
    ]


@case
def fact_area_irrigation():
    matrix = make_crosstab_cells(
        1, ["0", "2", "Total"], ("1", 0, 0, 9), ("Total", 4, 5, 9), name=LMMAP
    )
    return {"crosstab_cells": matrix + make_crosstab_cells(2, ["0"], ("0", 1))}, [
        (1, "before", 1, 1, 2010, "Irrigated", 9),
        (1, "after", 1, 1, 2020, "Dry", 4),
        (1, "after", 2, 1, 2020, "2", 5),
    ]


@case
def matrix_to_xy():
    rows = ("a", 1, 0, 1), ("Total", nan, 4, 4), ("b", 1, 4, 5)
    matrix = make_crosstab_cells(
        1, "abc", *rows, name="old-crosstab-lumap", year_type="begin_end_year"
    )
    return {
        "crosstab_cells": matrix * 2 + make_crosstab_cells(2, "abc", *rows, name=LMMAP)
    }, [
        (1, 0, 2, 1, 2020, 1),
        (1, 1, 2, 1, 2020, 0),
        (1, 0, 1, 1, 2020, None),
        (1, 1, 1, 1, 2020, 4),
    ]


@case
def route_by_keyword():
    pages = [
        (1, 1, "a.htm", "area", None),
        (2, 1, "b.htm", "a.e", ""),
        (3, 2, "a.htm", "area", ""),
    ]
    paths = [
        "d/area.csv",
        "Z/my area",
        "area/x.csv",
        "Area.csv",
        "area_html.csv",
        "html/area.json",
    ]
    data_files = [(10 + i, 1, path, None, "") for i, path in enumerate(paths)]
    return {"site_files": pages + data_files}, [
        (1, 1, "area", 3, "Z/my area|d/area.csv|html/area.json"),
        (2, 1, "a.e", 0, ""),
        (3, 2, "area", 0, ""),
    ]


@case
def year_bounds():
    ghg = make_stated_total(1, AGRICULTURE, 1, year=2010) + make_stated_total(
        2, AGRICULTURE, 1, year=2030
    )
    quantities = make_feed_rows(3, ("hay", 1, 1), year=2020) + make_feed_rows(
        4, ("hay", 1, 1), run=2, year=2015
    )
    return {"ghg_cells": ghg, "quantity_rows": quantities}, [
        (1, "ghg_cells", 2010, 2030, False),
        (1, "quantity_rows", 2020, 2020, True),
        (2, "quantity_rows", 2015, 2015, False),
    ]


@case
def area_continuity_audit():
    closing = make_crosstab_cells(
        1, ["a", "b", "b", "c", None, "Total"], ("Total", 10, 5, 5, 1, 7, 28)
    )
    superseded = make_crosstab_cells(3, ["Total"], ("a", 99), year=2040, minute=1)
    opening_areas = ("a", 10.125), ("b", 10.25), ("d", 2), ("All", 0)
    opening = make_crosstab_cells(2, ["Total"], *opening_areas, year=2040, minute=2)
    single_year_run = make_crosstab_cells(4, ["a", "Total"], ("a", 1, 5), run=2)
    return {"crosstab_cells": closing * 2 + superseded + opening + single_year_run}, [
        (1, 2040, "b", 2020, 10, 10.25),
        (1, 2040, "c", 2020, 1, None),
        (1, 2040, "d", 2020, None, 2),
    ]


@case
def area_totals_cross_check():
    matrices = make_crosstab_cells(
        1, ["0"], ("Total", 99), name=LMMAP, year=2011, minute=-1
    )
    for year, irrigation in (2011, 11.125), (2012, 11.25), (2013, None):
        matrices += make_crosstab_cells(
            year, ["a", None, "b", "All"], ("Total", 6, 4, nan, 50), year=year
        )
        if irrigation:
            matrices += (
                make_crosstab_cells(
                    -year, ["0"], ("Total", irrigation), name=LMMAP, year=year
                )
                * 2
            )
    return {"crosstab_cells": matrices}, [
        (1, 2011, 10, 11.125, "agree"),
        (1, 2012, 10, 11.25, "disagree"),
        (1, 2013, 10, None, "one_sided"),
    ]


@case
def run_completeness_audit():
    base = make_year_paths(2010, [*BASE_YEAR_INPUTS[1:], "a/cost", LMMAP, f"a/{LMMAP}"])
    later = make_year_paths(
        2011, [*BASE_YEAR_INPUTS[:-1], *LATER_INPUTS[:-1], "switches-other", "water2"]
    )
    complete = make_year_paths(2012, BASE_YEAR_INPUTS + LATER_INPUTS)
    comparison = "begin_end_compare/out_2050/crosstab-lumap"
    return {"run_files": files(*base, *later, *complete, comparison)}, [
        (1, 2010, "revenue", "absent", 0),
        (1, 2010, "lmmap", "doubled", 2),
        (1, 2011, TRANSITION_PENALTY, "absent", 0),
        (1, 2011, "switches", "absent", 0),
        (1, 2011, "water", "doubled", 2),
    ]


@case
def tile_coverage_audit():
    complete = make_year_paths(2010, ["tile-01/cost", "tile-02/cost", "tile-01/water"])
    incomplete = make_year_paths(2011, ["tile-01/cost", "tile-01/cost again", "cost"])
    return {"run_files": files(*complete, *incomplete)}, [(1, 2011, "cost", 1, 2)]


@case
def header_drift_audit():
    def make_cells(file_id, year, *codes):
        return make_emission_cells(
            file_id, "GHG_x", codes, ("Hay", *[0] * len(codes)), year=year
        )

    cells = make_cells(1, 2010, "a", "b", "SUM") + make_cells(2, 2020, "b", "b", None)
    cells += make_cells(3, 2020, "c") + make_cells(4, 2030, "SUM")
    return {"ghg_cells": cells}, [
        (1, "GHG_x", 2020, "dry", "a", 2010, "removed"),
        (1, "GHG_x", 2020, "dry", "c", 2010, "added"),
        (1, "GHG_x", 2030, "dry", "b", 2020, "removed"),
        (1, "GHG_x", 2030, "dry", "c", 2020, "removed"),
    ]


@case
def unknown_label_audit():
    rows = (" hay ", -3, nan, 9), ("Hay", 1, 1, 9), (None, 1, 1, 9), ("Sum", 9, 9, 9)
    costs = make_money_cells(1, "cost", "abc", *rows) * 2 + make_money_cells(
        2, "cost", "abc", *rows, run=2
    )
    codes = ["TCO2E_SOIL", "tco2e_soil", "SUM"]
    emissions = make_emission_cells(
        3, AGRICULTURE, codes, ("Moon", 0, 2, 2), ("SUM", 0, 2, 2)
    )
    return {"money_cells": costs, "ghg_cells": emissions}, [
        ("money_row", " hay ", 4, 2, 6, "Hay"),
        ("ghg_row", "Moon", 2, 1, 2, None),
        ("ghg_source", "tco2e_soil", 1, 1, 2, "TCO2E_SOIL"),
    ]


@case
def export_revisions():
    def make_water_rows(file_id, *volumes):
        return make_feed_rows(file_id, ("North", *volumes, 50), minute=file_id)

    def make_comparison(file_id, area):
        return make_crosstab_cells(
            file_id, ["Hay"], ("Hay", area), year_type="begin_end_year"
        )

    volumes = make_water_rows(1, "1,000", "5", "6") + make_water_rows(
        2, "9000.0", "5", "6"
    )
    volumes += make_water_rows(3, "9000", "4", "8") + make_water_rows(
        4, "9,000", "5", "6"
    )
    quantities = make_feed_rows(5, ("hay", 1, 7), ("rice", 1, 1)) * 2
    quantities += make_feed_rows(6, ("nuts", 1, 1), ("hay", 999, 7))
    unlabelled = make_feed_rows(8, ("hay", 1, 1), year=2030) + make_feed_rows(
        7, (None, 1, 1), year=2030, minute=1
    )
    tables = {
        "water_rows": volumes,
        "quantity_rows": quantities + unlabelled,
        "crosstab_cells": make_comparison(10, 5)
        + make_comparison(11, 8)
        + make_crosstab_cells(12, ["Hay"], ("Hay", 1)),
    }
    return tables, [
        (1, 2020, "water", "single_year", 1, 4, 0, 0, 1, 8000),
        (1, 2020, "water", "single_year", 2, 4, 0, 0, 0, 0),
        (1, 2020, "water", "single_year", 3, 4, 0, 0, 2, 2),
        (1, 2020, "quantity", "single_year", 5, 6, 2, 2, 1, 998),
        (1, 2030, "quantity", "single_year", 8, 7, 2, 2, 0, None),
        (1, 2020, "crosstab-lumap", "begin_end_year", 10, 11, 0, 0, 1, 3),
    ]


@case
def matrix_margin_audit():
    costs = make_money_cells(
        1, "cost", "abc", ("x", 1, 2, 3.125), ("y", nan, 4, 4.25), ("z", None, 6, 8)
    )
    return {
        "money_cells": costs * 2,
        "crosstab_cells": make_crosstab_cells(2, "ab", ("x", 0, 1)),
    }, [
        ("money", 1, 2, 3, 1, 2020, 4.25, 4),
        ("money", 1, 3, 1, 1, 2020, None, 1),
        ("money", 1, 3, 3, 1, 2020, 8, 7),
        ("crosstab", 2, 1, 2, 1, 2020, 1, 0),
    ]


@case
def ghg_stated_vs_detail():
    def make_sector_cells(year, sector, total):
        rows = ("Hay", 10, 10), ("Environmental Plantings", -2, -2), ("SUM", 8, total)
        return make_emission_cells(year, sector, ["a", "SUM"], *rows, year=year)

    totals = {2011: 10.125, 2012: 7.875, 2013: 10.25, 2014: nan}
    emissions = [
        cell
        for year in totals
        for cell in make_sector_cells(year, AGRICULTURE, totals[year])
    ]
    emissions += make_sector_cells(2015, NON_AGRICULTURE, -2) * 2 + make_sector_cells(
        2016, TRANSITION_PENALTY, 0
    )
    return {"ghg_cells": emissions}, [
        (1, 2011, AGRICULTURE, 10.125, 10, -2, "match"),
        (1, 2012, AGRICULTURE, 7.875, 10, -2, "dropped_rows"),
        (1, 2013, AGRICULTURE, 10.25, 10, -2, "unexplained"),
        (1, 2014, AGRICULTURE, None, 10, -2, "no_total"),
        (1, 2015, NON_AGRICULTURE, -2, -2, 10, "match"),
    ]


@case
def water_share_audit():
    water = make_feed_rows(
        1,
        ("over", " 1,500 ", "1,000", "n/a", 150.0078125),
        ("off", "1,500", "1,000", "0", 150.015625),
        (None, "n/a", "0", "0", None),
        ("dry", "5", "0", "0", None),
        ("mute", "5", "10", "0", nan),
    )
    return {"water_rows": water * 2}, [
        (1, 2, 1, 2020, "off", "share_mismatch", 150.015625, 150),
        (1, 3, 1, 2020, None, "bad_number", None, None),
        (1, 4, 1, 2020, "dry", "no_limit", None, None),
        (1, 5, 1, 2020, "mute", "no_share", None, 50),
    ]


@case
def top_emission_sources():
    rows = [
        ("Rice", 10e6 + 0.001, 10e6 - 0.001, 7e6),
        ("Hay", 10e6, 10e6, 0),
        (BEEF_MODIFIED, 20e6, -9e6, 0),
        (BEEF_NATURAL, 20e6, 1e6, 0),
        ("Nuts", 20e6, 0, 0),
        ("Moon", 99e6, 0, 0),
    ]
    return {
        "ghg_cells": make_emission_cells(1, AGRICULTURE, ["b", "a", None], *rows) * 2
    }, [
        (1, 2020, 1, "Beef", "b", 40, 40),
        (1, 2020, 2, "Nuts", "b", 20, 20),
        (1, 2020, 3, "Hay", "a", 10, 10),
        (1, 2020, 4, "Hay", "b", 10, 10),
        (1, 2020, 5, "Rice", "a", 10, 10),
    ]


@case
def ensemble_emission_cube():
    runs = [
        {"run_id": 1, "study": "S", "objective": "MinCost", "limit_mode": "hard"},
        {"run_id": 2, "study": "s", "objective": "mincost"},
        {"run_id": 4, "study": "s"},
    ]
    emissions = make_stated_total(1, AGRICULTURE, 5) * 2 + make_stated_total(
        2, MANAGEMENT, -1
    )
    emissions += make_stated_total(3, AGRICULTURE, 10, run=2) + make_stated_total(
        4, AGRICULTURE, 99, run=3
    )
    expected = []
    levels = {0: ("s", "mincost"), 2: ("s", ""), 4: ("", "mincost"), 6: ("", "")}
    for level, (study, objective) in levels.items():
        expected += [
            (2020, level, study, objective, "hard", 1, 4, 4, 4),
            (2020, level, study, objective, "", 1, 10, 10, 10),
            (2020, level + 1, study, objective, "", 2, 7, 4, 10),
        ]
    return {"scenario_runs": runs, "ghg_cells": emissions}, expected


@case
def ensemble_land_agreement():
    matrices = []
    for run, closing_areas in enumerate(
        [*[(12, 9, 11)] * 3, (12, 9, 10), (7, 10, 10), ()]
    ):
        opening_rows = [
            (land_use, 0, 10) for land_use in ("Hay", "Rice", "Nuts", "Total")
        ]
        matrices += make_crosstab_cells(
            run, ["Hay", "Total"], *opening_rows, run=run, year=2020
        )
        columns = ["Hay", "Rice", "Nuts", "Total"]
        matrices += make_crosstab_cells(
            10 + run, columns, ("Total", *closing_areas), run=run, year=2050
        )
    runs = [{"run_id": run, "study": "s"} for run in range(6)]
    return {"scenario_runs": runs, "crosstab_cells": matrices}, [
        ("s", "Hay", 5, 4, 1, 1.0, "grows"),
        ("s", "Rice", 5, 0, 4, -0.8, "shrinks"),
        ("s", "Nuts", 5, 3, 0, 0.6, "mixed"),
    ]


@case
def setting_sensitivity():
    """Net emissions 0, 2, 4 and 6 have variance 5: 4 between limit modes, 1 between price bands."""
    runs = []
    emissions = make_stated_total(99, AGRICULTURE, 500, run=9, year=2050)
    for run, (mode, price) in enumerate(
        [("hard", 0), ("HARD", 50), ("soft", 49.9), ("soft", 99)]
    ):
        runs.append({"run_id": run, "limit_mode": mode, "carbon_price": price})
        for i, sector in enumerate(SECTOR_FILES):
            emissions += make_stated_total(
                4 * run + i, sector, run / 2, run=run, year=2050
            )
    return {
        "scenario_runs": [*runs, {"run_id": 9, "limit_mode": "hard"}],
        "ghg_cells": emissions,
    }, [
        ("limit_mode", 4, 2, 80, 4),
        ("carbon_price", 4, 2, 20, 2),
    ]


@case
def land_gains_and_losses():
    rows = (
        ("a", 5, 2, 2, 9, 0),
        ("b", -1, 0, 3, 0, 0),
        (None, 1, 1, 1, 1, 0),
        ("a", 9, 9, 9, 9, 9),
    )
    latest = make_crosstab_cells(1, ["a", "c", "b", None, "a"], *rows, minute=1)
    return {
        "crosstab_cells": latest * 2
        + make_crosstab_cells(2, "zz", ("z", 1, 1), ("z", 1, 1))
    }, [
        (1, 2020, "a", 5, 0, 4, "b"),
        (1, 2020, "b", 3, 2, 0, None),
        (1, 2020, "c", 0, 2, 0, None),
    ]


@case
def land_change_components():
    """a and b exchange 2 each way, 1 cycles through a, b and c, and a net 5 moves from a to b."""
    rows = (
        ("a", 50, 8, 0, 0),
        ("b", 2, 50, 1, 0),
        ("c", 1, 0, 50, 0),
        ("Total", 0, 0, 0, 0),
    )
    return {"crosstab_cells": make_crosstab_cells(1, [*"abc", "Total"], *rows)}, [
        (1, 2020, 12, 5, 4, 3)
    ]


@case
def management_adoption():
    labels = ["Hay (a)", "Hay (a)", "Rice (x) (b)", "Nuts (a)", "Sugar (a)", "Total"]
    areas = [20, 10, 1, 1, nan, 99]
    switches = (
        make_feed_rows(
            1,
            *[
                ("switches-amstat", label, 0, area)
                for label, area in zip(labels, areas)
            ],
        )
        * 2
    )
    switches += make_feed_rows(2, ("switches-other", "Hay (a)", 0, 99))
    closing = make_crosstab_cells(
        4, ["Hay", "Hay", "Nuts", "Sugar"], ("Total", 15, 5, 0, 4)
    )
    superseded = make_crosstab_cells(3, ["Hay"], ("Total", 1))
    return {"switch_rows": switches, "crosstab_cells": closing + superseded}, [
        (1, 2020, "Hay", "a", 30, 20, 150),
        (1, 2020, "Rice (x)", "b", 1, None, None),
        (1, 2020, "Nuts", "a", 1, 0, None),
        (1, 2020, "Sugar", "a", 0, 4, 0),
    ]


@case
def land_use_intensity():
    areas = make_crosstab_cells(
        1, [BEEF_MODIFIED, BEEF_NATURAL, "Hay", "Rice", "All"], ("All", 1, 3, 2, 0, 6)
    )
    revenue = make_money_cells(
        2, "revenue", "ab", (BEEF_MODIFIED, 30, 9), ("Rice", 1, 9), ("Hay", 9, 9)
    )
    cost = make_money_cells(
        3, "cost", "ab", (BEEF_NATURAL, 10, 9), ("Hay", 4, 9), ("Total", 9, 9)
    )
    emissions = (
        make_emission_cells(4, AGRICULTURE, ["a", "SUM"], (BEEF_NATURAL, 10, 10)) * 2
    )
    emissions += make_emission_cells(5, MANAGEMENT, "a", (BEEF_NATURAL, -2))
    emissions += make_emission_cells(6, TRANSITION_PENALTY, "a", ("Hay", 7))
    return {
        "crosstab_cells": areas,
        "money_cells": revenue * 2 + cost,
        "ghg_cells": emissions,
    }, [
        (1, 2020, "Beef", 4, 5, 2),
        (1, 2020, "Hay", 2, -2, None),
    ]


@case
def scenario_vs_baseline():
    runs = [
        {"run_id": run, "baseline_run_id": baseline_id}
        for run, baseline_id in [(1, 9), (2, 2), (3, None)]
    ]
    scenario = make_stated_total(1, AGRICULTURE, 7) * 2 + make_stated_total(
        2, MANAGEMENT, -1
    )
    scenario += make_stated_total(3, MANAGEMENT, 1, year=2030)
    baseline = make_stated_total(4, AGRICULTURE, 10, run=9) + make_stated_total(
        5, "GHG_x", 2, run=9
    )
    excluded = make_stated_total(
        6, AGRICULTURE, 1, run=9, year=2040
    ) + make_stated_total(7, AGRICULTURE, 1, run=2)
    return {"scenario_runs": runs, "ghg_cells": scenario + baseline + excluded}, [
        (1, 2020, AGRICULTURE, 9, 7, 10, -3),
        (1, 2020, MANAGEMENT, 9, -1, 0, -1),
        (1, 2020, "GHG_x", 9, 0, 2, -2),
    ]


@case
def implied_prices():
    def make_revenue_cells(year, milk, hay):
        rows = (
            ("Dairy - natural land", milk, 0, 9),
            ("Hay", 0, hay, 9),
            ("Total", 9, 9, 9),
        )
        return make_money_cells(
            year, "revenue", ["Milk", "Revenue", "Total"], *rows, year=year
        )

    first = make_feed_rows(
        1, ("dairy milk", None, 100), ("hay", None, 10), ("nuts", 5, 0)
    )
    later = make_feed_rows(
        2, ("dairy milk", None, 100), ("DAIRY", None, 50), ("hay", None, 10), year=2030
    )
    revenue = make_revenue_cells(2020, 200, 0) + make_revenue_cells(2030, 300, 50)
    return {"quantity_rows": first + later, "money_cells": revenue}, [
        (1, 2010, "Nuts", None, None),
        (1, 2020, "Dairy milk", 2, 100),
        (1, 2030, "Dairy milk", 3, 150),
        (1, 2030, "Dairy", 6, 100),
        (1, 2020, "Hay", None, None),
        (1, 2030, "Hay", 5, 100),
    ]


@case
def stream_year_ready():
    base = make_year_paths(2010, [*BASE_YEAR_INPUTS, "water again", LMMAP])
    later = make_year_paths(
        2011, [*BASE_YEAR_INPUTS, *LATER_INPUTS[1:], "GHG_emissions", "GHG_x"]
    )
    return {"run_files": files(*base, *later, "out_2012/notes")}, [
        (1, 2010, 7, at_minute(6)),
        (1, 2011, 10, None),
    ]


@case
def stream_ghg_net():
    duplicate_totals = make_emission_cells(
        1, AGRICULTURE, ["a", "SUM"], ("Hay", 9e6, 9e6), *[("SUM", 9e6, 2e6)] * 2
    )
    emissions = (
        duplicate_totals * 3
        + make_stated_total(2, "GHG_x", -1, minute=7)
        + make_stated_total(3, MANAGEMENT, None, year=2030)
    )
    return {
        "ghg_cells": emissions
        + make_emission_cells(4, MANAGEMENT, "a", ("SUM", 1), minute=9)
    }, [
        (1, 2020, 3, 2, at_minute(7)),
        (1, 2030, 0, 1, at_minute(0)),
    ]


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected cases in a thread pool, since a single case leaves most cores idle."""

    def run_case(name, input_dir):
        return collect_sorted_rows(
            QUERIES[name](spark, write_tables(input_dir, **CASES[name][0]))
        )

    selected = [test for test in request.session.items if test.module is request.module]
    names = [test.callspec.params["name"] for test in selected]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
