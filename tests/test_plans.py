"""Test the consistency and persisted output of fact tables and reports built from the feeds."""

import pytest
from pyspark.sql import functions as F
from landledger.operators.aggregates import DuplicateKeyError
from landledger.plans import area, emission_detail, management, money, production, water
from landledger.queries import QUERIES
from landledger.sources.catalog import catalog_select
from landledger.storage.editions import read_published
from landledger.vocabulary import MANAGEMENT, RUN_YEAR_KEY
from tests.helpers import assert_same_rows, at_minute, collect_sorted_rows, write_tables

NOON = at_minute(720)


def make_money_file(file_id, run_id, kind, amount):
    """Build the cells of a matrix with a single amount for apples and its marginal totals."""
    return [
        (
            file_id,
            row,
            col,
            run_id,
            2020,
            NOON,
            kind,
            "Apples",
            "dry",
            "Revenue",
            amount,
        )
        for row in (1, 2)
        for col in (1, 2)
    ]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("ghg_by_land_class", "ghg_by_irrigation"),
        ("ghg_by_land_class", "ghg_by_gas"),
        ("abatement_by_management", "abatement_by_irrigation"),
        ("area_by_management", "managed_area_by_land_use"),
    ],
)
def test_breakdowns_of_one_fact_have_the_same_yearly_totals(
    spark, sample_dir, one, other
):
    def collect_yearly_totals(query_name):
        report_df = QUERIES[query_name](spark, sample_dir).fillna(0.0)
        row_total = sum(
            F.col(column) for column, dtype in report_df.dtypes if dtype == "double"
        )
        return report_df.groupBy(*RUN_YEAR_KEY).agg(F.sum(row_total)).collect()

    assert_same_rows(collect_yearly_totals(one), collect_yearly_totals(other))


def test_reloading_a_run_overwrites_only_its_own_rows(spark, tmp_path):
    def load(dir_name, *records):
        rows = [
            (run, i, run, 2020, NOON, label, None, 1.0)
            for i, (run, label) in enumerate(records)
        ]
        data_dir = write_tables(tmp_path / dir_name, quantity_rows=rows)
        fact_df = production.fact_quantity(spark, data_dir, str(tmp_path / "fact"))
        return collect_sorted_rows(
            fact_df.where("side = 'after'"), "run_id", "commodity"
        )

    load("first", (1, "hay"), (1, "rice"), (2, "nuts"))
    assert load("second", (1, "sugar")) == [(1, "Sugar"), (2, "Nuts")]


def test_loading_one_money_kind_preserves_the_other(spark, tmp_path):
    def load(dir_name, cells, kind=None):
        data_dir = write_tables(tmp_path / dir_name, money_cells=cells)
        fact_df = money.fact_money(spark, data_dir, str(tmp_path / "fact"), kind)
        return collect_sorted_rows(fact_df, "money_kind", "amount")

    load(
        "both",
        make_money_file(1, 1, "revenue", 9.0) + make_money_file(2, 1, "cost", 4.0),
    )
    assert load("cost", make_money_file(3, 1, "cost", 5.0), "cost") == [
        ("cost", 5.0),
        ("revenue", 9.0),
    ]
    assert load("zeros", make_money_file(4, 1, "cost", 0.0)) == []


def test_livestock_is_aggregated_per_column_using_first_row_headers(spark, tmp_path):
    cells = [
        (1, 1, 1, 1, 2020, NOON, "cost", "Beef - natural land", None, "Feed", 0.0),
        (1, 2, 1, 1, 2020, NOON, "cost", "Beef - modified land", "dry", "Fuel", 2e9),
        (1, 3, 1, 1, 2020, NOON, "cost", "Beef - modified land", "irr", "Feed", 4e9),
        (1, 4, 1, 1, 2020, NOON, "cost", "Beef", "dry", "Feed", None),
        (1, 5, 2, 1, 2020, NOON, "cost", "Total", "Total", None, 6e9),
    ]
    data_dir = write_tables(tmp_path, money_cells=cells)
    fact_df = money.fact_money(spark, data_dir)
    assert collect_sorted_rows(
        fact_df, "row_no", "irrigation", "source_type", "amount"
    ) == [
        (1, None, "Beef Feed", 6e9),
        (4, "dry", "Beef Feed", None),
    ]
    by_header_df = money.cost_breakdowns(spark, data_dir).where(
        "dimension IN ('irrigation', 'type')"
    )
    assert collect_sorted_rows(by_header_df, "member", "billions") == [
        ("Feed", 6.0),
        ("dry", 0.0),
    ]


def test_fact_ghg_filters_by_sector(spark, sample_dir):
    fact_df = emission_detail.fact_ghg(spark, sample_dir, sector=MANAGEMENT)
    assert set(collect_sorted_rows(fact_df, "sector")) == {(MANAGEMENT,)}


@pytest.mark.parametrize(
    ("name", "choice"),
    [("fact_money", "kind"), ("fact_ghg", "sector"), ("catalog_select", "year_type")],
)
def test_unknown_option_value_raises_value_error(spark, sample_dir, name, choice):
    with pytest.raises(ValueError, match="Unknown.*'other'"):
        QUERIES[name](spark, sample_dir, **{choice: "other"})


def test_files_are_selected_by_an_unanchored_pattern(spark, dirty_dir):
    files_df = catalog_select(spark, dirty_dir, ["cross_table"], base_name="amstat")
    assert {
        name.split(".")[0] for (name,) in collect_sorted_rows(files_df, "base_name")
    } == {
        "switches-amstat-a",
        "switches_amstat",
    }


def test_margin_hook_applies_a_custom_transform(spark, sample_dir):
    def count_labels(margins_df):
        return margins_df.groupBy("file_id", "side").count()

    default_df = area.margin_transform_hook(spark, sample_dir)
    expected_df = default_df.groupBy("file_id", "side").sum("n_labels")
    assert collect_sorted_rows(
        area.margin_transform_hook(spark, sample_dir, count_labels)
    ) == collect_sorted_rows(expected_df)


def test_conflicting_areas_are_quarantined(spark, dirty_dir, tmp_path):
    report_df = area.area_by_land_use(spark, dirty_dir, str(tmp_path))
    conflicts = collect_sorted_rows(report_df.where("n_margins > 1").drop("area_km2"))
    assert (
        conflicts
        and collect_sorted_rows(read_published(spark, str(tmp_path))) == conflicts
    )


def test_unmatched_switch_labels_are_quarantined_but_totals_are_not(
    spark, dirty_dir, tmp_path
):
    management.fact_area_management(spark, dirty_dir, str(tmp_path))
    labels = collect_sorted_rows(
        read_published(spark, f"{tmp_path}/quarantine"), "row_label"
    )
    assert set(labels) == {(None,), ("Apples",), ("A(b)",)}


def test_water_conflicts_and_unparseable_volumes_are_rejected(spark, tmp_path):
    region_volumes = [
        ("North", "1"),
        ("North", "1"),
        ("South", "n/a"),
        ("West", "1,000"),
    ]
    rows = [
        (1, row_no, 1, 2020, NOON, region, volume, "2", "1", 50.0)
        for row_no, (region, volume) in enumerate(region_volumes)
    ]
    data_dir = write_tables(tmp_path / "input", water_rows=rows + rows)

    volumes_df = water.water_volume(spark, data_dir, str(tmp_path / "rejects"))
    assert collect_sorted_rows(volumes_df, "region_name", "required_ml") == [
        ("North", None),
        ("South", None),
        ("West", 1000.0),
    ]
    rejects_df = read_published(spark, str(tmp_path / "rejects"))
    reasons_df = rejects_df.select("row_no", "conflict", "unread_volumes.required_ml")
    assert collect_sorted_rows(reasons_df) == [
        (0, True, None),
        (1, True, None),
        (2, False, "n/a"),
    ]
    with pytest.raises(DuplicateKeyError, match="region_name='North'"):
        water.pivot_strict_conflicts(spark, data_dir, strict=True)
