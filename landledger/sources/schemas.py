"""Explicit schemas for all input tables, to avoid an inference scan and catch schema drift."""

_COMMON_FIELDS = "run_id bigint, model_year int, written_at timestamp"
_LINE_FIELDS = f"file_id bigint, row_no int, {_COMMON_FIELDS}"
_CELL_FIELDS = f"file_id bigint, row_no int, col_no int, {_COMMON_FIELDS}"

SCHEMAS = {
    "scenario_runs": (
        "run_id bigint, baseline_run_id bigint, study string, started_at timestamp,"
        " limit_mode string, objective string, resolution int, carbon_price double,"
        " ghg_target_mt double, notes string"
    ),
    "run_files": (
        "file_id bigint, run_id bigint, file_path string, written_at timestamp,"
        " size_bytes bigint, file_text string"
    ),
    "site_files": (
        "file_id bigint, site_id bigint, file_path string, page_keyword string, file_text string"
    ),
    "page_templates": "template_id bigint, file_path string, page_keyword string, file_text string",
    "quantity_rows": f"{_LINE_FIELDS}, commodity string, prod_base double, prod_target double",
    "switch_rows": (
        f"{_LINE_FIELDS}, base_name string, row_label string, area_prior double, area_after double"
    ),
    "water_rows": (
        f"{_LINE_FIELDS}, region_name string, required_ml string, limit_ml string, abs_diff_ml string,"
        " share_pct double"
    ),
    "money_cells": (
        f"{_CELL_FIELDS}, money_kind string, row_label string, irrigation string, money_type string,"
        " amount double"
    ),
    "crosstab_cells": (
        f"{_CELL_FIELDS}, base_name string, year_type string, row_label string, col_label string,"
        " area_km2 double"
    ),
    "ghg_cells": (
        f"{_CELL_FIELDS}, base_name string, row_label string, col_group string, irrigation string,"
        " source_code string, tonnes double"
    ),
    "land_uses": "land_use string, land_group string, report_label string, land_category string",
    "ghg_sources": "source_code string, source_name string",
    "gas_weights": "source_name string, gas string, weight double",
}

# Tables containing rows or cells from files that were parsed upstream.
FEEDS = (
    "quantity_rows",
    "switch_rows",
    "water_rows",
    "money_cells",
    "crosstab_cells",
    "ghg_cells",
)

# Measure columns in which NaN and infinity are treated as missing values.
MEASURES = {
    "scenario_runs": ("carbon_price", "ghg_target_mt"),
    "quantity_rows": ("prod_base", "prod_target"),
    "switch_rows": ("area_prior", "area_after"),
    "water_rows": ("share_pct",),
    "money_cells": ("amount",),
    "crosstab_cells": ("area_km2",),
    "ghg_cells": ("tonnes",),
}
