"""Names, labels and units that the scenario model uses in its outputs."""

BASE_YEAR = 2010
HORIZON_YEAR = 2050

RUN_YEAR_KEY = ("run_id", "model_year")

THOUSAND = 1e3
MILLION = 1e6
BILLION = 1e9

# Values of land_uses.land_group.
CROP = "Crop"
LIVESTOCK = "Livestock"
UNALLOCATED = "Unallocated"
PLANTINGS = "Non-Agricultural Landuse"

MONEY_KINDS = ("revenue", "cost")

# Emission sectors and the base name of each sector's file.
AGRICULTURE = "Agricultural Landuse"
MANAGEMENT = "Agricultural Management"
NON_AGRICULTURE = "Non-Agricultural Landuse"
TRANSITION_PENALTY = "Transition Penalty"
SECTOR_FILES = {
    AGRICULTURE: "GHG_emissions_separate_agricultural_landuse",
    MANAGEMENT: "GHG_emissions_separate_agricultural_management",
    NON_AGRICULTURE: "GHG_emissions_separate_no_ag_reduction",
    TRANSITION_PENALTY: "GHG_emissions_separate_transition_penalty",
}
DEFAULT_GAS = "CO2"

# Base names of the yearly land use and irrigation crosstabs.
LAND_USE_CROSSTAB = "crosstab-lumap"
IRRIGATION_CROSSTAB = "crosstab-lmmap"
IRRIGATION_NAMES = {"0": "Dry", "1": "Irrigated"}

# A file describes one model year, or compares the first year of a run with the last.
SINGLE_YEAR = "single_year"
BEGIN_END_YEAR = "begin_end_year"

# Labels of the rows and columns that hold totals.
TOTAL = "Total"
CROSSTAB_TOTALS = (TOTAL, "All")
TRANSITION_TOTAL = "Total [km2]"
EMISSION_TOTAL = "SUM"

WATER_LIMIT_PCT = 100.0
