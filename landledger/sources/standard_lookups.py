"""Default lookup data for the scenario model's land uses and emission sources.

Report jobs fall back to these defaults when a lookup table is missing from the data folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.sources.schemas import SCHEMAS
from landledger.sources.tables import Lookups, Tables
from landledger.vocabulary import CROP, LIVESTOCK, PLANTINGS, UNALLOCATED

# The model's land use labels, by group.
CROP_USES = (
    "Apples",
    "Citrus",
    "Cotton",
    "Grapes",
    "Hay",
    "Nuts",
    "Other non-cereal crops",
    "Pears",
    "Plantation fruit",
    "Rice",
    "Stone fruit",
    "Sugar",
    "Summer cereals",
    "Summer legumes",
    "Summer oilseeds",
    "Tropical stone fruit",
    "Vegetables",
    "Winter cereals",
    "Winter legumes",
    "Winter oilseeds",
)
LIVESTOCK_USES = (
    "Beef - modified land",
    "Beef - natural land",
    "Dairy - modified land",
    "Dairy - natural land",
    "Sheep - modified land",
    "Sheep - natural land",
)
UNALLOCATED_USES = ("Unallocated - modified land", "Unallocated - natural land")
PLANTING_USES = ("Environmental Plantings",)

# Maps the model's emission source and management practice codes to report display names.
SOURCE_NAMES = {
    "TCO2E_CHEM_APPL": "Chemical Application",
    "TCO2E_CROP_MGT": "Crop Management",
    "TCO2E_CULTIV": "Cultivation",
    "TCO2E_FERT_PROD": "Fertiliser production",
    "TCO2E_HARVEST": "Harvesting",
    "TCO2E_IRRIG": "Irrigation",
    "TCO2E_PEST_PROD": "Pesticide production",
    "TCO2E_SOWING": "Sowing",
    "TCO2E_ELEC": "Electricity Use livestock",
    "TCO2E_FODDER": "Fodder production",
    "TCO2E_FUEL": "Fuel Use livestock",
    "TCO2E_IND_LEACH_RUNOFF": "Agricultural soils: Indirect leaching and runoff",
    "TCO2E_MANURE_MGT": "Livestock Manure Management (biogenic)",
    "TCO2E_SEED": "Pasture Seed production",
    "TCO2E_SOIL": "Agricultural soils: Direct Soil Emissions (biogenic)",
    "TCO2E_DUNG_URINE": "Agricultural soils: Animal production, dung and urine",
    "TCO2E_ENTERIC": "Livestock Enteric Fermentation (biogenic)",
    "TCO2E_Asparagopsis taxiformis": "Asparagopsis taxiformis",
    "TCO2E_Precision Agriculture": "Precision Agriculture",
    "TCO2E_Ecological Grazing": "Ecological Grazing",
}

# Gas weights for sources that are not pure CO2. Each management practice is treated as its own gas.
GAS_SHARES = (
    ("Agricultural soils: Animal production, dung and urine", "CH4", 0.5),
    ("Agricultural soils: Animal production, dung and urine", "CO2", 0.5),
    ("Livestock Enteric Fermentation (biogenic)", "CH4", 1.0),
    ("Agricultural soils: Direct Soil Emissions (biogenic)", "N2O", 1.0),
    ("Asparagopsis taxiformis", "Asparagopsis taxiformis", 1.0),
    ("Precision Agriculture", "Precision Agriculture", 1.0),
    ("Ecological Grazing", "Ecological Grazing", 1.0),
)

STANDARD_ROWS = {
    "land_uses": [
        *[(use, CROP, use, CROP) for use in CROP_USES],
        *[(use, LIVESTOCK, *use.split(" - ")) for use in LIVESTOCK_USES],
        *[(use, UNALLOCATED, use, use.split(" - ")[1]) for use in UNALLOCATED_USES],
        *[(use, PLANTINGS, use, PLANTINGS) for use in PLANTING_USES],
    ],
    "ghg_sources": list(SOURCE_NAMES.items()),
    "gas_weights": list(GAS_SHARES),
}


def load_lookups(reader: Tables) -> Lookups:
    """Load each lookup table from the data folder, falling back to its default if missing."""

    def load(name: str) -> DataFrame:
        if reader.has(name):
            return reader.lookup(name)
        return F.broadcast(
            reader.spark.createDataFrame(STANDARD_ROWS[name], SCHEMAS[name])
        )

    return Lookups(**{name: load(name) for name in STANDARD_ROWS})
