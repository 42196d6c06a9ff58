"""Directory contents of a small synthetic run whose reports can be verified by hand."""

TIMESTAMP_SUFFIX = "_2024_01_31__10_00_00"

REVENUE_CSV = """\
,dry,dry,dry,irr,Total
,Live Exports,Milk,Revenue,Revenue,
land use,,,,,
Apples,0,0,100e9,300e9,400e9
Other non-cereal crops,0,0,50e9,0,50e9
Dairy - modified land,10e9,200e9,0,0,210e9
Dairy - natural land,5e9,80e9,0,0,85e9
Total,15e9,280e9,150e9,300e9,745e9
"""

COST_CSV = """\
,dry,Total
,Labour,
Apples,40e9,40e9
Other non-cereal crops,0,0
Dairy - natural land,60e9,60e9
Total,100e9,100e9
"""


def make_agriculture_csv(soil_mt: int) -> str:
    """Build an agricultural emissions CSV.

    The unallocated row counts towards the stated total, but not the detail.
    """
    return f"""\
,Farm,Farm,Farm,SUM
,dry,dry,irr,SUM
,TCO2E_DUNG_URINE,TCO2E_SOIL,TCO2E_IRRIG,SUM
Apples,0,{soil_mt}e6,8e6,{soil_mt + 8}e6
Beef - natural land,100e6,0,0,100e6
Unallocated - natural land,0,2e6,0,2e6
SUM,100e6,{soil_mt + 2}e6,8e6,{soil_mt + 110}e6
"""


def make_single_source_csv(land_use: str, code: str, mt: int) -> str:
    return f",Farm,SUM\n,dry,SUM\n,{code},SUM\n{land_use},{mt}e6,{mt}e6\nSUM,{mt}e6,{mt}e6\n"


FILES = {
    "logs/solver.log": "solved",
    "out_2010/lumap.tiff": b"\xff\xfe\x00",
    f"out_2010/GHG_emissions_separate_agricultural_landuse{TIMESTAMP_SUFFIX}.csv": make_agriculture_csv(
        20
    ),
    f"out_2011/GHG_emissions_separate_agricultural_landuse{TIMESTAMP_SUFFIX}.csv": make_agriculture_csv(
        10
    ),
    "out_2011/GHG_emissions_separate_agricultural_management.csv": make_single_source_csv(
        "Apples", "TCO2E_Precision Agriculture", -3
    ),
    "out_2011/GHG_emissions_separate_no_ag_reduction.csv": make_single_source_csv(
        "Environmental Plantings", "TCO2E_TREES", -7
    ),
    f"out_2011/revenue{TIMESTAMP_SUFFIX}.csv": REVENUE_CSV,
    f"out_2011/cost{TIMESTAMP_SUFFIX}.csv": COST_CSV,
    "out_2011/quantity_comparison.csv": (
        '\ufeff"Prod_targ_year (tonnes, KL)",Commodity,"Prod_base_year (tonnes, KL)"\r\n'
        "2500,SHEEP MEAT,2000\r\n2000,apples,\r\n4000,Apples,\r\n"
    ),
    "out_2011/crosstab-lmmap.csv": ",0,1,Total\n0,90,10,100\n1,5,15,20\nTotal,95,25,120\n",
    "out_2011/crosstab-lumap.csv": (
        ",Beef - modified land,Beef - natural land,Moon,All\n"
        "Beef - modified land,60,0,1,61\nBeef - natural land,9,50,0,59\nAll,69,50,1,120\n"
    ),
    "out_2011/switches-amstat-grazing.csv": (
        ",Area prior [ km2 ],Area after [ km2 ]\nBeef - natural land (Ecological Grazing),1,4\n"
        "no brackets,9,9\nTotal,10,13\n"
    ),
    "out_2011/switches-amstat-precision.csv": (
        ",Area prior [ km2 ],Area after [ km2 ]\nApples (Precision Agriculture),2,3\n"
    ),
    "out_2011/water_2011.csv": (
        ",REGION_NAME,TOT_WATER_REQ_ML,WATER_USE_LIMIT_ML,ABS_DIFF_ML,PROPORTION_%\n"
        '0,"North, Upper","1,234.50","1,000",-234.5,123.45\n1,South,5,10,5,50\n2,South,5,10,5,50\n'
    ),
    "begin_end_compare/out_2011/crosstab-lumap.csv": (
        ",Hay,Rice,Total [km2]\nHay,1500,500,2000\nRice,0,0,0\nTotal,1500,500,2000\n"
    ),
}


def make_example_files(run_name: str) -> dict[str, str | bytes]:
    return {f"{run_name}/{path}": content for path, content in FILES.items()}
