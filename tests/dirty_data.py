"""Generators for small random tables with the data quality issues that the input formats allow.

All data is synthetic, and much of it is deliberately corrupted. Numbers are multiples of 0.25,
so floating-point sums are exact in any order.
"""

import math
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import count, product
from random import Random

from landledger.sources.families import FAMILIES
from landledger.vocabulary import BASE_YEAR, SECTOR_FILES
from tests.helpers import at_minute

LATE_START_RUNS = (1, 3, 4, 6, 7, 8, 10)
RUNS = (-5, 0, 2, *LATE_START_RUNS, 2**40)
YEARS = (2005, 2010, 2011, 2020, 2050)
LAND_USE_LABELS = (
    "Apples",
    "Other non-cereal crops",
    "Environmental Plantings",
    "Unallocated - natural land",
    "Beef - modified land",
    "Beef - natural land",
    "Dairy - modified land",
    "Dairy - natural land",
)
UNKNOWN_LAND_USES = ("Beef", "apples", "Apples ", 'Trial "B", wet', "Épeautre", "😀 ｚ")
DIRTY_LABELS = (None, "", *UNKNOWN_LAND_USES, "Total", "All", "SUM")
DIRTY_SWITCH_LABELS = (
    None,
    "Total",
    "Apples",
    "A (b) (c)",
    "A (b) tail",
    " ()",
    "A(b)",
)
SOURCE_CODES = (
    "TCO2E_SOIL",
    "TCO2E_DUNG_URINE",
    "TCO2E_IRRIG",
    "TCO2E_Ecological Grazing",
)
DIRTY_SOURCE_CODES = (None, "", "tco2e_soil ", "Irrigation", "SUM")
REGIONS = ("North", "South, Lower", "north", "North ", "Île", "", None)
DIRTY_NUMBERS = (0.0, -0.0, 0.0, None, math.nan, math.inf, -math.inf, -1.0, 1.0)
DIRTY_NUMERIC_STRINGS = (
    "",
    "nan",
    "#REF!",
    "1e2",
    " 7 ",
    "+.5",
    "5.",
    "1e999",
    "0x10",
    "1d",
    "-0",
    "\t3",
)

# These weights deliberately do not sum to 1.
GAS_WEIGHTS = [
    ("Irrigation", "CH4", 0.25),
    ("Irrigation", "CO2", 0.5),
    ("SUM", "N2O", 2.0),
]

# File names for each layout, including near misses that do not match their family's pattern.
GHG_NAMES = (*SECTOR_FILES.values(), "GHG_emissions_separate_off_farm")
FILE_NAMES = {
    "quantity": ["quantity_comparison"],
    "revenue": ["revenue"],
    "cost": ["cost_by use"],
    "lumap": ["crosstab-lumap"],
    "lmmap": ["crosstab-lmmap"],
    "transition": ["crosstab-lumap", "a-crosstab-lumap_coarse"],
    "switches": ["switches-amstat-a", "switches_amstat", "switches-lumap"],
    "ghg": [*GHG_NAMES, "GHG_emissions"],
    "water": ["water", "water_2030", ".water", "Water"],
}

STALE_DATA = '<div id="data_csv"><pre id="old_csv">1</pre></div>'
PAGES = (
    '<body><div class="content"><div>a</div></div></body>',
    f"<body>{STALE_DATA}<div id=main class='content'>é\r\n</div>{STALE_DATA}</body>",
    '<body><div class="content wide"></div></body>',
    None,
    "",
)
KEYWORDS = ("area", "water", "GHG", "", "a.e")
DATA_FILE_NAMES = (
    "area_1.csv",
    "area.water.csv",
    "GHG_html.csv",
    "water/x.csv",
    "ghg.csv",
    'a"<GHG>.json',
    ".csv",
    "areas",
)
PAGE_TEMPLATES = [
    (
        10,
        "pages/land é.html",
        "area",
        '<div class="content"></div><div class="content"></div>',
    ),
    (
        9,
        "pages/all.html",
        "_",
        "<div id='data_csv'>old</div><div id=a class='content'></div>",
    ),
    (3, "pages/gases.html", "ghg", '<div class="content"></div>'),
    (4, "pages/print.html", "water", '<div class="content wide"></div>'),
    (5, "pages/draft.html", "water", None),
    (6, "data/notes.csv", None, "year,a\n2020,1\n"),
    (7, "logo.png", None, None),
]


def make_tables(seed: int) -> dict[str, list]:
    """Generate the rows of each input table, keyed by table name."""
    gen = RandomDataGenerator(seed)
    return {
        "scenario_runs": list(scenario_runs(gen)),
        "run_files": list(run_files(gen)),
        "site_files": list(site_files(gen)),
        "quantity_rows": gen.delivery(quantity_rows(gen)),
        "switch_rows": gen.delivery(switch_rows(gen)),
        "water_rows": gen.delivery(water_rows(gen)),
        "money_cells": gen.delivery(money_cells(gen)),
        "crosstab_cells": gen.delivery(crosstab_cells(gen)),
        "ghg_cells": gen.delivery(ghg_cells(gen)),
        "gas_weights": GAS_WEIGHTS,
        "page_templates": PAGE_TEMPLATES,
    }


class RandomDataGenerator:
    """Generates mostly valid random values, mixed with edge cases and invalid ones."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.file_ids = iter(self.random.sample(range(-500, 10_000), 10_000))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(
        self, values: Sequence, edge_cases: Sequence = (), edge_case_rate: float = 0.2
    ):
        return self.random.choice(
            edge_cases if edge_cases and self.chance(edge_case_rate) else values
        )

    def positions(self, max_count: int) -> range:
        return range(1, self.pick([max_count], range(1, max_count), 0.5) + 1)

    def time(self) -> datetime:
        return at_minute(
            self.pick((0, 30, 60, 90.5, 121, 200, 229), (260_640, 300_000), 0.01)
        )

    def number(self) -> float | None:
        valid_values = (
            self.random.randint(-40, 8000) / 4,
            self.random.randint(0, 6) / 2,
        )
        return self.pick(valid_values, DIRTY_NUMBERS, 0.3)

    def dollars(self) -> float | None:
        """Return an amount large enough to be visible in reports denominated in billions."""
        millions = self.number()
        return None if millions is None else millions * 1e6

    def number_text(self) -> str:
        return self.pick([str(self.number())], (*DIRTY_NUMERIC_STRINGS, "1,000"))

    def volume(self) -> str | None:
        megalitres = self.random.randint(0, 20_000) / 4
        return self.pick(
            [f"{megalitres:,.2f}"], (None, "0", "-4", *DIRTY_NUMERIC_STRINGS)
        )

    def label(self) -> str | None:
        return self.pick(LAND_USE_LABELS, DIRTY_LABELS)

    def labels(self, max_count: int) -> list[str | None]:
        return [self.label() for _ in self.positions(max_count)]

    def region(self) -> str | None:
        return self.pick(REGIONS)

    def switch_label(self) -> str | None:
        label = f"{self.label()} ({self.pick(('Grazing', 'Precision'))})"
        return self.pick([label], DIRTY_SWITCH_LABELS)

    def crosstab_labels(self, name: str) -> list[str | None]:
        valid_labels = ("0", "1") if "lmmap" in name else LAND_USE_LABELS[:6]
        labels = [
            self.pick(valid_labels, (*DIRTY_LABELS, "Dry", "Total [km2]"))
            for _ in self.positions(6)
        ]
        return [
            *labels[1:],
            self.pick(("Total", "All", "Total [km2]", "Total [km2]"), valid_labels),
        ]

    def money_headers(self) -> list[tuple]:
        return [
            (
                self.pick(("dry", "irr"), [None]),
                self.pick(("Revenue", "Milk"), (None, "Revenue Revenue")),
            )
            for _ in self.positions(4)
        ]

    def ghg_headers(self) -> list[tuple]:
        headers = [
            (
                self.pick(["Farm"], (None, "SUM")),
                self.pick(("dry", "irr"), (None, "Dry")),
                self.pick(SOURCE_CODES, DIRTY_SOURCE_CODES),
            )
            for _ in self.positions(4)
        ]
        return [*headers, ("SUM", "SUM", "SUM")]

    def files(self, *kinds) -> Iterator[tuple]:
        """Yield (file ID, common values, kind) for up to three files per run, year and kind."""
        for run_id, year, kind in product(RUNS, YEARS, kinds or [None]):
            if run_id in LATE_START_RUNS and year <= BASE_YEAR:
                continue
            for _ in range(self.pick([1], (0, 2, 3), 0.3)):
                yield next(self.file_ids), (run_id, year, self.time()), kind

    def delivery(self, rows: Iterator[tuple]) -> list[tuple]:
        """Simulate unreliable delivery by randomly dropping, duplicating and shuffling rows."""
        delivered_rows = [row for row in rows for _ in range(self.pick([1], (0, 2, 3)))]
        self.random.shuffle(delivered_rows)
        return delivered_rows


def scenario_runs(gen: RandomDataGenerator) -> Iterator[tuple]:
    """Yield every run with data except the last, plus runs with no data and chained baselines."""
    for run_id in (*RUNS[:-1], *range(20, 60)):
        yield (
            run_id,
            gen.pick(
                RUNS if run_id in RUNS else [run_id - 1],
                (None, run_id, 999, run_id + 1, run_id + 2),
            ),
            gen.pick(("north", "north", "North"), (None, "")),
            gen.time(),
            gen.pick(("hard", "soft"), (None, "HARD")),
            gen.pick(("mincost", "Maxprofit"), [None]),
            gen.pick((1, 5), [None]),
            gen.number(),
            gen.number(),
            None,
        )


def quantity_rows(gen: RandomDataGenerator) -> Iterator[tuple]:
    for file_id, common_values, _ in gen.files():
        for row_no in gen.positions(6):
            yield file_id, row_no, *common_values, gen.label(), gen.number(), gen.number()


def switch_rows(gen: RandomDataGenerator) -> Iterator[tuple]:
    names = (
        "switches-amstat-a",
        "old-switches_amstat",
        "switches-lumap",
        "amstat-switches",
    )
    for file_id, common_values, name in gen.files(*names):
        for row_no in gen.positions(4):
            yield file_id, row_no, *common_values, name, gen.switch_label(), gen.number(), gen.number()


def water_rows(gen: RandomDataGenerator) -> Iterator[tuple]:
    for file_id, common_values, _ in gen.files():
        for row_no in gen.positions(6):
            share = gen.pick((50.0, 100.0, 100.25, 130.0), (None, math.nan, math.inf))
            volumes = [gen.volume() for _ in range(3)]
            yield file_id, row_no, *common_values, gen.region(), *volumes, share


def money_cells(gen: RandomDataGenerator) -> Iterator[tuple]:
    for file_id, common_values, kind in gen.files("revenue", "cost"):
        headers = gen.money_headers()
        for row_no, col_no, label, header in _enumerate_cells(gen.labels(8), headers):
            cell_header = gen.pick(
                [header], [(None, header[1]), (header[0], None)], 0.05
            )
            yield file_id, row_no, col_no, *common_values, kind, label, *cell_header, gen.dollars()


def crosstab_cells(gen: RandomDataGenerator) -> Iterator[tuple]:
    names = ("crosstab-lumap", "crosstab-lmmap", "crosstab-lumap_coarse")
    kinds = product(names, ("single_year", "begin_end_year"))
    for file_id, common_values, (name, year_type) in gen.files(*kinds):
        for row_no, col_no, *labels in _enumerate_cells(
            gen.crosstab_labels(name), gen.crosstab_labels(name)
        ):
            yield file_id, row_no, col_no, *common_values, name, year_type, *labels, gen.number()


def ghg_cells(gen: RandomDataGenerator) -> Iterator[tuple]:
    for file_id, common_values, name in gen.files(*GHG_NAMES):
        for row_no, col_no, label, header in _enumerate_cells(
            [*gen.labels(4), "SUM"], gen.ghg_headers()
        ):
            yield file_id, row_no, col_no, *common_values, name, label, *header, gen.number()


def run_files(gen: RandomDataGenerator) -> Iterator[tuple]:
    suffixes = count(10)
    for file_id, (run_id, year, written_at), family in gen.files(
        *FILE_NAMES, "ghg", "ghg"
    ):
        edge_case_dirs = (
            f"out_{year}/lucc_separate",
            f"about_{year}/out_1999",
            "out_x",
            "logs",
        )
        directory = gen.pick(
            [f"out_{year}", f"out_{year}/tile 1%"], edge_case_dirs, 0.1
        )
        if gen.chance(0.9 if family == "transition" else 0.05):
            directory = f"begin_end_compare/{directory}"
        extension = gen.pick([".csv"], ("", ".", ".v2.csv"))
        name = f"{gen.pick(FILE_NAMES[family])}_2025_{next(suffixes)}{extension}"
        text = _render_csv(gen, _make_grid(gen, family))
        yield file_id, run_id, f"{directory}/{name}", written_at, len(text or ""), text


def site_files(gen: RandomDataGenerator) -> Iterator[tuple]:
    for site_id in range(6):
        for page_no, keyword in enumerate(gen.random.choices(KEYWORDS, k=4)):
            path = gen.pick([f"pages/{page_no}.html"], [f"../{page_no}.csv"])
            yield next(gen.file_ids), site_id, path, keyword, gen.pick(PAGES)
        for name in gen.random.sample(DATA_FILE_NAMES, 5):
            invalid_years = ("total", "20100", None)
            lines = [
                [
                    gen.pick(["2010"], invalid_years),
                    gen.number_text(),
                    gen.number_text(),
                ]
                for _ in range(3)
            ]
            text = _render_csv(gen, [["year", gen.label(), "<a> & </pre>"], *lines])
            yield next(gen.file_ids), site_id, f"data/{name}", None, text


def _enumerate_cells(labels: Sequence, headers: Sequence) -> Iterator[tuple]:
    for (row_no, label), (col_no, header) in product(
        enumerate(labels, 1), enumerate(headers, 1)
    ):
        yield row_no, col_no, label, header


def _make_grid(gen: RandomDataGenerator, family: str) -> list[list]:
    """Generate a file's contents as one list of fields per line."""
    labels = gen.labels(5)
    if family in ("revenue", "cost"):
        headers = gen.money_headers()
    elif family == "ghg":
        headers = gen.ghg_headers()
        labels.append("SUM")
    elif family in ("lumap", "lmmap", "transition"):
        headers = [[label] for label in gen.crosstab_labels(family)]
        labels = gen.crosstab_labels(family)
    else:
        return _make_flat_grid(gen, family)
    lines = [
        [gen.pick([None, "level"]), *level] for level in zip(*headers, strict=True)
    ]
    lines += [["caption", *[None] * len(headers)]] * gen.pick((0, 1), [2])
    return lines + [[label, *(gen.number_text() for _ in headers)] for label in labels]


def _make_flat_grid(gen: RandomDataGenerator, family: str) -> list[list]:
    """Generate a grid with shuffled columns and an occasional extra, duplicate or missing one."""
    required_columns = list(FAMILIES[family].columns.values())
    headers = [*required_columns, *gen.pick([[]], (["extra"], required_columns[-1:]))]
    headers = gen.random.sample(headers, len(headers) - gen.chance(0.1))
    factories = {
        "Commodity": gen.label,
        "REGION_NAME": gen.region,
        None: gen.switch_label,
    }
    factories |= {header: gen.volume for header in headers if header.endswith("_ML")}
    if family == "switches":
        headers.insert(0, None)
    column_factories = [factories.get(header, gen.number_text) for header in headers]
    return [
        headers,
        *([factory() for factory in column_factories] for _ in gen.positions(4)),
    ]


def _render_csv(gen: RandomDataGenerator, grid: list[list]) -> str | None:
    """Render a grid as CSV with random quoting, line endings and BOM, occasionally corrupting it."""

    def format_field(value: str | None) -> str:
        value = value or ""
        needs_quotes = "," in value or '"' in value or gen.chance(0.1)
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    newline = gen.pick(["\n"], ("\r\n", "\n\n", "\r\n\r\n"))
    lines = [",".join(map(format_field, line)) for line in grid]
    text = gen.pick([""], ["\ufeff"]) + newline.join(lines) + gen.pick([newline], [""])
    corrupt_variants = (
        None,
        "",
        newline,
        lines[0],
        text[: len(text) // 2],
        f'{text}"',
        f"{text}{newline}x",
    )
    return gen.pick([text], corrupt_variants, 0.15)
