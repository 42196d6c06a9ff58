"""Builders that turn small synthetic source files into feed rows for hand-computed test cases."""

from itertools import count

from landledger.vocabulary import SECTOR_FILES
from tests.helpers import at_minute

BEEF_MODIFIED = "Beef - modified land"
BEEF_NATURAL = "Beef - natural land"


def make_cells(file_id, source_fields, headers, rows, run=1, year=2020, minute=0):
    """Unpivot a matrix into cell records. Each input row is a label, then one value per header."""
    return [
        (
            file_id,
            row_no,
            col_no,
            run,
            year,
            at_minute(minute),
            *source_fields,
            label,
            *header,
            value,
        )
        for row_no, (label, *values) in enumerate(rows, start=1)
        for col_no, header, value in zip(count(1), headers, values)
    ]


def make_crosstab_cells(
    file_id, columns, *rows, name="crosstab-lumap", year_type="single_year", **kwargs
):
    return make_cells(
        file_id, (name, year_type), [(label,) for label in columns], rows, **kwargs
    )


def make_money_cells(file_id, kind, types, *rows, **kwargs):
    return make_cells(
        file_id, (kind,), [("dry", name) for name in types], rows, **kwargs
    )


def make_emission_cells(file_id, sector, codes, *rows, **kwargs):
    headers = [("SUM" if code == "SUM" else "Farm", "dry", code) for code in codes]
    return make_cells(
        file_id, (SECTOR_FILES.get(sector, sector),), headers, rows, **kwargs
    )


def make_stated_total(file_id, sector, megatonnes, **kwargs):
    tonnes = None if megatonnes is None else megatonnes * 1e6
    return make_emission_cells(file_id, sector, ["SUM"], ("SUM", tonnes), **kwargs)


def make_feed_rows(file_id, *rows, run=1, year=2020, minute=0):
    return [
        (file_id, n, run, year, at_minute(minute), *row)
        for n, row in enumerate(rows, start=1)
    ]
