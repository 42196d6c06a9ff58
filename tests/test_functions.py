"""Tests for column expressions, using inputs on which they differ from similar Spark built-ins."""

import csv
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landledger.functions import csv_text, labels, markup, numbers, paths


@pytest.fixture(scope="module")
def evaluate(spark):
    def apply(function, values, data_type="string"):
        df = spark.range(1).select(
            F.explode(F.lit(list(values)).cast(f"array<{data_type}>"))
        )
        return [result for (result,) in df.select(function(F.col("col"))).collect()]

    return apply


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_results(function, expected, data_type="string"):
        assert (
            dict(zip(expected, evaluate(function, expected, data_type), strict=True))
            == expected
        )

    return assert_results


def test_parse_number_accepts_only_decimal_text(check):
    check(numbers.parse_number, {" 7 ": 7.0, "+.5": 0.5, "5.": 5.0, "-1E2": -100.0})
    invalid_inputs = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,000",
        "1\n",
        "\t1",
        "٣",
        None,
    ]
    check(numbers.parse_number, dict.fromkeys(invalid_inputs))


def test_parse_grouped_number_strips_thousands_separators(check):
    check(
        numbers.parse_grouped_number,
        {"1,234.50": 1234.5, "987": 987.0, "1.204,5.0": None},
    )


def test_nan_and_infinity_become_null(evaluate):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.finite, values, "double") == [1.5, None, None, None, None]


def test_format_whole_rounds_half_to_even_without_negative_zero(check):
    expected = {
        0.5: "0",
        1.5: "2",
        2.5: "2",
        -0.4: "0",
        -1234567.6: "-1,234,568",
        None: None,
    }
    check(numbers.format_whole, expected, "double")


def test_negate_avoids_negative_zero(evaluate):
    assert list(map(str, evaluate(numbers.negate, [0.0, 2.0], "double"))) == [
        "0.0",
        "-2.0",
    ]


def test_capitalize_uppercases_only_first_character(check):
    expected = {
        "BEEF MEAT": "Beef meat",
        "épeautre": "Épeautre",
        " hay": " hay",
        "": "",
        None: None,
    }
    check(labels.capitalize, expected)


def test_qualifier_is_last_parenthesized_group(check):
    check(
        lambda label: F.array(*labels.split_qualified(label)),
        {"A (b) (c)": ["A (b)", "c"]},
    )
    check(
        labels.is_qualified,
        {"A (b)": True, "A(b)": False, "x" * 200_000: False, None: False},
    )


def test_concat_deduplicates_equal_labels(check):
    check(
        lambda label: labels.concat_distinct_labels(F.lit("Crop"), label),
        {"Crop": "Crop", "x": "Crop - x"},
    )


def test_markup_is_escaped_once(check):
    check(
        markup.escape,
        {'<a b="&lt;">\r': "&lt;a b=&quot;&amp;lt;&quot;&gt;&#13;", None: ""},
    )


def test_file_names_split_into_base_name_and_extension(check):
    check(
        lambda path: F.array(paths.base_name(path), paths.extension(path)),
        {
            "out_2011/cost_2024_01_31__10_00_00.csv": ["cost", ".csv"],
            "out_2030/water_2030.csv": ["water_2030", ".csv"],
            "a.b/notes.v2.txt": ["notes.v2", ".txt"],
            "a.b/DONE": ["DONE", ""],
            "..hidden": ["..hidden", ""],
            ".hidden.": [".hidden", "."],
        },
    )


def test_year_and_tile_are_parsed_from_first_year_folder(check):
    check(paths.model_year, {"out_x/out_2011/out_2012/a": 2011, "out_201/a": None})
    check(paths.tile, {"out_2011/north/t1/a.csv": "north/t1", "x/out_2011/a.csv": ""})


def test_category_is_derived_from_path(check):
    check(
        paths.category,
        {
            "out_2011/non_ag_x.npy": "dvar",
            "out_2011/switches-lumap.csv": "cross_table",
            "out_2011/Non-Agriculture Landuse_01_x.tiff": "lumap_separate",
            "out_2011/lucc_separate/Farm_01_Figs_2011.tiff": "lumap_separate_Farm_01_Figs",
            "out_2011/lucc_separate/water.txt": None,
            "water/out_2011/Water.txt": None,
        },
    )


def test_lines_strips_bom_line_endings_and_empty_lines(check):
    check(
        csv_text.lines, {"\ufeffa\r\n\r\n b\n\nc": ["a", " b", "c"], "": [], None: None}
    )


def test_field_count_is_null_for_unclosed_quote(check):
    check(csv_text.field_count, {'a,"b,""c""",': 3, 'a,"b': None, ",": 2})


def test_parses_very_long_fields_and_very_wide_lines(evaluate):
    long_field = '"' + 'a""' * 50_000 + '"'
    wide_line = ",".join(['"x"'] * 20_000)
    assert evaluate(csv_text.fields, [long_field, wide_line]) == [
        ['a"' * 50_000],
        ["x"] * 20_000,
    ]


@settings(max_examples=20, deadline=None, database=None)
@given(
    rows=st.lists(
        st.lists(st.text('a ,"é\\\t'), min_size=2, max_size=6), min_size=1, max_size=10
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_fields_round_trip_with_stdlib_csv_writer(evaluate, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    (parsed,) = evaluate(
        lambda content: F.transform(csv_text.lines(content), csv_text.fields),
        [buffer.getvalue()],
    )
    assert parsed == [[field or None for field in row] for row in rows]


@pytest.mark.parametrize(
    "separator", ["-", " - ", "=", "+", ".", "|", "\\E", "aa", "é"]
)
def test_split_at_literal_separator_matches_str_split(check, separator):
    inputs = [
        "",
        "Beef - natural land",
        "non-cereal",
        "a - - b ",
        "dry=Milk",
        "+irr++SOIL+",
        "aaa",
    ]
    inputs += [separator, f"{separator}😀{separator}{separator}"]
    expected = {label: label.split(separator) for label in inputs} | {None: None}
    check(lambda label: labels.split_at(label, separator), expected)
