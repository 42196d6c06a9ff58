"""Expressions for parsing and formatting CSV text in a string column.

Spark's CSV reader supports a single header line, maps the columns of all files by position and
does not number lines. Scenario outputs have up to three header lines and their column order varies
between files, so they are read as text and split here. The dialect: commas, optional double quotes
(escaped by doubling), LF or CRLF, an optional byte-order mark. Fields are never trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landledger.functions.columns import ColumnOrName, as_column
from landledger.functions.labels import replace_text

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
QUOTE = '"'

# Possessive quantifiers match a field of any length without backtracking or recursion.
QUOTED_PATTERN = r'"[^"]*+"'
FIELD_PATTERN = rf'(?:[^",]++|{QUOTED_PATTERN})*+'
FIELD_AND_COMMA_PATTERN = rf"\G({FIELD_PATTERN}),"
RECORD_AND_NEWLINE_PATTERN = rf'\G((?:[^"\n]++|{QUOTED_PATTERN})*+)\n'


def lines(text: ColumnOrName) -> Column:
    """Split file text into non-empty lines. A line break ends a line even inside quotes."""
    text = as_column(text)
    without_bom = F.when(
        text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.array_remove(F.split(replace_text(without_bom, "\r\n", "\n"), "\n"), "")


def split_records(text: ColumnOrName) -> Column:
    """Split well-formed CSV with LF line endings into records, preserving quoted line breaks."""
    return F.regexp_extract_all(text, F.lit(RECORD_AND_NEWLINE_PATTERN))


def field_count(line: Column) -> Column:
    """Return the number of fields in a line, or null if it has an unclosed quote."""
    outside_quotes = F.regexp_replace(line, QUOTED_PATTERN, "")
    has_balanced_quotes = _count_occurrences(line, QUOTE) % 2 == 0
    unquoted_text = F.when(~line.contains(QUOTE), line).when(
        has_balanced_quotes, outside_quotes
    )
    return _count_occurrences(unquoted_text, ",") + 1


def split_raw_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes take a fast path."""
    line = as_column(line)
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_AND_COMMA_PATTERN)
    )
    return F.when(line.contains(QUOTE), regex_fields).otherwise(F.split(line, ","))


def first_raw_field(line: ColumnOrName) -> Column:
    """Return the first field of :func:`split_raw_fields` without splitting the whole line."""
    up_to_comma = F.substring_index(line, ",", 1)
    regex_field = F.regexp_extract(line, rf"\A{FIELD_PATTERN}", 0)
    return F.when(up_to_comma.contains(QUOTE), regex_field).otherwise(up_to_comma)


def unquote(field: ColumnOrName) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    field = as_column(field)
    unescaped = replace_text(
        F.substr(field, F.lit(2), F.length(field) - 2), QUOTE * 2, QUOTE
    )
    return (
        F.when(field.isin("", QUOTE * 2), None)
        .when(field.startswith(QUOTE) & field.endswith(QUOTE), unescaped)
        .otherwise(field)
    )


def fields(line: ColumnOrName) -> Column:
    """Parse a line into an array of unquoted field values."""
    return F.transform(split_raw_fields(line), unquote)


def quote(value: ColumnOrName) -> Column:
    """Format a value as a CSV field, quoting it if a parser could otherwise split or trim it."""
    value = as_column(value)
    quoted = F.concat(F.lit(QUOTE), replace_text(value, QUOTE, QUOTE * 2), F.lit(QUOTE))
    return F.when(value.rlike(r'[",\r\n]|\A\s|\s\z'), quoted).otherwise(value)


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(replace_text(text, character, ""))
