"""Parse, sum and format measures. Missing numbers are always null downstream of the sources."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from landledger.functions.columns import ColumnOrName, as_column

# Stricter than a cast, which would also accept "NaN", "Infinity", "1d" and hexadecimal floats.
DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"

ROUNDING_TOLERANCE = 1e-9


def finite(value: ColumnOrName) -> Column:
    """Replace infinite and NaN values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal number, returning null if the text is invalid or overflows a double."""
    # nullif evaluates the parse expression only once, unlike a conditional.
    return F.nullif(
        F.nullif(_parse_decimal(as_column(text)), F.lit(math.inf)), F.lit(-math.inf)
    )


def parse_numbers(texts: Column) -> Column:
    """Parse each array element with the same rules as :func:`parse_number`.

    Uses two passes because nullif re-evaluates the parse expression inside a lambda.
    """
    return F.transform(F.transform(texts, _parse_decimal), finite)


def parse_grouped_number(text: ColumnOrName) -> Column:
    """Parse a number that may have thousands separators, such as ``1,234.50``."""
    return parse_number(F.replace(text, F.lit(",")))


def fill_missing(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0.0))


def total(value: ColumnOrName) -> Column:
    """Return a sum aggregate that ignores nulls and yields 0 if all values are null."""
    return fill_missing(F.sum(value))


def row_total(*cols: ColumnOrName) -> Column:
    """Sum columns row-wise, treating nulls as 0."""
    return sum((fill_missing(value) for value in cols), F.lit(0.0))


def negate(value: ColumnOrName) -> Column:
    """Change the sign without producing ``-0.0``."""
    return F.lit(0.0) - as_column(value)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return F.try_divide(numerator, denominator) * 100


def format_whole(value: ColumnOrName, suffix: str = "") -> Column:
    """Format as an integer such as ``1,234``, rounding half to even and showing ``-0`` as ``0``."""
    return F.concat(F.format_number(F.rint(value) + 0.0, 0), F.lit(suffix))


def is_close(value: ColumnOrName, expected: ColumnOrName) -> Column:
    """Return whether two values match, allowing for floating-point error from summation order."""
    return F.abs(as_column(value) - as_column(expected)) <= ROUNDING_TOLERANCE * (
        1 + F.abs(expected)
    )


def _parse_decimal(text: Column) -> Column:
    """Cast valid decimal text to double. Most cells are zero, so ``0.0`` skips the regex."""
    return F.when(text == "0.0", 0.0).when(
        text.rlike(DECIMAL_PATTERN), text.cast("double")
    )
