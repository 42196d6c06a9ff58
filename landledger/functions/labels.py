"""Expressions for normalizing, splitting and concatenating report labels."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from landledger.functions.columns import ColumnOrName, as_column

# Matches "Name (qualifier)". Both groups are greedy, so the last parentheses hold the qualifier.
# The anchor does not affect matches, but avoids quadratic time on long labels without parentheses.
QUALIFIED_LABEL_PATTERN = r"(?dm)^(.*) \((.*)\)"


def capitalize(label: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest, unlike the per-word ``initcap``."""
    return F.concat(
        F.upper(F.substring(label, 1, 1)), F.lower(F.substr(label, F.lit(2)))
    )


def replace_text(label: ColumnOrName, old: str, new: str) -> Column:
    """Replace every occurrence of a literal substring."""
    return F.replace(label, F.lit(old), F.lit(new))


def concat_labels(
    first: ColumnOrName, second: ColumnOrName, separator: str = " "
) -> Column:
    """Concatenate two labels with a separator, returning null if either is null."""
    return F.concat(first, F.lit(separator), second)


def split_at(label: ColumnOrName, separator: str) -> Column:
    """Split a label on a literal separator, from left to right.

    Whitespace and empty parts are preserved, so joining the parts restores the label. A null
    label returns null.
    """
    if not separator:
        raise ValueError("A separator cannot be empty")
    return F.split(label, re.escape(separator))


def concat_distinct_labels(outer: ColumnOrName, inner: ColumnOrName) -> Column:
    """Return ``outer - inner``, or just ``outer`` if the labels are equal."""
    outer = as_column(outer)
    inner = as_column(inner)
    return F.when(outer == inner, outer).otherwise(concat_labels(outer, inner, " - "))


def qualify(label: ColumnOrName, qualifier: ColumnOrName) -> Column:
    """Append a qualifier in parentheses, as in ``dry (2010)``."""
    return F.concat(label, F.lit(" ("), as_column(qualifier).cast("string"), F.lit(")"))


def is_qualified(label: ColumnOrName) -> Column:
    """Return whether the label has the form ``Name (qualifier)``; false for null."""
    return F.coalesce(as_column(label).rlike(QUALIFIED_LABEL_PATTERN), F.lit(False))


def split_qualified(label: ColumnOrName) -> tuple[Column, Column]:
    """Extract the name and qualifier from a label that satisfies :func:`is_qualified`."""
    return F.regexp_extract(label, QUALIFIED_LABEL_PATTERN, 1), F.regexp_extract(
        label, QUALIFIED_LABEL_PATTERN, 2
    )


def recode(label: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace whole labels using a small static mapping; unmapped labels pass through."""
    label = as_column(label)
    return F.coalesce(
        *[F.when(label == code, name) for code, name in mapping.items()], label
    )


def normalize_label(label: ColumnOrName) -> Column:
    """Trim and lowercase a label so that matching ignores case and surrounding spaces."""
    return F.lower(F.trim(label))
