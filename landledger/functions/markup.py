"""Expressions that produce HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landledger.functions.columns import ColumnOrName
from landledger.functions.labels import replace_text

# The ampersand must come first to avoid double escaping. Browsers normalize an unescaped CR to LF.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;"}


def escape(text: ColumnOrName) -> Column:
    """Escape text for an HTML element or double-quoted attribute; null becomes an empty string."""
    escaped = F.coalesce(text, F.lit(""))
    for character, entity in HTML_ENTITIES.items():
        escaped = replace_text(escaped, character, entity)
    return escaped
