"""Text comparison and cleaning.

Comparisons match the source database: they are case-insensitive and do not trim whitespace.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import StringType

from closebook.functions.columns import ColumnOrName, column

# Characters that are not allowed in spreadsheet files.
CONTROL_CHARACTERS = r"[\x00-\x1F]"


def in_ci(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Return whether ``text`` is in ``values``, ignoring case; null input yields null."""
    return lower(text).isin([value.lower() for value in values])


def not_in_ci(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Return whether ``text`` is not in ``values``, ignoring case; as a filter, this also drops nulls."""
    return ~in_ci(text, values)


def contains_ci(text: ColumnOrName, substring: str) -> Column:
    """Return whether ``text`` contains the literal ``substring``, ignoring case."""
    return lower(text).contains(substring.lower())


def lower_or_unknown(text: ColumnOrName) -> Column:
    """Lowercase a free-text code for grouping, replacing null with ``unknown``."""
    return coalesce(lower(text), lit("unknown"))


def strip_control(text: ColumnOrName) -> Column:
    """Remove control characters. Check first, since they are rare and matching costs half as much as replacing."""
    text = column(text)
    return when(
        text.rlike(CONTROL_CHARACTERS), regexp_replace(text, CONTROL_CHARACTERS, "")
    ).otherwise(text)


def normalize_text(text: ColumnOrName) -> Column:
    """Remove control characters, trim spaces and convert to lowercase."""
    return lower(trim(strip_control(text)))


def normalize_collector_name(text: ColumnOrName = "created_by_name") -> Column:
    """Return the normalized name that identifies a collector, or null if it is empty."""
    return nullif(normalize_text(text), lit(""))


def get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def sanitize_text(df: DataFrame, null_text: str | None = None) -> DataFrame:
    """Remove control characters from every string column, and fill null strings with ``null_text`` if given."""
    cleaned_cols = {name: strip_control(name) for name in get_string_columns(df)}
    if null_text is not None:
        cleaned_cols = {
            name: coalesce(text, lit(null_text)) for name, text in cleaned_cols.items()
        }
    return df.withColumns(cleaned_cols)
