"""Column expressions for cleaning, comparing and formatting strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
)

# Spanish accented letters and their ASCII equivalents.
ACCENTED_LETTERS = "áéíóúüñ"
PLAIN_LETTERS = "aeiouun"


def strip_hyphens(text: Column) -> Column:
    """Remove all hyphens, preserving check digits, dots, spaces and leading zeros."""
    return replace(text, lit("-"))


def is_non_empty(name: str) -> Column:
    """Return whether the column is neither null nor an empty string."""
    return col(name).isNotNull() & (col(name) != "")


def is_blank(text: Column) -> Column:
    """Return whether a string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def fold_name(name: Column | str) -> Column:
    """Normalize a name by lowercasing it and removing accents, whitespace and punctuation."""
    return regexp_replace(_lower_and_strip_accents(name), "[^a-z0-9]+", "")


def folded_words(name: Column | str) -> Column:
    """Split a name into lowercase words with accents and punctuation removed."""
    normalized = regexp_replace(
        _lower_and_strip_accents(name), r"[^a-z0-9\s\p{Z}-]+", ""
    )
    return regexp_extract_all(normalized, lit("[a-z0-9]+"), 0)


def to_string_or_empty(value: Column) -> Column:
    """Cast a value to string, replacing null with an empty string."""
    return coalesce(value.cast("string"), lit(""))


def _lower_and_strip_accents(name: Column | str) -> Column:
    return translate(lower(name), ACCENTED_LETTERS, PLAIN_LETTERS)
