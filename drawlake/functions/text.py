"""Column functions for decoding and cleaning strings and parsing numbers and booleans."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_replace,
    sha2,
    translate,
    unhex,
    when,
)

INTEGER_PATTERN = r"-?[0-9]+"
PLAIN_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
DECIMAL_NUMBER_PATTERN = PLAIN_DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]+)?"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def delete_characters(text: Column, characters: str) -> Column:
    """Remove all occurrences of the given characters.

    Most strings contain none of them, and a byte search is several times cheaper than ``translate``.
    """
    contains_any = lit(False)
    for character in characters:
        contains_any = contains_any | text.contains(character)
    return when(contains_any, translate(text, characters, "")).otherwise(text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def extract_digits(text: Column) -> Column:
    """Remove all non-digit characters, returning null if no digits remain."""
    return null_if_empty(regexp_replace(text, "[^0-9]", ""))


def whole_number(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer; return null for other input."""
    return when(matches(text, INTEGER_PATTERN), text.try_cast("bigint"))


def flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean; return null for other input."""
    lowercase = lower(text)
    return when(lowercase == "true", True).when(lowercase == "false", False)


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 hash of a string, used as a compact key in shuffles and comparisons."""
    return unhex(sha2(text, 256))
