"""Fast and strict field extractors for ``key(value), key(value), ...`` log lines."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

from drawlake.functions.text import delete_characters

# A function that extracts the value of a key from a log line.
FieldExtractor = Callable[[Column, str], Column]

# Maximum whitespace between a comma and a key in the lookbehind. Unbounded, every false match would rescan the line.
_LOOKBACK_LENGTH = 16


def decode_log_line(payload: Column) -> Column:
    """A payload as one line: line feeds and tabs are deleted, carriage returns stay.

    Invalid bytes need no pass of their own, as either reading turns them into U+FFFD.
    """
    return delete_characters(payload.cast("string"), "\n\t")


def short_value(line: Column, key: str) -> Column:
    """Extract the text between ``key(`` and the next ``)``, or an empty string if there is no match.

    This is the extractor used for the lake tables. It is fast but lossy: a closing parenthesis
    inside the value truncates it, and the key can match the suffix of a longer key.
    """
    return regexp_extract(line, re.escape(key) + r"\((.*?)\)", 1)


def full_value(line: Column, key: str) -> Column:
    """Extract the full value of ``key``, including inner parentheses; empty if missing or unterminated.

    The key must start the line or follow a comma. The value ends at the first ``)`` that is
    followed by the next ``, word(`` or by the end of the line.
    """
    # The value is optional so matching stops at the first ``key(``. If that is unterminated, so are all later ones.
    prefix = re.escape(key) + r"\("
    value_pattern = r"(?:([^)]*+.*?)\)(?=\s*+\z|,\s*+\w++\())?"
    # A literal prefix lets the regex engine skip ahead. Only longer whitespace runs need a match at every position.
    fast_match = regexp_extract(
        line,
        rf"(?s){prefix}(?<=(?:\A|,\s{{0,{_LOOKBACK_LENGTH}}}){prefix}){value_pattern}",
        1,
    )
    fallback_match = regexp_extract(
        line, rf"(?s)(?:\A|,\s*+){prefix}{value_pattern}", 1
    )
    return when(
        line.rlike(rf",\s{{{_LOOKBACK_LENGTH + 1}}}"), fallback_match
    ).otherwise(fast_match)
