"""Parse CSV records whose column count is not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

_CELL_PATTERN = r'(?s),("(?:[^"\\]++|\\.)*+"|[^,]*+)'
_QUOTING_PATTERN = r'\A"|\\(["\\])|"\z'


def split_cells(record: Column) -> Column:
    """Split a CSV record into an array of unquoted, unescaped, untrimmed cells. Empty cells become null.

    A quoted cell may contain commas and newlines; inside it a backslash escapes a quote or
    another backslash.
    """

    def parse_cell(cell: Column) -> Column:
        return (
            when(cell.isin("", '""'), None)
            .when(cell.startswith('"'), regexp_replace(cell, _QUOTING_PATTERN, "$1"))
            .otherwise(cell)
        )

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(_CELL_PATTERN), 1), parse_cell
    )


def header_names(header: Column) -> Column:
    """Split a header on commas into an array of column names, trimming surrounding spaces."""
    return transform(split(header, ","), lambda name: trim(name))


def cell_at(cells: Column, position: Column | int) -> Column:
    """Return the cell at a 1-based position, or null if the position is 0 or out of bounds."""
    return get(cells, position - 1)
