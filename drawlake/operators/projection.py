"""Helpers for building projections."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots, hyphens and backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each exactly once per row.

    Predicate pushdown inlines a derived column's expression into each filter, so three predicates
    on a parsed document parse it four times. Filters on generator output cannot be pushed down,
    so the columns are produced by a single-row generator.
    """
    passthrough_cols = [quoted(name) for name in rows.columns if name not in columns]
    computed = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select(*passthrough_cols, inline(array(computed)))


def kind_value_array(**values: Column) -> Column:
    """Build an array of (``kind``, ``value``) structs, one per argument, for unpivoting into rows."""
    return array(
        *[
            struct(lit(kind).alias("kind"), value.alias("value"))
            for kind, value in values.items()
        ]
    )


def look_up(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up a key in a small mapping embedded in the plan as a literal; return null if it is missing."""
    return (
        try_element_at(map_from_arrays(lit([*mapping]), lit([*mapping.values()])), key)
        if mapping
        else lit(None)
    )
