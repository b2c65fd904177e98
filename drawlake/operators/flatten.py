"""Flatten DataFrames with arbitrary nested schemas."""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from drawlake.operators.projection import quoted


class _OutputColumn(NamedTuple):
    """An output column and the SQL path of its source field."""

    name: str
    path: str
    data_type: DataType


def flatten(
    df: DataFrame, separator: str = "_", explode_lists: bool = True
) -> DataFrame:
    """Recursively expand structs into columns and explode arrays into rows, from left to right.

    Struct fields are appended as ``parent_child`` columns. An array keeps its position and produces
    one row per element, or one row with null if it is null or empty, so sibling arrays produce a
    Cartesian product. Maps are unchanged. The plan has one generator per array and one projection,
    requires no shuffle, and supports streaming DataFrames.

    Raises ``ValueError`` if output column names collide (case-insensitive).
    """
    array_paths, outputs = _plan_flatten(df.schema, separator, explode_lists)
    for alias, path in array_paths.items():
        df = df.select("*", explode_outer(path).alias(alias))
    return df.selectExpr(
        *[f"{output.path} AS {quoted(output.name)}" for output in outputs]
    )


def flat_schema(schema: StructType) -> StructType:
    """Return the schema that ``flatten`` produces for the input ``schema``."""
    _, outputs = _plan_flatten(schema, "_", explode_lists=True)
    return StructType(
        [StructField(output.name, output.data_type) for output in outputs]
    )


def leaf_paths(schema: StructType) -> Iterator[str]:
    """Yield the dotted paths of all non-struct fields, depth first."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (f"{field.name}.{path}" for path in leaf_paths(field.dataType))
        else:
            yield field.name


def _plan_flatten(
    schema: StructType, separator: str, explode_lists: bool
) -> tuple[dict[str, str], list[_OutputColumn]]:
    """Return the paths of the arrays to explode, keyed by element alias, and the output columns."""
    array_paths = {}
    outputs = [
        _OutputColumn(field.name, quoted(field.name), field.dataType)
        for field in schema
    ]
    position = 0
    while position < len(outputs):
        name, path, data_type = outputs[position]
        if isinstance(data_type, StructType):
            del outputs[position]
            outputs += [
                _OutputColumn(
                    name + separator + child.name,
                    f"{path}.{quoted(child.name)}",
                    child.dataType,
                )
                for child in data_type
            ]
        elif isinstance(data_type, ArrayType) and explode_lists:
            alias = f"__element_{len(array_paths)}"
            array_paths[alias] = path
            outputs[position] = _OutputColumn(name, alias, data_type.elementType)
        else:
            position += 1
    name_counts = Counter(output.name.lower() for output in outputs)
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(
            f"Flattened column names collide: {', '.join(duplicates)}. "
            "Rename a field or choose another separator."
        )
    return array_paths, outputs
