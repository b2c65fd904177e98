"""Validate JSON documents against a declared schema."""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    flatten,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from drawlake.functions.documents import parse_variant_object, json_type, variant_to_map
from drawlake.functions.text import digest
from drawlake.operators.projection import look_up, with_computed

# Replacing matches with group 1 strips decimal precision from a schema string but preserves quoted field names.
_NAME_OR_PRECISION = r"(`[^`]*`)|\(\d+,\d+\)"


def structure_fingerprint(json_col: Column) -> Column:
    """Hash a JSON object's structure. Hashes match only for objects with the same keys and value types."""
    schema = regexp_replace(
        schema_of_variant(parse_variant_object(json_col)), _NAME_OR_PRECISION, "$1"
    )

    # Elements of a mixed-type array are inferred as VARIANT, which hides their structure, so hash the raw JSON.
    def schema_or_raw_json(inferred_schema: Column) -> Column:
        return when(inferred_schema.contains("VARIANT"), json_col).otherwise(
            inferred_schema
        )

    return digest(transform(array(schema), schema_or_raw_json)[0])


def _declared_paths(
    data_type: DataType, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], str]]:
    """Yield the path and JSON type of every nested field. Array elements share the array's path."""
    if isinstance(data_type, ArrayType):
        data_type = data_type.elementType
    for field in data_type if isinstance(data_type, StructType) else ():
        type_name = (
            "number"
            if isinstance(field.dataType, NumericType)
            else field.dataType.typeName()
        )
        yield (*path, field.name), "object" if type_name == "struct" else type_name
        yield from _declared_paths(field.dataType, (*path, field.name))


def find_schema_violations(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Replace a column of JSON objects with one row per schema violation, giving its ``path`` and ``problem``.

    The problem is 'undeclared' for an unknown key or 'wrong_type' for a non-null value with a type mismatch;
    children of either are not checked. Documents are exploded one level at a time, up to the schema's depth.
    """
    declared = dict(_declared_paths(schema))
    types_by_path = {
        json.dumps(path, separators=(",", ":")): type_name
        for path, type_name in declared.items()
    }
    node = col(column)
    member = col("member")
    problem = col("problem")
    objects = coalesce(try_variant_get(node, "$", "array<variant>"), array(node))
    children = flatten(
        array_compact(
            transform(objects, lambda value: map_entries(variant_to_map(value)))
        )
    )
    path = when(member.isNull(), col("path")).otherwise(
        array_append("path", member["key"])
    )
    expected = look_up(to_json(path), types_by_path)
    violation = when(expected.isNull(), "undeclared").when(
        ~json_type(member["value"]).isin("null", expected), "wrong_type"
    )

    nodes = df.withColumns(
        {
            column: parse_variant_object(node),
            "path": array().cast("array<string>"),
            "problem": lit(None).cast("string"),
        }
    )
    for _ in range(max(map(len, declared))):
        nodes = nodes.withColumn(
            "member", explode_outer(when(problem.isNull(), children))
        )
        nodes = nodes.filter(problem.isNotNull() | member.isNotNull())
        nodes = with_computed(
            nodes,
            path=path,
            problem=coalesce(problem, violation),
            **{column: member["value"]}
        )
    return (
        nodes.filter(problem.isNotNull())
        .withColumn("path", concat_ws(".", "path"))
        .drop(column, "member")
    )
