"""Tests for flattening, checked against a row-by-row reference implementation on random schemas."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType, IntegerType, StructType

from drawlake.functions.documents import shape
from drawlake.operators.flatten import flat_schema, flatten
from tests.comparison import sort_rows, collect_sorted


def structs(dtypes):
    return st.dictionaries(
        st.sampled_from(["a", "b.c", "d-e", "f`g"]), dtypes, min_size=1
    ).map(lambda d: shape(**d))


TYPES = st.recursive(
    st.just(IntegerType()),
    lambda inner: structs(inner) | inner.map(ArrayType),
    max_leaves=3,
)


def values(data_type):
    if isinstance(data_type, StructType):
        return st.fixed_dictionaries(
            {field.name: st.none() | values(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return st.lists(st.none() | values(data_type.elementType), max_size=2)
    return st.integers(0, 9)


def reference_flatten(value, data_type, path=()):
    """Flatten a nested value into a list of row dicts."""
    if isinstance(data_type, ArrayType):
        return [
            row
            for element in value or [None]
            for row in reference_flatten(element, data_type.elementType, path)
        ]
    if not isinstance(data_type, StructType):
        return [{"_".join(path): value}]
    rows = [{}]
    for field in data_type:
        field_rows = reference_flatten(
            (value or {}).get(field.name), field.dataType, (*path, field.name)
        )
        rows = [row | field_row for row in rows for field_row in field_rows]
    return rows


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.data())
def test_flatten_matches_reference_on_random_schemas(spark, data):
    schema = data.draw(structs(TYPES))
    rows = data.draw(st.lists(values(schema), min_size=1, max_size=3))
    flat_df = flatten(spark.createDataFrame(rows, schema))
    expected = [
        tuple(flat[col] for col in flat_df.columns)
        for row in rows
        for flat in reference_flatten(row, schema)
    ]
    assert collect_sorted(flat_df) == sort_rows(expected)
    assert flatten(flat_df).schema == flat_df.schema == flat_schema(schema)


def test_orders_top_level_columns_first_then_nested_fields_by_depth(spark):
    df = spark.createDataFrame(
        [],
        "s struct<deep: struct<x: int>, y: int>, l array<int>, m map<int, int>, z int",
    )
    assert flatten(df).columns == ["l", "m", "z", "s_y", "s_deep_x"]
    assert flatten(df, separator="/", explode_lists=False).dtypes[::3] == [
        ("l", "array<int>"),
        ("s/y", "int"),
    ]


def test_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="collide: a_b"):
        flatten(spark.createDataFrame([], "a struct<b: int>, A_b int"))
