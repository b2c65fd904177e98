"""Parse JSON documents stored in string columns."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    lower,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

OBJECT_START_PATTERN = r"^\s*\{"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Captures the text from the previous match up to the next number the parser would reformat, then that number.
_LOSSY_NUMBER_PATTERN = r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!-0)-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'


def shape(*texts: str, **field_types: DataType) -> StructType:
    """Build a struct type with the string fields named in ``texts``, followed by the explicitly typed fields."""
    fields = {**dict.fromkeys(texts, StringType()), **field_types}
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune a schema to the given dotted paths, so that the parser can skip all other fields."""
    subpaths_by_field = defaultdict(list)
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field[name].append(subpath)
    pruned = StructType()
    for field in schema:
        if subpaths := subpaths_by_field.get(field.name):
            pruned.add(
                field.name,
                (
                    field.dataType
                    if "" in subpaths
                    else prune_schema(field.dataType, subpaths)
                ),
            )
    return pruned


def parse_variant_object(text: Column) -> Column:
    """Parse a well-formed JSON object into a variant. Return null for any other input."""
    return when(text.rlike(OBJECT_START_PATTERN), try_parse_json(text))


def variant_to_map(value: Column) -> Column:
    """Convert a variant object to a map. Return null for any other variant."""
    return try_variant_get(value, "$", "map<string,variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    type_name = regexp_extract(schema_of_variant(value), "^[A-Z]+", 0)
    return (
        when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), "number")
        .when(type_name == "VOID", "null")
        .otherwise(lower(type_name))
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct. Return null if and only if the text is not a well-formed object.

    A value of the wrong type becomes null without affecting other fields. ``from_json`` flags both type
    mismatches and syntax errors as corrupt records and may return partial results for either, so the
    few flagged records are validated again.
    """
    corrupt_col = "_suspect_text"
    while corrupt_col in map(str.lower, schema.names):
        corrupt_col += "_"
    parse_schema = StructType([*schema.fields, StructField(corrupt_col, StringType())])
    parsed = from_json(
        text,
        parse_schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": corrupt_col},
    )

    def null_if_malformed(value: Column) -> Column:
        return when(
            value[corrupt_col].isNull()
            | parse_variant_object(value[corrupt_col]).isNotNull(),
            value.dropFields(corrupt_col),
        )

    # Bind the struct to a lambda variable so the text is parsed once, however often it is referenced.
    return transform(array(parsed), null_if_malformed)[0]


def parse_verbatim(text: Column, schema: StructType) -> Column:
    """Parse like ``parse_object``, but preserve the formatting of numbers read as strings, such as ``1.50``.

    ``from_json`` round-trips these through a double, so documents containing them are reparsed with them quoted.
    """
    positional_schema = with_positional_field_names(schema)

    def merge_values(parsed: Column, verbatim: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType) and data_type.fields:
            fields = [
                merge_values(parsed[field.name], verbatim[field.name], field.dataType)
                for field in data_type
            ]
            return when(parsed.isNotNull(), struct(*fields))
        if isinstance(data_type, StringType):
            return when(parsed.substr(1, 1).isin("{", "["), parsed).otherwise(
                coalesce(verbatim, parsed)
            )
        return parsed

    def reparse_if_changed(quoted: Column) -> Column:
        return when(
            quoted != text,
            from_json(quoted, schema, _STRICT_JSON_OPTIONS).cast(positional_schema),
        )

    def merge_if_reparsed(parsed: Column, verbatim: Column) -> Column:
        return when(verbatim.isNull(), parsed).otherwise(
            merge_values(parsed, verbatim, positional_schema).cast(positional_schema)
        )

    first_pass = array(parse_object(text, schema).cast(positional_schema))
    second_pass = transform(
        array(regexp_replace(text, _LOSSY_NUMBER_PATTERN, '$1"$2"')), reparse_if_changed
    )
    return zip_with(first_pass, second_pass, merge_if_reparsed)[0].cast(schema)


def with_positional_field_names(data_type: DataType) -> DataType:
    """Rename struct fields by position. Cast to the result to safely access keys with dots or case collisions."""
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(f"f{i}", with_positional_field_names(field.dataType))
            for i, field in enumerate(data_type)
        ]
    )
