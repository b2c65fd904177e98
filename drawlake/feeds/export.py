"""Parse file exports of the entries table: one JSON object per line, without DynamoDB type tags."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from drawlake.feeds.attributes import get_required_attributes, typed_fields, value_type
from drawlake.functions.documents import parse_verbatim, shape
from drawlake.operators.ordered import last_per_key
from drawlake.operators.projection import with_computed


def parse_item(text: Column, attributes: Iterable[str]) -> Column:
    """Parse the given attributes of an exported line into a struct, or null if the line is malformed."""
    return parse_verbatim(
        text, shape(**{name: value_type(name) for name in attributes})
    )


def parse_latest_items(lines: DataFrame, *fields: str) -> DataFrame:
    """Return the given typed fields for each key, from its well-formed line with the highest ``line_id``."""
    item = parse_item(col("item_json"), ["id", *get_required_attributes(fields)])
    items_df = (
        with_computed(lines, item=item)
        .filter(col("item.id") != "")
        .select(
            col("item.id").alias("entry_id"),
            "line_id",
            "exported_at",
            *typed_fields(col("item"), fields),
        )
    )
    return last_per_key(items_df, ["entry_id"], ["line_id"]).drop("line_id")
