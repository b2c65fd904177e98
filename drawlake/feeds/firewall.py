"""Parse raw firewall log lines into requests.

A *request* is a line with a trace id and a valid timestamp. Requests are deduplicated by trace id,
keeping the earliest arrival. An *entry line* is a POST to the entries endpoint, and a *submission*
is a request that is also an entry line.

Each reader takes the fields it needs, so other keys are not extracted and less data is shuffled.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType, VariantType

from drawlake.functions.documents import prune_schema, parse_object, shape
from drawlake.functions.logfields import (
    FieldExtractor,
    full_value,
    decode_log_line,
    short_value,
)
from drawlake.functions.text import null_if_empty
from drawlake.functions.times import from_iso_instant
from drawlake.operators.ordered import first_per_key
from drawlake.operators.projection import with_computed
from drawlake.sources.tables import read_table

# Known log line keys, in table column order.
LOG_KEYS = (
    "host",
    "http_user_agent",
    "https",
    "http_cookie",
    "real_client_ip",
    "status",
    "request_method",
    "request_path",
    "request_traceid",
    "time",
    "user_id",
    "request_body",
    "wxbb_info_tbl",
    "request_header",
)

# The method and path that identify an entry line, and the JSON keys for its device and account ids.
ENTRY_METHOD = "POST"
ENTRY_PATH = "/launch/entries"
DEVICE_KEY = "umid"
ACCOUNT_HEADER = "x-user-id"

ARRIVAL_ORDER = ("arrived_at", "log_partition", "log_offset")

# Schema of a submission's request body. Field order determines the column order of the flattened table.
_TEXT, _NUMBER = StringType(), DoubleType()
_DATE_SCHEMA = shape("dateTime", "timezone", "precision")
_PRICE_SCHEMA = shape(total=_NUMBER, details=shape(price=_NUMBER, discount=_NUMBER))
_TAX_SCHEMA = shape(tax=_NUMBER, type=_TEXT)
INVOICES_SCHEMA = ArrayType(shape("type", "detail", "taxId"))
BODY_SCHEMA = shape(
    launchId=_TEXT,
    skuId=_TEXT,
    locale=_TEXT,
    shipping=shape(
        recipient=shape(
            "firstName",
            "altFirstName",
            "lastName",
            "altLastName",
            "middleName",
            "phoneNumber",
            "email",
        ),
        address=shape(
            "address1",
            "address2",
            "address3",
            "city",
            "state",
            "postalCode",
            "country",
            "county",
        ),
        getBy=shape(minDate=_DATE_SCHEMA, maxDate=_DATE_SCHEMA),
        fulfillmentAnnotation=_TEXT,
    ),
    totals=shape(
        items=_PRICE_SCHEMA,
        valueAddedServices=_PRICE_SCHEMA,
        taxes=shape(
            total=_NUMBER,
            details=shape(
                items=_TAX_SCHEMA, shipping=_TAX_SCHEMA, valueAddedServices=_TAX_SCHEMA
            ),
        ),
        fulfillment=_PRICE_SCHEMA,
    ),
    currency=_TEXT,
    paymentToken=_TEXT,
    channel=_TEXT,
    checkoutId=_TEXT,
    deviceId=_TEXT,
    previousEntryId=_TEXT,
    offerId=_TEXT,
    postpayLink=_TEXT,
    invoiceInfo=INVOICES_SCHEMA,
    storeId=_TEXT,
    retailPickupId=_TEXT,
    geolocation=shape(latitude=_NUMBER, longitude=_NUMBER),
    retailPickupPerson=shape("givenName", "familyName"),
)


def extract_json_field(text: Column, key: str) -> Column:
    """Extract a string field from a small JSON object.

    Most lines lack the field, so parsing is skipped unless the text contains the key or an escape sequence.
    """
    value = try_variant_get(try_parse_json(text), f"$['{key}']", "string")
    return when(text.contains(key) | text.contains("\\"), value)


class LineField(NamedTuple):
    """A request field, defined by its source log key, conversion function and extractor."""

    key: str
    convert: Callable[[Column], Column] = null_if_empty
    reading: FieldExtractor = short_value


LINE_FIELDS = {
    "trace_id": LineField("request_traceid"),
    "requested_at": LineField("time", from_iso_instant),
    "ip": LineField("real_client_ip"),
    "account_id": LineField(
        "request_header",
        lambda text: null_if_empty(extract_json_field(text, ACCOUNT_HEADER)),
    ),
    "device": LineField(
        "wxbb_info_tbl",
        lambda text: null_if_empty(extract_json_field(text, DEVICE_KEY)),
    ),
    "accepted": LineField("status", lambda text: text.startswith("2")),
    "refused": LineField("status", lambda text: text.startswith("4")),
    "user_agent": LineField("http_user_agent", reading=full_value),
    "has_cookie": LineField("http_cookie", lambda text: ~text.isin("", "-")),
    "body": LineField("request_body", lambda text: when(col("is_entry"), text)),
}

# Submission-only fields, mapped to their paths in the request body.
BODY_FIELDS = {
    "launch_id": "launchId",
    "sku_id": "skuId",
    "channel": "channel",
    "checkout_id": "checkoutId",
    "previous_entry_id": "previousEntryId",
    "phone_number": "shipping.recipient.phoneNumber",
    "invoices": "invoiceInfo",
    "location": "geolocation",
}


def with_line(records: DataFrame) -> DataFrame:
    """Add a ``line`` column with the ``value`` payload decoded as a single line of text."""
    return records.withColumn("line", decode_log_line(col("value")))


def log_fields(
    keys: Iterable[str] = LOG_KEYS, reading: FieldExtractor = short_value
) -> dict[str, Column]:
    """Map each key to an expression that extracts its value from the ``line`` column."""
    return {key: reading(col("line"), key) for key in keys}


def is_entry_line(reading: FieldExtractor = short_value) -> Column:
    """Return whether ``line`` is a POST to the entries endpoint. Matching is case-sensitive."""
    method, path = log_fields(["request_method", "request_path"], reading).values()
    return (method == ENTRY_METHOD) & path.startswith(ENTRY_PATH)


def filter_entry_lines(
    records: DataFrame, reading: FieldExtractor = short_value
) -> DataFrame:
    """Filter records to entry lines and add the ``line`` column. Supports streaming."""
    flagged_df = with_computed(with_line(records), _is_entry=is_entry_line(reading))
    return flagged_df.filter("_is_entry").drop("_is_entry")


def parse_body(text: Column, schema: StructType = BODY_SCHEMA) -> Column:
    """Parse the ``schema`` fields of a request body into a struct, or null if the body is malformed."""
    if "invoiceInfo" not in schema.names:
        return parse_object(text, schema)
    # Parse elements as variants first: as structs, one type mismatch would null out the whole array.
    lenient_types = {field.name: field.dataType for field in schema} | {
        "invoiceInfo": ArrayType(VariantType())
    }
    return transform(
        array(parse_object(text, shape(**lenient_types))),
        lambda body: body.withField(
            "invoiceInfo", body["invoiceInfo"].try_cast(INVOICES_SCHEMA)
        ),
    )[0]


def parse_requests(
    records: DataFrame,
    *fields: str,
    submissions_only: bool = False,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Parse log records into requests, without deduplicating. Supports streaming.

    Returns the arrival columns and those in ``keep``, then ``trace_id``, ``requested_at``, the given fields
    and ``is_entry``. Bodies are parsed only for entry lines; ``submissions_only`` extends this to all the
    given fields. Other lines are still returned, because one may be the earliest arrival for its trace id.
    """
    line_fields = {
        name: LINE_FIELDS[name]
        for name in ("trace_id", "requested_at", *fields)
        if name in LINE_FIELDS
    }
    body_paths = {name: BODY_FIELDS[name] for name in fields if name not in LINE_FIELDS}
    line_to_parse = (
        when(col("is_entry"), col("line")) if submissions_only else col("line")
    )
    raw_columns = {
        field.key: field.reading(
            line_to_parse if name in fields else col("line"), field.key
        )
        for name, field in line_fields.items()
    }
    lines = (
        with_line(records)
        .withColumn("is_entry", is_entry_line())
        .withColumns(raw_columns)
    )
    if body_paths:
        body = when(col("is_entry"), short_value(col("line"), "request_body"))
        lines = lines.withColumn(
            "_body", parse_body(body, prune_schema(BODY_SCHEMA, body_paths.values()))
        )
    columns = {
        **{name: field.convert(col(field.key)) for name, field in line_fields.items()},
        **{name: col(f"_body.{path}") for name, path in body_paths.items()},
        "is_entry": col("is_entry"),
    }
    requests = with_computed(lines, **columns).select(*ARRIVAL_ORDER, *keep, *columns)
    return requests.dropna(subset=["trace_id", "requested_at"])


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by trace id, keeping the earliest arrival."""
    return first_per_key(requests, ["trace_id"], ARRIVAL_ORDER).drop(
        "log_partition", "log_offset"
    )


def read_requests(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read deduplicated requests of any method and path from the stored log, with the given fields."""
    return deduplicate_requests(
        parse_requests(read_table(spark, data_dir, "firewall_log"), *fields)
    )


def read_submissions(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read deduplicated submissions from the stored log, with the given fields."""
    requests = parse_requests(
        read_table(spark, data_dir, "firewall_log"), *fields, submissions_only=True
    )
    return (
        deduplicate_requests(requests).filter("is_entry").drop("is_entry", "arrived_at")
    )
