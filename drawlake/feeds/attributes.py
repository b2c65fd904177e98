"""The attributes of an entry, and the typed fields that analyses derive from them."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.types import BooleanType, DataType, StringType

from drawlake.functions.documents import parse_object, shape
from drawlake.functions.text import whole_number
from drawlake.functions.times import from_epoch_millis, from_epoch_seconds

# The plain attributes with their type tags (S text, N number as text, BOOL), in table order.
SCALAR_TYPE_TAGS = {
    "id": "S",
    "appId": "S",
    "channel": "S",
    "checkoutId": "S",
    "creationTimestamp": "N",
    "currency": "S",
    "forwardedFor": "S",
    "geolocation": "S",
    "launchId": "S",
    "launchSkuStatus": "S",
    "launchSkuStatusValidation": "S",
    "locale": "S",
    "paymentStatus": "S",
    "paymentToken": "S",
    "postpayLink": "S",
    "postpayRetry": "BOOL",
    "rank": "N",
    "reentryPermitted": "BOOL",
    "reservationId": "S",
    "reservationJobId": "S",
    "reservationTimestamp": "N",
    "retailPickupPerson": "S",
    "selectedTimestamp": "N",
    "skuId": "S",
    "sort": "N",
    "status": "S",
    "upmId": "S",
    "ttl": "N",
    "traceContext": "S",
    "trueClientIp": "S",
    "userAgent": "S",
    "userType": "S",
    "waitingReason": "S",
}

# The text attributes that hold a JSON document.
JSON_ATTRIBUTES = ("shipping", "totals", "validationSummary")

TYPE_TAGS = {**SCALAR_TYPE_TAGS, **dict.fromkeys(JSON_ATTRIBUTES, "S")}

# The leaves of those documents that the lake keeps, in table order.
VALIDATION_SUMMARY_SCHEMA = shape("result")
SHIPPING_SCHEMA = shape(
    recipient=shape("firstName", "lastName", "phoneNumber"),
    address=shape("address1", "city", "state", "postalCode", "country", "county"),
    method=StringType(),
)


def value_type(attribute: str) -> DataType:
    """The type of an attribute's value. Numbers stay text, so that no digit is lost."""
    return BooleanType() if TYPE_TAGS[attribute] == "BOOL" else StringType()


class Field(NamedTuple):
    """A typed field of an entry: the attribute it comes from, and how that is converted."""

    attribute: str
    convert: Callable[[Column], Column] = lambda value: value


FIELDS = {
    "launch_id": Field("launchId"),
    "sku_id": Field("skuId"),
    "account_id": Field("upmId"),
    "checkout_id": Field("checkoutId"),
    "channel": Field("channel"),
    "status": Field("status"),
    "payment_status": Field("paymentStatus"),
    "postpay_retry": Field("postpayRetry"),
    "reentry_permitted": Field("reentryPermitted"),
    "client_ip": Field("trueClientIp"),
    "forwarded_for": Field("forwardedFor"),
    "user_agent": Field("userAgent"),
    "created_at": Field("creationTimestamp", from_epoch_millis),
    "reserved_at": Field("reservationTimestamp", from_epoch_millis),
    "selected_at": Field("selectedTimestamp", from_epoch_millis),
    "expires_at": Field("ttl", from_epoch_seconds),
    "entry_rank": Field("rank", whole_number),
    "sort_value": Field("sort", whole_number),
    "shipping_json": Field("shipping"),
    "shipping": Field("shipping", lambda text: parse_object(text, SHIPPING_SCHEMA)),
    "validation_result": Field(
        "validationSummary",
        lambda text: parse_object(text, VALIDATION_SUMMARY_SCHEMA)["result"],
    ),
}

# The fields that make up the state of an entry in keyed tables.
STATE_FIELDS = ("launch_id", "account_id", "status", "payment_status")


def get_required_attributes(fields: Iterable[str]) -> list[str]:
    """The attributes that must be parsed to derive the given fields."""
    return list(dict.fromkeys(FIELDS[name].attribute for name in fields))


def typed_fields(image: Column, fields: Iterable[str]) -> list[Column]:
    """The given fields, derived from a struct of attribute values."""
    return [
        FIELDS[name].convert(image[FIELDS[name].attribute]).alias(name)
        for name in fields
    ]
