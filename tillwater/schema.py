"""Shop event schema: field names, types and allowed values."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

VIEW = "page_view"
CART = "add_to_cart"
ORDER = "order_created"

# Allowed values for producers. Event types are listed in funnel order.
EVENT_TYPES = (VIEW, CART, ORDER)
DEVICE_TYPES = ("mobile", "desktop", "tablet")

# The user_id shared by all anonymous visitors.
GUEST_USER = "u_guest"

# Event fields in table column order.
EVENT_FIELDS = (
    "event_id",
    "event_type",
    "event_ts",
    "user_id",
    "session_id",
    "product_id",
    "order_id",
    "device_type",
    "country",
    "amount",
    "currency",
)
OPTIONAL_FIELDS = ("product_id", "order_id", "amount")
TEXT_FIELDS = tuple(name for name in EVENT_FIELDS if name != "amount")

# Raw event schema, as produced and as stored in Bronze. event_ts stays a string until Silver.
EVENT_SCHEMA = StructType(
    [
        StructField(name, StringType() if name in TEXT_FIELDS else DoubleType())
        for name in EVENT_FIELDS
    ]
)


def event_subschema(*field_names: str) -> StructType:
    """Return a subset of the event schema, for jobs that only need to parse some fields."""
    return StructType([EVENT_SCHEMA[name] for name in field_names])
