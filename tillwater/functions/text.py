"""String expressions for raw lines and payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import sha2, unhex


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def digest(text: Column | str) -> Column:
    """Return the binary SHA-256 hash, used to compare long strings without shuffling them."""
    return unhex(sha2(text, 256))
