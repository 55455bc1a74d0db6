"""Deterministic stream deduplication, independent of micro-batch boundaries.

`dropDuplicates` keeps an arbitrary row among duplicates in a batch, and shuffles all rows for a
key to one task. Here the state store only records the first and last batch a key was seen in.
This is an aggregation, so duplicates are combined before the shuffle, and state is two timestamps
per key. Choosing which row to keep for a new key is then a regular batch operation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from tillwater.operators.ranking import first_per_key

_SEEN_BEFORE = "_seen_before"


def new_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key in the micro-batch where it first appears. Requires update mode."""
    return (
        _track_seen_keys(stream_df, keys).where(~col(_SEEN_BEFORE)).drop(_SEEN_BEFORE)
    )


def mark_duplicates(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a marker row for each key already seen in an earlier micro-batch. Requires update mode.

    State is kept indefinitely, unless a key column has a watermark that allows eviction.
    """
    markers = _track_seen_keys(stream_df, keys).where(col(_SEEN_BEFORE))
    return stream_df.unionByName(markers, allowMissingColumns=True)


def deduplicate_batch(
    batch_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row by `order_by` for each new key in a `mark_duplicates` micro-batch."""
    # A marker sorts first within its key, so previously seen keys are dropped along with it.
    first_rows = first_per_key(batch_df, keys, [_SEEN_BEFORE, *order_by])
    return first_rows.where(col(_SEEN_BEFORE).isNull()).drop(_SEEN_BEFORE)


def _track_seen_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # In a stream, current_timestamp is the micro-batch timestamp and is stable across retries.
    with_batch_time = stream_df.select(*keys, current_timestamp().alias("batch_time"))
    seen_before = F.min("batch_time") != F.max("batch_time")
    return with_batch_time.groupBy(*keys).agg(seen_before.alias(_SEEN_BEFORE))
