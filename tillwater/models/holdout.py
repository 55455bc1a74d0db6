"""Time-based split of archived Silver data into a training period and a two-week holdout."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

CUTOFF = datetime(2026, 4, 20, tzinfo=UTC)
HORIZON = timedelta(days=14)


def is_event_before(cutoff: datetime) -> Column:
    return col("event_ts") < cutoff
