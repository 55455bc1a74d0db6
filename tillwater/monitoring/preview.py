"""Preview the rows of a Bronze load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from tillwater.schema import EVENT_FIELDS
from tillwater.sources import archive


def preview_by_time(bronze: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first rows by raw `event_ts` string, nulls first, with the table's row count."""
    order_by = ["event_ts", *(name for name in EVENT_FIELDS if name != "event_ts")]
    first_rows = bronze.select(*EVENT_FIELDS).orderBy(order_by).limit(limit)
    return first_rows.select(
        row_number().over(Window.orderBy(order_by)).alias("position"),
        *EVENT_FIELDS,
        bronze.groupBy().count().scalar().alias("total_rows"),
    )


def bronze_preview_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the archived real-time Bronze table."""
    return preview_by_time(archive.bronze_stream_events(spark, data_dir))
