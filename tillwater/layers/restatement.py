"""Restate reported daily revenue when late or replayed orders change past dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwater.functions.events import is_order
from tillwater.functions.numbers import money_sum, zero_if_null
from tillwater.functions.time import utc_date
from tillwater.layers.merge import mergeable_events
from tillwater.operators.joins import union_all
from tillwater.sources import archive
from tillwater.storage.lake import Lake, Table
from tillwater.storage.scratch import materialize
from tillwater.storage.upserts import UpsertTarget

_REVENUE_KEYS = ["event_date", "country"]
_METRIC_COLUMNS = ["old_orders", "new_orders", "old_revenue", "new_revenue"]


def daily_revenue(events: DataFrame) -> DataFrame:
    """Return the order count and exact revenue per UTC date and country."""
    orders = _orders_with_date(events)
    return orders.groupBy(_REVENUE_KEYS).agg(
        count("*").alias("orders"), zero_if_null(money_sum("amount")).alias("revenue")
    )


def write_daily_revenue(silver: DataFrame, table: Table) -> None:
    """Write daily revenue partitioned by date, so that each date can be restated independently."""
    table.replace_partitions(daily_revenue(silver), "event_date")


def restate_daily_revenue(
    silver: DataFrame, bronze: DataFrame, table: Table
) -> DataFrame:
    """Restate the table to match Silver with the Bronze rows merged in, and return the changes.

    Only dates that gain, lose or update an order are recomputed. Their metrics are compared with
    the stored values rather than added to them, so the operation is idempotent. Unchanged
    partitions are not rewritten.
    """
    updates = materialize(
        mergeable_events(bronze).select(
            "event_id", "event_type", "event_ts", "country", "amount"
        )
    )
    target = UpsertTarget(table, daily_revenue(updates).schema, "event_date")
    old, new = (
        _orders_with_date(df.select(updates.columns)) for df in (silver, updates)
    )
    is_affected = target.is_in(
        target.partitions_of(old.join(updates, "event_id", "semi").union(new))
    )
    recomputed = daily_revenue(
        old.where(is_affected).join(updates, "event_id", "anti").union(new)
    )

    combined = union_all(
        df.withColumnsRenamed(
            {"orders": f"{prefix}_orders", "revenue": f"{prefix}_revenue"}
        )
        for prefix, df in (
            ("old", table.read().where(is_affected)),
            ("new", recomputed),
        )
    )
    comparison = materialize(
        combined.groupBy(_REVENUE_KEYS).agg(
            *[zero_if_null(F.sum(name)).alias(name) for name in _METRIC_COLUMNS]
        )
    )
    changed = comparison.where("old_orders != new_orders OR old_revenue != new_revenue")

    changed_partitions = target.partitions_of(changed)
    if changed_partitions:
        remaining = comparison.where(
            target.is_in(changed_partitions) & (col("new_orders") > 0)
        )
        restated = remaining.select(*_REVENUE_KEYS, "new_orders", "new_revenue").toDF(
            *recomputed.columns
        )
        target.rewrite(restated, may_empty=changed_partitions)
    return changed


def _orders_with_date(events: DataFrame) -> DataFrame:
    return events.where(is_order()).withColumn("event_date", utc_date("event_ts"))


def daily_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and countries whose reported revenue is restated by the archived Bronze."""
    silver = archive.silver_history(spark, data_dir)
    table = Lake.scratch(spark).table("gold", "daily_revenue")
    write_daily_revenue(silver, table)
    return restate_daily_revenue(silver, archive.bronze_events(spark, data_dir), table)
