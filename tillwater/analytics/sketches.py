"""Approximate aggregates from fixed-size sketches, built per task and merged by Spark.

A large scan has a million tasks, which produce too many sketches for a single task to merge.
Merging therefore runs in two stages: first per `_task_group`, then across groups.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    xxhash64,
)

from tillwater.functions.events import is_order, is_view, sum_columns
from tillwater.functions.numbers import integer_divide
from tillwater.functions.time import utc_date
from tillwater.sources import archive
from tillwater.storage.lake import Lake
from tillwater.storage.scratch import materialize

# Sketches with 2^14 buckets estimate distinct users with a standard error of 0.8%.
SKETCH_BITS = 14
# Quantile sketches of this size have a rank error below 0.15% at 99% confidence.
QUANTILE_SKETCH_SIZE = 2_000
BASKET_PERCENTILES = (50, 90, 99)
TRAFFIC_FIELDS = ("user_id", "session_id", "product_id")
_TASKS_PER_GROUP = 1_000


def daily_user_sketches(silver: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of users per day and country."""
    partials = silver.groupBy(
        utc_date("event_ts").alias("day"), "country", _task_group()
    ).agg(
        F.count("*").alias("events"),
        hll_sketch_agg(_user_sketch_key(), SKETCH_BITS).alias("users"),
    )
    return partials.groupBy("day", "country").agg(
        *sum_columns("events"), hll_union_agg("users").alias("users")
    )


def users_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up event counts and estimated users per country by day, week, month and all time."""
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
        "all": lit(None).cast("date"),
    }
    periods = sketches.withColumns(period_starts).unpivot(
        ["country", "events", "users"], list(period_starts), "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start", "country").agg(
        *sum_columns("events"),
        hll_sketch_estimate(hll_union_agg("users")).alias("users"),
    )


def basket_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate order amount percentiles per country and device using KLL sketches."""
    group_keys = ["country", "device_type"]
    orders = silver.where(is_order() & col("amount").isNotNull())
    partials = orders.groupBy(*group_keys, _task_group()).agg(
        F.count("*").alias("orders"),
        kll_sketch_agg_double("amount", QUANTILE_SKETCH_SIZE).alias("amounts"),
    )
    merged_sketch = kll_merge_agg_double("amounts", QUANTILE_SKETCH_SIZE)
    estimates = [
        kll_sketch_get_quantile_double(merged_sketch, lit(percent / 100)).alias(
            f"p{percent}"
        )
        for percent in BASKET_PERCENTILES
    ]
    return partials.groupBy(group_keys).agg(*sum_columns("orders"), *estimates)


def heavy_hitters(bronze: DataFrame, share: float = 0.001) -> DataFrame:
    """Find the users, sessions and products that account for at least `share` of the rows.

    A single pass builds a frequent-items sketch per field. With 20 / `share` counters, the
    estimation error is below a quarter of `share`, so the threshold is set at three quarters.
    Every value that reaches `share` is returned, and none below half of it.
    """
    num_counters = lit(math.ceil(20 / share))
    top_k = lit(math.ceil(2 / share))
    field_values = bronze.unpivot([], list(TRAFFIC_FIELDS), "field", "value").dropna()
    partials = field_values.groupBy("field", _task_group()).agg(
        F.count("*").alias("total_rows"),
        call_function("approx_top_k_accumulate", col("value"), num_counters).alias(
            "sketch"
        ),
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_items = call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        partials.groupBy("field")
        .agg(top_items.alias("top"), *sum_columns("total_rows"))
        .select("field", inline("top").alias("value", "estimated_rows"), "total_rows")
        .where(col("estimated_rows") >= col("total_rows") * share * 0.75)
    )


def audience_overlap(silver: DataFrame, count: int = 50) -> DataFrame:
    """Estimate viewer union and intersection sizes per pair of the `count` most viewed products."""
    views = silver.where(is_view() & col("product_id").isNotNull())
    most_viewed = (
        views.groupBy("product_id").count().orderBy(desc("count"), "product_id")
    )
    top_product_ids = [row.product_id for row in most_viewed.limit(count).collect()]
    audiences = materialize(
        views.where(col("product_id").isin(top_product_ids))
        .groupBy("product_id", _task_group())
        .agg(theta_sketch_agg(_user_sketch_key(), SKETCH_BITS).alias("users"))
        .groupBy("product_id")
        .agg(theta_union_agg("users", SKETCH_BITS).alias("users"))
    )
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    return (
        audiences.toDF("product_a", "audience_a")
        .withColumn("product_b", explode(lit(top_product_ids).cast("array<string>")))
        .where(col("product_a") < col("product_b"))
        .join(audiences.toDF("product_b", "audience_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            union_size.alias("either_users"),
            least(intersection_size, union_size).alias("both_users"),
        )
    )


def _task_group() -> Column:
    return integer_divide(spark_partition_id(), _TASKS_PER_GROUP).alias("task_group")


def _user_sketch_key() -> Column:
    """Hash the user ID, because sketches ignore the empty string, which is a valid ID."""
    return xxhash64("user_id")


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per period in the Silver archive, using persisted daily sketches."""
    table = Lake.scratch(spark).table("gold", "daily_user_sketches")
    table.replace(daily_user_sketches(archive.silver_history(spark, data_dir)))
    return users_by_period(table.read())


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order amounts in the Silver archive."""
    return basket_quantiles(archive.silver_history(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent users, sessions and products in the Bronze archive."""
    return heavy_hitters(archive.bronze_events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience overlap among the 50 most viewed products in the Silver archive."""
    return audience_overlap(archive.silver_history(spark, data_dir))
