"""Time-series KPIs. Windows run over daily or weekly rows, so the date range bounds their size."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    grouping_id,
    lead,
    least,
    lit,
    sequence,
    some,
    when,
)

from tillwater.functions.events import (
    funnel_count_aggs,
    is_order,
    order_amount,
    sum_columns,
)
from tillwater.functions.numbers import (
    add_subtotals,
    subtotal_to_double,
    zero_if_null,
    ratio,
    rounded_ratio,
    money_subtotal,
)
from tillwater.functions.time import utc_date, week_start
from tillwater.operators.joins import union_all
from tillwater.sources import archive

ACTIVITY_SPANS = (1, 7, 30)


def kpis_by_day(silver: DataFrame) -> DataFrame:
    """Compute funnel counts, users, buyers, revenue and cumulative revenue per day and country."""
    group_keys = ["event_date", "country"]
    per_user = (
        silver.withColumn("event_date", utc_date("event_ts"))
        .groupBy(*group_keys, "user_id")
        .agg(
            *funnel_count_aggs(),
            money_subtotal(order_amount()).alias("revenue"),
            count_if(is_order() & col("amount").isNotNull()).alias("amounts"),
        )
    )
    per_day = per_user.groupBy(group_keys).agg(
        *sum_columns("views", "carts", "orders", "amounts"),
        add_subtotals("revenue").alias("revenue"),
        count("*").alias("users"),
        count_if(col("orders") > 0).alias("buyers"),
    )
    cumulative_window = Window.partitionBy("country").orderBy("event_date")
    cumulative_revenue = subtotal_to_double(
        add_subtotals("revenue", over=cumulative_window)
    )
    return per_day.select(
        *group_keys,
        "views",
        "carts",
        "orders",
        "users",
        "buyers",
        ratio(col("buyers") * 100, "users").alias("conversion_pct"),
        zero_if_null(subtotal_to_double("revenue")).alias("revenue"),
        ratio(subtotal_to_double("revenue"), "amounts").alias("avg_basket"),
        zero_if_null(cumulative_revenue).alias("revenue_to_date"),
    )


def revenue_subtotals(silver: DataFrame) -> DataFrame:
    """Build a cube of orders, buyers and revenue over week, country and device, per currency.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for week, 2 for country and 1 for
    device. Orders are pre-aggregated per buyer before expanding into the eight grouping sets.
    """
    dimensions = ["week_start", "country", "device_type"]
    per_buyer = (
        silver.where(is_order())
        .withColumn("week_start", week_start("event_ts"))
        .groupBy("currency", *dimensions, "user_id")
        .agg(
            count("*").alias("orders"),
            money_subtotal(order_amount()).alias("spent"),
            count("amount").alias("amounts"),
        )
    )
    grouping_sets = [
        ["currency", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    cube = per_buyer.groupingSets(grouping_sets, "currency", *dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *sum_columns("orders"),
        count_distinct("user_id").alias("buyers"),
        subtotal_to_double(add_subtotals("spent")).alias("revenue"),
        ratio(subtotal_to_double(add_subtotals("spent")), F.sum("amounts")).alias(
            "avg_basket"
        ),
    )
    metric_cols = ["orders", "buyers", "revenue", "avg_basket"]
    return cube.select("currency", "rolled_up", *dimensions, *metric_cols)


def weekly_cohorts(silver: DataFrame) -> DataFrame:
    """Compute weekly retention, buyers and revenue for user cohorts defined by first-seen week."""
    user_weeks = silver.groupBy("user_id", week_start("event_ts").alias("week")).agg(
        some(is_order()).alias("ordered"), money_subtotal(order_amount()).alias("spent")
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    cohorts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_offset)
        .agg(
            count("*").alias("active_users"),
            count_if("ordered").alias("buyers"),
            zero_if_null(subtotal_to_double(add_subtotals("spent"))).alias("revenue"),
        )
    )
    # Every member is active in the cohort's first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohorts.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_users"),
        "active_users",
        "buyers",
        ratio("active_users", cohort_size).alias("retention"),
        "revenue",
    )


def active_users(silver: DataFrame) -> DataFrame:
    """Count exact distinct users over rolling 1, 7 and 30-day windows, and buyers over 30 days.

    Each active day starts an interval that ends before the user's next active day, so a user is
    counted once per date. Identical intervals are aggregated before they are exploded into dates,
    which avoids a 30-fold fan-out per user.
    """
    max_days = max(ACTIVITY_SPANS)
    user_days = silver.groupBy("user_id", utc_date("event_ts").alias("day")).agg(
        some(is_order()).alias("ordered")
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    next_active_day = lead("day").over(user_window)
    last_order_day = F.max(when(col("ordered"), col("day"))).over(user_window)
    intervals = user_days.select(
        "day",
        least(datediff(next_active_day, "day"), lit(max_days)).alias("length"),
        least(datediff("day", last_order_day), lit(max_days)).alias("since_order"),
    )
    exploded = (
        intervals.groupBy(intervals.columns)
        .count()
        .withColumn("idle", explode(sequence(lit(0), col("length") - 1)))
    )
    idle_days, users = col("idle"), col("count")
    per_date = exploded.groupBy(date_add("day", idle_days).alias("event_date")).agg(
        *[
            F.sum(when(idle_days < days, users)).alias(f"users_{days}d")
            for days in ACTIVITY_SPANS
        ],
        zero_if_null(
            F.sum(when(idle_days + col("since_order") < max_days, users))
        ).alias("buyers_30d"),
    )
    conversion_pct = ratio(col("buyers_30d") * 100, "users_30d")
    return per_date.where(col("users_1d") > 0).withColumn(
        "conversion_30d_pct", conversion_pct
    )


def conversion_by_load_date(silver: DataFrame) -> DataFrame:
    """Reconstruct the overall Gold conversion rate as of the end of each load date.

    Gold is overwritten on refresh, so it does not retain this history. A user is counted from the
    load date of their first event, and as converted from the load date of their first order.
    """
    load_date = utc_date("ingested_at")
    first_dates = silver.groupBy("user_id").agg(
        F.min(load_date).alias("users"),
        F.min(when(is_order(), load_date)).alias("converted_users"),
    )
    entries = union_all(
        [
            first_dates.unpivot(
                [], ["users", "converted_users"], "joins", "ingest_date"
            ).dropna(),
            silver.select(load_date.alias("ingest_date")),
        ]
    )
    running_totals = [
        F.sum(count_if(col("joins") == name))
        .over(Window.orderBy("ingest_date"))
        .alias(name)
        for name in ("users", "converted_users")
    ]
    rate = rounded_ratio(col("converted_users") * 100, col("users"))
    return (
        entries.groupBy("ingest_date")
        .agg(*running_totals)
        .withColumn("rate_rounded", rate)
    )


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard KPIs per day and country from the Silver archive."""
    return kpis_by_day(archive.silver_history(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue with all subtotals from the Silver archive, separately for each currency."""
    return revenue_subtotals(archive.silver_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention from the Silver archive."""
    return weekly_cohorts(archive.silver_history(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users in the Silver archive."""
    return active_users(archive.silver_history(spark, data_dir))


def conversion_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard conversion rate as of each load date in the Silver archive."""
    return conversion_by_load_date(archive.silver_history(spark, data_dir))
