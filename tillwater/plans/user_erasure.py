"""Enforce the personal data retention policy by erasing inactive users."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    substring_index,
    timestamp_micros,
    unix_date,
    when,
)

from tillwater.concurrency import side_by_side
from tillwater.errors import ErasureIncomplete
from tillwater.functions.numbers import money_sum, zero_if_null
from tillwater.functions.time import DAY, to_micros, utc_date
from tillwater.layers.gold import CONVERSION, KPIS, refresh_gold
from tillwater.layers.merge import compact_corrections
from tillwater.operators.joins import union_all
from tillwater.schema import GUEST_USER
from tillwater.sources import archive
from tillwater.storage.lake import Lake, Table
from tillwater.storage.scratch import materialize, scratch_scope

_TABLE_DATE_KEYS = ["table_name", "ingest_date"]


def erase_inactive_users(
    bronze_tables: Sequence[Table], silver: Table, lake: Lake, cutoff: datetime
) -> DataFrame:
    """Erase users last ingested before `cutoff`, along with anonymous rows from their sessions.

    Rebuilds Gold and purges earlier table versions. Returns the `own_rows` and `linked_rows`
    erased per table and ingest date. Session ids are persisted until the erasure completes,
    because a rerun could not derive them once their users' rows are deleted from a table.
    """
    tables = [*bronze_tables, silver]
    sessions = lake.table("privacy", "sessions_to_erase")
    report = lake.table("privacy", "last_erasure")
    compact_corrections(silver)
    with scratch_scope():
        activity = union_all(map(_user_load_times, tables))
        last_seen = activity.where(~_is_anonymous()).groupBy("user_id")
        last_seen = last_seen.agg(F.max("loaded_at").alias("loaded_at"))
        inactive_users = materialize(
            last_seen.where(col("loaded_at") < cutoff).select("user_id")
        )
        user_rows = activity.join(inactive_users, "user_id", "left_semi")
        sessions.append(
            user_rows.where(col("session_id") != "").select("session_id").distinct()
        )
        session_ids = materialize(sessions.read().distinct())

        per_day = _with_erasure_reason(activity, inactive_users, session_ids).where(
            col("erased_as").isNotNull()
        )
        per_day = per_day.groupBy(
            "table_name", utc_date("loaded_at").alias("ingest_date")
        )
        counts = [
            count_if(col("erased_as") == x).alias(f"{x}_rows")
            for x in ("own", "linked")
        ]
        report.replace(per_day.agg(*counts))
        affected = {
            name for (name,) in report.read().select("table_name").distinct().collect()
        }

        def erase_from_table(table: Table) -> None:
            if table.full_name in affected:
                retained = _with_erasure_reason(
                    table.read(), inactive_users, session_ids
                ).where(col("erased_as").isNull())
                table.replace(
                    retained.select(table.read().columns), table.partitioned_by()
                )
            table.clear_earlier_versions()

        side_by_side(lake.spark, erase_from_table, tables)
        refresh_gold(silver.read(), lake)
        for kpi in KPIS:
            kpi.table(lake).clear_earlier_versions()
        _require_users_erased(inactive_users, [*tables, CONVERSION.table(lake)])
        sessions.replace(session_ids.limit(0))
        sessions.clear_earlier_versions()
    return report.read()


def remaining_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct user count and total amount per table and ingest date."""
    rows = union_all(
        df.select(lit(name).alias("table_name"), "ingested_at", "user_id", "amount")
        for name, df in tables.items()
    )
    return rows.groupBy("table_name", utc_date("ingested_at").alias("ingest_date")).agg(
        count("*").alias("rows_left"),
        count_distinct("user_id").alias("users_left"),
        zero_if_null(money_sum("amount")).alias("amount_left"),
    )


def _is_anonymous() -> Column:
    return coalesce("user_id", lit("")).isin("", GUEST_USER)


def _user_load_times(table: Table) -> DataFrame:
    """Return each row's user, session and load time, falling back to the end of `ingest_date`."""
    df = table.read()
    loaded_at = lit(None).cast("timestamp")
    if "ingested_at" in df.columns:
        loaded_at = col("ingested_at")
    elif "ingest_date" in df.columns:
        next_day = (unix_date("ingest_date") + 1).cast("long")
        loaded_at = timestamp_micros(next_day * to_micros(DAY) - 1)
    table_name = lit(table.full_name).alias("table_name")
    return df.select(table_name, "user_id", "session_id", loaded_at.alias("loaded_at"))


def _with_erasure_reason(
    df: DataFrame, users: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Add `erased_as`: own, linked, or null for a retained row."""
    flagged = df.join(users.withColumn("is_due", lit(True)), "user_id", "left")
    flagged = flagged.join(
        sessions.withColumn("is_linked", lit(True)), "session_id", "left"
    )
    reason = when(col("is_due"), "own").when(
        col("is_linked") & _is_anonymous(), "linked"
    )
    return flagged.withColumn("erased_as", reason)


def _require_users_erased(erased_users: DataFrame, tables: Sequence[Table]) -> None:
    users = union_all(
        t.read().select("user_id", lit(t.full_name).alias("name")) for t in tables
    )
    matches = (
        users.join(erased_users, "user_id", "left_semi")
        .select("name")
        .distinct()
        .collect()
    )
    if matches:
        raise ErasureIncomplete(
            f"erased users remain in {', '.join(row.name for row in matches)}"
        )


def user_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users inactive since 2026-05-11 from archive copies; count erased and retained rows."""
    lake = Lake.scratch(spark)
    copies = {
        lake.table("bronze", "bronze_events"): archive.bronze_events(spark, data_dir),
        lake.table("bronze", "bronze_stream_events"): archive.bronze_stream_events(
            spark, data_dir
        ),
        lake.table("silver", "silver_history"): archive.silver_history(spark, data_dir),
    }
    side_by_side(spark, lambda table: table.replace(copies[table]), list(copies))
    *bronze_tables, silver = copies
    erased = erase_inactive_users(
        bronze_tables, silver, lake, datetime(2026, 5, 11, tzinfo=UTC)
    )
    erased = erased.withColumn("table_name", substring_index("table_name", ".", -1))
    remaining = remaining_rows({table.name: table.read() for table in copies})
    return erased.join(remaining, _TABLE_DATE_KEYS, "full").fillna(0)
