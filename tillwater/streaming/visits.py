"""Sessionize each user's events into visits separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tillwater.functions.events import is_order, order_amount
from tillwater.functions.numbers import (
    MONEY_TYPE,
    money,
    zero_if_null,
    outsized,
    combine_amount_totals,
)
from tillwater.functions.time import to_interval_string
from tillwater.sources import archive
from tillwater.sources.replay import replay_events
from tillwater.storage.lake import Lake, Table
from tillwater.storage.scratch import materialize
from tillwater.streaming.on_time import filter_on_time, start_side_output
from tillwater.streaming.runner import await_queries, read_state, start_append

VISIT_GAP = timedelta(minutes=30)

# Spark's state holds the grouping columns, then the aggregation buffers (two for a decimal sum).
_STATE_BUFFERS = ["max", "count", "count", "sum", "sum", "isEmpty"]
_STATE_LAYOUT = (
    "struct<user_id: string, session_window: struct<start: timestamp, end: timestamp>, "
    "ended_at: timestamp, events: long, orders: long, outsized: double, "
    f"exact: {MONEY_TYPE.simpleString()}, has_no_amount: boolean>"
)


def visit_table(lake: Lake) -> Table:
    """Return the table of finalized visits, which on-time events can no longer change."""
    return lake.table("live", "visits")


def start_visits(
    silver: DataFrame, lake: Lake, interval: timedelta | None = None
) -> list[StreamingQuery]:
    """Append finalized visits and evict their state. Only a gap over `VISIT_GAP` ends a visit."""
    session_window = F.session_window("event_ts", to_interval_string(VISIT_GAP))
    sessions = (
        filter_on_time(silver)
        .groupBy("user_id", session_window)
        .agg(
            F.max("event_ts").alias("ended_at"),
            count("*").alias("events"),
            count_if(is_order()).alias("orders"),
            F.sum(outsized(order_amount())).alias("outsized"),
            F.sum(money(order_amount())).alias("exact"),
        )
    )
    table = visit_table(lake)
    return [
        start_append(_sessions_to_visits(sessions), table, interval),
        start_side_output(silver, lake, table.name, interval),
    ]


def current_visits(lake: Lake) -> DataFrame:
    """Return finalized visits plus the open visits in the state store. Call between runs."""
    table = visit_table(lake)
    finalized_visits = table.read()
    state = read_state(table)
    if state is None:
        return finalized_visits
    buffer_names = state.schema["value"].dataType.names[2:]
    if buffer_names != _STATE_BUFFERS:
        raise RuntimeError(
            f"this version of Spark keeps open visits in another form: {buffer_names}"
        )
    open_sessions = state.select(col("value").cast(_STATE_LAYOUT)).select("value.*")
    return finalized_visits.unionByName(materialize(_sessions_to_visits(open_sessions)))


def _sessions_to_visits(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "user_id",
        col("session_window.start").alias("started_at"),
        "ended_at",
        "events",
        "orders",
        zero_if_null(combine_amount_totals("exact", "outsized")).alias("revenue"),
    )


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Silver and return all visits, including those still open when the replay ends."""
    lake = Lake.scratch(spark)
    for silver in replay_events(archive.silver_history(spark, data_dir)):
        await_queries(start_visits(silver, lake))
    return current_visits(lake)
