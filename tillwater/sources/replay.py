"""Replay archived rows to incremental jobs.

Rows are split into deliveries by arrival time. Each generator makes one delivery available,
then yields so that the caller can run its job, which resumes from its last checkpoint.
Rows with the same arrival timestamp are never split across deliveries. The replayed files are
deleted after the last run.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tillwater.functions.numbers import integer_divide
from tillwater.functions.time import to_micros
from tillwater.operators.joins import union_all
from tillwater.sources.landing import write_landing
from tillwater.storage.scratch import temporary_folder

# Each event delivery is one micro-batch, so larger archives need more deliveries. Landing files
# and log records need no such limit, because their readers cap each batch by size.
EVENTS_PER_DELIVERY = 100_000_000


@dataclass(frozen=True)
class _Arrivals:
    """Arrival time range (`length` microseconds starting at `first`) and row count."""

    first: int
    length: int
    rows: int

    @classmethod
    def of(cls, rows: DataFrame, arrival_col: str) -> "_Arrivals":
        min_micros, max_micros, count = rows.agg(
            unix_micros(F.min(arrival_col)),
            unix_micros(F.max(arrival_col)),
            F.count("*"),
        ).first()
        return (
            cls(min_micros, max_micros + 1 - min_micros, count)
            if count
            else cls(0, 1, 0)
        )

    def period_length(self, num_periods: int) -> int:
        return -(-self.length // num_periods)

    def period_of(self, ts_col: Column | str, num_periods: int) -> Column:
        return integer_divide(
            unix_micros(ts_col) - self.first, self.period_length(num_periods)
        )

    def deliveries(self, at_least: int) -> int:
        return max(at_least, math.ceil(self.rows / EVENTS_PER_DELIVERY))


def delivery_periods(
    rows: DataFrame, arrival_col: str, deliveries: int = 2
) -> list[Column]:
    """Return predicates on `arrival_col` that split rows into consecutive equal-length periods."""
    arrival_stats = _Arrivals.of(rows, arrival_col)
    period_micros = arrival_stats.period_length(deliveries)

    def get_start(period: int) -> Column:
        return timestamp_micros(lit(arrival_stats.first + period * period_micros))

    ts = col(arrival_col)
    return [(ts >= get_start(i)) & (ts < get_start(i + 1)) for i in range(deliveries)]


@contextmanager
def landed(lines: DataFrame) -> Iterator[str]:
    """Write all archived lines to a temporary landing directory and yield its path."""
    with temporary_folder(lines.sparkSession, "landing") as landing_dir:
        write_landing(lines, landing_dir)
        yield landing_dir


def replay_landing(lines: DataFrame, deliveries: int = 2) -> Iterator[str]:
    """Replay archived lines as date-partitioned files, yielding the directory per delivery."""
    with temporary_folder(lines.sparkSession, "landing") as landing_dir:
        for predicate in delivery_periods(lines, "landed_at", deliveries):
            write_landing(lines.where(predicate), landing_dir)
            yield landing_dir


def replay_log(
    records: DataFrame, deliveries: int = 2, parts: int = 1
) -> Iterator[str]:
    """Replay archived log records, yielding the directory after each delivery of `parts` writes."""
    with temporary_folder(records.sparkSession, "log") as log_dir:
        predicates = delivery_periods(records, "arrived_at", deliveries * parts)
        for parts_written, predicate in enumerate(predicates, start=1):
            records.where(predicate).write.mode("append").parquet(log_dir)
            if parts_written % parts == 0:
                yield log_dir


def replay_events(events: DataFrame, at_least: int = 2) -> Iterator[DataFrame]:
    """Replay Bronze or Silver rows in `ingested_at` order, yielding a stream per delivery."""
    for (stream,) in replay_together([events], at_least):
        yield stream


def replay_with_pause(
    events: DataFrame, cutoff: datetime
) -> Iterator[tuple[DataFrame, bool]]:
    """Like `replay_events`, but split at `cutoff`. Yields `(stream, is_after_cutoff)` pairs."""
    arrival_stats = _Arrivals.of(events, "ingested_at")
    num_periods = arrival_stats.deliveries(at_least=1)
    offset_micros = (
        to_micros(cutoff - datetime.fromtimestamp(0, UTC)) - arrival_stats.first
    )
    cutoff_period = min(
        offset_micros // arrival_stats.period_length(num_periods), num_periods - 1
    )
    is_after_cutoff = (col("ingested_at") >= cutoff).cast("int")
    delivery_id = arrival_stats.period_of("ingested_at", num_periods) + is_after_cutoff
    for index, (stream,) in enumerate(_deliver([events], delivery_id, num_periods + 1)):
        yield stream, index > cutoff_period


def replay_together(
    tables: Sequence[DataFrame], at_least: int = 2
) -> Iterator[list[DataFrame]]:
    """Replay several tables aligned on `ingested_at`, yielding one stream per table."""
    timestamps_df = union_all(table.select("ingested_at") for table in tables)
    arrival_stats = _Arrivals.of(timestamps_df, "ingested_at")
    deliveries = arrival_stats.deliveries(at_least)
    return _deliver(
        tables, arrival_stats.period_of("ingested_at", deliveries), deliveries
    )


def _deliver(
    tables: Sequence[DataFrame], delivery_id: Column, deliveries: int
) -> Iterator[list[DataFrame]]:
    """Write each table once, partitioned by delivery, then expose one more partition per yield."""
    spark = tables[0].sparkSession
    with temporary_folder(spark, "deliveries") as replay_dir:
        for index, table in enumerate(tables):
            writer = table.withColumn("delivery", delivery_id).write.partitionBy(
                "delivery"
            )
            writer.parquet(f"{replay_dir}/{index}")
        for num_delivered in range(1, deliveries + 1):
            pattern = f"delivery={{{','.join(map(str, range(num_delivered)))}}}"
            yield [
                spark.readStream.schema(table.schema).parquet(
                    f"{replay_dir}/{index}/{pattern}"
                )
                for index, table in enumerate(tables)
            ]
