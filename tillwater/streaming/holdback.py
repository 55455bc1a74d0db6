"""Streaming jobs that evaluate each event against nearby events in event time.

A stream-stream join would emit every pair of nearby events, and per-user state would skew all
guest events into one task. Here the state store buffers each event separately, under its own time
period and any period that needs it as context. Once the watermark passes a period and its
lookback and lookahead margins, Spark emits all their events in one micro-batch and evicts them
from state, and a batch operator computes their final results.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from tillwater.functions.time import HOUR, to_interval_string, to_micros, micros_between
from tillwater.storage.lake import Lake, Table
from tillwater.storage.scratch import cached, materialize
from tillwater.storage.upserts import UpsertTarget
from tillwater.streaming.on_time import filter_on_time, start_side_output
from tillwater.streaming.runner import await_queries, read_state, start_foreach_batch

STANDING = "standing"
FINAL = "final"
PROVISIONAL = "provisional"


@dataclass(frozen=True)
class HoldbackJob:
    """A job that evaluates each event using a lookback (`before`) and a lookahead (`after`).

    `select` picks the rows and columns to buffer. `judge` receives them with two extra columns:
    `period`, which it must add to its keys, and `is_judged`, which is false for context-only rows.
    It returns rows matching `result_schema`, keyed by the first column. A longer `period` buffers
    fewer events twice, but delays final results.
    """

    name: str
    select: Callable[[DataFrame], DataFrame]
    judge: Callable[[DataFrame], DataFrame]
    result_schema: str
    period: timedelta = HOUR
    before: timedelta = timedelta(0)
    after: timedelta = timedelta(0)

    def table(self, lake: Lake) -> Table:
        """Return the output table: one row per result, partitioned into `final` and `provisional`."""
        return lake.table("live", self.name)

    def run(self, silver: DataFrame, lake: Lake) -> None:
        """Process new on-time Silver rows, route the rest to the side output, and stop.

        Final results are appended. Events still in state are then evaluated and their results
        replace the provisional ones, so results are available even if the source goes idle.
        """
        schema = StructType.fromDDL(self.result_schema).add(STANDING, "string")
        target = UpsertTarget(self.table(lake), schema, STANDING)
        window_duration = self.before + self.period + self.after
        window = F.window(
            "event_ts",
            to_interval_string(window_duration),
            to_interval_string(self.period),
        )
        events = self.select(filter_on_time(silver)).select(
            "event_ts", struct("*").alias("event")
        )
        buffered_events = events.groupBy(window, "event").count()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) as emitted_events:
                if emitted_events.count():
                    self._make_final(
                        materialize(self._results(emitted_events, FINAL)),
                        target,
                        batch_id,
                    )

        query = start_foreach_batch(
            buffered_events, write_batch, target.table, None, output_mode="append"
        )
        await_queries([query, start_side_output(silver, lake, self.name, None)])
        if (state := read_state(target.table)) is not None:
            provisional = self._results(materialize(state.select("key.*")), PROVISIONAL)
            target.rewrite(provisional, may_empty=[PROVISIONAL])

    def current(self, lake: Lake) -> DataFrame:
        """Return all stored results, both final and provisional."""
        return self.table(lake).read().drop(STANDING)

    def _make_final(
        self, results: DataFrame, target: UpsertTarget, batch_id: int
    ) -> None:
        """Append final results, deleting their provisional rows first so a crash leaves no duplicates."""
        provisional = target.stored([PROVISIONAL])
        if not provisional.isEmpty():
            still_provisional = provisional.join(
                results, results.columns[0], "left_anti"
            )
            target.rewrite(still_provisional, may_empty=[PROVISIONAL])
        target.table.append_batch(results, batch_id, STANDING)

    def _results(self, buffered_events: DataFrame, status: str) -> DataFrame:
        period_offset = micros_between("window.start", "event.event_ts") - to_micros(
            self.before
        )
        in_period = (period_offset >= 0) & (period_offset < to_micros(self.period))
        period = col("window.start").alias("period")
        results = self.judge(
            buffered_events.select("event.*", period, in_period.alias("is_judged"))
        )
        return results.withColumn(STANDING, lit(status))
