"""Per-key event aggregates over a trailing time window.

A range join would pair every row with every event in its window, and a sliding window frame is
re-aggregated for each row; both are quadratic for a hot key. Instead, each event adds its weight
when it occurs and subtracts it when it expires, so a running sum gives the window total.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, unix_micros, when

from tillwater.functions.numbers import zero_if_null
from tillwater.functions.time import to_micros
from tillwater.operators.ordered import (
    MaxSoFar,
    WindowMeasure,
    SumSoFar,
    add_window_measures,
)

# Sort order at equal timestamps: expire old events, add new events, then evaluate the window.
_LEAVES, _ENTERS, _LOOKS = -1, 1, 2


def add_lookback_metrics(
    events: DataFrame,
    keys: Sequence[str],
    lookback: timedelta,
    *,
    looks: Column,
    counts: Column,
    sums: Mapping[str, Column],
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return events matching `looks`, with lookback metrics over the events matching `counts`.

    Each window covers events with the same key in (`event_ts` - `lookback`, `event_ts`].
    `sums` maps output columns to weights to sum, giving 0 for an empty window. `latest` maps
    output columns to values from the latest event by `event_ts` and `event_id`, giving null for
    an empty window.
    """
    actions = array(when(counts, _LEAVES), when(counts, _ENTERS), when(looks, _LOOKS))
    action = col("_action")
    offset_micros = when(action == _LEAVES, to_micros(lookback)).otherwise(0)
    timeline = (
        events.withColumn("_action", explode(actions))
        .where(action.isNotNull())
        .withColumn("_at", unix_micros("event_ts") + offset_micros)
    )

    def to_delta(weight: Column) -> Column:
        return when(action == _ENTERS, weight).when(action == _LEAVES, -weight)

    measures: dict[str, WindowMeasure] = {"_in_span": SumSoFar(to_delta(lit(1)))}
    output_cols = {}
    for name, weight in sums.items():
        measures[name] = SumSoFar(to_delta(weight))
        output_cols[name] = zero_if_null(name)
    for name, value in (latest or {}).items():
        entry = struct("_at", "event_id", value.alias("value"))
        measures[name] = MaxSoFar(when(action == _ENTERS, entry))
        output_cols[name] = when(col("_in_span") > 0, col(name)["value"])

    windowed = add_window_measures(
        timeline, keys, ["_at", "_action", "event_id"], **measures
    )
    return (
        windowed.where(action == _LOOKS)
        .withColumns(output_cols)
        .select(*events.columns, *output_cols)
    )
