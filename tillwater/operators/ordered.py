"""Skew-tolerant window functions over the ordered rows of each key.

A Spark window sorts all rows of a key in one task, and the guest user or a crawler can account
for a third of a table. `add_window_measures` gives the same results without that bottleneck:

1. Count the rows and sample their sort keys to detect skewed keys.
2. Range-partition those keys into chunks, and evaluate the window within each chunk.
3. Aggregate each chunk to one summary row, evaluate the same window over the summaries, and join
   back what each chunk needs from the others: the previous row, the running total, and so on.

The sample only determines chunk boundaries, so results are exact. Boundaries and summaries are
broadcast; there are at most about `_MAX_CHUNKS` of them, regardless of table size. If no key is
skewed, the plan is a plain window.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillwater.operators.joins import join_null_safe

# Keys with fewer rows than this setting are not worth splitting into chunks.
MIN_CHUNK_ROWS_SETTING = "spark.tillwater.minChunkRows"
_DEFAULT_MIN_CHUNK_ROWS = 25_000
_CHUNKS_PER_PARTITION = 8
_MAX_CHUNKS = 65_536
_SAMPLES_PER_CHUNK = 16


class _WindowSpecs:
    """Unordered, ascending and descending window specs over the same partition keys."""

    def __init__(self, keys: Sequence[str], order_by: Sequence[str]):
        self.whole = Window.partitionBy(*keys)
        self.forward = self.whole.orderBy(*order_by)
        self.backward = self.whole.orderBy(*[desc(name) for name in order_by])


class WindowMeasure(ABC):
    """A window function that can be evaluated per chunk and merged across chunks."""

    def __init__(self, value: Column | str):
        self.value = col(value) if isinstance(value, str) else value

    @abstractmethod
    def within(self, rows: _WindowSpecs) -> Column:
        """Return the partial result from the row's own chunk."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the per-chunk aggregate that other chunks need."""

    @abstractmethod
    def across(self, summary: Column, chunks: _WindowSpecs) -> Column:
        """Return the partial result from other chunks."""

    @abstractmethod
    def combine(self, within: Column, across: Column) -> Column:
        """Merge the two partial results. Either may be null."""


class Previous(WindowMeasure):
    """The previous row's value, or null for the first row."""

    def within(self, rows: _WindowSpecs) -> Column:
        return self.across(self._boxed(), rows)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self._boxed(), sort_key)

    def across(self, summary: Column, chunks: _WindowSpecs) -> Column:
        return lag(summary).over(chunks.forward)

    def combine(self, within: Column, across: Column) -> Column:
        return coalesce(within, across)["value"]

    def _boxed(self) -> Column:
        """Wrap the value in a struct to distinguish a null value from a chunk boundary."""
        return struct(self.value.alias("value"))


class Next(Previous):
    """The next row's value, or null for the last row."""

    def summary(self, sort_key: Column) -> Column:
        return min_by(self._boxed(), sort_key)

    def across(self, summary: Column, chunks: _WindowSpecs) -> Column:
        return lead(summary).over(chunks.forward)


class SumSoFar(WindowMeasure):
    """The sum over the current and all preceding rows."""

    def within(self, rows: _WindowSpecs) -> Column:
        return F.sum(self.value).over(
            rows.forward.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def across(self, summary: Column, chunks: _WindowSpecs) -> Column:
        return F.sum(summary).over(
            chunks.forward.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, within: Column, across: Column) -> Column:
        return coalesce(within + across, within, across)


class MaxSoFar(WindowMeasure):
    """The maximum over the current and all preceding rows, ignoring nulls."""

    def within(self, rows: _WindowSpecs) -> Column:
        return F.max(self.value).over(
            rows.forward.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def across(self, summary: Column, chunks: _WindowSpecs) -> Column:
        return F.max(summary).over(
            chunks.forward.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, within: Column, across: Column) -> Column:
        return greatest(within, across)


class MinFromHere(WindowMeasure):
    """The minimum over the current and all following rows, ignoring nulls."""

    def within(self, rows: _WindowSpecs) -> Column:
        # Spark recomputes an unbounded-following frame for each row, so sort descending instead.
        return F.min(self.value).over(
            rows.backward.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.min(self.value)

    def across(self, summary: Column, chunks: _WindowSpecs) -> Column:
        return F.min(summary).over(
            chunks.backward.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, within: Column, across: Column) -> Column:
        return least(within, across)


class Total(WindowMeasure):
    """The sum over all rows with the same key."""

    def within(self, rows: _WindowSpecs) -> Column:
        return self.across(self.value, rows)

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def across(self, summary: Column, chunks: _WindowSpecs) -> Column:
        return F.sum(summary).over(chunks.whole)

    def combine(self, within: Column, across: Column) -> Column:
        return coalesce(across, within)


def add_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, partitioned by `keys` and sorted ascending by `order_by`.

    Null is treated like any other key. Rows that tie on `order_by` stay in one chunk, so it
    should end with a tie-breaker. The input is read more than once: materialize it first if it
    is expensive to compute.
    """
    boundaries = _find_chunk_boundaries(rows, keys, order_by)
    if boundaries is None:
        windows = _WindowSpecs(keys, order_by)
        null_col = lit(None)
        return rows.withColumns(
            {
                name: measure.combine(measure.within(windows), null_col)
                for name, measure in measures.items()
            }
        )

    chunked = _assign_chunks(rows, keys, order_by, *boundaries)
    chunk_keys = [*keys, "_chunk"]
    row_windows = _WindowSpecs(chunk_keys, order_by)
    chunk_windows = _WindowSpecs(keys, ["_chunk"])
    summaries = []
    across_cols = []
    within_cols = {}
    combined_cols = {}
    for name, measure in measures.items():
        summaries.append(measure.summary(struct(*order_by)).alias(name))
        across_cols.append(
            measure.across(col(name), chunk_windows).alias(f"_across_{name}")
        )
        within_cols[name] = measure.within(row_windows)
        combined_cols[name] = measure.combine(col(name), col(f"_across_{name}"))

    skewed_rows = chunked.where("_is_cut")
    across_df = (
        skewed_rows.groupBy(chunk_keys)
        .agg(*summaries)
        .select(*chunk_keys, *across_cols)
    )
    joined = join_null_safe(
        chunked.withColumns(within_cols), broadcast(across_df), chunk_keys, "left"
    )
    return joined.withColumns(combined_cols).select(*rows.columns, *measures)


def _find_chunk_boundaries(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, int] | None:
    """Return each skewed key's sorted chunk boundaries and the maximum boundary count per key.

    Returns None if no key needs splitting.
    """
    spark = rows.sparkSession
    total_rows = rows.count()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunk_rows = max(
        int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(_DEFAULT_MIN_CHUNK_ROWS))),
        math.ceil(
            total_rows / min(num_partitions * _CHUNKS_PER_PARTITION, _MAX_CHUNKS)
        ),
    )
    if total_rows <= chunk_rows:
        return None

    sample_interval = max(1, chunk_rows // _SAMPLES_PER_CHUNK)
    sample = rows.where(xxhash64(*keys, *order_by) % sample_interval == 0).select(
        _key_hash(keys).alias("_key"), struct(*order_by).alias("_position")
    )
    row_number = F.row_number().over(Window.partitionBy("_key").orderBy("_position"))
    boundaries = (
        sample.withColumn("_place", row_number)
        .where(col("_place") % (chunk_rows // sample_interval) == 0)
        .groupBy("_key")
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
    )
    collected = boundaries.toArrow()
    if collected.num_rows == 0:
        return None
    return spark.createDataFrame(collected, boundaries.schema), max(
        map(len, collected["_cuts"])
    )


def _assign_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Add `_chunk` (the boundary count at or before the row) and `_is_cut` (its key is split)."""
    if keys:
        chunked = rows.join(
            broadcast(boundaries), _key_hash(keys) == col("_key"), "left"
        )
    else:
        chunked = rows.withColumn("_cuts", boundaries.select("_cuts").scalar())
    chunked = chunked.withColumns(
        {"_is_cut": col("_cuts").isNotNull(), "_chunk": lit(0)}
    )
    # Unroll the binary search so that it runs in generated code.
    for power in reversed(range(max_boundaries.bit_length())):
        probe = col("_chunk") + 2**power
        is_at_or_after = try_element_at("_cuts", probe) <= struct(*order_by)
        chunked = chunked.withColumn(
            "_chunk", when(is_at_or_after, probe).otherwise(col("_chunk"))
        )
    return chunked.select(*rows.columns, "_is_cut", "_chunk")


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. Colliding keys share chunk boundaries, which doesn't affect results."""
    return xxhash64(lit(0), *keys)
