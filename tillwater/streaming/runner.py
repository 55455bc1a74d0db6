"""Helpers to start, await and stop streaming queries.

Every streaming job has a `start_...` function that returns its queries. Without an `interval`
they process the available data and stop; with one they poll until stopped. Both triggers share
the same checkpoint, so either can resume where the other left off.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwater.functions.time import to_interval_string
from tillwater.session import preferring
from tillwater.storage.files import SharedPath
from tillwater.storage.lake import Table
from tillwater.storage.scratch import scratch_scope

# Defaults applied when a query starts, unless already set on the session.
STATE_SETTINGS = {
    # Keep state on disk rather than on the heap, and upload only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count only feeds a metric, and tracking it costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge session windows locally, so a high-volume user shuffles sessions instead of raw rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def start_append(
    stream_df: DataFrame, table: Table, interval: timedelta | None
) -> StreamingQuery:
    """Append a stream to a table. Spark's file sink commits each batch exactly once."""
    require_checkpoint_for_output(
        stream_df.sparkSession, table.location, table.progress
    )
    table.ensure(stream_df.schema)
    with _state_settings(stream_df.sparkSession):
        return _stream_writer(stream_df, table.progress, interval).toTable(
            table.full_name, "parquet"
        )


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table: Table,
    interval: timedelta | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Write each micro-batch to `table` with `write_batch`. The last batch may be replayed."""
    require_checkpoint_for_output(
        stream_df.sparkSession, table.location, table.progress
    )
    writer = _stream_writer(stream_df, table.progress, interval).outputMode(output_mode)

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    with _state_settings(stream_df.sparkSession):
        return writer.foreachBatch(write_batch_with_cleanup).start()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with running(queries):
        active = list(queries)
        while active:
            active = [query for query in active if not query.awaitTermination(1)]


def monitor_queries(
    queries: Sequence[StreamingQuery], check: Callable[[], None], every: timedelta
) -> None:
    """Like `await_queries`, but run `check` periodically, even when idle. Stop all on failure."""
    with running(queries):
        active, last_check_time = list(queries), time.monotonic()
        while active := [query for query in active if not query.awaitTermination(1)]:
            if time.monotonic() - last_check_time >= every.total_seconds():
                check()
                last_check_time = time.monotonic()


@contextmanager
def running(queries: Sequence[StreamingQuery]) -> Iterator[None]:
    """Stop the queries when the block exits. An interrupted batch is rerun on the next start."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def read_state(table: Table) -> DataFrame | None:
    """Read the state store of the query that writes `table`, as `key` and `value` structs.

    Return None if no batch has been committed yet.
    """
    checkpoint_path = SharedPath(table.spark, table.progress)
    # Spark's state reader URI-encodes the path, then uses the result as a literal directory name.
    if checkpoint_path.uri() != str(checkpoint_path):
        raise ValueError(
            f"Spark can't read state under a path that needs escaping: {checkpoint_path}"
        )
    if not checkpoint_path.holds("commits/[0-9]*"):
        return None
    return table.spark.read.format("statestore").load(table.progress)


def require_checkpoint_for_output(
    spark: SparkSession, output_dir: str, checkpoint_dir: str
) -> None:
    """Raise if output exists without a checkpoint, to avoid silently hiding, skipping or duplicating rows."""
    output_path = SharedPath(spark, output_dir)
    is_new_query = not SharedPath(spark, checkpoint_dir).holds("offsets/[0-9]*")
    if is_new_query and (
        output_path.holds_data() or output_path.holds("_spark_metadata/[0-9]*")
    ):
        raise ValueError(
            f"{output_dir} holds files that the stream of {checkpoint_dir} did not write"
        )


def _stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, interval: timedelta | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=to_interval_string(interval))


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    settings = dict(STATE_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Each partition commits its own state store, so the default 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with preferring(spark, settings):
        yield
