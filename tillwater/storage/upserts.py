"""Incremental updates to Parquet tables: partition overwrites, or appends with later compaction.

Spark overwrites a partition by deleting it and moving new files in, so a failure between those
steps would lose data. New data is therefore staged first and recorded in a manifest outside
the table. The next writer to open the table completes any pending rewrite. Only one writer
per table is supported at a time.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillwater.storage.batches import BATCH_FILES
from tillwater.storage.files import ManagedFolder, SharedPath
from tillwater.storage.lake import Table

COMPACTION_RATIO = 0.25
FOLD_FILES = 64
MAX_FILES = 4096

_LOG_DATE_COLUMN = "logged_on"


class UpsertTarget:
    """A table opened for upserts. `partition_by` is low-cardinality: a date or a fixed bucket."""

    def __init__(self, table: Table, schema: StructType, partition_by: str):
        self.table = table
        self.partition_by = partition_by
        self._schema = schema
        self._note = SharedPath(
            table.spark, f"{table.progress}-rewrites/unfinished.json"
        )
        table.ensure_for_changes(schema, partition_by)
        pending_manifest = self._note.read_text() if self._note.exists() else ""
        if pending_manifest:
            self._publish(**json.loads(pending_manifest))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return distinct partition values as strings, as bad dates can exceed Python's range."""
        values_df = rows.select(self.partition_by).distinct()
        return [
            value
            for (value,) in values_df.select(values_df[0].cast("string")).collect()
        ]

    def is_in(self, partitions: Sequence[str]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        data_type = self._schema[self.partition_by].dataType
        return col(self.partition_by).isin(
            [lit(value).cast(data_type) for value in partitions]
        )

    def stored(self, partitions: Sequence[str]) -> DataFrame:
        """Read the existing rows in the given partitions, pruning all other partitions."""
        return self.table.read().where(self.is_in(partitions))

    def rewrite(self, rows: DataFrame, may_empty: Sequence[str] = ()) -> None:
        """Overwrite the partitions present in `rows` and truncate any others in `may_empty`."""
        staging_dir = ManagedFolder(
            self.table.spark, f"{self.table.progress}-rewrites", "staged"
        )
        rows.write.mode("append").parquet(str(staging_dir))
        non_empty = (
            self.partitions_of(self._read_staged(str(staging_dir))) if may_empty else []
        )
        to_truncate = [value for value in may_empty if value not in non_empty]
        manifest = {"staged": str(staging_dir), "emptied": to_truncate}
        self._note.write_text(json.dumps(manifest))
        self._publish(**manifest)
        staging_dir.remove()

    def _read_staged(self, staged: str) -> DataFrame:
        return self.table.spark.read.schema(self._schema).parquet(staged)

    def _publish(self, staged: str, emptied: list[str]) -> None:
        self.table.replace_partitions(self._read_staged(staged), self.partition_by)
        self.table.empty_partitions(self.partition_by, emptied)
        self._note.write_text("")


class RunningTotals:
    """Running totals per key, updated exactly once by each micro-batch.

    `agg_funcs` maps each total column to the aggregate that merges its values, such as `F.sum`.
    Each batch appends partial totals for its own keys, which are merged on read. The table is
    compacted to one row per key once the appended files' size or count justifies the cost.
    """

    def __init__(
        self,
        table: Table,
        schema: StructType,
        agg_funcs: Mapping[str, Callable[[str], Column]],
    ):
        self._table = table
        self._merge = agg_funcs
        table.ensure_for_changes(schema, None)

    def add(self, totals_df: DataFrame, batch_id: int) -> None:
        self._table.append_batch(totals_df, batch_id)
        table_path = SharedPath(self._table.spark, self._table.location)
        batch_file_sizes = table_path.entries(BATCH_FILES)
        meets_size_ratio = (
            sum(batch_file_sizes.values()) >= COMPACTION_RATIO * table_path.size()
        )
        if len(batch_file_sizes) >= (FOLD_FILES if meets_size_ratio else MAX_FILES):
            self._table.replace(merge_totals(self._table.read(), self._merge))


def merge_totals(
    rows: DataFrame, agg_funcs: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Aggregate the partial totals in a `RunningTotals` table into one row per key."""
    keys = [name for name in rows.columns if name not in agg_funcs]
    return rows.groupBy(keys).agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    )


class Journal:
    """A table partitioned by `logged_on` date, to which each micro-batch appends a few rows.

    The first batch of each day compacts the small files from earlier days.
    """

    def __init__(self, table: Table, schema: StructType):
        self._target = UpsertTarget(
            table,
            StructType(list(schema)).add(_LOG_DATE_COLUMN, "date"),
            _LOG_DATE_COLUMN,
        )
        self._compacted_on: date | None = None

    def add(self, rows: DataFrame, batch_id: int, today: date | None = None) -> None:
        table, today = self._target.table, today or datetime.now(UTC).date()
        table.append_batch(
            rows.withColumn(_LOG_DATE_COLUMN, lit(today)), batch_id, _LOG_DATE_COLUMN
        )
        if today != self._compacted_on:
            files = SharedPath(table.spark, table.location).entries(
                f"{_LOG_DATE_COLUMN}=*/{BATCH_FILES}"
            )
            days = {
                file.partition("/")[0].removeprefix(f"{_LOG_DATE_COLUMN}=")
                for file in files
            }
            if days_to_compact := [day for day in days if day < today.isoformat()]:
                self._target.rewrite(self._target.stored(days_to_compact))
            self._compacted_on = today
