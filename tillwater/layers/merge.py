"""Incrementally merge new Bronze rows into an existing Silver table without rebuilding it.

A merge writes only changed rows. Inserts are appended to the table. Updates and deletes are
stored as *corrections*, which `read_silver` applies (merge-on-read). Corrections are compacted
into the table once they reach a set fraction of its row count, which amortizes the rewrite cost.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from tillwater.layers.silver import PARTITION, clean_events
from tillwater.operators.joins import join_null_safe, union_all
from tillwater.operators.ranking import top_per_key
from tillwater.schema import EVENT_FIELDS
from tillwater.sources import archive
from tillwater.storage.files import SharedPath
from tillwater.storage.lake import Lake, Table, append_files
from tillwater.storage.scratch import materialize

log = logging.getLogger(__name__)

COMPACTION_THRESHOLD_RATIO = 0.1


@dataclass(frozen=True)
class MergeCounts:
    """Number of events inserted, updated and removed by a merge."""

    inserted: int = 0
    updated: int = 0
    removed: int = 0


def mergeable_events(bronze: DataFrame) -> DataFrame:
    """Return cleaned events with a non-null `event_id`, the merge key."""
    return clean_events(bronze.where(col("event_id").isNotNull()))


def write_silver(silver: DataFrame, table: Table) -> None:
    """Create or replace a table from externally built Silver rows."""
    table.replace(silver.select(*EVENT_FIELDS))


def read_silver(table: Table) -> DataFrame:
    """Read the table with corrections applied. `change` holds each row's latest change type."""
    base = table.read()
    change = col("change") if "change" in base.columns else lit(None)
    base = base.select(*EVENT_FIELDS, *base.drop(*EVENT_FIELDS).columns)
    base = base.withColumn("change", coalesce(change, lit("unchanged")))
    corrections = _read_corrections(table)
    if corrections is None:
        return base
    latest = top_per_key(corrections, ["event_id"], [desc("version")], 1)
    uncorrected = join_null_safe(
        base, corrections.select("event_id"), ["event_id"], "left_anti"
    )
    return union_all(
        [uncorrected, latest.where("change != 'removed'").drop("version", "position")]
    )


def merge_into_silver(bronze: DataFrame, table: Table) -> MergeCounts:
    """Upsert new and changed events into Silver.

    Changes are detected by comparing against the stored rows, so the merge is idempotent and an
    interrupted merge is completed by the next run.
    """
    return _apply_changes(mergeable_events(bronze), table)


def recompute_events(ids: DataFrame, bronze: DataFrame, table: Table) -> MergeCounts:
    """Recompute the events with the given IDs to match a full rebuild from `bronze`.

    An event is deleted if it has no Bronze rows left or an invalid duplicate now takes precedence.
    """
    ids = materialize(ids.select("event_id").distinct())
    events = clean_events(join_null_safe(bronze, ids, ["event_id"], "left_semi"))
    return _apply_changes(join_null_safe(ids, events, ["event_id"], "left"), table)


def compact_corrections(table: Table) -> None:
    """Rewrite the table with corrections applied, making them visible to plain SQL queries."""
    if _read_corrections(table) is not None:
        table.replace(read_silver(table), table.partitioned_by())


def _apply_changes(events: DataFrame, table: Table) -> MergeCounts:
    """Write the rows that differ from Silver. A null `event_type` marks an event for deletion."""
    events = materialize(events.withColumn("change", lit(None).cast("string")))
    partition_by = table.partitioned_by() if table.has_files() else PARTITION
    table.ensure_for_changes(events.schema, partition_by)

    # An inner join lets Spark broadcast a small increment and avoid shuffling the table.
    fields = struct(*EVENT_FIELDS)
    is_upsert = col("event_type").isNotNull()
    existing = read_silver(table).select("event_id", fields.alias("old"))
    matched = join_null_safe(events, existing, ["event_id"])
    matched = materialize(
        matched.select("event_id", fields.eqNullSafe(col("old")).alias("same"))
    )
    change = (
        when(col("same").isNull() & is_upsert, "inserted")
        .when(~col("same") & is_upsert, "updated")
        .when(~col("same"), "removed")
    )
    changes = join_null_safe(events, matched, ["event_id"], "left").withColumn(
        "change", change
    )
    changes = materialize(changes.drop("same").where(col("change").isNotNull()))

    counts = MergeCounts(**dict(changes.groupBy("change").count().collect()))
    inserts, corrections = _split_changes(changes, table)
    if counts.inserted:
        table.append(inserts, partition_by)
    if not corrections.isEmpty():
        _add_corrections(corrections, table)
    log.info("Merged into %s: %s", table.full_name, counts)
    return counts


def _split_changes(changes: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Split changes into rows to append and corrections.

    A tombstone masks every base row with its ID, so a reinsert must be written as a correction.
    """
    is_insert = col("change") == "inserted"
    inserts = changes.where(is_insert)
    corrections = changes.where(~is_insert)
    if (prior_corrections := _read_corrections(table)) is None:
        return inserts, corrections
    new_inserts, reinserts = (
        join_null_safe(inserts, prior_corrections.select("event_id"), ["event_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return new_inserts, corrections.unionByName(reinserts)


def _add_corrections(rows: DataFrame, table: Table) -> None:
    prior_corrections = _read_corrections(table)
    version = lit(0 if prior_corrections is None else prior_corrections.count()).cast(
        "long"
    )
    append_files(
        rows.withColumn("version", version).hint("rebalance"),
        _corrections_folder(table),
    )
    if (
        _read_corrections(table).count()
        >= COMPACTION_THRESHOLD_RATIO * table.read().count()
    ):
        compact_corrections(table)


def _corrections_folder(table: Table) -> str:
    """Return a hidden path inside the table, so corrections expire with their table version."""
    return f"{table.location}/_corrections/rows"


def _read_corrections(table: Table) -> DataFrame | None:
    spark = table.spark
    folder = _corrections_folder(table)
    return (
        spark.read.parquet(folder) if SharedPath(spark, folder).holds_data() else None
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archived Bronze into a copy of archived Silver and return rows with change types."""
    table = Lake.scratch(spark).table("silver", "events")
    write_silver(archive.silver_history(spark, data_dir), table)
    merge_into_silver(archive.bronze_events(spark, data_dir), table)
    return read_silver(table)
