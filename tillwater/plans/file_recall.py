"""Roll back a bad delivery of landing files from the batch job's tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, sha2, struct, when

from tillwater.ingest.bronze import load_bronze
from tillwater.ingest.recalls import only_recalled, record_recall, without_recalled
from tillwater.layers.gold import refresh_gold
from tillwater.layers.merge import (
    MergeCounts,
    compact_corrections,
    read_silver,
    recompute_events,
)
from tillwater.layers.silver import refresh_silver
from tillwater.schema import EVENT_FIELDS
from tillwater.sources import archive
from tillwater.sources.landing import extract_landing_name, write_landing
from tillwater.storage.lake import Lake
from tillwater.storage.scratch import materialize, temporary_folder
from tillwater.storage.upserts import UpsertTarget


def recall_files(files: DataFrame, lake: Lake) -> MergeCounts:
    """Leave Bronze, Silver and Gold as if the files in the column `source_file` had never landed.

    Only events with a copy in them are judged again, from their other copies in Bronze, and only
    their dates are rewritten there. No landed file is read or touched. Bronze loses its rows
    last, because they tell a rerun what an interrupted recall still has to correct.
    """
    bronze = lake.table("bronze", "events")
    silver = lake.table("silver", "events")
    target = UpsertTarget(bronze, bronze.read().schema, "ingest_date")
    record_recall(files, bronze)
    recalled = materialize(
        only_recalled(bronze.read(), bronze).select("event_id", "ingest_date")
    )
    partitions = target.partitions_of(recalled)
    if not partitions:
        return MergeCounts()

    counts = recompute_events(recalled, without_recalled(bronze.read(), bronze), silver)
    compact_corrections(silver)
    refresh_gold(silver.read(), lake)
    target.rewrite(
        without_recalled(target.stored(partitions), bronze), may_empty=partitions
    )
    return counts


def diff_recalled_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two Silver snapshots by event: `change` is removed, surfaced, replaced or unchanged."""
    old, new = col("old"), col("new")
    joined = before.select(struct(*EVENT_FIELDS).alias("old")).join(
        after.select(struct(*EVENT_FIELDS).alias("new")),
        old.event_id.eqNullSafe(new.event_id),
        "full",
    )
    change_type = (
        when(new.isNull(), "removed")
        .when(old.isNull(), "surfaced")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("replaced")
    )
    return joined.select(inline(array(coalesce(new, old))), change_type.alias("change"))


def file_recall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall two days of archived files from June and return the per-event Silver diff."""
    lake = Lake.scratch(spark)
    lines = archive.landing_lines(spark, data_dir)
    bronze = lake.table("bronze", "events")
    silver = lake.table("silver", "events")
    with temporary_folder(spark, "landing") as source:
        write_landing(lines, source, name=sha2("file_name", 256))
        load_bronze(source, bronze)
    refresh_silver(bronze.read(), silver)
    refresh_gold(silver.read(), lake)
    before = materialize(silver.read())

    since, until = (datetime(2026, 6, day, 12, tzinfo=UTC) for day in (5, 7))
    first_landed = F.min("landed_at")
    by_file = lines.groupBy(sha2("file_name", 256).alias("name"))
    flagged_files = by_file.agg(
        ((first_landed >= since) & (first_landed < until)).alias("is_bad")
    )
    loaded_files = bronze.read().select("source_file").distinct()
    name_matches = extract_landing_name("source_file") == col("name")
    recall_files(
        loaded_files.join(flagged_files.where("is_bad"), name_matches, "left_semi"),
        lake,
    )
    return diff_recalled_events(before, read_silver(silver))
