"""Exactly-once appends of micro-batch files to a plain directory.

Spark's file sink offers the same guarantee, but supports only one output per stream, and its
metadata log prevents backfills, deletes and compaction in that directory. Here a batch is written
to a hidden staging directory, recorded in a manifest in the stream's checkpoint directory, and
moved into place. On retry, only the staged files that the manifest points to are moved.
"""

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from tillwater.storage.files import ManagedFolder, SharedPath

BATCH_FILES = "batch-*"


def append_batch_once(
    spark: SparkSession,
    write: Callable[[str], None],
    path: str,
    checkpoint_dir: str,
    batch_id: int,
) -> list[str]:
    """Idempotently append the files `write` stages in an empty directory; return their partitions."""
    manifest_path = SharedPath(spark, f"{checkpoint_dir}/added.json")
    manifest = json.loads(
        (manifest_path.read_text() if manifest_path.exists() else "") or "{}"
    )
    staging_dir = ManagedFolder(spark, path, "_aside")
    # Compute the batch even if its files already exist, or the streaming state won't advance.
    write(str(staging_dir))
    if manifest.get("batch_id") != batch_id:
        partitions = list(staging_dir.entries("*=*"))
        manifest = {
            "batch_id": batch_id,
            "aside": str(staging_dir),
            "partitions": partitions,
        }
        manifest_path.write_text(json.dumps(manifest))

    for partition in manifest["partitions"] or [""]:
        source, target = (
            SharedPath(spark, f"{x}/{partition}") for x in (manifest["aside"], path)
        )
        source.move_files("part-*", target, prefix=f"batch-{batch_id}-")
    staging_dir.remove()
    return manifest["partitions"]
