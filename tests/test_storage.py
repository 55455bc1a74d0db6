"""Tests for tables, upserts and scratch storage."""

from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from tests.comparison import assert_same_rows, to_tuples
from tests.failures import crash, data_files, local_path
from tillwater.storage import upserts
from tillwater.storage.files import SharedPath
from tillwater.storage.lake import Lake, Table
from tillwater.storage.scratch import materialize, scratch_folder, scratch_scope
from tillwater.storage.upserts import Journal, RunningTotals, UpsertTarget, merge_totals

COLUMNS = "key string, total long, part int"


@pytest.fixture
def table(lake) -> Table:
    return lake.table("gold", "totals")


@pytest.mark.parametrize("name", ["", "Shop", "a-b", "a; DROP TABLE b", "../up"])
def test_rejects_invalid_identifiers(spark, lake, name):
    with pytest.raises(ValueError, match="must be a name"):
        replace(lake, namespace=name)
    with pytest.raises(ValueError, match="must be a name"):
        lake.table("gold", name)


def test_rejects_blank_root_path(spark):
    with pytest.raises(ValueError, match="must not be empty"):
        Lake(spark, "shop", " ")


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, lake):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = replace(lake, spark=session).table("gold", "totals")
    for row in (("a", 1, 1), ("b", 2, 2)):
        table.replace(session.createDataFrame([row], COLUMNS), "part")
    assert to_tuples(table.read()) == [("b", 2, 2)]


def test_replace_overwrites_rows_and_schema(spark, table):
    table.replace(spark.createDataFrame([("a", 1, 1)], COLUMNS), partition_by="part")
    table.replace(spark.createDataFrame([(2.5,)], "other double"))
    assert table.read().dtypes == [("other", "double")]
    assert to_tuples(table.read()) == [(2.5,)]


def test_append_matches_columns_by_name_and_evolves_schema(spark, table):
    table.append(spark.createDataFrame([("a", 1)], "key string, total long"))
    table.append(spark.createDataFrame([(True, "b")], "flag boolean, key string"))
    assert_same_rows(to_tuples(table.read()), [("a", 1, None), ("b", None, True)])


def test_append_ignores_uncommitted_files_from_killed_write(spark, table):
    table.append(spark.createDataFrame([("killed",)], "key string").coalesce(1))
    staging_dir = (
        local_path(table.location) / "_temporary/0/task_202606011000_0001_m_000000"
    )
    staging_dir.mkdir(parents=True)
    for file in data_files(table):
        file.rename(staging_dir / file.name)
    table.append(spark.createDataFrame([("rerun",)], "key string"))
    assert to_tuples(table.read()) == [("rerun",)]


def test_replace_partitions_rejects_mismatched_partition_column(spark, table):
    df = spark.createDataFrame([("a", 1, 1)], COLUMNS)
    table.replace(df, partition_by="key")
    with pytest.raises(ValueError, match="not partitioned by part"):
        table.replace_partitions(df, "part")


def test_full_and_partition_overwrites_can_alternate(spark, table):
    table.replace(spark.createDataFrame([("a", 1, 1), ("b", 2, 2)], COLUMNS), "part")
    table.replace_partitions(spark.createDataFrame([("c", 3, 2)], COLUMNS), "part")
    assert_same_rows(to_tuples(table.read()), [("a", 1, 1), ("c", 3, 2)])
    table.replace(spark.createDataFrame([("d", 4, 3)], COLUMNS), "part")
    assert to_tuples(table.read()) == [("d", 4, 3)]


def test_append_batch_is_idempotent_after_partial_failure(spark, table, monkeypatch):
    df = spark.createDataFrame([("a", 1, 1), ("b", 2, 2)], COLUMNS)
    table.ensure(df.schema, "part")
    side_effects = iter([SharedPath.move_files, crash])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            SharedPath,
            "move_files",
            lambda *args, **kw: next(side_effects)(*args, **kw),
        )
        table.append_batch(df, 0, "part")
    for batch_id in (0, 1, 1):
        table.append_batch(df, batch_id, "part")
    assert_same_rows(to_tuples(table.read()), to_tuples(df) * 2)
    assert spark.sql(f"SHOW PARTITIONS {table.full_name}").count() == 2


def test_journal_compacts_earlier_date_partitions(spark, table):
    df = spark.range(1).coalesce(1)
    journal = Journal(table, df.schema)
    for batch_id, day in enumerate([1, 1, 1, 2, 2]):
        journal.add(df, batch_id, today=date(2026, 6, day))
    assert [len(data_files(table, f"logged_on=2026-06-0{day}")) for day in (1, 2)] == [
        1,
        2,
    ]
    assert table.read().count() == 5


def test_reader_keeps_its_snapshot_after_replace(spark, table):
    table.replace(spark.range(3))
    snapshot = table.read()
    assert snapshot.count() == 3
    table.replace(table.read().where("id > 0"))
    assert (snapshot.count(), table.read().count()) == (3, 2)
    spark.sql(f"DROP TABLE {table.full_name}")
    assert table.read().count() == 2


def test_table_missing_from_catalog_is_recovered_from_files(spark, table):
    table.replace_partitions(spark.createDataFrame([("a", 1, 1)], COLUMNS), "part")
    spark.sql(f"DROP TABLE {table.full_name}")
    assert to_tuples(table.read()) == [("a", 1, 1)]
    table.replace_partitions(spark.createDataFrame([("b", 2, 2)], COLUMNS), "part")
    assert_same_rows(to_tuples(table.read()), [("a", 1, 1), ("b", 2, 2)])


def test_rewrite_preserves_unaffected_partitions(spark, table):
    df = spark.createDataFrame([("a", 1, 1), ("b", 2, 2), ("c", 3, 3)], COLUMNS)
    table.replace_partitions(df, "part")
    original_files = data_files(table, "part=1")
    target = UpsertTarget(table, df.schema, "part")
    updates = target.stored(["2"]).withColumn("total", col("total") * 10)
    target.rewrite(updates, may_empty=["2", "3"])
    assert_same_rows(to_tuples(table.read()), [("a", 1, 1), ("b", 20, 2)])
    assert data_files(table, "part=1") == original_files


def test_next_writer_recovers_rewrite_interrupted_after_delete(
    spark, table, monkeypatch
):
    df = spark.createDataFrame([("a", 1, 1), ("b", 2, 2)], COLUMNS)
    table.replace_partitions(df, "part")
    target = UpsertTarget(table, df.schema, "part")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace_partitions", crash)
        target.rewrite(
            target.stored(["2"]).union(spark.createDataFrame([("c", 3, 2)], COLUMNS))
        )
    for file in data_files(table, "part=2"):
        file.unlink()

    UpsertTarget(table, df.schema, "part")
    assert_same_rows(to_tuples(table.read()), [("a", 1, 1), ("b", 2, 2), ("c", 3, 2)])


def test_running_totals_write_only_batch_keys_until_compaction(
    spark, table, monkeypatch
):
    monkeypatch.setattr(upserts, "FOLD_FILES", 3)
    full_batch = spark.range(0, 1000, 1, 1).select(
        nullif("id", lit(0)), lit(1).cast("long")
    )
    full_batch = full_batch.toDF("key", "total")
    merge_aggs = {"total": F.sum}
    subset = full_batch.where("key IS NULL OR key = 1")
    totals = RunningTotals(table, full_batch.schema, merge_aggs)
    row_counts = []
    for batch_id, batch in [
        (0, full_batch),
        (1, subset),
        (1, subset),
        (2, subset),
        (2, subset),
        (3, subset),
    ]:
        totals.add(batch, batch_id)
        row_counts.append(table.read().count())
    assert row_counts == [1000, 1002, 1002, 1000, 1000, 1002]
    updated_totals = merge_totals(table.read(), merge_aggs).where("total > 1")
    assert_same_rows(to_tuples(updated_totals), [(None, 4), (1, 4)])


def test_scratch_scope_cleans_up_its_files_and_databases(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        lake = Lake.scratch(spark)
        lake.table("gold", "trial").replace(spark.range(1))
        files = [*materialize(spark.range(1)).inputFiles(), lake.root]
    assert not any(local_path(file).exists() for file in files)
    assert not spark.catalog.databaseExists(f"{lake.namespace}_gold")
    assert outer_df.count() == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = local_path(spark.conf.get("spark.checkpoint.dir"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        local_path(file).is_relative_to(checkpoint_dir) for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")
