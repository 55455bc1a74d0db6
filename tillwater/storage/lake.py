"""Parquet tables in the Spark catalog and their write operations."""

import re
from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from secrets import randbits
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from tillwater.errors import require_setting
from tillwater.sources.folders import file_stream_options
from tillwater.storage.batches import append_batch_once
from tillwater.storage.files import SharedPath
from tillwater.storage.scratch import register_scratch_cleanup, scratch_folder

_ATTEMPT_NUMBER = "mapreduce.job.application.attempt.id"
_VERSION_MARKER_PREFIX = "_version-"


@dataclass(frozen=True)
class Table:
    """An external Parquet table. `progress` is its writer's checkpoint directory.

    Every write creates the database and table if they are missing from the catalog, and
    registers any existing files at the table's `location`.
    """

    spark: SparkSession
    database: str
    name: str
    folder: str
    progress: str

    @property
    def full_name(self) -> str:
        return f"{self.database}.{self.name}"

    @property
    def location(self) -> str:
        """The current data directory: `folder`, or one of two siblings after a `replace`."""
        return self._location_of(self._version())

    def companion(self, suffix: str) -> "Table":
        """Return a sibling table with `suffix` appended to this table's name and paths."""
        name, folder, progress = (
            f"{x}_{suffix}" for x in (self.name, self.folder, self.progress)
        )
        return replace(self, name=name, folder=folder, progress=progress)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.full_name)

    def has_files(self) -> bool:
        return SharedPath(self.spark, self.location).holds_data()

    def partitioned_by(self) -> str | None:
        partitions = SharedPath(self.spark, self.location).entries("*=*")
        return next((name.partition("=")[0] for name in partitions), None)

    def read(self) -> DataFrame:
        """Read the current rows, by path if the table is not in this session's catalog."""
        if self.exists():
            # The table is briefly missing from the catalog while another job replaces it.
            with suppress(AnalysisException):
                self.spark.catalog.refreshTable(self.full_name)
                return self.spark.table(self.full_name)
        if not self.has_files():
            raise FileNotFoundError(f"nothing has been written to {self.full_name}")
        return self.spark.read.option("mergeSchema", "true").parquet(self.location)

    def read_stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Read an append-only table as a stream of size-limited micro-batches."""
        options = file_stream_options(self.spark, batch_bytes)
        return self.spark.readStream.options(**options).table(self.full_name)

    def ensure(self, schema: StructType, partition_by: str | None = None) -> None:
        """Create the table or add missing columns. New columns are null for existing rows."""
        table_path = SharedPath(self.spark, self.location)
        if (
            partition_by
            and table_path.holds_data()
            and not table_path.holds(f"{partition_by}=*")
        ):
            raise ValueError(f"{self.full_name} is not partitioned by {partition_by}")
        if not self.exists():
            self._create(schema, partition_by)
            return
        existing_cols = self.spark.table(self.full_name).columns
        new_fields = [field for field in schema if field.name not in existing_cols]
        if new_fields:
            self._alter(f"ADD COLUMNS ({_column_list(new_fields)})")

    def ensure_for_changes(self, schema: StructType, partition_by: str | None) -> None:
        """Like `ensure`, but reject streaming sinks, whose readers would not see batch writes."""
        if SharedPath(self.spark, self.location).is_stream_sink():
            raise ValueError(
                f"{self.full_name} is the sink of a stream, which owns its files"
            )
        self.ensure(schema, partition_by)

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> None:
        """Replace the table's data and schema. `rows` may be derived from the table itself.

        Writes alternate between two directories. The table switches only once the write completes,
        so a failure leaves the last good version intact, and in-flight reads can finish.
        """
        version = self._version() + 1
        location = self._location_of(version)
        _overwrite_files(rows, location, partition_by)
        staging_table = replace(
            self, name=f"{self.name}_{uuid4().hex}", folder=location
        )
        staging_table._create(rows.schema, partition_by)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name}")
        SharedPath(
            self.spark, f"{location}/{_VERSION_MARKER_PREFIX}{version}"
        ).write_text("")
        staging_table._alter(f"RENAME TO {self.full_name}")

    def clear_earlier_versions(self) -> None:
        """Purge the old versions left by `replace`, for data that must not be retained."""
        empty_df = self.spark.createDataFrame([], self.read().schema)
        for location in {self._location_of(version) for version in range(3)} - {
            self.location
        }:
            if SharedPath(self.spark, location).holds_data():
                _overwrite_files(empty_df, location, None)

    def append(self, rows: DataFrame, partition_by: str | None = None) -> None:
        """Append rows. This is not atomic: an interrupted write may leave partial data."""
        self.ensure_for_changes(rows.schema, partition_by)
        append_files(rows, self.location, partition_by)
        if partition_by:
            self.spark.catalog.recoverPartitions(self.full_name)

    def append_batch(
        self, rows: DataFrame, batch_id: int, partition_by: str | None = None
    ) -> None:
        """Append a micro-batch to an existing table exactly once, even if it is retried."""

        def write(path: str) -> None:
            rows.write.parquet(path, mode="append", partitionBy=partition_by)

        subdirs = append_batch_once(
            self.spark, write, self.location, self.progress, batch_id
        )
        values = [
            _quote_literal(unquote(subdir.partition("=")[2])) for subdir in subdirs
        ]
        if values:
            partitions = " ".join(
                f"PARTITION ({partition_by} = {value})" for value in values
            )
            self._alter(f"ADD IF NOT EXISTS {partitions}")
        self.spark.catalog.refreshTable(self.full_name)

    def replace_partitions(self, rows: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        self.ensure_for_changes(rows.schema, partition_by)
        # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        self._overwrite_partitions(rows.hint("rebalance", partition_by))

    def empty_partitions(self, partition_by: str, values: Collection[str]) -> None:
        """Truncate the given partitions."""
        if not values:
            return
        columns = self.spark.table(self.full_name).drop(partition_by).columns
        empty_query = f"SELECT {', '.join('NULL' for _ in columns)} WHERE false"
        for value in values:
            partition = f"PARTITION ({partition_by} = {_quote_literal(value)})"
            self.spark.sql(
                f"INSERT OVERWRITE {self.full_name} {partition} {empty_query}"
            )

    def describe(self, comment: str, quality: str) -> None:
        """Set the table's comment and `quality` property, for display in catalog browsers."""
        properties = f"'comment' = {_quote_literal(comment)}, 'quality' = {_quote_literal(quality)}"
        self._alter(f"SET TBLPROPERTIES ({properties})")

    def _version(self) -> int:
        """Return how many times the table was replaced. A version's marker file is written last."""
        parent, _, name = self.folder.rpartition("/")
        markers = SharedPath(self.spark, parent).entries(
            f"{name}.{{0,1}}/{_VERSION_MARKER_PREFIX}*"
        )
        return max((int(marker.rpartition("-")[2]) for marker in markers), default=0)

    def _location_of(self, version: int) -> str:
        return f"{self.folder}.{version % 2}" if version else self.folder

    def _create(self, schema: StructType, partition_by: str | None) -> None:
        db_location = _quote_literal(self.folder.rpartition("/")[0])
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {db_location}"
        )
        table_path = SharedPath(self.spark, self.location)
        table_path.make_folder()
        partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({_column_list(schema.fields)}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} "
            f"LOCATION {_quote_literal(str(table_path))}"
        )
        if partition_by and table_path.holds(f"{partition_by}=*"):
            self.spark.catalog.recoverPartitions(self.full_name)

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.full_name} {clause}")

    def _overwrite_partitions(self, rows: DataFrame) -> None:
        columns = self.spark.table(self.full_name).columns
        ordered_cols = [
            col(name) if name in rows.columns else lit(None) for name in columns
        ]
        rows.select(ordered_cols).write.insertInto(self.full_name, overwrite=True)


@dataclass(frozen=True)
class Lake:
    """A namespace of tables stored under `root`, with one database per layer."""

    spark: SparkSession
    namespace: str
    root: str

    def __post_init__(self) -> None:
        require_setting("lake root", self.root)
        _require_identifier(self.namespace)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake for replays and trial runs. Cleanup drops its databases and files."""
        namespace = f"scratch_{uuid4().hex}"

        def drop_databases() -> None:
            for (database,) in spark.sql(
                f"SHOW DATABASES LIKE '{namespace}_*'"
            ).collect():
                spark.sql(f"DROP DATABASE {database} CASCADE")

        root = scratch_folder(spark, "lake")
        register_scratch_cleanup(spark, drop_databases)
        return cls(spark, namespace, root)

    def table(self, layer: str, name: str) -> Table:
        _require_identifier(layer)
        _require_identifier(name)
        location = f"{self._folder}/{layer}/{name}"
        checkpoint_dir = self.progress(f"{layer}/{name}")
        return Table(
            self.spark, f"{self.namespace}_{layer}", name, location, checkpoint_dir
        )

    def progress(self, job_name: str) -> str:
        """Return the checkpoint directory for a job."""
        return f"{self._folder}/progress/{job_name}"

    @property
    def _folder(self) -> str:
        return str(SharedPath(self.spark, f"{self.root}/{self.namespace}"))


def append_files(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows to a Parquet directory."""
    # Hadoop commits the output of all finished tasks under a job's attempt ID, 0 by default.
    # A random ID prevents this write from committing output left behind by a killed job.
    writer = rows.write.option(_ATTEMPT_NUMBER, randbits(31))
    writer.parquet(path, mode="append", partitionBy=partition_by)


def _overwrite_files(rows: DataFrame, path: str, partition_by: str | None) -> None:
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)


def _require_identifier(name: str) -> None:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be a name of lower-case letters, digits and underscores"
        )


def _column_list(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"`{field.name.replace('`', '``')}` {field.dataType.simpleString()}"
        for field in fields
    )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
