"""Scratch space that is shared by all executors and survives executor loss."""

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwater.storage.files import ManagedFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, clean up the scratch space this thread allocated within the block.

    Outside any scope, scratch space is retained until the application exits. Results computed
    within a scope must be written or collected before it exits.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def register_scratch_cleanup(spark: SparkSession, cleanup: Callable[[], None]) -> None:
    """Run `cleanup` on scope exit or, with no scope, at process exit if Spark is still active."""
    if scope := _scope.get():
        scope.callback(cleanup)
    else:
        atexit.register(lambda: spark.sparkContext._jsc and cleanup())


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the `scratch_scope`."""
    return str(_new_folder(spark, label))


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder under `spark.checkpoint.dir` that lasts until the end of the block."""
    temp_dir = _new_folder(spark, label)
    try:
        yield str(temp_dir)
    finally:
        temp_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch space and read them back.

    This truncates the lineage of a reused DataFrame and gives the planner accurate size
    statistics for choosing broadcast joins.
    """
    return StageMaterializer().advance(rows)


class StageMaterializer:
    """Materializes the stages of an iterative job, keeping only the latest in scratch space."""

    def __init__(self) -> None:
        self._latest: ManagedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next stage, then delete the previous one, which `rows` may depend on."""
        spark = rows.sparkSession
        stage_dir = _new_folder(spark, "stage")
        rows.write.mode("append").parquet(str(stage_dir))
        if self._latest is not None:
            self._latest.remove()
        self._latest = stage_dir
        return spark.read.schema(rows.schema).parquet(str(stage_dir))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows within the block for reuse across actions. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _new_folder(spark: SparkSession, label: str) -> ManagedFolder:
    scratch_dir = ManagedFolder(spark, _scratch_root(spark), f"tillwater-{label}")
    scratch_dir.remove_at_exit()
    if scope := _scope.get():
        scope.callback(scratch_dir.remove)
    return scratch_dir


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
