"""Utilities for running vectorized code on executors over size-limited chunks of text."""

import tempfile
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from pathlib import Path
from threading import Lock
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillwater.llm.arrays import Ragged, chunk_row_ranges

CHUNK_BYTES = 1 << 20
ARROW_BATCH_BYTES = 8 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHIP_LIBRARY_LOCK = Lock()

ArrayLike = pa.Array | np.ndarray


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most `chunk_bytes`. An oversized text gets its own slice."""
    return (
        slice(*bounds)
        for bounds in chunk_row_ranges(Ragged.of_bytes(texts).offsets, chunk_bytes)
    )


def apply_text_udf(
    func: Callable[[pa.Array], ArrayLike | Mapping[str, ArrayLike]],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to `sanitized_text` in chunks. Mapping results are converted to structs."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            _to_arrow_array(func(texts[chunk]))
            for chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        return pa.concat_arrays(results)

    # Spark would inline a deterministic UDF into every filter and field that uses its result.
    return make_arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        sanitized_text()
    )


def make_arrow_udf(
    func: Callable[..., ArrayLike], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a Spark UDF."""
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_and_cast(*columns: pa.Array) -> pa.Array:
        result = _to_arrow_array(func(*columns)).cast(arrow_type)
        # Workers are reused across tasks, so avoid retaining peak memory while they are idle.
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(apply_and_cast, spark_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` after making this library available on the workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting any columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and limit the Arrow batch size if not already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(ARROW_BATCH_BYTES))
    with _SHIP_LIBRARY_LOCK:
        _ship_library(spark.sparkContext)


@cache
def _ship_library(context: SparkContext) -> tempfile.TemporaryDirectory:
    """Zip this package and distribute it with `addPyFile`.

    Spark serves the archive to executors as they join, so its directory is kept until exit.
    """
    package_dir = Path(__file__).parents[1]
    temp_dir = tempfile.TemporaryDirectory(prefix="tillwater-code-")
    if package_dir.is_dir():
        zip_path = Path(temp_dir.name, f"tillwater-{uuid4().hex}.zip")
        with zipfile.ZipFile(zip_path, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        context.addPyFile(str(zip_path))
    return temp_dir


def _to_arrow_array(values: ArrayLike | Mapping[str, ArrayLike]) -> pa.Array:
    if isinstance(values, Mapping):
        return pa.StructArray.from_arrays(
            [_to_arrow_array(v) for v in values.values()], list(values)
        )
    return pa.array(values) if isinstance(values, np.ndarray) else values
