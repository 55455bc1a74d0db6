"""Readers for the corpus tables and the composite key that identifies a document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
_NULL_ID_RANK = 3 << 61


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, whose columns are `DOCUMENT_COLUMNS`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (`item_id`, `text`) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def document_key() -> tuple[Column, Column]:
    """Return the non-null composite key (`rank`, `tag`) used to identify and sort documents.

    Rows with the same id and text share a key. Ties on id are broken by text hash. Documents
    with a null id are ranked by text hash and sort after all ids below 6.9e18.
    """
    text_hash = xxhash64(coalesce(col("text").cast("string"), lit("")))
    fallback_rank = shiftrightunsigned(text_hash, 3) + _NULL_ID_RANK
    rank = coalesce(col("doc_id").cast("long"), fallback_rank)
    return rank.alias("rank"), shiftright(text_hash, 32).cast("int").alias("tag")
