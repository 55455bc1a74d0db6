"""Track recalled landing files, whose rows must be excluded from a Bronze table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, replace, url_decode, when

from tillwater.storage.lake import Table


def record_recall(files: DataFrame, bronze: Table) -> None:
    """Permanently add the URIs in the `source_file` column to the recall list."""
    _recall_table(bronze).append(
        files.select(_normalize_uri("source_file").alias("recalled_file"))
    )


def only_recalled(rows: DataFrame, bronze: Table) -> DataFrame:
    """Return the rows whose `source_file` has been recalled."""
    return _join_recalled_files(rows, bronze, "left_semi")


def without_recalled(rows: DataFrame, bronze: Table) -> DataFrame:
    """Filter out rows whose `source_file` has been recalled. No-op if there is no recall list."""
    return (
        _join_recalled_files(rows, bronze, "left_anti")
        if _recall_table(bronze).has_files()
        else rows
    )


def _join_recalled_files(rows: DataFrame, bronze: Table, how: str) -> DataFrame:
    """Broadcast-join the recall list. It fits in memory, just as Spark's own file listing does."""
    is_recalled = _normalize_uri("source_file") == col("recalled_file")
    return rows.join(broadcast(_recall_table(bronze).read()), is_recalled, how)


def _recall_table(bronze: Table) -> Table:
    return bronze.companion("recalled_files")


def _normalize_uri(uri_col: str) -> Column:
    """Normalize percent-encoding and hostless prefixes (`:///`, `:/`) so equivalent URIs match."""
    decoded = url_decode(replace(uri_col, lit("+"), lit("%2B")))
    unescaped = when(col(uri_col).contains("%"), decoded).otherwise(col(uri_col))
    return replace(unescaped, lit(":///"), lit(":/"))
