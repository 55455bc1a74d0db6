"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def evaluate_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Catalyst inlines a projected expression into each filter it pushes down. Filters on a generated
    column are never pushed below the generator, so the value is exploded from a one-element array.
    """
    return df.withColumn(col_name, explode(array(expr)))
