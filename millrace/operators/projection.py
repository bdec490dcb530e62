"""Projection helpers for columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Spark inlines projected expressions into the filters and lambdas that use them, so a regex would run
    once in a filter and again in the projection. Wrapping the expressions in a generator prevents this.
    """
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select("*", F.inline_outer(F.array(F.struct(*aliased_columns))))
