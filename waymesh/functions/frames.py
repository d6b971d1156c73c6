"""DataFrame helper functions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every downstream filter on it. It cannot inline through
    a generator, so the columns are produced by a single-row generator.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which for stored tables is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
