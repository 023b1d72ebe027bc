"""Stateless transforms: map, filter, flat map, keying, shuffling, routing, unions.

They hold no state, so the same code serves batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.session import ship_package


def map_rows(df: DataFrame, exprs: Sequence[Column]) -> DataFrame:
    """One output row per input row, computed by column expressions."""
    return df.select(*exprs)


def map_with_resource(df: DataFrame, open_resource: Callable[[], object],
                      fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                      close_resource: Callable[[object], None], schema: str) -> DataFrame:
    """Map Arrow batches through ``fn`` with a resource opened once per task.

    ``open_resource`` runs before the task's first batch, ``close_resource`` after
    its last one, also when a batch fails.  Use it for connections or models
    that are costly to create.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            close_resource(resource)

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema=schema)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


def flat_map_rows(df: DataFrame, keep: Sequence[str], values: Column, name: str = "value") -> DataFrame:
    """Zero or more output rows per input row: one per element of ``values``."""
    return df.select(*keep, F.explode(values).alias(name))


def key_by(df: DataFrame, key: Column, name: str = "key", partitions: int | None = None) -> DataFrame:
    """Add a key column and hash-partition on it, so equal keys share a partition."""
    keyed = df.withColumn(name, key)
    return keyed.repartition(partitions, name) if partitions else keyed.repartition(name)


def shuffle_rows(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows evenly (round robin), unchanged, over ``partitions`` or else the session's shuffle partitions."""
    return df.repartition(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def route(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """The name of the first matching rule, else ``default``."""
    expr = None
    for cond, name in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def union_streams(*dfs: DataFrame) -> DataFrame:
    """Merge data sets of one schema, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def co_map(left: DataFrame, right: DataFrame, left_expr: Column, right_expr: Column,
           left_tag: str, right_tag: str) -> DataFrame:
    """Map two data sets of different types into one of (origin, value)."""
    return (left.select(F.lit(left_tag).alias("origin"), left_expr.alias("value"))
            .unionByName(right.select(F.lit(right_tag).alias("origin"), right_expr.alias("value"))))
