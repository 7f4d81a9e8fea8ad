"""Keeping one row per key.

``keep_first`` is the ``row_number() = 1`` shape: Spark plans it with a partial window group
limit before the shuffle, so every map task forwards at most one row per key and a key that
holds a large share of the rows never piles up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULL equal to NULL): the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") == 1).drop("__rn"))


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Sort expressions for 'smallest first, NULL last' on each column."""
    return [F.col(c).asc_nulls_last() for c in columns]


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (NULL equal to NULL) held by more than one row, with their row counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))
