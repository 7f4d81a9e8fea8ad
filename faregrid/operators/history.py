"""Versioned history (slowly changing dimension, type 2) from periodic full deliveries.

A delivery is a full copy of a lookup taken on one date.  ``history_by_time`` opens a new
version of every key at every delivery; ``history_by_column`` opens one only when a tracked
value changes or the key reappears after missing a delivery.  Deliveries are numbered once
(one row per delivery date, a bounded table); per-key work is a window partitioned by key,
whose partitions hold at most one row per delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _deliveries(snapshots: DataFrame, date_column: str) -> DataFrame:
    """One row per distinct delivery date with its position and the next date."""
    dates = snapshots.select(date_column).distinct()
    w = Window.orderBy(date_column)
    return dates.select(
        F.col(date_column).alias("__date"),
        F.row_number().over(w).alias("__idx"),
        F.lead(date_column).over(w).alias("__next"))


def history_by_time(snapshots: DataFrame, key: str, columns: Sequence[str],
                    date_column: str) -> DataFrame:
    """One version per key and delivery containing it; ``valid_to`` is the next delivery's
    date (NULL for the last delivery) and ``is_current`` marks open versions."""
    rows = snapshots.select(key, *columns, date_column).distinct()
    d = _deliveries(snapshots, date_column)
    out = rows.join(d, rows[date_column] == d["__date"], "inner")
    return out.select(key, *columns, F.col(date_column).alias("valid_from"),
                      F.col("__next").alias("valid_to"),
                      F.col("__next").isNull().alias("is_current"))


def history_by_column(snapshots: DataFrame, key: str, columns: Sequence[str],
                      date_column: str) -> DataFrame:
    """One version per maximal run of consecutive deliveries holding the key with equal
    tracked values (compared exactly).  ``valid_to`` is the delivery right after the run,
    NULL when the run reaches the last delivery."""
    rows = snapshots.select(key, *columns, date_column).distinct()
    d = _deliveries(snapshots, date_column)
    indexed = rows.join(d, rows[date_column] == d["__date"], "inner").drop("__date")
    w = Window.partitionBy(key).orderBy("__idx")
    same = F.lit(True)
    for c in columns:
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    starts = (F.lag("__idx").over(w).isNull()
              | (F.lag("__idx").over(w) != F.col("__idx") - 1) | ~same)
    runs = indexed.withColumn("__start", starts.cast("int")).withColumn(
        "__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = runs.groupBy(key, "__run", *columns).agg(
        F.min(date_column).alias("valid_from"), F.max("__idx").alias("__last"))
    after = d.select((F.col("__idx") - 1).alias("__last"), F.col("__date").alias("valid_to"))
    out = versions.join(after, "__last", "left")
    return out.select(key, *columns, "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


def changes_between_versions(history: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per version that follows an earlier version of the same key directly (no
    gap), with the old and new value of each tracked column; the window per key holds at
    most one row per delivery."""
    w = Window.partitionBy(key).orderBy("valid_from")
    prev = history.select(
        key, "valid_from", *columns,
        F.lag("valid_to").over(w).alias("__prev_to"),
        *[F.lag(c).over(w).alias(f"old_{c}") for c in columns])
    changed = prev.where(F.col("__prev_to") == F.col("valid_from"))
    return changed.select(key, F.col("valid_from").alias("changed_on"),
                          *[x for c in columns
                            for x in (F.col(f"old_{c}"), F.col(c).alias(f"new_{c}"))])
