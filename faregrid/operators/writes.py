"""Incremental write strategies.

Each strategy is first a pure ``DataFrame`` function computing the rows the target should
hold (or the rows to add), then a thin write against a ``TableStore``.  Parquet tables have no
MERGE or DELETE, so a change is written either as an append or as an overwrite of exactly the
partitions it touches; a partition that would become empty is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.functions.expressions import wall_clock
from faregrid.session import cut_lineage
from faregrid.sources.store import TableStore


# -- pure strategies ------------------------------------------------------------------------

def insert_only(target_keys: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key the target lacks.  Repeats inside the batch are all kept: the
    batch is compared with the target only.  The target's keys grow with the data, so they
    are shuffled between executors and never gathered for a broadcast."""
    return batch.join(target_keys.select(*keys).hint("merge"), list(keys), "left_anti")


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.  Columns new in
    either side are kept, NULL on the other."""
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def delete_insert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deletes every target row whose key occurs in the batch, then inserts the batch; keys
    may repeat on both sides."""
    return upsert(target, batch, keys)


def after_high_water(batch: DataFrame, column: str, high_water) -> DataFrame:
    """Rows strictly later than ``high_water``; all rows when there is none (first run)."""
    if high_water is None:
        return batch
    return batch.where(F.col(column) > _bound(high_water))


def _bound(value) -> Column:
    return wall_clock(value) if isinstance(value, datetime) else F.lit(value)


def time_range(column: str, start: datetime, end: datetime):
    """Half-open [start, end) predicate on a wall-clock column."""
    return (F.col(column) >= wall_clock(start)) & (F.col(column) < wall_clock(end))


def replace_range(target: DataFrame, batch: DataFrame, column: str, start, end) -> DataFrame:
    """Target rows outside [start, end) (or with a NULL ``column``), plus the batch."""
    c = F.col(column)
    outside = c.isNull() | (c < _bound(start)) | (c >= _bound(end))
    return target.where(outside).unionByName(batch, allowMissingColumns=True)


# -- writes against a store ------------------------------------------------------------------

def append_rows(store: TableStore, name: str, batch: DataFrame,
                partition_by: Sequence[str] = ()) -> None:
    """Blind append: rerunning the same batch adds its rows again."""
    store.append(batch, name, partition_by)


def merge_insert_only(store: TableStore, name: str, batch: DataFrame, keys: Sequence[str],
                      partition_by: Sequence[str] = (),
                      target_filter: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Appends the batch rows whose key the stored table lacks.

    ``target_filter`` narrows the stored rows compared with (typically to the partitions
    the batch can match), so only those partitions are read.  The stored files are listed
    when the table is read, before the append writes new ones, so the comparison always
    sees the table as it stood before this merge.
    """
    if not store.exists(name):
        store.replace(batch, name, partition_by)
        return
    target = store.read(name)
    if target_filter is not None:
        target = target_filter(target)
    store.append(insert_only(target, batch, keys), name)


def replace_interval(store: TableStore, name: str, batch: DataFrame, column: str,
                     start, end, day_column: str) -> None:
    """Replaces the rows of [start, end) by ``batch`` in a table partitioned by
    ``day_column`` (the calendar date of ``column``).

    Only the days the interval touches are rewritten; rows of a partly covered day outside
    the interval are carried over.  A touched day that ends up empty is dropped.  The table is
    created when absent.
    """
    batch = batch.where(time_range(column, start, end)).withColumn(
        day_column, F.to_date(column))
    if not store.exists(name):
        store.replace(batch, name, partition_by=[day_column])
        return
    current = store.read(name)
    last_day = (end - timedelta(microseconds=1)).date()
    touched = ((F.col(day_column) >= F.lit(start.date()))
               & (F.col(day_column) <= F.lit(last_day)))
    kept = current.where(touched & ~time_range(column, start, end))
    new_days = cut_lineage(kept.unionByName(batch.select(*current.columns)))
    # Both day sets are bounded by the interval's length in days.
    old_day_set = {r[0] for r in current.where(touched).select(day_column).distinct()
                   .collect()}
    new_day_set = {r[0] for r in new_days.select(day_column).distinct().collect()}
    if new_day_set:
        store.overwrite_partitions(new_days, name, materialize=False)
    store.drop_partitions(name, day_column, sorted(old_day_set - new_day_set))
