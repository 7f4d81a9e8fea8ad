"""Named tables in Spark's catalog, the storage every loading job writes to.

A ``TableStore`` is one database of the catalog.  Everybody who shares the catalog finds its tables by
name (``spark.table("taxi.trip_facts")``), columns keep their descriptions, and a job that runs again
replaces or extends the tables it stored before.  A catalog without a metastore lasts as long as its
session.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.session import cut_lineage, new_run_folder

DATABASE = "taxi"


class TableStore:
    """The tables of one database, which is created in a folder all executors share if absent."""

    def __init__(self, spark: SparkSession, database: str = DATABASE):
        self.spark = spark
        self.database = database
        if not spark.catalog.databaseExists(database):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{new_run_folder(spark, database)}'")

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> "TableStore":
        """A database of its own, for a job that starts from empty tables."""
        return cls(spark, f"{label.replace('-', '_')}_{uuid.uuid4().hex[:12]}")

    def full_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name))

    def is_external(self, name: str) -> bool:
        """Whether the table reads files that were there before it."""
        return self.spark.catalog.getTable(self.full_name(name)).tableType != "MANAGED"

    def drop(self, *names: str) -> None:
        """Removes the tables that exist, so that a load starts from nothing."""
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(name)}")

    def partition_columns(self, name: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(self.full_name(name)) if c.isPartition]

    # -- tables over files that stay where they are ------------------------------------
    def link(self, path: str, name: str) -> DataFrame:
        """Names the Parquet files at ``path`` as an external table, without a copy."""
        self.drop(name)
        self.spark.sql(f"CREATE TABLE {self.full_name(name)} USING parquet LOCATION '{path}'")
        return self.read(name)

    # -- writes ------------------------------------------------------------------------
    def replace(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
                sort_within: Sequence[str] = (),
                comments: Mapping[str, str] | None = None, gathered: bool = False) -> DataFrame:
        """Stores ``df`` as the table, in place of all its rows and columns; returns it read back.

        The old rows of a table without partitions stay until the new ones are complete.  A catalog
        doesn't move partitions along with a renamed table, so a partitioned one is written anew.
        ``gathered`` rows already lie together by the partition columns and are written as they lie.
        """
        out = with_comments(df, comments or {})
        if sort_within:
            # Range partitioning on (partition columns, sort columns) balances tasks even
            # when one partition value holds a large share of the rows.
            out = (out.repartitionByRange(*partition_by, *sort_within)
                   .sortWithinPartitions(*partition_by, *sort_within))
        elif partition_by and not gathered:
            out = rebalanced(out, partition_by)
        table = self.full_name(name)
        if partition_by:
            # The option makes later overwrites replace single partitions.
            (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*partition_by).saveAsTable(table))
        else:
            complete = f"{table}__{uuid.uuid4().hex[:12]}"
            out.write.saveAsTable(complete)
            self.drop(name)
            self.spark.sql(f"ALTER TABLE {complete} RENAME TO {table}")
        return self.read(name)

    def create_if_absent(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
                         comments: Mapping[str, str] | None = None) -> None:
        """Creates the table empty with ``df``'s columns when it does not exist yet."""
        if not self.exists(name):
            self.replace(df.limit(0), name, partition_by, comments=comments)

    def _for_table(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` with the table's columns in its order, NULL where ``df`` lacks one.  Columns that the
        table lacks are added to it first; its older rows hold NULL there."""
        known = {c.lower() for c in self.read(name).columns}
        new = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name.lower() not in known]
        if new:
            self.spark.sql(f"ALTER TABLE {self.full_name(name)} ADD COLUMNS ({', '.join(new)})")
        given = {c.lower() for c in df.columns}
        return df.select(*(F.col(f.name) if f.name.lower() in given
                           else F.lit(None).cast(f.dataType).alias(f.name) for f in self.read(name).schema))

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Adds rows; creates the table on first use.  New columns are allowed."""
        if not self.exists(name):
            self.replace(df, name, partition_by)
            return
        parts, rows = self.partition_columns(name), self._for_table(df, name)
        (rebalanced(rows, parts) if parts else rows).write.insertInto(self.full_name(name))

    def overwrite_partitions(self, df: DataFrame, name: str, materialize: bool = True) -> None:
        """Replaces exactly the partitions that ``df`` holds rows for, leaving all others.

        ``df`` is materialized first when it may read the partitions it replaces.
        """
        parts = self.partition_columns(name)
        if not parts:
            raise ValueError(f"table {name!r} is not partitioned")
        rows = self._for_table(cut_lineage(df) if materialize else df, name)
        rebalanced(rows, parts).write.insertInto(self.full_name(name), overwrite=True)

    def drop_partitions(self, name: str, column: str, days: Iterable[date]) -> None:
        """Removes the given days' partitions, so that the table holds no row of them."""
        for day in days:
            self.spark.sql(f"ALTER TABLE {self.full_name(name)} DROP PARTITION (`{column}` = DATE'{day}')")


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Groups rows by the partition columns before a partitioned write, so each partition
    folder gets few files; adaptive execution splits a partition value holding a large
    share of the rows across several tasks and merges small ones."""
    return df.hint("rebalance", *partition_by)


def with_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Attaches column descriptions, which the catalog shows."""
    return df.select(*(
        F.col(name).alias(name, metadata={"comment": comments[name]}) if name in comments else F.col(name)
        for name in df.columns))
