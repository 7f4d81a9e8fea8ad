"""Reading monthly trip files from a folder of deliveries, and writing a month to a
relational database.

Delivered files, or folders of part files, are named
``{service}_tripdata_{YYYY}-{MM}[_{chunk}].parquet``.  A month is
read with the files' own schema; a range of months is read per schema group and aligned by
column name, since services (and some months) differ in column types and order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingFileError(FileNotFoundError):
    """No delivered file exists for a requested month."""


def delivered_name() -> Column:
    """The delivered file or folder that a row is read from."""
    return F.regexp_extract("_metadata.file_path", r"([^/]+_tripdata_\d{4}-\d{2}[^/]*)", 1)


def month_pattern(root: str, service: str, month: date) -> str:
    """Glob of every chunk of one service's file for one month."""
    return f"{root.rstrip('/')}/{service}_tripdata_{month:%Y-%m}*.parquet"


def scan_month(spark: SparkSession, root: str, service: str, month: date) -> DataFrame:
    """One month of one service with the files' own schema and a ``source_file`` column.

    A month without any file fails with ``MissingFileError``.
    """
    try:
        df = spark.read.parquet(month_pattern(root, service, month))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingFileError(f"no {service} file for {month:%Y-%m} in {root}") from exc
        raise
    return df.withColumn("source_file", delivered_name())


def scan_glob(spark: SparkSession, pattern: str, view: str | None = None) -> DataFrame:
    """Every file matching a wildcard as one table, optionally named as a temporary view
    (an external table: the files stay where they are)."""
    df = spark.read.parquet(pattern).withColumn(
        "source_file", delivered_name())
    if view:
        df.createOrReplaceTempView(view)
    return df


def scan_months(spark: SparkSession, root: str, services: Sequence[str],
                months: Sequence[date]) -> DataFrame:
    """Every listed service and month, each read with its own schema and aligned by column
    name (a column some files lack is NULL there).  A missing month fails the read."""
    out = None
    for service in services:
        for month in months:
            part = scan_month(spark, root, service, month)
            out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def replace_jdbc_table(df: DataFrame, url: str, table: str,
                       properties: Mapping[str, str] | None = None) -> None:
    """Drops and recreates a relational table from ``df`` (no index column is added).

    Each partition writes over its own connection; ``numPartitions`` in ``properties``
    caps the number of concurrent connections the database sees.
    """
    (df.write.mode("overwrite").option("truncate", "false")
     .jdbc(url, table, properties=dict(properties or {})))


def month_rows_of_table(delivered: DataFrame, month: date) -> DataFrame:
    """The rows of a delivered table whose file names the month, without the file name."""
    prefix = f"_tripdata_{month:%Y-%m}"
    return delivered.where(F.col("source_file").contains(prefix)).drop("source_file")
