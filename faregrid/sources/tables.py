"""Reading the delivered trip tables and lookups.

Each delivered table is a Parquet dataset named after its content (``yellow_tripdata``,
``taxi_zone_lookup`` ...) inside one folder.  Trip tables carry ``source_file``, the monthly
file a row was delivered in, which is the unit of arrival every loading job works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.expressions import file_month

TRIP_TABLES = {"yellow": "yellow_tripdata", "green": "green_tripdata", "fhv": "fhv_tripdata"}


def table_path(tables_dir: str, name: str) -> str:
    """Where a delivered table lies."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One delivered table, with the schema stored in its files."""
    return spark.read.parquet(table_path(tables_dir, name))


def trips(spark: SparkSession, tables_dir: str, service: str) -> DataFrame:
    """All delivered trip rows of one service ('yellow', 'green' or 'fhv')."""
    return read_table(spark, tables_dir, TRIP_TABLES[service])


def trips_of_files(df: DataFrame, prefix: str) -> DataFrame:
    """Rows delivered in files whose name starts with ``prefix``.

    A plain prefix filter, so Parquet row groups whose ``source_file`` statistics lie
    outside it are skipped.
    """
    return df.where(F.col("source_file").startswith(prefix))


def trips_up_to_month(df: DataFrame, last_month: str) -> DataFrame:
    """Rows of files whose name month is at most ``last_month`` ('YYYY-MM')."""
    return df.where(file_month("source_file") <= F.lit(f"{last_month}-01").cast("date"))
