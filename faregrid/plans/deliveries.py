"""Accounting for delivered monthly files: rows per file, trips outside the file's month,
and landing files into a month-partitioned store with a per-month completeness manifest.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.expressions import file_month, file_service, in_file_months
from faregrid.schemas import PICKUP_COLUMN
from faregrid.session import configure
from faregrid.sources.files import scan_month
from faregrid.sources.store import TableStore
from faregrid.sources.tables import trips


def _pickups(spark: SparkSession, tables_dir: str, services: Sequence[str]) -> DataFrame:
    """(source_file, pickup) of every delivered trip row of the services."""
    parts = [trips(spark, tables_dir, s).select(
        "source_file", F.col(PICKUP_COLUMN[s]).alias("pickup")) for s in services]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_pickup_profile(pickups: DataFrame) -> DataFrame:
    """Per file: rows, rows picked up before or after the file's month, pickup range.

    The month bounds are computed once per file after a partial aggregation by
    (file, pickup month): every file contributes few rows to the shuffle however large.
    """
    per_month = (pickups.groupBy("source_file",
                                 F.trunc(F.to_date("pickup"), "month").alias("m"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("pickup").alias("lo"),
                      F.max("pickup").alias("hi")))
    fm = file_month("source_file")
    return (per_month.withColumn("file_month", fm)
            .groupBy("source_file", "file_month")
            .agg(F.sum("n").alias("row_count"),
                 F.coalesce(F.sum(F.when(F.col("m") < F.col("file_month"), F.col("n"))),
                            F.lit(0)).alias("late_rows"),
                 F.coalesce(F.sum(F.when(F.col("m") > F.col("file_month"), F.col("n"))),
                            F.lit(0)).alias("ahead_rows"),
                 F.min("lo").alias("oldest_pickup"), F.max("hi").alias("newest_pickup")))


def late_arrivals_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file of the three services: rows outside the file's month."""
    configure(spark)
    return file_pickup_profile(_pickups(spark, tables_dir, ["yellow", "green", "fhv"]))


def rows_per_file(delivered: DataFrame) -> DataFrame:
    """Rows each delivered file contributed, with its service and month."""
    return (delivered.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
            .select("source_file", file_service("source_file").alias("service"),
                    file_month("source_file").alias("file_month"), "row_count"))


def rows_per_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    files = [trips(spark, tables_dir, s).select("source_file")
             for s in ("yellow", "green", "fhv")]
    return rows_per_file(files[0].unionByName(files[1]).unionByName(files[2]))


# -- landing --------------------------------------------------------------------------------

def month_series(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per month from 'YYYY-MM' ``first`` to ``last`` inclusive (column month)."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(f"{first}-01").cast("date"), F.lit(f"{last}-01").cast("date"),
        F.expr("interval 1 month"))).alias("month"))


def land_files(delivered: DataFrame, service: str, store: TableStore, table: str) -> None:
    """Lands one service's delivered rows, unchanged, partitioned by service and file month.

    Rerunning replaces the landed months instead of adding to them (dynamic partition
    overwrite: only the months present in ``delivered`` are touched).
    """
    landed = delivered.withColumns({"service": F.lit(service),
                                    "source_month": file_month("source_file")})
    if not store.exists(table):
        store.replace(landed, table, partition_by=["service", "source_month"])
    else:
        store.overwrite_partitions(landed, table, materialize=False)


def month_to_table(spark: SparkSession, folder: str, service: str, month: date, store: TableStore,
                   table: str) -> DataFrame:
    """Replaces a table by one month's delivered files, rows and types unchanged.  A month without
    files fails the job before the table is touched."""
    return store.replace(scan_month(spark, folder, service, month).drop("source_file"), table)


def landing_manifest_report(spark: SparkSession, sources: dict[str, DataFrame],
                            landed: dict[str, DataFrame], first: str, last: str) -> DataFrame:
    """Per service and expected month: source files and rows, landed rows, completeness."""
    months = month_series(spark, first, last)
    parts = []
    for service, src in sources.items():
        counted = (src.groupBy(file_month("source_file").alias("source_month"))
                   .agg(F.count_distinct("source_file").alias("files"),
                        F.count(F.lit(1)).alias("source_rows")))
        arrived = (landed[service].groupBy("source_month")
                   .agg(F.count(F.lit(1)).alias("landed_rows")))
        parts.append(months.select(F.lit(service).alias("service"),
                                   F.col("month").alias("source_month"))
                     .join(counted, "source_month", "left")
                     .join(arrived, "source_month", "left"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select("service", "source_month",
                     F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                     F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
                     F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"))
    return out.withColumn("complete", (F.col("files") > 0)
                          & (F.col("landed_rows") == F.col("source_rows")))


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands yellow, green and for-hire files of 2022-07 to 2024-12 and reports, per
    service and month, whether every delivered row arrived."""
    configure(spark)
    first, last = "2022-07", "2024-12"
    store = TableStore(spark)
    sources = {}
    for service in ("yellow", "green", "fhv"):
        delivered = trips(spark, tables_dir, service)
        in_range = delivered.where(in_file_months(date.fromisoformat(f"{first}-01"),
                                                  date.fromisoformat(f"{last}-01"), service))
        land_files(in_range, service, store, f"landed_{service}")
        sources[service] = in_range
    landed = {s: store.read(f"landed_{s}") for s in sources}
    return landing_manifest_report(spark, sources, landed, first, last)
