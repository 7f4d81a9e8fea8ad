"""Analyst questions over delivered green trips.

Time windows are written as half-open ranges on the raw timestamp, never as ``year()`` or
``month()`` of it, so the bounds reach the Parquet reader as pushed filters and row groups
outside the window are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregrid.functions.expressions import calendar_date, wall_clock
from faregrid.operators.lookups import join_lookup
from faregrid.schemas import MONEY
from faregrid.session import configure
from faregrid.sources.tables import read_table, trips


def month_bounds(month: str) -> tuple[datetime, datetime]:
    """[first instant, first instant of the next month) of 'YYYY-MM'."""
    y, m = (int(x) for x in month.split("-"))
    start = datetime(y, m, 1)
    end = datetime(y + (m == 12), m % 12 + 1, 1)
    return start, end


def in_range(column: str, start: datetime, end: datetime):
    """Half-open time range predicate, pushed to the scan as two bounds."""
    return (F.col(column) >= wall_clock(start)) & (F.col(column) < wall_clock(end))


def short_trips(green: DataFrame, month: str, max_miles: float = 1.0) -> DataFrame:
    """Trips picked up in ``month`` whose distance is at most ``max_miles``."""
    start, end = month_bounds(month)
    return green.where(in_range("lpep_pickup_datetime", start, end)
                       & (F.col("trip_distance") <= F.lit(max_miles)))


def longest_trip_per_day(green: DataFrame, days: Sequence[str]) -> DataFrame:
    """Largest trip distance on each listed pickup day that has pickups, in one pass."""
    wanted = [date.fromisoformat(d) for d in days]
    lo = datetime.combine(min(wanted), time())
    hi = datetime.combine(max(wanted) + timedelta(days=1), time())
    picked = green.where(in_range("lpep_pickup_datetime", lo, hi)).withColumn(
        "pickup_date", calendar_date("lpep_pickup_datetime"))
    return (picked.where(F.col("pickup_date").isin(wanted))
            .groupBy("pickup_date")
            .agg(F.max(F.col("trip_distance").cast(MONEY)).alias("max_trip_distance")))


def ranked(df: DataFrame, measure: str, key: str, rank_name: str) -> DataFrame:
    """Numbers rows 1, 2, ... by ``measure`` descending (NULL last), ties by ``key``
    ascending (NULL last).

    The input is already aggregated to one row per zone id, a domain of a few hundred
    values, so the global ordering runs on a bounded input whatever the trip volume.
    """
    w = Window.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last())
    return df.withColumn(rank_name, F.row_number().over(w).cast("bigint"))


def pickup_revenue_ranking(green: DataFrame, zones: DataFrame, day: str) -> DataFrame:
    """Pickup zones by total amount collected on one day, with zone names."""
    start = datetime.combine(date.fromisoformat(day), time())
    end = start + timedelta(days=1)
    per_zone = (green.where(in_range("lpep_pickup_datetime", start, end))
                .groupBy(F.col("PULocationID").cast("bigint").alias("pickup_location_id"))
                .agg(F.sum(F.col("total_amount").cast(MONEY)).alias("total_amount_sum")))
    named = join_lookup(per_zone, zones, "pickup_location_id", "locationid",
                        [("zone", "pickup_zone")])
    return ranked(named, "total_amount_sum", "pickup_location_id", "revenue_rank").select(
        "pickup_location_id", "pickup_zone", "total_amount_sum", "revenue_rank")


def dropoff_tip_ranking(green: DataFrame, zones: DataFrame, month: str,
                        pickup_zone: int) -> DataFrame:
    """For trips from one pickup zone in one month, dropoff zones by their largest tip."""
    start, end = month_bounds(month)
    per_zone = (green.where(in_range("lpep_pickup_datetime", start, end)
                            & (F.col("PULocationID").cast("bigint") == pickup_zone))
                .groupBy(F.col("DOLocationID").cast("bigint").alias("dropoff_location_id"))
                .agg(F.max(F.col("tip_amount").cast(MONEY)).alias("max_tip")))
    named = join_lookup(per_zone, zones, "dropoff_location_id", "locationid",
                        [("zone", "dropoff_zone")])
    return ranked(named, "max_tip", "dropoff_location_id", "tip_rank").select(
        "dropoff_location_id", "dropoff_zone", "max_tip", "tip_rank")


def trips_per_year(trip_tables: dict[str, DataFrame], pickup_columns: dict[str, str]) -> DataFrame:
    """Delivered rows per service and pickup calendar year.  Rows without a pickup time belong
    to no year and are not counted."""
    parts = [df.where(F.col(pickup_columns[s]).isNotNull()).groupBy(F.year(pickup_columns[s]).cast("bigint").alias("pickup_year"))
             .agg(F.count(F.lit(1)).alias("trip_count"))
             .withColumn("service", F.lit(s))
             for s, df in trip_tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("service", "pickup_year", "trip_count")


# -- jobs -----------------------------------------------------------------------------------

def short_trips_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips of at most one mile picked up in November 2024."""
    configure(spark)
    green = trips(spark, tables_dir, "green")
    return short_trips(green, "2024-11").agg(F.count(F.lit(1)).alias("trip_count"))


def longest_trip_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest green trip on four days of November 2024."""
    configure(spark)
    return longest_trip_per_day(trips(spark, tables_dir, "green"),
                                ["2024-11-14", "2024-11-20", "2024-11-23", "2024-11-25"])


def pickup_zone_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones ranked by green revenue on 2024-11-18."""
    configure(spark)
    return pickup_revenue_ranking(trips(spark, tables_dir, "green"),
                                  read_table(spark, tables_dir, "taxi_zone_lookup"),
                                  "2024-11-18")


def dropoff_zone_max_tip_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropoff zones ranked by largest tip, trips from zone 74 in October 2024."""
    configure(spark)
    return dropoff_tip_ranking(trips(spark, tables_dir, "green"),
                               read_table(spark, tables_dir, "taxi_zone_lookup"),
                               "2024-10", 74)


def trips_per_year_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered yellow and green rows per pickup year, clock errors included."""
    configure(spark)
    return trips_per_year({"yellow": trips(spark, tables_dir, "yellow"),
                           "green": trips(spark, tables_dir, "green")},
                          {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"})

