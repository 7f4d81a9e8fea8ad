"""A year of yellow files as an external table, a plain stored copy and a copy partitioned
by dropoff day with rows ordered by vendor inside each day, and the scans that compare them.

Partitioning by day lets a date-range query read only the matching folders (partition
pruning); ordering by vendor inside each day keeps vendor values clustered in row groups, so
vendor filters skip row groups by their statistics.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.session import configure
from faregrid.sources.store import TableStore
from faregrid.sources.tables import table_path

YEAR_PREFIX = "yellow_tripdata_2024-"
DELIVERED = "delivered_yellow_tripdata"
EXTERNAL, PLAIN, PARTITIONED = ("external_yellow_tripdata", "yellow_tripdata_nonpartitioned",
                                "yellow_tripdata_partitioned")


def external_table(store: TableStore, tables_dir: str, prefix: str = YEAR_PREFIX) -> DataFrame:
    """The year's delivered files by name, without a copy: an external table over the delivered
    files and a view of those whose name starts with ``prefix``."""
    store.link(table_path(tables_dir, "yellow_tripdata"), DELIVERED)
    store.spark.sql(f"CREATE OR REPLACE VIEW {store.full_name(EXTERNAL)} AS SELECT * FROM "
                    f"{store.full_name(DELIVERED)} WHERE startswith(source_file, '{prefix}')")
    return store.read(EXTERNAL)


def store_plain_copy(store: TableStore, external: DataFrame) -> DataFrame:
    return store.replace(external, PLAIN)


def store_partitioned_copy(store: TableStore, external: DataFrame) -> DataFrame:
    """Copy partitioned by ``dropoff_date`` (NULL when the dropoff time is NULL), ordered by
    vendor inside each day.  The dropoff time is a further ordering key, so the range
    partitioning can split even one busy vendor-day across several writer tasks."""
    with_day = external.withColumn("dropoff_date", F.to_date("tpep_dropoff_datetime"))
    return store.replace(with_day, PARTITIONED, partition_by=["dropoff_date"],
                         sort_within=["VendorID", "tpep_dropoff_datetime"])


def vendors_between(partitioned: DataFrame, first: date, last: date) -> DataFrame:
    """Distinct vendors dropped off between two days, both inclusive.  The filter is on the
    partition column, so only the matching day folders are read."""
    return (partitioned.where(F.col("dropoff_date").between(F.lit(first), F.lit(last)))
            .select("VendorID").distinct())


def distinct_pickups(df: DataFrame) -> DataFrame:
    return df.agg(F.count_distinct("PULocationID").alias("distinct_pickup_locations"))


# -- jobs -----------------------------------------------------------------------------------

def _plain(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    store = TableStore(spark)
    ext = external_table(store, tables_dir)
    return ext, store_plain_copy(store, ext)


def partitioned_clustered_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores both copies (a rerun replaces them) and returns the partitioned one."""
    configure(spark)
    store = TableStore(spark)
    ext = external_table(store, tables_dir)
    store_plain_copy(store, ext)
    part = store_partitioned_copy(store, ext)
    return part.select(*ext.columns, "dropoff_date")


def loaded_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, plain = _plain(spark, tables_dir)
    return plain.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_pickup_locations_by_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    ext, plain = _plain(spark, tables_dir)
    return (distinct_pickups(ext).select(F.lit("external").alias("layout"), "*")
            .unionByName(distinct_pickups(plain).select(F.lit("stored").alias("layout"), "*")))


def location_column_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the two location columns are read from the stored copy."""
    _, plain = _plain(spark, tables_dir)
    return plain.select("PULocationID", "DOLocationID")


def zero_fare_trip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, plain = _plain(spark, tables_dir)
    return plain.where(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("trip_count"))


def vendors_in_dropoff_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    store = TableStore(spark)
    part = store_partitioned_copy(store, external_table(store, tables_dir))
    return vendors_between(part, date(2024, 3, 1), date(2024, 3, 15))
