"""One catalog with every table that the loads and builds produce, for everybody who queries by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.plans import interval, layout
from faregrid.plans.csv_loads import load_all_months
from faregrid.plans.model_build import ModelInputs, build_star_schema
from faregrid.plans.zones import SEEDS, load_seeds
from faregrid.session import configure
from faregrid.sources.store import TableStore

MODELS = ["clean_trips", "zone_dimension", "trip_facts", "vendor_dimension", "monthly_zone_revenue"]
INTERVAL = [interval.RAW_TABLE, interval.STAGING_TABLE, interval.REPORT_TABLE]
MASTERS = {"yellow": "yellow_csv_month_load", "green": "green_csv_month_load"}


def publish(spark: SparkSession, tables_dir: str, store: TableStore) -> list[str]:
    """Runs all loads and builds into ``store``, in place of what it holds; returns the tables' names."""
    configure(spark)
    store.drop(*INTERVAL, *MASTERS.values())  # these extend what is stored, so they start over
    load_seeds(spark, tables_dir, store)
    built = build_star_schema(spark, ModelInputs.read(spark, tables_dir), store)
    if built.failed:
        raise RuntimeError(f"model build failed: {built.failed}")
    interval.run_interval_job(spark, tables_dir, store).require("report")
    external = layout.external_table(store, tables_dir)
    layout.store_plain_copy(store, external)
    layout.store_partitioned_copy(store, external)
    for service in MASTERS:
        load_all_months(spark, tables_dir, service, store)
    return [*SEEDS, *MODELS, *INTERVAL, *MASTERS.values(), layout.EXTERNAL, layout.PLAIN, layout.PARTITIONED]


def published_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes all tables; lists them with their row counts and whether they read delivered files in
    place."""
    store = TableStore(spark)
    return reduce(DataFrame.unionByName, (
        store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(store.is_external(name)).alias("is_external"), "row_count")
        for name in publish(spark, tables_dir, store)))
