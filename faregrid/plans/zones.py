"""Lookup (seed) loads with their key checks, and the versioned zone history built from
the quarterly deliveries of the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.operators.history import (changes_between_versions, history_by_column,
                                        history_by_time)
from faregrid.operators.quality import Check, quality_report
from faregrid.session import configure
from faregrid.sources.store import TableStore
from faregrid.sources.tables import read_table

ZONE_COLUMNS = ["borough", "zone", "service_zone"]
SEEDS = {
    "payment_type_lookup": [("unique", "payment_type"), ("not_null", "payment_type")],
    "payment_lookup": [("unique", "payment_type_id"), ("not_null", "payment_type_id"),
                       ("not_null", "payment_type_name")],
    "taxi_zone_lookup": [("unique", "locationid"), ("not_null", "locationid")],
}


def load_seeds(spark: SparkSession, tables_dir: str, store: TableStore) -> dict[str, DataFrame]:
    """Stores each lookup, replacing the previous copy; values stay text as delivered, so
    zone names such as 'NA' and 'N/A' are never read as missing."""
    return {name: store.replace(read_table(spark, tables_dir, name), name) for name in SEEDS}


def seed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the three lookups and runs their declared key checks."""
    configure(spark)
    stored = load_seeds(spark, tables_dir, TableStore(spark))
    checks = [Check(name, test, column) for name, tests in SEEDS.items()
              for test, column in tests]
    return quality_report(stored, checks, model_column="seed")


def zone_history_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery of the zone lookup opens a new version of each zone it holds."""
    configure(spark)
    snaps = read_table(spark, tables_dir, "taxi_zone_snapshots")
    return history_by_time(snaps, "locationid", ZONE_COLUMNS, "snapshot_date")


def zone_history_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new zone version opens only when borough, zone name or service zone changes."""
    configure(spark)
    snaps = read_table(spark, tables_dir, "taxi_zone_snapshots")
    return history_by_column(snaps, "locationid", ZONE_COLUMNS, "snapshot_date")


def zone_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones whose borough, name or service zone changed from one delivery to the next,
    with the old and new values and the delivery date of the change."""
    configure(spark)
    snaps = read_table(spark, tables_dir, "taxi_zone_snapshots")
    history = history_by_column(snaps, "locationid", ZONE_COLUMNS, "snapshot_date")
    return changes_between_versions(history, "locationid", ZONE_COLUMNS)
