"""Republished monthly files: replacing raw rows file by file, merging republished trips
into the cleaned trips by trip id, and recomputing revenue afterwards.

Both stored tables are partitioned by their unit of change (delivered file, pickup month),
so a republication rewrites only the partitions it touches; a new column arrives with the
rewritten partitions and reads as NULL everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.expressions import month_start
from faregrid.operators.writes import delete_insert, upsert
from faregrid.plans import star_schema as m
from faregrid.plans.model_build import ModelInputs
from faregrid.schemas import CLEAN_COLUMNS, TRIP_KEY, YELLOW_CSV_COLUMNS
from faregrid.session import configure, cut_lineage
from faregrid.sources.store import TableStore
from faregrid.sources.tables import read_table

NEW_FEE = "cbd_congestion_fee"
RAW_COLUMNS = [*YELLOW_CSV_COLUMNS, NEW_FEE, "source_file"]


def replace_files(store: TableStore, name: str, batch: DataFrame) -> DataFrame:
    """Replaces every stored row of each file the batch republishes with the batch's rows.

    The table is partitioned by ``source_file``: the batch's files are exactly the
    partitions overwritten, and files it does not mention are never rewritten.
    """
    store.overwrite_partitions(batch, name, materialize=False)
    return store.read(name)


def reissued_clean_trips(reissue: DataFrame, payment_types: DataFrame) -> DataFrame:
    """The cleaning rules applied to republished yellow rows alone, carrying the new fee."""
    staged = m.stage_yellow(reissue, extra_amounts=[NEW_FEE])
    return m.clean_trips(m.tag_yellow(staged, [NEW_FEE]), payment_types, [NEW_FEE])


def merge_trips(store: TableStore, name: str, batch: DataFrame) -> DataFrame:
    """Upserts trips by ``trip_id`` into clean trips stored by pickup month.

    Only the months the batch touches are rewritten: their stored rows minus the batch's
    trip ids, plus the batch.  A trip id fixes the pickup time, so no trip changes month.
    """
    batch = cut_lineage(batch.withColumn("pickup_month", month_start("pickup_datetime")))
    months = [row[0] for row in batch.select("pickup_month").distinct().collect()]
    # A filter on the partition column, so that other months are neither read nor shuffled.
    month = F.col("pickup_month")
    affected = store.read(name).where(month.isin([day for day in months if day])
                                      | (month.isNull() & F.lit(None in months)))
    store.overwrite_partitions(upsert(affected, batch, ["trip_id"]), name)
    return store.read(name)


# -- jobs -----------------------------------------------------------------------------------

def reissue_replace_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw yellow rows with every republished file replaced by its republished rows."""
    configure(spark)
    store = TableStore.for_run(spark, "reissue-raw")
    raw = read_table(spark, tables_dir, "yellow_tripdata")
    store.replace(raw, "yellow_tripdata", partition_by=["source_file"])
    reissue = read_table(spark, tables_dir, "yellow_tripdata_reissue")
    return replace_files(store, "yellow_tripdata", reissue).select(*RAW_COLUMNS)


def reissue_replace_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The same result as a pure DataFrame function (used to check the stored one)."""
    return delete_insert(target, batch, ["source_file"]).select(*RAW_COLUMNS)


def upserted_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips stored by pickup month, with the republished yellow trips merged in."""
    configure(spark)
    inputs = ModelInputs.read(spark, tables_dir)
    store = TableStore.for_run(spark, "reissue-trips")
    # Ranges of pickup times hold all copies of a trip and few months each, so one shuffle serves
    # both the deduplication and the partitioned write.
    # The rest of the trip key divides trips without a pickup time.
    by_time = inputs.unified().repartitionByRange(
        "pickup_datetime", *(c for c in TRIP_KEY if c != "pickup_datetime"))
    clean = m.clean_trips(by_time, inputs.payment_types).withColumn(
        "pickup_month", month_start("pickup_datetime"))
    store.replace(clean, "clean_trips", partition_by=["pickup_month"], gathered=True)
    batch = reissued_clean_trips(read_table(spark, tables_dir, "yellow_tripdata_reissue"),
                                 inputs.payment_types)
    return merge_trips(store, "clean_trips", batch).select(*CLEAN_COLUMNS, NEW_FEE)


def trip_upsert_reissue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips after merging the republished yellow files by trip id."""
    return upserted_trips(spark, tables_dir)


def revenue_after_reissue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly zone revenue report recomputed over the merged trips."""
    merged = upserted_trips(spark, tables_dir)
    zones = m.zone_dimension(read_table(spark, tables_dir, "taxi_zone_lookup"))
    return m.monthly_zone_revenue(m.trip_facts(merged, zones))

