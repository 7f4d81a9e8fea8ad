"""The interval job: ingest a range of monthly files, stage one pickup interval, report it
per day, and check the results.

Ingestion appends (a rerun appends again); staging and the daily report replace exactly
their interval, so rerunning an interval after late files arrived recounts it without
touching other days.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.expressions import (calendar_date, file_month, in_file_months,
                                            month_start, strict_integer)
from faregrid.operators.dedup import keep_first
from faregrid.operators.lookups import join_lookup
from faregrid.operators.quality import Check, ValueCheck, quality_report, while_writing
from faregrid.operators.writes import append_rows, replace_interval, time_range
from faregrid.plans.questions import ranked
from faregrid.plans.star_schema import mean
from faregrid.plans.steps import StepRunner
from faregrid.schemas import DROPOFF_COLUMN, MONEY, PICKUP_COLUMN
from faregrid.session import configure
from faregrid.sources.store import TableStore
from faregrid.sources.tables import read_table, trips

LOG = logging.getLogger("faregrid.interval")

RAW_TABLE = "interval_ingest"
STAGING_TABLE = "interval_trips_staging"
REPORT_TABLE = "daily_payment_report"
SEED_TABLE = "payment_lookup"

STAGING_COLUMNS = ["pickup_datetime", "dropoff_datetime", "pickup_location_id",
                   "dropoff_location_id", "fare_amount", "taxi_type", "payment_type_name"]
REPORT_COLUMNS = ["trip_date", "taxi_type", "payment_type", "trip_count", "total_fare",
                  "avg_fare"]
INGEST_COLUMNS = ["taxi_type", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                  "dropoff_location_id", "payment_type", "fare_amount", "source_file"]


def month_span(start: date, end: date) -> tuple[date, date]:
    """Both bounds cut to the first of their month; the end month is included."""
    return start.replace(day=1), end.replace(day=1)


class MissingMonthError(RuntimeError):
    """A listed service has no delivered file for a month of the requested range."""


def scan_month_range(delivered: dict[str, DataFrame], start: date, end: date) -> DataFrame:
    """Every delivered row of the listed services whose file month lies in the range, with
    aligned columns: ``taxi_type`` from the file name, renamed times and integer zone ids
    next to every delivered column (NULL where a service lacks it).

    Fails when a listed service lacks a file for some month of the range; the check is one
    small aggregation (services x months rows).
    """
    first, last = month_span(start, end)
    parts = []
    for service, df in delivered.items():
        rows = df.where(in_file_months(first, last, service))
        parts.append(rows.withColumns({
            "taxi_type": F.regexp_extract("source_file", r"^([a-z]+)_tripdata", 1),
            "pickup_datetime": F.col(PICKUP_COLUMN[service]),
            "dropoff_datetime": F.col(DROPOFF_COLUMN[service]),
            "pickup_location_id": strict_integer("PULocationID", "PULocationID"),
            "dropoff_location_id": strict_integer("DOLocationID", "DOLocationID"),
        }))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    expected = {(s, m) for s in delivered for m in _months(first, last)}
    present = {(r[0], r[1]) for r in out.select(
        "taxi_type", file_month("source_file")).distinct().collect()}
    missing = sorted(expected - present)
    if missing:
        raise MissingMonthError(f"no file for {missing}")
    return out


def _months(first: date, last: date) -> list[date]:
    out, cur = [], first
    while cur <= last:
        out.append(cur)
        cur = date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out


def ingest_months(spark: SparkSession, tables_dir: str, store: TableStore, start: date,
                  end: date, services: Sequence[str] = ("yellow", "green")) -> None:
    """Appends the range's rows of every listed service to the raw table, which is partitioned by
    pickup month."""
    delivered = {s: trips(spark, tables_dir, s) for s in services}
    rows = scan_month_range(delivered, start, end)
    append_rows(store, RAW_TABLE, rows.withColumn("pickup_month", month_start("pickup_datetime")),
                ["pickup_month"])


def ingested_view(raw: DataFrame) -> DataFrame:
    """The ingested rows in their aligned, typed form."""
    return raw.select(
        "taxi_type", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
        "dropoff_location_id", F.col("payment_type").cast("bigint").alias("payment_type"),
        F.col("fare_amount").cast(MONEY).alias("fare_amount"), "source_file")


def stage_interval(raw: DataFrame, payments: DataFrame, start: datetime,
                   end: datetime) -> DataFrame:
    """Trips picked up in [start, end) with their payment name, one row per (pickup,
    dropoff, both zones, fare); the smallest taxi type, then payment name, survives."""
    trips_in = ingested_view(raw).where(time_range("pickup_datetime", start, end))
    named = join_lookup(trips_in, payments, "payment_type", "payment_type_id",
                        [("payment_type_name", "payment_type_name")])
    key = ["pickup_datetime", "dropoff_datetime", "pickup_location_id",
           "dropoff_location_id", "fare_amount"]
    survivor = keep_first(named, key, [F.col("taxi_type").asc_nulls_last(),
                                       F.col("payment_type_name").asc_nulls_last()])
    return survivor.select(*STAGING_COLUMNS)


def daily_report(staged: DataFrame, first_day: date, end_day: date) -> DataFrame:
    """Trips, total fare and mean fare per pickup day, taxi type and payment name, for the
    days in [first_day, end_day); a NULL payment name is its own group."""
    days = staged.withColumn("trip_date", calendar_date("pickup_datetime")).where(
        (F.col("trip_date") >= F.lit(first_day)) & (F.col("trip_date") < F.lit(end_day)))
    return (days.groupBy("trip_date", "taxi_type",
                         F.col("payment_type_name").alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum("fare_amount").alias("total_fare"),
                 mean("fare_amount").alias("avg_fare")))


def restage(store: TableStore, payments: DataFrame, start: datetime, end: datetime) -> None:
    """Recomputes staging for [start, end) from the raw table and replaces that interval.  Warns if it
    has no trips."""
    months = F.col("pickup_month").between(start.date().replace(day=1), end.date())
    staged = stage_interval(store.read(RAW_TABLE).where(months), payments, start, end)
    checks = [ValueCheck("staged_trips", F.count(F.lit(1)), ">", 0)]
    for result in while_writing(staged, checks, lambda rows: replace_interval(
            store, STAGING_TABLE, rows, "pickup_datetime", start, end, "pickup_day")):
        if not result.passed:
            LOG.warning("%s from %s to %s: %s", result.name, start, end, result.value)


def rereport(store: TableStore, start: datetime, end: datetime) -> None:
    """Recomputes the daily report for every day the interval touches and replaces those days.  A day
    that the interval covers in part is reported whole, from all its staged trips."""
    first, last = start.date(), (end - timedelta(microseconds=1)).date()
    staged = store.read(STAGING_TABLE).where(F.col("pickup_day").between(first, last))
    midnight, after = (datetime.combine(day, time()) for day in (first, last + timedelta(days=1)))
    replace_interval(store, REPORT_TABLE, daily_report(staged, first, after.date()), "trip_date",
                     midnight, after, "report_day")


def stored_staging(store: TableStore) -> DataFrame:
    return store.read(STAGING_TABLE).select(*STAGING_COLUMNS)


def stored_report(store: TableStore) -> DataFrame:
    return store.read(REPORT_TABLE).select(*REPORT_COLUMNS)


def interval_checks_of(store: TableStore) -> DataFrame:
    """The six declared checks of the interval job over its stored tables."""
    tables = {"payment_lookup": store.read(SEED_TABLE),
              "interval_trips_staging": stored_staging(store),
              "daily_payment_report": stored_report(store)}
    checks = [Check("payment_lookup", "not_null", "payment_type_id"),
              Check("payment_lookup", "unique", "payment_type_id"),
              Check("payment_lookup", "not_null", "payment_type_name"),
              Check("interval_trips_staging", "not_null", "pickup_datetime"),
              Check("interval_trips_staging", "row_count_greater_than_zero", None),
              Check("daily_payment_report", "non_negative", "trip_count")]
    return quality_report(tables, checks, model_column="asset")


def log_failures(report: DataFrame) -> None:
    """Logs each failing check of a report (one row for each check)."""
    for check in report.where("NOT passed").collect():
        LOG.warning("%s: %s(%s) fails for %d row(s)", check["asset"], check["test"],
                    check["column_name"] or "", check["failures"])


# -- the run --------------------------------------------------------------------------------

START = datetime(2024, 1, 1)
END = datetime(2024, 3, 1)


def run_interval_job(spark: SparkSession, tables_dir: str, store: TableStore,
                     start: datetime = START, end: datetime = END,
                     ingest_end: date = date(2024, 2, 1)) -> StepRunner:
    """Seed, ingest, stage, report and check, in order; a failed step skips its
    dependants only."""
    configure(spark)
    steps = StepRunner()
    payments = read_table(spark, tables_dir, "payment_lookup")
    steps.run("payment_lookup", [], lambda: store.replace(payments, SEED_TABLE))
    steps.run("ingestion", [], lambda: ingest_months(spark, tables_dir, store,
                                                      start.date(), ingest_end))
    steps.run("staging", ["payment_lookup", "ingestion"],
              lambda: restage(store, store.read(SEED_TABLE), start, end))
    steps.run("report", ["staging"], lambda: rereport(store, start, end))
    steps.run("checks", ["report"], lambda: log_failures(interval_checks_of(store)))
    return steps


def interval_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests yellow and green files of January and February 2024 into an empty raw
    table and returns the stored rows."""
    configure(spark)
    store = TableStore.for_run(spark, "interval")
    ingest_months(spark, tables_dir, store, date(2024, 1, 1), date(2024, 2, 1))
    return ingested_view(store.read(RAW_TABLE)).select(*INGEST_COLUMNS)


def _staged_store(spark: SparkSession, tables_dir: str) -> TableStore:
    configure(spark)
    store = TableStore.for_run(spark, "interval")
    ingest_months(spark, tables_dir, store, date(2024, 1, 1), date(2024, 2, 1))
    restage(store, read_table(spark, tables_dir, "payment_lookup"), START, END)
    return store


def interval_trips_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages [2024-01-01, 2024-03-01) into an empty staging table; returns it."""
    return stored_staging(_staged_store(spark, tables_dir))


def daily_payment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the daily report of [2024-01-01, 2024-03-01) into an empty table."""
    store = _staged_store(spark, tables_dir)
    rereport(store, START, END)
    return stored_report(store)


def interval_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole interval job on empty tables; returns the stored daily report."""
    store = TableStore.for_run(spark, "interval")
    steps = run_interval_job(spark, tables_dir, store)
    steps.require("report")
    return stored_report(store)


def interval_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six checks of the interval job after a full run."""
    store = TableStore.for_run(spark, "interval")
    steps = run_interval_job(spark, tables_dir, store)
    steps.require("report")
    return interval_checks_of(store)


def top_payment_names(staged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` payment names with most staged trips (NULL is a name of its own)."""
    counts = staged.groupBy("payment_type_name").agg(F.count(F.lit(1)).alias("trip_count"))
    top = counts.orderBy(F.col("trip_count").desc(),
                         F.col("payment_type_name").asc_nulls_last()).limit(k)
    return ranked(top, "trip_count", "payment_type_name", "trip_rank")


def top_payment_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_payment_names(stored_staging(_staged_store(spark, tables_dir)))


def positive_fare_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips whose fare is zero or negative (NULL fares are not violations)."""
    staged = stored_staging(_staged_store(spark, tables_dir))
    return staged.where(F.col("fare_amount") <= 0)


def interval_rerun_after_late_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest January-February, stage and report; ingest March (late February trips
    arrive with it); rerun staging and report for February only."""
    configure(spark)
    store = TableStore.for_run(spark, "interval")
    payments = read_table(spark, tables_dir, "payment_lookup")
    ingest_months(spark, tables_dir, store, date(2024, 1, 1), date(2024, 2, 1))
    restage(store, payments, START, END)
    rereport(store, START, END)
    ingest_months(spark, tables_dir, store, date(2024, 3, 1), date(2024, 3, 1))
    february = datetime(2024, 2, 1)
    restage(store, payments, february, END)
    rereport(store, february, END)
    return stored_report(store)
