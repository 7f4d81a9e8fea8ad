"""Write strategies, CSV parsing and incremental loads on small hand-built inputs."""

from __future__ import annotations

import gzip
from collections import Counter
import os
from datetime import date, datetime

from pyspark.sql import functions as F

from faregrid.functions.expressions import month_start
from faregrid.operators.history import history_by_column, history_by_time
from faregrid.operators.quality import Check, quality_report
from faregrid.operators.writes import insert_only, replace_interval, upsert
from faregrid.plans.reissue import merge_trips, upserted_trips
from faregrid.sources.store import TableStore
from faregrid.streaming.csv_stream import ingest_new_files
from faregrid.streaming.csv_stream import stored_master as streamed_master

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
          "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,"
          "extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,"
          "congestion_surcharge")


def line(vendor="1", pickup="2022-07-01 10:00:00", pu="5", fare="10.00", tail=""):
    return (f"{vendor},{pickup},2022-07-01 10:15:00,1,1.20,1,N,{pu},7,1,{fare},0,0.5,0,0,1,"
            f"11.50,2.50{tail}")


def lines_df(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items()
            for i, text in enumerate([HEADER, *texts])]
    return spark.createDataFrame(rows, "source_file string, line_number bigint, line string")


def test_stream_restart_and_replay_insert_nothing_twice(spark, scratch):
    files = {"yellow_tripdata_2022-07_000.csv": [line(), line(pu="6")],
             "yellow_tripdata_2022-08_000.csv": [line(), line(pu="8")],
             "yellow_tripdata_2022-09_000.csv": [line(pu="9", fare="$9.00")]}
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    store = TableStore.for_run(spark, "test-stream")
    checkpoint = "file:" + os.path.join(scratch, "checkpoint")
    for i, (name, texts) in enumerate(sorted(files.items())):
        with gzip.open(os.path.join(landing, name + ".gz"), "wt") as fh:
            fh.write("\n".join([HEADER, *texts]) + "\n")
        ingest_new_files(spark, "file:" + landing, store, checkpoint)
    ingest_new_files(spark, "file:" + landing, store, checkpoint)
    got = sorted(r.PULocationID for r in streamed_master(store, "master", "yellow").collect())
    assert got == ["5", "6", "8"]
    assert [r.source_file for r in store.read("rejected_files").collect()] == [
        "yellow_tripdata_2022-09_000.csv"]


def test_insert_only_keeps_batch_repeats(spark):
    target = spark.createDataFrame([("a",)], "k string")
    batch = spark.createDataFrame([("a",), ("b",), ("b",)], "k string")
    assert sorted(r.k for r in insert_only(target, batch, ["k"]).collect()) == ["b", "b"]


def test_upsert_replaces_by_key_and_adds_columns(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "id int, v string")
    batch = spark.createDataFrame([(1, "new", 5)], "id int, v string, fee int")
    got = sorted(tuple(r) for r in upsert(target, batch, ["id"]).select("id", "v", "fee")
                 .collect())
    assert got == [(1, "new", 5), (2, "keep", None)]


def _staged(spark, rows):
    return spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, v int")


def test_replace_interval_touches_only_the_interval(spark):
    store = TableStore.for_run(spark, "test-interval")
    first = _staged(spark, [(datetime(2024, 1, 1, 5), 1), (datetime(2024, 1, 2, 5), 2),
                            (datetime(2024, 1, 3, 5), 3)])
    replace_interval(store, "t", first, "pickup_datetime", datetime(2024, 1, 1),
                     datetime(2024, 1, 4), "day")
    # Replace the middle day only, from noon on day 1: day 1's morning row stays.
    batch = _staged(spark, [(datetime(2024, 1, 2, 6), 20)])
    for _ in range(2):
        replace_interval(store, "t", batch, "pickup_datetime", datetime(2024, 1, 1, 12),
                         datetime(2024, 1, 3), "day")
        got = sorted(r.v for r in store.read("t").collect())
        assert got == [1, 3, 20]
    # An interval whose days become empty is written as a new version.
    replace_interval(store, "t", _staged(spark, []), "pickup_datetime",
                     datetime(2024, 1, 3), datetime(2024, 1, 4), "day")
    assert sorted(r.v for r in store.read("t").collect()) == [1, 20]


FACT_SCHEMA = ("trip_id string, pickup_datetime timestamp_ntz, file_month date, v int")


def test_zone_history_by_time_and_by_column(spark):
    snaps = spark.createDataFrame(
        [(date(2023, 1, 1), 1, "A"), (date(2023, 4, 1), 1, "A"), (date(2023, 4, 1), 1, "A"),
         (date(2023, 7, 1), 1, "B"), (date(2023, 10, 1), 1, "B"),
         (date(2023, 1, 1), 2, "X"), (date(2023, 7, 1), 2, "X"), (date(2023, 10, 1), 3, "Z")],
        "snapshot_date date, locationid bigint, zone string")
    by_time = {(r.locationid, r.valid_from): r.valid_to for r in
               history_by_time(snaps, "locationid", ["zone"], "snapshot_date").collect()}
    assert by_time[(1, date(2023, 4, 1))] == date(2023, 7, 1)
    assert by_time[(1, date(2023, 10, 1))] is None
    assert len(by_time) == 7
    by_col = sorted((r.locationid, r.zone, r.valid_from, r.valid_to, r.is_current) for r in
                    history_by_column(snaps, "locationid", ["zone"], "snapshot_date").collect())
    assert by_col == [
        (1, "A", date(2023, 1, 1), date(2023, 7, 1), False),
        (1, "B", date(2023, 7, 1), None, True),
        (2, "X", date(2023, 1, 1), date(2023, 4, 1), False),
        (2, "X", date(2023, 7, 1), date(2023, 10, 1), False),
        (3, "Z", date(2023, 10, 1), None, True)]


def test_quality_report_counts_failures(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (3, None)],
                               "id int, s string")
    parent = spark.createDataFrame([(1,)], "pid int")
    checks = [Check("t", "unique", "id"), Check("t", "not_null", "id"),
              Check("t", "accepted_values", "s", ("a", "b")),
              Check("t", "relationships", "id", parent=parent, parent_column="pid"),
              Check("t", "unique_combination", "id,s"),
              Check("t", "row_count_greater_than_zero", None),
              Check("t", "non_negative", "id")]
    got = {(r.test, r.column_name): (r.failures, r.passed) for r in
           quality_report({"t": df}, checks).collect()}
    assert got == {("unique", "id"): (2, False), ("not_null", "id"): (1, False),
                   ("accepted_values", "s"): (1, False), ("relationships", "id"): (1, False),
                   ("unique_combination", "id,s"): (0, True),
                   ("row_count_greater_than_zero", None): (0, True),
                   ("non_negative", "id"): (0, True)}


def test_failed_step_skips_only_its_dependants():
    from faregrid.plans.steps import StepRunner

    steps = StepRunner()
    steps.run("seed", [], lambda: 1)
    steps.run("ingest", [], lambda: 1 / 0)
    steps.run("stage", ["seed", "ingest"], lambda: "never")
    steps.run("report", ["stage"], lambda: "never")
    steps.run("checks_on_seed", ["seed"], lambda: "ran")
    assert steps.results == {"seed": 1, "checks_on_seed": "ran"}
    assert set(steps.failed) == {"ingest", "stage", "report"}
    assert steps.failed["report"].startswith("skipped")


def test_landing_rerun_replaces_months(spark):
    from faregrid.plans.deliveries import land_files

    # Made-up delivered rows of two monthly files.
    delivered = spark.createDataFrame(
        [("yellow_tripdata_2024-01_000.parquet", 1), ("yellow_tripdata_2024-01_000.parquet", 2),
         ("yellow_tripdata_2024-02_000.parquet", 3)], "source_file string, v int")
    store = TableStore.for_run(spark, "test-landing")
    land_files(delivered, "yellow", store, "landed")
    land_files(delivered.where("v = 1"), "yellow", store, "landed")
    got = sorted((r.source_month.isoformat(), r.v) for r in store.read("landed").collect())
    assert got == [("2024-01-01", 1), ("2024-02-01", 3)]


def test_upsert_is_idempotent_and_append_is_not(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    batch = spark.createDataFrame([(2, "c"), (3, "d")], "id int, v string")
    once = upsert(target, batch, ["id"])
    twice = upsert(once, batch, ["id"])
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    store = TableStore.for_run(spark, "test-append")
    for _ in range(2):
        store.append(batch, "t")
    assert store.read("t").count() == 4


def test_merged_trips_read_and_rewrite_only_their_months(spark, monkeypatch):
    store = TableStore.for_run(spark, "test-merge")
    schema = "trip_id string, pickup_datetime timestamp_ntz, fare int"
    trips = spark.createDataFrame(
        [("a", datetime(2024, 1, 5), 1), ("b", datetime(2024, 1, 6), 2),
         ("c", datetime(2024, 2, 5), 3), ("d", None, 4), ("e", None, 5)], schema)
    store.replace(trips.withColumn("pickup_month", month_start("pickup_datetime")), "trips",
                  partition_by=["pickup_month"])
    read, overwrite = [], store.overwrite_partitions
    monkeypatch.setattr(store, "overwrite_partitions",
                        lambda df, name: read.extend(df.inputFiles()) or overwrite(df, name))
    for batch in ([("a", datetime(2024, 1, 5), 10)], [("d", None, 40), ("f", None, 6)]):
        merge_trips(store, "trips", spark.createDataFrame(batch, schema))
    assert read and not any("pickup_month=2024-02" in file for file in read)
    assert sorted((r.trip_id, r.fare) for r in store.read("trips").collect()) == [
        ("a", 10), ("b", 2), ("c", 3), ("d", 40), ("e", 5), ("f", 6)]


def test_stored_trips_are_shuffled_once(spark, tiny, monkeypatch):
    plans, replace = [], TableStore.replace

    def noted(store, df, name, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        assert options.get("gathered")
        return replace(store, df, name, **options)
    monkeypatch.setattr(TableStore, "replace", noted)
    upserted_trips(spark, tiny)
    assert plans[0].count("Exchange rangepartitioning") == 1
    assert "Exchange hashpartitioning" not in plans[0]


def test_violation_rows_of_key_checks(spark):
    from faregrid.operators.quality import violations

    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "c")],
                               "id int, s string")
    combo = violations(df, Check("t", "unique_combination", "id,s"))
    assert sorted((r.id, r.s) for r in combo.collect() if r.id is not None) == [
        (1, "a"), (1, "a")]
    assert combo.count() == 4
    unique = violations(df, Check("t", "unique", "id"))
    assert unique.count() == 2


def test_month_range_without_a_file_fails(spark, tiny):
    import pytest

    from faregrid.plans.interval import MissingMonthError, scan_month_range
    from faregrid.sources.tables import trips

    delivered = {"yellow": trips(spark, tiny, "yellow"), "green": trips(spark, tiny, "green")}
    rows = scan_month_range(delivered, date(2024, 1, 15), date(2024, 2, 10))
    months = {r[0] for r in rows.select(F.date_format(
        F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1), "yyyy-MM"),
        "yyyy-MM")).distinct().collect()}
    assert months == {"2024-01", "2024-02"}
    with pytest.raises(MissingMonthError):
        scan_month_range(delivered, date(2024, 12, 1), date(2025, 1, 1))
