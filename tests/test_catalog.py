"""Tables in Spark's catalog: found by name, described, extended, replaced; checks while writing."""

from __future__ import annotations

import logging
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from faregrid.operators.quality import ValueCheck, while_writing
from faregrid.plans import  interval, layout, published
from faregrid.sources.store import TableStore
from tests.test_loads import line


def test_external_table_copies_nothing(spark, tiny):
    store = TableStore.for_run(spark, "test-external")
    found = layout.external_table(store, tiny)
    assert store.is_external(layout.EXTERNAL)
    assert found.inputFiles()[0].startswith("file:") and tiny in found.inputFiles()[0]
    assert found.count() == spark.table(f"{store.database}.{layout.EXTERNAL}").count() > 0


def test_publishing_again_replaces_the_tables(spark, tiny):
    first = sorted(map(tuple, published.published_tables(spark, tiny).collect()))
    assert first == sorted(map(tuple, published.published_tables(spark, tiny).collect()))
    assert len(first) == 16


@pytest.mark.parametrize("comparison, constant, passed",
                         [(">", 5, True), ("=", 6, True), ("<=", 5, False), ("<>", 6, False), ("<", 7, True)])
def test_values_are_checked_while_writing(spark, comparison, constant, passed):
    store = TableStore.for_run(spark, "test-values")
    rows = spark.createDataFrame([(1,), (2,), (3,)], "fare int")
    result, = while_writing(rows, [ValueCheck("total", F.sum("fare"), comparison, constant)],
                            lambda df: store.replace(df, "fares"))
    assert (result.value, result.passed, store.read("fares").count()) == (6, passed, 3)


def test_no_rows_pass_no_value_check(spark):
    store = TableStore.for_run(spark, "test-no-values")
    result, = while_writing(spark.createDataFrame([], "fare int"), [ValueCheck("total", F.sum("fare"), "<", 1)],
                            lambda df: store.replace(df, "fares"))
    assert not result.passed


# Made-up trips around noon of 3 January.
RAW = [("yellow", datetime(2024, 1, 2, 9), 1, 5.0), ("yellow", datetime(2024, 1, 3, 9), 1, 7.0),
       ("yellow", datetime(2024, 1, 3, 15), 1, 11.0), ("green", datetime(2024, 1, 3, 15), None, 2.0),
       ("yellow", datetime(2024, 1, 3, 15), 1, 11.0)]


def raw_trips(spark, rows):
    return spark.createDataFrame([(*row, date(2024, 1, 1)) for row in rows],
                                 "taxi_type string, pickup_datetime timestamp_ntz, payment_type int, fare_amount double,"
                                 "pickup_month date").selectExpr(
        "*", "pickup_datetime + INTERVAL 5 MINUTES AS dropoff_datetime", "1L AS pickup_location_id",
        "2L AS dropoff_location_id", "'yellow_tripdata_2024-01.parquet' AS source_file")


def test_interval_that_ends_at_noon_keeps_the_day(spark, caplog):
    store = TableStore.for_run(spark, "test-noon")
    payments = spark.createDataFrame([(1, "cash")], "payment_type_id long, payment_type_name string")
    store.replace(raw_trips(spark, RAW), interval.RAW_TABLE, ["pickup_month"])
    whole = (datetime(2024, 1, 1), datetime(2024, 1, 4))
    expected = [("2024-01-02", "yellow", "cash", 1, 5), ("2024-01-03", "green", None, 1, 2),
                ("2024-01-03", "yellow", "cash", 2, 18)]
    for start, end in (whole, (datetime(2024, 1, 3), datetime(2024, 1, 3, 12)), (datetime(2024, 1, 2, 12), whole[1])):
        interval.restage(store, payments, start, end)
        interval.rereport(store, start, end)
        report = interval.stored_report(store).orderBy("trip_date", "taxi_type").collect()
        assert [(str(r.trip_date), r.taxi_type, r.payment_type, r.trip_count, int(r.total_fare)) for r in report] == expected
    with caplog.at_level(logging.WARNING):
        interval.restage(store, payments, datetime(2025, 1, 1), datetime(2025, 1, 2))
    assert "staged_trips" in caplog.text
