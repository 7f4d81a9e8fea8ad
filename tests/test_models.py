"""Model rules on small hand-built rows, including odd ones (NULL keys, ties, bad text)."""

from __future__ import annotations

import hashlib
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from faregrid.functions.expressions import (duration_minutes, safe_integer, strict_integer,
                                            surrogate_key, timestamp_text)
from faregrid.plans import star_schema as m
from faregrid.plans.audits import column_profile
from faregrid.plans.model_build import contract_mismatches
from faregrid.schemas import MONEY, UNIFIED_COLUMNS

UNIFIED_SCHEMA = (
    "vendor_id bigint, rate_code_id bigint, pickup_location_id bigint, "
    "dropoff_location_id bigint, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, store_and_fwd_flag string, passenger_count bigint, "
    "trip_distance decimal(38,9), trip_type bigint, fare_amount decimal(38,9), "
    "extra decimal(38,9), mta_tax decimal(38,9), tip_amount decimal(38,9), "
    "tolls_amount decimal(38,9), ehail_fee decimal(38,9), "
    "improvement_surcharge decimal(38,9), total_amount decimal(38,9), "
    "payment_type bigint, service_type string")

T0 = datetime(2024, 1, 5, 10, 0, 0)


def trip(vendor=1, pickup=T0, location=5, dropoff=datetime(2024, 1, 5, 10, 20), fare="10",
         payment=1, service="Yellow", rate=1):
    d = Decimal(fare) if fare is not None else None
    return (vendor, rate, location, 7, pickup, dropoff, "N", 1, Decimal("1.5"), 1, d,
            Decimal(0), Decimal(0), Decimal(0), Decimal(0), Decimal(0), Decimal(0),
            d, payment, service)


@pytest.fixture()
def payments(spark):
    return spark.createDataFrame([(0, "Flex fare"), (1, "Card"), (2, "Cash")],
                                 "payment_type bigint, description string")


def test_dedup_keeps_earliest_dropoff_and_nulls_last(spark, payments):
    rows = [trip(dropoff=None, fare="1"),
            trip(dropoff=datetime(2024, 1, 5, 10, 30), fare="2"),
            trip(dropoff=datetime(2024, 1, 5, 10, 10), fare="3"),
            # Same key but another service: a trip of its own.
            trip(service="Green", fare="4")]
    out = m.clean_trips(spark.createDataFrame(rows, UNIFIED_SCHEMA), payments)
    fares = sorted((r.service_type, r.fare_amount) for r in out.collect())
    assert fares == [("Green", Decimal("4")), ("Yellow", Decimal("3"))]


def test_dedup_ties_go_to_smallest_remaining_values(spark, payments):
    rows = [trip(fare="9", rate=2), trip(fare="8", rate=2), trip(fare=None, rate=1),
            trip(fare="7", rate=None)]
    out = m.clean_trips(spark.createDataFrame(rows, UNIFIED_SCHEMA), payments).collect()
    assert len(out) == 1
    assert out[0].rate_code_id == 1 and out[0].fare_amount is None


def test_null_location_is_one_key_value(spark, payments):
    rows = [trip(location=None, fare="1"), trip(location=None, fare="2")]
    out = m.clean_trips(spark.createDataFrame(rows, UNIFIED_SCHEMA), payments).collect()
    assert len(out) == 1


def test_trip_id_and_payment_description(spark, payments):
    rows = [trip(payment=None), trip(vendor=2, payment=9)]
    out = {r.vendor_id: r for r in
           m.clean_trips(spark.createDataFrame(rows, UNIFIED_SCHEMA), payments).collect()}
    assert out[1].payment_type == 0 and out[1].payment_type_description == "Flex fare"
    assert out[2].payment_type == 9 and out[2].payment_type_description == "Unknown"
    expected = hashlib.md5(b"1-2024-01-05 10:00:00-5-Yellow").hexdigest()
    assert out[1].trip_id == expected


def test_surrogate_key_writes_null_marker(spark):
    df = spark.createDataFrame([(None, T0)], "v bigint, t timestamp_ntz")
    got = df.select(surrogate_key([F.col("v"), timestamp_text("t")]).alias("k")).first().k
    assert got == hashlib.md5(b"<null>-2024-01-05 10:00:00").hexdigest()


def test_duration_counts_minute_boundaries(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 1, 10, 0, 59), datetime(2024, 1, 1, 10, 1, 1)),
         (datetime(2024, 1, 1, 10, 1, 1), datetime(2024, 1, 1, 10, 0, 59)),
         (datetime(2024, 1, 1, 23, 59, 0), datetime(2024, 1, 2, 0, 1, 0)),
         (datetime(2024, 1, 1, 10, 0, 0), None)],
        "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(duration_minutes("a", "b").alias("d")).collect()]
    assert got == [1, -1, 2, None]


def test_safe_and_strict_integer_conversion(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("x",), ("",), ("1.0",), (None,)], "s string")
    assert [r.v for r in df.select(safe_integer("s").alias("v")).collect()] == [
        12, -3, None, None, None, None]
    ok = spark.createDataFrame([("12",), (None,)], "s string")
    assert [r.v for r in ok.select(strict_integer("s", "s").alias("v")).collect()] == [12, None]
    with pytest.raises(PySparkException):
        df.select(strict_integer("s", "s")).collect()


def test_green_staging_safe_codes(spark):
    # Made-up raw green rows with the odd codes the files carry.
    raw = spark.createDataFrame(
        [("2", T0, T0, "N", "x", "5", "6", 1, Decimal("1.00"), Decimal("1.00"), Decimal(0),
          Decimal(0), Decimal(0), Decimal(0), None, Decimal(0), Decimal("1.00"), 1, "",
          Decimal(0), "green_tripdata_2024-01_000.parquet"),
         (None, T0, T0, "N", "1", "5", "6", 1, Decimal("1.00"), Decimal("1.00"), Decimal(0),
          Decimal(0), Decimal(0), Decimal(0), None, Decimal(0), Decimal("1.00"), 1, "1",
          Decimal(0), "green_tripdata_2024-01_000.parquet")],
        "VendorID string, lpep_pickup_datetime timestamp_ntz, "
        "lpep_dropoff_datetime timestamp_ntz, store_and_fwd_flag string, RatecodeID string, "
        "PULocationID string, DOLocationID string, passenger_count bigint, "
        "trip_distance decimal(12,2), fare_amount decimal(12,2), extra decimal(12,2), "
        "mta_tax decimal(12,2), tip_amount decimal(12,2), tolls_amount decimal(12,2), "
        "ehail_fee decimal(12,2), improvement_surcharge decimal(12,2), "
        "total_amount decimal(12,2), payment_type bigint, trip_type string, "
        "congestion_surcharge decimal(12,2), source_file string")
    out = m.stage_green(raw).collect()
    assert len(out) == 1
    assert out[0].rate_code_id is None and out[0].trip_type is None
    assert dict(m.stage_green(raw).dtypes)["fare_amount"] == "decimal(38,9)"


def test_monthly_revenue_groups_by_zone_name(spark):
    facts = spark.createDataFrame(
        [("Unknown Zone", T0, "Yellow", Decimal("1"), 2, Decimal("3")),
         (None, T0, "Yellow", Decimal("4"), None, None),
         ("A", T0, "Yellow", None, None, Decimal("1")),
         ("A", datetime(2098, 1, 1), "Yellow", Decimal("2"), 1, Decimal("1"))],
        "pickup_zone string, pickup_datetime timestamp_ntz, service_type string, "
        "fare_amount decimal(38,9), passenger_count bigint, trip_distance decimal(38,9)")
    for c in ["extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
              "improvement_surcharge", "total_amount"]:
        facts = facts.withColumn(c, F.col("fare_amount"))
    out = {(r.pickup_zone, r.revenue_month): r for r in
           m.monthly_zone_revenue(facts).collect()}
    unknown = out[("Unknown Zone", date(2024, 1, 1))]
    assert unknown.total_monthly_trips == 2
    assert unknown.revenue_monthly_fare == Decimal("5")
    assert unknown.avg_monthly_passenger_count == 2.0
    assert unknown.avg_monthly_trip_distance == 3.0
    a = out[("A", date(2024, 1, 1))]
    assert a.revenue_monthly_fare is None and a.avg_monthly_passenger_count is None
    assert ("A", date(2098, 1, 1)) in out


def test_unified_columns_and_yellow_defaults(spark):
    yellow = spark.createDataFrame([trip()], UNIFIED_SCHEMA).drop(
        "trip_type", "ehail_fee", "service_type")
    green = spark.createDataFrame([trip(service="Green")], UNIFIED_SCHEMA).drop(
        "service_type")
    out = m.unified_trips(green, yellow)
    assert out.columns == UNIFIED_COLUMNS
    y = out.where("service_type = 'Yellow'").first()
    assert y.trip_type == 1 and y.ehail_fee == Decimal(0)
    assert dict(out.dtypes)["ehail_fee"] == MONEY.simpleString()


def test_contract_mismatches_report_each_difference(spark):
    df = spark.createDataFrame([(1, "a")], "TRIP_ID bigint, surplus string")
    problems = {(c, p) for c, _, _, p in
                contract_mismatches(df.schema, [("trip_id", "string"), ("zone", "string")])}
    assert problems == {("trip_id", "type"), ("zone", "missing"), ("surplus", "extra")}


def test_vendor_names(spark):
    facts = spark.createDataFrame([(1,), (2,), (4,), (6,), (2,)], "vendor_id bigint")
    got = {r.vendor_id: r.vendor_name for r in m.vendor_dimension(facts).collect()}
    assert got == {1: "Creative Mobile Technologies", 2: "VeriFone Inc.",
                   4: "Unknown/Other", 6: None}


def test_results_do_not_depend_on_partition_count(spark, tiny):
    from faregrid.plans.model_build import ModelInputs

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            facts = ModelInputs.read(spark, tiny).facts()
            results.append(Counter(map(tuple, m.monthly_zone_revenue(facts).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_failed_model_stops_only_its_dependants(spark, tiny):
    from faregrid.plans.model_build import ModelInputs, build_star_schema
    from faregrid.sources.store import TableStore

    inputs = ModelInputs.read(spark, tiny)
    # A zone lookup delivered without its key column: the zone dimension cannot build.
    inputs.zones = inputs.zones.drop("locationid")
    built = build_star_schema(spark, inputs, TableStore.for_run(spark, "test-build"))
    assert built.clean is not None and built.clean.count() > 0
    assert set(built.failed) == {"zone_dimension", "trip_facts", "vendor_dimension",
                                 "monthly_zone_revenue"}
    assert built.failed["trip_facts"].startswith("skipped")


def test_contract_check_blocks_a_wrong_fact_schema(spark):
    from faregrid.plans.model_build import ContractError, check_contract

    wrong = spark.createDataFrame([("t", 1)], "trip_id string, vendor_id int")
    with pytest.raises(ContractError):
        check_contract(wrong)


def test_column_profile_of_odd_rows(spark):
    """Numbered files of a month count together; NULL, empty text, NaN and signed zeros keep their meaning."""
    first, second, nan = "fhv_tripdata_2024-01_000.parquet", "fhv_tripdata_2024-01_001.parquet", float("nan")
    rows = [("a", 0.0, first), ("A", -0.0, second), ("a ", nan, second), ("", nan, first), (None, None, first),
            ("a", 0.0, first), (None, 1.5, "fhv_tripdata_2024-02.parquet"), ("x", None, None)]
    found = column_profile(spark.createDataFrame(rows, "base string, zone double, source_file string"))
    assert {(r.service, r.file_month, r.column_name): (r.row_count, r.null_count, r.distinct_count)
            for r in found.collect()} == {
        ("fhv", date(2024, 1, 1), "base"): (6, 1, 4), ("fhv", date(2024, 1, 1), "zone"): (6, 1, 2),
        ("fhv", date(2024, 2, 1), "base"): (1, 1, 0), ("fhv", date(2024, 2, 1), "zone"): (1, 0, 1),
        (None, None, "base"): (1, 0, 1), (None, None, "zone"): (1, 1, 0)}
    assert column_profile(found.limit(0).selectExpr("service", "'' AS source_file")).count() == 0
