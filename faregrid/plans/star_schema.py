"""The trip star schema: staging, unification, cleaning, dimensions, facts and the monthly
zone revenue report.

Every model is a ``DataFrame -> DataFrame`` function; composing them gives one logical plan
that Catalyst prunes and pushes down end to end.  The build shuffles twice on the trip side
(deduplication by trip key, report aggregation); Spark broadcasts lookups below its size
threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.functions.expressions import (duration_minutes, map_codes, month_start,
                                            safe_integer, strict_integer, surrogate_key,
                                            timestamp_text, whole_number)
from faregrid.operators.dedup import ascending_nulls_last, keep_first
from faregrid.operators.lookups import join_dimension_roles, join_lookup_default
from faregrid.schemas import (CLEAN_COLUMNS, FACT_COLUMNS, MONEY, TRIP_KEY, UNIFIED_COLUMNS)

_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "improvement_surcharge", "total_amount"]

# Vendor codes and the companies they stand for; other codes have no name.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}


def _money(name: str) -> Column:
    return F.col(name).cast(MONEY).alias(name)


def _integer_code(raw: DataFrame, name: str) -> Column:
    """A code column as bigint: text converts safely, numbers are cast."""
    if dict(raw.dtypes)[name] == "string":
        return safe_integer(name)
    return F.col(name).cast("bigint")


# -- staging -----------------------------------------------------------------------------

def stage_yellow(raw: DataFrame, extra_amounts: Sequence[str] = (),
                 carry: Sequence[str] = ()) -> DataFrame:
    """Yellow trips with a vendor, renamed and typed; codes convert strictly.
    ``extra_amounts`` are further money columns carried as decimals (e.g. a new fee);
    ``carry`` columns pass through unchanged."""
    return raw.where(F.col("VendorID").isNotNull()).select(
        strict_integer("VendorID", "VendorID").alias("vendor_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        _money("trip_distance"),
        strict_integer("RatecodeID", "RatecodeID").alias("rate_code_id"),
        F.col("store_and_fwd_flag"),
        strict_integer("PULocationID", "PULocationID").alias("pickup_location_id"),
        strict_integer("DOLocationID", "DOLocationID").alias("dropoff_location_id"),
        F.col("payment_type").cast("bigint").alias("payment_type"),
        *[_money(c) for c in _AMOUNTS],
        *[_money(c) for c in extra_amounts],
        *carry,
    )


def stage_green(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Green trips with a vendor, renamed and typed; rate code, trip type and payment type
    convert safely (non-integer text becomes NULL), the other codes strictly."""
    return raw.where(F.col("VendorID").isNotNull()).select(
        strict_integer("VendorID", "VendorID").alias("vendor_id"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        _money("trip_distance"),
        safe_integer("RatecodeID").alias("rate_code_id"),
        F.col("store_and_fwd_flag"),
        strict_integer("PULocationID", "PULocationID").alias("pickup_location_id"),
        strict_integer("DOLocationID", "DOLocationID").alias("dropoff_location_id"),
        _integer_code(raw, "payment_type").alias("payment_type"),
        *[_money(c) for c in _AMOUNTS],
        _money("ehail_fee"),
        safe_integer("trip_type").alias("trip_type"),
        *carry,
    )


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips with a dispatching base; zone ids become integers, base numbers and
    flags stay exactly as delivered."""
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        whole_number("PUlocationID").alias("pickup_location_id"),
        whole_number("DOlocationID").alias("dropoff_location_id"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("dispatching_base_num").alias("dispatch_base_number"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
        F.col("SR_Flag").alias("sr_flag"),
    )


# -- unification and cleaning -------------------------------------------------------------

def tag_yellow(yellow: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Staged yellow trips in unified form: street hails (trip type 1), no e-hail fee."""
    y = yellow.withColumns({"trip_type": F.lit(1).cast("bigint"),
                            "ehail_fee": F.lit(0).cast(MONEY),
                            "service_type": F.lit("Yellow")})
    return y.select(*UNIFIED_COLUMNS, *extra)


def unified_trips(green: DataFrame, yellow: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Bag union of staged green and yellow trips, tagged with the service."""
    g = green.withColumn("service_type", F.lit("Green"))
    return g.select(*UNIFIED_COLUMNS, *extra).unionByName(tag_yellow(yellow, extra))


def dedup_trips(unified: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per trip key (vendor, pickup second, pickup zone, service): the earliest
    dropoff wins, remaining ties go to the smallest values in output order, NULL last."""
    tie_break = [c for c in CLEAN_COLUMNS
                 if c not in TRIP_KEY and c not in ("trip_id", "dropoff_datetime",
                                                    "payment_type_description")]
    order = [F.col("dropoff_datetime").asc_nulls_last(),
             *ascending_nulls_last([*tie_break, *extra])]
    # Sorting compares the first column most: pickup times tell trips apart, vendors hardly do.
    key = ["pickup_datetime", *(c for c in TRIP_KEY if c != "pickup_datetime")]
    return keep_first(unified, key, order)


def trip_id(vendor: str = "vendor_id", pickup: str = "pickup_datetime",
            location: str = "pickup_location_id", service: str = "service_type") -> Column:
    """Trip id: MD5 of the trip key joined by '-'."""
    return surrogate_key([F.col(vendor), timestamp_text(pickup), F.col(location),
                          F.col(service)])


def clean_trips(unified: DataFrame, payment_types: DataFrame,
                extra: Sequence[str] = ()) -> DataFrame:
    """Deduplicated trips with a trip id and a payment description ('Unknown' for a code
    the lookup lacks; a missing code counts as 0).  ``extra`` columns ride along last."""
    deduped = dedup_trips(unified.withColumn(
        "payment_type", F.coalesce(F.col("payment_type"), F.lit(0).cast("bigint"))), extra)
    described = join_lookup_default(deduped, payment_types, "payment_type", "payment_type",
                                    "description", "payment_type_description", 0, "Unknown")
    return described.withColumn("trip_id", trip_id()).select(*CLEAN_COLUMNS, *extra)


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Zone lookup with its key renamed to ``location_id``; names copied exactly."""
    return zones.select(F.col("locationid").cast("bigint").alias("location_id"),
                        "borough", "zone", "service_zone")


def trip_facts(clean: DataFrame, zones: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Cleaned trips with borough and zone for both ends and the duration in minutes."""
    joined = join_dimension_roles(
        clean, zones, "location_id",
        [("pickup_location_id", "pickup"), ("dropoff_location_id", "dropoff")],
        ["borough", "zone"])
    return joined.withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime")
    ).select(*FACT_COLUMNS, *extra)


def vendor_dimension(facts: DataFrame) -> DataFrame:
    """Distinct vendors of the facts with their company names."""
    return (facts.select("vendor_id").distinct()
            .withColumn("vendor_name", map_codes("vendor_id", VENDOR_NAMES)))


# -- reporting ----------------------------------------------------------------------------

REVENUE_COLUMNS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
}


def mean(c: str) -> Column:
    """Mean of non-NULL values as a double (exact sum over count); NULL when none."""
    return F.try_divide(F.sum(F.col(c)).cast("double"), F.count(F.col(c)))


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, pickup month and service.

    Zones sharing a name form one group and a trip without a zone counts under
    'Unknown Zone'.  Sums are exact decimals; aggregation is partial per map task first, so
    a busy zone never concentrates its rows in one task.
    """
    return facts.groupBy(
        F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *[F.sum(src).alias(dst) for dst, src in REVENUE_COLUMNS.items()],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        mean("passenger_count").alias("avg_monthly_passenger_count"),
        mean("trip_distance").alias("avg_monthly_trip_distance"),
    )
