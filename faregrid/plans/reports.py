"""Reports over the trip facts for people who plan service and judge the data: doubtful trips, shares of
the three services, travel times between zones, and revenue under changed zone classifications."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregrid.functions.expressions import month_start
from faregrid.plans import star_schema as m
from faregrid.plans.model_build import ModelInputs
from faregrid.plans.zones import zone_history_by_column


def doubts() -> dict[str, Column]:
    """What makes a fact trip doubtful, by the name of the fault's count.  Never NULL."""
    def missing_or_low(column: str) -> Column:
        return F.coalesce(F.col(column) <= 0, F.lit(True))

    return {
        "unknown_zone_trips": F.col("pickup_zone").isNull() | F.col("dropoff_zone").isNull(),
        "bad_time_trips": F.coalesce(F.col("dropoff_datetime") < F.col("pickup_datetime"), F.lit(True)),
        "no_distance_trips": missing_or_low("trip_distance"),
        "no_fare_trips": missing_or_low("fare_amount"),
        "unknown_payment_trips": F.col("payment_type_description").eqNullSafe("Unknown"),
    }


def trip_quality(facts: DataFrame) -> DataFrame:
    """Doubtful trips per service and pickup month, by fault and in all, and the revenue that rests on
    them."""
    faults = doubts()
    doubtful = reduce(Column.__or__, faults.values())
    return facts.groupBy("service_type", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trip_count"), *(F.count_if(fault).alias(name) for name, fault in faults.items()),
        F.count_if(doubtful).alias("doubtful_trips"),
        F.coalesce(F.sum(F.when(doubtful, F.col("total_amount"))), F.lit(0)).cast("decimal(38,9)")
        .alias("doubtful_amount"))


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_quality(ModelInputs.read(spark, tables_dir).facts())


def zone_service_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the trips of each pickup zone and month divide among yellow, green and for-hire services.
    Repeated for-hire rows count once."""
    inputs = ModelInputs.read(spark, tables_dir)
    zones = inputs.zone_dim().select(F.col("location_id").alias("pickup_location_id"), F.col("zone").alias("pickup_zone"))
    for_hire = m.stage_fhv(inputs.fhv).distinct().join(zones, "pickup_location_id", "left").withColumn(
        "service_type", F.lit("For-hire"))
    place = [F.coalesce("pickup_zone", F.lit("Unknown Zone")).alias("pickup_zone"),
             month_start("pickup_datetime").alias("pickup_month")]
    trips = inputs.facts().select(*place, "service_type").unionByName(for_hire.select(*place, "service_type"))
    services = {"yellow_trips": "Yellow", "green_trips": "Green", "for_hire_trips": "For-hire"}
    return trips.groupBy("pickup_zone", "pickup_month").agg(
        *(F.count_if(F.col("service_type") == service).alias(name) for name, service in services.items()),
        (F.count_if(F.col("service_type") == "For-hire") / F.count(F.lit(1))).alias("for_hire_share"))


def travel_times(facts: DataFrame) -> DataFrame:
    """The duration that half and that nine tenths of the trips between two zones don't exceed.

    Trips are first counted by duration, so a busy pair of zones is ranked by its distinct durations,
    never trip by trip, and the result is exact.
    """
    pair = ["pickup_location_id", "dropoff_location_id"]
    minutes = F.col("trip_duration_minutes")
    counted = facts.where(F.col(pair[0]).isNotNull() & F.col(pair[1]).isNotNull() & (minutes >= 0)).groupBy(
        *pair, "trip_duration_minutes").agg(F.count(F.lit(1)).alias("n"), F.max("pickup_zone").alias("pickup_zone"),
                                            F.max("dropoff_zone").alias("dropoff_zone"))
    by_pair = Window.partitionBy(*pair)
    so_far = F.sum("n").over(by_pair.orderBy("trip_duration_minutes").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumns({"so_far": so_far, "total": F.sum("n").over(by_pair)})
    return ranked.groupBy(*pair).agg(
        F.max("pickup_zone").alias("pickup_zone"), F.max("dropoff_zone").alias("dropoff_zone"),
        F.sum("n").alias("trip_count"),
        F.min(F.when(F.col("so_far") * 2 >= F.col("total"), minutes)).alias("median_minutes"),
        F.min(F.when(F.col("so_far") * 10 >= F.col("total") * 9, minutes)).alias("p90_minutes"))


def zone_pair_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return travel_times(ModelInputs.read(spark, tables_dir).facts())


def restated_revenue(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Trips and revenue per month, borough and service zone, as zones were classified on the pickup day
    and as they are now.  Trips are summed up by zone and day before they meet the zones' history."""
    days = facts.groupBy(F.col("pickup_location_id").alias("id"), F.to_date("pickup_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("amount"))
    classes = F.struct("borough", "service_zone")
    then = history.select(F.col("locationid").alias("then_id"), "valid_from", "valid_to", classes.alias("then"))
    now = history.where("is_current").select(F.col("locationid").alias("now_id"), classes.alias("now"))
    placed = (days.join(then, (F.col("id") == F.col("then_id")) & (F.col("day") >= F.col("valid_from"))
                        & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))), "left")
              .join(now, F.col("id") == F.col("now_id"), "left"))
    both = placed.select(F.trunc("day", "month").alias("revenue_month"), "trips", "amount", F.explode(F.array(
        F.struct(F.lit(True).alias("past"), F.col("then").alias("zone")),
        F.struct(F.lit(False).alias("past"), F.col("now").alias("zone")))).alias("as"))

    def total(of: str, past: bool, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("as.past") == past, F.col(of))), F.lit(0)).cast(kind)

    return both.groupBy("revenue_month", F.col("as.zone.borough").alias("borough"),
                        F.col("as.zone.service_zone").alias("service_zone")).agg(
        total("trips", True, "bigint").alias("trips_then"), total("amount", True, "decimal(38,9)").alias("amount_then"),
        total("trips", False, "bigint").alias("trips_now"), total("amount", False, "decimal(38,9)").alias("amount_now"))


def revenue_restated_by_zone_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restated_revenue(ModelInputs.read(spark, tables_dir).facts(), zone_history_by_column(spark, tables_dir))
