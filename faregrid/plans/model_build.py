"""Jobs of the trip star schema, each a function of (spark, tables folder).

``ModelInputs`` reads the delivered tables once; the jobs compose the models of
``faregrid.plans.star_schema`` on top and either return the lazy result or store tables under
their names and return what they stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.expressions import is_integer_text
from faregrid.operators.quality import Check, quality_report
from faregrid.plans import star_schema as m
from faregrid.plans.steps import StepRunner
from faregrid.schemas import FACT_CONTRACT, TRIP_KEY
from faregrid.session import configure
from faregrid.sources.store import TableStore
from faregrid.sources.tables import read_table, trips


@dataclass
class ModelInputs:
    yellow: DataFrame
    green: DataFrame
    fhv: DataFrame
    payment_types: DataFrame
    zones: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "ModelInputs":
        configure(spark)
        return cls(trips(spark, tables_dir, "yellow"), trips(spark, tables_dir, "green"),
                   trips(spark, tables_dir, "fhv"),
                   read_table(spark, tables_dir, "payment_type_lookup"),
                   read_table(spark, tables_dir, "taxi_zone_lookup"))

    def unified(self) -> DataFrame:
        return m.unified_trips(m.stage_green(self.green), m.stage_yellow(self.yellow))

    def clean(self) -> DataFrame:
        return m.clean_trips(self.unified(), self.payment_types)

    def zone_dim(self) -> DataFrame:
        return m.zone_dimension(self.zones)

    def facts(self) -> DataFrame:
        return m.trip_facts(self.clean(), self.zone_dim())


# -- schema contract ----------------------------------------------------------------------

def contract_mismatches(schema, contract=FACT_CONTRACT) -> list[tuple]:
    """Differences between a built schema and declared (name, type) pairs.

    Names compare without regard to case; each difference is (column, expected type,
    actual type, problem) with problem 'missing', 'extra' or 'type'.
    """
    actual = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in schema.fields}
    declared = {name.lower(): (name, t) for name, t in contract}
    out = []
    for key, (name, t) in declared.items():
        if key not in actual:
            out.append((name, t, None, "missing"))
        elif actual[key][1] != t:
            out.append((name, t, actual[key][1], "type"))
    for key, (name, t) in actual.items():
        if key not in declared:
            out.append((name, None, t, "extra"))
    return out


class ContractError(ValueError):
    """A built table does not match its declared columns and types."""


def check_contract(df: DataFrame, contract=FACT_CONTRACT) -> DataFrame:
    """Returns ``df`` unchanged when its schema matches ``contract``; raises otherwise."""
    problems = contract_mismatches(df.schema, contract)
    if problems:
        raise ContractError(f"schema differs from the contract: {problems}")
    return df


MISMATCH_SCHEMA = ("column_name string, expected_type string, actual_type string, "
                   "problem string")


def fact_contract_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every difference between the built fact schema and the 27 declared columns."""
    facts = ModelInputs.read(spark, tables_dir).facts()
    return spark.createDataFrame(contract_mismatches(facts.schema), MISMATCH_SCHEMA)


# -- single models --------------------------------------------------------------------------

def stage_yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.stage_yellow(ModelInputs.read(spark, tables_dir).yellow)


def stage_green_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.stage_green(ModelInputs.read(spark, tables_dir).green)


def stage_fhv_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.stage_fhv(ModelInputs.read(spark, tables_dir).fhv)


def unified_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelInputs.read(spark, tables_dir).unified()


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelInputs.read(spark, tables_dir).clean()


def zone_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelInputs.read(spark, tables_dir).zone_dim()


def vendor_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.vendor_dimension(ModelInputs.read(spark, tables_dir).facts())


def monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: revenue per pickup zone, month and service over all trips."""
    return m.monthly_zone_revenue(ModelInputs.read(spark, tables_dir).facts())


def trip_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the fact table, checks its declared schema, stores it and returns it."""
    facts = check_contract(ModelInputs.read(spark, tables_dir).facts())
    return TableStore(spark).replace(facts, "trip_facts")


def duplicate_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys held by more than one unified row, with row and distinct dropoff counts."""
    unified = ModelInputs.read(spark, tables_dir).unified()
    return (unified.groupBy(*TRIP_KEY)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("dropoff_datetime").alias("distinct_dropoffs"))
            .where(F.col("row_count") > 1))


def fact_zone_relationship_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact trips whose non-NULL pickup or dropoff zone id has no zone row."""
    inputs = ModelInputs.read(spark, tables_dir)
    facts = inputs.facts()
    zone_ids = inputs.zone_dim().select(F.col("location_id").alias("__zone"))
    # One pass over the facts: both roles become rows, then a single anti-join.
    roles = facts.select(
        "trip_id",
        F.explode(F.array(
            F.struct(F.lit("pickup").alias("role"),
                     F.col("pickup_location_id").alias("location_id")),
            F.struct(F.lit("dropoff").alias("role"),
                     F.col("dropoff_location_id").alias("location_id")))).alias("r"),
    ).select("trip_id", "r.role", "r.location_id").where(F.col("location_id").isNotNull())
    return roles.join(zone_ids,
                      F.col("location_id") == F.col("__zone"), "left_anti")


def green_safe_cast_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw green codes that staging's safe conversion turns into NULL, with their counts."""
    green = ModelInputs.read(spark, tables_dir).green.where(F.col("VendorID").isNotNull())
    pairs = green.select(F.explode(F.array(
        F.struct(F.lit("RatecodeID").alias("column_name"),
                 F.col("RatecodeID").alias("raw_value")),
        F.struct(F.lit("trip_type").alias("column_name"),
                 F.col("trip_type").alias("raw_value")))).alias("p")).select("p.*")
    return (pairs.where(F.col("raw_value").isNotNull() & ~is_integer_text("raw_value"))
            .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count")))


# -- the whole build and its tests ----------------------------------------------------------

@dataclass
class StarSchema:
    """Tables of one build: the rest are stored, staging stays lazy, also as the session's views
    ``stage_green_trips``, ``stage_yellow_trips`` and ``stage_fhv_trips``."""

    store: TableStore
    stage_green: DataFrame
    stage_yellow: DataFrame
    stage_fhv: DataFrame
    clean: DataFrame
    zones: DataFrame
    facts: DataFrame
    vendors: DataFrame
    revenue: DataFrame
    payment_types: DataFrame
    failed: dict


def build_star_schema(spark: SparkSession, inputs: ModelInputs, store: TableStore) -> StarSchema:
    """Runs the model build in dependency order.  A model that fails is recorded and only
    its dependants are skipped; independent models still build."""
    steps = StepRunner()
    run = steps.run
    staged_green = m.stage_green(inputs.green)
    staged_yellow = m.stage_yellow(inputs.yellow)
    staged_fhv = m.stage_fhv(inputs.fhv)
    for name, view in (("stage_green_trips", staged_green), ("stage_yellow_trips", staged_yellow),
                       ("stage_fhv_trips", staged_fhv)):
        view.createOrReplaceTempView(name)

    clean = run("clean_trips", [], lambda: store.replace(
        m.clean_trips(m.unified_trips(staged_green, staged_yellow), inputs.payment_types),
        "clean_trips"))
    zones = run("zone_dimension", [], lambda: store.replace(
        m.zone_dimension(inputs.zones), "zone_dimension"))
    facts = run("trip_facts", ["clean_trips", "zone_dimension"], lambda: store.replace(
        check_contract(m.trip_facts(clean, zones)), "trip_facts"))
    vendors = run("vendor_dimension", ["trip_facts"], lambda: store.replace(
        m.vendor_dimension(facts), "vendor_dimension"))
    revenue = run("monthly_zone_revenue", ["trip_facts"], lambda: store.replace(
        m.monthly_zone_revenue(facts), "monthly_zone_revenue"))
    return StarSchema(store, staged_green, staged_yellow, staged_fhv, clean, zones, facts, vendors,
                      revenue, inputs.payment_types, steps.failed)


def star_schema_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and stores the whole star schema; returns the stored revenue report."""
    inputs = ModelInputs.read(spark, tables_dir)
    built = build_star_schema(spark, inputs, TableStore(spark))
    if built.revenue is None:
        raise RuntimeError(f"model build failed: {built.failed}")
    return built.revenue


def star_schema_checks(built: StarSchema) -> tuple[dict, list[Check]]:
    """The 33 declared tests of the star schema, over the tables of one build."""
    tables = {"stage_green_trips": built.stage_green, "stage_yellow_trips": built.stage_yellow,
              "clean_trips": built.clean, "trip_facts": built.facts,
              "zone_dimension": built.zones, "vendor_dimension": built.vendors,
              "monthly_zone_revenue": built.revenue,
              "payment_type_lookup": built.payment_types}
    services = ("Green", "Yellow")
    checks = []
    for model in ("stage_green_trips", "stage_yellow_trips"):
        checks += [Check(model, "not_null", "vendor_id"),
                   Check(model, "not_null", "pickup_datetime")]
    for model in ("clean_trips", "trip_facts"):
        checks += [Check(model, "unique", "trip_id")]
        checks += [Check(model, "not_null", c) for c in
                   ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")]
        checks += [Check(model, "accepted_values", "service_type", services)]
    checks += [Check("trip_facts", "relationships", c, parent=built.zones,
                     parent_column="location_id")
               for c in ("pickup_location_id", "dropoff_location_id")]
    checks += [Check("zone_dimension", "unique", "location_id"),
               Check("zone_dimension", "not_null", "location_id"),
               Check("vendor_dimension", "unique", "vendor_id"),
               Check("vendor_dimension", "not_null", "vendor_id")]
    checks += [Check("monthly_zone_revenue", "not_null", c) for c in
               ("pickup_zone", "revenue_month", "service_type",
                "revenue_monthly_total_amount", "total_monthly_trips")]
    checks += [Check("monthly_zone_revenue", "accepted_values", "service_type", services),
               Check("monthly_zone_revenue", "unique_combination",
                     "pickup_zone,revenue_month,service_type")]
    checks += [Check("payment_type_lookup", "unique", "payment_type"),
               Check("payment_type_lookup", "not_null", "payment_type")]
    return tables, checks


def star_schema_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the star schema and runs its 33 declared tests: failures per test."""
    inputs = ModelInputs.read(spark, tables_dir)
    built = build_star_schema(spark, inputs, TableStore(spark))
    if built.failed:
        raise RuntimeError(f"model build failed: {built.failed}")
    tables, checks = star_schema_checks(built)
    return quality_report(tables, checks)


def monthly_service_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per pickup month and service from the trip facts;
    ``outside_deliveries`` flags months outside the span of delivered file months (clock
    errors such as 2002 or 2098 pickups)."""
    from faregrid.functions.expressions import file_month, month_start
    from faregrid.plans.star_schema import mean

    inputs = ModelInputs.read(spark, tables_dir)
    files = inputs.yellow.select("source_file").unionByName(inputs.green.select("source_file"))
    span = files.agg(F.min(file_month("source_file")).alias("lo"),
                     F.max(file_month("source_file")).alias("hi")).first()
    month = month_start("pickup_datetime")
    summary = inputs.facts().groupBy(month.alias("revenue_month"), "service_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        mean("trip_duration_minutes").alias("avg_duration_minutes"))
    outside = ((F.col("revenue_month") < F.lit(span["lo"]))
               | (F.col("revenue_month") > F.lit(span["hi"])))
    return summary.withColumn("outside_deliveries", F.coalesce(outside, F.lit(True)))
