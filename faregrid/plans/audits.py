"""Audits that show, before and after a load, whether the data can be trusted: a profile of every
delivered column, the differences a republication brings, and the trips and money that each layer of the
star schema passes on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.expressions import file_month, file_service
from faregrid.plans import star_schema as m
from faregrid.plans.model_build import ModelInputs, build_star_schema
from faregrid.schemas import CLEAN_COLUMNS, TRIP_KEY
from faregrid.session import configure
from faregrid.sources.store import TableStore
from faregrid.sources.tables import read_table, trips


def column_profile(delivered: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct values of every column, per service and month of the delivered files.

    Values are counted before they are shuffled, so a frequent value costs one row for each task.  The
    file's name is read once a row, before each of the row's columns becomes a row of its own.
    """
    def value(name: str, kind: str) -> Column:
        c = F.col(name)
        return (c + F.lit(0.0) if kind in ("double", "float") else c).cast("string").alias(name)  # -0.0 becomes 0.0

    columns = [value(name, kind) for name, kind in delivered.dtypes if name != "source_file"]
    month = [file_service("source_file").alias("__service"), file_month("source_file").alias("__month")]
    values = (delivered.select(*month, *columns)
              .unpivot(["__service", "__month"], None, "column_name", "value")
              .groupBy(F.col("__service").alias("service"), F.col("__month").alias("file_month"), "column_name", "value")
              .agg(F.count(F.lit(1)).alias("n")))
    return values.groupBy("service", "file_month", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"))


def delivered_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles every column of the yellow, green and for-hire files where they lie."""
    configure(spark)
    yellow, green, fhv = (column_profile(trips(spark, tables_dir, s)) for s in ("yellow", "green", "fhv"))
    return yellow.unionByName(green).unionByName(fhv)


def trip_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trips that only one side has, or whose columns differ, with both totals and the columns' names."""
    both = old.alias("old").join(new.alias("new"), F.col("old.trip_id") == F.col("new.trip_id"), "full")
    unequal = F.array_compact(F.array(*(
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in sorted(CLEAN_COLUMNS))))
    change = (F.when(F.col("new.trip_id").isNull(), "withdrawn").when(F.col("old.trip_id").isNull(), "added")
              .otherwise("changed"))
    return both.select(
        F.coalesce("old.trip_id", "new.trip_id").alias("trip_id"), change.alias("change"),
        F.col("old.total_amount").alias("old_total_amount"), F.col("new.total_amount").alias("new_total_amount"),
        F.when(change == "changed", unequal).otherwise(F.array().cast("array<string>")).alias("changed_columns")
    ).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def reissue_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the republished yellow files withdraw, add and change."""
    configure(spark)
    reissue = read_table(spark, tables_dir, "yellow_tripdata_reissue")
    original = trips(spark, tables_dir, "yellow").join(reissue.select("source_file").distinct(), "source_file", "left_semi")
    payments = read_table(spark, tables_dir, "payment_type_lookup")
    old, new = (m.clean_trips(m.tag_yellow(m.stage_yellow(rows)), payments) for rows in (original, reissue))
    return trip_differences(old, new)


def reconciliation(inputs: ModelInputs, clean: DataFrame, facts: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per service and layer: the trips that came in, those that the layer must hold and does hold, and
    their total amount.  A layer passes if both counts agree and, after cleaning, the amount too."""
    raw = inputs.yellow.select(F.lit("Yellow").alias("service_type"), "VendorID").unionByName(
        inputs.green.select(F.lit("Green").alias("service_type"), "VendorID"))
    count, total = F.count(F.lit(1)), F.sum("total_amount")
    layers = [
        raw.groupBy("service_type").agg(count.alias("raw"), F.count("VendorID").alias("with_vendor")),
        inputs.unified().groupBy(*TRIP_KEY).agg(count.alias("n"), total.alias("total_amount"))
        .groupBy("service_type").agg(count.alias("distinct_keys"), F.sum("n").alias("staged"), total.alias("staged_amount")),
        clean.groupBy("service_type").agg(count.alias("clean"), total.alias("clean_amount")),
        facts.groupBy("service_type").agg(count.alias("facts"), total.alias("facts_amount")),
        revenue.groupBy("service_type").agg(F.sum("total_monthly_trips").alias("report"),
                                            F.sum("revenue_monthly_total_amount").alias("report_amount")),
    ]
    sums = raw.sparkSession.createDataFrame([("Green",), ("Yellow",)], "service_type string")
    for layer in layers:
        sums = sums.join(layer, "service_type", "left")
    sums = sums.na.fill(0, [c for c in sums.columns if not c.endswith("_amount")])
    # layer, trips before it, trips it must hold, trips it holds, amount, amount before it
    rows = sums.selectExpr("service_type", """stack(4,
        'staged', raw, with_vendor, staged, staged_amount, staged_amount,
        'clean', staged, distinct_keys, clean, clean_amount, clean_amount,
        'facts', clean, clean, facts, facts_amount, clean_amount,
        'report', facts, facts, report, report_amount, facts_amount)
        AS (layer, incoming_trip_count, expected_trip_count, trip_count, total_amount, amount_before)""")
    passed = (F.col("trip_count") == F.col("expected_trip_count")) & F.col("total_amount").eqNullSafe(F.col("amount_before"))
    return rows.withColumn("total_amount", F.col("total_amount").cast("decimal(38,9)")).withColumn(
        "passed", passed).drop("amount_before")


def build_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and stores the star schema, then reconciles what is stored."""
    inputs = ModelInputs.read(spark, tables_dir)
    store = TableStore(spark)
    built = build_star_schema(spark, inputs, store)
    if built.failed:
        raise RuntimeError(f"model build failed: {built.failed}")
    return reconciliation(inputs, *map(store.read, ("clean_trips", "trip_facts", "monthly_zone_revenue")))
