"""Column layouts of the raw trip files, the staged models and the fact contract.

Money and distances are carried as ``decimal(38,9)`` from staging on, so sums stay exact
at any scale; timestamps are meter wall-clock times without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)
MONEY_SQL = "decimal(38,9)"

# Raw yellow CSV columns in file order (18 fields).
YELLOW_CSV_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]

# Raw green CSV columns in file order (20 fields).
GREEN_CSV_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
]

# Text-kept, integer and timestamp fields of the CSV schemas; every other field is a decimal.
CSV_TEXT_FIELDS = {"VendorID", "RatecodeID", "store_and_fwd_flag", "PULocationID",
                   "DOLocationID", "trip_type"}
CSV_INTEGER_FIELDS = {"passenger_count", "payment_type"}
CSV_TIMESTAMP_FIELDS = {"tpep_pickup_datetime", "tpep_dropoff_datetime",
                        "lpep_pickup_datetime", "lpep_dropoff_datetime"}


def csv_field_type(name: str) -> T.DataType:
    """Type a positional CSV field is converted to when a monthly file is loaded."""
    if name in CSV_TEXT_FIELDS:
        return T.StringType()
    if name in CSV_INTEGER_FIELDS:
        return T.LongType()
    if name in CSV_TIMESTAMP_FIELDS:
        return T.TimestampNTZType()
    return MONEY


CSV_COLUMNS = {"yellow": YELLOW_CSV_COLUMNS, "green": GREEN_CSV_COLUMNS}

# Pickup / dropoff time columns per service.
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime",
                 "fhv": "pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime",
                  "fhv": "dropOff_datetime"}

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "ehail_fee", "improvement_surcharge", "total_amount"]

# Column order of the unified (green + yellow) trip set.
UNIFIED_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "service_type",
]

# Column order of the cleaned (deduplicated) trips.
CLEAN_COLUMNS = [
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
    "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

# The declared trip fact table: 27 names and types, in order.
FACT_CONTRACT = [
    ("trip_id", "string"), ("vendor_id", "bigint"), ("service_type", "string"),
    ("rate_code_id", "bigint"), ("pickup_location_id", "bigint"),
    ("pickup_borough", "string"), ("pickup_zone", "string"),
    ("dropoff_location_id", "bigint"), ("dropoff_borough", "string"),
    ("dropoff_zone", "string"), ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
    ("passenger_count", "bigint"), ("trip_distance", MONEY_SQL), ("trip_type", "bigint"),
    ("trip_duration_minutes", "bigint"), ("fare_amount", MONEY_SQL), ("extra", MONEY_SQL),
    ("mta_tax", MONEY_SQL), ("tip_amount", MONEY_SQL), ("tolls_amount", MONEY_SQL),
    ("ehail_fee", MONEY_SQL), ("improvement_surcharge", MONEY_SQL),
    ("total_amount", MONEY_SQL), ("payment_type", "bigint"),
    ("payment_type_description", "string"),
]

FACT_COLUMNS = [name for name, _ in FACT_CONTRACT]

# Descriptions attached to the master tables loaded from monthly CSV files.
MASTER_DESCRIPTIONS = {
    "unique_row_id": "MD5 of vendor, pickup and dropoff time and both location ids",
    "filename": "Name of the delivered file the row came from",
    "VendorID": "Code of the technology provider that supplied the record",
    "tpep_pickup_datetime": "Meter engaged",
    "tpep_dropoff_datetime": "Meter disengaged",
    "lpep_pickup_datetime": "Meter engaged",
    "lpep_dropoff_datetime": "Meter disengaged",
    "passenger_count": "Passengers reported by the driver",
    "trip_distance": "Elapsed trip distance in miles reported by the meter",
    "RatecodeID": "Final rate code in effect at the end of the trip",
    "store_and_fwd_flag": "Y when the record was held in vehicle memory before sending",
    "PULocationID": "Zone in which the meter was engaged",
    "DOLocationID": "Zone in which the meter was disengaged",
    "payment_type": "Numeric code of how the passenger paid",
    "fare_amount": "Time-and-distance fare calculated by the meter",
    "extra": "Miscellaneous extras and surcharges",
    "mta_tax": "Tax triggered by the metered rate in use",
    "tip_amount": "Tip amount; cash tips are not included",
    "tolls_amount": "Total of all tolls paid in the trip",
    "ehail_fee": "Fee for an electronically hailed trip",
    "improvement_surcharge": "Improvement surcharge assessed at flag drop",
    "total_amount": "Total charged to passengers, cash tips excluded",
    "trip_type": "Street-hail or dispatch",
    "congestion_surcharge": "Congestion surcharge collected in the trip",
}
