"""DuckDB SQL stating what the queries return, over the delivered tables registered as views
under their own names.  The test suite runs each statement and compares it with the Spark
result; the SQL is written from the queries' definitions, not from the Spark code.
"""

from __future__ import annotations

# Staged yellow trips: vendor present, codes as integers, amounts as decimal(38,9).
STAGED_YELLOW = """
SELECT CAST(VendorID AS BIGINT) AS vendor_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
       CAST(RatecodeID AS BIGINT) AS rate_code_id, store_and_fwd_flag,
       CAST(PULocationID AS BIGINT) AS pickup_location_id,
       CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
       CAST(payment_type AS BIGINT) AS payment_type,
       CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
       CAST(extra AS DECIMAL(38,9)) AS extra, CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
       CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
       CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(38,9)) AS total_amount
FROM yellow_tripdata WHERE VendorID IS NOT NULL
"""

# Staged green trips: rate code and trip type become NULL unless plain integer text.
STAGED_GREEN = """
SELECT CAST(VendorID AS BIGINT) AS vendor_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
       CASE WHEN regexp_full_match(RatecodeID, '[+-]?[0-9]+') THEN CAST(RatecodeID AS BIGINT) END
         AS rate_code_id,
       store_and_fwd_flag,
       CAST(PULocationID AS BIGINT) AS pickup_location_id,
       CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
       CAST(payment_type AS BIGINT) AS payment_type,
       CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
       CAST(extra AS DECIMAL(38,9)) AS extra, CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
       CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
       CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
       CAST(ehail_fee AS DECIMAL(38,9)) AS ehail_fee,
       CASE WHEN regexp_full_match(trip_type, '[+-]?[0-9]+') THEN CAST(trip_type AS BIGINT) END
         AS trip_type
FROM green_tripdata WHERE VendorID IS NOT NULL
"""

STAGED_FHV = """
SELECT CAST(PUlocationID AS BIGINT) AS pickup_location_id,
       CAST(DOlocationID AS BIGINT) AS dropoff_location_id,
       pickup_datetime, dropOff_datetime AS dropoff_datetime,
       dispatching_base_num AS dispatch_base_number,
       Affiliated_base_number AS affiliated_base_number, SR_Flag AS sr_flag
FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL
"""

UNIFIED_COLUMNS_SQL = """vendor_id, rate_code_id, pickup_location_id, dropoff_location_id,
  pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
  trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
  improvement_surcharge, total_amount, payment_type, service_type"""

UNIFIED = f"""
SELECT {UNIFIED_COLUMNS_SQL} FROM (
  SELECT *, 'Green' AS service_type FROM ({STAGED_GREEN}) g
  UNION ALL BY NAME
  SELECT *, CAST(1 AS BIGINT) AS trip_type, CAST(0 AS DECIMAL(38,9)) AS ehail_fee,
         'Yellow' AS service_type FROM ({STAGED_YELLOW}) y
)
"""

CLEAN_COLUMNS_SQL = """trip_id, vendor_id, service_type, rate_code_id, pickup_location_id,
  dropoff_location_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count,
  trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
  improvement_surcharge, total_amount, payment_type, payment_type_description"""


def clean_sql(unified: str, extra: str = "") -> str:
    """Deduplication by trip key, payment description and trip id over ``unified``."""
    tie = ", " + extra + " NULLS LAST" if extra else ""
    keep = ", " + extra if extra else ""
    return f"""
SELECT {CLEAN_COLUMNS_SQL}{keep} FROM (
  SELECT u.*, COALESCE(p.description, 'Unknown') AS payment_type_description,
         md5(COALESCE(CAST(vendor_id AS VARCHAR), '<null>') || '-' ||
             COALESCE(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '<null>') || '-' ||
             COALESCE(CAST(pickup_location_id AS VARCHAR), '<null>') || '-' ||
             COALESCE(service_type, '<null>')) AS trip_id
  FROM (
    SELECT * REPLACE (COALESCE(payment_type, 0) AS payment_type),
      row_number() OVER (
        PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
        ORDER BY dropoff_datetime NULLS LAST, rate_code_id NULLS LAST,
                 dropoff_location_id NULLS LAST, store_and_fwd_flag NULLS LAST,
                 passenger_count NULLS LAST, trip_distance NULLS LAST, trip_type NULLS LAST,
                 fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST,
                 tip_amount NULLS LAST, tolls_amount NULLS LAST, ehail_fee NULLS LAST,
                 improvement_surcharge NULLS LAST, total_amount NULLS LAST,
                 COALESCE(payment_type, 0){tie}) AS rn
    FROM ({unified}) x
  ) u
  LEFT JOIN payment_type_lookup p ON p.payment_type = u.payment_type
  WHERE rn = 1
)
"""


CLEAN = clean_sql(UNIFIED)

ZONE_DIMENSION = """
SELECT CAST(locationid AS BIGINT) AS location_id, borough, zone, service_zone
FROM taxi_zone_lookup
"""

FACT_COLUMNS_SQL = """trip_id, vendor_id, service_type, rate_code_id, pickup_location_id,
  pickup_borough, pickup_zone, dropoff_location_id, dropoff_borough, dropoff_zone,
  pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
  trip_type, trip_duration_minutes, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  ehail_fee, improvement_surcharge, total_amount, payment_type, payment_type_description"""


def facts_sql(clean: str) -> str:
    return f"""
SELECT {FACT_COLUMNS_SQL} FROM (
  SELECT c.*, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
         dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
         CAST(datediff('minute', date_trunc('minute', c.pickup_datetime),
                       date_trunc('minute', c.dropoff_datetime)) AS BIGINT)
           AS trip_duration_minutes
  FROM ({clean}) c
  LEFT JOIN taxi_zone_lookup pz ON pz.locationid = c.pickup_location_id
  LEFT JOIN taxi_zone_lookup dz ON dz.locationid = c.dropoff_location_id
)
"""


FACTS = facts_sql(CLEAN)


def revenue_sql(facts: str) -> str:
    return f"""
SELECT zone_name AS pickup_zone, revenue_month, service_type,
  SUM(fare_amount) AS revenue_monthly_fare, SUM(extra) AS revenue_monthly_extra,
  SUM(mta_tax) AS revenue_monthly_mta_tax, SUM(tip_amount) AS revenue_monthly_tip_amount,
  SUM(tolls_amount) AS revenue_monthly_tolls_amount,
  SUM(ehail_fee) AS revenue_monthly_ehail_fee,
  SUM(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
  SUM(total_amount) AS revenue_monthly_total_amount,
  CAST(COUNT(*) AS BIGINT) AS total_monthly_trips,
  CAST(SUM(passenger_count) AS DOUBLE) / NULLIF(COUNT(passenger_count), 0)
    AS avg_monthly_passenger_count,
  CAST(SUM(trip_distance) AS DOUBLE) / NULLIF(COUNT(trip_distance), 0)
    AS avg_monthly_trip_distance
FROM (SELECT *, COALESCE(pickup_zone, 'Unknown Zone') AS zone_name,
             CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month
      FROM ({facts}) f) r
GROUP BY zone_name, revenue_month, service_type
"""


MONTHLY_ZONE_REVENUE = revenue_sql(FACTS)

VENDOR_DIMENSION = f"""
SELECT vendor_id, CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies'
                                 WHEN 2 THEN 'VeriFone Inc.'
                                 WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM (SELECT DISTINCT vendor_id FROM ({FACTS}) f)
"""

DUPLICATE_TRIP_KEYS = f"""
SELECT vendor_id, pickup_datetime, pickup_location_id, service_type,
       CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT dropoff_datetime) AS BIGINT) AS distinct_dropoffs
FROM ({UNIFIED}) u
GROUP BY vendor_id, pickup_datetime, pickup_location_id, service_type
HAVING COUNT(*) > 1
"""

FACT_ZONE_RELATIONSHIP_VIOLATIONS = f"""
WITH f AS ({FACTS})
SELECT trip_id, 'pickup' AS role, pickup_location_id AS location_id FROM f
WHERE pickup_location_id IS NOT NULL
  AND pickup_location_id NOT IN (SELECT locationid FROM taxi_zone_lookup)
UNION ALL
SELECT trip_id, 'dropoff', dropoff_location_id FROM f
WHERE dropoff_location_id IS NOT NULL
  AND dropoff_location_id NOT IN (SELECT locationid FROM taxi_zone_lookup)
"""

GREEN_SAFE_CAST_NULLS = """
SELECT column_name, raw_value, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
  SELECT 'RatecodeID' AS column_name, RatecodeID AS raw_value FROM green_tripdata
  WHERE VendorID IS NOT NULL
  UNION ALL
  SELECT 'trip_type', trip_type FROM green_tripdata WHERE VendorID IS NOT NULL
) WHERE raw_value IS NOT NULL AND NOT regexp_full_match(raw_value, '[+-]?[0-9]+')
GROUP BY column_name, raw_value
"""

# -- questions ------------------------------------------------------------------------------

SHORT_TRIPS_IN_MONTH = """
SELECT CAST(COUNT(*) AS BIGINT) AS trip_count FROM green_tripdata
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND lpep_pickup_datetime < TIMESTAMP '2024-12-01'
  AND trip_distance <= 1
"""

LONGEST_TRIP_PER_DAY = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(MAX(trip_distance) AS DECIMAL(38,9)) AS max_trip_distance
FROM green_tripdata
WHERE CAST(lpep_pickup_datetime AS DATE) IN
      (DATE '2024-11-14', DATE '2024-11-20', DATE '2024-11-23', DATE '2024-11-25')
GROUP BY 1
"""

PICKUP_ZONE_REVENUE_RANKING = """
SELECT pickup_location_id, z.zone AS pickup_zone, total_amount_sum,
  CAST(row_number() OVER (ORDER BY total_amount_sum DESC NULLS LAST,
                                   pickup_location_id ASC NULLS LAST) AS BIGINT) AS revenue_rank
FROM (SELECT CAST(PULocationID AS BIGINT) AS pickup_location_id,
             SUM(CAST(total_amount AS DECIMAL(38,9))) AS total_amount_sum
      FROM green_tripdata WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2024-11-18'
      GROUP BY 1) s
LEFT JOIN taxi_zone_lookup z ON z.locationid = s.pickup_location_id
"""

DROPOFF_ZONE_MAX_TIP_RANKING = """
SELECT dropoff_location_id, z.zone AS dropoff_zone, max_tip,
  CAST(row_number() OVER (ORDER BY max_tip DESC NULLS LAST,
                                   dropoff_location_id ASC NULLS LAST) AS BIGINT) AS tip_rank
FROM (SELECT CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
             MAX(CAST(tip_amount AS DECIMAL(38,9))) AS max_tip
      FROM green_tripdata
      WHERE lpep_pickup_datetime >= TIMESTAMP '2024-10-01'
        AND lpep_pickup_datetime < TIMESTAMP '2024-11-01'
        AND CAST(PULocationID AS BIGINT) = 74
      GROUP BY 1) s
LEFT JOIN taxi_zone_lookup z ON z.locationid = s.dropoff_location_id
"""

TRIPS_PER_YEAR_BY_SERVICE = """
SELECT service, pickup_year, CAST(COUNT(*) AS BIGINT) AS trip_count FROM (
  SELECT 'yellow' AS service, CAST(year(tpep_pickup_datetime) AS BIGINT) AS pickup_year
  FROM yellow_tripdata
  UNION ALL
  SELECT 'green', CAST(year(lpep_pickup_datetime) AS BIGINT) FROM green_tripdata
) WHERE pickup_year IS NOT NULL GROUP BY service, pickup_year
"""

# -- delivered files -------------------------------------------------------------------------

ALL_PICKUPS = """
SELECT source_file, tpep_pickup_datetime AS pickup FROM yellow_tripdata
UNION ALL SELECT source_file, lpep_pickup_datetime FROM green_tripdata
UNION ALL SELECT source_file, pickup_datetime FROM fhv_tripdata
"""

LATE_ARRIVALS_BY_FILE = f"""
SELECT source_file, file_month, CAST(COUNT(*) AS BIGINT) AS row_count,
  CAST(COUNT(*) FILTER (WHERE pickup < file_month) AS BIGINT) AS late_rows,
  CAST(COUNT(*) FILTER (WHERE pickup >= file_month + INTERVAL 1 MONTH) AS BIGINT) AS ahead_rows,
  MIN(pickup) AS oldest_pickup, MAX(pickup) AS newest_pickup
FROM (SELECT *, CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) || '-01' AS DATE)
               AS file_month FROM ({ALL_PICKUPS}))
GROUP BY source_file, file_month
"""

ROWS_PER_SOURCE_FILE = f"""
SELECT source_file, regexp_extract(source_file, '^(.*?)_tripdata', 1) AS service,
  CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) || '-01' AS DATE) AS file_month,
  CAST(COUNT(*) AS BIGINT) AS row_count
FROM ({ALL_PICKUPS}) GROUP BY source_file
"""

# -- zone history ----------------------------------------------------------------------------

ZONE_HISTORY_BY_TIME = """
WITH d AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS nxt
           FROM (SELECT DISTINCT snapshot_date FROM taxi_zone_snapshots)),
     s AS (SELECT DISTINCT locationid, borough, zone, service_zone, snapshot_date
           FROM taxi_zone_snapshots)
SELECT s.locationid, s.borough, s.zone, s.service_zone, s.snapshot_date AS valid_from,
       d.nxt AS valid_to, d.nxt IS NULL AS is_current
FROM s JOIN d USING (snapshot_date)
"""

ZONE_HISTORY_BY_COLUMN = """
WITH d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx
           FROM (SELECT DISTINCT snapshot_date FROM taxi_zone_snapshots)),
     s AS (SELECT DISTINCT locationid, borough, zone, service_zone, snapshot_date
           FROM taxi_zone_snapshots),
     x AS (SELECT s.*, d.idx,
             lag(d.idx) OVER w AS pidx, lag(borough) OVER w AS pb, lag(zone) OVER w AS pz,
             lag(service_zone) OVER w AS ps
           FROM s JOIN d USING (snapshot_date)
           WINDOW w AS (PARTITION BY locationid ORDER BY d.idx)),
     r AS (SELECT *, SUM(CASE WHEN pidx IS NULL OR pidx <> idx - 1 OR pb <> borough
                               OR pz <> zone OR ps <> service_zone THEN 1 ELSE 0 END)
                     OVER (PARTITION BY locationid ORDER BY idx) AS run
           FROM x),
     v AS (SELECT locationid, run, MIN(borough) AS borough, MIN(zone) AS zone,
                  MIN(service_zone) AS service_zone, MIN(snapshot_date) AS valid_from,
                  MAX(idx) AS last_idx
           FROM r GROUP BY locationid, run)
SELECT v.locationid, v.borough, v.zone, v.service_zone, v.valid_from,
       d.snapshot_date AS valid_to, d.snapshot_date IS NULL AS is_current
FROM v LEFT JOIN d ON d.idx = v.last_idx + 1
"""

# -- republished files -----------------------------------------------------------------------

REISSUE_REPLACE_FILES = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, CAST(NULL AS DECIMAL(12,2)) AS cbd_congestion_fee, source_file
FROM yellow_tripdata
WHERE source_file NOT IN (SELECT source_file FROM yellow_tripdata_reissue)
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, cbd_congestion_fee, source_file
FROM yellow_tripdata_reissue
"""

REISSUE_UNIFIED = f"""
SELECT {UNIFIED_COLUMNS_SQL}, cbd_congestion_fee FROM (
  SELECT CAST(VendorID AS BIGINT) AS vendor_id,
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         CAST(passenger_count AS BIGINT) AS passenger_count,
         CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
         CAST(RatecodeID AS BIGINT) AS rate_code_id, store_and_fwd_flag,
         CAST(PULocationID AS BIGINT) AS pickup_location_id,
         CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
         CAST(payment_type AS BIGINT) AS payment_type,
         CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
         CAST(extra AS DECIMAL(38,9)) AS extra, CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
         CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
         CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
         CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
         CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
         CAST(cbd_congestion_fee AS DECIMAL(38,9)) AS cbd_congestion_fee,
         CAST(1 AS BIGINT) AS trip_type, CAST(0 AS DECIMAL(38,9)) AS ehail_fee,
         'Yellow' AS service_type
  FROM yellow_tripdata_reissue WHERE VendorID IS NOT NULL
)
"""

TRIP_UPSERT_REISSUE = f"""
WITH target AS ({CLEAN}), batch AS ({clean_sql(REISSUE_UNIFIED, "cbd_congestion_fee")})
SELECT *, CAST(NULL AS DECIMAL(38,9)) AS cbd_congestion_fee FROM target
WHERE trip_id NOT IN (SELECT trip_id FROM batch)
UNION ALL SELECT * FROM batch
"""

REVENUE_AFTER_REISSUE = revenue_sql(facts_sql(
    f"SELECT {CLEAN_COLUMNS_SQL} FROM ({TRIP_UPSERT_REISSUE})"))

# -- layouts ---------------------------------------------------------------------------------

YEAR_2024 = "SELECT * FROM yellow_tripdata WHERE starts_with(source_file, 'yellow_tripdata_2024-')"

PARTITIONED_CLUSTERED_COPY = f"""
SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date FROM ({YEAR_2024})
"""
LOADED_ROW_COUNT = f"SELECT CAST(COUNT(*) AS BIGINT) AS row_count FROM ({YEAR_2024})"
DISTINCT_PICKUP_LOCATIONS_BY_LAYOUT = f"""
SELECT 'external' AS layout, CAST(COUNT(DISTINCT PULocationID) AS BIGINT)
  AS distinct_pickup_locations FROM ({YEAR_2024})
UNION ALL
SELECT 'stored', CAST(COUNT(DISTINCT PULocationID) AS BIGINT) FROM ({YEAR_2024})
"""
LOCATION_COLUMN_SCAN = f"SELECT PULocationID, DOLocationID FROM ({YEAR_2024})"
ZERO_FARE_TRIP_COUNT = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS trip_count FROM ({YEAR_2024}) WHERE fare_amount = 0
"""
VENDORS_IN_DROPOFF_RANGE = f"""
SELECT DISTINCT VendorID FROM ({YEAR_2024})
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
"""

# -- interval job ----------------------------------------------------------------------------


def ingest_sql(first_month: str, last_month: str) -> str:
    months = f"CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) || '-01' AS DATE)"
    return f"""
SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       CAST(PULocationID AS BIGINT) AS pickup_location_id,
       CAST(DOLocationID AS BIGINT) AS dropoff_location_id, payment_type,
       CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount, source_file
FROM yellow_tripdata WHERE {months} BETWEEN DATE '{first_month}' AND DATE '{last_month}'
UNION ALL
SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, CAST(PULocationID AS BIGINT),
       CAST(DOLocationID AS BIGINT), payment_type, CAST(fare_amount AS DECIMAL(38,9)),
       source_file
FROM green_tripdata WHERE {months} BETWEEN DATE '{first_month}' AND DATE '{last_month}'
"""


INTERVAL_INGEST = ingest_sql("2024-01-01", "2024-02-01")


def staging_sql(ingested: str) -> str:
    return f"""
SELECT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       fare_amount, taxi_type, payment_type_name FROM (
  SELECT i.*, p.payment_type_name, row_number() OVER (
      PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id,
                   dropoff_location_id, fare_amount
      ORDER BY taxi_type NULLS LAST, p.payment_type_name NULLS LAST) AS rn
  FROM ({ingested}) i LEFT JOIN payment_lookup p ON p.payment_type_id = i.payment_type
  WHERE pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2024-03-01'
) WHERE rn = 1
"""


INTERVAL_TRIPS_STAGING = staging_sql(INTERVAL_INGEST)


def report_sql(staged: str) -> str:
    return f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type,
       payment_type_name AS payment_type, CAST(COUNT(*) AS BIGINT) AS trip_count,
       SUM(fare_amount) AS total_fare,
       CAST(SUM(fare_amount) AS DOUBLE) / NULLIF(COUNT(fare_amount), 0) AS avg_fare
FROM ({staged}) s
WHERE CAST(pickup_datetime AS DATE) >= DATE '2024-01-01'
  AND CAST(pickup_datetime AS DATE) < DATE '2024-03-01'
GROUP BY 1, 2, 3
"""


DAILY_PAYMENT_REPORT = report_sql(INTERVAL_TRIPS_STAGING)
INTERVAL_RERUN_AFTER_LATE_FILE = report_sql(staging_sql(ingest_sql("2024-01-01", "2024-03-01")))

TOP_PAYMENT_TYPES = f"""
SELECT payment_type_name, trip_count,
       CAST(row_number() OVER (ORDER BY trip_count DESC, payment_type_name ASC NULLS LAST)
            AS BIGINT) AS trip_rank
FROM (SELECT payment_type_name, CAST(COUNT(*) AS BIGINT) AS trip_count
      FROM ({INTERVAL_TRIPS_STAGING}) GROUP BY 1)
QUALIFY trip_rank <= 10
"""

POSITIVE_FARE_VIOLATIONS = f"SELECT * FROM ({INTERVAL_TRIPS_STAGING}) WHERE fare_amount <= 0"

# -- monthly CSV files -----------------------------------------------------------------------

YELLOW_FIELDS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                 "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
                 "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra",
                 "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                 "total_amount", "congestion_surcharge"]
GREEN_FIELDS = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                "store_and_fwd_flag", "RatecodeID", "PULocationID", "DOLocationID",
                "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
                "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
                "total_amount", "payment_type", "trip_type", "congestion_surcharge"]
TEXT_FIELDS = {"VendorID", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
               "trip_type"}
INT_FIELDS = {"passenger_count", "payment_type"}


def _typed(field: str, raw: str) -> str:
    if field in TEXT_FIELDS:
        return raw
    if field in INT_FIELDS:
        return f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') THEN TRY_CAST({raw} AS BIGINT) END"
    if "datetime" in field:
        return f"TRY_STRPTIME({raw}, '%Y-%m-%d %H:%M:%S')"
    return f"TRY_CAST({raw} AS DECIMAL(38,9))"


def parsed_sql(service: str) -> str:
    """Data lines of a service's files with raw and typed fields and a per-line bad flag."""
    fields = YELLOW_FIELDS if service == "yellow" else GREEN_FIELDS
    raws = ", ".join(f"NULLIF(f[{i + 1}], '') AS r{i}" for i in range(len(fields)))
    typed = ", ".join(f"{_typed(c, f'r{i}')} AS \"{c}\"" for i, c in enumerate(fields))
    bad = " OR ".join(f"(r{i} IS NOT NULL AND ({_typed(c, f'r{i}')}) IS NULL)"
                      for i, c in enumerate(fields))
    return f"""
SELECT source_file, regexp_replace(source_file, '\\.gz$', '') AS filename, {typed},
       nf, nf > {len(fields)} AS surplus, nf < {len(fields)} AS short, ({bad}) AS bad
FROM (SELECT source_file, f, len(f) AS nf, {raws}
      FROM (SELECT source_file, string_split(line, ',') AS f FROM tripdata_csv_lines
            WHERE starts_with(source_file, '{service}_tripdata') AND line_number > 1))
"""


def accepted_sql(service: str) -> str:
    return f"""
SELECT * FROM ({parsed_sql(service)}) p
WHERE source_file NOT IN (SELECT source_file FROM ({parsed_sql(service)}) q WHERE bad)
"""


def master_sql(service: str, month_filter: str = "TRUE") -> str:
    """Rows a month-by-month insert-only load keeps: those whose hash no accepted file
    with a smaller name holds."""
    fields = YELLOW_FIELDS if service == "yellow" else GREEN_FIELDS
    pu, do = fields[1], fields[2]
    cols = ", ".join(f'"{c}"' for c in fields)
    return f"""
WITH a AS (
  SELECT unhex(md5(COALESCE("VendorID", '') ||
                   COALESCE(strftime("{pu}", '%Y-%m-%d %H:%M:%S'), '') ||
                   COALESCE(strftime("{do}", '%Y-%m-%d %H:%M:%S'), '') ||
                   COALESCE("PULocationID", '') || COALESCE("DOLocationID", '')))
           AS unique_row_id, filename, {cols}
  FROM ({accepted_sql(service)}) x
  WHERE {month_filter}
)
SELECT a.* FROM a
JOIN (SELECT unique_row_id, MIN(filename) AS first_file FROM a GROUP BY 1) m
  ON m.unique_row_id = a.unique_row_id AND m.first_file = a.filename
"""


_CSV_MONTH = "CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01' AS DATE)"

YELLOW_CSV_MONTH_LOAD = master_sql("yellow")
GREEN_CSV_MONTH_LOAD = master_sql("green")
CSV_MONTH_BACKFILL = master_sql(
    "yellow", f"{_CSV_MONTH} BETWEEN DATE '2022-07-01' AND DATE '2022-12-01'")
CSV_MONTH_PARSE = f"""
SELECT filename, {", ".join(f'"{c}"' for c in YELLOW_FIELDS)} FROM ({accepted_sql("yellow")})
"""
CSV_FILE_VALIDATION = f"""
SELECT source_file, regexp_extract(source_file, '^([a-z]+)_tripdata', 1) AS service,
       {_CSV_MONTH} AS file_month, CAST(COUNT(*) AS BIGINT) AS data_lines,
       CAST(COUNT(*) FILTER (WHERE surplus) AS BIGINT) AS surplus_lines,
       CAST(COUNT(*) FILTER (WHERE short) AS BIGINT) AS short_lines,
       CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT) AS bad_lines,
       COUNT(*) FILTER (WHERE bad) = 0 AS accepted
FROM (SELECT source_file, surplus, short, bad FROM ({parsed_sql("yellow")})
      UNION ALL SELECT source_file, surplus, short, bad FROM ({parsed_sql("green")}))
GROUP BY source_file
"""
CSV_LOAD_AUDIT = f"""
WITH v AS (SELECT source_file, COUNT(*) AS lines, COUNT(*) FILTER (WHERE bad) > 0 AS rejected
           FROM ({parsed_sql("yellow")}) GROUP BY 1),
     ins AS (SELECT filename AS source_file, COUNT(*) AS inserted FROM ({YELLOW_CSV_MONTH_LOAD})
             GROUP BY 1)
SELECT v.source_file, v.rejected,
       CAST(CASE WHEN v.rejected THEN 0 ELSE v.lines END AS BIGINT) AS parsed_rows,
       CAST(COALESCE(ins.inserted, 0) AS BIGINT) AS inserted_rows,
       CAST(CASE WHEN v.rejected THEN 0 ELSE v.lines END - COALESCE(ins.inserted, 0) AS BIGINT)
         AS skipped_rows,
       CAST(SUM(COALESCE(ins.inserted, 0)) OVER (ORDER BY v.source_file) AS BIGINT)
         AS master_rows_after
FROM v LEFT JOIN ins USING (source_file)
"""

SEED_LOADS = """
SELECT 'payment_type_lookup' AS seed, 'unique' AS test, 'payment_type' AS column_name,
  CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM payment_type_lookup
    WHERE payment_type IS NOT NULL GROUP BY payment_type HAVING COUNT(*) > 1)), 0) AS BIGINT)
    AS failures
UNION ALL SELECT 'payment_type_lookup', 'not_null', 'payment_type',
  (SELECT COUNT(*) FROM payment_type_lookup WHERE payment_type IS NULL)
UNION ALL SELECT 'payment_lookup', 'unique', 'payment_type_id',
  CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM payment_lookup
    WHERE payment_type_id IS NOT NULL GROUP BY payment_type_id HAVING COUNT(*) > 1)), 0) AS BIGINT)
UNION ALL SELECT 'payment_lookup', 'not_null', 'payment_type_id',
  (SELECT COUNT(*) FROM payment_lookup WHERE payment_type_id IS NULL)
UNION ALL SELECT 'payment_lookup', 'not_null', 'payment_type_name',
  (SELECT COUNT(*) FROM payment_lookup WHERE payment_type_name IS NULL)
UNION ALL SELECT 'taxi_zone_lookup', 'unique', 'locationid',
  CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM taxi_zone_lookup
    WHERE locationid IS NOT NULL GROUP BY locationid HAVING COUNT(*) > 1)), 0) AS BIGINT)
UNION ALL SELECT 'taxi_zone_lookup', 'not_null', 'locationid',
  (SELECT COUNT(*) FROM taxi_zone_lookup WHERE locationid IS NULL)
"""
SEED_LOADS_WITH_VERDICT = f"""
SELECT seed, test, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM ({SEED_LOADS})
"""


# -- incremental fact loads ------------------------------------------------------------------

_FILE_MONTH = "CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01' AS DATE)"

UNIFIED_WITH_FILE_MONTH = f"""
SELECT {UNIFIED_COLUMNS_SQL}, file_month FROM (
  SELECT *, 'Green' AS service_type FROM ({STAGED_GREEN.replace(
      "FROM green_tripdata", f", {_FILE_MONTH} AS file_month FROM green_tripdata")}) g
  UNION ALL BY NAME
  SELECT *, CAST(1 AS BIGINT) AS trip_type, CAST(0 AS DECIMAL(38,9)) AS ehail_fee,
         'Yellow' AS service_type FROM ({STAGED_YELLOW.replace(
      "FROM yellow_tripdata", f", {_FILE_MONTH} AS file_month FROM yellow_tripdata")}) y
)
"""

# Monthly runs 2023-01..2024-12: run k reads files named up to month k and loads trips
# picked up after the latest pickup stored before it (everything when nothing is stored).
# A trip's stored row comes from the last run that loaded it.
INCREMENTAL_INCLUDED = f"""
WITH u AS ({UNIFIED_WITH_FILE_MONTH}),
runs AS (SELECT CAST(range AS DATE) AS k
         FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)),
monthly AS (SELECT file_month, COUNT(*) AS n, MAX(pickup_datetime) AS hi FROM u GROUP BY 1),
states AS (
  SELECT k,
         k = DATE '2023-01-01'
           OR COALESCE((SELECT SUM(n) FROM monthly WHERE file_month < k), 0) = 0 AS e,
         (SELECT MAX(hi) FROM monthly WHERE file_month < k) AS m
  FROM runs)
SELECT {UNIFIED_COLUMNS_SQL} FROM u
WHERE file_month <= (SELECT MAX(k) FROM states WHERE e OR u.pickup_datetime > m)
"""

TRIP_FACTS_INCREMENTAL = facts_sql(clean_sql(INCREMENTAL_INCLUDED))

HIGH_WATER_SKIPS_PER_RUN = f"""
WITH u AS ({UNIFIED_WITH_FILE_MONTH}),
runs AS (SELECT CAST(range AS DATE) AS k
         FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)),
monthly AS (SELECT file_month, COUNT(*) AS n, MAX(pickup_datetime) AS hi FROM u GROUP BY 1),
states AS (
  SELECT k,
         k = DATE '2023-01-01'
           OR COALESCE((SELECT SUM(n) FROM monthly WHERE file_month < k), 0) = 0 AS e,
         (SELECT MAX(hi) FROM monthly WHERE file_month < k) AS m
  FROM runs),
trips AS (SELECT vendor_id, pickup_datetime, pickup_location_id, service_type,
                 MIN(file_month) AS first_month
          FROM u GROUP BY vendor_id, pickup_datetime, pickup_location_id, service_type),
counted AS (
  SELECT k, COUNT(*) FILTER (WHERE first_month <= k) AS f,
         COUNT(*) FILTER (WHERE first_month <= k AND (e OR pickup_datetime > m)) AS l
  FROM states CROSS JOIN trips GROUP BY k)
SELECT k AS run_month, CAST(f AS BIGINT) AS fact_rows, CAST(l AS BIGINT) AS loaded_rows,
       CAST(f - l AS BIGINT) AS skipped_rows
FROM counted
"""
HIGH_WATER_REJECTED_ROWS = f"""
SELECT * FROM ({FACTS}) f
WHERE trip_id NOT IN (SELECT trip_id FROM ({TRIP_FACTS_INCREMENTAL}) i)
"""

FACT_CONTRACT_MISMATCHES = """
SELECT CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS expected_type,
       CAST(NULL AS VARCHAR) AS actual_type, CAST(NULL AS VARCHAR) AS problem
WHERE FALSE
"""

LANDING_MANIFEST = f"""
WITH months AS (SELECT CAST(range AS DATE) AS source_month
                FROM range(DATE '2022-07-01', DATE '2025-01-01', INTERVAL 1 MONTH)),
src AS (
  SELECT 'yellow' AS service, source_file FROM yellow_tripdata
  UNION ALL SELECT 'green', source_file FROM green_tripdata
  UNION ALL SELECT 'fhv', source_file FROM fhv_tripdata),
per AS (SELECT service, {_FILE_MONTH} AS source_month, COUNT(DISTINCT source_file) AS files,
               COUNT(*) AS n FROM src GROUP BY 1, 2)
SELECT s.service, m.source_month, CAST(COALESCE(p.files, 0) AS BIGINT) AS files,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS source_rows,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS landed_rows,
       COALESCE(p.files, 0) > 0 AS complete
FROM months m CROSS JOIN (VALUES ('yellow'), ('green'), ('fhv')) s(service)
LEFT JOIN per p ON p.service = s.service AND p.source_month = m.source_month
"""

INTERVAL_CHECKS = f"""
SELECT 'payment_lookup' AS asset, 'not_null' AS test, 'payment_type_id' AS column_name,
       (SELECT COUNT(*) FROM payment_lookup WHERE payment_type_id IS NULL) AS failures
UNION ALL SELECT 'payment_lookup', 'unique', 'payment_type_id',
  COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM payment_lookup
    WHERE payment_type_id IS NOT NULL GROUP BY payment_type_id HAVING COUNT(*) > 1)), 0)
UNION ALL SELECT 'payment_lookup', 'not_null', 'payment_type_name',
  (SELECT COUNT(*) FROM payment_lookup WHERE payment_type_name IS NULL)
UNION ALL SELECT 'interval_trips_staging', 'not_null', 'pickup_datetime',
  (SELECT COUNT(*) FROM ({INTERVAL_TRIPS_STAGING}) WHERE pickup_datetime IS NULL)
UNION ALL SELECT 'interval_trips_staging', 'row_count_greater_than_zero', NULL,
  CASE WHEN (SELECT COUNT(*) FROM ({INTERVAL_TRIPS_STAGING})) > 0 THEN 0 ELSE 1 END
UNION ALL SELECT 'daily_payment_report', 'non_negative', 'trip_count',
  (SELECT COUNT(*) FROM ({DAILY_PAYMENT_REPORT}) WHERE trip_count < 0)
"""
INTERVAL_CHECKS_WITH_VERDICT = f"""
SELECT asset, test, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM ({INTERVAL_CHECKS})
"""


# -- star schema tests ----------------------------------------------------------------------

def _not_null(model, table, column):
    return (f"SELECT '{model}' AS model, 'not_null' AS test, '{column}' AS column_name, "
            f"(SELECT COUNT(*) FROM ({table}) WHERE {column} IS NULL) AS failures")


def _unique(model, table, column):
    return (f"SELECT '{model}', 'unique', '{column}', COALESCE((SELECT SUM(n) FROM "
            f"(SELECT COUNT(*) AS n FROM ({table}) WHERE {column} IS NOT NULL "
            f"GROUP BY {column} HAVING COUNT(*) > 1)), 0)")


def _accepted(model, table, column):
    return (f"SELECT '{model}', 'accepted_values', '{column}', (SELECT COUNT(*) FROM ({table}) "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN ('Green', 'Yellow'))")


def _relationship(model, table, column):
    return (f"SELECT '{model}', 'relationships', '{column}', (SELECT COUNT(*) FROM ({table}) "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT locationid FROM "
            f"taxi_zone_lookup))")


_TESTED_COLUMNS = ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")
_REVENUE_COLUMNS = ("pickup_zone", "revenue_month", "service_type",
                    "revenue_monthly_total_amount", "total_monthly_trips")


def _star_schema_checks() -> str:
    parts = []
    for model, table in (("stage_green_trips", STAGED_GREEN),
                         ("stage_yellow_trips", STAGED_YELLOW)):
        parts += [_not_null(model, table, "vendor_id"),
                  _not_null(model, table, "pickup_datetime")]
    for model, table in (("clean_trips", CLEAN), ("trip_facts", FACTS)):
        parts += [_not_null(model, table, c) for c in _TESTED_COLUMNS]
        parts += [_unique(model, table, "trip_id"), _accepted(model, table, "service_type")]
    parts += [_relationship("trip_facts", FACTS, c)
              for c in ("pickup_location_id", "dropoff_location_id")]
    parts += [_not_null("zone_dimension", ZONE_DIMENSION, "location_id"),
              _unique("zone_dimension", ZONE_DIMENSION, "location_id"),
              _not_null("vendor_dimension", VENDOR_DIMENSION, "vendor_id"),
              _unique("vendor_dimension", VENDOR_DIMENSION, "vendor_id")]
    parts += [_not_null("monthly_zone_revenue", MONTHLY_ZONE_REVENUE, c)
              for c in _REVENUE_COLUMNS]
    parts += [_accepted("monthly_zone_revenue", MONTHLY_ZONE_REVENUE, "service_type"),
              "SELECT 'monthly_zone_revenue', 'unique_combination', "
              "'pickup_zone,revenue_month,service_type', COALESCE((SELECT SUM(n) FROM "
              f"(SELECT COUNT(*) AS n FROM ({MONTHLY_ZONE_REVENUE}) GROUP BY pickup_zone, "
              "revenue_month, service_type HAVING COUNT(*) > 1)), 0)"]
    parts += [_not_null("payment_type_lookup", "SELECT * FROM payment_type_lookup",
                        "payment_type"),
              _unique("payment_type_lookup", "SELECT * FROM payment_type_lookup",
                      "payment_type")]
    return "\nUNION ALL ".join(parts)


STAR_SCHEMA_TESTS = f"""
SELECT model, test, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM ({_star_schema_checks()})
"""


ZONE_NAME_CHANGES = f"""
SELECT locationid, valid_from AS changed_on, old_borough, borough AS new_borough,
       old_zone, zone AS new_zone, old_service_zone, service_zone AS new_service_zone
FROM (SELECT h.*, lag(valid_to) OVER w AS prev_to, lag(borough) OVER w AS old_borough,
             lag(zone) OVER w AS old_zone, lag(service_zone) OVER w AS old_service_zone
      FROM ({ZONE_HISTORY_BY_COLUMN}) h
      WINDOW w AS (PARTITION BY locationid ORDER BY valid_from))
WHERE prev_to = valid_from
"""


MONTHLY_SERVICE_SUMMARY = f"""
WITH span AS (
  SELECT MIN(m) AS lo, MAX(m) AS hi FROM (
    SELECT {_FILE_MONTH} AS m FROM yellow_tripdata
    UNION ALL SELECT {_FILE_MONTH} FROM green_tripdata))
SELECT revenue_month, service_type, CAST(COUNT(*) AS BIGINT) AS trips,
       SUM(total_amount) AS revenue,
       CAST(SUM(trip_duration_minutes) AS DOUBLE) / NULLIF(COUNT(trip_duration_minutes), 0)
         AS avg_duration_minutes,
       COALESCE(revenue_month < (SELECT lo FROM span) OR revenue_month > (SELECT hi FROM span),
                TRUE) AS outside_deliveries
FROM (SELECT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month
      FROM ({FACTS}) f)
GROUP BY revenue_month, service_type
"""


# -- reports and audits ----------------------------------------------------------------------

TRIP_QUALITY_REPORT = f"""
WITH t AS (
  SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, total_amount,
    pickup_zone IS NULL OR dropoff_zone IS NULL AS z,
    pickup_datetime IS NULL OR dropoff_datetime IS NULL OR dropoff_datetime < pickup_datetime AS t,
    trip_distance IS NULL OR trip_distance <= 0 AS d, fare_amount IS NULL OR fare_amount <= 0 AS f,
    payment_type_description IS NOT DISTINCT FROM 'Unknown' AS p
  FROM ({FACTS}))
SELECT service_type, pickup_month, COUNT(*) AS trip_count, COUNT(*) FILTER (z) AS unknown_zone_trips,
  COUNT(*) FILTER (t) AS bad_time_trips, COUNT(*) FILTER (d) AS no_distance_trips,
  COUNT(*) FILTER (f) AS no_fare_trips, COUNT(*) FILTER (p) AS unknown_payment_trips,
  COUNT(*) FILTER (z OR t OR d OR f OR p) AS doubtful_trips,
  COALESCE(SUM(total_amount) FILTER (z OR t OR d OR f OR p), 0) AS doubtful_amount
FROM t GROUP BY ALL
"""

ZONE_SERVICE_SHARE = f"""
WITH t AS (
  SELECT pickup_location_id, pickup_datetime, service_type FROM ({FACTS})
  UNION ALL SELECT pickup_location_id, pickup_datetime, 'F' FROM (SELECT DISTINCT * FROM ({STAGED_FHV})))
SELECT COALESCE(z.zone, 'Unknown Zone') AS pickup_zone,
  CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
  COUNT(*) FILTER (service_type = 'Yellow') AS yellow_trips,
  COUNT(*) FILTER (service_type = 'Green') AS green_trips, COUNT(*) FILTER (service_type = 'F') AS for_hire_trips,
  COUNT(*) FILTER (service_type = 'F') / COUNT(*) AS for_hire_share
FROM t LEFT JOIN taxi_zone_lookup z ON z.locationid = t.pickup_location_id GROUP BY 1, 2
"""

ZONE_PAIR_TRAVEL_TIMES = f"""
SELECT pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone, trip_count,
  minutes[(trip_count + 1) // 2] AS median_minutes, minutes[(9 * trip_count + 9) // 10] AS p90_minutes
FROM (SELECT pickup_location_id, dropoff_location_id, any_value(pickup_zone) AS pickup_zone,
        any_value(dropoff_zone) AS dropoff_zone, COUNT(*) AS trip_count,
        list_sort(list(trip_duration_minutes)) AS minutes
      FROM ({FACTS}) WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
        AND trip_duration_minutes >= 0 GROUP BY 1, 2)
"""

REVENUE_RESTATED_BY_ZONE_HISTORY = f"""
WITH h AS ({ZONE_HISTORY_BY_COLUMN}), f AS ({FACTS}),
 t AS (SELECT date_trunc('month', pickup_datetime)::DATE AS revenue_month, borough, service_zone, 1 AS a, total_amount AS x,
         0 AS b, NULL AS y FROM f LEFT JOIN h ON locationid = pickup_location_id AND pickup_datetime::DATE >= valid_from
         AND (valid_to IS NULL OR pickup_datetime::DATE < valid_to)
       UNION ALL
       SELECT date_trunc('month', pickup_datetime)::DATE, borough, service_zone, 0, NULL, 1, total_amount
       FROM f LEFT JOIN h ON locationid = pickup_location_id AND is_current)
SELECT revenue_month, borough, service_zone, CAST(SUM(a) AS BIGINT) AS trips_then, COALESCE(SUM(x), 0) AS amount_then,
  CAST(SUM(b) AS BIGINT) AS trips_now, COALESCE(SUM(y), 0) AS amount_now FROM t GROUP BY ALL
"""


def column_profile_sql(columns: dict[str, str]) -> str:
    """One aggregation for each column of each trip table."""
    return " UNION ALL ".join(f"""
SELECT regexp_extract(source_file, '^(.*?)_tripdata', 1) AS service, {_FILE_MONTH} AS file_month,
  '{column}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT("{column}") AS null_count,
  COUNT(DISTINCT "{column}") AS distinct_count FROM {table} GROUP BY 1, 2"""
        for table, names in columns.items() for column in names.split())


DELIVERED_COLUMN_PROFILE = column_profile_sql({
    "yellow_tripdata": " ".join(YELLOW_FIELDS), "green_tripdata": " ".join(GREEN_FIELDS),
    "fhv_tripdata": "dispatching_base_num pickup_datetime dropOff_datetime PUlocationID DOlocationID SR_Flag "
                    "Affiliated_base_number"})

_YELLOW_OF = """SELECT {columns} FROM (SELECT *, 1::BIGINT AS trip_type, 0::DECIMAL(38,9) AS ehail_fee,
  'Yellow' AS service_type FROM ({staged}))"""
_COMPARED = sorted(CLEAN_COLUMNS_SQL.replace(",", " ").split())

REISSUE_DIFFERENCES = f"""
WITH o AS ({clean_sql(_YELLOW_OF.format(columns=UNIFIED_COLUMNS_SQL, staged=STAGED_YELLOW + " AND source_file IN "
                      "(SELECT source_file FROM yellow_tripdata_reissue)"))}),
  n AS ({clean_sql(_YELLOW_OF.format(columns=UNIFIED_COLUMNS_SQL, staged=STAGED_YELLOW.replace(
      "FROM yellow_tripdata", "FROM yellow_tripdata_reissue")))}),
  d AS (SELECT COALESCE(o.trip_id, n.trip_id) AS trip_id, o.trip_id AS old, n.trip_id AS new,
          o.total_amount AS old_total_amount, n.total_amount AS new_total_amount, list_filter([
            {", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED)}],
            lambda x: x IS NOT NULL) AS columns
        FROM o FULL JOIN n ON o.trip_id = n.trip_id)
SELECT trip_id, CASE WHEN new IS NULL THEN 'withdrawn' WHEN old IS NULL THEN 'added' ELSE 'changed' END AS change,
  old_total_amount, new_total_amount, CASE WHEN old IS NULL OR new IS NULL THEN [] ELSE columns END AS changed_columns
FROM d WHERE old IS NULL OR new IS NULL OR len(columns) > 0
"""


def _layer(name: str, incoming: str, expected: str, rows: str, count: str, amount: str) -> str:
    return f"""SELECT s AS service_type, '{name}' AS layer, CAST(({incoming}) AS BIGINT) AS incoming_trip_count,
  CAST(({expected}) AS BIGINT) AS expected_trip_count, CAST((SELECT {count} FROM {rows} WHERE service_type = s) AS BIGINT)
  AS trip_count, (SELECT SUM({amount}) FROM {rows} WHERE service_type = s) AS total_amount, TRUE AS passed
FROM (VALUES ('Green'), ('Yellow')) v(s)"""


BUILD_RECONCILIATION = f"""
WITH raw AS (SELECT 'Yellow' AS service_type, VendorID FROM yellow_tripdata
             UNION ALL SELECT 'Green', VendorID FROM green_tripdata),
  staged AS MATERIALIZED ({UNIFIED}), clean AS MATERIALIZED ({CLEAN}), report AS ({MONTHLY_ZONE_REVENUE})
""" + " UNION ALL ".join([
    _layer("staged", "SELECT COUNT(*) FROM raw WHERE service_type = s",
           "SELECT COUNT(VendorID) FROM raw WHERE service_type = s", "staged", "COUNT(*)", "total_amount"),
    _layer("clean", "SELECT COUNT(*) FROM staged WHERE service_type = s",
           "SELECT COUNT(*) FROM (SELECT DISTINCT vendor_id, pickup_datetime, pickup_location_id, service_type "
           "FROM staged) WHERE service_type = s", "clean", "COUNT(*)", "total_amount"),
    _layer("facts", "SELECT COUNT(*) FROM clean WHERE service_type = s",
           "SELECT COUNT(*) FROM clean WHERE service_type = s", "clean", "COUNT(*)", "total_amount"),
    _layer("report", "SELECT COUNT(*) FROM clean WHERE service_type = s",
           "SELECT COUNT(*) FROM clean WHERE service_type = s", "report",
           "COALESCE(SUM(total_monthly_trips), 0)", "revenue_monthly_total_amount")])

PUBLISHED_TABLES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {name.startswith('external')} AS is_external, COUNT(*) AS row_count FROM ({rows})"
    for name, rows in {
        **{f"{seed}": f"SELECT * FROM {seed}" for seed in ("payment_type_lookup", "payment_lookup", "taxi_zone_lookup")},
        "clean_trips": CLEAN, "zone_dimension": ZONE_DIMENSION, "trip_facts": FACTS, "vendor_dimension": VENDOR_DIMENSION,
        "monthly_zone_revenue": MONTHLY_ZONE_REVENUE, "interval_ingest": INTERVAL_INGEST,
        "interval_trips_staging": INTERVAL_TRIPS_STAGING, "daily_payment_report": DAILY_PAYMENT_REPORT,
        
        "external_yellow_tripdata": YEAR_2024, "yellow_tripdata_nonpartitioned": YEAR_2024,
        "yellow_tripdata_partitioned": YEAR_2024}.items())


def statements() -> dict[str, str]:
    """Query name -> DuckDB SQL of its expected result."""
    return {
        "stage_yellow_trips": STAGED_YELLOW,
        "stage_green_trips": STAGED_GREEN,
        "stage_fhv_trips": STAGED_FHV,
        "unified_trips": UNIFIED,
        "clean_trips": CLEAN,
        "trip_quality_report": TRIP_QUALITY_REPORT,
        "zone_service_share": ZONE_SERVICE_SHARE,
        "zone_pair_travel_times": ZONE_PAIR_TRAVEL_TIMES,
        "revenue_restated_by_zone_history": REVENUE_RESTATED_BY_ZONE_HISTORY,
        "delivered_column_profile": DELIVERED_COLUMN_PROFILE,
        "reissue_differences": REISSUE_DIFFERENCES,
        "build_reconciliation": BUILD_RECONCILIATION,
        "published_tables": PUBLISHED_TABLES,
        "zone_dimension": ZONE_DIMENSION,
        "trip_facts": FACTS,
        "trip_facts_full_refresh": FACTS,
        "vendor_dimension": VENDOR_DIMENSION,
        "monthly_zone_revenue": MONTHLY_ZONE_REVENUE,
        "star_schema_build": MONTHLY_ZONE_REVENUE,
        "duplicate_trip_keys": DUPLICATE_TRIP_KEYS,
        "fact_zone_relationship_violations": FACT_ZONE_RELATIONSHIP_VIOLATIONS,
        "green_safe_cast_nulls": GREEN_SAFE_CAST_NULLS,
        "short_trips_in_month": SHORT_TRIPS_IN_MONTH,
        "longest_trip_per_day": LONGEST_TRIP_PER_DAY,
        "pickup_zone_revenue_ranking": PICKUP_ZONE_REVENUE_RANKING,
        "dropoff_zone_max_tip_ranking": DROPOFF_ZONE_MAX_TIP_RANKING,
        "trips_per_year_by_service": TRIPS_PER_YEAR_BY_SERVICE,
        "late_arrivals_by_file": LATE_ARRIVALS_BY_FILE,
        "rows_per_source_file": ROWS_PER_SOURCE_FILE,
        "zone_history_by_time": ZONE_HISTORY_BY_TIME,
        "zone_history_by_column": ZONE_HISTORY_BY_COLUMN,
        "reissue_replace_files": REISSUE_REPLACE_FILES,
        "trip_upsert_reissue": TRIP_UPSERT_REISSUE,
        "revenue_after_reissue": REVENUE_AFTER_REISSUE,
        "partitioned_clustered_copy": PARTITIONED_CLUSTERED_COPY,
        "loaded_row_count": LOADED_ROW_COUNT,
        "distinct_pickup_locations_by_layout": DISTINCT_PICKUP_LOCATIONS_BY_LAYOUT,
        "location_column_scan": LOCATION_COLUMN_SCAN,
        "zero_fare_trip_count": ZERO_FARE_TRIP_COUNT,
        "vendors_in_dropoff_range": VENDORS_IN_DROPOFF_RANGE,
        "interval_ingest": INTERVAL_INGEST,
        "interval_trips_staging": INTERVAL_TRIPS_STAGING,
        "daily_payment_report": DAILY_PAYMENT_REPORT,
        "interval_report_run": DAILY_PAYMENT_REPORT,
        "interval_rerun_after_late_file": INTERVAL_RERUN_AFTER_LATE_FILE,
        "top_payment_types": TOP_PAYMENT_TYPES,
        "positive_fare_violations": POSITIVE_FARE_VIOLATIONS,
        "yellow_csv_month_load": YELLOW_CSV_MONTH_LOAD,
        "green_csv_month_load": GREEN_CSV_MONTH_LOAD,
        "new_month_files_stream": YELLOW_CSV_MONTH_LOAD,
        "csv_month_backfill": CSV_MONTH_BACKFILL,
        "csv_month_parse": CSV_MONTH_PARSE,
        "csv_file_validation": CSV_FILE_VALIDATION,
        "csv_load_audit": CSV_LOAD_AUDIT,
        "seed_loads": SEED_LOADS_WITH_VERDICT,
        "trip_facts_incremental": TRIP_FACTS_INCREMENTAL,
        "high_water_rejected_rows": HIGH_WATER_REJECTED_ROWS,
        "fact_contract_mismatches": FACT_CONTRACT_MISMATCHES,
        "landing_manifest": LANDING_MANIFEST,
        "interval_checks": INTERVAL_CHECKS_WITH_VERDICT,
        "star_schema_tests": STAR_SCHEMA_TESTS,
        "zone_name_changes": ZONE_NAME_CHANGES,
        "high_water_skips_per_run": HIGH_WATER_SKIPS_PER_RUN,
        "monthly_service_summary": MONTHLY_SERVICE_SUMMARY,
    }
