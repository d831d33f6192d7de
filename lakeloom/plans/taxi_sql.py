"""SQL stating the expected results of the taxi reports, written for DuckDB over tables registered
as views named ``trips`` and ``zones``. Tests run each statement and compare its
rows with the Spark job's result."""

_ZONES = "zones_by_id AS (SELECT TRY_CAST(LocationID AS INTEGER) AS zone_id, Borough, Zone FROM zones)"

# Trips per drop-off borough, null borough counted as 0, ranked.
DROPOFF_BOROUGH_COUNTS_SQL = f"""
WITH {_ZONES},
m AS (SELECT z.Borough FROM trips t JOIN zones_by_id z ON t.DOLocationID = z.zone_id)
SELECT Borough, CAST(count(Borough) AS BIGINT) AS count,
       CAST(row_number() OVER (ORDER BY count(Borough) DESC, Borough ASC NULLS LAST) AS INTEGER) AS rank
FROM m GROUP BY Borough
"""

# Trips per pickup borough.
PICKUP_BOROUGH_COUNTS_SQL = DROPOFF_BOROUGH_COUNTS_SQL.replace("t.DOLocationID", "t.PULocationID")

# Trips per (pickup borough, drop-off borough).
BOROUGH_PAIR_COUNTS_SQL = f"""
WITH {_ZONES}
SELECT pu.Borough AS pu_borough, dz.Borough AS do_borough, CAST(count(*) AS BIGINT) AS trips
FROM trips t JOIN zones_by_id pu ON t.PULocationID = pu.zone_id
             JOIN zones_by_id dz ON t.DOLocationID = dz.zone_id
GROUP BY 1, 2
"""

# Trips starting and ending in one borough.
INTRA_BOROUGH_TRIPS_SQL = f"""
WITH {_ZONES},
m AS (SELECT pu.Borough AS borough FROM trips t
      JOIN zones_by_id pu ON t.PULocationID = pu.zone_id
      JOIN zones_by_id dz ON t.DOLocationID = dz.zone_id
      WHERE pu.Borough = dz.Borough)
SELECT borough, CAST(count(*) AS BIGINT) AS trips,
       CAST(row_number() OVER (ORDER BY count(*) DESC, borough) AS INTEGER) AS rank
FROM m GROUP BY borough
"""

# The ten busiest drop-off zones.
BUSIEST_DROPOFF_ZONES_SQL = f"""
WITH {_ZONES},
c AS (SELECT z.zone_id AS location_id, z.Zone AS zone, z.Borough AS borough, CAST(count(*) AS BIGINT) AS trips
      FROM trips t JOIN zones_by_id z ON t.DOLocationID = z.zone_id GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY trips DESC, location_id) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""

_TIME = "strftime(timezone('UTC', tpep_pickup_datetime), '%H:%M:%S')"

# Trips per UTC pickup time of day, ranked, with the report line.
TIME_OF_DAY_COUNTS_SQL = f"""
WITH c AS (SELECT {_TIME} AS time, CAST(count(*) AS BIGINT) AS count
           FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT time, count, CAST(row_number() OVER (ORDER BY count DESC, time) AS INTEGER) AS rank,
       time || ' ' || CAST(count AS VARCHAR) AS line
FROM c
"""

# The twenty busiest pickup times of day.
TOP_TIMES_SQL = f"""
WITH c AS (SELECT {_TIME} AS time, CAST(count(*) AS BIGINT) AS count
           FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1),
r AS (SELECT time, count, CAST(row_number() OVER (ORDER BY count DESC, time) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20
"""

# The three busiest pickup times per drop-off borough.
BOROUGH_TOP_TIMES_SQL = f"""
WITH {_ZONES},
c AS (SELECT z.Borough AS borough, {_TIME} AS time, CAST(count(*) AS BIGINT) AS count
      FROM trips t JOIN zones_by_id z ON t.DOLocationID = z.zone_id
      WHERE z.Borough IS NOT NULL AND tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY borough ORDER BY count DESC, time) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""

# Trips per UTC pickup date and hour.
HOURLY_TRIP_COUNTS_SQL = """
SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS pickup_date,
       CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS trips
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

# Statistics of positive distances per drop-off borough, ranked.
DISTANCE_STATS_SQL = f"""
WITH {_ZONES},
m AS (SELECT z.Borough AS borough, t.trip_distance FROM trips t JOIN zones_by_id z ON t.DOLocationID = z.zone_id
      WHERE t.trip_distance > 0)
SELECT borough, CAST(count(borough) AS BIGINT) AS count, stddev_samp(trip_distance) AS std_distance,
       avg(trip_distance) AS mean_distance, max(trip_distance) AS max_distance, min(trip_distance) AS min_distance,
       CAST(row_number() OVER (ORDER BY count(borough) DESC, borough ASC NULLS LAST) AS INTEGER) AS rank
FROM m GROUP BY borough
"""

# One row per distinct trip id (copies are identical rows).
DISTINCT_TRIPS_SQL = "SELECT DISTINCT * FROM trips"

# Every trip with its pickup and drop-off zone and borough.
TRIPS_ENRICHED_SQL = f"""
WITH {_ZONES}
SELECT t.trip_id, t.tpep_pickup_datetime, t.trip_distance, pu.Zone AS pu_zone, pu.Borough AS pu_borough,
       dz.Zone AS do_zone, dz.Borough AS do_borough
FROM trips t LEFT JOIN zones_by_id pu ON t.PULocationID = pu.zone_id
             LEFT JOIN zones_by_id dz ON t.DOLocationID = dz.zone_id
"""

# Distinct trips that the borough and distance reports cannot use, with a reason.
TRIPS_QUARANTINE_SQL = f"""
WITH {_ZONES}, d AS (SELECT DISTINCT * FROM trips),
f AS (SELECT d.trip_id,
             CASE WHEN NOT EXISTS (SELECT 1 FROM zones_by_id z WHERE z.zone_id = d.DOLocationID) THEN 'no_zone'
                  WHEN d.trip_distance IS NULL OR d.trip_distance <= 0 THEN 'bad_distance' END AS reason
      FROM d)
SELECT trip_id, reason FROM f WHERE reason IS NOT NULL
"""

# Distinct trips per UTC pickup date.
TRIPS_PER_PICKUP_DATE_SQL = """
SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM trips) GROUP BY 1
"""

# Trips, mean fare and mean total per payment type over distinct trips.
PAYMENT_TYPE_SUMMARY_SQL = """
SELECT payment_type, CAST(count(*) AS BIGINT) AS trips, avg(fare_amount) AS mean_fare, avg(total_amount) AS mean_total
FROM (SELECT DISTINCT * FROM trips) GROUP BY payment_type
"""

# Distinct trips per vendor and UTC pickup hour.
VENDOR_HOURLY_LOAD_SQL = """
SELECT VendorID AS vendor_id, CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS trips
FROM (SELECT DISTINCT * FROM trips) WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

# Distinct trips per vendor with drop-offs before pickups and pickups outside the span.
TRIP_TIME_ANOMALIES_SQL = """
SELECT VendorID AS vendor_id, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS BIGINT) AS dropoff_before_pickup,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) < DATE '2026-01-01'
                              OR CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) > DATE '2026-03-31') AS BIGINT)
         AS outside_span
FROM (SELECT DISTINCT * FROM trips) GROUP BY 1
"""

# Trips per UTC pickup time of day.
TIME_COUNTS_SQL = f"""
SELECT {_TIME} AS time, CAST(count(*) AS BIGINT) AS count
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
"""

# The twenty busiest pickup times with their counts; the bounded-memory report
# counts exactly, so its estimates equal these counts.
APPROX_TOP_TIMES_SQL = f"""
WITH c AS (SELECT {_TIME} AS time, CAST(count(*) AS BIGINT) AS est_count
           FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1),
r AS (SELECT time, est_count, CAST(row_number() OVER (ORDER BY est_count DESC, time) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20
"""
