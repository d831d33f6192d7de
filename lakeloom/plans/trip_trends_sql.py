"""SQL stating the expected results of the trip trends, written for DuckDB over the views
``trips`` and ``zones``."""

_ZONES = "z AS (SELECT TRY_CAST(LocationID AS INTEGER) AS id, Borough FROM zones), t AS (SELECT DISTINCT * FROM trips)"

# Mean fare and distance per pair of boroughs.
BOROUGH_PAIR_FARES_SQL = f"""
WITH {_ZONES}
SELECT p.Borough AS pu_borough, d.Borough AS do_borough, count(*) AS trips, avg(fare_amount) AS mean_fare,
       avg(trip_distance) AS mean_distance
FROM t JOIN z p ON PULocationID = p.id JOIN z d ON DOLocationID = d.id WHERE trip_distance > 0 GROUP BY 1, 2
"""

# Revenue per month and borough, per month, and in total.
MONTHLY_REVENUE_SQL = f"""
WITH {_ZONES},
m AS (SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, Borough AS pu_borough, total_amount
      FROM t LEFT JOIN z ON PULocationID = z.id)
SELECT 'borough' AS level, month, pu_borough, count(*) AS trips, sum(total_amount) AS revenue FROM m GROUP BY month, pu_borough
UNION ALL SELECT 'month', month, NULL, count(*), sum(total_amount) FROM m GROUP BY month
UNION ALL SELECT 'total', NULL, NULL, count(*), sum(total_amount) FROM m HAVING count(*) > 0
"""

# Trips per borough and date of the whole period, with a seven-day mean.
BOROUGH_DAILY_TREND_SQL = f"""
WITH {_ZONES},
k AS (SELECT Borough AS borough, CAST(tpep_pickup_datetime AS DATE) AS day FROM t JOIN z ON DOLocationID = z.id
      WHERE Borough IS NOT NULL),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM k),
d AS (SELECT b.borough, c.day, (SELECT count(*) FROM k WHERE k.borough = b.borough AND k.day = c.day) AS trips
      FROM (SELECT DISTINCT borough FROM k) b, c)
SELECT borough, day AS pickup_date, trips,
       avg(trips) OVER (PARTITION BY borough ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7d
FROM d
"""

# Every moment at which a trip to the borough starts or ends, with the trips then under way;
# moments that change nothing are left out.
BOROUGH_TRIPS_UNDER_WAY_SQL = """
WITH t AS (
  SELECT DISTINCT trip_id, Borough AS borough, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b
  FROM trips JOIN zones ON DOLocationID = TRY_CAST(LocationID AS INT)
  WHERE Borough IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime),
e AS (SELECT borough, a AS ts, 1 AS d FROM t UNION ALL SELECT borough, b, -1 FROM t),
c AS (SELECT borough, ts, sum(d) AS d FROM e GROUP BY ALL HAVING sum(d) != 0),
r AS (SELECT borough, ts AS from_ts, lead(ts) OVER w AS to_ts, (sum(d) OVER w)::BIGINT AS trips FROM c WINDOW w AS (PARTITION BY borough ORDER BY ts))
SELECT * FROM r WHERE trips > 0
"""
