"""SQL stating the expected results of the flight reports, written for DuckDB over tables
registered as views named ``flights`` and ``airports``."""

_ORIGIN = "FROM flights f JOIN airports ap ON f.OriginAirportID = ap.airport_id"

# Largest departure delay per origin airport name, ranked.
MAX_DEPDELAY_SQL = f"""
SELECT ap.name AS airport_name, max(f.DepDelay) AS max_depdelay,
       CAST(row_number() OVER (ORDER BY max(f.DepDelay) DESC NULLS LAST, ap.name) AS INTEGER) AS rank
{_ORIGIN} GROUP BY ap.name
"""

# The single airport name with the largest departure delay.
WORST_DELAY_AIRPORT_SQL = f"""
SELECT ap.name AS airport_name, max(f.DepDelay) AS max_depdelay
{_ORIGIN} GROUP BY ap.name ORDER BY max_depdelay DESC NULLS LAST, airport_name LIMIT 1
"""

# Flights with an id per origin airport name.
POPULAR_AIRPORTS_SQL = f"""
SELECT ap.name AS airport_name, CAST(count(f.FlightId) AS BIGINT) AS num_pickups,
       CAST(row_number() OVER (ORDER BY count(f.FlightId) DESC, ap.name) AS INTEGER) AS rank
{_ORIGIN} GROUP BY ap.name
"""

# Departures from 'Port Calder' per day of week.
POPULAR_DAYS_FROM_SQL = f"""
SELECT f.DayOfWeek AS dayofweek, CAST(count(f.FlightId) AS BIGINT) AS cnt_at_day,
       CAST(row_number() OVER (ORDER BY count(f.FlightId) DESC, f.DayOfWeek) AS INTEGER) AS rank
{_ORIGIN} WHERE ap.city = 'Port Calder' GROUP BY f.DayOfWeek
"""

# Mean delays per origin airport name in the original view's order.
AVG_DELAY_SQL = f"""
SELECT ap.name AS airport_name, avg(f.DepDelay) AS avg_depdelay, avg(f.ArrDelay) AS avg_arrdelay,
       CAST(row_number() OVER (ORDER BY avg(f.DepDelay) ASC NULLS FIRST, avg(f.ArrDelay) DESC NULLS LAST,
                               ap.name) AS INTEGER) AS rank
{_ORIGIN} GROUP BY ap.name
"""

# Mean delays per origin airport name, largest departure delay first.
AVG_DELAY_WORST_FIRST_SQL = AVG_DELAY_SQL.replace("ASC NULLS FIRST", "DESC NULLS LAST")

# Flights with an id starting and ending in one state.
INTRA_STATE_FLIGHTS_SQL = """
SELECT o.state AS state, CAST(count(f.FlightId) AS BIGINT) AS flights_cnt,
       CAST(row_number() OVER (ORDER BY count(f.FlightId) DESC, o.state) AS INTEGER) AS rank
FROM flights f JOIN airports o ON f.OriginAirportID = o.airport_id
               JOIN airports d ON f.DestAirportID = d.airport_id
WHERE o.state = d.state GROUP BY o.state
"""

# Flights and mean arrival delay per matched airport pair.
FLIGHT_ROUTES_SQL = """
SELECT f.OriginAirportID AS origin_airport_id, f.DestAirportID AS dest_airport_id,
       o.name AS origin_name, d.name AS dest_name, CAST(count(*) AS BIGINT) AS flights,
       avg(f.ArrDelay) AS mean_arrdelay
FROM flights f JOIN airports o ON f.OriginAirportID = o.airport_id
               JOIN airports d ON f.DestAirportID = d.airport_id
GROUP BY 1, 2, 3, 4
"""

# Departure delay statistics per normalised carrier code.
CARRIER_DELAY_STATS_SQL = """
SELECT upper(trim(Carrier)) AS carrier, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE DepDelay IS NULL) AS BIGINT) AS cancelled,
       avg(DepDelay) AS avg_depdelay, max(DepDelay) AS max_depdelay
FROM flights GROUP BY 1
"""

# Departures and active airports per origin state.
STATE_DEPARTURES_SQL = f"""
SELECT ap.state AS state, CAST(count(f.FlightId) AS BIGINT) AS departures,
       CAST(count(DISTINCT ap.airport_id) AS BIGINT) AS airports,
       CAST(row_number() OVER (ORDER BY count(f.FlightId) DESC, ap.state) AS INTEGER) AS rank
{_ORIGIN} GROUP BY ap.state
"""

# Busiest day of week per matched origin airport.
BUSIEST_WEEKDAY_SQL = f"""
WITH c AS (SELECT ap.airport_id, ap.name AS airport_name, f.DayOfWeek AS dayofweek,
                  CAST(count(f.FlightId) AS BIGINT) AS departures
           {_ORIGIN} GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY airport_id ORDER BY departures DESC, dayofweek) AS rn FROM c)
SELECT airport_id, airport_name, dayofweek, departures FROM r WHERE rn = 1
"""

# Flight rows with exact repeats removed.
FLIGHTS_DEDUP_SQL = "SELECT DISTINCT * FROM flights"

# Flight rows the airport reports cannot count, with the first failing reason.
FLIGHTS_QUARANTINE_SQL = """
WITH t AS (
  SELECT f.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM airports a WHERE a.airport_id = f.OriginAirportID) THEN 'unknown_origin'
              WHEN NOT EXISTS (SELECT 1 FROM airports a WHERE a.airport_id = f.DestAirportID) THEN 'unknown_destination'
              WHEN f.FlightId IS NULL THEN 'missing_flight_id' END AS reason
  FROM flights f)
SELECT * FROM t WHERE reason IS NOT NULL
"""

# Flights and mean arrival delay per normalised carrier and id pair.
CARRIER_ROUTE_DELAYS_SQL = """
SELECT upper(trim(Carrier)) AS carrier, OriginAirportID AS origin_airport_id, DestAirportID AS dest_airport_id,
       CAST(count(*) AS BIGINT) AS flights, avg(ArrDelay) AS mean_arrdelay
FROM flights GROUP BY 1, 2, 3
"""
