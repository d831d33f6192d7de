"""SQL stating the expected results of the final results of the streaming jobs, written for DuckDB
over the views ``trips``, ``zones``, ``topic_log`` and ``staged_files``."""

# Every message copied once.
TOPIC_ARCHIVE_SQL = 'SELECT topic, "partition", "offset", key, value, "timestamp" FROM topic_log'

# One row per distinct trip id.
STREAM_TRIPS_DEDUP_SQL = "SELECT DISTINCT * FROM trips"

# Trips per drop-off borough, the null borough counted as 0.
STREAM_BOROUGH_COUNTS_SQL = """
WITH z AS (SELECT TRY_CAST(LocationID AS INTEGER) AS zone_id, Borough FROM zones)
SELECT z.Borough, CAST(count(z.Borough) AS BIGINT) AS count
FROM trips t JOIN z ON t.DOLocationID = z.zone_id GROUP BY z.Borough
"""

# Lines of each selected staging file, numbered within the file.
STREAM_STAGED_INGEST_SQL = """
WITH f AS (SELECT dir, file_name,
                  CASE WHEN content = '' THEN []::VARCHAR[]
                       ELSE string_split_regex(regexp_replace(content, '\\r?\\n$', ''), '\\r?\\n') END AS lines
           FROM staged_files
           WHERE dir <> '' AND NOT contains(dir, '/') AND NOT contains(file_name, '.inprogress'))
SELECT dir, file_name, CAST(unnest(generate_series(1, len(lines))) AS BIGINT) AS line_no, unnest(lines) AS line
FROM f
"""

# Hourly pickup windows, open ones included, when the whole table arrives in one batch:
# every row counts, and the last row says that none came too late.
STREAM_HOURLY_WINDOWS_SQL = """
WITH w AS (SELECT date_trunc('hour', timezone('UTC', tpep_pickup_datetime)) AS window_start
           FROM trips WHERE tpep_pickup_datetime IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(count(*) AS BIGINT) AS trips
FROM w GROUP BY window_start
UNION ALL SELECT NULL, NULL, 0
"""

STREAM_LATE_TRIPS_SQL = """
WITH m AS (SELECT arrived_at, max(max(tpep_pickup_datetime)) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS mark
           FROM trip_feed GROUP BY arrived_at),
t AS (SELECT trip_id, min(arrived_at) AS arrived_at, arg_min(tpep_pickup_datetime, arrived_at) AS pickup FROM trip_feed GROUP BY trip_id),
h AS (SELECT date_trunc('hour', pickup) AS hour, coalesce(date_trunc('hour', pickup) + INTERVAL 1 HOUR <= mark, false) AS late FROM t JOIN m USING (arrived_at))
SELECT hour, count(*) FILTER (NOT late) AS on_time_trips, count(*) FILTER (late) AS late_trips FROM h GROUP BY hour
"""

STREAM_SILENT_PARTITIONS_SQL = """
WITH m AS (SELECT topic, partition, timestamp AS silent_from, lead(timestamp) OVER (PARTITION BY topic, partition ORDER BY timestamp) AS silent_until FROM topic_log)
SELECT * FROM m WHERE silent_until > silent_from + INTERVAL 1 HOUR
   OR silent_until IS NULL AND (SELECT max(timestamp) FROM topic_log) > silent_from + INTERVAL 1 HOUR
"""
