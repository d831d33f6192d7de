"""SQL stating the expected results of topic inspection and book-message decoding, written for
DuckDB over the record table registered as the view ``topic_log``."""

# The five newest messages of each partition of topic 'books'.
BOOKS_TOPIC_TAIL_SQL = """
WITH r AS (SELECT topic, "partition", "offset", value,
                  CAST(row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC) AS INTEGER) AS position
           FROM topic_log WHERE topic = 'books')
SELECT topic, "partition", "offset", value, position,
       topic || '-' || CAST("partition" AS VARCHAR) AS heading,
       'offset: ' || CAST("offset" AS VARCHAR) || ' | msg: ' || value AS line
FROM r WHERE position <= 5
"""

# The newest offset of each topic partition.
TOPIC_LAST_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") AS last_offset FROM topic_log GROUP BY 1, 2
"""

# Messages just before the newest offset of each 'books' partition.
WINDOW_BEFORE_NEWEST_SQL = """
WITH b AS (SELECT * FROM topic_log WHERE topic = 'books'),
l AS (SELECT topic, "partition", max("offset") AS last FROM b GROUP BY 1, 2)
SELECT b.topic, b."partition", b."offset", b.value
FROM b JOIN l USING (topic, "partition")
WHERE b."offset" >= l.last - 5 AND b."offset" < l.last
"""

# Counts, offset range, gaps and time range per topic partition.
TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_log GROUP BY 1, 2
"""

# Book fields decoded from the JSON messages of topic 'books'.
BOOKS_DECODE_MESSAGES_SQL = """
WITH b AS (SELECT "partition", "offset", value,
                  CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
           FROM topic_log WHERE topic = 'books')
SELECT "partition", "offset",
       CASE WHEN is_object THEN json_extract_string(value, '$.name') END AS name,
       CASE WHEN is_object THEN json_extract_string(value, '$.author') END AS author,
       CASE WHEN is_object THEN json_extract_string(value, '$.userRating') END AS user_rating,
       CASE WHEN is_object THEN json_extract_string(value, '$.reviews') END AS reviews,
       CASE WHEN is_object THEN json_extract_string(value, '$.price') END AS price,
       CASE WHEN is_object THEN json_extract_string(value, '$.year') END AS year,
       CASE WHEN is_object THEN json_extract_string(value, '$.genre') END AS genre
FROM b
"""

# Messages from each group's committed offset on.
TOPIC_CONSUMER_LAG_SQL = """
SELECT "group", topic, partition, committed_offset, CASE WHEN committed_offset IS NOT NULL THEN
       (SELECT count(*) FROM topic_log l WHERE l.topic = c.topic AND l.partition = c.partition
        AND l."offset" >= c.committed_offset) END AS lag
FROM consumer_offsets c
"""
