"""SQL stating the expected results of the user-table jobs, written for DuckDB over the view
``users``."""

# Smallest and largest user id.
USERS_KEY_BOUNDS_SQL = "SELECT min(user_id) AS min_id, max(user_id) AS max_id FROM users"

# Key-range slices of 2**36 keys and the rows in each.
USERS_SLICE_PLAN_SQL = """
WITH b AS (SELECT min(user_id) AS lo, max(user_id) AS hi FROM users),
s AS (SELECT i AS slice, lo + i * 68719476736 AS lower, least(lo + i * 68719476736 + 68719476735, hi) AS upper
      FROM b, range(0, CAST(ceil((hi - lo + 1) / 68719476736) AS BIGINT)) r(i) WHERE lo IS NOT NULL)
SELECT CAST(slice AS BIGINT) AS slice, CAST(lower AS BIGINT) AS lower, CAST(upper AS BIGINT) AS upper,
       CAST((SELECT count(*) FROM users u WHERE u.user_id BETWEEN s.lower AND s.upper) AS BIGINT) AS rows
FROM s
"""

# Every user row exactly once.
ALL_USERS_SQL = "SELECT user_id, login, email, country_code, status, created_at FROM users"

# Users per country code and status.
USERS_BY_COUNTRY_STATUS_SQL = """
SELECT country_code, status, CAST(count(*) AS BIGINT) AS users FROM users GROUP BY 1, 2
"""
