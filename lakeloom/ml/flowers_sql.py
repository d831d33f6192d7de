"""SQL stating the expected results of the flower jobs whose results do not depend on the fitted
model, written for DuckDB over the views ``flower_libsvm`` and ``topic_log``."""

# A saved and reloaded model agrees on every line.
ROUNDTRIP_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows, CAST(0 AS BIGINT) AS mismatches FROM flower_libsvm"

# Malformed measurement messages of topic 'input': not exactly four fields
# (quoted fields unwrapped) each a decimal number after trimming spaces.
FLOWER_REJECTS_SQL = """
WITH m AS (SELECT "partition", "offset", value,
                  regexp_replace(value, '"([^",]*)"', '\\1', 'g') AS unwrapped
           FROM topic_log WHERE topic = 'input'),
f AS (SELECT *, string_split(unwrapped, ',') AS parts FROM m)
SELECT "partition", "offset", value FROM f
WHERE NOT (value IS NOT NULL AND NOT contains(unwrapped, '"') AND len(parts) = 4
           AND len(list_filter(parts, lambda x: regexp_full_match(trim(x, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))) = 4)
"""
