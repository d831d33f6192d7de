"""SQL stating the expected results of the staged-event jobs, written for DuckDB over the
views ``staged_files`` and ``resent_files``."""

_LINES = r"""
SELECT dir, file_name, unnest(regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n')) AS line
FROM {table} WHERE dir != '' AND NOT contains(dir, '/') AND NOT contains(file_name, '.inprogress') AND content != ''
"""

# Files that hold an event which another file holds too.
STAGED_REPEATED_EVENTS_SQL = f"""
WITH l AS ({_LINES.format(table="resent_files")}),
e AS (SELECT DISTINCT TRY_CAST(split_part(line, ',', 1) AS BIGINT) AS event_id, dir, file_name FROM l
      WHERE regexp_full_match(split_part(line, ',', 1), '[0-9]+'))
SELECT event_id, dir, file_name, files FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS files FROM e)
WHERE files > 1 AND event_id IS NOT NULL
"""
