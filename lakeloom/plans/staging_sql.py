"""SQL stating the expected results of the staging-directory jobs, written for DuckDB over the file
listing registered as the view ``staged_files``."""

_LINES = """CASE WHEN content = '' THEN []::VARCHAR[]
                 ELSE string_split_regex(regexp_replace(content, '\\r?\\n$', ''), '\\r?\\n') END"""

# Selected files with their line and byte counts.
STAGED_FILE_SELECTION_SQL = f"""
SELECT dir, file_name, CAST(len({_LINES}) AS BIGINT) AS lines, CAST(octet_length(encode(content)) AS BIGINT) AS bytes
FROM staged_files
WHERE dir <> '' AND NOT contains(dir, '/') AND NOT contains(file_name, '.inprogress')
"""

# Per first-level directory: all, unfinished and selected files, selected lines.
STAGED_INVENTORY_SQL = f"""
SELECT dir, CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE contains(file_name, '.inprogress')) AS BIGINT) AS in_progress,
       CAST(count(*) FILTER (WHERE NOT contains(file_name, '.inprogress')) AS BIGINT) AS selected,
       CAST(coalesce(sum(len({_LINES})) FILTER (WHERE NOT contains(file_name, '.inprogress')), 0) AS BIGINT)
         AS selected_lines
FROM staged_files WHERE dir <> '' AND NOT contains(dir, '/') GROUP BY dir
"""

# Lines of each directory's selected files, merged in file-name order.
STAGING_COMPACTION_SQL = f"""
WITH f AS (SELECT dir, file_name, {_LINES} AS lines FROM staged_files
           WHERE dir <> '' AND NOT contains(dir, '/') AND NOT contains(file_name, '.inprogress')),
s AS (SELECT dir, file_name, lines,
             coalesce(sum(len(lines)) OVER (PARTITION BY dir ORDER BY file_name
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
      FROM f),
l AS (SELECT dir, start, unnest(lines) AS line, unnest(generate_series(1, len(lines))) AS pos FROM s)
SELECT dir, CAST(start + pos AS BIGINT) AS line_no, line FROM l
"""
