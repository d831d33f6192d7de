"""SQL stating the expected results of the country queries, written for DuckDB over a table
registered as the view ``countries``."""

# One flat row per country.
COUNTRIES_FLATTEN_SQL = """
SELECT cca3, name.common AS common_name, name.official AS official_name, capital[1] AS capital,
       CAST(coalesce(len(capital), 0) AS INTEGER) AS capital_count, region, subregion,
       CAST(trunc(area) AS BIGINT) AS area_km2
FROM countries
"""

# The ten largest African countries.
LARGEST_AFRICAN_COUNTRIES_SQL = """
WITH c AS (SELECT name.official AS name, capital[1] AS capital, CAST(trunc(area) AS BIGINT) AS area
           FROM countries WHERE region = 'Africa'),
r AS (SELECT CAST(row_number() OVER (ORDER BY area DESC NULLS LAST, name ASC NULLS LAST) AS INTEGER) AS rank,
             name, capital, area FROM c)
SELECT * FROM r WHERE rank <= 10
"""

# The three largest countries per region.
TOP_COUNTRIES_PER_REGION_SQL = """
WITH c AS (SELECT region, name.official AS name, capital[1] AS capital, CAST(trunc(area) AS BIGINT) AS area
           FROM countries),
r AS (SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY area DESC NULLS LAST,
                                                name ASC NULLS LAST) AS INTEGER) AS rank,
             name, capital, area FROM c)
SELECT * FROM r WHERE rank <= 3
"""

# Country counts and known-area totals per region.
COUNTRIES_REGION_SUMMARY_SQL = """
SELECT region, CAST(count(*) AS BIGINT) AS countries,
       CAST(count(*) FILTER (WHERE area > 0) AS BIGINT) AS known_area,
       sum(area) FILTER (WHERE area > 0) AS total_area,
       max(area) FILTER (WHERE area > 0) AS largest_area
FROM countries GROUP BY region
"""

# Countries without a capital.
COUNTRIES_MISSING_CAPITAL_SQL = """
SELECT cca3, name.common AS common_name, region,
       CASE WHEN capital IS NULL THEN 'null' ELSE 'empty' END AS reason
FROM countries WHERE capital IS NULL OR len(capital) = 0
"""
