"""DuckDB reference SQL over the snapshot tables. Tests compare its results with this package's queries."""

from seriesmart.operators.sql import (
    CODES_CTE,
    LISTED_SERIES_CTE,
    RESPONSES_CTE,
    RUN_TIME,
    STAGED_CTE,
    WIDE_CELLS_CTE,
)

READ_CODE_LISTS = f"WITH {CODES_CTE} SELECT * FROM stored_codes"

SCAN_REGISTRY = """
SELECT *, (SELECT count(DISTINCT area_code) FROM area_codes a WHERE a.prefix = d.prefix) AS n_areas
FROM datasets d
"""

SCAN_CODE_LIST = (
    "SELECT * FROM area_codes WHERE prefix IN (SELECT prefix FROM datasets)"
)

TAG_PREFIX = f"""
SELECT area_code, list(DISTINCT prefix ORDER BY prefix) AS prefixes
FROM ({SCAN_CODE_LIST}) WHERE area_code IS NOT NULL GROUP BY area_code
"""

SCAN_OPTIONAL_SECTORS = f"WITH {LISTED_SERIES_CTE} SELECT prefix, sector_code, count(*) AS n_series FROM listed GROUP BY ALL"

FETCH_SERIES = f"""
WITH {LISTED_SERIES_CTE}, {STAGED_CTE}
SELECT b.prefix, 2023 AS start_year, 2024 AS end_year, batch_id, ((ordinal - 1) % 50)::INT AS point_no,
       series, date, data
FROM batched b JOIN staged ON series = series_code WHERE year(date) IN (2023, 2024)
"""

DECODE_RESPONSES = f"WITH {RESPONSES_CTE} SELECT * FROM raw_points"

CONFORM_TYPES = f"WITH {RESPONSES_CTE} SELECT response_id, point_no, series, date, data FROM typed_points"

UNPIVOT_SERIES = f"WITH {WIDE_CELLS_CTE} SELECT * FROM wide_cells"

STAGE_OBSERVATIONS = f"""
SELECT row_number() OVER (ORDER BY prefix, batch_id, point_no, date) AS incubator_id, * EXCLUDE (point_no),
       {RUN_TIME} AS retrieval_date
FROM ({FETCH_SERIES})
"""

ENSURE_TABLES = """
SELECT 'dim_series' AS table_name, count(*) AS n_rows, max(series_id) AS last_id FROM stored_series
UNION ALL SELECT 'dim_area', count(*), max(area_id) FROM stored_areas
UNION ALL SELECT 'dim_sector', count(*), max(sector_id) FROM stored_sectors
UNION ALL SELECT 'dim_measure', count(*), max(measure_id) FROM stored_measures
UNION ALL SELECT 'dim_date', count(*), max(date_id) FROM stored_dates
UNION ALL SELECT 'fact', count(*), max(fact_id) FROM stored_facts
UNION ALL VALUES ('staging', 0, NULL), ('archive', 0, NULL)
"""

WRITE_JDBC = "SELECT * FROM stored_areas"
