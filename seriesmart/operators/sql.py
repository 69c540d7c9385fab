"""DuckDB reference queries over a snapshot's tables. Tests compare this package's results against them.

The first constants are common table expressions (CTEs), which the other packages' SQL also reuses.
"""

RUN_TIME = "TIMESTAMPTZ '2024-05-01 00:00:00+00'"

CODES_CTE = """
records AS (
    SELECT prefix, 'area' AS list_name, area_code AS code, area_text AS label,
           area_type_code, state, state_id, area_fips_id
    FROM area_codes
    UNION ALL
    SELECT prefix, list_name, code, code_text, NULL, NULL, NULL, NULL
    FROM code_lists WHERE list_name IN ('seasonal', 'measure', 'sector')),
codes AS (
    SELECT * FROM records WHERE code IS NOT NULL AND prefix IN (SELECT prefix FROM datasets)
    UNION ALL
    SELECT DISTINCT prefix, 'sector', '', NULL, NULL, NULL, NULL, NULL FROM datasets
    WHERE prefix IS NOT NULL
      AND prefix NOT IN (SELECT prefix FROM records WHERE list_name = 'sector' AND code IS NOT NULL)),
stored_codes AS (
    SELECT * REPLACE (if(list_name = 'sector' AND code = '', 'none', code) AS code,
                      if(list_name = 'sector' AND code = '', 'default no sector', label) AS label)
    FROM codes)
"""

LISTED_SERIES_CTE = f"""{CODES_CTE},
members AS (SELECT prefix, list_name, code, min(label) AS label FROM codes GROUP BY ALL),
combinations AS (
    SELECT prefix || s.code || a.code || z.code || m.code AS series_code, prefix,
           s.code AS seasonal_code, m.code AS measure_code, z.code AS sector_code, a.code AS area_code,
           s.label AS seasonal_desc, m.label AS measure_text, z.label AS sector_text
    FROM members s JOIN members m USING (prefix) JOIN members z USING (prefix) JOIN members a USING (prefix)
    WHERE s.list_name = 'seasonal' AND m.list_name = 'measure'
      AND z.list_name = 'sector' AND a.list_name = 'area'),
listed AS (
    SELECT *, row_number() OVER (ORDER BY prefix, seasonal_code, measure_code, sector_code, area_code) AS place
    FROM (SELECT DISTINCT ON (series_code) * FROM combinations
          ORDER BY prefix, seasonal_code, measure_code, sector_code, area_code)),
described AS (
    SELECT place, series_code, prefix, prefix_long, prefix_desc, seasonal_code, seasonal_desc, area_code,
           if(sector_code = '', 'none', sector_code) AS sector_code,
           if(sector_code = '', 'default no sector', sector_text) AS sector_text, measure_code, measure_text
    FROM listed JOIN (SELECT prefix, min(prefix_long) AS prefix_long, min(prefix_desc) AS prefix_desc
                      FROM datasets GROUP BY prefix) USING (prefix)),
batched AS (
    SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY place) AS ordinal, (ordinal - 1) // 50 AS batch_id
    FROM listed),
unseen AS (SELECT * FROM listed ANTI JOIN stored_series USING (series_code))
"""

STAGED_CTE = """
staged AS (
    SELECT * REPLACE (if(isnan(data), NULL, data) AS data) FROM observations
    WHERE series IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series, date ORDER BY run_id DESC, obs_id DESC) = 1)
"""

CURRENT_FACTS_CTE = """
kept AS (
    SELECT * REPLACE (if(isnan(data), NULL, data) AS data) FROM stored_facts
    WHERE series IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series, date ORDER BY fact_id DESC) = 1)
"""

MERGED_CTE = f"""{STAGED_CTE}, {CURRENT_FACTS_CTE},
merged AS (
    SELECT series, date, coalesce(k.prefix, s.prefix) AS prefix, if(obs_id IS NULL, k.data, s.data) AS data,
           k.data AS old_data, fact_id, run_id, obs_id,
           series_id, area_id, sector_id, measure_id, date_id, k.retrieval_date
    FROM kept k FULL JOIN staged s USING (series, date))
"""

LOOKUPS_CTE = """
first_series AS (SELECT DISTINCT ON (series_code) * FROM stored_series ORDER BY series_id),
first_areas AS (SELECT DISTINCT ON (prefix, area_code) * FROM stored_areas ORDER BY area_id),
first_dates AS (SELECT date_full, min(date_id) AS date_id FROM stored_dates GROUP BY ALL),
series_keys AS (
    SELECT series_id,
           (SELECT min(area_id) FROM stored_areas d
            WHERE d.prefix = s.prefix AND d.area_code = s.area_code) AS area_id,
           (SELECT min(sector_id) FROM stored_sectors d
            WHERE d.prefix = s.prefix AND d.sector_code = s.sector_code) AS sector_id,
           (SELECT min(measure_id) FROM stored_measures d
            WHERE d.prefix = s.prefix AND d.measure_code = s.measure_code) AS measure_id
    FROM stored_series s),
code_keys AS (SELECT series_code, k.* FROM first_series JOIN series_keys k USING (series_id))
"""

VINTAGES_CTE = """
vintages AS (
    SELECT * REPLACE (if(isnan(data), NULL, data) AS data) FROM observations
    WHERE series IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series, date, run_id ORDER BY obs_id DESC) = 1)
"""

POINTS_CTE = f"""{CURRENT_FACTS_CTE},
points AS (
    SELECT series, date, year(date) * 12 + month(date) AS month_no, data
    FROM kept WHERE isfinite(data) AND day(date) = 1),
positive AS (SELECT * FROM points WHERE data > 0)
"""

CELLS_CTE = """
cells AS (
    SELECT s.prefix, seasonal_code, area_code, sector_code, measure_code, date, data
    FROM stored_facts JOIN stored_series s USING (series_id)
    WHERE s.prefix || seasonal_code || area_code || sector_code || measure_code IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.prefix, seasonal_code, area_code, sector_code, measure_code, date
                               ORDER BY fact_id DESC) = 1 AND isfinite(data))
"""

RESPONSES_CTE = r"""
logged AS (
    SELECT *, error IS NULL AND coalesce(json_type(parsed, '$.series') = 'ARRAY', false) AS is_good
    FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS parsed FROM responses)),
entries AS (
    SELECT response_id, unnest(parsed -> '$.series[*]') AS entry,
           generate_subscripts(parsed -> '$.series[*]', 1) AS entry_no
    FROM logged WHERE is_good),
raw_points AS (
    SELECT response_id, series, point ->> 'date' AS raw_date, point ->> 'value' AS raw_value,
           (row_number() OVER (PARTITION BY response_id ORDER BY entry_no, place) - 1)::INT AS point_no
    FROM (SELECT response_id, entry_no, entry ->> 'code' AS series, unnest(entry -> '$.points[*]') AS point,
                 generate_subscripts(entry -> '$.points[*]', 1) AS place
          FROM entries)),
typed_points AS (
    SELECT p.*, run_id, prefix, start_year, end_year, fetched_at AS retrieval_date,
           if(regexp_full_match(raw_date, '\d{4}-\d\d-\d\d'), try_cast(raw_date AS DATE), NULL) AS date,
           if(regexp_full_match(raw_value, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *'),
              try_cast(raw_value AS DOUBLE), NULL) AS data
    FROM raw_points p JOIN logged USING (response_id)),
usable_points AS (
    SELECT * FROM typed_points WHERE series IS NOT NULL AND year(date) BETWEEN start_year AND end_year),
requested AS (
    SELECT DISTINCT * FROM (SELECT * EXCLUDE (series, body, parsed), unnest(series) AS code FROM logged)
    WHERE code IS NOT NULL)
"""

WIDE_CELLS_CTE = """
wide_cells AS (
    SELECT frame_id, (line_no - 1)::INT AS line_no, (column_no - 1)::INT AS column_no, prefix, name AS series,
           line.date, nullif(line.cells[column_no], 'NaN'::DOUBLE) AS data
    FROM (SELECT *, unnest(series) AS name, generate_subscripts(series, 1) AS column_no
          FROM (SELECT frame_id, prefix, series, unnest(frame) AS line, generate_subscripts(frame, 1) AS line_no
                FROM wide_responses)))
"""

NEW_AREAS_CTE = """
new_areas AS (
    SELECT * FROM area_codes a WHERE area_code IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM stored_areas s
        WHERE s.prefix = a.prefix AND s.area_code = a.area_code AND s.area_text IS NOT DISTINCT FROM a.area_text))
"""

SELECT_DATASET = "SELECT * FROM observations WHERE prefix IN ('QW', 'VR')"

FILTER_YEAR_RANGE = "SELECT * FROM observations WHERE year(date) IN (2023, 2024)"

STAMP_AUDIT_TIME = f"SELECT * REPLACE ({RUN_TIME} AS retrieval_date) FROM observations"

UNION_BATCHES = f"""
WITH {RESPONSES_CTE}, {WIDE_CELLS_CTE}
SELECT prefix, series, date, if(isnan(data), NULL, data) AS data FROM observations
UNION ALL SELECT prefix, series, date, data FROM usable_points
UNION ALL SELECT prefix, series, date, data FROM wide_cells
"""

LAST_WRITE_WINS = f"WITH {STAGED_CTE} SELECT * FROM staged"

DISTINCT_DATES = (
    "SELECT DISTINCT date AS date_full FROM observations WHERE date IS NOT NULL"
)

DATE_PARTS = """
SELECT obs_id, date, year(date)::INT AS year, month(date)::INT AS month, monthname(date) AS month_name
FROM observations
"""

ENUMERATE_SERIES = f"""
WITH {LISTED_SERIES_CTE} SELECT prefix, seasonal_code, measure_code, sector_code, area_code FROM combinations
"""

COMPOSE_SERIES_CODE = f"""
WITH {LISTED_SERIES_CTE} SELECT prefix, seasonal_code, measure_code, sector_code, area_code, series_code FROM combinations
"""

DEFAULT_SECTOR = f"WITH {LISTED_SERIES_CTE} SELECT series_code, sector_code, sector_text FROM described"

DESCRIBE_SERIES = f"WITH {LISTED_SERIES_CTE} SELECT * EXCLUDE (place) FROM described"

ORDER_SERIES = (
    f"WITH {LISTED_SERIES_CTE} SELECT prefix, series_code, ordinal FROM batched"
)

BATCH_REQUESTS = f"""
WITH {LISTED_SERIES_CTE} SELECT prefix, batch_id, list(series_code ORDER BY place) AS series FROM batched GROUP BY ALL
"""

PLAN_REQUEST_BATCHES = (
    f"SELECT *, 1995 AS start_year, 2005 AS end_year FROM ({BATCH_REQUESTS})"
)

NEW_BY_KEY = f"""
WITH {LISTED_SERIES_CTE} SELECT series_code, prefix, seasonal_code, measure_code, sector_code, area_code FROM unseen
"""

ASSIGN_SURROGATE_KEYS = f"""
WITH {LISTED_SERIES_CTE}
SELECT (SELECT coalesce(max(series_id), 0) FROM stored_series) + row_number() OVER (ORDER BY place) AS series_id,
       series_code
FROM unseen
"""

NEW_BY_COMPOSITE_KEY = f"WITH {NEW_AREAS_CTE} SELECT * FROM new_areas"

LOAD_DIMENSION = f"""
WITH {NEW_AREAS_CTE},
fullest AS (
    SELECT DISTINCT ON (prefix, area_code, area_text) * FROM new_areas
    ORDER BY (area_type_code IS NULL)::INT + (state IS NULL)::INT + (state_id IS NULL)::INT
             + (area_fips_id IS NULL)::INT,
             area_type_code NULLS FIRST, state NULLS FIRST, state_id NULLS FIRST, area_fips_id NULLS FIRST)
SELECT * FROM stored_areas
UNION ALL BY NAME
SELECT *, (SELECT coalesce(max(area_id), 0) FROM stored_areas)
          + row_number() OVER (ORDER BY prefix, area_code, area_text NULLS LAST) AS area_id
FROM fullest
"""

RESOLVE_KEYS = f"""
WITH {LOOKUPS_CTE}
SELECT obs_id, series_id, area_id, sector_id, measure_id, date_id
FROM observations LEFT JOIN code_keys ON series = series_code LEFT JOIN first_dates ON date = date_full
"""

LOOKUP_KEY = f"SELECT obs_id, series_id, date_id FROM ({RESOLVE_KEYS})"

LOOKUP_KEY_VIA_SERIES = f"WITH {LOOKUPS_CTE} SELECT * FROM series_keys"

PREVIEW_REFRESH = f"""
WITH {MERGED_CTE}, sides AS (SELECT *, fact_id IS NOT NULL AND obs_id IS NOT NULL AS matched FROM merged)
SELECT prefix, year(date)::INT AS year,
       count(*) FILTER (fact_id IS NULL) AS n_new,
       count(*) FILTER (obs_id IS NULL) AS n_not_fetched,
       count(*) FILTER (matched AND data = old_data) AS n_unchanged,
       count(*) FILTER (matched AND data <> old_data) AS n_revised,
       count(*) FILTER (matched AND data IS NULL AND old_data IS NOT NULL) AS n_withdrawn,
       count(*) FILTER (matched AND data IS NOT NULL AND old_data IS NULL) AS n_filled,
       count(*) FILTER (matched AND data IS NULL AND old_data IS NULL) AS n_still_missing
FROM sides GROUP BY ALL
"""

DETECT_REVISIONS = f"""
WITH {MERGED_CTE} SELECT fact_id, series, date, old_data, data FROM merged WHERE old_data <> data
"""

ARCHIVE_REVISIONS = f"""
WITH {MERGED_CTE}
SELECT row_number() OVER (ORDER BY series, date) AS archive_id, series, date, old_data AS data,
       series_id, area_id, sector_id, measure_id, date_id, retrieval_date, {RUN_TIME} AS archivedate,
       'revised' AS change_type, 20240501000000 AS run_id
FROM merged m WHERE old_data <> m.data
"""

UPSERT_FACT = (
    f"WITH {MERGED_CTE} SELECT fact_id, prefix, series, date, data FROM merged"
)
