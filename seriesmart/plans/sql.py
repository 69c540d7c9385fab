"""What this package's queries return, in DuckDB SQL over a snapshot's tables. The tests compare the two."""

from seriesmart.operators.sql import (
    CURRENT_FACTS_CTE,
    LISTED_SERIES_CTE,
    LOOKUPS_CTE,
    MERGED_CTE,
    RESPONSES_CTE,
    RUN_TIME,
    STAGED_CTE,
    VINTAGES_CTE,
    WIDE_CELLS_CTE,
)

BUILD_DIMENSIONS = f"WITH {LISTED_SERIES_CTE} SELECT place AS series_id, * EXCLUDE (place) FROM described"

UPDATE_DIMENSIONS = f"""
WITH {LISTED_SERIES_CTE},
known AS (
    SELECT 'area' AS dimension, area_id AS id, prefix, area_code AS code, area_text AS label FROM stored_areas
    UNION ALL SELECT 'sector', sector_id, prefix, sector_code, sector_text FROM stored_sectors
    UNION ALL SELECT 'measure', measure_id, prefix, measure_code, measure_text FROM stored_measures),
added AS (
    SELECT list_name AS dimension, prefix, code, label FROM stored_codes WHERE list_name <> 'seasonal'
    EXCEPT SELECT dimension, prefix, code, label FROM known)
SELECT dimension,
       (SELECT coalesce(max(id), 0) FROM known k WHERE k.dimension = a.dimension)
           + row_number() OVER (PARTITION BY dimension ORDER BY prefix, code, label NULLS LAST) AS member_id,
       prefix, code, label
FROM added a
UNION ALL
SELECT 'series', (SELECT coalesce(max(series_id), 0) FROM stored_series) + row_number() OVER (ORDER BY place),
       prefix, series_code, NULL
FROM unseen
"""

LOAD_DATE_DIMENSION = """
SELECT (SELECT coalesce(max(date_id), 0) FROM stored_dates) + row_number() OVER (ORDER BY date) AS date_id,
       date AS date_full, year(date)::INT AS year, month(date)::INT AS month, monthname(date) AS month_name
FROM (SELECT date FROM observations WHERE date IS NOT NULL EXCEPT SELECT date_full FROM stored_dates)
"""

EXTRACT_TO_STAGING = f"""
WITH {LISTED_SERIES_CTE}, {STAGED_CTE},
accepted AS (
    SELECT * FROM batched
    QUALIFY bool_and(regexp_full_match(series_code, '[A-Z0-9]*')) OVER (PARTITION BY prefix, batch_id))
SELECT row_number() OVER (ORDER BY place, date) AS incubator_id, a.prefix, batch_id, series, date, data,
       {RUN_TIME} AS retrieval_date
FROM accepted a JOIN staged ON series = series_code WHERE year(date) IN (2023, 2024)
"""

STAGE_RESPONSES = f"""
WITH {RESPONSES_CTE}
SELECT response_id, point_no, run_id, prefix, series, date, data, retrieval_date FROM usable_points
"""

QUARANTINE_FAILURES = rf"""
WITH {RESPONSES_CTE}
SELECT response_id, code AS series, run_id, prefix, batch_id, start_year, end_year,
       if(error IS NULL, 'bad_body', 'error') AS reason,
       regexp_replace(error, '([kK][eE][yY]=)[^&\s\v]+', '\1***', 'g') AS error
FROM requested WHERE NOT is_good
"""

REJECTED_POINTS = f"""
WITH {RESPONSES_CTE}
SELECT response_id, point_no, series, raw_date, raw_value,
       CASE WHEN series IS NULL THEN 'no_series'
            WHEN date IS NULL THEN 'bad_date'
            WHEN year(date) < start_year OR year(date) > end_year THEN 'out_of_range'
            WHEN data IS NULL AND trim(raw_value, ' ') NOT IN ('', '-', 'NaN') THEN 'bad_value' END AS reason
FROM typed_points WHERE reason IS NOT NULL
"""

UNPIVOT_WIDE_RESPONSES = f"""
WITH {WIDE_CELLS_CTE} SELECT * FROM wide_cells WHERE series IS NOT NULL AND date IS NOT NULL
"""

REFRESH_WAREHOUSE = f"""
WITH {MERGED_CTE}, {LOOKUPS_CTE},
all_dates AS (
    SELECT * FROM first_dates
    UNION ALL
    SELECT date, (SELECT coalesce(max(date_id), 0) FROM stored_dates) + row_number() OVER (ORDER BY date)
    FROM (SELECT date FROM staged EXCEPT SELECT date_full FROM stored_dates))
SELECT coalesce(fact_id, (SELECT coalesce(max(fact_id), 0) FROM stored_facts)
                         + row_number() OVER (PARTITION BY fact_id IS NULL ORDER BY series, date)) AS fact_id,
       prefix, series, date, data,
       coalesce(m.series_id, c.series_id) AS series_id, coalesce(m.area_id, k.area_id) AS area_id,
       coalesce(m.sector_id, k.sector_id) AS sector_id, coalesce(m.measure_id, k.measure_id) AS measure_id,
       coalesce(m.date_id, d.date_id) AS date_id, coalesce(retrieval_date, {RUN_TIME}) AS retrieval_date
FROM merged m
LEFT JOIN code_keys c ON series = series_code
LEFT JOIN series_keys k ON k.series_id = coalesce(m.series_id, c.series_id)
LEFT JOIN all_dates d ON date = date_full
"""

RESUME_REFRESH = f"""
WITH {MERGED_CTE}
SELECT 'fact' AS table_name, series, date, data FROM merged
UNION ALL SELECT 'archive', series, date, old_data FROM merged WHERE old_data <> data
"""

REPLAY_RUNS = f"""
WITH {CURRENT_FACTS_CTE}, {VINTAGES_CTE},
run_times AS (SELECT run_id, max(retrieval_date) AS run_time FROM observations GROUP BY run_id),
versions AS (
    SELECT series, date, data, run_id, run_time FROM vintages JOIN run_times USING (run_id)
    UNION ALL SELECT series, date, data, NULL, retrieval_date FROM kept),
steps AS (
    SELECT *, lag(data) OVER history AS old_data, first_value(run_time) OVER history AS inserted
    FROM versions WINDOW history AS (PARTITION BY series, date ORDER BY run_id NULLS FIRST))
SELECT row_number() OVER (ORDER BY run_id, series, date) AS archive_id, run_id, series, date, old_data AS data,
       inserted AS retrieval_date, run_time AS archivedate
FROM steps s WHERE old_data <> s.data
"""

LOAD_DATASET = f"""
WITH {LISTED_SERIES_CTE}, {STAGED_CTE}, {CURRENT_FACTS_CTE},
fetched AS (
    SELECT * FROM staged
    WHERE series IN (SELECT series_code FROM combinations WHERE prefix = 'QW')
      AND year(date) BETWEEN 2013 AND 2023)
SELECT series, date, if(obs_id IS NULL, k.data, f.data) AS data,
       CASE WHEN fact_id IS NULL THEN 'inserted' WHEN obs_id IS NULL THEN 'kept'
            WHEN k.data IS DISTINCT FROM f.data THEN 'updated' ELSE 'unchanged' END AS outcome,
       if(k.data <> f.data, k.data, NULL) AS archived_data
FROM kept k FULL JOIN fetched f USING (series, date)
"""

BOOTSTRAP_WAREHOUSE = f"""
WITH {LISTED_SERIES_CTE}, {STAGED_CTE}
SELECT series, date, data, d.prefix, a.label AS area_text, sector_text, measure_text,
       year(date)::INT AS year, monthname(date) AS month_name
FROM described d
JOIN staged ON series = series_code
JOIN members a ON a.list_name = 'area' AND a.prefix = d.prefix AND a.code = d.area_code
WHERE year(date) IN (2023, 2024)
"""

BACKFILL_HISTORY = f"""
WITH {LISTED_SERIES_CTE}, {STAGED_CTE}, {CURRENT_FACTS_CTE},
windows(start_year, end_year) AS (VALUES (1990, 2000), (2001, 2011), (2012, 2022), (2023, 2024))
SELECT series, date, s.data, start_year, end_year, fact_id IS NOT NULL AS was_stored
FROM staged s LEFT JOIN kept USING (series, date) JOIN windows ON year(date) BETWEEN start_year AND end_year
WHERE series IN (SELECT series_code FROM unseen)
"""

RETRY_FAILED_SERIES = f"""
WITH {RESPONSES_CTE}, {STAGED_CTE},
owed AS (
    SELECT DISTINCT prefix, start_year, end_year, code FROM requested f
    WHERE NOT is_good AND NOT EXISTS (
        SELECT 1 FROM requested g
        WHERE g.is_good AND g.code = f.code AND g.response_id > f.response_id
          AND g.start_year <= f.start_year AND g.end_year >= f.end_year)),
batched AS (
    SELECT *, (row_number() OVER (PARTITION BY prefix, start_year, end_year ORDER BY code) - 1) // 50 AS batch_id
    FROM owed)
SELECT b.prefix, start_year, end_year, batch_id, code AS series, date, data
FROM batched b LEFT JOIN staged s ON s.series = code AND year(date) BETWEEN start_year AND end_year
"""

ARCHIVE_ALL_CHANGES = f"""
WITH {MERGED_CTE}
SELECT row_number() OVER (ORDER BY series, date) AS archive_id, series, date, old_data AS data,
       series_id, area_id, sector_id, measure_id, date_id, retrieval_date, {RUN_TIME} AS archivedate,
       CASE WHEN m.data IS NULL THEN 'withdrawn' WHEN old_data IS NULL THEN 'filled' ELSE 'revised' END
           AS change_type
FROM merged m WHERE fact_id IS NOT NULL AND old_data IS DISTINCT FROM m.data
"""

REPAIR_FACTS = f"""
WITH {CURRENT_FACTS_CTE}, {LOOKUPS_CTE},
copies AS (SELECT series, date, min(retrieval_date) AS inserted, count(*) AS n_copies FROM stored_facts GROUP BY ALL)
SELECT fact_id, series, date, data, c.series_id, c.area_id, c.sector_id, c.measure_id, d.date_id,
       inserted AS retrieval_date, n_copies,
       [k.series_id, k.area_id, k.sector_id, k.measure_id, k.date_id]
           IS DISTINCT FROM [c.series_id, c.area_id, c.sector_id, c.measure_id, d.date_id] AS rekeyed
FROM kept k JOIN copies USING (series, date)
LEFT JOIN code_keys c ON series = series_code LEFT JOIN first_dates d ON date = date_full
"""

WRITE_FACT_LAYOUT = """
SELECT prefix, year(date)::INT AS year, count(*) AS n_rows, count(DISTINCT series) AS n_series,
       min(series_id) AS min_series_id, max(series_id) AS max_series_id,
       min(date) AS first_date, max(date) AS last_date
FROM stored_facts GROUP BY ALL
"""

EXPORT_TO_DATABASE = """
SELECT fact_id, prefix, series, date, if(isfinite(data), data, NULL) AS data, series_id, retrieval_date
FROM stored_facts
"""

_NEXT_FACT_ID = """
    (SELECT coalesce(max(fact_id), 0) FROM stored_facts)
        + row_number() OVER (PARTITION BY fact_id IS NULL ORDER BY series, date)
"""

LOAD_WIDE_FRAMES = f"""
WITH {CURRENT_FACTS_CTE}, {WIDE_CELLS_CTE},
winners AS (
    SELECT c.* FROM wide_cells c JOIN wide_responses w USING (frame_id) WHERE c.series IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.series, date ORDER BY (run_id, frame_id, line_no, column_no) DESC) = 1)
SELECT coalesce(fact_id, {_NEXT_FACT_ID}) AS fact_id, coalesce(k.prefix, w.prefix) AS prefix, series, date,
       if(frame_id IS NULL, k.data, w.data) AS data,
       coalesce(retrieval_date, TIMESTAMPTZ '2024-08-01 00:00:00+00') AS retrieval_date,
       CASE WHEN k.fact_id IS NULL THEN 'inserted' WHEN frame_id IS NULL THEN 'kept'
            WHEN k.data IS DISTINCT FROM w.data THEN 'updated' ELSE 'unchanged' END AS outcome,
       if(k.data <> w.data, k.data, NULL) AS archived_data
FROM kept k FULL JOIN winners w USING (series, date)
"""

LOAD_LAST_RUN = f"""
WITH {CURRENT_FACTS_CTE}, {STAGED_CTE}
SELECT coalesce(fact_id, {_NEXT_FACT_ID}) AS fact_id, coalesce(k.prefix, s.prefix) AS prefix, series, date, s.data,
       k.data AS old_data
FROM staged s LEFT JOIN kept k USING (series, date)
WHERE run_id = (SELECT max(run_id) FROM observations) AND (k.fact_id IS NULL OR k.data IS DISTINCT FROM s.data)
"""

RETRACT_RUN = f"""
WITH {CURRENT_FACTS_CTE}, {VINTAGES_CTE},
versions AS (
    SELECT series, date, run_id, data FROM vintages
    WHERE run_id IS DISTINCT FROM (SELECT DISTINCT run_id FROM observations ORDER BY run_id DESC LIMIT 1 OFFSET 1)
    UNION ALL SELECT series, date, NULL, data FROM kept),
steps AS (
    SELECT *, lag(data) OVER history AS old_data, lead(run_id) OVER history IS NULL AS is_last
    FROM versions WINDOW history AS (PARTITION BY series, date ORDER BY run_id NULLS FIRST))
SELECT 'fact' AS table_name, series, date, NULL::BIGINT AS run_id, data FROM steps WHERE is_last
UNION ALL SELECT 'archive', series, date, run_id, old_data FROM steps WHERE old_data <> data
"""

ISOLATE_BROKEN_CODES = f"""
WITH {LISTED_SERIES_CTE}, {STAGED_CTE},
refused AS (
    SELECT *, NOT regexp_full_match(series_code, '[A-Z0-9]*') AS is_broken FROM batched
    QUALIFY bool_or(is_broken) OVER (PARTITION BY prefix, batch_id))
SELECT r.prefix, batch_id, series_code AS series, date, data,
       CASE WHEN is_broken THEN 'broken' WHEN date IS NULL THEN 'no_data' ELSE 'recovered' END AS status
FROM refused r LEFT JOIN staged s ON s.series = series_code AND year(date) IN (2023, 2024) AND NOT is_broken
"""

SYNC_SQL_COPY = f"""
WITH {CURRENT_FACTS_CTE},
loads AS (
    SELECT series, date, data, if(run_id = (SELECT max(run_id) FROM observations), 2, 1) AS load_no
    FROM observations WHERE series IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series, date, load_no ORDER BY run_id DESC, obs_id DESC) = 1),
versions AS (
    SELECT * REPLACE (if(isfinite(data), data, NULL) AS data)
    FROM (SELECT * FROM loads UNION ALL SELECT series, date, data, 0 FROM kept)),
steps AS (
    SELECT *, lag(data) OVER history AS old_data, lag(load_no) OVER history IS NULL AS is_first,
           lead(load_no) OVER history IS NULL AS is_last
    FROM versions WINDOW history AS (PARTITION BY series, date ORDER BY load_no))
SELECT 'fact' AS table_name, series, date, data,
       if(load_no = 2 AND (is_first OR data IS DISTINCT FROM old_data), 2, 1) AS sync_no
FROM steps WHERE is_last
UNION ALL SELECT 'archive', series, date, old_data, load_no FROM steps WHERE old_data <> data
UNION ALL SELECT 'date', NULL, date, NULL, min(load_no) FROM loads ANTI JOIN stored_dates ON date = date_full GROUP BY 3
"""
