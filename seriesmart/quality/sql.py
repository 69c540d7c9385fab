"""What this package's queries return, in DuckDB SQL over a snapshot's tables. The tests compare the two."""

from seriesmart.operators.sql import (
    CELLS_CTE,
    CODES_CTE,
    LISTED_SERIES_CTE,
    POINTS_CTE,
    RESPONSES_CTE,
)

CHECK_CODE_LISTS = f"""
WITH {CODES_CTE},
by_code AS (
    SELECT prefix, list_name, code, count(*) AS n_rows,
           count(DISTINCT label) + (count(label) < count(*))::INT AS n_labels
    FROM records GROUP BY ALL),
named AS (SELECT * FROM by_code WHERE code IS NOT NULL),
usual AS (
    SELECT DISTINCT ON (prefix, list_name) prefix, list_name, length(code) AS width
    FROM named GROUP BY prefix, list_name, width ORDER BY count(*) DESC, width DESC),
required AS (
    SELECT DISTINCT prefix, unnest(['area', 'seasonal', 'measure']) AS list_name
    FROM datasets WHERE prefix IS NOT NULL)
SELECT prefix, list_name, NULL::VARCHAR AS code, 'missing_list' AS problem, 0::BIGINT AS n_rows
FROM required ANTI JOIN named USING (prefix, list_name)
UNION ALL
SELECT prefix, list_name, NULL, 'unregistered', count(*)
FROM records ANTI JOIN datasets USING (prefix) GROUP BY prefix, list_name
UNION ALL SELECT prefix, list_name, NULL, 'null_code', n_rows FROM by_code WHERE code IS NULL
UNION ALL SELECT prefix, list_name, code, 'repeated_code', n_rows FROM named WHERE n_rows > 1 AND n_labels = 1
UNION ALL SELECT prefix, list_name, code, 'conflicting_labels', n_rows FROM named WHERE n_labels > 1
UNION ALL
SELECT prefix, list_name, code, 'odd_width', n_rows
FROM named JOIN usual USING (prefix, list_name) WHERE length(code) <> width
"""

UNKNOWN_SERIES = f"""
WITH {LISTED_SERIES_CTE},
strangers AS (
    SELECT series, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
    FROM observations ANTI JOIN stored_series ON series = series_code WHERE series IS NOT NULL GROUP BY series),
guessed AS (
    SELECT *, (SELECT min(series_id) FROM stored_series
               WHERE series_code = translate(trim(series, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS likely_series_id
    FROM strangers)
SELECT *, CASE WHEN series IN (SELECT series_code FROM listed) THEN 'newly_listed'
               WHEN likely_series_id IS NOT NULL THEN 'misspelt' ELSE 'unlisted' END AS cause
FROM guessed
"""

FETCH_RUN_REPORT = f"""
WITH {RESPONSES_CTE},
asked AS (SELECT run_id, prefix, count(DISTINCT code) AS n FROM requested GROUP BY ALL),
answered AS (SELECT run_id, prefix, count(DISTINCT series) AS n FROM typed_points GROUP BY ALL)
SELECT run_id, prefix, count(*) AS n_requests, count(*) FILTER (NOT is_good) AS n_failed,
       count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT batch_id) - count(DISTINCT batch_id) FILTER (is_good) AS n_lost_batches,
       coalesce(max(asked.n), 0) AS n_requested, coalesce(max(answered.n), 0) AS n_answered,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM logged LEFT JOIN asked USING (run_id, prefix) LEFT JOIN answered USING (run_id, prefix)
GROUP BY run_id, prefix
"""

SERIES_MISSING_FROM_RUNS = """
WITH seen AS (SELECT DISTINCT prefix, series, run_id FROM observations WHERE series IS NOT NULL),
absences AS (
    SELECT prefix, s.series, r.run_id,
           max(s.run_id) FILTER (s.run_id <= r.run_id) AS last_seen,
           min(s.run_id) FILTER (s.run_id > r.run_id) AS returned_in
    FROM seen s JOIN (SELECT DISTINCT prefix, run_id FROM seen) r USING (prefix)
    GROUP BY prefix, s.series, r.run_id HAVING last_seen < r.run_id)
SELECT prefix, series, min(run_id) AS missing_from, returned_in, count(*) AS n_runs_missed
FROM absences GROUP BY prefix, series, returned_in
"""

CONFLICTING_REPEATS = """
SELECT run_id, series, date, count(*) AS n_rows, count(*) - count(value) AS n_withheld,
       min(value) AS min_data, max(value) AS max_data, arg_max_null(value, obs_id) AS kept_data
FROM (SELECT *, if(isnan(data), NULL, data) AS value FROM observations)
WHERE series IS NOT NULL AND date IS NOT NULL
GROUP BY run_id, series, date HAVING count(DISTINCT value) + sign(n_withheld) > 1
"""

AUDIT_FACT_KEYS = """
WITH members AS (
    SELECT *, id > min(id) OVER (PARTITION BY key_name, natural_key) AS is_later
    FROM (SELECT 'series_id' AS key_name, series_id AS id, [series_code] AS natural_key FROM stored_series
          UNION ALL SELECT 'area_id', area_id, [prefix, area_code] FROM stored_areas
          UNION ALL SELECT 'sector_id', sector_id, [prefix, sector_code] FROM stored_sectors
          UNION ALL SELECT 'measure_id', measure_id, [prefix, measure_code] FROM stored_measures
          UNION ALL SELECT 'date_id', date_id, [date_full::VARCHAR] FROM stored_dates)),
coded AS (
    SELECT f.* EXCLUDE (prefix), s.series_id IS NOT NULL AS has_row, s.prefix, area_code, sector_code, measure_code
    FROM stored_facts f LEFT JOIN stored_series s ON f.series_id = s.series_id),
pointers AS (
    SELECT fact_id, 'series_id' AS key_name, series_id AS id, [series] AS expected FROM coded
    UNION ALL SELECT fact_id, 'area_id', area_id, if(has_row, [prefix, area_code], NULL) FROM coded
    UNION ALL SELECT fact_id, 'sector_id', sector_id, if(has_row, [prefix, sector_code], NULL) FROM coded
    UNION ALL SELECT fact_id, 'measure_id', measure_id, if(has_row, [prefix, measure_code], NULL) FROM coded
    UNION ALL SELECT fact_id, 'date_id', date_id, [date::VARCHAR] FROM coded)
SELECT fact_id, key_name, id AS key_value,
       CASE WHEN id IS NULL THEN 'missing' WHEN is_later IS NULL THEN 'dangling'
            WHEN expected IS NOT NULL AND expected IS DISTINCT FROM natural_key THEN 'wrong_member'
            WHEN is_later THEN 'later_copy' END AS problem
FROM pointers LEFT JOIN members USING (key_name, id) WHERE problem IS NOT NULL
"""

RELABELLED_CODES = """
WITH members AS (
    SELECT 'area' AS dimension, area_id AS id, prefix, area_code AS code, area_text AS label FROM stored_areas
    UNION ALL SELECT 'sector', sector_id, prefix, sector_code, sector_text FROM stored_sectors
    UNION ALL SELECT 'measure', measure_id, prefix, measure_code, measure_text FROM stored_measures),
pointers AS (
    SELECT fact_id, 'area' AS dimension, area_id AS id FROM stored_facts
    UNION ALL SELECT fact_id, 'sector', sector_id FROM stored_facts
    UNION ALL SELECT fact_id, 'measure', measure_id FROM stored_facts),
relabelled AS (
    SELECT dimension, prefix, code, count(DISTINCT label) + (count(label) < count(*))::INT AS n_labels,
           min(id) AS first_id, arg_min_null(label, id) AS first_label,
           max(id) AS newest_id, arg_max_null(label, id) AS newest_label
    FROM members GROUP BY dimension, prefix, code HAVING n_labels > 1)
SELECT r.*, count(fact_id) AS n_facts, count(fact_id) FILTER (id <> first_id) AS n_facts_elsewhere
FROM relabelled r JOIN members USING (dimension, prefix, code) LEFT JOIN pointers USING (dimension, id)
GROUP BY ALL
"""

CHECK_MEASURE_IDENTITIES = f"""
WITH {CELLS_CTE},
rules(rule_name, prefix, reported_code, left_code, right_code, allowance) AS (
    VALUES ('workforce', 'QH', '01', '02', '04', 0.5::DOUBLE), ('seeker_share', 'QH', '09', '04', '01', 0.06),
           ('weekly_pay', 'QW', '12', '05', '09', 0.006))
SELECT prefix, seasonal_code, area_code, sector_code, date, rule_name, c.data AS reported,
       CASE rule_name WHEN 'workforce' THEN l.data + r.data
                      WHEN 'seeker_share' THEN 100 * l.data / nullif(r.data, 0)
                      ELSE l.data * r.data END AS expected
FROM rules JOIN cells c USING (prefix)
JOIN cells l USING (prefix, seasonal_code, area_code, sector_code, date)
JOIN cells r USING (prefix, seasonal_code, area_code, sector_code, date)
WHERE c.measure_code = reported_code AND l.measure_code = left_code AND r.measure_code = right_code
  AND abs(reported - expected) > allowance
"""

CHECK_SECTOR_TOTALS = f"""
WITH {CELLS_CTE},
stems AS (SELECT DISTINCT prefix, sector_code, rtrim(sector_code, '0') AS stem FROM stored_sectors),
parents AS (
    SELECT DISTINCT ON (prefix, c.sector_code) prefix, c.sector_code, p.sector_code AS parent_code
    FROM stems c JOIN stems p USING (prefix) WHERE starts_with(c.stem, p.stem) AND c.stem <> p.stem
    ORDER BY length(p.stem) DESC, p.sector_code),
children AS (
    SELECT prefix, seasonal_code, area_code, parent_code AS sector_code, measure_code, date,
           count(*) AS n_children, sum(data) AS child_sum
    FROM cells JOIN parents USING (prefix, sector_code)
    WHERE (prefix = 'QW' AND measure_code = '04') OR (prefix = 'VR' AND measure_code = '01')
    GROUP BY prefix, seasonal_code, area_code, parent_code, measure_code, date)
SELECT *, CASE WHEN child_sum - data > 0.001 THEN 'over' WHEN data - child_sum > 0.001 THEN 'under'
               ELSE 'ok' END AS status
FROM cells JOIN children USING (prefix, seasonal_code, area_code, sector_code, measure_code, date)
"""

SERIES_COVERAGE = f"""
WITH {POINTS_CTE},
steps AS (SELECT *, month_no - lag(month_no) OVER (PARTITION BY series ORDER BY date) AS step FROM points),
rhythms AS (SELECT *, min(step) OVER (PARTITION BY series) AS shortest FROM steps)
SELECT series_code, count(date) AS n_points, min(date) AS first_date, max(date) AS last_date,
       min(step)::INT AS step_months, max(step)::INT AS longest_step_months,
       count(*) FILTER (step > shortest) AS n_gaps,
       CASE WHEN count(date) = 0 THEN 'unpublished'
            WHEN (SELECT max(month_no) FROM points) - max(month_no) > 6 THEN 'ended' ELSE 'active' END AS status
FROM (SELECT DISTINCT series_code FROM stored_series WHERE series_code IS NOT NULL)
LEFT JOIN rhythms ON series = series_code GROUP BY series_code
"""

FLAG_OUTLIERS = f"""
WITH {POINTS_CTE},
framed AS (
    SELECT series, date, data, len(nearby) AS n, nearby, (nearby[(n + 1) // 2] + nearby[n // 2 + 1]) / 2 AS local_median
    FROM (SELECT *, list_sort(list(data) OVER (PARTITION BY series ORDER BY month_no
                                               RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING)) AS nearby
          FROM points)),
measured AS (SELECT *, list_sort([abs(value - local_median) FOR value IN nearby]) AS distances FROM framed)
SELECT series, date, data, local_median,
       (data - local_median) / (1.4826 * nullif((distances[(n + 1) // 2] + distances[n // 2 + 1]) / 2, 0)) AS score
FROM measured WHERE n >= 5 AND abs(score) > 6
"""

DUPLICATE_SERIES = f"""
WITH {POINTS_CTE},
histories AS (SELECT series, list((date, data) ORDER BY date) AS history FROM points GROUP BY series)
SELECT series, min(series) OVER copies AS leader, count(*) OVER copies AS group_size, len(history) AS n_points
FROM histories WHERE n_points >= 12 WINDOW copies AS (PARTITION BY history) QUALIFY group_size > 1
"""
