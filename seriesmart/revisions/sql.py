"""DuckDB reference queries over the snapshot tables, used by the tests to verify this package's results."""

from seriesmart.operators.sql import LOOKUPS_CTE, MERGED_CTE, VINTAGES_CTE

COMPARISONS_CTE = f"""{VINTAGES_CTE},
comparisons AS (
    SELECT *, lag(data) OVER (PARTITION BY series, date ORDER BY run_id) AS old_data
    FROM vintages WHERE isfinite(data) QUALIFY old_data <> 0)
"""

CURRENT_AND_PREVIOUS = f"""
WITH {MERGED_CTE}, {LOOKUPS_CTE},
earlier AS (
    SELECT DISTINCT ON (series, date) series, date, obs_id, if(isnan(data), NULL, data) AS data
    FROM observations WHERE run_id < (SELECT max(run_id) FROM observations) ORDER BY run_id DESC, obs_id DESC),
paired AS (
    SELECT series, date, m.data, if(e.obs_id IS NULL, m.old_data, e.data) AS replaced
    FROM merged m LEFT JOIN earlier e USING (series, date))
SELECT series, date, data, if(replaced <> data, replaced, NULL) AS previous_data,
       s.prefix, area_text, sector_text, measure_text
FROM paired LEFT JOIN first_series s ON series = series_code
LEFT JOIN first_areas a ON a.prefix = s.prefix AND a.area_code = s.area_code
"""

FACTS_AS_OF = f"""
WITH {MERGED_CTE},
earlier AS (
    SELECT DISTINCT ON (series, date) series, date, run_id, if(isnan(data), NULL, data) AS data
    FROM observations WHERE retrieval_date <= TIMESTAMPTZ '2024-02-19 20:00:00+00'
    ORDER BY run_id DESC, obs_id DESC),
paired AS (
    SELECT series, date, if(e.run_id IS NULL, m.old_data, e.data) AS data, e.run_id, m.data AS latest_data
    FROM merged m LEFT JOIN earlier e USING (series, date) WHERE fact_id IS NOT NULL OR e.run_id IS NOT NULL)
SELECT *, data IS DISTINCT FROM latest_data AS changed_since FROM paired
"""

REVISION_HISTORY = f"""
WITH {VINTAGES_CTE},
marked AS (
    SELECT *, row_number() OVER runs = 1 OR data IS DISTINCT FROM lag(data) OVER runs AS is_start
    FROM vintages WINDOW runs AS (PARTITION BY series, date ORDER BY run_id)),
versions AS (
    SELECT series, date, version_no, min(data) AS data, min(run_id) AS from_run,
           arg_min(retrieval_date, run_id) AS valid_from, count(*) AS n_runs
    FROM (SELECT *, (sum(is_start::INT) OVER (PARTITION BY series, date ORDER BY run_id))::INT AS version_no
          FROM marked)
    GROUP BY series, date, version_no)
SELECT series, date, version_no, data, from_run, lead(from_run) OVER history AS to_run,
       valid_from, lead(valid_from) OVER history AS valid_to, n_runs
FROM versions WINDOW history AS (PARTITION BY series, date ORDER BY version_no)
"""

REVISION_TRIANGLE = f"""
WITH {VINTAGES_CTE},
trails AS (
    SELECT series, date, list(data ORDER BY run_id) AS figures, list(run_id ORDER BY run_id) AS runs
    FROM vintages WHERE isfinite(data) GROUP BY ALL)
SELECT series, date, len(runs) AS n_estimates, runs[1] AS first_run, figures[1] AS first_estimate,
       figures[2] AS second_estimate, figures[3] AS third_estimate, figures[-1] AS latest_estimate,
       figures[-1] - figures[1] AS total_revision,
       runs[1 + coalesce(list_max([i FOR i IN range(1, len(runs)) IF figures[i] <> figures[-1]]), 0)] AS settled_run
FROM trails
"""

REVISION_STATISTICS = f"""
WITH {COMPARISONS_CTE}, {LOOKUPS_CTE},
changes AS (SELECT *, if(data = old_data, NULL, 100 * (data - old_data) / abs(old_data)) AS pct FROM comparisons)
SELECT s.prefix, measure_code, run_id, count(*) AS n_compared, count(*) FILTER (data > old_data) AS n_up,
       count(*) FILTER (data < old_data) AS n_down, avg(pct) AS mean_pct, median(abs(pct)) AS median_abs_pct,
       max(abs(pct)) AS max_abs_pct
FROM changes LEFT JOIN first_series s ON series = series_code GROUP BY ALL
"""

LARGEST_REVISIONS = f"""
WITH {COMPARISONS_CTE},
revised AS (
    SELECT *, abs(data - old_data) / abs(old_data) AS relative_change FROM comparisons WHERE data <> old_data)
SELECT prefix, run_id,
       (row_number() OVER (PARTITION BY prefix, run_id ORDER BY relative_change DESC, series, date))::INT AS rank_no,
       series, date, old_data, data AS new_data, relative_change
FROM revised QUALIFY rank_no <= 20
"""

REALTIME_GROWTH = f"""
WITH {VINTAGES_CTE},
usable AS (SELECT * FROM vintages WHERE isfinite(data) AND data > 0 AND day(date) = 1),
growths AS (
    SELECT a.series, a.date, a.run_id, 100 * (a.data - b.data) / b.data AS growth
    FROM usable a JOIN usable b ON a.series = b.series AND a.run_id = b.run_id AND a.date = b.date + INTERVAL 1 MONTH)
SELECT *, least(first_growth, latest_growth) < 0 AND greatest(first_growth, latest_growth) > 0 AS sign_flipped
FROM (SELECT series, date, min(run_id) AS first_run, arg_min(growth, run_id) AS first_growth,
             max(run_id) AS latest_run, arg_max(growth, run_id) AS latest_growth
      FROM growths GROUP BY ALL)
"""
