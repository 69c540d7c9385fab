"""DuckDB reference SQL over the snapshot tables. Tests compare its results with this package's queries."""

from seriesmart.operators.sql import MERGED_CTE, RESPONSES_CTE, VINTAGES_CTE

STREAM_UPSERT_FACTS = (
    f"WITH {MERGED_CTE} SELECT series, date, data, run_id, obs_id FROM merged"
)

STREAM_REVISION_LOG = f"""
WITH {VINTAGES_CTE}
SELECT series, date, run_id, lag(run_id) OVER runs AS previous_run_id, lag(data) OVER runs AS old_data,
       data AS new_data, retrieval_date
FROM vintages WINDOW runs AS (PARTITION BY series, date ORDER BY run_id) QUALIFY old_data <> new_data
"""

STREAM_RESPONSES_TO_FACTS = f"""
WITH {RESPONSES_CTE}
SELECT series, date, data, response_id, retrieval_date FROM usable_points
QUALIFY row_number() OVER (PARTITION BY series, date ORDER BY run_id DESC, response_id DESC, point_no DESC) = 1
"""

STREAM_LOAD_MONITOR = """
SELECT prefix, to_timestamp(floor(epoch(retrieval_date) / 3600) * 3600) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (data IS NULL OR isnan(data)) AS n_withheld,
       count(*) FILTER (series IS NULL OR date IS NULL) AS n_unusable,
       count(*) FILTER (series IS NOT NULL AND series_code IS NULL) AS n_unknown
FROM observations LEFT JOIN (SELECT DISTINCT series_code FROM stored_series) ON series = series_code
GROUP BY ALL
"""
