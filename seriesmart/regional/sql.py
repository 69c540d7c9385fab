"""What this package's queries return, in DuckDB SQL over a snapshot's tables. The tests compare the two."""

from seriesmart.operators.sql import CELLS_CTE, LOOKUPS_CTE

CROSS_AREA_KEY_SQL = "prefix, seasonal_code, sector_code, measure_code"

CELLS_WITH_AREA_CTE = f"""{CELLS_CTE}, {LOOKUPS_CTE},
placed AS (SELECT * FROM cells LEFT JOIN first_areas USING (prefix, area_code))
"""

POSTS_CTE = f"""{CELLS_CTE},
posts AS (
    SELECT area_code, sector_code, date, data FROM cells
    WHERE prefix = 'QW' AND seasonal_code = 'R' AND measure_code = '04' AND data > 0),
pairs AS (
    SELECT a.*, b.data AS base FROM posts a JOIN posts b USING (area_code, sector_code)
    WHERE sector_code IN ('100000', '200000', '300000', '400000')
      AND day(a.date) = 1 AND a.date = b.date + INTERVAL 12 MONTH)
"""

STATE_ROLLUP = f"""
WITH {CELLS_WITH_AREA_CTE}
SELECT {CROSS_AREA_KEY_SQL}, date,
       CASE WHEN grouping(state) = 1 THEN 'total' WHEN grouping(area_type_code) = 1 THEN 'state'
            ELSE 'state_type' END AS level_name,
       state, area_type_code, sum(data) AS total_data, count(*) AS n_areas
FROM placed
WHERE area_type_code <> 1 AND prefix || '/' || measure_code IN ('QH/01', 'QH/02', 'QH/04', 'QW/04', 'VR/01')
GROUP BY {CROSS_AREA_KEY_SQL}, date, ROLLUP (state, area_type_code)
"""

CHAINED_STATE_INDEX = f"""
WITH {CELLS_WITH_AREA_CTE},
usable AS (
    SELECT * FROM placed
    WHERE prefix || '/' || measure_code IN ('QH/02', 'QW/04') AND day(date) = 1 AND data > 0),
links AS (
    SELECT {CROSS_AREA_KEY_SQL}, state, a.date, count(*) AS n_matched, sum(a.data) / sum(b.data) AS link
    FROM usable a JOIN usable b USING ({CROSS_AREA_KEY_SQL}, state, area_code)
    WHERE a.date = b.date + INTERVAL 1 MONTH GROUP BY ALL)
SELECT *, 100 * product(link) OVER (PARTITION BY {CROSS_AREA_KEY_SQL}, state ORDER BY date) AS chain_index FROM links
"""

PLACE_PANEL = f"""
WITH {CELLS_WITH_AREA_CTE},
tagged AS (
    SELECT *, concat_ws('/', prefix, sector_code, measure_code) AS tag FROM placed
    WHERE seasonal_code = 'R' AND area_fips_id IS NOT NULL
      AND tag IN ('QH/none/01', 'QH/none/02', 'QH/none/04', 'QW/000000/04', 'QW/000000/12', 'VR/000/01'))
SELECT area_fips_id, date,
       arg_min(data, area_code) FILTER (tag = 'QH/none/01') AS workforce,
       arg_min(data, area_code) FILTER (tag = 'QH/none/02') AS in_work,
       arg_min(data, area_code) FILTER (tag = 'QH/none/04') AS seeking_work,
       arg_min(data, area_code) FILTER (tag = 'QW/000000/04') AS filled_posts,
       arg_min(data, area_code) FILTER (tag = 'QW/000000/12') AS weekly_pay,
       arg_min(data, area_code) FILTER (tag = 'VR/000/01') AS open_posts,
       if(open_posts > 0, seeking_work / open_posts, NULL) AS seekers_per_post
FROM tagged GROUP BY area_fips_id, date
"""

AREA_RANKINGS = f"""
WITH {CELLS_WITH_AREA_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY {CROSS_AREA_KEY_SQL}, date ORDER BY data DESC, area_code) AS place
    FROM placed WHERE area_type_code IS DISTINCT FROM 1 AND day(date) = 1),
shifted AS (
    SELECT {CROSS_AREA_KEY_SQL}, area_code, (date + INTERVAL 12 MONTH)::DATE AS date, place AS rank_year_before FROM ranked)
SELECT {CROSS_AREA_KEY_SQL}, date, place::INT AS rank_no, area_code, area_text, data, rank_year_before
FROM ranked LEFT JOIN shifted USING ({CROSS_AREA_KEY_SQL}, area_code, date) WHERE place <= 10
"""

DIFFUSION_INDEX = f"""
WITH {CELLS_CTE},
shifted AS (
    SELECT * REPLACE ((date + to_months(span_months))::DATE AS date)
    FROM (SELECT *, unnest([1, 3, 12]) AS span_months FROM cells WHERE day(date) = 1))
SELECT {CROSS_AREA_KEY_SQL}, date, span_months, count(*) FILTER (a.data > b.data) AS n_up,
       count(*) FILTER (a.data = b.data) AS n_flat, count(*) FILTER (a.data < b.data) AS n_down,
       100 * (n_up + n_flat / 2) / count(*) AS diffusion
FROM cells a JOIN shifted b USING ({CROSS_AREA_KEY_SQL}, area_code, date) GROUP BY {CROSS_AREA_KEY_SQL}, date, span_months
"""

LOCATION_QUOTIENTS = f"""
WITH {POSTS_CTE}
SELECT area_code, s.sector_code, date, s.data / t.data AS share,
       sum(s.data) OVER peers / sum(t.data) OVER peers AS overall_share, share / overall_share AS quotient
FROM posts s JOIN posts t USING (area_code, date)
WHERE s.sector_code <> '000000' AND t.sector_code = '000000'
WINDOW peers AS (PARTITION BY s.sector_code, date)
"""

SHIFT_SHARE = f"""
WITH {POSTS_CTE},
rated AS (
    SELECT *, sum(data - base) OVER whole / sum(base) OVER whole AS overall_rate,
           sum(data - base) OVER sector / sum(base) OVER sector AS sector_rate
    FROM pairs WINDOW whole AS (PARTITION BY date), sector AS (PARTITION BY date, sector_code))
SELECT area_code, date, sum(data - base) AS total_change, sum(base * overall_rate) AS overall_effect,
       sum(base * (sector_rate - overall_rate)) AS mix_effect, sum(data - base - base * sector_rate) AS local_effect
FROM rated GROUP BY ALL
"""

LINK_AREA_IDENTITIES = """
WITH RECURSIVE links AS (
    SELECT a.area_id, b.area_id AS other FROM stored_areas a JOIN stored_areas b USING (prefix, area_code)
    UNION
    SELECT a.area_id, b.area_id FROM stored_areas a JOIN stored_areas b USING (area_fips_id)
    WHERE area_fips_id <> ''),
reach(area_id, other) AS (
    SELECT area_id, area_id FROM stored_areas
    UNION SELECT r.area_id, l.other FROM reach r JOIN links l ON l.area_id = r.other)
SELECT area_id, min(other) AS place_id, max(other) AS newest_area_id, count(*) AS n_rows
FROM reach GROUP BY area_id
"""
