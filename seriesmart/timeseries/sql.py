"""What this package's queries return, in DuckDB SQL over a snapshot's tables. The tests compare the two."""

from seriesmart.operators.sql import POINTS_CTE

PERIOD_CHANGES = f"""
WITH {POINTS_CTE},
bases AS (SELECT series, avg(data) AS base FROM points WHERE year(date) = 2022 GROUP BY series HAVING min(data) > 0)
SELECT p.series, p.date, p.data,
       p.data - m.data AS change_1m, if(m.data > 0, 100 * change_1m / m.data, NULL) AS pct_1m,
       p.data - y.data AS change_12m, if(y.data > 0, 100 * change_12m / y.data, NULL) AS pct_12m,
       if(count(*) OVER last_year = 12, avg(p.data) OVER last_year, NULL) AS mean_12m,
       100 * p.data / base AS index_2022
FROM points p
LEFT JOIN points m ON m.series = p.series AND m.month_no = p.month_no - 1
LEFT JOIN points y ON y.series = p.series AND y.month_no = p.month_no - 12
LEFT JOIN bases b ON b.series = p.series
WINDOW last_year AS (PARTITION BY p.series ORDER BY p.month_no RANGE 11 PRECEDING)
"""

PERIOD_AVERAGES = f"""
WITH {POINTS_CTE}, dated AS (SELECT *, year(date)::INT AS year, 'Q' || quarter(date) AS quarter FROM points)
SELECT series, year, coalesce(quarter, 'Y') AS period, count(*) AS n_points, avg(data) AS mean_data,
       min(data) AS min_data, max(data) AS max_data, arg_max(data, date) AS last_data
FROM dated GROUP BY GROUPING SETS ((series, year, quarter), (series, year))
"""

FILL_GAPS = f"""
WITH {POINTS_CTE},
calendar AS (
    SELECT series, unnest(generate_series(min(month_no), max(month_no))) AS month_no FROM points GROUP BY series)
SELECT c.series, make_date((c.month_no - 1) // 12, (c.month_no - 1) % 12 + 1, 1) AS date,
       if(a.month_no = b.month_no, a.data,
          a.data + (b.data - a.data) * (c.month_no - a.month_no) / (b.month_no - a.month_no)) AS data,
       a.month_no <> b.month_no AS is_filled, greatest(b.month_no - a.month_no - 1, 0)::INT AS gap_months
FROM calendar c
ASOF JOIN points a ON a.series = c.series AND c.month_no >= a.month_no
ASOF JOIN points b ON b.series = c.series AND c.month_no <= b.month_no
"""

SEASONAL_DECOMPOSITION = f"""
WITH {POINTS_CTE},
trended AS (
    SELECT p.series, p.date, p.data,
           if(count(*) = 13, sum(n.data / if(abs(n.month_no - p.month_no) = 6, 24, 12)), NULL) AS trend
    FROM positive p JOIN positive n ON n.series = p.series AND abs(n.month_no - p.month_no) <= 6
    GROUP BY p.series, p.date, p.data),
ratios AS (SELECT series, month(date) AS month, avg(data / trend) AS ratio FROM trended GROUP BY ALL),
factors AS (
    SELECT series, month, ratio / avg(ratio) OVER (PARTITION BY series) AS factor
    FROM ratios QUALIFY count(ratio) OVER (PARTITION BY series) = 12)
SELECT t.*, factor, data / factor AS adjusted
FROM trended t JOIN factors f ON f.series = t.series AND f.month = month(t.date)
"""

FIND_LEVEL_SHIFTS = f"""
WITH {POINTS_CTE}
SELECT series, date,
       CASE WHEN min(data) OVER later > 1.125 * max(data) OVER earlier THEN 'up'
            WHEN min(data) OVER earlier > 1.125 * max(data) OVER later THEN 'down' END AS direction,
       median(data) OVER earlier AS level_before, median(data) OVER later AS level_after,
       100 * (level_after - level_before) / level_before AS shift_pct
FROM positive
WINDOW earlier AS (PARTITION BY series ORDER BY month_no RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING),
       later AS (PARTITION BY series ORDER BY month_no RANGE BETWEEN CURRENT ROW AND 11 FOLLOWING)
QUALIFY count(*) OVER earlier = 12 AND count(*) OVER later = 12 AND direction IS NOT NULL
"""

DOWNTURN_RECOVERY = f"""
WITH {POINTS_CTE},
peaks AS (SELECT *, max(data) OVER (PARTITION BY series ORDER BY date) AS peak FROM positive),
troughs AS (SELECT DISTINCT ON (series) * FROM peaks ORDER BY data / peak, date),
falls AS (
    SELECT series,
           (SELECT max(date) FROM positive p WHERE p.series = t.series AND p.date < t.date AND p.data = t.peak)
               AS peak_date,
           peak AS peak_data, date AS trough_date, data AS trough_data, 100 * (peak - data) / peak AS fall_pct,
           (SELECT min(date) FROM positive p WHERE p.series = t.series AND p.date > t.date AND p.data >= t.peak)
               AS recovery_date
    FROM troughs t WHERE data < peak)
SELECT *, date_diff('month', trough_date, recovery_date)::INT AS months_to_recover FROM falls
"""

LEAD_LAG_CORRELATION = f"""
WITH {POINTS_CTE},
growths AS (
    SELECT a.series, a.month_no, ln(a.data / b.data) AS growth
    FROM positive a JOIN positive b ON a.series = b.series AND a.month_no = b.month_no + 12)
SELECT s.series, (h.month_no - s.month_no)::INT AS lead_months, count(*) AS n_pairs,
       if(max(s.growth) - min(s.growth) < 1e-9 OR max(h.growth) - min(h.growth) < 1e-9, NULL,
          corr(s.growth, h.growth)) AS correlation
FROM growths s JOIN growths h ON h.month_no BETWEEN s.month_no - 6 AND s.month_no + 6
WHERE h.series = 'QHA000000000002' GROUP BY s.series, lead_months HAVING n_pairs >= 24
"""
