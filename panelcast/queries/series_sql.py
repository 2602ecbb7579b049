"""DuckDB reference SQL for the queries in ``series``."""

from panelcast.queries.shared_sql import ACTUALS, COUNTS, DAYS

ADJUST_LEVEL_SHIFT = f"""
WITH {DAYS},
sides AS (SELECT *, date_t < DATE '2013-05-22' AS earlier FROM dated_counts),
ratios AS (
    SELECT office_id, brand,
        avg(cnt) FILTER (NOT earlier) / nullif(avg(cnt) FILTER (earlier), 0) AS ratio
    FROM sides WHERE brand IN (8, 9) GROUP BY office_id, brand
)
SELECT office_id, date_no, brand, date_t, cnt, if(earlier, coalesce(ratio, 1), 1) AS factor,
    cnt * factor AS adjusted
FROM sides LEFT JOIN ratios USING (office_id, brand)
"""

DETECT_LEVEL_SHIFT = f"""
WITH {COUNTS},
splits AS (
    SELECT office_id, brand, date_no, count(*) OVER earlier AS n1, sum(cnt) OVER earlier AS s1,
        count(*) OVER later AS n2, sum(cnt) OVER later AS s2,
        sum(cnt::HUGEINT * cnt) OVER (PARTITION BY office_id, brand) AS squares
    FROM counts WHERE day_of_week < 6
    WINDOW earlier AS (PARTITION BY office_id, brand ORDER BY date_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY office_id, brand ORDER BY date_no DESC)
)
SELECT office_id, brand, date_no, s1 / n1 AS mean_before, s2 / n2 AS mean_after,
    mean_after / nullif(mean_before, 0) AS ratio
FROM splits WHERE n1 >= 30 AND n2 >= 30
QUALIFY row_number() OVER (PARTITION BY office_id, brand
    ORDER BY (squares * n1 * n2 - s1 * s1 * n2 - s2 * s2 * n1) / (n1 * n2), date_no) = 1
"""

FLAG_OUTLIERS = f"""
WITH {COUNTS},
grouped AS (SELECT *, day_of_week >= 6 AS weekend FROM counts),
quartiles AS (
    SELECT office_id, brand, weekend, quantile_cont(cnt, 0.25) AS q1, quantile_cont(cnt, 0.75) AS q3
    FROM grouped GROUP BY ALL
)
SELECT office_id, date_no, brand, cnt, q1 - 1.5 * (q3 - q1) AS low_fence,
    q3 + 1.5 * (q3 - q1) AS high_fence, if(cnt < low_fence, low_fence, high_fence) AS capped
FROM grouped JOIN quartiles USING (office_id, brand, weekend)
WHERE cnt < low_fence OR cnt > high_fence
"""

NORMALIZE_COUNTS = f"""
WITH {COUNTS}, {ACTUALS},
scales AS (
    SELECT office_id, brand, min(cnt) AS low, max(cnt) AS high, avg(cnt) AS mean,
        stddev_samp(cnt) AS deviation
    FROM counts GROUP BY office_id, brand HAVING count(DISTINCT cnt) > 1
),
stacked AS (
    SELECT 'history' AS segment, office_id, date_no, brand, cnt FROM counts
    UNION ALL SELECT 'released', office_id, date_no, brand, cnt FROM actuals
)
SELECT stacked.*, (cnt - low) / (high - low) AS min_max, (cnt - mean) / deviation AS z_score
FROM stacked LEFT JOIN scales USING (office_id, brand)
"""

DISCRETIZE_COUNTS = f"""
WITH {COUNTS}
SELECT office_id, date_no, brand, cnt,
    len([edge FOR edge IN [5, 20, 50, 100, 250] IF edge <= cnt])::INT AS fixed_bin,
    (10 * (rank() OVER (PARTITION BY brand ORDER BY cnt) - 1)
        // count(*) OVER (PARTITION BY brand))::INT AS decile_bin
FROM counts
"""
