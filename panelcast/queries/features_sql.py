"""DuckDB reference SQL for the queries in ``features``."""

from panelcast.queries.shared_sql import (
    BRANDS,
    DAYS,
    EVENTS,
    EXTENDED_VOLUMES,
    FEATURES,
    PANEL,
    SPINE,
    VOLUMES,
    WEATHER,
    IS_WORKDAY,
)

DENSE_PANEL = f"WITH {PANEL} SELECT * FROM panel"

FEATURE_TABLE = f"WITH {FEATURES} SELECT * FROM feature_rows"

TRAINING_MATRIX = f"""
WITH {FEATURES}
SELECT office_id, date_t, brand,
    CASE WHEN is_horizon THEN 'score' WHEN year < 2016 THEN 'train' ELSE 'valid' END AS split,
    [brand, dow_diff, year, month, day, dow, doy, is_sa::INT, is_su::INT, is_holiday, is_wda::INT,
     is_b12367::INT, is_b410::INT, is_b5::INT, is_b8::INT, is_b9::INT, is_jan::INT, is_feb::INT,
     sale_quantity] AS features,
    if(is_horizon, NULL, cnt)::DOUBLE AS label
FROM feature_rows
"""

RESUME_STOPPED_RUN = f"""
WITH {FEATURES},
saved AS (
    SELECT 'history' AS stage, office_id, cnt, 1 AS attempt FROM history
    UNION ALL SELECT 'dates', office_id, cnt, 1 FROM timeline
    UNION ALL SELECT 'panel', office_id, cnt, 2 FROM panel
    UNION ALL SELECT 'features', office_id, cnt, 2 FROM feature_rows
)
SELECT stage, office_id, count(*) AS n_rows, sum(cnt)::BIGINT AS total_cnt, attempt
FROM saved GROUP BY ALL
"""

CALENDAR_FEATURES = f"""
WITH {SPINE},
dates AS (SELECT *, {IS_WORKDAY} AS worked FROM spine LEFT JOIN work_calendar USING (date_t))
SELECT office_id, date_t, coalesce(date_no, 0) AS date_no, year(date_t)::INT AS year,
    month(date_t)::INT AS month, day(date_t)::INT AS day, dayofyear(date_t)::INT AS doy,
    (isodow(date_t) - 1)::INT AS dow, week(date_t)::INT AS week, worked AS is_workday,
    (isodow(date_t) < 6 AND NOT worked)::INT AS is_holiday, isodow(date_t) >= 6 AND worked AS is_wda
FROM dates
"""

EVENT_FLAGS = f"""
WITH {SPINE}, {EVENTS},
dates AS (
    SELECT date_t, count(event_name)::INT AS events,
        count(*) FILTER (event_name IN
            ('moon new year', 'lamp night', 'river festival', 'harvest moon')) > 0 AS is_lunar,
        count(*) FILTER (event_name = 'one-off') > 0 AS is_one_off
    FROM (SELECT DISTINCT date_t FROM spine) LEFT JOIN named_events USING (date_t) GROUP BY date_t
),
new_years AS (SELECT date_t AS new_year FROM named_events WHERE event_name = 'moon new year')
SELECT office_id, dates.*,
    (SELECT min(new_year - date_t) FROM new_years WHERE new_year >= date_t)::INT
        AS days_to_new_year,
    (SELECT min(date_t - new_year) FROM new_years WHERE new_year <= date_t)::INT
        AS days_since_new_year
FROM spine JOIN dates USING (date_t)
"""

EXTEND_MONTHLY_VOLUMES = f"WITH {EXTENDED_VOLUMES} SELECT * FROM extended"

JOIN_MONTHLY_VOLUMES = f"""
WITH {DAYS}, {VOLUMES},
totals AS (
    SELECT office_id, date_trunc('month', date_t)::DATE AS month_start,
        sum(total)::BIGINT AS total_cnt
    FROM days GROUP BY ALL
)
SELECT totals.office_id, year(totals.month_start)::INT AS year,
    month(totals.month_start)::INT AS month, total_cnt, own.sale_quantity,
    known.sale_quantity AS known_quantity,
    date_diff('month', known.month_start, totals.month_start)::INT AS known_age
FROM totals
LEFT JOIN volumes own USING (office_id, month_start)
ASOF LEFT JOIN volumes known
    ON totals.office_id = known.office_id AND totals.month_start > known.month_start
"""

CLEAN_WEATHER = f"WITH {WEATHER} SELECT * FROM weather"

JOIN_WEATHER = f"""
WITH {DAYS}, {WEATHER}
SELECT office_id, date_no, brand, date_t, cnt, readings IS NOT NULL AS has_weather, temp_high,
    temp_low, rain_mm
FROM dated_counts LEFT JOIN weather USING (office_id, date_t)
"""

WEEKDAY_STATISTICAL_FEATURES = f"""
WITH {DAYS},
bases AS (
    SELECT office_id, brand, day_of_week, count(*) AS n, avg(cnt) AS mean_cnt,
        stddev_samp(cnt) AS std_cnt, median(cnt) AS median_cnt
    FROM dated_counts WHERE date_t < DATE '2015-01-01' GROUP BY ALL
)
SELECT office_id, date_no, brand, date_t, cnt, coalesce(n, 0) AS basis_rows, mean_cnt, std_cnt,
    median_cnt
FROM dated_counts LEFT JOIN bases USING (office_id, brand, day_of_week)
"""

TRAILING_FEATURES = f"""
WITH {SPINE}, {BRANDS},
filled AS (
    SELECT office_id, brand, date_t, coalesce(cnt, 0) AS cnt
    FROM spine JOIN brands ON true LEFT JOIN dated_counts USING (office_id, date_t, brand)
)
SELECT *, lag(cnt, 7) OVER series AS lag_7, lag(cnt, 364) OVER series AS lag_364,
    if(date_t - 30 < DATE '2013-01-01', NULL,
       avg(cnt) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)) AS mean_30
FROM filled WINDOW series AS (PARTITION BY office_id, brand ORDER BY date_t)
"""
