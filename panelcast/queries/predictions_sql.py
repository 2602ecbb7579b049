"""DuckDB reference SQL for the queries in ``predictions``."""

from panelcast.queries.shared_sql import (
    ACTUALS,
    COUNTS,
    DAY_TYPE,
    FIRST_PREDICTIONS,
    RUN_PREDICTIONS,
    TIMELINE,
    INTEGER_COUNT,
)

PREDICTION_MSE = f"""
WITH {ACTUALS}, {RUN_PREDICTIONS},
twice AS (SELECT *, unnest([brand, 0]) AS scope FROM actuals),
sized AS (SELECT *, count(*) OVER (PARTITION BY scope) AS released FROM twice)
SELECT run_name, scope AS brand, count(*) AS pairs, avg((cnt_p - cnt) ** 2) AS mse,
    count(*) / max(released) AS coverage
FROM predictions JOIN sized USING (office_id, date_no, brand) GROUP BY run_name, scope
"""

PREDICTION_DAILY_TOTALS = f"""
WITH {ACTUALS}, {RUN_PREDICTIONS},
predicted AS (
    SELECT run_name, office_id, date_no, count(*) AS brands, sum({INTEGER_COUNT})::BIGINT AS cnt
    FROM predictions GROUP BY ALL
),
released AS (SELECT office_id, date_no, sum(cnt)::BIGINT AS actual_cnt FROM actuals GROUP BY ALL)
SELECT predicted.*, actual_cnt, (cnt - actual_cnt) ** 2 AS squared_error
FROM predicted LEFT JOIN released USING (office_id, date_no)
"""

RESIDUAL_PATTERNS = f"""
WITH {TIMELINE}, {RUN_PREDICTIONS}
SELECT run_name, brand, {DAY_TYPE} AS day_kind, count(*) AS pairs, avg(actuals.cnt) AS mean_actual,
    avg(cnt_p) AS mean_predicted, avg((cnt_p - actuals.cnt) ** 2) AS mse,
    count(*) FILTER (cnt_p > actuals.cnt) AS too_high
FROM predictions JOIN actuals USING (office_id, date_no, brand)
JOIN timeline USING (office_id, date_no) LEFT JOIN work_calendar USING (date_t)
GROUP BY ALL
"""

APPLY_OVERRIDES = f"""
WITH {FIRST_PREDICTIONS},
winners AS (
    SELECT office_id, date_no, p.brand, max(rule_id) AS rule_id, arg_max(cnt, rule_id) AS fixed
    FROM first_predictions p JOIN override_rules r USING (office_id)
    WHERE coalesce(r.brand, p.brand) = p.brand AND date_no BETWEEN first_no AND last_no AND cnt >= 0
    GROUP BY office_id, date_no, p.brand
)
SELECT office_id, date_no, brand, {INTEGER_COUNT} AS model_cnt, rule_id,
    coalesce(fixed, model_cnt) AS cnt
FROM first_predictions LEFT JOIN winners USING (office_id, date_no, brand)
"""

WEEKDAY_MEAN_FORECAST = f"""
WITH {COUNTS}
SELECT office_id, stage, date_no, brand,
    CASE WHEN by_weekday IS NOT NULL THEN 'weekday' WHEN by_series IS NOT NULL THEN 'series'
         WHEN by_brand IS NOT NULL THEN 'brand' ELSE 'none' END AS basis,
    coalesce(by_weekday, by_series, by_brand) AS cnt_p, trunc(cnt_p)::BIGINT AS cnt
FROM (SELECT DISTINCT * FROM horizon_keys)
LEFT JOIN (SELECT office_id, brand, day_of_week, avg(cnt) AS by_weekday FROM counts GROUP BY ALL)
    USING (office_id, brand, day_of_week)
LEFT JOIN (SELECT office_id, brand, avg(cnt) AS by_series FROM counts GROUP BY ALL)
    USING (office_id, brand)
LEFT JOIN (SELECT brand, avg(cnt) AS by_brand FROM counts GROUP BY ALL) USING (brand)
"""
