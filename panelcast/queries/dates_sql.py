"""DuckDB reference SQL for the queries in ``dates``."""

from panelcast.queries.shared_sql import (
    COUNTS,
    DAYS,
    ELAPSED,
    DAY_ORDER_WINDOW,
    SPINE,
    STEP,
    TIMELINE,
    IS_WORKDAY,
)

WRITE_DAY_SERIES = f"""
WITH {DAYS}
SELECT office_id, date_no, row_number() {DAY_ORDER_WINDOW} - 1 AS ordinal, day_of_week, total AS cnt,
    dow_diff
FROM days
"""

RECOVER_DATES = f"WITH {TIMELINE} SELECT * FROM timeline"

RECOVER_DATES_WEEKDAY_SEAM = f"""
WITH {COUNTS},
both_rows AS (
    SELECT office_id, date_no, brand, day_of_week, false AS asked FROM counts
    UNION ALL
    SELECT office_id, date_no, brand, day_of_week, true FROM horizon_keys
    WHERE day_of_week BETWEEN 1 AND 7 AND brand BETWEEN 1 AND 10
),
both_days AS (
    SELECT office_id, date_no, first(day_of_week ORDER BY asked, brand, day_of_week) AS day_of_week,
        bool_or(NOT asked) AS in_history, bool_or(asked) AS in_horizon
    FROM both_rows GROUP BY office_id, date_no
),
steps AS (SELECT *, {STEP} AS dow_diff FROM both_days)
SELECT *, DATE '2013-01-01' + {ELAPSED} AS date_t FROM steps
"""

ATTACH_DATES = f"""
WITH {DAYS}
SELECT office_id, date_no, brand, day_of_week, cnt, date_t,
    strftime(date_t, '%Y/%m/%d') AS date_text
FROM dated_counts
"""

_SCORES = f"""{DAYS},
candidates AS (
    SELECT office_id, tried::DATE AS anchor
    FROM days JOIN generate_series(DATE '2008-01-01', DATE '2014-02-07', INTERVAL 1 DAY) t(tried)
        ON isodow(tried) = day_of_week
    WHERE elapsed = 0
),
scores AS (
    SELECT office_id, anchor, count(*) FILTER (day_of_week < 6 AND NOT is_workday) AS conflicts
    FROM candidates JOIN days USING (office_id)
    LEFT JOIN work_calendar ON work_calendar.date_t = anchor + elapsed
    GROUP BY office_id, anchor
)"""

START_DATE_SEARCH = f"""
WITH {_SCORES}
SELECT * FROM scores QUALIFY rank() OVER (PARTITION BY office_id ORDER BY conflicts) = 1
"""

ANCHOR_SCORES = f"""
WITH {_SCORES}
SELECT *, min(conflicts) OVER (PARTITION BY office_id ORDER BY anchor) AS best_so_far FROM scores
"""

DATES_FROM_INFERRED_START = f"""
WITH {_SCORES},
chosen AS (
    SELECT office_id, first(anchor ORDER BY conflicts, anchor) AS anchor,
        list(conflicts ORDER BY conflicts)[2] - min(conflicts) AS margin
    FROM scores GROUP BY office_id
)
SELECT office_id, date_no, anchor, margin, anchor + elapsed AS date_t
FROM days JOIN chosen USING (office_id)
"""

TIMELINE_AUDIT = f"""
WITH {SPINE},
weekdays AS (
    SELECT office_id, date_no, count(DISTINCT day_of_week) AS seen FROM counts GROUP BY ALL
),
by_day AS (
    SELECT office_id, count(*) AS days, max(date_t) AS last_date,
        arg_min(day_of_week, date_no) = 2 AS start_fits,
        count(*) FILTER (dow_diff = 7) AS full_week_steps,
        max(date_no)::BIGINT - min(date_no) + 1 - count(*) AS skipped_numbers,
        count(*) FILTER (seen > 1) AS mixed_days
    FROM days JOIN weekdays USING (office_id, date_no) GROUP BY office_id
),
by_date AS (
    SELECT office_id,
        count(date_no) FILTER (isodow(date_t) < 6 AND NOT is_workday) AS conflicts,
        count(*) FILTER (date_no IS NULL AND {IS_WORKDAY}) AS missed_workdays
    FROM spine LEFT JOIN work_calendar USING (date_t) GROUP BY office_id
)
SELECT * FROM by_day JOIN by_date USING (office_id)
"""

CLOSURE_SPELLS = f"""
WITH {SPINE},
numbered AS (
    SELECT *, count(date_no) OVER (PARTITION BY office_id ORDER BY date_t) AS spell FROM spine
)
SELECT office_id, min(date_t) AS first_date, max(date_t) AS last_date, count(*)::INT AS days,
    (count(*) FILTER ({IS_WORKDAY}))::INT AS workdays
FROM numbered LEFT JOIN work_calendar USING (date_t)
WHERE date_no IS NULL GROUP BY office_id, spell
"""

SHIPMENT_DATE_ROUND_TRIP = """
WITH shipping_days AS (
    SELECT p_brand, l_shipdate::DATE AS true_date, count(*) AS lines
    FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE p_brand IS NOT NULL AND l_shipdate IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT *, row_number() OVER in_order AS place, true_date - lag(true_date) OVER in_order AS gap
    FROM shipping_days WINDOW in_order AS (PARTITION BY p_brand ORDER BY true_date)
),
losses AS (
    SELECT *, coalesce(sum((gap - 1) // 7) OVER (PARTITION BY p_brand ORDER BY place), 0)::INT
        AS weeks_lost
    FROM gaps
)
SELECT p_brand, place::INT AS date_no, true_date, true_date - 7 * weeks_lost AS date_t, lines,
    weeks_lost
FROM losses
"""
