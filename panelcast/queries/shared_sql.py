"""DuckDB SQL for the intermediate tables shared by several reference queries.

Each constant is a list of common table expressions. They are kept as simple as possible and
implemented independently of the Spark operators, so that each can be validated against the other.
"""

COUNTS = """
counts AS (
    SELECT office_id, date_no, brand, report_id, day_of_week, cnt::BIGINT AS cnt
    FROM registrations
    WHERE day_of_week BETWEEN 1 AND 7 AND brand BETWEEN 1 AND 10 AND cnt >= 0
    QUALIFY row_number() OVER (PARTITION BY office_id, date_no, brand ORDER BY report_id DESC) = 1
)"""

ACTUALS = """
actuals AS (
    SELECT office_id, date_no, brand, release_id, cnt::BIGINT AS cnt
    FROM released_counts
    WHERE brand BETWEEN 1 AND 10 AND cnt >= 0
    QUALIFY row_number() OVER (PARTITION BY office_id, date_no, brand ORDER BY release_id DESC) = 1
)"""

BRANDS = "brands AS (SELECT range::INT AS brand FROM range(1, 11))"

DAY_ORDER_WINDOW = "OVER (PARTITION BY office_id ORDER BY date_no)"
STEP = (
    f"coalesce((day_of_week - lag(day_of_week) {DAY_ORDER_WINDOW} + 6) % 7 + 1, 0)::INT"
)
ELAPSED = f"(sum(dow_diff) {DAY_ORDER_WINDOW})::INT"

DAYS = f"""{COUNTS},
undated AS (
    SELECT office_id, date_no, arg_min(day_of_week, brand) AS day_of_week, sum(cnt)::BIGINT AS total
    FROM counts GROUP BY ALL
),
steps AS (SELECT *, {STEP} AS dow_diff FROM undated),
days AS (SELECT *, {ELAPSED} AS elapsed, DATE '2013-01-01' + {ELAPSED} AS date_t FROM steps),
dated_counts AS (SELECT counts.*, date_t FROM counts JOIN days USING (office_id, date_no))"""

_DATE_SERIES = (
    "unnest(generate_series(min(date_t), max(date_t), INTERVAL 1 DAY))::DATE AS date_t"
)

SPINE = f"""{DAYS},
spine AS (
    SELECT office_id, date_t, date_no, coalesce(total, 0) AS total
    FROM (SELECT office_id, {_DATE_SERIES} FROM days GROUP BY office_id)
    LEFT JOIN days USING (office_id, date_t)
)"""

IS_WORKDAY = "coalesce(is_workday, isodow(date_t) < 6)"
DAY_TYPE = f"""
    CASE WHEN isodow(date_t) < 6 THEN if({IS_WORKDAY}, 'workday', 'holiday')
         ELSE if({IS_WORKDAY}, 'worked_weekend', 'weekend') END"""

LABELLED = f"""{ACTUALS},
labelled AS (
    SELECT DISTINCT office_id, date_no, brand, day_of_week, cnt, release_id
    FROM horizon_keys JOIN actuals USING (office_id, date_no, brand)
    WHERE stage = 'A' AND day_of_week BETWEEN 1 AND 7
)"""

HISTORY = f"""{COUNTS}, {LABELLED},
history AS (
    SELECT office_id, date_no, brand, day_of_week, cnt, 'history' AS origin FROM counts
    UNION ALL
    SELECT office_id, date_no, brand, day_of_week, cnt, 'released'
    FROM labelled ANTI JOIN counts USING (office_id, date_no, brand)
)"""

TIMELINE = f"""{HISTORY},
both_rows AS (
    SELECT office_id, date_no, brand, day_of_week, cnt, false AS is_horizon FROM history
    UNION ALL
    SELECT office_id, date_no, brand, day_of_week, 0, true
    FROM horizon_keys
    JOIN (SELECT office_id, max(date_no) AS last_no FROM history GROUP BY ALL) USING (office_id)
    WHERE stage = 'B' AND day_of_week BETWEEN 1 AND 7 AND brand BETWEEN 1 AND 10
        AND date_no > last_no
),
both_days AS (
    SELECT office_id, date_no, is_horizon, arg_min(day_of_week, brand) AS day_of_week,
        sum(cnt)::BIGINT AS cnt
    FROM both_rows GROUP BY ALL
),
both_steps AS (
    SELECT *, if(is_horizon AND NOT lag(is_horizon) {DAY_ORDER_WINDOW}, 1, {STEP}) AS dow_diff
    FROM both_days
),
timeline AS (
    SELECT office_id, date_no, day_of_week, cnt, dow_diff,
        DATE '2013-01-01' + {ELAPSED} AS date_t, is_horizon
    FROM both_steps
)"""

PANEL = f"""{TIMELINE}, {BRANDS},
panel AS (
    SELECT office_id, date_t, brand, coalesce(date_no, 0) AS date_no,
        coalesce(dow_diff, 0) AS dow_diff, coalesce(history.cnt, 0) AS cnt,
        date_t > last_known AS is_horizon
    FROM (
        SELECT office_id, max(date_t) FILTER (NOT is_horizon) AS last_known, {_DATE_SERIES}
        FROM timeline GROUP BY office_id
    )
    JOIN brands ON true
    LEFT JOIN timeline USING (office_id, date_t)
    LEFT JOIN history USING (office_id, date_no, brand)
)"""

VOLUMES = """
volumes AS (
    SELECT DISTINCT office_id, sale_year, sale_month, sale_quantity,
        make_date(sale_year, sale_month, 1) AS month_start
    FROM monthly_volumes
    WHERE sale_year BETWEEN 2000 AND 2099 AND sale_month BETWEEN 1 AND 12
        AND isfinite(sale_quantity)
)"""

EXTENDED_VOLUMES = f"""{VOLUMES},
last_three AS (
    FROM volumes QUALIFY row_number() OVER (PARTITION BY office_id ORDER BY month_start DESC) <= 3
),
added_months AS (
    SELECT office_id, avg(sale_quantity) AS mean_quantity, unnest(generate_series(
        max(month_start) + INTERVAL 1 MONTH, TIMESTAMP '2017-11-01', INTERVAL 1 MONTH)) AS added
    FROM last_three GROUP BY office_id
),
extended AS (
    SELECT office_id, sale_year, sale_month, sale_quantity, false AS imputed FROM volumes
    UNION ALL
    SELECT office_id, year(added)::INT, month(added)::INT, mean_quantity, true FROM added_months
)"""

FEATURES = f"""{PANEL}, {EXTENDED_VOLUMES},
feature_rows AS (
    SELECT panel.office_id, date_t, date_no, cnt, is_horizon, brand, dow_diff,
        sale_year AS year, sale_month AS month, day(date_t)::INT AS day,
        (isodow(date_t) - 1)::INT AS dow, dayofyear(date_t)::INT AS doy,
        isodow(date_t) = 6 AS is_sa, isodow(date_t) = 7 AS is_su,
        (isodow(date_t) < 6 AND NOT {IS_WORKDAY})::INT AS is_holiday,
        isodow(date_t) >= 6 AND {IS_WORKDAY} AS is_wda,
        brand IN (1, 2, 3, 6, 7) AS is_b12367, brand IN (4, 10) AS is_b410,
        brand = 5 AS is_b5, brand = 8 AS is_b8, brand = 9 AS is_b9,
        sale_month = 1 AS is_jan, sale_month = 2 AS is_feb, sale_quantity
    FROM panel
    LEFT JOIN work_calendar USING (date_t)
    JOIN extended ON extended.office_id = panel.office_id
        AND sale_year = year(date_t) AND sale_month = month(date_t)
)"""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

EVENTS = f"""
named_events AS (
    SELECT DISTINCT date_t, translate(trim(event_name, ' '), {_LOWERCASE_TRANSLATE_ARGS}) AS event_name
    FROM special_days WHERE trim(event_name, ' ') <> ''
)"""

WEATHER = f"""
dated_readings AS (
    SELECT DISTINCT *, try_strptime(trim(date_text, ' '), '%Y-%m-%d')::DATE AS date_t
    FROM weather_days
    WHERE regexp_full_match(date_text, ' *[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} *')
),
weather AS (
    SELECT office_id, date_t,
        if(isfinite(temp_high), temp_high, NULL) AS temp_high,
        if(isfinite(temp_low), temp_low, NULL) AS temp_low,
        if(isfinite(rain_mm), rain_mm, NULL) AS rain_mm,
        nullif(translate(trim(sky, ' '), {_LOWERCASE_TRANSLATE_ARGS}), '') AS sky,
        count(*) OVER (PARTITION BY office_id, date_t) AS readings
    FROM dated_readings WHERE date_t >= DATE '1900-01-01'
    QUALIFY row_number() OVER (PARTITION BY office_id, date_t ORDER BY reading_id DESC) = 1
)"""

RUN_PREDICTIONS = """
predictions AS (
    FROM outside_predictions WHERE isfinite(cnt_p) AND abs(cnt_p) < 1e9
    QUALIFY row_number() OVER (
        PARTITION BY run_name, office_id, date_no, brand ORDER BY prediction_id) = 1
)"""

FIRST_PREDICTIONS = f"""{RUN_PREDICTIONS},
first_predictions AS (
    SELECT office_id, date_no, brand, arg_min(cnt_p, prediction_id) AS cnt_p
    FROM predictions GROUP BY ALL
)"""

INTEGER_COUNT = "if(trunc(cnt_p) < 0, 12, trunc(cnt_p))::BIGINT"

LINES = r"""
split_files AS (
    SELECT file_id, office_id, kind,
        string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(10)) AS raw_lines
    FROM inbox_files
),
all_lines AS (
    SELECT file_id, office_id, kind, generate_subscripts(raw_lines, 1)::INT AS line_no,
        regexp_replace(unnest(raw_lines), '\r$', '') AS line
    FROM split_files
),
lines AS (
    SELECT *, first(line) OVER in_file AS first_line, row_number() OVER in_file = 1 AS is_first
    FROM all_lines WHERE line <> '' WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
)"""

TAB_LINES = f"""{LINES},
split_lines AS (
    SELECT *, string_split(line, chr(9)) AS fields, replace(
        CASE kind WHEN 'history' THEN 'date day_of_week brand cnt'
                  WHEN 'horizon' THEN 'date day_of_week brand' END, ' ', chr(9)) AS header
    FROM lines
),
tab_lines AS (
    SELECT *, TRY_CAST(fields AS INT[]) AS numbers,
        CASE WHEN first_line <> header THEN 'header'
             WHEN len(fields) <> if(kind = 'history', 4, 3) THEN 'field_count'
             WHEN NOT list_bool_and([regexp_full_match(f, '-?[0-9]{{1,9}}') FOR f IN fields])
                 THEN 'not_integer' END AS reason
    FROM split_lines WHERE NOT (is_first AND line IS NOT DISTINCT FROM header)
)"""
