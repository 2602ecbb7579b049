"""DuckDB reference SQL for the queries in ``exploration`` that return exact results."""

from panelcast.queries.shared_sql import (
    BRANDS,
    COUNTS,
    DAY_TYPE,
    DAYS,
    EVENTS,
    SPINE,
    WEATHER,
)

EXPLORATION_REPORT = f"""
WITH {DAYS},
figures AS (
    SELECT office_id, count(*) AS history_rows, count(DISTINCT date_no) AS days,
        avg(cnt) AS mean_cnt, median(cnt) AS median_cnt, max(cnt) AS max_cnt,
        avg(cnt) FILTER (day_of_week < 6) AS weekday_mean,
        avg(cnt) FILTER (day_of_week >= 6) AS weekend_mean
    FROM counts GROUP BY office_id
),
modes AS (
    SELECT office_id, first(cnt ORDER BY n DESC, cnt) AS mode_cnt
    FROM (SELECT office_id, cnt, count(*) AS n FROM counts GROUP BY ALL) GROUP BY office_id
),
peaks AS (
    SELECT office_id, first(date_no ORDER BY total DESC, date_no) AS peak_date_no,
        max(total) AS peak_total
    FROM undated GROUP BY office_id
),
asked AS (
    SELECT office_id, count(*) AS n
    FROM (SELECT DISTINCT * FROM horizon_keys WHERE stage = 'A') GROUP BY office_id
)
SELECT office_id, history_rows, coalesce(n, 0) AS horizon_rows, days, mean_cnt, median_cnt,
    max_cnt, mode_cnt, weekday_mean, weekend_mean, peak_date_no, peak_total
FROM figures JOIN modes USING (office_id) JOIN peaks USING (office_id)
LEFT JOIN asked USING (office_id)
"""

DESCRIBE_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS n, avg({name}) AS mean,
        stddev_samp({name}) AS std, min({name})::DOUBLE AS min,
        quantile_cont({name}::DOUBLE, 0.25) AS q1, quantile_cont({name}::DOUBLE, 0.5) AS median,
        quantile_cont({name}::DOUBLE, 0.75) AS q3, max({name})::DOUBLE AS max
    FROM registrations""" for name in ("date_no", "day_of_week", "brand", "cnt"))

PROFILE_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT table_name, column_name, ordinal_position::INT AS position,
        CASE WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'VARCHAR' THEN 'string'
             WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(data_type) END
            AS type_name,
        (SELECT count(*) FROM {table}) AS n_rows, non_missing
    FROM information_schema.columns
    JOIN (
        UNPIVOT (SELECT count(nullif(ltrim(COLUMNS(*)::VARCHAR, '-'), 'nan')) FROM {table})
        ON COLUMNS(*) INTO NAME column_name VALUE non_missing
    ) USING (column_name)
    WHERE table_name = '{table}'"""
    for table in (
        "registrations",
        "horizon_keys",
        "released_counts",
        "forecast_requests",
        "monthly_volumes",
    )
)

DATASET_SIZES = """
WITH tagged AS (
    SELECT office_id, 'history' AS dataset, date_no FROM registrations
    UNION ALL
    SELECT office_id, 'horizon_' || lower(stage), date_no FROM horizon_keys
    WHERE stage IN ('A', 'B')
),
sizes AS (
    SELECT office_id, dataset, count(*) AS n_rows, count(DISTINCT date_no) AS days
    FROM tagged GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY office_id) AS share,
    sum(n_rows) OVER (PARTITION BY dataset) / sum(n_rows) OVER () AS overall_share
FROM sizes
"""

BOX_PLOT_SUMMARY = """
WITH offices AS (
    SELECT office_id, count(*) AS n, list(cnt::DOUBLE ORDER BY cnt) AS sorted
    FROM registrations WHERE cnt IS NOT NULL GROUP BY office_id
),
ranked AS (
    SELECT *, [least(greatest((n + 1) * k / 4, 1), n) FOR k IN [1, 2, 3]] AS ranks FROM offices
),
figures AS (
    SELECT *, [sorted[floor(r)::INT] * (1 - r % 1) + sorted[ceil(r)::INT] * (r % 1)
               FOR r IN ranks] AS q
    FROM ranked
)
SELECT office_id, n, sorted[1] AS min, q[1] AS q1, q[2] AS median, q[3] AS q3, sorted[n] AS max
FROM figures
"""

COUNT_FREQUENCIES = f"""
WITH {COUNTS},
shares AS (
    SELECT cnt, count(*) AS n, count(*) / (SELECT count(*) FROM counts) AS share
    FROM counts GROUP BY cnt
)
SELECT *, if(count(*) OVER recent = 30, avg(share) OVER recent, NULL) AS smoothed
FROM shares WINDOW recent AS (ORDER BY cnt ROWS 29 PRECEDING)
"""

FREQUENCY_MARKERS = f"""
WITH {COUNTS},
frequencies AS (SELECT office_id, cnt, count(*) AS n FROM counts GROUP BY ALL),
smoothed AS (
    SELECT *, if(count(*) OVER recent = 30, sum(n) OVER recent, NULL) AS mass
    FROM frequencies WINDOW recent AS (PARTITION BY office_id ORDER BY cnt ROWS 29 PRECEDING)
)
SELECT office_id, count(*) AS distinct_values, sum(n) / count(*) AS mean_frequency,
    max(mass) / sum(n) / 30 AS peak_smoothed,
    first(cnt ORDER BY mass DESC, cnt) FILTER (mass IS NOT NULL) AS peak_cnt
FROM smoothed GROUP BY office_id
"""

COUNT_HISTOGRAM = f"""
WITH {COUNTS},
bins AS (
    SELECT unnest(range(1, 31))::INT AS bin, min(cnt) AS low, max(cnt) - min(cnt) AS span
    FROM counts HAVING count(*) > 0
)
SELECT bin, low + (bin - 1) * span / 30 AS lower_edge, low + bin * span / 30 AS upper_edge,
    (SELECT count(*) FROM counts
     WHERE (30 * (cnt - low) > (bin - 1) * span OR bin = 1) AND 30 * (cnt - low) <= bin * span) AS n
FROM bins
"""

WEEKDAY_STATS = f"""
WITH {COUNTS},
by_count AS (
    SELECT office_id, day_of_week, count(*) AS n, min(cnt) AS min_cnt, max(cnt) AS max_cnt,
        avg(cnt) AS mean_cnt
    FROM counts GROUP BY ALL
),
by_day AS (
    SELECT office_id, day_of_week, count(*) AS days, min(total) AS min_total,
        max(total) AS max_total, avg(total) AS mean_total
    FROM (
        SELECT office_id, day_of_week, date_no, sum(cnt)::BIGINT AS total FROM counts GROUP BY ALL
    ) GROUP BY ALL
)
SELECT * FROM by_count JOIN by_day USING (office_id, day_of_week)
"""

WEEKDAY_SERIES = f"""
WITH {COUNTS}
SELECT office_id, date_no, brand, day_of_week, cnt,
    row_number() OVER (PARTITION BY day_of_week ORDER BY office_id, date_no, brand) - 1 AS position
FROM counts
"""

PREVIEW_ROWS = f"""
WITH {COUNTS},
numbered AS (
    SELECT row_number() OVER (ORDER BY office_id, date_no, brand) - 1 AS position, office_id,
        date_no, brand, day_of_week, cnt
    FROM counts
)
SELECT 'head' AS section, * FROM numbered WHERE position < 5
UNION ALL SELECT 'tail', * FROM numbered WHERE position >= (SELECT count(*) - 5 FROM counts)
UNION ALL SELECT 'slice', * FROM numbered WHERE position BETWEEN 380 AND 419
"""

OPENING_SERIES = f"""
WITH {DAYS}
SELECT office_id,
    (row_number() OVER (PARTITION BY office_id ORDER BY date_no, brand) - 1)::INT AS position,
    strftime(date_t, '%Y/%m/%d') AS date_text, cnt, brand::VARCHAR AS brand_text
FROM dated_counts QUALIFY position < 50
"""

BRAND_GROUP_TOTALS = f"""
WITH {COUNTS},
totals AS (
    SELECT office_id, date_no,
        CASE WHEN brand IN (1, 2, 3, 6, 7) THEN 'b12367' WHEN brand IN (4, 10) THEN 'b410'
             ELSE 'b' || brand END AS brand_group,
        count(*) AS brands, sum(cnt)::BIGINT AS total_cnt
    FROM counts GROUP BY ALL
)
SELECT *, total_cnt / nullif(sum(total_cnt) OVER (PARTITION BY office_id, date_no), 0) AS share
FROM totals
"""

DAY_KIND_EFFECT = f"""
WITH {SPINE},
kinds AS (
    SELECT office_id, {DAY_TYPE} AS day_kind, count(*) AS dates, avg(total) AS mean_total
    FROM spine LEFT JOIN work_calendar USING (date_t) GROUP BY ALL
),
workdays AS (SELECT office_id, mean_total AS usual FROM kinds WHERE day_kind = 'workday')
SELECT kinds.*, mean_total / nullif(usual, 0) AS ratio
FROM kinds LEFT JOIN workdays USING (office_id)
"""

FESTIVAL_WINDOW_PROFILE = f"""
WITH {SPINE}, {EVENTS}
SELECT event_name, (spine.date_t - named_events.date_t)::INT AS offset_days,
    count(*) AS office_days, avg(total) AS mean_total
FROM spine JOIN named_events
    ON spine.date_t BETWEEN named_events.date_t - 14 AND named_events.date_t + 14
GROUP BY ALL
"""

DAILY_AUTOCORRELATION = f"""
WITH {SPINE},
later AS (SELECT *, unnest(range(1, 15) || [28, 364, 365])::INT AS lag_days FROM spine)
SELECT later.office_id, lag_days, count(earlier.total) AS pairs,
    nullif(corr(earlier.total, later.total), 'nan') AS correlation
FROM later LEFT JOIN spine earlier
    ON earlier.office_id = later.office_id AND earlier.date_t = later.date_t - lag_days
GROUP BY ALL
"""

BRAND_CORRELATION = f"""
WITH {DAYS}, {BRANDS},
filled AS (
    SELECT office_id, date_no, brand, cnt
    FROM undated JOIN brands ON true LEFT JOIN counts USING (office_id, date_no, brand)
)
SELECT office_id, a.brand AS brand_a, b.brand AS brand_b, count(*) AS days,
    count(a.cnt + b.cnt) AS days_together,
    nullif(corr(coalesce(a.cnt, 0), coalesce(b.cnt, 0)), 'nan') AS correlation
FROM filled a JOIN filled b USING (office_id, date_no) WHERE a.brand < b.brand GROUP BY ALL
"""

WEATHER_EFFECT = f"""
WITH {DAYS}, {WEATHER}
SELECT office_id,
    CASE WHEN rain_mm = 0 THEN 'dry' WHEN rain_mm < 10 THEN 'light' ELSE 'heavy' END AS rain_class,
    count(*) AS days, avg(total) AS mean_total
FROM days JOIN weather USING (office_id, date_t) WHERE day_of_week < 6 AND rain_mm >= 0 GROUP BY ALL
"""
