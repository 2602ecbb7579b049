"""DuckDB reference SQL for the queries in ``history``."""

from panelcast.queries.shared_sql import ACTUALS, COUNTS, HISTORY, LABELLED

_VALID = "day_of_week BETWEEN 1 AND 7 AND brand BETWEEN 1 AND 10 AND cnt >= 0"

CLEAN_REGISTRATIONS = f"""
WITH {COUNTS},
versions AS (
    SELECT office_id, date_no, brand, count(DISTINCT report_id) AS versions
    FROM registrations WHERE {_VALID} GROUP BY ALL
)
SELECT * FROM counts JOIN versions USING (office_id, date_no, brand)
"""

REGISTRATION_QUALITY = f"""
WITH {COUNTS},
judged AS (
    SELECT office_id,
        CASE WHEN row_number() OVER (PARTITION BY report_id) > 1 THEN 'repeat'
             WHEN coalesce(day_of_week, 0) NOT BETWEEN 1 AND 7 THEN 'bad_weekday'
             WHEN coalesce(brand, 0) NOT BETWEEN 1 AND 10 THEN 'bad_brand'
             WHEN coalesce(cnt, -1) < 0 THEN 'bad_count'
             WHEN report_id IN (SELECT report_id FROM counts) THEN 'kept'
             ELSE 'replaced' END AS verdict
    FROM registrations
)
SELECT office_id, verdict, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY office_id) AS share
FROM judged GROUP BY office_id, verdict
"""

FIRST_VALUES_PER_DAY = """
SELECT office_id, date_no,
    first(day_of_week ORDER BY report_id) FILTER (day_of_week IS NOT NULL) AS day_of_week,
    first(brand ORDER BY report_id) FILTER (brand IS NOT NULL) AS brand,
    (first(cnt ORDER BY report_id) FILTER (cnt IS NOT NULL))::BIGINT AS cnt,
    count(DISTINCT report_id) AS reports, count(DISTINCT day_of_week) AS weekdays_seen
FROM registrations GROUP BY office_id, date_no
"""

UPSERT_COUNTS_TABLE = f"""
WITH offered AS (
    SELECT CASE WHEN received_at < TIMESTAMP '2018-04-16' THEN 1
                WHEN received_at < TIMESTAMP '2018-05-01' THEN 2 ELSE 3 END AS batch,
        office_id, date_no, brand, max(report_id) AS id, arg_max(cnt, report_id) AS amount
    FROM registrations WHERE {_VALID} GROUP BY ALL
),
stored_after AS (
    SELECT upto AS batch, office_id, date_no, brand, max(id) AS stored_id,
        arg_max(amount, id) AS stored_cnt
    FROM (SELECT *, unnest(range(batch, 4)) AS upto FROM offered)
    GROUP BY upto, office_id, date_no, brand
),
changes AS (
    SELECT offered.batch, office_id, count(*) FILTER (stored_id IS NULL) AS inserted,
        count(*) FILTER (id > stored_id) AS updated
    FROM offered
    LEFT JOIN (SELECT * REPLACE (batch + 1 AS batch) FROM stored_after)
        USING (batch, office_id, date_no, brand)
    GROUP BY ALL
)
SELECT changes.*, count(*) AS rows_after, sum(stored_cnt)::BIGINT AS total_after
FROM changes JOIN stored_after USING (batch, office_id) GROUP BY ALL
"""

MERGE_RELEASED_HISTORY = f"WITH {HISTORY} SELECT * FROM history"

LABEL_COVERAGE = f"""
WITH {COUNTS}, {ACTUALS},
asked_keys AS (
    SELECT DISTINCT office_id, date_no, brand, true AS asked FROM horizon_keys WHERE stage = 'A'
),
keys AS (
    SELECT office_id, date_no, brand, asked, cnt AS actual
    FROM asked_keys FULL JOIN actuals USING (office_id, date_no, brand)
)
SELECT office_id,
    count(*) FILTER (asked AND actual IS NOT NULL) AS labelled,
    count(*) FILTER (asked AND actual IS NULL) AS unlabelled,
    count(*) FILTER (asked IS NULL) AS unasked,
    count(*) FILTER (asked AND actual IS NOT NULL AND cnt IS NOT NULL) AS overlapping,
    count(*) FILTER (asked AND actual <> cnt) AS disagreeing
FROM keys LEFT JOIN counts USING (office_id, date_no, brand) GROUP BY office_id
"""

STACK_HISTORY_AND_HORIZON = f"""
WITH {COUNTS}, {LABELLED}
SELECT 'history' AS segment, office_id, date_no, brand, day_of_week, cnt FROM counts
UNION ALL
SELECT 'released', office_id, date_no, brand, day_of_week, cnt FROM labelled
QUALIFY row_number() OVER (PARTITION BY office_id ORDER BY date_no, brand) > 1
UNION ALL
SELECT DISTINCT 'horizon', office_id, date_no, brand, day_of_week, NULL FROM horizon_keys
WHERE stage = 'B' AND day_of_week BETWEEN 1 AND 7 AND brand BETWEEN 1 AND 10
"""
