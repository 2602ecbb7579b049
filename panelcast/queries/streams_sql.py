"""DuckDB reference SQL for the output of the ``streams`` jobs once all input is processed."""

from panelcast.queries.shared_sql import (
    ACTUALS,
    COUNTS,
    DAYS,
    LABELLED,
    RUN_PREDICTIONS,
    TAB_LINES,
)

STREAM_FILE_INGEST = f"""
WITH {TAB_LINES},
statuses AS (
    SELECT file_id, if(line = header, 'loaded', 'refused') AS found FROM split_lines WHERE is_first
)
SELECT file_id, files.office_id, coalesce(found, 'empty') AS status,
    count(line) FILTER (reason IS NULL) AS good_lines, count(reason) AS bad_lines,
    coalesce(sum(numbers[4]) FILTER (reason IS NULL), 0)::BIGINT AS total_cnt
FROM inbox_files files LEFT JOIN statuses USING (file_id) LEFT JOIN tab_lines USING (file_id)
WHERE files.kind = 'history' GROUP BY ALL
"""

STREAM_DAILY_TOTALS = f"""
WITH {COUNTS}
SELECT office_id, date_no, arg_min(day_of_week, brand) AS day_of_week, count(*) AS brands,
    sum(cnt)::BIGINT AS cnt, max(report_id) AS last_report_id
FROM counts GROUP BY office_id, date_no
"""

STREAM_DATE_RECOVERY = f"""
WITH {DAYS} SELECT office_id, date_no, day_of_week, dow_diff, date_t FROM days
"""

STREAM_LABEL_JOIN = f"""
WITH {LABELLED},
releases AS (
    SELECT office_id, date_no, brand, count(DISTINCT release_id) AS versions
    FROM released_counts WHERE cnt >= 0 GROUP BY ALL
)
SELECT office_id, date_no, brand, day_of_week, release_id, cnt, versions
FROM labelled JOIN releases USING (office_id, date_no, brand)
"""

STREAM_PREDICTION_ERROR = f"""
WITH {ACTUALS}, {RUN_PREDICTIONS}
SELECT run_name, office_id, count(*) AS pairs, avg((cnt_p - cnt) ** 2) AS mse
FROM predictions JOIN actuals USING (office_id, date_no, brand) GROUP BY ALL
"""
