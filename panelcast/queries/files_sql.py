"""DuckDB reference SQL for the queries in ``files``."""

from panelcast.queries.shared_sql import (
    FIRST_PREDICTIONS,
    LINES,
    TAB_LINES,
    INTEGER_COUNT,
)

READ_HISTORY_FILES = f"""
WITH {TAB_LINES}
SELECT file_id, office_id, kind, numbers[1] AS date_no, numbers[2] AS day_of_week,
    numbers[3] AS brand, numbers[4]::BIGINT AS cnt
FROM tab_lines WHERE kind IN ('history', 'horizon') AND reason IS NULL
"""

READ_HEADERLESS_FILES = f"""
WITH {TAB_LINES}
SELECT file_id, office_id, kind, numbers[1] AS date_no, numbers[2] AS brand,
    numbers[3]::BIGINT AS cnt
FROM tab_lines WHERE kind IN ('released', 'requests') AND reason IS NULL
"""

_FIELD_AND_COMMA = '("(?:[^"]|"")*"|[^",]*),'

READ_VOLUME_FILES = f"""
WITH {LINES},
well_formed AS (
    SELECT file_id, office_id, is_first,
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(line || ',', '{_FIELD_AND_COMMA}', 1)] AS fields
    FROM lines WHERE kind = 'volumes' AND regexp_full_match(line || ',', '({_FIELD_AND_COMMA})+')
),
headers AS (
    SELECT file_id, fields AS titles FROM well_formed
    WHERE is_first AND list_sort([f FOR f IN fields IF f IN ('month', 'sale_quantity', 'year')])
        = ['month', 'sale_quantity', 'year']
),
picked AS (
    SELECT file_id, office_id, fields[list_position(titles, 'year')] AS year_text,
        fields[list_position(titles, 'month')] AS month_text,
        fields[list_position(titles, 'sale_quantity')] AS quantity_text
    FROM well_formed JOIN headers USING (file_id) WHERE NOT is_first AND len(fields) = len(titles)
)
SELECT file_id, office_id, year_text::INT AS sale_year, month_text::INT AS sale_month,
    nullif(quantity_text, '')::DOUBLE AS sale_quantity
FROM picked
WHERE regexp_full_match(year_text, '[0-9]{{1,9}}') AND regexp_full_match(month_text, '[0-9]{{1,9}}')
    AND regexp_full_match(quantity_text, '(-?[0-9]+([.][0-9]+)?)?')
"""

# Matches a CSV field, even a malformed one, up to the next delimiter or the end of the record.
_ANY_FIELD = r'(?:"(?:[^"]|"")*"(?:[^",\n][^,\n]*)?|[^",\n][^,\n]*|)'

READ_CSV_INFERRED = rf"""
WITH texts AS (
    SELECT file_id, [regexp_replace(r, '\r?\n$', '') FOR r IN regexp_extract_all(
        regexp_replace(body, '^\x{{FEFF}}', '') || chr(10),
        '{_ANY_FIELD}(?:,{_ANY_FIELD})*\n|(?s:.+)')] AS records
    FROM inbox_files WHERE kind = 'volumes'
),
records AS (
    SELECT file_id, place, record, place = min(place) OVER (PARTITION BY file_id) AS is_first
    FROM (SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS place
          FROM texts)
    WHERE record <> ''
),
well_formed AS (
    SELECT file_id, place, is_first,
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(record || ',', '{_FIELD_AND_COMMA}', 1)] AS fields
    FROM records WHERE regexp_full_match(record || ',', '({_FIELD_AND_COMMA})+')
),
kept AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY r.place) AS record_no,
        r.fields, h.fields AS titles
    FROM well_formed r JOIN well_formed h USING (file_id)
    WHERE h.is_first AND NOT r.is_first AND len(r.fields) = len(h.fields)
),
cells AS (
    SELECT file_id, record_no, column_name,
        if(len([t FOR t IN titles IF t = column_name]) = 1,
           nullif(nullif(fields[list_position(titles, column_name)], ''), 'n/a'), NULL) AS cell
    FROM kept, unnest(['sale_quantity', 'year', 'month', 'dealers', 'remark']) wanted(column_name)
),
types AS (
    SELECT column_name, CASE
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}([.][0-9]+)?')) THEN 'double'
        ELSE 'string' END AS inferred_type
    FROM cells GROUP BY column_name
)
SELECT file_id, record_no, column_name, inferred_type,
    if(inferred_type = 'bigint', cell, NULL)::BIGINT AS long_value,
    if(inferred_type = 'double', cell, NULL)::DOUBLE AS double_value,
    if(inferred_type = 'string', cell, NULL) AS text_value
FROM cells JOIN types USING (column_name)
"""

QUARANTINE_FILE_LINES = f"""
WITH {TAB_LINES}
SELECT file_id, line_no, office_id, reason, line FROM tab_lines
WHERE kind IN ('history', 'horizon', 'released', 'requests') AND reason IS NOT NULL
"""

CHECK_RESULT_FILES = f"""
WITH {TAB_LINES},
result_lines AS (
    SELECT file_id, first_line, numbers, reason IS NULL AND numbers[3] >= 0 AS good
    FROM tab_lines WHERE kind = 'result'
),
files AS (SELECT file_id, office_id FROM inbox_files WHERE kind = 'result'),
given_keys AS (
    SELECT file_id, numbers[1] AS date_no, numbers[2] AS brand, count(DISTINCT numbers[3]) AS given
    FROM result_lines WHERE good GROUP BY ALL
),
wanted_keys AS (
    SELECT DISTINCT file_id, date_no, brand, true AS wanted
    FROM files JOIN forecast_requests USING (office_id)
),
keys AS (SELECT * FROM given_keys FULL JOIN wanted_keys USING (file_id, date_no, brand)),
line_checks AS (
    SELECT file_id, office_id, count(*) FILTER (good) AS good_lines,
        count(*) FILTER (NOT good) AS bad_lines,
        count(*) FILTER (first_line = concat_ws(chr(9), 'date', 'brand', 'cnt')) > 0 AS has_header
    FROM files LEFT JOIN result_lines USING (file_id) GROUP BY file_id, office_id
),
key_checks AS (
    SELECT file_id, count(*) FILTER (wanted AND given IS NULL) AS missing_keys,
        count(*) FILTER (given > 0 AND wanted IS NULL) AS extra_keys,
        count(*) FILTER (given > 1) AS conflicting_keys
    FROM files LEFT JOIN keys USING (file_id) GROUP BY file_id
)
SELECT *, bad_lines + missing_keys + extra_keys + conflicting_keys = 0 AS ok
FROM line_checks JOIN key_checks USING (file_id)
"""

WRITE_FORECAST_FILE = f"""
WITH {FIRST_PREDICTIONS}
SELECT request_id, office_id, date_no, brand, {INTEGER_COUNT} AS cnt,
    if(cnt_p IS NULL, NULL, count(cnt_p) OVER (PARTITION BY office_id ORDER BY request_id))
        AS line_no
FROM forecast_requests LEFT JOIN first_predictions USING (office_id, date_no, brand)
"""
