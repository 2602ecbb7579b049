"""DuckDB reference SQL for the expected results of the ``shipments`` queries."""

PANEL_FROM_KEY_TABLE = """
WITH keys AS (
    SELECT s_name AS series_key, r_name AS key_group
    FROM supplier LEFT JOIN nation ON s_nationkey = n_nationkey
        LEFT JOIN region ON n_regionkey = r_regionkey
    WHERE s_name IS NOT NULL QUALIFY s_suppkey = min(s_suppkey) OVER (PARTITION BY s_name)
),
flagged AS (
    SELECT series_key, key_group,
        list(coalesce(r_name = key_group, false) ORDER BY r_regionkey) AS group_flags
    FROM keys, region GROUP BY series_key, key_group
),
counts AS (
    SELECT s_name AS series_key, l_shipdate::DATE AS date_t, count(*) AS cnt
    FROM lineitem LEFT JOIN supplier ON l_suppkey = s_suppkey
    WHERE l_shipdate IS NOT NULL GROUP BY ALL
),
dates AS (
    SELECT unnest(generate_series(min(date_t), max(date_t), INTERVAL 1 DAY))::DATE AS date_t
    FROM counts
)
SELECT series_key, date_t, key_group, group_flags,
    date_t NOT IN (SELECT date_t FROM counts) AS is_filler, coalesce(cnt, 0) AS cnt
FROM flagged CROSS JOIN dates LEFT JOIN counts USING (series_key, date_t)
"""
