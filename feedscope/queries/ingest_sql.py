"""DuckDB reference SQL for the queries in `ingest`."""

from feedscope.queries.shared_sql import LOGS_CTE

EVENT_STORE_LOAD = f"""
WITH {LOGS_CTE}
SELECT product, date AS event_date, count(*) AS row_count, count(DISTINCT user_id) AS users,
       count(DISTINCT post_id) + count(DISTINCT reciever_id) AS targets,
       min(time) AS first_time, max(time) AS last_time
FROM activity GROUP BY ALL"""

FEED_EXPORT_INGEST = r"""
WITH split AS (
    SELECT line_id, [nullif(field, '\N') FOR field IN string_split(line_text, chr(9))] AS f
    FROM feed_export
), checked AS (
    SELECT *, CASE
        WHEN f IS NULL OR len(f) <> 9 THEN 'field_count'
        WHEN f[1] IS NULL OR f[4] IS NULL THEN 'missing_key'
        WHEN list_bool_or([NOT regexp_full_match(x, '-?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL
                           FOR x IN [f[1], f[2]] IF x IS NOT NULL])
          OR list_bool_or([NOT regexp_full_match(x, '-?[0-9]+') OR TRY_CAST(x AS INT) IS NULL
                           FOR x IN [f[5], f[6], f[9]] IF x IS NOT NULL]) THEN 'bad_number'
        WHEN NOT regexp_full_match(f[4], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
          OR TRY_CAST(f[4] AS TIMESTAMP)::VARCHAR IS DISTINCT FROM f[4] THEN 'bad_time'
        ELSE 'ok' END AS status
    FROM split
)
SELECT line_id, status, v[1]::BIGINT AS user_id, v[2]::BIGINT AS post_id, v[3] AS action,
       v[4]::TIMESTAMP AS time, v[5]::INT AS gender, v[6]::INT AS age, v[7] AS os, v[8] AS source,
       v[9]::INT AS exp_group
FROM (SELECT *, if(status = 'ok', f, NULL) AS v FROM checked)"""

SQL_PRODUCT_OVERLAP = f"""
WITH {LOGS_CTE}, sizes AS (
    SELECT date, count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (product = 'feed') AS readers,
           count(DISTINCT user_id) FILTER (product = 'messages') AS writers
    FROM activity GROUP BY ALL
)
SELECT date, users - writers AS feed_only, users - readers AS messages_only,
       readers + writers - users AS both_products
FROM sizes"""

EVENT_QUALITY_DAILY = f"""
WITH {LOGS_CTE}, cells AS (
    SELECT product, date, 'gender' AS column_name, gender::VARCHAR AS value, gender IN (0, 1) AS ok
    FROM activity
    UNION ALL SELECT product, date, 'os', os, os IN ('iOS', 'Android') FROM activity
    UNION ALL SELECT product, date, 'source', source, source IN ('ads', 'organic') FROM activity
    UNION ALL SELECT 'feed', date, 'action', action, action IN ('view', 'like') FROM feed
)
SELECT product, date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (NOT ok) AS unexpected_count,
       count(DISTINCT value) FILTER (NOT ok) AS unexpected_values
FROM cells GROUP BY ALL"""

DUPLICATE_ROWS = f"""
WITH {LOGS_CTE}
SELECT product, date, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS duplicated_count,
       duplicated_count / row_count AS duplicated_pct, max(copies) AS max_copies
FROM (SELECT *, count(*) AS copies FROM activity GROUP BY ALL) GROUP BY product, date"""

_FEED_TYPES = {
    "user_id": "bigint",
    "post_id": "bigint",
    "action": "string",
    "time": "timestamp",
    "gender": "int",
    "age": "int",
    "os": "string",
    "source": "string",
    "exp_group": "int",
}


def _column_profile_sql(column: str, data_type: str) -> str:
    to_string_template = (
        "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"
        if data_type == "timestamp"
        else "{}::VARCHAR"
    )
    return f"""
SELECT '{column}' AS column_name, '{data_type}' AS column_type, count({column}) AS row_count,
       count(DISTINCT {column}) AS unique_count, count(*) - count({column}) AS nan_count,
       nan_count / nullif(count(*), 0) AS nan_pct,
       (SELECT repeats FROM repeated) AS duplicated_count,
       (SELECT repeats FROM repeated) / nullif(count(*), 0) AS duplicated_pct,
       {to_string_template.format(f"min({column})")} AS min_value, {to_string_template.format(f"max({column})")} AS max_value,
       {f"avg({column})" if "int" in data_type else "NULL"} AS mean
FROM feed"""


FEED_PROFILE = f"""
WITH {LOGS_CTE}, repeated AS (
    SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed)) AS repeats FROM feed
)
SELECT *, (row_number() OVER (ORDER BY nan_count DESC, column_name))::INT AS place
FROM ({" UNION ALL".join(_column_profile_sql(*field) for field in _FEED_TYPES.items())})"""
