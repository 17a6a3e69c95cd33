"""DuckDB reference SQL for the queries in `summary`."""

from feedscope.queries.shared_sql import LIKES, LOGS_CTE, VIEWS, with_late_rows

_PER_USER_CTE = f"""{LOGS_CTE}, user_feed AS (
    SELECT date AS event_date, user_id, gender, age, os, {VIEWS} AS views, {LIKES} AS likes
    FROM feed GROUP BY ALL
), sent AS (
    SELECT date AS event_date, user_id, count(reciever_id) AS messages_sent,
           count(DISTINCT reciever_id) AS users_sent
    FROM messages GROUP BY ALL
), received AS (
    SELECT date AS event_date, reciever_id AS user_id, count(*) AS messages_received,
           count(DISTINCT messages.user_id) AS users_received
    FROM messages WHERE reciever_id IS NOT NULL GROUP BY date, reciever_id
), senders AS (
    SELECT event_date, user_id, coalesce(messages_received, 0) AS messages_received, messages_sent,
           coalesce(users_received, 0) AS users_received, users_sent
    FROM sent LEFT JOIN received USING (event_date, user_id)
)"""


def _summary_sql(message_joins: str) -> str:
    unpivot_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS dimension, {name}::VARCHAR AS dimension_value, * FROM joined"
        for name in ("gender", "age", "os")
    )
    metrics = (
        "views likes messages_received messages_sent users_received users_sent".split()
    )
    sum_exprs = ", ".join(
        f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in metrics
    )
    return f"""
WITH {_PER_USER_CTE}, joined AS (SELECT * FROM user_feed {message_joins})
SELECT event_date, dimension, dimension_value, {sum_exprs}
FROM ({unpivot_sql}) WHERE dimension_value IS NOT NULL GROUP BY ALL"""


DAILY_DIMENSION_METRICS = _summary_sql("LEFT JOIN senders USING (event_date, user_id)")
DAILY_SUMMARY_BACKFILL = DAILY_DIMENSION_METRICS
DATABASE_SUMMARY_PUBLISH = DAILY_DIMENSION_METRICS
DAILY_SUMMARY_LOAD = (
    f"SELECT * FROM ({DAILY_DIMENSION_METRICS}) WHERE event_date = '2022-07-26'"
)
METRICS_BY_GENDER = (
    f"SELECT * FROM ({DAILY_DIMENSION_METRICS}) WHERE dimension = 'gender'"
)
METRICS_BY_AGE = f"SELECT * FROM ({DAILY_DIMENSION_METRICS}) WHERE dimension = 'age'"
METRICS_BY_OS = f"SELECT * FROM ({DAILY_DIMENSION_METRICS}) WHERE dimension = 'os'"

DAILY_SUMMARY_LATE_MERGE = f"""
SELECT *, event_date IN (SELECT make_timestamp(epoch_us(time))::DATE FROM late_feed_actions)
          AS refreshed
FROM ({with_late_rows(DAILY_DIMENSION_METRICS)})"""

SUMMARY_WITH_RECEIVERS = _summary_sql(
    "LEFT JOIN sent USING (event_date, user_id) LEFT JOIN received USING (event_date, user_id)"
)

SUMMARY_MESSAGE_AUDIT = f"""
WITH {_PER_USER_CTE}, sets AS (
    SELECT event_date, user_id, count(*) AS g FROM user_feed GROUP BY ALL
), counted AS (
    SELECT m.date AS event_date, m.reciever_id IS NOT NULL AS delivered,
           coalesce(a.g, 0) AS as_sent, if(s.user_id IS NULL, 0, coalesce(b.g, 0)) AS as_received
    FROM messages m
    LEFT JOIN sets a ON a.event_date = m.date AND a.user_id = m.user_id
    LEFT JOIN sets b ON b.event_date = m.date AND b.user_id = m.reciever_id
    LEFT JOIN sent s ON s.event_date = m.date AND s.user_id = m.reciever_id
)
SELECT event_date, count(*) FILTER (delivered) AS messages,
       count(*) FILTER (delivered AND as_sent = 0) AS sent_lost,
       sum(if(delivered, greatest(as_sent - 1, 0), 0))::BIGINT AS sent_extra,
       count(*) FILTER (delivered AND as_received = 0) AS received_lost,
       sum(if(delivered, greatest(as_received - 1, 0), 0))::BIGINT AS received_extra
FROM counted GROUP BY ALL"""

USER_FEED_DAILY = f"WITH {_PER_USER_CTE} SELECT * FROM user_feed"
MESSAGES_SENT = f"WITH {_PER_USER_CTE} SELECT * FROM sent"
MESSAGES_RECEIVED = f"WITH {_PER_USER_CTE} SELECT * FROM received"
USER_MESSAGE_DAILY = f"WITH {_PER_USER_CTE} SELECT * FROM senders"

USER_ACTIVITY_DAILY = f"""
WITH {_PER_USER_CTE} SELECT * FROM user_feed FULL JOIN senders USING (event_date, user_id)"""


def _grouping_set_sql(dimensions: str) -> str:
    group_keys = [
        name for name in ("gender", "age", "os") if name in dimensions.split(",")
    ]
    columns = ", ".join(
        c if c in group_keys else f"NULL AS {c}" for c in ("gender", "age", "os")
    )
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in ["date", *group_keys]
    )
    return f"""
SELECT date AS event_date, '{dimensions}' AS dimensions, {columns},
       count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes
FROM feed WHERE {not_null_filter} GROUP BY {", ".join(["date", *group_keys])}"""


DIMENSION_CUBE = f"WITH {LOGS_CTE}" + " UNION ALL".join(
    map(
        _grouping_set_sql,
        "all gender age os gender,age gender,os age,os gender,age,os".split(),
    )
)
