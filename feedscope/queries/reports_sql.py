"""DuckDB reference SQL for the queries in `reports`."""

import re
from datetime import date, timedelta

from feedscope.queries.shared_sql import LIKES, LOGS_CTE, VIEWS

_DAILY_CTE = f"""{LOGS_CTE}, feed_kpis AS (
    SELECT date, count(DISTINCT post_id) AS posts, {VIEWS} AS views, {LIKES} AS likes,
           views + likes AS reactions, count(DISTINCT user_id) AS dau,
           100 * likes / nullif(views, 0) AS ctr, likes / dau AS likes_user
    FROM feed GROUP BY date
), message_kpis AS (
    SELECT date, count(DISTINCT user_id) AS dau_messages, count(*) AS messages,
           count(DISTINCT reciever_id) AS receivers, count(*) / dau_messages AS messages_per_user,
           receivers / dau_messages AS receivers_per_user
    FROM messages GROUP BY date
), audience AS (
    SELECT date, count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (os = 'iOS') AS users_ios,
           count(DISTINCT user_id) FILTER (os = 'Android') AS users_android,
           count(DISTINCT user_id) FILTER (source = 'ads') AS ads,
           count(DISTINCT user_id) FILTER (source = 'organic') AS organic,
           count(DISTINCT user_id) FILTER (gender = 0) AS gender_0,
           count(DISTINCT user_id) FILTER (gender = 1) AS gender_1
    FROM activity GROUP BY date
), first_ever AS (
    SELECT user_id, source, min(date) AS first_date FROM activity GROUP BY ALL
), first_lately AS (
    SELECT user_id, source, min(date) AS first_date
    FROM activity WHERE date BETWEEN '2022-03-29' AND '2022-07-26' GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM activity
)"""

_COUNTS = """users users_ios users_android ads organic gender_0 gender_1 new_users new_users_ads
new_users_organic posts views likes reactions dau dau_messages messages receivers""".split()

_RATES = ["ctr", "likes_user", "messages_per_user", "receivers_per_user"]

_HEADLINE_METRICS = """dau views likes likes_user reactions posts ctr dau_messages messages
messages_per_user users users_ios users_android new_users new_users_ads new_users_organic""".split()

_CHANGE_COLUMNS = """(now.value - before.value) / nullif(before.value, 0) AS change,
CASE sign(now.value - before.value) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END
AS trend"""


def _new_users_sql(first_seen_table: str) -> str:
    return f"""
SELECT first_date AS date, count(DISTINCT user_id) AS new_users,
       count(DISTINCT user_id) FILTER (source = 'ads') AS new_users_ads,
       count(DISTINCT user_id) FILTER (source = 'organic') AS new_users_organic
FROM {first_seen_table} GROUP BY first_date"""


def _report_sql(first_seen_table: str, join_type: str) -> str:
    return f"""
SELECT date, {", ".join(f"coalesce({name}, 0) AS {name}" for name in _COUNTS)},
       ctr, likes_user, messages_per_user, receivers_per_user
FROM calendar {join_type} audience USING (date) {join_type} ({_new_users_sql(first_seen_table)}) USING (date)
{join_type} feed_kpis USING (date) {join_type} message_kpis USING (date)"""


def _unpivot_sql(table: str, id_columns: str, metrics: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT {id_columns}, '{name}' AS metric, {name}::DOUBLE AS value FROM {table}"
        for name in metrics
    )


DAILY_REPORT = f"""
WITH {_DAILY_CTE} {_report_sql("first_lately", "JOIN")} WHERE date BETWEEN '2022-07-20' AND '2022-07-26'"""

DAILY_REPORT_DIGEST = f"""
WITH report AS (SELECT *, reactions + messages AS events FROM ({DAILY_REPORT})),
figures AS ({_unpivot_sql("report", "date", [*_HEADLINE_METRICS, "events"])}),
layout (line_no, section, metric, label, decimals) AS (VALUES
    (1, 'feed', 'dau', 'Active users', 0),
    (2, 'feed', 'views', 'Views', 0),
    (3, 'feed', 'likes', 'Likes', 0),
    (4, 'feed', 'likes_user', 'Likes per user', 1),
    (5, 'feed', 'reactions', 'Reactions', 0),
    (6, 'feed', 'posts', 'Posts', 0),
    (7, 'feed', 'ctr', 'Likes per hundred views', 1),
    (8, 'messages', 'dau_messages', 'Active senders', 0),
    (9, 'messages', 'messages', 'Messages', 0),
    (10, 'messages', 'messages_per_user', 'Messages per sender', 1),
    (11, 'overall', 'events', 'Events', 0),
    (12, 'overall', 'users', 'Active users', 0),
    (13, 'overall', 'users_ios', 'Active users on iOS', 0),
    (14, 'overall', 'users_android', 'Active users on Android', 0),
    (15, 'overall', 'new_users', 'New users', 0),
    (16, 'overall', 'new_users_ads', 'New users from ads', 0),
    (17, 'overall', 'new_users_organic', 'New organic users', 0)
), compared AS (
    SELECT now.*, {_CHANGE_COLUMNS}
    FROM figures now LEFT JOIN figures before
      ON before.date = now.date - 1 AND before.metric = now.metric AND now.metric <> 'events'
    WHERE now.date = '2022-07-26'
)
SELECT date, line_no, section, metric, value, change, trend, concat(
    label, ': ',
    coalesce(if(decimals = 1, value::VARCHAR::DECIMAL(30, 1)::VARCHAR, value::BIGINT::VARCHAR),
             'n/a'),
    ' (' || coalesce(if(change < 0, '-', '+') || abs(change * 100)::VARCHAR::DECIMAL(30, 2)
                     || '% ', '')
         || CASE trend WHEN 'up' THEN '▲' WHEN 'down' THEN '▼' WHEN 'flat' THEN '=' END || ')'
) AS line
FROM compared JOIN layout USING (metric)"""

_PANELS = [
    *(("feed", name, [name]) for name in ("dau", "views", "likes", "ctr")),
    *(
        ("messages", name, [name])
        for name in ("dau_messages", "messages", "messages_per_user")
    ),
    ("overall", "os", ["users", "users_ios", "users_android"]),
    ("overall", "gender", ["users", "gender_0", "gender_1"]),
    ("overall", "new_users", ["new_users", "new_users_ads", "new_users_organic"]),
    ("overall", "channel", ["users", "ads", "organic"]),
]
_SERIES = " UNION ALL ".join(
    _unpivot_sql("report", f"'{chart}' AS chart, '{panel}' AS panel, date", metrics)
    for chart, panel, metrics in _PANELS
)

DAILY_REPORT_CHARTS = f"""
WITH report AS ({DAILY_REPORT}) SELECT chart, panel, metric, date, value FROM ({_SERIES})"""

_MORNING_REPORT_RUN = f"""
SELECT DATE '2022-07-27' AS run_date, part, section, panel, metric, date, value, change, trend,
       line_no, line
FROM (
    WITH wide AS ({DAILY_REPORT})
    {_unpivot_sql("wide", "'report' AS part, date", [*_COUNTS, *_RATES])}
    UNION ALL BY NAME SELECT 'digest' AS part, * FROM ({DAILY_REPORT_DIGEST})
    UNION ALL BY NAME SELECT 'chart' AS part, chart AS section, * FROM ({DAILY_REPORT_CHARTS})
)"""


def _shift_dates_back_one_day(statement: str) -> str:
    def subtract_one_day(date_match: re.Match) -> str:
        return str(date.fromisoformat(date_match[0]) - timedelta(1))

    return re.sub(r"\d{4}-\d\d-\d\d", subtract_one_day, statement)


MORNING_REPORT = (
    f"{_shift_dates_back_one_day(_MORNING_REPORT_RUN)} UNION ALL {_MORNING_REPORT_RUN}"
)

DAILY_REPORT_FILLED = f"WITH {_DAILY_CTE} {_report_sql('first_ever', 'LEFT JOIN')}"

DAY_OVER_DAY = f"""
WITH {_DAILY_CTE}, report AS ({_report_sql("first_ever", "JOIN")}),
figures AS ({_unpivot_sql("report", "date", _HEADLINE_METRICS)})
SELECT now.*, before.value AS previous, {_CHANGE_COLUMNS}
FROM figures now
LEFT JOIN figures before ON before.date = now.date - 1 AND before.metric = now.metric"""

SEGMENT_DAILY_CHANGES = f"""
WITH {LOGS_CTE}, segments AS (
    SELECT date, os, source, gender, count(DISTINCT user_id) AS dau, {VIEWS} AS views,
           {LIKES} AS likes, 100 * likes / nullif(views, 0) AS ctr
    FROM feed GROUP BY 1, 2, 3, 4
), figures AS ({_unpivot_sql("segments", "date, os, source, gender", ["dau", "views", "likes", "ctr"])})
SELECT now.*, before.value AS previous, {_CHANGE_COLUMNS}
FROM figures now LEFT JOIN figures before
  ON before.date = now.date - 1 AND before.metric = now.metric
 AND before.os IS NOT DISTINCT FROM now.os AND before.source IS NOT DISTINCT FROM now.source
 AND before.gender IS NOT DISTINCT FROM now.gender"""

FEED_DAILY_KPIS = f"WITH {_DAILY_CTE} SELECT * FROM feed_kpis"
MESSAGE_DAILY_KPIS = f"WITH {_DAILY_CTE} SELECT * FROM message_kpis"
AUDIENCE_DAILY = f"WITH {_DAILY_CTE} SELECT * FROM audience"
FIRST_SEEN = f"WITH {_DAILY_CTE} SELECT * FROM first_lately"

TOP_POSTS_DAILY = f"""
WITH {LOGS_CTE}, posts AS (
    SELECT date, post_id, {VIEWS} AS views, {LIKES} AS likes,
           count(DISTINCT user_id) FILTER (action = 'view') AS viewers
    FROM feed WHERE post_id IS NOT NULL GROUP BY ALL
)
SELECT date, (row_number() OVER ranking)::INT AS place, post_id, views, likes, viewers,
       100 * likes / views AS ctr
FROM posts WHERE views > 0
WINDOW ranking AS (PARTITION BY date ORDER BY views DESC, likes DESC, post_id)
QUALIFY place <= 10"""

ACTIVE_USER_DAYS = f"""
WITH {LOGS_CTE}
SELECT date, user_id, os, source, gender, min(product) = 'feed' AS in_feed,
       max(product) = 'messages' AS in_messages
FROM activity GROUP BY ALL"""

NEW_USERS_DAILY = f"""
WITH {LOGS_CTE}, days AS (SELECT DISTINCT user_id, source, date FROM activity), returns AS (
    SELECT user_id, source, date AS first_date FROM days now
    WHERE NOT EXISTS (
        SELECT 1 FROM days before
        WHERE before.user_id = now.user_id AND before.source IS NOT DISTINCT FROM now.source
          AND before.date BETWEEN now.date - 119 AND now.date - 1
    )
) {_new_users_sql("returns")}"""

ROLLING_AUDIENCE = f"""
WITH {_DAILY_CTE}
SELECT c.date, count(DISTINCT user_id) FILTER (a.date = c.date) AS dau,
       count(DISTINCT user_id) FILTER (a.date > c.date - 7) AS wau, count(DISTINCT user_id) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM calendar c
LEFT JOIN (SELECT DISTINCT date, user_id FROM activity) a ON a.date BETWEEN c.date - 29 AND c.date
GROUP BY c.date"""

NEW_USER_RETENTION = f"""
WITH {_DAILY_CTE}, members AS (
    SELECT *, count(*) OVER (PARTITION BY first_date, source) AS cohort_users FROM first_ever
)
SELECT first_date AS cohort_date, m.source, (date - first_date)::INT AS day_offset, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM members m JOIN activity USING (user_id) WHERE date >= first_date GROUP BY 1, 2, 3, 4"""
