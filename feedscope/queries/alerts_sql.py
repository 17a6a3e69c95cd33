"""DuckDB reference SQL for the queries in `alerts`."""

from feedscope.queries.shared_sql import LIKES, LOGS_CTE, VIEWS

_FEED_METRICS = "users_feed, views, likes"
_MESSAGE_METRICS = (
    "users_messages, messages, receivers, "
    "messages_organic, messages_ads, messages_ios, messages_android"
)
_METRICS = f"{_FEED_METRICS}, {_MESSAGE_METRICS}"
_CLOSED_SLOT_FILTER = "ts < '2022-07-27 18:00'"

# The ten metrics for every slot with a row in either log.
SLOTS_CTE = f"""{LOGS_CTE}, slots AS (
    SELECT ts, count(DISTINCT user_id) FILTER (product = 'feed') AS users_feed,
           {VIEWS} AS views, {LIKES} AS likes,
           count(DISTINCT user_id) FILTER (product = 'messages') AS users_messages,
           count(*) FILTER (product = 'messages') AS messages,
           count(DISTINCT reciever_id) AS receivers,
           count(*) FILTER (product = 'messages' AND source = 'organic') AS messages_organic,
           count(*) FILTER (product = 'messages' AND source = 'ads') AS messages_ads,
           count(*) FILTER (product = 'messages' AND os = 'iOS') AS messages_ios,
           count(*) FILTER (product = 'messages' AND os = 'Android') AS messages_android
    FROM activity GROUP BY ts
)"""


def slot_metrics_sql(closed_slot_filter: str) -> str:
    """Build SQL for the slots that match `closed_slot_filter` and have rows in both logs."""
    return f"""
WITH {SLOTS_CTE} SELECT ts, ts::DATE AS date, strftime(ts, '%H:%M') AS hm, {_METRICS}
FROM slots WHERE {closed_slot_filter} AND users_feed > 0 AND messages > 0"""


def metric_series_sql(slots_sql: str) -> str:
    """Build SQL that unpivots slot metrics into (metric, ts, value) rows."""
    return f"""
SELECT metric, ts, value::DOUBLE AS value
FROM ({slots_sql}) UNPIVOT (value FOR metric IN ({_METRICS}))"""


def _bands_sql(
    series_sql: str, by: str, after: int = 0, a: str = "4", n: int = 5
) -> str:
    window_spec = f"PARTITION BY {by} ORDER BY ts"
    return f"""
SELECT *, avg(q25 - {a} * (q75 - q25)) OVER near AS low,
       avg(q75 + {a} * (q75 - q25)) OVER near AS up,
       CASE WHEN value < low THEN 'drop' WHEN value > up THEN 'spike' END AS side
FROM (
    SELECT *, if(count(value) OVER past = {n}, quantile_disc(value, 0.25) OVER past, NULL) AS q25,
           if(count(value) OVER past = {n}, quantile_disc(value, 0.75) OVER past, NULL) AS q75,
           abs(1 - value / nullif(lag(value) OVER ({window_spec}), 0)) AS deviation
    FROM ({series_sql}) WINDOW past AS ({window_spec} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)
) WINDOW near AS ({window_spec} ROWS BETWEEN {n // 2} PRECEDING AND {after} FOLLOWING)"""


def breaches_sql(series_sql: str, by: str = "metric") -> str:
    """Build SQL that selects the points outside their trailing anomaly band."""
    return f"""
SELECT {by}, ts, value, low, up, side, deviation
FROM ({_bands_sql(series_sql, by)}) WHERE side IS NOT NULL"""


SLOT_METRICS = slot_metrics_sql(_CLOSED_SLOT_FILTER)
_SERIES = metric_series_sql(SLOT_METRICS)

FEED_SLOT_METRICS = f"""
WITH {SLOTS_CTE} SELECT ts, {_FEED_METRICS} FROM slots WHERE {_CLOSED_SLOT_FILTER} AND users_feed > 0"""

MESSAGE_SLOT_METRICS = f"""
WITH {SLOTS_CTE} SELECT ts, {_MESSAGE_METRICS} FROM slots WHERE {_CLOSED_SLOT_FILTER} AND messages > 0"""

ALERT_SCAN = f"""
SELECT metric, ts, value, low, up, coalesce(side, 'ok') AS verdict, deviation
FROM ({_bands_sql(_SERIES + " WHERE ts >= '2022-07-26'", "metric")}) QUALIFY ts = max(ts) OVER ()"""

ALERT_CHARTS = f"""
SELECT metric, ts, (row_number() OVER (PARTITION BY metric ORDER BY ts))::INT AS point_no,
       strftime(ts, '%d-%H') AS label, value, low, up, verdict AS side
FROM ({_bands_sql(_SERIES + " WHERE ts >= '2022-07-26'", "metric", after=2)})
JOIN (SELECT metric, verdict FROM ({ALERT_SCAN}) WHERE verdict <> 'ok') USING (metric)"""

ANOMALY_BANDS = f"""
SELECT metric, ts, value, q25, q75, q75 - q25 AS iqr, low, up
FROM ({_bands_sql(_SERIES, "metric", after=2)})"""

ALERT_REPLAY = breaches_sql(_SERIES)

_FILLED_SLOTS = f"""
WITH {SLOTS_CTE}, spine AS (
    SELECT unnest(range(min(ts), TIMESTAMP '2022-07-27 18:00', INTERVAL 15 MINUTES)) AS ts
    FROM slots
)
SELECT ts, {", ".join(f"coalesce({metric}, 0) AS {metric}" for metric in _METRICS.split(", "))}
FROM spine LEFT JOIN slots USING (ts)"""

ALERT_REPLAY_FILLED = breaches_sql(metric_series_sql(_FILLED_SLOTS))

ALERT_INCIDENTS = f"""
WITH changes AS (
    SELECT *, side IS DISTINCT FROM lag(side) OVER (PARTITION BY metric ORDER BY ts) AS changed
    FROM ({_bands_sql(_SERIES, "metric")})
), runs AS (SELECT *, sum(changed::INT) OVER (PARTITION BY metric ORDER BY ts) AS run FROM changes)
SELECT metric, min(ts) AS first_ts, max(ts) AS last_ts, side, count(*) AS slots,
       max(if(side = 'drop', low - value, value - up)) AS max_excess
FROM runs WHERE side IS NOT NULL GROUP BY metric, side, run"""

ALERT_CAUSES = f"""
WITH {LOGS_CTE}, parts AS (
    SELECT ts AS slot, os, source, {VIEWS} AS views, {LIKES} AS likes,
           count(*) FILTER (product = 'messages') AS messages
    FROM activity GROUP BY ALL
), alerts AS (
    SELECT metric, ts, side, value - lag(value) OVER in_time AS change,
           unnest([ts, lag(ts) OVER in_time]) AS slot
    FROM ({_bands_sql(_SERIES, "metric")}) WINDOW in_time AS (PARTITION BY metric ORDER BY ts)
), moves AS (
    SELECT metric, ts, side, change, os, source,
           sum(if(slot = ts, part, -part))::DOUBLE AS segment_change
    FROM (FROM parts UNPIVOT (part FOR metric IN (views, likes, messages)))
    JOIN alerts USING (metric, slot) WHERE side IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT *, segment_change / nullif(change, 0) AS share FROM moves
QUALIFY 1 = row_number() OVER (
    PARTITION BY metric, ts
    ORDER BY if(side = 'drop', 1, -1) * segment_change, os NULLS FIRST, source NULLS FIRST
)"""

_BAND_WIDTHS = "unnest([2, 3, 4, 5, 6]) AS a"
_SWEEP_BANDS = " UNION ALL ".join(
    f"SELECT {n} AS n, * FROM ({_bands_sql('SELECT * FROM widened', 'metric, a', a='a', n=n)})"
    for n in (5, 9, 13)
)

ALERT_THRESHOLD_SWEEP = f"""
WITH widened AS (SELECT *, {_BAND_WIDTHS} FROM ({_SERIES})), settings AS (
    SELECT *, unnest([5, 9, 13]) AS n
    FROM (SELECT *, {_BAND_WIDTHS} FROM (SELECT unnest(string_split('{_METRICS}', ', ')) AS metric))
)
SELECT metric, a, n, count(low) AS judged, count(*) FILTER (side = 'drop') AS drops,
       count(*) FILTER (side = 'spike') AS spikes
FROM settings LEFT JOIN ({_SWEEP_BANDS}) USING (metric, a, n) GROUP BY ALL"""

_SEGMENT_SERIES = f"""
WITH {LOGS_CTE}, segments AS (
    SELECT os, source, ts, count(DISTINCT user_id) AS users_feed, {VIEWS} AS views, {LIKES} AS likes
    FROM feed WHERE {_CLOSED_SLOT_FILTER} GROUP BY ALL
)
SELECT os, source, metric, ts, value::DOUBLE AS value
FROM segments UNPIVOT (value FOR metric IN ({_FEED_METRICS}))"""

SEGMENT_ALERTS = breaches_sql(_SEGMENT_SERIES, "os, source, metric")

_POST_SERIES = f"""
WITH {LOGS_CTE} SELECT post_id, ts, count(*)::DOUBLE AS value
FROM feed WHERE {_CLOSED_SLOT_FILTER} AND action = 'view' AND post_id IS NOT NULL GROUP BY ALL"""

POST_VIEW_ALERTS = breaches_sql(_POST_SERIES, "post_id")

_HOURLY_SERIES = """
SELECT event_type, date_trunc('hour', ts) AS ts, avg(value) FILTER (isfinite(value)) AS value
FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2"""

EVENT_VALUE_BANDS = f"""
SELECT event_type, ts AS hour_start, value, q25, q75, low, up
FROM ({_bands_sql(_HOURLY_SERIES, "event_type", after=2)})"""
