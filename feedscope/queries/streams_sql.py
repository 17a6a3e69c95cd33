"""DuckDB reference SQL for the exact queries in `streams`, which match their batch equivalents."""

from feedscope.queries.alerts_sql import (
    breaches_sql,
    metric_series_sql,
    slot_metrics_sql,
)
from feedscope.queries.experiments_sql import WELCH_TTEST
from feedscope.queries.reports_sql import FEED_DAILY_KPIS
from feedscope.queries.shared_sql import LOGS_CTE, with_late_rows
from feedscope.queries.summary_sql import DAILY_DIMENSION_METRICS

STREAM_SLOT_METRICS = slot_metrics_sql("ts < (SELECT max(ts) FROM slots)")
STREAM_ALERTS = breaches_sql(metric_series_sql(STREAM_SLOT_METRICS))
STREAM_DAILY_SUMMARY = DAILY_DIMENSION_METRICS
STREAM_FEED_KPIS = with_late_rows(FEED_DAILY_KPIS)
STREAM_EXPERIMENT_MONITOR = (
    f"SELECT * EXCLUDE (metric) FROM ({WELCH_TTEST}) WHERE metric = 'ctr'"
)

STREAM_FIRST_SEEN = f"""
WITH {LOGS_CTE}
SELECT user_id, source, time AS first_time, date AS first_date, product AS first_product
FROM activity QUALIFY row_number() OVER (PARTITION BY user_id, source ORDER BY time, product) = 1"""
