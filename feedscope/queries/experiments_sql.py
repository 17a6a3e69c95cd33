"""DuckDB reference SQL for the queries in `experiments`."""

from feedscope.queries.shared_sql import (
    LIKES,
    UNITS_CTE,
    VIEWS,
    normal_tail_sql,
    student_tail_sql,
)

# The five XXH64 prime constants.
_P1, _P2, _P3, _P4, _P5 = (
    f"{prime}::UHUGEINT"
    for prime in (
        11400714785074694791,
        14029467366897019727,
        1609587929392839161,
        9650029242287828579,
        2870177450012600261,
    )
)
_UINT64_MODULUS = f"{2**64}::UHUGEINT"

# XXH64 steps for hashing a single 8-byte word `h` with seed 0.
_HASH_STEPS = (
    f"h * {_P2}",
    "(h << 31) | (h >> 33)",
    f"xor(h * {_P1}, {_P5} + 8)",
    "(h << 27) | (h >> 37)",
    f"h * {_P1} + {_P4}",
    f"xor(h, h >> 33) * {_P2}",
    f"xor(h, h >> 29) * {_P3}",
    "xor(h, h >> 32)",
)


def _hashed_units_sql() -> str:
    sql = (
        f"SELECT *, ((user_id::HUGEINT + {2**64}) % {2**64})::UHUGEINT AS h FROM units"
    )
    for step in _HASH_STEPS:
        sql = f"SELECT * REPLACE (({step}) % {_UINT64_MODULUS} AS h) FROM ({sql})"
    return sql


_METRICS_CTE = f"""{UNITS_CTE}, smoothed AS (
    SELECT *,
           (likes + 5 * (sum(likes) OVER arm / nullif(sum(views) OVER arm, 0))) / (views + 5)
               AS smoothed_pooled,
           (likes + 5 * sum(ctr) OVER arm) / (views + 5) AS smoothed_ctr_sum
    FROM units WINDOW arm AS (PARTITION BY experiment_id, exp_group)
), buckets AS (
    SELECT experiment_id, exp_group, in_a, in_b, (h % 50)::INT AS bucket,
           sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
           sum(likes) / nullif(sum(views), 0) AS bucket_ctr
    FROM ({_hashed_units_sql()}) GROUP BY 1, 2, 3, 4, 5
)"""

_METRIC_KEYS = "experiment_id, metric"
_SIGNIFICANCE_COLUMNS = "if(p < 1e-300, 0, if(p > 1, 1, p)) AS p_value, coalesce(p < 0.05, false) AS rejected"
_MEAN_COLUMNS = "mean_control, mean_treatment"


def _metric_values_sql(table: str, *metrics: str) -> str:
    """Build SQL that unpivots the metrics, adding a null placeholder per experiment and metric."""
    return " UNION ALL ".join(
        f"""SELECT experiment_id, in_a, in_b, '{metric}' AS metric, {metric}::DOUBLE AS value
        FROM {table} UNION ALL SELECT experiment_id, NULL, NULL, '{metric}', NULL FROM experiments"""
        for metric in metrics
    )


def _welch_sql(values_sql: str, by: str = _METRIC_KEYS) -> str:
    arm_aggregates = ", ".join(
        f"""count(value) FILTER ({flag}) AS n_{arm}, avg(value) FILTER ({flag}) AS mean_{arm},
        var_samp(value) FILTER ({flag}) / n_{arm} AS e_{arm},
        count(DISTINCT value) FILTER ({flag}) AS levels_{arm}"""
        for arm, flag in (("control", "in_a"), ("treatment", "in_b"))
    )
    return f"""
SELECT {by}, n_control, n_treatment, {_MEAN_COLUMNS}, t, df, {_SIGNIFICANCE_COLUMNS}
FROM (SELECT *, {student_tail_sql("t", "df")} AS p FROM (
    SELECT *,
           if(greatest(levels_control, levels_treatment) > 1, e_control + e_treatment, NULL) AS e,
           (mean_control - mean_treatment) / sqrt(e) AS t,
           e ^ 2 / (e_control ^ 2 / (n_control - 1) + e_treatment ^ 2 / (n_treatment - 1)) AS df
    FROM (SELECT {by}, {arm_aggregates} FROM ({values_sql}) GROUP BY {by})
))"""


def _mann_whitney_sql(values_sql: str) -> str:
    return f"""
SELECT {_METRIC_KEYS}, n_control, n_treatment, u, z, {_SIGNIFICANCE_COLUMNS}
FROM (SELECT *, if(z < 0, 1, {normal_tail_sql("z")}) AS p FROM (
    SELECT {_METRIC_KEYS}, count(value) FILTER (is_a) AS n_control,
           count(value) FILTER (NOT is_a) AS n_treatment, count(value) AS n,
           coalesce(sum(mid_rank) FILTER (is_a AND value IS NOT NULL), 0)
               - n_control * (n_control + 1) / 2 AS u,
           sum(ties * ties - 1) FILTER (value IS NOT NULL) / (n * (n - 1)) AS tie_term,
           CASE WHEN n_control * n_treatment > 0 AND count(DISTINCT value) > 1
                THEN (abs(u - n_control * n_treatment / 2) - 0.5)
                     / sqrt(n_control * n_treatment / 12 * (n + 1 - tie_term)) END AS z
    FROM (
        SELECT *, count(*) OVER (PARTITION BY {_METRIC_KEYS}, value) AS ties,
               rank() OVER (PARTITION BY {_METRIC_KEYS} ORDER BY value) + (ties - 1) / 2 AS mid_rank
        FROM (SELECT *, unnest([true, false]) AS is_a FROM ({values_sql}))
        WHERE coalesce(if(is_a, in_a, in_b), true)
    ) GROUP BY {_METRIC_KEYS}
))"""


def _combined_tests_sql(welch_values_sql: str, mann_whitney_values_sql: str) -> str:
    return f"""
SELECT {_METRIC_KEYS}, 'welch' AS test, n_control, n_treatment, t AS statistic, p_value, rejected
FROM ({_welch_sql(welch_values_sql)})
UNION ALL
SELECT {_METRIC_KEYS}, 'mann_whitney', n_control, n_treatment, if(ok, u, NULL),
       if(ok, p_value, NULL), ok AND rejected
FROM (
    SELECT *, z IS NOT NULL AND least(n_control, n_treatment) > 1 AS ok
    FROM ({_mann_whitney_sql(mann_whitney_values_sql)})
)"""


def _ab_week_experiments_cte(*arm_pairs: tuple[int, int]) -> str:
    rows = ", ".join(
        f"({a}, DATE '2022-07-13', DATE '2022-07-19', {a}, {b})" for a, b in arm_pairs
    )
    columns = "experiment_id, first_date, last_date, control_group, treatment_group"
    return f"experiments ({columns}) AS (VALUES {rows})"


_BUCKET_VALUES = _metric_values_sql("buckets", "bucket_ctr")
_SMOOTHED_VALUES = _metric_values_sql("smoothed", "smoothed_pooled", "smoothed_ctr_sum")
_LINEARIZED_TEST = _welch_sql(
    _metric_values_sql("linearized", "ctr", "linearized_likes")
)
_RANKED_VALUES = f"{_metric_values_sql('units', 'ctr')} UNION ALL {_BUCKET_VALUES}"

AB_CTR_ANALYSIS = f"""
WITH {_ab_week_experiments_cte((2, 1))}, {_METRICS_CTE}
SELECT test, metric, n_control AS n_a, n_treatment AS n_b, statistic, p_value, rejected
FROM ({_combined_tests_sql(f"{_RANKED_VALUES} UNION ALL {_SMOOTHED_VALUES}", _RANKED_VALUES)})"""

LINEARIZED_ANALYSIS = f"""
WITH {_ab_week_experiments_cte((0, 3), (1, 2))}, {_METRICS_CTE}
SELECT control_group, treatment_group, metric, n_control, n_treatment, t, df, p_value, rejected
FROM ({_LINEARIZED_TEST}) JOIN experiments USING (experiment_id)"""

USER_CTR = f"WITH {UNITS_CTE} SELECT * EXCLUDE (in_a, in_b) FROM units"
SMOOTHED_CTR = f"WITH {_METRICS_CTE} SELECT * EXCLUDE (in_a, in_b, ctr) FROM smoothed"
LINEARIZED_LIKES = (
    f"WITH {UNITS_CTE} SELECT * EXCLUDE (in_a, in_b, ctr) FROM linearized"
)

BUCKET_CTR = f"""
WITH {_METRICS_CTE}
SELECT experiment_id, exp_group, bucket, likes, views, bucket_ctr AS ctr FROM buckets"""

ARM_SIZES = f"""
WITH {UNITS_CTE}
SELECT experiment_id, exp_group, count(DISTINCT user_id) AS users FROM enrolled GROUP BY ALL"""

ARM_SUMMARY = f"""
WITH {UNITS_CTE}
SELECT experiment_id, exp_group, count(*) AS users, count(*) FILTER (views > 0) AS rated_users,
       sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
       sum(likes) / nullif(sum(views), 0) AS pooled_ctr, avg(ctr) AS mean_ctr,
       stddev_samp(ctr) AS std_ctr
FROM units GROUP BY 1, 2"""

EXPERIMENT_UNIT_PROFILE = f"WITH {UNITS_CTE}" + " UNION ALL".join(
    f"""
SELECT experiment_id, '{column}' AS column_name, count({column}) AS row_count,
       count(DISTINCT {column}) AS unique_count, count(*) - row_count AS nan_count,
       nan_count / count(*) AS nan_pct, min({column})::DOUBLE AS min_value,
       max({column})::DOUBLE AS max_value, avg({column}) AS mean
FROM units GROUP BY experiment_id"""
    for column in ("exp_group", "user_id", "likes", "views", "ctr")
)

ARM_BALANCE_CHECK = f"""
WITH {UNITS_CTE}, sizes AS (
    SELECT experiment_id, count(*) FILTER (in_a) AS users_control,
           count(*) FILTER (in_b) AS users_treatment,
           users_control + users_treatment - count(DISTINCT user_id) AS users_both,
           (users_control - users_treatment) ^ 2
               / nullif(users_control + users_treatment, 0) AS chi2
    FROM experiments LEFT JOIN units USING (experiment_id) GROUP BY experiment_id
)
SELECT * EXCLUDE (p) RENAME (rejected AS unbalanced)
FROM (SELECT *, {_SIGNIFICANCE_COLUMNS} FROM (SELECT *, {normal_tail_sql("sqrt(chi2)")} AS p FROM sizes))"""

WELCH_TTEST = f"WITH {UNITS_CTE} {_welch_sql(_metric_values_sql('units', 'likes', 'views', 'ctr'))}"
MANN_WHITNEY = f"WITH {UNITS_CTE} {_mann_whitney_sql(_metric_values_sql('units', 'likes', 'views', 'ctr'))}"
LINEARIZED_TTEST = (
    f"WITH {UNITS_CTE} SELECT * EXCLUDE ({_MEAN_COLUMNS}) FROM ({_LINEARIZED_TEST})"
)

SMOOTHED_TTEST = f"""
WITH {_METRICS_CTE}
SELECT experiment_id, replace(metric, 'smoothed_', '') AS prior, * EXCLUDE ({_METRIC_KEYS}, {_MEAN_COLUMNS})
FROM ({_welch_sql(_SMOOTHED_VALUES)})"""

POOLED_CTR_LIFT = f"""
WITH {UNITS_CTE}, arms AS (
    SELECT experiment_id, in_a, in_b, count(*) AS n, rate,
           if(count(DISTINCT likes / nullif(likes + views, 0)) > 1, n, 0)
               * var_samp(likes - rate * views) / sum(views) ^ 2 AS variance
    FROM (
        SELECT *, sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS rate
        FROM units WINDOW arm AS (PARTITION BY experiment_id, exp_group)
    ) GROUP BY experiment_id, in_a, in_b, rate
), lifts AS (
    SELECT experiment_id, coalesce(a.n, 0) AS n_control, a.rate AS ctr_control,
           coalesce(b.n, 0) AS n_treatment, b.rate AS ctr_treatment, b.rate - a.rate AS lift,
           sqrt(a.variance + b.variance) AS std_error,
           lift - 1.959963984540054 * std_error AS lift_low,
           lift + 1.959963984540054 * std_error AS lift_high,
           2.801585218112968 * std_error AS detectable_lift, abs(lift) / nullif(std_error, 0) AS z
    FROM experiments
    LEFT JOIN (FROM arms WHERE in_a) a USING (experiment_id)
    LEFT JOIN (FROM arms WHERE in_b) b USING (experiment_id)
)
SELECT * EXCLUDE (z, p), {_SIGNIFICANCE_COLUMNS} FROM (SELECT *, {normal_tail_sql("z")} AS p FROM lifts)"""

BUCKET_TESTS = f"""
WITH {_METRICS_CTE} SELECT * EXCLUDE (metric) FROM ({_combined_tests_sql(_BUCKET_VALUES, _BUCKET_VALUES)})"""

_CTR = f"{LIKES} / nullif({VIEWS}, 0)"
_SEGMENT_VALUES = " UNION ALL ".join(
    f"""SELECT experiment_id, '{dimension}' AS dimension, {dimension}::VARCHAR AS dimension_value, in_a, in_b,
    user_id, {_CTR} AS value FROM enrolled WHERE {dimension} IS NOT NULL GROUP BY ALL"""
    for dimension in ("gender", "age", "os", "source")
)

SEGMENT_TTESTS = f"""
WITH {UNITS_CTE} {_welch_sql(_SEGMENT_VALUES, "experiment_id, dimension, dimension_value")}"""

SEGMENT_DISCOVERIES = f"""
SELECT * EXCLUDE (level),
       bool_or(p_value <= level) OVER (PARTITION BY experiment_id ORDER BY level DESC) AS discovery
FROM (
    SELECT *, 0.05 * cume_dist() OVER (PARTITION BY experiment_id ORDER BY p_value) AS level
    FROM ({SEGMENT_TTESTS}) WHERE p_value IS NOT NULL
)
UNION ALL SELECT *, false FROM ({SEGMENT_TTESTS}) WHERE p_value IS NULL"""

CUMULATIVE_TTESTS = f"""
WITH {UNITS_CTE}, so_far AS (
    SELECT experiment_id, days.date, in_a, in_b, user_id, {_CTR} AS value
    FROM (SELECT DISTINCT experiment_id, date FROM enrolled) days
    JOIN enrolled USING (experiment_id)
    WHERE enrolled.date <= days.date GROUP BY ALL
) {_welch_sql("FROM so_far", "experiment_id, date")}"""

WEEKLY_ARM_PAIR_TESTS = f"""
WITH {UNITS_CTE}, rates AS (
    SELECT date_trunc('week', date - 2)::DATE + 2 AS week_start, exp_group, user_id,
           {_CTR} AS value
    FROM feed GROUP BY ALL HAVING value IS NOT NULL
), paired AS (
    SELECT week_start, least(exp_group, other) AS group_a, greatest(exp_group, other) AS group_b,
           exp_group < other AS in_a, exp_group > other AS in_b, value
    FROM rates JOIN (SELECT DISTINCT week_start, exp_group AS other FROM rates) USING (week_start)
    WHERE exp_group <> other
)
SELECT * RENAME (n_control AS n_a, n_treatment AS n_b, mean_control AS mean_a,
                 mean_treatment AS mean_b)
FROM ({_welch_sql("FROM paired", "week_start, group_a, group_b")})"""

PRE_PERIOD_ADJUSTED_TTEST = f"""
WITH {UNITS_CTE}, earlier AS (
    SELECT experiment_id, user_id, {_CTR} AS x
    FROM feed JOIN experiments ON date BETWEEN first_date - 7 AND first_date - 1 GROUP BY ALL
), paired AS (
    SELECT * FROM experiments
    LEFT JOIN (SELECT * FROM units WHERE views > 0) USING (experiment_id)
    LEFT JOIN earlier USING (experiment_id, user_id)
), lines AS (
    SELECT experiment_id, if(count(DISTINCT x) > 1, regr_slope(ctr, x), 0) AS theta, avg(x) AS m
    FROM paired GROUP BY ALL
), adjusted AS (
    SELECT *, coalesce(ctr - theta * (x - m), ctr) AS value
    FROM paired JOIN lines USING (experiment_id)
)
SELECT experiment_id, n_control, n_treatment, theta, t, df, p_value, rejected
FROM ({_welch_sql("FROM adjusted", "experiment_id, theta")})"""

POST_LIFT_ATTRIBUTION = f"""
WITH {UNITS_CTE}, posts AS (
    SELECT experiment_id, post_id,
           count(*) FILTER (in_a AND action = 'view') AS views_control,
           count(*) FILTER (in_a AND action = 'like') AS likes_control,
           count(*) FILTER (in_b AND action = 'view') AS views_treatment,
           count(*) FILTER (in_b AND action = 'like') AS likes_treatment
    FROM enrolled WHERE action IN ('view', 'like') GROUP BY ALL
), arms AS (
    SELECT experiment_id, sum(views_control) AS a, sum(views_treatment) AS b
    FROM posts GROUP BY ALL HAVING a > 0 AND b > 0
)
SELECT posts.*, views_control / a AS share_control, views_treatment / b AS share_treatment,
       likes_treatment / b - likes_control / a AS contribution,
       (share_control + share_treatment) / 2 * if(
           views_control * views_treatment > 0,
           likes_treatment / views_treatment - likes_control / views_control, 0) AS rate_effect,
       contribution - rate_effect AS exposure_effect
FROM posts LEFT JOIN arms USING (experiment_id)"""

_P_VALUE_SOURCES = {
    "p_welch": f"({WELCH_TTEST}) WHERE metric = 'ctr'",
    "p_mann_whitney": f"({MANN_WHITNEY}) WHERE metric = 'ctr'",
    "p_smoothed": f"({SMOOTHED_TTEST}) WHERE prior = 'pooled'",
    "p_linearized": f"({LINEARIZED_TTEST}) WHERE metric = 'linearized_likes'",
    "p_bucket_welch": f"({BUCKET_TESTS}) WHERE test = 'welch'",
    "p_bucket_mann_whitney": f"({BUCKET_TESTS}) WHERE test = 'mann_whitney'",
}
_P_VALUE_JOINS = " ".join(
    f"JOIN (SELECT experiment_id, p_value AS {alias} FROM {source}) USING (experiment_id)"
    for alias, source in _P_VALUE_SOURCES.items()
)

# The deterministic columns of the rollout decision (those that don't depend on random sampling).
ROLLOUT_EVIDENCE = f"""
SELECT experiment_id, users_control, users_treatment, unbalanced, {", ".join(_P_VALUE_SOURCES)},
       lift, lift_low AS ci_low, lift_high AS ci_high
FROM ({ARM_BALANCE_CHECK}) JOIN ({POOLED_CTR_LIFT}) USING (experiment_id) {_P_VALUE_JOINS}"""
